"""Helpers for the schema registry wire format's five-byte header: magic byte 0, then a big-endian schema id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName, as_column

MAGIC = b"\x00"
HEADER_BYTES = 5


def build_header(schema_id: int) -> bytes:
    """Build the wire-format header for a schema id."""
    return MAGIC + schema_id.to_bytes(4, "big")


def frame_fault(payload: ColumnOrName) -> Column:
    """Return the framing error (``missing``, ``short`` or ``bad_magic``), or NULL for a valid frame."""
    payload = as_column(payload)
    return (
        F.when(payload.isNull(), "missing")
        .when(F.length(payload) < HEADER_BYTES, "short")
        .when(F.substring(payload, 1, 1) != F.lit(MAGIC), "bad_magic")
    )


def is_framed(payload: ColumnOrName) -> Column:
    """Check whether a payload has a valid header, regardless of its schema id."""
    return frame_fault(payload).isNull()


def magic_byte(payload: ColumnOrName) -> Column:
    """Return the first byte as an integer from 0 to 255, or NULL for a NULL or empty payload."""
    return _decode_unsigned(F.substring(payload, 1, 1)).cast("int")


def frame_schema_id(payload: ColumnOrName) -> Column:
    """Return the header's schema id, even if unregistered, or NULL for an invalid frame."""
    return F.when(is_framed(payload), _decode_unsigned(F.substring(payload, 2, 4)))


def match_schema_id(payload: ColumnOrName, schema_ids: Iterable[int]) -> Column:
    """Return the header's schema id if it is in ``schema_ids``, otherwise NULL.

    Comparing bytes with a few known headers is far cheaper than converting them to a number.
    """
    header = F.substring(payload, 1, HEADER_BYTES)
    matches = [
        F.when(header == F.lit(build_header(schema_id)), schema_id)
        for schema_id in schema_ids
    ]
    return F.coalesce(*matches, F.lit(None).cast("bigint"))


def has_any_schema_id(column: str, schema_ids: Iterable[int]) -> Column:
    """Check whether a column is framed with one of ``schema_ids``, using one lookup for any number of ids."""
    headers = ", ".join(
        f"X'{build_header(schema_id).hex()}'" for schema_id in schema_ids
    )
    return (
        F.expr(f"substring(`{column}`, 1, {HEADER_BYTES}) IN ({headers})")
        if headers
        else F.lit(False)
    )


def frame_body(payload: ColumnOrName) -> Column:
    """Return the bytes after the header, or NULL for an invalid frame."""
    body = F.substring(payload, HEADER_BYTES + 1, F.length(payload))
    return F.when(is_framed(payload), body)


def _decode_unsigned(big_endian_bytes: Column) -> Column:
    return F.conv(F.hex(big_endian_bytes), 16, 10).cast("bigint")
