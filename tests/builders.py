"""Plain-Python message and table builders, independent of the code under test."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gatetally.sources.registry import RecordSchema, Registry
from gatetally.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_record_schema(*fields: tuple) -> str:
    """Return Avro record schema JSON for the given ``(name, type)`` or ``(name, type, default)`` fields."""
    field_defs = [
        dict(zip(("name", "type", "default"), field, strict=False)) for field in fields
    ]
    return json.dumps({"type": "record", "name": "Record", "fields": field_defs})


_LOGIN_FIELDS = [("user_id", "int"), ("timestamp", "long"), ("browser_info", "string")]
_COUNTRY_FIELD = ("country", "string", "null")

KEY_ID = 1
OLDEST_ID = 2
MIDDLE_ID = 3_000_000_000
LATEST_ID = 70_000
FOREIGN_ID = 9
SCHEMA_VERSIONS = [
    (KEY_ID, "logins-key", 1, make_record_schema(_COUNTRY_FIELD)),
    (OLDEST_ID, "logins-value", 1, make_record_schema(*_LOGIN_FIELDS)),
    (
        MIDDLE_ID,
        "logins-value",
        2,
        make_record_schema(*_LOGIN_FIELDS, ("client_build", "int", 0), _COUNTRY_FIELD),
    ),
    (LATEST_ID, "logins-value", 3, make_record_schema(*_LOGIN_FIELDS, _COUNTRY_FIELD)),
    (
        FOREIGN_ID,
        "heartbeats-value",
        7,
        make_record_schema(("gate", "string"), ("seen", "long")),
    ),
]
REGISTRY = Registry(tuple(RecordSchema(*row) for row in SCHEMA_VERSIONS))


def seconds(text: str) -> int:
    """Convert an ISO 8601 timestamp, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


def epoch_to_datetime(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def encode_varint(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, remaining])


def framed(schema_id: int, *fields: int | str | bytes) -> bytes:
    """Encode an Avro record in the Confluent wire format. Fields given as bytes are inserted verbatim."""

    def encode_field(field: int | str | bytes) -> bytes:
        if isinstance(field, str):
            return encode_varint(len(field.encode())) + field.encode()
        return encode_varint(field) if isinstance(field, int) else field

    return b"\x00" + schema_id.to_bytes(4, "big") + b"".join(map(encode_field, fields))


def make_message(
    offset: int,
    value: bytes | None,
    key: bytes | None = None,
    partition: int = 0,
    sent: float = 0,
) -> tuple:
    """Build a Kafka message row for a topic table."""
    return (offset, partition, "logins", key, value, epoch_to_datetime(sent), 0)


def login(
    user_id: int | None,
    event_time: int | None,
    browser: str | None = "edge",
    country: str | None = "Spain",
    received: float | None = None,
) -> tuple:
    """Build a ``login_events`` row. Times are in epoch seconds, and ``received`` defaults to ``event_time``."""
    return (
        user_id,
        event_time,
        browser,
        country,
        epoch_to_datetime(event_time if received is None else received),
    )


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.table([list(column) for column in columns], schema=pa.schema(fields))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows. ``schema`` is a DDL string or the name of a source table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def add_file(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> Path:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_incoming"
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), staging_path)
    return staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
