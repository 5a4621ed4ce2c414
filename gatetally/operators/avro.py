"""Decode and encode topics of Avro records in the schema registry wire format using generated JVM code.

``from_avro`` requires an extra package, supports a single writer schema and accepts trailing bytes and
invalid UTF-8. These operators need no extra package, read all versions of a subject in one pass and accept
a body only if it is exactly one valid record. They support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions import frames, varints
from gatetally.functions.columns import with_column_evaluated_once
from gatetally.sources.registry import Field, RecordSchema, Registry
from gatetally.sources.tables import POSITION_COLUMNS

_TEMP_PREFIX = "_avro_"
_PAYLOAD_COLUMN = f"{_TEMP_PREFIX}payload"
_SIZE_COLUMN = f"{_TEMP_PREFIX}size"
_WRITER_COLUMN = f"{_TEMP_PREFIX}writer"
_VALID_COLUMN = f"{_TEMP_PREFIX}valid"
_NO_WRITER = -1

# Sentinel byte position past the end of any message that a broker would accept.
_OUT_OF_BOUNDS = 2**30


def parse_frame(messages: DataFrame, column: str = "msg_value") -> DataFrame:
    """Add ``frame_status``, ``magic``, ``schema_id`` and the unvalidated ``body`` of a payload."""
    return messages.withColumns(
        {
            "frame_status": F.coalesce(frames.frame_fault(column), F.lit("framed")),
            "magic": frames.magic_byte(column),
            "schema_id": frames.frame_schema_id(column),
            "body": frames.frame_body(column),
        }
    )


def decode_by_id(
    messages: DataFrame,
    registry: Registry,
    subject: str,
    column: str = "msg_value",
    prefix: str = "",
    strict: bool = False,
) -> DataFrame:
    """Decode each payload with the version of ``subject`` identified by the schema ID in its header.

    Adds the fields of the latest version, matched by name: fields missing from the writer schema take
    their default, and fields missing from the latest version are dropped. Also adds the writer's
    ``schema_version`` and ``reason``, which is NULL for a decoded payload and otherwise
    ``missing``, ``short``, ``bad_magic``, ``unknown_schema``, ``foreign_schema`` or ``bad_body``.
    All added column names start with ``prefix``. With ``strict``, an undecodable payload fails the job.
    """
    reader_schema = registry.latest(subject)
    writer_schemas = registry.versions(subject)
    writer_id = frames.match_schema_id(
        column, [schema.schema_id for schema in writer_schemas]
    )
    error_reason = F.coalesce(
        frames.frame_fault(column),
        F.when(F.col(_WRITER_COLUMN) != _NO_WRITER, "bad_body")
        .when(frames.has_any_schema_id(column, registry.schema_ids), "foreign_schema")
        .otherwise("unknown_schema"),
    )
    return _decode(
        messages,
        column,
        writer_id,
        writer_schemas,
        reader_schema,
        error_reason,
        prefix,
        strict,
    )


def decode_with_schema(
    messages: DataFrame,
    schema: RecordSchema,
    column: str = "msg_value",
    prefix: str = "",
    strict: bool = False,
) -> DataFrame:
    """Decode every payload with a fixed schema, ignoring its header.

    Adds the same columns as ``decode_by_id``; the possible error reasons are ``missing`` and ``bad_body``.
    """
    error_reason = F.when(F.col(column).isNull(), "missing").otherwise("bad_body")
    return _decode(
        messages,
        column,
        F.lit(schema.schema_id),
        [schema],
        schema,
        error_reason,
        prefix,
        strict,
    )


def with_validity(
    messages: DataFrame,
    writer_id: Column,
    writer_schemas: Sequence[RecordSchema],
    column: str = "msg_value",
) -> DataFrame:
    """Add ``valid``, which is true if the body is exactly one record of the schema identified by ``writer_id``."""
    scanned_df = _scan_fields(messages, column, writer_id, writer_schemas, strict=False)
    return _drop_temp_columns(scanned_df.withColumn("valid", F.col(_VALID_COLUMN)))


def schema_violation(schema: RecordSchema, records: DataFrame) -> Column:
    """Return each row's first schema violation as ``missing_<field>`` or ``bad_<field>``, or NULL if none."""
    violations = []
    for field in schema.fields:
        if field.name not in records.columns:
            continue
        value = F.col(field.name)
        if field.default is None:
            violations.append(F.when(value.isNull(), f"missing_{field.name}"))
        if field.kind == "int":
            violations.append(
                F.when(~value.between(-(2**31), 2**31 - 1), f"bad_{field.name}")
            )
        if field.kind == "string":
            violations.append(F.when(~F.is_valid_utf8(value), f"bad_{field.name}"))
    return F.coalesce(*violations, F.lit(None).cast("string"))


def encode(records: DataFrame, schema: RecordSchema, column: str) -> DataFrame:
    """Serialize each row into ``column`` as the frame header plus the shortest encoding of the schema's fields.

    NULL and missing fields take their default. Filter out rows with a ``schema_violation`` first.
    """
    temp_columns = {}
    encoded_parts = [f"X'{frames.build_header(schema.schema_id).hex()}'"]
    for index, field in enumerate(schema.fields):
        if field.name not in records.columns and field.default is None:
            raise ValueError(f"records lack {field.name!r}, which has no default")
        source_value = (
            F.col(field.name) if field.name in records.columns else F.lit(None)
        )
        temp_col = f"{_TEMP_PREFIX}field{index}"
        temp_columns[temp_col] = F.coalesce(
            source_value.cast(field.spark_type), F.lit(field.default)
        )
        if field.kind == "string":
            encoded_parts += [
                varints.encode(f"octet_length({temp_col})", 1),
                f"CAST({temp_col} AS BINARY)",
            ]
        else:
            encoded_parts.append(
                varints.encode(temp_col, 1 if field.kind == "int" else 2)
            )
    return _drop_temp_columns(
        records.withColumns(temp_columns).withColumn(
            column, F.expr(f"concat({', '.join(encoded_parts)})")
        )
    )


class _FieldSlot:
    """Temporary columns for parsing the n-th field of a body, shared across writer schemas.

    Every field starts with a varint: either the numeric value or the length of the string that follows.
    One set of columns therefore serves all writer schemas, and the query plan grows with the maximum
    field count rather than with the number of versions.
    """

    def __init__(self, index: int, writer_schemas: Sequence[RecordSchema]):
        self.index, self.writers = index, writer_schemas
        self.start = f"{_TEMP_PREFIX}start{index}"
        self.next_start = f"{_TEMP_PREFIX}start{index + 1}"
        self.first_word = f"{_TEMP_PREFIX}first{index}"
        self.second_word = f"{_TEMP_PREFIX}second{index}"
        self.number = f"{_TEMP_PREFIX}number{index}"
        self.number_end = f"{_TEMP_PREFIX}end{index}"
        self.text = f"CAST(substring({_PAYLOAD_COLUMN}, {self.number_end}, CAST({self.number} AS INT)) AS STRING)"

    def read(self, df: DataFrame) -> DataFrame:
        """Add this slot's columns. An invalid field sets the next start position past the end of the payload."""
        first_word_sql = varints.first_word(_PAYLOAD_COLUMN, self.start)
        word_cols = (self.first_word, self.second_word)
        width_sql = f"({self.number_end} - {self.start})"
        next_start_sql = f"""CASE
            WHEN NOT {self._holds("int", "long", "string")} THEN {self.start}
            WHEN {self._holds("int")} THEN IF(
                {width_sql} <= {varints.WORD_BYTES} AND {self.number} >> 31 = {self.number} >> 63,
                {self.number_end}, {_OUT_OF_BOUNDS})
            WHEN {varints.exceeds_64_bits(width_sql, self.second_word)} THEN {_OUT_OF_BOUNDS}
            WHEN {self._holds("long")} THEN {self.number_end}
            WHEN {self.number} < 0 OR {self.number} > {_SIZE_COLUMN} THEN {_OUT_OF_BOUNDS}
            WHEN is_valid_utf8({self.text}) THEN {self.number_end} + CAST({self.number} AS INT)
            ELSE {_OUT_OF_BOUNDS} END"""
        return (
            df.selectExpr(
                "*",
                f"{first_word_sql} AS {self.first_word}",
                f"{varints.second_word(_PAYLOAD_COLUMN, self.start, first_word_sql)} AS {self.second_word}",
            )
            .selectExpr(
                "*",
                f"{varints.value(*word_cols)} AS {self.number}",
                f"{self.start} + {varints.width(*word_cols)} AS {self.number_end}",
            )
            .selectExpr("*", f"{next_start_sql} AS {self.next_start}")
        )

    def _holds(self, *field_types: str) -> str:
        """Build a SQL predicate for whether a row's writer schema has one of ``field_types`` in this slot."""
        predicates = [
            f"{_WRITER_COLUMN} = {schema.schema_id}"
            for schema in self.writers
            if self.index < len(schema.fields)
            and schema.fields[self.index].kind in field_types
        ]
        if len(predicates) in (0, len(self.writers)):
            return str(bool(predicates))
        return f"({' OR '.join(predicates)})"


def _scan_fields(
    messages: DataFrame,
    column: str,
    writer_id: Column,
    writer_schemas: Sequence[RecordSchema],
    strict: bool,
) -> DataFrame:
    """Parse each body field by field. A body is valid only if parsing consumes exactly all of its bytes."""
    df = messages.withColumns(
        {
            _PAYLOAD_COLUMN: F.coalesce(column, F.lit(b"")),
            _SIZE_COLUMN: F.coalesce(F.length(column), F.lit(0)),
            _WRITER_COLUMN: F.coalesce(writer_id, F.lit(_NO_WRITER)),
            _FieldSlot(0, writer_schemas).start: F.lit(frames.HEADER_BYTES + 1),
        }
    )
    field_count = max((len(schema.fields) for schema in writer_schemas), default=0)
    for index in range(field_count):
        df = _FieldSlot(index, writer_schemas).read(df)

    is_known_schema = F.col(_WRITER_COLUMN).isin(
        [schema.schema_id for schema in writer_schemas]
    )
    is_fully_consumed = (
        F.col(_FieldSlot(field_count, writer_schemas).start) == F.col(_SIZE_COLUMN) + 1
    )
    is_valid = F.when(is_known_schema & is_fully_consumed, True).otherwise(
        _decode_error(messages, column) if strict else False
    )
    return with_column_evaluated_once(df, _VALID_COLUMN, is_valid)


def _decode_error(messages: DataFrame, column: str) -> Column:
    """Build an error expression with the message's position, omitting the payload to keep PII out of the logs."""
    position_cols = [name for name in POSITION_COLUMNS if name in messages.columns]
    location_json = F.to_json(F.struct(F.lit(column).alias("column"), *position_cols))
    return F.raise_error(F.concat(F.lit("undecodable Avro at "), location_json))


def _decode(
    messages: DataFrame,
    column: str,
    writer_id: Column,
    writer_schemas: Sequence[RecordSchema],
    reader_schema: RecordSchema,
    error_reason: Column,
    prefix: str,
    strict: bool,
) -> DataFrame:
    def select_by_writer(sql_exprs: Sequence[str]) -> Column:
        branches = [
            f"WHEN {_WRITER_COLUMN} = {schema.schema_id} THEN {sql_expr}"
            for schema, sql_expr in zip(writer_schemas, sql_exprs, strict=True)
            if sql_expr != sql_exprs[0]
        ]
        return F.expr(
            f"CASE WHEN NOT {_VALID_COLUMN} THEN NULL {' '.join(branches)} ELSE {sql_exprs[0]} END"
        )

    output_columns = {
        "schema_version": select_by_writer(
            [str(schema.version) for schema in writer_schemas]
        )
    }
    for field in reader_schema.fields:
        output_columns[field.name] = select_by_writer(
            [_resolve_field(field, schema) for schema in writer_schemas]
        )
    output_columns["reason"] = F.when(~F.col(_VALID_COLUMN), error_reason)
    scanned_df = _scan_fields(messages, column, writer_id, writer_schemas, strict)
    return _drop_temp_columns(
        scanned_df.withColumns(
            {prefix + name: value for name, value in output_columns.items()}
        )
    )


def _resolve_field(reader_field: Field, writer_schema: RecordSchema) -> str:
    """Build SQL that reads ``reader_field`` from a ``writer_schema`` record, following Avro schema resolution."""
    for index, writer_field in enumerate(writer_schema.fields):
        if writer_field.name != reader_field.name:
            continue
        if writer_field.kind != reader_field.kind and (
            writer_field.kind,
            reader_field.kind,
        ) != ("int", "long"):
            raise ValueError(
                f"{reader_field.name!r} of schema {writer_schema.schema_id} is no {reader_field.kind}"
            )
        slot = _FieldSlot(index, [writer_schema])
        return (
            slot.text
            if reader_field.kind == "string"
            else f"CAST({slot.number} AS {reader_field.spark_type})"
        )
    if reader_field.default is None:
        raise ValueError(
            f"schema {writer_schema.schema_id} lacks {reader_field.name!r}, which has no default"
        )
    default_literal = (
        f"X'{reader_field.default.encode().hex()}'"
        if reader_field.kind == "string"
        else int(reader_field.default)
    )
    return f"CAST({default_literal} AS {reader_field.spark_type})"


def _drop_temp_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[name for name in df.columns if name.startswith(_TEMP_PREFIX)])
