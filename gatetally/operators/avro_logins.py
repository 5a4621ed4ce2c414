"""Encode and decode logins as keyed, framed Avro messages.

The login time is named ``timestamp`` in the Avro schema and ``epoch_seconds`` in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.functions.times import DAY, epoch_to_date, is_valid_epoch
from gatetally.operators import avro
from gatetally.sources.registry import Registry


def decode_values(
    messages: DataFrame,
    registry: Registry,
    latest_only: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode each message value into login columns, setting ``reason`` if decoding fails.

    By default each value is decoded with the schema version identified in its header. With
    ``latest_only`` the header is skipped and every value is decoded with the latest schema.
    """
    if latest_only:
        decoded = avro.decode_with_schema(
            messages, registry.latest(registry.value_subject), strict=strict
        )
    else:
        decoded = avro.decode_by_id(
            messages, registry, registry.value_subject, strict=strict
        )
    return decoded.withColumnRenamed("timestamp", "epoch_seconds")


def decode_messages(messages: DataFrame, registry: Registry) -> DataFrame:
    """Decode the key and value of each message. Key columns are prefixed with ``key_``."""
    decoded_values = decode_values(messages, registry)
    return avro.decode_by_id(
        decoded_values, registry, registry.key_subject, column="msg_key", prefix="key_"
    )


def drop_incomplete(decoded: DataFrame) -> DataFrame:
    """Filter the output of ``decode_messages`` to rows whose key and value both decoded."""
    return decoded.filter(F.col("reason").isNull() & F.col("key_reason").isNull())


def with_login_date(decoded: DataFrame) -> DataFrame:
    """Add ``login_date`` to decoded values, flagging invalid timestamps as ``bad_time``."""
    return decoded.withColumns(
        {
            "login_date": epoch_to_date("epoch_seconds"),
            "reason": F.coalesce(
                "reason", F.when(~is_valid_epoch("epoch_seconds"), "bad_time")
            ),
        }
    )


def with_times_in_seconds(decoded: DataFrame) -> DataFrame:
    """Convert out-of-range timestamps from milliseconds to seconds and flag them in ``time_repaired``.

    A converted timestamp more than a year from ``msg_time`` is implausible and is rejected as ``bad_time``.
    """
    needs_repair = ~is_valid_epoch("epoch_seconds")
    seconds = F.floor(F.col("epoch_seconds").cast("decimal(19, 0)") / 1000).cast(
        "bigint"
    )
    sent_at = F.unix_micros("msg_time").cast("decimal(19, 0)") / 1_000_000
    return decoded.withColumns(
        {
            "time_repaired": needs_repair,
            "epoch_seconds": F.when(needs_repair, seconds).otherwise(
                F.col("epoch_seconds")
            ),
            "reason": F.coalesce(
                "reason",
                F.when(
                    needs_repair & (F.abs(seconds - sent_at) > 366 * DAY), "bad_time"
                ),
            ),
        }
    )


def validate(logins: DataFrame, registry: Registry) -> DataFrame:
    """Validate logins against the latest schemas, setting ``reason`` on violations. Missing fields become NULL."""
    schemas = [
        registry.latest(subject)
        for subject in (registry.value_subject, registry.key_subject)
    ]
    records = logins.withColumnRenamed("epoch_seconds", "timestamp")
    missing_fields = [
        field
        for schema in schemas
        for field in schema.fields
        if field.name not in records.columns
    ]
    records = records.withColumns(
        {field.name: F.lit(None).cast(field.spark_type) for field in missing_fields}
    )
    reason = F.coalesce(*(avro.schema_violation(schema, records) for schema in schemas))
    return records.withColumn("reason", reason).withColumnRenamed(
        "timestamp", "epoch_seconds"
    )


def encode_messages(logins: DataFrame, registry: Registry) -> DataFrame:
    """Encode valid login records into ``msg_key`` and ``msg_value`` using the latest schemas.

    Each schema selects its own fields, so the country is written to both the key and the value.
    """
    records = logins.withColumnRenamed("epoch_seconds", "timestamp")
    keyed = avro.encode(records, registry.latest(registry.key_subject), "msg_key")
    encoded = avro.encode(keyed, registry.latest(registry.value_subject), "msg_value")
    return encoded.withColumnRenamed("timestamp", "epoch_seconds")
