"""Audits of topic payload formats and schema compatibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.frames import frame_schema_id, is_framed, has_any_schema_id
from gatetally.functions.json_objects import json_members
from gatetally.functions.times import (
    epoch_to_date,
    is_valid_epoch,
    month_start,
    timestamp_to_date,
)
from gatetally.operators import avro, avro_logins, json_logins
from gatetally.operators.counts import label_months, login_month
from gatetally.operators.logins import filter_valid
from gatetally.operators.skew import broadcast_if_small
from gatetally.sources.registry import RecordSchema, Registry
from gatetally.sources.tables import POSITION_COLUMNS

_SCHEMA_PRUNING_THRESHOLD = 16


def summarize_payload_formats(messages: DataFrame) -> DataFrame:
    """Compute the share of empty, framed, JSON object and other payloads per ``source_table``."""
    payload_format = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(is_framed("msg_value"), "framed")
        .when(
            json_members("msg_value", list(json_logins.FIELD_TO_COLUMN)).isNotNull(),
            "json_object",
        )
        .otherwise("other")
    )
    format_counts = messages.groupBy(
        "source_table", payload_format.alias("payload_format")
    ).agg(F.count("*").alias("messages"))
    table_total = F.sum("messages").over(Window.partitionBy("source_table"))
    return format_counts.withColumn("message_share", F.col("messages") / table_total)


def count_decode_outcomes(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count a keyed topic's messages by key and value decode status (``ok`` or the failure reason)."""
    key_status = F.coalesce("key_reason", F.lit("ok")).alias("key_status")
    value_status = F.coalesce("reason", F.lit("ok")).alias("value_status")
    return (
        avro_logins.decode_messages(messages, registry)
        .groupBy(key_status, value_status)
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_sent"),
            F.max("msg_time").alias("last_sent"),
        )
    )


def summarize_version_usage(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count framed messages readable with the writer schema and with the latest schema, per month and schema id.

    ``readable_as_written`` is NULL for schemas that are not flat records, since they cannot be validated here.
    """
    latest_id = F.lit(registry.latest(registry.value_subject).schema_id).cast("bigint")
    schemas = _get_schemas_in_use(messages, registry)
    flat_schemas = [schema for schema in schemas.values() if schema.is_flat]
    is_unsupported = F.col("schema_id").isin(
        [schema.schema_id for schema in schemas.values() if not schema.is_flat]
    )
    # Deduplicate the writer and latest schema ids, so most messages are decoded only once.
    attempts = (
        messages.filter(is_framed("msg_value"))
        .withColumn("schema_id", frame_schema_id("msg_value"))
        .withColumn(
            "read_as", F.explode(F.array_distinct(F.array("schema_id", latest_id)))
        )
    )
    is_writer_schema = F.col("read_as") == F.col("schema_id")
    is_latest_schema = F.col("read_as") == latest_id
    usage = (
        avro.with_validity(attempts, F.col("read_as"), flat_schemas)
        .groupBy(
            month_start(timestamp_to_date("msg_time")).alias("msg_month"), "schema_id"
        )
        .agg(
            F.count_if(is_writer_schema).alias("messages"),
            F.count_if(is_writer_schema & F.col("valid")).alias("readable_as_written"),
            F.count_if(is_latest_schema & F.col("valid")).alias("readable_as_latest"),
        )
    )
    schema_ids = F.lit(list(schemas)).cast("array<bigint>")
    subjects = F.map_from_arrays(
        schema_ids, F.lit([schema.subject for schema in schemas.values()])
    )
    versions = F.map_from_arrays(
        schema_ids, F.lit([schema.version for schema in schemas.values()])
    )
    return label_months(usage, "msg_month").select(
        "msg_month",
        "schema_id",
        F.try_element_at(subjects, "schema_id").alias("subject"),
        F.try_element_at(versions, "schema_id").alias("schema_version"),
        "messages",
        F.when(~is_unsupported, F.col("readable_as_written")).alias(
            "readable_as_written"
        ),
        "readable_as_latest",
    )


def _get_schemas_in_use(
    messages: DataFrame, registry: Registry
) -> dict[int, RecordSchema]:
    """Return schemas by id, pruning large registries to the latest and in-use schemas to limit decoder size."""
    schemas = {schema.schema_id: schema for schema in registry.schemas}
    if len(schemas) <= _SCHEMA_PRUNING_THRESHOLD:
        return schemas
    used_ids = (
        messages.filter(has_any_schema_id("msg_value", schemas))
        .select(frame_schema_id("msg_value"))
        .distinct()
    )
    required_ids = {
        registry.latest(registry.value_subject).schema_id,
        *(row[0] for row in used_ids.collect()),
    }
    return {schema_id: schemas[schema_id] for schema_id in required_ids}


def find_key_mismatches(messages: DataFrame, registry: Registry) -> DataFrame:
    """Find decodable logins whose key is missing, fails to decode or does not match the value's country."""
    mismatch_reason = (
        F.when(F.col("key_reason") == "missing", "missing_key")
        .when(F.col("key_reason").isNotNull(), "bad_key")
        .when(F.col("key_country") != F.col("country"), "different_country")
    )
    return (
        avro_logins.decode_messages(messages, registry)
        .filter(F.col("reason").isNull() & mismatch_reason.isNotNull())
        .select(
            *POSITION_COLUMNS,
            mismatch_reason.alias("problem"),
            "key_country",
            F.col("country").alias("value_country"),
        )
    )


def find_first_decode_failures(messages: DataFrame, registry: Registry) -> DataFrame:
    """Find the first undecodable value in each partition, where a fail-fast consumer would stop.

    The first pass decodes values to find these offsets. The second reads only partitions and
    offsets to count the passed and blocked messages.
    """
    decode_failed = F.col("reason").isNotNull()
    first_failures = (
        avro_logins.decode_values(messages, registry, latest_only=True)
        .groupBy("partition_id")
        .agg(
            F.min(F.when(decode_failed, F.col("msg_offset"))).alias("first_bad_offset"),
            F.count_if(decode_failed).alias("unreadable"),
        )
    )
    blocked_count = F.count_if(F.col("msg_offset") >= F.col("first_bad_offset"))
    return (
        messages.select(*POSITION_COLUMNS)
        .join(broadcast_if_small(first_failures), "partition_id")
        .groupBy("partition_id", "first_bad_offset")
        .agg(
            (F.count("*") - blocked_count).alias("passed"),
            blocked_count.alias("blocked"),
            F.max("unreadable").alias("unreadable"),
        )
    )


def compute_topic_overlap(
    avro_messages: DataFrame, json_messages: DataFrame, registry: Registry
) -> DataFrame:
    """Count distinct logins per month found in both topics, only the Avro topic or only the JSON topic."""
    login_keys = ["user_id", "epoch_seconds", "browser_info"]
    avro_records = filter_valid(
        avro_logins.decode_values(avro_messages, registry)
    ).select(*login_keys)
    json_records = filter_valid(json_logins.to_records(json_messages)).select(
        *login_keys
    )
    in_avro = F.col("in_avro")
    in_json = F.col("in_json")
    return label_months(
        avro_records.withColumn("is_avro", F.lit(True))
        .union(json_records.withColumn("is_avro", F.lit(False)))
        .filter(is_valid_epoch("epoch_seconds"))
        .groupBy(*login_keys)
        .agg(
            F.bool_or("is_avro").alias("in_avro"),
            F.bool_or(~F.col("is_avro")).alias("in_json"),
        )
        .groupBy(login_month(epoch_to_date("epoch_seconds")))
        .agg(
            F.count_if(in_avro & in_json).alias("in_both"),
            F.count_if(~in_json).alias("avro_only"),
            F.count_if(~in_avro).alias("json_only"),
        )
    )
