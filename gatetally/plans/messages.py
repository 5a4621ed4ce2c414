"""Publishing, decoding, converting and archiving messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import endpoints, publishing
from gatetally.functions.text import decode_utf8
from gatetally.functions.times import epoch_to_date, month_label
from gatetally.operators import avro, avro_logins, deliveries, json_logins
from gatetally.operators.behaviour import with_last_known_country
from gatetally.operators.logins import LOGIN_FIELDS, drop_decoded_bytes, rejected
from gatetally.operators.skew import broadcast_if_small
from gatetally.operators.topic_health import get_committed_offsets
from gatetally.plans.workspace import Workspace
from gatetally.sources.registry import read_registry
from gatetally.sources.tables import (
    MESSAGES_SCHEMA,
    POSITION_COLUMNS,
    read_table,
    table_path,
)
from gatetally.sources.topics import stream_topic
from gatetally.streaming import relays
from gatetally.streaming.monthly import OFFSETS_SCHEMA, QUARANTINE_SCHEMA


def publish_avro_logins(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Publish the login records as framed Avro keyed by country, and return the topic's messages.

    Rerunning after a failure completes the publish. Rerunning after a success publishes the records
    again, unless both runs use the same ``batch`` ID.
    """
    workspace = Workspace(spark, work_dir)
    registry = read_registry(spark, data_dir)
    topic = workspace.topic("logins")
    logins = read_table(spark, data_dir, "login_events")
    publishing.publish_avro(
        logins,
        registry,
        topic,
        workspace.table("quarantine"),
        batch or topic.next_batch(),
    )
    return topic.read().select(*POSITION_COLUMNS, _hex("key"), _hex("value"))


def publish_json_logins(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Publish the login records as unkeyed JSON, and return the topic's payloads and their parsed fields.

    Reruns behave as in ``publish_avro_logins``.
    """
    workspace = Workspace(spark, work_dir)
    topic = workspace.topic("logins_json")
    logins = read_table(spark, data_dir, "login_events")
    publishing.publish_json(
        logins, topic, workspace.table("quarantine"), batch or topic.next_batch()
    )
    return _extract_json_payloads(topic.read()).drop(*POSITION_COLUMNS)


def confirm_broker_deliveries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish the login records as Avro, read them back, and report each failed send with its cause.

    ``topic`` is the target broker topic. Defaults to a Parquet topic in the work directory.
    """
    workspace = Workspace(spark, work_dir)
    logins = read_table(spark, data_dir, "login_events")
    target = endpoints.open_topic(spark, topic) if topic else workspace.topic("logins")
    return workspace.table("outcomes").append(
        publishing.publish_and_report(logins, read_registry(spark, data_dir), target)
    )


def resend_undelivered_logins(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish logins missing from the Avro topic to a retry topic, and return its keys and values as hex.

    Each delivery report is queued once, so a rerun sends only newly undelivered logins.
    """
    workspace = Workspace(spark, work_dir)
    registry = read_registry(spark, data_dir)
    reports = read_table(spark, data_dir, "delivery_reports")
    messages = read_table(spark, data_dir, "avro_topic")
    undelivered = deliveries.find_sends_to_retry(reports, messages)
    queue = workspace.table("queue", undelivered.schema)
    topic = workspace.topic("retries")
    queue.append(undelivered.join(queue.read(), "report_id", "anti"))

    def resend_batch(batch_df: DataFrame, batch_id: str) -> None:
        publishing.resend(
            batch_df, registry, topic, workspace.table("quarantine"), batch_id
        )

    workspace.run.each_batch(queue.stream(), resend_batch)
    return topic.read().select(_hex("key"), _hex("value"))


def migrate_json_to_avro(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Backfill a keyed Avro topic from the JSON topic, and return the Avro messages.

    ``topic`` is the target broker topic. Defaults to a Parquet topic in the work directory.
    """
    workspace = Workspace(spark, work_dir)
    target = endpoints.open_topic(spark, topic) if topic else workspace.topic("logins")
    messages = stream_topic(spark, data_dir, "json_topic")
    quarantine = workspace.table("quarantine", QUARANTINE_SCHEMA)
    relays.migrate_to_avro(
        messages, read_registry(spark, data_dir), target, quarantine, workspace.run
    )
    return target.read().select(*POSITION_COLUMNS, _hex("key"), _hex("value"))


def bridge_avro_to_json(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Stream the Avro topic into a JSON topic for legacy consumers, and return the JSON payloads.

    ``topic`` is the target broker topic. Defaults to a Parquet topic in the work directory.
    """
    workspace = Workspace(spark, work_dir)
    target = (
        endpoints.open_topic(spark, topic) if topic else workspace.topic("logins_json")
    )
    messages = stream_topic(spark, data_dir, "avro_topic")
    quarantine = workspace.table("quarantine", QUARANTINE_SCHEMA)
    relays.bridge_to_json(
        messages, read_registry(spark, data_dir), target, quarantine, workspace.run
    )
    return _extract_json_payloads(target.read())


def repair_avro_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream mixed-version Avro into a new topic with the latest schema, matching keys and timestamps in seconds."""
    workspace = Workspace(spark, work_dir)
    target = workspace.topic("logins")
    time_repairs = workspace.table("retimed", relays.TIME_REPAIRS_SCHEMA)
    messages = stream_topic(spark, data_dir, "avro_topic")
    quarantine = workspace.table("quarantine", QUARANTINE_SCHEMA)
    relays.repair_avro_logins(
        messages,
        read_registry(spark, data_dir),
        target,
        quarantine,
        time_repairs,
        workspace.run,
    )
    repaired = target.read().select(*POSITION_COLUMNS, _hex("key"), _hex("value"))
    return repaired.join(
        broadcast_if_small(time_repairs.read()), POSITION_COLUMNS, "left"
    ).fillna(False)


def consume_from_broker_group(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    group: str = "monthly_counter",
    topic: str | None = None,
) -> DataFrame:
    """Render keyed logins starting at a consumer group's committed offsets, and save the new offsets.

    ``topic`` is the source broker topic; messages before the committed offsets are not fetched from it.
    Defaults to the Avro topic in the data directory.
    """
    workspace = Workspace(spark, work_dir)
    registry = read_registry(spark, data_dir)
    source = endpoints.open_topic(spark, topic or table_path(data_dir, "avro_topic"))
    commits = read_table(spark, data_dir, "offset_commits").filter(
        F.col("consumer_group") == group
    )
    logins = workspace.table("logins", relays.RENDERED_LOGINS_SCHEMA)
    offsets = workspace.keyed_table("positions", OFFSETS_SCHEMA, "partition_id")
    relays.render_backlog(
        source, registry, get_committed_offsets(commits), logins, offsets, workspace.run
    )
    return logins.read()


def infer_json_countries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich the JSON logins with each user's last known country from the Avro topic, and store them."""
    json_df = json_logins.to_records(read_table(spark, data_dir, "json_topic"))
    avro_df = avro_logins.decode_values(
        read_table(spark, data_dir, "avro_topic"), read_registry(spark, data_dir)
    )
    logins = with_last_known_country(
        json_df.select(*POSITION_COLUMNS, "user_id", "epoch_seconds").dropna(), avro_df
    )
    return Workspace(spark, work_dir).table("logins").replace(logins)


def consume_keyed_logins(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the keyed topic, decode keys and values by schema ID, and render the logins as text."""
    workspace = Workspace(spark, work_dir)
    messages = stream_topic(spark, data_dir, "avro_topic")
    relays.render_logins(
        messages,
        read_registry(spark, data_dir),
        workspace.path("logins"),
        workspace.run,
    )
    return spark.read.schema(relays.RENDERED_LOGINS_SCHEMA).parquet(
        workspace.path("logins")
    )


def stream_distinct_logins(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the Avro topic into a table of deduplicated logins."""
    workspace = Workspace(spark, work_dir)
    logins = workspace.table("logins", relays.DISTINCT_LOGINS_SCHEMA)
    relays.deduplicate_logins(
        stream_topic(spark, data_dir, "avro_topic"),
        read_registry(spark, data_dir),
        logins,
        workspace.run,
    )
    return logins.read()


def archive_avro_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the Avro topic into a raw archive partitioned by month, and return a manifest of the archive."""
    workspace = Workspace(spark, work_dir)
    relays.archive(
        stream_topic(spark, data_dir, "avro_topic"),
        workspace.path("archive"),
        workspace.run,
    )
    archive = spark.read.schema(f"{MESSAGES_SCHEMA}, msg_month string").parquet(
        workspace.path("archive")
    )
    sizes = [
        F.sum(F.coalesce(F.length(f"msg_{part}"), F.lit(0))).alias(f"{part}_bytes")
        for part in ("key", "value")
    ]
    return archive.groupBy("msg_month", "partition_id").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        *sizes,
    )


def unframe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each Avro message into its wire-format header and body."""
    unframed = avro.parse_frame(read_table(spark, data_dir, "avro_topic"))
    return unframed.select(
        *POSITION_COLUMNS,
        "frame_status",
        "magic",
        "schema_id",
        F.hex("body").alias("body_hex"),
    )


def decode_avro_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the Avro topic, across all schema versions, into a typed table partitioned by outcome and month.

    A single pass writes both the ``outcome=decoded/month=...`` and ``outcome=quarantined`` partitions.
    """
    decoded = avro_logins.decode_values(
        read_table(spark, data_dir, "avro_topic"), read_registry(spark, data_dir)
    )
    columns = [*POSITION_COLUMNS, "schema_version", *LOGIN_FIELDS]
    partition_columns = ["outcome", "month"]
    outcomes = drop_decoded_bytes(decoded).select(
        *columns,
        "reason",
        "msg_value",
        F.when(F.col("reason").isNull(), "decoded")
        .otherwise("quarantined")
        .alias("outcome"),
        month_label(epoch_to_date("epoch_seconds")).alias("month"),
    )
    # Late logins spread every month across all tasks. Rebalance to avoid one small file per task per month.
    table = Workspace(spark, work_dir).table("logins", outcomes.schema)
    stored = table.replace(
        outcomes.hint("rebalance", *partition_columns), partition_by=partition_columns
    )
    return stored.filter(F.col("outcome") == "decoded").select(*columns, "month")


def decode_json_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the JSON topic into a flat table with date and month, keeping a row even for malformed messages."""
    logins = json_logins.decode_values(
        read_table(spark, data_dir, "json_topic")
    ).select(
        *POSITION_COLUMNS,
        *json_logins.FIELD_TO_COLUMN.values(),
        "login_date",
        month_label("login_date").alias("month"),
    )
    return Workspace(spark, work_dir).table("logins").replace(logins)


def avro_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream every invalid Avro message to a dead-letter table, with its rejection reason and raw bytes."""
    workspace = Workspace(spark, work_dir)
    messages = stream_topic(spark, data_dir, "avro_topic")
    relays.route_dead_letters(
        messages,
        read_registry(spark, data_dir),
        workspace.path("dead_letters"),
        workspace.run,
    )
    dead_letters = spark.read.schema(f"{MESSAGES_SCHEMA}, reason string").parquet(
        workspace.path("dead_letters")
    )
    return dead_letters.select(*POSITION_COLUMNS, "reason", _hex("value"))


def json_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write JSON messages without a valid login date to a dead-letter table, with their rejection reason."""
    messages = read_table(spark, data_dir, "json_topic")
    dead_letters = rejected(json_logins.decode_values(messages)).select(
        *messages.columns, "reason"
    )
    return (
        Workspace(spark, work_dir)
        .table("dead_letters")
        .replace(dead_letters)
        .select(*POSITION_COLUMNS, "reason", _hex("value"))
    )


def _hex(part: str) -> Column:
    return F.hex(f"msg_{part}").alias(f"{part}_hex")


def _extract_json_payloads(messages: DataFrame) -> DataFrame:
    payload = decode_utf8("msg_value").alias("payload")
    return json_logins.decode_values(messages).select(
        *POSITION_COLUMNS, payload, *json_logins.FIELD_TO_COLUMN.values()
    )
