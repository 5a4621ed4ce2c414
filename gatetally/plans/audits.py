"""Audits of topics, consumers and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.operators import deliveries, payload_audits, topic_health, waits
from gatetally.plans.workspace import Workspace
from gatetally.sinks.console import preview
from gatetally.sources.registry import read_registry
from gatetally.sources.tables import read_table, stream_table
from gatetally.sources.topics import stream_topic
from gatetally.storage import materialize
from gatetally.streaming import dashboards, monthly


def strict_decode_gate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Report the first undecodable offset in each partition, where a fail-fast count would stop.

    If ``enforce`` is set, first run the fail-fast count into an index in the work directory. It
    raises on an undecodable value, and the batch containing that value writes nothing.
    """
    registry = read_registry(spark, data_dir)
    if enforce:
        workspace = Workspace(spark, work_dir)
        index = workspace.keyed_table("index", monthly.MONTHLY_TOTALS_SCHEMA, "month")
        monthly.count_avro_strictly(
            stream_topic(spark, data_dir, "avro_topic"), registry, index, workspace.run
        )
    return payload_audits.find_first_decode_failures(
        read_table(spark, data_dir, "avro_topic"), registry
    )


def payload_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload formats found in each topic, as a check before configuring a consumer."""
    return payload_audits.summarize_payload_formats(_read_both_topics(spark, data_dir))


def topic_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Avro topic messages by key and value decode status, including failure reasons."""
    return payload_audits.count_decode_outcomes(
        read_table(spark, data_dir, "avro_topic"), read_registry(spark, data_dir)
    )


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly writer schema usage and how many messages the latest schema can decode."""
    return payload_audits.summarize_version_usage(
        read_table(spark, data_dir, "avro_topic"), read_registry(spark, data_dir)
    )


def key_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins whose message key is missing, is undecodable or does not match the value's country."""
    return payload_audits.find_key_mismatches(
        read_table(spark, data_dir, "avro_topic"), read_registry(spark, data_dir)
    )


def dual_write_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logins written to both topics or only one during the JSON-to-Avro migration."""
    avro_df = read_table(spark, data_dir, "avro_topic")
    json_df = read_table(spark, data_dir, "json_topic")
    return payload_audits.compute_topic_overlap(
        avro_df, json_df, read_registry(spark, data_dir)
    )


def preview_json_topic(
    spark: SparkSession, data_dir: str, per_partition: int = 20
) -> DataFrame:
    """Print the JSON topic's schema, then print and return the latest messages per partition."""
    messages_df = read_table(spark, data_dir, "json_topic")
    messages_df.printSchema()
    latest_df = materialize(
        topic_health.get_latest_messages(messages_df, per_partition)
    )
    preview(latest_df, latest_df.count())
    return latest_df


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in either topic, which may indicate message loss."""
    return topic_health.find_offset_gaps(_read_both_topics(spark, data_dir))


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the partition skew caused by keying on country, and report each partition's hottest key."""
    return topic_health.compute_key_skew(read_table(spark, data_dir, "avro_topic"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and partition of the Avro topic."""
    messages_df = read_table(spark, data_dir, "avro_topic")
    commits_df = read_table(spark, data_dir, "offset_commits")
    return topic_health.compute_consumer_lag(messages_df, commits_df)


def consumer_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List consumer group offset rewinds, and resolved or ongoing stalls longer than a week."""
    return topic_health.find_consumer_incidents(
        read_table(spark, data_dir, "offset_commits")
    )


def consumer_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the Avro topic's produce-to-commit latency per day and consumer group."""
    return waits.summarize_wait_times(
        read_table(spark, data_dir, "avro_topic"),
        read_table(spark, data_dir, "offset_commits"),
    )


def delivery_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count sends by outcome and error code, and store failed and undecodable sends with their raw payloads."""
    reports_df = read_table(spark, data_dir, "delivery_reports")
    problems_df = deliveries.find_problem_reports(
        reports_df, read_registry(spark, data_dir)
    )
    return deliveries.summarize_outcomes(
        reports_df, Workspace(spark, work_dir).table("problems").replace(problems_df)
    )


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store and return the sends to retry: those that failed or were later lost or overwritten."""
    reports_df = read_table(spark, data_dir, "delivery_reports")
    messages_df = read_table(spark, data_dir, "avro_topic")
    retry_df = (
        Workspace(spark, work_dir)
        .table("resend")
        .replace(deliveries.find_sends_to_retry(reports_df, messages_df))
    )
    return retry_df.withColumn("value_hex", F.hex("msg_value")).drop("msg_value")


def stream_delivery_latency(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the delivery report and message streams to track daily acknowledgement latency."""
    workspace = Workspace(spark, work_dir)
    daily_latency = workspace.keyed_table(
        "latency", dashboards.DAILY_LATENCY_SCHEMA, "msg_date"
    )
    reports_df = stream_table(spark, data_dir, "delivery_reports")
    messages_df = stream_topic(spark, data_dir, "avro_topic")
    dashboards.monitor_delivery_latency(
        reports_df, messages_df, daily_latency, workspace.run
    )
    return daily_latency.read().select(
        "msg_date", "matched", "slow", *dashboards.latency_in_milliseconds()
    )


def _read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    avro_df, json_df = (
        read_table(spark, data_dir, name).withColumn("source_table", F.lit(name))
        for name in ("avro_topic", "json_topic")
    )
    return avro_df.unionByName(json_df)
