"""Streaming plans for monthly login counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import endpoints, publishing
from gatetally.operators.documents import chart_series
from gatetally.operators.topic_health import get_committed_offsets
from gatetally.plans.workspace import Workspace
from gatetally.sources.registry import read_registry
from gatetally.sources.tables import read_table, stream_table, table_path
from gatetally.sources.topics import stream_topic
from gatetally.streaming import monthly
from gatetally.streaming.runs import StreamRun


def avro_monthly_logins(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the Avro topic into an index with one running login total per month.

    All values are decoded with the latest schema as of startup. Messages that cannot be decoded or
    assigned to a month are quarantined with their partition and offset.
    """
    workspace = Workspace(spark, work_dir)
    index = workspace.keyed_table("index", monthly.MONTHLY_TOTALS_SCHEMA, "month")
    quarantine = workspace.table("quarantine", monthly.QUARANTINE_SCHEMA)
    messages_df = stream_topic(spark, data_dir, "avro_topic")
    registry = read_registry(spark, data_dir)
    monthly.count_avro(
        messages_df, registry, index, quarantine, workspace.run, latest_only=True
    )
    return index.read()


def json_monthly_logins(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the JSON topic into an index of running totals, keyed by the month as written in the payload."""
    workspace = Workspace(spark, work_dir)
    index = workspace.keyed_table("index", monthly.MONTHLY_TOTALS_SCHEMA, "month")
    rejects = workspace.table("rejects", monthly.MONTHLY_TOTALS_SCHEMA)
    monthly.count_json(
        stream_topic(spark, data_dir, "json_topic"), index, rejects, workspace.run
    )
    return index.read()


def unified_monthly_logins(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream both topics into one monthly index with per-topic and combined totals."""
    workspace = Workspace(spark, work_dir)
    index = workspace.keyed_table("index", monthly.TOTALS_BY_TOPIC_SCHEMA, "month")
    monthly.count_both_topics(
        stream_topic(spark, data_dir, "avro_topic"),
        stream_topic(spark, data_dir, "json_topic"),
        read_registry(spark, data_dir),
        index,
        workspace.table("quarantine", monthly.QUARANTINE_SCHEMA),
        workspace.run,
    )
    return index.read()


def live_broker_to_search_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str | None = None,
    registry: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Count Avro logins per month using a configurable broker, schema registry and search index.

    ``topic``, ``registry`` and ``index`` are locations as documented in ``gatetally.endpoints``,
    with TLS options in the URL and credentials in the environment. Omitted locations fall back to
    Parquet: the topic and schemas in the data directory, and an index in the work directory.
    """
    workspace = Workspace(spark, work_dir)
    source = endpoints.open_topic(spark, topic or table_path(data_dir, "avro_topic"))
    schemas = endpoints.open_registry(
        spark, registry or table_path(data_dir, "schema_versions"), source.name
    )
    sink = endpoints.open_store(
        spark,
        index or workspace.path("index"),
        monthly.MONTHLY_TOTALS_SCHEMA,
        ["month"],
    )
    monthly.count_avro(
        source.stream(),
        schemas,
        sink,
        workspace.table("quarantine", monthly.QUARANTINE_SCHEMA),
        workspace.run,
    )
    return sink.read().select("month", "total_logins")


def logins_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the login records as Avro, run a streaming count on the topic and return the chart series."""
    workspace = Workspace(spark, work_dir)
    registry = read_registry(spark, data_dir)
    topic = workspace.topic("logins")
    index = workspace.keyed_table("index", monthly.MONTHLY_TOTALS_SCHEMA, "month")

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Skip confirmation: the downstream count decodes every value and quarantines failures.
        publishing.publish_avro(
            batch_df,
            registry,
            topic,
            workspace.table("unpublished"),
            batch_id,
            confirm=False,
        )

    publisher = StreamRun(workspace.path("publisher_checkpoint"), until_caught_up=True)
    publisher.each_batch(stream_table(spark, data_dir, "login_events"), publish_batch)
    monthly.count_avro(
        topic.stream(),
        registry,
        index,
        workspace.table("uncounted", monthly.QUARANTINE_SCHEMA),
        workspace.run,
    )
    return chart_series(index.read(), months=None).select(
        "month", "total_logins", "bar_no"
    )


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    group: str = "monthly_counter",
    topic: str | None = None,
) -> DataFrame:
    """Resume from a consumer group's committed offsets and count the unconsumed logins per month.

    If ``topic`` is given, read that broker topic instead of the one in the data directory.
    """
    workspace = Workspace(spark, work_dir)
    totals = workspace.keyed_table("backlog", monthly.BACKLOG_TOTALS_SCHEMA, "month")
    commits_df = read_table(spark, data_dir, "offset_commits").filter(
        F.col("consumer_group") == group
    )
    monthly.count_backlog(
        endpoints.open_topic(spark, topic or table_path(data_dir, "avro_topic")),
        read_registry(spark, data_dir),
        get_committed_offsets(commits_df),
        totals,
        workspace.keyed_table("positions", monthly.OFFSETS_SCHEMA, "partition_id"),
        workspace.run,
    )
    return totals.read()


def busiest_months(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a streaming ranking of all months by login count."""
    workspace = Workspace(spark, work_dir)
    ranking = workspace.table("ranking", monthly.RANKING_SCHEMA)
    monthly.rank_months(
        stream_table(spark, data_dir, "login_events"), ranking, workspace.run
    )
    return ranking.read()


def stream_monthly_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay logins by quarter and log the emitted monthly totals, including updates from late data."""
    workspace = Workspace(spark, work_dir)
    update_log = workspace.table("updates", monthly.UPDATE_LOG_SCHEMA)
    monthly.replay_by_quarter(
        stream_table(spark, data_dir, "login_events"),
        update_log,
        workspace.run.checkpoint,
    )
    return (
        update_log.read()
        .groupBy("batch_start", "month")
        .agg(F.max("total_logins").alias("total_logins"))
    )
