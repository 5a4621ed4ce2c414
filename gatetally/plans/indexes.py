"""Plans that query, audit, rebuild and backfill the result indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import indexing
from gatetally.endpoints import open_store
from gatetally.operators import avro_logins, counts, documents
from gatetally.operators.logins import filter_valid_times, with_time_columns
from gatetally.plans.workspace import Workspace
from gatetally.sources.registry import read_registry
from gatetally.sources.tables import read_table, stream_table
from gatetally.streaming import accounts

# Default query for ``adhoc_result_sql``.
INDEX_AGAINST_RECORDS = """
SELECT month, results.total_logins AS indexed_logins, recorded.logins AS recorded_logins, recorded.users
FROM {results} AS results
LEFT JOIN (
    SELECT month, count(*) AS logins, count(DISTINCT user_id) AS users FROM {logins} GROUP BY month
) AS recorded USING (month)
WHERE month IS NOT NULL
ORDER BY month
"""


def monthly_chart_series(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Return a bar chart series of totals for the earliest months in the monthly index."""
    return documents.chart_series(
        _read_index(spark, data_dir, documents.MONTHLY_INDEX), months
    )


def current_index_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the latest version of each document in the write log as a compacted snapshot."""
    latest_df = documents.get_latest_documents(
        read_table(spark, data_dir, "index_docs")
    )
    return (
        Workspace(spark, work_dir)
        .table("snapshot")
        .replace(latest_df.drop("doc_source", "user_id"))
    )


def adhoc_result_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    results: str = "monthly_results",
    logins: str = "login_records",
) -> DataFrame:
    """Run an ad hoc SQL ``statement`` over the current monthly documents and the login records.

    ``results`` and ``logins`` set their table names; the login table includes derived time columns.
    The default query compares each month's indexed total with its source login and user counts.
    """
    monthly_df = _read_index(spark, data_dir, documents.MONTHLY_INDEX)
    tables = {
        results: monthly_df.select("doc_id", "month", "total_logins", "written_at"),
        logins: with_time_columns(read_table(spark, data_dir, "login_events")),
    }
    return counts.query(
        tables,
        statement or INDEX_AGAINST_RECORDS.format(results=results, logins=logins),
    )


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the indexed monthly totals against counts recomputed from the Avro topic."""
    logins_df = avro_logins.decode_values(
        read_table(spark, data_dir, "avro_topic"), read_registry(spark, data_dir)
    )
    return documents.drift(
        _read_index(spark, data_dir, documents.MONTHLY_INDEX),
        counts.count_per_month(filter_valid_times(logins_df)),
    )


def index_total_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes that decreased a running total, indicating lost state or two jobs writing to one index."""
    return documents.find_decreased_totals(read_table(spark, data_dir, "index_docs"))


def rebuild_monthly_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recompute monthly counts and ranks from the full JSON topic and overwrite the index at ``target``."""
    store = open_store(spark, target or Workspace(spark, None).path("index"))
    indexing.rebuild_from_json(read_table(spark, data_dir, "json_topic"), store)
    return store.read()


def bulk_overwrite_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Smoke-test writes to the store at ``target``, then overwrite it with all login records.

    ``target`` is a Parquet path or a search index URL. Index credentials come from the environment.
    """
    store = open_store(spark, target or Workspace(spark, None).path("index"))
    indexing.smoke_test_store(spark, store)
    store.replace(read_table(spark, data_dir, "login_events"))
    return store.read()


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_month: str = "2022-12",
    last_month: str = "2023-06",
) -> DataFrame:
    """Backfill a range of months in the monthly index from the login records, leaving other months unchanged."""
    index = Workspace(spark, work_dir).keyed_table(
        "index", indexing.MONTHLY_DOCUMENT_SCHEMA, "doc_id"
    )
    index.load(_read_index(spark, data_dir, documents.MONTHLY_INDEX))
    indexing.backfill(
        read_table(spark, data_dir, "login_events"), index, first_month, last_month
    )
    is_backfilled = F.col("doc_id").between(first_month, last_month).alias("recounted")
    return index.read().select("doc_id", "total_logins", is_backfilled)


def user_monthly_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert streaming totals per user and month into the existing index, and report each document's state."""
    workspace = Workspace(spark, work_dir)
    index = workspace.keyed_table("index", accounts.USER_MONTHS_SCHEMA, "doc_id")
    existing_df = _read_index(spark, data_dir, documents.USER_MONTHLY_INDEX).withColumn(
        "counted", F.lit(False)
    )
    existing_ids_df = index.load(existing_df).select(
        "doc_id", F.lit(True).alias("existed")
    )
    accounts.count_per_user_and_month(
        stream_table(spark, data_dir, "login_events"), index, workspace.run
    )

    doc_state = (
        F.when(~F.col("counted"), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    return (
        index.read()
        .join(existing_ids_df, "doc_id", "left")
        .select("doc_id", "total_logins", doc_state.alias("doc_state"))
    )


def _read_index(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return documents.get_latest_documents(
        read_table(spark, data_dir, "index_docs"), name
    )
