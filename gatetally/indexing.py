"""Batch jobs that check, rebuild and repair result indexes."""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.endpoints import Store
from gatetally.operators import counts, json_logins
from gatetally.operators.logins import filter_valid_times
from gatetally.sinks.console import preview
from gatetally.sinks.tables import KeyedTable
from gatetally.sources.tables import from_rows

MONTHLY_DOCUMENT_SCHEMA = "doc_id string, month string, total_logins bigint"

# Dummy records, used only to verify that a store accepts writes.
SMOKE_TEST_ROWS = [
    ("Imani", 41),
    ("Joon", 28),
    ("Katya", 36),
    ("Lior", 52),
    ("Mateo", 23),
]


def smoke_test_store(spark: SparkSession, store: Store) -> None:
    """Print a small sample DataFrame and overwrite ``store`` with it."""
    sample_df = from_rows(spark, SMOKE_TEST_ROWS, ["name", "age"])
    preview(sample_df)
    store.replace(sample_df)


def rebuild_from_json(
    messages: DataFrame, store: Store, view_name: str = "monthly_login_counts"
) -> None:
    """Recompute ranked monthly totals from an entire JSON topic and overwrite ``store`` with them.

    Messages without a month are counted under NULL. The result is also registered as the temp view ``view_name``.
    """
    totals = counts.count_per_month(json_logins.decode_values(messages))
    ranked = counts.rank_months(totals, "month_rank", counts.order_by_month())
    store.replace(counts.rank_months(ranked, "busiest_rank", counts.order_by_total()))
    store.read().createOrReplaceTempView(view_name)


def backfill(
    logins: DataFrame, index: KeyedTable, start_month: str, end_month: str
) -> None:
    """Recompute and upsert totals from ``start_month`` to ``end_month`` (``yyyy-MM``, inclusive).

    Other months are unchanged. Documents in the range with no matching logins are deleted in the same
    write. The range filter uses raw ``epoch_seconds``, so predicate pushdown skips files for other months.
    """
    start, end = (
        datetime.strptime(month, "%Y-%m") for month in (start_month, end_month)
    )
    last_day = calendar.monthrange(end.year, end.month)[1]
    bounds = calendar.timegm(start.timetuple()), calendar.timegm(
        (end.year, end.month, last_day, 23, 59, 59)
    )
    totals = counts.count_per_month(
        filter_valid_times(logins.filter(F.col("epoch_seconds").between(*bounds)))
    )
    existing_ids = index.read(
        lambda df: df.filter(F.col("doc_id").between(start_month, end_month))
    ).select("doc_id")
    changes = totals.withColumn("doc_id", F.col("month")).join(
        existing_ids, "doc_id", "full"
    )
    index.upsert(changes, deleted=F.col("month").isNull())
