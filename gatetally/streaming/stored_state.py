"""Streaming state stored in Parquet tables instead of Spark's state store.

Used by jobs that write several outputs from a single read of their input, or that accept arbitrarily late
events and so must retain their full history. Within a micro-batch these operations are ordinary batch
plans, with partial aggregation and adaptive joins for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.times import DAY, period_number
from gatetally.operators.skew import estimate_num_partitions
from gatetally.sinks.tables import KeyedTable, Table

_USER_BUCKETS = 1024

# About 18 months' worth of cells. A batch that touches more is joined without a scan filter.
_MAX_LISTED_CELLS = 550 * _USER_BUCKETS


def add_to_totals(
    totals: KeyedTable,
    increments: DataFrame,
    batch_key: str,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Idempotently add a batch's increments to the running totals and return the updated totals for its keys.

    Columns listed in ``greatest`` take the maximum instead of the sum. Keys must not be NULL.
    """
    metric_columns = [name for name in increments.columns if name not in totals.key]
    stored = totals.read().select(
        *totals.key, F.struct(*metric_columns).alias("_stored")
    )

    def merge_metric(name: str) -> Column:
        stored_value = F.col("_stored")[name]
        return (
            F.greatest(name, stored_value)
            if name in greatest
            else F.col(name) + F.coalesce(stored_value, F.lit(0))
        )

    merged = increments.join(stored, totals.key, "left").withColumns(
        {name: merge_metric(name) for name in metric_columns}
    )
    return totals.upsert(merged, batch_key)


def cell(day: Column) -> Column:
    """Return the cell id, a clustering key that combines ``day`` with the hash bucket of ``user_id``."""
    return day * _USER_BUCKETS + F.pmod(F.xxhash64("user_id"), F.lit(_USER_BUCKETS))


def days_between(start_seconds: Column, end_seconds: Column) -> Column:
    """Return an array of the day numbers that overlap an inclusive time range."""
    return F.sequence(
        period_number(start_seconds, DAY), period_number(end_seconds, DAY)
    )


def build_cell_filter(df: DataFrame, days: Column) -> Column:
    """Build a scan filter on ``cell`` that covers each row's user for its array of ``days``.

    Files are sorted by cell, so Parquet dictionary filtering skips row groups with no matching cells.
    """
    affected_cells = (
        df.withColumn("_day", F.explode(days)).select(cell(F.col("_day"))).distinct()
    )
    cell_ids = affected_cells.limit(_MAX_LISTED_CELLS + 1).toArrow()[0].to_pylist()
    if not 0 < len(cell_ids) <= _MAX_LISTED_CELLS:
        return F.lit(bool(cell_ids))
    return F.expr(f"cell IN ({', '.join(f'{cell_id}L' for cell_id in cell_ids)})")


def with_history(
    history: Table, logins: DataFrame, batch_key: str, reach: int, neighbours: int = 1
) -> DataFrame:
    """Append a batch to ``history`` and return all logins for the same users and ``reach``-second periods.

    ``neighbours`` is the number of adjacent periods to include on each side; 1 covers everything within
    ``reach`` of a login. History is clustered by ``cell``, so only the affected cells are read, no matter
    how late the batch is.
    """
    epoch_seconds = F.col("epoch_seconds")
    is_first_batch = not history.exists()
    logins_with_cell = logins.withColumn(
        "cell", cell(period_number(epoch_seconds, DAY))
    )
    new_logins = history.append(
        logins_with_cell.sortWithinPartitions("cell"), batch_key
    )
    if is_first_batch:
        return new_logins.drop("cell")
    if history.compaction_due():
        history.compact(_sort_by_cell)

    period = period_number(epoch_seconds, reach)
    first_period = period - neighbours
    last_period = period + neighbours
    candidates = history.read().filter(
        build_cell_filter(
            new_logins,
            days_between(first_period * reach, (last_period + 1) * reach - 1),
        )
    )
    user_periods = new_logins.select(
        "user_id", F.explode(F.sequence(first_period, last_period)).alias("_period")
    )
    # Unless the keys are small enough to broadcast, the join shuffles the history into the same partitions.
    affected_keys = user_periods.repartition(
        estimate_num_partitions(candidates), "user_id", "_period"
    ).distinct()
    return (
        candidates.withColumn("_period", period)
        .join(affected_keys, ["user_id", "_period"], "semi")
        .select(logins.columns)
    )


def _sort_by_cell(stored: DataFrame) -> DataFrame:
    sort_columns = ["cell", "epoch_seconds"]
    return stored.repartitionByRange(
        estimate_num_partitions(stored), *sort_columns
    ).sortWithinPartitions(*sort_columns)
