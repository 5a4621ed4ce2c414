"""Helpers for size-limited collects and broadcasts, shuffle partition sizing and salted joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT_BUCKET = 100_000
ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_CORE = 10_000
_MAX_SALT_BUCKETS = 10_000
_MAX_HOT_KEYS = 10_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def broadcast_if_small(lookup: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast if it has at most ``limit`` rows. Assumes narrow rows.

    A larger table is returned unchanged and falls back to a shuffle join.
    """
    arrow_table = lookup.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return lookup
    return F.broadcast(lookup.sparkSession.createDataFrame(arrow_table, lookup.schema))


def estimate_num_partitions(df: DataFrame) -> int:
    """Count ``df`` and return the number of shuffle partitions needed for about ``ROWS_PER_TASK`` rows each.

    Spark coalesces small shuffle partitions but does not split large ones for aggregates or windows, so
    with the session's fixed partition count, per-task sorts and hash tables grow with the input. Smaller
    inputs are still distributed across the available cores.
    """
    num_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(num_cores, num_rows // _MIN_ROWS_PER_CORE),
        math.ceil(num_rows / ROWS_PER_TASK),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    weight: str,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    ``weight`` names the ``lookup`` column holding the expected row count for each key. Only the hot
    key list is broadcast, and only those keys' lookup rows are replicated. A hot key cut from the list
    holds under 1/10,000 of the rows and is joined without salting. ``lookup`` is evaluated more than
    once, so it should be cheap to compute. ``how`` is ``"inner"`` or ``"left"``.
    """
    join_keys = list(join_keys)
    hot_key_buckets = F.least(
        F.ceil(F.col(weight) / rows_per_slice), F.lit(_MAX_SALT_BUCKETS)
    )
    hot_keys = lookup.filter(F.col(weight) > rows_per_slice).select(
        *join_keys, hot_key_buckets.alias("_slices")
    )
    if not hot_keys.count():
        return df.join(lookup, join_keys, how)

    # Break ties on the join keys so both sides of the join see the same hot keys.
    top_keys = F.broadcast(
        hot_keys.distinct().orderBy(F.desc("_slices"), *join_keys).limit(_MAX_HOT_KEYS)
    )
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted_df = df.join(top_keys, join_keys, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(*df.columns), num_buckets)
    )
    salted_lookup = lookup.join(top_keys, join_keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(salted_lookup.drop("_slices"), [*join_keys, "_slice"], how)
        .drop("_slice")
    )
