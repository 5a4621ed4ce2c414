"""Skew-resistant lag: pair each row with the previous one without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_bits: Sequence[int] = (16, 32, 48),
) -> DataFrame:
    """Add the previous row's values within each key as ``previous_<column>``, dropping each key's first row.

    ``order_by`` must be unique within a key and start with an integer column. The lag is first computed
    within blocks of ``2 ** block_bits[0]`` values of that column. Only the first and last rows of each
    block pass to the next, wider blocks, and finally to a window over the whole key. With the default
    block sizes no window spans more than 2 ** 17 distinct values, regardless of key skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    block_ids = [
        F.shiftright(F.col(order_by[0]).cast("bigint"), bits) for bits in block_bits
    ]
    is_block_start = F.col(f"previous_{order_by[0]}").isNull()

    remaining = df.withColumn("_unpaired", F.lit(True))
    pairs = []
    for partition_keys in [*([*keys, block_id] for block_id in block_ids), keys]:
        window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        lagged = remaining.select(
            "*",
            *(
                F.lag(name).over(window).alias(f"previous_{name}")
                for name in value_columns
            ),
            F.lead(order_by[0]).over(window).isNull().alias("_closes_block"),
        )
        pairs.append(
            lagged.filter(F.col("_unpaired") & ~is_block_start).drop(
                "_unpaired", "_closes_block"
            )
        )
        boundary_rows = lagged.filter(is_block_start | F.col("_closes_block"))
        remaining = boundary_rows.select(*df.columns, is_block_start.alias("_unpaired"))
    return reduce(DataFrame.union, pairs)
