"""Assign topic partitions and offsets to new messages as a broker would, and resume reading from offsets."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally import storage
from gatetally.operators.skew import broadcast_if_small

_MAX_FILTER_TERMS = 64


def assign_partition(num_partitions: int) -> Column:
    """Hash-partition messages by key, falling back to the value when the key is NULL."""
    return F.pmod(F.xxhash64(F.coalesce("msg_key", "msg_value")), F.lit(num_partitions))


def get_next_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset``: its highest offset plus one."""
    return messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def filter_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``next_offset``. Partitions without one are kept in full.

    A small set of offsets becomes a pushdown filter, so the scan can skip consumed messages. Larger sets are joined.
    """
    valid_offsets = start_offsets.select("partition_id", "next_offset").dropna()
    offset_rows = valid_offsets.take(_MAX_FILTER_TERMS + 1)
    partition = F.col("partition_id")
    offset = F.col("msg_offset")
    if len(offset_rows) > _MAX_FILTER_TERMS:
        joined = messages.join(
            broadcast_if_small(valid_offsets), "partition_id", "left"
        )
        return joined.filter(offset >= F.coalesce("next_offset", offset)).select(
            messages.columns
        )
    predicates = [
        (partition != row.partition_id) | (offset >= row.next_offset)
        for row in offset_rows
    ]
    return messages.filter(reduce(operator.and_, predicates, F.lit(True)))


def assign_offsets_by_task(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Use the Spark partition id as the topic partition and assign offsets continuing from ``start_offsets``."""
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    numbered = messages.withColumns(
        {"partition_id": F.spark_partition_id().cast("bigint"), "msg_offset": row_index}
    )
    return numbered.join(
        broadcast_if_small(start_offsets), "partition_id", "left"
    ).withColumn(
        "msg_offset", F.col("msg_offset") + F.coalesce("next_offset", F.lit(0))
    )


def assign_offsets(
    messages: DataFrame, start_offsets: DataFrame, staging_dir: str
) -> DataFrame:
    """Add a sequential ``msg_offset`` per ``partition_id``, continuing from ``start_offsets`` or from 0.

    One country can account for a third of a topic, so a partition must not be numbered in a single task.
    The messages are instead written under ``staging_dir``, with each file sorted by partition. This keeps
    row positions stable across retries, and each offset is then the row index plus a shift per file and
    partition. Only those shifts are computed with a window.
    """
    staged = storage.materialize(
        messages.sortWithinPartitions("partition_id"), staging_dir
    ).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    ranges = staged.groupBy("partition_id", "_file").agg(
        F.min("_row").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("partition_id").orderBy("_file")
    ) - F.col("size")
    shift = F.coalesce("next_offset", F.lit(0)) + preceding_count - F.col("first")
    shifts = ranges.join(start_offsets, "partition_id", "left").select(
        "partition_id", "_file", shift.alias("_shift")
    )
    return staged.join(broadcast_if_small(shifts), ["partition_id", "_file"]).select(
        *messages.columns, (F.col("_row") + F.col("_shift")).alias("msg_offset")
    )
