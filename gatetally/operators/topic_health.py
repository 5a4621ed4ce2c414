"""Topic partition health: offset gaps, key skew, latest messages and consumer lag.

Topic partitions are heavily skewed, so no operator here sorts or ranks a whole partition in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.text import decode_utf8
from gatetally.functions.times import DAY, to_epoch_seconds
from gatetally.operators.neighbours import with_previous
from gatetally.operators.skew import broadcast_if_small
from gatetally.sources.tables import POSITION_COLUMNS
from gatetally.storage import materialize

_OFFSET_BLOCK_BITS = 20


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages per ``source_table`` and partition."""
    keys = ["source_table", "partition_id"]
    pairs = with_previous(
        messages.select(*keys, "msg_offset", "msg_time"), keys, ["msg_offset"]
    )
    first_missing = F.col("previous_msg_offset") + 1
    current_offset = F.col("msg_offset")
    return pairs.filter(first_missing < current_offset).select(
        *keys,
        first_missing.alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - first_missing).alias("missing_offsets"),
        F.col("previous_msg_time").alias("time_before"),
        F.col("msg_time").alias("time_after"),
    )


def compute_key_skew(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count relative to the mean, and its most frequent key."""
    has_key = F.col("msg_key").isNotNull()
    count = F.col("count")
    top_key = F.min(F.when(has_key, F.struct((-count).alias("rarity"), "msg_key")))
    partition_stats = (
        messages.groupBy("partition_id", "msg_key")
        .count()
        .groupBy("partition_id")
        .agg(
            F.sum(count).alias("messages"),
            F.sum(F.when(has_key, 0).otherwise(count)).alias("keyless"),
            F.count("msg_key").alias("distinct_keys"),
            F.hex(top_key["msg_key"]).alias("top_key_hex"),
            F.max(F.when(has_key, count).otherwise(0)).alias("top_key_messages"),
        )
    )
    # The global window is safe: there is only one row per topic partition.
    return partition_stats.withColumn(
        "load_ratio", F.col("messages") / F.avg("messages").over(Window.partitionBy())
    )


def get_latest_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` messages per partition as text. Each task applies the limit before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy("partition_id").orderBy(F.desc("msg_offset"))
    )
    return (
        messages.withColumn("age", recency_rank)
        .filter(F.col("age") <= limit)
        .select(
            *POSITION_COLUMNS,
            "msg_time",
            decode_utf8("msg_value").alias("value_text"),
            F.length("msg_value").alias("value_bytes"),
        )
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per consumer group and partition, even if it is a rewind."""
    latest_offset = F.max_by("next_offset", "commit_id").alias("next_offset")
    return commits.groupBy("consumer_group", "partition_id").agg(latest_offset)


def find_consumer_incidents(
    commits: DataFrame, stall_seconds: int = 7 * DAY
) -> DataFrame:
    """Find offset rewinds and commit gaps longer than ``stall_seconds`` per consumer group and partition.

    A ``stall`` is reported on the commit that ends it, which may also be a ``rewind``. An ``open_stall``
    is reported on the group's last commit for the partition and measured up to the latest commit of any
    group. After a rewind, a consumer that only increments its totals double-counts the replayed messages.
    """
    keys = ["consumer_group", "partition_id"]
    commit_seconds = to_epoch_seconds("committed_at")
    valid_commits = commits.filter(F.col("next_offset").isNotNull())
    is_rewind = F.col("next_offset") < F.col("previous_offset")
    is_stall = F.col("idle_seconds") > stall_seconds
    closed_incidents = (
        with_previous(valid_commits, keys, ["commit_id"])
        .withColumnRenamed("previous_next_offset", "previous_offset")
        .withColumn(
            "idle_seconds", commit_seconds - to_epoch_seconds("previous_committed_at")
        )
        .withColumn(
            "incident",
            F.explode(F.array(F.when(is_rewind, "rewind"), F.when(is_stall, "stall"))),
        )
    )
    last_commit_aggs = [
        F.max_by(name, "commit_id").alias(name)
        for name in ("commit_id", "next_offset", "committed_at")
    ]
    open_stalls = (
        valid_commits.groupBy(*keys)
        .agg(*last_commit_aggs)
        .withColumn(
            "idle_seconds", commits.agg(F.max(commit_seconds)).scalar() - commit_seconds
        )
        .withColumns(
            {
                "incident": F.when(is_stall, "open_stall"),
                "previous_offset": F.col("next_offset"),
            }
        )
    )
    columns = [
        "commit_id",
        *keys,
        "incident",
        "previous_offset",
        "next_offset",
        "idle_seconds",
        "committed_at",
    ]
    return (
        closed_incidents.select(columns)
        .union(open_stalls.select(columns))
        .filter(F.col("incident").isNotNull())
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread message count and oldest unread timestamp per consumer group and partition.

    Offsets have gaps, so lag requires counting messages. One pass aggregates them into segments split
    at the committed offsets. Each group's lag is then a running total over the segments at or above its
    committed offset, so the work does not multiply with the number of groups.
    """
    committed_offsets = broadcast_if_small(get_committed_offsets(commits))
    segments = materialize(_summarize_segments(messages, committed_offsets))
    group_partitions = _build_group_partitions(committed_offsets, segments).join(
        committed_offsets, ["consumer_group", "partition_id"], "left"
    )

    start_offset = F.coalesce("first_offset", "next_offset")
    offset_desc_window = Window.partitionBy("partition_id").orderBy(
        start_offset.desc_nulls_last()
    )
    return (
        group_partitions.unionByName(segments, allowMissingColumns=True)
        .select(
            "consumer_group",
            "partition_id",
            "next_offset",
            "last_offset",
            F.coalesce(F.sum("messages").over(offset_desc_window), F.lit(0)).alias(
                "unread_messages"
            ),
            F.min("oldest").over(offset_desc_window).alias("oldest_unread"),
        )
        .filter(F.col("consumer_group").isNotNull())
    )


def _build_group_partitions(
    committed_offsets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build one lag report row per consumer group and partition, with the partition's ``last_offset``."""
    partitions = segments.groupBy("partition_id").agg(
        F.max("last_offset").alias("last_offset")
    )
    indexed_partitions = partitions.withColumn(
        "number", F.row_number().over(Window.orderBy("partition_id"))
    )
    indices = F.explode(F.sequence(F.lit(1), F.lit(partitions.count())))
    return (
        committed_offsets.select("consumer_group")
        .distinct()
        .withColumn("number", indices)
        .join(indexed_partitions, "number")
    )


def _summarize_segments(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Aggregate messages into segments, split at offset block boundaries and committed offsets."""
    block_keys = ["partition_id", "block"]
    boundaries = (
        committed_offsets.select(
            "partition_id", F.col("next_offset").alias("first_offset")
        )
        .dropna()
        .distinct()
    )
    boundaries = boundaries.withColumn(
        "block", F.shiftright("first_offset", _OFFSET_BLOCK_BITS)
    )
    # Blocks with no committed offset aggregate directly. In the rest, a running count assigns messages to segments.
    partial_aggs = (
        messages.withColumn("block", F.shiftright("msg_offset", _OFFSET_BLOCK_BITS))
        .join(
            broadcast_if_small(
                boundaries.select(*block_keys, F.lit(True).alias("is_cut")).distinct()
            ),
            block_keys,
            "left",
        )
        .groupBy(
            *block_keys, F.when(F.col("is_cut"), F.col("msg_offset")).alias("single")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("msg_time").alias("oldest"),
        )
    )
    is_boundary = F.col("messages").isNull()
    return (
        partial_aggs.unionByName(boundaries, allowMissingColumns=True)
        .withColumn(
            "segment",
            F.count_if(is_boundary).over(
                Window.partitionBy(*block_keys).orderBy("first_offset")
            ),
        )
        .filter(~is_boundary)
        .groupBy(*block_keys, "segment")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min("oldest").alias("oldest"),
        )
    )
