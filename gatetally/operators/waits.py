"""Wait times from message timestamp to offset commit, per consumer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.times import timestamp_to_date
from gatetally.operators.skew import broadcast_if_small
from gatetally.storage import materialize, temporary_folder

_OFFSET_BLOCK_BITS = 18
_MICROS_PER_SECOND = 1e6
_READER = ["consumer_group", "partition_id"]
_DAY = ["consumer_group", "msg_date"]


def summarize_wait_times(
    messages: DataFrame, commits: DataFrame, percentile: int = 95
) -> DataFrame:
    """Compute the ``never_read`` count and the mean, exact percentile and maximum wait per consumer group and date.

    A message counts as read at the earliest commit past its offset, regardless of later rewinds.
    Wait times are in seconds and exclude unread messages.
    """
    with temporary_folder(messages.sparkSession, "waits") as temp_dir:
        waits = materialize(_compute_message_waits(messages, commits), temp_dir)
        # The margin is ten times the sketch's maximum rank error, so the bounds always contain the exact percentile.
        quantile_bounds = [
            max(percentile / 100 - 0.001, 0.0),
            min(percentile / 100 + 0.001, 1.0),
        ]
        daily_stats = waits.groupBy(*_DAY).agg(
            F.count("*").alias("read"),
            F.avg("wait").alias("mean_wait"),
            F.max("wait").alias("max_wait"),
            F.percentile_approx("wait", quantile_bounds, 10_000).alias("bracket"),
        )
        wait_stats = materialize(
            _with_percentile(materialize(daily_stats, temp_dir), waits, percentile)
        )

    daily_counts = messages.groupBy(
        timestamp_to_date("msg_time").alias("msg_date")
    ).agg(F.count("*").alias("messages"))
    # The report covers every date for every group. The array stays small, with one entry per date.
    all_dates = daily_counts.agg(
        F.collect_list(F.struct("msg_date", "messages"))
    ).scalar()
    group_dates = (
        commits.select("consumer_group").distinct().withColumn("dates", all_dates)
    )
    return (
        group_dates.select("consumer_group", F.inline("dates"))
        .join(wait_stats, _DAY, "left")
        .withColumn("never_read", F.col("messages") - F.coalesce("read", F.lit(0)))
        .select(
            *_DAY,
            "messages",
            "never_read",
            "mean_wait",
            F.col("wait").alias(f"p{percentile}_wait"),
            "max_wait",
        )
    )


def _compute_message_waits(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one wait time per message and consumer group that has read it.

    The earliest commit past each message is a running minimum in descending offset order, computed
    both within each offset block and across a partition's blocks.
    """
    message_offsets = messages.select(
        "partition_id", F.col("msg_offset").alias("offset"), "msg_time"
    )
    commit_offsets = commits.select(
        *_READER, F.col("next_offset").alias("offset"), "committed_at"
    ).dropna()
    message_offsets, commit_offsets = (
        df.withColumn("block", F.shiftright("offset", _OFFSET_BLOCK_BITS))
        for df in (message_offsets, commit_offsets)
    )

    later_blocks_window = (
        Window.partitionBy(*_READER)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_commits = (
        commit_offsets.select(*_READER)
        .distinct()
        .join(
            message_offsets.select("partition_id", "block").distinct(), "partition_id"
        )
        .unionByName(commit_offsets, allowMissingColumns=True)
        .groupBy(*_READER, "block")
        .agg(F.min("committed_at").alias("within"))
        .withColumn("beyond", F.min("within").over(later_blocks_window))
        .filter(F.coalesce("within", "beyond").isNotNull())
    )
    # At equal offsets the message sorts before the commit, because committed offsets are exclusive.
    offset_desc_window = Window.partitionBy(*_READER, "block").orderBy(
        F.desc("offset"), F.col("committed_at").isNotNull()
    )
    read_at = F.least(F.min("committed_at").over(offset_desc_window), "beyond")
    wait_seconds = (
        F.unix_micros(read_at) - F.unix_micros("msg_time")
    ) / _MICROS_PER_SECOND
    return (
        message_offsets.join(
            broadcast_if_small(block_commits), ["partition_id", "block"]
        )
        .unionByName(commit_offsets, allowMissingColumns=True)
        .select(
            "consumer_group",
            timestamp_to_date("msg_time").alias("msg_date"),
            wait_seconds.alias("wait"),
        )
        .dropna()
    )


def _with_percentile(
    daily_stats: DataFrame, waits: DataFrame, percentile: int
) -> DataFrame:
    """Add the exact percentile as ``wait``, sorting only the distinct waits within each day's ``bracket`` bounds."""
    cumulative_counts = (
        waits.join(
            broadcast_if_small(daily_stats.select(*_DAY, "read", "bracket")), _DAY
        )
        .filter(F.col("wait") <= F.col("bracket")[1])
        .groupBy(*_DAY, "read", F.greatest("wait", F.col("bracket")[0]).alias("wait"))
        .count()
        .withColumn(
            "rank", F.sum("count").over(Window.partitionBy(*_DAY).orderBy("wait"))
        )
    )
    candidates = cumulative_counts.filter(
        100 * F.col("rank") >= percentile * F.col("read")
    )
    return daily_stats.join(
        candidates.groupBy(*_DAY).agg(F.min("wait").alias("wait")), _DAY
    )
