"""User metrics computed from bounded-size sketches, avoiding a full shuffle of user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.operators.counts import label_months, login_month
from gatetally.operators.logins import filter_valid_users_and_times

# By default Spark falls back to sort-based aggregation at 128 sketches per task, but 4,096 need at most 64 MiB.
SKETCHING_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

_BUCKETS_PER_HEAVY_USER = 16


def build_user_sketches(logins: DataFrame, precision: int = 14) -> DataFrame:
    """Count logins and build a HyperLogLog sketch of user ids per month and country.

    A sketch has ``2 ** precision`` registers. At precision 14 it uses at most 16 KiB, with a 0.8% standard error.
    """
    return label_months(
        filter_valid_users_and_times(logins)
        .groupBy(login_month(), "country")
        .agg(
            F.count("*").alias("total_logins"),
            F.hll_sketch_agg("user_id", precision).alias("user_sketch"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up login counts and approximate distinct users by month, by country, by both and in total."""
    breakdown = F.get(
        F.lit(["both", "month", "country", "total"]), F.grouping_id().cast("int")
    )
    totals = sketches.cube("month", "country").agg(
        breakdown.alias("breakdown"),
        F.sum("total_logins").alias("total_logins"),
        F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("approx_users"),
    )
    return totals.select(
        "breakdown", "month", "country", "total_logins", "approx_users"
    )


def find_heavy_hitters(logins: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find users who account for at least ``min_share`` of the logins with a non-NULL ``user_id``.

    The first pass counts logins in a fixed number of hash buckets. A heavy hitter's bucket always meets
    the threshold, and at most ``1 / min_share`` buckets can. The second pass counts only users in those
    buckets, so the counts are exact while only a few percent of users are shuffled.
    """
    bucket = F.pmod(
        F.xxhash64("user_id"), F.lit(round(_BUCKETS_PER_HEAVY_USER / min_share))
    )
    bucketed_logins = logins.filter(F.col("user_id").isNotNull()).select(
        "user_id", bucket.alias("bucket")
    )
    meets_threshold = F.col("count") / F.col("all_logins") >= min_share
    candidate_buckets = (
        bucketed_logins.groupBy("bucket")
        .count()
        .withColumn("all_logins", F.sum("count").over(Window.partitionBy()))
        .filter(meets_threshold)
        .drop("count")
    )
    return (
        bucketed_logins.join(F.broadcast(candidate_buckets), "bucket")
        .groupBy("user_id", "all_logins")
        .count()
        .filter(meets_threshold)
        .select("user_id", F.col("count").alias("approx_logins"), "all_logins")
    )
