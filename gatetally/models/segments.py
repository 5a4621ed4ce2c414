"""Segment accounts by weekly login pattern using k-means clustering."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.functions.times import hour_of_day, weekday_number
from gatetally.operators.logins import filter_valid_users_and_times
from gatetally.operators.skew import broadcast_if_small
from gatetally.storage import materialize

# Six-hour time slots, with separate sets for weekdays and weekends.
TIME_SLOTS = [
    f"{day_type}_{day_part}"
    for day_type in ("weekday", "weekend")
    for day_part in ("night", "morning", "afternoon", "evening")
]


def weekly_profiles(logins: DataFrame, min_logins: int) -> DataFrame:
    """Return the share of logins in each of ``TIME_SLOTS`` per account with at least ``min_logins`` logins."""
    slot = F.floor(hour_of_day("epoch_seconds") / 6) + F.when(
        weekday_number("login_date") > 5, 4
    ).otherwise(0)
    slot_shares = [
        (F.count_if(F.col("slot") == index) / F.count("*")).alias(name)
        for index, name in enumerate(TIME_SLOTS)
    ]
    return (
        filter_valid_users_and_times(logins)
        .withColumn("slot", slot)
        .groupBy("user_id")
        .agg(F.count("*").alias("total_logins"), *slot_shares)
        .filter(F.col("total_logins") >= min_logins)
    )


def segment(
    logins: DataFrame, num_segments: int = 4, min_logins: int = 10, seed: int = 42
) -> DataFrame:
    """Assign each account a ``segment`` and compute its Euclidean ``distance`` from the segment centroid."""
    slot_shares = F.array(*TIME_SLOTS)
    profiles_df = materialize(weekly_profiles(logins, min_logins)).withColumn(
        "features", array_to_vector(slot_shares)
    )
    # K-means fails unless there are at least two distinct points.
    if profiles_df.agg(F.min(slot_shares) != F.max(slot_shares)).first()[0]:
        model = KMeans(
            k=num_segments, seed=seed, maxIter=50, predictionCol="segment"
        ).fit(profiles_df)
        clustered_df = model.transform(profiles_df)
    else:
        clustered_df = profiles_df.withColumn("segment", F.lit(0))

    centroids_df = clustered_df.groupBy("segment").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in TIME_SLOTS]
    )
    squared_diffs = [(F.col(name) - F.col(f"mean_{name}")) ** 2 for name in TIME_SLOTS]
    distance = F.sqrt(reduce(operator.add, squared_diffs)).alias("distance")
    return clustered_df.join(broadcast_if_small(centroids_df), "segment").select(
        "user_id", "total_logins", "segment", distance
    )
