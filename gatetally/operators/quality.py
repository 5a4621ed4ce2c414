"""Data quality metrics for logins: incorrect epoch units, duplicate events and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.functions import times
from gatetally.operators.counts import label_months, login_month
from gatetally.operators.logins import LOGIN_FIELDS, filter_valid_times

_COMPLETENESS_CUTOFF_DAYS = {
    "known_at_end": 0,
    "known_after_day": 1,
    "known_after_week": 7,
    "known_after_30_days": 30,
}
_DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}


def count_by_epoch_unit(
    logins: DataFrame, tolerance: int = 366 * times.DAY
) -> DataFrame:
    """Count monthly logins by the epoch unit that puts event time within ``tolerance`` seconds of arrival."""
    epoch = F.col("epoch_seconds")
    received_seconds = times.to_epoch_seconds("received_at")
    # Scale the bounds rather than the epoch value, which may be near the 64-bit limits and overflow.
    lower_bound = received_seconds - tolerance
    upper_bound = received_seconds + tolerance
    is_seconds = epoch.between(lower_bound, upper_bound)
    is_millis = epoch.between(lower_bound * 1000, upper_bound * 1000 + 999)
    unit = (
        F.when(epoch.isNull(), "missing")
        .when(is_seconds, "seconds")
        .when(is_millis, "millis")
    )
    seconds = F.when(is_seconds, epoch).when(
        is_millis, times.period_number(epoch, 1000)
    )
    return label_months(
        logins.groupBy(
            unit.otherwise("implausible").alias("time_unit"),
            login_month(times.epoch_to_date(seconds)),
        ).agg(
            F.count("*").alias("total_logins"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def count_duplicates(logins: DataFrame) -> DataFrame:
    """Compare total and distinct login counts per month."""
    event_counts = (
        filter_valid_times(logins)
        .groupBy(*LOGIN_FIELDS)
        .agg(F.count("*").alias("copies"))
    )
    monthly = event_counts.groupBy(
        login_month(times.epoch_to_date("epoch_seconds"))
    ).agg(
        F.sum("copies").alias("total_logins"),
        F.count("*").alias("distinct_logins"),
        F.count_if(F.col("copies") > 1).alias("resent_events"),
        F.max("copies").alias("max_copies"),
    )
    return label_months(monthly).withColumn(
        "inflation", F.col("total_logins") / F.col("distinct_logins")
    )


def compute_completeness(logins: DataFrame) -> DataFrame:
    """Count each month's logins received by month end and by 1, 7 and 30 days later."""
    received_seconds = times.to_epoch_seconds("received_at")
    month_end = times.date_to_epoch_seconds(F.last_day("login_date")) + times.DAY
    cutoff_counts = [
        F.count_if(received_seconds < month_end + days * times.DAY).alias(name)
        for name, days in _COMPLETENESS_CUTOFF_DAYS.items()
    ]
    return label_months(
        filter_valid_times(logins)
        .groupBy(login_month())
        .agg(
            F.count("*").alias("total_logins"),
            *cutoff_counts,
            F.count_if(received_seconds < F.col("epoch_seconds")).alias(
                "ahead_of_clock"
            ),
            F.max("received_at").alias("last_received"),
        )
    )


def compute_grace_period_losses(
    logins: DataFrame, grace_periods: Sequence[int]
) -> DataFrame:
    """Count the late logins that would miss each grace period, given in seconds after the login date ends."""
    lateness = (
        times.to_epoch_seconds("received_at")
        - times.date_to_epoch_seconds("login_date")
        - times.DAY
    )
    late_counts = [
        F.struct(
            F.lit(grace).cast("bigint").alias("grace_seconds"),
            F.count_if(lateness >= grace).alias("late"),
        )
        for grace in grace_periods
    ]
    daily = (
        filter_valid_times(logins)
        .groupBy("login_date")
        .agg(F.count("*").alias("logins"), F.array(*late_counts).alias("missed"))
    )
    return (
        daily.select("logins", F.inline("missed"))
        .groupBy("grace_seconds")
        .agg(
            F.sum("late").alias("late_logins"),
            (F.sum("late") / F.sum("logins")).alias("late_share"),
            F.count_if(F.col("late") > 0).alias("incomplete_days"),
            F.max("late").alias("worst_day_logins"),
        )
    )


def compute_delay_quantiles(logins: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute arrival delay quantiles in seconds per country, with a relative rank error of 1/``accuracy``.

    Each task shuffles one bounded-size sketch per country, so hot countries do not cause skew.
    """
    delay = times.to_epoch_seconds("received_at") - F.col("epoch_seconds")
    quantiles = F.percentile_approx(delay, list(_DELAY_QUANTILES.values()), accuracy)
    return (
        filter_valid_times(logins)
        .groupBy("country")
        .agg(
            F.count("*").alias("total_logins"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
            F.max(delay).alias("max_delay"),
        )
    )
