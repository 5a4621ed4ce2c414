"""Login volume by month, time zone, country, browser, weekday and day.

Every operator first reduces the logins with a map-side aggregation. Windows then run over the
aggregated rows, whose count is bounded by the number of calendar periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions import times
from gatetally.operators.counts import (
    count_logins,
    count_per_month,
    label_months,
    login_month,
)
from gatetally.operators.logins import filter_valid_times

# Epoch seconds for the years 1900 to 2999, where time zone conversion is well defined.
_ZONE_CONVERSION_RANGE = (-2_208_988_800, 32_503_679_999)
_HOURS_PER_WEEK = 7 * 24


def count_by_month(logins: DataFrame) -> DataFrame:
    """Count logins per UTC month. Logins without a valid timestamp are counted under a NULL month."""
    return count_per_month(
        logins.withColumn("login_date", times.epoch_to_date("epoch_seconds"))
    )


def count_by_month_and_zone(logins: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Count logins per time zone and local month, and how many fall in a different UTC month."""
    login_time = F.timestamp_seconds("epoch_seconds")

    def to_local_month(zone: str) -> Column:
        return times.month_start(times.timestamp_to_date(login_time, zone))

    # Aggregate by each combination of months before exploding to one row per time zone.
    zone_by_column = {f"_month{index}": zone for index, zone in enumerate(zones)}
    month_counts = count_logins(
        logins.filter(F.col("epoch_seconds").between(*_ZONE_CONVERSION_RANGE)),
        [
            to_local_month("UTC").alias("utc_month"),
            *(
                to_local_month(zone).alias(name)
                for name, zone in zone_by_column.items()
            ),
        ],
    )
    zone_structs = [
        F.struct(F.lit(zone).alias("time_zone"), F.col(name).alias("month"))
        for name, zone in zone_by_column.items()
    ]
    shifted_logins = F.when(
        F.col("month") != F.col("utc_month"), F.col("total_logins")
    ).otherwise(0)
    return label_months(
        month_counts.select("*", F.inline(F.array(*zone_structs)))
        .groupBy("time_zone", "month")
        .agg(
            F.sum("total_logins").alias("total_logins"),
            F.sum(shifted_logins).alias("moved_logins"),
        )
    )


def count_by_country_and_browser(logins: DataFrame) -> DataFrame:
    """Count monthly logins and distinct users by country, by browser, by both and in total."""
    user_counts = count_logins(
        filter_valid_times(logins),
        [login_month(), "country", "browser_info", "user_id"],
    )
    dimensions = ["month", "country", "browser_info"]
    grouping_sets = [
        dimensions,
        ["month", "country"],
        ["month", "browser_info"],
        ["month"],
    ]
    breakdown = F.get(
        F.lit(["both", "country", "browser", "total"]), F.grouping_id().cast("int")
    )
    totals = user_counts.groupingSets(grouping_sets, *dimensions).agg(
        breakdown.alias("breakdown"),
        F.sum("total_logins").alias("total_logins"),
        F.count_distinct("user_id").alias("users"),
    )
    return label_months(totals).select(
        "month", "breakdown", "country", "browser_info", "total_logins", "users"
    )


def compute_growth_by_country(logins: DataFrame) -> DataFrame:
    """Compute monthly logins and growth per country, with prior-month, year-ago and year-to-date counts."""
    country_window = Window.partitionBy("country").orderBy(times.month_number("month"))
    ytd_window = Window.partitionBy("country", F.year("month")).orderBy("month")

    def get_lagged_logins(months: int) -> Column:
        return F.coalesce(
            F.sum("total_logins").over(country_window.rangeBetween(-months, -months)),
            F.lit(0),
        )

    previous_month_logins = F.col("previous_month_logins")
    return label_months(
        count_logins(filter_valid_times(logins), ["country", login_month()])
        .withColumns(
            {
                "previous_month_logins": get_lagged_logins(1),
                "previous_year_logins": get_lagged_logins(12),
            }
        )
        .withColumn(
            "growth",
            F.try_divide(
                F.col("total_logins") - previous_month_logins, previous_month_logins
            ),
        )
        .withColumn("year_to_date", F.sum("total_logins").over(ytd_window))
    )


def build_weekly_heatmap(logins: DataFrame) -> DataFrame:
    """Compute logins, distinct users and peak logins per minute for each of the 168 hours of the week."""

    def hour_of_week(seconds: Column) -> Column:
        # The Unix epoch falls on a Thursday, so shift by three days to start the week on Monday.
        return F.pmod(
            times.period_number(seconds, times.HOUR) + 3 * 24, F.lit(_HOURS_PER_WEEK)
        ).alias("slot")

    valid_logins = filter_valid_times(logins)
    epoch_seconds = F.col("epoch_seconds")
    hourly_logins = (
        count_logins(
            valid_logins,
            [times.period_number(epoch_seconds, times.MINUTE).alias("minute")],
        )
        .groupBy(hour_of_week(F.col("minute") * times.MINUTE))
        .agg(
            F.sum("total_logins").alias("total_logins"),
            F.max("total_logins").alias("peak_minute_logins"),
        )
    )
    hourly_users = valid_logins.groupBy(hour_of_week(epoch_seconds)).agg(
        F.count_distinct("user_id").alias("users")
    )
    return (
        logins.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1)
        .toDF("slot")
        .join(hourly_logins.join(hourly_users, "slot"), "slot", "left")
        .select(
            (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday_no"),
            (F.col("slot") % 24).cast("int").alias("hour_no"),
            "total_logins",
            "users",
            "peak_minute_logins",
        )
        .fillna(0)
    )


def detect_daily_anomalies(
    logins: DataFrame, baseline_weeks: int = 4, threshold_factor: float = 2.0
) -> DataFrame:
    """Flag daily login surges and drops against the same-weekday mean of the previous ``baseline_weeks`` weeks."""
    min_date, max_date = (
        times.timestamp_to_date(agg_func("received_at")) for agg_func in (F.min, F.max)
    )
    start_date = F.date_add(min_date, 7 * baseline_weeks)
    date_spine = logins.agg(
        F.when(start_date <= max_date, F.sequence(start_date, max_date)).alias("dates")
    ).select(F.explode("dates").alias("login_date"))

    # Each daily count contributes to its own date and to the baselines of the following weeks.
    is_same_date = F.col("weeks_later") == 0
    daily_stats = (
        count_logins(filter_valid_times(logins), ["login_date"])
        .withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(baseline_weeks)))
        )
        .groupBy(F.date_add("login_date", 7 * F.col("weeks_later")).alias("login_date"))
        .agg(
            F.sum(F.when(is_same_date, F.col("total_logins"))).alias("total_logins"),
            (
                F.sum(F.when(~is_same_date, F.col("total_logins"))) / baseline_weeks
            ).alias("baseline"),
        )
    )
    total = F.col("total_logins")
    baseline = F.col("baseline")
    anomaly_status = (
        F.when(baseline == 0, "no_baseline")
        .when(total >= baseline * threshold_factor, "surge")
        .when(total <= baseline / threshold_factor, "drop")
        .otherwise("normal")
    )
    return (
        date_spine.join(daily_stats, "login_date", "left")
        .fillna(0)
        .withColumn("verdict", anomaly_status)
    )
