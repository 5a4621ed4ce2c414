"""Forecast daily logins per country using a damped local trend with multiplicative weekly seasonality.

The model uses closed-form weighted least squares, so all countries are fitted together with a few
aggregations over their daily totals.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.times import date_to_epoch_seconds
from gatetally.operators.counts import count_logins
from gatetally.operators.logins import filter_valid_times
from gatetally.storage import materialize

# Half-life of the exponentially decaying weights used to fit the trend.
HALF_LIFE_DAYS = 21
# Fraction of the previous day's growth retained on each forecast day.
DAMPING = 0.97
# Logins per weekday that a country needs before its own seasonality outweighs the global prior.
SEASONALITY_PRIOR_LOGINS = 200
# Days whose total traffic deviates by more than this factor are treated as spikes or outages and ignored.
OUTLIER_FACTOR = 1.5


def forecast_by_country(
    logins: DataFrame, first_day: date, last_day: date, horizon: int = 28
) -> DataFrame:
    """Train on ``first_day`` through ``last_day`` and forecast the next ``horizon`` days.

    ``actual_logins`` holds the counts observed so far for those days and does not affect the forecast.
    """
    start_epoch, end_epoch = (
        date_to_epoch_seconds(F.lit(day))
        for day in (first_day, last_day + timedelta(horizon + 1))
    )
    in_scope = F.col("country").isNotNull() & F.col("epoch_seconds").between(
        start_epoch, end_epoch - 1
    )
    daily_df = materialize(
        count_logins(
            filter_valid_times(logins).filter(in_scope), ["country", "login_date"]
        )
    )
    model_df = fit(daily_df.filter(F.col("login_date") <= last_day), last_day)

    days_ahead = F.col("days_ahead")
    growth = (
        F.col("slope")
        * DAMPING
        * (1 - F.pow(F.lit(DAMPING), days_ahead))
        / (1 - DAMPING)
    )
    seasonal_factor = F.coalesce(F.get("rhythm", F.weekday("login_date")), F.lit(1.0))
    return (
        model_df.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
        )
        .withColumn("login_date", F.date_add(F.lit(last_day), days_ahead))
        .join(
            daily_df.filter(F.col("login_date") > last_day),
            ["country", "login_date"],
            "left",
        )
        .select(
            "country",
            "login_date",
            F.coalesce("total_logins", F.lit(0)).alias("actual_logins"),
            F.round(
                F.greatest((F.col("level") + growth) * seasonal_factor, F.lit(0.0)), 6
            ).alias("predicted_logins"),
        )
    )


def fit(daily_df: DataFrame, last_day: date) -> DataFrame:
    """Fit each country's ``level`` on ``last_day``, daily ``slope`` and seasonal factors (``rhythm``, Monday first)."""
    series_df = _with_weekly_seasonality(_fill_missing_days(daily_df, last_day))
    day_offset = F.datediff("login_date", F.lit(last_day)).cast("double")
    deseasonalized = F.col("logins") / F.col("rhythm")
    weight = F.when(
        F.col("ordinary"),
        F.pow(F.lit(2.0), day_offset / HALF_LIFE_DAYS) * F.col("rhythm"),
    )

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    day_variance = (
        weighted_mean(day_offset * day_offset) - weighted_mean(day_offset) ** 2
    )
    slope = F.when(
        day_variance > 1,
        (
            weighted_mean(day_offset * deseasonalized)
            - weighted_mean(day_offset) * weighted_mean(deseasonalized)
        )
        / day_variance,
    )
    # Counts are roughly Poisson (variance equals mean); shrink slopes explained by that noise towards zero.
    slope_variance = F.try_divide(
        weighted_mean(deseasonalized) * weighted_mean(weight),
        day_variance * F.sum(weight),
    )
    shrunk_slope = F.coalesce(
        F.try_divide(slope**3, slope**2 + 4 * slope_variance), F.lit(0.0)
    )
    seasonal_factors = [
        F.max(F.when(F.weekday("login_date") == weekday, F.col("rhythm")))
        for weekday in range(7)
    ]
    return series_df.groupBy("country").agg(
        (
            weighted_mean(deseasonalized) - shrunk_slope * weighted_mean(day_offset)
        ).alias("level"),
        shrunk_slope.alias("slope"),
        F.array(*seasonal_factors).alias("rhythm"),
    )


def _fill_missing_days(daily_df: DataFrame, last_day: date) -> DataFrame:
    """Zero-fill each country's daily ``logins`` from its first day on, and flag non-outlier days as ``ordinary``."""
    next_login = F.lead("login_date").over(
        Window.partitionBy("country").orderBy("login_date")
    )
    date_range = F.sequence(
        "login_date", F.coalesce(F.date_sub("next_login", 1), F.lit(last_day))
    )
    series_df = (
        daily_df.withColumn("next_login", next_login)
        .select(
            "country",
            "total_logins",
            F.posexplode(date_range).alias("quiet_days", "login_date"),
        )
        .withColumn(
            "logins",
            F.when(F.col("quiet_days") == 0, F.col("total_logins")).otherwise(0),
        )
    )

    # These windows process only one row per day of the training period.
    weekday_window = Window.partitionBy(F.weekday("login_date"))
    sorted_traffic = F.array_sort(
        F.collect_list("traffic").over(
            weekday_window.orderBy("login_date").rowsBetween(-3, 3)
        )
    )
    traffic = F.col("traffic")
    rolling_median = F.get(sorted_traffic, F.shiftright(F.size(sorted_traffic), 1))
    within_noise = F.abs(traffic - rolling_median) <= 4 * F.sqrt(rolling_median)
    global_traffic_df = (
        series_df.groupBy("login_date")
        .agg(F.sum("logins").alias("traffic"))
        .withColumn(
            "ordinary",
            within_noise
            | traffic.between(
                rolling_median / OUTLIER_FACTOR, rolling_median * OUTLIER_FACTOR
            ),
        )
        .withColumn(
            "weekday_traffic",
            F.avg(F.when(F.col("ordinary"), traffic)).over(weekday_window),
        )
    )
    return series_df.join(global_traffic_df, "login_date")


def _with_weekly_seasonality(series_df: DataFrame) -> DataFrame:
    """Add ``rhythm``, the seasonal factor of each weekday relative to the country's daily average."""
    country_window = Window.partitionBy("country")
    weekday_window = Window.partitionBy("country", F.weekday("login_date"))
    inlier_logins = F.when(F.col("ordinary"), F.col("logins"))
    global_factor = F.try_divide(
        "weekday_traffic", F.avg("weekday_traffic").over(country_window)
    )
    observed = (
        F.sum(inlier_logins).over(weekday_window)
        + SEASONALITY_PRIOR_LOGINS * global_factor
    )
    expected = (
        F.avg(inlier_logins).over(country_window)
        * F.count(inlier_logins).over(weekday_window)
        + SEASONALITY_PRIOR_LOGINS
    )
    return series_df.withColumn("rhythm", F.greatest(observed / expected, F.lit(1e-6)))
