"""Reports on the volume and timeliness of logins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_to_date,
    to_epoch_seconds,
)
from gatetally.models.forecast import forecast_by_country
from gatetally.operators import behaviour, quality, volume
from gatetally.operators.counts import count_logins
from gatetally.operators.json_logins import with_json_fields
from gatetally.operators.logins import filter_valid_users_and_times, with_time_columns
from gatetally.plans.workspace import Workspace
from gatetally.sources import synthetic
from gatetally.sources.tables import read_table, stream_table
from gatetally.streaming import dashboards
from gatetally.streaming.feeds import OrderedFeed

REPORTING_ZONES = ("UTC", "America/New_York", "Asia/Kolkata")
GRACE_PERIODS = (0, HOUR, 6 * HOUR, DAY, 7 * DAY, 30 * DAY)


def monthly_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored login records per calendar month."""
    return volume.count_by_month(read_table(spark, data_dir, "login_events"))


def monthly_logins_by_zone(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = REPORTING_ZONES
) -> DataFrame:
    """Count monthly logins per time zone, and those whose local month differs from their UTC month."""
    return volume.count_by_month_and_zone(
        read_table(spark, data_dir, "login_events"), zones
    )


def login_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timestamp, date, month, ISO 8601 string and user label for each login."""
    logins = with_json_fields(
        with_time_columns(read_table(spark, data_dir, "login_events"))
    )
    received_seconds = to_epoch_seconds("received_at").alias("received_seconds")
    return logins.select(
        "user_id",
        "user_label",
        "epoch_seconds",
        "login_time",
        "login_date",
        "month",
        "time_text",
        received_seconds,
    )


def logins_by_country_and_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly logins and distinct users by country and browser, with subtotals."""
    return volume.count_by_country_and_browser(
        read_table(spark, data_dir, "login_events")
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly logins month over month and year over year."""
    return volume.compute_growth_by_country(read_table(spark, data_dir, "login_events"))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins by weekday and hour, with the peak per-minute count for each hour."""
    return volume.build_weekly_heatmap(read_table(spark, data_dir, "login_events"))


def peak_concurrent_users(
    spark: SparkSession, data_dir: str, timeout: int = 30 * MINUTE
) -> DataFrame:
    """Compute daily peak concurrent users, assuming a session lasts ``timeout`` seconds after each login."""
    return behaviour.daily_concurrency(
        filter_valid_users_and_times(read_table(spark, data_dir, "login_events")),
        timeout,
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in daily login volume relative to the same weekday in recent weeks."""
    return volume.detect_daily_anomalies(read_table(spark, data_dir, "login_events"))


def forecast_daily_logins(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2023-01-01",
    last_day: str = "2024-05-31",
) -> DataFrame:
    """Fit each country's trend and weekly seasonality, and forecast the four weeks after ``last_day``."""
    logins = read_table(spark, data_dir, "login_events")
    return forecast_by_country(
        logins, date.fromisoformat(first_day), date.fromisoformat(last_day)
    )


def epoch_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins by epoch unit and corrected month, to detect milliseconds sent instead of seconds."""
    return quality.count_by_epoch_unit(read_table(spark, data_dir, "login_events"))


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates inflate monthly totals. Events have no ID, so resends are counted again."""
    return quality.count_duplicates(read_table(spark, data_dir, "login_events"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each monthly total at month end and at later cutoffs."""
    return quality.compute_completeness(read_table(spark, data_dir, "login_events"))


def grace_period_losses(
    spark: SparkSession, data_dir: str, graces: Sequence[int] = GRACE_PERIODS
) -> DataFrame:
    """Count the late logins that each candidate grace period would exclude from the daily close."""
    return quality.compute_grace_period_losses(
        read_table(spark, data_dir, "login_events"), graces
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the delay between event time and arrival time, per country."""
    return quality.compute_delay_quantiles(read_table(spark, data_dir, "login_events"))


def generate_logins(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate deterministic synthetic logins for load tests, matching the row count of ``login_events``."""
    return synthetic.generate_logins(
        spark, read_table(spark, data_dir, "login_events").count(), seed
    )


def stream_sliding_country_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain login counts per country over a one-hour window that slides every fifteen minutes."""
    workspace = Workspace(spark, work_dir)
    window_counts = workspace.keyed_table(
        "windows", dashboards.COUNTRY_WINDOWS_SCHEMA, "window_start", "country"
    )
    dashboards.count_sliding_by_country(
        stream_table(spark, data_dir, "login_events"), window_counts, workspace.run
    )
    return window_counts.read()


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    input_ended: bool = True,
    period: str = "quarter",
) -> DataFrame:
    """Publish daily totals that are immutable once closed, along with counts of late-arriving logins.

    Logins are read in arrival order, one ``period`` (week, month, quarter or year) per batch. If
    ``input_ended`` is true, any remaining dates are closed too; otherwise they stay open for the next run.
    """
    workspace = Workspace(spark, work_dir)
    closed_days = workspace.table("closed", dashboards.CLOSED_DAYS_SCHEMA)
    late_logins = workspace.table("late", dashboards.LATE_LOGINS_SCHEMA)
    arrival_period = F.trunc(timestamp_to_date("received_at"), period)
    feed = OrderedFeed(
        stream_table(spark, data_dir, "login_events"), arrival_period, workspace.run
    )
    feed.deliver(
        lambda: dashboards.close_days(
            feed.stream, closed_days, late_logins, workspace.run
        )
    )
    if input_ended:
        dashboards.close_remaining_days(closed_days, workspace.run)
    late_totals = count_logins(late_logins.read(), ["login_date"]).withColumnRenamed(
        "total_logins", "late_logins"
    )
    return closed_days.read().join(late_totals, "login_date", "left").fillna(0)
