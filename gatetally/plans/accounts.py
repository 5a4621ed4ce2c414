"""Account-level reports, alerts and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import retention
from gatetally.models import habits, lapsing, segments
from gatetally.operators import sketches, users
from gatetally.operators.linked_accounts import find_linked_groups
from gatetally.operators.logins import sample_users
from gatetally.plans.workspace import Workspace
from gatetally.session import session_settings
from gatetally.sources.registry import read_registry
from gatetally.sources.tables import read_table, stream_table, table_path
from gatetally.storage import write_atomically
from gatetally.streaming import accounts


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    return users.active_users(read_table(spark, data_dir, "login_events"))


def top_users_per_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each month's top accounts by login count, with their share of the monthly total."""
    return users.get_top_users(read_table(spark, data_dir, "login_events"), count)


def user_login_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per account: activity, longest streak, and most frequent browser and country."""
    return users.build_user_profiles(read_table(spark, data_dir, "login_events"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for user cohorts defined by first login month."""
    return users.retention(read_table(spark, data_dir, "login_events"))


def monthly_user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in active users into new, retained, returning and lapsed accounts."""
    return users.compute_user_lifecycle(read_table(spark, data_dir, "login_events"))


def browser_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count browser transitions between each user's consecutive logins, including same-browser pairs."""
    return users.count_browser_transitions(read_table(spark, data_dir, "login_events"))


def approx_active_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store distinct-user sketches per month and country, and roll them up into approximate totals."""
    sketches_df = sketches.build_user_sketches(
        read_table(spark, data_dir, "login_events")
    )
    with session_settings(spark, sketches.SKETCHING_SETTINGS):
        stored_df = Workspace(spark, work_dir).table("sketches").replace(sketches_df)
    return sketches.roll_up_sketches(stored_df)


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters with at least ``share`` of all logins, typically shared or automated accounts."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "login_events"), share
    )


def sample_users_logins(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return the full login history for a deterministic sample of accounts."""
    return sample_users(read_table(spark, data_dir, "login_events"), fraction, seed)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly log in during the same second."""
    return find_linked_groups(read_table(spark, data_dir, "login_events"))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by weekly login pattern."""
    return segments.segment(read_table(spark, data_dir, "login_events"))


def predict_lapsing_users(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-06-01"
) -> DataFrame:
    """Predict churn for recently active accounts, defined as no login in the four weeks from ``cutoff``."""
    return lapsing.predict_churn(
        read_table(spark, data_dir, "login_events"), date.fromisoformat(cutoff)
    )


def unusual_login_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute login anomaly scores against each account's baseline of hours, countries and browsers."""
    return habits.score_logins(read_table(spark, data_dir, "login_events"))


def erase_dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: str = "2023-07-01",
) -> DataFrame:
    """Copy all personal data to a new data directory, ``work_dir``, excluding accounts inactive ``since`` a date."""
    target_dir = Workspace(spark, work_dir).root
    registry = read_registry(spark, data_dir)
    tables = {
        name: read_table(spark, data_dir, name) for name in retention.PERSONAL_TABLES
    }
    write_atomically(
        read_table(spark, data_dir, "schema_versions"),
        table_path(target_dir, "schema_versions"),
    )
    return retention.erase_dormant_users(
        tables, registry, date.fromisoformat(since), target_dir
    )


def stream_last_login(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the latest login per account, handling out-of-order events."""
    workspace = Workspace(spark, work_dir)
    last_logins = workspace.keyed_table(
        "last_logins", accounts.LAST_LOGINS_SCHEMA, "user_id"
    )
    accounts.track_last_login(
        stream_table(spark, data_dir, "login_events"), last_logins, workspace.run
    )
    return last_logins.read()


def stream_login_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize logins per account, merging sessions that late-arriving logins connect."""
    workspace = Workspace(spark, work_dir)
    sessions = workspace.keyed_table(
        "sessions", accounts.SESSIONS_SCHEMA, "user_id", "first_second", order="cell"
    )
    accounts.track_sessions(
        stream_table(spark, data_dir, "login_events"), sessions, workspace.run
    )
    return sessions.read().select(
        "user_id",
        F.timestamp_seconds("first_second").alias("session_start"),
        F.timestamp_seconds("last_second").alias("session_end"),
        "total_logins",
    )


def stream_login_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on accounts that log in ten or more times within a five-minute window."""
    workspace = Workspace(spark, work_dir)
    alerts = workspace.keyed_table(
        "alerts", accounts.BURSTS_SCHEMA, "user_id", "window_start"
    )
    accounts.alert_on_bursts(
        stream_table(spark, data_dir, "login_events"), alerts, workspace.run
    )
    return alerts.read()


def stream_country_hops(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on logins within an hour of the same account's login from another country."""
    workspace = Workspace(spark, work_dir)
    alerts = workspace.keyed_table(
        "alerts", accounts.COUNTRY_HOPS_SCHEMA, "user_id", "login_time", "place"
    )
    accounts.alert_on_country_hops(
        stream_table(spark, data_dir, "login_events"), alerts, workspace.run
    )
    return alerts.read()
