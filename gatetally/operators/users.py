"""User metrics: active users, top users, profiles, retention and browser transitions.

To avoid skew, no window runs over a user's full raw login history. Logins are first aggregated by day or
month, so a shared account with a third of the traffic costs no more than any other daily active user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.text import browser_family, browser_name
from gatetally.functions.times import month_number
from gatetally.operators.counts import count_logins, label_months, login_month
from gatetally.operators.logins import filter_valid_users_and_times
from gatetally.operators.neighbours import with_previous
from gatetally.operators.skew import estimate_num_partitions

_ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}

# A user's consecutive logins are paired in blocks of 2 ** 20 seconds, about twelve days.
_TIME_BLOCK_BITS = (20,)


def active_users(logins: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1-, 7- and 30-day windows for every date with a login.

    On any date a user is counted through their latest active day, so it is enough to count users by
    active day and days until their next login. Only that small aggregate is exploded over the
    following days, not the user-level rows.
    """
    max_window_days = max(_ACTIVITY_WINDOW_DAYS.values())
    next_login_date = F.lead("login_date").over(
        Window.partitionBy("user_id").orderBy("login_date")
    )
    gap_counts = (
        filter_valid_users_and_times(logins)
        .select("user_id", "login_date")
        .distinct()
        .withColumn(
            "latest_for",
            F.least(F.datediff(next_login_date, "login_date"), F.lit(max_window_days)),
        )
        .groupBy("login_date", "latest_for")
        .agg(F.count("*").alias("users"))
    )
    window_counts = [
        F.sum(F.when(F.col("age") < days, F.col("users"))).alias(name)
        for name, days in _ACTIVITY_WINDOW_DAYS.items()
    ]
    return (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
        )
        .groupBy(F.date_add("login_date", "age").alias("login_date"))
        .agg(*window_counts)
        .filter(F.col("daily_users").isNotNull())
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def get_top_users(logins: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` users by login count per month, with their share of the monthly total.

    Spark applies the rank filter in every task before the shuffle, so no task processes a whole month.
    """
    user_counts = count_logins(
        filter_valid_users_and_times(logins), [login_month(), "user_id"]
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("total_logins"), "user_id")
    )
    top_users = user_counts.withColumn("user_rank", rank).filter(
        F.col("user_rank") <= limit
    )
    monthly = user_counts.groupBy("month").agg(
        F.sum("total_logins").alias("all_logins")
    )
    share = (F.col("total_logins") / F.col("all_logins")).alias("login_share")
    return label_months(
        top_users.join(monthly, "month").select(
            "month", "user_rank", "user_id", "total_logins", share
        )
    )


def build_user_profiles(logins: DataFrame) -> DataFrame:
    """Build one row per user with login count, active days, longest streak, and most frequent browser and country.

    Each user-month is first aggregated to one row per date, per browser and per country, with NULL in
    the other two dimensions. Triggers a count of the logins to size the shuffles.
    """
    login_aggs = [
        F.sum("total_logins").alias("total_logins"),
        F.min("first_login").alias("first_login"),
        F.max("last_login").alias("last_login"),
    ]
    login_time = F.timestamp_seconds("epoch_seconds")
    attribute_columns = ["browser_info", "country"]
    dimensions = ["login_date", *attribute_columns]
    dimension_structs = [
        F.struct(
            *(
                F.when(F.lit(name == dim), F.col(name)).alias(name)
                for name in dimensions
            )
        )
        for dim in dimensions
    ]
    valid_logins = filter_valid_users_and_times(logins)
    num_partitions = estimate_num_partitions(valid_logins)
    # Grouping sets would add another shuffle, using the session's default partition count.
    dimension_counts = (
        valid_logins.select("user_id", login_month(), "epoch_seconds", *dimensions)
        .repartition(num_partitions, "user_id", "month")
        .select(
            "user_id", "month", "epoch_seconds", F.inline(F.array(*dimension_structs))
        )
        .groupBy("user_id", "month", *dimensions)
        .agg(
            F.count("*").alias("total_logins"),
            F.min(login_time).alias("first_login"),
            F.max(login_time).alias("last_login"),
        )
    )
    # Gaps and islands: date minus rank is constant across consecutive dates.
    rank = F.row_number().over(
        Window.partitionBy("user_id", *attribute_columns).orderBy("login_date")
    )
    return (
        dimension_counts.repartition(num_partitions, "user_id", *attribute_columns)
        .withColumn("streak", F.unix_date("login_date") - rank)
        .groupBy("user_id", *attribute_columns, "streak")
        .agg(*login_aggs, F.count("login_date").alias("days"))
        .groupBy("user_id")
        .agg(
            F.sum(F.when(F.col("days") > 0, F.col("total_logins"))).alias(
                "total_logins"
            ),
            *login_aggs[1:],
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            _most_frequent("browser_info").alias("main_browser"),
            _most_frequent("country").alias("main_country"),
        )
    )


def retention(logins: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first login month."""
    cohort_month = F.min("month").over(Window.partitionBy("user_id"))
    months_since = month_number("month") - month_number("cohort_month")
    cohorts = (
        _get_active_months(logins)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
    )
    retention_rate = (F.col("active_users") / F.col("cohort_users")).alias("retention")
    return label_months(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users", retention_rate
    )


def compute_user_lifecycle(logins: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users per month."""
    previous_active_month = F.lag("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    monthly = (
        _get_active_months(logins)
        .withColumn("away", month_number("month") - month_number(previous_active_month))
        .groupBy("month")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("away").isNull()).alias("new_users"),
            F.count_if(F.col("away") == 1).alias("retained_users"),
            F.count_if(F.col("away") > 1).alias("returning_users"),
        )
    )
    # The global window is safe: there is only one row per calendar month.
    previous_month_window = Window.orderBy(month_number("month")).rangeBetween(-1, -1)
    previous_month_users = F.coalesce(
        F.sum("active_users").over(previous_month_window), F.lit(0)
    )
    return label_months(
        monthly.withColumn(
            "lapsed_users", previous_month_users - F.col("retained_users")
        )
    )


def count_browser_transitions(logins: DataFrame) -> DataFrame:
    """Count browser family transitions between each user's consecutive logins, and distinct users per transition."""
    browser_logins = (
        filter_valid_users_and_times(logins)
        .filter(browser_name("browser_info") != "")
        .select(
            "user_id", "epoch_seconds", browser_family("browser_info").alias("family")
        )
        .distinct()
    )
    transitions = (
        with_previous(
            browser_logins, ["user_id"], ["epoch_seconds", "family"], _TIME_BLOCK_BITS
        )
        .groupBy(
            F.col("previous_family").alias("from_family"),
            F.col("family").alias("to_family"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )
    return transitions.withColumn(
        "move_share",
        F.col("moves") / F.sum("moves").over(Window.partitionBy("from_family")),
    )


def _get_active_months(logins: DataFrame) -> DataFrame:
    return (
        filter_valid_users_and_times(logins).select("user_id", login_month()).distinct()
    )


def _most_frequent(column: str) -> Column:
    """Return the non-NULL value of ``column`` with the most ``total_logins``; ties go to the smallest value."""
    sort_key = F.struct((-F.col("total_logins")).alias("rarity"), column)
    return F.min(F.when(F.col(column).isNotNull(), sort_key))[column]
