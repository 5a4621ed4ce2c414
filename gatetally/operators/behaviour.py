"""Per-account login patterns over time: sessions, bursts and country changes.

The data is skewed: a shared account can produce a third of all logins. Raw rows are therefore always
grouped by account and time bucket, never by account alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.text import UNKNOWN_COUNTRY, names_a_place, place
from gatetally.functions.times import (
    DAY,
    MAX_EPOCH_SECONDS,
    is_valid_epoch,
    period_number,
)
from gatetally.operators.logins import LOGIN_FIELDS
from gatetally.operators.skew import salted_join, estimate_num_partitions
from gatetally.storage import materialize


def build_partial_sessions(
    logins: DataFrame, gap_seconds: int, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate each account's logins into at most one partial session per ``gap_seconds`` bucket.

    Logins in the same bucket always belong to the same session. The output for a hot account is
    bounded by its active time, not its login volume: 48 rows per day with a 30-minute gap.
    ``num_partitions`` defaults to ``estimate_num_partitions(logins)``.
    """
    return (
        logins.select(
            "user_id",
            "epoch_seconds",
            period_number("epoch_seconds", gap_seconds).alias("_cell"),
        )
        .repartition(
            num_partitions or estimate_num_partitions(logins), "user_id", "_cell"
        )
        .groupBy("user_id", "_cell")
        .agg(
            F.min("epoch_seconds").alias("first_second"),
            F.max("epoch_seconds").alias("last_second"),
            F.count("*").alias("total_logins"),
        )
        .drop("_cell")
    )


def with_session_start(
    partial_sessions: DataFrame, gap_seconds: int, num_partitions: int | None = None
) -> DataFrame:
    """Add ``session_second``, the start of the full session, to possibly overlapping partial sessions.

    ``num_partitions`` defaults to ``estimate_num_partitions(partial_sessions)``. The result is
    partitioned by account, so grouping it by account and session needs no further shuffle.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_second", "last_second")
    active_until = F.max("last_second").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("first_second") - active_until <= gap_seconds
    return (
        partial_sessions.repartition(
            num_partitions or estimate_num_partitions(partial_sessions), "user_id"
        )
        .withColumn(
            "_opens", F.when(continues_session, None).otherwise(F.col("first_second"))
        )
        .withColumn("session_second", F.max("_opens").over(user_window))
        .drop("_opens")
    )


def daily_concurrency(logins: DataFrame, timeout: int) -> DataFrame:
    """Return each date's peak number of concurrent accounts and the time it was first reached.

    An account is active for ``timeout`` seconds after a login. Each session emits +1 at its start and
    -1 at its end. Sessions are split at midnight, so each running sum is bounded by the seconds in a
    day rather than the number of sessions. Triggers a count of the logins to size the shuffles.
    """
    num_partitions = estimate_num_partitions(logins)
    sessions = (
        with_session_start(
            build_partial_sessions(logins, timeout, num_partitions),
            timeout,
            num_partitions,
        )
        .groupBy("user_id", F.col("session_second").alias("start"))
        .agg(
            F.least(F.max("last_second") + timeout, F.lit(MAX_EPOCH_SECONDS + 1)).alias(
                "end"
            )
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    period_number("start", DAY), period_number(F.col("end") - 1, DAY)
                )
            ),
        )
    )
    day_start = F.col("day") * DAY
    start_event = F.struct(
        F.greatest("start", day_start).alias("second"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        F.least("end", day_start + DAY).alias("second"), F.lit(-1).alias("change")
    )
    peak = F.max(F.struct("users", (-F.col("second")).alias("earliness")))
    return (
        sessions.select("day", F.inline(F.array(start_event, end_event)))
        .repartition(num_partitions, "day", "second")
        .groupBy("day", "second")
        .agg(F.sum("change").alias("change"))
        .repartition(num_partitions, "day")
        .withColumn(
            "users", F.sum("change").over(Window.partitionBy("day").orderBy("second"))
        )
        .groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("login_date"))
        .agg(
            peak["users"].alias("peak_users"),
            F.timestamp_seconds(-peak["earliness"]).alias("peak_time"),
        )
    )


def detect_bursts(logins: DataFrame, window_seconds: int, threshold: int) -> DataFrame:
    """Find the accounts and tumbling windows with at least ``threshold`` distinct logins.

    Duplicates fall in the same window, so one shuffle covers both deduplication and aggregation. Batch
    input is counted first to size that shuffle; streaming input uses its state store partitioning.
    """
    login_time = F.timestamp_seconds("epoch_seconds")
    window_start = F.timestamp_seconds(
        period_number("epoch_seconds", window_seconds) * window_seconds
    )
    windowed = logins.select(*LOGIN_FIELDS, window_start.alias("window_start"))
    if not logins.isStreaming:
        windowed = windowed.repartition(
            estimate_num_partitions(logins), "user_id", "window_start"
        )
    return (
        windowed.distinct()
        .groupBy("user_id", "window_start")
        .agg(
            F.count("*").alias("distinct_logins"),
            F.min(login_time).alias("first_login"),
            F.max(login_time).alias("last_login"),
        )
        .filter(F.col("distinct_logins") >= threshold)
    )


def select_logins_with_country(logins: DataFrame) -> DataFrame:
    """Select the user, time and normalised country (``place``) of logins with a known country."""
    with_country = logins.filter(names_a_place("country"))
    return with_country.select(
        "user_id", "epoch_seconds", place("country").alias("place")
    )


def detect_country_changes(
    logins_with_country: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Find logins made at most ``max_gap_seconds`` after the account's last login from another country.

    Logins are sorted per account and time bucket (at least a day), and each bucket includes a copy of
    the end of the previous one. The last login from another country immediately precedes the current
    run of same-country logins, so no self-join is needed.
    """
    epoch = F.col("epoch_seconds")
    bucket_seconds = max(DAY, max_gap_seconds)
    login_bucket = period_number(epoch, bucket_seconds)
    buckets = F.explode(
        F.sequence(login_bucket, period_number(epoch + max_gap_seconds, bucket_seconds))
    )
    bucket_window = Window.partitionBy("user_id", "_stretch").orderBy(epoch, "place")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    prev_country_time = F.when(
        F.lag("place").over(bucket_window) != F.col("place"),
        F.lag(epoch).over(bucket_window),
    )
    gap = F.when(F.col("_next") == epoch, 0).otherwise(
        epoch - F.max("_moved_at").over(running_window)
    )
    return (
        logins_with_country.distinct()
        .withColumn("_stretch", buckets)
        .withColumns(
            {"_moved_at": prev_country_time, "_next": F.lead(epoch).over(bucket_window)}
        )
        .withColumn("gap_seconds", gap)
        .filter(
            (F.col("_stretch") == login_bucket)
            & (F.col("gap_seconds") <= max_gap_seconds)
        )
        .select(
            "user_id",
            F.timestamp_seconds(epoch).alias("login_time"),
            "place",
            "gap_seconds",
        )
    )


def with_last_known_country(logins: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join each login to its account's latest observation, adding ``country`` and ``seen_seconds``.

    Both inputs are aggregated to one row per account and second, breaking ties by the smallest country.
    The latest observation is forward-filled within each day and across days, which avoids a range join.
    """
    time_keys = ["user_id", "epoch_seconds"]
    day_keys = ["user_id", "day"]
    valid = observations.filter(
        is_valid_epoch("epoch_seconds") & ~F.col("country").isin("", UNKNOWN_COUNTRY)
    )
    observation = F.struct(
        F.col("epoch_seconds").alias("seen_seconds"), F.min("country").alias("country")
    )
    per_second = materialize(
        valid.select(*time_keys, "country")
        .unionByName(logins.select(*time_keys), allowMissingColumns=True)
        .groupBy(*time_keys)
        .agg(
            F.when(F.count("country") > 0, observation).alias("seen"),
            F.count_if(F.isnull("country")).alias("logins"),
        )
    ).withColumn("day", period_number("epoch_seconds", DAY))

    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = Window.partitionBy(*day_keys).orderBy("epoch_seconds")
    per_day = per_second.groupBy(*day_keys).agg(F.max("seen").alias("seen"))
    latest = (
        per_second.join(
            per_day.select(
                *day_keys, F.max("seen").over(prior_days_window).alias("earlier")
            ),
            day_keys,
        )
        .withColumn("seen", F.coalesce(F.max("seen").over(intraday_window), "earlier"))
        .filter(F.col("logins") > 0)
        .select(*time_keys, "logins", "seen.*")
    )
    enriched = salted_join(logins, materialize(latest), time_keys, weight="logins")
    return enriched.select(*logins.columns, "country", "seen_seconds")
