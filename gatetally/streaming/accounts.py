"""Streaming jobs that maintain per-user tables. Late logins are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.endpoints import Index
from gatetally.functions.times import (
    DAY,
    MIN_EPOCH_SECONDS,
    HOUR,
    MINUTE,
    period_number,
)
from gatetally.operators import behaviour
from gatetally.operators.counts import count_per_month
from gatetally.operators.logins import LOGIN_FIELDS, filter_valid_users_and_times
from gatetally.operators.skew import estimate_num_partitions
from gatetally.sinks.tables import KeyedTable, Table, sole_writer
from gatetally.storage import cached
from gatetally.streaming.runs import StateSize, StreamRun
from gatetally.streaming.stored_state import (
    cell,
    days_between,
    build_cell_filter,
    with_history,
)

USER_MONTHS_SCHEMA = (
    "doc_id string, user_id bigint, month string, total_logins bigint, counted boolean"
)
LAST_LOGINS_SCHEMA = "user_id bigint, last_login timestamp, country string, browser_info string, total_logins bigint"
SESSIONS_SCHEMA = "user_id bigint, first_second bigint, last_second bigint, total_logins bigint, cell bigint"
BURSTS_SCHEMA = (
    "user_id bigint, window_start timestamp, distinct_logins bigint, first_login timestamp, "
    "last_login timestamp"
)
COUNTRY_HOPS_SCHEMA = (
    "user_id bigint, login_time timestamp, place string, gap_seconds bigint"
)

_LOGIN_HISTORY_SCHEMA = "user_id bigint, epoch_seconds bigint, browser_info string, country string, cell bigint"
_LOCATION_HISTORY_SCHEMA = (
    "user_id bigint, epoch_seconds bigint, place string, cell bigint"
)

# The few sessions longer than a day are stored under this out-of-range day, which every batch scans.
_LONG_SESSION_SENTINEL_DAY = MIN_EPOCH_SECONDS // DAY - 10


def count_per_user_and_month(logins: DataFrame, index: Index, run: StreamRun) -> None:
    """Upsert running totals with ``<user>:<month>`` as the ``doc_id``, overwriting any stored total."""
    totals = count_per_month(filter_valid_users_and_times(logins), by=["user_id"])
    documents = totals.withColumns(
        {"doc_id": F.concat_ws(":", "user_id", "month"), "counted": F.lit(True)}
    )
    run.upsert(documents, index, StateSize.LARGE)


def track_last_login(logins: DataFrame, index: Index, run: StreamRun) -> None:
    """Upsert each user's latest login by event time, so a late arrival never overwrites a newer login."""
    latest = F.max(F.struct("epoch_seconds", "received_at", "country", "browser_info"))
    user_stats = (
        filter_valid_users_and_times(logins)
        .groupBy("user_id")
        .agg(latest.alias("latest"), F.count("*").alias("total_logins"))
    )
    last_login = F.timestamp_seconds("latest.epoch_seconds").alias("last_login")
    latest_logins = user_stats.select(
        "user_id", last_login, "latest.country", "latest.browser_info", "total_logins"
    )
    run.upsert(latest_logins, index, StateSize.LARGE)


def track_sessions(
    logins: DataFrame,
    sessions: KeyedTable,
    run: StreamRun,
    gap_seconds: int = 30 * MINUTE,
) -> None:
    """Maintain one row per session, keyed by ``user_id`` and ``first_second`` and ideally sorted by ``cell``.

    ``session_window`` either needs a watermark or rewrites all sessions in every batch. Instead, each batch
    is merged only with nearby stored sessions, and any that the merge supersedes are deleted.
    """

    def merge_sessions(
        partial_sessions: DataFrame, num_partitions: int, batch_key: str
    ) -> None:
        # If a stored session's start time changes, also emit a tombstone for its old key.
        is_superseded = F.col("stored") & (
            F.col("first_second") != F.col("session_second")
        )
        tombstone_flag = F.explode(
            F.when(is_superseded, F.lit([False, True])).otherwise(F.lit([False]))
        )
        key = F.when(F.col("obsolete"), F.col("first_second")).otherwise(
            F.col("session_second")
        )
        changes = (
            behaviour.with_session_start(partial_sessions, gap_seconds, num_partitions)
            .withColumn("obsolete", tombstone_flag)
            .groupBy("user_id", key.alias("first_second"), "obsolete")
            .agg(
                F.max("last_second").alias("last_second"),
                F.sum("total_logins").alias("total_logins"),
            )
        )
        is_long = F.col("last_second") - F.col("first_second") > DAY
        day = F.when(is_long, _LONG_SESSION_SENTINEL_DAY).otherwise(
            period_number("first_second", DAY)
        )
        changes = changes.withColumn("cell", cell(day)).sortWithinPartitions("cell")
        sessions.upsert(changes, batch_key, deleted=F.col("obsolete"))

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        num_partitions = estimate_num_partitions(batch_df)
        new_sessions = behaviour.build_partial_sessions(
            batch_df, gap_seconds, num_partitions
        ).withColumn("stored", F.lit(False))
        if not sessions.exists():
            merge_sessions(new_sessions, num_partitions, batch_key)
            return
        with cached(new_sessions), sole_writer(sessions), cached(
            _find_overlapping_sessions(
                sessions, new_sessions, gap_seconds, num_partitions
            )
        ) as overlapping:
            partial_sessions = new_sessions.unionByName(
                overlapping.withColumn("stored", F.lit(True))
            )
            merge_sessions(
                partial_sessions, estimate_num_partitions(partial_sessions), batch_key
            )

    run.each_batch(
        filter_valid_users_and_times(logins).select("user_id", "epoch_seconds"),
        write_batch,
    )


def alert_on_bursts(
    logins: DataFrame,
    alerts: KeyedTable,
    run: StreamRun,
    window_seconds: int = 5 * MINUTE,
    threshold: int = 10,
) -> None:
    """Upsert an alert for each user and window with a burst of distinct logins, ignoring duplicates.

    Each batch recomputes the affected windows from history, with parallelism scaled to their size.
    Spark's state store would use a fixed number of partitions regardless of the size of the backlog.
    """
    history = Table(logins.sparkSession, run.folder("history"), _LOGIN_HISTORY_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        partitioned_logins = batch_df.repartitionByRange(
            estimate_num_partitions(batch_df), "epoch_seconds", "user_id"
        )
        with sole_writer(history):
            affected_logins = with_history(
                history,
                partitioned_logins,
                batch_key,
                reach=window_seconds,
                neighbours=0,
            )
        alerts.upsert(
            behaviour.detect_bursts(affected_logins, window_seconds, threshold),
            batch_key,
        )

    run.each_batch(
        filter_valid_users_and_times(logins).select(*LOGIN_FIELDS), write_batch
    )


def alert_on_country_hops(
    logins: DataFrame, alerts: KeyedTable, run: StreamRun, max_gap_seconds: int = HOUR
) -> None:
    """Upsert an alert for each login that closely follows one by the same user from another country.

    A late login can add alerts or shorten their gaps but cannot invalidate one, so alerts are never deleted.
    """
    stream = behaviour.select_logins_with_country(filter_valid_users_and_times(logins))
    history = Table(
        logins.sparkSession, run.folder("history"), _LOCATION_HISTORY_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        with sole_writer(history):
            affected_logins = with_history(
                history, batch_df, batch_key, reach=max_gap_seconds
            )
        alerts.upsert(
            behaviour.detect_country_changes(affected_logins, max_gap_seconds),
            batch_key,
        )

    run.each_batch(stream, write_batch)


def _find_overlapping_sessions(
    sessions: KeyedTable, new_sessions: DataFrame, gap_seconds: int, num_partitions: int
) -> DataFrame:
    """Return stored sessions within ``gap_seconds`` of the time range spanned by each user's new sessions."""
    start = F.col("first_second")
    end = F.col("last_second")
    cell_filter = build_cell_filter(
        new_sessions,
        F.array_append(
            days_between(start - gap_seconds - DAY, end + gap_seconds),
            _LONG_SESSION_SENTINEL_DAY,
        ),
    )
    join_condition = (
        (F.col("user_id") == F.col("account"))
        & (end >= F.col("since"))
        & (start <= F.col("until"))
    )

    def filter_overlapping(stored_sessions: DataFrame) -> DataFrame:
        candidates = stored_sessions.filter(cell_filter)
        # Unless the ranges are small enough to broadcast, the join shuffles the sessions into the same partitions.
        user_ranges = (
            new_sessions.repartition(
                max(num_partitions, estimate_num_partitions(candidates)), "user_id"
            )
            .groupBy(F.col("user_id").alias("account"))
            .agg(
                (F.min(start) - gap_seconds).alias("since"),
                (F.max(end) + gap_seconds).alias("until"),
            )
        )
        return candidates.join(user_ranges, join_condition, "semi")

    # A key's session only grows, so if an older version passes the filter, all newer versions do too.
    return sessions.read(filter_overlapping).drop("cell")
