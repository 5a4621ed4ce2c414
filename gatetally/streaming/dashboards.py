"""Streaming jobs for operational dashboards: recent traffic, finalized daily totals and delivery latency."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.times import (
    DAY,
    date_to_epoch_seconds,
    timestamp_to_date,
    to_epoch_seconds,
)
from gatetally.operators.counts import count_logins
from gatetally.operators.logins import filter_valid_times
from gatetally.operators.skew import broadcast_if_small
from gatetally.sinks.tables import KeyedTable, Table, sole_writer
from gatetally.sources.tables import LOGIN_EVENTS_SCHEMA, POSITION_COLUMNS
from gatetally.streaming.runs import StateSize, StreamRun
from gatetally.streaming.stored_state import add_to_totals

COUNTRY_WINDOWS_SCHEMA = (
    "window_start timestamp, window_end timestamp, country string, total_logins bigint"
)
CLOSED_DAYS_SCHEMA = "login_date date, closed_logins bigint"
LATE_LOGINS_SCHEMA = f"{LOGIN_EVENTS_SCHEMA}, login_date date"
DAILY_LATENCY_SCHEMA = (
    "msg_date date, matched bigint, slow bigint, total_micros bigint, max_micros bigint"
)

_COUNTRY_SLIDES_SCHEMA = "start bigint, country string, total_logins bigint"
_OPEN_DAYS_SCHEMA = f"{CLOSED_DAYS_SCHEMA}, last_received bigint"
_MICROS_PER_SECOND = 1_000_000


def count_sliding_by_country(
    logins: DataFrame,
    index: KeyedTable,
    run: StreamRun,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> None:
    """Upsert login counts per country and sliding event-time window.

    One query pre-aggregates each batch per slide interval, and a second rolls those counts up into sliding
    windows. ``window_duration`` must be a multiple of ``slide_duration``. Late logins are still counted, so
    state grows with time and the number of countries, but not with traffic.
    """
    slide_counts = Table(
        logins.sparkSession, run.folder("steps"), _COUNTRY_SLIDES_SCHEMA
    )
    tumbling_window = F.window(F.timestamp_seconds("epoch_seconds"), slide_duration)

    def write_slide_counts(batch_df: DataFrame, batch_key: str) -> None:
        slide_counts.append(
            count_logins(batch_df, [tumbling_window, "country"]).withColumn(
                "start", F.unix_seconds("window.start")
            ),
            batch_key,
        )

    windows = slide_counts.stream().groupBy(
        F.window(F.timestamp_seconds("start"), window_duration, slide_duration),
        "country",
    )
    totals = windows.agg(F.sum("total_logins").alias("total_logins"))
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    slide_run = dataclasses.replace(run, checkpoint=run.folder("counting"))
    with sole_writer(slide_counts), slide_run.handling(
        filter_valid_times(logins), write_slide_counts, "append", StateSize.NONE
    ) as slide_query:
        if run.until_caught_up:
            slide_query.awaitTermination()
        with run.handling(
            totals.withColumns(bounds).drop("window"),
            index.upsert,
            "update",
            StateSize.LARGE,
        ) as window_query:
            # End the job as soon as either query stops or fails.
            while not window_query.awaitTermination(1) and (
                run.until_caught_up or not slide_query.awaitTermination(1)
            ):
                pass


def close_days(
    logins: DataFrame,
    closed_days: Table,
    late_logins: Table,
    run: StreamRun,
    grace_seconds: int = DAY,
) -> None:
    """Write each date's final total to ``closed_days`` once, ``grace_seconds`` after the date ends.

    Only ``received_at`` advances time, so a future-dated login cannot close a date early as it would with
    an event-time watermark. Logins that arrive after their date has closed go to ``late_logins``.
    Batches must arrive in ``received_at`` order, for example from an ``OrderedFeed``.
    """
    open_days = _get_open_days_table(closed_days, run)
    closes_at = date_to_epoch_seconds("login_date") + DAY + grace_seconds
    received_at = to_epoch_seconds("received_at")

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        already_closed = broadcast_if_small(closed_days.read())
        is_late = F.col("closed_logins").isNotNull() | (received_at >= closes_at)
        joined = batch_df.join(already_closed, "login_date", "left")
        late_logins.append(joined.filter(is_late), batch_key)
        increments = joined.groupBy("login_date").agg(
            F.count_if(~is_late).alias("closed_logins"),
            F.max(received_at).alias("last_received"),
        )
        add_to_totals(open_days, increments, batch_key, greatest=["last_received"])
        daily_totals = open_days.read()
        max_received_at = daily_totals.agg(F.max("last_received")).scalar()
        closed_days.append(
            daily_totals.filter(closes_at <= max_received_at).join(
                already_closed, "login_date", "anti"
            ),
            batch_key,
        )

    run.each_batch(filter_valid_times(logins), write_batch)


def close_remaining_days(closed_days: Table, run: StreamRun) -> None:
    """Close the dates that ``close_days`` left open. Call this only when no more input will arrive."""
    closed_days.append(
        _get_open_days_table(closed_days, run)
        .read()
        .join(closed_days.read(), "login_date", "anti")
    )


def monitor_delivery_latency(
    reports: DataFrame,
    messages: DataFrame,
    daily_latency: KeyedTable,
    run: StreamRun,
    max_latency_seconds: int = 120,
    slow_threshold_seconds: int = 1,
) -> None:
    """Join acknowledgements to their messages and maintain per-day metrics in ``daily_latency``.

    A report matches if it arrived at most ``max_latency_seconds`` after the message was sent. Either stream
    may lag the other indefinitely, so the join has no watermark and keeps both sides in on-disk state,
    where each batch looks up only its own partitions and offsets.
    """
    acks = (
        reports.filter(F.col("error_code").isNull())
        .select("report_id", *POSITION_COLUMNS, "reported_at")
        .dropna()
    )
    latency_micros = F.unix_micros("reported_at") - F.unix_micros("msg_time")
    matches = acks.dropDuplicates(["report_id"]).join(
        messages.select(*POSITION_COLUMNS, "msg_time"), POSITION_COLUMNS
    )

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        increments = (
            batch_df.filter(
                latency_micros.between(0, max_latency_seconds * _MICROS_PER_SECOND)
            )
            .groupBy(timestamp_to_date("msg_time").alias("msg_date"))
            .agg(
                F.count("*").alias("matched"),
                F.count_if(
                    latency_micros > slow_threshold_seconds * _MICROS_PER_SECOND
                ).alias("slow"),
                F.sum(latency_micros).alias("total_micros"),
                F.max(latency_micros).alias("max_micros"),
            )
        )
        add_to_totals(daily_latency, increments, batch_key, greatest=["max_micros"])

    run.each_batch(matches, write_batch, state=StateSize.LARGE)


def latency_in_milliseconds() -> list[Column]:
    """Return mean and maximum latency columns, in milliseconds, for ``DAILY_LATENCY_SCHEMA`` rows."""
    return [
        (F.col("total_micros") / F.col("matched") / 1000).alias("mean_latency_ms"),
        (F.col("max_micros") / 1000).alias("max_latency_ms"),
    ]


def _get_open_days_table(closed_days: Table, run: StreamRun) -> KeyedTable:
    return KeyedTable(
        closed_days.spark, run.folder("days"), _OPEN_DAYS_SCHEMA, ["login_date"]
    )
