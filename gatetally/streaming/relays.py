"""Streaming jobs that archive, render, convert or deduplicate a topic's messages."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.text import event_text
from gatetally.functions.times import month_label, timestamp_to_date
from gatetally.operators import avro_logins, json_logins
from gatetally.operators.logins import LOGIN_FIELDS, filter_valid, rejected
from gatetally.operators.offsets import get_next_offsets
from gatetally.sinks.tables import KeyedTable, Table, sole_writer
from gatetally.sources.registry import Registry
from gatetally.sources.tables import POSITION_COLUMNS
from gatetally.sources.topics import Topic
from gatetally.storage import cached
from gatetally.streaming.feeds import unread_messages
from gatetally.streaming.runs import StateSize, StreamRun
from gatetally.streaming.stored_state import add_to_totals

RENDERED_LOGINS_SCHEMA = (
    "partition_id bigint, msg_offset bigint, country string, user_id int, epoch_seconds bigint, "
    "browser_info string, event_text string"
)
TIME_REPAIRS_SCHEMA = "partition_id bigint, msg_offset bigint, time_repaired boolean"
DISTINCT_LOGINS_SCHEMA = (
    "user_id int, epoch_seconds bigint, browser_info string, country string"
)


def archive(messages: DataFrame, path: str, run: StreamRun) -> None:
    """Archive every message unchanged, partitioned by month. The output can be read back as a topic."""
    month = month_label(timestamp_to_date("msg_time"))
    run.append_files(
        messages.withColumn("msg_month", month), path, partition_by=["msg_month"]
    )


def route_dead_letters(
    messages: DataFrame, registry: Registry, path: str, run: StreamRun
) -> None:
    """Append each Avro message without a valid login to ``path``, with its original columns and a reason."""
    decoded = avro_logins.with_login_date(avro_logins.decode_values(messages, registry))
    run.append_files(rejected(decoded).select(*messages.columns, "reason"), path)


def render_logins(
    messages: DataFrame, registry: Registry, path: str, run: StreamRun
) -> None:
    """Append each message with a decodable key and value to ``path``, adding a human-readable ``event_text``."""
    run.append_files(_render_messages(messages, registry), path)


def render_backlog(
    topic: Topic,
    registry: Registry,
    committed_offsets: DataFrame,
    target: Table,
    offsets_table: KeyedTable,
    run: StreamRun,
) -> None:
    """Render logins starting from a consumer group's ``committed_offsets``, saving offsets after each write."""

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        target.append(_render_messages(batch_df, registry), batch_key)
        add_to_totals(
            offsets_table,
            get_next_offsets(batch_df),
            batch_key,
            greatest=["next_offset"],
        )

    with sole_writer(target, offsets_table):
        run.each_batch(
            unread_messages(topic, committed_offsets, offsets_table, run), write_batch
        )


def bridge_to_json(
    messages: DataFrame,
    registry: Registry,
    target: Topic,
    quarantine: Table,
    run: StreamRun,
) -> None:
    """Convert Avro logins to JSON, preserving each message's source partition and offset."""
    decoded = avro_logins.with_login_date(avro_logins.decode_values(messages, registry))
    _relay_and_quarantine(
        decoded.drop("country"), json_logins.encode_messages, target, quarantine, run
    )


def migrate_to_avro(
    messages: DataFrame,
    registry: Registry,
    target: Topic,
    quarantine: Table,
    run: StreamRun,
) -> None:
    """Convert JSON logins to keyed Avro. Reruns convert only new messages.

    JSON logins have no country, so they all get the same key. Partitioning by key would put the whole
    history in one partition, so each message keeps its source partition and offset.
    """
    encode = partial(avro_logins.encode_messages, registry=registry)
    _relay_and_quarantine(
        json_logins.to_records(messages), encode, target, quarantine, run
    )


def repair_avro_logins(
    messages: DataFrame,
    registry: Registry,
    target: Topic,
    quarantine: Table,
    time_repairs: Table,
    run: StreamRun,
) -> None:
    """Re-encode Avro logins with the latest schema, keyed by their own country and with timestamps in seconds.

    The partition and offset of each message whose timestamp was corrected are appended to ``time_repairs``.
    """
    validated = avro_logins.with_times_in_seconds(
        avro_logins.decode_values(messages, registry)
    )
    encode = partial(avro_logins.encode_messages, registry=registry)
    _relay_and_quarantine(
        validated,
        encode,
        target,
        quarantine,
        run,
        {time_repairs: F.col("reason").isNull() & F.col("time_repaired")},
    )


def deduplicate_logins(
    messages: DataFrame, registry: Registry, target: Table, run: StreamRun
) -> None:
    """Append each distinct login from an Avro topic once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a login to one task. Partial aggregation combines
    them before the shuffle; a login is new if the first and latest batches containing it are the same.
    """

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        target.append(
            batch_df.filter(F.col("first_batch") == F.col("latest_batch")), batch_key
        )

    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
    seen_logins = (
        filter_valid(avro_logins.decode_values(messages, registry))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*LOGIN_FIELDS)
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("latest_batch"),
        )
    )
    run.each_batch(seen_logins, write_batch, "update", StateSize.LARGE)


def _render_messages(messages: DataFrame, registry: Registry) -> DataFrame:
    complete_logins = avro_logins.drop_incomplete(
        avro_logins.decode_messages(messages, registry)
    )
    fields = [
        F.col("key_country").alias("country"),
        "user_id",
        "epoch_seconds",
        "browser_info",
    ]
    return complete_logins.select(
        *POSITION_COLUMNS, *fields, event_text(*fields).alias("event_text")
    )


def _relay_and_quarantine(
    validated: DataFrame,
    encode: Callable[[DataFrame], DataFrame],
    target: Topic,
    quarantine: Table,
    run: StreamRun,
    audit_logs: Mapping[Table, Column] | None = None,
) -> None:
    """Forward valid rows and quarantine the rest. Each ``audit_logs`` table gets the rows matching its condition.

    The few side-output rows are selected in a single pass. Tables with no rows in a batch are not written.
    """
    side_outputs = {quarantine: F.col("reason").isNotNull(), **(audit_logs or {})}

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(
            batch_df.filter(reduce(operator.or_, side_outputs.values()))
        ) as side_output_rows:
            for table, condition in side_outputs.items():
                if not side_output_rows.filter(condition).isEmpty():
                    table.append(side_output_rows.filter(condition), batch_key)
        target.mirror(encode(filter_valid(batch_df)), batch_key)

    with sole_writer(*side_outputs):
        run.each_batch(validated, write_batch)
