"""Running login counts per calendar month.

There is no watermark: logins arrive months late and each must still correct its month. That costs
one row of state per month. Indexes always receive absolute totals, so a repeated write is harmless.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally import storage
from gatetally.endpoints import Index, Store
from gatetally.functions.frames import has_any_schema_id
from gatetally.functions.times import timestamp_to_date
from gatetally.operators import avro_logins, counts, json_logins
from gatetally.operators.logins import (
    filter_valid,
    filter_valid_times,
    drop_decoded_bytes,
    rejected,
)
from gatetally.operators.offsets import get_next_offsets
from gatetally.sinks.tables import KeyedTable, Table, sole_writer
from gatetally.sources.registry import Registry
from gatetally.sources.tables import POSITION_COLUMNS
from gatetally.sources.topics import Topic
from gatetally.streaming.feeds import OrderedFeed, unread_messages
from gatetally.streaming.runs import StateSize, StreamRun
from gatetally.streaming.stored_state import add_to_totals

MONTHLY_TOTALS_SCHEMA = "month string, total_logins bigint"
TOTALS_BY_TOPIC_SCHEMA = (
    "month string, avro_logins bigint, json_logins bigint, total_logins bigint"
)
TOTALS_BY_RUN_SCHEMA = (
    "month string, first_run_logins bigint, replayed_logins bigint, total_logins bigint"
)
BACKLOG_TOTALS_SCHEMA = "month string, new_logins bigint"
RANKING_SCHEMA = (
    "month string, total_logins bigint, busiest_rank int, login_share double"
)
UPDATE_LOG_SCHEMA = "batch_start date, month string, total_logins bigint"
OFFSETS_SCHEMA = "partition_id bigint, next_offset bigint"
QUARANTINE_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, reason string, msg_value binary"

_SOURCE_COLUMNS = ["topic", *POSITION_COLUMNS]


def count_avro(
    messages: DataFrame,
    registry: Registry,
    index: Index,
    quarantine: Table,
    run: StreamRun,
    latest_only: bool = False,
) -> None:
    """Maintain an Avro topic's monthly totals in ``index``, quarantining messages with no valid month.

    ``latest_only`` decodes every value with the latest schema instead of the one referenced in its header.
    """
    decoded = avro_logins.decode_values(messages, registry, latest_only)
    _count_and_quarantine(avro_logins.with_login_date(decoded), index, quarantine, run)


def count_avro_strictly(
    messages: DataFrame, registry: Registry, index: Index, run: StreamRun
) -> None:
    """Maintain monthly totals in ``index``, failing on any value that the latest schema cannot decode.

    The failing batch writes nothing and is retried on restart. Logins that decode but have an invalid
    timestamp are skipped.
    """
    logins = avro_logins.decode_values(
        messages, registry, latest_only=True, strict=True
    )
    run.upsert(
        counts.count_per_month(filter_valid_times(logins)), index, StateSize.SMALL
    )


def count_json(
    messages: DataFrame, index: Index, rejects: Table, run: StreamRun
) -> None:
    """Maintain a JSON topic's monthly totals in ``index``, using the date as written in each login.

    A NULL month cannot be a document id, so the count of those messages is stored in ``rejects``.
    """

    def write_batch(updated_totals: DataFrame, batch_key: str) -> None:
        with storage.cached(updated_totals):
            index.upsert(updated_totals.filter(F.col("month").isNotNull()), batch_key)
            null_month_totals = updated_totals.filter(F.col("month").isNull())
            if not null_month_totals.isEmpty():
                rejects.replace(null_month_totals, batch_key)

    run.each_batch(
        counts.count_per_month(json_logins.decode_values(messages)),
        write_batch,
        "update",
        StateSize.SMALL,
    )


def count_both_topics(
    avro_messages: DataFrame,
    json_messages: DataFrame,
    registry: Registry,
    index: Index,
    quarantine: Table,
    run: StreamRun,
) -> None:
    """Maintain the combined monthly totals of both topics in one index, so neither overwrites the other."""
    decoded_avro = avro_logins.with_login_date(
        avro_logins.decode_values(avro_messages, registry)
    )
    decoded_json = json_logins.decode_values(json_messages)
    combined = decoded_avro.withColumn("is_avro", F.lit(True)).unionByName(
        decoded_json.withColumn("is_avro", F.lit(False)), allowMissingColumns=True
    )
    subtotal_conditions = {
        "avro_logins": F.col("is_avro"),
        "json_logins": ~F.col("is_avro"),
    }
    _count_and_quarantine(combined, index, quarantine, run, subtotal_conditions)


def count_with_replay(
    messages: DataFrame,
    registry: Registry,
    index: Index,
    quarantine: Table,
    run: StreamRun,
) -> None:
    """Count an Avro topic like ``count_avro``, replaying messages whose schema was registered late.

    Messages with an unknown schema id are quarantined. On each start, those whose id is now registered
    are replayed exactly once through a second input stream. If they still fail to decode, they are
    quarantined again with the new reason. The quarantine table must contain only this job's messages.
    """
    columns = [*_SOURCE_COLUMNS, "msg_value"]
    replay_table = Table(
        messages.sparkSession, run.folder("released"), messages.select(*columns).schema
    )
    has_known_schema = has_any_schema_id("msg_value", registry.schema_ids)
    if quarantine.exists():
        replayable = quarantine.read().filter(
            (F.col("reason") == "unknown_schema") & has_known_schema
        )
        replay_table.append(
            replayable.join(replay_table.read(), _SOURCE_COLUMNS, "anti")
        )

    combined = messages.select(*columns, F.lit(False).alias("replayed")).unionByName(
        replay_table.stream().withColumn("replayed", F.lit(True))
    )
    decoded = avro_logins.with_login_date(avro_logins.decode_values(combined, registry))
    subtotal_conditions = {
        "first_run_logins": ~F.col("replayed"),
        "replayed_logins": F.col("replayed"),
    }
    _count_and_quarantine(decoded, index, quarantine, run, subtotal_conditions)


def count_backlog(
    topic: Topic,
    registry: Registry,
    committed_offsets: DataFrame,
    totals: KeyedTable,
    offsets_table: KeyedTable,
    run: StreamRun,
) -> None:
    """Count logins per month, starting from a consumer group's ``committed_offsets``.

    ``offsets_table`` is updated after each batch's totals are written. Saved offsets take precedence over
    the group's commits, so even a run with a new checkpoint does not double-count.
    """
    messages = unread_messages(topic, committed_offsets, offsets_table, run)

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        summary = batch_df.groupBy("partition_id", "month").agg(
            F.count("*").alias("messages"), F.max("msg_offset").alias("msg_offset")
        )
        with storage.cached(summary):
            monthly_counts = (
                summary.dropna()
                .groupBy("month")
                .agg(F.sum("messages").alias("new_logins"))
            )
            add_to_totals(totals, counts.label_months(monthly_counts), batch_key)
            add_to_totals(
                offsets_table,
                get_next_offsets(summary),
                batch_key,
                greatest=["next_offset"],
            )

    decoded = avro_logins.with_login_date(avro_logins.decode_values(messages, registry))
    run.each_batch(decoded.select(*POSITION_COLUMNS, counts.login_month()), write_batch)


def rank_months(logins: DataFrame, ranking: Store, run: StreamRun) -> None:
    """Rank months by login volume. Any login can affect every rank, so each batch rewrites the full ranking."""

    def write_batch(totals: DataFrame, batch_key: str) -> None:
        ranking.replace(counts.rank_by_volume(totals), batch_key)

    run.each_batch(
        counts.count_per_month(filter_valid_times(logins)),
        write_batch,
        "complete",
        StateSize.SMALL,
    )


def replay_by_quarter(logins: DataFrame, update_log: Table, checkpoint: str) -> None:
    """Replay logins through the running count in arrival order and log the updates it emits.

    Each calendar quarter of ``received_at`` is one micro-batch. Later runs process only new logins.
    If those fall in a quarter that was already replayed, that quarter's months are logged again.
    """
    quarter = F.trunc(timestamp_to_date("received_at"), "quarter")
    run = StreamRun(checkpoint)
    feed = OrderedFeed(
        filter_valid_times(logins).select("login_date", quarter.alias("batch_start")),
        F.col("batch_start"),
        run,
    )
    # Quarters arrive oldest first, so a month's latest quarter identifies the batch that updated it.
    updates = feed.stream.groupBy(counts.login_month()).agg(
        F.max("batch_start").alias("batch_start"), F.count("*").alias("total_logins")
    )
    with run.handling(
        counts.label_months(updates), update_log.append, "update", StateSize.SMALL
    ) as query:
        feed.deliver(query.processAllAvailable)


def _count_and_quarantine(
    decoded: DataFrame,
    index: Index,
    quarantine: Table,
    run: StreamRun,
    subtotal_conditions: Mapping[str, Column] | None = None,
) -> None:
    """Count messages by the month of ``login_date`` and quarantine those with a rejection ``reason``.

    A streaming aggregation is its query's only output, so quarantining would need a second query that
    reads and decodes the whole topic again. Running totals are stored in a table next to the checkpoint
    instead. ``subtotal_conditions`` maps additional count columns to the predicate for each.
    """
    conditions = {**(subtotal_conditions or {}), "total_logins": F.lit(True)}
    schema = ", ".join(["month string", *(f"{name} bigint" for name in conditions)])
    totals = KeyedTable(decoded.sparkSession, run.folder("totals"), schema, ["month"])

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        already_quarantined = quarantine.written_by(batch_key)
        if already_quarantined is not None:
            # Exclude rows quarantined by an interrupted attempt at this batch, even if their schema is now known.
            batch_df = batch_df.join(already_quarantined, _SOURCE_COLUMNS, "anti")
        # Valid messages aggregate to one row per month, while each rejected message keeps its own row.
        reject_keys = [
            F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
            for name in _SOURCE_COLUMNS
        ]
        aggregated = batch_df.groupBy("month", *reject_keys, "reason", "msg_value").agg(
            *[F.count_if(name).alias(name) for name in conditions]
        )
        with storage.cached(aggregated):
            if not rejected(aggregated).isEmpty():
                quarantine.append(rejected(aggregated), batch_key)
            increments = counts.label_months(
                filter_valid(aggregated).select("month", *conditions)
            )
            updated_totals = add_to_totals(totals, increments, batch_key)
        index.upsert(updated_totals, batch_key)

    flags = [condition.alias(name) for name, condition in conditions.items()]
    columns = [*_SOURCE_COLUMNS, "reason", "msg_value", counts.login_month(), *flags]
    with sole_writer(index, quarantine, totals):
        run.each_batch(drop_decoded_bytes(decoded).select(*columns), write_batch)
