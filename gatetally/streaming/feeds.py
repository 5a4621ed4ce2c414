"""Sources for streaming jobs that resume a topic from saved offsets or need ordered input."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from gatetally import storage
from gatetally.sinks.tables import KeyedTable, Table
from gatetally.sources.tables import stream_parquet
from gatetally.sources.topics import Topic
from gatetally.streaming.runs import StreamRun


def unread_messages(
    topic: Topic,
    committed_offsets: DataFrame,
    offsets_table: KeyedTable,
    run: StreamRun,
) -> DataFrame:
    """Stream a topic from the job's saved offsets, falling back to a consumer group's ``committed_offsets``."""
    saved_offsets = offsets_table.read()
    starting_offsets = (
        committed_offsets.select(*saved_offsets.columns)
        .join(saved_offsets, "partition_id", "anti")
        .unionByName(saved_offsets)
    )
    # Pin the starting offsets on the first run, since a directory's files may arrive out of offset order.
    return topic.stream_from(
        Table(topic.spark, run.folder("start"), saved_offsets.schema).replace(
            starting_offsets, "start"
        )
    )


class OrderedFeed:
    """Exposes ``source`` as a ``stream`` with one micro-batch per ``period`` date, oldest first.

    Files can arrive in any order, so the backlog is first partitioned by period, writing each row once.
    The partitions are then moved into the stream's input directory one at a time. Every step is safe to
    retry after a crash.
    """

    def __init__(self, source: DataFrame, period: Column, run: StreamRun):
        self._spark = source.sparkSession
        self._source = source.withColumn("period", period)
        self._run = run
        storage.make_folder(self._spark, run.folder("arrived"))
        self.stream = stream_parquet(
            self._spark,
            run.folder("arrived"),
            source.schema,
            recursiveFileLookup="true",
        )

    def deliver(self, process_available: Callable[[], object]) -> None:
        """Feed new source rows to the stream. ``process_available`` must block until the reader has caught up."""
        spark = self._spark
        staging_dir, pending_dir, input_dir = map(
            self._run.folder, ("split", "waiting", "arrived")
        )

        def partition_by_period(batch_df: DataFrame, batch_key: str) -> None:
            if not storage.exists(spark, f"{staging_dir}/{batch_key}"):
                storage.write_atomically(
                    batch_df, f"{staging_dir}/{batch_key}", ["period"]
                )

        StreamRun(self._run.folder("intake"), until_caught_up=True).each_batch(
            self._source, partition_by_period
        )
        for batch_key in storage.child_names(spark, staging_dir):
            for period in storage.child_names(spark, f"{staging_dir}/{batch_key}"):
                storage.rename(
                    spark,
                    f"{staging_dir}/{batch_key}/{period}",
                    f"{pending_dir}/{period}/{batch_key}",
                )
        if storage.child_names(spark, input_dir):
            process_available()
        for period in storage.child_names(spark, pending_dir):
            storage.rename(
                spark,
                f"{pending_dir}/{period}",
                f"{input_dir}/{period}-{uuid.uuid4().hex}",
            )
            process_available()
