"""Starting, resuming and stopping streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatetally.endpoints import Index
from gatetally.session import session_settings

# Takes a micro-batch DataFrame and a batch key that is stable across retries.
BatchHandler = Callable[[DataFrame, str], object]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CORES_PER_SMALL_STORE = 64

# A query copies the session config when it starts, so query starts are serialized across threads.
_QUERY_START_LOCK = threading.Lock()


class StateSize(Enum):
    """Expected size of a query's state store. The checkpoint pins this on the first run."""

    NONE = "nothing"
    SMALL = "a row per month"
    LARGE = "rows that grow with the data"

    def settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the Spark config for this state size.

        Small state uses few partitions. Large state uses one RocksDB store per core unless configured otherwise.
        """
        num_cores = spark.sparkContext.defaultParallelism
        if self is StateSize.NONE:
            return {}
        if self is StateSize.SMALL:
            return {
                _SHUFFLE_PARTITIONS_KEY: str(
                    max(2, num_cores // _CORES_PER_SMALL_STORE)
                )
            }
        # With dynamic allocation there may be few cores at startup, so keep Spark's default partition count.
        uses_dynamic_allocation = (
            spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
        )
        defaults = (
            _ROCKSDB_STATE_SETTINGS
            if uses_dynamic_allocation
            else {**_ROCKSDB_STATE_SETTINGS, _SHUFFLE_PARTITIONS_KEY: str(num_cores)}
        )
        return {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    Each job needs its own ``checkpoint``; restarting with the same one resumes the job. It runs until
    stopped, triggering batches at the ``every`` interval (e.g. ``"1 minute"``) or back to back. With
    ``until_caught_up`` it stops after processing the data available at startup.
    """

    checkpoint: str
    until_caught_up: bool = False
    every: str = "0 seconds"

    def folder(self, name: str) -> str:
        """Return a path under the checkpoint directory for a table private to this job."""
        return f"{self.checkpoint}/{name}"

    def append_files(
        self, stream: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append each row exactly once to a Parquet directory."""
        writer = stream.writeStream.format("parquet").option("path", path)
        with self._started(
            stream.sparkSession, writer.partitionBy(list(partition_by)), StateSize.NONE
        ) as query:
            query.awaitTermination()

    def upsert(self, totals: DataFrame, index: Index, state: StateSize) -> None:
        """Upsert the updated rows of a streaming aggregation into a keyed index."""
        self.each_batch(totals, index.upsert, "update", state)

    def each_batch(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        state: StateSize = StateSize.NONE,
    ) -> None:
        """Call ``handler`` on every micro-batch, blocking until the query terminates."""
        with self.handling(stream, handler, output_mode, state) as query:
            query.awaitTermination()

    @contextmanager
    def handling(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str,
        state: StateSize,
    ) -> Iterator[StreamingQuery]:
        """Call ``handler`` on each micro-batch in the background until the context exits."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        with self._started(stream.sparkSession, writer, state) as query:
            yield query

    @contextmanager
    def _started(
        self, spark: SparkSession, writer: DataStreamWriter, state: StateSize
    ) -> Iterator[StreamingQuery]:
        trigger = (
            {"availableNow": True}
            if self.until_caught_up
            else {"processingTime": self.every}
        )
        with _QUERY_START_LOCK, session_settings(spark, state.settings(spark)):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.folder("progress"))
                .start()
            )
        try:
            yield query
        finally:
            query.stop()
