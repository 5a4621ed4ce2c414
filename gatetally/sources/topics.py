"""Topics: replayable logs of binary messages, backed by a Parquet directory or a Kafka broker.

Both backends are read as ``MESSAGES_SCHEMA``, so every job can run on either.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import storage
from gatetally.operators import offsets
from gatetally.operators.skew import collect_bounded
from gatetally.sinks.tables import Table
from gatetally.sources.registry import DEFAULT_TOPIC
from gatetally.sources.tables import (
    MESSAGE_COLUMNS,
    MESSAGES_SCHEMA,
    POSITION_COLUMNS,
    with_default_rate_limit,
    stream_parquet,
    table_path,
)

# The ``time_type`` of a message whose timestamp was set by the producer.
TIMESTAMP_TYPE_CREATE_TIME = 0

# Cap the records per task so that a single task does not read an entire hot partition.
_KAFKA_DEFAULTS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "5000000"}
_EARLIEST_OFFSET = -2
_MAX_PARTITIONS = 1_000_000

# Maximum tolerated clock lag on the executors that produce messages.
_CLOCK_SKEW_SECONDS = 60


@dataclass(frozen=True)
class ParquetTopic:
    """A topic stored as Parquet: a dump, an archive or a directory that this class publishes to."""

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 12

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return (
            self.spark.read.schema(MESSAGES_SCHEMA)
            .options(**self._lookup())
            .parquet(self.path)
            .select(MESSAGE_COLUMNS)
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream all messages. Use ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` to set the rate limit."""
        messages = stream_parquet(
            self.spark,
            self.path,
            MESSAGES_SCHEMA,
            **{**self._lookup(), **with_default_rate_limit(options)},
        )
        return messages.select(MESSAGE_COLUMNS)

    def read_since(self, epoch_seconds: float) -> DataFrame:
        """Read the messages sent at or after ``epoch_seconds``."""
        return self.read().filter(
            F.col("msg_time") >= F.timestamp_seconds(F.lit(int(epoch_seconds)))
        )

    def stream_from(self, positions: DataFrame) -> DataFrame:
        """Stream from each partition's ``next_offset``, falling back to its earliest offset."""
        return offsets.filter_from_offsets(self.stream(), positions)

    def next_batch(self) -> str:
        """Return a batch name that is stable across retries until a publish succeeds."""
        return f"publish-{self._log.next_version()}"

    def publish(
        self, messages: DataFrame, batch: str | None = None, keyed: bool = True
    ) -> DataFrame:
        """Append ``msg_key`` and ``msg_value`` at new offsets and return the committed messages.

        The write is atomic, and an already committed ``batch`` is not published again. If ``keyed`` is
        false, no partitioning by key is needed, so each task writes its own partition in a single pass.
        """
        committed_df = self._log.written_by(batch) if batch else None
        if committed_df is not None:
            return committed_df
        messages = messages.select("msg_key", "msg_value")
        start_offsets = self._next_offsets()
        time_cols = {
            "msg_time": F.current_timestamp(),
            "time_type": F.lit(TIMESTAMP_TYPE_CREATE_TIME),
        }
        if not keyed:
            return self.mirror(
                offsets.assign_offsets_by_task(messages, start_offsets).withColumns(
                    time_cols
                ),
                batch,
            )
        partitioned_df = messages.withColumn(
            "partition_id", offsets.assign_partition(self.partitions)
        )
        with storage.temporary_folder(self.spark, "publish") as staging_dir:
            return self.mirror(
                offsets.assign_offsets(
                    partitioned_df, start_offsets, staging_dir
                ).withColumns(time_cols),
                batch,
            )

    def mirror(self, messages: DataFrame, batch: str | None = None) -> DataFrame:
        """Append messages from another topic, preserving their partitions, offsets and timestamps.

        This needs no shuffle, and each message stays traceable to its source.
        """
        return self._log.append(messages.withColumn("topic", F.lit(self.name)), batch)

    @property
    def _log(self) -> Table:
        return Table(self.spark, self.path, MESSAGES_SCHEMA)

    def _next_offsets(self) -> DataFrame:
        """Return each partition's next offset. Offsets are persisted, so a publish scans only the previous one."""
        if not storage.child_names(self.spark, self.path):
            return offsets.get_next_offsets(self._log.read())
        offsets_table = Table(
            self.spark, f"{self.path}/_ends", "partition_id bigint, msg_offset bigint"
        )
        if offsets_table.exists():
            start_version = int(offsets_table.commits()[-1].batch)
            new_messages = self._log.scan(
                [
                    commit
                    for commit in self._log.commits()
                    if commit.version >= start_version
                ]
            )
            positions = new_messages.select(POSITION_COLUMNS).union(
                offsets_table.read()
            )
        else:
            positions = self.read()
        max_offsets = positions.groupBy("partition_id").agg(
            F.max("msg_offset").alias("msg_offset")
        )
        return offsets.get_next_offsets(
            offsets_table.replace(max_offsets, batch=str(self._log.next_version()))
        )

    def _lookup(self) -> dict[str, str]:
        """Return file lookup options. Spark discovers ``column=value`` directories; others need recursive lookup."""
        is_partitioned = any(
            "=" in name for name in storage.child_names(self.spark, self.path)
        )
        return {} if is_partitioned else {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through the ``spark-sql-kafka`` connector.

    ``options`` are passed through to the connector, e.g. ``kafka.security.protocol`` for TLS or
    ``maxOffsetsPerTrigger`` to rate-limit a large backlog. The connector requires starting offsets for all
    partitions or none, so set ``partitions`` to the partition count if the highest-numbered ones may have
    no committed offset.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 0

    def read(self, **options: str) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return _to_message_schema(
            self.spark.read.format("kafka")
            .options(**self._subscription(options))
            .load()
        )

    def read_since(self, epoch_seconds: float) -> DataFrame:
        """Read the messages sent since ``epoch_seconds`` minus a clock skew margin. Earlier ones are not fetched."""
        start_millis = int((epoch_seconds - _CLOCK_SKEW_SECONDS) * 1000)
        return self.read(
            startingTimestamp=str(start_millis),
            startingOffsetsByTimestampStrategy="latest",
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream messages, starting from the earliest offset unless ``startingOffsets`` is given."""
        return _to_message_schema(
            self.spark.readStream.format("kafka")
            .options(**self._subscription(options))
            .load()
        )

    def stream_from(self, positions: DataFrame) -> DataFrame:
        """Stream from each partition's ``next_offset``, falling back to its earliest offset."""
        next_offsets = dict(
            collect_bounded(
                positions.select("partition_id", "next_offset"),
                _MAX_PARTITIONS,
                "partitions",
            )
        )
        if not next_offsets:
            return self.stream()
        start_offsets = dict.fromkeys(
            range(max(self.partitions, max(next_offsets) + 1)), _EARLIEST_OFFSET
        )
        start_offsets |= {
            partition: offset
            for partition, offset in next_offsets.items()
            if offset is not None
        }
        return self.stream(startingOffsets=json.dumps({self.name: start_offsets}))

    def publish(
        self, messages: DataFrame, batch: str | None = None, keyed: bool = True
    ) -> DataFrame:
        """Send messages with ``mirror``, then read back the topic's recent messages with matching values."""
        start_time = time.time()
        self.mirror(messages, batch)
        return self.read_since(start_time).join(
            messages.select("msg_value").distinct(), "msg_value", "semi"
        )

    def mirror(self, messages: DataFrame, batch: str | None = None) -> None:
        """Send ``msg_key`` and ``msg_value`` with at-least-once delivery.

        Kafka assigns the partitions and offsets, and ``batch`` is ignored.
        """
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format("kafka").options(**options).mode("append").save()

    def _subscription(self, options: Mapping[str, str]) -> dict[str, str]:
        subscription = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        return {**subscription, **_KAFKA_DEFAULTS, **self.options, **options}


Topic = ParquetTopic | KafkaTopic


def stream_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a topic stored in ``data_dir`` from its earliest message."""
    return ParquetTopic(spark, table_path(data_dir, name)).stream()


def _to_message_schema(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("partition_id"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("time_type"),
    )
