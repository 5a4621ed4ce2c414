"""The work directory for a job's output tables and checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gatetally import storage
from gatetally.sinks.tables import KeyedTable, Table
from gatetally.sources.topics import ParquetTopic
from gatetally.streaming.runs import StreamRun


class Workspace:
    """Resolves a job's output locations under ``work_dir``, or under a new shared scratch directory."""

    def __init__(self, spark: SparkSession, work_dir: str | None):
        self.spark = spark
        self.root = work_dir or storage.new_scratch_path(spark, "job")
        self.run = StreamRun(self.path("checkpoint"), until_caught_up=True)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return an output table that can be appended to or overwritten."""
        return Table(self.spark, self.path(name), schema)

    def keyed_table(
        self, name: str, schema: str, *key_columns: str, order: str | None = None
    ) -> KeyedTable:
        """Return an output table with one current row per key."""
        return KeyedTable(self.spark, self.path(name), schema, key_columns, order)

    def topic(self, name: str) -> ParquetTopic:
        """Return an output topic, creating its directory so that it is readable even when empty."""
        storage.make_folder(self.spark, self.path(name))
        return ParquetTopic(self.spark, self.path(name), name)
