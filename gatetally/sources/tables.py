"""Schemas and readers for the login system's stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatetally import storage

LOGIN_EVENTS_SCHEMA = "user_id bigint, epoch_seconds bigint, browser_info string, country string, received_at timestamp"
MESSAGES_SCHEMA = (
    "msg_offset bigint, partition_id bigint, topic string, msg_key binary, msg_value binary, "
    "msg_time timestamp, time_type int"
)
MESSAGE_COLUMNS = [column.split()[0] for column in MESSAGES_SCHEMA.split(",")]

# The columns that identify a message within its topic.
POSITION_COLUMNS = ["partition_id", "msg_offset"]

# Split a backlog into micro-batches that saturate a large cluster but limit the work lost on failure.
DEFAULT_PACE = {"maxBytesPerTrigger": str(256 << 30)}

SCHEMAS = {
    "login_events": LOGIN_EVENTS_SCHEMA,
    "avro_topic": MESSAGES_SCHEMA,
    "json_topic": MESSAGES_SCHEMA,
    "schema_versions": "schema_id bigint, subject string, schema_version int, schema_text string",
    "delivery_reports": (
        "report_id bigint, partition_id bigint, msg_offset bigint, error_code string, "
        "msg_value binary, reported_at timestamp"
    ),
    "offset_commits": (
        "commit_id bigint, consumer_group string, partition_id bigint, next_offset bigint, "
        "committed_at timestamp"
    ),
    "index_docs": "seq_no bigint, index_name string, doc_id string, doc_source string, written_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from the beginning as a rate-limited stream."""
    return stream_parquet(
        spark,
        table_path(data_dir, name),
        SCHEMAS[name],
        **with_default_rate_limit(options),
    )


def with_default_rate_limit(options: Mapping[str, str]) -> dict[str, str]:
    """Return the file source options with the default rate limit added, unless one is already set."""
    return {**({} if "maxFilesPerTrigger" in options else DEFAULT_PACE), **options}


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream. Options such as ``maxBytesPerTrigger`` set the rate limit."""
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    # The default maxFileAge skips files over a week older than the newest one, which can affect copied files.
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .options(**options)
        .parquet(path)
    )


def from_rows(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame from literal rows, inferring the schema from their values."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    )
