"""Console sink for inspecting batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatetally import storage


def preview(df: DataFrame, count: int = 20) -> None:
    """Print the schema and up to ``count`` untruncated rows. For a stream, use the currently available data."""
    df.printSchema()
    if not df.isStreaming:
        df.show(count, truncate=False)
        return
    writer = (
        df.writeStream.format("console").outputMode("update").trigger(availableNow=True)
    )
    with storage.temporary_folder(df.sparkSession, "preview") as checkpoint_dir:
        writer.options(
            numRows=count, truncate=False, checkpointLocation=checkpoint_dir
        ).start().awaitTermination()
