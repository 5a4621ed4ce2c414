"""Synthetic logins for load tests, generated on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatetally.functions.draws import random_choice, random_timestamp, random_int
from gatetally.functions.times import to_epoch_seconds
from gatetally.operators.json_logins import with_json_fields

# Values to sample synthetic logins from. Timestamps range from 2022-01-01 to 2022-12-31 00:00:00 UTC.
USER_ID_RANGE = (1, 500)
EPOCH_SECONDS_RANGE = (1_640_995_200, 1_672_444_800)
BROWSERS = ("safari", "chrome", "firefox", "edge")
COUNTRIES = ("Finland", "US", "South Korea", "India", "Spain", "Sweden")

_ROWS_PER_TASK = 5_000_000


def generate_logins(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate ``num_rows`` uniformly sampled logins with the columns of both the Avro and JSON schemas.

    Each row depends only on the seed and its ``row_no``, so the output is deterministic across runs and clusters.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    logins = (
        spark.range(0, num_rows, numPartitions=num_partitions)
        .toDF("row_no")
        .withColumns(
            {
                "user_id": random_int("row_no", seed, "user", *USER_ID_RANGE).cast(
                    "int"
                ),
                "epoch_seconds": to_epoch_seconds(
                    random_timestamp("row_no", seed, "time", *EPOCH_SECONDS_RANGE)
                ),
                "browser_info": random_choice("row_no", seed, "browser", BROWSERS),
                "country": random_choice("row_no", seed, "country", COUNTRIES),
            }
        )
    )
    return with_json_fields(logins)
