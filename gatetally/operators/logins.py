"""Common projections and filters for login jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.functions import times
from gatetally.functions.draws import random_fraction

# Logins have no id: rows that match on these columns are duplicates.
LOGIN_FIELDS = ["user_id", "epoch_seconds", "browser_info", "country"]


def filter_valid(df: DataFrame) -> DataFrame:
    """Return rows that passed decoding or validation, dropping the ``reason`` column."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return rows that a decoder or validator rejected with a ``reason``."""
    return df.filter(F.col("reason").isNotNull())


def drop_decoded_bytes(df: DataFrame) -> DataFrame:
    """Set ``msg_value`` to NULL on valid rows to reduce cache size. Rejected rows keep it for quarantine."""
    return df.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    )


def with_time_columns(
    logins: DataFrame, column: str = "epoch_seconds", unit: str = "s"
) -> DataFrame:
    """Add the UTC ``login_time``, ``login_date`` and ``month``, all NULL for invalid timestamps."""
    return (
        logins.withColumn("login_time", times.epoch_to_timestamp(column, unit))
        .withColumn("login_date", times.timestamp_to_date("login_time"))
        .withColumn("month", times.month_label("login_date"))
    )


def filter_valid_times(logins: DataFrame) -> DataFrame:
    """Keep logins with a timestamp in the years 1 to 9999 and add their UTC ``login_date``."""
    valid_logins = logins.filter(times.is_valid_epoch("epoch_seconds"))
    return valid_logins.withColumn("login_date", times.epoch_to_date("epoch_seconds"))


def filter_valid_users_and_times(logins: DataFrame) -> DataFrame:
    """Apply ``filter_valid_times`` to logins with a non-NULL ``user_id``."""
    return filter_valid_times(logins.filter(F.col("user_id").isNotNull()))


def sample_users(logins: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all logins for a random sample of users.

    Sampling depends only on the seed and user id, so it needs no shuffle and remains stable as
    the table grows.
    """
    is_sampled = random_fraction("user_id", seed, "sample") < fraction
    return logins.filter(F.col("user_id").isNotNull() & is_sampled)
