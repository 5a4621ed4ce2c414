"""Enforce a retention cutoff by copying the tables without users who have been inactive since that date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally import storage
from gatetally.functions.columns import regexp_extract_or_null, null_safe_join_key
from gatetally.functions.times import timestamp_to_date
from gatetally.operators import avro_logins, json_logins
from gatetally.operators.skew import salted_join
from gatetally.sources.registry import Registry
from gatetally.sources.tables import table_path

# Tables that contain personal data, mapped to their user activity timestamp column, if any.
PERSONAL_TABLES = {
    "login_events": "received_at",
    "avro_topic": "msg_time",
    "json_topic": "msg_time",
    "delivery_reports": None,
    "index_docs": None,
}


def erase_dormant_users(
    tables: Mapping[str, DataFrame], registry: Registry, cutoff: date, target_dir: str
) -> DataFrame:
    """Copy the ``PERSONAL_TABLES`` to a new data directory, dropping users with no activity on or after ``cutoff``.

    The inputs are not modified, and rows without a user id are retained. Returns ``rows_before`` and
    ``rows_after`` per table and user, with ``rows_after`` counted from the written copy.
    """
    keyed_tables = {
        name: _with_owner(name, df, registry) for name, df in tables.items()
    }
    counts_before = storage.materialize(_count_rows_per_owner(keyed_tables))
    is_active = F.coalesce(F.max("last_heard") >= cutoff, F.lit(False))
    users = counts_before.groupBy("owner").agg(
        (is_active | F.max("user_id").isNull()).alias("stays"),
        F.max("rows").alias("most_rows"),
    )
    users = storage.materialize(users)
    copied_tables = {}
    for name, df in tables.items():
        retained_df = salted_join(
            keyed_tables[name], users, ["owner"], weight="most_rows"
        ).filter("stays")
        storage.write_atomically(
            retained_df.select(df.columns), table_path(target_dir, name)
        )
        copied_df = df.sparkSession.read.schema(df.schema).parquet(
            table_path(target_dir, name)
        )
        copied_tables[name] = _with_owner(name, copied_df, registry)

    counts_after = _count_rows_per_owner(copied_tables).select(
        "source_table", "owner", F.col("rows").alias("rows_after")
    )
    return counts_before.join(counts_after, ["source_table", "owner"], "left").select(
        "source_table",
        "user_id",
        F.col("rows").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
    )


def _with_owner(table_name: str, df: DataFrame, registry: Registry) -> DataFrame:
    """Add each row's user id as ``account``, and a non-null join key for it as ``owner``."""
    if table_name == "login_events":
        decoded_df, user_id = df, F.col("user_id")
    elif table_name == "json_topic":
        decoded_df = json_logins.decode_values(df)
        user_id = regexp_extract_or_null("user_label", r"^user(\d+)\z")
    elif table_name == "index_docs":
        decoded_df = df
        user_id = F.when(
            F.col("index_name") == "user_monthly",
            regexp_extract_or_null("doc_id", r"^(-?\d+):"),
        )
    else:
        decoded_df = avro_logins.decode_values(df, registry)
        user_id = F.col("user_id")
    with_account = decoded_df.select(
        *df.columns, user_id.try_cast("bigint").alias("account")
    )
    return with_account.withColumn("owner", null_safe_join_key("account"))


def _count_rows_per_owner(keyed_tables: Mapping[str, DataFrame]) -> DataFrame:
    def count_rows(name: str) -> DataFrame:
        activity_date = timestamp_to_date(
            PERSONAL_TABLES[name] or F.lit(None).cast("timestamp")
        )
        per_owner = keyed_tables[name].groupBy(
            F.lit(name).alias("source_table"),
            "owner",
            F.col("account").alias("user_id"),
        )
        return per_owner.agg(
            F.count("*").alias("rows"), F.max(activity_date).alias("last_heard")
        )

    return reduce(DataFrame.union, map(count_rows, keyed_tables))
