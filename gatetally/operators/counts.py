"""Count logins, rank monthly totals and query results with SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.times import month_label, month_start


def count_logins(
    logins: DataFrame, by: Sequence[Column | str] = ("month",)
) -> DataFrame:
    """Return ``total_logins`` per group. Duplicates are counted, and NULL forms its own group."""
    return logins.groupBy(*by).agg(F.count("*").alias("total_logins"))


def login_month(date: Column | str = "login_date") -> Column:
    """Return the ``month`` grouping key as the first day of the month. Format it with ``label_months``."""
    return month_start(date).alias("month")


def label_months(totals: DataFrame, column: str = "month") -> DataFrame:
    """Format a month key as ``yyyy-MM`` after aggregation, so it runs once per group rather than per login."""
    return totals.withColumn(column, month_label(column))


def count_per_month(logins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``total_logins`` per ``month`` of ``login_date``, for batch or streaming input."""
    return label_months(count_logins(logins, [*by, login_month()]))


def order_by_month() -> list[Column]:
    """Return sort keys that order monthly totals chronologically, with the NULL month first."""
    return [F.asc_nulls_first("month")]


def order_by_total() -> list[Column]:
    """Return sort keys that order months by descending total, breaking ties by the earlier month."""
    return [F.desc("total_logins"), *order_by_month()]


def rank_months(
    totals: DataFrame, rank_column: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based row number to monthly totals in the given order.

    The window uses a single partition, which is safe at any volume: there are under 120,000 possible months.
    """
    return totals.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )


def rank_by_volume(totals: DataFrame) -> DataFrame:
    """Add each month's ``busiest_rank`` and its ``login_share`` of the overall total."""
    share = F.col("total_logins") / F.sum("total_logins").over(Window.partitionBy())
    return rank_months(totals, "busiest_rank", order_by_total()).withColumn(
        "login_share", share
    )


def query(tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register the tables as temporary views under the given names and run a SQL statement."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return next(iter(tables.values())).sparkSession.sql(statement)
