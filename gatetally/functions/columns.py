"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning NULL if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def null_safe_join_key(value: ColumnOrName) -> Column:
    """Build a non-null string join key that is distinct for each value, including NULL."""
    return F.coalesce(F.concat(F.lit(":"), as_column(value).cast("string")), F.lit(""))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst pushes a filter below a projection by inlining the projected expressions at every
    reference, which would parse a payload multiple times. Generator output is never inlined, so
    the value is passed through a single-element ``explode``.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))
