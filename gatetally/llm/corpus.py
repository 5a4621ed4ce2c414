"""Row keys, materialization and running totals shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName, as_column
from gatetally.session import session_settings
from gatetally.sources.tables import table_path
from gatetally.storage import materialize

# Skew threshold: a key with more narrow rows than this is split across tasks.
HOT_KEY_ROWS = 1_000

_NULL_ID_RANK = 2**63 - 1
_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the column to string, replacing NULL with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def id_rank() -> Column:
    """Return ``doc_id`` as a numeric sort key, with NULLs last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_RANK))


def int_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, which, unlike ``/``, is exact beyond 2**53."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each array element that ``func`` iterates over."""
    return F.transform(F.array(value), func)[0]


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage, release its upstream shuffle files, and read it back."""
    with session_settings(df.sparkSession, _STORE_SETTINGS):
        return materialize(df, folder)


def count_rows_and_ids(documents: DataFrame) -> tuple[int, int]:
    """Return the row count and distinct ID count, which are equal if ``doc_id`` is unique and non-null."""
    return tuple(documents.agg(F.count("*"), F.count_distinct("doc_id")).first())


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of ``count`` documents with an added unique key column, named by ``key_column``."""

    rows: DataFrame
    key_column: str
    count: int

    @classmethod
    def of(cls, documents: DataFrame, in_id_order: bool = False) -> Corpus:
        """Use ``doc_id`` as the key if it is unique and non-null. Otherwise generate surrogate keys.

        Surrogate keys are materialized to keep them stable. With ``in_id_order`` they also follow
        ``doc_id`` order, which requires a sort.
        """
        key_col = _unique_column_name("key", documents)
        row_count, id_count = count_rows_and_ids(documents)
        if row_count == id_count:
            return cls(
                documents.withColumn(key_col, F.col("doc_id").cast("bigint")),
                key_col,
                row_count,
            )
        keyed_df = stored(
            documents.withColumn(key_col, F.monotonically_increasing_id())
        )
        if in_id_order:
            keyed_df = stored(
                keyed_df.orderBy(id_rank(), key_col).withColumn(
                    key_col, F.monotonically_increasing_id()
                )
            )
        return cls(keyed_df, key_col, row_count)

    def select(self, *columns: ColumnOrName) -> DataFrame:
        """Select the key column, aliased as ``key``, and the given columns."""
        return self.rows.select(F.col(self.key_column).alias("key"), *columns)

    def without(self, keys_df: DataFrame) -> DataFrame:
        """Return the original rows whose ``key`` is not in ``keys_df``."""
        return self._join(keys_df, "left_anti")

    def repeated_as(self, keys_df: DataFrame) -> DataFrame:
        """Return each original row once per occurrence of its ``key`` in ``keys_df``."""
        return self._join(keys_df, "inner")

    def rewritten(
        self, spans_df: DataFrame, rewrite: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Return all rows, replacing ``text`` with ``rewrite(text, spans)`` where ``spans_df`` has spans for the key."""
        spans_col = _unique_column_name("spans", self.rows)
        text = F.col("text")
        joined_df = self.rows.join(
            spans_df.select("key", "spans").toDF(self.key_column, spans_col),
            self.key_column,
            "left",
        )
        updated_text = F.when(F.col(spans_col).isNull(), text).otherwise(
            rewrite(text, F.col(spans_col))
        )
        return joined_df.withColumn("text", updated_text).drop(
            self.key_column, spans_col
        )

    def random_block(self, seed: int) -> Column:
        """Hash each ``key`` into one of about sqrt(count) blocks of about sqrt(count) rows each."""
        return F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(math.isqrt(self.count) + 1))

    def _join(self, keys_df: DataFrame, how: str) -> DataFrame:
        join_keys_df = keys_df.select(F.col("key").alias(self.key_column))
        return self.rows.join(join_keys_df, self.key_column, how).drop(self.key_column)


def exclusive_running_sum(
    value_col: ColumnOrName,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> Column:
    """Sum ``value_col`` over the preceding rows of a window partition, which must be of bounded size."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def with_offsets(
    df: DataFrame,
    output_col: str,
    value_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add an exclusive running sum of ``value_col`` per group, ordered by ``block``, then ``order_by``.

    Groups can be any size: one window runs over a group's block totals and another over each block's rows,
    so no task has to hold an entire group.
    """
    block_keys = [*partition_by, "block"]
    totals_df = df.groupBy(*block_keys).agg(F.sum(value_col).alias("_total"))
    offsets_df = totals_df.select(
        *block_keys,
        exclusive_running_sum("_total", partition_by, ["block"]).alias(output_col),
    )
    return df.join(offsets_df, block_keys).withColumn(
        output_col,
        F.col(output_col) + exclusive_running_sum(value_col, block_keys, order_by),
    )


def _unique_column_name(name: str, df: DataFrame) -> str:
    while name in map(str.lower, df.columns):
        name += "_"
    return name
