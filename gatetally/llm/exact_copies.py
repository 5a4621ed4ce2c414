"""Exact deduplication by block-level content IDs, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer ID.
Adjacent IDs are then paired and assigned new IDs until each text has a single one (Karp, Miller and
Rosenberg, 1972). IDs come from comparing values, so two texts share a content key if and only if they
are equal. Hash collisions cannot affect the result, and no shuffled row is larger than a block.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName
from gatetally.llm.corpus import (
    HOT_KEY_ROWS,
    Corpus,
    id_rank,
    int_divide,
    stored,
    text_or_empty,
)
from gatetally.operators.skew import salted_join
from gatetally.storage import temporary_folder

_WHITE_SPACE = " \t\n\v\f\r"
_SORT_BUCKETS = 1 << 20
_MAX_HOT_VALUES = 10_000
_NULL_CONTENT_ID = 0
_CONTENT_KEY_COLUMNS = ["depth", "name"]


def remove_whitespace(text: ColumnOrName = "text") -> Column:
    """Remove all ASCII whitespace from the text. NULL becomes an empty string."""
    return functools.reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, text_or_empty(text)
    )


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = 1024, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and select a canonical row per group.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the canonical row's ID), ``group_size``,
    ``kept`` (whether the row is canonical) and ``text_sha256`` (a digest of the text without whitespace,
    for matching in later runs). The row with the most code points is canonical. Ties go to the smallest
    ID, NULLs last, then to the first of any duplicate rows.

    NULL, empty and blank texts form one group. Long texts only add iterations, one per doubling in length
    beyond ``block_bytes``. Other columns are ignored, and empty input gives empty output. Blocks and groups
    with more than ``hot_rows`` rows are split across tasks, which does not change the result.
    """
    corpus = Corpus.of(documents)
    digest = F.sha2(remove_whitespace(), 256).alias("text_sha256")
    flagged_df = _select_canonical_rows(corpus, [digest], block_bytes, hot_rows)
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(
    documents: DataFrame, block_bytes: int = 1024, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the canonical rows selected by ``find_exact_duplicates``, with all their columns."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _select_canonical_rows(corpus, [], block_bytes, hot_rows).filter(~F.col("kept"))
    )


def _select_canonical_rows(
    corpus: Corpus, extra_cols: Sequence[Column], block_bytes: int, hot_rows: int
) -> DataFrame:
    metadata_df = corpus.select(
        "doc_id", F.char_length(text_or_empty()).alias("n_chars"), *extra_cols
    )
    with temporary_folder(metadata_df.sparkSession, "names") as temp_dir:
        texts_df = corpus.select(remove_whitespace().cast("binary").alias("bytes"))
        members_df = stored(
            metadata_df.join(
                _compute_content_ids(texts_df, block_bytes, hot_rows, temp_dir), "key"
            )
        )
    canonical = F.min(F.struct(-F.col("n_chars"), id_rank(), "key", "doc_id"))
    groups_df = members_df.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        F.count("*").alias("group_size"),
        canonical["key"].alias("keep_key"),
        canonical["doc_id"].alias("keep_id"),
    )
    joined_df = salted_join(
        members_df,
        stored(groups_df),
        _CONTENT_KEY_COLUMNS,
        "group_size",
        rows_per_slice=hot_rows,
    )
    return joined_df.withColumn("kept", F.col("key") == F.col("keep_key"))


def _compute_content_ids(
    texts_df: DataFrame, block_bytes: int, hot_rows: int, temp_dir: str
) -> DataFrame:
    """Reduce the ``bytes`` of each ``key`` to one content ID (``name``) and the ``depth`` at which it is reached."""
    num_blocks = F.greatest(
        int_divide(F.length("bytes") + (block_bytes - 1), block_bytes), F.lit(1)
    )
    blocks_df = (
        texts_df.withColumn("width", num_blocks)
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn(
            "value",
            F.substring(
                "bytes", F.col("position") * block_bytes + 1, F.lit(block_bytes)
            ),
        )
        .drop("bytes")
    )
    hot_hashes = _find_hot_hashes(blocks_df, hot_rows)
    levels = [stored(_assign_content_ids(blocks_df, hot_hashes), temp_dir)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        pairs_df = _pair_adjacent_ids(levels[-1].filter(F.col("width") > 1))
        # A pair is never more frequent than its elements, so skip skew detection once a level has no hot values.
        hot_hashes = _find_hot_hashes(pairs_df, hot_rows) if hot_hashes else []
        levels.append(stored(_assign_content_ids(pairs_df, hot_hashes), temp_dir))
    root_dfs = (
        level_df.filter(F.col("width") == 1).select(
            "key", F.lit(depth).alias("depth"), "name"
        )
        for depth, level_df in enumerate(levels)
    )
    return functools.reduce(DataFrame.unionByName, root_dfs)


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    child_ids = (
        F.coalesce(
            F.max(F.when(F.col("position") % 2 == parity, F.col("name"))),
            F.lit(_NULL_CONTENT_ID),
        )
        for parity in (0, 1)
    )
    return ids_df.groupBy(
        "key",
        int_divide(F.col("width") + 1, 2).alias("width"),
        int_divide("position", 2).alias("position"),
    ).agg(F.struct(*child_ids).alias("value"))


def _find_hot_hashes(df: DataFrame, hot_rows: int) -> list[int]:
    """Return hashes of the most frequent values. Any value cut off by the limit has under 0.01% of the rows."""
    counts_df = (
        df.groupBy(F.xxhash64("value").alias("hash"))
        .count()
        .filter(F.col("count") > hot_rows)
    )
    return [
        row["hash"]
        for row in counts_df.orderBy(F.desc("count"), "hash").take(_MAX_HOT_VALUES)
    ]


def _assign_content_ids(df: DataFrame, hot_hashes: list[int]) -> DataFrame:
    """Replace ``value`` with a non-zero content ID (``name``) that is unique to each distinct value.

    Values are sorted within hash buckets. An ID combines the bucket and the value's dense rank, so it is
    independent of partitioning and row order. Hot values would skew their buckets, so they are deduplicated
    before sorting, assigned negative IDs, and broadcast-joined back to their rows.
    """
    bucket = F.pmod(F.xxhash64("value"), F.lit(_SORT_BUCKETS))
    content_id = F.shiftleft(bucket, 32) + F.dense_rank().over(
        Window.partitionBy(bucket).orderBy("value")
    )
    if not hot_hashes:
        return df.withColumn("name", content_id).drop("value")
    is_hot = F.xxhash64("value").isin(hot_hashes)
    hot_ids_df = (
        df.filter(is_hot).select("value").distinct().withColumn("name", -content_id)
    )
    hot_df = df.filter(is_hot).join(F.broadcast(hot_ids_df), "value")
    return (
        df.filter(~is_hot)
        .withColumn("name", content_id)
        .unionByName(hot_df)
        .drop("value")
    )
