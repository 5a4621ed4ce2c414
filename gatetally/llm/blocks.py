"""Partition documents into blocks and give each block the corpus-wide frequencies of its hashes.

Most shingles and substrings occur only once in a corpus and cannot match anything. Counting them with
one row each would shuffle several times the corpus size. Instead, each block pre-aggregates its hashes
and shuffles them as packed runs. A hash costs about five bytes and is shuffled only once per block,
even if it appears in every document.

A block emits one run per non-empty bucket, so there are never more rows than hashes. However, runs get
shorter as the number of blocks grows. On a large corpus, raise ``block_bytes`` as far as memory allows:
a task needs up to about 100 times that amount.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.llm.batches import (
    ROW_BYTES,
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    run_starts,
)
from gatetally.llm.corpus import Corpus, id_rank, text_or_empty

BLOCK_BYTES = 4 << 20

_MIN_BLOCK_BYTES = 128 << 10
_RUN_SCHEMA = "block int, bucket int, hashes binary, counts binary"


@dataclass(frozen=True)
class HashFrequencies:
    """A block's sorted, bucketized hashes that occur more than once in the corpus, with their counts."""

    hashes: np.ndarray
    counts: np.ndarray
    buckets: int

    @classmethod
    def from_runs(cls, runs: pa.Table, num_buckets: int) -> HashFrequencies:
        """Build the frequency table from the packed runs returned by each bucket."""
        runs = runs.sort_by("bucket")
        low_bits, offsets = _unpack_runs(runs["hashes"])
        high_bits = np.repeat(
            runs["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        return cls(
            high_bits << 32 | low_bits, _unpack_runs(runs["counts"])[0], num_buckets
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash's frequency. Collisions can only overcount, and do so consistently across blocks."""
        if not len(self.hashes):
            return np.ones(len(hashes), np.uint32)
        lookup_keys = _bucketize_hashes(hashes, self.buckets)
        indices = np.minimum(
            np.searchsorted(self.hashes, lookup_keys), len(self.hashes) - 1
        )
        return np.where(self.hashes[indices] == lookup_keys, self.counts[indices], 1)


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows of ``key``, ``doc_id``, ``rank``, ``text`` and ``block``, hash-partitioned into ``count`` blocks.

    All passes over the blocks within one plan reuse the same exchange, so the text is shuffled only once.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, corpus: Corpus, block_bytes: int, *extra_cols: str) -> DocumentBlocks:
        """Partition the corpus into blocks of about ``block_bytes`` of text, or smaller if cores would be idle."""
        id_cols = F.col("doc_id").cast("bigint").alias("doc_id"), id_rank().alias(
            "rank"
        )
        df = corpus.select(*id_cols, text_or_empty().alias("text"), *extra_cols)
        total_bytes = df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            min(parallelism, total_bytes // _MIN_BLOCK_BYTES),
        )
        return cls(
            df.withColumn(
                "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks)).cast("int")
            ),
            num_blocks,
        )

    def apply_with_frequencies(
        self,
        hash_func: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, HashFrequencies], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count ``hash_func(block)`` hashes across all blocks, then apply ``func(block, frequencies)`` to each."""
        num_buckets = self.count
        counts_df = self.rows.groupBy("block").applyInArrow(
            lambda block: _count_block_hashes(block, hash_func(block), num_buckets),
            _RUN_SCHEMA,
        )
        duplicates_df = counts_df.groupBy("bucket").applyInArrow(
            _merge_hash_counts, _RUN_SCHEMA
        )
        return self.apply_with(
            duplicates_df,
            lambda block, runs: func(
                block, HashFrequencies.from_runs(runs, num_buckets)
            ),
            schema,
        )

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``block`` and apply ``func(block_rows, other_rows)`` to each group."""
        return (
            self.rows.groupBy("block")
            .cogroup(other_df.groupBy("block"))
            .applyInArrow(func, schema)
        )


def _bucketize_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each hash's high 32 bits to a bucket number, which does not need to be shuffled per hash."""
    return (hashes >> 32) % np.uint64(num_buckets) << 32 | hashes & np.uint64(
        0xFFFFFFFF
    )


def _unpack_runs(runs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(runs)
    return data.view(np.uint32), offsets // 4


def _count_block_hashes(
    block: pa.Table, hashes: np.ndarray, num_buckets: int
) -> pa.Table:
    unique_hashes, counts = np.unique(
        _bucketize_hashes(hashes, num_buckets), return_counts=True
    )
    starts = run_starts(unique_hashes >> 32)
    offsets = np.append(starts, len(unique_hashes))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "bucket": (unique_hashes[starts] >> 32).astype(np.int32),
            "hashes": binary_array(unique_hashes.astype(np.uint32), offsets),
            "counts": binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _merge_hash_counts(runs: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return each run's hashes that occur more than once, with their totals."""
    hashes, offsets = _unpack_runs(runs["hashes"])
    inverse = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(inverse, _unpack_runs(runs["counts"])[0])[inverse]
    is_duplicate = totals > 1
    offsets = sizes_to_offsets(is_duplicate)[offsets]
    columns = {
        "block": runs["block"],
        "bucket": runs["bucket"],
        "hashes": binary_array(hashes[is_duplicate], offsets),
        "counts": binary_array(
            np.minimum(totals[is_duplicate], 2**32 - 1).astype(np.uint32), offsets
        ),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
