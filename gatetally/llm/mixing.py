"""Temperature-based source mixing: downsample large sources and upsample small ones.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 preserves
the original distribution, and 0 weights all sources equally. Weights are converted to token budgets, and
each source fills its budget from its document blocks in random order, reshuffled every epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.columns import null_safe_join_key
from gatetally.llm.corpus import Corpus, stored, exclusive_running_sum

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class TemperatureConfig:
    """Targets and limits for temperature sampling.

    The exponent is lowered until the weights reach ``entropy`` bits. If ``entropy`` is not set, ``evenness``
    interpolates the target between the entropy of the original distribution and that of uniform weights.
    Lowering stops early if a source would be sampled for more than ``max_epochs`` epochs. ``budget`` is the
    mixture's size as a multiple of the corpus token count.
    """

    evenness: float = 0.75
    entropy: float | None = None
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "evenness must lie between 0 and 1, and budget between 0 and max_epochs"
            )

    def exponent(self, shares: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the sampling exponent, given token ``shares`` and the number of sources with each share."""

        def weights(exponent: float) -> np.ndarray:
            return shares**exponent / (source_counts @ shares**exponent)

        def entropy(exponent: float) -> float:
            return -source_counts @ (weights(exponent) * np.log2(weights(exponent)))

        target = (
            entropy(1) + self.evenness * (entropy(0) - entropy(1))
            if self.entropy is None
            else self.entropy
        )
        entropy_bound = _bisect(lambda exponent: entropy(exponent) < target - 1e-12)
        epoch_bound = _bisect(
            lambda exponent: self.budget * (weights(exponent) / shares).max()
            <= self.max_epochs
        )
        return max(entropy_bound, epoch_bound)


def sample_mixture(
    documents: DataFrame, token_count: Column, config: TemperatureConfig, seed: int = 0
) -> DataFrame:
    """Sample documents into a mixture, with one row per draw. ``token_count`` gives each document's size.

    Returns ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), ``position`` (tokens already
    sampled from the source), and the source's ``budget``, ``weight`` and ``exponent``. Ordering by
    ``position / budget`` interleaves the sources. A document is included in full if it starts within the
    budget, so every source is represented. Within a source, per-document draw counts differ by at most one.

    A NULL or empty document counts as one token, and a long one may exceed its source's budget. All rows are
    eligible, including duplicates and rows with NULL IDs; ``seed`` determines the order. NULL is treated as
    a separate source. Other columns are ignored, and empty input gives empty output.
    """
    samples_df = _sample_documents(Corpus.of(documents), token_count, config, seed)
    return samples_df.select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "position",
        "budget",
        "weight",
        "exponent",
    )


def mix_documents(
    documents: DataFrame, token_count: Column, config: TemperatureConfig, seed: int = 0
) -> DataFrame:
    """Return each row as many times as ``sample_mixture`` samples it, with all its columns."""
    corpus = Corpus.of(documents)
    return corpus.repeated_as(_sample_documents(corpus, token_count, config, seed))


def _sample_documents(
    corpus: Corpus, token_count: Column, config: TemperatureConfig, seed: int
) -> DataFrame:
    sizes_df = stored(
        corpus.select(
            "doc_id",
            "source",
            F.greatest(token_count.cast("bigint"), F.lit(1)).alias("n_tokens"),
        )
    )
    sizes_df = sizes_df.withColumns(
        {"pool": null_safe_join_key("source"), "block": corpus.random_block(seed)}
    )
    blocks_df = sizes_df.groupBy("pool", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    blocks_df = stored(
        blocks_df.withColumn(
            "pool_tokens", F.sum("block_tokens").over(Window.partitionBy("pool"))
        )
    )

    pool_tokens = F.col("pool_tokens")
    budget = F.col("budget")
    epoch = F.col("epoch")
    block_order = [F.xxhash64("pool", "block", "epoch", F.lit(seed)), "block"]
    sampled_blocks_df = (
        _with_budgets(blocks_df, config)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.ceil(budget / pool_tokens) - 1))
        )
        .withColumn(
            "opens_at",
            epoch * pool_tokens
            + exclusive_running_sum("block_tokens", ["pool", "epoch"], block_order),
        )
        .filter(F.col("opens_at") < budget)
    )
    offset_in_block = exclusive_running_sum(
        "n_tokens", ["pool", "block"], [F.xxhash64("key", F.lit(seed)), "key"]
    )
    return (
        sizes_df.withColumn("in_block", offset_in_block)
        .join(sampled_blocks_df, ["pool", "block"])
        .withColumn("position", F.col("opens_at") + F.col("in_block"))
        .filter(F.col("position") < budget)
    )


def _with_budgets(blocks_df: DataFrame, config: TemperatureConfig) -> DataFrame:
    # Safe to collect for any number of sources: n tokens allow fewer than sqrt(2n) distinct source sizes.
    histogram = blocks_df.groupBy("pool_tokens").agg(F.count_distinct("pool")).toArrow()
    sizes, source_counts = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    total = max(float(sizes @ source_counts), 1.0)
    exponent = config.exponent(sizes / total, source_counts) if len(sizes) else 1.0
    weight = F.pow(F.col("pool_tokens") / total, exponent) / (
        float(source_counts @ (sizes / total) ** exponent) or 1.0
    )
    budget = F.least(
        F.round(weight * total * config.budget),
        F.col("pool_tokens") * config.max_epochs,
    )
    return blocks_df.withColumns(
        {
            "budget": F.greatest(F.floor(budget), F.lit(1)),
            "weight": weight,
            "exponent": F.lit(exponent),
        }
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies a monotonic ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
