"""A quality classifier over document statistics: kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the statistics with a
fixed-width linear model. The normal equations are aggregated per partition, so any number of labelled
documents reduces to one small matrix. Leave-one-out scores are then used to calibrate the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName
from gatetally.llm.batches import TokenizedTexts, is_run_start, iter_text_slices
from gatetally.llm.corpus import stored, text_or_empty
from gatetally.storage import temporary_folder

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "symbols",
    "short_words",
    "words_without_letters",
    "clause_ends",
    "repeated_words",
    "stutters",
    "repeated_pairs",
)

# Added to the word or character count in each ratio's denominator to avoid extreme values on very short texts.
_SMOOTHING = 5
_MIN_SCALE = 0.05
_BINS_PER_UNIT = 500


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` for each text: three log-scaled sizes and nine ratios. None requires a word list."""
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    word_counts = words.per_text
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    char_counts = words.total(word_lengths)

    def char_ratio(pattern: str) -> np.ndarray:
        return words.total(pc.count_substring_regex(vocabulary, pattern)) / (
            char_counts + _SMOOTHING
        )

    def word_ratio(match_counts: np.ndarray) -> np.ndarray:
        return match_counts / (word_counts + _SMOOTHING)

    def count_duplicates(values: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        packed_keys = np.sort(doc_indices << 44 | values % (1 << 44))
        return np.bincount(
            packed_keys[~is_run_start(packed_keys)] >> 44, minlength=len(word_counts)
        )

    bigram_ends = np.flatnonzero(~is_run_start(words.owners))
    first_ids = words.ids[bigram_ends - 1].astype(np.int64)
    second_ids = words.ids[bigram_ends]
    doc_indices = words.owners[bigram_ends]
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log((char_counts + 5 * _SMOOTHING) / (word_counts + _SMOOTHING)),
            np.log1p(word_counts / (pc.count_substring(texts, "\n").to_numpy() + 1)),
            char_ratio(r"\p{Lu}"),
            char_ratio(r"\p{N}"),
            char_ratio(r"""[^\p{L}\p{M}\p{N}.,;:?'"()-]"""),
            word_ratio(words.total(word_lengths <= 3)),
            word_ratio(
                word_counts
                - words.total(pc.match_substring_regex(vocabulary, r"\p{L}"))
            ),
            word_ratio(words.total(pc.match_substring_regex(vocabulary, "[.,;:?]$"))),
            word_ratio(count_duplicates(words.ids.astype(np.int64), words.owners)),
            word_ratio(
                np.bincount(
                    doc_indices[first_ids == second_ids], minlength=len(word_counts)
                )
            ),
            word_ratio(
                count_duplicates(first_ids * len(vocabulary) + second_ids, doc_indices)
            ),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosine features whose inner product approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random features for the kernel ``exp(-|(x - y) / bandwidths|**2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` and a monotonic calibration curve from raw ``scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is high quality.

        Each text is scored independently and without truncation. NULL is treated as empty.
        """

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            raw_scores = [
                self.features.of(document_statistics(chunk)) @ self.weights
                for chunk in iter_text_slices(texts)
            ]
            return pa.array(
                np.interp(
                    np.concatenate(raw_scores), self.scores, self.probabilities
                ).round(9)
            )

        return quality(text_or_empty(text))


def fit_quality(
    examples: DataFrame, width: int = 256, penalty: float = 0.1, seed: int = 0
) -> QualityModel:
    """Fit a model with ``width`` random features on all rows of ``text`` and ``label`` (1 is high quality).

    NULL text is treated as empty, unlabelled rows are dropped, and rows are not deduplicated. If all
    labels are equal, the model always predicts that label; with no examples, it always predicts 1.
    Other columns are ignored.
    """
    examples = examples.select(
        text_or_empty().alias("text"), F.col("label").cast("double")
    ).dropna()
    with temporary_folder(examples.sparkSession, "quality") as temp_dir:
        stats_df = stored(
            examples.mapInArrow(
                _compute_batch_statistics, _build_double_schema([*STATISTICS, "label"])
            ),
            temp_dir,
        )
        stddevs = np.array(
            [
                stddev or 0.0
                for stddev in stats_df.agg(*map(F.stddev_pop, STATISTICS)).first()
            ]
        )
        features = FourierFeatures.draw(
            np.maximum(stddevs, _MIN_SCALE) * len(STATISTICS) ** 0.5, width, seed
        )
        gram, moments = _normal_equations(stats_df, features)
        # Avoid ``inv``: its multithreaded LU decomposition can deadlock after a fork, and launching Spark forks.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
        weights = inverse @ moments
        return QualityModel(
            features,
            weights,
            *fit_isotonic_curve(
                _bin_leave_one_out_scores(stats_df, features, weights, inverse)
            ),
        )


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ``(count, score sum, label sum)`` bins in ascending score order.

    Returns each pool's mean score and mean label, or a constant curve at 1 if there are no bins.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins or [(1, 0, 1)], np.float64):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _build_double_schema(names: list[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statistics = np.concatenate(
            [document_statistics(chunk) for chunk in iter_text_slices(batch["text"])]
        )
        yield pa.record_batch(
            [*map(pa.array, statistics.T), batch["label"]], [*STATISTICS, "label"]
        )


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    return (
        features.of(np.column_stack([batch[name] for name in STATISTICS])),
        batch["label"].to_numpy(),
    )


def _normal_equations(
    stats_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix ``X.T @ X`` and ``X.T @ y``, aggregating per partition and then per matrix row."""
    size = len(features.phases) + 1

    def serialize_rows(row_indices: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "row": pa.array(row_indices, pa.int32()),
                "sums": [row.tobytes() for row in sums],
            }
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            sums += design.T @ np.column_stack([design, labels])
        yield serialize_rows(np.arange(size), sums)

    def sum_rows(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            for row, values in zip(
                batch["row"].to_pylist(), batch["sums"].to_pylist(), strict=True
            ):
                sums[row] += np.frombuffer(values)
        return sums

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum_rows(batches)
        if len(nonzero_rows := np.flatnonzero(sums.any(axis=1))):
            yield serialize_rows(nonzero_rows, sums[nonzero_rows])

    schema = "row int, sums binary"
    sums_df = (
        stats_df.mapInArrow(sum_partition, schema)
        .repartition("row")
        .mapInArrow(merge_partial_sums, schema)
    )
    total = sum_rows(sums_df.toArrow().to_batches())
    return total[:, :-1], total[:, -1]


def _bin_leave_one_out_scores(
    stats_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Bin the examples' leave-one-out scores, computed with the closed form for ridge regression."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            leverage = ((design @ inverse) * design).sum(axis=1)
            scores = (design @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-1, 2), "label": labels})

    bins_df = (
        stats_df.mapInArrow(
            score_leave_one_out, _build_double_schema(["score", "label"])
        )
        .groupBy(F.floor(F.col("score") * _BINS_PER_UNIT))
        .agg(F.count("*"), F.sum("score"), F.sum("label"))
    )
    return [row[1:] for row in sorted(bins_df.collect())]
