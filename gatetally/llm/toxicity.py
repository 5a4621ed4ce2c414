"""A toxicity classifier over bags of subwords.

Based on Joulin et al., "Bag of tricks for efficient text classification", and Bojanowski et al., "Enriching
word vectors with subword information" (both 2017). A word embedding is the sum of the embeddings of its
hashed character n-grams. Word embeddings are averaged per text and fed to a linear softmax layer. Both layers
are trained jointly. A misspelling shares n-grams with the intended word, and so part of its embedding.
"""

from __future__ import annotations

import dataclasses
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName
from gatetally.llm.batches import (
    TokenizedTexts,
    expand_counts,
    flatten_bytes,
    sizes_to_offsets,
    mix_hash64,
    slice_bounds,
    iter_text_slices,
)
from gatetally.llm.corpus import text_or_empty
from gatetally.storage import cached

_NGRAM_SIZES = range(4, 7)
_HASH_BITS = 24
# Smoothing term added to each text's total word weight, so a single word cannot dominate a very short text.
_NEUTRAL_WORDS = 30
_EMBEDDING_RATE, _OUTPUT_RATE = 3.0, 0.05
_SHRINKAGE = 0.1
_CLASS_SIGNS = np.array([-1, 1], np.float32)
# Number of entries processed per chunk, which bounds the size of temporary arrays.
_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: subword ``embeddings`` and the softmax layer's ``output`` weights and ``bias``.

    ``subwords`` holds the sorted n-gram hashes that have an embedding; all others map to the zero vector.
    Class 0 is non-toxic and class 1 is toxic.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic, scoring each row independently without a shuffle.

        NULL or empty texts are scored by the bias alone. Long texts are not truncated, and identical
        texts get the same score.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._probabilities(batch) for batch in iter_text_slices(texts)]
                ).round(9)
            )

        return toxicity(text_or_empty(text))

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        text_word_matrix, vocabulary = _build_text_word_matrix(texts)
        word_ids, hashes = _hash_subwords(vocabulary)
        is_known = np.isin(hashes, self.subwords, kind="table")
        subword_ids = np.searchsorted(self.subwords, hashes[is_known])
        return self._forward(
            text_word_matrix,
            _SparseMatrix.of_ones(
                word_ids[is_known], subword_ids, (len(vocabulary), len(self.subwords))
            ),
        )

    def _forward(
        self, text_word_matrix: _SparseMatrix, word_subword_matrix: _SparseMatrix
    ) -> np.ndarray:
        """Compute the softmax probability of the toxic class, which depends only on the logit difference."""
        # Averaging and the output layer are both linear, so project first to keep the intermediates small.
        margins = (
            text_word_matrix.times(
                word_subword_matrix.times(self.embeddings @ self.output @ _CLASS_SIGNS)
            )
            + self.bias @ _CLASS_SIGNS
        )
        return np.exp(-np.logaddexp(0, -margins))


def fit_toxicity(
    examples: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
    dimensions: int = 8,
    epochs: int = 60,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a bounded random sample of rows with ``text`` and ``label`` (1 is toxic).

    At most ``max_examples`` untruncated texts, totalling at most ``max_bytes``, are collected for training
    on the driver. Sampling alternates between the classes so that rare toxic examples are represented.
    Each class is then reweighted to its share of the full dataset, so scores remain calibrated.

    NULL texts are treated as empty, unlabelled rows are skipped, and rows are deduplicated. Without toxic
    examples, every text scores close to 0. Other columns are ignored.
    """
    sample, class_counts = _sample_examples(examples, max_examples, max_bytes, seed)
    return _train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        class_counts,
        dimensions,
        epochs,
        seed,
    )


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_ones(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> _SparseMatrix:
        return cls(rows, columns, np.broadcast_to(np.float32(1), len(rows)), shape)

    def transposed(self) -> _SparseMatrix:
        return _SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.shape[0])
        vector = vector.astype(np.float64, copy=False)
        for start in range(0, len(self.rows), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            np.add.at(
                product,
                self.rows[chunk],
                self.values[chunk] * vector.take(self.columns[chunk]),
            )
        return product


class _Adam:
    """An Adam optimiser that suppresses noise by damping updates for gradients far smaller than the largest."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._seen = 0.0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._seen += 0.1 * (1 - self._seen)
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.1 * (gradient**2 - self._square)
        scale = np.sqrt(self._square)
        scale += 0.05 * scale.max(initial=0) + 1e-12
        scale *= self._seen**0.5 / self._rate
        self._weights -= np.divide(self._mean, scale, out=scale)


def _sample_examples(
    examples: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> tuple[pa.Table, np.ndarray]:
    """Return a stratified sample and the total count per class. Only sampled texts are shuffled or collected."""
    labelled_df = examples.select(
        text_or_empty().alias("text"), F.col("label").cast("int")
    ).dropna()
    labelled_df = labelled_df.withColumn(
        "lot", F.xxhash64("text", "label", F.lit(seed))
    )
    with cached(
        labelled_df.select("label", "lot", F.octet_length("text")).distinct()
    ) as sizes_df:
        class_dfs = [
            sizes_df.filter(F.col("label") == label).drop("label") for label in (0, 1)
        ]
        class_counts = np.array([class_df.count() for class_df in class_dfs])
        candidates_by_class = [
            class_df.orderBy("lot").take(max_examples) for class_df in class_dfs
        ]
    sampled_keys, remaining_bytes = [], max_bytes
    for key, size in filter(
        None, itertools.chain.from_iterable(itertools.zip_longest(*candidates_by_class))
    ):
        if size <= remaining_bytes and len(sampled_keys) < max_examples:
            sampled_keys.append(key)
            remaining_bytes -= size
    keys_df = labelled_df.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(sampled_keys, pa.int64())})
    )
    return (
        labelled_df.join(F.broadcast(keys_df), "lot")
        .distinct()
        .toArrow()
        .sort_by("lot"),
        class_counts,
    )


def _build_text_word_matrix(texts: pa.Array) -> tuple[_SparseMatrix, pa.Array]:
    """Return the text-by-word averaging matrix and its vocabulary, lower-cased and without outer punctuation.

    Words are weighted by the square root of their frequency, so a repeated word does not dominate a text.
    """
    bags = [_bags_of_words(batch) for batch in iter_text_slices(texts)] or [
        _bags_of_words(texts)
    ]
    distinct_counts, batch_word_ids, weights, vocabularies = zip(*bags, strict=True)
    merged_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
    id_maps = np.split(
        merged_vocab.indices.to_numpy(),
        sizes_to_offsets(list(map(len, vocabularies)))[1:-1],
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.concatenate(distinct_counts)
    )
    word_ids = np.concatenate(
        [
            id_map[local_ids]
            for id_map, local_ids in zip(id_maps, batch_word_ids, strict=True)
        ]
    )
    return (
        _SparseMatrix(
            text_ids,
            word_ids,
            np.concatenate(weights),
            (len(texts), len(merged_vocab.dictionary)),
        ),
        merged_vocab.dictionary,
    )


def _bags_of_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return each text's distinct word count, those words' IDs and weights, and the vocabulary."""
    tokens = TokenizedTexts.of(texts)
    normalized_words = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"^[^\pL\pN]+|[^\pL\pM\pN]+$", ""
    )
    encoded_vocab = normalized_words.dictionary_encode()
    packed_ids, counts = np.unique(
        tokens.owners << 32 | encoded_vocab.indices.to_numpy()[tokens.ids],
        return_counts=True,
    )
    text_ids = packed_ids >> 32
    weights = np.sqrt(counts, dtype=np.float32)
    weights /= np.bincount(text_ids, weights)[text_ids] + _NEUTRAL_WORDS
    return (
        np.bincount(text_ids, minlength=len(texts)),
        packed_ids.astype(np.int32),
        weights,
        encoded_vocab.dictionary,
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ID and hash of every character n-gram, after adding boundary markers to each word."""
    padded_words = pc.binary_join_element_wise(
        "<", vocabulary.cast(pa.string()), ">", ""
    )
    lengths = pc.utf8_length(padded_words).to_numpy()
    word_ids = [np.empty(0, np.int32)]
    hashes = [np.empty(0, np.int32)]
    for start, stop in slice_bounds(lengths, _CHUNK_SIZE // 4):
        code_points = np.frombuffer(
            flatten_bytes(padded_words[start:stop])[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        local_ids, char_offsets = expand_counts(lengths[start:stop])
        rolling_hashes = code_points.astype(np.uint64)
        remaining_chars = lengths[start + local_ids] - char_offsets
        for size in range(2, _NGRAM_SIZES.stop):
            rolling_hashes = mix_hash64(rolling_hashes[:-1]) + code_points[size - 1 :]
            if size in _NGRAM_SIZES:
                ngram_starts = np.flatnonzero(remaining_chars >= size)
                word_ids.append((start + local_ids[ngram_starts]).astype(np.int32))
                hashes.append(
                    (
                        mix_hash64(rolling_hashes[ngram_starts]) >> (64 - _HASH_BITS)
                    ).astype(np.int32)
                )
    return np.concatenate(word_ids), np.concatenate(hashes)


def _build_word_subword_matrix(
    vocabulary: pa.Array,
) -> tuple[_SparseMatrix, np.ndarray]:
    """Return the word-by-subword count matrix and the sorted subword hashes."""
    word_ids, hashes = _hash_subwords(vocabulary)
    is_present = np.zeros(1 << _HASH_BITS, bool)
    is_present[hashes] = True
    subwords = np.flatnonzero(is_present)
    hash_ranks = np.cumsum(is_present, dtype=np.int32)
    return (
        _SparseMatrix.of_ones(
            word_ids, hash_ranks[hashes] - 1, (len(vocabulary), len(subwords))
        ),
        subwords,
    )


def _train(
    texts: pa.Array,
    labels: np.ndarray,
    class_counts: np.ndarray,
    dimensions: int,
    epochs: int,
    seed: int,
) -> ToxicityModel:
    """Minimise the cross-entropy loss over both layers, with one full-batch update per epoch."""
    text_word_matrix, vocabulary = _build_text_word_matrix(texts)
    word_subword_matrix, subwords = _build_word_subword_matrix(vocabulary)
    sample_counts = np.bincount(labels, minlength=2)
    sample_weights = class_counts[labels] / sample_counts[labels] / class_counts.sum()
    model = ToxicityModel(
        subwords,
        np.zeros((len(subwords), dimensions), np.float32),
        np.random.default_rng(seed)
        .normal(0, dimensions**-0.5, (dimensions, 2))
        .astype(np.float32),
        np.log(class_counts + [1e-3, 1e-9]),
    )
    embeddings = model.embeddings
    output = model.output
    optimisers = (
        _Adam(embeddings, _EMBEDDING_RATE),
        _Adam(output, _OUTPUT_RATE),
        _Adam(model.bias, _OUTPUT_RATE),
    )
    for _ in range(epochs if sample_counts.all() else 0):
        errors = (
            model._forward(text_word_matrix, word_subword_matrix) - labels
        ) * sample_weights
        subword_errors = (
            word_subword_matrix.transposed()
            .times(text_word_matrix.transposed().times(errors))
            .astype(np.float32)
        )
        gradients = (
            np.outer(subword_errors, output @ _CLASS_SIGNS),
            np.outer(subword_errors @ embeddings, _CLASS_SIGNS),
            errors.sum() * _CLASS_SIGNS,
        )
        for optimiser, gradient in zip(optimisers, gradients, strict=True):
            optimiser.step(gradient)
        # Few subwords are predictive, so soft-threshold the embeddings for sparsity. Also zero out those
        # that favour the non-toxic class, or padding a text with benign words would mask its toxicity.
        rms_norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings) / dimensions)
        shrink_factors = np.maximum(
            0, 1 - _SHRINKAGE * _EMBEDDING_RATE / np.maximum(rms_norms, 1e-12)
        )
        embeddings *= (shrink_factors * (embeddings @ (output @ _CLASS_SIGNS) > 0))[
            :, None
        ]
    is_nonzero = embeddings.any(axis=1)
    return dataclasses.replace(
        model, subwords=subwords[is_nonzero], embeddings=embeddings[is_nonzero]
    )
