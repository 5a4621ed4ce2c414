"""Conversions between Arrow batches and flat NumPy arrays within a task."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead, so that empty texts still count toward slice and block size limits.
ROW_BYTES = 64

_SLICE_BYTES = 4 << 20


def slice_bounds(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return consecutive index ranges whose total size is at most ``limit`` plus one item."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    return list(itertools.pairwise([*starts.tolist(), len(sizes)]))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield texts in slices of a few megabytes to bound the memory used by derived arrays."""
    for start, stop in slice_bounds(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, _SLICE_BYTES
    ):
        yield texts[start:stop]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``items`` into an Arrow binary array with one value per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view of the bytes, with one fixed-size ``dtype`` value per byte offset."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return (
        np.ndarray(count, dtype, data, strides=(1,))
        if count > 0
        else np.empty(0, dtype)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-parent element counts into each element's parent index and position within that parent."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(counts)[parent_indices],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes the bits of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in text order: ``ids`` indexes ``vocabulary`` and ``owners`` indexes the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace and dictionary-encode, so string operations can run once per distinct word."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.not_equal(words, "")
        encoded = words.filter(non_empty).dictionary_encode()
        text_ids = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.owners,
            np.asarray(word_values, np.float64)[self.ids],
            len(self.per_text),
        )
