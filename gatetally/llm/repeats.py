"""Exact substring deduplication with suffix arrays: remove passages that occur in an earlier document.

Comparing all pairs of shards is quadratic in the corpus size, so text is partitioned by content
instead. A substring's *minimizer* is the minimum hash over its windows of about half its length.
Equal substrings therefore have equal minimizers, and adjacent substrings usually share one.

1. Count each minimizer's document frequency. A substring whose minimizer occurs in only one document
   cannot be a duplicate.
2. Shuffle the remaining substrings to their minimizer's bucket, grouping adjacent ones into a *passage*.
3. In each bucket, split the passages into shards, build each shard's suffix and LCP arrays, and merge
   the shards by binary search. This finds the first document that contains each substring.
4. Shuffle the duplicate spans back to their documents' blocks and remove them.

Hashes are only used for partitioning. Every removal is based on an exact byte comparison.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.llm.batches import (
    binary_array,
    expand_counts,
    flatten_bytes,
    sizes_to_offsets,
    is_run_start,
    run_starts,
    mix_hash64,
    slice_bounds,
    windows,
)
from gatetally.llm.blocks import BLOCK_BYTES, DocumentBlocks, HashFrequencies
from gatetally.llm.corpus import (
    Corpus,
    count_rows_and_ids,
    evaluate_once,
    stored,
    text_or_empty,
)
from gatetally.llm.suffix_arrays import MergedShards

_CHUNK_BYTES = 32 << 10
_STRINGS_PER_PASSAGE = 32
_STRINGS_PER_SLICE = 200_000
_LOCATION_DTYPE = np.dtype(
    [("key", "<i8"), ("rank", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
_PASSAGE_BATCH_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int32(),
        "places": pa.binary(),
        "text": pa.binary(),
    }
)
_DUPLICATES_SCHEMA = pa.schema({"block": pa.int32(), "places": pa.binary()})
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, copies bigint"


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 256 << 10,
    hot_documents: int = 50_000,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets,
    end exclusive) and the ``kept`` bytes, which are binary because a span may end inside a character.
    Substrings are matched against the original input, may overlap, and never cross document boundaries.

    Nothing is removed from NULL, empty or short texts, and long texts are not truncated. Rows with the
    same id are not deduplicated against each other, and NULL ids rank last. Other columns are ignored.
    Empty input produces empty output.

    The last three arguments only affect performance. To avoid skew, substrings whose minimizer occurs
    in more than ``hot_documents`` documents are hash-partitioned individually.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    blocks = DocumentBlocks.of(
        Corpus.of(_deduplicate_with_counts(documents)), block_bytes, "copies"
    )
    passage_batches_df = blocks.apply_with_frequencies(
        lambda block: _minimizers_per_document(block, length),
        lambda block, frequencies: _partition_passages(
            block, frequencies, length, hot_documents
        ),
        "bucket int, block int, places binary, text binary",
    )
    duplicates_df = passage_batches_df.groupBy("bucket").applyInArrow(
        lambda bucket: _find_duplicate_substrings(bucket, length, shard_bytes),
        "block int, places binary",
    )
    result_df = blocks.apply_with(duplicates_df, _remove_spans, _RESULT_SCHEMA)
    return result_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


def drop_repeats(
    documents: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by ``remove_duplicate_substrings`` from each text, keeping all rows and columns.

    Characters only partly covered by a span are kept so that the result is valid UTF-8, and NULL text stays
    NULL. Here, rows with the same id are ranked in input order, so only the first keeps a shared passage.
    """
    corpus = Corpus.of(documents, in_id_order=True)
    deduplicated_df = remove_duplicate_substrings(
        corpus.select("text").toDF("doc_id", "text"), length, block_bytes
    )
    spans_df = deduplicated_df.filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("key"), "spans"
    )
    return corpus.rewritten(stored(spans_df), _text_outside_spans)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Keep only the characters that have at least one byte outside all spans."""

    def rebuild_text(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, direction: int) -> Column:
            # A UTF-8 character has at most three continuation bytes, each in the range 0x80-0xBF.
            candidates = [offset + direction * step for step in range(4)]
            is_continuation = [
                F.substring(data, pos + 1, F.lit(1)).between(b"\x80", b"\xbf")
                for pos in candidates
            ]
            return F.coalesce(
                *(
                    F.when(~is_mid_char, pos)
                    for pos, is_mid_char in zip(
                        candidates, is_continuation, strict=True
                    )
                ),
                offset,
            )

        def extract_segment(start: Column, end: Column) -> Column:
            start = align_to_char_boundary(start, -1)
            end = align_to_char_boundary(end, 1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
        return F.array_join(F.zip_with(starts, ends, extract_segment), "")

    return evaluate_once(text.cast("binary"), rebuild_text)


def _deduplicate_with_counts(documents: DataFrame) -> DataFrame:
    """Deduplicate identical rows and record their count in ``copies``.

    Rows with the same id never remove each other's text, so every copy would otherwise be shuffled to the same bucket.
    """
    texts_df = documents.select(
        "doc_id", text_or_empty().alias("text"), F.lit(1).cast("bigint").alias("copies")
    )
    num_rows, num_ids = count_rows_and_ids(texts_df)
    return (
        texts_df
        if num_rows == num_ids
        else texts_df.groupBy("doc_id", "text").agg(F.sum("copies").alias("copies"))
    )


@dataclass(frozen=True)
class _Passages:
    """A batch of passages: their ``text``, document locations (``places``) and target buckets or blocks."""

    text: pa.Array
    places: np.ndarray
    targets: np.ndarray

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        starts: np.ndarray,
        locations: np.ndarray,
        targets: np.ndarray,
        length: int,
        strings: int,
    ) -> _Passages:
        """Extract the segments of ``data`` at ``starts``, split into passages of at most ``strings`` substrings."""
        segment_idx, chunk_idx = expand_counts(
            (locations["size"] - length) // strings + 1
        )
        locations = locations[segment_idx]
        shift = chunk_idx * strings
        max_size = length + strings - 1
        locations["start"] += shift
        locations["size"] = np.minimum(locations["size"] - shift, max_size)
        padded = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, max_size)), max_size
        )[starts[segment_idx] + shift]
        text = padded[np.arange(max_size) < locations["size"][:, None]]
        return cls(
            binary_array(text, sizes_to_offsets(locations["size"])),
            locations,
            targets[segment_idx],
        )

    @classmethod
    def joined(cls, batches: Sequence[_Passages]) -> _Passages:
        return cls(
            pa.concat_arrays([batch.text for batch in batches]),
            np.concatenate([batch.places for batch in batches]),
            np.concatenate([batch.targets for batch in batches]),
        )

    def take(self, indices: np.ndarray) -> _Passages:
        return _Passages(
            self.text.take(indices), self.places[indices], self.targets[indices]
        )

    def split(self, mask: np.ndarray) -> tuple[_Passages, _Passages]:
        return self.take(np.flatnonzero(mask)), self.take(np.flatnonzero(~mask))

    def copies_and_originals(self) -> tuple[_Passages, _Passages]:
        """Split into exact duplicates of a lower-ranked passage, which can be removed in full, and the rest."""
        encoded = self.text.dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_ranks = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, codes, self.places["rank"].copy())
        return self.split(min_ranks[codes] < self.places["rank"])


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 * max(1, length // 16)
    word_hashes = mix_hash64(windows(data, "<u8").copy())
    hashes = word_hashes
    for shift in range(8, width, 8):
        hashes = hashes[:-8] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
    covered, num_windows = 1, length - width + 1
    while covered < num_windows:
        step = min(covered, num_windows - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _split_by_minimizer(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return (document index, start, size, minimizer) for each maximal segment whose substrings share a minimizer."""
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    is_doc_start = np.zeros(len(data) + 1, bool)
    is_doc_start[offsets] = True
    prev_minimizer = None
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        chunk_minimizers = _compute_minimizers(
            data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1], length
        )
        has_changed = is_run_start(chunk_minimizers)
        has_changed[0], prev_minimizer = (
            chunk_minimizers[0] != prev_minimizer,
            chunk_minimizers[-1],
        )
        boundaries = np.flatnonzero(
            has_changed
            | is_doc_start[chunk_start : chunk_start + len(chunk_minimizers)]
        )
        starts.append(chunk_start + boundaries)
        minimizers.append(chunk_minimizers[boundaries])
    start = np.concatenate(starts)
    doc_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))
    )
    size = (
        np.minimum(np.append(start, len(data))[1:] + length - 1, offsets[doc_idx + 1])
        - start
    )
    is_valid = size >= length
    return (
        doc_idx[is_valid],
        start[is_valid],
        size[is_valid],
        mix_hash64(np.concatenate(minimizers)[is_valid]),
    )


def _minimizers_per_document(block: pa.Table, length: int) -> np.ndarray:
    doc_idx, _, _, minimizers = _split_by_minimizer(
        *flatten_bytes(block["text"]), length
    )
    for doc_minimizers in np.split(minimizers, run_starts(doc_idx)):
        doc_minimizers.sort()
    return minimizers[is_run_start(minimizers) | is_run_start(doc_idx)]


def _partition_passages(
    block: pa.Table, frequencies: HashFrequencies, length: int, hot_documents: int
) -> pa.Table:
    """Batch candidate passages by bucket, and add one batch without text for the locations of known duplicates."""
    data, offsets = flatten_bytes(block["text"])
    doc_idx, start, size, minimizers = _split_by_minimizer(data, offsets, length)
    keys = block["key"].to_numpy()
    ranks = block["rank"].to_numpy()
    locations = np.asarray(
        np.rec.fromarrays(
            [keys[doc_idx], ranks[doc_idx], start - offsets[doc_idx], size],
            _LOCATION_DTYPE,
        )
    )
    doc_counts = frequencies.of(minimizers)
    buckets = (minimizers % np.uint64(frequencies.buckets)).astype(np.int32)

    def extract_passages(mask: np.ndarray) -> _Passages:
        return _Passages.cut(
            data,
            start[mask],
            locations[mask],
            buckets[mask],
            length,
            _STRINGS_PER_PASSAGE,
        )

    is_hot = doc_counts > hot_documents
    duplicates, regular_passages = extract_passages(
        (doc_counts > 1) & ~is_hot
    ).copies_and_originals()
    hot_duplicates, hot_passages = extract_passages(is_hot).copies_and_originals()
    block_id = block["block"][0].as_py()
    compress = zstandard.ZstdCompressor(level=1).compress
    batches = []
    duplicate_locations = [duplicates.places, hot_duplicates.places]

    def append_batches(passages: _Passages) -> None:
        for bucket, indices in _group_by_target(passages.targets):
            batch = passages.take(indices)
            payload = {
                "places": compress(batch.places.tobytes()),
                "text": compress(flatten_bytes(batch.text)[0]),
            }
            batches.append({"bucket": bucket, "block": block_id, **payload})

    append_batches(regular_passages)
    for first, stop in slice_bounds(
        hot_passages.places["size"] - length + 1, _STRINGS_PER_SLICE
    ):
        substrings = _explode_substrings(
            hot_passages.take(np.arange(first, stop)), length, frequencies.buckets
        )
        duplicate_substrings, original_substrings = substrings.copies_and_originals()
        duplicate_locations.append(_merge_locations(duplicate_substrings.places))
        append_batches(original_substrings)
    duplicates_payload = compress(
        _merge_locations(np.concatenate(duplicate_locations)).tobytes()
    )
    return pa.Table.from_pylist(
        [
            *batches,
            {"bucket": block_id, "block": block_id, "places": duplicates_payload},
        ],
        _PASSAGE_BATCH_SCHEMA,
    )


def _explode_substrings(
    passages: _Passages, length: int, num_buckets: int
) -> _Passages:
    """Explode passages into individual substrings, each bucketed by a hash of its full content."""
    data, offsets = flatten_bytes(passages.text)
    substrings = _Passages.cut(
        data, offsets[:-1], passages.places, passages.targets, length, strings=1
    )
    targets = [
        xxhash.xxh3_64_intdigest(substring) % num_buckets
        for substring in substrings.text.to_numpy(zero_copy_only=False)
    ]
    return _Passages(substrings.text, substrings.places, np.array(targets, np.int32))


def _find_duplicate_substrings(
    bucket: pa.Table, length: int, shard_bytes: int
) -> pa.Table:
    """Return, per block, the locations of this bucket's substrings that also occur in a lower-ranked document."""
    known_duplicates = (
        bucket.filter(pc.is_null(bucket["text"]))
        .select(_DUPLICATES_SCHEMA.names)
        .cast(_DUPLICATES_SCHEMA)
    )
    batches = bucket.drop_null().to_pylist()
    if not batches:
        return known_duplicates
    duplicates, passages = _Passages.joined(
        [_deserialize_passages(batch) for batch in batches]
    ).copies_and_originals()
    passages = passages.take(np.argsort(passages.places["rank"]))
    encoded = passages.text.dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_locations = passages.places[np.unique(codes, return_index=True)[1]]

    merged_shards = MergedShards(length)
    duplicate_flags = np.concatenate(
        [
            merged_shards.add(
                *flatten_bytes(encoded.dictionary[start:stop]),
                first_locations["rank"][start:stop],
            )
            for start, stop in slice_bounds(first_locations["size"], shard_bytes)
        ]
    )

    passage_idx, shift = expand_counts(passages.places["size"] - length + 1)
    is_duplicate = duplicate_flags[
        sizes_to_offsets(first_locations["size"] - length + 1)[codes[passage_idx]]
        + shift
    ]
    substring_locations = passages.places[passage_idx[is_duplicate]]
    substring_locations["start"] += shift[is_duplicate]
    substring_locations["size"] = length
    locations = np.concatenate([duplicates.places, substring_locations])
    compress = zstandard.ZstdCompressor(level=1).compress
    result_rows = [
        {
            "block": block_id,
            "places": compress(_merge_locations(locations[indices]).tobytes()),
        }
        for block_id, indices in _group_by_target(
            np.concatenate(
                [duplicates.targets, passages.targets[passage_idx[is_duplicate]]]
            )
        )
    ]
    return pa.concat_tables(
        [known_duplicates, pa.Table.from_pylist(result_rows, _DUPLICATES_SCHEMA)]
    )


def _remove_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    block = block.sort_by("key")
    data, offsets = flatten_bytes(block["text"])
    spans = _merge_locations(_deserialize_locations(*repeats["places"].to_pylist()))
    doc_idx = np.searchsorted(block["key"].to_numpy(), spans["key"])
    start = spans["start"].astype(np.int64)
    size = spans["size"]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))

    edges = np.column_stack(
        [offsets[doc_idx] + start, offsets[doc_idx] + start + size]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(edges) + 1) % 2 == 0, np.diff(edges, prepend=0, append=len(data))
    )
    bounds = pa.StructArray.from_arrays([start, start + size], ["start", "end"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), bounds),
            "kept": binary_array(
                data[keep_mask], offsets - sizes_to_offsets(size)[span_offsets]
            ),
            "copies": block["copies"],
        }
    )


def _merge_locations(locations: np.ndarray) -> np.ndarray:
    """Sort locations and merge overlapping or adjacent intervals within each document."""
    locations = locations[np.lexsort([locations["start"], locations["key"]])]
    # Offsets are below 2**31, so a document index in the high 32 bits prevents merging across documents.
    start = (np.cumsum(is_run_start(locations["key"])) << 32) + locations["start"]
    max_end = np.maximum.accumulate(start + locations["size"])
    group_starts = np.flatnonzero(start > np.append(0, max_end)[:-1])
    merged = locations[group_starts]
    merged["size"] = (
        max_end[np.append(group_starts, len(locations))[1:] - 1] - start[group_starts]
    )
    return merged


def _group_by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(targets, kind="stable")
    for start, stop in itertools.pairwise([*run_starts(targets[order]), len(order)]):
        yield int(targets[order[start]]), order[start:stop]


def _deserialize_locations(*payloads: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, payloads)), _LOCATION_DTYPE)


def _deserialize_passages(batch: dict) -> _Passages:
    locations = _deserialize_locations(batch["places"])
    text = np.frombuffer(zstandard.decompress(batch["text"]), np.uint8)
    return _Passages(
        binary_array(text, sizes_to_offsets(locations["size"])),
        locations,
        np.full(len(locations), batch["block"]),
    )
