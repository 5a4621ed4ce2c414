"""Tests for suffix arrays and substring deduplication against brute-force reference implementations."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gatetally.llm.batches import sizes_to_offsets
from gatetally.llm.repeats import drop_repeats, remove_duplicate_substrings
from gatetally.llm.suffix_arrays import MergedShards, lcp_array, suffix_array
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
    rank,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"abababab", b"\x00" * 9]), max_size=40
).map(b"".join)


@given(REPETITIVE_BYTES, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    array = np.frombuffer(data, np.uint8)
    order = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(array).tolist() == order
    lcp_lengths = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *order], order, strict=False)
    ]
    assert lcp_array(array, np.array(order, np.int64), limit).tolist() == [
        min(size, limit) for size in lcp_lengths
    ]


@given(
    st.lists(
        st.lists(
            REPETITIVE_BYTES.map(lambda data: data + b"pad"), min_size=1, max_size=3
        ),
        max_size=4,
    )
)
def test_merge_detects_substrings_from_earlier_shards(shards):
    merged, seen, count = MergedShards(3), set(), 0
    for passages in shards:
        expected = []
        for passage in passages:
            ngrams = [passage[start : start + 3] for start in range(len(passage) - 2)]
            expected += [ngram in seen for ngram in ngrams]
            seen.update(ngrams)
        data = np.frombuffer(b"".join(passages), np.uint8)
        offsets = sizes_to_offsets(list(map(len, passages)))
        assert (
            merged.add(data, offsets, count + np.arange(len(passages))).tolist()
            == expected
        )
        count += len(passages)


def deduplicate_brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    first_seen_rank = {}
    for doc_id, data in sorted(texts, key=lambda row: rank(row[0])):
        for start in range(len(data) - length + 1):
            first_seen_rank.setdefault(data[start : start + length], rank(doc_id))
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank[data[start : start + length]] < rank(doc_id):
                duplicate_mask[start : start + length] = b"\x01" * length
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, length=50, **options):
    results = remove_duplicate_substrings(
        documents(spark, rows), length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )
    assert actual == Counter(deduplicate_brute_force(rows, length))


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"block_bytes": 9_000, "shard_bytes": 700, "hot_documents": 5},
        {"length": 12, "block_bytes": 30_000},
    ],
)
def test_result_does_not_depend_on_blocks_shards_or_hot_anchors(spark, settings):
    rng = random.Random(2)
    texts, boilerplate = [generate_text(rng, 80) for _ in range(40)], generate_text(
        rng, 25
    )
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 12))
        for _ in range(60)
    ]
    texts += [
        generate_text(rng, 10)
        + boilerplate[rng.randrange(90) :]
        + generate_text(rng, 10)
        for _ in range(60)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, make_numbered_rows(texts), **settings)


def test_matches_require_min_length_within_one_earlier_document(spark):
    text = "".join(map(chr, range(33, 127)))
    texts = [
        text[:30],
        text[30:60],
        text[:60],
        text[:49] + "é",
        "é" + text[5:55],
        text[70:] * 9,
    ]
    spans_by_doc = dict(
        remove_duplicate_substrings(documents(spark, make_numbered_rows(texts)))
        .select("doc_id", "spans")
        .collect()
    )
    assert spans_by_doc == {0: [], 1: [], 2: [], 3: [], 4: [(2, 52)], 5: []}


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [], make_numbered_rows([None, ""])],
    ids=["odd", "empty", "no text"],
)
def test_handles_edge_case_tables(spark, rows):
    assert_matches_brute_force(spark, rows)


def remove_seen_passages(rows, length):
    seen = set()
    for doc_id, text, source in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        ngrams = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start in (start for start, ngram in enumerate(ngrams) if ngram in seen):
            duplicate_mask[start : start + length] = b"\x01" * length
        seen.update(ngrams)
        offsets = sizes_to_offsets([len(char.encode()) for char in text or ""]).tolist()
        retained_chars = (
            char
            for i, char in enumerate(text or "")
            if 0 in duplicate_mask[offsets[i] : offsets[i + 1]]
        )
        yield doc_id, text and "".join(retained_chars), source, *["extra"] * len(
            CONFLICTING_COLUMN_NAMES
        )


def make_rows_with_shared_utf8_bytes():
    """Build rows whose characters share leading or trailing UTF-8 bytes, so matches start and end mid-character."""
    rng = random.Random(21)
    return make_numbered_rows(
        "".join(rng.choices("aéèĩ😀😁🙀", k=rng.randint(0, 30))) for _ in range(100)
    )


@pytest.mark.parametrize(
    ("rows", "length"),
    [(make_rows_with_shared_utf8_bytes(), 12), (make_edge_case_rows(), 50), ([], 50)],
    ids=["wide", "odd", "empty"],
)
def test_drop_repeats_preserves_character_boundaries_and_columns(spark, rows, length):
    deduped_df = drop_repeats(documents(spark, rows), length)
    assert deduped_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        remove_seen_passages(rows, length)
    )
