"""Test block-based exact deduplication against a reference that groups by whitespace-stripped text."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from gatetally.llm.exact_copies import drop_copies, find_exact_duplicates
from tests.llm.corpora import documents, make_numbered_rows, make_edge_case_rows, rank


def find_copies_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    for normalized_text, members in groups.items():
        members.sort(key=lambda member: (-member[1], rank(member[0])))
        for position, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), position == 0, hashlib.sha256(
                normalized_text.encode()
            ).hexdigest()


def assert_matches_brute_force(spark, rows, **options):
    assert Counter(
        map(tuple, find_exact_duplicates(documents(spark, rows), **options).collect())
    ) == Counter(find_copies_brute_force(rows))


@pytest.mark.parametrize("hot_rows", [10_000, 20])
def test_distinct_texts_with_shared_blocks_are_not_merged(spark, hot_rows):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["ab", "ba", "é", "a", " ", "\n"], k=rng.randint(0, 7)))
        for _ in range(600)
    ]
    assert_matches_brute_force(
        spark,
        make_numbered_rows(texts + ["abba abé"] * 300),
        block_bytes=2,
        hot_rows=hot_rows,
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_deduplication_prefers_longest_text_then_lowest_id_and_preserves_columns(spark):
    rows = [
        (5, "a b", "x"),
        (3, "ab", "x"),
        (4, "a\tb", "y"),
        (9, "c", "x"),
        (9, "c", "x"),
        (6, "a b", "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (4, "a\tb", "y"),
        (6, "a b", "x"),
        (9, "c", "x"),
    ]
