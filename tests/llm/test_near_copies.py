"""Test the token-group Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from gatetally.llm import near_copies
from gatetally.llm.near_copies import (
    drop_near_copies,
    find_near_duplicates,
    similar_pairs,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
    rank,
    words,
)


def find_near_copies_brute_force(rows, length, percent):
    tokenized_docs = [(text or "").encode().lower().split() for _, text, _ in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + length])
            for start in range(max(len(tokens) - length + 1, bool(tokens)))
        }
        for tokens in tokenized_docs
    ]
    components = [{index} for index in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        is_candidate = shingle_sets[a] and components[a] is not components[b]
        if is_candidate and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    for (doc_id, _, _), shingles, component in zip(
        rows, shingle_sets, components, strict=True
    ):
        yield doc_id, len(shingles), min(
            (rows[index][0] for index in component), key=rank
        )


def assert_matches_brute_force(spark, rows, length=5, percent=80, **options):
    actual = find_near_duplicates(
        documents(spark, rows), length, percent, **options
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        find_near_copies_brute_force(rows, length, percent)
    )


@pytest.mark.parametrize(
    ("length", "percent", "shape"),
    [(3, 90, {"group_tokens": 600, "block_bytes": 30_000}), (5, 80, {})],
)
def test_near_threshold_clusters_and_long_chains_match_brute_force(
    spark, length, percent, shape
):
    rng = random.Random(4)
    base_texts = [generate_text(rng, size) for size in (40, 100, 100, 160)]
    texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 6))
        for base_text in base_texts
        for _ in range(70)
    ] + base_texts[1:2] * 20
    chain_words = words(rng, 260)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [
        generate_text(rng, rng.randint(1, 12)) + " " + base_texts[0] for _ in range(40)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, make_numbered_rows(texts), length, percent, **shape
    )


def test_small_vocabulary_and_threshold_ties_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 9)))
        for _ in range(350)
    ]
    assert_matches_brute_force(
        spark, make_numbered_rows(texts), 1, 75, group_tokens=300
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rng = random.Random(16)
    token_sets = [
        frozenset(rng.sample("abcdefghijkl", rng.randint(1, 9))) for _ in range(300)
    ]
    pairs_df, members_df = similar_pairs(
        documents(spark, make_numbered_rows([*map(" ".join, token_sets), None])),
        1,
        75,
        group_tokens=300,
    )
    expected = [
        (a, b, len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]))
        for a, b in itertools.combinations(
            sorted(map(token_sets.index, set(token_sets))), 2
        )
    ]
    assert sorted(map(tuple, pairs_df.collect())) == [
        pair for pair in expected if pair[2] >= 0.75
    ]
    assert dict(members_df.collect()) == dict(
        enumerate([*map(token_sets.index, token_sets), 300])
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def assert_batches_empty(batches, _):
        assert not any(len(batch) for batch in batches)
        yield from ()

    monkeypatch.setattr(near_copies, "_connecting_links", assert_batches_empty)
    rng = random.Random(6)
    base_text = generate_text(rng, 200)
    components_df = find_near_duplicates(
        documents(
            spark,
            make_numbered_rows(
                apply_random_edits(rng, base_text, 1) for _ in range(3000)
            ),
        ),
        group_tokens=5000,
    )
    assert [
        tuple(row) for row in components_df.groupBy("component_id").count().collect()
    ] == [(0, 3000)]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [], make_numbered_rows([None, " "])],
    ids=["odd", "empty", "no words"],
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(7), 100)
    docs_df = documents(
        spark,
        [
            (2, text, "x"),
            (2, text, "x"),
            (3, text + " more", "x"),
            (4, "", "x"),
            (5, None, "x"),
        ],
    )
    deduplicated_df = drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]
