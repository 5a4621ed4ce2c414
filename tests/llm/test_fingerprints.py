"""Test Lempel-Ziv phrase fingerprints against the exact Jaccard similarity of the phrase sets."""

import random

import pyarrow as pa
import pytest

from gatetally.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    extract_lz_phrases,
    with_signatures,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)


def test_each_lz_phrase_is_the_shortest_unseen_prefix():
    assert extract_lz_phrases("abababaé") == {"a", "b", "ab", "aba", "é"}
    assert extract_lz_phrases("aaaa") == {"a", "aa"}
    assert extract_lz_phrases("") == set()


@pytest.mark.parametrize(("size", "tolerance"), [(128, 0.15), (100_000, 1e-12)])
def test_jaccard_estimate_approximates_exact_similarity(spark, size, tolerance):
    rng = random.Random(8)
    texts = [generate_text(rng, 400) for _ in range(12)]
    pairs = [
        (text, apply_random_edits(rng, text, 3 * i)) for i, text in enumerate(texts)
    ]
    pairs += [(texts[0], texts[1]), (texts[0], "0123" * 99), (texts[0], "")]
    signatures_df = with_signatures(
        table(spark, pairs, a=pa.string(), b=pa.string()), ["a", "b"], size
    )
    for a, b, estimate in signatures_df.select(
        "a", "b", estimate_jaccard("a_signature", "b_signature", size)
    ).collect():
        assert estimate == pytest.approx(
            len(extract_lz_phrases(a) & extract_lz_phrases(b))
            / len(extract_lz_phrases(a) | extract_lz_phrases(b)),
            abs=tolerance,
        )


def test_equal_edge_case_texts_have_equal_fingerprints(spark):
    docs_df = documents(spark, make_edge_case_rows())
    signatures_df = with_signatures(docs_df)
    assert signatures_df.columns == [*docs_df.columns, "text_signature"]
    results = signatures_df.select(
        "text",
        fingerprint("text_signature"),
        estimate_jaccard("text_signature", "text_signature"),
    ).collect()
    assert len(results) == len(make_edge_case_rows())
    assert len({(text or "", digest) for text, digest, _ in results}) == len(
        {text or "" for text, _, _ in results}
    )
    assert {
        (bool(text) == bool(digest), len(digest) % 8, self_similarity)
        for text, digest, self_similarity in results
    } == {(True, 0, 1.0)}


def test_signature_does_not_truncate_long_text(spark):
    text = generate_text(random.Random(9), 30_000)
    signatures_df = with_signatures(
        table(spark, [(text, text + text.upper())], a=pa.string(), b=pa.string()),
        ["a", "b"],
    )
    assert (
        0.3
        < signatures_df.select(estimate_jaccard("a_signature", "b_signature")).first()[
            0
        ]
        < 0.7
    )


def test_empty_table(spark):
    assert with_signatures(documents(spark, [])).collect() == []
