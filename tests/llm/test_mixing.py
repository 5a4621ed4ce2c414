"""Test temperature-based data mixing: exponent selection, token budgets and sampling."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatetally.llm.mixing import TemperatureConfig, sample_mixture, mix_documents
from tests.llm.corpora import documents, make_edge_case_rows

SHARES = np.array([0.7, 0.2, 0.05])
SOURCES = np.array([1, 1, 2])


def make_skewed_rows():
    rng = random.Random(13)
    sources = rng.choices(["web", "books", "code", None], [70, 20, 6, 4], k=2000)
    return [
        (doc_id, "x" * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]


def compute_expected_weights(config):
    unnormalized_weights = np.repeat(SHARES, SOURCES) ** config.exponent(
        SHARES, SOURCES
    )
    return unnormalized_weights / unnormalized_weights.sum()


def test_exponent_reaches_target_entropy():
    weights = compute_expected_weights(TemperatureConfig(entropy=1.8))
    assert -weights @ np.log2(weights) == pytest.approx(1.8)
    assert compute_expected_weights(TemperatureConfig(entropy=0.5)) == pytest.approx(
        [0.7, 0.2, 0.05, 0.05]
    )
    assert compute_expected_weights(
        TemperatureConfig(evenness=1, max_epochs=9)
    ) == pytest.approx([0.25] * 4, abs=1e-5)


def test_exponent_respects_max_epochs():
    assert compute_expected_weights(
        TemperatureConfig(evenness=1, max_epochs=3, budget=1.5)
    )[-1] * 1.5 / 0.05 == pytest.approx(3)
    with pytest.raises(ValueError, match="budget"):
        TemperatureConfig(max_epochs=1, budget=2)


@pytest.mark.parametrize(
    "rows",
    [make_skewed_rows(), make_edge_case_rows(), []],
    ids=["skewed", "odd", "empty"],
)
def test_each_source_fills_its_token_budget_contiguously(spark, rows):
    samples = sample_mixture(
        documents(spark, rows), F.length("text"), TemperatureConfig()
    ).collect()
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += max(len(text or ""), 1)
    assert {sample.source for sample in samples} == set(token_counts)
    for source in token_counts:
        source_samples = sorted(
            (sample for sample in samples if sample.source == source),
            key=lambda sample: sample.position,
        )
        weight = token_counts[source] ** source_samples[0].exponent / sum(
            count ** source_samples[0].exponent for count in token_counts.values()
        )
        assert source_samples[0].weight == pytest.approx(weight)
        assert source_samples[0].budget == pytest.approx(
            weight * token_counts.total(), abs=1
        )
        assert [sample.position for sample in source_samples] == [
            0,
            *itertools.accumulate(sample.n_tokens for sample in source_samples[:-1]),
        ]
        assert (
            source_samples[-1].position
            < source_samples[0].budget
            <= source_samples[-1].position + source_samples[-1].n_tokens
        )
        assert source_samples[-1].epoch < 4


def test_sampling_is_uniform_reproducible_and_seed_dependent(spark):
    rows = make_skewed_rows()
    docs_df = documents(spark, rows)
    baseline, repartitioned, reseeded = (
        sample_mixture(input_df, F.length("text"), TemperatureConfig(), seed).collect()
        for input_df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert Counter(baseline) == Counter(repartitioned) != Counter(reseeded)
    sample_counts = Counter(sample.doc_id for sample in baseline)
    budgets = {sample.source: sample.budget for sample in baseline}
    for source, budget in budgets.items():
        source_rows = [row for row in rows if row[2] == source]
        epochs = budget / sum(len(text) for _, text, _ in source_rows)
        assert {sample_counts[doc_id] for doc_id, _, _ in source_rows} == {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_mix_documents_preserves_columns_and_respects_max_epochs(spark):
    docs_df = documents(spark, make_skewed_rows())
    mixed_df = mix_documents(
        docs_df,
        F.length("text"),
        TemperatureConfig(evenness=1, max_epochs=1, budget=0.5),
    )
    assert mixed_df.columns == docs_df.columns
    mixed_rows = mixed_df.collect()
    assert len(set(mixed_rows)) == len(mixed_rows) and set(mixed_rows) < set(
        docs_df.collect()
    )
    assert sum(row.source is None for row in mixed_rows) == sum(
        source is None for _, _, source in make_skewed_rows()
    )
