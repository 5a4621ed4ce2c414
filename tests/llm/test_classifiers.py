"""Test the quality and toxicity classifiers on held-out texts. The low-quality and toxic samples are synthetic."""

import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from gatetally.llm.labels import in_fold, join_labels
from gatetally.llm.quality import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality,
    fit_isotonic_curve,
)
from gatetally.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    documents,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
    table,
    words,
)

INSULTS = ["blockhead", "nincompoop", "dunderhead"]


def examples(spark, rows):
    return table(spark, rows, text=pa.string(), label=pa.int32())


def scores(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            documents(spark, make_numbered_rows(texts))
            .select("doc_id", model.score())
            .collect()
        )
    ]


def make_quality_samples(seed, count):
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "#$ "),
        lambda text: " ".join(text.split()[:3] * 30),
    ]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(count)]
    return [
        (text, 1) if i % 3 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


def make_toxicity_samples(seed, count, insults=INSULTS):
    rng, rows = random.Random(seed), []
    for i in range(count):
        tokens = words(rng, rng.randint(40, 120))
        for _ in range(0 if i % 4 else 3):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
        rows.append((" ".join(tokens), int(i % 4 == 0)))
    return rows


def compute_accuracy(spark, model, rows):
    predicted_scores = scores(spark, model, [text for text, _ in rows])
    return np.mean(
        [
            (score >= 0.7) == label
            for score, (_, label) in zip(predicted_scores, rows, strict=True)
        ]
    )


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(examples(spark, make_quality_samples(1, 300)).repartition(4))


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(examples(spark, make_toxicity_samples(1, 400)))


def test_document_statistics_match_known_values():
    stats = dict(
        zip(
            STATISTICS,
            document_statistics(pa.array(["", "Go go go go, 42 ###\nend."]))[1],
            strict=True,
        )
    )
    assert stats["words"] == pytest.approx(np.log(8))
    assert [
        stats[name] * (18 + 5) for name in ("capitals", "digits", "symbols")
    ] == pytest.approx([1, 2, 3])
    assert [stats[name] * (7 + 5) for name in STATISTICS[6:]] == pytest.approx(
        [6, 2, 2, 1, 1, 0]
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0).of(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_distributed_fit_satisfies_ridge_normal_equations(quality):
    texts, labels = zip(*make_quality_samples(1, 300), strict=True)
    design_matrix = quality.features.of(document_statistics(pa.array(texts)))
    assert design_matrix.T @ (
        labels - design_matrix @ quality.weights
    ) == pytest.approx(0.1 * quality.weights, abs=1e-8)


def test_isotonic_curve_pools_adjacent_violators():
    curve = fit_isotonic_curve([(1, 0.0, 0), (1, 0.2, 1), (3, 1.2, 0), (2, 2.0, 2)])
    assert np.array(curve) == pytest.approx(np.array([[0, 0.35, 1], [0, 0.25, 1]]))


def test_quality_on_held_out_texts(spark, quality):
    assert compute_accuracy(spark, quality, make_quality_samples(2, 200)) >= 0.98


def test_toxicity_on_held_out_texts_and_unseen_misspellings(spark, toxicity):
    assert compute_accuracy(spark, toxicity, make_toxicity_samples(2, 200)) >= 0.98
    assert (
        compute_accuracy(
            spark,
            toxicity,
            make_toxicity_samples(3, 200, ["BLOCKHEADS!", "nincompooop", "dundarhead"]),
        )
        >= 0.95
    )


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_bytes": 100}])
def test_toxicity_sample_is_bounded(spark, bound):
    assert not len(
        fit_toxicity(examples(spark, make_toxicity_samples(1, 40)), **bound).subwords
    )


def test_stratified_sampling_retains_rare_toxic_examples(spark):
    non_toxic_rows = [row for row in make_toxicity_samples(4, 6000) if not row[1]]
    model = fit_toxicity(
        examples(spark, non_toxic_rows + make_toxicity_samples(1, 160)),
        max_examples=200,
    )
    assert compute_accuracy(spark, model, make_toxicity_samples(2, 200)) >= 0.95


def test_stratified_sampling_preserves_class_prior(spark):
    blank_rows = [(" " * i, int(i % 20 == 0)) for i in range(400)]
    model = fit_toxicity(examples(spark, blank_rows), max_examples=20)
    assert scores(spark, model, [""]) == pytest.approx([0.05], abs=0.01)


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_texts_are_scored_independently(spark, request, name):
    model = request.getfixturevalue(name)
    texts = [text for _, text, _ in make_edge_case_rows()]
    batch_scores = scores(spark, model, texts)
    assert all(0 <= score <= 1 for score in batch_scores)
    assert scores(spark, model, texts[::-1]) == pytest.approx(
        batch_scores[::-1], abs=1e-8
    )
    assert (
        scores(spark, model, [None]) == scores(spark, model, [""]) == batch_scores[2:3]
    )
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(("fit", "untrained"), [(fit_quality, 1), (fit_toxicity, 0)])
@pytest.mark.parametrize("label", [None, 0, 1])
def test_fit_handles_fewer_than_two_classes(spark, fit, untrained, label):
    model = fit(
        examples(spark, [("some words", label), ("some words", label), (None, label)])
    )
    assert scores(spark, model, ["other words"]) == pytest.approx(
        [untrained if label is None else label], abs=1e-3
    )


def test_models_unpickle_on_executors_without_the_library(quality, toxicity):
    script = "import pickle, sys; sys.modules['gatetally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((quality, toxicity)),
        check=True,
    )


def test_join_labels_drops_missing_and_conflicting_labels(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 0),
        (3, None),
        (None, 1),
        (9, 1),
    ]
    labels_df = table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    docs_df = documents(
        spark, [*make_numbered_rows(["a", "b", "c", None]), (None, "d", "web")]
    )
    assert sorted(map(tuple, join_labels(docs_df, labels_df, "toxic").collect())) == [
        (0, "a", 1),
        (3, "", 0),
    ]
    fold_membership = dict(docs_df.select("doc_id", in_fold(1, 3)).collect())
    assert fold_membership == {None: False} | {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(4)
    }
