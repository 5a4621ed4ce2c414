"""Tests for the corpus plans and pipeline, using the realistic sample and edge-case tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatetally.llm import plans, plans_sql
from gatetally.llm.corpus import read_corpus_table, stored
from gatetally.llm.tokens import Vocabulary
from gatetally.sources.tables import table_path
from tests.comparison import assert_same_table, collect_sorted
from tests.llm import test_packing, test_personal_data, test_repeats
from tests.llm.corpora import documents, make_edge_case_rows, table


@pytest.fixture(scope="module")
def sample(sample_dir):
    return pq.read_table(table_path(sample_dir, "documents"))


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        zip(sample["doc_id"].to_pylist(), sample["text"].to_pylist(), strict=True)
    )


@pytest.fixture
def stages(monkeypatch):
    """Capture the output DataFrame of each pipeline stage."""
    results = []
    monkeypatch.setattr(
        corpus_pipeline, "stored", lambda df: results.append(stored(df)) or results[-1]
    )
    return results


@pytest.mark.parametrize("name", ["exact_copy_groups", "near_copy_components"])
def test_plan_matches_reference_sql(spark, sample_dir, sample, name):
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", sample)
            .sql(getattr(plans_sql, name.upper()))
            .to_arrow_table()
        )
    assert_same_table(getattr(plans, name)(spark, sample_dir).toArrow(), expected)


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in test_repeats.deduplicate_brute_force(
            [(*row, None) for row in texts.items()], 50
        )
    ]
    assert collect_sorted(plans.repeated_passages(spark, sample_dir)) == sorted(
        expected
    )


def test_personal_data_spans(spark, sample_dir, texts):
    results = plans.personal_data_spans(spark, sample_dir).collect()
    kinds = list(test_personal_data.PII_FORMATS)
    assert len(results) == len(texts)
    for row in results:
        spans = sorted(
            test_personal_data.well_formed(texts[row.doc_id]),
            key=lambda span: kinds.index(span[2]),
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row[1:] == (
            *map(serialized.count, kinds),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_url_verdicts_avoid_shuffles_and_python_udfs(spark, sample_dir, capsys):
    verdicts_df = plans.url_verdicts(spark, sample_dir)
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "html" not in plan
    assert {
        row.verdict for row in verdicts_df.filter(F.col("rule").isNull()).collect()
    } == {"allow", "block"}


@pytest.mark.parametrize(
    ("label", "folds", "fold"), [("quality", 4, 2), ("toxic", 3, 1)]
)
def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, sample, tmp_path, label, folds, fold
):
    plan = {"quality": plans.quality_scores, "toxic": plans.toxicity_scores}[label]
    labels = pq.read_table(table_path(sample_dir, "labels"))
    targets = {row["doc_id"]: row[label] for row in labels.to_pylist()}
    held_out = {
        doc_id: target
        for doc_id, target in targets.items()
        if zlib.crc32(b"%d" % doc_id) % folds == fold
    }
    pq.write_table(sample, table_path(tmp_path, "documents"))
    train_labels = labels.filter(
        [doc_id not in held_out for doc_id in labels["doc_id"].to_pylist()]
    )
    pq.write_table(train_labels, table_path(tmp_path, "labels"))

    scores = collect_sorted(plan(spark, sample_dir))
    scores_without_holdout_labels = collect_sorted(plan(spark, str(tmp_path)))
    assert [row[2] for row in scores] == pytest.approx(
        [row[2] for row in scores_without_holdout_labels], abs=1e-6
    )
    correct = [
        is_held_out and predicted == held_out[doc_id]
        for doc_id, is_held_out, _, predicted in scores
        if doc_id in held_out
    ]
    assert sum(correct) >= 0.95 * len(held_out)


def test_pipeline_applies_every_stage(spark, sample_dir, sample, texts, stages):
    chunks = corpus_pipeline.run(spark, sample_dir).collect()
    assert all(stage.columns == sample.column_names for stage in stages[:-1])
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixture_ids = (
        {row.doc_id for row in stage.collect()} for stage in stages[:-1]
    )
    assert set(texts) > filtered_ids > exact_dedup_ids > near_dedup_ids > mixture_ids
    assert len({"".join(texts[doc_id].split()) for doc_id in filtered_ids}) == len(
        exact_dedup_ids
    )

    encode = test_packing.make_encoder(Vocabulary.load())
    token_ids = {doc_id: encode(texts[doc_id]) for doc_id in mixture_ids}
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        chunk_token_ids = token_ids[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in chunk_token_ids)
        )


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(make_edge_case_rows(), [18, 13, 11]), ([], [0, 0, 0])],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_tables(spark, tmp_path, stages, rows, counts):
    documents(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    labels_df = table(
        spark, [(1, None), (None, 0)], doc_id=pa.int64(), quality=pa.int32()
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert all(
        stage.columns == read_corpus_table(spark, str(tmp_path)).columns
        for stage in stages[:-1]
    )
    assert [stage.count() for stage in stages[:3]] == counts
    assert collect_sorted(
        chunks_df.filter("start = 0").select("doc_id")
    ) == collect_sorted(stages[3].select("doc_id"))


def test_downstream_stages_handle_uncleaned_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    deduped, mixture, chunks = (
        stage(spark, docs_df, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES[2:]
    )
    input_counts = Counter(docs_df.collect())
    assert Counter(deduped) <= input_counts and Counter(mixture) <= input_counts
    assert Counter(
        row.doc_id for row in (input_counts - Counter(deduped)).elements()
    ) == Counter([1, 6, 9, None])
    assert {row.source for row in mixture} == {row.source for row in input_counts}
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row[0] for row in make_edge_case_rows()
    )


def test_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition):
        return lambda spark, docs_df, data_dir: docs_df.filter(condition)

    documents(spark, make_edge_case_rows()).write.parquet(
        table_path(tmp_path, "documents")
    )
    argv = ["--data", str(tmp_path), "--work-dir", str(tmp_path / "work")]
    failing_stage = make_filter_stage("assert_true(doc_id < 0) IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("books", make_filter_stage("source = 'books'")), ("late", failing_stage)],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(argv)
    capsys.readouterr()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("books", failing_stage), ("late", make_filter_stage("doc_id > 5"))],
    )
    corpus_pipeline.main(argv)
    assert capsys.readouterr().out.split() == ["books", "4", "late", "2"]
