"""Test the corpus CLI commands chained into pipelines. All texts and addresses are synthetic."""

import random
import uuid
from collections import Counter

import pyarrow as pa
import pytest

from gatetally.llm.cli import main
from tests.llm.corpora import documents, make_numbered_rows, generate_text, table
from tests.llm.test_classifiers import make_quality_samples, make_toxicity_samples


@pytest.fixture
def saved(tmp_path):
    def write_parquet(df):
        path = str(tmp_path / uuid.uuid4().hex)
        df.write.parquet(path)
        return path

    return write_parquet


def run_pipeline(spark, path, *commands):
    for name, *options in commands:
        main([name, path, f"{path}-{name}", *options])
        path = f"{path}-{name}"
    return spark.read.parquet(path)


def test_cleaning_commands_can_be_chained(spark, saved):
    text = generate_text(random.Random(30), 200)
    docs_df = documents(
        spark,
        make_numbered_rows(
            [text, text, f"{text} again", f"<{text[:80]}>", "Write to a@b.example"]
        ),
    )
    cleaned_df = run_pipeline(
        spark,
        saved(docs_df),
        ["drop-copies"],
        ["drop-near-copies"],
        ["drop-repeats"],
        ["redact"],
    )
    assert cleaned_df.columns == docs_df.columns
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == {
        0: text,
        3: "<>",
        4: "Write to [email]",
    }


@pytest.mark.parametrize(
    ("name", "column", "examples", "wanted"),
    [
        ("keep-good", "quality", make_quality_samples(1, 300), 1),
        ("drop-toxic", "toxic", make_toxicity_samples(1, 300), 0),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_commands_keep_only_the_target_class(
    spark, saved, name, column, examples, wanted
):
    texts, labels = zip(*examples, strict=True)
    labels_path = saved(
        table(spark, enumerate(labels), **{"doc_id": pa.int64(), column: pa.int32()})
    )
    filtered_df = run_pipeline(
        spark,
        saved(documents(spark, make_numbered_rows(texts))),
        [name, "--labels", labels_path],
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, label in enumerate(labels) if label == wanted
    }


def test_url_rules_and_fingerprints_add_columns(spark, saved):
    urls = ["https://a.example/ads/1", "https://a.example/ads/own/1"]
    labels_path = saved(
        table(
            spark, zip(urls, [0, 1], strict=True), url=pa.string(), blocked=pa.int32()
        )
    )
    pages_path = saved(
        table(spark, [(url, "abab") for url in urls], url=pa.string(), text=pa.string())
    )
    url_command = [
        "judge-urls",
        "--labels",
        labels_path,
        "--block",
        "a.example/ads/",
        "--allow",
        "a.example/ads/own/",
    ]
    results = sorted(
        run_pipeline(spark, pages_path, url_command, ["fingerprint"]).collect()
    )
    assert [(row.verdict, len(row.text_signature)) for row in results] == [
        ("block", 3),
        ("allow", 3),
    ]


def test_mixed_documents_pack_into_full_sequences(spark, saved):
    docs_df = documents(
        spark, [(doc_id, "a", "web" if doc_id % 4 else "books") for doc_id in range(16)]
    )
    mixed_df = run_pipeline(spark, saved(docs_df), ["mix", "--evenness", "1"])
    assert Counter(row.source for row in mixed_df.collect()) == {"web": 8, "books": 8}
    sequences_df = run_pipeline(spark, saved(mixed_df), ["pack", "--window", "8"])
    assert [(row.length, len(row.ids)) for row in sequences_df.collect()] == [
        (8, 32)
    ] * 4
