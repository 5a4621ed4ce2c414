"""Pipelines that run the corpus operators on a data directory with production settings. Each returns a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.llm.corpus import read_corpus_table
from gatetally.llm.exact_copies import find_exact_duplicates
from gatetally.llm.labels import in_fold, join_labels
from gatetally.llm.mixing import TemperatureConfig, sample_mixture
from gatetally.llm.near_copies import find_near_duplicates
from gatetally.llm.packing import pack_documents
from gatetally.llm.personal_data import SEED_PATTERNS, find_personal_data
from gatetally.llm.quality import QualityModel, fit_quality
from gatetally.llm.repeats import remove_duplicate_substrings
from gatetally.llm.tokens import Vocabulary
from gatetally.llm.toxicity import fit_toxicity
from gatetally.llm.url_examples import example_urls
from gatetally.llm.url_filter import ALLOW, BLOCK, UrlModel, judge_urls

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.7

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

_QUALITY_HELD_OUT = {"fold": 2, "folds": 4}
_TOXICITY_HELD_OUT = {"fold": 1, "folds": 3}


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to a model trained on ``labelled_urls``."""
    model = UrlModel.fit(
        spark.read.parquet(labelled_urls) if labelled_urls else example_urls(spark)
    )
    classified_pages = judge_urls(
        read_corpus_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report bytes removed and a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), length=50
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), Vocabulary.load(tokenizer)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir), words=3, percent=90)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact duplicates after whitespace normalization, and the one retained."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, holding out one of four folds."""
    return fit_quality(
        _load_training_examples(
            spark, data_dir, "quality", in_fold(**_QUALITY_HELD_OUT)
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it was held out from training."""
    return _predict(
        spark,
        data_dir,
        quality_model(spark, data_dir).score(),
        in_fold(**_QUALITY_HELD_OUT),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and hash of well-formed PII spans, and all its spans as ``kind:start:end``."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        ordered_by_kind = F.concat(
            *(filter_by_kind(spans, kind) for kind in SEED_PATTERNS)
        )
        return F.array_join(
            F.transform(
                ordered_by_kind,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    well_formed = F.filter("spans", lambda span: span["well_formed"])
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(well_formed, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_PATTERNS
        ),
        F.sha2(format_spans(well_formed), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether it was held out from training."""
    held_out = in_fold(**_TOXICITY_HELD_OUT)
    model = fit_toxicity(_load_training_examples(spark, data_dir, "toxic", held_out))
    return _predict(spark, data_dir, model.score(), held_out)


def temperature_mix(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Sample a corpus-sized mixture, rebalancing sources by temperature with at most four epochs per source."""
    vocabulary = Vocabulary.load(tokenizer)
    return sample_mixture(
        read_corpus_table(spark, data_dir),
        vocabulary.count(vocabulary.ids()),
        TemperatureConfig(),
    )


def _load_training_examples(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return join_labels(read_corpus_table(spark, data_dir), labels, label)


def _predict(
    spark: SparkSession, data_dir: str, score: Column, held_out: Column
) -> DataFrame:
    scored = read_corpus_table(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
