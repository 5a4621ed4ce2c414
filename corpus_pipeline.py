"""Build training sequences from raw documents: quality filtering, deduplication, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents`` and
``labels``. All but the last return unmodified rows of ``docs`` and preserve every column, regardless of its
name. No stage truncates long texts, and empty input produces empty output.

Run as a job: ``spark-submit corpus_pipeline.py --data /corpus --work-dir /jobs/corpus``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally import storage
from gatetally.llm.corpus import read_corpus_table, stored
from gatetally.llm.exact_copies import drop_copies
from gatetally.llm.mixing import TemperatureConfig, mix_documents
from gatetally.llm.near_copies import drop_near_copies
from gatetally.llm.packing import pack_documents
from gatetally.llm.plans import THRESHOLD, quality_model
from gatetally.llm.tokens import Vocabulary
from gatetally.session import build_session
from gatetally.sources.tables import table_path

# Sample 90% of the tokens, balanced across sources as evenly as possible without repeating a document.
MIX = TemperatureConfig(evenness=1.0, max_epochs=1.0, budget=0.9)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier, or all documents if there are no labels.

    The score depends only on the text, so duplicate rows are kept or dropped together. NULL is scored as an
    empty string, and the threshold is inclusive.
    """
    return docs.filter(quality_model(spark, sf_dir).score() >= THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping the longest, then the smallest id.

    NULL ids sort last, and the first of any identical rows is kept. NULL, empty and blank texts form one group.
    """
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 Jaccard threshold on five-word shingles).

    NULL ids sort last, and the first of any identical rows is kept. NULL, empty and blank texts never match
    and are all kept.
    """
    return drop_near_copies(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows according to ``MIX``, downsampling the largest sources without excluding any source.

    Each row is sampled independently, including duplicates and rows without an id. NULL is treated as its own
    source, sources of equal size get equal budgets, and a NULL or empty text counts as one token.
    """
    vocabulary = Vocabulary.load()
    return mix_documents(docs, vocabulary.count(vocabulary.ids()), MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids.

    Duplicates and rows without an id are all packed, and NULL is treated as its own source. A NULL or empty text
    produces only the end-of-text token, and a long text spans multiple sequences. Other columns are dropped.
    """
    return pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_one_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result to shared storage for the next.

    With ``work_dir``, results are persisted as ``<stage>.parquet`` and a rerun resumes after the last completed
    stage, so changed input requires a new directory. Otherwise, results are kept until the application exits.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if work_dir is None:
            docs = stored(stage(spark, docs, sf_dir))
            continue
        if not storage.exists(spark, table_path(work_dir, name)):
            storage.write_atomically(
                stage(spark, docs, sf_dir), table_path(work_dir, name)
            )
        docs = read_corpus_table(spark, work_dir, name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--work-dir", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, options.data, options.work_dir)
    for name, _ in STAGES:
        print(
            f"{name:24}{read_corpus_table(spark, options.work_dir, name).count():>16,}"
        )


if __name__ == "__main__":
    main()
