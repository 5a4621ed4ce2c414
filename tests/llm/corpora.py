"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "key Key_ rank block score size value name start length kind epoch weight ids spans a.b".split()

_SYLLABLES = "ba ke lo mi nu ra so te vi zu an el is or um ché ñu".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words, grouped into sentences."""
    tokens = words(rng, num_words)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def make_edge_case_rows() -> list[Row]:
    """Return rows covering NULLs in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(1)
    shared_text = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    return [
        (1, shared_text, "web"),
        (1, shared_text, "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\n\v\f\r", "books"),
        (5, long_text, "books"),
        (6, long_text[:-30] + " tail", None),
        (7, generate_text(rng, 30), "web"),
        (7, generate_text(rng, 30) + shared_text, ""),
        (None, shared_text, "web"),
        (None, None, None),
        (None, generate_text(rng, 20), "web"),
        (-(2**63), "\x00" * 120 + "😀 naïve İ 漢字", "web"),
        (2**63 - 2, "\x00" * 70, "web"),
        (8, "one", "web"),
        (9, "ONE", "web"),
        (10, "a" * 50_000, "books"),
        (11, "a" * 60, "books"),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    docs_df = table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_numbered_rows(texts: Iterable[str | None], source: str = "web") -> list[Row]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
