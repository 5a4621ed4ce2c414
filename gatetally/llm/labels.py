"""Training examples and held-out folds for the document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.llm.corpus import text_or_empty
from gatetally.operators.skew import broadcast_if_small


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``; false for NULL IDs."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def join_labels(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join documents to ``label_col`` of ``labels``, returning ``doc_id``, ``text`` and ``label`` (0 or 1).

    NULL IDs and NULL labels are skipped. Labels are deduplicated per ID, and IDs with conflicting labels
    are dropped. Every document with a labelled ID becomes an example.
    """
    label = F.col(label_col).cast("int")
    valid_df = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    return documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(valid_df), "doc_id"
    )
