"""Query the result store's write log, which has one row per document version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.functions.columns import with_column_evaluated_once
from gatetally.functions.json_objects import json_integer, json_string, json_values
from gatetally.operators.counts import rank_months
from gatetally.operators.neighbours import with_previous

MONTHLY_INDEX = "monthly"
USER_MONTHLY_INDEX = "user_monthly"

_DOCUMENT_KEY = ["index_name", "doc_id"]


def with_source_fields(writes: DataFrame) -> DataFrame:
    """Parse ``month``, ``total_logins`` and ``user_id`` from ``doc_source``. Type mismatches become NULL."""
    parsers = {
        "month": json_string,
        "total_logins": json_integer,
        "user_id": json_integer,
    }
    parsed = with_column_evaluated_once(
        writes, "_members", json_values("doc_source", list(parsers))
    )
    return parsed.withColumns(
        {name: parse(F.col("_members")[name]) for name, parse in parsers.items()}
    ).drop("_members")


def get_latest_documents(writes: DataFrame, index_name: str | None = None) -> DataFrame:
    """Return the latest version of each non-deleted document, with its parsed fields and ``writes`` count.

    Partial aggregation keeps one version per document in each task before the shuffle, and only the
    latest versions are parsed.
    """
    if index_name is not None:
        writes = writes.filter(F.col("index_name") == index_name)
    latest = F.max_by(F.struct("seq_no", "written_at", "doc_source"), "seq_no")
    documents = writes.groupBy(*_DOCUMENT_KEY).agg(
        latest.alias("latest"), F.count("*").alias("writes")
    )
    return with_source_fields(
        documents.select(*_DOCUMENT_KEY, "latest.*", "writes").filter(
            F.col("doc_source").isNotNull()
        )
    )


def chart_series(documents: DataFrame, months: int | None = 12) -> DataFrame:
    """Return totals for the first ``months`` months (all if None), numbered for a bar chart."""
    sort_keys = [
        F.col(name) for name in ("month", "doc_id") if name in documents.columns
    ]
    valid_documents = documents.dropna(subset=["month", "total_logins"])
    if months is not None:
        valid_documents = valid_documents.orderBy(*sort_keys).limit(months)
    return rank_months(valid_documents, "bar_no", sort_keys).select(
        "bar_no", "month", "total_logins"
    )


def drift(documents: DataFrame, recomputed_totals: DataFrame) -> DataFrame:
    """Compare each month's indexed total with its recomputed total."""
    indexed = documents.select(
        F.col("doc_id").alias("month"),
        F.lit(True).alias("in_index"),
        F.col("total_logins").alias("indexed_logins"),
    )
    return (
        indexed.join(
            recomputed_totals.withColumnRenamed("total_logins", "topic_logins"),
            "month",
            "full",
        )
        .fillna({"in_index": False, "topic_logins": 0})
        .withColumn("drift", F.try_subtract("indexed_logins", "topic_logins"))
    )


def find_decreased_totals(writes: DataFrame) -> DataFrame:
    """Return writes whose total is lower than in the previous write to the same document."""
    totals = with_source_fields(writes).select(
        *_DOCUMENT_KEY, "seq_no", "written_at", "total_logins"
    )
    return (
        with_previous(totals, _DOCUMENT_KEY, ["seq_no"])
        .filter(F.col("total_logins") < F.col("previous_total_logins"))
        .select(
            "seq_no",
            *_DOCUMENT_KEY,
            "written_at",
            "total_logins",
            "previous_seq_no",
            F.col("previous_total_logins").alias("previous_total"),
        )
    )
