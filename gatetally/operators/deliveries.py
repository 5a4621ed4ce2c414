"""Determine the delivery outcome of published messages from their delivery reports.

A report can be logged multiple times as identical rows; duplicates are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.operators import avro_logins
from gatetally.operators.logins import LOGIN_FIELDS
from gatetally.sources.registry import Registry
from gatetally.sources.tables import POSITION_COLUMNS


def find_problem_reports(reports: DataFrame, registry: Registry) -> DataFrame:
    """Return reports whose ``outcome`` is ``failed`` or ``undecodable`` (delivered but failed to decode)."""
    outcome = F.when(F.col("error_code").isNotNull(), "failed").when(
        F.col("reason").isNotNull(), "undecodable"
    )
    classified = avro_logins.decode_values(reports, registry).select(
        *reports.columns, outcome.alias("outcome")
    )
    return classified.filter(F.col("outcome").isNotNull()).distinct()


def summarize_outcomes(reports: DataFrame, problem_reports: DataFrame) -> DataFrame:
    """Return the report count and time range per outcome and error code, without reading payloads."""
    delivered = (
        reports.groupBy("report_id")
        .agg(F.min("reported_at").alias("reported_at"))
        .join(problem_reports, "report_id", "anti")
        .withColumn("outcome", F.lit("delivered"))
    )
    return (
        delivered.unionByName(problem_reports, allowMissingColumns=True)
        .groupBy("outcome", "error_code")
        .agg(
            F.count("*").alias("reports"),
            F.min("reported_at").alias("first_reported"),
            F.max("reported_at").alias("last_reported"),
        )
    )


def find_sends_to_retry(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Return reports whose value is missing from the topic, as ``failed``, ``lost`` or ``overwritten``."""
    sends = reports.select("report_id", *POSITION_COLUMNS, "error_code", "msg_value")
    has_error = F.col("error_code").isNotNull()
    # Exclude reports without a partition and offset from the join, where NULL keys would skew one task.
    is_joinable = (
        ~has_error & F.col("partition_id").isNotNull() & F.col("msg_offset").isNotNull()
    )
    stored = messages.select(
        *POSITION_COLUMNS,
        F.col("msg_value").alias("stored_value"),
        F.lit(True).alias("found"),
    )
    joined = sends.filter(is_joinable).distinct().join(stored, POSITION_COLUMNS, "left")
    problem = (
        F.when(has_error, "failed")
        .when(F.col("found").isNull(), "lost")
        .when(~F.col("stored_value").eqNullSafe(F.col("msg_value")), "overwritten")
    )
    return (
        joined.unionByName(
            sends.filter(~is_joinable).distinct(), allowMissingColumns=True
        )
        .select("report_id", problem.alias("problem"), *POSITION_COLUMNS, "msg_value")
        .filter(F.col("problem").isNotNull())
    )


def reconcile_sends(
    sends: DataFrame, received: DataFrame, registry: Registry, failure_cause: str
) -> DataFrame:
    """Count the ``confirmed``, ``undecodable`` and ``failed`` sends for each encoded login.

    Messages have no id, so sent and received counts are compared per identical payload. Failed sends
    are attributed to ``failure_cause``.
    """

    def build_outcome(name: Column, cause: Column, count: Column) -> Column:
        return F.struct(
            name.alias("outcome"), cause.alias("cause"), count.alias("sends")
        )

    join_keys = ["msg_key", "msg_value"]
    sent = sends.groupBy(*join_keys).agg(
        F.count("*").alias("sent"), F.min(F.struct(*LOGIN_FIELDS)).alias("login")
    )
    decoded = avro_logins.decode_values(
        received.groupBy(*join_keys).count(), registry
    ).select(*join_keys, "count", "reason")
    delivered_count = F.least("sent", F.coalesce("count", F.lit(0)))
    reason = F.col("reason")
    outcomes = F.array(
        build_outcome(
            F.when(reason.isNull(), "confirmed").otherwise("undecodable"),
            reason,
            delivered_count,
        ),
        build_outcome(
            F.lit("failed"), F.lit(failure_cause), F.col("sent") - delivered_count
        ),
    )
    return (
        sent.join(decoded, join_keys, "left")
        .select("login.*", F.inline(outcomes))
        .filter(F.col("sends") > 0)
    )
