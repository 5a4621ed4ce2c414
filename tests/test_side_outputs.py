"""Test the side outputs of plans: persisted tables, SQL views and console output."""

import pytest
from pyspark.sql import functions as F

from gatetally.plans import accounts, audits, counting, indexes, indexes_sql, messages
from gatetally.sinks.tables import Table
from gatetally.sources.tables import read_table
from tests.comparison import assert_matches_sql, collect_sorted


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


@pytest.fixture
def size_of(spark, awkward_dir):
    return lambda *names: sum(
        read_table(spark, awkward_dir, name).count() for name in names
    )


def total(df, column="total_logins"):
    return df.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize(
    ("plan", "inputs", "quarantines"),
    [
        (counting.avro_monthly_logins, ["avro_topic"], ["quarantine"]),
        (counting.unified_monthly_logins, ["avro_topic", "json_topic"], ["quarantine"]),
        (counting.logins_end_to_end, ["login_events"], ["unpublished", "uncounted"]),
    ],
)
def test_every_row_is_counted_or_quarantined(
    spark, awkward_dir, tmp_path, stored, size_of, plan, inputs, quarantines
):
    login_count = total(plan(spark, awkward_dir, str(tmp_path)))
    assert login_count + sum(stored(name).count() for name in quarantines) == size_of(
        *inputs
    )


def test_every_json_message_is_counted_or_rejected(
    spark, awkward_dir, tmp_path, stored, size_of
):
    login_count = total(counting.json_monthly_logins(spark, awkward_dir, str(tmp_path)))
    assert login_count + total(stored("rejects")) == size_of("json_topic")


def test_every_message_is_bridged_or_quarantined(
    spark, awkward_dir, tmp_path, stored, size_of
):
    bridged_count = messages.bridge_avro_to_json(
        spark, awkward_dir, str(tmp_path)
    ).count()
    assert bridged_count + stored("quarantine").count() == size_of("avro_topic")
    assert (
        stored("logins_json").dtypes
        == read_table(spark, awkward_dir, "json_topic").dtypes
    )


def test_every_undelivered_login_is_resent_once_or_quarantined(
    spark, awkward_dir, tmp_path, stored
):
    messages.resend_undelivered_logins(spark, awkward_dir, str(tmp_path))
    resent_count = messages.resend_undelivered_logins(
        spark, awkward_dir, str(tmp_path)
    ).count()
    assert (
        resent_count + stored("quarantine").count()
        == audits.delivery_reconciliation(spark, awkward_dir).count()
    )


def test_delivery_audit_stores_problem_reports_with_raw_payloads(
    spark, awkward_dir, tmp_path, stored
):
    summary = audits.delivery_audit(spark, awkward_dir, str(tmp_path))
    assert stored("problems").count() == total(
        summary.filter(F.col("outcome") != "delivered"), "reports"
    )
    assert (
        stored("problems")
        .drop("outcome")
        .subtract(read_table(spark, awkward_dir, "delivery_reports"))
        .isEmpty()
    )


def test_index_rebuild_overwrites_existing_documents_and_is_queryable(
    spark, awkward_dir, tmp_path
):
    Table(spark, str(tmp_path)).replace(spark.range(3))
    rebuilt_df = indexes.rebuild_monthly_index(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rebuilt_df, awkward_dir, indexes_sql.REBUILD_MONTHLY_INDEX)
    assert collect_sorted(
        spark.sql("SELECT * FROM monthly_login_counts")
    ) == collect_sorted(rebuilt_df)


def test_one_bounded_sketch_is_stored_per_month_and_country(
    spark, sample_dir, tmp_path, stored
):
    estimates = accounts.approx_active_users(spark, sample_dir, str(tmp_path))
    assert (
        stored("sketches").count()
        == estimates.filter(F.col("breakdown") == "both").count()
    )
    assert stored("sketches").filter(F.length("user_sketch") > 2**14 + 100).isEmpty()


def test_preview_prints_schema_and_all_returned_rows(spark, awkward_dir, capsys):
    latest_rows = audits.preview_json_topic(
        spark, awkward_dir, per_partition=2
    ).collect()
    stdout = capsys.readouterr().out
    assert "msg_key: binary" in stdout
    assert all(f"{row.msg_offset}|" in stdout for row in latest_rows)
