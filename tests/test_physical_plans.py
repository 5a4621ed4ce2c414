"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from gatetally.plans import accounts, audits, indexes, traffic
from tests.statements import PLANS

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_monthly_logins_prunes_columns_and_aggregates_before_shuffle(
    spark, awkward_dir, explain
):
    plan = explain(traffic.monthly_logins(spark, awkward_dir))
    assert "ReadSchema: struct<epoch_seconds:bigint>" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_filters_are_pushed_down_to_scan(spark, awkward_dir, explain):
    assert "EqualTo(index_name,monthly)" in explain(
        indexes.monthly_chart_series(spark, awkward_dir), "formatted"
    )
    assert "GreaterThanOrEqual(epoch_seconds" in explain(
        traffic.resend_inflation(spark, awkward_dir), "formatted"
    )


def test_user_login_profiles_uses_single_scan(spark, awkward_dir, explain):
    assert (
        explain(accounts.user_login_profiles(spark, awkward_dir)).count("FileScan") == 1
    )


def test_top_users_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, explain
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain(accounts.top_users_per_month(spark, awkward_dir)),
    )


def test_offset_gaps_avoids_redundant_scans(spark, awkward_dir, explain):
    gaps = audits.offset_gaps(spark, awkward_dir)
    gaps.collect()
    final_plan = explain(gaps).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "name",
    ["key_value_mismatches", "schema_version_usage", "dual_write_reconciliation"],
)
def test_decoding_runs_in_jvm_within_jit_limit(spark, awkward_dir, explain, name):
    result = PLANS[name](spark, awkward_dir)
    result.collect()
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", explain(result))
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", explain(result, "codegen"))
    ]
    assert 0 < max(method_sizes) < JIT_LIMIT
