"""Test that each plan with an exact result matches the rows and schema of its reference SQL."""

import pytest

from tests.comparison import assert_matches_sql
from tests.statements import PLANS, SQL_BY_PLAN


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(PLANS[name](spark, sample_dir), sample_dir, SQL_BY_PLAN[name])


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(PLANS[name](spark, awkward_dir), awkward_dir, SQL_BY_PLAN[name])


def test_only_property_tested_plans_lack_reference_sql():
    assert set(PLANS) - set(SQL_BY_PLAN) == {
        "publish_avro_logins",
        "generate_logins",
        "sample_users_logins",
        "approx_active_users",
        "approx_arrival_delay_quantiles",
        "forecast_daily_logins",
        "segment_users",
        "predict_lapsing_users",
        "unusual_login_scores",
    }
