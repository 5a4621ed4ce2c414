"""Validate sketches, samples and synthetic data against exact results and error bounds."""

import bisect
import itertools
import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gatetally.operators.logins import sample_users
from gatetally.operators.sketches import find_heavy_hitters
from gatetally.plans import accounts, traffic
from gatetally.plans.shared_sql import DATED_LOGINS, USER_LOGINS
from gatetally.sources import synthetic
from gatetally.sources.tables import read_table
from tests.builders import make_df, epoch_to_datetime, login
from tests.comparison import query_duckdb, assert_matches_sql, collect_sorted

parametrize_data_dirs = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


@parametrize_data_dirs
def test_approx_active_users_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = query_duckdb(
        data_dir,
        f"""SELECT ['both', 'month', 'country', 'total'][grouping(month, country) + 1], month, country,
                   count(*), count(DISTINCT user_id)
            FROM {USER_LOGINS} GROUP BY CUBE (month, country)""",
    )
    exact_counts = {
        tuple(group): count for *group, count in map(dict.values, exact.to_pylist())
    }
    estimates = {
        tuple(group): count
        for *group, count in accounts.approx_active_users(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= 2 + 0.05 * count
        for group, count in exact_counts.items()
    )


@parametrize_data_dirs
def test_approx_delay_quantiles_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = query_duckdb(
        data_dir,
        f"""SELECT country, list_sort(list(floor(epoch(received_at))::BIGINT - epoch_seconds))
            FROM {DATED_LOGINS} GROUP BY country""",
    )
    delays_by_country = dict(map(dict.values, exact.to_pylist()))
    for row in traffic.approx_arrival_delay_quantiles(spark, data_dir).collect():
        delays = delays_by_country.pop(row.country)
        assert (row.total_logins, row.max_delay) == (len(delays), delays[-1])
        assert row.p50_delay <= row.p90_delay <= row.p99_delay
        for quantile, estimate in (
            (0.5, row.p50_delay),
            (0.9, row.p90_delay),
            (0.99, row.p99_delay),
        ):
            ranks = range(
                bisect.bisect_left(delays, estimate) + 1,
                bisect.bisect_right(delays, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(delays)) <= 1 + 0.002 * len(delays)
                for rank in ranks
            )
    assert not delays_by_country


def test_heavy_hitter_threshold_is_inclusive(spark):
    for num_accounts, expected_count in ((1000, 1000), (1001, 0)):
        logins = spark.range(3 * num_accounts).select(
            (F.col("id") % num_accounts).alias("user_id")
        )
        assert find_heavy_hitters(logins).count() == expected_count
    user_id_col = (
        F.when(F.col("id") % 1000 == 0, -1).otherwise(F.col("id")).alias("user_id")
    )
    assert collect_sorted(
        find_heavy_hitters(spark.range(50_000).select(user_id_col))
    ) == [(-1, 50, 50_000)]


def test_sampling_keeps_all_logins_for_about_ten_percent_of_users(spark, sample_dir):
    logins = read_table(spark, sample_dir, "login_events")
    sample_df = accounts.sample_users_logins(spark, sample_dir)
    users_df = logins.select("user_id").dropna().distinct()
    sampled_ids = [user for (user,) in collect_sorted(sample_users(users_df, 0.1, 42))]
    assert abs(len(sampled_ids) - 0.1 * users_df.count()) <= 1 + 1.5 * math.sqrt(
        users_df.count()
    )
    assert_matches_sql(
        sample_df,
        sample_dir,
        f"SELECT * FROM login_events WHERE user_id IN {sampled_ids}",
    )


def test_sampling_keeps_duplicates_and_edge_cases_but_drops_null_users(spark):
    rows = [
        login(user, None, None, "", received=0)
        for user in (None, -(2**63), 0, 2**63 - 1)
    ] * 2
    logins = make_df(spark, rows, "login_events")
    assert collect_sorted(sample_users(logins, 1.0, 42)) == collect_sorted(logins)[2:]
    assert collect_sorted(sample_users(logins, 0.0, 42)) == []


def test_generated_logins_are_uniform_and_independent(spark, sample_dir):
    rows = traffic.generate_logins(spark, sample_dir).collect()
    assert [row.row_no for row in rows] == list(
        range(read_table(spark, sample_dir, "login_events").count())
    )
    assert all(row.user_label == f"user{row.user_id}" for row in rows)
    assert all(
        row.time_text == f"{epoch_to_datetime(row.epoch_seconds):%Y-%m-%dT%H:%M:%SZ}"
        for row in rows
    )

    def assert_uniform(samples, population):
        observed = Counter(samples)
        weights = Counter(population)
        assert observed.keys() == weights.keys()
        for value, weight in weights.items():
            expected = len(rows) * weight / weights.total()
            assert abs(observed[value] - expected) <= 5 + 6 * math.sqrt(expected)

    assert_uniform((row.user_id for row in rows), range(1, 501))
    month_of_each_day = [
        f"{date(2022, 1, 1) + timedelta(day):%Y-%m}" for day in range(364)
    ]
    assert_uniform((row.time_text[:7] for row in rows), month_of_each_day)
    pairs = itertools.product(synthetic.BROWSERS, synthetic.COUNTRIES)
    assert_uniform(((row.browser_info, row.country) for row in rows), pairs)


def test_generated_rows_depend_only_on_seed_and_row_number(spark):
    def generate_first_rows(count, seed):
        return synthetic.generate_logins(spark, count, seed).collect()[:10]

    assert (
        generate_first_rows(10, 1)
        == generate_first_rows(500, 1)
        != generate_first_rows(10, 2)
    )
