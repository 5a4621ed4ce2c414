"""Evaluate the ML models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatetally.models import forecast, habits, lapsing, segments
from gatetally.plans import accounts, traffic
from gatetally.plans.shared_sql import DATED_LOGINS, USER_LOGINS
from gatetally.sources.tables import read_table
from tests.builders import make_df, login, seconds
from tests.comparison import query_duckdb, assert_matches_sql, collect_sorted

SECONDS_PER_DAY = 86_400
MONDAY = seconds("2023-01-02")

# Invalid rows that every model must tolerate and exclude from training.
EDGE_CASE_LOGINS = [
    login(None, MONDAY, country=None),
    *(login(999, time, received=0) for time in (None, 2**63 - 1)),
] * 10


@pytest.fixture
def before_june(spark, sample_dir):
    return read_table(spark, sample_dir, "login_events").where(
        F.col("epoch_seconds") < seconds("2024-06-01")
    )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_dir, before_june
):
    daily_counts = query_duckdb(
        sample_dir,
        f"SELECT country, login_date, count(*) FROM {DATED_LOGINS} GROUP BY ALL",
    )
    actuals = {
        (country, day): count
        for country, day, count in map(dict.values, daily_counts.to_pylist())
    }
    rows = collect_sorted(traffic.forecast_daily_logins(spark, sample_dir))

    train_countries = {
        country
        for country, day in actuals
        if country is not None and date(2023, 1, 1) <= day < date(2024, 6, 1)
    }
    expected_keys = [
        (country, date(2024, 6, day))
        for country in sorted(train_countries)
        for day in range(1, 29)
    ]
    assert [row[:3] for row in rows] == [
        (*key, actuals.get(key, 0)) for key in expected_keys
    ]

    def predict_seasonal_naive(country, day):
        return actuals.get(
            (country, date(2024, 5, 25) + timedelta((day.day - 1) % 7)), 0
        )

    naive_error = sum(
        (actual - predict_seasonal_naive(country, day)) ** 2
        for country, day, actual, _ in rows
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
        < 0.8 * naive_error
    )

    history_only_forecast = forecast.forecast_by_country(
        before_june, date(2023, 1, 1), date(2024, 5, 31)
    )
    assert [row[3] for row in collect_sorted(history_only_forecast)] == [
        row[3] for row in rows
    ]


def test_forecast_captures_trend_and_seasonality_but_ignores_outlier(spark):
    def expected_count(day):
        return (200 + day) // (2 if day % 7 > 4 else 1)

    logins = [
        login(1, MONDAY + day * SECONDS_PER_DAY)
        for day in range(140)
        for _ in range(expected_count(day) * (5 if day == 136 else 1))
    ]
    history = make_df(spark, logins + EDGE_CASE_LOGINS, "login_events")
    predictions = forecast.forecast_by_country(
        history, date(2023, 1, 2), date(2023, 5, 21)
    )
    assert [row[3] for row in collect_sorted(predictions)] == pytest.approx(
        [expected_count(day) for day in range(140, 168)], rel=0.05
    )


@pytest.mark.parametrize("days_before_end", [0, 1, 400])
def test_forecast_is_finite_for_single_login(spark, days_before_end):
    logins = make_df(
        spark,
        [login(1, seconds("2024-05-31") - days_before_end * SECONDS_PER_DAY)],
        "login_events",
    )
    rows = forecast.forecast_by_country(
        logins, date(2023, 1, 1), date(2024, 5, 31)
    ).collect()
    assert len(rows) == 28
    assert all(0 <= row.predicted_logins <= 2 for row in rows)


def test_churn_scores_meet_baseline_auc_and_are_calibrated_without_leakage(
    spark, sample_dir, before_june
):
    expected = query_duckdb(
        sample_dir,
        f"""SELECT user_id,
                   count(DISTINCT login_date) FILTER (login_date BETWEEN '2024-03-01' AND '2024-05-31') AS active_days,
                   count(*) FILTER (login_date BETWEEN '2024-06-01' AND '2024-06-28') = 0 AS lapsed,
                   DATE '2024-06-01' - max(login_date) FILTER (login_date < '2024-06-01') AS days_away
            FROM {USER_LOGINS} GROUP BY user_id HAVING active_days > 0 ORDER BY user_id""",
    ).to_pandas()
    scores = (
        accounts.predict_lapsing_users(spark, sample_dir).orderBy("user_id").toPandas()
    )
    observed_cols = ["user_id", "active_days", "lapsed"]
    assert scores[observed_cols].equals(expected[observed_cols])
    assert scores.lapse_score.between(0, 1).all()
    assert compute_roc_auc(scores.lapse_score, expected.lapsed) >= compute_roc_auc(
        expected.days_away, expected.lapsed
    )
    assert scores.lapse_score.mean() == pytest.approx(expected.lapsed.mean(), abs=0.1)

    history_only_scores = (
        lapsing.predict_churn(before_june, date(2024, 6, 1))
        .orderBy("user_id")
        .toPandas()
    )
    assert list(history_only_scores.lapse_score) == pytest.approx(
        list(scores.lapse_score), abs=1e-8
    )


def test_inactive_accounts_are_predicted_to_churn(spark):
    # Every account logs in every three days; half of them churn at some point before the cutoff.
    start_epoch = seconds("2023-11-01")
    end_days = {user: 250 if user % 2 else 60 + user for user in range(140)}
    logins = [
        login(user, start_epoch + day * SECONDS_PER_DAY)
        for user, end in end_days.items()
        for day in range(user % 3, end, 3)
    ]
    logins += logins[:50] + EDGE_CASE_LOGINS
    scores = lapsing.predict_churn(
        make_df(spark, logins, "login_events"), date(2024, 6, 1)
    ).toPandas()
    assert list(scores.lapsed) == [user % 2 == 0 for user in scores.user_id]
    assert compute_roc_auc(scores.lapse_score, scores.lapsed) == 1


def test_churn_score_defaults_to_half_without_training_labels(spark):
    logins = make_df(spark, [login(1, seconds("2024-05-30"))], "login_events")
    assert collect_sorted(lapsing.predict_churn(logins, date(2024, 6, 1))) == [
        (1, 1, True, 0.5)
    ]


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    bucket_expr = "4 * (isodow(login_time) > 5)::INTEGER + hour(login_time) // 6"
    expected = query_duckdb(
        sample_dir,
        f"""SELECT user_id, count(*) AS total_logins, {", ".join(f"avg(({bucket_expr} = {n})::INTEGER)" for n in range(8))}
            FROM {USER_LOGINS} GROUP BY user_id HAVING count(*) >= 10 ORDER BY user_id""",
    ).to_pandas()
    actual = accounts.segment_users(spark, sample_dir).orderBy("user_id").toPandas()
    assert actual[["user_id", "total_logins"]].equals(
        expected[["user_id", "total_logins"]]
    )
    assert set(actual.segment) == {0, 1, 2, 3}

    profiles = expected.iloc[:, 2:].to_numpy()
    centroids = np.array(
        [profiles[actual.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.99
    assert (actual.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_recovers_four_synthetic_clusters(spark):
    cluster_offsets = [3 * 3600, 9 * 3600, 20 * 3600, 5 * SECONDS_PER_DAY + 14 * 3600]
    logins = [
        login(
            user,
            MONDAY
            + week * 7 * SECONDS_PER_DAY
            + cluster_offsets[(user + (week == 0)) % 4],
        )
        for user in range(40)
        for week in range(10 + user // 4)
    ]
    assignments = collect_sorted(
        segments.segment(make_df(spark, logins + EDGE_CASE_LOGINS, "login_events"))
    )
    assert [user for user, *_ in assignments] == list(range(40))
    assert len({segment for _, _, segment, _ in assignments}) == 4
    assert len({(user % 4, segment) for user, _, segment, _ in assignments}) == 4


@pytest.mark.parametrize("users", [0, 1, 3])
def test_segmentation_handles_fewer_profiles_than_clusters(spark, users):
    logins = make_df(
        spark,
        [login(user, MONDAY) for user in range(users) for _ in range(10)],
        "login_events",
    )
    assert collect_sorted(segments.segment(logins)) == [
        (user, 10, 0, 0.0) for user in range(users)
    ]


def test_anomalous_logins_score_highest_and_report_main_reason(spark):
    profiles = {
        1: (9, "edge", "Spain"),
        2: (21, "safari", "India"),
        3: (3, "chrome", "US"),
    }
    logins = [
        login(user, MONDAY + day * SECONDS_PER_DAY + hour * 3600, browser, country)
        for user, (hour, browser, country) in profiles.items()
        for day in range(50)
    ]
    country_anomaly = login(1, MONDAY + 9 * 3600 + 1, "edge", "India")
    browser_anomaly = login(2, MONDAY + 21 * 3600 + 1, "edge", "India")
    hour_anomaly = login(3, MONDAY + 9 * 3600, "chrome", "US")
    unnormalized_login = login(1, MONDAY + 9 * 3600 + 2, "Edge/7", " SPAIN")
    logins += [country_anomaly] * 20 + [
        browser_anomaly,
        hour_anomaly,
        unnormalized_login,
        login(None, MONDAY),
    ]

    scores = (
        habits.score_logins(make_df(spark, logins, "login_events"))
        .orderBy(F.desc("unusual_score"))
        .collect()
    )
    assert len(scores) == 154
    assert {(row.user_id, row.main_reason, row.copies) for row in scores[:3]} == {
        (1, "country", 20),
        (2, "browser", 1),
        (3, "hour", 1),
    }
    assert scores[2].unusual_score > 5 * scores[3].unusual_score


def test_new_countries_get_equal_surprise_scores(spark):
    # Hashing strings into a few thousand buckets would make some of these collide with the home country.
    foreign_logins = [
        login(1, MONDAY, country=country)
        for country in ["Laos", None, *map("land {}".format, range(20_000))]
    ]
    logins = [
        login(1, MONDAY + day * SECONDS_PER_DAY, country="Japan") for day in range(50)
    ] + foreign_logins
    scores = habits.score_logins(make_df(spark, logins, "login_events"))
    assert sorted(
        count for _, count in scores.groupBy("country_surprise").count().collect()
    ) == [50, len(foreign_logins)]


def test_edge_case_logins_get_finite_anomaly_scores(spark, awkward_dir):
    scores = accounts.unusual_login_scores(spark, awkward_dir)
    assert_matches_sql(
        scores.where(F.col("unusual_score").between(0, 200)).select(scores.columns[:5]),
        awkward_dir,
        f"SELECT user_id, epoch_seconds, browser_info, country, count(*) AS copies FROM {USER_LOGINS} GROUP BY ALL",
    )
