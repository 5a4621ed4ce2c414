"""Predict churn for recently active accounts using logistic regression on their past activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.operators.logins import filter_valid_users_and_times
from gatetally.storage import materialize


def predict_churn(
    logins: DataFrame,
    cutoff: date,
    lookback: int = 92,
    horizon: int = 28,
    training_periods: int = 3,
) -> DataFrame:
    """Score churn risk for accounts active in the ``lookback`` days before ``cutoff``.

    ``lapse_score`` is the probability of no login in the ``horizon`` days starting at ``cutoff``. The
    model is trained on ``training_periods`` earlier cutoffs, ``horizon`` days apart, whose outcomes were
    known before ``cutoff``. Each account therefore contributes at most ``training_periods`` labelled
    rows, although their features cover its full history. ``lapsed`` is the outcome observed in
    ``logins`` and does not affect the score.
    """
    cutoffs = [
        cutoff - timedelta(horizon * period) for period in range(training_periods + 1)
    ]
    examples = materialize(
        compute_activity_features(logins, cutoffs, lookback, horizon)
    ).withColumn("features", _feature_vector())
    training_df = examples.filter(F.col("cutoff") < cutoff)
    scoring_df = examples.filter(F.col("cutoff") == cutoff)

    num_training, num_churned = training_df.agg(
        F.count("*"), F.count_if("lapsed")
    ).first()
    if 0 < num_churned < num_training:
        labelled_df = training_df.withColumn("label", F.col("lapsed").cast("double"))
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(labelled_df)
        scoring_df = model.transform(scoring_df)
        score = F.round(vector_to_array(F.col("probability"))[1], 9)
    else:
        score = F.lit((num_churned + 1) / (num_training + 2))
    return scoring_df.select(
        "user_id", "active_days", "lapsed", score.alias("lapse_score")
    )


def compute_activity_features(
    logins: DataFrame, cutoffs: Sequence[date], lookback: int, horizon: int
) -> DataFrame:
    """Compute activity features and the churn label (``lapsed``) per cutoff and recently active account."""
    days_ago = F.datediff("cutoff", "login_date")
    days_before_cutoff = F.when(days_ago >= 1, days_ago)
    return (
        filter_valid_users_and_times(logins)
        .select("user_id", "login_date")
        .distinct()
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(days_before_cutoff).alias("days_away"),
            F.max(days_before_cutoff).alias("days_known"),
            F.count(days_before_cutoff).alias("all_active_days"),
            F.count_if(days_before_cutoff <= lookback).alias("active_days"),
            F.count_if(days_before_cutoff <= horizon).alias("recent_active_days"),
            (F.count_if(days_ago.between(1 - horizon, 0)) == 0).alias("lapsed"),
        )
        .filter(F.col("active_days") > 0)
    )


def _feature_vector() -> Column:
    # Estimate the active days missed since the last login from the account's historical activity rate.
    active_span = F.col("days_known") - F.col("days_away") + 14
    missed_days = F.col("days_away") * F.col("all_active_days") / active_span
    count_features = [
        "days_away",
        "days_known",
        "all_active_days",
        "active_days",
        "recent_active_days",
        missed_days,
    ]
    return array_to_vector(
        F.array(F.col("days_away").cast("double"), *map(F.log1p, count_features))
    )
