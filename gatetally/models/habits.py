"""Score how anomalous each login is for its account, as surprisal in bits.

An account's baseline is its login frequency by hour, country and browser family. A login's probability
is the leave-one-out frequency, smoothed with a prior from all accounts. New accounts are therefore
compared with the population, and established accounts with their own history.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.functions.columns import null_safe_join_key
from gatetally.functions.text import browser_family, place
from gatetally.functions.times import hour_of_day
from gatetally.operators.logins import LOGIN_FIELDS, filter_valid_users_and_times
from gatetally.operators.skew import salted_join
from gatetally.storage import materialize

FEATURES = ("hour", "country", "browser")

# Weight of the population prior, as an equivalent number of an account's own logins.
PRIOR_LOGINS = 5

_HOURS_PER_BUCKET = 3


def score_logins(logins: DataFrame) -> DataFrame:
    """Return each distinct login with its surprisal per feature, total score and top contributing feature.

    Logins are first deduplicated and counted in ``copies``, so that duplicates do not inflate the baseline.
    """
    events = materialize(
        _with_features(
            filter_valid_users_and_times(logins)
            .groupBy(*LOGIN_FIELDS)
            .agg(F.count("*").alias("copies"))
        )
    )
    scored_df = events
    baselines_df = materialize(build_account_baselines(events))
    for feature in FEATURES:
        value_col = f"{feature}_value"
        feature_baseline_df = baselines_df.filter(F.col("trait") == feature).select(
            "user_id",
            F.col("value").alias(value_col),
            "uses",
            "account_logins",
            F.col("bits").alias(f"{feature}_surprise"),
        )
        scored_df = salted_join(
            scored_df.drop("uses", "account_logins"),
            feature_baseline_df,
            ["user_id", value_col],
            "uses",
        )

    surprisals = {feature: F.col(f"{feature}_surprise") for feature in FEATURES}
    feature_scores = [
        F.struct(bits.alias("bits"), F.lit(feature).alias("trait"))
        for feature, bits in surprisals.items()
    ]
    return scored_df.select(
        *LOGIN_FIELDS,
        "copies",
        "account_logins",
        *surprisals.values(),
        reduce(operator.add, surprisals.values()).alias("unusual_score"),
        F.greatest(*feature_scores)["trait"].alias("main_reason"),
    )


def build_account_baselines(events: DataFrame) -> DataFrame:
    """Compute the count (``uses``) and surprisal (``bits``) per account, feature (``trait``) and ``value``."""
    feature_structs = [
        F.struct(
            F.lit(feature).alias("trait"), F.col(f"{feature}_value").alias("value")
        )
        for feature in FEATURES
    ]
    usage_df = events.select("user_id", F.inline(F.array(*feature_structs)))
    usage_df = materialize(
        usage_df.groupBy("user_id", "trait", "value").agg(F.count("*").alias("uses"))
    )
    account_totals_df = usage_df.groupBy("user_id").agg(
        F.sum(F.when(F.col("trait") == FEATURES[0], F.col("uses"))).alias(
            "account_logins"
        ),
        F.count("*").alias("values"),
    )
    population_df = usage_df.groupBy("trait", "value").agg(
        (F.sum("uses") / events.count()).alias("share"), F.count("*").alias("accounts")
    )
    baselines_df = salted_join(
        usage_df, account_totals_df, ["user_id"], weight="values"
    )
    baselines_df = salted_join(
        baselines_df, population_df, ["trait", "value"], weight="accounts"
    )
    probability = (F.col("uses") - 1 + PRIOR_LOGINS * F.col("share")) / (
        F.col("account_logins") - 1 + PRIOR_LOGINS
    )
    return baselines_df.select(
        *usage_df.columns, "account_logins", F.log2(1 / probability).alias("bits")
    )


def _with_features(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "hour_value": null_safe_join_key(
                F.floor(hour_of_day("epoch_seconds") / _HOURS_PER_BUCKET)
            ),
            "country_value": null_safe_join_key(place("country")),
            "browser_value": null_safe_join_key(browser_family("browser_info")),
        }
    )
