"""Detect groups of accounts that repeatedly log in together, as scripted accounts do.

A ``moment`` is a co-occurrence key of second, browser and country, and a *sighting* is one account's
occurrence in a moment. Two accounts are linked if they co-occur in several distinct seconds. A
self-join on the moment would be quadratic in its size, so candidate pairs are generated from a subset
of the sightings and then verified against the rest. All three pruning steps are exact:

* Prefix filtering: an account generates no candidates in its ``min_seconds - 1`` busiest seconds.
  Linked accounts are still paired in the least busy second that they share.
* Fingerprint deduplication: accounts with identical high-volume (``crowded``) moments share a
  fingerprint, and only their representative (``leader``) generates candidates in those moments.
  A bot farm is thus counted by its number of members, regardless of each bot's other activity.
* Composite join keys: an account is *low-activity* where a moment has more logins than the account has
  sightings. These accounts are joined to each other only on pairs of moments, which unrelated accounts
  rarely share. A sighting thus costs the lesser of its moment's size and its account's sighting count,
  and only accounts that share two seconds become candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.operators.components import symmetrize_edges, connected_components
from gatetally.operators.logins import LOGIN_FIELDS
from gatetally.operators.skew import salted_join
from gatetally.storage import materialize, temporary_folder

_MOMENT = ["epoch_seconds", "browser_info", "country"]
_PAIR = ["left", "right", "leaders"]
_SECOND = ["epoch_seconds", "crowded"]
_LOGINS_PER_SLICE = 500
_MAX_SLICES = 256


def find_linked_groups(
    logins: DataFrame, min_seconds: int = 3, crowd: int = 8
) -> DataFrame:
    """Return every linked account with its ``group_id``, ``group_size`` and number of ``direct_links``.

    Moments with more than ``crowd`` logins are high-volume; this affects performance but not the result.
    """
    with temporary_folder(logins.sparkSession, "linked-accounts") as temp_dir:
        valid_logins = logins.select(*LOGIN_FIELDS).dropna()
        cooccurrences = materialize(_find_cooccurrences(valid_logins, crowd), temp_dir)
        joined = salted_join(valid_logins, cooccurrences, _MOMENT, weight="logins")
        sightings = materialize(
            joined.select(
                "user_id", "moment", "epoch_seconds", "peak", "crowded"
            ).distinct(),
            temp_dir,
        )

        accounts = materialize(
            _with_leaders(
                materialize(_summarize_accounts(sightings, min_seconds), temp_dir)
            ),
            temp_dir,
        )
        sightings = materialize(_with_roles(sightings, accounts), temp_dir)
        candidate_pairs = materialize(
            _generate_candidate_pairs(sightings, min_seconds, temp_dir), temp_dir
        )
        links = materialize(_links(candidate_pairs, sightings, min_seconds), temp_dir)

        edges = links.select("left", "right").union(
            accounts.select("user_id", "leader")
        )
        components = connected_components(edges, temp_dir).withColumnRenamed(
            "node", "user_id"
        )
        linked = materialize(
            _count_links(accounts, links).join(components, "user_id"), temp_dir
        )
        groups = linked.groupBy("component").agg(
            F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
        )
        grouped = salted_join(linked, groups, ["component"], weight="group_size")
        return materialize(
            grouped.select("user_id", "group_id", "group_size", "direct_links")
        )


def _find_cooccurrences(logins: DataFrame, crowd: int) -> DataFrame:
    """Assign an id to each multi-account moment and add ``peak``, the largest such login count in its second."""
    return (
        logins.groupBy(*_MOMENT)
        .agg(
            F.count("*").alias("logins"),
            (F.min("user_id") < F.max("user_id")).alias("shared"),
        )
        .filter("shared")
        .withColumn("peak", F.max("logins").over(Window.partitionBy("epoch_seconds")))
        .withColumns(
            {
                "crowded": F.col("peak") > crowd,
                "moment": F.monotonically_increasing_id(),
            }
        )
    )


def _activity_sort_key() -> Column:
    """Return a sort key that orders seconds by activity, consistently across all accounts."""
    return F.struct("peak", "epoch_seconds")


def _summarize_accounts(sightings: DataFrame, min_seconds: int) -> DataFrame:
    """Summarize the accounts that have enough shared seconds to form a link.

    ``proposes_up_to`` is the busiest second in which an account generates candidates. ``fingerprint`` is
    a 192-bit hash of its high-volume moments if those alone can form a link, and unique to it otherwise.
    """
    # The rank filter is applied in every task before the shuffle, which avoids skew from hot accounts.
    rank = F.dense_rank().over(
        Window.partitionBy("user_id").orderBy(_activity_sort_key().desc())
    )
    cutoffs = (
        sightings.withColumn("rank", rank)
        .filter(F.col("rank") == min_seconds)
        .select("user_id", _activity_sort_key().alias("proposes_up_to"), "crowded")
        .distinct()
    )
    hashes = [
        F.bit_xor(F.when(F.col("crowded"), F.xxhash64(F.lit(salt), "moment")))
        for salt in range(3)
    ]
    totals = sightings.groupBy("user_id").agg(
        F.count("*").alias("sightings"), F.array(*hashes).alias("crowds")
    )
    fingerprint = (
        F.when(F.col("crowded"), F.col("crowds"))
        .otherwise(F.array("user_id"))
        .alias("fingerprint")
    )
    return cutoffs.join(totals, "user_id").select(
        "user_id", "sightings", "proposes_up_to", fingerprint
    )


def _with_leaders(accounts: DataFrame) -> DataFrame:
    """Add the ``leader`` of each account's fingerprint group and its ``members`` count, including the account."""
    groups = accounts.groupBy("fingerprint").agg(
        F.min("user_id").alias("leader"), F.count("*").alias("members")
    )
    return salted_join(accounts, groups, ["fingerprint"], weight="members").drop(
        "fingerprint"
    )


def _with_roles(sightings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag sightings of fingerprint group leaders (``leads``) and those that generate candidates (``proposes``)."""
    is_leader = F.col("user_id") == F.col("leader")
    generates_candidates = (_activity_sort_key() <= F.col("proposes_up_to")) & (
        is_leader | ~F.col("crowded")
    )
    return salted_join(sightings, accounts, ["user_id"], weight="sightings").select(
        *sightings.columns,
        "sightings",
        is_leader.alias("leads"),
        generates_candidates.alias("proposes"),
    )


def _generate_candidate_pairs(
    sightings: DataFrame, min_seconds: int, staging_dir: str
) -> DataFrame:
    """Return candidate pairs ``left < right``, with one row per second in which both have ``proposes`` set."""
    eligible = sightings.filter("proposes")
    is_low_activity = (
        F.col("crowded") & (F.col("sightings") < F.col("peak")) & F.lit(min_seconds > 1)
    )
    # Join only accounts that can be low-activity, so that a hot shared account cannot skew the join.
    others = sightings.filter(
        F.col("sightings") < sightings.agg(F.max("peak")).scalar()
    ).select(
        "user_id",
        F.col("moment").alias("also"),
        F.col("epoch_seconds").alias("also_at"),
    )
    moment_pairs = (
        eligible.filter(is_low_activity)
        .join(others, "user_id")
        .filter(F.col("epoch_seconds") != F.col("also_at"))
    )
    moment_pairs = materialize(moment_pairs, staging_dir)
    join_keys = ["moment", "also"]
    shared_keys = materialize(
        moment_pairs.groupBy(*join_keys).count().filter(F.col("count") > 1), staging_dir
    )
    moment_pairs = salted_join(moment_pairs, shared_keys, join_keys, weight="count")
    candidates = _join_account_pairs(moment_pairs, moment_pairs, join_keys, "count")
    return candidates.union(
        _join_account_pairs(
            eligible, eligible.filter(~is_low_activity), ["moment"], "peak"
        )
    ).distinct()


def _join_account_pairs(
    large_df: DataFrame, small_df: DataFrame, join_keys: list[str], size: str
) -> DataFrame:
    """Pair accounts that match on ``join_keys``, salting each key according to its ``size`` column."""
    num_salt_buckets = F.least(
        F.ceil(F.col(size) / _LOGINS_PER_SLICE), F.lit(_MAX_SLICES)
    )
    replicated = small_df.select(
        *join_keys,
        F.col("user_id").alias("partner"),
        F.col("leads").alias("partner_leads"),
        F.explode(F.sequence(F.lit(0), num_salt_buckets - 1)).alias("slice"),
    )
    return (
        large_df.withColumn("slice", F.pmod(F.xxhash64("user_id"), num_salt_buckets))
        .join(replicated, [*join_keys, "slice"])
        .filter(F.col("user_id") != F.col("partner"))
        .select(
            F.least("user_id", "partner").alias("left"),
            F.greatest("user_id", "partner").alias("right"),
            (F.col("leads") & F.col("partner_leads")).alias("leaders"),
            *_SECOND,
        )
    )


def _links(met: DataFrame, sightings: DataFrame, min_seconds: int) -> DataFrame:
    """Verify the candidate pairs in ``met`` and return the linked pairs ``left < right``.

    A ``by_crowds`` link represents links between all members of both accounts' fingerprint groups.
    """
    pruned = sightings.filter(~F.col("proposes")).withColumnRenamed("user_id", "node")
    additional_matches = (
        salted_join(
            symmetrize_edges(met.select(*_PAIR).distinct()),
            pruned,
            ["node"],
            weight="sightings",
        )
        .join(
            sightings.select(F.col("user_id").alias("other"), "moment"),
            ["other", "moment"],
            "semi",
        )
        .select(*_PAIR, *_SECOND)
    )
    return (
        met.union(additional_matches)
        .distinct()
        .groupBy(*_PAIR)
        .agg(
            F.count("*").alias("seconds"),
            (F.count_if("crowded") >= min_seconds).alias("by_crowds"),
        )
        .filter(
            (F.col("seconds") >= min_seconds) & (F.col("leaders") | ~F.col("by_crowds"))
        )
        .select("left", "right", "by_crowds")
    )


def _count_links(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Count each account's ``direct_links``: within its fingerprint group, through its leader, and its own."""
    edges = symmetrize_edges(links)
    own_counts = (
        edges.filter(~F.col("by_crowds"))
        .groupBy(F.col("node").alias("user_id"))
        .agg(F.count("*").alias("own"))
    )
    group_counts = (
        edges.filter("by_crowds")
        .join(accounts.select(F.col("user_id").alias("other"), "members"), "other")
        .groupBy(F.col("node").alias("leader"))
        .agg(F.sum("members").alias("shared"))
        .join(
            accounts.select(
                F.col("user_id").alias("leader"), F.col("members").alias("followers")
            ),
            "leader",
        )
    )
    return (
        salted_join(accounts, group_counts, ["leader"], weight="followers", how="left")
        .join(own_counts, "user_id", "left")
        .fillna(0, ["own", "shared"])
        .select(
            "user_id",
            (F.col("members") - 1 + F.col("shared") + F.col("own")).alias(
                "direct_links"
            ),
        )
    )
