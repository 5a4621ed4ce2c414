"""Test that operators that split hot keys match their naive, single-task equivalents."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gatetally.operators import linked_accounts
from gatetally.operators.components import connected_components
from gatetally.operators.linked_accounts import find_linked_groups
from gatetally.operators.neighbours import with_previous
from gatetally.operators.skew import broadcast_if_small, collect_bounded, salted_join
from gatetally.session import session_settings
from tests.builders import make_df, login
from tests.comparison import collect_sorted


def compute_expected_groups(logins):
    """Compute the expected output of ``find_linked_groups`` by comparing every pair of accounts."""
    events_by_user = defaultdict(set)
    for user, *event, _ in logins:
        if None not in (user, *event):
            events_by_user[user].add(tuple(event))
    adjacency = defaultdict(set)
    for left, right in itertools.permutations(events_by_user, 2):
        if (
            len(
                {
                    second
                    for second, _, _ in events_by_user[left] & events_by_user[right]
                }
            )
            >= 3
        ):
            adjacency[left].add(right)
    rows = []
    for user in adjacency:
        group = frontier = {user}
        while (
            frontier := set().union(*(adjacency[member] for member in frontier)) - group
        ):
            group = group | frontier
        rows.append((user, min(group), len(group), len(adjacency[user])))
    return sorted(rows)


def test_with_previous_pairs_rows_across_block_boundaries(spark):
    boundaries = [
        sign * 2**bits + delta
        for bits in (0, 16, 17, 32, 48, 62)
        for sign in (1, -1)
        for delta in (-1, 0, 1)
    ]
    positions = sorted({-(2**63), 2**63 - 1, *boundaries})
    rows = [
        (key, position, None if position % 2 else 7)
        for key in ("a", None)
        for position in positions
    ]
    paired_df = with_previous(
        make_df(spark, [*rows, ("lone", 5, 1)], "key string, at bigint, note int"),
        ["key"],
        ["at"],
    )
    expected = [
        (*row, *previous[1:])
        for previous, row in itertools.pairwise(rows)
        if previous[0] == row[0]
    ]
    assert Counter(map(tuple, paired_df.collect())) == Counter(expected)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, -1).otherwise(F.col("id"))
    )
    lookup_df = skewed_df.filter(F.col("key") != 2999).groupBy("key").count()
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], "count", "left", rows_per_slice=50
        )
        assert collect_sorted(joined_df) == collect_sorted(
            skewed_df.join(lookup_df, "key", "left")
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 1000


def test_broadcast_and_collect_respect_row_limit(spark):
    df = spark.range(5)
    assert collect_sorted(broadcast_if_small(df, limit=5)) == collect_sorted(df)
    assert broadcast_if_small(df, limit=4) is df
    with pytest.raises(ValueError, match="more than 4 numbers"):
        collect_bounded(df, 4, "numbers")


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, tmp_path
):
    edges = (
        [(node, node + 1) for node in range(999)]
        + [(-1, -spoke) for spoke in range(2, 500)]
        + [(5000, 5000)]
    )
    labels = connected_components(
        make_df(spark, edges, "left bigint, right bigint"), str(tmp_path)
    )
    components = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted(components) == [(-499, -1, 499), (0, 999, 1000)]
    assert len(list(tmp_path.iterdir())) < 50


@pytest.mark.parametrize(("seed", "crowd"), [(0, 0), (1, 3), (2, 8), (3, 1000)])
def test_find_linked_groups_matches_brute_force(spark, seed, crowd):
    rng = random.Random(seed)
    logins = [
        login(
            user,
            int(rng.paretovariate(0.4)) % 10**6,
            rng.choice(["edge", "safari"]),
            received=0,
        )
        for user in range(120)
        for _ in range(rng.randrange(1, 9))
    ]
    linked_logins = [
        (user + 1000 * copy, *rest)
        for user, *rest in logins
        if user % 9 == 0
        for copy in (1, 2)
    ]
    logins += [
        *linked_logins,
        *logins[:30],
        login(None, 1),
        login(1, 1, browser=None),
        login(2, 1, browser=None),
    ]
    expected = compute_expected_groups(logins)
    assert len({group for _, group, _, _ in expected}) > 1
    assert (
        collect_sorted(
            find_linked_groups(make_df(spark, logins, "login_events"), crowd=crowd)
        )
        == expected
    )


def test_hot_keys_and_bot_farms_avoid_join_explosion(spark):
    # A self-join on either group would produce billions of rows. Each bot also has timestamps
    # shared only with its two neighbours.
    num_bots, num_users = 50_000, 100_000
    bot_timestamps = F.concat(
        F.lit([1, 2, 3, 4, 5]), F.array(F.col("id") + 10, F.col("id") + 11)
    )
    timestamps = F.when(F.col("id") < num_bots, bot_timestamps).otherwise(F.lit([1, 2]))
    logins = spark.range(num_users).select(
        F.col("id").alias("user_id"),
        F.explode(timestamps.cast("array<bigint>")).alias("epoch_seconds"),
        F.lit("edge").alias("browser_info"),
        F.lit("Spain").alias("country"),
    )
    groups = (
        find_linked_groups(logins)
        .groupBy("group_id", "group_size", "direct_links")
        .count()
    )
    assert collect_sorted(groups) == [(0, num_bots, num_bots - 1, num_bots)]


def test_unrelated_users_on_hot_timestamps_produce_few_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_links = linked_accounts._links

    def spy_on_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(linked_accounts, "_links", spy_on_links)
    # With about 100 logins at each of 2,000 timestamps, a self-join could produce 10 million pairs.
    logins = spark.range(200_000).select(
        F.floor(F.col("id") / 5).alias("user_id"),
        F.pmod(F.xxhash64("id"), F.lit(2000)).alias("epoch_seconds"),
        F.lit("edge").alias("browser_info"),
        F.lit("Spain").alias("country"),
    )
    find_linked_groups(logins)
    assert 0 < candidate_counts[0] < 100_000
