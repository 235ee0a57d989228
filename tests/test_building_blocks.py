"""Test percentiles, running totals, connected components and joins against brute-force results on skewed input."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from mergelens.operators import networks
from mergelens.operators.components import with_component
from mergelens.operators.joins import lookup, stream_lookup
from mergelens.operators.quantiles import cycle_time_stats
from mergelens.operators.ranking import (
    top_k_amount,
    min_members_for_share,
    with_running_totals,
    group_by_amount,
)
from mergelens.plans.common import read_raw
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import make_input_df, make_pull_request

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_groups(seed, generate_value):
    """Generate values grouped by key, including a null key and a hot key that holds about half the values."""
    rng = random.Random(seed)
    groups = defaultdict(list)
    for _ in range(600):
        groups[rng.choice(["hot", rng.choice([None, *map(str, range(120))])])].append(
            generate_value(rng)
        )
    return groups


def test_percentiles_are_exact(spark):
    groups = make_skewed_groups(1, lambda rng: rng.randrange(-50, 400))
    percentiles = (0, 1, 25, 50, 90, 100)

    def compute_scaled_percentile(values, percentile):
        index, fraction = divmod(Fraction(percentile * (len(values) - 1), 100), 1)
        lower = sorted(values)[index]
        upper = sorted(values)[index + (fraction > 0)]
        return int(100 * (lower + fraction * (upper - lower)))

    rows = [
        (key, True, value / 100) for key, values in groups.items() for value in values
    ]
    df = spark.createDataFrame(
        rows, "key string, is_merged boolean, cycle_time_hours double"
    )
    stats_df = cycle_time_stats(df, ["key"], percentiles).select(
        "key", *(f"p{p}" for p in percentiles)
    )
    expected = [
        (key, *(compute_scaled_percentile(values, p) for p in percentiles))
        for key, values in groups.items()
    ]
    assert_same_rows(rows_of(stats_df), expected)


def test_weighted_percentiles_are_exact_at_trillion_row_counts(spark):
    histogram = [(1, True, 1.0, 9 * 10**11), (1, True, 2.0, 10**11)]
    df = spark.createDataFrame(
        histogram, "key int, is_merged boolean, cycle_time_hours double, prs long"
    )
    stats = cycle_time_stats(df, ["key"], (50, 90, 91), weight="prs").first()
    assert (stats.p50, stats.p90, stats.p91) == (10_000, 11_000, 20_000)


def test_running_totals_span_partition_boundaries(spark):
    groups = make_skewed_groups(2, lambda rng: rng.randrange(-5, 9))
    expected = [
        (key, position, value, running_total, sum(values))
        for key, values in groups.items()
        for position, (value, running_total) in enumerate(
            zip(values, accumulate(values))
        )
    ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, place int, value int"
    )
    assert_same_rows(
        rows_of(with_running_totals(df, ["key"], ["place"], sum=F.col("value"))),
        expected,
    )


def test_grouping_by_amount_matches_full_ranking(spark):
    groups = {
        **make_skewed_groups(3, lambda rng: rng.choice([1, 1, 1, 2, 5, 40])),
        "on the line": [4, 1],
    }

    def compute_expected_metrics(amounts):
        running_totals = list(accumulate(sorted(amounts, reverse=True)))
        return (
            1
            + sum(
                100 * subtotal < 80 * running_totals[-1] for subtotal in running_totals
            ),
            running_totals[:3][-1],
        )

    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "key string, merges long"
    )
    grouped_df = group_by_amount(df, ["key"], "merges")
    result_df = grouped_df.groupBy("key").agg(
        min_members_for_share(80), F.sum(top_k_amount(3))
    )
    assert_same_rows(
        rows_of(result_df),
        [(key, *compute_expected_metrics(amounts)) for key, amounts in groups.items()],
    )


@pytest.mark.parametrize("edges_per_task", [0, 100, 10_000])
def test_connected_components_of_path_star_cycle_and_self_loop(spark, edges_per_task):
    path_edges = [(node, node + 1) for node in range(499)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2000), (3000, 3000)]
    expected = [set(range(500)), set(range(1000, 1300)), {2000, 2001, 2002}, {3000}]
    nodes_df = spark.createDataFrame(
        [(node,) for group in expected for node in group], "node long"
    )
    edges_df = spark.createDataFrame(
        path_edges + star_edges + cycle_edges, "a long, b long"
    )
    components = defaultdict(set)
    for node, component in rows_of(
        with_component(nodes_df, "node", edges_df, edges_per_task)
    ):
        components[component].add(node)
    assert sorted(components.values(), key=min) == expected


def test_salting_high_degree_nodes_preserves_components(spark):
    star_edges = [
        (hub, hub + offset) for hub in (0, 100, 200) for offset in range(1, 40)
    ]
    bridge_edges = list(pairwise([39, *range(300, 306), 139]))
    edges_df = spark.createDataFrame(star_edges + bridge_edges, "a long, b long")
    nodes_df = edges_df.select(
        F.explode(F.array("a", "b", F.lit(999))).alias("node")
    ).distinct()
    components = defaultdict(set)
    for node, component in rows_of(
        with_component(nodes_df, "node", edges_df, edges_per_task=20, rows_per_salt=4)
    ):
        components[component].add(node)
    bridged_component = {*range(40), *range(100, 140), *range(300, 306)}
    assert sorted(components.values(), key=min) == [
        bridged_component,
        set(range(200, 240)),
        {999},
    ]


def test_splitting_high_degree_nodes_across_tasks_preserves_influence_scores(
    spark, awkward_dir
):
    raw_df = read_raw(spark, awkward_dir)
    unsplit_scores, split_scores = (
        rows_of(networks.contributor_influence(raw_df, 3, edges_per_task=limit))
        for limit in (10**6, 4)
    )
    assert_same_rows(split_scores, unsplit_scores)


def test_tiling_counts_each_shared_contributor_once(spark):
    rng = random.Random(4)
    authors_by_repo = {
        f"repo{i}": {-1, 0, *rng.sample(range(1, 30), 3)} for i in range(25)
    }
    raw_prs = [
        make_pull_request(1, name, (author, "x"), hours=1)
        for name, authors in authors_by_repo.items()
        for author in authors
    ]
    expected = [
        (
            a,
            b,
            len(authors_by_repo[a] & authors_by_repo[b]),
            len(authors_by_repo[a] & authors_by_repo[b])
            / len(authors_by_repo[a] | authors_by_repo[b]),
        )
        for a, b in combinations(sorted(authors_by_repo), 2)
    ]
    pairs_df = networks.shared_contributors(
        make_input_df(spark, "raw_pull_requests", raw_prs), tile_size=3
    )
    assert_same_rows(rows_of(pairs_df), expected)


def test_lookup_matches_null_keys(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2), ("", 3)], "key string, value int")
    lookup_df = spark.createDataFrame(
        [(None, "nothing"), ("a", "letter")], "key string, label string"
    )
    joined_df = lookup(df, lookup_df, ["key"], "left")
    assert_same_rows(
        rows_of(joined_df), [(None, 1, "nothing"), ("a", 2, "letter"), ("", 3, None)]
    )


def test_salting_spreads_hot_key_across_partitions_and_preserves_rows(spark):
    df = spark.range(800).withColumn("key", F.floor(F.col("id") / 1000))
    joined_df = stream_lookup(
        df, spark.range(2).toDF("key"), ["key"], spread_by="id", broadcast_bytes=0
    )
    row_partitions = rows_of(joined_df.select("id", F.spark_partition_id()))
    assert sorted(row_id for row_id, _ in row_partitions) == list(range(800))
    assert max(Counter(partition for _, partition in row_partitions).values()) < 400
