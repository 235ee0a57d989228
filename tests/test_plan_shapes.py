"""Test physical plan properties that matter at scale but do not show in results on small datasets."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from mergelens.operators import paging
from mergelens.operators.joins import (
    skew_safe_lookup,
    build_semi_join_keys,
    lookup,
    salted_lookup,
)
from mergelens.operators.networks import run_pagerank_iteration
from mergelens.operators.ranking import with_running_totals
from mergelens.plans import (
    changes,
    dashboard,
    estimates,
    ingestion,
    people,
    velocity,
    warehouse,
)
from mergelens.plans.common import read_registry, read_staged
from mergelens.session import checkpoint
from mergelens.sources.inputs import read_input
from mergelens.sources.landing import build_landing_lines
from mergelens.sources.tables import Table

pytestmark = pytest.mark.usefixtures("many_partitions")

LAZY_QUERIES = [
    warehouse.staging_summary,
    warehouse.dim_repositories,
    warehouse.fact_pull_requests,
    warehouse.cycle_time_percentiles,
    warehouse.author_merge_counts,
    warehouse.top_contributors,
    warehouse.weekday_velocity,
    warehouse.mart_quality_checks,
    dashboard.cycle_cap_bounds,
    dashboard.cycle_time_box,
    dashboard.pareto_threshold,
    dashboard.weekday_intake,
    dashboard.cap_sensitivity,
    ingestion.payload_field_profile,
    changes.pr_state_history,
    velocity.owner_rollup,
    velocity.rolling_cycle_time,
    velocity.cycle_time_outliers,
    velocity.merge_survival,
    people.top_contributors_by_id,
    people.concentration_indices,
    estimates.approx_active_contributors,
]


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df):
    df.collect()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_no_forced_broadcast_cartesian_product_or_python_udf(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert not re.findall(r"Broadcast\w+|CartesianProduct|\w+Python|\w+InPandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpi_summary,
        dashboard.top_contributor_share,
        dashboard.audit_records,
        dashboard.cycle_time_points,
    ],
)
def test_only_dashboard_views_are_broadcast(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    [join] = re.findall(
        r"Broadcast\w+Join.*|CartesianProduct|\w+Python|\w+InPandas", plan
    )
    assert "scope" in join and not re.search(r"hashpartitioning\(coalesce\(scope", plan)


@pytest.mark.parametrize(
    "query",
    [dashboard.kpi_summary, dashboard.top_contributor_share, dashboard.cap_sensitivity],
)
def test_only_aggregates_are_shuffled_for_registry_join(spark, sample_dir, query):
    exchange_child_pattern = (
        r"Exchange hashpartitioning\(coalesce\(repository_name.*\n\W*(\w+)"
    )
    assert set(
        re.findall(exchange_child_pattern, get_query_plan(query(spark, sample_dir)))
    ) == {"HashAggregate"}


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_cycle_time_percentiles,
        estimates.approx_active_contributors,
        estimates.approx_heavy_contributors,
    ],
)
def test_sketches_use_column_pruning_and_full_scan_parallelism(
    spark, sample_dir, query
):
    plan = get_query_plan(query(spark, sample_dir), "formatted")
    assert "Coalesce" not in plan and not re.search(
        r"ReadSchema: .*(title|login)", plan
    )


def test_rolling_windows_are_expanded_after_last_shuffle(spark, sample_dir):
    assert (
        "merge_days"
        in get_query_plan(velocity.rolling_cycle_time(spark, sample_dir)).partition(
            "Exchange"
        )[0]
    )


@pytest.mark.parametrize("keys", [["node"], ["node", "salt"]])
def test_pagerank_iteration_does_not_shuffle_cached_edges(spark, keys):
    edges_df = spark.range(50).withColumns(
        dict.fromkeys([*keys, "neighbour", "neighbour_salts"], F.col("id") % 7 + 1)
    )
    edges_df = edges_df.withColumn("share", F.lit(0.1)).repartition(8, *keys).persist()
    edges_df.count()
    scores_df = spark.range(8).selectExpr("id AS node", "1D AS score", "2L AS salts")
    plan = get_query_plan(
        run_pagerank_iteration(
            edges_df, run_pagerank_iteration(edges_df, scores_df, 0.85), 0.85
        )
    )
    edges_df.unpersist()
    assert plan.count("ENSURE_REQUIREMENTS") == 2 + len(keys)


def test_page_bodies_are_shuffled_once_before_landing(spark, sample_dir):
    responses_df = read_input(spark, sample_dir, "api_pages")
    fetches_df = checkpoint(
        paging.get_fresh_fetches(
            paging.classify_responses(responses_df), read_registry(spark, sample_dir)
        )
    )
    plan = get_query_plan(
        build_landing_lines(
            paging.get_fetched_pages(responses_df, fetches_df), shards=8
        )
    )
    assert (
        len(re.findall(r"\bExchange", plan)) == len(re.findall(r"\bSort ", plan)) == 1
    )


@pytest.mark.parametrize(
    "query", [warehouse.stg_pull_requests, warehouse.union_sources]
)
def test_staging_does_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_query_plan(query(spark, sample_dir))


def test_percentile_report_prunes_columns_and_pushes_down_merged_filter(
    spark, sample_dir
):
    plan = get_query_plan(
        warehouse.cycle_time_percentiles(spark, sample_dir), "formatted"
    )
    assert (
        "struct<repository_name:string,created_at:timestamp_ntz,merged_at:timestamp_ntz>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(merged_at)]" in plan


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (warehouse.top_contributors, 2),
        (warehouse.author_merge_counts, 2),
        (velocity.cycle_time_outliers, 1),
        (velocity.newcomer_velocity, 1),
        (velocity.owner_rollup, 1),
        (velocity.rolling_cycle_time, 1),
        (estimates.approx_active_contributors, 1),
    ],
)
def test_plan_branches_reuse_pull_request_scan(spark, sample_dir, query, scans):
    scanned_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(query(spark, sample_dir))
    )
    assert (
        len(
            [
                columns
                for columns in scanned_columns
                if not re.search("repository_id|full_name", columns)
            ]
        )
        == scans
    )


def test_leaderboard_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(warehouse.top_contributors(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_running_totals_for_single_group_are_evenly_partitioned(spark):
    df = spark.range(8000).withColumn("key", F.floor(F.col("id") / 10_000))
    totals_df = with_running_totals(df, ["key"], ["id"], place=F.lit(1)).where(
        F.col("place") == F.col("id") + 1
    )
    partition_sizes = [
        row["count"]
        for row in totals_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1500


def test_semi_join_keys_are_broadcast_only_within_size_limit(spark):
    def get_plan_with_limit(limit):
        return get_query_plan(
            lookup(
                spark.range(10**9),
                build_semi_join_keys(spark.range(1000), limit),
                ["id"],
                "left_semi",
            )
        )

    assert "Broadcast" in get_plan_with_limit(100_000)
    assert "Broadcast" not in get_plan_with_limit(10_000)


def test_reading_small_key_set_does_not_shuffle_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), "numbers", key=["id"])
    table.replace(spark.range(1000))
    filtered_df = table.read(only=spark.range(998, 1003))
    assert sorted(row.id for row in filtered_df.collect()) == [998, 999]
    assert "Exchange hashpartitioning" not in get_query_plan(filtered_df)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, sample_dir, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = F.when(F.hash("pr_id") % 3 == 0, 0).otherwise(F.col("pr_id"))
    skewed_df = (
        read_staged(spark, sample_dir)
        .repartition(8)
        .select(join_key.alias("key"), "created_at")
    )
    earliest_df = skewed_df.groupBy("key").agg(F.min("created_at").alias("earliest"))
    spans_df = (
        lookup(skewed_df, earliest_df, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("created_at") - F.col("earliest")))
    )
    assert "skew=true" in get_executed_plan(spans_df)


@pytest.mark.parametrize(("max_salted_keys", "is_even"), [(2, True), (1, False)])
def test_detected_hot_keys_are_salted_without_adaptive_execution(
    spark, configure, max_salted_keys, is_even
):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = skewed_df.selectExpr("key", "-key AS name").distinct()
    joined_df = salted_lookup(
        skewed_df,
        lookup_df,
        "key",
        "id",
        rows_per_salt=50,
        max_salted_keys=max_salted_keys,
    )
    assert sorted(joined_df.collect()) == skewed_df.selectExpr("*", "-key").collect()
    max_partition_size = max(
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert (max_partition_size < 2000) == is_even


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_skew_safe_lookup_distributes_hot_key_with_or_without_broadcast(
    spark, broadcast_bytes
):
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS name")
    joined_df = skew_safe_lookup(
        skewed_df, lookup_df, "key", "id", broadcast_bytes, rows_per_salt=50
    )
    assert sorted(joined_df.collect()) == skewed_df.selectExpr("*", "-key").collect()
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )
