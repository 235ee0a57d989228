"""Approximate aggregations and sampling for datasets where exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.times import month_start
from mergelens.operators.dashboard import DEFAULT_CAP_HOURS
from mergelens.operators.joins import filter_registered
from mergelens.operators.ranking import with_running_totals
from mergelens.operators.reports import PERCENTILE_COLUMNS
from mergelens.operators.staging import flatten

_SKETCHES_PER_MERGE = 256


def _sketch_merge_bucket() -> Column:
    """Return an extra grouping key for merging a hot key's per-partition sketches in two stages."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("bundle")


def approx_cycle_time_percentiles(
    fact_df: DataFrame, repositories: DataFrame, sketch_size: int = 2000
) -> DataFrame:
    """Estimate cycle-time percentiles per registered repository and overall (null ``repository_name``).

    Each estimate is an observed cycle time from a KLL sketch. Ranks are exact up to ``sketch_size`` merges.
    Beyond that, at the default size, the rank error is below 0.15 percent with 99 percent confidence.
    """
    merge_aggs = [
        F.sum("merged_prs_count").alias("merged_prs_count"),
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    ]
    partial_sketches = (
        fact_df.filter("is_merged")
        .groupBy("repository_name", _sketch_merge_bucket())
        .agg(
            F.count("*").alias("merged_prs_count"),
            F.kll_sketch_agg_double("cycle_time_hours", sketch_size).alias("sketch"),
        )
    )
    per_repository = filter_registered(
        partial_sketches.groupBy("repository_name").agg(*merge_aggs), repositories
    )
    overall = (
        per_repository.groupBy(_sketch_merge_bucket())
        .agg(*merge_aggs)
        .agg(*merge_aggs)
        .filter(F.col("merged_prs_count") > 0)
    )

    def estimate_percentile(percentile: int) -> Column:
        quantile = F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100))
        return F.when(F.kll_sketch_get_n_double("sketch") > 0, quantile).alias(
            PERCENTILE_COLUMNS[percentile]
        )

    sketches = per_repository.unionByName(overall, allowMissingColumns=True)
    return sketches.select(
        "repository_name",
        "merged_prs_count",
        *map(estimate_percentile, PERCENTILE_COLUMNS),
    )


def approx_active_contributors(raw_df: DataFrame, lg_buckets: int = 15) -> DataFrame:
    """Estimate distinct authors per month and trailing three months, per repository and overall (null name).

    Rows are aggregated into one HyperLogLog sketch per repository and month; all other estimates are
    unions of those sketches. At the default size, the standard error is 0.6 percent.
    """
    union_agg = F.hll_union_agg("sketch").alias("sketch")
    monthly = (
        flatten(raw_df)
        .filter(F.col("author_id").isNotNull())
        .select(
            "repository_name",
            month_start(F.col("created_at")).alias("month_start"),
            "author_id",
        )
        .groupBy("repository_name", "month_start", _sketch_merge_bucket())
        .agg(F.hll_sketch_agg("author_id", lg_buckets).alias("sketch"))
        .groupBy("repository_name", "month_start")
        .agg(union_agg)
    )
    overall = (
        monthly.groupBy("month_start", _sketch_merge_bucket())
        .agg(union_agg)
        .groupBy("month_start")
        .agg(union_agg)
    )
    month_number = 12 * F.year("month_start") + F.month("month_start")
    trailing_window = (
        Window.partitionBy("repository_name").orderBy(month_number).rangeBetween(-2, 0)
    )
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        "repository_name",
        "month_start",
        F.hll_sketch_estimate("sketch").alias("authors_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "authors_3_months"
        ),
    )


def approx_heavy_contributors(raw_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find authors with at least ``min_share`` of all merges, using a frequent-items sketch.

    Each partition emits a fixed-size sketch, which avoids a shuffle by author. The sketch is sized to keep
    the error below ``0.1 * min_share``, and the threshold is lowered by that margin. Every author at or
    above ``min_share`` is therefore included, and none below ``0.8 * min_share``.
    """
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    merged_prs = flatten(raw_df).filter(
        F.col("is_merged") & F.col("author_id").isNotNull()
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", "author_id", F.lit(max_items_tracked)
    )
    combined_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(num_candidates)
    )
    return (
        merged_prs.select("author_id")
        .groupBy(_sketch_merge_bucket())
        .agg(sketch.alias("sketch"), F.count("*").alias("total_merges"))
        .groupBy(F.lit("all").alias("scope"))
        .agg(
            combined_sketch.alias("sketch"), F.sum("total_merges").alias("total_merges")
        )
        .select(
            F.inline(frequent_items).alias("author_id", "estimated_merges"),
            "total_merges",
        )
        .filter(F.col("estimated_merges") >= 0.9 * min_share * F.col("total_merges"))
    )


def sampled_cycle_time_points(
    latest_prs: DataFrame,
    sample_size: int = 200,
    cap_hours: float = DEFAULT_CAP_HOURS,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` merges within ``cap_hours`` per repository, each with a sampling ``weight``.

    Uses systematic sampling: rows are evenly spaced over the sorted cycle times, starting at a hash-based
    offset. Every eligible merge has the same inclusion probability, and the sample's cumulative
    distribution differs from the repository's by at most 1/``sample_size``.
    """
    eligible_prs = latest_prs.filter(F.col("cycle_time_hours") <= cap_hours)
    ranked = with_running_totals(
        eligible_prs.select("pr_id", "repository_name", "cycle_time_hours"),
        ["repository_name"],
        ["cycle_time_hours", "pr_id"],
        place=F.lit(1),
    )
    population_size = F.col("place_total")
    offset = F.pmod(F.xxhash64(F.lit(seed), "repository_name"), population_size)
    return ranked.filter(
        (F.col("place") * sample_size + offset) % population_size < sample_size
    ).select(
        "pr_id",
        "repository_name",
        "cycle_time_hours",
        (population_size / F.least(population_size, F.lit(sample_size))).alias(
            "weight"
        ),
    )
