"""Pull request velocity metrics by repository, owner, time, label and author type.

Arguments named ``latest_df`` take the result of ``versions.get_latest_versions``, so a refetched pull
request is counted once. Metrics are not rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.numbers import percentage
from mergelens.functions.times import (
    FRIDAY,
    MONDAY,
    THURSDAY,
    month_start,
    to_hundredths,
    weekday_index,
)
from mergelens.operators import quantiles
from mergelens.operators.contributors import merges_by_author
from mergelens.operators.joins import lookup, filter_registered
from mergelens.operators.quantiles import (
    cycle_time_stats,
    build_histogram,
    histogram_stats,
    ticks_to_hours,
)
from mergelens.operators.ranking import (
    top_k_amount,
    with_running_totals,
    group_by_amount,
)
from mergelens.operators.staging import flatten
from mergelens.session import checkpoint, materialize_as_parquet

_REPOSITORY_KEY = ["repository_name"]


def _median() -> Column:
    return ticks_to_hours("p50").alias("median_hrs")


def _merge_rate() -> Column:
    return percentage(F.col("merged_prs"), F.col("total_prs")).alias("merge_rate_pct")


def repository_scorecard(latest_df: DataFrame, repositories_df: DataFrame) -> DataFrame:
    """Compare registered repositories by merge rate, cycle time and their top two authors' share of merges.

    ``speed_rank`` is 1 for the smallest median, and equal medians share a rank.
    """
    stats_df = filter_registered(
        cycle_time_stats(latest_df, _REPOSITORY_KEY, (25, 50)), repositories_df
    )

    top_two_share = percentage(F.sum(top_k_amount(2)), F.max("group_amount"))
    concentration_df = (
        group_by_amount(merges_by_author(latest_df), _REPOSITORY_KEY, "merged_prs")
        .groupBy(*_REPOSITORY_KEY)
        .agg(top_two_share.alias("top2_share_pct"))
    )
    return _with_speed_rank(
        stats_df.join(concentration_df, _REPOSITORY_KEY, "left")
    ).select(
        "repository_name",
        "total_prs",
        _merge_rate(),
        ticks_to_hours("p25").alias("p25_hrs"),
        _median(),
        "top2_share_pct",
        "speed_rank",
    )


def _with_speed_rank(stats_df: DataFrame) -> DataFrame:
    """Rank the distinct medians, then join ``speed_rank`` back to each repository."""
    stats_df = checkpoint(stats_df)
    medians_df = stats_df.groupBy(
        "p50", F.col("p50").isNotNull().alias("ranked")
    ).count()
    cumulative_df = with_running_totals(
        medians_df, ["ranked"], ["p50"], as_fast=F.col("count")
    )
    rank = F.when(F.col("ranked"), F.col("as_fast") - F.col("count") + 1)
    return lookup(
        stats_df, cumulative_df.select("p50", rank.alias("speed_rank")), ["p50"]
    )


def weekend_stall(latest_df: DataFrame) -> DataFrame:
    """Compare median cycle times of merged pull requests opened on Friday versus Monday to Thursday."""
    weekday = weekday_index(F.col("created_at"))
    day_group = F.when(weekday == FRIDAY, "friday").when(
        weekday.between(MONDAY, THURSDAY), "midweek"
    )
    merged_df = latest_df.filter("is_merged").withColumn("part", day_group)

    def pivot_metric(group_name: str, metric: Column) -> Column:
        return F.max(F.when(F.col("part") == group_name, metric))

    friday_median = F.col("friday_median_hrs")
    midweek_median = F.col("midweek_median_hrs")
    return (
        cycle_time_stats(merged_df, ["repository_name", "part"])
        .groupBy(*_REPOSITORY_KEY)
        .agg(
            F.coalesce(pivot_metric("friday", F.col("total_prs")), F.lit(0)).alias(
                "friday_prs"
            ),
            F.coalesce(pivot_metric("midweek", F.col("total_prs")), F.lit(0)).alias(
                "midweek_prs"
            ),
            pivot_metric("friday", ticks_to_hours("p50")).alias("friday_median_hrs"),
            pivot_metric("midweek", ticks_to_hours("p50")).alias("midweek_median_hrs"),
        )
        .withColumn(
            "stall_ratio", F.when(midweek_median > 0, friday_median / midweek_median)
        )
    )


def _expand_rollup_levels(df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Join to ``owners_df`` and explode each matched row into the repository, owner and overall rollup levels.

    ``_name`` and ``_unnamed`` match the expressions Spark partitions this null-safe join by. A window
    that includes both in its partition keys needs no extra shuffle.
    """
    shuffle_keys = {
        "_name": F.coalesce("repository_name", F.lit("")),
        "_unnamed": F.isnull("repository_name"),
    }
    joined_df = lookup(df, owners_df, _REPOSITORY_KEY).withColumns(shuffle_keys)
    grain = F.col("grain")
    return joined_df.withColumn(
        "grain", F.explode(F.lit(["repository", "owner", "all"]))
    ).withColumns(
        {
            "owner_name": F.when(grain != "all", F.col("owner_name")),
            "repository_name": F.when(grain == "repository", F.col("repository_name")),
        }
    )


def owner_rollup(latest_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute volume, distinct authors and median cycle time per repository, per owner and overall.

    Medians and distinct counts are not additive, so per-repository histograms and author sets are rolled up
    instead. Both use a materialized four-column projection, so the wide rows behind ``latest_df`` are read once.

    Repository-level metrics reuse the partitioning of the registry join; only the coarser grains are shuffled
    again. The repository median uses a shuffle hash join so that the histogram bins are sorted only once.
    """
    keys = ["grain", "owner_name", "repository_name"]
    is_repository = F.col("grain") == "repository"
    owners_df = registry_df.select(
        "repository_name", F.substring_index("full_name", "/", 1).alias("owner_name")
    )
    df = materialize_as_parquet(
        latest_df.select(
            "repository_name", "author_id", "is_merged", "cycle_time_hours"
        ),
        "rollup",
    )

    repo_authors_df = df.select("repository_name", "author_id").distinct()
    authors_df = _expand_rollup_levels(repo_authors_df, owners_df.distinct()).select(
        *keys, "author_id"
    )
    distinct_authors_df = authors_df.filter(is_repository).unionByName(
        authors_df.filter(~is_repository).distinct()
    )
    author_counts_df = checkpoint(
        distinct_authors_df.groupBy(*keys).agg(F.count("author_id").alias("authors"))
    )

    bins_df = build_histogram(df, _REPOSITORY_KEY)
    repo_bins_df = _expand_rollup_levels(
        bins_df, owners_df.hint("shuffle_hash")
    ).filter(is_repository)
    repo_stats_df = histogram_stats(repo_bins_df, ["_name", "_unnamed", *keys], (50,))
    rollup_df = cycle_time_stats(
        _expand_rollup_levels(bins_df, owners_df).filter(~is_repository),
        keys,
        weight="prs",
    )

    def with_author_counts(stats_df: DataFrame) -> DataFrame:
        return lookup(stats_df, author_counts_df, keys).select(
            *keys, "total_prs", "merged_prs", "authors", _median()
        )

    return with_author_counts(repo_stats_df).unionByName(with_author_counts(rollup_df))


def monthly_velocity(latest_df: DataFrame) -> DataFrame:
    """Compute volume, merges and median cycle time by repository and month opened, with the prior month's median."""
    df = latest_df.withColumn("month_start", month_start(F.col("created_at")))
    month_window = Window.partitionBy(*_REPOSITORY_KEY).orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    previous_median = F.when(
        is_consecutive_month, F.lag(ticks_to_hours("p50")).over(month_window)
    )
    return cycle_time_stats(df, ["repository_name", "month_start"]).select(
        "repository_name",
        "month_start",
        F.col("total_prs").alias("prs_opened"),
        F.col("merged_prs").alias("prs_merged"),
        _median(),
        previous_median.alias("previous_median_hrs"),
    )


def rolling_cycle_time(latest_df: DataFrame, days: int = 28) -> DataFrame:
    """Compute merge count, median and p90 cycle time over the trailing ``days`` for each date with a merge.

    Dates are bucketed into blocks of that length. Each repository's daily cycle times are shuffled as one array
    to their own block and the next. Each task builds one sliding window at a time, as an array of 8 bytes per
    merge, which avoids holding a copy of each merge for every window that covers it.
    """
    merged_df = latest_df.filter("is_merged").withColumn(
        "day", F.unix_date(F.col("merged_at").cast("date"))
    )
    daily_df = merged_df.groupBy(*_REPOSITORY_KEY, "day").agg(
        F.count("*").alias("prs"),
        F.collect_list(to_hundredths(F.col("cycle_time_hours"))).alias("hundredths"),
    )
    block_index = F.floor(F.col("day") / days)
    window = (
        Window.partitionBy(*_REPOSITORY_KEY, "block")
        .orderBy("day")
        .rangeBetween(1 - days, Window.currentRow)
    )
    merge_count = F.sum("prs").over(window)
    daily_cycle_times = F.collect_list("hundredths").over(window)
    rolling_df = (
        daily_df.withColumn("block", F.explode(F.array(block_index, block_index + 1)))
        .withColumns({"total_prs": merge_count, "merge_days": daily_cycle_times})
        .filter(F.col("block") == block_index)
        .withColumn("ascending", F.sort_array(F.flatten("merge_days")))
    )
    percentiles = {
        f"p{percent}": quantiles.array_percentile_ticks("ascending", percent)
        for percent in (50, 90)
    }
    return rolling_df.withColumns(percentiles).select(
        "repository_name",
        F.date_from_unix_date("day").alias("merge_date"),
        F.col("total_prs").alias(f"merges_{days}d"),
        _median(),
        ticks_to_hours("p90").alias("p90_hrs"),
    )


def cycle_time_outliers(latest_df: DataFrame) -> DataFrame:
    """Return merged pull requests whose cycle time exceeds their repository's upper Tukey fence (Q3 + 1.5 * IQR)."""
    merged_df = latest_df.filter("is_merged")
    _, upper = quantiles.tukey_fences("p25", "p75")
    fences_df = cycle_time_stats(merged_df, _REPOSITORY_KEY, (25, 75)).select(
        *_REPOSITORY_KEY, upper.alias("fence")
    )
    return (
        lookup(merged_df, fences_df, _REPOSITORY_KEY)
        .filter(quantiles.cycle_time_ticks() > F.col("fence"))
        .select(
            "pr_id",
            "repository_name",
            "author_id",
            "cycle_time_hours",
            ticks_to_hours("fence").alias("fence_hours"),
        )
    )


def label_velocity(raw_df: DataFrame) -> DataFrame:
    """Compute volume, merges and median cycle time by repository and label, grouping unlabelled rows under null."""
    label_names = F.array_distinct(F.array_compact("labels.name"))
    exploded_df = flatten(raw_df).withColumn("label_name", F.explode_outer(label_names))
    return cycle_time_stats(exploded_df, ["repository_name", "label_name"]).select(
        "repository_name", "label_name", "total_prs", "merged_prs", _median()
    )


def newcomer_velocity(latest_df: DataFrame) -> DataFrame:
    """Compare merge rate and median cycle time of authors' first and subsequent pull requests per repository.

    Bots and unknown authors are reported as separate groups.
    """
    first_prs_df = latest_df.groupBy("repository_name", "author_id").agg(
        F.min(F.struct("created_at", "pr_id"))["pr_id"].alias("pr_id")
    )
    author_group = (
        F.when(F.col("author_id").isNull(), "unknown")
        .when(F.col("author_type") == "Bot", "bot")
        .when(F.col("is_debut"), "first")
        .otherwise("returning")
    )
    flagged_df = latest_df.join(
        first_prs_df.select("pr_id", F.lit(True).alias("is_debut")), "pr_id", "left"
    )
    keys = ["repository_name", "author_group"]
    return cycle_time_stats(
        flagged_df.withColumn("author_group", author_group), keys
    ).select(*keys, "total_prs", _merge_rate(), _median())
