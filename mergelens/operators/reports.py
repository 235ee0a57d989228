"""The three standard reports: cycle times, top contributors and weekday velocity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.numbers import rounded_percentage
from mergelens.functions.times import WEEKDAYS, weekday_index, weekday_name
from mergelens.operators.joins import lookup, filter_registered, get_registered_names
from mergelens.operators.quantiles import cycle_time_stats, ticks_to_rounded_hours
from mergelens.operators.ranking import top_k_with_total
from mergelens.operators.star import StarSchema

# Maps each percentile in the cycle-time report to its column name.
PERCENTILE_COLUMNS = {25: "p25_hrs", 50: "p50_median_hrs", 75: "p75_hrs", 90: "p90_hrs"}

_REPOSITORY_KEY = ["repository_name"]


def cycle_time_percentiles(fact_df: DataFrame, repositories: DataFrame) -> DataFrame:
    """Compute exact cycle-time percentiles per registered repository, rounded to two decimal places.

    Includes all merges, even those with no author or with a zero or negative cycle time.
    """
    stats = cycle_time_stats(
        fact_df.filter("is_merged"), _REPOSITORY_KEY, list(PERCENTILE_COLUMNS)
    )
    return filter_registered(stats, repositories).select(
        "repository_name",
        F.col("merged_prs").alias("merged_prs_count"),
        *(
            ticks_to_rounded_hours(f"p{percentile}").alias(name)
            for percentile, name in PERCENTILE_COLUMNS.items()
        ),
    )


def _count_merges_by_login(star: StarSchema) -> DataFrame:
    merged_prs = star.fact_pull_requests.filter("is_merged")
    return star.count_by_login(merged_prs, _REPOSITORY_KEY, "merged_prs")


def author_merge_counts(star: StarSchema) -> DataFrame:
    """Count merges per registered repository and login, with the repository total across all logins."""
    counts = _count_merges_by_login(star).filter(F.col("repository_name").isNotNull())
    totals = counts.groupBy(*_REPOSITORY_KEY).agg(
        F.sum("merged_prs").alias("repo_total_merged")
    )
    return lookup(
        counts,
        totals.join(get_registered_names(star.dim_repositories), _REPOSITORY_KEY),
        _REPOSITORY_KEY,
    )


def top_contributors(star: StarSchema, k: int = 5) -> DataFrame:
    """Return the top ``k`` logins by merge count for each registered repository.

    Ties are broken by ascending login, nulls last. Share and cumulative share are relative to
    merges by all logins, not just the top ``k``.
    """
    tiebreaker = F.asc_nulls_last("author_username")
    top_logins = top_k_with_total(
        _count_merges_by_login(star), _REPOSITORY_KEY, "merged_prs", tiebreaker, k
    )
    cumulative = F.sum("merged_prs").over(
        Window.partitionBy(*_REPOSITORY_KEY).orderBy("rank")
    )
    return star.registered(top_logins.withColumn("cumulative", cumulative)).select(
        "repository_name",
        "author_username",
        "merged_prs",
        rounded_percentage(F.col("merged_prs"), F.col("total")).alias(
            "pct_of_repo_merges"
        ),
        rounded_percentage(F.col("cumulative"), F.col("total")).alias("cumulative_pct"),
    )


def weekday_velocity(star: StarSchema) -> DataFrame:
    """Compute opened and merged counts and median cycle time by registered repository and weekday opened.

    Ordered by repository, then Sunday to Saturday. Weekdays without pull requests are omitted.
    """
    prs = star.fact_pull_requests.withColumn(
        "weekday", weekday_index(F.col("created_at"))
    )
    report = star.registered(
        cycle_time_stats(prs, ["repository_name", "weekday"])
    ).select(
        "repository_name",
        weekday_name(F.col("weekday")).alias("day_opened"),
        F.col("total_prs").alias("prs_opened"),
        F.col("merged_prs").alias("prs_merged"),
        ticks_to_rounded_hours("p50").alias("median_cycle_hrs"),
    )
    return sort_by_weekday(report)


def sort_by_weekday(report: DataFrame) -> DataFrame:
    """Sort the weekday report by repository, then Sunday to Saturday, with null days last."""
    weekday = F.array_position(F.lit(list(WEEKDAYS)), F.col("day_opened"))
    return report.orderBy("repository_name", F.asc_nulls_last(weekday))


def build_standard_reports(star: StarSchema) -> dict[str, DataFrame]:
    """Build the three standard reports, keyed by name."""
    return {
        "cycle_time_percentiles": cycle_time_percentiles(
            star.fact_pull_requests, star.dim_repositories
        ),
        "top_contributors": top_contributors(star),
        "weekday_velocity": weekday_velocity(star),
    }


def unpivot_report(report: DataFrame, item_col: str | None) -> DataFrame:
    """Unpivot a report to one row per metric value. ``item_col`` names its second key column, if any."""
    metrics = [
        name for name in report.columns if name not in ("repository_name", item_col)
    ]
    return report.select(
        "repository_name",
        (F.col(item_col) if item_col else F.lit(None).cast("string")).alias("item"),
        *(F.col(name).cast("double") for name in metrics),
    ).unpivot(["repository_name", "item"], metrics, "metric", "metric_value")
