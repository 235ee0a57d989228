"""Metrics and panel data for the dashboard.

The dashboard uses *detail rows*: facts that have an author and a registered repository, repeated for
each of the author's logins. A *view* is one combination of its two filters: the selected repositories
and a cycle time cap. The cap excludes long-tail merges from the distribution metrics; it does not
affect volume or merge rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergelens.functions.numbers import percentage
from mergelens.functions.times import weekday_index, weekday_name
from mergelens.operators import quantiles
from mergelens.operators.joins import broadcast_if_small, lookup
from mergelens.operators.quantiles import cycle_time_stats, ticks_to_hours
from mergelens.operators.ranking import (
    top_k_amount,
    min_members_for_share,
    with_running_totals,
    group_by_amount,
)
from mergelens.operators.star import StarSchema

# Cap filter settings, in hours: minimum, step, default, and the maximum used when the data provides none.
MIN_CAP_HOURS = 12
CAP_STEP_HOURS = 6
DEFAULT_CAP_HOURS = 120
FALLBACK_MAX_CAP_HOURS = 200

_REPOSITORY_KEY = ["repository_name"]


def pr_detail(star: StarSchema) -> DataFrame:
    """Return the detail rows, with the weekday on which each pull request was opened."""
    weekday = weekday_index(F.col("created_at"))
    return star.under_each_login(star.registered_facts()).select(
        "pr_id",
        "pr_number",
        "repository_name",
        "author_username",
        "pr_state",
        "created_at",
        "merged_at",
        "is_merged",
        "cycle_time_hours",
        weekday_name(weekday).alias("day_created"),
        weekday.cast("long").alias("dow_index"),
    )


def _get_facts_with_author(star: StarSchema) -> DataFrame:
    return star.fact_pull_requests.filter(F.col("author_id").isNotNull())


def _is_merged_within_cap(cap_hours: Column | float) -> Column:
    return F.col("is_merged") & (F.col("cycle_time_hours") <= cap_hours)


def available_repositories(star: StarSchema) -> DataFrame:
    """Return the options for the repository filter: every repository that has a detail row."""
    return star.registered(
        _get_facts_with_author(star).select("repository_name").distinct()
    )


def cycle_cap_bounds(star: StarSchema) -> DataFrame:
    """Return the minimum, maximum and default of the cap filter as a single row."""
    max_cycle_times = (
        _get_facts_with_author(star)
        .groupBy(*_REPOSITORY_KEY)
        .agg(F.max("cycle_time_hours").alias("hours"))
    )
    max_cap = F.coalesce(
        F.nullifzero(F.max("hours")), F.lit(float(FALLBACK_MAX_CAP_HOURS))
    )
    return star.registered(max_cycle_times).agg(
        F.lit(float(MIN_CAP_HOURS)).alias("min_cap_hours"),
        max_cap.alias("max_cap_hours"),
        F.least(max_cap, F.lit(float(DEFAULT_CAP_HOURS))).alias("default_cap_hours"),
    )


def create_all_repositories_view(
    spark: SparkSession, cap_hours: float = DEFAULT_CAP_HOURS
) -> DataFrame:
    """Create a single-row views table that selects every repository."""
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias("view_id"),
        F.lit(None).cast("array<string>").alias("repos"),
        F.lit(float(cap_hours)).alias("cap_hours"),
    )


def join_views(df: DataFrame, views: DataFrame) -> DataFrame:
    """Join each row to every view that selects its repository, adding ``view_id`` and ``cap_hours``.

    A view is keyed by the repository names it lists, or by a null scope if it selects all of them. Each
    row is keyed by both its repository name and the null scope, which makes this an equi-join. The view
    scopes are broadcast after a size check, so the null scope does not shuffle all rows to one task.
    """
    null_scope = F.lit(None).cast("string")
    scopes = F.coalesce(F.array_distinct(F.array_compact("repos")), F.array(null_scope))
    view_scopes = views.select(
        "view_id",
        F.coalesce("cap_hours", F.lit(float(DEFAULT_CAP_HOURS))).alias("cap_hours"),
        F.explode(scopes).alias("scope"),
    )
    scoped_rows = df.withColumn(
        "scope", F.explode(F.array("repository_name", null_scope))
    )
    return lookup(scoped_rows, broadcast_if_small(view_scopes), ["scope"]).drop("scope")


def kpi_summary(star: StarSchema, views: DataFrame) -> DataFrame:
    """Compute volume, merge rate and capped median cycle time per view, with zeros for empty views."""
    weighted = star.with_login_weight(star.fact_pull_requests)
    group_cols = [*_REPOSITORY_KEY, "is_merged", "cycle_time_hours"]
    histogram = join_views(
        star.registered_sums(weighted, group_cols, F.col("logins"), "prs"), views
    )
    hours_within_cap = F.when(
        _is_merged_within_cap(F.col("cap_hours")), F.col("cycle_time_hours")
    )
    stats = cycle_time_stats(
        histogram.withColumn("cycle_time_hours", hours_within_cap),
        ["view_id"],
        weight="prs",
    )
    kpis = stats.select(
        "view_id",
        "total_prs",
        "merged_prs",
        percentage(F.col("merged_prs"), F.col("total_prs")).alias("merge_rate_pct"),
        ticks_to_hours("p50").alias("median_cycle_hours"),
    )
    return views.select("view_id").join(kpis, "view_id", "left").fillna(0)


def _compute_top_k_share(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Compute the merge share of the top ``k`` logins per ``key``. Null logins count only toward the total."""
    logins = counts.withColumn("is_named", F.col("author_username").isNotNull())
    top_k_merges = F.sum(F.when(F.col("is_named"), top_k_amount(k)))
    share = percentage(top_k_merges, F.sum(F.col("amount") * F.col("members")))
    return (
        group_by_amount(logins, [key, "is_named"], "merges")
        .groupBy(key)
        .agg(share.alias("top_share_pct"))
    )


def top_contributor_share(star: StarSchema, views: DataFrame, k: int = 3) -> DataFrame:
    """Compute the top ``k`` logins' combined share of each view's capped merges."""
    capped = join_views(_get_facts_with_author(star), views).filter(
        _is_merged_within_cap(F.col("cap_hours"))
    )
    author_counts = star.registered_sums(
        capped, ["view_id", "author_id"], F.lit(1), "merges"
    )
    shares = _compute_top_k_share(
        star.sum_by_login(author_counts, ["view_id"], "merges"), "view_id", k
    )
    return views.select("view_id").join(shares, "view_id", "left").fillna(0)


def headline_figures(
    star: StarSchema, cap_hours: float = DEFAULT_CAP_HOURS
) -> DataFrame:
    """Return the dashboard's four headline KPIs over all of ``star`` as a single row."""
    view = create_all_repositories_view(star.fact_pull_requests.sparkSession, cap_hours)
    return (
        kpi_summary(star, view)
        .join(top_contributor_share(star, view), "view_id")
        .select("total_prs", "merge_rate_pct", "median_cycle_hours", "top_share_pct")
    )


def audit_records(star: StarSchema, views: DataFrame) -> DataFrame:
    """Return each view's underlying records, including unmerged and over-cap pull requests."""
    return join_views(pr_detail(star), views).select(
        "view_id",
        "pr_number",
        "repository_name",
        "author_username",
        "pr_state",
        "created_at",
        "merged_at",
        "cycle_time_hours",
    )


def cycle_time_points(star: StarSchema, views: DataFrame) -> DataFrame:
    """Return the data points for each view's box plot: its merges at or below the cap."""
    return (
        join_views(pr_detail(star), views)
        .filter(_is_merged_within_cap(F.col("cap_hours")))
        .select(
            "view_id",
            "repository_name",
            "pr_number",
            "author_username",
            "cycle_time_hours",
        )
    )


def cycle_time_box(star: StarSchema, cap_hours: float = DEFAULT_CAP_HOURS) -> DataFrame:
    """Compute box plot statistics for each repository's capped cycle times.

    Whiskers end at the furthest values within 1.5 interquartile ranges of the quartiles.
    """
    capped = star.with_login_weight(
        star.fact_pull_requests.filter(_is_merged_within_cap(cap_hours))
    )
    repository_window = Window.partitionBy(*_REPOSITORY_KEY)
    quartiles = {"q1": 25, "median": 50, "q3": 75}
    histogram = quantiles.with_ranks(
        quantiles.build_histogram(capped, _REPOSITORY_KEY, "logins"), _REPOSITORY_KEY
    ).withColumns(
        {
            name: quantiles.percentile_ticks(p).over(repository_window)
            for name, p in quartiles.items()
        }
    )
    is_inlier = quantiles.cycle_time_ticks().between(
        *quantiles.tukey_fences("q1", "q3")
    )
    box_stats = histogram.groupBy(*_REPOSITORY_KEY).agg(
        F.sum("prs").alias("n"),
        F.min(F.when(is_inlier, F.col("cycle_time_hours"))).alias("lower_whisker"),
        *(F.max(ticks_to_hours(name)).alias(name) for name in quartiles),
        F.max(F.when(is_inlier, F.col("cycle_time_hours"))).alias("upper_whisker"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("prs"))).alias("outliers"),
    )
    return star.registered(box_stats)


def _count_capped_merges_by_login(star: StarSchema, cap_hours: float) -> DataFrame:
    capped = star.fact_pull_requests.filter(_is_merged_within_cap(cap_hours))
    counts = star.count_by_login(capped, _REPOSITORY_KEY, "merges")
    return counts.filter(F.col("author_username").isNotNull())


def pareto_curve(star: StarSchema, cap_hours: float = DEFAULT_CAP_HOURS) -> DataFrame:
    """Rank each repository's logins by capped merge count and add the cumulative share."""
    ranked = with_running_totals(
        star.registered(_count_capped_merges_by_login(star, cap_hours)),
        _REPOSITORY_KEY,
        [F.desc("merges"), "author_username"],
        author_rank=F.lit(1),
        cumulative=F.col("merges"),
    )
    return ranked.select(
        "repository_name",
        "author_username",
        "merges",
        percentage(F.col("cumulative"), F.col("cumulative_total")).alias(
            "cumulative_pct"
        ),
        "author_rank",
    )


def pareto_threshold(
    star: StarSchema, cap_hours: float = DEFAULT_CAP_HOURS, percent: int = 80
) -> DataFrame:
    """Return the minimum number of logins that account for ``percent`` of each repository's capped merges."""
    histogram = group_by_amount(
        _count_capped_merges_by_login(star, cap_hours), _REPOSITORY_KEY, "merges"
    )
    min_authors = min_members_for_share(percent).alias("authors_to_threshold")
    return star.registered(histogram.groupBy(*_REPOSITORY_KEY).agg(min_authors))


def weekday_intake(star: StarSchema) -> DataFrame:
    """Count detail rows per repository and weekday of creation, ordered from Sunday."""
    dated_facts = star.fact_pull_requests.filter(F.col("created_at").isNotNull())
    weekday = weekday_index(F.col("created_at")).cast("long").alias("dow_index")
    row_weight = F.when(F.col("pr_id").isNotNull(), F.col("logins")).otherwise(0)
    counts = (
        star.with_login_weight(dated_facts)
        .groupBy(*_REPOSITORY_KEY, weekday)
        .agg(F.sum(row_weight).alias("opened"))
    )
    day_name = weekday_name(F.col("dow_index")).alias("day_created")
    return (
        star.registered(counts)
        .select("repository_name", day_name, "dow_index", "opened")
        .orderBy("dow_index", "repository_name")
    )


def cap_sensitivity(
    star: StarSchema, max_cap_hours: int = DEFAULT_CAP_HOURS, k: int = 3
) -> DataFrame:
    """Compute the cap-dependent metrics for every cap filter value up to ``max_cap_hours``.

    Merges are pre-aggregated into a histogram and per-login counts. Only those aggregates are
    replicated for each cap, and they are partially aggregated again before the next shuffle.
    """
    caps = list(range(MIN_CAP_HOURS, max_cap_hours + 1, CAP_STEP_HOURS))
    capped = _get_facts_with_author(star).filter(_is_merged_within_cap(max_cap_hours))

    weighted = star.with_login_weight(capped)
    histogram = star.registered_sums(
        weighted, ["is_merged", "cycle_time_hours"], F.col("logins"), "prs"
    )
    cap_histograms = histogram.withColumn("cap_hours", F.explode(F.lit(caps))).filter(
        _is_merged_within_cap(F.col("cap_hours"))
    )
    medians = cycle_time_stats(cap_histograms, ["cap_hours"], weight="prs").select(
        "cap_hours",
        F.col("total_prs").alias("capped_prs"),
        ticks_to_hours("p50").alias("median_cycle_hours"),
    )

    first_step = F.ceil((F.col("cycle_time_hours") - MIN_CAP_HOURS) / CAP_STEP_HOURS)
    binned = capped.withColumn("step", F.greatest(first_step, F.lit(0)))
    counts_by_step = star.registered_sums(
        binned, ["author_id", "step"], F.lit(1), "count"
    )
    counts_per_cap = (
        F.sum(F.when(F.col("step") <= step, F.col("count")))
        for step in range(len(caps))
    )
    merge_counts = (
        star.under_each_login(counts_by_step)
        .groupBy("author_username")
        .agg(F.map_from_arrays(F.lit(caps), F.array(*counts_per_cap)).alias("per_cap"))
        .select("author_username", F.explode("per_cap").alias("cap_hours", "merges"))
        .filter(F.col("merges") > 0)
    )

    all_caps = create_all_repositories_view(capped.sparkSession).select(
        F.explode(F.lit(caps)).alias("cap_hours")
    )
    return (
        all_caps.join(medians, "cap_hours", "left")
        .join(_compute_top_k_share(merge_counts, "cap_hours", k), "cap_hours", "left")
        .fillna(0)
    )
