"""Dashboard KPI and panel queries. View filters come from the ``dashboard_views`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergelens.jobs import panels
from mergelens.jobs.marts import read_exported_marts
from mergelens.operators import dashboard
from mergelens.plans.common import (
    DETAIL_CTES,
    MEDIAN_SQL,
    derive_marts,
    percentile_sql,
    read_star,
)
from mergelens.session import new_scratch_dir
from mergelens.sources.exports import write_export
from mergelens.sources.inputs import read_input

_CAPPED_CTES = f"{DETAIL_CTES}, capped AS (FROM detail WHERE cycle_time_hours <= 120)"

_ONE_VIEW_SQL = (
    "(SELECT 0 AS view_id, NULL::VARCHAR[] AS repos, NULL::DOUBLE AS cap_hours)"
)

_VIEW_PER_CAP_SQL = """(
    SELECT cap AS view_id, NULL::VARCHAR[] AS repos, cap AS cap_hours FROM range(12, 121, 6) caps(cap)
)"""


def _view_ctes(views_sql: str = "dashboard_views") -> str:
    """Build the CTEs for each view's ``selected`` and ``capped`` rows and its KPIs (``figures``)."""
    return f"""{DETAIL_CTES},
    selected AS (
        SELECT view_id, coalesce(cap_hours, 120) AS cap, detail.*
        FROM {views_sql} JOIN detail ON repos IS NULL OR list_contains(repos, repository_name)
    ),
    capped AS (FROM selected WHERE cycle_time_hours <= cap),
    volumes AS (
        SELECT view_id, count(*) AS total, count(merged_at) AS merged FROM selected GROUP BY view_id
    ),
    medians AS (SELECT view_id, count(*) AS shown, {MEDIAN_SQL} AS middle FROM capped GROUP BY view_id),
    leaders AS (
        SELECT view_id, list_sum(max(merges, 3)) AS led FROM (
            SELECT view_id, count(*) AS merges FROM capped
            WHERE author_username IS NOT NULL GROUP BY view_id, author_username
        ) GROUP BY view_id
    ),
    figures AS (
        SELECT view_id, coalesce(total, 0) AS total_prs, coalesce(merged, 0) AS merged_prs,
            coalesce(merged / total * 100, 0) AS merge_rate_pct, coalesce(shown, 0) AS capped_prs,
            coalesce(middle, 0) AS median_cycle_hours, coalesce(led / shown * 100, 0) AS top_share_pct
        FROM {views_sql} LEFT JOIN volumes USING (view_id) LEFT JOIN medians USING (view_id)
        LEFT JOIN leaders USING (view_id)
    )"""


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dashboard_views")


def _create_export(spark: SparkSession, data_dir: str) -> str:
    export_dir = new_scratch_dir(spark, "export")
    write_export(derive_marts(spark, data_dir), export_dir)
    return export_dir


def pr_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the star schema into the dashboard's detail table, including login and weekday."""
    return dashboard.pr_detail(read_star(spark, data_dir))


def pr_detail_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``pr_detail`` from the exported Parquet marts, for consumers without warehouse access."""
    return dashboard.pr_detail(
        read_exported_marts(spark, _create_export(spark, data_dir))
    )


PR_DETAIL_SQL = f"""
WITH {DETAIL_CTES}
SELECT pr_id, pr_number, repository_name, author_username, pr_state, created_at, merged_at, is_merged,
    cycle_time_hours, dayname(created_at) AS day_created, dayofweek(created_at) AS dow_index
FROM detail
"""


def available_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the repositories available in the dashboard filter."""
    return dashboard.available_repositories(read_star(spark, data_dir))


AVAILABLE_REPOSITORIES_SQL = (
    f"WITH {DETAIL_CTES} SELECT DISTINCT repository_name FROM detail"
)


def cycle_cap_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and default cycle-time cap."""
    return dashboard.cycle_cap_bounds(read_star(spark, data_dir))


CYCLE_CAP_BOUNDS_SQL = f"""
WITH {DETAIL_CTES}
SELECT 12::DOUBLE AS min_cap_hours, coalesce(nullif(max(cycle_time_hours), 0), 200) AS max_cap_hours,
    least(max_cap_hours, 120) AS default_cap_hours
FROM detail
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each view's pull request counts, merge rate and median cycle time within the cap."""
    return dashboard.kpi_summary(
        read_star(spark, data_dir), _read_views(spark, data_dir)
    )


KPI_SUMMARY_SQL = f"""
WITH {_view_ctes()}
SELECT view_id, total_prs, merged_prs, merge_rate_pct, median_cycle_hours FROM figures
"""


def top_contributor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three logins' share of the merges within each view's cap."""
    return dashboard.top_contributor_share(
        read_star(spark, data_dir), _read_views(spark, data_dir)
    )


TOP_CONTRIBUTOR_SHARE_SQL = (
    f"WITH {_view_ctes()} SELECT view_id, top_share_pct FROM figures"
)


def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's underlying records for auditing."""
    return dashboard.audit_records(
        read_star(spark, data_dir), _read_views(spark, data_dir)
    )


AUDIT_RECORDS_SQL = f"""
WITH {_view_ctes()}
SELECT view_id, pr_number, repository_name, author_username, pr_state, created_at, merged_at,
    cycle_time_hours
FROM selected
"""


def cycle_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merges within each view's cap as box-plot data points."""
    return dashboard.cycle_time_points(
        read_star(spark, data_dir), _read_views(spark, data_dir)
    )


CYCLE_TIME_POINTS_SQL = f"""
WITH {_view_ctes()}
SELECT view_id, repository_name, pr_number, author_username, cycle_time_hours FROM capped
"""


def cycle_time_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for each repository's cycle times within the default cap."""
    return dashboard.cycle_time_box(read_star(spark, data_dir))


CYCLE_TIME_BOX_SQL = f"""
WITH {_CAPPED_CTES},
quartiles AS (
    SELECT repository_name, {percentile_sql("hundredths", 25)} AS low,
        {percentile_sql("hundredths", 50)} AS middle, {percentile_sql("hundredths", 75)} AS high
    FROM capped GROUP BY repository_name
),
placed AS (
    SELECT *, 200 * hundredths BETWEEN 5 * low - 3 * high AND 5 * high - 3 * low AS inside
    FROM capped JOIN quartiles USING (repository_name)
)
SELECT repository_name, count(*) AS n, min(cycle_time_hours) FILTER (inside) AS lower_whisker,
    low / 10000 AS q1, middle / 10000 AS median, high / 10000 AS q3,
    max(cycle_time_hours) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
FROM placed GROUP BY repository_name, low, middle, high
"""


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each repository's logins by merges within the cap and compute their cumulative share."""
    return dashboard.pareto_curve(read_star(spark, data_dir))


_CURVE_CTES = f"""{_CAPPED_CTES},
curve AS (
    SELECT *, row_number() OVER places AS author_rank, sum(merges) OVER places AS cumulative,
        sum(merges) OVER (PARTITION BY repository_name) AS total
    FROM (
        SELECT repository_name, author_username, count(*) AS merges
        FROM capped WHERE author_username IS NOT NULL GROUP BY ALL
    )
    WINDOW places AS (PARTITION BY repository_name ORDER BY merges DESC, author_username)
)"""

PARETO_CURVE_SQL = f"""
WITH {_CURVE_CTES}
SELECT repository_name, author_username, merges, cumulative / total * 100 AS cumulative_pct, author_rank
FROM curve
"""


def pareto_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest logins that account for 80% of each repository's merges within the cap."""
    return dashboard.pareto_threshold(read_star(spark, data_dir))


PARETO_THRESHOLD_SQL = f"""
WITH {_CURVE_CTES}
SELECT repository_name, min(author_rank) AS authors_to_threshold
FROM curve WHERE 100 * cumulative >= 80 * total GROUP BY repository_name
"""


def weekday_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dashboard's pull requests by repository and the weekday they were opened."""
    return dashboard.weekday_intake(read_star(spark, data_dir))


WEEKDAY_INTAKE_SQL = f"""
SELECT repository_name, day_created, dow_index, count(*) AS opened FROM ({PR_DETAIL_SQL}) GROUP BY ALL
"""


def cap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cap-dependent KPIs for each selectable cap value up to the default."""
    return dashboard.cap_sensitivity(read_star(spark, data_dir))


CAP_SENSITIVITY_SQL = f"""
WITH {_view_ctes(_VIEW_PER_CAP_SQL)}
SELECT view_id::INTEGER AS cap_hours, capped_prs, median_cycle_hours, top_share_pct FROM figures
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts, write all panels for the default view and return the headline KPIs."""
    export_dir = _create_export(spark, data_dir)
    panels_dir = new_scratch_dir(spark, "panels")
    return panels.refresh_dashboard(spark, export_dir, panels_dir)["headline_figures"]


HEADLINE_FIGURES_SQL = f"""
WITH {_view_ctes(_ONE_VIEW_SQL)}
SELECT total_prs, merge_rate_pct, median_cycle_hours, top_share_pct FROM figures
"""
