"""Query plans for staging, the star schema and the three standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.jobs import marts
from mergelens.jobs.stage import stage_parsed
from mergelens.operators import quality, reports, staging, star
from mergelens.plans.common import (
    DETAIL_CTES,
    FLAT_CTE,
    IS_REGISTERED_SQL,
    PERCENTILE_REPORT_COLUMNS_SQL,
    derive_marts,
    read_raw,
    read_registry,
    read_staged,
    read_star,
    rounded_percentile_sql,
)
from mergelens.schemas import FACT_COLUMNS, STAGING_COLUMNS
from mergelens.session import new_scratch_dir
from mergelens.sources.inputs import read_input
from mergelens.sources.tables import replace_tables


def stg_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw pull requests and add a merge flag and cycle time."""
    return read_staged(spark, data_dir)


STG_PULL_REQUESTS_SQL = f"""
WITH {FLAT_CTE}
SELECT {", ".join(STAGING_COLUMNS)} FROM (SELECT *, author_id AS author_user_id FROM flat)
"""


def staging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, merges and mean and median cycle time per repository to validate a load."""
    return staging.staging_summary(read_staged(spark, data_dir))


STAGING_SUMMARY_SQL = f"""
WITH {FLAT_CTE}
SELECT repository_name, count(*) AS total_prs, count(merged_at) AS merged_prs,
    round(sum(hundredths) / count(hundredths))::BIGINT / 100 AS avg_cycle_time_hours,
    {rounded_percentile_sql("hundredths", 50)} AS median_cycle_time_hours
FROM flat GROUP BY repository_name
"""


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the full extract with the polled updates, allowing for their different schemas."""
    sources = {
        name: read_input(spark, data_dir, name)
        for name in ("raw_pull_requests", "pr_updates")
    }
    return staging.union_sources(sources).select(
        "source_name",
        "repository_name",
        "id",
        "number",
        "state",
        "title",
        "body",
        F.col("user.id").alias("user_id"),
        F.col("user.login").alias("user_login"),
        "updated_at",
        "record_id",
        "fetched_at",
    )


UNION_SOURCES_SQL = """
SELECT 'raw_pull_requests' AS source_name, repository_name, id, number, state, title, body,
    "user".id AS user_id, "user".login AS user_login, updated_at,
    NULL::BIGINT AS record_id, NULL::TIMESTAMP AS fetched_at
FROM raw_pull_requests
UNION ALL
SELECT 'pr_updates', repository_name, id, number, state, title, NULL,
    "user".id, "user".login, updated_at, record_id, fetched_at
FROM pr_updates
"""


def dim_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository dimension with the key, full name and earliest pull request timestamp."""
    return star.dim_repositories(
        read_staged(spark, data_dir), read_registry(spark, data_dir)
    )


DIM_REPOSITORIES_SQL = """
SELECT repository_id, repository_name, full_name, min(created_at) AS tracked_since
FROM raw_pull_requests LEFT JOIN repo_registry USING (repository_name) GROUP BY ALL
"""


def dim_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension: one row per (ID, login) pair, with its first-seen timestamp."""
    return star.dim_authors(read_staged(spark, data_dir))


DIM_AUTHORS_SQL = """
SELECT "user".id AS author_id, "user".login AS author_username, min(created_at) AS first_seen_at
FROM raw_pull_requests WHERE "user".id IS NOT NULL GROUP BY ALL
"""


def fact_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of all fetched pull requests, with repository and author keys."""
    return star.fact_pull_requests(
        read_staged(spark, data_dir), read_registry(spark, data_dir)
    )


FACT_PULL_REQUESTS_SQL = f"""
WITH {FLAT_CTE}
SELECT {", ".join(FACT_COLUMNS)} FROM flat LEFT JOIN repo_registry USING (repository_name)
"""


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mart's row count without writing any tables."""
    return star.row_counts(derive_marts(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table, build the three marts from it and return their stored row counts."""
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    stage_parsed(read_raw(spark, data_dir), warehouse_dir)
    return marts.build_star_schema(read_registry(spark, data_dir), warehouse_dir)


MART_ROW_COUNTS_SQL = f"""
SELECT 'dim_repositories' AS table_name, count(*) AS row_count FROM ({DIM_REPOSITORIES_SQL})
UNION ALL SELECT 'dim_authors', count(*) FROM ({DIM_AUTHORS_SQL})
UNION ALL SELECT 'fact_pull_requests', count(*) FROM raw_pull_requests
"""


def _create_warehouse(spark: SparkSession, data_dir: str) -> str:
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    replace_tables(warehouse_dir, derive_marts(spark, data_dir))
    return warehouse_dir


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, export them as Snappy Parquet and return each export's row count and size."""
    return marts.export_marts(
        spark, _create_warehouse(spark, data_dir), new_scratch_dir(spark, "export")
    )


def cycle_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle time percentiles of merged pull requests per registered repository."""
    return reports.cycle_time_percentiles(
        read_staged(spark, data_dir), read_registry(spark, data_dir)
    )


CYCLE_TIME_PERCENTILES_SQL = f"""
WITH {FLAT_CTE}
SELECT repository_name, {PERCENTILE_REPORT_COLUMNS_SQL}
FROM flat WHERE is_merged AND {IS_REGISTERED_SQL} GROUP BY repository_name
"""


def author_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merges per repository and login, and include the repository total."""
    return reports.author_merge_counts(read_star(spark, data_dir))


AUTHOR_MERGE_COUNTS_SQL = f"""
WITH {DETAIL_CTES},
merges AS (SELECT *, count(*) OVER (PARTITION BY repository_name) AS total FROM detail WHERE is_merged)
SELECT repository_name, author_username, count(*) AS merged_prs, total AS repo_total_merged
FROM merges GROUP BY ALL
"""


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top five logins by merge count, with share and cumulative share."""
    return reports.top_contributors(read_star(spark, data_dir))


TOP_CONTRIBUTORS_SQL = f"""
SELECT repository_name, author_username, merged_prs,
    round(10000 * merged_prs / repo_total_merged) / 100 AS pct_of_repo_merges,
    round(10000 * sum(merged_prs) OVER places / repo_total_merged) / 100 AS cumulative_pct
FROM ({AUTHOR_MERGE_COUNTS_SQL})
WINDOW places AS (PARTITION BY repository_name ORDER BY merged_prs DESC, author_username NULLS LAST)
QUALIFY count(*) OVER places <= 5
"""


def weekday_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PR counts, merge counts and median cycle time per repository and day of week opened."""
    return reports.weekday_velocity(read_star(spark, data_dir))


WEEKDAY_VELOCITY_SQL = f"""
WITH {FLAT_CTE}
SELECT repository_name, dayname(created_at) AS day_opened, count(*) AS prs_opened,
    count(*) FILTER (is_merged) AS prs_merged,
    {rounded_percentile_sql("hundredths", 50)} AS median_cycle_hrs
FROM flat WHERE {IS_REGISTERED_SQL} GROUP BY repository_name, day_opened
"""


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, run the three reports on them and unpivot to one row per metric value."""
    report_dfs = marts.run_reports(spark, _create_warehouse(spark, data_dir))
    item_cols = {
        "top_contributors": "author_username",
        "weekday_velocity": "day_opened",
    }
    metric_dfs = {
        name: reports.unpivot_report(df, item_cols.get(name))
        for name, df in report_dfs.items()
    }
    return staging.union_sources(metric_dfs, tag="report")


REPORT_FIGURES_SQL = f"""
SELECT 'cycle_time_percentiles' AS report, repository_name, NULL::VARCHAR AS item, metric,
    metric_value::DOUBLE AS metric_value
FROM ({CYCLE_TIME_PERCENTILES_SQL}) UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (merged_prs_count, p25_hrs, p50_median_hrs, p75_hrs, p90_hrs))
UNION ALL
SELECT 'top_contributors', repository_name, author_username, metric, metric_value
FROM ({TOP_CONTRIBUTORS_SQL}) UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (merged_prs, pct_of_repo_merges, cumulative_pct))
UNION ALL
SELECT 'weekday_velocity', repository_name, day_opened, metric, metric_value
FROM ({WEEKDAY_VELOCITY_SQL}) UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (prs_opened, prs_merged, median_cycle_hrs))
"""


def mart_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per repository that the reports would drop, double-count or misinterpret."""
    return quality.mart_quality_checks(read_star(spark, data_dir))


MART_QUALITY_CHECKS_SQL = f"""
WITH {FLAT_CTE},
renamed AS (SELECT author_id FROM ({DIM_AUTHORS_SQL}) GROUP BY author_id HAVING count(*) > 1)
SELECT repository_name, {IS_REGISTERED_SQL} AS is_registered, count(*) AS total_rows,
    count(*) - count(DISTINCT pr_id) AS surplus_rows,
    count(*) FILTER (author_id IS NULL) AS no_author_rows,
    count(*) FILTER (author_id IN (FROM renamed)) AS multi_login_rows,
    count(*) FILTER (merged_at < created_at) AS merged_before_created_rows,
    count(*) FILTER (
        pr_state = 'open' AND coalesce(merged_at, closed_at) IS NOT NULL
        OR pr_state = 'closed' AND closed_at IS NULL
    ) AS state_conflict_rows
FROM flat GROUP BY repository_name
"""
