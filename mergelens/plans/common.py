"""DataFrame readers and equivalent SQL fragments shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergelens.operators.staging import stage_pull_requests
from mergelens.operators.star import StarSchema
from mergelens.operators.versions import get_latest_versions
from mergelens.sources.inputs import read_input


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched pull request objects in the API's nested schema."""
    return read_input(spark, data_dir, "raw_pull_requests")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry of tracked repositories."""
    return read_input(spark, data_dir, "repo_registry")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched objects as staging rows."""
    return stage_pull_requests(read_raw(spark, data_dir))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build the star schema from the inputs without materializing it."""
    return StarSchema.ad_hoc(
        read_staged(spark, data_dir), read_registry(spark, data_dir)
    )


def derive_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the three marts with their stored schemas, keyed by table name."""
    return StarSchema.build(
        read_staged(spark, data_dir), read_registry(spark, data_dir)
    ).tables()


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest fetched version of each pull request."""
    return get_latest_versions(read_raw(spark, data_dir))


def percentile_sql(hundredths_expr: str, percent: int) -> str:
    """Return a SQL aggregate for the exact interpolated percentile, in ten-thousandths of an hour."""
    sorted_values = f"list_sort(list({hundredths_expr}), 'ASC', 'NULLS LAST')"
    position = f"({percent} * (nullif(count({hundredths_expr}), 0) - 1))"
    lower = f"{sorted_values}[{position} // 100 + 1]"
    upper = f"{sorted_values}[({position} + 99) // 100 + 1]"
    return f"({lower} * (100 - {position} % 100) + {upper} * ({position} % 100))"


def percentile_hours_sql(hundredths_expr: str, percent: int) -> str:
    """Return a SQL aggregate for the percentile in unrounded hours."""
    return f"({percentile_sql(hundredths_expr, percent)} / 10000)"


def rounded_percentile_sql(hundredths_expr: str, percent: int) -> str:
    """Return a SQL aggregate for the percentile in hours, rounded to two decimal places."""
    return f"(round({percentile_sql(hundredths_expr, percent)} / 100)::BIGINT / 100)"


HUNDREDTHS_SQL = """round(
    date_diff('second', date_trunc('second', created_at), date_trunc('second', merged_at)) / 3600 * 100
)::BIGINT"""

MEDIAN_SQL = percentile_hours_sql("hundredths", 50)

PERCENTILE_REPORT_COLUMNS_SQL = f"""
    count(*) AS merged_prs_count,
    {rounded_percentile_sql("hundredths", 25)} AS p25_hrs,
    {rounded_percentile_sql("hundredths", 50)} AS p50_median_hrs,
    {rounded_percentile_sql("hundredths", 75)} AS p75_hrs,
    {rounded_percentile_sql("hundredths", 90)} AS p90_hrs
"""

IS_REGISTERED_SQL = "repository_name IN (SELECT repository_name FROM repo_registry)"

_FLAT_COLUMNS_SQL = f"""
    id AS pr_id, number AS pr_number, repository_name, state AS pr_state, title AS pr_title,
    "user".id AS author_id, "user".login AS author_username, "user".type AS author_type,
    created_at, updated_at, closed_at, merged_at, merged_at IS NOT NULL AS is_merged,
    {HUNDREDTHS_SQL} AS hundredths, hundredths / 100 AS cycle_time_hours
"""

FLAT_CTE = f"flat AS (SELECT {_FLAT_COLUMNS_SQL}, labels FROM raw_pull_requests)"

POLLED_CTE = (
    f"polled AS (SELECT {_FLAT_COLUMNS_SQL}, record_id, fetched_at FROM pr_updates)"
)

LATEST_CTES = f"""{FLAT_CTE},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY pr_id) AS copies FROM flat
    QUALIFY row_number() OVER (
        PARTITION BY pr_id
        ORDER BY updated_at DESC, merged_at DESC NULLS LAST, closed_at DESC NULLS LAST,
            pr_state DESC, repository_name DESC, author_id DESC NULLS LAST,
            author_username DESC NULLS LAST, pr_title DESC NULLS LAST, pr_number DESC,
            created_at DESC, author_type DESC NULLS LAST
    ) = 1
)"""

DETAIL_CTES = f"""{FLAT_CTE},
detail AS (
    SELECT flat.* EXCLUDE (author_username), logins.author_username
    FROM flat JOIN (SELECT DISTINCT author_id, author_username FROM flat) logins USING (author_id)
    WHERE {IS_REGISTERED_SQL}
)"""
