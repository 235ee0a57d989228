"""Streaming plans. Each runs a job until all available input is processed and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergelens.plans.common import (
    FLAT_CTE,
    POLLED_CTE,
    percentile_sql,
    read_raw,
    read_registry,
)
from mergelens.plans.ingestion import PAYLOAD_COLUMNS_SQL, RESPONSES_CTE
from mergelens.session import new_scratch_dir
from mergelens.sources.inputs import stream_input
from mergelens.sources.tables import Table
from mergelens.streaming import activity, current, responses
from mergelens.streaming.runner import await_all

_CURRENT_VERSIONS_CTES = f"""{POLLED_CTE},
newest AS (
    FROM polled QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY updated_at DESC, record_id DESC) = 1
)"""


def stream_stage_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage pull requests from the API response stream and quarantine invalid responses."""
    output_dir = new_scratch_dir(spark, "stream")
    response_stream = stream_input(spark, data_dir, "api_pages")
    await_all(
        responses.start_staging(
            response_stream, read_registry(spark, data_dir), output_dir
        ),
        responses.start_quarantine(response_stream, output_dir),
    )
    return spark.read.parquet(f"{output_dir}/{responses.STAGED_PAGES}")


STAGED_PAGES_SQL = f"""
WITH {RESPONSES_CTE},
page_objects AS (
    SELECT repository_name, run_no, page, generate_subscripts(objects, 1)::INTEGER AS position,
        unnest(objects) AS payload
    FROM responses JOIN repo_registry USING (full_name)
)
SELECT repository_name, run_no, page, position, pr_id, pr_state, author_user_id, author_username,
    created_at, merged_at, cycle_time_hours
FROM (SELECT *, {PAYLOAD_COLUMNS_SQL} FROM page_objects)
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed requests, rate-limited requests and remaining API quota by hour."""
    output_dir = new_scratch_dir(spark, "stream")
    await_all(
        responses.start_fetch_health(
            stream_input(spark, data_dir, "api_pages"), output_dir
        )
    )
    return Table(spark, output_dir, responses.FETCH_HEALTH).read()


FETCH_HEALTH_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (status IN (403, 429)) AS rate_limited,
    count(*) FILTER (status NOT IN (200, 403, 429)) AS failed, min(rate_remaining) AS min_rate_remaining
FROM (SELECT DISTINCT * FROM api_pages) GROUP BY hour_start
"""


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each pull request from the stream of polled updates."""
    output_dir = new_scratch_dir(spark, "stream")
    await_all(
        current.start_current_state(
            stream_input(spark, data_dir, "pr_updates"), output_dir
        )
    )
    return Table(spark, output_dir, current.CURRENT_STATE).read()


CURRENT_STATE_SQL = f"""
WITH {_CURRENT_VERSIONS_CTES}
SELECT pr_id, record_id, repository_name, pr_state, pr_title, author_id, updated_at, closed_at,
    merged_at, cycle_time_hours
FROM newest
"""


def stream_repository_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each repository's total and open pull request counts, merge rate and mean cycle time."""
    output_dir = new_scratch_dir(spark, "stream")
    await_all(
        current.start_repository_kpis(
            stream_input(spark, data_dir, "pr_updates"), output_dir
        )
    )
    return current.repository_kpis(
        Table(spark, output_dir, current.REPOSITORY_KPIS).read()
    )


REPOSITORY_KPIS_SQL = f"""
WITH {_CURRENT_VERSIONS_CTES}
SELECT repository_name, count(*) AS total_prs,
    count(*) FILTER (pr_state = 'open' AND NOT is_merged) AS open_prs, count(merged_at) AS merged_prs,
    merged_prs / total_prs * 100 AS merge_rate_pct,
    sum(hundredths) / merged_prs / 100 AS avg_cycle_time_hours
FROM newest GROUP BY repository_name
"""


def stream_stalled_prs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track open pull requests that have been inactive for more than 120 hours."""
    output_dir = new_scratch_dir(spark, "stream")
    await_all(
        current.start_stalled_prs(
            stream_input(spark, data_dir, "pr_updates"), output_dir
        )
    )
    return Table(spark, output_dir, current.STALLED).read()


STALLED_PULL_REQUESTS_SQL = f"""
WITH {_CURRENT_VERSIONS_CTES}
SELECT pr_id, repository_name, author_id, updated_at, updated_at + INTERVAL 120 HOUR AS stalled_since
FROM newest
WHERE pr_state = 'open' AND NOT is_merged AND stalled_since < (SELECT max(fetched_at) FROM pr_updates)
"""


def stream_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull requests opened and merged per repository and day, deduplicating repeated events."""
    output_dir = new_scratch_dir(spark, "stream")
    await_all(
        activity.start_daily_throughput(
            stream_input(spark, data_dir, "pr_updates"), output_dir
        )
    )
    return Table(spark, output_dir, activity.DAILY_THROUGHPUT).read()


DAILY_THROUGHPUT_SQL = """
SELECT repository_name, activity_date,
    count(DISTINCT id) FILTER (created_at::DATE = activity_date) AS opened,
    count(DISTINCT id) FILTER (merged_at::DATE = activity_date) AS merged
FROM (SELECT *, unnest([created_at::DATE, merged_at::DATE]) AS activity_date FROM pr_updates)
WHERE activity_date IS NOT NULL GROUP BY repository_name, activity_date
"""


def stream_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of each repository's top five authors by merge count."""
    output_dir = new_scratch_dir(spark, "stream")
    await_all(
        activity.start_leaderboard(
            stream_input(spark, data_dir, "pr_updates"), output_dir
        )
    )
    return Table(spark, output_dir, activity.LEADERBOARD).read()


LEADERBOARD_SQL = f"""
WITH {POLLED_CTE},
merges AS (
    SELECT repository_name, author_id, count(DISTINCT pr_id) AS merged_prs
    FROM polled WHERE is_merged AND author_id IS NOT NULL GROUP BY ALL
)
SELECT *, merged_prs / sum(merged_prs) OVER (PARTITION BY repository_name) * 100 AS pct_of_repo_merges,
    row_number() OVER (PARTITION BY repository_name ORDER BY merged_prs DESC, author_id) AS author_rank
FROM merges QUALIFY author_rank <= 5
"""


def stream_slow_merge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming merge whose cycle time exceeds its repository's historical p90."""
    output_dir = new_scratch_dir(spark, "stream")
    update_stream = stream_input(spark, data_dir, "pr_updates")
    await_all(
        activity.start_slow_merge_alerts(
            update_stream, read_raw(spark, data_dir), output_dir
        )
    )
    return spark.read.parquet(f"{output_dir}/{activity.SLOW_MERGE_ALERTS}")


SLOW_MERGE_ALERTS_SQL = f"""
WITH {FLAT_CTE}, {POLLED_CTE},
limits AS (
    SELECT repository_name, {percentile_sql("hundredths", 90)} AS p90 FROM flat GROUP BY repository_name
)
SELECT DISTINCT pr_id, repository_name, created_at, merged_at, cycle_time_hours, p90 / 10000 AS p90_hrs
FROM polled JOIN limits USING (repository_name) WHERE 100 * hundredths > p90
"""
