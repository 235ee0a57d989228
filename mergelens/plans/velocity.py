"""Query plans for merge velocity and backlog metrics, by repository and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergelens.operators import backlog, velocity
from mergelens.plans.common import (
    FLAT_CTE,
    IS_REGISTERED_SQL,
    LATEST_CTES,
    MEDIAN_SQL,
    percentile_hours_sql,
    percentile_sql,
    read_latest,
    read_raw,
    read_registry,
)

_NOW_SQL = "(SELECT max(updated_at) FROM raw_pull_requests)"

_INTERVALS_CTES = f"""{LATEST_CTES},
spans AS (
    SELECT *, CASE WHEN coalesce(merged_at, closed_at) < created_at THEN created_at
        ELSE coalesce(merged_at, closed_at) END AS ended_at
    FROM latest
)"""


def repository_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repositories by merge rate, cycle time and their top two authors' share of merges."""
    return velocity.repository_scorecard(
        read_latest(spark, data_dir), read_registry(spark, data_dir)
    )


REPOSITORY_SCORECARD_SQL = f"""
WITH {LATEST_CTES},
figures AS (
    SELECT repository_name, count(*) AS total_prs, count(merged_at) / count(*) * 100 AS merge_rate_pct,
        {percentile_hours_sql("hundredths", 25)} AS p25_hrs, {MEDIAN_SQL} AS median_hrs
    FROM latest WHERE {IS_REGISTERED_SQL} GROUP BY repository_name
),
reliance AS (
    SELECT repository_name, list_sum(max(merges, 2)) / sum(merges) * 100 AS top2_share_pct FROM (
        SELECT repository_name, count(*) AS merges FROM latest
        WHERE is_merged AND author_id IS NOT NULL GROUP BY repository_name, author_id
    ) GROUP BY repository_name
)
SELECT *, CASE WHEN median_hrs IS NOT NULL THEN rank() OVER (ORDER BY median_hrs NULLS LAST) END AS speed_rank
FROM figures LEFT JOIN reliance USING (repository_name)
"""


def weekend_stall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median cycle time for pull requests opened on Friday versus Monday to Thursday."""
    return velocity.weekend_stall(read_latest(spark, data_dir))


WEEKEND_STALL_SQL = f"""
WITH {LATEST_CTES},
merges AS (
    SELECT repository_name, CASE WHEN dayofweek(created_at) = 5 THEN hundredths END AS friday,
        CASE WHEN dayofweek(created_at) BETWEEN 1 AND 4 THEN hundredths END AS midweek
    FROM latest WHERE is_merged
)
SELECT repository_name, count(friday) AS friday_prs, count(midweek) AS midweek_prs,
    {percentile_hours_sql("friday", 50)} AS friday_median_hrs,
    {percentile_hours_sql("midweek", 50)} AS midweek_median_hrs,
    CASE WHEN midweek_median_hrs > 0 THEN friday_median_hrs / midweek_median_hrs END AS stall_ratio
FROM merges GROUP BY repository_name
"""


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up PR counts, distinct authors and median cycle time by repository, by owner and overall."""
    return velocity.owner_rollup(
        read_latest(spark, data_dir), read_registry(spark, data_dir)
    )


OWNER_ROLLUP_SQL = f"""
WITH {LATEST_CTES},
owned AS (
    SELECT *, split_part(full_name, '/', 1) AS owner_name
    FROM latest JOIN repo_registry USING (repository_name)
)
SELECT CASE grouping(owner_name, repository_name) WHEN 0 THEN 'repository' WHEN 1 THEN 'owner' ELSE 'all'
    END AS grain,
    owner_name, repository_name, count(*) AS total_prs, count(merged_at) AS merged_prs,
    count(DISTINCT author_id) AS authors, {MEDIAN_SQL} AS median_hrs
FROM owned GROUP BY ROLLUP (owner_name, repository_name) HAVING count(*) > 0
"""


def monthly_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PR counts, merge counts and median cycle time per repository and month opened."""
    return velocity.monthly_velocity(read_latest(spark, data_dir))


MONTHLY_VELOCITY_SQL = f"""
WITH {LATEST_CTES},
months AS (
    SELECT repository_name, date_trunc('month', created_at)::DATE AS month_start,
        count(*) AS prs_opened, count(merged_at) AS prs_merged, {MEDIAN_SQL} AS median_hrs
    FROM latest GROUP BY repository_name, month_start
)
SELECT months.*, earlier.median_hrs AS previous_median_hrs
FROM months LEFT JOIN months earlier ON earlier.repository_name = months.repository_name
    AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
"""


def rolling_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merge counts and cycle time percentiles per repository over a trailing 28-day window."""
    return velocity.rolling_cycle_time(read_latest(spark, data_dir))


ROLLING_CYCLE_TIME_SQL = f"""
WITH {LATEST_CTES},
dates AS (SELECT DISTINCT repository_name, merged_at::DATE AS merge_date FROM latest WHERE is_merged)
SELECT repository_name, merge_date, count(*) AS merges_28d, {MEDIAN_SQL} AS median_hrs,
    {percentile_hours_sql("hundredths", 90)} AS p90_hrs
FROM dates JOIN latest USING (repository_name)
WHERE merge_date - merged_at::DATE BETWEEN 0 AND 27 GROUP BY repository_name, merge_date
"""


def cycle_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged pull requests whose cycle time exceeds their repository's Q3 + 1.5 * IQR."""
    return velocity.cycle_time_outliers(read_latest(spark, data_dir))


CYCLE_TIME_OUTLIERS_SQL = f"""
WITH {LATEST_CTES},
fences AS (
    SELECT repository_name,
        5 * {percentile_sql("hundredths", 75)} - 3 * {percentile_sql("hundredths", 25)} AS doubled
    FROM latest GROUP BY repository_name
)
SELECT pr_id, repository_name, author_id, cycle_time_hours, doubled / 20000 AS fence_hours
FROM latest JOIN fences USING (repository_name) WHERE 200 * hundredths > doubled
"""


def label_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PR counts, merge counts and median cycle time per repository and label."""
    return velocity.label_velocity(read_raw(spark, data_dir))


LABEL_VELOCITY_SQL = f"""
WITH {FLAT_CTE},
named AS (SELECT *, list_distinct([label.name FOR label IN labels]) AS names FROM flat),
labelled AS (SELECT *, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS label_name FROM named)
SELECT repository_name, label_name, count(*) AS total_prs, count(merged_at) AS merged_prs,
    {MEDIAN_SQL} AS median_hrs
FROM labelled GROUP BY repository_name, label_name
"""


def newcomer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merge rate and cycle time for first-time, returning and bot authors per repository."""
    return velocity.newcomer_velocity(read_latest(spark, data_dir))


NEWCOMER_VELOCITY_SQL = f"""
WITH {LATEST_CTES},
grouped AS (
    SELECT *, CASE WHEN author_id IS NULL THEN 'unknown' WHEN author_type = 'Bot' THEN 'bot'
        WHEN row_number() OVER (PARTITION BY repository_name, author_id ORDER BY created_at, pr_id) = 1
        THEN 'first' ELSE 'returning'
    END AS author_group
    FROM latest
)
SELECT repository_name, author_group, count(*) AS total_prs,
    count(merged_at) / count(*) * 100 AS merge_rate_pct, {MEDIAN_SQL} AS median_hrs
FROM grouped GROUP BY repository_name, author_group
"""


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly backlog of open pull requests per repository."""
    return backlog.open_backlog(read_latest(spark, data_dir))


OPEN_BACKLOG_SQL = f"""
WITH {_INTERVALS_CTES},
weekly AS (
    SELECT repository_name, created_at::DATE - dayofweek(created_at)::INTEGER AS first_week,
        ended_at::DATE - dayofweek(ended_at)::INTEGER AS last_week
    FROM spans
),
weeks AS (
    SELECT repository_name, unnest(
        generate_series(min(first_week), max(coalesce(last_week, first_week)), INTERVAL 7 DAY)
    )::DATE AS week_start
    FROM weekly GROUP BY repository_name
)
SELECT repository_name, week_start, count(*) FILTER (first_week = week_start) AS opened,
    count(*) FILTER (last_week = week_start) AS ended,
    count(*) FILTER (first_week <= week_start AND coalesce(last_week > week_start, true)) AS backlog
FROM weeks JOIN weekly USING (repository_name) GROUP BY repository_name, week_start
"""


def open_pr_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each open pull request's age with its repository's historical cycle times."""
    as_of = backlog.last_activity(read_raw(spark, data_dir))
    return backlog.open_pr_aging(read_latest(spark, data_dir), as_of)


OPEN_PR_AGING_SQL = f"""
WITH {LATEST_CTES},
waiting AS (
    SELECT pr_id, repository_name, epoch_us({_NOW_SQL}) - epoch_us(created_at) AS age,
        epoch_us({_NOW_SQL}) - epoch_us(updated_at) AS idle
    FROM latest WHERE pr_state = 'open' AND NOT is_merged
),
merges AS (
    SELECT repository_name, epoch_us(merged_at) - epoch_us(created_at) AS took FROM latest WHERE is_merged
)
SELECT pr_id, repository_name, age / 1000000 / 3600 AS age_hours, idle / 1000000 / 3600 AS idle_hours,
    count(*) FILTER (took < age) / nullif(count(took), 0) * 100 AS faster_merges_pct
FROM waiting LEFT JOIN merges USING (repository_name) GROUP BY pr_id, repository_name, age, idle
"""


def merge_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of PRs merged by age in days, treating open PRs as right-censored."""
    as_of = backlog.last_activity(read_raw(spark, data_dir))
    return backlog.merge_survival(read_latest(spark, data_dir), as_of)


MERGE_SURVIVAL_SQL = f"""
WITH {LATEST_CTES},
watched AS (
    SELECT repository_name, is_merged, NOT is_merged AND closed_at IS NOT NULL AS is_rejected,
        greatest(
            (epoch_us(coalesce(merged_at, closed_at, {_NOW_SQL})) - epoch_us(created_at)) // 86400000000, 0
        ) AS waited
    FROM latest
),
ages AS (SELECT DISTINCT repository_name, waited AS age_days FROM watched WHERE is_merged OR is_rejected),
counts AS (
    SELECT repository_name, age_days, count(*) FILTER (waited >= age_days) AS at_risk,
        count(*) FILTER (waited = age_days AND is_merged) AS merged,
        count(*) FILTER (waited = age_days AND is_rejected) AS rejected
    FROM ages JOIN watched USING (repository_name) GROUP BY repository_name, age_days
),
shares AS (
    SELECT *, product(1 - (merged + rejected) / at_risk) OVER by_age AS waiting_share,
        product(1 - (merged + rejected) / at_risk)
            OVER (by_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was_waiting
    FROM counts WINDOW by_age AS (PARTITION BY repository_name ORDER BY age_days)
)
SELECT * EXCLUDE (was_waiting), sum(merged / at_risk * coalesce(was_waiting, 1))
    OVER (PARTITION BY repository_name ORDER BY age_days) AS merged_share
FROM shares
"""


def author_work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the author's other open pull requests at the time each pull request was created."""
    return backlog.author_work_in_progress(read_latest(spark, data_dir))


AUTHOR_WORK_IN_PROGRESS_SQL = f"""
WITH {_INTERVALS_CTES}
SELECT own.pr_id, author_id, own.created_at, count(*) FILTER (
    other.pr_id <> own.pr_id AND other.created_at <= own.created_at
    AND coalesce(other.ended_at > own.created_at, true)
) AS open_others
FROM spans own JOIN spans other USING (author_id) GROUP BY own.pr_id, author_id, own.created_at
"""
