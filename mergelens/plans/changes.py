"""Queries for pull request deduplication, upserts and state history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.jobs import incremental
from mergelens.operators import versions
from mergelens.operators.joins import lookup
from mergelens.plans.common import (
    FLAT_CTE,
    IS_REGISTERED_SQL,
    LATEST_CTES,
    PERCENTILE_REPORT_COLUMNS_SQL,
    POLLED_CTE,
    read_raw,
    read_registry,
)
from mergelens.plans.ingestion import FILES_CTES, PAYLOAD_COLUMNS_SQL
from mergelens.schemas import FACT_COLUMNS
from mergelens.session import new_scratch_dir
from mergelens.sources.inputs import read_input
from mergelens.sources.tables import Table

ALL_VERSIONS_CTES = (
    f"{FLAT_CTE}, {POLLED_CTE}, seen AS (FROM flat UNION ALL BY NAME FROM polled)"
)

_UPSERTED_CTES = f"""{LATEST_CTES}, {POLLED_CTE},
winners AS (
    FROM (FROM latest UNION ALL BY NAME FROM polled)
    QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY updated_at DESC, record_id DESC NULLS LAST) = 1
)"""


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "pr_updates")


def deduplicate_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each pull request, removing duplicates caused by pagination."""
    return versions.deduplicate_pull_requests(read_raw(spark, data_dir))


LATEST_VERSIONS_SQL = f"""
WITH {LATEST_CTES}
SELECT pr_id, pr_number, repository_name, pr_state, pr_title, author_id, author_username,
    created_at, updated_at, closed_at, merged_at, copies
FROM latest
"""


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fact table, upsert the polled versions and return the result."""
    registry_df = read_registry(spark, data_dir)
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    incremental.seed_fact(read_raw(spark, data_dir), registry_df, warehouse_dir)
    return incremental.upsert_fact(
        _read_updates(spark, data_dir), registry_df, warehouse_dir
    ).drop("record_id")


UPSERTED_FACT_SQL = f"""
WITH {_UPSERTED_CTES}
SELECT {", ".join(FACT_COLUMNS)},
    CASE WHEN pr_id NOT IN (SELECT pr_id FROM flat) THEN 'inserted'
        WHEN record_id IS NOT NULL THEN 'updated' ELSE 'kept'
    END AS change_kind
FROM winners LEFT JOIN repo_registry USING (repository_name)
"""


def dim_authors_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the author dimension, upsert new authors and logins and return the result."""
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    incremental.seed_authors(read_raw(spark, data_dir), warehouse_dir)
    return incremental.upsert_authors(_read_updates(spark, data_dir), warehouse_dir)


UPSERTED_AUTHORS_SQL = f"""
WITH {ALL_VERSIONS_CTES}
SELECT author_id, author_username, min(created_at) AS first_seen_at,
    bool_and(record_id IS NOT NULL) AS is_new
FROM seen WHERE author_id IS NOT NULL GROUP BY ALL
"""


def dim_repositories_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the repository dimension, upsert new repositories and return the result."""
    registry_df = read_registry(spark, data_dir)
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    incremental.seed_repositories(read_raw(spark, data_dir), registry_df, warehouse_dir)
    return incremental.upsert_repositories(
        _read_updates(spark, data_dir), registry_df, warehouse_dir
    )


UPSERTED_REPOSITORIES_SQL = f"""
WITH {ALL_VERSIONS_CTES}
SELECT repository_id, repository_name, full_name, min(created_at) AS tracked_since,
    bool_and(record_id IS NOT NULL) AS is_new
FROM seen LEFT JOIN repo_registry USING (repository_name) GROUP BY ALL
"""


def apply_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the stored star schema after registry changes and return each repository with its fact row count."""
    raw_df = read_raw(spark, data_dir)
    registry_df = read_registry(spark, data_dir)
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    incremental.seed_repositories(raw_df, registry_df, warehouse_dir)
    incremental.seed_fact(raw_df, registry_df, warehouse_dir)
    current_registry_df = versions.current_registry(
        registry_df, read_input(spark, data_dir, "registry_changes")
    )
    incremental.sync_repository_keys(current_registry_df, warehouse_dir)

    dim_df, fact_df = (
        Table(spark, warehouse_dir, name).read()
        for name in ("dim_repositories", "fact_pull_requests")
    )
    keys = ["repository_id", "repository_name"]
    return lookup(
        dim_df.select(*keys, "full_name"),
        fact_df.groupBy(keys).agg(F.count("*").alias("total_prs")),
        keys,
    )


REKEYED_REPOSITORIES_SQL = f"""
WITH {LATEST_CTES},
entries AS (
    FROM (FROM registry_changes UNION ALL BY NAME FROM repo_registry)
    QUALIFY row_number() OVER (PARTITION BY repository_name ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT repository_id, repository_name, full_name, count(*) AS total_prs
FROM latest LEFT JOIN entries USING (repository_name) GROUP BY ALL
"""


def reconcile_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the incrementally loaded fact table against the snapshot files to find changes missed by polling."""
    registry_df = read_registry(spark, data_dir)
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    incremental.seed_fact(read_raw(spark, data_dir), registry_df, warehouse_dir)
    incremental.upsert_fact(_read_updates(spark, data_dir), registry_df, warehouse_dir)
    return incremental.audit_fact(
        read_input(spark, data_dir, "raw_snapshots"), warehouse_dir
    )["findings"]


_DIFFERS_SQL = " OR ".join(
    f"coalesce(landed.{name}, fact.{name}) IS DISTINCT FROM fact.{name}"
    for name in (
        "pr_number",
        "pr_state",
        "pr_title",
        "author_id",
        "created_at",
        "closed_at",
        "merged_at",
    )
)

FACT_FINDINGS_SQL = f"""
WITH {_UPSERTED_CTES}, {FILES_CTES},
landed AS (
    SELECT *, author_user_id AS author_id FROM (SELECT repository_name, slot, {PAYLOAD_COLUMNS_SQL} FROM file_objects)
    WHERE pr_id IS NOT NULL AND repository_name NOT IN (SELECT repository_name FROM bad_objects)
    QUALIFY slot = max(slot) OVER (PARTITION BY repository_name, pr_id)
),
spans AS (
    SELECT repository_name, saved_at, min(created_at) AS oldest
    FROM landed JOIN raw_snapshots USING (repository_name) GROUP BY ALL
)
SELECT repository_name, pr_id,
    CASE WHEN fact.pr_id IS NULL THEN 'missing'
        WHEN landed.pr_id IS NULL AND fact.created_at > oldest AND fact.created_at <= saved_at THEN 'extra'
        WHEN landed.updated_at > fact.updated_at THEN 'stale'
        WHEN landed.updated_at = fact.updated_at AND ({_DIFFERS_SQL}) THEN 'conflict'
    END AS finding,
    fact.updated_at AS fact_updated_at, landed.updated_at AS snapshot_updated_at
FROM winners fact FULL JOIN landed USING (repository_name, pr_id) JOIN spans USING (repository_name)
WHERE finding IS NOT NULL
"""


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the cycle time report, then recompute only the repositories affected by updates."""
    raw_df = read_raw(spark, data_dir)
    updates_df = _read_updates(spark, data_dir)
    registry_df = read_registry(spark, data_dir)
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    incremental.seed_fact(raw_df, registry_df, warehouse_dir)
    incremental.seed_cycle_time_report(raw_df, registry_df, warehouse_dir)
    incremental.upsert_fact(updates_df, registry_df, warehouse_dir)
    return incremental.refresh_cycle_time_report(updates_df, registry_df, warehouse_dir)


REFRESHED_PERCENTILES_SQL = f"""
WITH {_UPSERTED_CTES},
touched AS (
    SELECT repository_name FROM polled
    UNION SELECT repository_name FROM flat WHERE pr_id IN (SELECT pr_id FROM polled)
)
SELECT repository_name, {PERCENTILE_REPORT_COLUMNS_SQL}, repository_name IN (FROM touched) AS refreshed
FROM winners WHERE is_merged AND {IS_REGISTERED_SQL} GROUP BY repository_name
"""


def pr_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's open, closed and merged intervals, derived from the polled versions."""
    return versions.pr_state_history(_read_updates(spark, data_dir))


PR_STATE_HISTORY_SQL = """
WITH statuses AS (
    SELECT id AS pr_id, updated_at,
        arg_max(CASE WHEN merged_at IS NULL THEN state ELSE 'merged' END, record_id) AS pr_status
    FROM pr_updates GROUP BY id, updated_at
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY updated_at)
        - row_number() OVER (PARTITION BY pr_id, pr_status ORDER BY updated_at) AS island
    FROM statuses
)
SELECT pr_id, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY pr_id ORDER BY min(updated_at)) AS valid_to,
    pr_status, count(*) AS versions
FROM islands GROUP BY pr_id, pr_status, island
"""
