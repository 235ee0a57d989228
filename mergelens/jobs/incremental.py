"""Incrementally update the marts and the cycle-time report from polled pull request versions.

An incrementally maintained warehouse has one fact row per pull request. Each ``seed_*`` function
runs the initial load from a full fetch, and each ``upsert_*`` writes only the rows changed by a batch
of ``pr_updates``. Upserts are idempotent and independent of how updates are batched or ordered.
Every table is sorted by its key, so a batch reads only the affected key ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators import quality, reports, snapshots, star
from mergelens.operators.joins import build_semi_join_keys, lookup
from mergelens.operators.staging import flatten, stage_pull_requests, with_merge_metrics
from mergelens.operators.versions import get_current_versions, get_latest_versions
from mergelens.schemas import FACT_COLUMNS
from mergelens.session import checkpoint, materialize_as_parquet
from mergelens.sources.tables import Table

_TABLE_KEYS = {
    "fact_pull_requests": ["pr_id"],
    "dim_authors": ["author_id", "author_username"],
    "dim_repositories": ["repository_name"],
    "kept_cycle_time_percentiles": ["repository_name"],
    "pr_sightings": ["pr_id", "repository_name"],
    "merges_by_repository": ["repository_name", "pr_id"],
}

# The column that distinguishes a seeded table from the same table written by a full refresh.
_CHANGE_MARKER_COLUMNS = {
    "fact_pull_requests": "change_kind",
    "dim_authors": "is_new",
    "dim_repositories": "is_new",
}

_VERSION_COLUMNS = (
    "pr_number",
    "repository_name",
    "author_id",
    "pr_state",
    "pr_title",
    "created_at",
    "closed_at",
    "merged_at",
)


def _table(df: DataFrame, warehouse_dir: str, name: str) -> Table:
    return Table(
        df.sparkSession, warehouse_dir, name, _TABLE_KEYS[name], order=_TABLE_KEYS[name]
    )


def _require_seeded_table(df: DataFrame, warehouse_dir: str, name: str) -> Table:
    table = _table(df, warehouse_dir, name)
    if not table.exists() or _CHANGE_MARKER_COLUMNS[name] not in table.read().columns:
        raise ValueError(
            f"{table.path} is missing or was stored by a full refresh, so it cannot take updates. "
            "Run seed first; the parse command builds its input from the landing zone."
        )
    return table


def _to_fact_rows(versions: DataFrame, registry: DataFrame) -> DataFrame:
    keyed_versions = star.with_repository_key(versions, registry)
    return keyed_versions.select(*FACT_COLUMNS, "change_kind", "record_id")


def seed_fact(raw: DataFrame, registry: DataFrame, warehouse_dir: str) -> DataFrame:
    """Seed the fact table with the latest fetched version of each pull request.

    Adds two columns used by upserts: the ``record_id`` of the row's source poll, and
    ``change_kind``, which is ``kept``, ``updated`` or ``inserted`` relative to this initial load.
    """
    tracking_columns = {
        "change_kind": F.lit("kept"),
        "record_id": F.lit(None).cast("long"),
    }
    fact = _to_fact_rows(
        get_latest_versions(raw).withColumns(tracking_columns), registry
    )
    return _table(raw, warehouse_dir, "fact_pull_requests").replace(fact)


def upsert_fact(
    updates: DataFrame, registry: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Upsert polled versions into the fact table and return it.

    Keeps the entire row with the latest ``updated_at``, breaking ties by the highest ``record_id``.
    Seeded rows have a null ``record_id``, so they are replaced on a tie.
    """
    table = _require_seeded_table(updates, warehouse_dir, "fact_pull_requests")
    version = F.struct("updated_at", "record_id")
    incoming = flatten(updates)
    existing = table.read(only=incoming.select("pr_id")).select(
        "pr_id", version.alias("stored"), "change_kind"
    )
    was_seeded = F.col("change_kind").isin("kept", "updated")
    changed_rows = (
        get_current_versions(incoming, _VERSION_COLUMNS)
        .join(existing, "pr_id", "left")
        .filter(F.col("stored").isNull() | (version > F.col("stored")))
        .withColumn("change_kind", F.when(was_seeded, "updated").otherwise("inserted"))
    )
    table.upsert(_to_fact_rows(with_merge_metrics(changed_rows), registry))
    return table.read()


def _upsert_earliest(
    table: Table, incoming: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Insert new keys from ``incoming``, and update existing rows if its ``time_col`` is earlier."""
    incoming = checkpoint(incoming)
    existing = table.read(only=incoming.select(*key_cols)).select(
        *key_cols, F.col(time_col).alias("stored_time"), "is_new"
    )
    table.upsert(
        lookup(incoming, existing, key_cols, "left")
        .filter(
            F.col("stored_time").isNull() | (F.col(time_col) < F.col("stored_time"))
        )
        .select(*incoming.columns, F.coalesce("is_new", F.lit(True)).alias("is_new"))
    )
    return table.read()


def seed_authors(raw: DataFrame, warehouse_dir: str) -> DataFrame:
    """Seed the author dimension, adding ``is_new`` to flag (id, login) pairs inserted by later updates."""
    authors = star.dim_authors(stage_pull_requests(raw)).withColumn(
        "is_new", F.lit(False)
    )
    return _table(raw, warehouse_dir, "dim_authors").replace(authors)


def upsert_authors(updates: DataFrame, warehouse_dir: str) -> DataFrame:
    """Upsert (id, login) pairs into the author dimension and return it."""
    table = _require_seeded_table(updates, warehouse_dir, "dim_authors")
    incoming = star.dim_authors(stage_pull_requests(updates))
    return _upsert_earliest(
        table, incoming, _TABLE_KEYS["dim_authors"], "first_seen_at"
    )


def seed_repositories(
    raw: DataFrame, registry: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Seed the repository dimension, adding ``is_new`` to flag repositories inserted by later updates."""
    repositories = star.dim_repositories(stage_pull_requests(raw), registry).withColumn(
        "is_new", F.lit(False)
    )
    return _table(raw, warehouse_dir, "dim_repositories").replace(repositories)


def sync_repository_keys(registry: DataFrame, warehouse_dir: str) -> None:
    """Update the keys of stored repositories whose registry entry was added, changed or removed.

    Also updates their fact and report rows, if those tables exist. The dimension is written last
    because a rerun uses it to detect pending changes after an interruption.
    """
    dimension = _require_seeded_table(registry, warehouse_dir, "dim_repositories")
    registry_cols = ["repository_id", "full_name"]
    existing = (
        dimension.read()
        .withColumn("stored", F.struct(*registry_cols))
        .drop(*registry_cols)
    )
    joined = existing.join(registry, "repository_name", "left")
    changed_repos = checkpoint(
        joined.filter(F.col("stored") != F.struct(*registry_cols)).drop("stored")
    )
    if changed_repos.isEmpty():
        return
    repo_names = changed_repos.select("repository_name")
    if (fact := _table(registry, warehouse_dir, "fact_pull_requests")).exists():
        affected_facts = lookup(
            fact.read(),
            build_semi_join_keys(repo_names),
            ["repository_name"],
            "left_semi",
        )
        fact.upsert(_to_fact_rows(affected_facts.drop("repository_id"), changed_repos))
    if _table(registry, warehouse_dir, "merges_by_repository").exists():
        _recompute_report(repo_names, registry, warehouse_dir)
    dimension.upsert(changed_repos)


def upsert_repositories(
    updates: DataFrame, registry: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Run ``sync_repository_keys``, then upsert repositories into the dimension and return it."""
    sync_repository_keys(registry, warehouse_dir)
    table = _table(updates, warehouse_dir, "dim_repositories")
    incoming = star.dim_repositories(stage_pull_requests(updates), registry)
    return _upsert_earliest(
        table, incoming, _TABLE_KEYS["dim_repositories"], "tracked_since"
    )


def _distinct_pr_repositories(df: DataFrame) -> DataFrame:
    return flatten(df).select(*_TABLE_KEYS["pr_sightings"]).distinct()


def _select_merged_prs(fact: DataFrame) -> DataFrame:
    return fact.filter("is_merged").select(
        *_TABLE_KEYS["merges_by_repository"], "is_merged", "cycle_time_hours"
    )


def seed_cycle_time_report(
    raw: DataFrame, registry: DataFrame, warehouse_dir: str
) -> DataFrame:
    """After ``seed_fact``, seed the PR-to-repository mapping, merged PR table and cycle-time report."""
    _table(raw, warehouse_dir, "pr_sightings").replace(_distinct_pr_repositories(raw))
    fact = _table(raw, warehouse_dir, "fact_pull_requests").read()
    merged_prs = _table(raw, warehouse_dir, "merges_by_repository").replace(
        _select_merged_prs(fact)
    )
    report = reports.cycle_time_percentiles(merged_prs, registry).withColumn(
        "refreshed", F.lit(False)
    )
    return _table(raw, warehouse_dir, "kept_cycle_time_percentiles").replace(report)


def _recompute_report(
    repo_names: DataFrame, registry: DataFrame, warehouse_dir: str
) -> DataFrame:
    merged_prs = _table(repo_names, warehouse_dir, "merges_by_repository").read(
        only=repo_names
    )
    report = _table(repo_names, warehouse_dir, "kept_cycle_time_percentiles")
    percentiles = reports.cycle_time_percentiles(merged_prs, registry)
    report.upsert(
        percentiles.withColumn("refreshed", F.lit(True)), replacing=repo_names
    )
    return report.read()


def refresh_cycle_time_report(
    updates: DataFrame, registry: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Recompute the report for the repositories affected by ``updates``. Call after ``upsert_fact``.

    A pull request's repository name can change, and the fact table keeps only the latest, so an update
    affects every name ever recorded for its id. Affected repositories with no merged PRs are removed.
    """
    pr_repositories = _table(updates, warehouse_dir, "pr_sightings")
    pr_repositories.upsert(_distinct_pr_repositories(updates))
    pr_ids = flatten(updates).select("pr_id")
    affected_keys = checkpoint(pr_repositories.read(only=pr_ids))
    current_facts = _table(updates, warehouse_dir, "fact_pull_requests").read(
        only=pr_ids
    )
    _table(updates, warehouse_dir, "merges_by_repository").upsert(
        _select_merged_prs(current_facts), replacing=affected_keys
    )
    return _recompute_report(
        affected_keys.select("repository_name").distinct(), registry, warehouse_dir
    )


def seed_warehouse(
    raw: DataFrame, registry: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Run the initial load of all tables and return the cycle-time report."""
    seed_repositories(raw, registry, warehouse_dir)
    seed_authors(raw, warehouse_dir)
    seed_fact(raw, registry, warehouse_dir)
    return seed_cycle_time_report(raw, registry, warehouse_dir)


def apply_updates(
    updates: DataFrame, registry: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Upsert a batch into all tables and return the cycle-time report.

    Dimensions are written first so that readers never see orphaned fact rows. To recover from an
    interruption, reapply the same batch.
    """
    upsert_repositories(updates, registry, warehouse_dir)
    upsert_authors(updates, warehouse_dir)
    upsert_fact(updates, registry, warehouse_dir)
    return refresh_cycle_time_report(updates, registry, warehouse_dir)


def audit_fact(files: DataFrame, warehouse_dir: str) -> dict[str, DataFrame]:
    """Reconcile the fact table with snapshot files to find changes missed by polling. Modifies neither.

    Returns ``findings`` and ``rejected_files``. The repositories of rejected files are not checked.
    """
    fact = _require_seeded_table(files, warehouse_dir, "fact_pull_requests").read()
    inspected = materialize_as_parquet(
        snapshots.inspect_files(files).drop("content"), "inspected"
    )
    return {
        "findings": quality.reconcile_fact(fact, inspected),
        "rejected_files": snapshots.rejected_files(inspected),
    }
