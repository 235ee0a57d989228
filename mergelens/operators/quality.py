"""Data quality and reconciliation checks for the reporting tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators.joins import broadcast_if_small, lookup, lookup_nullable_key
from mergelens.operators.snapshots import get_accepted_pull_requests
from mergelens.operators.staging import flatten
from mergelens.operators.star import StarSchema, with_repository_key
from mergelens.operators.versions import max_row_per_key
from mergelens.session import materialize_as_parquet

_RECONCILED_COLUMNS = (
    "pr_number",
    "pr_state",
    "pr_title",
    "author_id",
    "created_at",
    "closed_at",
    "merged_at",
)


def mart_quality_checks(star: StarSchema) -> DataFrame:
    """Count the fact rows that the reports drop, double-count or misinterpret, per repository.

    Reports drop unregistered repositories and rows without an author, double-count refetched rows
    and rows from renamed authors, and accept inconsistent timestamps or states without validation.
    """
    state = F.col("pr_state")
    has_closed_at = F.col("closed_at").isNotNull()
    checks = {
        "no_author_rows": F.col("author_id").isNull(),
        "multi_login_rows": F.col("logins").isNotNull(),
        "merged_before_created_rows": F.col("merged_at") < F.col("created_at"),
        "state_conflict_rows": (
            (state == "open") & (F.col("is_merged") | has_closed_at)
        )
        | ((state == "closed") & ~has_closed_at),
    }
    counts = (
        lookup_nullable_key(
            star.fact_pull_requests,
            star.renamed_authors(),
            "author_id",
            spread_by="pr_id",
        )
        .groupBy("repository_name")
        .agg(
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count_distinct("pr_id")).alias("surplus_rows"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )
    return with_repository_key(counts, star.dim_repositories).select(
        "repository_name",
        F.col("repository_id").isNotNull().alias("is_registered"),
        "total_rows",
        "surplus_rows",
        *checks,
    )


def reconcile_fact(fact_df: DataFrame, inspected_files: DataFrame) -> DataFrame:
    """Reconcile a fact table with one row per pull request against the accepted files from ``inspect_files``.

    ``finding`` is ``missing`` if a snapshot record has no fact row, ``stale`` if the record is newer, and
    ``conflict`` if it has the same ``updated_at`` but a different non-null value. An unmatched fact row is
    ``extra`` if it was created after the file's oldest record and no later than the file's save time.
    For duplicate ids within a file, the last record is used. Repositories without records are skipped.
    """
    keys = ["repository_name", "pr_id"]
    version = F.struct("updated_at", *_RECONCILED_COLUMNS)
    valid_prs = flatten(get_accepted_pull_requests(inspected_files)).filter(
        F.col("pr_id").isNotNull()
    )
    snapshot_df = materialize_as_parquet(
        max_row_per_key(valid_prs, keys, ["slot", "updated_at", *_RECONCILED_COLUMNS]),
        "objects",
    )
    min_created_at = snapshot_df.groupBy("repository_name").agg(
        F.min("created_at").alias("oldest")
    )
    time_ranges = materialize_as_parquet(
        min_created_at.join(
            inspected_files.select("repository_name", "saved_at"), "repository_name"
        ),
        "spans",
    )

    is_covered = (F.col("created_at") > F.col("oldest")) & (
        F.col("created_at") <= F.col("saved_at")
    )
    in_scope_df = lookup(fact_df, broadcast_if_small(time_ranges), ["repository_name"])
    fact_versions = in_scope_df.select(
        *keys, version.alias("fact"), is_covered.alias("is_covered")
    )
    fact, snapshot = F.col("fact"), F.col("snapshot")
    has_mismatch = reduce(
        or_,
        (
            snapshot[name].isNotNull() & ~snapshot[name].eqNullSafe(fact[name])
            for name in _RECONCILED_COLUMNS
        ),
    )
    finding = (
        F.when(fact.isNull(), "missing")
        .when(snapshot.isNull() & F.col("is_covered"), "extra")
        .when(snapshot["updated_at"] > fact["updated_at"], "stale")
        .when((snapshot["updated_at"] == fact["updated_at"]) & has_mismatch, "conflict")
    )
    updated_at_cols = (
        F.col(side)["updated_at"].alias(f"{side}_updated_at")
        for side in ("fact", "snapshot")
    )
    joined_df = fact_versions.join(
        snapshot_df.select(*keys, version.alias("snapshot")), keys, "full"
    )
    return joined_df.select(*keys, finding.alias("finding"), *updated_at_cols).filter(
        F.col("finding").isNotNull()
    )
