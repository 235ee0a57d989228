"""Convert successive fetches into ``pr_updates``, the change feed consumed by the upsert and streaming jobs.

::

    pr_updates.parquet/    the change feed, as plain append-only Parquet
    change_log/            the same versions, with their run number and change type
    last_seen/             the latest observed version of each pull request
    last_record_id/        the highest record id assigned so far

The write order is change log, feed, then last seen, and each write is idempotent. The same responses
can therefore be replayed after an interruption, or at any later time, without losing or duplicating versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators import paging, staging
from mergelens.operators.joins import build_key_range_filter
from mergelens.operators.versions import (
    COMPARED_FIELDS,
    changed_versions,
    max_row_per_key,
)
from mergelens.session import checkpoint, materialize_as_parquet
from mergelens.sources.folders import Folder
from mergelens.sources.inputs import conform_to_schema, read_input
from mergelens.sources.tables import Table

_PR_KEY = ["id", "repository_name"]
_OBSERVATION_KEY = [*_PR_KEY, "run_no"]


def _extract_observations(responses: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the last accepted record per id in each fetch. A missing author becomes a struct of null fields."""
    records = staging.with_all_fields(
        paging.explode_page_objects(paging.get_fetched_pages(responses, fetches))
    )
    author = F.struct(
        *(F.col("user")[field].alias(field) for field in ("id", "login", "type"))
    )
    accepted = records.filter(staging.is_accepted()).withColumn("user", author)
    deduplicated = max_row_per_key(
        accepted, _OBSERVATION_KEY, ["page", "slot", "fetched_at", *COMPARED_FIELDS]
    )
    return materialize_as_parquet(deduplicated.drop("page", "slot"), "sightings")


def _log_changes(changes: DataFrame, change_log: Table, id_counter: Table) -> DataFrame:
    """Log new changes with a ``record_id`` that increases in run order, and return the log rows for all ``changes``."""
    new_changes = changes.join(
        change_log.rows_of(changes, like=changes), _OBSERVATION_KEY, "left_anti"
    )
    last_id = id_counter.read().first()[0] if id_counter.exists() else 0
    next_id = last_id + 1 + F.monotonically_increasing_id()
    changes_with_ids = materialize_as_parquet(
        new_changes.orderBy("run_no", "id").withColumn("record_id", next_id), "numbered"
    )
    id_counter.replace(
        changes_with_ids.agg(
            F.coalesce(F.max("record_id"), F.lit(last_id)).alias("record_id")
        )
    )
    change_log.upsert(changes_with_ids)
    return materialize_as_parquet(
        change_log.rows_of(changes, like=changes_with_ids), "logged"
    )


def _append_to_feed(logged_changes: DataFrame, feed_dir: str) -> None:
    spark = logged_changes.sparkSession
    if Folder(spark, feed_dir).has("pr_updates.parquet"):
        existing_updates = read_input(spark, feed_dir, "pr_updates").filter(
            build_key_range_filter(logged_changes, "record_id")
        )
        logged_changes = logged_changes.join(existing_updates, "record_id", "left_anti")
    conform_to_schema(logged_changes, "pr_updates").write.mode("append").parquet(
        f"{feed_dir}/pr_updates.parquet"
    )


def extend_feed(
    responses: DataFrame,
    registry: DataFrame,
    feed_dir: str,
    max_pages: int | None = None,
) -> dict[str, DataFrame]:
    """Append new and changed pull requests from one or more runs, and return ``change_log`` and ``failed_requests``.

    Fetches may be partial, so a pull request missing from a fetch is not treated as a change. Observations
    are ignored unless their run is later than the last run recorded for that pull request by an earlier call.
    """
    spark = registry.sparkSession
    pages = paging.classify_responses(responses, max_pages)
    failed_requests = Table(
        spark, feed_dir, "failed_requests", ["repository_name", "run_no"]
    )
    last_seen = Table(spark, feed_dir, "last_seen", _PR_KEY, order=["id"])
    change_log = Table(
        spark, feed_dir, "change_log", _OBSERVATION_KEY, order=["run_no", "id"]
    )

    fetches = checkpoint(paging.get_fresh_fetches(pages, registry, max_pages))
    failed_requests.upsert(paging.failed_requests(pages, fetches), replacing=fetches)
    observations = _extract_observations(responses, fetches)
    previous_versions = checkpoint(last_seen.rows_of(observations, like=observations))
    last_seen_runs = previous_versions.select(
        *_PR_KEY, F.col("run_no").alias("known_until")
    )
    is_newer_run = F.col("known_until").isNull() | (
        F.col("run_no") > F.col("known_until")
    )
    new_observations = observations.join(last_seen_runs, _PR_KEY, "left").filter(
        is_newer_run
    )

    history = previous_versions.withColumn("known_until", F.col("run_no")).unionByName(
        new_observations
    )
    changes = materialize_as_parquet(
        changed_versions(history).filter(is_newer_run).drop("known_until"), "changes"
    )
    _append_to_feed(
        _log_changes(changes, change_log, Table(spark, feed_dir, "last_record_id")),
        feed_dir,
    )
    last_seen.upsert(
        max_row_per_key(
            new_observations, _PR_KEY, ["run_no", "fetched_at", *COMPARED_FIELDS]
        )
    )
    return {"change_log": change_log.read(), "failed_requests": failed_requests.read()}
