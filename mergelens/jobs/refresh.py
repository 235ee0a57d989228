"""End-to-end refresh pipeline, from API responses to reports."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.jobs.extract import extract_and_land, land_latest
from mergelens.jobs.marts import build_star_schema, export_marts, run_reports
from mergelens.jobs.stage import stage_changed_snapshots, stage_landed
from mergelens.operators import paging
from mergelens.session import checkpoint
from mergelens.sources.landing import LandingZone
from mergelens.sources.tables import Table

STAGES = ("extract", "stage", "model", "export", "report")

log = logging.getLogger(__name__)


def full_refresh(
    responses: DataFrame | None,
    registry: DataFrame,
    landing_dir: str,
    warehouse_dir: str,
    export_dir: str,
    max_pages: int | None = 2,
    start_at: str = "extract",
) -> dict[str, DataFrame]:
    """Run the extract, stage, model, export and report stages. ``max_pages=None`` disables the page limit.

    Each stage reads only the previous stage's stored output, and writes a summary to the warehouse on
    completion. To resume an interrupted refresh, set ``start_at`` to the first incomplete stage; only
    the extract stage needs ``responses``. Returns the three reports, the failed requests and all stage
    summaries, including those of stages before ``start_at``.
    """
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {', '.join(STAGES)}")
    spark = registry.sparkSession
    stages_to_run = STAGES[STAGES.index(start_at) :]
    log.info("Refreshing %s: %s", warehouse_dir, ", ".join(stages_to_run))

    stage_jobs = {
        "extract": (
            "saved_records",
            partial(extract_and_land, responses, registry, landing_dir, max_pages),
        ),
        "stage": (
            "staging_summary",
            partial(stage_landed, spark, landing_dir, warehouse_dir),
        ),
        "model": (
            "mart_row_counts",
            partial(build_star_schema, registry, warehouse_dir),
        ),
        "export": (
            "export_sizes",
            partial(export_marts, spark, warehouse_dir, export_dir),
        ),
    }
    results = {}
    for stage, (table_name, run_stage) in stage_jobs.items():
        summary_table = Table(spark, warehouse_dir, table_name)
        if stage in stages_to_run:
            results[table_name] = summary_table.replace(run_stage())
        elif summary_table.exists():
            results[table_name] = summary_table.read()
    if (failures := LandingZone(spark, landing_dir).failed_requests).exists():
        results["failed_requests"] = failures.read()
    return results | run_reports(spark, warehouse_dir)


def refresh_keep_last_good(
    responses: DataFrame,
    registry: DataFrame,
    landing_dir: str,
    warehouse_dir: str,
    max_pages: int | None = None,
) -> DataFrame:
    """Refresh snapshots and staging rows only for repositories whose fetch succeeded.

    Accepts one or more runs, including out-of-order and replayed runs: a snapshot is never replaced
    by an older run. Every fetch is recorded in the ``fetch_log`` table; see ``failed_fetches``. Returns
    ``snapshot_freshness``.
    """
    spark = registry.sparkSession
    pages = paging.classify_responses(responses, max_pages)
    fetches = checkpoint(paging.get_fresh_fetches(pages, registry, max_pages))
    _fetch_log_table(spark, warehouse_dir).upsert(fetches.drop("first_page"))
    land_latest(responses, pages, fetches, landing_dir, only_if_succeeded=True)
    stage_changed_snapshots(spark, landing_dir, warehouse_dir)
    return snapshot_freshness(spark, landing_dir, warehouse_dir)


def _fetch_log_table(spark: SparkSession, warehouse_dir: str) -> Table:
    return Table(spark, warehouse_dir, "fetch_log", key=["repository_name", "run_no"])


def failed_fetches(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the logged fetches that had no readable first page, with the failure reason."""
    return (
        _fetch_log_table(spark, warehouse_dir)
        .read()
        .filter(~paging.is_successful_fetch())
    )


def snapshot_freshness(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Return each fetched repository's snapshot run and whether a later fetch failed."""
    attempts = _fetch_log_table(spark, warehouse_dir).read()
    return (
        attempts.groupBy("repository_name")
        .agg(F.max("run_no").alias("last_run"))
        .join(LandingZone(spark, landing_dir).snapshots(), "repository_name", "left")
        .select(
            "repository_name",
            F.col("run_no").alias("snapshot_run"),
            (~F.col("run_no").eqNullSafe(F.col("last_run"))).alias("is_stale"),
            F.zeroifnull("records").alias("total_prs"),
        )
    )
