"""Write API responses to the landing zone as raw snapshots.

``responses`` follows the ``api_pages`` schema and is either prerecorded or fetched by ``sources.api``. Every
job that fetches also records its ``failed_requests``.
"""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.operators import paging
from mergelens.session import checkpoint, run_concurrently
from mergelens.sources.landing import LandingZone


def _land_fetches(
    responses: DataFrame,
    pages: DataFrame,
    fetches: DataFrame,
    selected_fetches: DataFrame,
    landing: LandingZone,
) -> DataFrame:
    """Land ``selected_fetches``, record failed requests for all ``fetches``, and return the landed snapshots' summary."""
    write_tasks = [
        lambda: landing.land(
            paging.deduplicate_if_skewed(responses, pages), selected_fetches
        ),
        partial(
            landing.failed_requests.upsert,
            paging.failed_requests(pages, fetches),
            replacing=fetches,
        ),
    ]
    run_concurrently(responses.sparkSession, call, write_tasks)
    return (
        landing.snapshots()
        .join(selected_fetches, "repository_name", "left_semi")
        .drop("deliveries")
    )


def failed_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the status and response text of every request that aborted a fetch into this landing zone, across all runs."""
    return LandingZone(spark, landing_dir).failed_requests.read()


def land_latest(
    responses: DataFrame,
    pages: DataFrame,
    fetches: DataFrame,
    landing_dir: str,
    only_if_succeeded: bool = False,
) -> DataFrame:
    """Land each repository's latest fetch as its snapshot, unless a later run has already been landed.

    Earlier runs are skipped because the latest one would overwrite them.
    """
    landing = LandingZone(responses.sparkSession, landing_dir)
    landed_runs = landing.snapshots().select(
        "repository_name", F.col("run_no").alias("landed_run")
    )
    latest_fetches = checkpoint(
        paging.get_latest_fetches(
            fetches.filter(paging.is_successful_fetch())
            if only_if_succeeded
            else fetches
        )
        .join(landed_runs, "repository_name", "left")
        .filter(F.col("landed_run").isNull() | (F.col("run_no") >= F.col("landed_run")))
    )
    return _land_fetches(responses, pages, fetches, latest_fetches, landing)


def extract_and_land(
    responses: DataFrame,
    registry: DataFrame,
    landing_dir: str,
    max_pages: int | None = 3,
) -> DataFrame:
    """Overwrite each fetched repository's snapshot with its latest ``max_pages`` pages.

    A fetch that retrieved nothing leaves an empty snapshot; use ``refresh.refresh_keep_last_good`` to keep
    the previous one on failure. Returns the saved record count and stop reason for each repository.
    """
    pages = paging.classify_responses(responses, max_pages)
    fetches = checkpoint(paging.get_fresh_fetches(pages, registry, max_pages))
    return land_latest(responses, pages, fetches, landing_dir)


def resume_backfill(
    responses: DataFrame, registry: DataFrame, landing_dir: str
) -> DataFrame:
    """Resume each snapshot's backfill from the page where a rate limit or failure last stopped it.

    A repository's cursor is committed in the same write that adds the new files to its snapshot, so
    interruptions and retries cannot lose or duplicate a page. Returns the processed snapshots;
    ``stop_reason`` is ``end`` for those that are complete.
    """
    landing = LandingZone(responses.sparkSession, landing_dir)
    pages = paging.classify_responses(responses)
    fetches = paging.get_resumed_fetches(pages, registry, landing.snapshots())
    return _land_fetches(responses, pages, fetches, fetches, landing)


def get_pending_backfills(registry: DataFrame, landing_dir: str) -> DataFrame:
    """Return the ``full_name`` and ``first_page`` to request for each repository in the next backfill run."""
    cursors = LandingZone(registry.sparkSession, landing_dir).snapshots()
    return (
        registry.join(cursors, "repository_name", "left")
        .filter(~F.col("stop_reason").eqNullSafe("end"))
        .select("full_name", F.coalesce("stop_page", F.lit(1)).alias("first_page"))
    )
