"""Streaming jobs that track the current version of each pull request in ``pr_updates``.

The current version has the latest ``updated_at``, with ties broken by the highest ``record_id``.
Older versions that arrive out of order have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mergelens.functions.numbers import percentage
from mergelens.functions.times import to_hundredths
from mergelens.operators.staging import flatten
from mergelens.operators.versions import get_current_versions, is_open
from mergelens.session import checkpoint
from mergelens.sources.tables import Table
from mergelens.streaming.runner import start_publishing, start_upserting

CURRENT_STATE = "current_pull_requests"
REPOSITORY_KPIS = "repository_kpis"
STALLED = "stalled_pull_requests"

_COUNTER_COLUMNS = ("total_prs", "open_prs", "merged_prs", "total_hundredths")


def start_current_state(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table with the current version of each pull request."""
    attribute_cols = ["repository_name", "pr_state", "pr_title", "author_id"]
    outcome_cols = ["closed_at", "merged_at", "cycle_time_hours"]
    current_df = get_current_versions(flatten(updates), attribute_cols + outcome_cols)
    output_df = current_df.select(
        "pr_id", "record_id", *attribute_cols, "updated_at", *outcome_cols
    )
    return start_upserting(output_df, folder, CURRENT_STATE, ["pr_id"], every)


def start_repository_kpis(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-repository KPIs over current pull request versions; read them with ``repository_kpis``.

    A ledger table records each pull request's contribution to its repository's totals. Each micro-batch
    retracts the old contribution and adds the new one, so only affected repositories are written. KPI
    rows carry the ID of the batch that last updated them and are written before the ledger, which makes
    a replay idempotent no matter where the batch was interrupted.
    """
    spark = updates.sparkSession
    ledger_table = Table(
        spark, folder, f"{REPOSITORY_KPIS}_ledger", ["pr_id"], order=["pr_id"]
    )
    kpis_table = Table(spark, folder, REPOSITORY_KPIS, ["repository_name"])
    sum_exprs = [F.sum(name).alias(name) for name in _COUNTER_COLUMNS]
    contribution_cols = ["repository_name", *_COUNTER_COLUMNS]
    ratio_exprs = {
        "merge_rate_pct": percentage(F.col("merged_prs"), F.col("total_prs")),
        "avg_cycle_time_hours": F.try_divide("total_hundredths", "merged_prs") / 100,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = checkpoint(ledger_table.rows_of(batch_df, like=batch_df))
        current_df = get_current_versions(
            previous_df.unionByName(batch_df), contribution_cols
        ).select(*batch_df.columns)
        retractions_df = previous_df.select(
            "repository_name",
            *((-F.col(name)).alias(name) for name in _COUNTER_COLUMNS),
        )
        deltas_df = (
            retractions_df.unionByName(current_df.select(*contribution_cols))
            .groupBy("repository_name")
            .agg(*sum_exprs, F.lit(None).cast("long").alias("batch_id"))
        )
        kpis_table.upsert(
            kpis_table.rows_of(deltas_df, like=deltas_df)
            .unionByName(deltas_df)
            .groupBy("repository_name")
            .agg(*sum_exprs, F.max("batch_id").alias("batch_id"))
            .filter(~F.col("batch_id").eqNullSafe(batch_id))
            .withColumns({"batch_id": F.lit(batch_id).cast("long"), **ratio_exprs})
        )
        ledger_table.upsert(current_df)

    versions_df = flatten(updates).select(
        "pr_id",
        "updated_at",
        "record_id",
        "repository_name",
        F.lit(1).alias("total_prs"),
        is_open().cast("int").alias("open_prs"),
        F.col("is_merged").cast("int").alias("merged_prs"),
        F.zeroifnull(to_hundredths(F.col("cycle_time_hours"))).alias(
            "total_hundredths"
        ),
    )
    return start_publishing(versions_df, process_batch, folder, REPOSITORY_KPIS, every)


def repository_kpis(kpis_df: DataFrame) -> DataFrame:
    """Return the KPIs without internal columns or repositories that no longer have pull requests."""
    return kpis_df.filter(F.col("total_prs") > 0).drop("total_hundredths", "batch_id")


def start_stalled_prs(
    updates: DataFrame, folder: str, idle_hours: int = 120, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of open pull requests that have been inactive for more than ``idle_hours``.

    Inactivity is measured against the high-water mark of ``fetched_at``, so a pull request can become
    stalled when other rows advance it. Each micro-batch rewrites only its own pull requests and those
    whose deadline has just passed, and reads only the candidates due in that date range. The high-water
    mark is written last, so a replay covers the same time range.
    """
    spark = updates.sparkSession
    candidates_table = Table(
        spark, folder, f"{STALLED}_candidates", ["pr_id"], order=["due_on", "pr_id"]
    )
    stalled_table = Table(spark, folder, STALLED, ["pr_id"])
    high_water_mark_table = Table(spark, folder, f"{STALLED}_clock")
    deadline = (
        F.col("updated_at") + F.make_dt_interval(hours=F.lit(idle_hours))
    ).alias("stalled_since")

    def get_high_water_mark(times_df: DataFrame) -> Column:
        return times_df.agg(F.max("fetched_at")).scalar()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        open_df = batch_df.filter("is_open").select(
            "pr_id", "repository_name", "author_id", "updated_at", deadline
        )
        candidates_table.upsert(
            open_df.withColumn("due_on", F.col("stalled_since").cast("date")),
            replacing=batch_df,
        )
        times_df, candidates_df = batch_df.select("fetched_at"), open_df
        if high_water_mark_table.exists():
            previous_df = high_water_mark_table.read()
            times_df = previous_df.unionByName(times_df)
            date_bounds = (
                df.agg(F.max("fetched_at").cast("date")).first()[0]
                for df in (previous_df, times_df)
            )
            in_range_df = (
                candidates_table.read()
                .filter(F.col("due_on").between(*map(F.lit, date_bounds)))
                .drop("due_on")
            )
            pending_df = in_range_df.filter(
                F.col("stalled_since") >= get_high_water_mark(previous_df)
            )
            candidates_df = pending_df.join(batch_df, "pr_id", "left_anti").unionByName(
                open_df
            )
        stalled_table.upsert(
            candidates_df.filter(
                F.col("stalled_since") < get_high_water_mark(times_df)
            ),
            replacing=batch_df,
        )
        high_water_mark_table.replace(
            times_df.agg(F.max("fetched_at").alias("fetched_at"))
        )

    current_df = get_current_versions(
        flatten(updates).withColumn("is_open", is_open()),
        ["repository_name", "author_id", "is_open"],
        F.max("fetched_at").alias("fetched_at"),
    )
    return start_publishing(current_df, process_batch, folder, STALLED, every)
