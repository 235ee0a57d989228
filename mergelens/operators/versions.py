"""Deduplication and change history for pull requests fetched more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.times import hour_start
from mergelens.operators.staging import flatten, with_merge_metrics
from mergelens.schemas import TIME_COLUMNS

# Deduplication keeps the version of a pull request that sorts highest by these columns, in this order.
VERSION_ORDER_COLUMNS = (
    "updated_at",
    "merged_at",
    "closed_at",
    "pr_state",
    "repository_name",
    "author_id",
    "author_username",
    "pr_title",
    "pr_number",
    "created_at",
    "author_type",
)

# A fetched pull request is a new version if any of these fields differs from the previous fetch.
COMPARED_FIELDS = ("number", "title", "state", "user", *TIME_COLUMNS)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return, per key, the ``columns`` of the row that sorts highest by them. Nulls sort lowest.

    Uses an aggregation instead of a window, so a skewed key is reduced to one row per
    partition before the shuffle and the same code works on streaming DataFrames.
    """
    aggregated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*columns)).alias("_greatest"), *aggregates
    )
    return aggregated_df.select("*", "_greatest.*").drop("_greatest")


def get_latest_versions(raw_df: DataFrame) -> DataFrame:
    """Return the latest fetched version of each pull request as a flat row, with its fetch count in ``copies``."""
    df = flatten(raw_df).withColumn("author_type", F.col("user.type"))
    return with_merge_metrics(
        max_row_per_key(
            df, ["pr_id"], VERSION_ORDER_COLUMNS, F.count("*").alias("copies")
        )
    )


def get_latest_authorship(raw_df: DataFrame) -> DataFrame:
    """Return the same ``repository_name``, ``author_id`` and ``is_merged`` as ``get_latest_versions``.

    Later tie-breakers cannot change these columns, so titles and logins are neither read nor shuffled.
    """
    order_columns = VERSION_ORDER_COLUMNS[
        : VERSION_ORDER_COLUMNS.index("author_id") + 1
    ]
    return max_row_per_key(flatten(raw_df), ["pr_id"], [*order_columns, "is_merged"])


def deduplicate_pull_requests(raw_df: DataFrame) -> DataFrame:
    """Return ``get_latest_versions`` projected to the published schema."""
    return get_latest_versions(raw_df).select(
        "pr_id",
        "pr_number",
        "repository_name",
        "pr_state",
        "pr_title",
        "author_id",
        "author_username",
        *TIME_COLUMNS,
        "copies",
    )


def get_current_versions(
    updates_df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``columns`` from each pull request's latest polled version, breaking ties by highest ``record_id``."""
    return max_row_per_key(
        updates_df, ["pr_id"], ["updated_at", "record_id", *columns], *aggregates
    )


def is_open() -> Column:
    """Return whether a flattened pull request is open. A non-null ``merged_at`` overrides a stale ``open`` state."""
    return (F.col("pr_state") == "open") & F.col("merged_at").isNull()


def ended_at() -> Column:
    """Return ``merged_at``, falling back to ``closed_at``, clamped to at least ``created_at``; null if both are."""
    end_time = F.coalesce("merged_at", "closed_at")
    return F.when(end_time.isNotNull(), F.greatest(end_time, F.col("created_at")))


def _merge_adjacent_intervals(
    intervals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Within each group, merge each open-ended interval with the following intervals of the same status."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    is_continuation = F.lag("valid_to").over(window).isNull() & (
        F.lag("pr_status").over(window) == F.col("pr_status")
    )
    flagged_df = intervals_df.withColumns(
        {
            "starts": F.when(is_continuation, 0).otherwise(1),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    return (
        flagged_df.withColumn("period", F.sum("starts").over(window))
        .groupBy(*keys, "period", "pr_status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("versions").alias("versions"),
        )
    )


def pr_state_history(updates_df: DataFrame) -> DataFrame:
    """Return each pull request's open, closed and merged intervals, including reopenings.

    Intervals are first built within each clock hour. Only an hour's first and last intervals can extend
    into other hours, so only those share a window partition per pull request. This limits skew: a pull
    request with many versions is split into one window partition per hour.
    """
    status = F.when(F.col("merged_at").isNotNull(), "merged").otherwise(F.col("state"))
    statuses_df = updates_df.select(
        F.col("id").alias("pr_id"),
        F.col("updated_at").alias("valid_from"),
        "record_id",
        status.alias("pr_status"),
    )
    versions_df = max_row_per_key(
        statuses_df, ["pr_id", "valid_from"], ["record_id", "pr_status"]
    ).withColumns(
        {
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "versions": F.lit(1),
            "hour": hour_start(F.col("valid_from")),
        }
    )
    hourly_df = _merge_adjacent_intervals(versions_df, ["pr_id", "hour"])
    is_finalized = (F.col("period") > 1) & F.col("valid_to").isNotNull()
    keyed_df = hourly_df.withColumn(
        "settled_from", F.when(is_finalized, F.col("valid_from"))
    )
    return _merge_adjacent_intervals(keyed_df, ["pr_id", "settled_from"]).select(
        "pr_id", "valid_from", "valid_to", "pr_status", "versions"
    )


def current_registry(registry_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply ``registry_changes``, keeping the latest entry per name and breaking ties by highest ``change_id``."""
    df = changes_df.unionByName(registry_df, allowMissingColumns=True)
    latest_df = max_row_per_key(
        df,
        ["repository_name"],
        ["changed_at", "change_id", "repository_id", "full_name"],
    )
    return latest_df.select(*registry_df.columns)


def changed_versions(fetched_df: DataFrame) -> DataFrame:
    """Return the records that are ``new``, or ``changed`` since the last run that included their pull request.

    ``fetched_df`` has one row per repository, id and ``run_no``, with the ``COMPARED_FIELDS``.
    """
    window = Window.partitionBy("repository_name", "id").orderBy("run_no")
    content = F.struct(*COMPARED_FIELDS)
    previous_run = F.lag("run_no").over(window)
    change_kind = F.when(previous_run.isNull(), "new").when(
        F.lag(content).over(window) != content, "changed"
    )
    classified_df = fetched_df.withColumns(
        {"change_kind": change_kind, "previous_run_no": previous_run}
    )
    return classified_df.filter(F.col("change_kind").isNotNull())
