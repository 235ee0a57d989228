"""Flatten nested pull request objects into staging rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.functions.numbers import nearest_quotient
from mergelens.functions.payloads import (
    block_filter_pushdown,
    parse_object,
    parse_pull_request,
    typed_fields,
)
from mergelens.functions.times import cycle_time_hours
from mergelens.operators.quantiles import cycle_time_stats, ticks_to_rounded_hours
from mergelens.schemas import STAGING_COLUMNS

_COLUMN_RENAMES = {
    "id": "pr_id",
    "number": "pr_number",
    "state": "pr_state",
    "title": "pr_title",
}
_REQUIRED_FIELDS = ("id", "number", "state", "created_at", "updated_at")


def union_sources(
    sources: Mapping[str, DataFrame], tag: str = "source_name"
) -> DataFrame:
    """Union sources by column and nested field name, filling missing ones with null.

    All rows are kept, with their source name in the ``tag`` column.
    """
    tagged_dfs = (
        df.select(F.lit(name).alias(tag), "*") for name, df in sources.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Replace the JSON ``payload`` column with typed fields. Unparseable values become null."""
    return (
        payloads_df.withColumn("payload", parse_object(F.col("payload")))
        .select("*", *typed_fields(F.col("payload")))
        .drop("payload")
    )


def with_all_fields(payloads_df: DataFrame) -> DataFrame:
    """Add all ``raw_pull_requests`` fields from ``payload``, listing null required fields in ``unreadable``."""
    missing_fields = (F.when(F.col(name).isNull(), name) for name in _REQUIRED_FIELDS)
    return (
        payloads_df.withColumn(
            "fields", block_filter_pushdown(parse_pull_request(F.col("payload")))
        )
        .select(*payloads_df.columns, "fields.*")
        .withColumn("unreadable", F.array_compact(F.array(*missing_fields)))
    )


def is_accepted() -> Column:
    """Return whether a row from ``with_all_fields`` has all required fields."""
    return F.size("unreadable") == 0


def with_user_columns(df: DataFrame) -> DataFrame:
    """Replace the ``user`` struct with ``user_id``, ``user_login`` and ``user_type``, preserving column order."""
    replacements = {
        "user": [
            F.col("user")[field].alias(f"user_{field}")
            for field in ("id", "login", "type")
        ]
    }
    return df.select(
        *(column for name in df.columns for column in replacements.get(name, [name]))
    )


def with_merge_metrics(df: DataFrame) -> DataFrame:
    """Add ``is_merged`` (based only on ``merged_at``) and ``cycle_time_hours``."""
    return df.withColumns(
        {
            "is_merged": F.col("merged_at").isNotNull(),
            "cycle_time_hours": cycle_time_hours(
                F.col("created_at"), F.col("merged_at")
            ),
        }
    )


def flatten(raw_df: DataFrame) -> DataFrame:
    """Rename raw pull request columns to their warehouse names and add author columns and merge metrics.

    Other columns pass through and are pruned unless a downstream step uses them.
    """
    author_columns = {
        "author_id": F.col("user.id"),
        "author_username": F.col("user.login"),
    }
    return with_merge_metrics(
        raw_df.withColumnsRenamed(_COLUMN_RENAMES).withColumns(author_columns)
    )


def stage_pull_requests(raw_df: DataFrame) -> DataFrame:
    """Build the staging table with one row per fetched object. Refetched pull requests are not deduplicated."""
    return (
        flatten(raw_df)
        .withColumnRenamed("author_id", "author_user_id")
        .select(*STAGING_COLUMNS)
    )


def staging_summary(staged_df: DataFrame) -> DataFrame:
    """Return row count, merge count, and mean and median cycle time per repository to sanity-check a load."""
    mean_hours = nearest_quotient(F.col("total_hundredths"), F.col("timed_prs")) / 100
    return cycle_time_stats(staged_df, ["repository_name"]).select(
        "repository_name",
        "total_prs",
        "merged_prs",
        mean_hours.alias("avg_cycle_time_hours"),
        ticks_to_rounded_hours("p50").alias("median_cycle_time_hours"),
    )
