"""Streaming jobs that process API responses with the ``api_pages`` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mergelens.functions.payloads import parse_objects, typed_fields
from mergelens.functions.times import hour_start
from mergelens.operators.joins import stream_lookup
from mergelens.operators.paging import (
    HTTP_OK,
    RATE_LIMIT_STATUSES,
    RESPONSE_KEY,
    with_verdict,
)
from mergelens.operators.staging import flatten
from mergelens.streaming.repeats import deduplicate_stream
from mergelens.streaming.runner import start_appending, start_upserting

STAGED_PAGES = "stg_page_records"
QUARANTINED_RESPONSES = "quarantined_responses"
FETCH_HEALTH = "fetch_health"


def start_staging(
    responses_df: DataFrame,
    registry_df: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the pull requests from deduplicated, successful responses for registered repositories.

    Bodies are parsed map-side, so only the declared fields are shuffled. The state store holds only
    the key of each response.
    """
    objects = parse_objects(F.col("body")).alias("objects")
    pages_df = deduplicate_stream(
        responses_df.filter(F.col("status") == HTTP_OK).select(*RESPONSE_KEY, objects),
        RESPONSE_KEY,
    )
    repo_names_df = registry_df.select("full_name", "repository_name")
    origin_cols = ["repository_name", "run_no", "page"]
    raw_df = (
        stream_lookup(pages_df, repo_names_df, ["full_name"], spread_by="page")
        .select(*origin_cols, F.posexplode("objects").alias("index", "object"))
        .select(
            *origin_cols,
            (F.col("index") + 1).alias("position"),
            *typed_fields(F.col("object")),
        )
    )
    staged_df = flatten(raw_df).select(
        *origin_cols,
        "position",
        "pr_id",
        "pr_state",
        F.col("author_id").alias("author_user_id"),
        "author_username",
        "created_at",
        "merged_at",
        "cycle_time_hours",
    )
    return start_appending(staged_df, folder, STAGED_PAGES, every)


def start_quarantine(
    responses_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Quarantine each failed or malformed response once, with its original columns and its ``verdict``."""
    failed_df = (
        with_verdict(responses_df)
        .filter(~F.col("verdict").isin("ok", "end"))
        .drop("records")
    )
    return start_appending(
        deduplicate_stream(failed_df, RESPONSE_KEY),
        folder,
        QUARANTINED_RESPONSES,
        every,
    )


def start_fetch_health(
    responses_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of total, rate-limited and failed responses, and the minimum remaining quota."""
    is_rate_limited = F.col("status").isin(*RATE_LIMIT_STATUSES)
    hourly_df = (
        deduplicate_stream(responses_df.drop("body"), RESPONSE_KEY)
        .groupBy(hour_start(F.col("fetched_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_rate_limited).alias("rate_limited"),
            F.count_if(~is_rate_limited & (F.col("status") != HTTP_OK)).alias("failed"),
            F.min("rate_remaining").alias("min_rate_remaining"),
        )
    )
    return start_upserting(hourly_df, folder, FETCH_HEALTH, ["hour_start"], every)
