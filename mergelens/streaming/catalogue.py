"""Registry of streaming jobs that read the input tables in ``data_dir`` and write to ``folder``."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from mergelens.sources.inputs import read_input, stream_input
from mergelens.streaming import activity, current, responses


def follow_responses(
    spark: SparkSession, data_dir: str, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the queries that stage API responses, quarantine bad ones and monitor extraction health."""
    responses_df = stream_input(spark, data_dir, "api_pages")
    return [
        responses.start_staging(
            responses_df, read_input(spark, data_dir, "repo_registry"), folder, every
        ),
        responses.start_quarantine(responses_df, folder, every),
        responses.start_fetch_health(responses_df, folder, every),
    ]


def follow_updates(
    spark: SparkSession, data_dir: str, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the current state, KPI, stalled pull request, throughput, leaderboard and alert queries."""
    updates_df = stream_input(spark, data_dir, "pr_updates")
    history_df = read_input(spark, data_dir, "raw_pull_requests")
    return [
        activity.start_slow_merge_alerts(updates_df, history_df, folder, every),
        activity.start_daily_throughput(updates_df, folder, every),
        activity.start_leaderboard(updates_df, folder, every=every),
        current.start_current_state(updates_df, folder, every),
        current.start_repository_kpis(updates_df, folder, every),
        current.start_stalled_prs(updates_df, folder, every=every),
    ]


STREAMING_JOBS = {"responses": follow_responses, "updates": follow_updates}
