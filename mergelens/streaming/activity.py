"""Streaming jobs that count events in ``pr_updates``.

Every pull request version, even a superseded one, records an open or merge event. The same event
appears in many versions, so events are deduplicated before they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mergelens.functions.numbers import percentage
from mergelens.operators.joins import lookup, stream_lookup
from mergelens.operators.quantiles import (
    cycle_time_stats,
    cycle_time_ticks,
    ticks_to_hours,
)
from mergelens.operators.ranking import top_k
from mergelens.operators.staging import flatten
from mergelens.sources.tables import Table
from mergelens.streaming.repeats import deduplicate_stream, deduplicate_within_batches
from mergelens.streaming.runner import (
    start_appending,
    start_publishing,
    start_upserting,
)

DAILY_THROUGHPUT = "daily_throughput"
LEADERBOARD = "leaderboard"
SLOW_MERGE_ALERTS = "slow_merge_alerts"


def start_daily_throughput(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of opened and merged pull requests per repository; late rows update past days."""
    key_cols = ["repository_name", "activity_date"]
    event_dates = F.create_map(
        F.lit("opened"),
        F.col("created_at").cast("date"),
        F.lit("merged"),
        F.col("merged_at").cast("date"),
    )
    events_df = updates.select(
        "repository_name", "id", F.explode(event_dates).alias("event", "activity_date")
    )
    daily_df = (
        deduplicate_stream(
            events_df.filter(F.col("activity_date").isNotNull()), events_df.columns
        )
        .groupBy(*key_cols)
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("opened", "merged")
            )
        )
    )
    return start_upserting(daily_df, folder, DAILY_THROUGHPUT, key_cols, every)


def start_leaderboard(
    updates: DataFrame, folder: str, k: int = 5, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ``k`` authors by merge count for each repository.

    Counts never decrease, so only the previous top ``k`` and the authors updated in the micro-batch
    need to be read and ranked. Each merge is also counted under a null author, so that the same
    aggregation produces the repository total.
    """
    leaderboard_table = Table(
        updates.sparkSession, folder, LEADERBOARD, ["repository_name"]
    )
    author_key = ["repository_name", "author_id"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updated_authors_df = batch_df.filter(F.col("author_id").isNotNull())
        totals_df = batch_df.filter(F.col("author_id").isNull()).select(
            "repository_name", F.col("merged_prs").alias("total")
        )
        candidates_df = (
            leaderboard_table.rows_of(totals_df, like=updated_authors_df)
            .unionByName(updated_authors_df)
            .groupBy(*author_key)
            .agg(F.max("merged_prs").alias("merged_prs"))
        )
        top_authors_df = top_k(
            candidates_df, ["repository_name"], [F.desc("merged_prs"), "author_id"], k
        )
        leaderboard_table.upsert(
            lookup(top_authors_df, totals_df, ["repository_name"]).select(
                *author_key,
                "merged_prs",
                percentage(F.col("merged_prs"), F.col("total")).alias(
                    "pct_of_repo_merges"
                ),
                F.col("rank").alias("author_rank"),
            )
        )

    merges_df = flatten(updates).filter(
        F.col("is_merged") & F.col("author_id").isNotNull()
    )
    counts_df = (
        deduplicate_stream(
            merges_df.select(*author_key, "pr_id"), [*author_key, "pr_id"]
        )
        .withColumn("author_id", F.explode(F.array("author_id", F.lit(None))))
        .groupBy(*author_key)
        .agg(F.count("*").alias("merged_prs"))
    )
    return start_publishing(counts_df, process_batch, folder, LEADERBOARD, every)


def start_slow_merge_alerts(
    updates: DataFrame, history_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one alert per merge whose cycle time exceeds its repository's 90th percentile.

    The percentiles come from ``history_df``, which has the ``raw_pull_requests`` schema. They are stored
    on the first run, so micro-batches do not recompute them and restarts use the same thresholds.
    """
    thresholds_table = Table(
        updates.sparkSession, folder, f"{SLOW_MERGE_ALERTS}_limits"
    )
    if not thresholds_table.exists():
        stats_df = cycle_time_stats(
            flatten(history_df).filter("is_merged"), ["repository_name"], [90]
        )
        thresholds_table.replace(stats_df.select("repository_name", "p90"))

    key_cols = ["pr_id", "repository_name", "created_at", "merged_at"]
    merges_df = (
        flatten(updates).filter("is_merged").select(*key_cols, "cycle_time_hours")
    )
    alerts_df = (
        stream_lookup(
            deduplicate_within_batches(merges_df, key_cols),
            thresholds_table.read(),
            ["repository_name"],
            spread_by="pr_id",
        )
        .filter(cycle_time_ticks() > F.col("p90"))
        .select(*key_cols, "cycle_time_hours", ticks_to_hours("p90").alias("p90_hrs"))
        .dropDuplicates(key_cols)
    )
    return start_appending(alerts_df, folder, SLOW_MERGE_ALERTS, every)
