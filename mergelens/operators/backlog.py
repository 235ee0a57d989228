"""Open pull request metrics: backlog, ageing, survival curves and work in progress.

Arguments named ``latest`` take the result of ``versions.get_latest_versions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.numbers import percentage, quotient
from mergelens.functions.times import to_hours, week_start
from mergelens.operators.ranking import with_running_totals
from mergelens.operators.versions import ended_at, is_open
from mergelens.session import checkpoint, get_parallelism

_SECONDS_PER_DAY = 86_400

# Maximum fraction of an average task's rows per author. Leaves headroom for several large authors in one partition.
_AUTHOR_SKEW_THRESHOLD = 0.25


def last_activity(df: DataFrame) -> Column:
    """Return the maximum ``updated_at`` as a scalar subquery, for use as the dataset's as-of time."""
    return df.agg(F.max("updated_at")).scalar()


def open_backlog(latest: DataFrame) -> DataFrame:
    """Count opened, ended and still open pull requests per repository and week, including inactive weeks.

    Weeks start on Sunday. The window runs over weekly aggregates, so its size is bounded by the date range.
    """

    def build_event(timestamp: Column, opened: int, ended: int) -> Column:
        week = week_start(timestamp).alias("week")
        return F.struct(
            week, F.lit(opened).alias("opened"), F.lit(ended).alias("ended")
        )

    events = F.array(
        build_event(F.col("created_at"), 1, 0), build_event(ended_at(), 0, 1)
    )
    week_window = Window.partitionBy("repository_name").orderBy("week")
    active_weeks = (
        latest.select("repository_name", F.inline(events))
        .filter(F.col("week").isNotNull())
        .groupBy("repository_name", "week")
        .agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
        .withColumns(
            {
                "backlog": F.sum(F.col("opened") - F.col("ended")).over(week_window),
                "quiet_until": F.coalesce(
                    F.date_sub(F.lead("week").over(week_window), 7), "week"
                ),
            }
        )
    )
    day_offset = F.explode(
        F.sequence(F.lit(0), F.datediff("quiet_until", "week"), F.lit(7))
    )
    is_active_week = F.col("days_later") == 0
    return active_weeks.withColumn("days_later", day_offset).select(
        "repository_name",
        F.date_add("week", "days_later").alias("week_start"),
        F.when(is_active_week, F.col("opened")).otherwise(0).alias("opened"),
        F.when(is_active_week, F.col("ended")).otherwise(0).alias("ended"),
        "backlog",
    )


def open_pr_aging(latest: DataFrame, now: Column) -> DataFrame:
    """Return open pull requests with their age and the percentage of their repository's merges that were faster.

    Ages and merge durations are sorted together, with ages first on ties. A running count of merges
    then gives the result without joining every open pull request to every merge.
    """
    durations = latest.filter(is_open() | F.col("is_merged")).select(
        "pr_id",
        "repository_name",
        "is_merged",
        (F.coalesce("merged_at", now) - F.col("created_at")).alias("duration"),
        (now - F.col("updated_at")).alias("idle"),
    )
    running_counts = with_running_totals(
        durations,
        ["repository_name"],
        ["duration", "is_merged", "pr_id"],
        merges=F.col("is_merged").cast("int"),
    )
    return running_counts.filter(~F.col("is_merged")).select(
        "pr_id",
        "repository_name",
        to_hours(F.col("duration")).alias("age_hours"),
        to_hours(F.col("idle")).alias("idle_hours"),
        percentage(F.col("merges"), F.col("merges_total")).alias("faster_merges_pct"),
    )


def merge_survival(latest: DataFrame, now: Column) -> DataFrame:
    """Estimate the share of each repository's pull requests that are merged or still open, by age in days.

    Uses the Aalen-Johansen estimator: rejection is a competing risk, and open pull requests are
    right-censored, counting as at risk for as long as they have been observed.
    """
    duration = F.coalesce("merged_at", "closed_at", now) - F.col("created_at")
    age_days = F.greatest(quotient(duration.cast("long"), _SECONDS_PER_DAY), F.lit(0))
    age_window = Window.partitionBy("repository_name").orderBy("age_days")
    at_risk_window = Window.partitionBy("repository_name").orderBy(F.desc("age_days"))
    resolved_count = F.col("merged") + F.col("rejected")
    previous_survival = F.lag("waiting_share", default=1.0).over(age_window)
    return (
        latest.withColumn("age_days", age_days)
        .groupBy("repository_name", "age_days")
        .agg(
            F.count("*").alias("prs"),
            F.count_if("is_merged").alias("merged"),
            F.count_if(~F.col("is_merged") & F.col("closed_at").isNotNull()).alias(
                "rejected"
            ),
        )
        .withColumn("at_risk", F.sum("prs").over(at_risk_window))
        .filter(resolved_count > 0)
        .withColumn(
            "waiting_share",
            F.product(1 - resolved_count / F.col("at_risk")).over(age_window),
        )
        .withColumn(
            "newly_merged", F.col("merged") / F.col("at_risk") * previous_survival
        )
        .select(
            "repository_name",
            "age_days",
            "at_risk",
            "merged",
            "rejected",
            "waiting_share",
            F.sum("newly_merged").over(age_window).alias("merged_share"),
        )
    )


def _split_skewed_authors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a checkpointed ``df`` into non-skewed authors' rows, repartitioned by author, and skewed authors' rows.

    Only a few authors per task can exceed the threshold, so the list of skewed authors is safe to broadcast.
    """
    num_partitions = get_parallelism(df.sparkSession)
    is_skewed = F.col("count") > df.count() / num_partitions * _AUTHOR_SKEW_THRESHOLD
    skewed_authors = F.broadcast(
        checkpoint(
            df.groupBy("author_id").count().filter(is_skewed).select("author_id")
        )
    )
    non_skewed = df.join(skewed_authors, "author_id", "left_anti").repartition(
        num_partitions, "author_id"
    )
    return non_skewed, df.join(skewed_authors, "author_id", "left_semi")


def author_work_in_progress(latest: DataFrame) -> DataFrame:
    """For each pull request, count the others its author had open when it was created.

    Runs a sweep line over each author's timeline: open events add one, end events subtract one, and each
    pull request takes the running count after all events at its creation timestamp.

    Pull requests are shuffled by author as single rows and only then exploded into events. Timelines too
    large for one task are split into ranges instead. A range boundary can separate events with the same
    timestamp, so those timelines use separate query events, sorted after that timestamp's changes.
    """
    authored = latest.filter(F.col("author_id").isNotNull())
    intervals = checkpoint(
        authored.select(
            "pr_id", "author_id", "created_at", ended_at().alias("ended_at")
        )
    )
    non_skewed, skewed = _split_skewed_authors(intervals)

    def build_event(
        timestamp: Column, delta: Column | int, own: Column | None = None
    ) -> Column:
        own_count = F.lit(own).cast("int").alias("own")
        return F.struct(
            timestamp.alias("time"), F.lit(delta).cast("int").alias("change"), own_count
        )

    def explode_events(df: DataFrame, *events: Column) -> DataFrame:
        return df.select("pr_id", "author_id", F.inline(F.array(*events))).filter(
            F.col("time").isNotNull()
        )

    created = F.col("created_at")
    ended = F.col("ended_at")
    stays_open = ended.isNull() | (ended > created)
    open_event = build_event(F.when(stays_open, created), 1)
    end_event = build_event(F.when(stays_open, ended), -1)
    query_event = build_event(created, 0, own=stays_open)
    open_and_query_event = build_event(created, stays_open, own=stays_open)

    running_count = F.sum("change").over(
        Window.partitionBy("author_id").orderBy("time")
    )
    non_skewed_counts = explode_events(
        non_skewed, open_and_query_event, end_event
    ).withColumn("open_prs", running_count)
    sort_order = ["time", F.asc_nulls_first("own"), "pr_id"]
    skewed_events = explode_events(skewed, open_event, end_event, query_event)
    skewed_counts = with_running_totals(
        skewed_events, ["author_id"], sort_order, open_prs=F.col("change")
    )
    all_counts = non_skewed_counts.unionByName(
        skewed_counts.select(*non_skewed_counts.columns)
    )
    return all_counts.filter(F.col("own").isNotNull()).select(
        "pr_id",
        "author_id",
        F.col("time").alias("created_at"),
        (F.col("open_prs") - F.col("own")).alias("open_others"),
    )
