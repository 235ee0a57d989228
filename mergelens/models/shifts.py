"""Change point detection for repository merge velocity, using binary segmentation.

Merges are aggregated to a count, sum and sum of squares per repository and day, so window sizes are
bounded by the date range. Each iteration splits every segment at the significant change point that
explains the most variance, and iterations repeat until no segment can be split.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.times import weekday_index
from mergelens.session import checkpoint

# A split's squared z-score must exceed this factor times the log of the segment's merge count.
_PENALTY = 3
# Variance floor that keeps the z-score finite when cycle times are constant on each side of a split.
_MIN_VARIANCE = 0.01

_SEGMENT_KEY = ["repository_name", "stretch_start"]


def _weekday_adjusted_daily_sums(latest: DataFrame) -> DataFrame:
    """Aggregate log cycle times per repository and day, removing the repository's weekday effect."""
    log_cycle_time = F.log1p("cycle_time_hours")
    repository_window = Window.partitionBy("repository_name")
    weekday_window = Window.partitionBy("repository_name", weekday_index(F.col("day")))
    repository_mean, weekday_mean = (
        F.sum("sum").over(window) / F.sum("merges").over(window)
        for window in (repository_window, weekday_window)
    )
    effect = F.col("effect")
    return (
        latest.filter(F.col("cycle_time_hours") >= 0)
        .groupBy("repository_name", F.col("created_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("merges"),
            F.sum(log_cycle_time).alias("sum"),
            F.sum(log_cycle_time**2).alias("squares"),
        )
        .withColumns(
            {
                "stretch_start": F.min("day").over(repository_window),
                "usual": repository_mean,
            }
        )
        .withColumn("effect", weekday_mean - F.col("usual"))
        .select(
            *_SEGMENT_KEY,
            "day",
            "merges",
            (F.col("sum") - F.col("merges") * effect).alias("sum"),
            (
                F.col("squares")
                - effect * (2 * F.col("sum") - F.col("merges") * effect)
            ).alias("squares"),
        )
    )


def _split_segments_once(
    daily_sums: DataFrame, min_days: int, min_merges: int, min_ratio: float
) -> DataFrame:
    """Split each segment at its best valid change point; ``was_cut`` flags the segments that were split."""
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    preceding_window = segment_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_count = F.sum("merges").over(segment_window)
    total_sum = F.sum("sum").over(segment_window)
    left_count = F.sum("merges").over(preceding_window)
    left_sum = F.sum("sum").over(preceding_window)
    right_count = total_count - left_count

    mean_diff = (total_sum - left_sum) / right_count - left_sum / left_count
    explained_ss = mean_diff**2 * left_count / total_count * right_count
    total_ss = F.sum("squares").over(segment_window) - total_sum**2 / total_count
    variance = F.greatest(
        F.try_divide(total_ss - explained_ss, total_count - 2), F.lit(_MIN_VARIANCE)
    )
    shorter_side_days = F.least(
        F.datediff("day", "stretch_start"),
        F.datediff(F.max("day").over(segment_window), "day") + 1,
    )
    is_valid_split = (
        (shorter_side_days >= min_days)
        & (F.least(left_count, right_count) >= min_merges)
        & (F.abs(mean_diff) >= math.log(min_ratio))
        & (explained_ss / variance > _PENALTY * F.log(total_count))
    )
    best_split_day = F.max(
        F.when(F.col("gain").isNotNull(), F.struct("gain", "day"))
    ).over(segment_window)["day"]
    segment_start = F.when(F.col("day") >= F.col("cut"), F.col("cut")).otherwise(
        F.col("stretch_start")
    )
    return (
        daily_sums.withColumn("gain", F.when(is_valid_split, explained_ss))
        .withColumn("cut", best_split_day)
        .withColumns(
            {"stretch_start": segment_start, "was_cut": F.col("cut").isNotNull()}
        )
        .drop("gain", "cut")
    )


def detect_velocity_shifts(
    latest: DataFrame, min_days: int = 42, min_merges: int = 15, min_ratio: float = 1.3
) -> DataFrame:
    """Return one row per sustained shift in a repository's cycle time, dated by pull request creation.

    A shift requires ``min_days`` and ``min_merges`` on both sides and must change the geometric mean
    cycle time by at least ``min_ratio``. The before and after metrics cover the two adjacent
    segments. ``latest`` is the result of ``versions.get_latest_versions``.
    """
    final_segments = []
    daily_sums = _weekday_adjusted_daily_sums(latest)
    while True:
        segmented = checkpoint(
            _split_segments_once(daily_sums, min_days, min_merges, min_ratio)
        )
        final_segments.append(segmented.filter(~F.col("was_cut")))
        daily_sums = segmented.filter("was_cut")
        if daily_sums.isEmpty():
            break

    repository_window = Window.partitionBy("repository_name").orderBy("stretch_start")
    return (
        reduce(DataFrame.unionByName, final_segments)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.sum("merges").alias("merges"),
            F.expm1(F.sum("sum") / F.sum("merges")).alias("hours"),
        )
        .select(
            "repository_name",
            F.col("stretch_start").alias("shift_date"),
            F.when(F.col("hours") < F.lag("hours").over(repository_window), "faster")
            .otherwise("slower")
            .alias("direction"),
            F.lag("merges").over(repository_window).alias("merges_before"),
            F.col("merges").alias("merges_after"),
            F.lag("hours").over(repository_window).alias("typical_hours_before"),
            F.col("hours").alias("typical_hours_after"),
        )
        .filter(F.col("merges_before").isNotNull())
    )
