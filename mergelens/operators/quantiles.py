"""Exact cycle-time percentiles from histograms.

Cycle times have two decimal places, so a group has at most 876,000 distinct values per year of
range, regardless of its row count. Counting by value first uses partial aggregation, which
distributes a skewed group across all tasks; only the histogram is then sorted per group.

Percentiles are interpolated in fixed-point *ticks* (1/10,000 of an hour). Interpolating by a whole
percent always gives an integer number of ticks, so floating-point error cannot affect rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.numbers import nearest_quotient, quotient, quotient_up
from mergelens.functions.times import to_hundredths

TICKS_PER_HUNDREDTH = 100
TICKS_PER_HOUR = 10_000


def build_histogram(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows as ``prs`` by ``keys``, ``is_merged`` and ``cycle_time_hours``.

    ``weight`` optionally names a column holding the number of pull requests each row represents.
    """
    pr_count = F.sum(weight) if weight else F.count("*")
    return df.groupBy(*keys, "is_merged", "cycle_time_hours").agg(pr_count.alias("prs"))


def with_ranks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add per-group cumulative counts, by ascending cycle time, to the output of ``build_histogram``.

    ``hundredths`` is the bin's value, ``timed_through`` counts the group's non-null cycle times up to
    and including the bin, and ``timed_total`` counts all of them.
    """
    window = Window.partitionBy(*keys).orderBy("cycle_time_hours")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    timed_prs = F.when(F.col("cycle_time_hours").isNotNull(), F.col("prs"))
    return histogram.withColumns(
        {
            "hundredths": to_hundredths(F.col("cycle_time_hours")),
            "timed_through": F.sum(timed_prs).over(running_window),
            "timed_total": F.sum(timed_prs).over(full_window),
        }
    )


def percentile_ticks(percentile: int) -> Column:
    """Aggregate ``with_ranks`` output to the linearly interpolated value at position p*(n-1), in ticks.

    With positions scaled by 100, the result is the mean over the interval of length 100 starting at
    ``percentile * (n - 1)``. Each bin's value is weighted by its overlap with that interval.
    """
    start = (F.col("timed_total") - 1) * percentile
    bin_end = F.col("timed_through") * 100
    bin_start = bin_end - F.col("prs") * 100
    overlap = F.least(bin_end, start + 100) - F.greatest(bin_start, start)
    return F.sum(F.col("hundredths") * F.greatest(overlap, F.lit(0)))


def array_percentile_ticks(array_col: str, percentile: int) -> Column:
    """Compute ``percentile_ticks`` for an ascending array of hundredths; null if the array is empty."""
    start = (F.size(array_col).cast("long") - 1) * percentile
    lower, upper = (
        F.get(array_col, divide(start, 100).cast("int"))
        for divide in (quotient, quotient_up)
    )
    return lower * TICKS_PER_HUNDREDTH + (upper - lower) * (start % 100)


def histogram_stats(
    histogram: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's counts, total cycle time and ``p<percentile>`` columns (in ticks).

    ``total_prs`` counts all pull requests, ``merged_prs`` the merged ones and ``timed_prs`` those with a
    cycle time. ``total_hundredths`` sums the cycle times. Percentiles are null if a group has none.
    """
    return (
        with_ranks(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum("prs").alias("total_prs"),
            F.sum(F.when(F.col("is_merged"), F.col("prs")).otherwise(0)).alias(
                "merged_prs"
            ),
            F.max("timed_total").alias("timed_prs"),
            F.sum(F.col("hundredths") * F.col("prs")).alias("total_hundredths"),
            *(
                percentile_ticks(percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ),
        )
    )


def cycle_time_stats(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (50,),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``histogram_stats`` from rows with ``is_merged`` and ``cycle_time_hours``."""
    return histogram_stats(build_histogram(df, keys, weight), keys, percentiles)


def ticks_to_hours(ticks_col: str) -> Column:
    """Convert ticks to hours without rounding."""
    return F.col(ticks_col) / TICKS_PER_HOUR


def ticks_to_rounded_hours(ticks_col: str) -> Column:
    """Convert ticks to hours with two decimal places, rounding half away from zero."""
    return nearest_quotient(F.col(ticks_col), TICKS_PER_HUNDREDTH) / 100


def cycle_time_ticks() -> Column:
    """Convert a row's cycle time to ticks for exact comparison with a percentile."""
    return to_hundredths(F.col("cycle_time_hours")) * TICKS_PER_HUNDREDTH


def tukey_fences(q1: str, q3: str) -> tuple[Column, Column]:
    """Return the outlier bounds 1.5 * IQR beyond the quartiles. Half ticks are exact as doubles."""
    margin = (F.col(q3) - F.col(q1)) * 1.5
    return F.col(q1) - margin, F.col(q3) + margin
