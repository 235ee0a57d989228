"""Forecast daily pull-request volume per repository."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.functions.times import weekday_index
from mergelens.session import checkpoint

# Lower bound on history length, so that a new repository's first few days do not dominate its weekly rate.
_SHORTEST_HISTORY_WEEKS = 8
# Prior weight, in pull requests, for smoothing a repository's weekday pattern toward the global one.
_GLOBAL_PATTERN_WEIGHT = 100


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def forecast_intake(
    raw_df: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    half_life_weeks: float = 8,
) -> DataFrame:
    """Forecast the pull requests opened per day from ``start_date``, alongside the actual counts.

    A repository's weekly rate is the exponentially weighted mean of its previous weeks, including
    inactive ones, so a dormant repository's rate decays toward zero. Weights decay by whole weeks to
    avoid weekday bias. The rate is distributed across the week by the repository's weekday seasonality,
    smoothed toward the global pattern when its history is sparse.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    days_before = F.datediff(F.lit(start_date), "day")
    daily_counts = (
        raw_df.select(
            "repository_name", "id", F.col("created_at").cast("date").alias("day")
        )
        .groupBy("repository_name", "day")
        .agg(F.count_distinct("id").alias("opened"))
    )

    def sum_weighted_intake(weekday: int) -> Column:
        is_past_weekday = (days_before > 0) & (weekday_index(F.col("day")) == weekday)
        weight = F.pow(decay, F.floor((days_before - 1) / 7))
        return F.sum(F.when(is_past_weekday, F.col("opened") * weight).otherwise(0.0))

    horizon_actuals = F.when(
        days_before.between(1 - horizon_days, 0), F.struct("day", "opened")
    )
    history_df = checkpoint(
        daily_counts.groupBy("repository_name")
        .agg(
            F.max(days_before).alias("age_days"),
            F.array(*map(sum_weighted_intake, range(7))).alias("own"),
            F.map_from_entries(F.collect_list(horizon_actuals)).alias("actual"),
        )
        .filter(F.col("age_days") > 0)
    )
    global_pattern = history_df.agg(
        F.array(*(F.sum(F.col("own")[day]) + 1 for day in range(7)))
    ).scalar()

    history_weeks = F.greatest(
        F.ceil(F.col("age_days") / 7), F.lit(_SHORTEST_HISTORY_WEEKS)
    )
    weekly_rate = (
        _array_sum(F.col("own")) * (1 - decay) / (1 - F.pow(decay, history_weeks))
    )
    weekday = weekday_index(F.col("forecast_date"))
    prior_count = (
        _GLOBAL_PATTERN_WEIGHT * F.get("common", weekday) / _array_sum(F.col("common"))
    )
    weekday_share = (F.get("own", weekday) + prior_count) / (
        _array_sum(F.col("own")) + _GLOBAL_PATTERN_WEIGHT
    )
    return (
        history_df.withColumn("common", global_pattern)
        .withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .withColumn("forecast_date", F.date_add(F.lit(start_date), "days_ahead"))
        .select(
            "repository_name",
            "forecast_date",
            F.zeroifnull(F.try_element_at("actual", "forecast_date")).alias(
                "actual_opened"
            ),
            (weekly_rate * weekday_share).alias("forecast_opened"),
        )
    )
