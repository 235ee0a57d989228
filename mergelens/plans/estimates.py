"""Sketches, samples and models. These have no single correct result, so there is no reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mergelens.models import forecast, predictions, segments, shifts
from mergelens.operators import sketches
from mergelens.plans.common import read_latest, read_raw, read_registry, read_staged

TRAINING_CUTOFF = date(2024, 7, 1)
FIRST_FORECAST_DAY = date(2024, 12, 1)


def approx_cycle_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cycle-time percentiles per registered repository and overall."""
    staged = read_staged(spark, data_dir)
    registry = read_registry(spark, data_dir)
    return sketches.approx_cycle_time_percentiles(staged, registry)


def approx_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts by month and trailing quarter, per repository and overall."""
    return sketches.approx_active_contributors(read_raw(spark, data_dir))


def approx_heavy_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: authors, mainly bots, with at least 0.5% of all merges."""
    return sketches.approx_heavy_contributors(read_raw(spark, data_dir))


def sampled_cycle_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of each repository's merges within the cap, small enough to plot."""
    return sketches.sampled_cycle_time_points(read_latest(spark, data_dir))


def merge_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the merge probability of each pull request opened since ``TRAINING_CUTOFF``."""
    return predictions.predict_merge_outcome(
        read_latest(spark, data_dir), TRAINING_CUTOFF
    )


def cycle_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cycle time in hours of each pull request opened since ``TRAINING_CUTOFF``."""
    return predictions.predict_cycle_time(read_latest(spark, data_dir), TRAINING_CUTOFF)


def intake_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each repository's daily intake for the four weeks starting on ``FIRST_FORECAST_DAY``."""
    return forecast.forecast_intake(read_raw(spark, data_dir), FIRST_FORECAST_DAY)


def repository_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories into four segments by merge rate, speed, concentration and weekend activity."""
    return segments.cluster_repositories(read_raw(spark, data_dir))


def velocity_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points that mark a sustained shift in a repository's merge velocity."""
    return shifts.detect_velocity_shifts(read_latest(spark, data_dir))
