"""Predict the merge outcome and cycle time of newly opened pull requests.

Both models train on pull requests created before a cutoff date and score those created on or after it,
using only features available at creation. Repository and author are too high-cardinality for one-hot
encoding, so they are target-encoded with an ordinary aggregation and join. Title words use feature
hashing, so no word is dropped and no vocabulary is collected. The total regularisation penalty does not
grow with the dataset, so a word gets a non-zero weight once its own examples provide enough evidence.

``latest_df`` is the output of ``versions.get_latest_versions``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.functions.times import to_hours, weekday_index
from mergelens.operators.joins import lookup_nullable_key
from mergelens.session import materialize_as_parquet

# Columns to target-encode, each with its smoothing weight (a pseudo-count of examples at the global mean).
_TARGET_ENCODING_SMOOTHING = {"repository_name": 10, "author_id": 20}
_FOLDS = 10
_WORD_FEATURES = 2**16
_AUTHOR_TYPE_FEATURES = 2**8
_MIN_PROBABILITY = 0.001
_PENALTY = 4
_SOLVER_PARAMS = {
    "elasticNetParam": 0.9,
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-5,
}


def _title_words() -> Column:
    """Split the full title into lowercase words."""
    return F.array_remove(
        F.split(F.lower(F.coalesce("pr_title", F.lit(""))), r"\P{L}+"), ""
    )


def _with_target_encoding(
    df: DataFrame, train_df: DataFrame, key: str, label_mean: float
) -> DataFrame:
    """Add the smoothed deviation from ``label_mean`` for each ``key`` value, and a count-based confidence weight.

    Training rows are encoded out-of-fold. Otherwise a row's label would leak into its features, and
    the model would overfit to keys with few examples.
    """

    def sum_out_of_fold(value: Column) -> Column:
        sums = (
            F.sum(F.when(F.col("fold") != fold, value).otherwise(0))
            for fold in range(_FOLDS)
        )
        return F.array(*sums, F.sum(value))

    key_stats = (
        train_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            sum_out_of_fold(F.lit(1)).alias("counts"),
            sum_out_of_fold(F.col("label") - label_mean).alias("excesses"),
        )
    )
    count, residual_sum = (
        F.zeroifnull(F.get(name, "fold")) for name in ("counts", "excesses")
    )
    features = {
        f"{key}_record": residual_sum / (count + _TARGET_ENCODING_SMOOTHING[key]),
        f"{key}_experience": count / (count + _TARGET_ENCODING_SMOOTHING[key]),
    }
    return (
        lookup_nullable_key(df, key_stats, key, spread_by="pr_id")
        .withColumns(features)
        .drop("counts", "excesses")
    )


def _with_features(
    examples: DataFrame, train_df: DataFrame, label_mean: float
) -> DataFrame:
    """Add the ``features`` vector, derived only from the row itself and ``train_df``."""
    df = examples.withColumns(
        {f"weekday_{day}": F.col("weekday").eqNullSafe(day) for day in range(7)}
    )
    for key in _TARGET_ENCODING_SMOOTHING:
        df = _with_target_encoding(df, train_df, key, label_mean)
    df = HashingTF(
        inputCol="words", outputCol="bag", numFeatures=_WORD_FEATURES, binary=True
    ).transform(df)
    df = FeatureHasher(
        inputCols=["author_type"], outputCol="kind", numFeatures=_AUTHOR_TYPE_FEATURES
    ).transform(df)
    feature_cols = [name for name in df.columns if name not in examples.columns]
    # Clear the per-feature metadata that VectorAssembler adds, or it would be serialised with every downstream task.
    return (
        VectorAssembler(inputCols=feature_cols, outputCol="features")
        .transform(df)
        .withMetadata("features", {})
    )


def _fit_and_score(
    latest_df: DataFrame,
    cutoff: date,
    actual: Column,
    to_label: Callable[[Column], Column],
    estimator: Estimator,
    estimate: Column,
) -> DataFrame:
    """Fit a model and return ``pr_id``, ``actual`` and ``estimate`` for PRs created on or after ``cutoff``."""
    is_scored = F.col("created_at").cast("date") >= F.lit(cutoff)
    fold = F.when(is_scored, _FOLDS).otherwise(F.pmod(F.hash("pr_id"), F.lit(_FOLDS)))
    examples = materialize_as_parquet(
        latest_df.filter(is_scored | actual.isNotNull()).select(
            "pr_id",
            *_TARGET_ENCODING_SMOOTHING,
            "author_type",
            weekday_index(F.col("created_at")).alias("weekday"),
            _title_words().alias("words"),
            fold.alias("fold"),
            actual.alias("actual"),
            F.when(~is_scored, to_label(actual)).alias("label"),
        ),
        "examples",
    )
    is_training = F.col("fold") < _FOLDS
    train_df = examples.filter(is_training)
    count, label_mean, labels_vary = train_df.agg(
        F.count("*"), F.avg("label"), F.min("label") < F.max("label")
    ).first()
    if not labels_vary:
        constant_estimate = F.lit(label_mean).cast("double").alias("estimate")
        return examples.filter(~is_training).select(
            "pr_id", "actual", constant_estimate
        )

    columns = ["pr_id", "fold", "actual", "label", "features"]
    features_df = materialize_as_parquet(
        _with_features(examples, train_df, label_mean).select(*columns), "features"
    )
    model = estimator.fit(
        features_df.filter(is_training), {estimator.regParam: _PENALTY / count}
    )
    scored = model.transform(features_df.filter(~is_training))
    return scored.select("pr_id", "actual", estimate.alias("estimate"))


def predict_merge_outcome(latest_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the merge probability of each pull request created on or after ``cutoff``.

    ``was_merged`` is the actual outcome, or null while the pull request is open. It is not used for scoring.
    """
    was_merged = F.when(F.col("is_merged"), True).when(
        F.col("pr_state") == "closed", False
    )
    scored = _fit_and_score(
        latest_df,
        cutoff,
        actual=was_merged,
        to_label=lambda outcome: outcome.cast("double"),
        estimator=LogisticRegression(**_SOLVER_PARAMS),
        estimate=vector_to_array(F.col("probability"))[1],
    )
    lower_clipped = F.greatest(
        F.coalesce("estimate", F.lit(0.5)), F.lit(_MIN_PROBABILITY)
    )
    clipped_df = scored.withColumn(
        "estimate", F.least(lower_clipped, F.lit(1 - _MIN_PROBABILITY))
    )
    return clipped_df.toDF("pr_id", "was_merged", "merge_probability")


def predict_cycle_time(latest_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the typical hours to merge for each pull request created on or after ``cutoff``.

    Cycle times are long-tailed, so the linear model uses a log-transformed target. ``actual_hours`` is
    null if the pull request is unmerged or its merge timestamp precedes its creation.
    """
    hours = to_hours(F.col("merged_at") - F.col("created_at"))
    scored = _fit_and_score(
        latest_df,
        cutoff,
        actual=F.when(hours >= 0, hours),
        to_label=F.log1p,
        estimator=LinearRegression(**_SOLVER_PARAMS, solver="l-bfgs"),
        estimate=F.col("prediction"),
    )
    predictions = scored.withColumn(
        "estimate", F.expm1(F.greatest("estimate", F.lit(0.0)))
    )
    return predictions.toDF("pr_id", "actual_hours", "predicted_hours")
