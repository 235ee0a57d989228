"""Cluster repositories into segments with similar pull-request activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.functions.times import SATURDAY, SUNDAY, to_hours, weekday_index
from mergelens.operators.contributors import merges_by_author
from mergelens.operators.ranking import with_running_totals
from mergelens.operators.staging import flatten
from mergelens.session import checkpoint, run_concurrently

FEATURES = ("merge_share", "log_median_hours", "top_author_share", "weekend_share")

_REPOSITORY_KEY = ["repository_name"]


def _log_median_hours(prs: DataFrame) -> DataFrame:
    """Compute ``log1p`` of the median hours to merge for each repository.

    The median is found by rank, because unrounded durations have too many distinct values for a small histogram.
    """
    durations = prs.filter("is_merged").groupBy(
        *_REPOSITORY_KEY, (F.col("merged_at") - F.col("created_at")).alias("duration")
    )
    ranked = with_running_totals(
        durations.count(), _REPOSITORY_KEY, ["duration"], through=F.col("count")
    )
    preceding_count = F.col("through") - F.col("count")
    contains_median = F.col("through_total").between(
        2 * preceding_count, 2 * F.col("through")
    )
    median = F.greatest(F.avg(to_hours(F.col("duration"))), F.lit(0.0))
    return (
        ranked.filter(contains_median)
        .groupBy(*_REPOSITORY_KEY)
        .agg(F.log1p(median).alias("log_median_hours"))
    )


def repository_features(raw_df: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each repository with at least one merged pull request by a known author."""
    prs = flatten(raw_df)
    is_weekend = weekday_index(F.col("created_at")).isin(SATURDAY, SUNDAY)
    shares = prs.groupBy(*_REPOSITORY_KEY).agg(
        (F.count_if("is_merged") / F.count("*")).alias("merge_share"),
        (F.count_if(is_weekend) / F.count("*")).alias("weekend_share"),
    )
    top_author_share = (F.max("merged_prs") / F.sum("merged_prs")).alias(
        "top_author_share"
    )
    concentration = (
        merges_by_author(prs).groupBy(*_REPOSITORY_KEY).agg(top_author_share)
    )
    joined = shares.join(concentration, _REPOSITORY_KEY).join(
        _log_median_hours(prs), _REPOSITORY_KEY
    )
    return joined.select(*_REPOSITORY_KEY, *FEATURES)


def cluster_repositories(
    raw_df: DataFrame, num_segments: int = 4, num_inits: int = 4
) -> DataFrame:
    """Return ``repository_features`` with a k-means ``segment``, numbered from fastest to slowest merge time.

    Features are scaled to unit variance so that they contribute equally. K-means can converge to a poor
    local optimum, so the lowest-cost model from ``num_inits`` initialisations is used.
    """
    features_df = checkpoint(repository_features(raw_df))
    if not any(
        features_df.agg(*(F.min(name) < F.max(name) for name in FEATURES)).first()
    ):
        return features_df.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled").transform(
        features_df
    )
    scaled = (
        StandardScaler(inputCol="unscaled", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(scaled)

    models = run_concurrently(raw_df.sparkSession, fit_kmeans, range(num_inits))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_log_hours = [
        centroid[FEATURES.index("log_median_hours")]
        for centroid in best_model.clusterCenters()
    ]
    cluster_order = sorted(
        range(len(centroid_log_hours)), key=centroid_log_hours.__getitem__
    )
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return best_model.transform(scaled).select(
        *features_df.columns, segment.cast("int").alias("segment")
    )
