"""Shared classifier utilities: folds, bounded sampling, sparse matrices, optimisation and calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.llm.batches import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
)
from mergelens.operators.joins import broadcast_if_small

MAX_CLASSES = 256
SPARSE_FIELDS = "features array<int>, values array<float>"


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def balanced_sample(df: DataFrame, max_examples: int, *key_columns: str) -> DataFrame:
    """Sample up to roughly ``max_examples`` rows, stratified with an equal quota per ``label``.

    Rows are selected by the hash of ``key_columns``, added as ``draw``, so the selection is deterministic
    and does not shuffle them. ``stands_for`` is the sample weight (the inverse sampling fraction).
    Use ``collect_sample`` to enforce a strict limit.
    """
    counts = df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"Cannot learn more than {MAX_CLASSES} different labels.")
    fractions = [
        F.lit(item)
        for label, count in counts
        for item in (label, max_examples / len(counts) / count)
    ]
    fraction = F.create_map(*fractions)[F.col("label")] if counts else F.lit(1.0)
    hashed = df.withColumns(
        {
            "draw": F.xxhash64(*key_columns),
            "stands_for": 1 / F.least(fraction, F.lit(1.0)),
        }
    )
    return hashed.filter(F.pmod("draw", F.lit(2**48)) / 2**48 < fraction)


def collect_sample(sample: DataFrame, max_examples: int) -> pa.Table:
    """Collect at most ``max_examples`` sampled rows in a deterministic pseudorandom order."""
    return sample.orderBy("draw", "label").limit(max_examples).toArrow()


def prior_shift(examples: pa.Table, labels: np.ndarray, num_classes: int) -> np.ndarray:
    """Return the per-class logit offsets that restore the class priors after training on a balanced sample."""
    shift = np.zeros(num_classes)
    shift[labels] = np.log(examples["stands_for"].to_numpy())
    return shift


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id`` from rows where ``column`` is 0 or 1. Conflicts resolve to 1."""
    non_null = labels.select(
        "doc_id", F.col(column).cast("int").alias("label")
    ).dropna()
    return (
        non_null.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Join ``docs`` to a ``balanced_sample`` of ``labels``, the output of ``binary_labels``."""
    return docs.join(
        broadcast_if_small(balanced_sample(labels, max_examples, "doc_id")), "doc_id"
    )


class SparseRows(NamedTuple):
    """A CSR sparse matrix: row ``i`` holds the features and values at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseRows:
        """Build a matrix from the ``SPARSE_FIELDS`` columns of an Arrow table."""
        offsets = lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy())
        return cls(
            offsets,
            *(
                pc.list_flatten(table[name]).to_numpy()
                for name in ("features", "values")
            ),
        )

    def columns(self) -> Columns:
        """Convert the matrix to the ``SPARSE_FIELDS`` columns."""
        return {
            "features": to_list_array(self.offsets, self.features.astype(np.int32)),
            "values": to_list_array(self.offsets, self.values.astype(np.float32)),
        }

    def take(self, indices: np.ndarray) -> SparseRows:
        """Select the rows at ``indices``, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = expand_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row."""
        non_empty = self.offsets[:-1] < self.offsets[1:]
        sums = np.zeros(len(non_empty))
        sums[non_empty] = np.add.reduceat(entry_values, self.offsets[:-1][non_empty])
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per feature."""
        return self.row_sums(weights.take(self.features) * self.values)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits of shape (rows, classes) from weights of shape (classes, features)."""
        return np.column_stack([self.dot(class_weights) for class_weights in weights])

    def feature_sums(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(
            self.features, self.spread(row_values) * self.values, num_features
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Ftrl(NamedTuple):
    """Follow-the-regularised-leader optimiser with elastic-net penalties (McMahan et al., 2013).

    Learning rates are per coordinate. A weight stays exactly 0 until its accumulated gradient exceeds ``l1``
    in magnitude.
    """

    rate: float = 2.0
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 8

    def fit(
        self, rows: SparseRows, labels: np.ndarray, num_classes: int, num_features: int
    ) -> np.ndarray:
        """Fit a multinomial logistic regression and return its weights, one row per class."""
        z, grad_sq_sum = np.zeros((2, num_classes, num_features), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), self.batch_size):
                batch_indices = order[start : start + self.batch_size]
                batch = rows.take(batch_indices)
                feature_ids, local_ids = np.unique(batch.features, return_inverse=True)
                batch, old_sq_sum = (
                    batch._replace(features=local_ids),
                    grad_sq_sum[:, feature_ids],
                )
                weights = self._leader(z[:, feature_ids], old_sq_sum)
                errors = softmax(batch.logits(weights))
                errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
                gradient = np.stack(
                    [batch.feature_sums(error, len(feature_ids)) for error in errors.T]
                )
                grad_sq_sum[:, feature_ids] = new_sq_sum = old_sq_sum + gradient**2
                z[:, feature_ids] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.rate * weights
                )
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((1 + np.sqrt(grad_sq_sum)) / self.rate + self.l2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises log loss on held-out examples (Guo et al., 2017).

    Targets are smoothed as in Platt scaling, so that n correctly classified examples do not imply
    an error rate far below 1/n. Returns 1 if there are no examples.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_examples + 2) / (num_classes - 1))
    targets[np.arange(num_examples), labels] = (num_examples + 1) / (num_examples + 2)
    low, high = 0.01, 100.0
    while high / low > 1.001:
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
