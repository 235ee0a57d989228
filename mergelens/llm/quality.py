"""Document quality classification by co-training (Blum and Mitchell, 1998).

Two classifiers use separate feature views. The content view has character and word features. The metadata
view has only crawl metadata: origin, size, compressed size and line layout. In each round both are fitted
and calibrated, Spark scores every unlabelled document, and each view receives the other's high-confidence
predictions as pseudo-labels. A final logistic regression blends the two calibrated views.

The texts are scanned once; all rounds use a materialised table of about forty small integers per document.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.llm.batches import Columns, annotate, lengths_to_offsets, expand_ranges
from mergelens.llm.learning import (
    Ftrl,
    SparseRows,
    balanced_sample,
    binary_labels,
    collect_sample,
    fit_temperature,
    prior_shift,
)
from mergelens.llm.words import CharacterTable, RollingHash, code_points, split_words
from mergelens.operators.joins import lookup
from mergelens.session import materialize_as_parquet

VIEWS = ("content", "metadata")

# Unicode categories: upper-case letters, other letters, numbers, punctuation, symbols and whitespace.
_CHARACTER_CLASSES = ("Lu", "L", "N", "P", "S", "Z", "")
_CHARACTER_CLASS_TABLE = CharacterTable(
    lambda char: [
        unicodedata.category(char).startswith(prefix) for prefix in _CHARACTER_CLASSES
    ].index(True)
)
_SENTENCE_ENDS = tuple(".?\"'”。")
_TOP_WORD_COUNT = 8

# A view is a list of feature ids. Ids below _HASHED_FEATURE_OFFSET are thermometer-encoded bins: each also
# activates its feature's lower bins, so the fitted effect is a step function. The rest are hashed features.
_NUM_BINS = 32
_HASHED_FEATURE_OFFSET = 32 * _NUM_BINS
_NUM_HASHED_FEATURES = 2**16
_NUM_FEATURES = _HASHED_FEATURE_OFFSET + _NUM_HASHED_FEATURES

_OPTIMISER = Ftrl(rate=0.15, l1=0.3, l2=1.0, epochs=6, batch_size=16)
_CALIBRATION_STRIDE = 4


def _bin_features(ratios: Sequence[float], sizes: Sequence[float]) -> np.ndarray:
    """Bin ratios on a square-root scale and sizes on a log scale, and return their feature ids."""
    scaled = np.concatenate(
        [np.sqrt(ratios) * (_NUM_BINS - 1), 2 * np.log2(1 + np.array(sizes))]
    )
    return np.minimum(scaled, _NUM_BINS - 1).astype(np.int32) + _NUM_BINS * np.arange(
        len(scaled), dtype=np.int32
    )


def _extract_content_features(texts: Sequence[str]) -> Iterator[np.ndarray]:
    (codes, bounds), words = code_points(texts), split_words(texts)
    classes = _CHARACTER_CLASS_TABLE(codes)
    word_lengths = words.stops - words.starts
    trigrams = RollingHash(words.hashes).windows(3)
    for row, text in enumerate(texts):
        start, stop = words.offsets[row : row + 2]
        num_words = max(1, stop - start)
        lengths = word_lengths[start:stop]
        vocab, counts = np.unique(words.hashes[start:stop], return_counts=True)
        class_counts = np.bincount(
            classes[bounds[row] + 1 : bounds[row + 1] - 1],
            minlength=len(_CHARACTER_CLASSES),
        )
        duplicate_trigrams = np.count_nonzero(
            np.diff(np.sort(trigrams[start : max(start, stop - 2)])) == 0
        )
        word_stats = [
            len(vocab),
            counts.max(initial=1) - 1,
            duplicate_trigrams,
            np.count_nonzero(lengths <= 3),
        ]
        ratios = [*class_counts / max(1, len(text)), *np.array(word_stats) / num_words]
        top_words = (
            vocab[np.argsort(-counts, kind="stable")[:_TOP_WORD_COUNT]]
            % _NUM_HASHED_FEATURES
            + _HASHED_FEATURE_OFFSET
        )
        yield np.concatenate(
            [
                _bin_features(ratios, [lengths.sum() / num_words]),
                top_words.astype(np.int32),
            ]
        )


def _extract_layout_features(texts: Sequence[str]) -> Iterator[np.ndarray]:
    compressor = zstandard.ZstdCompressor(level=1)
    for text in texts:
        lines, encoded = text.split("\n"), text.encode()
        num_punctuated = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
        compression_ratio = len(compressor.compress(encoded)) / max(1, len(encoded))
        num_sentences = 1 + text.count(". ") + text.count(".\n")
        yield _bin_features(
            [
                num_punctuated / len(lines),
                1 - len(set(lines)) / len(lines),
                min(1, compression_ratio),
            ],
            [
                len(encoded),
                len(lines),
                len(text) / len(lines),
                max(map(len, lines)),
                len(text) / num_sentences,
            ],
        )


def extract_features(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and both feature views of each full text. ``metadata_columns`` describe its origin."""

    def featurise(texts: list[str]) -> Columns:
        return {
            "content": list(_extract_content_features(texts)),
            "layout": list(_extract_layout_features(texts)),
        }

    hashed = (
        F.pmod(F.hash(F.lit(name), name), F.lit(_NUM_HASHED_FEATURES))
        + _HASHED_FEATURE_OFFSET
        for name in metadata_columns
    )
    pages = docs.select(
        "doc_id", "text", F.array(*hashed).cast("array<int>").alias("origin")
    )
    features = annotate(pages, featurise, "content array<int>, layout array<int>")
    return features.select(
        "doc_id", "content", F.concat("layout", "origin").alias("metadata")
    )


def _to_feature_matrix(view: pa.Array | pa.ChunkedArray) -> SparseRows:
    feature_ids = pc.list_flatten(view).to_numpy()
    bins = np.where(feature_ids < _HASHED_FEATURE_OFFSET, feature_ids % _NUM_BINS, 0)
    offsets = lengths_to_offsets(bins + 1)[
        lengths_to_offsets(pc.list_value_length(view).to_numpy())
    ]
    return SparseRows(
        offsets,
        expand_ranges(feature_ids - bins, bins + 1),
        np.ones(offsets[-1], np.float32),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class QualityModel(NamedTuple):
    """Calibrated weights per view, plus ``blend`` coefficients for the two logits and an intercept.

    The views are fitted on balanced samples; ``prior`` is the log-odds offset that restores the class priors.
    """

    weights: dict[str, np.ndarray]
    blend: np.ndarray
    prior: float

    def logits(self, *views: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return one column of logits per view, plus a column of ones for the intercept."""
        logits = [
            _to_feature_matrix(view).dot(self.weights[name])
            for name, view in zip(VIEWS, views)
        ]
        return np.column_stack([*logits, np.ones(len(views[0]))])


def _fit_view(view: str, train_set: pa.Table, calibration: pa.Table) -> np.ndarray:
    weights = _OPTIMISER.fit(
        _to_feature_matrix(train_set[view]),
        train_set["label"].to_numpy(),
        2,
        _NUM_FEATURES,
    )
    temperature = fit_temperature(
        _to_feature_matrix(calibration[view]).logits(weights),
        calibration["label"].to_numpy(),
    )
    return (weights[1] - weights[0]) / temperature


def _fit(
    train_sets: dict[str, pa.Table], calibration: pa.Table, prior: float
) -> QualityModel:
    """Fit both views, then fit their blend with Newton's method, regularised towards a simple average."""
    mean_blend = np.array([0.5, 0.5, 0.0])
    model = QualityModel(
        {view: _fit_view(view, train_sets[view], calibration) for view in VIEWS},
        mean_blend,
        prior,
    )
    logits = model.logits(*(calibration[view] for view in VIEWS))
    blend = mean_blend.copy()
    for _ in range(50):
        predicted = _sigmoid(logits @ blend)
        gradient = (
            logits.T @ (predicted - calibration["label"].to_numpy())
            + blend
            - mean_blend
        )
        step = np.linalg.solve(
            (logits.T * predicted * (1 - predicted)) @ logits + np.eye(3), gradient
        )
        blend -= step / max(1, 4 * np.abs(step).max())
    return model._replace(blend=blend)


def _add_scores(features: DataFrame, model: QualityModel) -> DataFrame:
    broadcast_model = features.sparkSession.sparkContext.broadcast(model)
    score_columns = [*(f"{view}_score" for view in VIEWS), "score"]

    def score_batch(content: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = broadcast_model.value.logits(content, metadata)
        logits[:, -1] = logits @ broadcast_model.value.blend
        return pa.StructArray.from_arrays(
            list(_sigmoid(logits.T + broadcast_model.value.prior)), score_columns
        )

    score_udf = F.arrow_udf(
        score_batch, ", ".join(f"{name} double" for name in score_columns)
    ).asNondeterministic()
    return features.withColumn("scores", score_udf(*VIEWS)).select(
        *features.columns, "scores.*"
    )


def _pseudo_labels(
    scored: DataFrame, teacher: str, min_confidence: float, quota: int
) -> pa.Table:
    """Sample about ``quota`` documents per class from the ``teacher`` view's high-confidence predictions."""
    probability = F.col(f"{teacher}_score")
    confident = scored.filter(
        F.greatest(probability, 1 - probability) >= min_confidence
    )
    labelled = confident.select(
        "doc_id", *VIEWS, F.round(probability).cast("int").alias("label")
    )
    return collect_sample(
        balanced_sample(labelled, 2 * quota, "doc_id", *VIEWS), 2 * quota
    )


def co_train(
    features: DataFrame,
    rounds: int = 2,
    confidence: float = 0.95,
    per_round: int = 400,
    max_examples: int = 8000,
) -> QualityModel:
    """Co-train both views on the output of ``extract_features``, with a ``label`` of 0, 1 or null.

    Uses at most ``max_examples`` labelled rows and holds out a quarter of them for calibration. Each
    round raises a view's per-class pseudo-label quota by ``per_round`` or the number of labelled
    minority-class examples, whichever is smaller. Pseudo-labels are reselected every round so that
    early errors do not persist.
    """
    labelled = features.filter(F.col("label").isNotNull())
    examples = collect_sample(
        balanced_sample(labelled, max_examples, "doc_id"), max_examples
    )
    labels = examples["label"].to_numpy()
    class_counts = np.bincount(labels, minlength=2)
    prior = np.diff(prior_shift(examples, labels, 2)).item()

    examples = examples.select([*VIEWS, "label"])
    held_out = np.arange(len(examples)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    seed_set = examples.filter(~held_out)
    calibration = examples.filter(held_out)
    model = _fit(dict.fromkeys(VIEWS, seed_set), calibration, prior)
    for round_num in range(1, rounds + 1) if class_counts.all() else ():
        quota = round_num * min(per_round, int(class_counts.min()))
        scored = materialize_as_parquet(
            _add_scores(features.filter(F.col("label").isNull()), model), "beliefs"
        )
        train_sets = {}
        for teacher, student in permutations(VIEWS):
            pseudo_labelled = _pseudo_labels(scored, teacher, confidence, quota).select(
                seed_set.column_names
            )
            train_sets[student] = pa.concat_tables(
                [seed_set, pseudo_labelled.cast(seed_set.schema)]
            )
        model = _fit(train_sets, calibration, prior)
    return model


def classify(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    **train_kwargs,
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score`` and the blended ``score`` for each document.

    Each score is the probability that ``labels.quality`` is 1. ``train_kwargs`` are passed to ``co_train``.
    Null text is scored as an empty string, and null metadata is a separate category. Null labels and labels
    with no matching document are ignored, and conflicting labels resolve to 1. Without labels every score
    is 0.5. Duplicate rows get the same scores.
    """
    labelled = lookup(
        extract_features(docs, metadata_columns),
        binary_labels(labels, "quality"),
        ["doc_id"],
        "left",
    )
    features = materialize_as_parquet(labelled, "quality-views")
    return _add_scores(features, co_train(features, **train_kwargs)).drop(
        *VIEWS, "label"
    )
