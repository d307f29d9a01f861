"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

A single weight vector scores each text, and ordered thresholds map the score to a grade:
``P(grade > k) = sigmoid(score - threshold[k])``. The features are whole words and their four- to eight-byte prefixes,
so an inflected insult is detected even if that exact form is absent from the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.adam import minimize, sigmoid
from tastemill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_lists,
    to_structs,
)
from tastemill.llm.texts import (
    BYTE_MASKS,
    Words,
    sliding_uint64_view,
    split_normalized_words,
    map_column,
    iter_slices,
)
from tastemill.operators.relational import get_latest_per_key, spread
from tastemill.sources.storage import materialize_with_metrics, release

STEM_BYTES = range(4, 9)
MAX_TRAINING_ROWS = 200_000


class FeatureCounts(NamedTuple):
    """A sparse text-by-feature count matrix in COO format, plus the word count of each text."""

    texts: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with weights for log feature counts and log word count, and ascending grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    thresholds: np.ndarray

    def exceedance(self, matrix: FeatureCounts) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        scores = np.bincount(
            matrix.texts,
            self.weights[matrix.features] * np.log1p(matrix.counts),
            len(matrix.n_words),
        )
        return sigmoid(
            (scores + self.length_weight * _length(matrix.n_words))[:, None]
            - self.thresholds
        )

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Compute the prediction columns of ``grade_toxicity`` for a batch of texts."""
        matrix = _count(texts, self.features)
        exceedance_probs = self.exceedance(matrix) * (matrix.n_words > 0)[:, None]
        return to_structs(
            toxic=exceedance_probs[:, 0] > 0.5,
            toxic_probability=exceedance_probs[:, 0].copy(),
            grade=(exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
            expected_severity=exceedance_probs.sum(axis=1),
        )


def grade_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id, toxic, toxic_probability``, the median ``grade`` and the ``expected_severity`` for each row.

    Every row is scored on its full text regardless of its id, and other columns are not read. A null text or one
    without words has severity 0.
    """
    schema = "struct<toxic boolean, toxic_probability double, grade int, expected_severity double>"
    return documents.select(
        "doc_id", map_column(model.assess, schema, "text").alias("found")
    ).select("doc_id", "found.*")


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    tiers: int = 1,
    max_rows: int = 20_000,
    max_features: int = 1000,
    lasso: float = 1.5,
) -> SeverityModel:
    """Fit a severity model on the documents in ``labels`` (``doc_id, grade``), where grades start at 0 for clean.

    For binary labels, ``tiers`` splits the highest grade into that many roughly equal-sized grades, based on each
    text's count of the terms that an initial fit identifies as toxic.

    At most ``max_rows`` labelled documents are sampled by a hash of the id. Spark selects the ``max_features``
    features most correlated with the grade, and only their counts are collected. ``lasso`` is the L1 penalty, in
    log-likelihood per unit of weight. Labels with a null id or a null or negative grade are ignored; duplicate ids
    keep the maximum grade and the maximum text. With no toxic examples, the model predicts every text as clean.
    """
    if not 0 < max_rows <= MAX_TRAINING_ROWS:
        raise ValueError(
            f"max_rows must be from 1 to {MAX_TRAINING_ROWS}, got {max_rows}"
        )
    valid_labels = labels.where(F.col("doc_id").isNotNull() & (F.col("grade") >= 0))
    max_grades = valid_labels.groupBy("doc_id").agg(
        F.max("grade").cast("int").alias("grade")
    )
    sampled_labels = max_grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = spread(
        get_latest_per_key(labelled, ["doc_id"], ["text"]), F.xxhash64("doc_id")
    )
    sample, metrics = materialize_with_metrics(deduplicated, mean=F.avg("grade"))
    if not metrics["mean"]:
        return SeverityModel(
            np.zeros(0, np.int64), np.zeros(0), 0.0, np.array([np.inf])
        )

    features = _select_features(sample, metrics["rows"], metrics["mean"], max_features)
    matrix, grades = _collect_training_data(sample, features)
    release(sample)
    model = _fit_ordinal_model(features, matrix, grades, lasso)
    if tiers > 1:
        model = _fit_ordinal_model(
            features,
            matrix,
            _split_highest_grade(grades, matrix, model.weights > 0, tiers),
            lasso,
        )
    nonzero = model.weights != 0
    return SeverityModel(
        features[nonzero], model.weights[nonzero], model.length_weight, model.thresholds
    )


def _length(n_words: np.ndarray) -> np.ndarray:
    """Return the log word count, centred on a typical text to decouple its weight from the thresholds in training."""
    return np.log1p(n_words) - 5


def _iter_feature_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and 64-bit keys of all occurrences, one feature type at a time."""
    text_indices = lengths_to_segment_ids(words.counts)
    lengths = words.ends - words.starts
    prefixes = sliding_uint64_view(words.data)[words.starts]
    yield text_indices, words.hashes().view(np.int64)
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        text_indices = text_indices[long_enough]
        lengths = lengths[long_enough]
        prefixes = prefixes[long_enough]
        yield text_indices, (prefixes & BYTE_MASKS[size]).view(np.int64)


def _count(texts: pa.Array, features: np.ndarray) -> FeatureCounts:
    words = split_normalized_words(texts)
    packed_coords = []
    for text_indices, keys in _iter_feature_occurrences(words):
        feature_indices = pc.index_in(keys, pa.array(features))
        packed_coords.append(
            text_indices[feature_indices.is_valid().to_numpy(False)] << 32
            | feature_indices.drop_null().to_numpy()
        )
    unique_coords, counts = np.unique(np.concatenate(packed_coords), return_counts=True)
    return FeatureCounts(
        unique_coords >> 32, unique_coords & 0xFFFFFFFF, counts, words.counts
    )


def _aggregate_feature_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency and grade sum of each feature, per slice of labelled texts."""
    for batch in batches:
        grades = batch["grade"].to_numpy()
        for texts in iter_slices(batch["text"]):
            text_indices, keys = map(
                np.concatenate,
                zip(*_iter_feature_occurrences(split_normalized_words(texts))),
            )
            occurrences = pa.table(
                {"feature": keys, "text": text_indices, "grade": grades[text_indices]}
            )
            deduplicated = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            totals = deduplicated.group_by("feature", use_threads=False).aggregate(
                [("grade", "count"), ("grade", "sum")]
            )
            yield from totals.to_batches()
            grades = grades[len(texts) :]


def _select_features(
    sample: DataFrame, n_texts: int, mean_grade: float, limit: int
) -> np.ndarray:
    """Select the features whose presence correlates most with the grade, among those in at least three texts."""
    partial_stats = sample.mapInArrow(
        _aggregate_feature_stats, "feature long, grade_count long, grade_sum long"
    )
    totals = partial_stats.groupBy("feature").agg(
        F.sum("grade_count").alias("texts"), F.sum("grade_sum").alias("grades")
    )
    doc_freq = F.col("texts")
    score = F.abs(F.col("grades") - doc_freq * mean_grade) / F.sqrt(
        doc_freq * (n_texts - doc_freq)
    )
    top_features = (
        totals.where(doc_freq.between(3, n_texts - 1))
        .orderBy(score.desc(), "feature")
        .limit(limit)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _count_features_per_row(texts: pa.Array, features: np.ndarray) -> pa.StructArray:
    matrix = _count(texts, features)
    offsets = lengths_to_offsets(np.bincount(matrix.texts, minlength=len(texts)))
    list_columns = {
        "features": to_lists(matrix.features, offsets),
        "counts": to_lists(matrix.counts, offsets),
    }
    return to_structs(**list_columns, n_words=matrix.n_words)


def _collect_training_data(
    sample: DataFrame, features: np.ndarray
) -> tuple[FeatureCounts, np.ndarray]:
    schema = "struct<features array<long>, counts array<long>, n_words long>"
    counts_col = map_column(
        partial(_count_features_per_row, features=features), schema, "text"
    )
    table = (
        sample.withColumn("found", counts_col)
        .select("doc_id", "grade", "found.*")
        .toArrow()
        .sort_by("doc_id")
    )
    flat_columns = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "counts")
    )
    text_indices = lengths_to_segment_ids(
        pc.list_value_length(table["features"]).to_numpy()
    )
    return (
        FeatureCounts(text_indices, *flat_columns, table["n_words"].to_numpy()),
        table["grade"].to_numpy(),
    )


def _fit_ordinal_model(
    features: np.ndarray, matrix: FeatureCounts, grades: np.ndarray, lasso: float
) -> SeverityModel:
    """Maximise the L1-penalised likelihood. Thresholds after the first use positive increments to stay ordered."""
    log_counts = np.log1p(matrix.counts)
    lengths = _length(matrix.n_words)
    weights = {
        "features": np.zeros(len(features)),
        "length": np.zeros(1),
        "steps": np.zeros(grades.max()),
    }

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([weights["steps"][0], *np.exp(weights["steps"][1:])])

    def compute_gradients() -> dict[str, np.ndarray]:
        scores = np.bincount(
            matrix.texts, weights["features"][matrix.features] * log_counts, len(grades)
        )
        scores = scores + weights["length"] * lengths
        bounds = np.array([-np.inf, *compute_thresholds(), np.inf])
        p_below = sigmoid(bounds[grades] - scores)
        p_above = sigmoid(scores - bounds[grades + 1])
        # A text's likelihood is (1 - p_below) * (1 - p_above) * (1 - exp(-width)), given its grade's interval width.
        width_term = 1 / np.expm1(np.minimum(np.diff(bounds), 50))[grades]
        score_grad = p_above - p_below
        bound_grad = np.bincount(
            grades, p_below + width_term, len(bounds)
        ) - np.bincount(grades + 1, p_above + width_term, len(bounds))
        return {
            "features": np.bincount(
                matrix.features, score_grad[matrix.texts] * log_counts, len(features)
            ),
            "length": (score_grad * lengths).sum(keepdims=True),
            "steps": np.cumsum(bound_grad[-2:0:-1])[::-1]
            * [1, *np.exp(weights["steps"][1:])],
        }

    minimize(
        weights,
        compute_gradients,
        steps=600,
        rate=0.1,
        lasso={"features": lasso, "length": lasso},
    )
    return SeverityModel(
        features, weights["features"], weights["length"].item(), compute_thresholds()
    )


def _split_highest_grade(
    grades: np.ndarray, matrix: FeatureCounts, is_toxic_term: np.ndarray, tiers: int
) -> np.ndarray:
    toxic_counts = np.bincount(
        matrix.texts, matrix.counts * is_toxic_term[matrix.features], len(grades)
    )
    is_highest = grades == grades.max()
    cutoffs = np.unique(
        np.quantile(
            toxic_counts[is_highest], np.arange(1, tiers) / tiers, method="lower"
        )
    )
    return grades + is_highest * np.searchsorted(cutoffs, toxic_counts)
