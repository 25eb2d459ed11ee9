"""Text quality classifier: a linear SVM over Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by hashed binary n-gram features, each scaled by its log-count ratio between the
classes. A hinge-loss model is fitted on them by dual coordinate descent (Hsieh et al., 2008).
Platt scaling, fitted on out-of-fold margins, converts margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.llm import arrays
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.frames import sample_labels, batched_text_udf
from galewatch.session import materialize

FEATURE_BITS = 20
CALIBRATION_FOLDS = 3
# Maps each byte to its shape class: uppercase, lowercase or non-ASCII, or digit. Other bytes map to themselves.
BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = BYTE_SHAPE_TABLE[128:] = ord("a")
BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


def extract_binary_features(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text, flattened, and per-text offsets.

    Features are word unigrams and bigrams, plus 1- to 3-grams of word shapes (first byte and last two).
    Binary features discard counts, so thermometer-encoded features are added for short texts and for
    consecutive repeated words.
    """
    words, offsets = texts.words()
    first_pos = words.bounds[:-1]
    last_pos = words.bounds[1:] - 1
    shapes = np.zeros(len(first_pos), np.int64)
    for positions in (first_pos, np.maximum(last_pos - 1, first_pos), last_pos):
        shapes = shapes << 8 | BYTE_SHAPE_TABLE[words.data[positions]]
    word_hashes = words.hashes()
    feature_groups = [
        arrays.ngram_hashes(word_hashes, offsets, size) for size in (1, 2)
    ]
    feature_groups += [
        arrays.ngram_hashes(arrays.mix64(shapes), offsets, size) for size in (1, 2, 3)
    ]
    word_counts = np.diff(offsets)
    repeat_counts = arrays.sums(
        (~arrays.changes(word_hashes, arrays.parent_indices(word_counts))).astype(
            np.int64
        ),
        offsets,
    )
    shortness = np.maximum(16 - (2 * np.log2(word_counts + 1)).astype(np.int64), 0)
    for salt, levels in enumerate(
        (shortness, 20 * repeat_counts // (word_counts + 1)), 1
    ):
        feature_groups.append(
            (
                arrays.mix64(
                    arrays.concat_ranges(np.full_like(levels, salt << 32), levels)
                ),
                arrays.sizes_to_offsets(levels),
            )
        )

    keys = [
        arrays.parent_indices(np.diff(group_offsets)) << FEATURE_BITS
        | (hashes >> 64 - FEATURE_BITS).view(np.int64)
        for hashes, group_offsets in feature_groups
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.changes(keys)]
    features = (keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return features, np.searchsorted(keys, np.arange(len(offsets)) << FEATURE_BITS)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over binary features that are scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return (
            float(self.weights[features] @ _scale_features(self.ratios, features))
            + self.bias
        )

    def probabilities(self, texts: TextBuffer) -> np.ndarray:
        features, offsets = extract_binary_features(texts)
        scaled = self.ratios[features].astype(np.float64)
        norms = np.sqrt(arrays.sums(scaled * scaled, offsets))
        margins = (
            arrays.sums(scaled * self.weights[features], offsets)
            / np.maximum(norms, 1e-12)
            + self.bias
        )
        return _sigmoid(self.slope * margins + self.intercept)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def log_count_ratios(
    feature_sets: list[np.ndarray], is_good: np.ndarray, smoothing: float = 20.0
) -> np.ndarray:
    """Compute each feature's log-count ratio of good to bad texts. Smoothing shrinks rare features towards zero."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for features, label in zip(feature_sets, is_good.tolist()):
        counts[int(label), features] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_counts = np.log(counts / class_fractions + smoothing)
    return log_counts[1] - log_counts[0]


def fit_linear_svm(
    feature_sets: list[np.ndarray], is_good: np.ndarray, cost: float, epochs: int = 12
) -> QualityModel:
    """Minimise hinge loss by dual coordinate descent, updating one example at a time."""
    ratios = log_count_ratios(feature_sets, is_good)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    duals = [0.0] * len(feature_sets)
    signs = np.where(is_good, 1.0, -1.0).tolist()
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        largest_step = 0.0
        for i in rng.permutation(len(feature_sets)).tolist():
            features = feature_sets[i].astype(np.intp)
            values = _scale_features(ratios, features)
            gradient = signs[i] * (float(weights[features] @ values) + bias) - 1
            # Divide by the squared norm, 2: the feature vector and the constant bias feature each have unit norm.
            step = min(max(duals[i] - gradient / 2, 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * signs[i] * values
                bias += step * signs[i]
                largest_step = max(largest_step, abs(step))
        if largest_step < 0.02 * cost:
            break
    return QualityModel(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method, with Platt's smoothed targets and a weak L2 penalty towards (1, 0)."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    initial_params = np.array([1.0, 0.0])
    params = initial_params
    for _ in range(50):
        probs = _sigmoid(design @ params)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 0.1 * np.eye(2)
        params = params - 0.5 * np.linalg.solve(
            hessian, design.T @ (probs - targets) + 0.1 * (params - initial_params)
        )
    return max(float(params[0]), 0.0), float(params[1])


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_features: int = 20_000_000,
    cost: float = 0.5,
) -> QualityModel:
    """Train on document text alone, using ``labels (doc_id, quality)`` where 1 is good and 0 is bad.

    Training uses a sample, selected by id hash, of at most ``max_rows`` labels and ``max_features`` non-zero
    features in total. Labels that are null, not 0 or 1, or have no matching document are ignored. Duplicate
    labels count once, and conflicting labels both count. With no labels, every score is 0.5.
    """
    valid_labels_df = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    ).select("doc_id", "quality")
    features_udf = batched_text_udf(
        lambda texts: arrays.to_list_array(*extract_binary_features(texts)),
        "array<int>",
    )
    labelled_df = docs.select("doc_id", "text").join(
        sample_labels(valid_labels_df.distinct(), max_rows), "doc_id"
    )
    sort_key = F.xxhash64("doc_id", "quality", "text").alias("order")
    examples_df = materialize(
        labelled_df.select(sort_key, "quality", features_udf("text").alias("set"))
    )
    sizes = (
        examples_df.select("order", F.size("set"))
        .orderBy("order")
        .limit(max_rows)
        .collect()
    )
    n_examples = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_features, "right"
    )
    feature_sets, is_good = [], []
    if n_examples:
        train_table = (
            examples_df.filter(F.col("order") <= sizes[n_examples - 1].order)
            .dropDuplicates(["order"])
            .toArrow()
        )
        for i in np.argsort(train_table["order"].to_numpy()).tolist():
            feature_sets.append(train_table["set"][i].values.to_numpy())
            is_good.append(train_table["quality"][i].as_py() == 1)
    is_good = np.array(is_good, bool)

    margins = np.zeros(len(feature_sets))
    folds = np.arange(len(feature_sets)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        fold_model = fit_linear_svm(
            [feature_sets[i] for i in np.flatnonzero(folds != fold)],
            is_good[folds != fold],
            cost,
        )
        margins[folds == fold] = [
            fold_model.margin(features)
            for features in feature_sets[fold::CALIBRATION_FOLDS]
        ]
    model = fit_linear_svm(feature_sets, is_good, cost)
    return QualityModel(
        model.ratios, model.weights, model.bias, *_fit_platt_scaling(margins, is_good)
    )


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Return a column with the probability that each row's ``text`` is of good quality.

    Null is treated as empty, and identical texts get identical scores. Texts are never truncated, so each text's
    features must fit in task memory. Other columns are ignored, and empty input produces empty output.
    """
    # Safe to broadcast: the model's two arrays total 8 MB regardless of corpus size.
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))
    score_udf = batched_text_udf(
        lambda texts: pa.array(
            QualityModel(**broadcast_params.value).probabilities(texts)
        ),
        "double",
    )
    return score_udf(docs["text"])


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(docs, model) >= threshold)
