"""A quality classifier for graded ratings: cumulative-link ordinal regression on hashed text.

A single weight vector scores each document, and ordered thresholds map the score to grades:
``P(grade >= k) = sigmoid(score - threshold[k])`` (McCullagh, 1980). Unlike with one classifier per
grade, the cumulative probabilities are monotonic and all ratings train the same weights.
"""

import operator
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise, repeat, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import apply_text_udf
from replenish.llm.columns import row_key, sanitized_text, with_struct_fields
from replenish.sources.folders import materialize

N_FEATURES = 2**20

_FEATURE_FIELDS = "slots array<int>, values array<float>"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Word shapes preserve punctuation and length, and map letters and digits to their character class.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnopqrstuvwxyz"
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)
_WORD_SEED, _SHAPE_SEED, _TRAIT_SEED = 0, 1, 2
_WORD_VALUE = 0.2
_TRAIT_VALUE = 0.5
_STEM_BYTES = (4, 6)
_BATCH_ROWS = 32
_STEP = 6.0
_THRESHOLD_STEP = 1.5
_SMOOTHING = 1.0
_PRIOR_COUNT = 10


@dataclass(frozen=True, eq=False)
class GradeModel:
    """Ordinal model. ``thresholds[k]`` separates ``grades[k]`` and ``grades[k + 1]``; both ascend."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def tail_probability(self, score: Column, min_grade: int) -> Column:
        """Return the probability that the grade is at least ``min_grade``."""
        n_lower = sum(grade < min_grade for grade in self.grades)
        if n_lower in (0, len(self.grades)):
            return F.lit(float(n_lower == 0))
        return 1 / (1 + F.exp(self.thresholds[n_lower - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        expected = F.lit(float(self.grades[0]))
        for prev_grade, grade in zip(self.grades, self.grades[1:]):
            expected += (grade - prev_grade) * self.tail_probability(score, grade)
        return expected


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 20_000,
    epochs: int = 24,
    l1_penalty: float = 2.0,
) -> GradeModel | None:
    """Train on ``ratings`` (``doc_id``, integer ``grade``). Return None if no document is rated.

    At most ``max_ratings`` ratings are sampled by a hash of ``doc_id``. Features are extracted on
    the executors and collected to the driver. Ratings with nulls or no matching document are
    dropped, identical rows are deduplicated, and conflicting ratings of a document are all kept.
    """
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("long")).dropna().distinct()
    )
    valid_ratings = valid_ratings.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "grade"]
    sampled_ratings = F.broadcast(valid_ratings.orderBy(sort_keys).limit(max_ratings))
    rated_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        sampled_ratings, "doc_id"
    )
    features = apply_text_udf(docs.sparkSession, text_features, _FEATURE_FIELDS)
    features_df = rated_docs.select(
        "doc_id", "grade", row_key().alias("key"), features.alias("features")
    )
    features_df = materialize(features_df, "rated-features")
    # Reapply the limit, since the join fans out when several texts share a doc_id.
    sample_df = (
        features_df.drop("features")
        .distinct()
        .orderBy(*sort_keys, "key")
        .limit(max_ratings)
    )
    features_df = features_df.join(
        F.broadcast(sample_df), ["key", "grade"], "left_semi"
    )
    features_df = features_df.dropDuplicates(["key", "grade"]).withColumn(
        "draw", F.xxhash64("key", "grade")
    )
    examples = features_df.select("draw", "grade", "features.*").toArrow()
    return _fit(examples, epochs, l1_penalty) if examples.num_rows else None


def grade_documents(
    docs: DataFrame,
    model: GradeModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``quality_score``, ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``kept`` is true when ``P(grade >= min_grade)`` is at least ``min_probability``. If ``model`` is
    None, ``kept`` is always true and the other three columns are null. Every row is scored on its
    full text without a shuffle, regardless of its id or duplicates. Null text is treated as empty.
    Existing columns with these names are overwritten.
    """
    if model is None:
        score_cols = ["quality_score", "expected_grade", "tail_probability"]
        null_scores = dict.fromkeys(score_cols, F.lit(None).cast("double"))
        return docs.withColumns(null_scores | {"kept": F.lit(True)})
    weights = model.weights

    def score_text(text: str) -> tuple[float]:
        indices, values = text_features(text)
        return (float((weights[indices] * values).sum(dtype=np.float64)),)

    scored_df = with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, score_text, "quality_score double")
    )
    score = F.col("quality_score")
    tail_probability = model.tail_probability(score, min_grade)
    return scored_df.withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": tail_probability,
            "kept": tail_probability >= min_probability,
        }
    )


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices and values for words, stems, word shapes and style.

    Word features are not normalised by length, so a long text cannot dilute a term such as a slur.
    """
    data = text.encode()
    words = data.translate(None, _PUNCTUATION).lower().split()
    shape_text = data.translate(_CHAR_SHAPE_TABLE)
    terms, shapes, style_features = (
        dict.fromkeys(words),
        Counter(shape_text.split()),
        _extract_style_features(words, shape_text),
    )
    terms |= dict.fromkeys([word[:size] for size in _STEM_BYTES for word in terms])
    hashes = [
        *map(zlib.crc32, terms, repeat(_WORD_SEED)),
        *map(zlib.crc32, shapes, repeat(_SHAPE_SEED)),
        *map(zlib.crc32, style_features, repeat(_TRAIT_SEED)),
    ]
    shape_values = np.sqrt(np.fromiter(shapes.values(), float) / max(shapes.total(), 1))
    values = (
        np.full(len(terms), _WORD_VALUE),
        shape_values,
        np.full(len(style_features), _TRAIT_VALUE),
    )
    indices = np.array(hashes) & (N_FEATURES - 1)
    return indices.astype(np.int32), np.concatenate(values, dtype=np.float32)


def _extract_style_features(words: list[bytes], shape_text: bytes) -> list[bytes]:
    """Return a lexical diversity token, plus one token per 10% step that each style ratio reaches.

    This thermometer encoding lets a linear model penalise only heavy repetition or punctuation.
    """
    n_words = max(len(words), 1)
    n_bytes = max(len(shape_text), 1)
    n_distinct = len(set(words))
    bigrams = list(pairwise(words))
    ratios = {
        b"stutters": sum(starmap(operator.eq, bigrams)) / n_words,
        b"repeated words": (len(words) - n_distinct) / n_words,
        b"repeated pairs": (len(bigrams) - len(set(bigrams))) / n_words,
        b"punctuation": (
            len(shape_text) - len(shape_text.translate(None, _PUNCTUATION))
        )
        / n_bytes,
        b"capitals": shape_text.count(b"A") / n_bytes,
        b"digits": shape_text.count(b"0") / n_bytes,
    }
    ratio_tokens = [
        b"%b %d" % (name, n)
        for name, ratio in ratios.items()
        for n in range(int(10 * ratio))
    ]
    return [b"variety %d" % (n_distinct**2 // n_words).bit_length(), *ratio_tokens]


def _fit(examples: pa.Table, epochs: int, l1_penalty: float) -> GradeModel:
    """Fit sparse weights by maximum likelihood using FTRL-Proximal (McMahan et al., 2013).

    Thresholds after the first are parameterised as log gaps, which keeps them ordered. Parameters
    are averaged over the second half of the epochs to reduce sensitivity to the final batches.
    """
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(label_cdf / (1 - label_cdf))
    gaps = np.concatenate([initial_thresholds[:1], np.log(np.diff(initial_thresholds))])
    gap_grad_sq_sum = np.zeros_like(gaps)
    ftrl_z = np.zeros(N_FEATURES)
    grad_norms = np.zeros(N_FEATURES)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([*gaps[:1], *np.exp(gaps[1:])])

    def compute_weights(ftrl_z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (
            (ftrl_z.clip(-l1_penalty, l1_penalty) - ftrl_z)
            * _STEP
            / (_SMOOTHING + grad_norms)
        )

    order = np.argsort(examples["draw"].to_numpy())
    all_indices = examples["slots"].to_numpy()
    all_values = examples["values"].to_numpy()
    feature_scales = _log_count_ratios(all_indices, labels)
    batches = []
    for rows in np.split(order, range(_BATCH_ROWS, len(order), _BATCH_ROWS)):
        indices, inverse = np.unique(
            np.concatenate(all_indices[rows]), return_inverse=True
        )
        batches.append(
            (rows, indices, inverse.astype(np.min_scalar_type(len(indices))))
        )

    def train_batch(rows: np.ndarray, indices: np.ndarray, inverse: np.ndarray) -> None:
        values = np.concatenate(all_values[rows])
        batch_labels = labels[rows]
        sizes = np.fromiter(map(len, all_values[rows]), int)
        scale = feature_scales.take(indices)
        batch_z = ftrl_z.take(indices)
        batch_norms = grad_norms.take(indices)
        weights = compute_weights(batch_z, batch_norms)
        scores = np.add.reduceat(
            (weights * scale).take(inverse) * values, np.cumsum(sizes) - sizes
        )

        bounds = np.array([-np.inf, *compute_thresholds(), np.inf])
        p_below = _sigmoid(bounds[batch_labels] - scores)
        p_above = _sigmoid(scores - bounds[batch_labels + 1])
        weight_grad = (
            np.bincount(inverse, np.repeat(p_above - p_below, sizes) * values) * scale
        )
        grad_norms[indices] = new_norms = np.sqrt(batch_norms**2 + weight_grad**2)
        ftrl_z[indices] = (
            batch_z + weight_grad - (new_norms - batch_norms) / _STEP * weights
        )

        width_term = 1 / np.expm1(np.minimum(np.diff(bounds), 50)[batch_labels])
        bound_grad = np.bincount(batch_labels, p_below + width_term, len(bounds))
        bound_grad -= np.bincount(batch_labels + 1, p_above + width_term, len(bounds))
        gap_grad = np.cumsum(bound_grad[-2:0:-1])[::-1]
        gap_grad[1:] *= np.exp(gaps[1:])
        gap_grad_sq_sum[:] += gap_grad**2
        gaps[:] -= _THRESHOLD_STEP * gap_grad / (_SMOOTHING + np.sqrt(gap_grad_sq_sum))

    rng = np.random.default_rng(0)
    n_averaged = epochs - epochs // 2
    avg_weights = np.zeros(N_FEATURES)
    avg_thresholds = np.zeros_like(gaps)
    for epoch in range(epochs):
        for batch_idx in rng.permutation(len(batches)):
            train_batch(*batches[batch_idx])
        if epoch >= epochs // 2:
            avg_weights += (
                compute_weights(ftrl_z, grad_norms) * feature_scales / n_averaged
            )
            avg_thresholds += compute_thresholds() / n_averaged
    return GradeModel(
        tuple(grades.tolist()),
        tuple(avg_thresholds.tolist()),
        avg_weights.astype(np.float32),
    )


def _log_count_ratios(indices: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each feature's maximum log-count ratio across grades (Wang and Manning, 2012).

    Scaling by this ratio stops the neutral words in a long text from outweighing informative ones.
    """
    n_occurrences = sum(map(len, indices))
    max_scaled_counts, total_counts = np.zeros((2, N_FEATURES))
    for label in np.unique(labels):
        counts = np.zeros(N_FEATURES)
        for feature_indices in indices[labels == label]:
            counts[feature_indices] += 1
        max_scaled_counts = np.maximum(
            max_scaled_counts, counts * n_occurrences / counts.sum()
        )
        total_counts += counts
    return np.log((max_scaled_counts + _PRIOR_COUNT) / (total_counts + _PRIOR_COUNT))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
