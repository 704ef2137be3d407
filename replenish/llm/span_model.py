"""Gradient-boosted trees that assign a calibrated probability to each candidate span."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from replenish.llm.span_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    span_features,
    find_candidate_lines,
)

_N_TREES = 80
_DEPTH = 4
_SHRINKAGE = 0.4
_L2 = 1.0
_CALIBRATE_EVERY = 3


@dataclass(frozen=True, eq=False)
class SpanModel:
    """Oblivious tree ensemble. All nodes in a level share a split, so scoring is a single lookup."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    thresholds: tuple[float, ...] = (0.5,) * len(PII_KINDS)

    def margins(self, x: np.ndarray) -> np.ndarray:
        leaf_indices = (x[:, self.features] > self.cuts) @ (1 << np.arange(_DEPTH))
        return self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * self.margins(x) + self.shift)


def fit_span_model(
    examples: Iterable[tuple[str, Sequence[Span]]], min_precision: float = 0.95
) -> SpanModel:
    """Train a classifier to predict whether a candidate exactly matches an annotated span.

    Every third text is held out to calibrate the output with Platt scaling and to select, for each
    PII kind, the lowest threshold that reaches ``min_precision``. If none does, the threshold is
    infinite, so the model never triggers redaction for that kind.
    """
    samples = [
        (
            span_features(text, span),
            span in true_spans,
            span.kind,
            i % _CALIBRATE_EVERY == 0,
        )
        for i, (text, true_spans) in enumerate(examples)
        for span in find_candidate_spans(text, find_candidate_lines(text))
    ]
    if len({(label, is_holdout) for _, label, _, is_holdout in samples}) < 4:
        raise ValueError("too few examples of both true and false proposals")
    x, labels, kinds, is_holdout = map(np.array, zip(*samples))
    model = _fit_boosted_trees(x[~is_holdout], labels[~is_holdout])

    x = x[is_holdout]
    labels = labels[is_holdout]
    kinds = kinds[is_holdout]
    model = replace(model, **_fit_platt_scaling(model.margins(x), labels))
    probs = model.probabilities(x)
    threshold_grid = np.linspace(0.25, 0.99, 75)
    thresholds = []
    for kind in PII_KINDS:
        predicted = probs[kinds == kind] >= threshold_grid[:, None]
        true_positives = (predicted & labels[kinds == kind]).sum(axis=1)
        meets_precision = (true_positives > 0) & (
            true_positives >= min_precision * predicted.sum(axis=1)
        )
        thresholds.append(float(threshold_grid[meets_precision].min(initial=np.inf)))
    return replace(model, thresholds=tuple(thresholds))


def _fit_boosted_trees(x: np.ndarray, labels: np.ndarray) -> SpanModel:
    """Fit trees by Newton boosting on the logistic loss, with exhaustive histogram split search."""
    unique_rows, weights = np.unique(
        np.column_stack([x, labels]), axis=0, return_counts=True
    )
    x, labels, min_value = unique_rows[:, :-1], unique_rows[:, -1], x.min()
    n_features = x.shape[1]
    n_bins = x.max() - min_value + 1
    bins = x - min_value + n_bins * np.arange(n_features)
    margins, splits, leaves = np.zeros(len(x)), [], []
    for _ in range(_N_TREES):
        probs = _sigmoid(margins)
        grad_stats = weights * np.array([labels - probs, probs * (1 - probs)])
        repeated_stats, leaf = grad_stats.repeat(n_features, axis=1), np.zeros(
            len(x), int
        )
        for level in range(_DEPTH):
            shape = 2**level, n_features, n_bins
            hist_indices = (bins + n_features * n_bins * leaf[:, None]).ravel()
            histograms = [
                np.bincount(hist_indices, stat, np.prod(shape)).reshape(shape)
                for stat in repeated_stats
            ]
            left = np.cumsum(histograms, axis=3)
            right = left[..., -1:] - left
            gain = left[0] ** 2 / (left[1] + _L2) + right[0] ** 2 / (right[1] + _L2)
            feature, split_bin = divmod(gain.sum(axis=0).argmax(), n_bins)
            splits.append((feature, min_value + split_bin))
            leaf += (x[:, feature] > min_value + split_bin) << level
        neg_gradient, hessian = (
            np.bincount(leaf, stat, 2**_DEPTH) for stat in grad_stats
        )
        leaves.append(_SHRINKAGE * neg_gradient / (hessian + _L2))
        margins += leaves[-1][leaf]
    return SpanModel(
        *np.transpose(splits).reshape(2, _N_TREES, _DEPTH), np.array(leaves)
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> dict[str, float]:
    """Fit a logistic regression of the labels on the margins, using Platt's smoothed targets."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return {"scale": float(coefs[0]), "shift": float(coefs[1])}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
