"""Decision trees and gradient-boosted trees for small labelled samples.

Training is fast, and a fitted tree can score NumPy arrays or be exported as a SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MIN_GAIN = 1e-6
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Leaf:
    """A leaf node with a constant prediction."""

    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row of ``features``."""
        return np.full(len(features), self.value)

    def sql(self, features: Sequence[str]) -> str:
        """Return the prediction as SQL, given one SQL expression per feature."""
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    """A split node: rows with ``feature`` <= ``threshold`` go to ``low``, the rest to ``high``."""

    feature: int
    threshold: float
    low: Tree
    high: Tree

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row of ``features``."""
        is_low = features[:, self.feature] <= self.threshold
        predictions = np.empty(len(features))
        predictions[is_low] = self.low.predict(features[is_low])
        predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions

    def sql(self, features: Sequence[str]) -> str:
        """Return the prediction as SQL, given one SQL expression per feature."""
        is_low = f"{features[self.feature]} <= {self.threshold!r}D"
        return f"if({is_low}, {self.low.sql(features)}, {self.high.sql(features)})"


Tree = Leaf | Split


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> Tree:
    """Fit a tree using Gini impurity; each leaf predicts its fraction of positive ``labels``."""
    return _grow_tree(
        features, labels.astype(float), np.ones(len(labels)), depth, min_leaf, 0.0
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss; their predictions sum to log odds."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = logistic(margins)
        neg_gradients = learning_rate * (labels - probs)
        hessians = probs * (1 - probs)
        trees.append(
            _grow_tree(
                features, neg_gradients, hessians, depth, min_leaf=5, damping=1.0
            )
        )
        margins += trees[-1].predict(features)
    return trees


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping held-out margins to calibrated log odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = logistic(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    min_leaf: int,
    damping: float,
) -> Tree:
    """Grow a tree greedily; each leaf predicts ``sum(neg_gradients) / (sum(hessians) + damping)``."""
    grad_sum = neg_gradients.sum()
    hess_sum = hessians.sum()
    best_score = grad_sum**2 / (hess_sum + damping) + _MIN_GAIN
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, bins, counts = np.unique(features[:, feature], False, True, True)
        n_low = counts.cumsum()
        candidates = np.flatnonzero(
            (n_low >= min_leaf) & (len(neg_gradients) - n_low >= min_leaf)
        )
        low_grad, low_hess = (
            np.bincount(bins, x).cumsum()[candidates] for x in (neg_gradients, hessians)
        )
        scores = low_grad**2 / (low_hess + damping)
        scores += (grad_sum - low_grad) ** 2 / (hess_sum - low_hess + damping)
        if len(candidates) and scores.max() > best_score:
            idx = candidates[scores.argmax()]
            best_score = scores.max()
            best_split = (feature, float(values[idx : idx + 2].mean()))
    if best_split is None:
        return Leaf(float(grad_sum / (hess_sum + damping)))
    is_low = features[:, best_split[0]] <= best_split[1]
    low, high = (
        _grow_tree(
            features[mask],
            neg_gradients[mask],
            hessians[mask],
            depth - 1,
            min_leaf,
            damping,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, low, high)
