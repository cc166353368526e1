"""Gradient-boosted trees for small integer features, trained on aggregated counts and scored as one SQL expression.

Spark aggregates the labeled data to one row per distinct feature vector, with positive and total row counts.
Training needs only that table, which is far too small to justify a Spark job for each level of each tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr

LEARNING_RATE = 0.5
# L2 penalty on leaf values.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with ``feature`` <= ``bound`` to ``low`` and others to ``high``. Leaves are floats."""

    feature: int
    bound: int
    low: Split | float
    high: Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]

    @staticmethod
    def fit(
        features: np.ndarray,
        positives: np.ndarray,
        counts: np.ndarray,
        num_trees: int = 20,
        max_depth: int = 4,
    ) -> BoostedTrees:
        """Fit the trees by Newton boosting with logistic loss (Friedman, 2001; Chen and Guestrin, 2016)."""
        margins, fitted_trees = np.zeros(len(counts)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            fitted_trees.append(
                _grow_tree(
                    features,
                    positives - counts * probs,
                    counts * probs * (1 - probs),
                    max_depth,
                )
            )
            margins += _predict_tree(fitted_trees[-1], features)
        return BoostedTrees(tuple(fitted_trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def margin(self, features: Column) -> Column:
        """Compute the margin for an array column by compiling the trees to nested ``CASE`` expressions."""
        margin_sql = " + ".join(map(_tree_to_sql, self.trees))
        return call_function(
            "transform", array(features), expr(f"features -> {margin_sql}")
        )[0]


def fit_sigmoid(
    margins: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Calibrate margins with Platt scaling. Return the slope and intercept, lightly regularized toward 1 and 0."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * (counts * probs * (1 - probs))
        ) @ inputs + _L2_REGULARIZATION * np.eye(2)
        weights += np.linalg.solve(
            hessian,
            inputs.T @ (positives - counts * probs)
            + _L2_REGULARIZATION * (prior - weights),
        )
    return float(weights[0]), float(weights[1])


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    gradient = gradients.sum()
    hessian = hessians.sum()
    # Require a minimum split gain comparable to that of one badly predicted row.
    best_gain = gradient**2 / (hessian + _L2_REGULARIZATION) + 1
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else ()):
        low_gradient, low_hessian = (
            np.cumsum(np.bincount(values, weights)) for weights in (gradients, hessians)
        )
        gains = low_gradient**2 / (low_hessian + _L2_REGULARIZATION)
        gains += (gradient - low_gradient) ** 2 / (
            hessian - low_hessian + _L2_REGULARIZATION
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(LEARNING_RATE * gradient / (hessian + _L2_REGULARIZATION))
    low_mask = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], gradients[mask], hessians[mask], max_depth - 1)
            for mask in (low_mask, ~low_mask)
        ),
    )


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.bound
    return np.where(
        low_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree:.17e}D"
    return f"CASE WHEN features[{tree.feature}] <= {tree.bound} THEN {_tree_to_sql(tree.low)} ELSE {_tree_to_sql(tree.high)} END"
