"""Gradient-boosted trees, fitted on a small sample and evaluated as a single SQL expression."""

from typing import NamedTuple

import numpy as np

_THRESHOLDS_PER_FEATURE = 32
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats."""

    feature: int
    threshold: float
    above: "Split | float"
    below: "Split | float"


class BoostedTrees(NamedTuple):
    """A tree ensemble whose positive-class log-odds are ``slope * margin + intercept``."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the raw margin (the sum of the tree outputs) for each row."""
        return sum(
            (_evaluate_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.slope * self.margins(features) + self.intercept)

    def probability_sql(self, features_expr: str) -> str:
        """Return Spark SQL that computes the positive-class probability from the array ``features_expr``."""
        margin_sql = (
            " + ".join(_tree_to_sql(tree, features_expr) for tree in self.trees) or "0D"
        )
        return (
            f"1 / (1 + exp(-({self.slope!r}D * ({margin_sql}) + {self.intercept!r}D)))"
        )

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated with Platt scaling. The rows must be held out from training."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([self.margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(inputs @ weights)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            weights -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return BoostedTrees(self.trees, *weights.tolist())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 48,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit an ensemble in which each tree takes a Newton step on the logistic loss so far (Friedman, 2001)."""
    if not len(labels):
        return BoostedTrees(())
    splits = [
        (feature, threshold)
        for feature, values in enumerate(features.T)
        for threshold in _get_split_thresholds(values)
    ]
    is_above = (
        features[:, [feature for feature, _ in splits]]
        > [threshold for _, threshold in splits]
    ).astype(float)

    def grow_tree(
        row_indices: np.ndarray, derivatives: np.ndarray, remaining_depth: int
    ) -> Split | float:
        node_sums = derivatives[:, row_indices].sum(axis=1, keepdims=True)
        if remaining_depth and splits:
            above_sums = derivatives[:, row_indices] @ is_above[row_indices]
            gains = (
                _score_leaf(above_sums)
                + _score_leaf(node_sums - above_sums)
                - _score_leaf(node_sums)
            )
            if gains[best_index := np.argmax(gains.round(9))] > _MIN_GAIN:
                child_indices = (
                    row_indices[is_above[row_indices, best_index] == 1],
                    row_indices[is_above[row_indices, best_index] == 0],
                )
                return Split(
                    *splits[best_index],
                    *(
                        grow_tree(indices, derivatives, remaining_depth - 1)
                        for indices in child_indices
                    ),
                )
        return float(-learning_rate * node_sums[0, 0] / (node_sums[1, 0] + _L2_PENALTY))

    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            grow_tree(
                np.arange(len(labels)),
                np.stack([probs - labels, probs * (1 - probs)]),
                max_depth,
            )
        )
        margins += _evaluate_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _get_split_thresholds(values: np.ndarray) -> list[float]:
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return midpoints[:: len(midpoints) // _THRESHOLDS_PER_FEATURE or 1].tolist()


def _score_leaf(derivative_sums: np.ndarray) -> np.ndarray:
    gradient, hessian = derivative_sums
    return gradient**2 / (hessian + _L2_PENALTY)


def _evaluate_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_above = features[:, tree.feature] > tree.threshold
    return np.where(
        is_above,
        _evaluate_tree(tree.above, features),
        _evaluate_tree(tree.below, features),
    )


def _tree_to_sql(tree: Split | float, features_expr: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = f"{_tree_to_sql(tree.above, features_expr)}, {_tree_to_sql(tree.below, features_expr)}"
    return f"if({features_expr}[{tree.feature}] > {tree.threshold!r}D, {branches})"
