"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression.

The trees are oblivious: all nodes of a level ask the same question. A tree is then a few
comparisons and one array lookup, which keeps the expression small.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_SPLITS = 48
_LEAF_REGULARISATION = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ObliviousTree:
    """Level i asks whether feature ``features[i]`` exceeds ``cuts[i]``; the answers pick a leaf."""

    features: tuple[int, ...]
    cuts: tuple[float, ...]
    leaves: tuple[float, ...]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The leaf value of each row of a feature matrix."""
        answers = rows[:, self.features] > self.cuts
        return np.take(self.leaves, answers @ (1 << np.arange(len(self.cuts)))[::-1])


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    count: int = 80,
    depth: int = 5,
    rate: float = 0.3,
) -> list[ObliviousTree]:
    """Trees whose summed leaves are the log-odds of label 1, by Newton steps on logistic loss."""
    levels = np.linspace(0, 1, _MAX_SPLITS)
    cuts = [
        np.unique(np.quantile(np.unique(column), levels, method="lower"))
        for column in rows.T
    ]
    bins = [np.searchsorted(own, column) for own, column in zip(cuts, rows.T)]
    trees, log_odds = [], np.zeros(len(rows))
    for _ in range(count):
        predicted = sigmoid(log_odds)
        gradient, curvature = labels - predicted, predicted * (1 - predicted)
        leaf, questions = np.zeros(len(rows), dtype=int), []
        for level in range(depth):
            gains = [
                _compute_split_gains(leaf, 2**level, own, gradient, curvature)
                for own in bins
            ]
            feature = int(np.argmax([gain.max() for gain in gains]))
            cut = int(gains[feature][: len(cuts[feature])].argmax())
            questions.append((feature, float(cuts[feature][cut])))
            leaf = 2 * leaf + (bins[feature] > cut)
        pull, weight = (
            np.bincount(leaf, values, 2**depth) for values in (gradient, curvature)
        )
        leaves = rate * pull / (weight + _LEAF_REGULARISATION)
        trees.append(ObliviousTree(*zip(*questions), tuple(leaves.tolist())))
        log_odds += leaves[leaf]
    return trees


def predict_margin(trees: list[ObliviousTree], rows: np.ndarray) -> np.ndarray:
    """The summed leaf values of each row of a feature matrix."""
    return sum(tree.predict(rows) for tree in trees)


def margin_column(trees: list[ObliviousTree], features: Column) -> Column:
    """:func:`margin` as an expression over an array of features."""

    def doubles(values: tuple[float, ...]) -> str:
        return "array(" + ", ".join(f"{value!r}D" for value in values) + ")"

    def literal(tree: ObliviousTree) -> str:
        questions = ", ".join(
            f"named_struct('feature', {feature}, 'cut', {cut!r}D)"
            for feature, cut in zip(tree.features, tree.cuts)
        )
        return f"named_struct('questions', array({questions}), 'leaves', {doubles(tree.leaves)})"

    def descend(leaf: Column, question: Column) -> Column:
        return 2 * leaf + (features[question["feature"]] > question["cut"]).cast("int")

    def add(total: Column, tree: Column) -> Column:
        return total + tree["leaves"][F.aggregate(tree["questions"], F.lit(0), descend)]

    return F.aggregate(
        F.expr(f"array({', '.join(map(literal, trees))})"), F.lit(0.0), add
    )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, offset) such that ``sigmoid(slope * margin + offset)`` is a probability.

    This is Platt scaling. Its softened targets keep the fit finite if the classes are separable.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(inputs @ weights)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
    return float(weights[0]), float(weights[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities, without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_split_gains(
    leaf: np.ndarray,
    leaves: int,
    bins: np.ndarray,
    gradient: np.ndarray,
    curvature: np.ndarray,
) -> np.ndarray:
    """For each cut of one feature, how well all leaves fit after being split there."""

    def left_and_right(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(leaf * _MAX_SPLITS + bins, values, leaves * _MAX_SPLITS)
        left = histogram.reshape(leaves, _MAX_SPLITS).cumsum(axis=1)
        return np.stack([left, left[:, -1:] - left])

    fit = left_and_right(gradient) ** 2 / (
        left_and_right(curvature) + _LEAF_REGULARISATION
    )
    return fit.sum(axis=(0, 1))
