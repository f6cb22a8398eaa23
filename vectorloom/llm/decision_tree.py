"""A binary decision tree (CART; Breiman et al., 1984), fitted to a small table and applied to arrays inside tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Rows whose `feature` is at most `threshold` go to `low`, and the others to `high`."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


type Tree = Split | bool


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    depth: int,
    min_leaf: int,
    given: Sequence[tuple[int, float]] = (),
) -> Tree:
    """Split by the `given` features and thresholds, and then greedily by Gini impurity. A tied leaf says no.

    A chosen split leaves at least `min_leaf` rows on each side.
    """
    majority = bool(2 * labels.sum() > len(labels))
    if not depth or (labels == majority).all():
        return majority
    if (
        split := given[0] if given else _best_split(features, labels, min_leaf)
    ) is None:
        return majority
    is_low = features[:, split[0]] <= split[1]
    low, high = (
        fit(features[side], labels[side], depth - 1, min_leaf, given[1:])
        for side in (is_low, ~is_low)
    )
    return low if low == high else Split(*split, low, high)


def _best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    low_count = np.arange(1, len(labels))[:, None]
    low_positives = np.cumsum(labels[order], axis=0)[:-1]
    high_count = len(labels) - low_count
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / low_count) + high_positives * (
        1 - high_positives / high_count
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(low_count, high_count) < min_leaf)
    ] = np.inf
    row, feature = np.unravel_index(impurity.argmin(), impurity.shape)
    return (
        None
        if np.isinf(impurity[row, feature])
        else (int(feature), float(values[row : row + 2, feature].mean()))
    )


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    answers = np.empty(len(features), bool)
    answers[is_low], answers[~is_low] = predict(tree.low, features[is_low]), predict(
        tree.high, features[~is_low]
    )
    return answers
