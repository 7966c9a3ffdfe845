"""Translate saved trees to Spark SQL, which the JVM compiles to simple comparisons and branches.

Saved trees compare standardized inputs and treat nulls as 0. Each threshold is converted back to its input's
original scale, and each split is oriented so that nulls take the same branch as 0. Every node then becomes a single
comparison between a column and a literal, and every row follows exactly the same path as in the saved tree.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from sheafcast.models.trees import LEAF, Tree

_INFINITE_RANK = np.float64(np.inf).view(np.int64)


def sum_of_trees(
    trees: Sequence[Tree],
    features: Sequence[str],
    centers: np.ndarray,
    scales: np.ndarray,
) -> Column:
    """Build a column that sums the trees' predictions from the unscaled ``features``."""
    nodes = Tree(*map(np.concatenate, zip(*trees)))
    raw_thresholds = unscaled_thresholds(
        nodes.threshold, centers[nodes.input_pos], scales[nodes.input_pos]
    )
    thresholds_by_tree = np.split(
        raw_thresholds, np.cumsum([len(tree.threshold) for tree in trees])
    )
    terms = [
        _node_to_sql(tree._replace(threshold=thresholds), features, 0)
        for tree, thresholds in zip(trees, thresholds_by_tree)
    ]
    # Whole-stage codegen would fuse the sum into one method that is far too large for the JVM. The no-op higher-order
    # function excludes it from whole-stage codegen, so Spark splits the generated code into small methods.
    return expr(
        f"{_balanced_sum(terms)} + aggregate(array(0D), 0D, (total, zero) -> total)"
    )


def unscaled_thresholds(
    thresholds: np.ndarray, centers: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return, for each threshold, the smallest double x for which ``(x - center) / scale`` is not below it.

    Solving for x directly would introduce rounding error, and thresholds often coincide with data values. Instead,
    x is found by binary search over all doubles, whose bit patterns sort in the same order as their magnitudes.
    """

    def ranks_to_doubles(ranks: np.ndarray) -> np.ndarray:
        return np.copysign(np.abs(ranks).view(np.float64), ranks)

    low = np.full(len(thresholds), -_INFINITE_RANK)
    high = np.full(len(thresholds), _INFINITE_RANK)
    while (low < high).any():
        mid = (low & high) + ((low ^ high) >> 1)
        with np.errstate(over="ignore"):
            is_below = (ranks_to_doubles(mid) - centers) / scales < thresholds
        low = np.where(is_below, mid + 1, low)
        high = np.where(is_below, high, mid)
    return ranks_to_doubles(low)


def _node_to_sql(tree: Tree, features: Sequence[str], node: int) -> str:
    if tree.input_pos[node] == LEAF:
        return f"{tree.leaf_value[node]}D"
    feature = features[tree.input_pos[node]]
    threshold = tree.threshold[node]
    low_sql, high_sql = (
        _node_to_sql(tree, features, children[node])
        for children in (tree.low_child, tree.high_child)
    )
    literal = f"{threshold}D" if np.isfinite(threshold) else f"double('{threshold}')"
    return (
        f"if(`{feature}` >= {literal}, {high_sql}, {low_sql})"
        if threshold > 0
        else f"if(`{feature}` < {literal}, {low_sql}, {high_sql})"
    )


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree; a chain of a thousand additions would overflow Spark's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
