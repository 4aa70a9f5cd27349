"""Gradient-boosted trees for binary classification, trained with DataFrame aggregations and scored with CASE WHEN.

Trees are grown level-wise using the gradient and Hessian of the logistic loss (Friedman, 2001; Chen and Guestrin,
2016). One query per level sums both by node, feature and value, and splits are chosen from these histograms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count_if, exp, expr

# Added to each leaf's Hessian sum to shrink the values of leaves with few examples.
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass
class Tree:
    """A decision tree rooted at node 1. Rows at or below node n's threshold go to node 2n, the rest to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        """Build a SQL expression that evaluates to ``leaf_sql(n)`` for rows that reach leaf ``n``."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"CASE WHEN `{feature}` <= {threshold!r}D THEN {left} ELSE {right} END"


@dataclass
class BoostedTrees:
    """An ensemble of trees whose outputs are added to the base log odds."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the predicted probability of label 1, computed from the feature columns."""
        terms = [
            tree.sql(lambda node, tree=tree: f"{tree.values[node]!r}D")
            for tree in self.trees
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.base!r}D", *terms]))))


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit a model to a materialized DataFrame with a 0/1 ``label`` and non-null numeric ``features``.

    Every distinct feature value is a candidate threshold whose sums are collected to the driver, so round
    continuous features first. Boosting stops early when no split has enough gain. With no training rows, the
    model predicts 0.5.
    """
    positives, negatives = train_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    model = BoostedTrees(math.log((positives + 1) / (negatives + 1)))
    for _ in range(trees if positives and negatives else 0):
        tree, scored = Tree(), train_df.select(
            *features, "label", model.probability().alias("_chance")
        )
        for level in range(depth):
            splits = {
                node: _find_best_split(bins)
                for node, bins in _build_histograms(
                    scored, features, tree, level
                ).items()
            }
            splits = {
                node: split for node, split in splits.items() if split.gain >= _MIN_GAIN
            }
            for node, (
                _,
                feature,
                threshold,
                left_value,
                right_value,
            ) in splits.items():
                tree.splits[node] = features[feature], threshold
                tree.values |= {
                    2 * node: learning_rate * left_value,
                    2 * node + 1: learning_rate * right_value,
                }
            if not splits:
                break
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


class _Split(NamedTuple):
    gain: float
    feature: int
    threshold: float
    low: float
    high: float


def _build_histograms(
    scored: DataFrame, features: Sequence[str], tree: Tree, level: int
) -> dict[int, list[Row]]:
    """Return a sorted histogram for each node at ``level``.

    Each bin sums the negative gradient (``pull``) and Hessian (``curve``) for one feature and value.
    """
    values_sql = ", ".join(f"double(`{name}`)" for name in features)
    exploded = scored.selectExpr(
        f"{tree.sql(str)} AS node",
        "label - _chance AS pull",
        "_chance * (1 - _chance) AS curve",
        f"posexplode(array({values_sql})) AS (feature, value)",
    )
    sums = exploded.groupBy("node", "feature", "value").agg(
        expr("sum(pull) pull"), expr("sum(curve) curve")
    )
    by_node = groupby(sorted(sums.collect()), attrgetter("node"))
    return {node: list(rows) for node, rows in by_node if node >= 2**level}


def _find_best_split(histogram: list[Row]) -> _Split:
    splits = []
    for feature, bins in groupby(histogram, attrgetter("feature")):
        _, _, values, gradients, hessians = zip(*bins)
        grad, hess = sum(gradients), sum(hessians)
        for value, left_grad, left_hess in zip(
            values, accumulate(gradients), accumulate(hessians)
        ):
            left_value = left_grad / (left_hess + _L2_PENALTY)
            right_value = (grad - left_grad) / (hess - left_hess + _L2_PENALTY)
            gain = (
                left_value * left_grad
                + right_value * (grad - left_grad)
                - grad * grad / (hess + _L2_PENALTY)
            )
            # Round the gain so that equivalent splits tie regardless of summation order and the first is chosen.
            splits.append(
                _Split(round(gain, 6), feature, value, left_value, right_value)
            )
    return max(splits, key=attrgetter("gain"))
