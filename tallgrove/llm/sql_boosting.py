"""Gradient-boosted trees trained with aggregate queries and applied as SQL expressions.

Features are bucketed into quantile bins once. Each tree level then takes one aggregation of the log-loss gradient and
Hessian per node, feature and bin, and only that histogram is collected. No Python runs on the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import cached

_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``penalty`` is the L2 penalty on leaf values; a split must exceed ``min_gain``."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 16
    penalty: float = 1.0
    min_gain: float = 0.0


@dataclass
class Tree:
    """A decision tree. Node 1 is the root, node n has children 2n and 2n + 1, and values <= the threshold go left."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Return a SQL expression for a row's entry in ``leaf_values``, or for its leaf id if none are given."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D" if leaf_values else str(node)
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. A row's log-odds are ``base`` plus one leaf value from each tree."""

    base: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive class probability, computed from the feature columns."""
        log_odds = " + ".join(
            [f"{self.base!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit a binary classifier on a boolean ``label`` and non-null numeric features.

    Ties between splits are broken by the earlier feature, then the lower threshold. With fewer than two classes, the
    model has no trees and predicts the smoothed positive rate.
    """
    quantile_levels = [i / config.bins for i in range(1, config.bins)]
    with cached(
        train_df.select(label, *(F.col(name).cast("double") for name in features))
    ) as df:
        quantiles = [
            F.array_append(F.percentile(name, quantile_levels), F.max(name))
            for name in features
        ]
        n_rows, n_positive, *bin_edges = df.select(
            F.count("*"), F.count_if(label), *quantiles
        ).first()
        model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
        if n_positive in (0, n_rows):
            return model
        binned_features = [
            _bin_upper_edge(name, sorted(set(edges)))
            for name, edges in zip(features, bin_edges)
        ]
        binned_df = df.groupBy(F.col(label).cast("int"), *binned_features).count()
        with cached(
            binned_df.repartition(math.ceil(n_rows / _ROWS_PER_TASK))
        ) as binned_df:
            for _ in range(config.trees):
                model = BoostedTrees(
                    model.base,
                    (
                        *model.trees,
                        _grow_tree(binned_df, features, label, model, config),
                    ),
                )
    return model


def _bin_upper_edge(feature: str, edges: Sequence[float]) -> Column:
    cases = " ".join(f"WHEN `{feature}` <= {edge!r}D THEN {edge!r}D" for edge in edges)
    return F.expr(f"CASE {cases} END").alias(feature)


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    label: str,
    model: BoostedTrees,
    config: BoostingConfig,
) -> Tree:
    def leaf_value(gradient: float, hessian: float) -> float:
        return -config.learning_rate * gradient / (hessian + config.penalty)

    # Decimal sums do not depend on row order, so tied gains stay tied.
    count = F.col("count")
    probability = F.col("_probability")
    gradients_df = binned_df.withColumn("_probability", model.probability()).select(
        *features,
        (count * (probability - F.col(label)))
        .cast("decimal(18, 9)")
        .alias("_gradient"),
        (count * probability * (1 - probability))
        .cast("decimal(18, 9)")
        .alias("_curvature"),
    )
    tree, frontier = Tree(), [1]
    for _ in range(config.depth):
        exploded_df = gradients_df.selectExpr(
            f"{tree.sql()} AS _node", "_gradient", "_curvature", *features
        ).select(
            "_node",
            "_gradient",
            "_curvature",
            F.posexplode(F.array(*features)).alias("_feature", "_edge"),
        )
        histogram_df = exploded_df.groupBy("_node", "_feature", "_edge").sum(
            "_gradient", "_curvature"
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature_index, *bin_stats in histogram_df.collect():
            histograms[node][feature_index].append(bin_stats)

        split_nodes = []
        for node in frontier:
            tree.values[node] = leaf_value(
                *(
                    float(sum(bin_stats[i] for bin_stats in histograms[node][0]))
                    for i in (1, 2)
                )
            )
            best_split = max(
                _candidate_splits(histograms[node], config.penalty),
                key=lambda split: split[0],
                default=None,
            )
            if best_split and best_split[0] > config.min_gain:
                _, feature_index, threshold, left, right = best_split
                tree.splits[node] = features[feature_index], threshold
                tree.values |= {
                    2 * node: leaf_value(*left),
                    2 * node + 1: leaf_value(*right),
                }
                split_nodes.append(node)
        frontier = [2 * node + side for node in split_nodes for side in (0, 1)]
        if not frontier:
            break
    return tree


def _candidate_splits(histogram: dict[int, list], penalty: float) -> Iterator[tuple]:
    """Yield the gain, feature index, threshold and left and right (gradient, Hessian) sums of each split of a node."""

    def score(gradient: float, hessian: float) -> float:
        return gradient * gradient / (hessian + penalty)

    for feature_index, bins in sorted(histogram.items()):
        gradient, hessian = sum(bin_stats[1] for bin_stats in bins), sum(
            bin_stats[2] for bin_stats in bins
        )
        left_gradient = left_hessian = 0
        for edge, bin_gradient, bin_hessian in sorted(bins)[:-1]:
            left_gradient = left_gradient + bin_gradient
            left_hessian = left_hessian + bin_hessian
            left = float(left_gradient), float(left_hessian)
            right = float(gradient - left_gradient), float(hessian - left_hessian)
            yield score(*left) + score(*right) - score(
                float(gradient), float(hessian)
            ), feature_index, edge, left, right
