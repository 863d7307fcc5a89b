"""Exact SHAP values for tree ensembles (TreeSHAP; Lundberg, Erion and Lee, 2018).

Features outside a coalition are marginalized by following both branches of their splits, weighted by cover.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallgrove.functions.numbers import as_double
from tallgrove.operators.learning.leaves import LeafTable
from tallgrove.operators.learning.trees import TreeEnsemble, to_feature_matrix

# Paths with at most this many features use a lookup table, indexed by a one-byte bit pattern per row.
_PATTERN_BITS = 8

# Per-task cache limits: total lookup table values (16 MB), and comparison results for the current batch.
_MAX_CACHED_VALUES = 2_000_000
_MAX_CACHED_COMPARISONS = 512


def shap_values(
    df: DataFrame, ensemble: TreeEnsemble, features: Sequence[str]
) -> DataFrame:
    """Add ``base_value`` and the structs ``feature_values`` and ``contributions``, with one field per feature.

    The base value and a row's contributions sum to its log-odds, or to its probability for a forest.
    The output has one row per input row, so per-row summaries need no shuffle and reads of a stored
    table can be pruned to individual features.
    """
    missing_features = sorted(set(ensemble.features) - set(features))
    if missing_features:
        raise ValueError(f"the model also depends on {', '.join(missing_features)}")
    leaves, model_features = ensemble.leaves, ensemble.features
    if not ensemble.boosted:
        leaves = leaves._replace(value=leaves.value / ensemble.tree_count)

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in features]))
    def contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        explainer = _TreeExplainer(leaves)
        for batch in batches:
            by_feature = dict(
                zip(
                    model_features,
                    explainer.contributions(to_feature_matrix(batch.flatten())),
                )
            )
            zeros = np.zeros(len(batch))
            yield pa.StructArray.from_arrays(
                [by_feature.get(name, zeros) for name in features], names=features
            )

    inputs = F.struct(
        *(column.alias(f"x{index}") for index, column in enumerate(ensemble.inputs()))
    )
    values = [
        F.nanvl(as_double(name), F.lit(None).cast("double")).alias(name)
        for name in features
    ]
    return df.withColumns(
        {
            "base_value": F.lit(float(leaves.value @ leaves.share.prod(axis=1))),
            "feature_values": F.struct(*values),
            "contributions": contributions(inputs),
        }
    )


class _TreeExplainer:
    """Computes SHAP values per leaf and sums them, which is exact because the model is additive over leaves."""

    def __init__(self, leaves: LeafTable):
        on_path = leaves.share < 1
        self._leaves = leaves
        self._quadrature = np.polynomial.legendre.leggauss(
            on_path.sum(axis=1).max() // 2 + 1
        )
        self._tables: dict[int, np.ndarray] = {}
        self._kept_values = 0

        # Many leaves have the same bounds on a feature. Deduplicate by mapping each to the first such leaf.
        canonical_leaves = np.empty(on_path.shape, np.intp)
        for feature in range(on_path.shape[1]):
            bounds = np.column_stack(
                [
                    array[:, feature]
                    for array in (leaves.low, leaves.high, leaves.admits_missing)
                ]
            )
            _, first_indices, inverse = np.unique(
                bounds.view(np.int64), axis=0, return_index=True, return_inverse=True
            )
            canonical_leaves[:, feature] = first_indices[inverse.ravel()]
        self._paths = [
            (
                leaf,
                np.flatnonzero(on_path[leaf]).tolist(),
                canonical_leaves[leaf, on_path[leaf]].tolist(),
            )
            for leaf in np.flatnonzero(on_path.any(axis=1)).tolist()
        ]

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Compute SHAP values for a matrix with one row per feature."""

        @lru_cache(_MAX_CACHED_COMPARISONS)
        def check_bounds(leaf: int, feature: int) -> np.ndarray:
            return self._leaves.admit(leaf, feature, values[feature]).view(np.uint8)

        result = np.zeros_like(values)
        for leaf, path, canonical_leaves in self._paths:
            in_bounds = list(map(check_bounds, canonical_leaves, path))
            if len(path) > _PATTERN_BITS:
                result[path] += self._gains(leaf, path, np.array(in_bounds))
                continue
            pattern = in_bounds[-1]
            for bit in in_bounds[-2::-1]:
                pattern = pattern + pattern + bit
            pattern = pattern.astype(np.intp)
            for feature, shap_by_pattern in zip(path, self._table(leaf, path)):
                result[feature] += shap_by_pattern.take(pattern)
        return result

    def _table(self, leaf: int, path: list[int]) -> np.ndarray:
        """Return a leaf's SHAP lookup table, with an entry for each bit pattern of in-bounds path features."""
        if leaf in self._tables:
            return self._tables[leaf]
        table = self._gains(
            leaf, path, np.arange(2 ** len(path)) >> np.arange(len(path))[:, None] & 1
        )
        if self._kept_values < _MAX_CACHED_VALUES:
            self._tables[leaf] = table
            self._kept_values += table.size
        return table

    def _gains(self, leaf: int, path: list[int], in_bounds: np.ndarray) -> np.ndarray:
        return self._leaves.value[leaf] * _leaf_shapley_values(
            self._leaves.share[leaf, path], in_bounds, *self._quadrature
        )


def _leaf_shapley_values(
    cover_fractions: np.ndarray,
    in_bounds: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute Shapley values for the probability of reaching one leaf.

    That probability is a product with one factor per feature: the in-bounds indicator if the feature
    is in the coalition, and its cover fraction otherwise. The Shapley value of such a game is the integral
    of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    deltas = in_bounds - cover_fractions[:, None]
    integral = np.zeros_like(deltas)
    for point, weight in zip((points + 1) / 2, weights / 2):
        factors = cover_fractions[:, None] + point * deltas
        integral += weight * factors.prod(axis=0) / factors
    return deltas * integral
