"""Partial dependence: a model's mean output as one feature is varied over a grid (Friedman, 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.functions.numbers import double_array, finite
from tallgrove.operators.learning.scoring import Model, score
from tallgrove.operators.learning.trees import TreeEnsemble

_BASELINE_GRID_NO = -1

_SCHEMA = """
    feature string, grid_no int, grid_value double, row_count bigint, mean_probability double,
    positive_share double, base_share double, feature_mean double"""


class FeatureGrid(NamedTuple):
    """The grid values at which to evaluate a feature, and the feature's observed mean."""

    values: Sequence[float]
    feature_mean: float | None = None


def build_uniform_grids(
    df: DataFrame, features: Sequence[str], n_points: int = 100
) -> dict[str, FeatureGrid]:
    """Build an evenly spaced grid from each feature's finite min to max. Features with no finite values are omitted."""
    stats_df = df.agg(
        *[
            F.array(F.min(value), F.max(value), F.avg(value))
            for value in map(finite, features)
        ]
    )
    return {
        name: FeatureGrid(
            [low + step * (high - low) / (n_points - 1) for step in range(n_points)],
            mean,
        )
        for name, (low, high, mean) in zip(features, stats_df.first())
        if low is not None
    }


def partial_dependence(
    df: DataFrame, model: Model, grids: Mapping[str, FeatureGrid]
) -> DataFrame:
    """Compute ``mean_probability`` and ``positive_share`` over all rows for each feature and grid value.

    ``base_share`` is the positive prediction rate on the unmodified data. All variants of a row are scored and
    partially aggregated in the task that reads it, so only the partial aggregates are shuffled.
    """
    override_values: list[float] = []
    override_cols = {}
    variants_by_feature = {}
    for name, grid in grids.items():
        distinct_values, inverse_indices = _dedupe_grid_values(model, name, grid.values)
        offset = len(override_values)
        override_values.extend(distinct_values)
        variants_by_feature[name] = offset + inverse_indices
        override_cols[name] = F.coalesce(
            F.get(double_array(distinct_values), F.col("_variant") - offset), name
        )

    variant_ids = F.explode(
        F.sequence(F.lit(_BASELINE_GRID_NO), F.lit(len(override_values) - 1))
    )
    scored_df = score(
        df.withColumn("_variant", variant_ids).withColumns(override_cols), model
    )
    stats_df = scored_df.groupBy("_variant").agg(
        F.count("*"), F.avg("probability"), F.avg("prediction")
    )
    stats_by_variant = {variant: stats for variant, *stats in stats_df.collect()}

    empty_stats = (0, None, None)
    base_share = stats_by_variant.get(_BASELINE_GRID_NO, empty_stats)[-1]
    result_rows = [
        (
            name,
            grid_no,
            float(value),
            *stats_by_variant.get(variant, empty_stats),
            base_share,
            grid.feature_mean,
        )
        for name, grid in grids.items()
        for grid_no, (value, variant) in enumerate(
            zip(grid.values, variants_by_feature[name])
        )
    ]
    return create_local_dataframe(df.sparkSession, result_rows, _SCHEMA)


def _dedupe_grid_values(
    model: Model, feature: str, values: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct grid values to score, and the index of each original value's representative among them.

    For tree ensembles, values between the same two split thresholds give identical predictions and are deduplicated.
    """
    dedupe_keys = (
        np.searchsorted(model.split_points(feature), values)
        if isinstance(model, TreeEnsemble)
        else values
    )
    _, first_indices, inverse_indices = np.unique(
        dedupe_keys, return_index=True, return_inverse=True
    )
    return np.asarray(values)[first_indices], inverse_indices
