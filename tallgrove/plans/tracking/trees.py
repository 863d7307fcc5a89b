"""Split-based feature importance for the stored tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrove.operators.explain.importance import (
    split_importance,
    split_scores,
    top_features,
)
from tallgrove.sources.tables import read_table


def tree_split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split count, mean gain and mean cover of each feature in each stored model."""
    return split_importance(read_table(spark, data_dir, "tree_nodes"))


def tree_top_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each stored model's top ``k`` features by weight, gain and cover, to compare the methods."""
    top_k_df = top_features(
        split_scores(read_table(spark, data_dir, "tree_nodes")),
        ["model_name", "method"],
        k,
    )
    return top_k_df.select("model_name", "method", "rank_no", "feature", "score")
