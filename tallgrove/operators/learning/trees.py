"""Tree ensembles stored as a table with one row per node.

The node table is a trainer-independent model format that can be scored, explained and summarized
with SQL. A row goes left if its value is at most the threshold; a null or NaN goes left if
``missing_left`` is set. A forest's probability is the mean of its leaf values, and a boosted model's
log-odds is their sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import collect_bounded
from tallgrove.functions.numbers import as_double, double_array, sigmoid
from tallgrove.operators.learning.boosted_model import BlockBoostedModel, saved_nodes
from tallgrove.operators.learning.features import get_feature_names
from tallgrove.operators.learning.leaves import (
    NO_CHILD,
    LeafTable,
    extract_leaves,
    build_leaf_lookups,
)
from tallgrove.sources.models import ModelNotFoundError

# Models are shipped to every executor. These limits on node count, and on nodes times features, keep
# a model below about 250 MB.
MAX_MODEL_NODES = 2_000_000
MAX_MODEL_CELLS = 20_000_000

# The required subset of the node schema that MLlib writes when saving a tree ensemble.
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurityStats array<double>, rawCount bigint, gain double,
        leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"""


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A single model loaded from a node table."""

    boosted: bool
    tree_count: int
    features: tuple[str, ...]
    leaves: LeafTable

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and, for a boosted model, ``log_odds``, without a shuffle.

        Rows are scored in Arrow batches. Expressed as nested CASE expressions, a model with a few thousand
        nodes would exceed the JVM's method size limit.
        """
        lookups = build_leaf_lookups(self.leaves)

        @F.arrow_udf("double")
        def leaf_sum(*columns: pa.Array) -> pa.Array:
            values = to_feature_matrix(columns)
            return pa.array(sum(lookup.leaf_sum(values) for lookup in lookups))

        raw_score = leaf_sum(*self.inputs())
        if self.boosted:
            return df.withColumn("log_odds", raw_score).withColumn(
                "probability", sigmoid(F.col("log_odds"))
            )
        return df.withColumn("probability", raw_score / self.tree_count)

    def inputs(self) -> list[Column]:
        """Return the input columns. A model with no splits gets a literal so the UDF can infer the batch size."""
        return [as_double(name) for name in self.features] or [F.lit(0.0)]

    def split_points(self, feature: str) -> np.ndarray:
        """Return a feature's sorted split thresholds. Predictions are constant between adjacent thresholds."""
        if feature not in self.features:
            return np.empty(0)
        return np.unique(self.leaves.high[:, self.features.index(feature)])


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow double columns into a matrix with one row per feature, converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def load_ensembles(
    nodes_df: DataFrame, model_names: Sequence[str]
) -> dict[str, TreeEnsemble]:
    """Load the named models from a node table in one read, raising ``ModelNotFoundError`` if any is missing."""
    selected_df = nodes_df.filter(F.col("model_name").isin(*model_names)).drop("gain")
    table = collect_bounded(
        selected_df, MAX_MODEL_NODES, "tree nodes to send to every executor"
    )
    missing_names = sorted(
        set(model_names) - set(table["model_name"].unique().to_pylist())
    )
    if missing_names:
        raise ModelNotFoundError(
            f"the node table has no model named {', '.join(missing_names)}"
        )
    return {
        name: _build_ensemble(table.filter(pc.field("model_name") == name))
        for name in model_names
    }


def load_ensemble(nodes_df: DataFrame, model_name: str) -> TreeEnsemble:
    """Load one model from a node table, raising ``ModelNotFoundError`` if it is missing."""
    return load_ensembles(nodes_df, [model_name])[model_name]


def build_node_table(
    spark: SparkSession, model: PipelineModel, model_path: str, model_name: str
) -> DataFrame:
    """Build the node table of a saved forest or boosted pipeline with a distributed read of its files.

    Features are identified by name; thresholds apply to their encoded values.
    """
    tree_model = model.stages[-1]
    if isinstance(tree_model, BlockBoostedModel):
        return _build_binned_node_table(
            saved_nodes(spark, f"{model_path}/stages/*_{tree_model.uid}"),
            model,
            model_name,
        )
    node = F.col("nodeData")
    impurity_stats = node["impurityStats"]
    if isinstance(tree_model, GBTClassificationModel):
        # MLlib's margin is half the log-odds.
        leaf_value = (
            2
            * double_array(tree_model.treeWeights)[F.col("treeID")]
            * node["prediction"]
        )
        model_kind, weight = "boosted", impurity_stats[0]
    elif isinstance(tree_model, RandomForestClassificationModel):
        model_kind = "forest"
        weight = impurity_stats[0] + impurity_stats[1]
        leaf_value = impurity_stats[1] / weight
    else:
        raise TypeError(
            f"{type(tree_model).__name__} is neither a forest nor boosted trees"
        )

    is_leaf = node["leftChild"] == NO_CHILD
    split = node["split"]
    nodes_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
        f"{model_path}/stages/*_{tree_model.uid}/data"
    )
    return nodes_df.select(
        F.lit(model_name).alias("model_name"),
        F.lit(model_kind).alias("model_kind"),
        F.col("treeID").alias("tree_no"),
        node["id"].alias("node_no"),
        F.when(is_leaf, "")
        .otherwise(F.get(F.lit(get_feature_names(model)), split["featureIndex"]))
        .alias("feature"),
        F.when(is_leaf, 0.0)
        .otherwise(F.get(split["leftCategoriesOrThreshold"], 0))
        .alias("threshold"),
        node["leftChild"].alias("left_no"),
        node["rightChild"].alias("right_no"),
        F.lit(False).alias("missing_left"),
        F.when(is_leaf, leaf_value).otherwise(0.0).alias("leaf_value"),
        F.when(is_leaf, 0.0).otherwise(node["gain"] * weight).alias("gain"),
        node["rawCount"].alias("cover"),
    )


def _build_binned_node_table(
    nodes_df: DataFrame, model: PipelineModel, model_name: str
) -> DataFrame:
    is_leaf = F.col("left") == NO_CHILD
    bin_edges = F.get(
        F.array(*map(double_array, model.stages[-1].binning.edges)), "feature"
    )
    return nodes_df.select(
        F.lit(model_name).alias("model_name"),
        F.lit("boosted").alias("model_kind"),
        "tree_no",
        "node_no",
        F.when(is_leaf, "")
        .otherwise(F.get(F.lit(get_feature_names(model)), "feature"))
        .alias("feature"),
        F.when(is_leaf, 0.0)
        .otherwise(F.get(bin_edges, F.col("last_bin").cast("int")))
        .alias("threshold"),
        F.col("left").alias("left_no"),
        F.when(is_leaf, NO_CHILD).otherwise(F.col("left") + 1).alias("right_no"),
        F.lit(False).alias("missing_left"),
        F.when(is_leaf, 2 * F.col("value")).otherwise(0.0).alias("leaf_value"),
        "gain",
        "cover",
    )


def _build_ensemble(table: pa.Table) -> TreeEnsemble:
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    features = np.unique(nodes["feature"][nodes["left_no"] != NO_CHILD])
    if table.num_rows * len(features) > MAX_MODEL_CELLS:
        raise ValueError(
            f"a model of {table.num_rows:,} nodes on {len(features)} features is too large to send"
        )
    tree_count = int(np.count_nonzero(nodes["node_no"] == 0))
    return TreeEnsemble(
        nodes["model_kind"][0] == "boosted",
        tree_count,
        tuple(features),
        extract_leaves(nodes, features),
    )
