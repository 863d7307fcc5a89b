"""Batch and streaming model scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import with_pushdown_barrier
from tallgrove.functions.decisions import predict_class
from tallgrove.operators.records import Field, validate_records


class Model(Protocol):
    """A fitted pipeline, a stored tree ensemble, or any other transformer that adds a ``probability`` column.

    That column is either MLlib's two-class probability vector or the scalar positive-class probability.
    """

    def transform(self, df: DataFrame, /) -> DataFrame: ...


def with_probability(
    df: DataFrame, model: Model, output_column: str = "probability"
) -> DataFrame:
    """Add the positive-class probability as ``output_column``, dropping the model's intermediate columns."""
    scored_df = model.transform(df)
    probability = F.col("probability")
    if isinstance(scored_df.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)[1]
    return scored_df.select(*df.columns, probability.alias(output_column))


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add ``probability`` and ``prediction``, the most probable class."""
    scored_df = with_pushdown_barrier(
        with_probability(df, model), "probability", F.col("probability")
    )
    return scored_df.withColumn("prediction", predict_class("probability"))


def score_with_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score with several models in a single scan, returning one row per input row and ``model_name``."""
    scored_df = df
    score_structs = []
    for index, (name, model) in enumerate(models.items()):
        scored_df = with_probability(scored_df, model, f"_probability_{index}")
        probability = F.col(f"_probability_{index}").alias("probability")
        score_structs.append(F.struct(F.lit(name).alias("model_name"), probability))
    long_df = scored_df.select(*df.columns, F.inline(F.array(*score_structs)))
    return long_df.withColumn("prediction", predict_class("probability"))


def score_requests(
    requests_df: DataFrame, fields: Sequence[Field], model: Model
) -> DataFrame:
    """Replace each raw JSON ``body`` with ``probability`` and ``prediction``, or ``reason`` and ``raw_body`` if invalid.

    Invalid rows are scored with zero-filled features and their scores are then set to null, so the
    table or stream is read only once.
    """
    feature_columns = [field.column for field in fields]
    scored_df = score(
        validate_records(requests_df, fields).fillna(0.0, feature_columns), model
    )
    masked_scores = {
        name: F.when(F.col("is_valid"), F.col(name))
        for name in ("probability", "prediction")
    }
    return scored_df.withColumns(masked_scores).drop("is_valid", *feature_columns)
