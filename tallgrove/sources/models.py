"""Saving and loading fitted pipelines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tallgrove.execution import map_concurrently
from tallgrove.sources import filesystem


class ModelNotFoundError(LookupError):
    """Raised when a requested model does not exist."""


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a pipeline's preprocessing stages and classifier, including feature names and parameters."""
    filesystem.require_safe_to_overwrite(spark, path)
    model.write().session(spark).overwrite().save(path)
    filesystem.mark_complete(spark, path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a complete model exists at ``path``. Partially written models are ignored."""
    return filesystem.is_complete(spark, path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    if not model_exists(spark, path):
        raise ModelNotFoundError(f"no complete model is saved at {path}")
    return PipelineModel.read().session(spark).load(path)


def save_models(
    spark: SparkSession, models: Mapping[str, PipelineModel], folder: str
) -> None:
    """Save models concurrently, each to ``<folder>/<name>``."""
    map_concurrently(
        spark, lambda name: save_model(spark, models[name], f"{folder}/{name}"), models
    )


def load_models(
    spark: SparkSession, names: Sequence[str], folder: str
) -> dict[str, PipelineModel]:
    """Load the named models from ``folder``, raising :class:`ModelNotFoundError` if any is missing."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: load_model(spark, f"{folder}/{name}"), names
            ),
        )
    )
