"""Expressions that convert probabilities to predicted classes, decision labels and JSON responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallgrove.functions.numbers import finite


def predict_class(probability: Column | str) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0. Null or non-finite input yields null."""
    return (finite(probability) > 0.5).cast("int")


def label_by_threshold(
    probability: Column | str, threshold: float, labels: tuple[str, str]
) -> Column:
    """Return the first label below ``threshold``, otherwise the second. Null or non-finite input yields null."""
    score = finite(probability)
    return F.when(score < threshold, labels[0]).when(score >= threshold, labels[1])


def to_json_response(value: Column, field: str) -> Column:
    """Serialize the value as a single-field JSON object. Null input yields null."""
    return F.when(value.isNotNull(), F.to_json(F.struct(value.alias(field))))
