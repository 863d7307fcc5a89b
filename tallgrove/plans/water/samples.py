"""Lab sample profiling and evaluation of the stored model against lab labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.functions.arrays import assemble_features
from tallgrove.functions.times import utc_date
from tallgrove.operators.learning.metrics import binary_metrics
from tallgrove.operators.learning.roles import drop_incomplete, filter_labelled
from tallgrove.operators.learning.scoring import score
from tallgrove.operators.learning.trees import load_ensemble
from tallgrove.operators.profile import approximate_quartiles
from tallgrove.plans.water.domain import (
    MEASUREMENTS,
    SAMPLES,
    STORED_MODEL,
    usable_samples,
)
from tallgrove.sources.tables import read_table


def water_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and duplicate samples, and return the features in training order with the label."""
    samples = usable_samples(read_table(spark, data_dir, "water_samples"))
    return samples.select(
        "sample_id", assemble_features(MEASUREMENTS).alias("features"), SAMPLES.label
    )


def water_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's range and approximate quartiles, using sketches with a 0.1% rank error."""
    samples = (
        read_table(spark, data_dir, "water_samples")
        .select("sample_id", *MEASUREMENTS)
        .distinct()
    )
    return approximate_quartiles(samples, MEASUREMENTS).withColumnRenamed(
        "column_name", "measurement"
    )


def water_monthly_lab_check(
    spark: SparkSession, data_dir: str, model_name: str = STORED_MODEL
) -> DataFrame:
    """Evaluate a stored model against lab labels by month to detect model drift."""
    model = load_ensemble(read_table(spark, data_dir, "tree_nodes"), model_name)
    valid_df = drop_incomplete(
        filter_labelled(read_table(spark, data_dir, "water_samples"), SAMPLES),
        MEASUREMENTS,
    )
    month = F.trunc(utc_date("sampled_at"), "month").alias("sample_month")
    # Deduplicate after scoring, so that only a few narrow columns are shuffled.
    scored_df = (
        score(valid_df, model)
        .select("sample_id", month, SAMPLES.label, "probability", "prediction")
        .distinct()
    )
    metrics = binary_metrics(scored_df, SAMPLES.label, ["sample_month"])
    return metrics.select("sample_month", "tp", "fp", "fn", "tn", "accuracy", "f1")
