"""Exploratory profiling of the patients table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrove.operators.learning.features import robust_scale
from tallgrove.operators.learning.roles import select_role_columns
from tallgrove.operators.ordering import preview
from tallgrove.operators.profile import box_stats, robustly_scaled
from tallgrove.operators.sampling import sample_n
from tallgrove.plans.diabetes.domain import (
    FEATURES,
    KEY,
    LABEL,
    PATIENT_ROLES,
    SAMPLE_SIZE,
    SEED,
)
from tallgrove.sources.tables import read_table
from tallgrove.workspace import resolve_output_folder


def patient_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` patients, ordered by ID."""
    return preview(read_table(spark, data_dir, "patients"), KEY, count)


def patient_sample(
    spark: SparkSession, data_dir: str, count: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of exactly ``count`` patients, drawn without replacement."""
    return sample_n(
        select_role_columns(read_table(spark, data_dir, "patients"), PATIENT_ROLES),
        KEY,
        count,
        seed,
    )


def patient_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier counts) for each feature and the label."""
    return box_stats(read_table(spark, data_dir, "patients"), [*FEATURES, LABEL])


def patient_scaled_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics after robust scaling, to check that the column ranges are comparable."""
    return robustly_scaled(patient_box_stats(spark, data_dir))


def patient_robust_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale each feature by its median and IQR, preserving rare binary flags, and save the scaling parameters."""
    patients_df = read_table(spark, data_dir, "patients").select(*KEY, *FEATURES)
    scaler = robust_scale(patients_df, FEATURES)
    scaler.save(spark, f"{resolve_output_folder(spark, output)}/scaling")
    return scaler.transform(patients_df)
