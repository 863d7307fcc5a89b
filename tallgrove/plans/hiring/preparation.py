"""Preprocessing jobs for applicant data: splitting, scaling, encoding and class weighting."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.operators.learning.features import (
    with_balanced_weights,
    fit_feature_pipeline,
    get_feature_names,
    fit_one_hot,
    standard_scale,
)
from tallgrove.operators.learning.roles import (
    drop_incomplete,
    filter_labelled,
    select_role_columns,
)
from tallgrove.operators.profile import class_balance
from tallgrove.operators.sampling import assign_stratified_folds
from tallgrove.plans.hiring.domain import (
    APPLICANT_ROLES,
    NUM_FOLDS,
    LABEL,
    REFERENCE_BATCH,
    SEED,
    make_holdout,
)
from tallgrove.sources.models import save_model
from tallgrove.sources.sinks import write_split
from tallgrove.sources.tables import read_table
from tallgrove.workspace import resolve_output_folder


def hiring_holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split labelled applicants into train and test sets with exact per-class quotas, and write both as CSV."""
    split_df = make_holdout(_read_labelled_applicants(spark, data_dir)).rows
    write_split(split_df, f"{resolve_output_folder(spark, output)}/splits")
    return split_df.select("application_id", LABEL, "split_name")


def hiring_split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in the train and test sets to show that class proportions are preserved."""
    return class_balance(
        make_holdout(_read_labelled_applicants(spark, data_dir)).rows,
        LABEL,
        ["split_name"],
    )


def hiring_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled applicants to three stratified folds for hyperparameter search and calibration."""
    applicants_df = _read_labelled_applicants(spark, data_dir).select(
        "application_id", LABEL
    )
    return assign_stratified_folds(
        applicants_df, APPLICANT_ROLES.key, LABEL, NUM_FOLDS, SEED
    )


def hiring_balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a sample weight to each labelled applicant so that both classes contribute equally to training."""
    return with_balanced_weights(
        _read_labelled_applicants(spark, data_dir).select("application_id", LABEL),
        LABEL,
    )


def hiring_standard_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a standard scaler on the reference batch, save its statistics, and apply it to all applicants."""
    applicants_df = read_table(spark, data_dir, "applicants")
    scaler = standard_scale(
        applicants_df.filter(F.col("batch_name") == REFERENCE_BATCH),
        APPLICANT_ROLES.numeric,
    )
    scaler.save(spark, f"{resolve_output_folder(spark, output)}/scaling")
    return scaler.transform(
        applicants_df.select("application_id", *APPLICANT_ROLES.numeric)
    )


def hiring_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder on the reference batch and encode all applicants, with zeros for unseen categories."""
    applicants_df = read_table(spark, data_dir, "applicants")
    encoder = fit_one_hot(
        applicants_df.filter(F.col("batch_name") == REFERENCE_BATCH),
        APPLICANT_ROLES.categorical,
    )
    return encoder.transform(applicants_df).select(
        "application_id", "indicators", "active_names"
    )


def hiring_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature matrix for all applicants with no missing features.

    The feature pipeline is fitted only on the labelled rows of the reference batch and then saved.
    The column metadata of ``features`` lists the feature name at each index.
    """
    is_training = F.coalesce(
        (F.col("batch_name") == REFERENCE_BATCH) & F.col(LABEL).isin(0, 1), F.lit(False)
    )
    complete_df = drop_incomplete(
        read_table(spark, data_dir, "applicants"), APPLICANT_ROLES.features
    )
    if complete_df.filter(is_training).isEmpty():
        raise ValueError("there are no training rows")
    encoder = fit_feature_pipeline(complete_df.filter(is_training), APPLICANT_ROLES)
    save_model(spark, encoder, f"{resolve_output_folder(spark, output)}/models/encoder")
    features_col = vector_to_array(F.col("features")).alias(
        "features", metadata={"names": get_feature_names(encoder)}
    )
    return encoder.transform(complete_df).select(
        "application_id", is_training.alias("is_training"), features_col, LABEL
    )


def _read_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_role_columns(
        filter_labelled(read_table(spark, data_dir, "applicants"), APPLICANT_ROLES),
        APPLICANT_ROLES,
    )
