"""Jobs that score, evaluate and explain the diabetes model stored in the ``tree_nodes`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrove.execution import repartition_if_needed
from tallgrove.functions.decisions import predict_class
from tallgrove.operators.explain import summaries
from tallgrove.operators.explain.dependence import (
    build_uniform_grids,
    partial_dependence,
)
from tallgrove.operators.explain.importance import permutation_importance
from tallgrove.operators.explain.shapley import shap_values
from tallgrove.operators.learning.metrics import classification_report
from tallgrove.operators.learning.roles import filter_labelled
from tallgrove.operators.learning.scoring import score, with_probability
from tallgrove.operators.learning.trees import TreeEnsemble, load_ensemble
from tallgrove.operators.profile import box_stats
from tallgrove.operators.sampling import sample_n
from tallgrove.plans.diabetes import domain
from tallgrove.plans.diabetes.domain import FEATURES, KEY, PATIENT_ROLES, SEED
from tallgrove.sources.sinks import write_table
from tallgrove.sources.tables import read_table
from tallgrove.workspace import checkpoint, resolve_output_folder


def diabetes_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient with the stored model, returning the log-odds, probability and predicted class."""
    patients_df, model = _load_patients_and_model(spark, data_dir)
    prediction = predict_class("probability").alias("prediction")
    return model.transform(patients_df).select(
        *KEY, "log_odds", "probability", prediction
    )


def diabetes_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored model's per-class precision, recall, F1 and support, plus averages and accuracy."""
    patients_df, model = _load_patients_and_model(spark, data_dir)
    return classification_report(
        score(filter_labelled(patients_df, PATIENT_ROLES), model), PATIENT_ROLES.label
    )


def diabetes_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy drop from permuting each feature over 30 repeats, with its mean and standard deviation."""
    patients_df, model = _load_patients_and_model(spark, data_dir)
    return permutation_importance(
        repartition_if_needed(patients_df),
        model,
        PATIENT_ROLES,
        domain.PERMUTATION_REPEATS,
        SEED,
    )


def diabetes_permutation_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each feature's 30 accuracy drops, to distinguish importance from noise."""
    importance_df = diabetes_permutation_importance(spark, data_dir)
    pivoted_df = (
        importance_df.groupBy("repeat_no")
        .pivot("feature", list(FEATURES))
        .sum("accuracy_drop")
    )
    return box_stats(pivoted_df, FEATURES).withColumnRenamed("column_name", "feature")


def diabetes_shapley_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute SHAP values: each feature's contribution to each patient's log-odds.

    The values are written to ``<output>/contributions``. Pass that path as ``contributions`` to the
    summary jobs to reuse them; otherwise those jobs recompute the values.
    """
    shap_df = write_table(
        _load_or_compute_contributions(spark, data_dir),
        f"{resolve_output_folder(spark, output)}/contributions",
    )
    return summaries.shap_table(shap_df, KEY)


def diabetes_shapley_waterfall(
    spark: SparkSession, data_dir: str, contributions: str | None = None
) -> DataFrame:
    """Return each patient's nine largest contributions and one row for the remainder, with a running total."""
    return summaries.shap_waterfall(
        _load_or_compute_contributions(spark, data_dir, contributions), KEY
    )


def diabetes_shapley_signs(
    spark: SparkSession, data_dir: str, contributions: str | None = None
) -> DataFrame:
    """List the features that increase and those that decrease each patient's predicted risk."""
    return summaries.shap_signs(
        _load_or_compute_contributions(spark, data_dir, contributions), KEY
    )


def diabetes_common_drivers(
    spark: SparkSession, data_dir: str, contributions: str | None = None
) -> DataFrame:
    """Find the features whose SHAP values have the same sign for every patient in a care group."""
    with_group_df = _load_or_compute_contributions(
        spark, data_dir, contributions
    ).dropna(subset=["care_group_id"])
    return summaries.common_drivers(with_group_df, ["care_group_id"]).withColumnRenamed(
        "row_count", "patient_count"
    )


def diabetes_shapley_summary(
    spark: SparkSession, data_dir: str, contributions: str | None = None
) -> DataFrame:
    """Rank features by mean absolute SHAP value, and report the range of each feature's contributions."""
    return summaries.shap_summary(
        _load_or_compute_contributions(spark, data_dir, contributions)
    )


def diabetes_shapley_dependence(
    spark: SparkSession, data_dir: str, contributions: str | None = None
) -> DataFrame:
    """Return each patient's feature value, SHAP value and probability for the top five features."""
    shap_df = _load_or_compute_contributions(spark, data_dir, contributions)
    return summaries.shap_dependence(
        shap_df if contributions else checkpoint(shap_df), KEY
    )


def diabetes_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence over all patients for each of the ``CHARTED_FEATURES``, on a uniform grid."""
    patients_df, model = _load_patients_and_model(spark, data_dir)
    grids = build_uniform_grids(patients_df, domain.CHARTED_FEATURES)
    return partial_dependence(repartition_if_needed(patients_df), model, grids).drop(
        "row_count"
    )


def diabetes_partial_dependence_sampled(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate partial dependence for the top five features from a sample of 1,000 patients."""
    patients_df, model = _load_patients_and_model(spark, data_dir)
    grids = build_uniform_grids(
        patients_df,
        summaries.leading_features(shap_values(patients_df, model, FEATURES)),
    )
    curves_df = partial_dependence(
        sample_n(patients_df, KEY, domain.SAMPLE_SIZE, SEED), model, grids
    )
    return curves_df.withColumnRenamed("row_count", "sample_rows").drop(
        "base_share", "feature_mean"
    )


def _load_patients_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TreeEnsemble]:
    model = load_ensemble(
        read_table(spark, data_dir, "tree_nodes"), domain.STORED_MODEL_NAME
    )
    return read_table(spark, data_dir, "patients"), model


def _load_or_compute_contributions(
    spark: SparkSession, data_dir: str, stored_at: str | None = None
) -> DataFrame:
    if stored_at is not None:
        return spark.read.parquet(stored_at)
    patients_df, model = _load_patients_and_model(spark, data_dir)
    shap_df = shap_values(
        with_probability(repartition_if_needed(patients_df), model), model, FEATURES
    )
    return shap_df.drop(*FEATURES)
