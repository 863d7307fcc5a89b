"""Jobs that evaluate, calibrate and serve the hiring models stored in the ``tree_nodes`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.functions.decisions import to_json_response
from tallgrove.functions.numbers import all_finite
from tallgrove.operators.learning.calibration import fit_isotonic
from tallgrove.operators.learning.metrics import binary_metrics, threshold_sweep
from tallgrove.operators.learning.roles import filter_labelled
from tallgrove.operators.learning.scoring import (
    score,
    score_with_models,
    with_probability,
)
from tallgrove.operators.learning.selection import (
    CHAMPION_NAME,
    STANDING_SCHEMA,
    select_champion,
)
from tallgrove.operators.learning.trees import (
    TreeEnsemble,
    load_ensemble,
    load_ensembles,
)
from tallgrove.plans.hiring import domain
from tallgrove.plans.hiring.deliveries import uploaded_records
from tallgrove.plans.hiring.domain import APPLICANT_ROLES, LABEL, STORED_FOREST_NAME
from tallgrove.sources.sinks import write_table, write_with_quarantine
from tallgrove.sources.tables import read_table
from tallgrove.workspace import resolve_output_folder


def hiring_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and mean probability for each stored hiring model and applicant batch."""
    scored_df = score_with_models(
        _read_labelled_applicants(spark, data_dir), _load_stored_models(spark, data_dir)
    )
    group_cols = ["model_name", "batch_name"]
    return binary_metrics(scored_df, LABEL, group_cols).select(
        *group_cols, "row_count", "accuracy", "f1", "mean_probability"
    )


def hiring_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision/recall trade-off for each stored model at thresholds from 5% to 95%."""
    thresholds = [percent / 100 for percent in range(5, 100, 5)]
    sweep_df = threshold_sweep(
        _read_labelled_applicants(spark, data_dir),
        _load_stored_models(spark, data_dir),
        LABEL,
        thresholds,
    )
    cutoff_percent = F.rint(F.col("cutoff") * 100).cast("int").alias("cutoff_percent")
    predicted_hired = (F.col("tp") + F.col("fp")).alias("predicted_hired")
    return sweep_df.select(
        "model_name",
        cutoff_percent,
        predicted_hired,
        "precision",
        "recall",
        "f1",
        "accuracy",
    )


def hiring_champion_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the stored hiring models by accuracy and save the champion's tree nodes as ``best_model``."""
    leaderboard = select_champion(
        _read_labelled_applicants(spark, data_dir),
        _load_stored_models(spark, data_dir),
        LABEL,
    )
    nodes_df = read_table(spark, data_dir, "tree_nodes").filter(
        F.col("model_name") == leaderboard[0].model_name
    )
    champion_df = nodes_df.withColumn("model_name", F.lit(CHAMPION_NAME))
    write_table(
        champion_df, f"{resolve_output_folder(spark, output)}/models/{CHAMPION_NAME}"
    )
    return create_local_dataframe(spark, leaderboard, STANDING_SCHEMA)


def hiring_pending_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a decision for each unlabelled application using the most accurate stored model."""
    models = _load_stored_models(spark, data_dir)
    champion_name = select_champion(
        _read_labelled_applicants(spark, data_dir), models, LABEL
    )[0].model_name
    pending_df = read_table(spark, data_dir, "applicants").filter(F.col(LABEL).isNull())
    scored_df = score(pending_df, models[champion_name])
    return scored_df.select(
        "application_id",
        F.lit(champion_name).alias("model_name"),
        "probability",
        domain.decision(),
    )


def hiring_isotonic_calibration(
    spark: SparkSession, data_dir: str, model_name: str = STORED_FOREST_NAME
) -> DataFrame:
    """Fit an exact isotonic calibration of a stored model on the reference batch and apply it to all applicants."""
    model = load_ensemble(read_table(spark, data_dir, "tree_nodes"), model_name)
    scored_df = with_probability(
        read_table(spark, data_dir, "applicants"), model, "raw_probability"
    )
    reference_df = filter_labelled(scored_df, APPLICANT_ROLES).filter(
        F.col("batch_name") == domain.REFERENCE_BATCH
    )
    calibrator = fit_isotonic(
        reference_df, "raw_probability", LABEL, "calibrated_probability"
    )
    if calibrator is None:
        calibrated_df = scored_df.withColumn(
            "calibrated_probability", F.lit(None).cast("double")
        )
    else:
        calibrated_df = calibrator.transform(scored_df)
    return calibrated_df.select(
        "application_id", "raw_probability", "calibrated_probability"
    )


def hiring_upload_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = STORED_FOREST_NAME,
) -> DataFrame:
    """Score each uploaded candidate with a stored model and return a decision and a JSON response.

    Unreadable files and candidates with missing features are quarantined. Those candidates are still
    returned, but without a decision or response.
    """
    model = load_ensemble(read_table(spark, data_dir, "tree_nodes"), model_name)
    scored_df = score(
        uploaded_records(read_table(spark, data_dir, "hiring_files")), model
    )
    is_complete = all_finite(APPLICANT_ROLES.features)
    quarantine_reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(is_complete, None)
        .otherwise("incomplete")
    )
    responses_df = (
        scored_df.withColumn("reason", quarantine_reason)
        .withColumn(
            "probability", F.when(F.col("reason").isNull(), F.col("probability"))
        )
        .withColumn("decision", domain.decision())
        .withColumn(
            "response", to_json_response(F.col("decision"), domain.RESPONSE_FIELD)
        )
        .drop("prediction")
    )
    written_df = write_with_quarantine(
        responses_df,
        f"{resolve_output_folder(spark, output)}/responses",
        F.col("reason").isNotNull(),
    )
    return written_df.filter("readable").select(
        "file_id", "record_no", "probability", "decision", "response"
    )


def _read_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_table(spark, data_dir, "applicants"), APPLICANT_ROLES)


def _load_stored_models(spark: SparkSession, data_dir: str) -> dict[str, TreeEnsemble]:
    return load_ensembles(
        read_table(spark, data_dir, "tree_nodes"), domain.STORED_MODEL_NAMES
    )
