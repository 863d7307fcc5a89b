"""Jobs that train individual models on the applicants table.

``size`` selects one of the ``MODEL_SIZES``, and ``max_fit_rows`` caps the number of rows used to fit a classifier.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import repartition_if_needed
from tallgrove.operators.explain.importance import impurity_importance
from tallgrove.operators.learning.calibration import (
    calibrate_isotonic,
    with_calibration_details,
)
from tallgrove.operators.learning.classifiers import ModelSize
from tallgrove.operators.learning.roles import select_trainable_rows
from tallgrove.operators.learning.scoring import score, with_probability
from tallgrove.operators.learning.training import (
    PreprocessingConfig,
    fit_pipeline,
    prepare_training_set,
    train_candidates,
)
from tallgrove.operators.learning.tuning import fit_folds, prepare_folds
from tallgrove.plans.hiring.domain import (
    APPLICANT_ROLES,
    NUM_FOLDS,
    LABEL,
    SEED,
    build_candidate_classifiers,
    make_holdout,
)
from tallgrove.sources.models import save_model, save_models
from tallgrove.sources.tables import read_table
from tallgrove.workspace import resolve_output_folder

_PASSTHROUGH_COLUMNS = ("application_id", LABEL, "split_name")


def hiring_forest_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    classifier: Estimator | None = None,
    size: ModelSize | str = "validated",
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Train and save a class-balanced random forest (or ``classifier``), then score the train and test sets."""
    holdout = make_holdout(_read_trainable_applicants(spark, data_dir))
    classifier = classifier or ModelSize.of(size).forest(SEED)
    model = prepare_training_set(
        holdout.train,
        _build_balanced_config(max_fit_rows).suited_to(classifier),
        holdout.train_sizes,
    ).fit(classifier)
    save_model(spark, model, f"{resolve_output_folder(spark, output)}/models/forest")
    return score(repartition_if_needed(holdout.rows), model).select(
        *_PASSTHROUGH_COLUMNS, "probability", "prediction"
    )


def hiring_boosted_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: ModelSize | str = "validated",
) -> DataFrame:
    """Train and save both boosted candidates on the same split, then score the train and test sets with each."""
    holdout = make_holdout(_read_trainable_applicants(spark, data_dir))
    boosters = {
        name: classifier
        for name, classifier in build_candidate_classifiers(size).items()
        if name != "forest"
    }
    candidates = train_candidates(
        prepare_training_set(
            holdout.train, PreprocessingConfig(APPLICANT_ROLES), holdout.train_sizes
        ),
        boosters,
    )
    models = {name: candidate.model for name, candidate in candidates.items()}
    save_models(spark, models, f"{resolve_output_folder(spark, output)}/models")

    scored_df = with_probability(holdout.rows, models["boost_deep"], "deep_probability")
    scored_df = with_probability(scored_df, models["boost_light"], "light_probability")
    return scored_df.select(
        *_PASSTHROUGH_COLUMNS, "deep_probability", "light_probability"
    )


def hiring_calibrated_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: ModelSize | str = "validated",
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Calibrate a random forest with cross-fitted isotonic regression and save it.

    Returns the raw, isotonic-mapped and final probabilities for each applicant.
    """
    holdout = make_holdout(_read_trainable_applicants(spark, data_dir))
    folds = prepare_folds(
        holdout.train, _build_balanced_config(max_fit_rows), NUM_FOLDS, SEED
    )
    model = calibrate_isotonic(folds, fit_folds(folds, ModelSize.of(size).forest(SEED)))
    save_model(
        spark, model, f"{resolve_output_folder(spark, output)}/models/calibrated_forest"
    )
    scored_df = with_calibration_details(repartition_if_needed(holdout.rows), model)
    return scored_df.select(
        *_PASSTHROUGH_COLUMNS,
        "raw_probabilities",
        "mapped_probabilities",
        "probability",
    )


def hiring_forest_importance(
    spark: SparkSession,
    data_dir: str,
    size: ModelSize | str = "validated",
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Train a class-balanced random forest on all trainable applicants and rank encoded features by importance."""
    model = fit_pipeline(
        _read_trainable_applicants(spark, data_dir),
        _build_balanced_config(max_fit_rows),
        ModelSize.of(size).forest(SEED),
    )
    return impurity_importance(spark, model).withColumn(
        "in_top_ten", F.col("rank_no") <= 10
    )


def _build_balanced_config(max_fit_rows: int | None) -> PreprocessingConfig:
    return PreprocessingConfig(
        APPLICANT_ROLES, balanced=True, max_fit_rows=max_fit_rows
    )


def _read_trainable_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_trainable_rows(
        read_table(spark, data_dir, "applicants"), APPLICANT_ROLES
    )
