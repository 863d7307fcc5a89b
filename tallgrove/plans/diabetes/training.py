"""Jobs that train the diabetes classifier and explain the fitted model.

``size`` selects one of the ``MODEL_SIZES``, and ``preset`` one of the ``BOOSTING_PRESETS``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import (
    broadcast_if_small,
    create_local_dataframe,
    run_parallel_jobs,
    repartition_if_needed,
)
from tallgrove.operators.explain.dependence import (
    build_uniform_grids,
    partial_dependence,
)
from tallgrove.operators.explain.importance import (
    permutation_importance,
    split_scores,
    top_features,
)
from tallgrove.operators.explain.shapley import shap_values
from tallgrove.operators.explain.summaries import (
    common_drivers,
    leading_features,
    shap_dependence,
    shap_summary,
    shap_table,
)
from tallgrove.operators.learning.classifiers import ModelSize
from tallgrove.operators.learning.features import encode_features, robust_scale
from tallgrove.operators.learning.metrics import classification_report
from tallgrove.operators.learning.roles import drop_incomplete, filter_labelled
from tallgrove.operators.learning.scoring import score
from tallgrove.operators.learning.training import (
    PreprocessingConfig,
    prepare_training_set,
)
from tallgrove.operators.learning.trees import (
    TreeEnsemble,
    load_ensemble,
    build_node_table,
)
from tallgrove.operators.sampling import Holdout, sample_n, stratified_holdout
from tallgrove.plans.diabetes import domain
from tallgrove.plans.diabetes.domain import (
    CARE_GROUP_COLUMN,
    FEATURES,
    KEY,
    LABEL,
    PATIENT_ROLES,
    SEED,
)
from tallgrove.sources.files import union_batches, read_numeric_rows
from tallgrove.sources.models import save_model
from tallgrove.sources.sinks import write_table
from tallgrove.sources.tables import read_table
from tallgrove.workspace import resolve_output_folder

IMPORTANCE_METHODS = ("weight", "gain", "cover", "permutation", "shapley")

_MODEL_NAME = "diabetes"
_ADDITIVITY_TOLERANCE = 1e-8


def train(
    spark: SparkSession,
    patients: DataFrame | str,
    output: str,
    classifier: Estimator | None = None,
) -> tuple[PipelineModel, Holdout]:
    """Train on two thirds of ``patients`` (a DataFrame or CSV path), and return the model and the train/test split.

    The robust scaler and the classifier are saved as a single pipeline in ``<output>/models/diabetes``.
    """
    patients_df = read_numeric_rows(
        spark, patients, "patient_id", [*FEATURES, LABEL], [CARE_GROUP_COLUMN]
    )
    split = stratified_holdout(
        drop_incomplete(filter_labelled(patients_df, PATIENT_ROLES), FEATURES),
        KEY,
        LABEL,
        domain.TEST_SIZE,
        SEED,
    )
    training_set = prepare_training_set(
        split.train,
        PreprocessingConfig(PATIENT_ROLES, scaler=robust_scale),
        split.train_sizes,
    )
    model = training_set.fit(classifier or _build_classifier("validated", "deep"))
    save_model(spark, model, _model_path(output))
    return model, split


def train_and_explain(
    spark: SparkSession,
    patients: DataFrame | str,
    output: str,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Train boosted trees with :func:`train`, and rank features by five importance methods using the test set.

    Also writes the tables ``tree_nodes``, ``shuffles``, ``partial_dependence`` and ``contributions`` to ``output``.
    The ``contributions`` table can be used as input to any SHAP summary.
    """
    model, split = train(spark, patients, output, classifier)
    test_df = repartition_if_needed(split.test)
    nodes_df = _write_node_table(spark, model, output)
    ensemble = load_ensemble(nodes_df, _MODEL_NAME)

    def compute_permutation_scores() -> DataFrame:
        importance_df = permutation_importance(
            encode_features(test_df, model),
            ensemble,
            PATIENT_ROLES,
            domain.PERMUTATION_REPEATS,
            SEED,
        )
        first_repeat_df = write_table(importance_df, f"{output}/shuffles").filter(
            F.col("repeat_no") == 1
        )
        return first_repeat_df.select(
            F.lit("permutation").alias("method"),
            "feature",
            F.col("mean_drop").alias("score"),
        )

    def compute_shap_scores() -> DataFrame:
        shap_df = write_table(
            _compute_validated_contributions(test_df, model, ensemble),
            f"{output}/contributions",
        )
        sample_df = sample_n(test_df, KEY, domain.SAMPLE_SIZE, SEED)
        grids = build_uniform_grids(test_df, leading_features(shap_df))
        write_table(
            partial_dependence(sample_df, model, grids).coalesce(1),
            f"{output}/partial_dependence",
        )
        summary_df = shap_summary(shap_df)
        return summary_df.select(
            F.lit("shapley").alias("method"),
            "feature",
            F.col("mean_abs").alias("score"),
        )

    score_dfs = run_parallel_jobs(
        spark, compute_permutation_scores, compute_shap_scores
    )
    zero_scores = [
        (method, feature, 0.0) for method in IMPORTANCE_METHODS for feature in FEATURES
    ]
    zero_scores_df = create_local_dataframe(
        spark, zero_scores, "method string, feature string, score double"
    )
    grouped_scores = union_batches(
        [zero_scores_df, split_scores(nodes_df), *score_dfs]
    ).groupBy("method", "feature")
    return top_features(
        grouped_scores.agg(F.sum("score").alias("score")), ["method"], len(FEATURES)
    )


def review_patients(
    spark: SparkSession,
    patients: DataFrame | str,
    output: str,
    size: ModelSize | str = "full",
    preset: str = "deep",
) -> DataFrame:
    """Train a model with :func:`train`, and return SHAP values for every valid patient and feature.

    ``rank_no`` ranks features by mean absolute SHAP value on the test set. ``group_effect`` indicates whether
    a feature is 'raising' or 'lowering' the risk for everyone in the patient's care group, or 'neither'.
    Also writes the tables ``tree_nodes``, ``contributions``, ``common_drivers`` (per care group) and
    ``dependence`` (the top five features on the test set) to ``output``.
    """
    model, split = train(spark, patients, output, _build_classifier(size, preset))
    ensemble = load_ensemble(_write_node_table(spark, model, output), _MODEL_NAME)
    shap_df = write_table(
        _compute_validated_contributions(
            repartition_if_needed(split.rows), model, ensemble
        ),
        f"{output}/contributions",
    )
    test_df = shap_df.filter("split_name = 'test'")
    with_group_df = shap_df.dropna(subset=CARE_GROUP_COLUMN)
    ranked_features, common_drivers_df, _ = run_parallel_jobs(
        spark,
        lambda: leading_features(test_df, len(FEATURES)),
        lambda: write_table(
            common_drivers(with_group_df, [CARE_GROUP_COLUMN]),
            f"{output}/common_drivers",
        ),
        lambda: write_table(shap_dependence(test_df, KEY), f"{output}/dependence"),
    )

    without_group_df = shap_df.filter(F.col(CARE_GROUP_COLUMN).isNull())
    enriched_df = union_batches(
        [
            with_group_df.join(
                broadcast_if_small(common_drivers_df), CARE_GROUP_COLUMN
            ),
            without_group_df,
        ]
    )
    shap_long_df = shap_table(
        enriched_df,
        [
            *KEY,
            "split_name",
            CARE_GROUP_COLUMN,
            "probability",
            "raising_all",
            "lowering_all",
        ],
    )
    feature = F.col("feature")
    group_effect = (
        F.when(F.array_contains("raising_all", feature), "raising")
        .when(F.array_contains("lowering_all", feature), "lowering")
        .when(F.col(CARE_GROUP_COLUMN).isNotNull(), "neither")
    )
    return shap_long_df.select(
        *(
            *KEY,
            "feature",
            "split_name",
            CARE_GROUP_COLUMN,
            "feature_value",
            "probability",
            "contribution",
            "base_value",
        ),
        F.array_position(F.lit(ranked_features), feature).cast("int").alias("rank_no"),
        group_effect.alias("group_effect"),
    )


def diabetes_training_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: ModelSize | str = "validated",
    preset: str = "deep",
) -> DataFrame:
    """Split the patients, apply robust scaling, train boosted trees and report per-class test metrics."""
    patients_df = read_table(spark, data_dir, "patients")
    output_dir = resolve_output_folder(spark, output)
    model, split = train(
        spark, patients_df, output_dir, _build_classifier(size, preset)
    )
    return classification_report(score(split.test, model), LABEL)


def diabetes_explanation_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: ModelSize | str = "validated",
    preset: str = "deep",
) -> DataFrame:
    """Train the diabetes model, explain it on the test set, and rank its features by five importance methods."""
    patients_df = read_table(spark, data_dir, "patients")
    output_dir = resolve_output_folder(spark, output)
    return train_and_explain(
        spark, patients_df, output_dir, _build_classifier(size, preset)
    )


def diabetes_patient_review_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: ModelSize | str = "full",
    preset: str = "deep",
) -> DataFrame:
    """Train the full-size diabetes model, and explain its predictions per patient and per care group."""
    return review_patients(
        spark,
        read_table(spark, data_dir, "patients"),
        resolve_output_folder(spark, output),
        size,
        preset,
    )


def _build_classifier(size: ModelSize | str, preset: str) -> Estimator:
    return ModelSize.of(size).boosted(preset, SEED)


def _write_node_table(
    spark: SparkSession, model: PipelineModel, output: str
) -> DataFrame:
    return write_table(
        build_node_table(spark, model, _model_path(output), _MODEL_NAME),
        f"{output}/tree_nodes",
    )


def _model_path(output: str) -> str:
    return f"{output}/models/{_MODEL_NAME}"


def _compute_validated_contributions(
    df: DataFrame, model: PipelineModel, ensemble: TreeEnsemble
) -> DataFrame:
    """Compute SHAP values on the scaled features, and check their additivity.

    The job fails if the base value plus the contributions does not match the pipeline's log-odds.
    ``feature_values`` holds the raw values, and ``scaled_values`` the scaled inputs to the trees.
    """
    margins = vector_to_array(F.col("rawPrediction"))
    scored_df = model.transform(df).select(
        *df.columns,
        (margins[1] - margins[0]).alias("log_odds"),
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.struct(*(F.col(name).cast("double").alias(name) for name in FEATURES)).alias(
            "own_values"
        ),
    )
    shap_df = shap_values(encode_features(scored_df, model), ensemble, FEATURES)
    shap_sum = sum(
        (F.col("contributions")[name] for name in FEATURES), F.col("base_value")
    )
    error_message = F.format_string(
        "the contributions of patient %d do not add up to their log-odds", *KEY
    )
    log_odds = F.when(
        F.abs(shap_sum - F.col("log_odds")) <= _ADDITIVITY_TOLERANCE, F.col("log_odds")
    )
    validated_df = shap_df.withColumn(
        "log_odds", log_odds.otherwise(F.raise_error(error_message))
    ).drop(*FEATURES)
    return validated_df.withColumnsRenamed(
        {"feature_values": "scaled_values", "own_values": "feature_values"}
    )
