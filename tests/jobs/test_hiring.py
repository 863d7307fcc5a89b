"""Tests for the hiring jobs that split data and train, calibrate and save models."""

import math
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from tallgrove.operators.learning.features import get_feature_names
from tallgrove.operators.learning.roles import select_trainable_rows
from tallgrove.operators.learning.scoring import score
from tallgrove.operators.learning.trees import load_ensemble
from tallgrove.plans.hiring import fitting, preparation, sql, stored_models
from tallgrove.plans.hiring.domain import APPLICANT_ROLES
from tallgrove.sources.models import ModelNotFoundError, load_model
from tallgrove.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, load_rows, run_sql, to_sorted_tuples

OCTOBER, NOVEMBER, DECEMBER = (date(2024, month, 5) for month in (10, 11, 12))


def make_fast_candidates():
    return {
        "stump": DecisionTreeClassifier(maxDepth=1, seed=1),
        "tree": DecisionTreeClassifier(maxDepth=4, seed=1),
    }


def held_out(rows):
    test_rows = [row for row in rows if row.split_name == "test"]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    return test_rows


def score_with_saved_model(spark, tables, path):
    applicants = select_trainable_rows(
        read_table(spark, tables, "applicants"), APPLICANT_ROLES
    )
    return score(applicants, load_model(spark, path)).select(
        "application_id", "probability"
    )


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_holdout_split_writes_csv_and_overwrites_on_rerun(
    spark, tables, tiny_tables, folder
):
    preparation.hiring_holdout_split(spark, tiny_tables, folder)
    split_rows = preparation.hiring_holdout_split(spark, tables, folder).collect()
    split_sizes = Counter((row.split_name, row.hiring_decision) for row in split_rows)
    assert split_sizes == {
        row[:2]: row[2] for row in to_sorted_tuples(run_sql(tables, sql.CLASS_BALANCE))
    }
    for name in ("train", "test"):
        written_df = spark.read.csv(f"{folder}/splits/{name}", header=True)
        assert written_df.columns == [
            "application_id",
            *APPLICANT_ROLES.features,
            "hiring_decision",
        ]
        expected = [
            (str(row.application_id),) for row in split_rows if row.split_name == name
        ]
        assert_same_rows(written_df.select("application_id"), expected)


def test_cv_folds_are_stratified_by_class(spark, tables):
    counts = Counter(
        row[1:] for row in preparation.hiring_cv_folds(spark, tables).collect()
    )
    class_counts = Counter(
        row["hiring_decision"] for row in load_rows(tables, "applicants")
    )
    for label in (0, 1):
        fold_sizes = [counts[label, fold_no] for fold_no in range(3)]
        assert (
            sum(fold_sizes) == class_counts[label]
            and max(fold_sizes) - min(fold_sizes) <= 1
        )


def test_saved_encoder_preserves_feature_names(spark, small_tables, folder):
    matrix = preparation.hiring_feature_matrix(spark, small_tables, folder)
    names = matrix.schema["features"].metadata["names"]
    assert names[:8] == [*APPLICANT_ROLES.numeric, "gender_0"] and len(names) == len(
        matrix.first().features
    )
    assert get_feature_names(load_model(spark, f"{folder}/models/encoder")) == names


def test_upload_scoring_raises_when_model_is_missing(spark, tiny_tables):
    with pytest.raises(ModelNotFoundError, match="retired"):
        stored_models.hiring_upload_scoring(spark, tiny_tables, model_name="retired")


def test_champion_selection_promotes_best_model(spark, small_tables, folder):
    champion = (
        stored_models.hiring_champion_selection(spark, small_tables, folder)
        .filter("is_best")
        .first()
    )
    saved = load_ensemble(
        spark.read.parquet(f"{folder}/models/best_model"), "best_model"
    )
    original = load_ensemble(
        read_table(spark, small_tables, "tree_nodes"), champion.model_name
    )
    assert np.array_equal(saved.leaves.value, original.leaves.value)


def test_isotonic_calibration_matches_brute_force(spark, tables):
    forest = brute_force.TreeEnsemble(load_rows(tables, "tree_nodes"), "hiring_forest")
    scored = [(row, forest.probability(row)) for row in load_rows(tables, "applicants")]
    calibration_points = [
        (raw, row["hiring_decision"])
        for row, raw in scored
        if row["batch_name"] == "data_1"
    ]
    curve = brute_force.fit_isotonic(
        [point for point in calibration_points if point[1] in (0, 1)]
    )
    expected = [
        (row["application_id"], raw, float(np.interp(raw, *curve)))
        for row, raw in scored
    ]
    assert_same_rows(stored_models.hiring_isotonic_calibration(spark, tables), expected)


def test_forest_is_accurate_deterministic_and_reloadable(spark, small_tables, folder):
    result = fitting.hiring_forest_fit(spark, small_tables, folder)
    assert (
        fmean(
            row.prediction == row.hiring_decision for row in held_out(result.collect())
        )
        >= 0.75
    )
    reloaded = score_with_saved_model(spark, small_tables, f"{folder}/models/forest")
    assert_same_rows(
        reloaded, result.select("application_id", "probability"), tolerance=0
    )
    assert_same_rows(
        fitting.hiring_forest_fit(spark, small_tables), result, tolerance=0
    )


def test_forest_fit_accepts_custom_classifier(spark, dirty_tables):
    rows = fitting.hiring_forest_fit(
        spark, dirty_tables, classifier=LogisticRegression(maxIter=10)
    ).collect()
    assert fmean(row.prediction == row.hiring_decision for row in held_out(rows)) >= 0.7


def test_both_boosted_models_are_accurate(spark, small_tables, folder):
    result = fitting.hiring_boosted_fit(spark, small_tables, folder)
    test_rows = held_out(result.collect())
    for name in ("deep", "light"):
        assert (
            fmean(
                (row[f"{name}_probability"] > 0.5) == row.hiring_decision
                for row in test_rows
            )
            >= 0.75
        )
        reloaded = score_with_saved_model(
            spark, small_tables, f"{folder}/models/boost_{name}"
        )
        assert_same_rows(
            reloaded, result.select("application_id", f"{name}_probability")
        )


def test_calibrated_forest_is_monotonic_has_low_brier_score_and_reloads_as_one_model(
    spark, small_tables, folder
):
    result = fitting.hiring_calibrated_forest(spark, small_tables, folder)
    rows = result.collect()
    for member in range(3):
        mapped = [
            row.mapped_probabilities[member]
            for row in sorted(rows, key=lambda r: r.raw_probabilities[member])
        ]
        assert np.all(np.diff(mapped) >= -1e-12) and 0 <= mapped[0] < mapped[-1] <= 1
    assert [row.probability for row in rows] == pytest.approx(
        [fmean(row.mapped_probabilities) for row in rows]
    )
    assert (
        fmean((row.probability - row.hiring_decision) ** 2 for row in held_out(rows))
        <= 0.17
    )
    reloaded = score_with_saved_model(
        spark, small_tables, f"{folder}/models/calibrated_forest"
    )
    assert_same_rows(reloaded, result.select("application_id", "probability"))


def test_forest_importance_ranks_predictive_features_above_gender(spark, small_tables):
    rows = {
        row.feature: row
        for row in fitting.hiring_forest_importance(spark, small_tables).collect()
    }
    best_gender_rank = min(
        row.rank_no for name, row in rows.items() if name.startswith("gender_")
    )
    for name in ("recruitment_strategy_1", "interview_score", "skill_score"):
        assert rows[name].rank_no < best_gender_rank
    assert sum(row.importance for row in rows.values()) == pytest.approx(1)
    assert sum(row.in_top_ten for row in rows.values()) == 10
