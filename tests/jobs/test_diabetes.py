"""Tests for the diabetes jobs, checked against brute-force explanations and holdout accuracy."""

import math
from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
import pytest

from tallgrove.operators.learning.features import get_feature_names
from tallgrove.plans.diabetes import profiles, stored_model, training
from tallgrove.plans.diabetes.domain import CHARTED_FEATURES, FEATURES
from tallgrove.sources.models import load_model
from tests import brute_force
from tests.support import (
    assert_same_rows,
    load_rows,
    get_physical_plan,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def trees(small_tables):
    return brute_force.TreeEnsemble(load_rows(small_tables, "tree_nodes"), "diabetes")


@pytest.fixture(scope="module")
def patients(dirty_tables):
    return {row["patient_id"]: row for row in load_rows(dirty_tables, "patients")}


@pytest.fixture(scope="module")
def terms(spark, dirty_tables):
    """Return Shapley contribution rows keyed by patient ID and feature. The first test below validates them."""
    by_patient = defaultdict(dict)
    for row in stored_model.diabetes_shapley_values(spark, dirty_tables).collect():
        by_patient[row.patient_id][row.feature] = row
    return by_patient


def is_finite(value):
    return value is not None and math.isfinite(value)


def features_with_sign(shap_rows, sign):
    return sorted(
        name for name, row in shap_rows.items() if sign * row.contribution > 1e-12
    )


def rank_features(terms):
    importance = {
        name: fmean(abs(shap_rows[name].contribution) for shap_rows in terms.values())
        for name in FEATURES
    }
    return sorted(importance.items(), key=lambda entry: (-round(entry[1], 9), entry[0]))


def test_shapley_values_match_brute_force_and_sum_to_model_output(
    terms, patients, trees
):
    assert terms.keys() == patients.keys()
    invalid_bmi_patients = [
        row for row in patients.values() if not is_finite(row["bmi"])
    ]
    for patient in invalid_bmi_patients[:6] + list(patients.values())[:6]:
        actual, expected = terms[patient["patient_id"]], trees.shapley(patient)
        assert [actual[name].contribution for name in FEATURES] == pytest.approx(
            [expected[name] for name in FEATURES]
        )
        assert actual["age"].base_value == pytest.approx(
            trees.output(patient, known=())
        )

    for patient_id, actual in terms.items():
        total = actual["age"].base_value + sum(
            row.contribution for row in actual.values()
        )
        bmi = patients[patient_id]["bmi"]
        assert total == pytest.approx(trees.output(patients[patient_id]), abs=1e-10)
        assert actual["bmi"].feature_value == (
            None if bmi is None or math.isnan(bmi) else bmi
        )
        assert actual["veggies"].contribution == 0


def test_shapley_waterfall(spark, dirty_tables, terms):
    expected = []
    for patient_id, shap_rows in terms.items():
        ranked = sorted(
            shap_rows.values(),
            key=lambda row: (-round(abs(row.contribution), 9), row.feature),
        )
        lines = [
            (row.feature, row.feature_value, row.contribution) for row in ranked[:9]
        ]
        lines.append(("other", None, sum(row.contribution for row in ranked[9:])))
        running_total = ranked[0].base_value
        for line_no, line in enumerate(lines, start=1):
            running_total += line[2]
            expected.append((patient_id, line_no, *line, running_total))
    waterfall = stored_model.diabetes_shapley_waterfall(spark, dirty_tables)
    assert "hashpartitioning" not in get_physical_plan(waterfall)
    assert get_physical_plan(waterfall).count("ArrowEvalPython") == 1
    assert_same_rows(waterfall, expected)


def test_shapley_signs(spark, dirty_tables, terms):
    expected = [
        (patient_id, features_with_sign(rows, 1), features_with_sign(rows, -1))
        for patient_id, rows in terms.items()
    ]
    assert_same_rows(stored_model.diabetes_shapley_signs(spark, dirty_tables), expected)


def test_common_drivers_per_care_group(spark, dirty_tables, terms, patients):
    groups = defaultdict(list)
    for patient_id, patient in patients.items():
        groups[patient["care_group_id"]].append(terms[patient_id])

    def get_drivers(members, sign):
        return sorted(
            set.intersection(
                *(set(features_with_sign(shap_rows, sign)) for shap_rows in members)
            )
        )

    expected = [
        (key, len(rows), get_drivers(rows, 1), get_drivers(rows, -1))
        for key, rows in groups.items()
        if key
    ]
    assert_same_rows(
        stored_model.diabetes_common_drivers(spark, dirty_tables), expected
    )


def test_shapley_summary(spark, dirty_tables, terms):
    expected = []
    for rank_no, (name, importance) in enumerate(rank_features(terms), start=1):
        contributions = [shap_rows[name].contribution for shap_rows in terms.values()]
        expected.append(
            (name, rank_no, importance, min(contributions), max(contributions))
        )
    assert_same_rows(
        stored_model.diabetes_shapley_summary(spark, dirty_tables), expected
    )


def test_dependence_from_computed_and_stored_contributions(
    spark, dirty_tables, terms, patients, trees, folder
):
    top_features = [name for name, _ in rank_features(terms)[:5]]
    expected = [
        (
            key,
            name,
            rank_no,
            rows[name].feature_value,
            rows[name].contribution,
            trees.probability(patients[key]),
        )
        for key, rows in terms.items()
        for rank_no, name in enumerate(top_features, start=1)
    ]
    assert_same_rows(
        stored_model.diabetes_shapley_dependence(spark, dirty_tables), expected
    )
    stored_model.diabetes_shapley_values(spark, dirty_tables, folder)
    assert_same_rows(
        stored_model.diabetes_shapley_dependence(
            spark, "unused", f"{folder}/contributions"
        ),
        expected,
    )


def test_exact_and_sampled_partial_dependence(spark, dirty_tables, patients, trees):
    curves = {
        row[:2]: row
        for row in stored_model.diabetes_partial_dependence(
            spark, dirty_tables
        ).collect()
    }
    assert set(curves) == {
        (name, grid_no) for name in CHARTED_FEATURES for grid_no in range(100)
    }
    base_rate = fmean(trees.probability(row) > 0.5 for row in patients.values())
    for name in CHARTED_FEATURES:
        values = [row[name] for row in patients.values() if is_finite(row[name])]
        for grid_no in (0, 3, 17, 49, 50, 99):
            grid_value = min(values) + grid_no * (max(values) - min(values)) / 99
            probabilities = [
                trees.probability(row | {name: grid_value}) for row in patients.values()
            ]
            expected = (
                grid_value,
                fmean(probabilities),
                fmean(p > 0.5 for p in probabilities),
                base_rate,
                fmean(values),
            )
            assert curves[name, grid_no][2:] == pytest.approx(expected)

    estimates = stored_model.diabetes_partial_dependence_sampled(
        spark, dirty_tables
    ).collect()
    assert len(estimates) == 500
    for estimate in estimates:
        exact = curves[estimate[:2]]
        assert (estimate.grid_value, estimate.sample_rows) == (exact.grid_value, 1000)
        assert estimate[4:] == pytest.approx(exact[3:5], abs=0.08)


def test_permutation_importance_approximates_expected_accuracy_drop(
    spark, tiny_tables, trees
):
    rows = [
        row for row in load_rows(tiny_tables, "patients") if row["diabetes"] in (0, 1)
    ]

    def compute_accuracy(overrides):
        return fmean(
            (trees.probability(row | overrides) > 0.5) == row["diabetes"]
            for row in rows
        )

    result = stored_model.diabetes_permutation_importance(spark, tiny_tables).collect()
    assert to_sorted_tuples(
        stored_model.diabetes_permutation_importance(spark, tiny_tables)
    ) == to_sorted_tuples(result)
    box_stats = {
        row.feature: row
        for row in stored_model.diabetes_permutation_box_stats(
            spark, tiny_tables
        ).collect()
    }
    for name in FEATURES:
        feature_rows = [row for row in result if row.feature == name]
        drops = [row.accuracy_drop for row in feature_rows]
        accuracy_by_value = {
            value: compute_accuracy({name: value})
            for value in {row[name] for row in rows}
        }
        expected_drop = compute_accuracy({}) - fmean(
            accuracy_by_value[row[name]] for row in rows
        )

        assert sorted(row.repeat_no for row in feature_rows) == list(range(1, 31))
        assert [drop * len(rows) for drop in drops] == pytest.approx(
            [round(drop * len(rows)) for drop in drops]
        )
        assert feature_rows[0].base_accuracy == pytest.approx(compute_accuracy({}))
        assert (feature_rows[0].mean_drop, feature_rows[0].std_drop) == pytest.approx(
            (fmean(drops), pstdev(drops))
        )
        assert box_stats[name][1:5] == pytest.approx(
            (30, *np.percentile(drops, [25, 50, 75]))
        )
        assert feature_rows[0].mean_drop == pytest.approx(
            expected_drop, abs=0.25 / math.sqrt(len(rows))
        )
    assert {row.accuracy_drop for row in result if row.feature == "veggies"} == {0}
    assert len({row.accuracy_drop for row in result if row.feature == "bmi"}) > 5


def test_sample_has_exact_size_and_is_independent_of_partitioning(
    spark, small_tables, dirty_tables, tiny_tables
):
    sample = to_sorted_tuples(
        profiles.patient_sample(spark, small_tables).select("draw_no", "patient_id")
    )
    assert sorted(draw_no for draw_no, _ in sample) == list(range(1, 1001))
    assert len({patient_id for _, patient_id in sample}) == 1000
    assert (
        to_sorted_tuples(
            profiles.patient_sample(spark, dirty_tables).select("draw_no", "patient_id")
        )
        == sample
    )
    assert (
        to_sorted_tuples(
            profiles.patient_sample(spark, small_tables, seed=1).select(
                "draw_no", "patient_id"
            )
        )
        != sample
    )
    assert profiles.patient_sample(spark, tiny_tables).count() == len(
        load_rows(tiny_tables, "patients")
    )


def test_training_evaluates_on_one_third_holdout_and_beats_chance(
    spark, small_tables, folder
):
    trainable_rows = [
        row
        for row in load_rows(small_tables, "patients")
        if row["diabetes"] in (0, 1) and all(is_finite(row[name]) for name in FEATURES)
    ]
    report = {
        row.row_name: row
        for row in training.diabetes_training_run(spark, small_tables, folder).collect()
    }
    overall = report["weighted avg"]
    assert (
        overall.support
        == report["0"].support + report["1"].support
        == math.ceil(len(trainable_rows) / 3)
    )
    assert overall.accuracy == pytest.approx(overall.recall)
    assert overall.accuracy >= 0.65
    assert get_feature_names(load_model(spark, f"{folder}/models/diabetes")) == list(
        FEATURES
    )


def test_explanation_run_ranks_features_and_writes_reusable_outputs(
    spark, small_tables, folder
):
    ranks = {
        row[:2]: row
        for row in training.diabetes_explanation_run(
            spark, small_tables, folder
        ).collect()
    }
    assert set(ranks) == {
        (method, name) for method in training.IMPORTANCE_METHODS for name in FEATURES
    }
    assert (
        ranks["permutation", "gen_hlth"].rank_no <= 4
        and ranks["shapley", "gen_hlth"].rank_no <= 4
    )
    for name in FEATURES:
        if ranks["weight", name].score == 0:
            assert {
                ranks[method, name].score for method in training.IMPORTANCE_METHODS
            } == {0}

    model = brute_force.TreeEnsemble(
        spark.read.parquet(f"{folder}/tree_nodes").toArrow().to_pylist(), "diabetes"
    )
    for row in spark.read.parquet(f"{folder}/contributions").take(3):
        expected = model.shapley(row.scaled_values.asDict())
        assert list(row.contributions) == pytest.approx(
            [expected[name] for name in FEATURES]
        )
        assert row.log_odds == pytest.approx(model.output(row.scaled_values.asDict()))
    assert spark.read.parquet(f"{folder}/shuffles").count() == 14 * 30
    assert spark.read.parquet(f"{folder}/partial_dependence").count() == 500

    contributions_path = f"{folder}/contributions"
    patients = {row["patient_id"]: row for row in load_rows(small_tables, "patients")}
    for summary in (
        "shapley_waterfall",
        "shapley_signs",
        "shapley_summary",
        "common_drivers",
    ):
        assert (
            getattr(stored_model, f"diabetes_{summary}")(
                spark, "unused", contributions_path
            ).count()
            > 0
        )
    for row in stored_model.diabetes_shapley_dependence(
        spark, "unused", contributions_path
    ).collect():
        assert (
            row.feature_value == patients[row.patient_id][row.feature]
            and 0 < row.probability < 1
        )
