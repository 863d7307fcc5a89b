"""Tests for column expressions."""

import pytest
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.functions.arrays import flatten_state
from tallgrove.functions.decisions import (
    label_by_threshold,
    predict_class,
    to_json_response,
)
from tallgrove.functions.text import render_prompt
from tests.support import NAN, assert_same_rows


def test_predictions_handle_threshold_boundary_and_missing_probability(spark):
    df = create_local_dataframe(
        spark, [(value,) for value in (0.39, 0.4, 0.5, 0.51, NAN, None)], "p double"
    )
    predictions_df = df.select(
        predict_class("p"),
        to_json_response(label_by_threshold("p", 0.4, ("no", "sí")), "Opción"),
    )
    no_json = '{"Opción":"no"}'
    yes_json = '{"Opción":"sí"}'
    assert_same_rows(
        predictions_df,
        [
            (0, no_json),
            (0, yes_json),
            (0, yes_json),
            (1, yes_json),
            (None, None),
            (None, None),
        ],
    )


def test_flatten_state_returns_array_or_null_if_any_field_is_null(spark):
    df = create_local_dataframe(
        spark, [(21, 10, True), (21, None, False)], "total int, card int, ace boolean"
    )
    assert_same_rows(df.select(flatten_state(df.columns)), [([21, 10, 1],), (None,)])


def test_render_prompt_rejects_unknown_placeholder(spark):
    with pytest.raises(ValueError, match="tone"):
        render_prompt("{question} {tone}", question=F.lit("?"))
