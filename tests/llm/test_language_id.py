"""Tests for language identification: codewords, decoding and held-out accuracy."""

import numpy as np
import pytest

from tallgrove.llm.jobs import language_identification
from tallgrove.llm.language_id import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified,
    make_codewords,
)
from tests.llm.support import (
    SYLLABLES,
    assert_filters_without_shuffle,
    collect_by_key,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support import load_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 60, language), language)
        for seed, language in enumerate([*SYLLABLES] * 10)
    ]
    return fit_language_model(
        make_df_with_conflicting_columns(
            spark,
            [*rows, rows[0], (None, None, "aa"), (99, "zzz", None)],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_held_out_documents(spark, small_tables):
    predictions = collect_by_key(language_identification(spark, small_tables))
    held_out = [
        row
        for row in load_rows(small_tables, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = make_codewords(n_languages)
    n_bits = codewords.shape[1]
    min_distance = min(
        (a != b).sum() for i, a in enumerate(codewords) for b in codewords[:i]
    )
    assert min_distance >= n_bits / 4
    corrupted_margins = codewords * np.where(
        np.arange(n_bits) < (min_distance - 1) // 2, -3.0, 3.0
    )
    model = LanguageModel(
        (), codewords, np.zeros((n_bits, 1)), np.full(codewords.shape, 1 / n_bits)
    )
    assert model.losses(corrupted_margins).argmin(axis=1).tolist() == list(
        range(n_languages)
    )


def test_low_weight_bits_do_not_override_high_weight_bit():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -2.0, -2.0]])
    bit_weights = np.full((2, 3), 1 / 3), np.array([[0.8, 0.1, 0.1]] * 2)
    assert [
        LanguageModel((), codewords, np.zeros((3, 1)), weights).losses(margins).argmin()
        for weights in bit_weights
    ] == [1, 0]


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        f"{generate_text(1, 2_000, 'aa')} {generate_text(1, 200_000, 'cc')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … 😀 !"),
        (4, mixed_language_text),
        (None, generate_text("x", 20, "bb").upper()),
    ]
    predictions = identify_languages(
        make_df_with_conflicting_columns(spark, [*rows, rows[0]]), model
    )
    assert predictions.count() == 6
    assert {
        doc_id: (row["lang_pred"], row["score"] > 0)
        for doc_id, row in collect_by_key(predictions).items()
    } == {
        **dict.fromkeys((1, 2, 3), (UNDETERMINED, False)),
        4: ("cc", True),
        None: ("bb", True),
    }


def test_filter_drops_undetermined_and_ambiguous_documents(spark, model):
    documents = make_df_with_conflicting_columns(
        spark,
        [
            (1, generate_text("x", 30)),
            (2, None),
            (3, "χψω"),
            (4, generate_text("y", 3, "bb")),
        ],
    )
    filtered_df = filter_identified(documents, model)
    assert filtered_df.columns == documents.columns and set(
        collect_by_key(filtered_df)
    ) == {1, 4}


def test_filter_does_not_shuffle(spark, model):
    assert_filters_without_shuffle(
        spark, lambda documents: filter_identified(documents, model)
    )


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous(spark):
    tied_model = fit_language_model(
        make_df_with_conflicting_columns(
            spark, [(1, "same text", "zz"), (2, "same text", "yy")], LABELLED_SCHEMA
        )
    )
    assert tuple(
        identify_languages(
            make_df_with_conflicting_columns(spark, [(1, "same")]), tied_model
        ).first()
    ) == (1, "yy", 0.5, True)


def test_sample_limit_applies_per_language(spark):
    rows = [
        *((seed, generate_text(seed, 30), "aa") for seed in range(200)),
        (200, generate_text(0, 30, "bb"), "bb"),
    ]
    model = fit_language_model(
        make_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA),
        max_rows_per_language=3,
    )
    assert (
        identify_languages(
            make_df_with_conflicting_columns(spark, [(1, generate_text(1, 30, "bb"))]),
            model,
        )
        .first()
        .lang_pred
        == "bb"
    )


def test_handles_single_language_empty_model_and_empty_input(spark, model):
    documents = make_df_with_conflicting_columns(spark, [(1, "text")])
    single_language_model = fit_language_model(
        make_df_with_conflicting_columns(spark, [(1, "word", "aa")], LABELLED_SCHEMA)
    )
    empty_model = fit_language_model(
        make_df_with_conflicting_columns(spark, [], LABELLED_SCHEMA)
    )
    assert tuple(identify_languages(documents, single_language_model).first()) == (
        1,
        "aa",
        1.0,
        False,
    )
    assert tuple(identify_languages(documents, empty_model).first()) == (
        1,
        UNDETERMINED,
        0.0,
        False,
    )
    assert (
        identify_languages(make_df_with_conflicting_columns(spark, []), model).collect()
        == []
    )
