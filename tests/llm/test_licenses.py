"""Tests for the suffix automaton against brute force, and for license scanning against SQL and injected notices."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallgrove.llm.jobs import license_scan
from tallgrove.llm.license_templates import LICENSE_NOTICES
from tallgrove.llm.licenses import scan_licenses
from tallgrove.llm.sql import LICENSE_MENTIONS
from tallgrove.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    alphanumeric_words,
    assert_agrees_with_sql,
    collect_by_key,
    make_df_with_conflicting_columns,
    generate_text,
    write_tables,
)

MIT_GRANT = dict(LICENSE_NOTICES)["mit"]


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=12).map(lambda data: bytes(byte % 3 for byte in data)),
        min_size=2,
        max_size=5,
    )
)
def test_matching_statistics_and_end_positions_match_brute_force(sequences):
    text, *templates = sequences
    automaton = SuffixAutomaton(templates)
    state = 0
    length = 0
    for end, symbol in enumerate(text, 1):
        state, length = automaton.step(state, length, symbol)
        assert length == max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in t for t in templates)
        )
        if length:
            match = text[end - length : end]
            end_positions = [
                (i, pos)
                for i, t in enumerate(templates)
                for pos in range(len(t) + 1)
                if t[:pos].endswith(match)
            ]
            assert sorted(automaton.ends[state]) == end_positions


def test_job_matches_sql(spark, small_tables):
    assert_agrees_with_sql(
        license_scan(spark, small_tables), small_tables, LICENSE_MENTIONS
    )


def test_job_matches_sql_on_random_license_words_and_preserves_base_labels(
    spark, tmp_path
):
    rng = random.Random(2)
    words = "MIT mit apache License license licenses general public lesser GNU the under é".split()
    random_texts = (
        "".join(word + rng.choice(" \n-_") for word in rng.choices(words, k=80))
        for _ in range(150)
    )
    texts = [
        None,
        "",
        "mit",
        "license",
        *(text for _, text in LICENSE_NOTICES),
        *random_texts,
    ]
    tables = write_tables(
        tmp_path, documents={"doc_id": range(len(texts)), "text": texts}
    )
    result = license_scan(spark, tables)
    assert_agrees_with_sql(result, tables, LICENSE_MENTIONS)
    for row in result.collect():
        assert (
            set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_each_notice_matches_only_its_own_label(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)}\n# " + text.replace("\n", "\n# "))
        for doc_id, (_, text) in enumerate(LICENSE_NOTICES)
    ]
    results = collect_by_key(
        scan_licenses(make_df_with_conflicting_columns(spark, rows))
    )
    for doc_id, (label, text) in enumerate(LICENSE_NOTICES):
        expected_span = {
            "first_word": 30,
            "n_words": len(alphanumeric_words(text)),
            "label": label,
            "coverage": 1.0,
        }
        assert results[doc_id]["spans"] == [expected_span]


def test_matches_chain_across_edits_but_not_large_gaps_or_reordering(spark):
    words = alphanumeric_words(MIT_GRANT)
    first, second, third = (
        " ".join(part) for part in (words[:23], words[23:46], words[47:])
    )
    rows = [
        (1, f"{first} and Acme Corp {second} changed {third}"),
        (2, f"{first} {generate_text(1, 50)} {second} {generate_text(2, 50)} {third}"),
        (3, f"{third} {second} {first}"),
    ]
    results = collect_by_key(
        scan_licenses(make_df_with_conflicting_columns(spark, rows))
    )
    assert [results[doc_id]["labels"] for doc_id in (1, 2, 3)] == [["mit"], [], []]
    assert (
        results[1]["score"] == pytest.approx(1 - 1 / len(words))
        and results[1]["mentions"] == []
    )


def test_handles_edge_case_rows_and_custom_templates(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "house rules"),
        (4, f"{generate_text(4, 200_000)} House-Rules " + "house rules " * 999),
    ]
    scanned_df = scan_licenses(
        make_df_with_conflicting_columns(spark, [*rows, rows[0]]),
        [("a", "House rules"), ("b", "house rules"), ("c", "")],
    )
    results = collect_by_key(scanned_df)
    assert scanned_df.count() == 5
    assert [
        (results[doc_id]["labels"], results[doc_id]["score"]) for doc_id in (1, 2, None)
    ] == [([], 0), ([], 0), (["a"], 1)]
    assert [mention["first_word"] for mention in results[4]["mentions"]] == list(
        range(200_000, 202_000, 2)
    )
    assert scan_licenses(make_df_with_conflicting_columns(spark, [])).count() == 0
