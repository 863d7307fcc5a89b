"""Test the corpus pipeline end to end, with synthetic cases added to the sample documents."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tallgrove import cli
from tallgrove.llm import jobs
from tests.jobs.test_lost_executors import losing_executors
from tests.llm.support import (
    collect_by_key,
    make_df_with_conflicting_columns,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows, load_rows

NO_TEXT, NO_LETTERS, JUNK, ORIGINAL, COPY, NEAR_COPY, LEAK = range(9_000, 9_007)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_ROWS = [
    *(
        (doc_id, generate_text(doc_id, 80, language), language, "web")
        for doc_id, language in enumerate(["aa", "bb"] * 5)
    ),
    (10, None, "aa", None),
    (11, "", None, None),
    (12, generate_text(12, 100_000), None, "web"),
    *[(13, generate_text(13, 80), "aa", "web")] * 2,
    (None, generate_text(14, 80), "aa", None),
]


@pytest.fixture(scope="module")
def finished(spark, small_tables, tmp_path_factory):
    tables = {
        name: load_rows(small_tables, name)
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"] if row["quality"] == 1
    }
    texts = (
        row["text"]
        for row in tables["documents"]
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    )
    words = " ".join(texts).split()
    rng = random.Random(6)
    original, filler = (" ".join(rng.choices(words, k=size)) for size in (300, 100))
    # These documents are synthetic test data.
    synthetic_texts = [
        None,
        "123 456",
        "BUY!! NOW!! " * 300,
        original,
        original,
        f"{original} and more",
    ]
    synthetic_texts.append(f"{filler} {tables['benchmark'][0]['text']}")
    tables["documents"] += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(synthetic_texts, NO_TEXT)
    ]

    corpus_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_tables(
        corpus_dir,
        **{name: pa.Table.from_pylist(rows) for name, rows in tables.items()},
    )
    corpus_pipeline.run(spark, data_dir, f"{corpus_dir}/out")
    stage_dfs = {
        name: spark.read.parquet(f"{corpus_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    return (
        data_dir,
        {"input": spark.read.parquet(f"{data_dir}/documents.parquet"), **stage_dfs},
        high_quality_ids,
    )


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(finished):
    _, stage_dfs, high_quality_ids = finished
    stage_ids = [set(collect_by_key(df.select("doc_id"))) for df in stage_dfs.values()]
    removed_ids = [before - after for before, after in zip(stage_ids, stage_ids[1:])]
    assert all(after <= before for before, after in zip(stage_ids, stage_ids[1:]))
    assert [
        {doc_id for doc_id in doc_ids if doc_id >= NO_TEXT} for doc_ids in removed_ids
    ] == [
        {NO_TEXT, NO_LETTERS},
        {JUNK},
        {COPY, NEAR_COPY},
        {LEAK},
        set(),
    ]
    assert ORIGINAL in stage_ids[-1] and len(
        high_quality_ids & (removed_ids[0] | removed_ids[1])
    ) <= 0.01 * len(high_quality_ids)


def test_filter_stages_preserve_schema_and_encoding_is_lossless(finished):
    *filtered_dfs, encoded_df = finished[1].values()
    assert all(df.dtypes == filtered_dfs[0].dtypes for df in filtered_dfs)
    assert encoded_df.filter("NOT lossless").count() == 0


def test_resume_skips_completed_stages(spark, finished, monkeypatch):
    data_dir, stage_dfs, _ = finished
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    resumed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out", resume=True)
    assert resumed_df.count() == stage_dfs["sentencepiece"].count()


def test_pipeline_handles_empty_corpus(spark, small_tables, tmp_path):
    table_names = ("documents", "labels", "benchmark")
    tables = {
        name: pa.Table.from_pylist(load_rows(small_tables, name)).slice(0, 0)
        for name in table_names
    }
    assert corpus_pipeline.run(spark, write_tables(tmp_path, **tables)).count() == 0


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {10, 11}),
        ("quality", set()),
        ("near_duplicates", {14}),
        ("decontamination", {13, 14}),
        ("sentencepiece", set()),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, dropped
):
    data_dir = write_tables(
        tmp_path,
        labels={"doc_id": [0, 1, 1, 2, None], "quality": [1, 1, 1, None, 0]},
        benchmark={"item_id": [None, 1], "text": [generate_text(13, 80), None]},
    )
    documents_df = make_df_with_conflicting_columns(
        spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, data_dir)
    expected_rows = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in dropped
    ]
    if name == "sentencepiece":
        actual_df = result_df.selectExpr("doc_id", "n_tokens > 0", "lossless")
        assert_same_rows(
            actual_df,
            [(doc_id, bool(text), True) for doc_id, text, *_ in expected_rows],
        )
    else:
        assert result_df.dtypes == documents_df.dtypes
        assert_same_rows(
            result_df,
            make_df_with_conflicting_columns(spark, expected_rows, DOCUMENT_SCHEMA),
        )


def test_filters_keep_all_prose_without_usable_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, labels={"doc_id": [0, 1, 2], "quality": [0, 0, 0]}
    )
    rows = [(doc_id, generate_text(doc_id, 50), None, None) for doc_id in range(20)]
    documents_df = make_df_with_conflicting_columns(
        spark, [*rows, (20, "123", None, None)], DOCUMENT_SCHEMA
    )
    assert set(
        collect_by_key(corpus_pipeline.identify_language(spark, documents_df, data_dir))
    ) == set(range(20))
    assert (
        corpus_pipeline.select_by_quality(spark, documents_df, data_dir).count() == 21
    )


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.token_export, jobs.quality_resampling]
)
def test_executor_loss_does_not_change_results(spark, small_tables, job):
    expected = job(spark, small_tables).toArrow()
    with losing_executors(spark, times=6):
        actual = job(spark, small_tables).toArrow()
    assert_same_rows(actual, expected)


def test_cli_exposes_all_jobs():
    assert len(cli.find_jobs([jobs])) == 10
    assert (
        cli.build_parser([jobs])
        .parse_args(["near_duplicates", "in", "--percent", "90"])
        .percent
        == 90
    )
