"""Tests for page extraction, chunking and embedding. The corrupted files and fake PDFs are synthetic."""

import sys
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tallgrove.execution import create_local_dataframe
from tallgrove.operators.retrieval import pages
from tallgrove.operators.retrieval.chunking import Chunker
from tallgrove.operators.retrieval.embedding import BatchEmbedder, WordVectors
from tallgrove.operators.retrieval.index import build_index, chunk_and_embed
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan

WORD_VECTORS = [
    ("sol", [3.0, 0.0]),
    ("mar", [0.0, 4.0]),
    ("sombra", [-3.0, 0.0]),
    ("ας", [1.0, 0.0]),
    ("½", [0.0, 1.0]),
]

TEXT_FRAGMENTS = ["a", "bb", "ccccccc", "💧", " ", "\xa0", "\n", "\n\n", "\r\n"]

texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


def files(spark, bodies):
    rows = [
        (paper_id, 1, f"{paper_id}.txt", body) for paper_id, body in enumerate(bodies)
    ]
    return create_local_dataframe(
        spark, rows, "paper_id bigint, corpus_id bigint, file_name string, body binary"
    )


def word_vectors(spark, **options):
    return WordVectors(
        create_local_dataframe(
            spark, WORD_VECTORS, "token string, embedding array<float>"
        ),
        **options,
    )


@settings(max_examples=1_000, deadline=None)
@given(texts, st.integers(1, 20), st.integers(0, 19))
def test_chunker_matches_brute_force_and_preserves_text(text, size, overlap):
    chunks = Chunker(size, overlap % size).split(text)
    assert chunks == brute_force.chunks(text, size, overlap % size)
    assert all(len(chunk) <= size for chunk in chunks)
    assert "".join("".join(Chunker(size, 0).split(text)).split()) == "".join(
        text.split()
    )


def test_chunker_rejects_overlap_equal_to_chunk_size():
    with pytest.raises(ValueError, match="overlap"):
        Chunker(10, 10)


def test_read_pages_skips_empty_pages_and_reports_unreadable_files(spark):
    invalid_utf8 = [b"\xff", b"\xc3", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    files_df = files(spark, [b"one\f\f \f", b"", None, *invalid_utf8])
    expected = [(0, 0, "one", None), (0, 2, " ", None), (2, None, None, "no content")]
    expected += [(3 + i, None, None, "not UTF-8") for i in range(len(invalid_utf8))]
    assert_same_rows(
        pages.read_pages(files_df).drop("corpus_id", "file_name"), expected
    )
    assert_same_rows(
        pages.check_corpus_size(files_df, ["corpus_id"], min_pages=5),
        [(1, 2, 6, 5, True)],
    )


def test_custom_extractor_errors_are_isolated_per_file(spark):
    extractor = pages.make_python_extractor(
        lambda body: body.decode("ascii").split("|")
    )
    pages_df = pages.read_pages(files(spark, [b"a||b", b"\xff"]), extractor)
    actual_df = pages_df.selectExpr(
        "paper_id", "page_no", "page_text", "split(error, ':')[0]"
    )
    assert_same_rows(
        actual_df,
        [(0, 0, "a", None), (0, 2, "b", None), (1, None, None, "UnicodeDecodeError")],
    )


def test_corrupt_pdf_is_not_parsed_as_text(spark):
    pages_df = pages.read_pages(
        files(spark, [b"%PDF-1.7 cut off", b"plain"]), pages.pdf_or_text_pages
    )
    assert_same_rows(
        pages_df.selectExpr("page_text", "error IS NULL"),
        [(None, False), ("plain", True)],
    )


def test_read_pdf_preserves_page_positions(monkeypatch):
    def fake_pdf_reader(stream):
        return SimpleNamespace(
            pages=[
                SimpleNamespace(extract_text=line.decode)
                for line in stream.read().split(b"\n")
            ]
        )

    monkeypatch.setitem(
        sys.modules, "pypdf", SimpleNamespace(PdfReader=fake_pdf_reader)
    )
    assert pages.read_pdf(b"first\n\nthird") == ["first", "", "third"]


def test_long_pdf_is_split_across_tasks_and_fails_atomically(spark):
    def open_fake_pdf(body):
        def make_page(line):
            return SimpleNamespace(
                extract_text=lambda: line
                and f"{line.decode()} {TaskContext.get().partitionId()}"
            )

        return [make_page(line) for line in body[body.index(b"|") + 1 :].split(b"|")]

    long_pdf = b"%PDF-|a|b||d|e"
    files_df = files(
        spark,
        [
            long_pdf,
            long_pdf,
            b"%PDF-|a|b|c|\xff|\xff",
            b"%PDF-|short",
            b"%PDF-",
            b"plain",
            None,
        ],
    )
    pages_df = pages.read_pages_in_ranges(files_df, 2, open_fake_pdf)
    expected = [
        (paper_id, page_no, text, None)
        for paper_id in (0, 1)
        for page_no, text in enumerate("ab de")
        if text != " "
    ]
    expected += [
        (2, None, None, "UnicodeDecodeError"),
        (3, 0, "short", None),
        (4, None, None, "ValueError"),
    ]
    expected += [(5, 0, "plain", None), (6, None, None, "no content")]
    actual_df = pages_df.selectExpr(
        "paper_id", "page_no", "split(page_text, ' ')[0]", "split(error, ':')[0]"
    )
    assert_same_rows(actual_df, expected)
    assert pages_df.dtypes == pages.read_pages(files_df).dtypes
    partition_ids = {
        row.page_text.split()[1] for row in pages_df.collect() if row.paper_id == 0
    }
    assert len(partition_ids) >= min(2, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("max_broadcast_values", [100, 2])
def test_word_vectors_match_for_broadcast_lookup_and_join(spark, max_broadcast_values):
    cases = [
        ("¡SOL_y_mar!", 3, 2, [0.6, 0.8]),
        ("¡SOL_y_mar!", 3, 2, [0.6, 0.8]),
        ("sol sombra", 2, 2, None),
        ("ΑΣ ας, ½", 3, 3, [2 / 5**0.5, 1 / 5**0.5]),
        ("sól", 1, 0, None),
        ("", 0, 0, None),
        (None, 0, 0, None),
    ]
    texts_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "text string"
    )
    assert_same_rows(
        word_vectors(spark, max_broadcast_values=max_broadcast_values).embed(
            texts_df, "text"
        ),
        cases,
    )


def test_batch_embedder_respects_batch_size_and_skips_nulls(spark):
    def encode(batch):
        assert 0 < len(batch) <= 2
        return [[text.count("a"), text.count("b")] for text in batch]

    cases = [("aaabbbb", [0.6, 0.8]), (None, None), ("c", None), ("b", [0.0, 1.0])]
    texts_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "text string"
    )
    embedder = BatchEmbedder(lambda: encode, batch_size=2)
    assert_same_rows(embedder.embed(texts_df.coalesce(1), "text"), cases)
    assert_same_rows(
        embedder.embed(texts_df.filter("text IS NULL"), "text"), [(None, None)]
    )


def test_indexing_avoids_shuffle_preserves_chunk_numbers_and_quarantines_errors(
    spark, folder
):
    files_df = files(spark, [b"nada\n\nsol\f  ", b"\xff"])
    embedder = word_vectors(spark)
    plan = get_physical_plan(chunk_and_embed(files_df, embedder))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 2

    index = build_index(files_df, embedder, folder, Chunker(6, 0))
    assert_same_rows(index.chunks, [(0, 0, 1, 1, "0.txt", "sol", [1.0, 0.0])])
    assert_same_rows(
        spark.read.parquet(f"{folder}/section=quarantine")["paper_id", "error"],
        [(1, "not UTF-8")],
    )
    assert build_index(files_df.limit(0), embedder, folder).chunks.isEmpty()


def test_embedding_batches_of_long_texts_are_limited_by_byte_size(spark):
    texts_df = (
        spark.newSession()
        .range(2_000, numPartitions=1)
        .selectExpr("rpad(string(id), 10000, 'x') AS text")
    )
    batch_size_embedder = BatchEmbedder(
        lambda: lambda batch: [[len(batch), 1.0]] * len(batch), batch_size=2_000
    )
    stats_df = batch_size_embedder.embed(texts_df, "text").selectExpr(
        "count(*)", "max(embedding[0] / embedding[1])"
    )
    row_count, max_batch_size = stats_df.first()
    assert row_count == 2_000 and max_batch_size < 500
