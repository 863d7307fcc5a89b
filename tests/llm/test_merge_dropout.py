"""Test BPE merge dropout against the SentencePiece library and with encode/decode round trips."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallgrove.llm import merge_dropout
from tallgrove.llm.frames import resolve_tokenizer_path
from tallgrove.llm.jobs import PIECE_MODEL_FILE, dropout_encoding
from tallgrove.llm.merge_dropout import (
    SPACE_MARKER,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import (
    collect_by_key,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support import load_rows

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL_FILE)
FRAGMENTS = [
    *"at7.é中😀𝒳 \n\r\x00",
    "  ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "=" * 40,
    " " * 35,
    "ab" * 20,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL_PATH)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def encode_texts(model, texts, dropout):
    return model.encode(
        pa.array(texts, pa.string()), np.arange(len(texts), dtype=np.uint64), dropout
    )


@settings(deadline=None)
@given(TEXTS)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace(SPACE_MARKER, "") for text in texts]
    assert encode_texts(model, texts, 0).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1]))
def test_any_segmentation_round_trips_with_both_decoders(
    model, library, texts, dropout
):
    texts = [*texts, f"{SPACE_MARKER}a {SPACE_MARKER}"]
    ids = encode_texts(model, texts, dropout)
    assert (
        model.decode(ids).to_pylist()
        == texts
        == [library.decode(token_ids) for token_ids in ids.to_pylist()]
    )


def test_heap_and_matrix_implementations_drop_same_merges(model, monkeypatch):
    texts = [generate_text(1, 300), "the nation's " * 20 + "-" * 60]
    matrix_ids = encode_texts(model, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_LONGEST_ROW", 1)
    assert encode_texts(model, texts, 0.3) == matrix_ids


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_chunking_does_not_change_ids(model, texts, chunk_chars):
    unchunked_ids = encode_texts(model, texts, 0.3)
    with patch.object(merge_dropout, "_PART_CHARACTERS", chunk_chars):
        assert encode_texts(model, texts, 0.3) == unchunked_ids


def test_peak_memory_is_bounded_for_long_text(model):
    text = generate_text(1, 10_000) * 60
    tracemalloc.start()
    try:
        ids = encode_texts(model, [text], 0.1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * len(text) and model.decode(ids).to_pylist() == [text]


def test_token_count_with_dropout_matches_sentencepiece_sampling(model, library):
    text = generate_text(1, 20_000)
    sampled_ids = library.encode(text, enable_sampling=True, alpha=0.2)
    assert len(encode_texts(model, [text], 0.2)[0]) == pytest.approx(
        len(sampled_ids), rel=0.01
    )
    assert len(encode_texts(model, [text], 1)[0]) == len(text) + 1


def test_job_is_lossless(spark, small_tables, library):
    encoded_by_id = collect_by_key(dropout_encoding(spark, small_tables))
    for row in load_rows(small_tables, "documents"):
        encoded = encoded_by_id[row["doc_id"]]
        assert (
            encoded["lossless"]
            and encoded["n_tokens"] == len(encoded["ids"])
            and library.decode(encoded["ids"]) == row["text"]
        )


def test_ids_depend_on_seed_and_document_but_not_partitioning(spark):
    documents_df = make_df_with_conflicting_columns(
        spark, [(doc_id, generate_text(0, 100)) for doc_id in range(6)]
    )
    baseline = collect_by_key(encode_pieces(documents_df, MODEL_PATH))
    assert len({tuple(row["ids"]) for row in baseline.values()}) == 6
    assert collect_by_key(
        encode_pieces(documents_df.filter("doc_id = 4"), MODEL_PATH)
    ) == {4: baseline[4]}
    assert (
        collect_by_key(encode_pieces(documents_df, MODEL_PATH, seed=43))[4]
        != baseline[4]
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " no id "),
        (3, "a" * 200_000),
        (4, generate_text(4, 100_000)),
        (5, "x"),
        (5, "x"),
    ]
    decoded_rows = decode_pieces(
        encode_pieces(make_df_with_conflicting_columns(spark, rows), MODEL_PATH),
        MODEL_PATH,
    ).collect()
    assert sorted(map(tuple, decoded_rows), key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )
    assert (
        encode_pieces(make_df_with_conflicting_columns(spark, []), MODEL_PATH).count()
        == 0
    )


def test_decode_skips_null_control_and_out_of_range_ids(spark, library):
    rows = [
        (1, None),
        (2, [1, None, -7, 10**6, *library.encode("kept"), 2]),
        (3, [library.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_pieces(
        make_df_with_conflicting_columns(spark, rows, "doc_id long, ids array<int>"),
        MODEL_PATH,
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "kept", 3: "�"}


def test_replaces_invalid_utf8_bytes(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        decode_pieces(encode_pieces(invalid_utf8_df, MODEL_PATH), MODEL_PATH)
        .first()
        .text
        == "a\ufffdb"
    )
