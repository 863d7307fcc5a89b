"""Test the bit-plane codec, batch encoder and token store with round trips and against the reference tokenizer."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallgrove.llm.arrays import sizes_to_offsets
from tallgrove.llm.bit_planes import BitPlaneCodec
from tallgrove.llm.byte_bpe import BatchEncoder
from tallgrove.llm.frames import resolve_tokenizer_path
from tallgrove.llm.jobs import BYTE_BPE_FILE, token_export
from tallgrove.llm.token_store import write_token_store
from tests.llm.support import make_df_with_conflicting_columns, generate_text
from tests.support import assert_same_rows, load_rows

FRAGMENTS = [
    *"aZ7.'!é中😀 \n\t\r\x1c\x85  　",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "memory"),
    [(BYTE_BPE_FILE, 1 << 20), (BYTE_BPE_FILE, 500), ("word_bpe_49k.json", 0)],
)
def test_batch_encoder_matches_reference_tokenizer(name, memory):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    encoder = BatchEncoder(tokenizer_json, memory)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


@settings(deadline=None)
@given(st.sampled_from([1, 8]), st.integers(1, 31), st.integers(1, 20), st.data())
def test_codec_round_trips_any_range_of_ids(plane_bits, id_bits, block_ids, data):
    ids = data.draw(st.lists(st.integers(0, 2**id_bits - 1), max_size=50))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    codec = BitPlaneCodec(id_bits, plane_bits, block_ids)
    chunks = codec.compress(np.array(ids, np.int32))
    assert (
        codec.decompress(
            b"".join(chunks), sizes_to_offsets([*map(len, chunks)]), start, stop
        ).tolist()
        == ids[start:stop]
    )


def test_codec_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="16 bits"):
        BitPlaneCodec().compress(np.array([1 << 16]))


def test_job_output_matches_reference_tokenizer(spark, small_tables, folder, encode):
    rows = sorted(load_rows(small_tables, "documents"), key=lambda row: row["doc_id"])
    ids = [np.array([*encode(row["text"]), 0], "<u4") for row in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row["doc_id"], start, len(token_ids), zlib.crc32(token_ids))
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    assert_same_rows(token_export(spark, small_tables, folder), expected)
    assert sum(
        file.stat().st_size for file in Path(folder).rglob("*.parquet")
    ) < 1.8 * sum(map(len, ids))


def test_reads_edge_case_rows_and_ranges_across_shards_frames_and_blocks(
    spark, folder, encode
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "again"),
        (1, "again"),
        (1, "other"),
        (2, generate_text(2, 50_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(10, 60)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    codec = BitPlaneCodec(plane_bits=1, block_ids=100)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE)
    store = write_token_store(
        make_df_with_conflicting_columns(session, rows[::-1]),
        folder,
        tokenizer_path,
        70_000,
        codec,
        frame_ids=300,
    )

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    expected_ids = [token for _, text in rows for token in (*encode(text), 70_000)]
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert (
        np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4").tolist()
        == expected_ids
    )
    assert [row.start for row in stored_rows] == sizes_to_offsets(
        [row.n_tokens for row in stored_rows]
    )[:-1].tolist()
    assert store.index().select("shard").distinct().count() > 1
    for start, stop in (
        (3, 7),
        (len(expected_ids) - 5_000, len(expected_ids) + 9),
        (len(expected_ids), len(expected_ids) + 1),
    ):
        assert (
            sum(
                (row.ids for row in sorted(store.read_range(start, stop).collect())), []
            )
            == expected_ids[start:stop]
        )


def test_empty_input_writes_empty_store(spark, folder):
    store = write_token_store(
        make_df_with_conflicting_columns(spark, []),
        folder,
        resolve_tokenizer_path(BYTE_BPE_FILE),
        0,
    )
    assert store.documents().count() == store.index().count() == 0
