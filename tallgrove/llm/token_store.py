"""Store the token ids of a corpus as one ordered, compressed stream with random access.

A store is a directory of two Parquet tables, both committed by Spark, so task retries leave no partial output:

- ``frames``: one file per shard, ordered by ``doc_id``. A frame holds one or more whole documents; its ``data`` is
  their token ids as compressed bit planes (:mod:`tallgrove.llm.bit_planes`), with the ``chunk_offsets`` of each plane.
- ``index``: written last. One row per frame with its first document, its ``start`` offset in the stream, its size,
  its chunk offsets and the codec settings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallgrove.execution import broadcast_if_small
from tallgrove.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    sizes_to_offsets,
)
from tallgrove.llm.bit_planes import BitPlaneCodec
from tallgrove.llm.byte_bpe import BatchEncoder
from tallgrove.llm.frames import limit_arrow_batch_size, sanitize_utf8
from tallgrove.llm.words import split_text_batches
from tallgrove.operators.ordering import BLOCK_COLUMN, with_running_count

_FRAME_SCHEMA = """
    shard int, start_in_shard long, n_ids long, doc_ids array<long>, doc_sizes array<long>,
    chunk_offsets array<long>, data binary"""
# The bit planes are already compressed, and small row groups keep read batches small.
_FRAME_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_ENCODED_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store written by :func:`write_token_store`."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Return the chunk index, with one row per frame."""
        return self.spark.read.parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
        codec = self._codec()

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for frame in _iter_rows(batches):
                token_ids = codec.decompress(
                    frame["data"], frame["chunk_offsets"], 0, frame["n_ids"]
                )
                offsets = sizes_to_offsets(frame["doc_sizes"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                        "start": frame["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            token_ids.astype("<u4").view(np.uint8), 4 * offsets
                        ).cast(pa.binary()),
                    }
                )

        return self._placed_frames().mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at positions ``start .. stop - 1``, as one row of ``start`` and ``ids`` per frame.

        The index is used to prune shards, and only the blocks that overlap the range are decompressed.
        """
        codec = self._codec()

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for frame in _iter_rows(batches):
                local_start = max(start - frame["start"], 0)
                local_stop = min(stop - frame["start"], frame["n_ids"])
                token_ids = codec.decompress(
                    frame["data"], frame["chunk_offsets"], local_start, local_stop
                )
                yield pa.record_batch(
                    {
                        "start": [frame["start"] + local_start],
                        "ids": to_list_array(token_ids, [0, len(token_ids)]),
                    }
                )

        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_ids"), F.lit(stop)
        )
        first_shard, last_shard = (
            self.index().filter(overlaps).select(F.min("shard"), F.max("shard")).first()
        )
        frames = self._placed_frames().filter(
            F.col("shard").between(F.lit(first_shard), F.lit(last_shard)) & overlaps
        )
        return frames.mapInArrow(decode_range, "start long, ids array<int>")

    def _frames(self) -> DataFrame:
        return self.spark.read.schema(_FRAME_SCHEMA).parquet(f"{self.path}/frames")

    def _placed_frames(self) -> DataFrame:
        shard_starts = (
            self.index().filter("start_in_shard = 0").select("shard", "start")
        )
        joined_df = self._frames().join(broadcast_if_small(shard_starts), "shard")
        return joined_df.withColumn("start", F.col("start") + F.col("start_in_shard"))

    def _codec(self) -> BitPlaneCodec:
        codec_params = (
            self.index()
            .select(*(field.name for field in fields(BitPlaneCodec)))
            .first()
        )
        return BitPlaneCodec(*codec_params or ())


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    codec: BitPlaneCodec = BitPlaneCodec(),
    frame_ids: int = 1 << 19,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new directory ``path`` in ``doc_id`` order.

    The texts are shuffled once, range-partitioned by ``doc_id``. A frame holds about ``frame_ids`` tokens, or a single
    longer document. The bit width of a token id is derived from the vocabulary. A null or empty text is encoded as
    just ``end_id``. Rows with a null ``doc_id`` come first, and rows with duplicate ids are all written, ordered by
    text. An empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    codec = replace(
        codec,
        id_bits=max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        ).bit_length(),
    )
    # Workers keep their copy of a broadcast value between tasks, so the encoder and its word cache are reused.
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        shard_offset = 0
        for batch in split_text_batches(batches, _ENCODED_SLICE_BYTES):
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = BatchEncoder(worker_cache["definition"])
            token_ids, offsets = worker_cache["encoder"].encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            doc_sizes = np.diff(offsets)
            for rows in bounded_slices(doc_sizes, frame_ids):
                chunks = codec.compress(
                    token_ids[offsets[rows.start] : offsets[rows.stop]]
                )
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][:1],
                        "start_in_shard": [shard_offset + offsets[rows.start]],
                        "n_ids": [doc_sizes[rows].sum()],
                        "doc_ids": to_list_array(
                            batch["doc_id"][rows], [0, rows.stop - rows.start]
                        ),
                        "doc_sizes": [doc_sizes[rows]],
                        "chunk_offsets": [
                            sizes_to_offsets([len(chunk) for chunk in chunks])
                        ],
                        "data": [b"".join(chunks)],
                    }
                )
            shard_offset += len(token_ids)

    limit_arrow_batch_size(spark)
    texts = documents.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    frames = sorted_texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_frames, _FRAME_SCHEMA
    )
    frames.write.options(**_FRAME_FILE_OPTIONS).parquet(f"{path}/frames")
    tokenizer_broadcast.destroy()

    store = TokenStore(spark, path)
    _build_frame_index(store._frames(), codec).write.parquet(f"{path}/index")
    return store


def _build_frame_index(frames: DataFrame, codec: BitPlaneCodec) -> DataFrame:
    first_doc_id = F.get("doc_ids", 0).alias("first_doc_id")
    entries = frames.select(
        "shard", "start_in_shard", "n_ids", first_doc_id, "chunk_offsets"
    )
    with_offsets = with_running_count(
        entries.withColumn(BLOCK_COLUMN, F.col("shard")),
        [],
        ["start_in_shard"],
        "n_ids",
    )
    codec_columns = [F.lit(value).alias(name) for name, value in asdict(codec).items()]
    return with_offsets.select(
        F.col("position").alias("start"), *entries.columns, *codec_columns
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]
