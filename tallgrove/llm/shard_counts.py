"""Aggregate counts across the shards of a site, so that each shard receives totals only for its own keys.

A site's key space is partitioned into as many equal ranges as it has shards, so each task aggregates about one
shard's worth of keys. Keys are shuffled sorted and compressed, in one row per shard and key range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallgrove.llm.arrays import run_offsets

SHARD_COUNTS_SCHEMA = "site long, for_shard long, key_range long, counts binary"

EMPTY_SHARD_COUNTS = pa.schema(
    {
        "site": pa.int64(),
        "for_shard": pa.int64(),
        "key_range": pa.int64(),
        "counts": pa.binary(),
    }
).empty_table()


def encode_shard_counts(
    site: int, shard: int, keys: np.ndarray, counts: np.ndarray, range_size: int
) -> pa.Table:
    """Encode a shard's counts as ``SHARD_COUNTS_SCHEMA`` rows. ``keys`` must be distinct, ascending uint64 values."""
    key_ranges, packed = _pack_runs(
        (keys // np.uint64(range_size)).astype(np.int64), keys, counts
    )
    sites = np.full_like(key_ranges, site)
    shards = np.full_like(key_ranges, shard)
    return pa.table(
        [sites, shards, key_ranges, packed], schema=EMPTY_SHARD_COUNTS.schema
    )


def sum_other_shard_counts(shard_counts: DataFrame) -> DataFrame:
    """For each key in a shard, sum its counts over the other shards of the same site, omitting zero totals.

    Returns ``site``, ``for_shard`` and ``counts``, which can be decoded with :func:`decode_counts`.
    """

    def sum_key_range(group: pa.Table) -> pa.Table:
        shard_pairs = [_unpack_pairs(blob) for blob in group["counts"].to_pylist()]
        source_shards = np.repeat(
            group["for_shard"].to_numpy(), [len(pairs) for pairs in shard_pairs]
        )
        keys, counts = np.concatenate(shard_pairs).T
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        other_counts = (
            np.bincount(key_indices, counts).astype(np.uint64)[key_indices] - counts
        )
        nonzero = np.flatnonzero(other_counts)
        shards, packed = _pack_runs(
            source_shards[nonzero], keys[nonzero], other_counts[nonzero]
        )
        return pa.table(
            {
                "site": pa.repeat(group["site"][0], len(shards)),
                "for_shard": shards,
                "counts": packed,
            }
        )

    return shard_counts.groupBy("site", "key_range").applyInArrow(
        sum_key_range, "site long, for_shard long, counts binary"
    )


def decode_counts(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a ``counts`` column into arrays of keys and counts, skipping nulls."""
    keys, counts = np.concatenate(
        [
            np.zeros((0, 2), np.uint64),
            *map(_unpack_pairs, packed.drop_null().to_pylist()),
        ]
    ).T
    return keys, counts.astype(np.int64)


def _pack_runs(
    labels: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the label and compressed (key, count) pairs of each run of equal labels.

    Keys are delta-encoded. Deltas and counts are small, so they are byte-shuffled to compress better.
    """
    compressor = zstandard.ZstdCompressor(1)
    offsets = run_offsets(labels)
    pairs = np.column_stack(
        [np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint64)]
    ).astype("<u8")
    pairs[offsets[:-1], 0] = keys[offsets[:-1]]
    runs = (
        pairs[start:stop].view(np.uint8).T.tobytes()
        for start, stop in zip(offsets, offsets[1:])
    )
    return labels[offsets[:-1]], pa.array(
        [compressor.compress(run) for run in runs], pa.binary()
    )


def _unpack_pairs(packed: bytes) -> np.ndarray:
    pairs = (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(16, -1)
        .T.copy()
        .view("<u8")
    )
    pairs[:, 0] = np.cumsum(pairs[:, 0])
    return pairs
