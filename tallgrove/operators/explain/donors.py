"""Generate repeated random permutations of a table's columns in a single shuffle.

Rows are indexed once. In each repeat, a keyed permutation maps each donor row's features to the index of a
recipient row. Values destined for the same block of indices are packed into a binary payload for the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.functions.numbers import as_double
from tallgrove.operators.learning.trees import to_feature_matrix
from tallgrove.operators.sampling import with_random_position
from tallgrove.workspace import checkpoint

# Maximum number of values per block, including all donor values (8 MB).
_VALUES_PER_BLOCK = 1_000_000
_BLOCKS_PER_TASK = 16

# Approximate number of values in each packed batch that a task emits (1 MB).
_VALUES_PER_SHUFFLE_BATCH = 131_072

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class DonorBlock:
    """A block's original values, ``own[column, row]``, and its donor values, ``given[column, repeat, row]``."""

    own: np.ndarray
    given: np.ndarray


def permute(indices: np.ndarray, count: int, key: Sequence[int]) -> np.ndarray:
    """Apply the pseudorandom permutation of ``0 .. count - 1`` determined by ``key``.

    Uses a Feistel network over the next power of four, with cycle walking: out-of-range results are permuted
    again until they fall within range (Black and Rogaway, 2002).
    """
    half_bits = np.uint64(max(4, ((count - 1).bit_length() + 1) // 2))
    round_keys = np.random.default_rng(key).integers(
        2**64, size=(_FEISTEL_ROUNDS, 2), dtype=np.uint64
    ) | np.uint64(1)
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(result[pending], np.uint64(1) << half_bits)
        for salt, multiplier in round_keys:
            mixed = (right + salt) * multiplier
            left, right = right, left ^ (
                (mixed ^ mixed >> np.uint64(32)) * salt >> np.uint64(64) - half_bits
            )
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= count]
    return result.astype(np.int64)


def map_donor_blocks(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    n_repeats: int,
    seed: int,
    process_block: Callable[[DonorBlock], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Assign each row one donor per repeat and apply ``process_block`` to each block. Nulls are passed as NaN."""
    value_cols = [
        as_double(name).alias(f"value_{index}") for index, name in enumerate(columns)
    ]
    indexed_df = checkpoint(
        with_random_position(df.select(*key, *value_cols), key, [], seed).drop(*key)
    )
    n_rows = indexed_df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_block = max(
        1,
        min(
            -(-n_rows // (2 * parallelism)),
            _VALUES_PER_BLOCK // ((n_repeats + 1) * len(columns)),
        ),
    )

    def permute_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, matrix = batch["position"].to_numpy(), to_feature_matrix(
                batch.drop_columns("position").columns
            )
            target_indices = np.concatenate(
                [
                    indices,
                    *(
                        permute(indices, n_rows, [seed % 2**64, repeat])
                        for repeat in range(n_repeats)
                    ),
                ]
            )
            yield from _pack_donor_batches(matrix, target_indices, rows_per_block)

    def unpack_and_process(
        block_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((len(columns), (n_repeats + 1) * rows_per_block))
        for batch in batches:
            for offsets, values in zip(
                batch["places"].to_pylist(), batch["values"].to_pylist()
            ):
                buffer[:, np.frombuffer(offsets, np.int32)] = np.frombuffer(
                    values
                ).reshape(len(columns), -1)
        block_values = buffer.reshape(len(columns), n_repeats + 1, -1)[
            :, :, : n_rows - block_key[0].as_py() * rows_per_block
        ]
        yield from process_block(DonorBlock(block_values[:, 0], block_values[:, 1:]))

    packed_df = indexed_df.mapInArrow(
        permute_and_pack, "block long, places binary, values binary"
    )
    # Set the partition count explicitly: blocks compress well, so size-based coalescing would leave too few tasks.
    n_partitions = max(parallelism, n_rows // rows_per_block // _BLOCKS_PER_TASK)
    return (
        packed_df.repartition(n_partitions, F.col("block"))
        .groupBy("block")
        .applyInArrow(unpack_and_process, schema)
    )


def _pack_donor_batches(
    matrix: np.ndarray, target_indices: np.ndarray, rows_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Pack row values by target block into bounded-size batches. ``target_indices`` is ordered by repeat, then row."""
    order = np.argsort(target_indices)
    chunk_size = max(_VALUES_PER_SHUFFLE_BATCH // len(matrix), 1)
    for start in range(0, len(order), chunk_size):
        chunk = order[start : start + chunk_size]
        (block_ids, slots), (repeat_indices, row_indices) = np.divmod(
            target_indices[chunk], rows_per_block
        ), np.divmod(chunk, matrix.shape[1])
        unique_block_ids, block_starts = np.unique(block_ids, return_index=True)
        offsets_by_block = np.split(
            (repeat_indices * rows_per_block + slots).astype(np.int32), block_starts[1:]
        )
        values = [
            matrix[:, rows].tobytes()
            for rows in np.split(row_indices, block_starts[1:])
        ]
        yield pa.record_batch(
            {
                "block": unique_block_ids,
                "places": [offsets.tobytes() for offsets in offsets_by_block],
                "values": values,
            }
        )
