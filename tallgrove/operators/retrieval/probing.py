"""Multi-probe search over index cells, without replicating each query for every cell it probes.

Both sides are stored as Arrow blocks of bounded size. A task reads some blocks from each side, compares each query
only with the cells it probes, and emits the top k per query. Only those candidates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallgrove.execution import limit_arrow_batch_size
from tallgrove.functions.numbers import TIE_SCALE, rounded_sort_key
from tallgrove.operators.ordering import top_k_per_group
from tallgrove.operators.retrieval.neighbours import knn_in_tile
from tallgrove.workspace import checkpoint

BLOCK_ROWS = 8_192

_ITEM_BLOCKS_PER_TASK = 16


class PackedCells:
    """Items with ``_cell`` and ``embedding`` columns, sorted by cell and checkpointed once as Arrow blocks."""

    def __init__(
        self, items: DataFrame, key: Sequence[str], block_rows: int = BLOCK_ROWS
    ):
        cores = items.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            math.ceil(items.count() / (block_rows * _ITEM_BLOCKS_PER_TASK)), cores
        )
        sorted_items = items.repartitionByRange(
            n_partitions, "_cell", *key
        ).sortWithinPartitions("_cell", *key)
        self._blocks = _pack_arrow_blocks(sorted_items, block_rows).select(
            F.col("block").alias("_cell_block")
        )
        self._key_fields = items.select(*key).schema
        self._block_rows = block_rows

    def search(self, queries: DataFrame, query_key: Sequence[str], k: int) -> DataFrame:
        """Return the same result as ``knn_join`` with ``queries`` (which should be materialized) exploded by ``_cells``."""
        item_key = self._key_fields.names

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["block_no"], batch["block"], batch["_cell_block"])
            )
            for _, pairs in groupby(rows, key=lambda row: row[0].as_py()):
                tables = (
                    [
                        pa.ipc.open_stream(block.as_buffer()).read_all()
                        for block in pair[1:]
                    ]
                    for pair in pairs
                )
                yield from _search_query_block(tables, query_key, item_key, k)

        n_partitions = max(math.ceil(queries.count() / (0.9 * self._block_rows)), 1)
        partitioned = queries.select(*query_key, "embedding", "_cells").repartition(
            n_partitions, *query_key
        )
        pairs = _pack_arrow_blocks(partitioned, self._block_rows).crossJoin(
            self._blocks.hint("shuffle_replicate_nl")
        )
        schema = StructType(
            [*queries.select(*query_key).schema, *self._key_fields]
        ).add("distance", "double")
        candidates = pairs.mapInArrow(search_blocks, schema.toNullable())
        ranked = top_k_per_group(
            candidates, query_key, [rounded_sort_key("distance"), *item_key], k
        )
        return ranked.select(*query_key, "rank_no", *item_key, "distance")


def _pack_arrow_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Serialize each run of up to ``block_rows`` rows into one Arrow IPC ``block`` with a unique ``block_no``."""

    def serialize_block(table: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table.combine_chunks())
        return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            while len(table) >= block_rows:
                yield serialize_block(table[:block_rows])
                table = table[block_rows:]
            buffered = table.to_batches()
        if sum(map(len, buffered)):
            yield serialize_block(pa.Table.from_batches(buffered))

    limit_arrow_batch_size(df.sparkSession)
    return checkpoint(
        df.mapInArrow(pack, "block binary").withColumn(
            "block_no", F.monotonically_increasing_id()
        )
    )


def _search_query_block(
    block_pairs: Iterable[Sequence[pa.Table]],
    query_key: Sequence[str],
    item_key: Sequence[str],
    k: int,
) -> list[pa.RecordBatch]:
    """Search one query block against several item blocks and return each query's ``k`` nearest items, plus ties."""
    top_dists, query_idx, hits = None, [], []
    for queries, items in block_pairs:
        top_dists = (
            np.full((len(queries), k), np.inf) if top_dists is None else top_dists
        )
        for probe_idx, cell_items in _group_by_cell(queries, items):
            rows, item_idx, distances = knn_in_tile(
                queries["embedding"].take(probe_idx), cell_items["embedding"], k
            )
            top_dists[probe_idx] = np.sort(
                np.hstack([top_dists[probe_idx], distances.reshape(len(probe_idx), -1)])
            )[:, :k]
            is_candidate = distances <= top_dists[probe_idx[rows], -1] + 2 / TIE_SCALE
            query_idx.append(probe_idx[rows[is_candidate]])
            hit_keys = cell_items.select(item_key).take(item_idx[is_candidate])
            hits.append(
                hit_keys.append_column("distance", pa.array(distances[is_candidate]))
            )
    if not hits:
        return []
    query_idx = np.concatenate(query_idx)
    hits = pa.concat_tables(hits).combine_chunks()
    is_candidate = (
        hits["distance"].to_numpy() <= top_dists[query_idx, -1] + 2 / TIE_SCALE
    )
    columns = [
        *queries.select(query_key).take(query_idx[is_candidate]).columns,
        *hits.filter(is_candidate).columns,
    ]
    return pa.table(columns, [*query_key, *item_key, "distance"]).to_batches()


def _group_by_cell(
    queries: pa.Table, items: pa.Table
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """For each probed cell in ``items``, yield the indices of the queries that probe it and the cell's items."""
    probe_lists = queries["_cells"].chunk(0)
    probes = probe_lists.flatten().to_numpy()
    cells, starts, sizes = np.unique(
        items["_cell"].to_numpy(), return_index=True, return_counts=True
    )
    flat_idx = np.flatnonzero((probes >= cells[0]) & (probes <= cells[-1]))
    query_idx = (
        np.searchsorted(probe_lists.offsets.to_numpy(), flat_idx, side="right") - 1
    )
    probes = probes[flat_idx]
    for cell, start, size in zip(cells, starts, sizes):
        if len(cell_query_idx := query_idx[probes == cell]):
            yield cell_query_idx, items.slice(start, size)
