"""Connected components within groups under a pairwise predicate, without materialising all pairs.

The output edges produce the same components as evaluating the predicate on every pair in each group.
Groups of any size are processed in chunks of bounded weight:

1. A few anchors are sampled from the whole group and replicated to every chunk, and components are computed per
   chunk. Members connected to the largest anchor component are resolved, since they are all connected to each
   other. Large sets of duplicates are fully handled in this pass, with one comparison per member.
2. The unresolved members (``is_left``) are compared with every chunk of their group, one bounded block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import broadcast_if_small
from tallgrove.llm.arrays import (
    bounded_slices,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from tallgrove.llm.frames import skew_join
from tallgrove.workspace import checkpoint

# Returns a boolean mask of which row pairs (left[i], right[i]) are linked. Must be symmetric.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_NUM_ANCHORS = 12
_CELL_KEY_COLUMNS = ("group", "chunk", "block")


def link_within_groups(
    members_df: DataFrame,
    payloads_df: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
    chunk_weight: int,
    chunks_per_batch: int = 1,
    max_broadcast: int = 0,
) -> DataFrame:
    """Return edges (``id``, ``root``), with ``root < id``, that span the connected components of each group.

    ``members_df`` has ``group``, ``id`` and ``weight``, a proxy for the member's memory footprint in a task.
    ``payloads_df`` has ``id`` and the columns ``make_predicate`` needs to build the predicate for a batch of rows.
    If at most ``max_broadcast`` members belong to non-singleton groups, they are broadcast to avoid shuffling large
    payloads for the join.
    """
    sizes_df = members_df.groupBy("group").agg(
        F.count("*").alias("size"), _parts(chunk_weight).alias("n_chunks")
    )
    # Sample fewer anchors when members are large, so the anchors do not outweigh a chunk's own members.
    anchor_interval = F.greatest(F.ceil(F.col("size") / _NUM_ANCHORS), "n_chunks")
    assigned_df = checkpoint(
        skew_join(members_df, sizes_df.filter("size > 1"), "group").select(
            *("group", "id", "weight", "n_chunks"),
            _hash_bucket("chunk", F.col("n_chunks")).alias("chunk"),
            (
                (F.col("n_chunks") > 1) & (_hash_bucket("anchor", anchor_interval) == 0)
            ).alias("is_anchor"),
        )
    )

    def join_payloads(stored_df: DataFrame) -> DataFrame:
        return payloads_df.join(
            (
                broadcast_if_small(stored_df, max_broadcast)
                if max_broadcast
                else stored_df
            ),
            "id",
        )

    def find_components(cells_df: DataFrame) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_cell(batches, chunks_per_batch * chunk_weight):
                yield _connect(batch, make_predicate(batch))

        sorted_df = cells_df.repartition(*_CELL_KEY_COLUMNS).sortWithinPartitions(
            *_CELL_KEY_COLUMNS, "id"
        )
        return sorted_df.mapInArrow(
            process_partition,
            "group long, id long, weight long, root long, is_left boolean",
        )

    chunk_ids = F.when(F.col("is_anchor"), _index_sequence("n_chunks")).otherwise(
        F.array("chunk")
    )
    chunked_df = (
        join_payloads(assigned_df)
        .withColumn("chunk", F.explode(chunk_ids))
        .withColumn("block", F.lit(0))
    )
    edges_df = checkpoint(find_components(chunked_df))

    unresolved_df = edges_df.filter("is_left").select("group", "id", "weight")
    if unresolved_df.count():
        block_counts_df = unresolved_df.groupBy("group").agg(
            _parts(chunk_weight).alias("n_blocks")
        )
        flags_df = unresolved_df.select(
            "group", "id", F.lit(True).alias("is_left")
        ).distinct()
        candidates_df = skew_join(assigned_df, block_counts_df, "group").join(
            flags_df, ["group", "id"], "left"
        )
        edges_df = edges_df.union(
            find_components(
                _replicate_to_tiles(join_payloads(checkpoint(candidates_df)))
            )
        )
    return edges_df.filter("root < id").select("id", "root")


def _parts(chunk_weight: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / chunk_weight), F.count("*"))


def _hash_bucket(salt: str, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("group", "id", F.lit(salt)), n_buckets)


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _replicate_to_tiles(candidates_df: DataFrame) -> DataFrame:
    """Replicate members to (chunk, block) tiles.

    Every member is copied to each tile of its chunk. Unresolved members are also copied to each tile of their block.
    """
    block_id = _hash_bucket("block", F.col("n_blocks")).alias("block")
    chunk_tiles = F.transform(
        _index_sequence("n_blocks"),
        lambda block: F.struct("chunk", block.alias("block")),
    )
    block_tiles = F.transform(
        _index_sequence("n_chunks"),
        lambda chunk: F.struct(chunk.alias("chunk"), block_id),
    )
    tiles = F.when(F.col("is_left"), F.array_union(chunk_tiles, block_tiles)).otherwise(
        chunk_tiles
    )
    tile_cols = {
        "chunk": F.col("tile.chunk"),
        "block": F.col("tile.block"),
        "is_anchor": F.lit(False),
    }
    return (
        candidates_df.withColumn("tile", F.explode(tiles))
        .withColumns(tile_cols)
        .drop("tile", "is_left", "n_blocks")
    )


def _cell_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in _CELL_KEY_COLUMNS]


def _rebatch_by_cell(
    batches: Iterable[pa.RecordBatch], max_weight: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no (group, chunk, block) cell is split across batches."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        offsets = run_offsets(*_cell_keys(batch))
        for cell_slice in bounded_slices(
            segment_sums(batch["weight"].to_numpy(), offsets)[:-1], max_weight
        ):
            yield batch[offsets[cell_slice.start] : offsets[cell_slice.stop]]
        buffered = [batch[offsets[-2] :]]
    yield from buffered


def _connect(batch: pa.RecordBatch, are_linked: PairPredicate) -> pa.RecordBatch:
    cell_ids = np.cumsum(run_start_mask(*_cell_keys(batch)))
    roots = _find_component_roots(cell_ids, are_linked)

    # Select the largest component using only anchor-to-anchor edges, so every chunk of a group selects the same one.
    anchors = np.flatnonzero(batch["is_anchor"].to_numpy(zero_copy_only=False))
    anchor_roots = _find_component_roots(
        cell_ids[anchors], lambda left, right: are_linked(anchors[left], anchors[right])
    )
    size_order = np.lexsort(
        [-np.bincount(anchor_roots, minlength=len(anchors)), cell_ids[anchors]]
    )
    representatives = anchors[size_order][run_start_mask(cell_ids[anchors])]
    is_unresolved = (batch["n_chunks"].to_numpy() > 1) & ~np.isin(
        roots, roots[representatives]
    )

    columns = {name: batch[name].cast(pa.int64()) for name in ("group", "id", "weight")}
    result = pa.record_batch(
        {**columns, "root": columns["id"].take(roots), "is_left": is_unresolved}
    )
    return result.filter(is_unresolved | (roots != np.arange(len(roots))))


def _find_component_roots(
    cell_ids: np.ndarray, are_linked: PairPredicate
) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component within its cell.

    The traversal is vectorised across cells. Each iteration compares one pivot row per cell with that cell's
    unvisited rows, so pairs already known to be connected are never compared.
    """
    n_rows = len(cell_ids)
    roots = np.full(n_rows, -1)
    pending = np.arange(n_rows)
    while len(pending):
        offsets = run_offsets(cell_ids[pending])
        starts, counts = offsets[:-1], np.diff(offsets)
        pivots = (
            np.minimum.reduceat(pending + n_rows * (roots[pending] < 0), starts)
            % n_rows
        )
        roots[pivots] = np.where(roots[pivots] < 0, pivots, roots[pivots])
        pivots = np.repeat(pivots, counts)
        is_unvisited = roots[pending] < 0
        left = pivots[is_unvisited]
        right = pending[is_unvisited]
        is_linked = are_linked(left, right)
        roots[right[is_linked]] = roots[left[is_linked]]
        has_unvisited = np.repeat(
            np.logical_or.reduceat(roots[pending] < 0, starts), counts
        )
        pending = pending[has_unvisited & (pending != pivots)]
    return roots
