"""Exact k-nearest-neighbour search by squared Euclidean distance.

The cross join is never materialized as rows. Queries and items are split into blocks of bounded size; a task
multiplies one query block by one item block and emits only the top k per query, and these results are then merged.
A group that fits in one block is shuffled once, and a skewed group is spread over as many tasks as it needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallgrove.execution import MAX_BROADCAST_ROWS, broadcast_if_small
from tallgrove.functions.numbers import TIE_SCALE, rounded_sort_key
from tallgrove.operators.ordering import top_k_per_group
from tallgrove.operators.vectors import to_matrix
from tallgrove.workspace import checkpoint

# Blocks stay small while that increases parallelism, and grow up to the maximum to limit replication.
MIN_BLOCK_ROWS = 1_024
MAX_BLOCK_ROWS = 65_536

# Larger blocks reduce replication of the other side. Above this size, the memory only pays off if that side is larger.
_PREFERRED_BLOCK_ROWS = 4_096

_QUERY_BATCH_SIZE = 64
_SELF_JOIN_BATCH_SIZE = 1_024
_DISTANCES_PER_TASK = 20_000_000


def knn_join(
    queries: DataFrame,
    items: DataFrame,
    query_key: Sequence[str],
    item_key: Sequence[str],
    k: int,
    group_cols: Sequence[str] = (),
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest items for each query, among the items that match it on ``group_cols``.

    Returns both keys, a 1-based ``rank_no`` and ``distance``. Distances equal to nine decimal places are
    ties, broken by the lowest item key. A query that appears in several groups gets its top ``k`` across all
    of them. Both inputs need an ``embedding`` column and are scanned twice, so they should be materialized.
    """
    queries = queries.select(*group_cols, *query_key, "embedding").dropna(
        subset=[*group_cols, "embedding"]
    )
    items = items.select(*group_cols, *item_key, "embedding")
    tiling = _Tiling(queries, items, group_cols, max_block_rows)

    def search_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        item_block = item_block.sort_by([(name, "ascending") for name in item_key])
        query_idx, item_idx, distances = knn_in_tile(
            query_block["embedding"], item_block["embedding"], k
        )
        keys = query_block.select(query_key).take(query_idx), item_block.select(
            item_key
        ).take(item_idx)
        return pa.table(
            [*keys[0].columns, *keys[1].columns, distances],
            [*query_key, *item_key, "distance"],
        )

    key_fields = [*queries.select(*query_key).schema, *items.select(*item_key).schema]
    tiles = tiling.tiles(queries, query_key, "query", "item").cogroup(
        tiling.tiles(items, item_key, "item", "query")
    )
    candidates = tiles.applyInArrow(
        search_tile, StructType(key_fields).add("distance", "double").toNullable()
    )
    ranked = top_k_per_group(
        candidates, query_key, [rounded_sort_key("distance"), *item_key], k
    )
    return ranked.select(*query_key, "rank_no", *item_key, "distance")


def knn_self_join(
    vectors: DataFrame, key: str, k: int, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Find the ``k`` nearest other vectors in the same table for each vector, returned as ``neighbour_id``.

    Among duplicate vectors, only the ``k + 1`` with the lowest keys can be neighbours, so only those are searched.
    The remaining duplicates reuse the neighbours of the last one searched, as their distances are the same. Distance
    is symmetric, so each pair of blocks is multiplied once and used in both directions.
    """
    vectors = vectors.select(key, "embedding").dropna()
    capped = checkpoint(top_k_per_group(vectors, ["embedding"], [key], k + 1))
    row_count, groups_at_cap = capped.select(
        F.count("*"), F.count_if(F.col("rank_no") > k)
    ).first()
    neighbours = _blocked_knn_self_join(
        capped.drop("rank_no"), key, k, row_count, max_block_rows
    )
    if not groups_at_cap:
        return neighbours
    neighbours = checkpoint(neighbours)
    representatives = capped.filter(F.col("rank_no") > k).drop("rank_no")
    lookup = checkpoint(
        representatives.join(neighbours, key).withColumnRenamed(key, "_last")
    )
    duplicates = vectors.join(
        broadcast_if_small(lookup, MAX_BLOCK_ROWS), "embedding"
    ).filter(F.col(key) > F.col("_last"))
    return neighbours.unionByName(duplicates.select(*neighbours.columns))


def _blocked_knn_self_join(
    vectors: DataFrame, key: str, k: int, row_count: int, max_block_rows: int
) -> DataFrame:
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(
        math.ceil(row_count / MIN_BLOCK_ROWS), math.ceil(math.sqrt(8 * cores))
    )
    n_blocks = max(math.ceil(row_count / max_block_rows), blocks_for_parallelism, 1)

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("_block", "ascending"), (key, "ascending")])
        block_ids = tile["_block"].to_numpy()
        n_low = int(np.count_nonzero(block_ids == tile["_low"][0].as_py()))
        high_range = (
            range(len(block_ids))
            if tile["_low"][0] == tile["_high"][0]
            else range(n_low, len(block_ids))
        )
        src_idx, dst_idx, distances = _bidirectional_knn(
            to_matrix(tile["embedding"]), range(n_low), high_range, k
        )
        return pa.table(
            [tile[key].take(src_idx), tile[key].take(dst_idx), distances],
            [key, "neighbour_id", "distance"],
        )

    block, other = F.col("_block"), F.col("_other")
    tiles = (
        vectors.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(n_blocks)))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .select(
            key,
            "embedding",
            block,
            F.least(block, other).alias("_low"),
            F.greatest(block, other).alias("_high"),
        )
        .repartition(n_blocks * n_blocks, "_low", "_high")
    )
    schema = vectors.select(
        key, F.col(key).alias("neighbour_id"), F.lit(0.0).alias("distance")
    ).schema.toNullable()
    candidates = tiles.groupBy("_low", "_high").applyInArrow(search_tile, schema)
    ranked = top_k_per_group(
        candidates, [key], [rounded_sort_key("distance"), "neighbour_id"], k
    )
    return ranked.select(key, "rank_no", "neighbour_id", "distance")


def _bidirectional_knn(
    vectors: np.ndarray, left_range: range, right_range: range, k: int
) -> list[np.ndarray]:
    """Return indices and distances of each vector's ``k`` nearest neighbours in the other range, excluding itself."""
    sq_norms = np.square(vectors).sum(axis=1)
    ones = np.ones(len(vectors))
    cutoffs = np.full(len(vectors), np.inf)
    top_k = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    for row_start in left_range[::_SELF_JOIN_BATCH_SIZE]:
        rows = slice(row_start, min(row_start + _SELF_JOIN_BATCH_SIZE, left_range.stop))
        left_terms, candidates = np.column_stack(
            [-2 * vectors[rows], sq_norms[rows], ones[rows]]
        ), [top_k]
        for col_start in range(
            max(right_range.start, row_start), right_range.stop, _SELF_JOIN_BATCH_SIZE
        ):
            cols = slice(
                col_start, min(col_start + _SELF_JOIN_BATCH_SIZE, right_range.stop)
            )
            approx_dists = (
                left_terms
                @ np.column_stack([vectors[cols], ones[cols], sq_norms[cols]]).T
            )
            if rows == cols:
                np.fill_diagonal(approx_dists, np.inf)
            for dists, src, dst in [
                (approx_dists, rows, cols),
                (approx_dists.T, cols, rows),
            ][: 1 + (rows != cols)]:
                minima = [
                    part.min(axis=1, initial=np.inf)
                    for part in np.array_split(dists, 2 * k, axis=1)
                ]
                cutoffs[src] = np.minimum(cutoffs[src], np.sort(minima, axis=0)[k - 1])
                thresholds = cutoffs[src] + _compute_error_margin(
                    sq_norms[src], cutoffs[src]
                )
                src_idx, dst_idx = np.nonzero(dists < thresholds[:, None])
                candidates.append(
                    _compute_exact_distances(
                        vectors, src_idx + src.start, vectors, dst_idx + dst.start
                    )
                )
                top_k_idx = _select_top_k_pairs(*candidates[-1], k)
                candidates[-1] = [part[top_k_idx] for part in candidates[-1]]
        merged = [np.concatenate(parts) for parts in zip(*candidates)]
        top_k_idx = _select_top_k_pairs(*merged, k)
        top_k = [part[top_k_idx] for part in merged]
        is_kth = _cumcount_sorted(top_k[0]) == k - 1
        cutoffs[top_k[0][is_kth]] = top_k[2][is_kth]
    return top_k


class _Tiling:
    """Partitioning of each group's queries and items into blocks. A tile is a (query block, item block) pair."""

    def __init__(
        self,
        queries: DataFrame,
        items: DataFrame,
        group_cols: Sequence[str],
        max_block_rows: int,
    ):
        cores = queries.sparkSession.sparkContext.defaultParallelism
        query_rows = F.count_if("is_query").cast("double")
        item_rows = F.count_if(~F.col("is_query")).cast("double")

        def count_blocks(rows: Column, other_rows: Column) -> Column:
            blocks_for_parallelism = F.least(
                F.ceil(rows / MIN_BLOCK_ROWS), F.lit(math.ceil(math.sqrt(4 * cores)))
            )
            block_rows = F.least(
                F.greatest(other_rows, F.lit(_PREFERRED_BLOCK_ROWS)),
                F.lit(max_block_rows),
            )
            return F.greatest(F.ceil(rows / block_rows), blocks_for_parallelism)

        # Spark would size tasks by bytes, but a tile's cost is the product of its query and item counts.
        query_blocks = count_blocks(query_rows, item_rows)
        item_blocks = count_blocks(item_rows, query_rows)
        tasks_by_cost = F.least(
            query_rows * item_rows / _DISTANCES_PER_TASK, 2 * query_blocks * item_blocks
        )
        tasks_by_rows = (query_rows * item_blocks + item_rows * query_blocks) / (
            2 * MAX_BLOCK_ROWS
        )

        tagged = queries.select(*group_cols, F.lit(True).alias("is_query")).union(
            items.select(*group_cols, F.lit(False))
        )
        group_stats = tagged.groupBy(*group_cols).agg(
            query_blocks.alias("_query_blocks"),
            item_blocks.alias("_item_blocks"),
            F.greatest(tasks_by_cost, tasks_by_rows).alias("_tasks"),
        )
        layout = checkpoint(
            group_stats.filter(F.least("_query_blocks", "_item_blocks") > 0)
        )
        totals = layout.agg(
            F.count("*"), F.sum("_tasks"), F.max("_query_blocks"), F.max("_item_blocks")
        )
        group_count, total_tasks, *max_block_counts = totals.first()

        self._group = list(group_cols)
        self._layout = (
            F.broadcast(layout) if group_count <= MAX_BROADCAST_ROWS else layout
        )
        self._task_count = max(math.ceil(total_tasks or 0), cores)
        self._most_blocks = dict(
            zip(("_query_blocks", "_item_blocks"), max_block_counts)
        )

    def tiles(
        self, df: DataFrame, key: Sequence[str], side: str, other_side: str
    ) -> GroupedData:
        """Group one side by tile. Each row is hashed to one block and replicated for each block of the other side."""
        if self._group:
            with_counts = df.join(self._layout, self._group)
        else:
            with_counts = df.withColumns(
                {name: F.lit(count or 1) for name, count in self._most_blocks.items()}
            )
        block_cols = {
            f"_{side}_block": F.pmod(F.xxhash64(*key), f"_{side}_blocks"),
            f"_{other_side}_block": F.explode(
                F.sequence(F.lit(0).cast("bigint"), F.col(f"_{other_side}_blocks") - 1)
            ),
        }
        tile_key = [*self._group, "_query_block", "_item_block"]
        # Aliasing assigns new expression IDs, which avoids ambiguous columns when both sides come from the same table.
        tiled = with_counts.withColumns(block_cols).select(
            *[F.col(c).alias(c) for c in (*tile_key, *key, "embedding")]
        )
        return (
            tiled.filter(F.col("embedding").isNotNull())
            .repartition(self._task_count, *tile_key)
            .groupBy(*tile_key)
        )


def knn_in_tile(
    query_vectors: pa.ChunkedArray, item_vectors: pa.ChunkedArray, k: int
) -> list[np.ndarray]:
    """Return query indices, item indices and distances of each query's top ``k``, breaking ties by item index."""
    if len(query_vectors) == 0 or len(item_vectors) == 0:
        return [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    queries = to_matrix(query_vectors)
    items = to_matrix(item_vectors)
    item_idx = _limit_duplicate_vectors(items, k)
    items = items[item_idx]
    item_terms = np.column_stack([-2 * items, np.square(items).sum(axis=1)])

    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        rows, cols = _find_candidate_pairs(batch, item_terms, k)
        _, _, distances = _compute_exact_distances(batch, rows, items, cols)
        top_k_idx = _select_top_k_pairs(rows, cols, distances, k)
        results.append(
            (start + rows[top_k_idx], item_idx[cols[top_k_idx]], distances[top_k_idx])
        )
    return [np.concatenate(parts) for parts in zip(*results)]


def _compute_exact_distances(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, cols: np.ndarray
) -> list[np.ndarray]:
    """Return the given index pairs with their full-precision squared distances."""
    chunks = (
        slice(start, start + MAX_BLOCK_ROWS)
        for start in range(0, len(rows) + 1, MAX_BLOCK_ROWS)
    )
    distances = [
        np.square(left[rows[chunk]] - right[cols[chunk]]).sum(axis=1)
        for chunk in chunks
    ]
    return [rows, cols, np.concatenate(distances)]


def _select_top_k_pairs(
    rows: np.ndarray, cols: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest pairs in each row, ordered by row and rank."""
    order = np.lexsort((cols, np.rint(distances * TIE_SCALE), rows))
    return order[_cumcount_sorted(rows[order]) < k]


def _compute_error_margin(sq_norms: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    return 2 / TIE_SCALE + 1e-12 * (sq_norms + np.abs(cutoffs))


def _find_candidate_pairs(
    queries: np.ndarray, item_terms: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, item) index pairs that may be in a query's top ``k``, ordered by query.

    One matrix product gives every distance minus the query's squared norm. This loses precision, so the
    cutoff includes a margin for rounding error and ties. The ``k``-th smallest minimum over groups of items
    is an upper bound on the ``k``-th smallest value overall, and is much cheaper to compute.
    """
    approx_dists = np.column_stack([queries, np.ones(len(queries))]) @ item_terms.T
    group_starts = np.arange(0, len(item_terms), max(len(item_terms) // (8 * k), 1))
    minima = np.sort(np.minimum.reduceat(approx_dists, group_starts, axis=1), axis=1)
    cutoff = minima[:, min(k, len(group_starts)) - 1]
    margin = _compute_error_margin(np.square(queries).sum(axis=1), cutoff)
    return np.divmod(
        np.flatnonzero(approx_dists <= (cutoff + margin)[:, None]), len(item_terms)
    )


def _limit_duplicate_vectors(items: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` copies of each distinct vector; later copies cannot reach the top ``k``."""
    as_bytes = (
        np.ascontiguousarray(items).view(f"V{items.shape[1] * items.itemsize}").ravel()
    )
    vector_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.argsort(vector_ids, kind="stable")
    return np.sort(order[_cumcount_sorted(vector_ids[order]) < k])


def _cumcount_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
