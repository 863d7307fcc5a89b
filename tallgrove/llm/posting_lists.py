"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample so that their posting lists are roughly equal in size. Each vector is
assigned to its nearest centroid's list and, if it lies near a boundary, replicated to a few more. A query looks up
centroids in an in-memory graph and probes only the lists whose distance is within a ratio of the nearest one's.
That ratio is calibrated as the smallest value at which a sample of the queries reaches the target recall.

Inner product search is reduced to nearest neighbour search by adding a coordinate that gives all vectors the same
norm. The lists are concatenated and split into equal-sized segments, so a skewed list is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe, repartition_if_needed
from tallgrove.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    segment_indices,
    positions_in_runs,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from tallgrove.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tallgrove.llm.frames import bounded_sample, skew_join, uniform_hash
from tallgrove.operators.ordering import top_k_per_group
from tallgrove.operators.vectors import to_matrix
from tallgrove.workspace import checkpoint

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_MAX_SCORES_PER_BATCH = 1 << 21
_QUERY_BATCH_SIZE = 1_024
# Centroids this many times closer to each other than to a vector (in squared distance) are probed together anyway.
_REPLICA_PRUNING_FACTOR = 10


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for building the posting lists.

    The index has about one list per ``list_size`` vectors, up to ``max_lists``; beyond that the lists grow longer.
    Centroids are fitted on a seeded sample of at most ``max_sample_values`` scalar values. A vector is assigned to
    at most ``replicas`` lists, whose squared distance must be within ``boundary_ratio`` of the nearest one's.
    """

    list_size: int = 256
    max_lists: int = 16_384
    max_sample_values: int = 8_000_000
    replicas: int = 4
    boundary_ratio: float = 1.2
    segment_postings: int = 32_768
    seed: int = 42


@dataclass(frozen=True)
class ProbeConfig:
    """Configuration for probing the posting lists.

    The probe ratio is the smallest at which ``calibration_queries`` sampled queries reach ``target_recall``. A task
    scans one segment for a block of about ``block_queries`` queries, so a segment is shuffled once per block.
    """

    target_recall: float = 0.97
    calibration_queries: int = 200
    block_queries: int = 16_384


@dataclass(frozen=True)
class PostingIndex:
    """A posting list index.

    ``vectors`` holds each indexed ``vec_id`` and ``embedding`` with its assigned ``lists``. ``list_bounds`` holds the
    offsets of the concatenated lists.
    """

    vectors: DataFrame
    graph: CentroidGraph | None
    list_bounds: np.ndarray
    settings: IndexConfig

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return self.graph.centroids.shape[1] - 1

    def postings(self) -> DataFrame:
        """Return one row per vector and assigned list, with the ``segment`` it belongs to."""
        layout = zip(
            range(len(self.list_bounds) - 1),
            self.list_bounds.tolist(),
            np.diff(self.list_bounds).tolist(),
        )
        layout_df = create_local_dataframe(
            self.vectors.sparkSession, layout, "list_no long, first long, size long"
        )
        postings_df = self.vectors.select(
            "vec_id", "embedding", F.explode("lists").alias("list_no")
        )
        segment = F.expr(
            f"(first + pmod(xxhash64(vec_id), size)) DIV {self.settings.segment_postings}"
        )
        return postings_df.join(F.broadcast(layout_df), "list_no").select(
            segment.alias("segment"), *postings_df.columns
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def build_posting_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> PostingIndex:
    """Index the vectors that pass :func:`filter_valid_vectors` and have the most common dimension.

    Vectors of other dimensions are dropped because they are not comparable.
    """
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    valid_df = filter_valid_vectors(
        repartition_if_needed(vectors.select("vec_id", "embedding"))
    )
    dimension_stats = valid_df.groupBy(F.size("embedding").alias("dimension")).agg(
        F.count("*").alias("n"), F.max(squared_norm)
    )
    most_common = dimension_stats.orderBy(F.desc("n"), "dimension").first()
    if most_common is None:
        return PostingIndex(valid_df, None, np.zeros(1, np.int64), config)
    dimension = most_common[0]
    n_vectors = most_common[1]
    max_norm = math.sqrt(most_common[2])
    valid_df = valid_df.filter(F.size("embedding") == dimension)

    n_lists = min(math.ceil(n_vectors / config.list_size), config.max_lists)
    sample = _sample_vectors(
        valid_df,
        min(64 * n_lists, max(1, config.max_sample_values // dimension)),
        n_vectors,
        config,
    )
    # Deduplicate the sample: no centroids can separate identical vectors, so they should count only once.
    points = np.unique(
        _transform_index_vectors(to_matrix(sample["embedding"]), max_norm), axis=0
    )
    graph = CentroidGraph.build(
        fit_balanced_centroids(points, n_lists, np.random.default_rng(config.seed))
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, graph.batch_rows):
            yield batch.append_column(
                "lists",
                _assign_posting_lists(
                    _transform_index_vectors(to_matrix(batch[1]), max_norm),
                    graph,
                    config,
                ),
            )

    assigned_df = checkpoint(
        valid_df.mapInArrow(
            assign_lists, f"{valid_df.schema.toNullable().toDDL()}, lists array<long>"
        )
    )
    list_counts = (
        assigned_df.select(F.explode("lists").alias("list_no"))
        .groupBy("list_no")
        .count()
        .toArrow()
    )
    list_sizes = np.bincount(
        list_counts["list_no"], list_counts["count"], len(graph.centroids)
    ).astype(np.int64)
    # Use smaller segments for a small index so that every core has work.
    postings_per_task = math.ceil(
        list_sizes.sum() / (2 * vectors.sparkSession.sparkContext.defaultParallelism)
    )
    config = replace(
        config, segment_postings=min(config.segment_postings, postings_per_task)
    )
    return PostingIndex(assigned_df, graph, sizes_to_offsets(list_sizes), config)


def search_posting_index(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    probe_config: ProbeConfig = ProbeConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` by inner product for each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision; ties are broken by
    the lower id. Each query probes enough lists to get ``k`` rows, or all vectors if there are fewer. Queries that
    fail :func:`filter_valid_vectors` or do not match the index's dimension produce no rows, and an empty index gives
    an empty result. Duplicate rows count once in both the index and the queries.
    """
    if index.graph is None:
        return _best(create_local_dataframe(queries.sparkSession, [], _HITS_SCHEMA), k)
    queries = checkpoint(
        filter_valid_vectors(queries).filter(F.size("embedding") == index.dimension)
    )
    graph = index.graph
    list_bounds = index.list_bounds
    segment_postings = index.settings.segment_postings
    ratio = calibrate_probe_ratio(index, queries, k, probe_config)
    min_postings = min((k + 1) * index.settings.replicas, list_bounds[-1])

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, graph.batch_rows):
            rows, lists = _select_probe_lists(
                _transform_query_vectors(to_matrix(batch[1])),
                graph,
                list_bounds,
                ratio,
                min_postings,
            )
            first = list_bounds[lists] // segment_postings
            last = (list_bounds[lists + 1] - 1) // segment_postings
            probe_keys = np.vstack(
                [
                    np.repeat([lists, rows], last - first + 1, axis=1),
                    concat_ranges(first, last - first + 1),
                ]
            )
            lists, rows, segments = probe_keys[:, np.lexsort(probe_keys)]
            offsets = run_offsets(segments, rows)
            columns = [
                *batch.take(rows[offsets[:-1]]).columns,
                segments[offsets[:-1]],
                to_list_array(lists, offsets),
            ]
            yield pa.record_batch(columns, ["query_id", "query", "segment", "lists"])

    def scan_block(probes: pa.Table, postings: pa.Table) -> pa.Table:
        sorted_postings = postings.sort_by("list_no")
        starts = range(0, max(probes.num_rows, 1), _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            [
                _scan_segment(
                    probes.slice(start, _QUERY_BATCH_SIZE), sorted_postings, k
                )
                for start in starts
            ]
        )

    vector_type = queries.schema["embedding"].dataType.simpleString()
    probes_df = repartition_if_needed(queries).mapInArrow(
        build_probes,
        f"query_id long, query {vector_type}, segment long, lists array<long>",
    )
    probes_df = checkpoint(probes_df)
    block_counts = probes_df.groupBy("segment").agg(
        F.ceil(F.count("*") / probe_config.block_queries).alias("n_blocks")
    )
    salted_probes = skew_join(probes_df, block_counts, "segment").selectExpr(
        "segment AS asked_segment",
        "pmod(xxhash64(query_id), n_blocks) AS asked_block",
        "query_id",
        "query",
        "lists",
    )
    replicated_postings = skew_join(
        index.postings(), block_counts, "segment"
    ).selectExpr(
        "segment",
        "explode(sequence(0, n_blocks - 1)) AS block",
        "list_no",
        "vec_id",
        "embedding",
    )
    cogrouped = salted_probes.groupBy("asked_segment", "asked_block").cogroup(
        replicated_postings.groupBy("segment", "block")
    )
    return _best(cogrouped.applyInArrow(scan_block, _HITS_SCHEMA), k)


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Compute the exact top ``k`` for a few collected queries in one brute-force scan, passing ``lists`` through."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = to_matrix(queries["embedding"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_rows, vector_rows, scores = _top_k_inner_products(
                query_ids, query_matrix, batch[0].to_numpy(), to_matrix(batch[1]), k
            )
            columns = [
                query_ids[query_rows],
                batch["vec_id"].take(vector_rows),
                scores,
                batch["lists"].take(vector_rows),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "lists"])

    hits = vectors.mapInArrow(scan_partition, f"{_HITS_SCHEMA}, lists array<long>")
    return top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)


def calibrate_probe_ratio(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    probe_config: ProbeConfig = ProbeConfig(),
) -> float:
    """Return the smallest distance ratio at which a sample of the queries reaches ``target_recall``."""
    sample = _sample_vectors(
        queries, probe_config.calibration_queries, queries.count(), index.settings
    ).sort_by("vec_id")
    if sample.num_rows == 0:
        return 1.0
    ground_truth = exact_neighbours(index.vectors, sample, k).toArrow()
    if ground_truth.num_rows == 0:
        return 1.0
    points = _transform_query_vectors(to_matrix(sample["embedding"]))
    rows, _, distances = index.graph.search(points, 1.0)
    min_distances = np.maximum(
        distances[run_start_mask(rows)], np.finfo(np.float32).eps
    )
    offsets = sizes_to_offsets(pc.list_value_length(ground_truth["lists"]).to_numpy())
    rows = np.searchsorted(sample["vec_id"], ground_truth["query_id"])[
        segment_indices(offsets)
    ]
    ratios = (
        index.graph.distances(
            points, rows, pc.list_flatten(ground_truth["lists"]).to_numpy()
        )
        / min_distances[rows]
    )
    required_ratio = np.quantile(
        np.minimum.reduceat(ratios, offsets[:-1]),
        probe_config.target_recall,
        method="higher",
    )
    return max(1.0, float(required_ratio)) * (1 + 1e-5)


def _best(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        hits.distinct(), ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def _sample_vectors(
    vectors: DataFrame, sample_size: int, n_rows: int, config: IndexConfig
) -> pa.Table:
    return bounded_sample(
        vectors, uniform_hash(config.seed, "vec_id"), sample_size, n_rows
    ).toArrow()


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def _transform_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    ).astype(np.float32)


def _transform_query_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.pad(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [(0, 0), (0, 1)]
    ).astype(np.float32)


def _assign_posting_lists(
    points: np.ndarray, graph: CentroidGraph, config: IndexConfig
) -> pa.Array:
    """Assign each point to its nearest centroid and others within the boundary ratio, pruning redundant replicas."""
    rows, lists, distances = graph.search(points, 1.0)
    is_candidate = (
        distances <= config.boundary_ratio * distances[run_start_mask(rows)][rows]
    )
    is_selected = np.zeros(len(rows), bool)
    for _ in range(config.replicas):
        remaining = np.flatnonzero(is_candidate)
        nearest = remaining[
            np.arange(len(remaining)) - positions_in_runs(rows[remaining])
        ]
        is_selected[nearest] = True
        is_candidate[remaining] = (
            graph.distances(graph.centroids, lists[nearest], lists[remaining])
            * _REPLICA_PRUNING_FACTOR
            > distances[remaining]
        )
    return to_list_array(lists[is_selected], run_offsets(rows[is_selected]))


def _select_probe_lists(
    queries: np.ndarray,
    graph: CentroidGraph,
    list_bounds: np.ndarray,
    ratio: float,
    min_postings: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query row, list) pairs to probe, skipping empty lists.

    Selects the lists within ``ratio``, then the next nearest until each query covers ``min_postings`` postings.
    """
    beam_width = 1
    while True:
        rows, lists, distances = graph.search(queries, ratio, beam_width)
        sizes = np.diff(list_bounds)[lists]
        is_nearest = run_start_mask(rows)
        if np.bincount(rows, sizes).min() >= min_postings:
            offsets = np.cumsum(sizes) - sizes
            is_probed = (distances <= ratio * distances[is_nearest][rows]) | (
                offsets - offsets[is_nearest][rows] < min_postings
            )
            return rows[is_probed & (sizes > 0)], lists[is_probed & (sizes > 0)]
        beam_width *= 16


def _scan_segment(probes: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` hits in the lists it probes. ``postings`` must be sorted by list."""
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if probes.num_rows and postings.num_rows:
        list_nos = postings["list_no"].to_numpy()
        vec_ids = postings["vec_id"].to_numpy()
        vectors = to_matrix(postings["embedding"])
        queries = to_matrix(probes["query"])
        probed_lists = pc.list_flatten(probes["lists"]).to_numpy()
        query_ids = probes["query_id"].to_numpy()
        probe_rows = segment_indices(
            sizes_to_offsets(pc.list_value_length(probes["lists"]).to_numpy())
        )
        min_scores = np.full(len(queries), -np.inf)
        offsets = run_offsets(list_nos)
        for start, stop in zip(offsets, offsets[1:]):
            active_rows = probe_rows[probed_lists == list_nos[start]]
            list_slice = slice(start, stop)
            query_rows, vector_rows, scores = _top_k_inner_products(
                query_ids[active_rows],
                queries[active_rows],
                vec_ids[list_slice],
                vectors[list_slice],
                k,
                min_scores[active_rows],
            )
            is_kth = positions_in_runs(query_rows) == k - 1
            min_scores[active_rows[query_rows[is_kth]]] = scores[is_kth]
            hits.append(
                (
                    query_ids[active_rows[query_rows]],
                    vec_ids[list_slice][vector_rows],
                    scores,
                )
            )
    query_ids, vec_ids, scores = map(np.concatenate, zip(*hits))
    top_k = _top_k_per_group(query_ids, vec_ids, scores, k)
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def _top_k_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    min_scores: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query rows, vector rows and scores of each query's top ``k`` hits that reach its minimum score.

    A matrix product selects the candidates. Its rounding depends on a row's position in the matrix, so the final
    scores are recomputed by summing from left to right, which makes identical vectors tie exactly.
    """
    vector_bytes = np.ascontiguousarray(vectors).view(np.uint8)
    duplicate_groups = (
        to_binary_array(
            vector_bytes.ravel(),
            vector_bytes.shape[1] * np.arange(len(vector_bytes) + 1),
        )
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Among duplicate vectors only the lowest ids can make the top k. Keep one extra, as one may be the query itself.
    eligible = _top_k_per_group(
        duplicate_groups, vec_ids, np.zeros(len(vec_ids)), k + 1
    )
    vec_ids = vec_ids[eligible]
    vectors = vectors[eligible]
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(vec_ids))
    kth_index = max(len(vec_ids) - k, 0)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        approx_scores = queries[batch] @ vectors.T
        approx_scores[query_ids[batch, None] == vec_ids] = -np.inf
        thresholds = np.maximum(
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index],
            -np.inf if min_scores is None else min_scores[batch],
        )
        query_rows, vector_rows = np.nonzero(
            approx_scores > (thresholds - tolerance[batch])[:, None]
        )
        query_rows, scores = query_rows + batch.start, np.zeros(len(query_rows))
        for query_column, vector_column in zip(queries.T, vectors.T):
            scores += query_column[query_rows] * vector_column[vector_rows]
        top_k = _top_k_per_group(query_rows, vec_ids[vector_rows], scores, k)
        hits.append((query_rows[top_k], eligible[vector_rows[top_k]], scores[top_k]))
    return tuple(map(np.concatenate, zip(*hits)))


def _top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` distinct ids, sorted by group, descending score and ascending id."""
    order = np.lexsort([ids, -scores, groups])
    order = order[run_start_mask(groups[order], ids[order])]
    return order[positions_in_runs(groups[order]) < k]
