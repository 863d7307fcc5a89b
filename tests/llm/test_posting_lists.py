"""Test posting list search against brute force."""

import numpy as np
import pytest

from tallgrove.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from tallgrove.llm.jobs import nearest_neighbours
from tallgrove.llm.posting_lists import (
    IndexConfig,
    ProbeConfig,
    build_posting_index,
    calibrate_probe_ratio,
    search_posting_index,
)
from tests.llm.support import make_df_with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, load_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_df, vectors: dict, query_ids, k: int) -> float:
    """Validate the ranks, ordering and scores of each query's hits, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    hits_by_query = (
        result_df.toArrow()
        .to_pandas()
        .sort_values(["query_id", "rank"])
        .groupby("query_id")
    )
    true_positives = 0
    assert sorted(hits_by_query.groups) == sorted(query_ids)
    for query_id, hits in hits_by_query:
        scores = dict(
            zip(ids, np.cumsum(matrix * np.array(vectors[query_id]), axis=1)[:, -1])
        )
        ranked_ids = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        assert hits["rank"].tolist() == list(range(1, k + 1))
        assert hits.score.tolist() == [scores[vec_id] for vec_id in hits.vec_id]
        assert hits.vec_id.tolist() == sorted(set(hits.vec_id), key=ranked_ids.index)
        true_positives += len(set(hits.vec_id) & set(ranked_ids[:k]))
    return true_positives / (k * len(query_ids))


def clustered(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(60, 16))[rng.integers(60, size=n_vectors)] + rng.normal(
        0, 0.3, (n_vectors, 16)
    )


def test_job_meets_recall_target(spark, small_tables):
    vectors = {
        row["vec_id"]: row["embedding"] for row in load_rows(small_tables, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            nearest_neighbours(spark, small_tables), vectors, query_ids, 20
        )
        >= 0.9
    )


@pytest.mark.parametrize("kind", ["uniform", "clustered with a flood"])
def test_recall_generalizes_beyond_calibration_queries(spark, kind):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(4_000, 32)) if kind == "uniform" else clustered(4_000)
    matrix *= rng.uniform(0.5, 2, (4_000, 1))
    if "flood" in kind:
        matrix[::3] = 2 * matrix[0]
    vectors_df = make_df_with_conflicting_columns(
        spark, enumerate(matrix.tolist()), VECTOR_SCHEMA
    )
    index = build_posting_index(
        vectors_df, IndexConfig(list_size=32, segment_postings=1_000)
    )
    result_df = search_posting_index(
        index,
        vectors_df.where("vec_id % 10 = 0"),
        10,
        ProbeConfig(0.97, 100, block_queries=100),
    )

    assert (
        validate_and_compute_recall(
            result_df, dict(enumerate(matrix)), range(0, 4_000, 10), 10
        )
        >= 0.9
    )
    postings = index.postings().select("segment", "vec_id").toArrow().to_pandas()
    assert postings.vec_id.nunique() == 4_000 < len(postings) <= 4 * 4_000
    assert postings.segment.value_counts().max() < 1_200


def test_lists_are_balanced_and_few_are_probed_on_clustered_data(spark):
    matrix = clustered(6_000)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = build_posting_index(
        make_df_with_conflicting_columns(
            spark, enumerate(matrix.tolist()), VECTOR_SCHEMA
        ),
        IndexConfig(list_size=50),
    )
    probe_ratio = calibrate_probe_ratio(index, index.vectors.drop("lists"), 10)
    query_indices, _, distances = index.graph.search(
        np.pad(matrix[:100], [(0, 0), (0, 1)]).astype(np.float32), probe_ratio
    )
    n_probed = (
        distances
        <= probe_ratio
        * np.minimum.reduceat(distances, np.searchsorted(query_indices, range(100)))[
            query_indices
        ]
    ).sum()
    list_sizes = np.diff(index.list_bounds)
    assert (
        n_probed / 100 < 0.1 * len(list_sizes)
        and list_sizes.max() < 5 * list_sizes.mean()
    )


def test_results_are_independent_of_query_block_size(spark):
    vectors_df = make_df_with_conflicting_columns(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(2_500, 24)).tolist()),
        VECTOR_SCHEMA,
    )
    index = build_posting_index(vectors_df, IndexConfig(list_size=1_000))
    assert_same_rows(
        *(
            search_posting_index(index, vectors_df, 3, ProbeConfig(block_queries=size))
            for size in (500, 5_000)
        )
    )


def test_graph_search_finds_nearest_centroid():
    points = clustered(5_000).astype(np.float32)
    graph = CentroidGraph.build(
        fit_balanced_centroids(points, 500, np.random.default_rng(0))
    )
    query_indices, centroid_ids, _ = graph.search(points[:500], 1.0)
    nearest_ids = squared_distances(points[:500], graph.centroids).argmin(axis=1)
    assert (
        centroid_ids[np.searchsorted(query_indices, range(500))] == nearest_ids
    ).mean() > 0.97


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (8, [2.0, 5.0]),
        (8, [2.0, 5.0]),
        (7, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = make_df_with_conflicting_columns(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 20), (None, [9.0, 9.0])],
        VECTOR_SCHEMA,
    )
    result_df = search_posting_index(
        build_posting_index(vectors_df),
        vectors_df.where("vec_id = 0 OR vec_id >= 20"),
        20,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 8, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 7, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_df_with_conflicting_columns(spark, rows, VECTOR_SCHEMA)
    result_df = search_posting_index(build_posting_index(vectors_df), vectors_df, 3)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.count() == 0
