"""Tests for nearest-neighbour joins, checked against brute-force search."""

from statistics import fmean

import numpy as np
import pytest

from tallgrove.execution import create_local_dataframe
from tallgrove.operators.retrieval.approximate import InvertedFileIndex
from tallgrove.operators.retrieval.neighbours import (
    MAX_BLOCK_ROWS,
    _Tiling,
    knn_join,
    knn_self_join,
)
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples


def make_vectors_df(spark, key_col, vectors, groups=None):
    rows = zip(
        range(len(vectors)),
        groups or [0] * len(vectors),
        [list(vector) for vector in vectors],
    )
    return create_local_dataframe(
        spark, rows, f"{key_col} int, grp int, embedding array<double>"
    )


def ranked(query_id, query, candidates, k):
    distances = [
        (item_id, float(np.sum((query - item) ** 2))) for item_id, item in candidates
    ]
    top_k = sorted(distances, key=lambda pair: (round(pair[1], 9), pair[0]))[:k]
    return [(query_id, rank_no, *pair) for rank_no, pair in enumerate(top_k, start=1)]


def make_unit_vectors(rng, count, dimensions):
    vectors = rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("max_block_rows", [10_000, 25])
def test_knn_join_on_skewed_group_with_ties_is_independent_of_block_size(
    spark, max_block_rows
):
    rng = np.random.default_rng(1)
    queries, items = (
        rng.integers(0, 3, (count, 3)).astype(float) for count in (64, 203)
    )
    query_groups = [0] * 60 + [1, 1, 2, None]
    item_groups = [0] * 199 + [1, 1, 3, None]
    expected = []
    for query_id, (query, group) in enumerate(zip(queries, query_groups)):
        candidates = [
            (item_id, item)
            for item_id, item in enumerate(items)
            if group is not None and item_groups[item_id] == group
        ]
        expected += ranked(query_id, query, candidates, 4)

    input_dfs = make_vectors_df(spark, "query", queries, query_groups), make_vectors_df(
        spark, "item", items, item_groups
    )
    hits_df = knn_join(*input_dfs, ["query"], ["item"], 4, ["grp"], max_block_rows)
    assert "Cartesian" not in get_physical_plan(
        hits_df
    ) and "NestedLoop" not in get_physical_plan(hits_df)
    assert_same_rows(hits_df, expected)


def test_knn_self_join_handles_duplicates_large_offsets_and_outliers(spark):
    rng = np.random.default_rng(2)
    vectors = [
        *(1e7 + rng.normal(size=(60, 4)) / 10),
        *np.ones((30, 4)),
        np.full(4, 1e30),
        np.zeros(4),
    ]
    expected = [
        hit
        for query_id, vector in enumerate(vectors)
        for hit in ranked(
            query_id,
            vector,
            [pair for pair in enumerate(vectors) if pair[0] != query_id],
            3,
        )
    ]
    neighbours_df = knn_self_join(
        make_vectors_df(spark, "id", vectors), "id", 3, max_block_rows=40
    )
    assert "Cartesian" not in get_physical_plan(
        neighbours_df
    ) and "NestedLoop" not in get_physical_plan(neighbours_df)
    assert_same_rows(neighbours_df, expected)


def test_knn_self_join_on_distinct_vectors_avoids_join_and_is_exact_across_subtiles(
    spark,
):
    vectors = np.unique(
        np.random.default_rng(4).integers(0, 12, (15_000, 4)), axis=0
    ).astype(float)
    neighbours_df = knn_self_join(make_vectors_df(spark, "id", vectors), "id", 3)
    assert "Join" not in get_physical_plan(neighbours_df)
    expected = []
    for query_id in range(0, len(vectors), 20):
        distances = np.square(vectors - vectors[query_id]).sum(axis=1)
        nearest_ids = np.argsort(distances, kind="stable")[1:4].tolist()
        expected += [
            (query_id, rank_no, neighbour_id, distances[neighbour_id])
            for rank_no, neighbour_id in enumerate(nearest_ids, start=1)
        ]
    assert_same_rows(
        [row for row in to_sorted_tuples(neighbours_df) if row[0] % 20 == 0], expected
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_knn_self_join_returns_fewer_than_k_neighbours_for_small_inputs(spark, count):
    assert knn_self_join(
        make_vectors_df(spark, "id", np.eye(2)[:count]), "id", 3
    ).count() == count * (count - 1)


def test_approximate_join_meets_recall_target_on_unclustered_data(spark):
    rng = np.random.default_rng(3)
    input_dfs = [
        make_vectors_df(spark, key_col, make_unit_vectors(rng, count, 24))
        for key_col, count in (("query", 900), ("item", 3000))
    ]
    exact_pairs = {
        (query, item)
        for query, _, item, _ in to_sorted_tuples(
            knn_join(*input_dfs, ["query"], ["item"], 3)
        )
    }
    approximate_hits = to_sorted_tuples(
        InvertedFileIndex(input_dfs[1], ["item"]).search(input_dfs[0], ["query"], 3)
    )
    assert len(approximate_hits) == len(exact_pairs)
    assert (
        0.94
        <= fmean((query, item) in exact_pairs for query, _, item, _ in approximate_hits)
        < 1
    )


@pytest.mark.parametrize("count", [0, 2, 5, 30])
def test_approximate_join_returns_k_hits_or_all_items(spark, count):
    items = np.eye(3)[np.arange(count) % 2]
    queries = np.eye(3)[np.arange(600) % 3]
    hits_df = InvertedFileIndex(make_vectors_df(spark, "item", items), ["item"]).search(
        make_vectors_df(spark, "query", queries), ["query"], 4
    )
    assert hits_df.select("query", "item").distinct().count() == 600 * min(count, 4)


def test_tiling_keeps_tiles_small_for_few_queries_and_many_items(spark):
    queries_df, items_df = (
        spark.range(count).selectExpr("id", "array(double(id)) AS embedding")
        for count in (5, 100_000)
    )
    tiling = _Tiling(queries_df, items_df, [], MAX_BLOCK_ROWS)
    tile_sizes = [
        row["count"]
        for row in tiling.tiles(items_df, ["id"], "item", "query").count().collect()
    ]
    assert sum(tile_sizes) == 100_000 and max(tile_sizes) < 4_500
