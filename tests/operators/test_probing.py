"""Tests for probing index cells, checked against an exact kNN join within the same cells."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallgrove.operators.retrieval.approximate import InvertedFileIndex
from tallgrove.operators.retrieval.neighbours import knn_join
from tallgrove.operators.retrieval.probing import PackedCells
from tests.operators.test_neighbours import make_vectors_df, make_unit_vectors
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("block_rows", [17, 1_000])
def test_packed_cells_search_matches_knn_join_by_cell_with_ties(spark, block_rows):
    rng = np.random.default_rng(5)
    queries, items = (
        rng.integers(0, 3, (count, 3)).astype(float) for count in (40, 300)
    )
    items = make_vectors_df(spark, "item", items).select(
        "item", "embedding", F.expr("least(item % 9, 4) AS _cell")
    )
    queries = make_vectors_df(spark, "query", queries).withColumn(
        "_cells", F.expr("array(query % 7, (query + 3) % 7)")
    )
    expected_df = knn_join(
        queries.withColumn("_cell", F.explode("_cells")),
        items,
        ["query"],
        ["item"],
        3,
        ["_cell"],
    )
    assert_same_rows(
        PackedCells(items, ["item"], block_rows).search(queries, ["query"], 3),
        expected_df,
    )


def test_approximate_join_shuffles_once_and_does_not_explode_queries(spark):
    rng = np.random.default_rng(6)
    queries_df, items_df = (
        make_vectors_df(spark, key_col, make_unit_vectors(rng, 50, 4))
        for key_col in ("query", "item")
    )
    plan = get_physical_plan(
        InvertedFileIndex(items_df, ["item"]).search(queries_df, ["query"], 3)
    )
    assert plan.count("Exchange") == 1 and "explode" not in plan
