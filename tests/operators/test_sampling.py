"""Tests for seeded splits, folds, sampling and row ordering."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    get_latest_per_key,
    with_running_count,
)
from tallgrove.operators.sampling import (
    allocate_test_quotas,
    assign_stratified_folds,
    stratified_split,
    with_random_position,
)
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(1500).withColumn("label", (F.col("id") < 418).cast("int"))


@given(
    st.lists(st.integers(1, 10**12), min_size=1, max_size=6),
    st.fractions(0, 1, max_denominator=100),
)
def test_quotas_sum_to_test_count_and_are_proportional_within_one_row(
    class_sizes, test_size
):
    quotas = allocate_test_quotas(dict(enumerate(class_sizes)), test_size)
    expected_total = math.ceil(sum(class_sizes) * test_size)
    assert sum(quotas.values()) == expected_total
    assert all(
        abs(quotas[label] - Fraction(size * expected_total, sum(class_sizes))) < 1
        for label, size in enumerate(class_sizes)
    )


def test_quotas_use_largest_remainder_and_break_ties_by_lowest_label():
    assert allocate_test_quotas({0: 1082, 1: 418}, 0.2) == {0: 216, 1: 84}
    assert allocate_test_quotas({1: 2, 0: 2}, 0.2) == {0: 1, 1: 0}


def test_stratified_split_is_exact_shuffle_free_and_independent_of_partitioning(rows):
    split_df = stratified_split(rows, ["id"], "label", 0.2, seed=42)
    assert Counter(
        row.label for row in split_df.filter("split_name = 'test'").collect()
    ) == {0: 216, 1: 84}
    assert "Exchange" not in get_physical_plan(split_df)
    assert_same_rows(
        stratified_split(
            rows.orderBy(F.desc("id")).repartition(3), ["id"], "label", 0.2, 42
        ),
        split_df,
    )
    assert to_sorted_tuples(
        stratified_split(rows, ["id"], "label", 0.2, seed=43)
    ) != to_sorted_tuples(split_df)


def test_multi_pass_split_matches_single_pass_split(spark):
    large_df = spark.range(60_000).selectExpr(
        "string(id div 7) AS file", "int(id % 7) AS line", "chr(97 + id % 3) AS label"
    )
    single_pass_df, multi_pass_df = (
        stratified_split(large_df, ["file", "line"], "label", 1 / 3, 1, limit)
        for limit in (10**6, 1)
    )
    assert multi_pass_df.filter("split_name = 'test'").count() == 20_000
    assert multi_pass_df.exceptAll(single_pass_df).isEmpty()


def test_stratified_split_handles_empty_and_single_row_input_and_rejects_null_labels(
    rows,
):
    assert stratified_split(rows.limit(0), ["id"], "label", 0.2, 1).isEmpty()
    assert_same_rows(
        stratified_split(rows.filter("id = 0"), ["id"], "label", 0.2, 1),
        [(0, 1, "test")],
    )
    with pytest.raises(ValueError, match="without a label"):
        stratified_split(
            rows.withColumn("label", F.nullif("label", F.lit(1))),
            ["id"],
            "label",
            0.2,
            1,
        )


def test_folds_are_balanced_and_independent_of_partitioning(spark, rows):
    folds = to_sorted_tuples(assign_stratified_folds(rows, ["id"], "label", 3, seed=42))
    assert sorted(Counter(row[1:] for row in folds).values()) == [
        139,
        139,
        140,
        360,
        361,
        361,
    ]

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "100")
    copy_df = create_local_dataframe(
        other_session, to_sorted_tuples(rows), "id bigint, label int"
    )
    assert_same_rows(
        assign_stratified_folds(copy_df, ["id"], "label", 3, seed=42), folds
    )


def test_random_positions_are_independent_permutations_per_group(rows):
    replicated_df = rows.withColumn("copy", F.explode(F.lit([0, 1])))
    positioned_rows = (
        with_random_position(replicated_df, ["id"], ["copy"], seed=5)
        .orderBy("id")
        .collect()
    )
    first, second = (
        [row.position for row in positioned_rows if row.copy == copy] for copy in (0, 1)
    )
    assert sorted(first) == sorted(second) == list(range(1500))
    assert sum(left == right for left, right in zip(first, second)) < 10


def test_running_count_splits_skewed_group_across_blocks(spark):
    # Disable AQE partition coalescing, which would merge the blocks of such a small table.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(8_000).selectExpr(
        "if(id < 7000, 0, id) AS group", "-id AS time", "2 AS weight"
    )
    blocked_df = assign_range_blocks(skewed_df, ["group", "time"])
    counts_df = with_running_count(blocked_df, ["group"], ["time"], "weight").select(
        "time", "position", "group_size"
    )
    assert_same_rows(
        counts_df,
        [
            (-i, 2 * (6999 - i), 14_000) if i < 7000 else (-i, 0, 2)
            for i in range(8_000)
        ],
    )
    assert blocked_df.filter("group = 0").select(BLOCK_COLUMN).distinct().count() > 4


def test_get_latest_per_key_partially_deduplicates_before_shuffle(rows):
    latest_df = get_latest_per_key(rows, ["label"], ["id"])
    assert_same_rows(latest_df, [(417, 1), (1499, 0)])
    assert "Partial" in get_physical_plan(latest_df)
