"""Test near-duplicate grouping against SQL and brute force, including groups much larger than a chunk."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.llm.components import connected_components
from tallgrove.llm.frames import skew_join
from tallgrove.llm.jobs import near_duplicates
from tallgrove.llm.linking import link_within_groups
from tallgrove.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallgrove.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    assert_agrees_with_sql,
    collect_by_key,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support import assert_same_rows


def least_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_job_matches_reference_sql(spark, small_tables):
    assert_agrees_with_sql(
        near_duplicates(spark, small_tables), small_tables, NEAR_DUPLICATE_GROUPS
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shift", [0, 20, 90, 180])
def test_corrected_jaccard_estimate_is_unbiased_with_expected_variance(bits, shift):
    config = MinHashConfig(shingle_words=1, bits=bits)
    text_batches = (
        [
            make_numbered_words(start + offset, start + offset + 180)
            for start in range(0, 200_000, 500)
        ]
        for offset in (0, shift)
    )
    estimates = config.estimate(
        *(
            config.unpack(config.sketch(pa.array(texts))["signature"])
            for texts in text_batches
        )
    )
    similarity = (180 - shift) / (180 + shift)
    collision_prob = 2.0**-bits
    match_prob = similarity + (1 - similarity) * collision_prob
    assert estimates.mean() == pytest.approx(similarity, abs=0.012)
    assert estimates.std() == pytest.approx(
        np.sqrt(match_prob * (1 - match_prob) / 192) / (1 - collision_prob), rel=0.15
    )


def test_large_chained_and_borderline_groups_match_brute_force(spark):
    rng = random.Random(3)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.random()}"
        return " ".join(words)

    texts = [generate_text("copy", 40)] * 100
    texts += [replace_random_words(generate_text("flood", 200), 1) for _ in range(150)]
    texts += [
        replace_random_words(generate_text("borderline", 120), rng.choice([1, 2, 2, 3]))
        for _ in range(120)
    ]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 400, 8)]
    rng.shuffle(texts)
    shingles = [
        set(zip(*(text.split()[shift:] for shift in range(5)))) for text in texts
    ]
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]

    rows_by_id = collect_by_key(
        find_near_duplicates(
            make_df_with_conflicting_columns(spark, enumerate(texts)),
            MinHashConfig(chunk_rows=24),
        )
    )
    assert {
        doc_id: row["component_id"] for doc_id, row in rows_by_id.items()
    } == least_reachable(range(len(texts)), edges)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text("long", 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        long_text,
        f"{long_text} and more",
    ]
    texts += [
        make_numbered_words(0, 102),
        make_numbered_words(0, 87),
        make_numbered_words(500, 602),
        make_numbered_words(500, 586),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "two words")]
    result = find_near_duplicates(
        make_df_with_conflicting_columns(spark, rows), MinHashConfig(3, 85)
    ).collect()
    assert len(result) == len(rows)
    assert {(row.doc_id, row.component_id) for row in result if not row.kept} == {
        (5, 4),
        (10, 9),
        (12, 11),
    }
    shingle_counts = {row.doc_id: row.n_shingles for row in result}
    assert [shingle_counts[doc_id] for doc_id in (0, 2, 3, 4, 6, 11, 12)] == [
        0,
        0,
        0,
        1,
        1,
        100,
        85,
    ]


def test_keeps_one_document_per_group_with_all_columns(spark):
    documents_df = make_df_with_conflicting_columns(
        spark,
        [
            (3, generate_text(1, 100)),
            (2, f"{generate_text(1, 100)} more"),
            (1, generate_text(2, 100)),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns and set(
        collect_by_key(deduplicated_df)
    ) == {1, 2}


def test_deduplicates_identical_rows(spark):
    first = (1, generate_text(1, 100))
    second = (2, generate_text(2, 100))
    expected = [
        first,
        second,
        (2, generate_text(3, 100)),
        (4, None),
        (None, "no id"),
        (None, "nor this"),
    ]
    documents_df = make_df_with_conflicting_columns(
        spark, [*expected, *[first] * 50, (4, None), *[(3, first[1])] * 2]
    )
    deduplicated_df = drop_near_duplicates(
        documents_df.select(*documents_df.columns[::-1])
    )
    assert deduplicated_df.columns == documents_df.columns[::-1]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(make_df_with_conflicting_columns(spark, [])).count() == 0
    )


def test_large_group_has_linear_edge_count_and_still_links_outliers(spark):
    values = {
        **dict.fromkeys(range(10, 3_000), 0),
        0: 50,
        1: 70,
        2: 71,
        5_000: 51,
        5_001: 1,
        5_002: 2,
    }
    members_df = create_local_dataframe(
        spark, [(7, node, 1) for node in values], "group long, id long, weight long"
    )

    def make_similarity_predicate(batch):
        column = batch["value"].to_numpy()
        return lambda left, right: abs(column[left] - column[right]) <= 1

    edges = link_within_groups(
        members_df,
        create_local_dataframe(spark, values.items(), "id long, value long"),
        make_similarity_predicate,
        100,
    )
    edges = edges.collect()
    assert len(edges) < 3 * len(values)
    assert least_reachable(values, edges) == {
        **dict.fromkeys(values, 10),
        0: 0,
        5_000: 0,
        1: 1,
        2: 1,
    }


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((2_000, leaf) for leaf in range(1_000, 1_500))]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "id long, root long"
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("rows_per_salt", [100, 100_000])
def test_skew_join_matches_plain_join_and_salts_hot_key(spark, rows_per_salt):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = session.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew_join(
        skewed_df,
        lookup_df,
        "key",
        "left",
        max_broadcast_keys=10,
        rows_per_salt=rows_per_salt,
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    max_partition_rows = max(
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert (max_partition_rows < 2_000) == (rows_per_salt == 100)
