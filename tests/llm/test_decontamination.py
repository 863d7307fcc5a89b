"""Tests for benchmark decontamination against SQL and brute-force references."""

import random

import pytest

from tallgrove.llm.decontamination import (
    DecontaminationConfig,
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tallgrove.llm.jobs import benchmark_decontamination
from tallgrove.llm.sql import BENCHMARK_HITS
from tests.llm.support import (
    assert_agrees_with_sql,
    assert_filters_without_shuffle,
    collect_by_key,
    make_df_with_conflicting_columns,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows, get_physical_plan

BENCHMARK_ITEM = generate_text("item", 20)
BENCHMARK_SCHEMA = "item_id long, text string"


def test_job_matches_sql(spark, small_tables):
    result = benchmark_decontamination(spark, small_tables)
    assert_agrees_with_sql(result, small_tables, BENCHMARK_HITS)
    assert result.filter("contaminated").count() > 0


def test_job_matches_sql_on_overlapping_short_and_repetitive_items(spark, tmp_path):
    rng = random.Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [
        None,
        "",
        "...",
        "a " * 40,
        "é é É",
        *(random_text(size) for size in (1, 5, 12, 13, 14, 30, 30)),
    ]
    texts = [
        None,
        "",
        "a " * 3000,
        *items,
        *(random_text(rng.randint(1, 200)) for _ in range(60)),
    ]
    tables = write_tables(
        tmp_path,
        documents={"doc_id": range(len(texts)), "text": texts},
        benchmark={
            "item_id": [*range(len(items)), 10, 100],
            "text": [*items, items[10], items[10]],
        },
    )
    assert_agrees_with_sql(
        benchmark_decontamination(spark, tables), tables, BENCHMARK_HITS
    )


def test_reports_match_offsets_independent_of_shard_and_block_sizes(spark):
    rows = [
        (1, f"{generate_text(1, 100_000)} {BENCHMARK_ITEM.upper()}"),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, generate_text(3, 50)),
        (4, None),
    ]
    documents = make_df_with_conflicting_columns(spark, rows)
    benchmark = make_df_with_conflicting_columns(
        spark, [(7, BENCHMARK_ITEM), (8, BENCHMARK_ITEM), (9, None)], BENCHMARK_SCHEMA
    )
    results = collect_by_key(find_contamination(documents, benchmark))
    assert results == collect_by_key(
        find_contamination(documents, benchmark, DecontaminationConfig(13, 5, 100, 120))
    )
    assert results[1]["matches"] == [
        {"first_word": 100_000, "n_words": 20, "item_id": item_id} for item_id in "78"
    ]
    assert [
        (results[doc_id]["n_hit"], results[doc_id]["contaminated"])
        for doc_id in (1, 2, 3, 4)
    ] == [
        (20, False),
        (20, True),
        (0, False),
        (0, False),
    ]


def test_removal_starts_at_five_percent_overlap_and_preserves_columns(spark):
    documents = make_df_with_conflicting_columns(
        spark,
        [
            (1, f"{generate_text(1, 380)} {BENCHMARK_ITEM}"),
            (2, f"{generate_text(2, 381)} {BENCHMARK_ITEM}"),
            (None, "no id"),
        ],
    )
    filtered_df = remove_contaminated(
        documents,
        make_df_with_conflicting_columns(
            spark, [(None, BENCHMARK_ITEM)], BENCHMARK_SCHEMA
        ),
    )
    assert filtered_df.columns == documents.columns and set(
        collect_by_key(filtered_df)
    ) == {2, None}


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_documents_with_duplicate_or_null_ids_are_evaluated_independently(
    spark, block_bytes
):
    items = [generate_text(seed, 20, "bb") for seed in range(4)]
    config = DecontaminationConfig(benchmark_block_bytes=block_bytes)
    clean_rows = [
        (None, generate_text(1, 500)),
        (1, generate_text(2, 500)),
        (2, None),
        (3, f"{generate_text(3, 1_000)} {items[0]}"),
    ]
    # The last document reaches the 5% threshold only if all four items count, whichever blocks they are in.
    contaminated_rows = [
        (None, items[0]),
        (1, items[1]),
        (1, items[1]),
        (4, " ".join([generate_text(4, 1_500), *items])),
    ]
    documents = make_df_with_conflicting_columns(
        spark, clean_rows + contaminated_rows, "doc_id int, text string"
    )
    benchmark = make_df_with_conflicting_columns(
        spark, [(7, item) for item in items], BENCHMARK_SCHEMA
    )

    results = find_contamination(documents, benchmark, config).collect()
    assert len(results) == len({*clean_rows, *contaminated_rows})
    assert {(row.doc_id, row.n_hit) for row in results if row.contaminated} == {
        (None, 20),
        (1, 20),
        (4, 80),
    }
    filtered_df = remove_contaminated(documents, benchmark, config)
    assert filtered_df.dtypes == documents.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_multi_block_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    items = [(key, generate_text(key, 20, "bb")) for key in range(6)]
    documents = make_df_with_conflicting_columns(
        spark, [*items, (6, generate_text(6, 50))]
    )
    benchmark = make_df_with_conflicting_columns(spark, items, BENCHMARK_SCHEMA)
    config = DecontaminationConfig(benchmark_block_bytes=400)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(benchmark), "toArrow", lambda *_: pytest.fail("a block was fetched")
        )
        patch.setattr(
            spark.sparkContext,
            "broadcast",
            lambda *_: pytest.fail("a block was broadcast"),
        )
        contamination_df, longest_df = (
            search(documents, benchmark, config)
            for search in (find_contamination, longest_matches)
        )
    assert "Broadcast" not in get_physical_plan(contamination_df)
    assert_same_rows(
        contamination_df.select("doc_id", "n_hit"),
        [(key, 20 * (key < 6)) for key in range(7)],
    )
    assert_same_rows(longest_df, [(str(key), 20, 0, key, 0) for key in range(6)])


def test_removal_does_not_shuffle(spark):
    benchmark = make_df_with_conflicting_columns(
        spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA
    )
    assert_filters_without_shuffle(
        spark, lambda documents: remove_contaminated(documents, benchmark)
    )


def test_finds_longest_match_per_item_with_no_minimum_length(spark):
    documents = make_df_with_conflicting_columns(
        spark, [(1, "x b c x"), (2, "y y b c d y"), (3, "e"), (4, "f")]
    )
    benchmark = make_df_with_conflicting_columns(
        spark, [(1, "a b c d e f"), (2, "unseen"), (3, None)], BENCHMARK_SCHEMA
    )
    assert [tuple(row) for row in longest_matches(documents, benchmark).collect()] == [
        ("1", 3, 1, 2, 2)
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_df_with_conflicting_columns(spark, []),
            make_df_with_conflicting_columns(
                spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA
            ),
        ).count()
        == 0
    )
    assert (
        remove_contaminated(
            make_df_with_conflicting_columns(spark, [(1, BENCHMARK_ITEM)]),
            make_df_with_conflicting_columns(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
