"""Tests for importance weights, Gumbel top-k sampling, and quality filtering of unlabelled documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallgrove.llm.frames import read_corpus_table
from tallgrove.llm.importance_resampling import (
    fit_log_ratios,
    gumbel_top_k,
    importance_weights,
    filter_resampled,
    resample_by_quality,
)
from tests.llm.support import (
    assert_filters_without_shuffle,
    collect_by_key,
    make_df_with_conflicting_columns,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, small_tables):
    documents, labels = (
        read_corpus_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 3 > 0")
    held_out_labels = labels.where("doc_id % 3 = 0")
    resampled_df = resample_by_quality(documents, train_labels).join(
        held_out_labels, "doc_id"
    )
    retention_rate = dict(
        resampled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.35


def test_drops_low_quality_text_and_keeps_unlabelled_prose(spark):
    # Synthetic low-quality documents.
    low_quality_texts = [
        generate_text(-1, 200).upper().replace(" ", "!! "),
        generate_text(-2, 200).replace(" ", " | "),
        "kalo " * 200,
    ]
    documents = make_df_with_conflicting_columns(
        spark,
        enumerate(
            [*(generate_text(seed, 200) for seed in range(60)), *low_quality_texts]
        ),
    )
    filtered_df = filter_resampled(
        documents,
        make_df_with_conflicting_columns(
            spark, [(doc_id, 1) for doc_id in range(30)], LABEL_SCHEMA
        ),
        k=60,
    )
    assert filtered_df.columns == documents.columns and set(
        collect_by_key(filtered_df)
    ) == set(range(60))


@pytest.mark.parametrize("k", [0, 17, 99])
def test_filter_keeps_exactly_the_sampled_rows(spark, k):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(40)),
        (40, None),
        (None, "kalo " * 200),
    ]
    documents = make_df_with_conflicting_columns(spark, rows, "doc_id int, text string")
    labels = make_df_with_conflicting_columns(
        spark, [(doc_id, 1) for doc_id in range(0, 40, 2)], LABEL_SCHEMA
    )
    sampled_ids = set(
        collect_by_key(resample_by_quality(documents, labels, k).where("kept"))
    )
    assert (
        set(collect_by_key(filter_resampled(documents.repartition(5), labels, k)))
        == sampled_ids
    )
    assert len(sampled_ids) == min(k, len(rows)) and (None in sampled_ids) == (
        k > len(rows)
    )


def test_filter_does_not_shuffle(spark):
    labels = make_df_with_conflicting_columns(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    assert_filters_without_shuffle(
        spark, lambda documents: filter_resampled(documents, labels, k=50)
    )


def test_log_weight_sums_unigram_and_bigram_ratios_over_all_tokens(spark):
    rows = [(1, "One, two... three"), (2, None), (3, ""), (4, "word " * 300_000)]
    weights = collect_by_key(
        importance_weights(
            make_df_with_conflicting_columns(spark, rows), np.full(16, 0.5)
        )
    )
    assert [
        (weights[doc_id]["n_tokens"], weights[doc_id]["log_weight"])
        for doc_id in (1, 2, 3, 4)
    ] == [
        (5, 5.0),
        (0, 0.0),
        (0, 0.0),
        (300_000, 300_000.0),
    ]


def test_log_ratios_are_zero_without_target_text(spark):
    log_ratios = fit_log_ratios(
        make_df_with_conflicting_columns(spark, [(1, generate_text(1, 50))]),
        make_df_with_conflicting_columns(spark, [], LABEL_SCHEMA),
    )
    assert np.abs(log_ratios).max() < 1e-9


def test_gumbel_top_k_samples_exactly_k_rows_proportionally_to_weights(spark):
    weights = spark.range(40_000).selectExpr(
        "id AS doc_id", "id % 2 * ln(3) AS log_weight"
    )
    ranked = gumbel_top_k(weights, 1_000).toArrow().to_pandas()
    sampled = ranked[ranked.kept]
    assert sorted(ranked.draw_no) == list(range(1, 40_001)) and len(sampled) == 1_000
    assert (sampled.doc_id % 2).mean() == pytest.approx(0.75, abs=0.05)
    assert set(
        collect_by_key(gumbel_top_k(weights.repartition(5), 1_000).where("kept"))
    ) == set(sampled.doc_id)


def test_keeps_all_rows_including_duplicates_and_nulls_without_usable_labels(spark):
    documents = make_df_with_conflicting_columns(
        spark, [(1, "same"), (1, "same"), (2, None), (None, "no id")]
    )
    results = resample_by_quality(
        documents,
        make_df_with_conflicting_columns(
            spark, [(1, None), (None, 1), (99, 0)], LABEL_SCHEMA
        ),
    ).collect()
    assert sorted(row.draw_no for row in results if row.kept) == [1, 2, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert (
        resample_by_quality(
            make_df_with_conflicting_columns(spark, []),
            make_df_with_conflicting_columns(spark, [(1, 1)], LABEL_SCHEMA),
        ).count()
        == 0
    )
