"""Tests for maximal marginal relevance (MMR) search."""

import numpy as np
from pyspark.sql import functions as F

from tallgrove.operators.retrieval.index import ChunkIndex, SearchConfig
from tests.operators.test_neighbours import make_vectors_df, make_unit_vectors
from tests.support import assert_same_rows


def test_mmr_matches_reference_across_batches_and_fetches_text_only_for_selected_hits(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    question_vectors = make_unit_vectors(rng, 400, 5)
    chunk_vectors = make_unit_vectors(rng, 32, 5)
    corpus_ids, expected = [0] * 390 + [1] * 10, []
    for question_id, (vector, corpus_id) in enumerate(
        zip(question_vectors, corpus_ids)
    ):
        similarities = chunk_vectors @ vector
        top_hit, *candidates = sorted(
            range(30, 32) if corpus_id else range(30),
            key=similarities.item,
            reverse=True,
        )[:20]
        selected = [top_hit]
        while candidates and len(selected) < 3:
            selected.append(
                candidates.pop(
                    np.argmax(
                        similarities[candidates]
                        - (chunk_vectors[candidates] @ chunk_vectors[selected].T).max(
                            axis=1
                        )
                    )
                )
            )
        expected += [
            (question_id, rank_no, str(chunk_id))
            for rank_no, chunk_id in enumerate(selected, start=1)
        ]

    chunk_columns = {
        "page_no": F.lit(0),
        "chunk_no": F.lit(0),
        "chunk_text": F.col("paper_id").cast("string"),
    }
    chunks_df = make_vectors_df(
        spark, "paper_id", chunk_vectors, [0] * 30 + [1] * 2
    ).withColumnRenamed("grp", "corpus_id")
    questions_df = make_vectors_df(
        spark, "question_id", question_vectors, corpus_ids
    ).withColumnRenamed("grp", "corpus_id")
    fetched_counts = []
    original_with_columns = ChunkIndex._with_columns
    monkeypatch.setattr(
        ChunkIndex,
        "_with_columns",
        lambda *args: fetched_counts.append(args[1].count())
        or original_with_columns(*args),
    )
    hits_df = ChunkIndex(chunks_df.withColumns(chunk_columns), None).search(
        questions_df, SearchConfig(3, "mmr"), ["chunk_text"]
    )
    assert_same_rows(hits_df["question_id", "rank_no", "chunk_text"], expected)
    assert fetched_counts == [len(expected)]
