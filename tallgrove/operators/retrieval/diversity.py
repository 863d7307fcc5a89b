"""Maximal marginal relevance (MMR) reranking for relevant yet diverse hits (Carbonell and Goldstein, 1998)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import broadcast_if_small
from tallgrove.functions.numbers import TIE_SCALE
from tallgrove.operators.vectors import to_matrix
from tallgrove.workspace import checkpoint

_QUERIES_PER_BATCH = 128


def assign_query_batches(
    queries: DataFrame, query_key: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Assign a ``_batch`` to each key of the materialized queries. Small groups share a batch; large ones are salted."""
    group_sizes = checkpoint(queries.groupBy(*group_cols).count())
    num_batches = (
        group_sizes.agg(F.sum("count")).first()[0] or 0
    ) // _QUERIES_PER_BATCH + 1
    salt = F.pmod(F.xxhash64(*query_key), F.ceil(F.col("count") / _QUERIES_PER_BATCH))
    with_sizes = queries.join(broadcast_if_small(group_sizes), list(group_cols))
    return with_sizes.groupBy(*query_key).agg(
        F.min(F.pmod(F.xxhash64(*group_cols, salt), F.lit(num_batches))).alias("_batch")
    )


def rerank_mmr(
    candidates: DataFrame,
    items: DataFrame,
    query_key: Sequence[str],
    item_key: Sequence[str],
    k: int,
    relevance_weight: float = 0.5,
) -> DataFrame:
    """Select ``k`` hits from each query's small candidate set, and reassign ``rank_no`` in selection order.

    Candidates must have ``rank_no`` and their ``cosine`` similarity to the query, and items a unit ``embedding``.
    The nearest candidate is selected first. Each later selection trades off similarity to the query against
    maximum similarity to the hits already selected; ties go to the nearer candidate.

    Candidates must also have their query's ``_batch`` from :func:`assign_query_batches`. Each vector is shuffled
    once per batch, regardless of how many queries in the batch share that candidate.
    """

    def select_mmr(vectors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the selected candidate indices, vectorized over queries. Padding slots have a cosine of -inf."""
        query_indices = np.arange(len(cosines))
        selected = np.zeros((len(cosines), min(k, cosines.shape[1])), np.int32)
        is_available = np.isfinite(cosines)
        max_similarity = np.full(cosines.shape, -1.0)
        for step in range(1, selected.shape[1]):
            is_available[query_indices, selected[:, step - 1]] = False
            max_similarity = np.maximum(
                max_similarity,
                np.einsum(
                    "qcd,qd->qc", vectors, vectors[query_indices, selected[:, step - 1]]
                ),
            )
            scores = (
                relevance_weight * np.where(is_available, cosines, 0)
                - (1 - relevance_weight) * max_similarity
            )
            selected[:, step] = np.where(
                is_available, np.rint(scores * TIE_SCALE), -np.inf
            ).argmax(axis=1)
        return selected

    def rerank_batch(hits: pa.Table, vectors: pa.Table) -> pa.Table:
        vector_lookup = vectors.select(item_key).append_column(
            "_vector_no", pa.array(np.arange(len(vectors)))
        )
        hits = hits.join(
            vector_lookup, list(item_key), join_type="inner", use_threads=False
        )
        hits = hits.sort_by([(name, "ascending") for name in (*query_key, "rank_no")])
        sizes = hits.group_by(query_key, use_threads=False).aggregate(
            [([], "count_all")]
        )
        counts = sizes.sort_by([(name, "ascending") for name in query_key])[
            "count_all"
        ].to_numpy()
        has_candidate = np.arange(counts.max()) < counts[:, None]
        matrix = to_matrix(vectors["embedding"])
        padded = np.zeros((*has_candidate.shape, matrix.shape[1]))
        cosines = np.full(has_candidate.shape, -np.inf)
        padded[has_candidate], cosines[has_candidate] = (
            matrix[hits["_vector_no"].to_numpy()],
            hits["cosine"].to_numpy(),
        )
        row_indices = (
            select_mmr(padded, cosines) + (np.cumsum(counts) - counts)[:, None]
        )
        selected_hits = hits.take(row_indices[has_candidate[:, :k]]).drop_columns(
            "rank_no"
        )
        ranks = pa.array(np.nonzero(has_candidate[:, :k])[1] + 1, pa.int32())
        return selected_hits.append_column("rank_no", ranks).select(schema.names)

    candidates, schema = (
        checkpoint(candidates),
        candidates.drop("_batch").schema.toNullable(),
    )
    # Alias the column to give it a new expression ID, so the two sides of the cogroup are not ambiguous.
    batch_item_keys = checkpoint(
        candidates.select(F.col("_batch").alias("_batch"), *item_key).distinct()
    )
    vectors = items.select(*item_key, "embedding").join(
        broadcast_if_small(batch_item_keys), list(item_key)
    )
    vectors = vectors.select("_batch", *item_key, "embedding").groupBy("_batch")
    batches = candidates.select("_batch", *schema.names).groupBy("_batch")
    return batches.cogroup(vectors).applyInArrow(rerank_batch, schema)
