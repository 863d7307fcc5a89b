"""Embedding models that convert a text column into a column of unit vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import (
    collect_if_small,
    with_pushdown_barrier,
    limit_arrow_batch_size,
)
from tallgrove.functions.text import tokenize
from tallgrove.operators.vectors import to_matrix, to_unit_vectors
from tallgrove.workspace import checkpoint

# Limit on vocabulary size times dimensions: 160 MB of doubles.
MAX_BROADCAST_VALUES = 20_000_000

_MAX_COMMON_WORDS = 10_000
_VALUES_PER_BATCH = 1 << 18


class Embedder(Protocol):
    """The embedding model interface required by the retrieval operators."""

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``embedding``: an L2-normalized array of doubles, or null if the text has no vector."""


class WordVectors:
    """Embeds text as the normalized sum of its token vectors, using a table of ``token`` and ``embedding``.

    A table with up to ``max_broadcast_values`` values is broadcast, so embedding requires no shuffle.
    For a larger table, only the most frequent words are broadcast and the rest use a shuffle join.
    Both strategies also add ``token_count`` and ``known_count``.
    """

    def __init__(
        self, table: DataFrame, max_broadcast_values: int = MAX_BROADCAST_VALUES
    ):
        self._table = table.select("token", "embedding")
        first_row = self._table.first()
        if first_row is None:
            raise ValueError("the table of word vectors is empty")
        self._dimensions = len(first_row.embedding)
        self._common_words = min(
            max_broadcast_values // self._dimensions, _MAX_COMMON_WORDS
        )
        self._shared = None
        words = collect_if_small(self._table, max_broadcast_values // self._dimensions)
        if words is not None:
            vocabulary = words["token"].combine_chunks(), to_matrix(words["embedding"])
            self._shared = table.sparkSession.sparkContext.broadcast(vocabulary)

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``token_count``, ``known_count`` and ``embedding``."""
        embedded = (
            self._embed_by_lookup(df, text_col)
            if self._shared
            else self._embed_by_join(df, text_col)
        )
        return embedded.select(*df.columns, "token_count", "known_count", "embedding")

    def _embed_by_lookup(self, df: DataFrame, text_col: str) -> DataFrame:
        broadcast_vocabulary = self._shared

        @F.arrow_udf("token_count int, known_count int, embedding array<double>")
        def embed_tokens(token_lists: pa.Array) -> pa.Array:
            vocabulary, matrix = broadcast_vocabulary.value
            word_indices = (
                pc.index_in(pc.list_flatten(token_lists), vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            counts = pc.list_value_length(token_lists).to_numpy()
            text_indices = np.repeat(np.arange(len(counts)), counts)[word_indices >= 0]
            sums = _sum_word_vectors(
                matrix, word_indices[word_indices >= 0], text_indices, len(counts)
            )
            columns = [
                counts,
                np.bincount(text_indices, minlength=len(counts)).astype(np.int32),
                to_unit_vectors(sums),
            ]
            return pa.StructArray.from_arrays(
                columns, names=["token_count", "known_count", "embedding"]
            )

        limit_arrow_batch_size(df.sparkSession)
        return with_pushdown_barrier(
            df, "_summed", embed_tokens(tokenize(text_col))
        ).select("*", "_summed.*")

    def _embed_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        # Add a surrogate key so that duplicate and null texts do not share a join key.
        with_ids = checkpoint(
            df.withColumn("_text_id", F.monotonically_increasing_id())
        )
        occurrences = with_ids.select(
            "_text_id", F.explode(tokenize(text_col)).alias("token")
        )
        term_counts = checkpoint(occurrences.groupBy("_text_id", "token").count())
        # Broadcast the most frequent words so that no hot key skews the shuffle join.
        doc_frequencies = (
            term_counts.groupBy("token").count().orderBy(F.desc("count"), "token")
        )
        hot_tokens = F.broadcast(
            checkpoint(doc_frequencies.select("token").limit(self._common_words))
        )
        hot_vectors = term_counts.join(
            F.broadcast(self._table.join(hot_tokens, "token", "left_semi")), "token"
        )
        term_vectors = hot_vectors.unionByName(
            term_counts.join(hot_tokens, "token", "left_anti").join(
                self._table, "token"
            )
        )
        weighted = (
            F.get("embedding", dim).cast("double") * F.col("count")
            for dim in range(self._dimensions)
        )
        sums = term_vectors.groupBy("_text_id").agg(
            F.sum("count").cast("int").alias("known_count"),
            F.array(*map(F.sum, weighted)).alias("_sum"),
        )
        norm = F.sqrt(F.aggregate("_sum", F.lit(0.0), lambda acc, x: acc + x * x))
        unit_vector = F.when(
            F.col("_length") > 0, F.transform("_sum", lambda x: x / F.col("_length"))
        )
        vectors = sums.withColumn("_length", norm).select(
            "_text_id", "known_count", unit_vector.alias("embedding")
        )
        return with_ids.join(vectors, "_text_id", "left").withColumns(
            {
                "token_count": F.array_size(tokenize(text_col)),
                "known_count": F.coalesce("known_count", F.lit(0)),
            }
        )


class BatchEmbedder:
    """Wraps any model that encodes a list of texts, such as a hosted service or a local neural network.

    ``encoder_factory`` is called once per task and returns the encoding function, which receives at most
    ``batch_size`` texts per call. Null texts are not sent to the model.
    """

    def __init__(
        self,
        encoder_factory: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]],
        batch_size: int = 100,
    ):
        self._connect = encoder_factory
        self._batch_size = batch_size

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``embedding``."""
        encoder_factory = self._connect
        batch_size = self._batch_size

        @F.arrow_udf("array<double>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = encoder_factory()
            for batch in batches:
                texts = batch.drop_null().to_pylist()
                parts = [
                    encode(texts[start : start + batch_size])
                    for start in range(0, len(texts), batch_size)
                ]
                vectors = np.concatenate(parts) if parts else np.empty((0, 1))
                matrix = np.zeros((len(batch), vectors.shape[1]))
                matrix[batch.is_valid().to_numpy(zero_copy_only=False)] = vectors
                yield to_unit_vectors(matrix)

        limit_arrow_batch_size(df.sparkSession)
        return with_pushdown_barrier(df, "embedding", encode_batches(text_col))


def _sum_word_vectors(
    matrix: np.ndarray,
    word_indices: np.ndarray,
    text_indices: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Sum each text's word vectors in token order, processing whole texts in cache-sized batches."""
    sums = np.zeros((num_texts, matrix.shape[1]))
    texts, offsets = np.unique(text_indices, return_index=True)
    batch_starts = np.unique(
        offsets * matrix.shape[1] // _VALUES_PER_BATCH, return_index=True
    )[1]
    for start, end, words in zip(
        batch_starts,
        [*batch_starts[1:], len(texts)],
        np.split(word_indices, offsets[batch_starts[1:]]),
    ):
        sums[texts[start:end]] = np.add.reduceat(
            matrix.take(words, axis=0), offsets[start:end] - offsets[start]
        )
    return sums
