"""Build, open and search a vector index of embedded chunks.

Files have ``paper_id``, ``corpus_id``, ``file_name`` and ``body``. Questions have ``question_id`` and the
``corpus_id`` of the corpus to search.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import broadcast_if_small, collect_if_small
from tallgrove.operators.retrieval.approximate import InvertedFileIndex
from tallgrove.operators.retrieval.chunking import Chunker, chunk_text
from tallgrove.operators.retrieval.diversity import rerank_mmr, assign_query_batches
from tallgrove.operators.retrieval.embedding import Embedder
from tallgrove.operators.retrieval.neighbours import knn_join
from tallgrove.operators.retrieval.pages import Extractor, read_pages, text_pages
from tallgrove.sources import filesystem
from tallgrove.sources.sinks import SECTION, accepted, write_with_quarantine
from tallgrove.workspace import checkpoint

QUESTION_KEY = ["question_id"]
CHUNK_KEY = ["paper_id", "page_no", "chunk_no"]
INDEX_SCHEMA = """
    paper_id bigint, page_no int, chunk_no int, corpus_id bigint, file_name string, chunk_text string,
    embedding array<double>"""
SEARCH_TYPES = ("similarity", "mmr")

_MAX_LISTED_CORPORA = 1_000


class StaleIndexError(RuntimeError):
    """Raised when a stored index was built with different inputs or settings than those requested."""


@dataclass(frozen=True)
class SearchConfig:
    """The number of chunks to return per question, and whether to rank them by similarity or rerank with MMR."""

    k: int = 3
    search_type: str = "similarity"
    candidates: int = 20

    def __post_init__(self) -> None:
        if self.search_type not in SEARCH_TYPES:
            raise ValueError(
                f"search_type must be one of {SEARCH_TYPES}, not {self.search_type!r}"
            )


@dataclass(frozen=True)
class ChunkIndex:
    """Stored chunks and the embedding model that produced their vectors."""

    chunks: DataFrame
    embedder: Embedder

    def search(
        self,
        questions: DataFrame,
        search_config: SearchConfig = SearchConfig(),
        fetch: Sequence[str] = (),
    ) -> DataFrame:
        """Run an exact search for each question within its own corpus.

        Each hit has ``rank_no``, the chunk key, its ``distance`` and ``cosine`` to the question, and the
        index columns listed in ``fetch``. A question without an embedding returns no hits.
        """
        use_mmr = search_config.search_type == "mmr"
        num_candidates = (
            max(search_config.candidates, search_config.k)
            if use_mmr
            else search_config.k
        )
        queries = self._vectors(questions)
        nearest = knn_join(
            queries, self.chunks, QUESTION_KEY, CHUNK_KEY, num_candidates, ["corpus_id"]
        )
        hits = nearest.withColumn("cosine", 1 - F.col("distance") / 2)
        if not use_mmr:
            return self._with_columns(hits, fetch)
        candidates = hits.join(
            assign_query_batches(queries, QUESTION_KEY, ["corpus_id"]), QUESTION_KEY
        )
        reranked = self._with_columns(
            rerank_mmr(
                candidates, self.chunks, QUESTION_KEY, CHUNK_KEY, search_config.k
            ),
            fetch,
        )
        return reranked.select(
            *QUESTION_KEY, "rank_no", *CHUNK_KEY, *fetch, "distance", "cosine"
        )

    def search_everywhere(
        self, questions: DataFrame, k: int = 3, fetch: Sequence[str] = ()
    ) -> DataFrame:
        """Run an approximate nearest neighbour search for each question across all corpora."""
        return self._with_columns(
            self._inverted_file.search(self._vectors(questions), QUESTION_KEY, k), fetch
        )

    def narrowed_to(self, questions: DataFrame) -> ChunkIndex:
        """Restrict the index to the corpora of a small batch of questions, using a filter pushed down to the scan."""
        corpora = collect_if_small(
            questions.select("corpus_id").dropna().distinct(), _MAX_LISTED_CORPORA
        )
        if corpora is None:
            return self
        return replace(
            self,
            chunks=self.chunks.filter(
                F.col("corpus_id").isin(corpora["corpus_id"].to_pylist())
            ),
        )

    @cached_property
    def _inverted_file(self) -> InvertedFileIndex:
        return InvertedFileIndex(self.chunks, CHUNK_KEY)

    def _vectors(self, questions: DataFrame) -> DataFrame:
        """Embed the questions unless they already have an ``embedding`` column."""
        if "embedding" in questions.columns:
            return questions
        return checkpoint(
            self.embedder.embed(questions, "question").select(
                *QUESTION_KEY, "corpus_id", "embedding"
            )
        )

    def _with_columns(self, hits: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join index columns onto the final hits only, which keeps chunk text out of the search shuffles."""
        if not columns:
            return hits
        return self.chunks.select(*CHUNK_KEY, *columns).join(
            broadcast_if_small(checkpoint(hits)), CHUNK_KEY
        )


def chunk_and_embed(
    files: DataFrame,
    embedder: Embedder,
    chunker: Chunker = Chunker(),
    extractor: Extractor = text_pages,
) -> DataFrame:
    """Return one row per chunk with an embedding, plus one ``error`` row per unreadable file. Requires no shuffle."""
    pages = read_pages(
        files.select("paper_id", "corpus_id", "file_name", "body"), extractor
    )
    embedded = embedder.embed(chunk_text(pages, chunker), "chunk_text")
    filtered = embedded.filter(
        F.col("embedding").isNotNull() | F.col("error").isNotNull()
    )
    return filtered.select(
        *CHUNK_KEY, "corpus_id", "file_name", "chunk_text", "embedding", "error"
    )


def build_index(
    files: DataFrame,
    embedder: Embedder,
    path: str,
    chunker: Chunker = Chunker(),
    extractor: Extractor = text_pages,
    inputs: str = "",
) -> ChunkIndex:
    """Build an index of the files at ``path``, overwriting any existing index and quarantining unreadable files.

    The manifest is written last. It records the chunker settings and ``inputs``, an arbitrary string that
    identifies the files and the embedding model.
    """
    spark = files.sparkSession
    write_with_quarantine(
        chunk_and_embed(files, embedder, chunker, extractor),
        path,
        F.col("error").isNotNull(),
    )
    filesystem.write_text_file(
        spark, f"{path}/{filesystem.MANIFEST}", _manifest(chunker, inputs)
    )
    return open_index(spark, path, embedder, chunker, inputs)


def has_index(spark: SparkSession, path: str) -> bool:
    """Return whether a fully built index exists at ``path``."""
    return bool(filesystem.read_text_file(spark, f"{path}/{filesystem.MANIFEST}"))


def open_index(
    spark: SparkSession,
    path: str,
    embedder: Embedder,
    chunker: Chunker = Chunker(),
    inputs: str = "",
) -> ChunkIndex:
    """Open an index, raising :class:`StaleIndexError` unless it was built with the given chunker and inputs."""
    stored = filesystem.read_text_file(spark, f"{path}/{filesystem.MANIFEST}")
    expected = _manifest(chunker, inputs)
    if stored != expected:
        raise StaleIndexError(
            f"the index at {path} was built for {stored or 'nothing'}, not for {expected}"
        )
    return ChunkIndex(
        accepted(spark.read.schema(f"{INDEX_SCHEMA}, {SECTION} string").parquet(path)),
        embedder,
    )


def _manifest(chunker: Chunker, inputs: str) -> str:
    return json.dumps({"inputs": inputs, **asdict(chunker)})
