"""Question embedding and nearest-neighbour search over document chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrove.functions.arrays import is_valid_vector
from tallgrove.operators.retrieval.chunking import Chunker
from tallgrove.operators.retrieval.embedding import Embedder
from tallgrove.operators.retrieval.index import SearchConfig
from tallgrove.operators.retrieval.neighbours import knn_self_join
from tallgrove.plans.papers.indexing import load_embedder, get_or_build_index
from tallgrove.sources.tables import read_table
from tallgrove.workspace import resolve_output_folder


def question_embedding(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Embed each question as a unit vector, using the stored embedding model by default."""
    questions = read_table(spark, data_dir, "questions").select(
        "question_id", "question"
    )
    return (
        (embedder or load_embedder(spark, data_dir))
        .embed(questions, "question")
        .drop("question")
    )


def chunk_similarity_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    chunk_size: int = 1000,
    overlap: int = 200,
) -> DataFrame:
    """Find the exact ``k`` nearest chunks for each question within its own corpus."""
    index = get_or_build_index(
        spark,
        data_dir,
        resolve_output_folder(spark, output),
        Chunker(chunk_size, overlap),
    )
    return index.search(read_table(spark, data_dir, "questions"), SearchConfig(k)).drop(
        "cosine"
    )


def chunk_mmr_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    chunk_size: int = 1000,
    overlap: int = 200,
) -> DataFrame:
    """Select ``k`` of each question's 20 nearest chunks by maximal marginal relevance (MMR)."""
    index = get_or_build_index(
        spark,
        data_dir,
        resolve_output_folder(spark, output),
        Chunker(chunk_size, overlap),
    )
    return index.search(
        read_table(spark, data_dir, "questions"), SearchConfig(k, "mmr")
    ).drop("distance")


def chunk_search_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    chunk_size: int = 1000,
    overlap: int = 200,
) -> DataFrame:
    """Find the approximate ``k`` nearest chunks for each question across all corpora, avoiding a cross join."""
    index = get_or_build_index(
        spark,
        data_dir,
        resolve_output_folder(spark, output),
        Chunker(chunk_size, overlap),
    )
    return index.search_everywhere(read_table(spark, data_dir, "questions"), k)


def vector_neighbours(
    spark: SparkSession, data_dir: str, k: int = 3, dimensions: int = 64
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each valid vector in the precomputed embeddings table."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding", dimensions)
    )
    return knn_self_join(vectors, "vec_id", k)
