"""Jobs that extract, chunk and embed uploaded documents to build the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import repartition_if_needed
from tallgrove.operators.retrieval.chunking import Chunker, chunk_text
from tallgrove.operators.retrieval.embedding import Embedder, WordVectors
from tallgrove.operators.retrieval.index import (
    ChunkIndex,
    build_index,
    has_index,
    open_index,
)
from tallgrove.operators.retrieval.pages import (
    Extractor,
    check_corpus_size,
    read_pages,
    read_pages_in_ranges,
    text_pages,
)
from tallgrove.sources.sinks import accepted, write_with_quarantine
from tallgrove.sources.tables import read_table, stream_table, compute_table_fingerprint
from tallgrove.streaming.documents import refresh_index
from tallgrove.workspace import resolve_output_folder


def load_embedder(spark: SparkSession, tables: str) -> Embedder:
    """Load the embedding model from the ``word_vectors`` input table."""
    return WordVectors(read_table(spark, tables, "word_vectors"))


def read_document_files(spark: SparkSession, tables: str) -> DataFrame:
    """Read all uploaded files without deduplicating versions or copies."""
    return repartition_if_needed(
        read_table(spark, tables, "paper_files").drop("uploaded_at")
    )


def index_documents(
    spark: SparkSession, tables: str, folder: str, chunker: Chunker = Chunker()
) -> ChunkIndex:
    """Index all uploaded files into ``<folder>/index`` using the stored embedding model."""
    files_df = read_document_files(spark, tables)
    embedder = load_embedder(spark, tables)
    return build_index(
        files_df,
        embedder,
        f"{folder}/index",
        chunker,
        inputs=_fingerprint_index_inputs(spark, tables),
    )


def get_or_build_index(
    spark: SparkSession, tables: str, folder: str, chunker: Chunker = Chunker()
) -> ChunkIndex:
    """Return the index at ``<folder>/index``, building it if it does not exist.

    An index built from different files, word vectors or chunk sizes is rejected; rebuild it with ``paper_index_build``.
    """
    if not has_index(spark, f"{folder}/index"):
        return index_documents(spark, tables, folder, chunker)
    return open_index(
        spark,
        f"{folder}/index",
        load_embedder(spark, tables),
        chunker,
        _fingerprint_index_inputs(spark, tables),
    )


def corpus_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each corpus has at least two readable documents and fifty pages before it is indexed."""
    return check_corpus_size(read_table(spark, data_dir, "paper_files"), ["corpus_id"])


def paper_page_extraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extractor: Extractor = text_pages,
) -> DataFrame:
    """Write one row per non-empty document page and quarantine unreadable files."""
    return _write_pages(
        read_pages(read_document_files(spark, data_dir), extractor),
        resolve_output_folder(spark, output),
    )


def pdf_page_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract pages from a mix of PDF and text files. PDF extraction requires ``pypdf``."""
    return _write_pages(
        read_pages_in_ranges(read_document_files(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def paper_chunking(
    spark: SparkSession, data_dir: str, chunk_size: int = 1000, overlap: int = 200
) -> DataFrame:
    """Split each page into overlapping chunks at natural text boundaries, keeping the paper ID and page number."""
    pages_df = read_pages(read_document_files(spark, data_dir)).filter(
        F.col("error").isNull()
    )
    return chunk_text(
        pages_df.select("paper_id", "page_no", "page_text"),
        Chunker(chunk_size, overlap),
    )


def paper_index_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_size: int = 1000,
    overlap: int = 200,
) -> DataFrame:
    """Chunk and embed all documents, write the index table, and return it as read back from storage.

    The search and assistant jobs reuse this index when given the same output folder and chunking parameters.
    """
    index = index_documents(
        spark,
        data_dir,
        resolve_output_folder(spark, output),
        Chunker(chunk_size, overlap),
    )
    return index.chunks.drop("file_name")


def paper_index_refresh_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming documents into the index. A new version replaces all chunks of the previous one."""
    files_stream = stream_table(spark, data_dir, "paper_files")
    index_df = refresh_index(
        files_stream,
        load_embedder(spark, data_dir),
        resolve_output_folder(spark, output),
    ).catch_up()
    return index_df.select(
        "corpus_id",
        "file_name",
        "page_no",
        "chunk_no",
        "paper_id",
        "chunk_text",
        "embedding",
    )


def _write_pages(pages: DataFrame, folder: str) -> DataFrame:
    written_df = write_with_quarantine(
        pages, f"{folder}/pages", F.col("error").isNotNull()
    )
    return accepted(written_df).select(
        "paper_id", "page_no", "corpus_id", "file_name", "page_text"
    )


def _fingerprint_index_inputs(spark: SparkSession, tables: str) -> str:
    return compute_table_fingerprint(spark, tables, "paper_files", "word_vectors")
