"""Incremental search index updates from a stream of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import broadcast_if_small, cached, repartition_if_needed
from tallgrove.operators.ordering import get_latest_per_key
from tallgrove.operators.retrieval.chunking import Chunker
from tallgrove.operators.retrieval.embedding import Embedder
from tallgrove.operators.retrieval.index import INDEX_SCHEMA, chunk_and_embed
from tallgrove.operators.retrieval.pages import Extractor, text_pages
from tallgrove.sources.incremental import AppendTable, UpsertTable
from tallgrove.streaming.job import StreamJob

_DOCUMENT_KEY = ["corpus_id", "file_name"]
_VERSION_COLUMNS = ["uploaded_at", "paper_id"]


def refresh_index(
    files: DataFrame,
    embedder: Embedder,
    folder: str,
    chunker: Chunker = Chunker(),
    extractor: Extractor = text_pages,
) -> StreamJob:
    """Maintain a chunk index of the latest version of each document, keyed by corpus and file name.

    Only files that become their document's latest version are parsed and embedded. The index contains
    the stored chunks of the versions listed in ``<folder>/versions``, so an upsert to that table
    atomically replaces all of a document's chunks, even if the new version has none.
    """
    spark = files.sparkSession
    metadata_columns = [*_DOCUMENT_KEY, *_VERSION_COLUMNS]
    versions_table = UpsertTable(
        spark,
        f"{folder}/versions",
        files.select(*metadata_columns).schema,
        _DOCUMENT_KEY,
        _VERSION_COLUMNS,
    )
    chunks_table = AppendTable(spark, f"{folder}/chunks", INDEX_SCHEMA)
    quarantine_table = AppendTable(
        spark,
        f"{folder}/quarantine",
        "paper_id bigint, corpus_id bigint, file_name string, error string",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(*metadata_columns)
        existing_df = versions_table.lookup(
            incoming_df.select(*_DOCUMENT_KEY), before=batch_id
        )
        # Break ties in favour of the stored version, so a redelivered file is not reindexed.
        candidates_df = incoming_df.withColumn("is_stored", F.lit(False)).unionByName(
            existing_df.withColumn("is_stored", F.lit(True))
        )
        latest_df = get_latest_per_key(
            candidates_df, _DOCUMENT_KEY, [*_VERSION_COLUMNS, "is_stored"]
        )
        with cached(latest_df.filter(~F.col("is_stored"))) as new_versions_df:
            new_files_df = batch_df.join(
                broadcast_if_small(new_versions_df.select("paper_id")),
                "paper_id",
                "left_semi",
            )
            with cached(
                chunk_and_embed(
                    repartition_if_needed(new_files_df), embedder, chunker, extractor
                )
            ) as embedded_df:
                chunks_table.write(
                    embedded_df.filter(F.col("error").isNull()), batch_id
                )
                quarantine_table.write(
                    embedded_df.filter(F.col("error").isNotNull()), batch_id
                )
            versions_table.write(new_versions_df, batch_id)

    def read_current_chunks() -> DataFrame:
        return chunks_table.read().join(
            broadcast_if_small(versions_table.read().select("paper_id")),
            "paper_id",
            "left_semi",
        )

    return StreamJob(files, process_batch, read_current_chunks, folder)
