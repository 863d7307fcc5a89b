"""Streaming job that routes and answers incoming questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.operators.retrieval.answering import (
    DEFAULT_TEMPLATE,
    GeneratorConfig,
    answer_from_hits,
)
from tallgrove.operators.retrieval.index import ChunkIndex, SearchConfig
from tallgrove.operators.retrieval.routing import Router
from tallgrove.sources.incremental import AppendTable
from tallgrove.streaming.job import StreamJob
from tallgrove.workspace import checkpoint

_ANSWER_SCHEMA = (
    "question_id bigint, route string, outcome string, answer string, error string"
)


def answer_stream(
    questions: DataFrame,
    index: ChunkIndex,
    router: Router,
    document_route: str,
    folder: str,
    search_config: SearchConfig = SearchConfig(),
    template: str = DEFAULT_TEMPLATE,
    generator_config: GeneratorConfig = GeneratorConfig(),
) -> StreamJob:
    """Answer questions routed to ``document_route`` from the index, and queue those routed elsewhere.

    ``<folder>/answers`` contains one row per question, with an ``outcome`` of 'answered', 'no_context',
    'failed', 'queued' or 'unroutable'. ``<folder>/queue`` contains the full rows of the queued questions.
    """
    spark = questions.sparkSession
    answers = AppendTable(spark, f"{folder}/answers", _ANSWER_SCHEMA)
    queue = AppendTable(
        spark,
        f"{folder}/queue",
        f"{questions.schema.toDDL()}, route string, distance double",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = checkpoint(router.route(batch_df))
        is_document_route = F.col("route") == document_route
        document_questions = routed_df.filter(is_document_route)
        hits = index.narrowed_to(document_questions).search(
            document_questions, search_config, ["chunk_text"]
        )
        outcome = (
            F.when(F.col("route").isNull(), "unroutable")
            .when(~is_document_route, "queued")
            .when(F.col("hit_count") == 0, "no_context")
            .when(F.col("error").isNotNull(), "failed")
            .otherwise("answered")
        )
        answers.write(
            answer_from_hits(routed_df, hits, template, generator_config).withColumn(
                "outcome", outcome
            ),
            batch_id,
        )
        queue.write(routed_df.filter(~is_document_route), batch_id)

    return StreamJob(questions, write_batch, answers.read, folder)
