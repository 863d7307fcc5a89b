"""Document assistant jobs: question routing, streaming chat, the search agent and the supervisor agent."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import repartition_if_needed
from tallgrove.operators.retrieval.answering import GeneratorConfig, answer_from_hits
from tallgrove.operators.retrieval.chunking import Chunker
from tallgrove.operators.retrieval.index import QUESTION_KEY
from tallgrove.operators.retrieval.routing import (
    Handler,
    Route,
    Router,
    route_questions,
)
from tallgrove.operators.retrieval.search_agent import (
    Agent,
    KeywordSearch,
    SearchTool,
    answer_by_search,
    nearest_hit,
)
from tallgrove.operators.retrieval.supervisor import (
    CoverageSupervisor,
    ModelSupervisor,
    run_supervisor,
)
from tallgrove.plans.papers.answers import load_generator_config
from tallgrove.plans.papers.indexing import load_embedder, get_or_build_index
from tallgrove.sources.sinks import write_table
from tallgrove.sources.tables import read_table, stream_table
from tallgrove.streaming.questions import answer_stream
from tallgrove.workspace import checkpoint, resolve_output_folder

DOCUMENT_ROUTE = "papers"
AGENT_ROUTE = "agent"

# Keywords describing each route, in the same language as the questions. Ties resolve to the first route.
ROUTE_DESCRIPTIONS = {
    DOCUMENT_ROUTE: "estudio tarifa demanda precio reserva",
    AGENT_ROUTE: "buscar noticias web hoy reciente",
}

# Search agent tools and their maximum quoted snippet length in code points. Ties resolve to the first tool.
SEARCH_TOOLS = {"web": None, "encyclopedia": 100}


def question_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each question to the inbox of its best-matching route: the documents or the search agent."""
    output_dir = resolve_output_folder(spark, output)
    routes = [
        Route(
            name, description, partial(write_table, path=f"{output_dir}/inbox/{name}")
        )
        for name, description in ROUTE_DESCRIPTIONS.items()
    ]
    routed_df = route_questions(
        read_table(spark, data_dir, "questions"), routes, load_embedder(spark, data_dir)
    )
    return routed_df.select("question_id", "route", "distance")


def question_answer_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_size: int = 1000,
    overlap: int = 200,
) -> DataFrame:
    """Run the chat stream: answer incoming questions about the documents and queue the rest for the agent."""
    output_dir = resolve_output_folder(spark, output)
    index = get_or_build_index(
        spark, data_dir, output_dir, Chunker(chunk_size, overlap)
    )
    router = Router(spark, ROUTE_DESCRIPTIONS, index.embedder)
    job = answer_stream(
        stream_table(spark, data_dir, "questions"),
        index,
        router,
        DOCUMENT_ROUTE,
        output_dir,
    )
    return job.catch_up().drop("error")


def search_agent_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tools: Mapping[str, SearchTool] | None = None,
    agent: Agent = nearest_hit,
) -> DataFrame:
    """Answer each question using web and encyclopedia search instead of the documents, citing the source.

    If ``tools`` is omitted, each tool runs a keyword search over the ``search_snippets`` rows of its ``source_kind``.
    """
    if tools is None:
        snippets_df = read_table(spark, data_dir, "search_snippets")
        embedder = load_embedder(spark, data_dir)
        tools = {
            source_kind: KeywordSearch(
                repartition_if_needed(
                    snippets_df.filter(F.col("source_kind") == source_kind)
                ),
                embedder,
                max_chars,
            )
            for source_kind, max_chars in SEARCH_TOOLS.items()
        }
    return answer_by_search(
        read_table(spark, data_dir, "questions"),
        tools,
        resolve_output_folder(spark, output),
        agent,
    )


def supervisor_agent_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    web_search: Handler | None = None,
    max_turns: int = 4,
    chunk_size: int = 1000,
    overlap: int = 200,
) -> DataFrame:
    """Answer each question with a supervisor agent that can call document search and web search over multiple turns.

    The supervisor is the hosted model if one is configured, otherwise a word-coverage heuristic; ``supervisor``
    records which was used. Without a ``web_search`` handler, web search falls back to searching all corpora.
    ``sources`` lists the corpora of the chunks retrieved in each turn, and ``stop_reason`` is 'turn_limit' for
    questions stopped by ``max_turns``.
    """
    output_dir = resolve_output_folder(spark, output)
    index = get_or_build_index(
        spark, data_dir, output_dir, Chunker(chunk_size, overlap)
    )
    hosted_config = load_generator_config(spark)
    generator = hosted_config or GeneratorConfig()

    def retrieve_and_answer(
        search_fn: Callable[..., DataFrame], questions_df: DataFrame
    ) -> DataFrame:
        hits_df = checkpoint(search_fn(questions_df, fetch=["chunk_text", "corpus_id"]))
        corpus_ids = F.array_join(F.sort_array(F.collect_set("corpus_id")), ", ")
        sources_df = hits_df.groupBy(*QUESTION_KEY).agg(
            F.concat(F.lit("corpus "), corpus_ids).alias("source")
        )
        return answer_from_hits(questions_df, hits_df, generator=generator).join(
            sources_df, QUESTION_KEY, "left"
        )

    handlers = {
        DOCUMENT_ROUTE: partial(retrieve_and_answer, index.search),
        AGENT_ROUTE: web_search
        or partial(retrieve_and_answer, index.search_everywhere),
    }
    tools = [
        Route(name, description, handlers[name])
        for name, description in ROUTE_DESCRIPTIONS.items()
    ]
    if hosted_config:
        supervisor = ModelSupervisor(hosted_config)
    else:
        supervisor = CoverageSupervisor(
            Router(spark, ROUTE_DESCRIPTIONS, index.embedder)
        )

    answers_df = run_supervisor(
        read_table(spark, data_dir, "questions"), tools, supervisor, max_turns
    )
    return write_table(answers_df, f"{output_dir}/answers").select(
        "question_id",
        F.lit(hosted_config.model.name if hosted_config else "word coverage").alias(
            "supervisor"
        ),
        F.array_size("findings").alias("turns"),
        F.col("findings.tool").alias("tools_used"),
        F.col("findings.source").alias("sources"),
        *("answer", "stop_reason", "error"),
    )
