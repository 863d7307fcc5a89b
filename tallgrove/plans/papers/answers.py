"""Jobs that generate and evaluate answers for the questions table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import map_concurrently
from tallgrove.operators.retrieval.answering import (
    DEFAULT_TEMPLATE,
    GeneratorConfig,
    answer_from_hits,
    compare_answers,
    rag_answer,
    with_context,
    with_prompt,
)
from tallgrove.operators.retrieval.chunking import Chunker
from tallgrove.operators.retrieval.embedding import Embedder
from tallgrove.operators.retrieval.index import SearchConfig, build_index
from tallgrove.operators.retrieval.text_models import HostedModel
from tallgrove.plans.papers.indexing import (
    read_document_files,
    index_documents,
    load_embedder,
    get_or_build_index,
)
from tallgrove.sources.files import union_batches
from tallgrove.sources.sinks import write_table
from tallgrove.sources.tables import read_table
from tallgrove.workspace import checkpoint, resolve_output_folder

# The (chunk size, search config) pairs compared by the retrieval sweep.
SWEEP_SETTINGS = (
    (1000, SearchConfig(3, "similarity")),
    (2000, SearchConfig(3, "mmr")),
    (500, SearchConfig(3, "similarity")),
    (1000, SearchConfig(1, "similarity")),
    (2000, SearchConfig(5, "mmr")),
)

HOSTED_MODEL_CONF_PREFIX = "spark.tallgrove.textModel"


def answer_questions(
    questions_df: DataFrame,
    files_df: DataFrame,
    embedder: Embedder,
    output: str,
    template: str = DEFAULT_TEMPLATE,
    generator: GeneratorConfig = GeneratorConfig(),
) -> DataFrame:
    """Index the files, answer each question, and materialize the answers so that reads do not call the model."""
    index = build_index(files_df, embedder, f"{output}/index")
    return write_table(
        rag_answer(questions_df, index, SearchConfig(), template, generator),
        f"{output}/answers",
    )


def run_retrieval_sweep(
    questions_df: DataFrame,
    files_df: DataFrame,
    embedder: Embedder,
    output: str,
    settings: Sequence[tuple[int, SearchConfig]] = SWEEP_SETTINGS,
    generator: GeneratorConfig = GeneratorConfig(),
) -> DataFrame:
    """Answer all questions under each setting, write the answers, and return one summary row per setting.

    Questions are embedded once, and settings with the same chunk size share an index.
    """
    spark = questions_df.sparkSession
    embedded_df = checkpoint(
        embedder.embed(questions_df, "question").select(
            *questions_df.columns, "embedding"
        )
    )
    chunk_sizes = sorted({chunk_size for chunk_size, _ in settings})
    indexes = map_concurrently(
        spark,
        lambda chunk_size: build_index(
            files_df,
            embedder,
            f"{output}/index/chunk_size={chunk_size}",
            Chunker(chunk_size),
        ),
        chunk_sizes,
    )
    index_by_size = dict(zip(chunk_sizes, indexes))

    def evaluate_setting(setting: tuple[int, SearchConfig]) -> DataFrame:
        chunk_size, search_config = setting
        hits_df = index_by_size[chunk_size].search(
            embedded_df, search_config, ["chunk_text"]
        )
        comparison_df = compare_answers(
            answer_from_hits(embedded_df, hits_df, generator=generator)
        )
        path = f"{output}/answers/chunk_size={chunk_size}/k={search_config.k}/search_type={search_config.search_type}"
        has_hits = F.col("hit_count") > 0
        return write_table(comparison_df, path).agg(
            F.lit(chunk_size).alias("chunk_size"),
            F.lit(search_config.k).alias("k"),
            F.lit(search_config.search_type).alias("search_type"),
            F.lit(index_by_size[chunk_size].chunks.count())
            .cast("bigint")
            .alias("indexed_chunks"),
            F.count_if(has_hits).alias("answered"),
            F.avg(F.when(has_hits, F.col("context_chars"))).alias("mean_context_chars"),
            F.avg(F.when(F.col("expected").isNotNull(), F.col("overlap"))).alias(
                "mean_overlap"
            ),
        )

    return union_batches(map_concurrently(spark, evaluate_setting, settings))


def load_generator_config(
    spark: SparkSession, open_url: Callable = urlopen
) -> GeneratorConfig | None:
    """Load the hosted text model settings from the Spark conf, or return None if no URL is configured.

    The keys are ``url``, ``name``, and optionally ``keyVariable`` and ``callsPerTask``, all under the
    ``spark.tallgrove.textModel`` prefix.
    """
    url = spark.conf.get(f"{HOSTED_MODEL_CONF_PREFIX}.url", None)
    if url is None:
        return None
    key_variable = spark.conf.get(f"{HOSTED_MODEL_CONF_PREFIX}.keyVariable", None)
    model = HostedModel(
        url,
        spark.conf.get(f"{HOSTED_MODEL_CONF_PREFIX}.name"),
        key_variable,
        open_url=open_url,
    )
    return GeneratorConfig(
        model,
        calls_per_task=int(
            spark.conf.get(f"{HOSTED_MODEL_CONF_PREFIX}.callsPerTask", "4")
        ),
    )


def question_prompts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    template: str = DEFAULT_TEMPLATE,
    chunk_size: int = 1000,
    overlap: int = 200,
) -> DataFrame:
    """Concatenate each question's retrieved chunks into a context and render the prompt template with it."""
    questions_df = read_table(spark, data_dir, "questions").filter(
        F.col("question").isNotNull()
    )
    index = get_or_build_index(
        spark,
        data_dir,
        resolve_output_folder(spark, output),
        Chunker(chunk_size, overlap),
    )
    hits_df = index.search(questions_df, fetch=["chunk_text"])
    return with_prompt(with_context(questions_df, hits_df), template).select(
        "question_id", "context", "prompt"
    )


def question_answering_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the documents, retrieve context for every question, and answer it with the offline text model."""
    answers_df = _generate_and_write_answers(
        spark, data_dir, read_table(spark, data_dir, "questions"), output
    )
    return answers_df.select(
        "question_id", "hit_count", "top_paper_id", "top_page_no", "answer"
    )


def hosted_model_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    open_url: Callable = urlopen,
) -> DataFrame:
    """Answer each question with the configured hosted model, retrying up to twice and recording errors per row.

    Falls back to the offline model if no hosted model is configured; ``model_name`` records which was used.
    ``open_url`` sends the HTTP requests. The job fails fast if the API key is missing or rejected.
    """
    hosted_config = load_generator_config(spark, open_url)
    answers_df = _generate_and_write_answers(
        spark,
        data_dir,
        read_table(spark, data_dir, "questions"),
        output,
        hosted_config or GeneratorConfig(),
    )
    model_name = F.lit(hosted_config.model.name if hosted_config else "offline").alias(
        "model_name"
    )
    return answers_df.select(
        "question_id", model_name, "hit_count", "answer", "attempts", "error"
    )


def answer_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the expected and generated answers with their token overlap ratio."""
    questions_df = read_table(spark, data_dir, "questions").filter(
        F.col("expected").isNotNull()
    )
    answers_df = _generate_and_write_answers(spark, data_dir, questions_df, output)
    return compare_answers(answers_df.select("question_id", "expected", "answer"))


def retrieval_settings_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare question answering results across chunk sizes, top-k values and search types."""
    files_df = read_document_files(spark, data_dir)
    embedder = load_embedder(spark, data_dir)
    return run_retrieval_sweep(
        read_table(spark, data_dir, "questions"),
        files_df,
        embedder,
        resolve_output_folder(spark, output),
    )


def _generate_and_write_answers(
    spark: SparkSession,
    data_dir: str,
    questions_df: DataFrame,
    output: str | None,
    generator: GeneratorConfig = GeneratorConfig(),
) -> DataFrame:
    output_dir = resolve_output_folder(spark, output)
    answers_df = rag_answer(
        questions_df, index_documents(spark, data_dir, output_dir), generator=generator
    )
    return write_table(answers_df, f"{output_dir}/answers")
