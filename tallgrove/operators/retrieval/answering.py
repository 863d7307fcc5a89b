"""Retrieval-augmented generation (RAG) over a DataFrame of questions."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import with_pushdown_barrier, limit_arrow_batch_size
from tallgrove.functions.numbers import safe_divide
from tallgrove.functions.text import join_context, render_prompt, tokenize
from tallgrove.operators.retrieval.index import QUESTION_KEY, ChunkIndex, SearchConfig
from tallgrove.operators.retrieval.text_models import (
    ModelConfigError,
    Prompt,
    TextModel,
    best_matching_line,
)

DEFAULT_TEMPLATE = (
    "Context: {context}\nQuestion: {question}\nLanguage: {language}\nAnswer:"
)
DEFAULT_LANGUAGE = "español"


@dataclass(frozen=True)
class GeneratorConfig:
    """A text model and its call settings: max retries, initial backoff and concurrent calls per task."""

    model: TextModel = best_matching_line
    retries: int = 2
    pause_seconds: float = 0.5
    calls_per_task: int = 1

    def ask(self, prompt: Prompt) -> dict:
        """Call the model, retrying with exponential backoff until it succeeds or the retries are exhausted.

        A response that is not valid text counts as a failure. Only :class:`ModelConfigError` is re-raised.
        """
        for attempt in range(1, self.retries + 2):
            try:
                response = self.model(prompt)
                if not isinstance(response, str):
                    raise TypeError(f"the reply is {type(response).__name__}, not text")
                return {"answer": response.encode().decode(), "attempts": attempt}
            except ModelConfigError:
                raise
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()
            if attempt <= self.retries:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
        return {"error": error, "attempts": attempt}


def with_context(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add each question's ``context``, ``hit_count``, ``top_paper_id`` and ``top_page_no`` from its hits."""
    contexts = hits.groupBy(*QUESTION_KEY).agg(
        join_context("rank_no", "chunk_text").alias("context"),
        F.count("*").cast("int").alias("hit_count"),
        F.min_by("paper_id", "rank_no").alias("top_paper_id"),
        F.min_by("page_no", "rank_no").alias("top_page_no"),
    )
    return questions.join(contexts, QUESTION_KEY, "left").fillna(
        {"context": "", "hit_count": 0}
    )


def resolve_language(questions: DataFrame, default: str = DEFAULT_LANGUAGE) -> Column:
    """Return each question's ``lang``, falling back to ``default`` if it is null or the column is absent."""
    return (
        F.coalesce("lang", F.lit(default))
        if "lang" in questions.columns
        else F.lit(default)
    )


def with_prompt(
    questions: DataFrame,
    template: str = DEFAULT_TEMPLATE,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Add ``prompt`` by rendering the template with ``context``, ``question`` and the target language."""
    target_language = resolve_language(questions, language)
    prompt = render_prompt(
        template,
        context=F.col("context"),
        question=F.col("question"),
        language=target_language,
    )
    return questions.withColumn("prompt", prompt)


def generate_answers(
    prompts: DataFrame, generator: GeneratorConfig = GeneratorConfig()
) -> DataFrame:
    """Call the model for every row with a ``prompt``, and add ``answer``, ``error`` and ``attempts``.

    A call that exhausts its retries records the error in its row without failing the job; a misconfigured model
    fails the job on the first call. Every action on the result calls the model again, so materialize it before use.
    """

    def answer_prompt(text: str | None, context: str, question: str) -> dict:
        return (
            {"attempts": 0}
            if text is None
            else generator.ask(Prompt(text, context, question))
        )

    @F.arrow_udf("answer string, error string, attempts int")
    def answer_batch(
        texts: pa.Array, contexts: pa.Array, questions: pa.Array
    ) -> pa.Array:
        response_type = pa.struct(
            {"answer": pa.string(), "error": pa.string(), "attempts": pa.int32()}
        )
        with ThreadPoolExecutor(generator.calls_per_task) as pool:
            responses = pool.map(
                answer_prompt,
                texts.to_pylist(),
                contexts.to_pylist(),
                questions.to_pylist(),
            )
            return pa.array(list(responses), response_type)

    limit_arrow_batch_size(prompts.sparkSession)
    with_responses = with_pushdown_barrier(
        prompts, "_reply", answer_batch("prompt", "context", "question")
    )
    return with_responses.select(*prompts.columns, "_reply.*")


def answer_from_hits(
    questions: DataFrame,
    hits: DataFrame,
    template: str = DEFAULT_TEMPLATE,
    generator: GeneratorConfig = GeneratorConfig(),
) -> DataFrame:
    """Build each question's context and prompt, then generate an answer. Questions with no hits skip the model call."""
    prompts = with_prompt(with_context(questions.drop("embedding"), hits), template)
    answers = generate_answers(
        prompts.withColumn("prompt", F.when(F.col("hit_count") > 0, F.col("prompt"))),
        generator,
    )
    return answers.withColumn("context_chars", F.length("context")).drop(
        "context", "prompt"
    )


def rag_answer(
    questions: DataFrame,
    index: ChunkIndex,
    search_config: SearchConfig = SearchConfig(),
    template: str = DEFAULT_TEMPLATE,
    generator: GeneratorConfig = GeneratorConfig(),
) -> DataFrame:
    """Answer each question using context retrieved from its own corpus. Returns one row per question."""
    return answer_from_hits(
        questions,
        index.search(questions, search_config, ["chunk_text"]),
        template,
        generator,
    )


def compare_answers(answers: DataFrame) -> DataFrame:
    """Compare ``expected`` with ``answer``, adding ``shared_tokens``, ``all_tokens`` and their Jaccard ``overlap``."""
    expected_tokens = tokenize("expected")
    answer_tokens = tokenize("answer")
    counts = {
        "shared_tokens": F.array_size(
            F.array_intersect(expected_tokens, answer_tokens)
        ),
        "all_tokens": F.array_size(F.array_union(expected_tokens, answer_tokens)),
    }
    return answers.withColumns(counts).withColumn(
        "overlap", safe_divide(F.col("shared_tokens"), F.col("all_tokens"))
    )
