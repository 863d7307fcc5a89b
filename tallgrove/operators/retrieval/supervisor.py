"""Multi-turn question answering, with a supervisor that decides which tool to call next.

All pending questions advance through each turn together, so a turn is one batch job per tool rather than a
conversation per question. Every turn is checkpointed, so losing an executor does not rerun earlier turns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import map_concurrently
from tallgrove.functions.text import render_prompt, tokenize
from tallgrove.operators.retrieval.answering import (
    GeneratorConfig,
    generate_answers,
    resolve_language,
)
from tallgrove.operators.retrieval.index import QUESTION_KEY
from tallgrove.operators.retrieval.routing import Route, Router
from tallgrove.sources.files import union_batches
from tallgrove.workspace import checkpoint

# A supervisor receives each question with its ``findings`` so far and adds its current ``answer``, its own
# ``error`` if any, and the next ``tool`` to call with a ``query``. A null tool marks the question as complete.
Supervisor = Callable[[DataFrame, Sequence[Route]], DataFrame]

_FINDINGS_SCHEMA = "array<struct<tool string, query string, reply string, source string, error string>>"

_DECISION_TEMPLATE = """You answer a question with the help of these tools:
{tools}

Question: {question}
Found so far:
{context}

Reply with one line. To consult a tool, write: ASK <tool name>: <query>
To finish, write: ANSWER: <the answer, in {language}>"""


def run_supervisor(
    questions: DataFrame,
    tools: Sequence[Route],
    supervisor: Supervisor,
    max_turns: int = 4,
) -> DataFrame:
    """Return each question with an ``answer`` or an ``error``, and the ``findings`` of up to ``max_turns`` tool calls.

    A tool's handler takes questions and returns their ``question_id``, ``answer`` and ``error``, and optionally
    the ``source`` of each answer. ``stop_reason`` is 'finished', 'failed', 'unknown_tool', or 'turn_limit' if the
    supervisor requested a further tool call, in which case any answer is provisional.
    """
    columns = [*questions.columns, "findings"]
    pending = questions.withColumn("findings", F.array().cast(_FINDINGS_SCHEMA))
    completed = []
    for turn in range(max_turns + 1):
        decisions = checkpoint(
            supervisor(pending, tools).select(
                *columns, "answer", "error", "tool", "query"
            )
        )
        is_known_tool = F.coalesce(
            F.col("tool").isin([tool.name for tool in tools]), F.lit(False)
        )
        should_continue = is_known_tool & F.lit(turn < max_turns)
        fallback_error = F.when(
            F.col("answer").isNull(),
            F.concat(F.lit("could not go on to consult "), "tool"),
        )
        stop_reason = (
            F.when(is_known_tool, "turn_limit")
            .when(F.col("tool").isNotNull(), "unknown_tool")
            .when(F.col("error").isNotNull(), "failed")
            .otherwise("finished")
        )
        result_cols = [
            "answer",
            F.coalesce("error", fallback_error).alias("error"),
            stop_reason.alias("stop_reason"),
        ]
        completed.append(
            decisions.filter(~should_continue).select(*columns, *result_cols)
        )
        requested_tools = {
            row.tool
            for row in decisions.filter(should_continue)
            .select("tool")
            .distinct()
            .collect()
        }
        if not requested_tools:
            break
        replies = _call_tools(
            decisions,
            [tool for tool in tools if tool.name in requested_tools],
            questions.columns,
        )
        finding = F.struct("tool", "query", "reply", "source", "error")
        with_replies = (
            decisions.filter(should_continue)
            .drop("error")
            .join(replies, QUESTION_KEY, "left")
        )
        pending = with_replies.withColumn(
            "findings", F.concat("findings", F.array(finding))
        ).select(*columns)
    return union_batches(completed)


@dataclass(frozen=True)
class CoverageSupervisor:
    """An offline supervisor that continues until the replies cover the fraction ``enough`` of the question's tokens.

    It starts with the tool selected by the router, then queries the tools round-robin with the tokens that
    no reply has covered yet. The answer is the reply that covers the most tokens.
    """

    router: Router
    enough: float = 0.5

    def __call__(self, pending: DataFrame, tools: Sequence[Route]) -> DataFrame:
        question_tokens = F.col("_asked")
        missing_tokens = F.col("_missing")
        replies = F.array_compact(F.col("findings.reply"))
        with_coverage = (
            self.router.route(pending)
            .withColumn("_asked", F.array_distinct(tokenize("question")))
            .withColumn(
                "_missing",
                F.array_except(question_tokens, tokenize(F.array_join(replies, " "))),
            )
        )

        def score_reply(reply: Column, position: Column) -> Column:
            n_covered = F.array_size(
                F.array_intersect(question_tokens, tokenize(reply))
            )
            return F.struct(n_covered, -position, reply.alias("reply"))

        tool_names = F.lit([tool.name for tool in tools])
        turn = F.array_size("findings")
        next_tool = F.get(
            tool_names,
            (
                (F.array_position(tool_names, F.col("route")) - 1 + turn) % len(tools)
            ).cast("int"),
        )
        is_below_threshold = F.array_size(missing_tokens) > (
            1 - self.enough
        ) * F.array_size(question_tokens)
        return with_coverage.withColumns(
            {
                "answer": F.array_max(F.transform(replies, score_reply))["reply"],
                "error": F.lit(None).cast("string"),
                "tool": F.when(is_below_threshold, next_tool),
                "query": F.when(
                    F.array_size(replies) == 0, F.col("question")
                ).otherwise(F.array_join(missing_tokens, " ")),
            }
        )


@dataclass(frozen=True)
class ModelSupervisor:
    """A supervisor that delegates decisions to a text model. A response without a tool call is the final answer."""

    generator: GeneratorConfig

    def __call__(self, pending: DataFrame, tools: Sequence[Route]) -> DataFrame:
        def format_finding(finding: Column) -> Column:
            reply = F.coalesce(finding["reply"], F.lit("nothing found"))
            return F.format_string(
                "%s, asked '%s': %s", finding["tool"], finding["query"], reply
            )

        prompt = render_prompt(
            _DECISION_TEMPLATE,
            tools=F.lit(
                "\n".join(f"{tool.name}: {tool.description}" for tool in tools)
            ),
            question=F.col("question"),
            context=F.col("context"),
            language=resolve_language(pending),
        )
        with_context = pending.withColumn(
            "context", F.array_join(F.transform("findings", format_finding), "\n")
        )
        responses = generate_answers(
            with_context.withColumn("prompt", prompt), self.generator
        )

        tool_call_pattern = r"\A\s*ASK ([^:\n]+):\s*(.*)"
        is_tool_call = F.col("answer").rlike(tool_call_pattern)
        return responses.withColumns(
            {
                "answer": F.when(
                    ~is_tool_call, F.regexp_replace("answer", r"\A\s*ANSWER:\s*", "")
                ),
                "tool": F.when(
                    is_tool_call,
                    F.trim(F.regexp_extract("answer", tool_call_pattern, 1)),
                ),
                "query": F.when(
                    is_tool_call, F.regexp_extract("answer", tool_call_pattern, 2)
                ),
            }
        )


def _call_tools(
    decisions: DataFrame, tools: Sequence[Route], question_cols: Sequence[str]
) -> DataFrame:
    def call_tool(tool: Route) -> DataFrame:
        queries = decisions.filter(F.col("tool") == tool.name).withColumn(
            "question", F.col("query")
        )
        replies = tool.handler(queries.select(*question_cols))
        source = (
            F.col("source")
            if "source" in replies.columns
            else F.lit(None).cast("string")
        )
        return replies.select(
            *QUESTION_KEY,
            F.col("answer").alias("reply"),
            source.alias("source"),
            "error",
        )

    return union_batches(map_concurrently(decisions.sparkSession, call_tool, tools))
