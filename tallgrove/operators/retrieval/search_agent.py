"""Question answering with search tools and an agent that selects among their hits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import broadcast_if_small, map_concurrently
from tallgrove.functions.numbers import rounded_sort_key
from tallgrove.functions.text import tokenize
from tallgrove.operators.ordering import top_k_per_group
from tallgrove.operators.retrieval.embedding import Embedder
from tallgrove.operators.retrieval.index import QUESTION_KEY
from tallgrove.operators.retrieval.neighbours import knn_join
from tallgrove.sources.files import union_batches
from tallgrove.sources.sinks import write_table
from tallgrove.workspace import checkpoint

# A tool takes ``question_id`` and ``question``, and returns ``question_id`` and ``answer`` for each question with a
# hit, plus any other columns that describe the hit.
SearchTool = Callable[[DataFrame], DataFrame]

# An agent takes all hits, tagged by ``source_kind``, and the tool names. It returns at most one hit per question.
Agent = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class KeywordSearch:
    """A search tool over snippets (``snippet_id``, ``body``). Snippets without an embedding are ignored.

    A question's ``keyword`` is its token with the lowest non-zero document frequency, with ties broken by code point
    order. The hit is the nearest snippet containing that token, returned with its ``distance``. The ``answer`` is
    that snippet's body, truncated to ``max_chars`` code points if set.
    """

    snippets: DataFrame
    embedder: Embedder
    max_chars: int | None = None

    def __call__(self, questions: DataFrame) -> DataFrame:
        snippets = self._with_vectors(self.snippets, "snippet_id", "body")
        queries = self._with_vectors(questions, *QUESTION_KEY, "question")

        doc_freqs = checkpoint(
            _explode_keywords(snippets, "body").groupBy("keyword").count()
        )
        candidates = _explode_keywords(queries, "question", *QUESTION_KEY).join(
            broadcast_if_small(doc_freqs), "keyword"
        )
        rarest = candidates.groupBy(*QUESTION_KEY).agg(
            F.min(F.struct("count", "keyword"))["keyword"].alias("keyword")
        )
        keyword_queries = checkpoint(
            queries.join(rarest, QUESTION_KEY).drop("question")
        )

        # Join embeddings only onto the postings of keywords selected by at least one question.
        keywords = broadcast_if_small(
            checkpoint(keyword_queries.select("keyword").distinct())
        )
        matched = _explode_keywords(snippets, "body", "snippet_id").join(
            keywords, "keyword", "left_semi"
        )
        postings = checkpoint(matched.join(snippets.drop("body"), "snippet_id"))
        nearest = knn_join(
            keyword_queries, postings, QUESTION_KEY, ["snippet_id"], 1, ["keyword"]
        )

        hits = broadcast_if_small(
            checkpoint(nearest.join(keyword_queries.drop("embedding"), QUESTION_KEY))
        )
        answer = (
            F.col("body")
            if self.max_chars is None
            else F.substring("body", 1, self.max_chars)
        )
        columns = [
            *QUESTION_KEY,
            "snippet_id",
            "keyword",
            "distance",
            answer.alias("answer"),
        ]
        return snippets.drop("embedding").join(hits, "snippet_id").select(*columns)

    def _with_vectors(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        embedded = self.embedder.embed(df.select(key_col, text_col), text_col)
        return checkpoint(
            embedded.filter(F.col("embedding").isNotNull()).select(
                key_col, text_col, "embedding"
            )
        )


def nearest_hit(hits: DataFrame, tool_names: Sequence[str]) -> DataFrame:
    """Select the hit with the smallest ``distance`` for each question; ties go to the tool listed first."""
    tool_order = F.array_position(F.lit(list(tool_names)), F.col("source_kind"))
    return top_k_per_group(
        hits,
        QUESTION_KEY,
        [rounded_sort_key("distance").asc_nulls_last(), tool_order],
        1,
    ).drop("rank_no")


def answer_by_search(
    questions: DataFrame,
    tools: Mapping[str, SearchTool],
    output_path: str,
    agent: Agent = nearest_hit,
) -> DataFrame:
    """Return one row per question with the hit selected by the agent, or nulls if there is none.

    All hits are written to ``<output_path>/hits`` and the result to ``<output_path>/answers``, so reading the result
    does not rerun any tool.
    """
    queries = questions.select(*QUESTION_KEY, "question")
    tool_hits = map_concurrently(
        queries.sparkSession,
        lambda name: tools[name](queries).select(F.lit(name).alias("source_kind"), "*"),
        tools,
    )
    selected = agent(
        write_table(union_batches(tool_hits), f"{output_path}/hits"), list(tools)
    )
    return write_table(
        queries.select(*QUESTION_KEY).join(selected, QUESTION_KEY, "left"),
        f"{output_path}/answers",
    )


def _explode_keywords(
    df: DataFrame, text_col: str, *passthrough_cols: str
) -> DataFrame:
    return df.select(
        *passthrough_cols,
        F.explode(F.array_distinct(tokenize(text_col))).alias("keyword"),
    )
