"""Semantic routing: send each question to the handler with the most similar description."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.functions.arrays import squared_distance
from tallgrove.functions.numbers import double_array, rounded_sort_key
from tallgrove.operators.retrieval.embedding import Embedder
from tallgrove.sources.files import union_batches
from tallgrove.workspace import checkpoint

Handler = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Route:
    """A named handler that maps a DataFrame of questions to results, with a description of when to use it."""

    name: str
    description: str
    handler: Handler


class Router:
    """Selects a route by embedding distance. Route descriptions are embedded once, at construction."""

    def __init__(
        self, spark: SparkSession, descriptions: Mapping[str, str], embedder: Embedder
    ):
        routes_df = create_local_dataframe(
            spark, descriptions.items(), "name string, description string"
        )
        vectors = dict(
            embedder.embed(routes_df, "description")
            .select("name", "embedding")
            .collect()
        )
        missing = [name for name in descriptions if vectors[name] is None]
        if missing:
            raise ValueError(
                f"the embedding model gives no vector for the description of {', '.join(missing)}"
            )
        self._embedder = embedder
        self._vectors = {name: vectors[name] for name in descriptions}

    def route(self, questions: DataFrame) -> DataFrame:
        """Add ``embedding``, the nearest ``route`` and its ``distance``; all are null if a question has no embedding.

        Ties go to the route listed first.
        """
        distances = [
            squared_distance(F.col("embedding"), double_array(vector))
            for vector in self._vectors.values()
        ]
        candidates = F.transform(
            F.array(*distances),
            lambda distance, route_idx: F.struct(
                rounded_sort_key(distance),
                route_idx.alias("no"),
                distance.alias("distance"),
            ),
        )
        embedded = self._embedder.embed(questions, "question")
        routed = embedded.withColumn(
            "_nearest", F.when(F.col("embedding").isNotNull(), F.array_min(candidates))
        )
        route_name = F.get(F.lit(list(self._vectors)), "_nearest.no")
        return routed.select(
            *questions.columns,
            "embedding",
            route_name.alias("route"),
            "_nearest.distance",
        )


def dispatch(routed: DataFrame, handlers: Mapping[str, Handler]) -> DataFrame:
    """Call each handler on the rows with its ``route``, and union the results with the unrouted rows.

    The input is checkpointed first, so each row reaches exactly one handler even if routing is non-deterministic.
    """
    checkpointed = checkpoint(routed)
    results = [
        handler(checkpointed.filter(F.col("route") == name))
        for name, handler in handlers.items()
    ]
    return union_batches([*results, checkpointed.filter(F.col("route").isNull())])


def route_questions(
    questions: DataFrame, routes: Sequence[Route], embedder: Embedder
) -> DataFrame:
    """Route each question and dispatch it to that route's handler."""
    router = Router(
        questions.sparkSession,
        {route.name: route.description for route in routes},
        embedder,
    )
    return dispatch(
        router.route(questions), {route.name: route.handler for route in routes}
    )
