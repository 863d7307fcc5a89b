"""Streaming aggregation of episode returns that handles late, out-of-order and duplicate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.operators.episodes.returns import combine_segments, segment_returns
from tallgrove.operators.episodes.steps import SEGMENT_KEY, SEGMENT_STEPS
from tallgrove.sources.incremental import UpsertTable
from tallgrove.streaming.job import StreamJob


def upsert_finished_episodes(
    steps: DataFrame, folder: str, segment_steps: int = SEGMENT_STEPS
) -> StreamJob:
    """Upsert the return of each finished episode into ``<folder>/episodes``.

    A late step can change where an episode ends, so the state holds the raw steps in bounded
    segments. Each micro-batch upserts the summaries of the changed segments and re-aggregates only
    the affected episodes.
    """
    spark = steps.sparkSession
    segment_updates = segment_returns(steps, segment_steps=segment_steps)
    segments_table = UpsertTable(
        spark, f"{folder}/segments", segment_updates.schema, SEGMENT_KEY
    )
    episodes_table = UpsertTable(
        spark,
        f"{folder}/episodes",
        combine_segments(segments_table.read()).schema,
        ["episode_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_ids = segments_table.write(batch_df, batch_id).select("episode_id")
        episodes_table.write(
            combine_segments(segments_table.lookup(affected_ids)).filter(
                F.col("ending") != "open"
            ),
            batch_id,
        )

    return StreamJob(
        segment_updates,
        process_batch,
        episodes_table.read,
        folder,
        output_mode="update",
    )
