"""Undiscounted returns of logged episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.operators.episodes.steps import (
    SEGMENT_KEY,
    SEGMENT_STEPS,
    is_counted_segment,
    build_segments,
)


def episode_returns(
    steps: DataFrame, step_cap: int | None = None, segment_steps: int = SEGMENT_STEPS
) -> DataFrame:
    """Aggregate the counted steps into one row per episode.

    The output has the ``policy_name`` of the first step, ``step_count``, ``last_step``, ``total_reward``,
    ``capped_reward`` (the sum over steps with ``step_no < step_cap``) and ``ending``: 'done', 'truncated'
    or 'open'. Non-finite rewards are treated as 0.
    """
    return combine_segments(segment_returns(steps, step_cap, segment_steps))


def segment_returns(
    steps: DataFrame, step_cap: int | None = None, segment_steps: int = SEGMENT_STEPS
) -> DataFrame:
    """Compute the columns of :func:`episode_returns` per segment. Supports streaming DataFrames."""

    def sum_rewards(step_array: Column) -> Column:
        return F.aggregate(
            step_array["reward"],
            F.lit(0.0),
            lambda acc, x: acc + F.coalesce(x, F.lit(0.0)),
        )

    counted_steps = F.col("steps")
    capped_steps = (
        counted_steps
        if step_cap is None
        else F.filter(counted_steps, lambda step: step["step_no"] < step_cap)
    )
    last_step = F.element_at(counted_steps, -1)
    return build_segments(steps, segment_steps).select(
        *SEGMENT_KEY,
        counted_steps[0]["policy_name"].alias("policy_name"),
        F.array_size(counted_steps).alias("step_count"),
        last_step["step_no"].alias("last_step"),
        sum_rewards(counted_steps).alias("total_reward"),
        sum_rewards(capped_steps).alias("capped_reward"),
        F.when(last_step["done"], "done")
        .when(last_step["truncated"], "truncated")
        .otherwise("open")
        .alias("ending"),
    )


def combine_segments(summaries: DataFrame) -> DataFrame:
    """Aggregate each episode's segments, up to and including the first that contains a terminal step."""
    counted_df = summaries.withColumn(
        "counted", is_counted_segment(F.col("ending") != "open")
    ).filter("counted")
    return counted_df.groupBy("episode_id").agg(
        F.min_by("policy_name", "segment_no").alias("policy_name"),
        F.sum("step_count").alias("step_count"),
        F.max("last_step").alias("last_step"),
        F.sum("total_reward").alias("total_reward"),
        F.sum("capped_reward").alias("capped_reward"),
        F.max_by("ending", "segment_no").alias("ending"),
    )


def return_stats(returns: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Compute ``episodes``, ``mean_return``, population ``std_return`` and any extra aggregates per policy."""
    return returns.groupBy("policy_name").agg(
        F.count("*").alias("episodes"),
        F.avg("total_reward").alias("mean_return"),
        F.stddev_pop("total_reward").alias("std_return"),
        *extra_aggs,
    )


def gain_over_baseline(stats: DataFrame, baseline_policy: str) -> Column:
    """Return a policy's mean return minus that of the baseline policy; null if the baseline has no episodes."""
    return (
        F.col("mean_return")
        - stats.filter(F.col("policy_name") == baseline_policy)
        .select("mean_return")
        .scalar()
    )
