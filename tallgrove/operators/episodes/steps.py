"""Order logged steps without collecting an entire episode in a single task.

Each episode is split into segments of consecutive step numbers. A segment is small enough to fit in an
array column, and only a one-row summary per segment is shuffled for episode-level aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallgrove.functions.numbers import finite

SEGMENT_STEPS = 1_024
SEGMENT_KEY = ["episode_id", "segment_no"]


def build_segments(steps: DataFrame, segment_steps: int = SEGMENT_STEPS) -> DataFrame:
    """Return one row per segment, with ``steps`` deduplicated, sorted and cut off after the first terminal step.

    This is a single aggregation, so it supports streaming DataFrames, where a late step updates its segment.
    """
    segmented_df = _clean_steps(steps).withColumn(
        "segment_no", _segment_no(segment_steps)
    )
    return _aggregate_segment_steps(segmented_df, ["policy_name"])


def is_counted_segment(has_terminal_step: Column) -> Column:
    """Return whether no earlier segment of the episode has a terminal step. Expects one row per segment."""
    first_terminal_segment = F.min(F.when(has_terminal_step, F.col("segment_no"))).over(
        Window.partitionBy("episode_id")
    )
    return F.coalesce(F.col("segment_no") <= first_terminal_segment, F.lit(True))


def build_transitions(
    steps: DataFrame, state: Column, action: Column, segment_steps: int = SEGMENT_STEPS
) -> DataFrame:
    """Return one row per counted step with a non-null ``state`` and ``action`` and a finite ``reward``.

    ``next_state`` is the state of the counted step at ``step_no + 1``, so it is null for a terminal step
    and when the next step is missing.
    """
    segment_no = _segment_no(segment_steps)
    cleaned_df = _clean_steps(steps).withColumns(
        {"state": state, "action": action, "home": segment_no}
    )
    terminal_flags_df = cleaned_df.groupBy(
        "episode_id", F.col("home").alias("segment_no")
    ).agg(F.bool_or(F.col("done") | F.col("truncated")).alias("has_ending"))
    excluded_df = terminal_flags_df.withColumn(
        "counted", is_counted_segment(F.col("has_ending"))
    ).filter(~F.col("counted"))

    # Replicate each segment's first step into the previous segment, whose last step needs it for next_state.
    exploded_df = cleaned_df.withColumn(
        "segment_no", F.explode(F.sequence(_segment_no(segment_steps, -1), "home"))
    )
    counted_df = _aggregate_segment_steps(exploded_df, ["state", "action"]).join(
        excluded_df, SEGMENT_KEY, "left_anti"
    )

    def with_next_state(step: Column, index: Column) -> Column:
        next_step = F.get("steps", index + 1)
        return step.withField(
            "next_state",
            F.when(next_step["step_no"] - 1 == step["step_no"], next_step["state"]),
        )

    transitions_df = counted_df.select(
        *SEGMENT_KEY, F.inline(F.transform("steps", with_next_state))
    )
    valid_df = transitions_df.filter(F.col("segment_no") == segment_no).dropna(
        subset=["state", "action", "reward"]
    )
    return valid_df.select(
        "episode_id", "step_no", "state", "action", "reward", "done", "next_state"
    )


def _segment_no(segment_steps: int, offset: int = 0) -> Column:
    """Return the segment of ``step_no + offset``, shifted so step 0, which every episode has, is not a boundary."""
    return F.floor((F.col("step_no").cast("bigint") + offset + 1) / segment_steps)


def _clean_steps(steps: DataFrame) -> DataFrame:
    flags = {name: F.coalesce(name, F.lit(False)) for name in ("done", "truncated")}
    return steps.withColumns({"reward": finite("reward"), **flags})


def _aggregate_segment_steps(
    steps: DataFrame, payload_cols: Sequence[str]
) -> DataFrame:
    step_struct = F.struct("step_no", "reward", "done", "truncated", *payload_cols)
    segments_df = steps.groupBy(*SEGMENT_KEY).agg(
        F.sort_array(F.collect_set(step_struct)).alias("steps")
    )
    terminal_position = F.array_position(
        F.transform("steps", lambda step: step["done"] | step["truncated"]), True
    )
    return segments_df.withColumn("_ending_at", terminal_position.cast("int")).select(
        *SEGMENT_KEY,
        F.when(F.col("_ending_at") > 0, F.slice("steps", 1, "_ending_at"))
        .otherwise(F.col("steps"))
        .alias("steps"),
    )
