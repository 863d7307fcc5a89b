"""Fitted Q iteration on logged transitions from a discrete environment (Ernst, Geurts and Wehenkel, 2005)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrove.execution import (
    broadcast_if_small,
    collect_if_small,
    create_local_dataframe,
)
from tallgrove.workspace import checkpoint

# Actions whose Q-values are within this tolerance are considered tied.
GREEDY_TOLERANCE = 1e-9

MAX_LOCAL_OUTCOMES = 200_000

_VALUES_SCHEMA = "state array<int>, action int, visits bigint, q_value double"


def fit_q_table(
    transitions: DataFrame,
    discount: float = 0.99,
    tolerance: float = 1e-12,
    max_local_outcomes: int = MAX_LOCAL_OUTCOMES,
) -> DataFrame:
    """Return one row per observed ``state`` and ``action``, with its ``visits``, ``q_value`` and ``is_greedy``.

    A Q-value is the mean of the reward plus the discounted maximum Q-value of the next state, which is 0
    for terminal and unknown states. Q-values are initialized to 0 and updated until none changes by more
    than ``tolerance``. Ties for the greedy action are broken by the lowest action number.

    The logs are read once and aggregated to counts per state, action and next state. That table scales with
    the state-action space rather than the log volume. With at most ``max_local_outcomes`` rows, iteration
    runs in memory on the driver; otherwise each iteration is a distributed join.
    """
    if not 0 <= discount < 1:
        raise ValueError(f"the discount must be at least 0 and below 1, not {discount}")
    q_values_df = _solve_action_values(
        transitions, discount, tolerance, math.inf, max_local_outcomes
    )
    state_window = Window.partitionBy("state")
    with_max_q_df = q_values_df.withColumn("_best", F.max("q_value").over(state_window))
    greedy_action = F.min(
        F.when(F.col("_best") - F.col("q_value") <= GREEDY_TOLERANCE, F.col("action"))
    ).over(state_window)
    return with_max_q_df.withColumn("is_greedy", F.col("action") == greedy_action).drop(
        "_best"
    )


def apply_policy(df: DataFrame, state: Column, q_table: DataFrame) -> DataFrame:
    """Add ``greedy_action`` and its ``q_value`` from a fitted Q-table; both are null for unseen states."""
    greedy_df = q_table.filter("is_greedy").select(
        F.col("state").alias("_state"),
        F.col("action").alias("greedy_action"),
        "q_value",
    )
    return (
        df.withColumn("_state", state)
        .join(broadcast_if_small(greedy_df), "_state", "left")
        .drop("_state")
    )


def evaluate_policy(
    transitions: DataFrame,
    q_table: DataFrame,
    horizon: int = 1_000,
    tolerance: float = 1e-12,
    max_local_outcomes: int = MAX_LOCAL_OUTCOMES,
) -> DataFrame:
    """Estimate the undiscounted ``value`` of following the greedy policy from each ``state`` for ``horizon`` steps.

    Use held-out transitions, as evaluating on the Q-table's training data gives optimistically biased estimates.
    A state is returned only if its greedy action appears in the transitions. In subsequent states where it does
    not, evaluation falls back to the logged behaviour policy.
    """
    greedy_df = q_table.filter("is_greedy").select("state", "action")
    logged_df = checkpoint(
        transitions.select("state", "action", "reward", "done", "next_state")
    )
    observed_greedy_df = greedy_df.join(
        logged_df.select("state", "action").distinct(), ["state", "action"], "left_semi"
    )
    observed_greedy_df = broadcast_if_small(
        checkpoint(observed_greedy_df.withColumnRenamed("action", "greedy_action"))
    )
    on_policy_df = logged_df.join(observed_greedy_df, "state", "left").filter(
        F.coalesce("greedy_action", "action") == F.col("action")
    )
    values_df = _solve_action_values(
        on_policy_df.withColumn("action", F.lit(0)),
        1.0,
        tolerance,
        horizon,
        max_local_outcomes,
    )
    return values_df.join(observed_greedy_df, "state", "left_semi").select(
        "state", F.col("q_value").alias("value")
    )


def _solve_action_values(
    transitions: DataFrame,
    discount: float,
    tolerance: float,
    max_updates: float,
    max_local_outcomes: int,
) -> DataFrame:
    next_state = F.when(~F.col("done"), F.col("next_state")).alias("next_state")
    outcomes = checkpoint(
        transitions.groupBy("state", "action", next_state).agg(
            F.count("*").alias("visits"), F.sum("reward").alias("reward_sum")
        )
    )
    local_outcomes = collect_if_small(outcomes, max_local_outcomes)
    if local_outcomes is None:
        return _iterate_on_cluster(outcomes, discount, tolerance, max_updates)
    return _iterate_in_memory(
        transitions.sparkSession, local_outcomes, discount, tolerance, max_updates
    )


def _max_remaining_updates(delta: float, discount: float, tolerance: float) -> float:
    """Return an upper bound on the updates needed to converge, as each one contracts ``delta`` by the discount.
    This ensures termination when floating-point precision prevents convergence within the tolerance.
    """
    if delta <= tolerance or discount == 0:
        return 0
    return (
        math.inf
        if discount == 1
        else math.ceil(math.log(tolerance / delta) / math.log(discount))
    )


def _iterate_in_memory(
    spark: SparkSession,
    outcomes: pa.Table,
    discount: float,
    tolerance: float,
    remaining_updates: float,
) -> DataFrame:
    # Sort so that floating-point sums are deterministic regardless of input row order.
    rows = sorted(
        (
            tuple(row["state"]),
            row["action"],
            tuple(row["next_state"] or ()),
            row["visits"],
            row["reward_sum"],
        )
        for row in outcomes.to_pylist()
    )
    if not rows:
        return create_local_dataframe(spark, [], _VALUES_SCHEMA)
    states, actions, next_states, counts, reward_sums = zip(*rows)
    state_action_to_index = {
        pair: index for index, pair in enumerate(dict.fromkeys(zip(states, actions)))
    }
    state_to_index = {state: index for index, state in enumerate(dict.fromkeys(states))}
    state_action_indices = np.array(
        [state_action_to_index[pair] for pair in zip(states, actions)]
    )
    next_state_indices = np.array(
        [state_to_index.get(state, len(state_to_index)) for state in next_states]
    )
    state_offsets = np.unique(
        [state_to_index[state] for state, _ in state_action_to_index], return_index=True
    )[1]
    counts = np.array(counts)
    reward_sums = np.array(reward_sums)
    visits = np.bincount(state_action_indices, counts)

    q_values = np.zeros(len(state_action_to_index))
    while remaining_updates > 0:
        state_values = np.append(np.maximum.reduceat(q_values, state_offsets), 0.0)
        new_q_values = (
            np.bincount(
                state_action_indices,
                reward_sums + discount * counts * state_values[next_state_indices],
            )
            / visits
        )
        remaining_updates = min(
            remaining_updates - 1,
            _max_remaining_updates(
                np.abs(new_q_values - q_values).max(), discount, tolerance
            ),
        )
        q_values = new_q_values
    result_rows = [
        (list(state), action, int(visits[index]), q_values[index])
        for (state, action), index in state_action_to_index.items()
    ]
    return create_local_dataframe(spark, result_rows, _VALUES_SCHEMA)


def _iterate_on_cluster(
    outcomes: DataFrame, discount: float, tolerance: float, remaining_updates: float
) -> DataFrame:
    key_cols = ["state", "action"]
    # Aggregate rewards once, outside the loop. Terminal outcomes have a null next state and are excluded from the joins.
    sum_exprs = [F.sum(name).alias(name) for name in ("visits", "reward_sum")]
    q_values_df = checkpoint(
        outcomes.groupBy(*key_cols).agg(*sum_exprs, F.lit(0.0).alias("q_value"))
    )
    non_terminal_df = outcomes.filter(F.col("next_state").isNotNull())
    while remaining_updates > 0:
        state_values_df = q_values_df.groupBy(F.col("state").alias("next_state")).agg(
            F.max("q_value").alias("best")
        )
        joined_df = non_terminal_df.join(state_values_df, "next_state")
        future_values_df = joined_df.groupBy(*key_cols).agg(
            F.sum(F.col("visits") * F.col("best")).alias("future")
        )
        new_q_value = (
            F.col("reward_sum") + discount * F.coalesce("future", F.lit(0.0))
        ) / F.col("visits")
        updated_cols = {
            "q_value": new_q_value,
            "change": F.abs(new_q_value - F.col("q_value")),
        }
        q_values_df = checkpoint(
            q_values_df.join(future_values_df, key_cols, "left")
            .withColumns(updated_cols)
            .drop("future")
        )
        remaining_updates = min(
            remaining_updates - 1,
            _max_remaining_updates(
                q_values_df.agg(F.max("change")).first()[0], discount, tolerance
            ),
        )
    return q_values_df.select(*key_cols, "visits", "q_value")
