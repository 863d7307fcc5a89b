"""Tests for multi-segment episodes and for fitting policies from transitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.operators.episodes.continuous import fit_control_policy
from tallgrove.operators.episodes.returns import (
    episode_returns,
    gain_over_baseline,
    return_stats,
)
from tallgrove.operators.episodes.steps import build_transitions
from tallgrove.operators.episodes.tabular import fit_q_table
from tallgrove.streaming.episodes import upsert_finished_episodes
from tests.support import INF, NAN, assert_same_rows

STEP_SCHEMA = "episode_id bigint, step_no int, policy_name string, reward double, done boolean, truncated boolean"


def make_transitions_df(spark, rows, state_type):
    action_type = "int" if state_type == "int" else "array<double>"
    schema = f"state array<{state_type}>, action {action_type}, reward double, done boolean, next_state array<{state_type}>"
    return create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def episodes():
    """Return (logged steps, valid steps) per episode. Valid steps end with the first done or truncated step."""
    rng = random.Random(4)
    flags = [False] * 30 + [None, None, True]
    result = []
    for episode_id in range(60):
        step_numbers = [
            step_no
            for step_no in [*range(-3, 14), 2**31 - 2, 2**31 - 1]
            if rng.random() < 0.85
        ]
        rewards = rng.choices(
            [1.0, -2.5, 0.25, 4.0, None, NAN, INF], k=len(step_numbers)
        )
        steps = [
            (episode_id, step_no, f"p{step_no}", reward, *rng.choices(flags, k=2))
            for step_no, reward in zip(step_numbers, rewards)
        ]
        end_index = next(
            (i for i, step in enumerate(steps) if step[4] or step[5]), len(steps)
        )
        result.append((steps, steps[: end_index + 1]))
    return result


def make_shuffled_steps_with_duplicates(episodes):
    rows = [step for steps, _ in episodes for step in steps]
    return random.Random(5).sample(rows + rows[::3], len(rows) + len(rows[::3]))


def has_reward(step):
    return step[3] is not None and np.isfinite(step[3])


def expected_return(valid_steps, step_cap):
    episode_id, last_step, _, _, done, truncated = valid_steps[-1]
    total_reward = float(sum(step[3] for step in valid_steps if has_reward(step)))
    capped_reward = float(
        sum(step[3] for step in valid_steps if has_reward(step) and step[1] < step_cap)
    )
    status = "done" if done else "truncated" if truncated else "open"
    return (
        episode_id,
        valid_steps[0][2],
        len(valid_steps),
        last_step,
        total_reward,
        capped_reward,
        status,
    )


@pytest.mark.parametrize("segment_steps", [1, 4, 1024])
def test_returns_and_transitions_are_independent_of_segment_size(
    spark, episodes, segment_steps
):
    steps_df = create_local_dataframe(
        spark, make_shuffled_steps_with_duplicates(episodes), STEP_SCHEMA
    )
    assert_same_rows(
        episode_returns(steps_df, 5, segment_steps),
        [expected_return(valid_steps, 5) for _, valid_steps in episodes],
    )

    expected = []
    for _, valid_steps in episodes:
        states = {step[1]: step[2] for step in valid_steps}
        expected += [
            (*s[:3], 0, s[3], bool(s[4]), states.get(s[1] + 1))
            for s in valid_steps
            if has_reward(s)
        ]
    assert_same_rows(
        build_transitions(steps_df, F.col("policy_name"), F.lit(0), segment_steps),
        expected,
    )


def test_late_arriving_steps_update_episodes_across_segments(
    spark, episodes, tmp_path, folder
):
    rows = make_shuffled_steps_with_duplicates(episodes)
    input_dir = str(tmp_path / "inbox")
    for batch_no in range(3):
        create_local_dataframe(spark, rows[batch_no::3], STEP_SCHEMA).coalesce(
            1
        ).write.parquet(input_dir, mode="append")
    stream_df = (
        spark.readStream.schema(STEP_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    expected = [expected_return(valid_steps, INF) for _, valid_steps in episodes]
    assert_same_rows(
        upsert_finished_episodes(stream_df, folder, 4).catch_up(),
        [row for row in expected if row[-1] != "open"],
    )


def test_gain_over_missing_baseline_is_null(spark):
    returns_df = create_local_dataframe(
        spark,
        [("a", 1.0), ("a", 3.0), ("b", 5.0)],
        "policy_name string, total_reward double",
    )
    stats_df = return_stats(returns_df)
    gains_df = stats_df.select(
        "*",
        gain_over_baseline(stats_df, "a"),
        gain_over_baseline(stats_df, "absent").alias("unknown"),
    )
    assert_same_rows(
        gains_df, [("a", 2, 2.0, 1.0, 0.0, None), ("b", 1, 5.0, 0.0, 3.0, None)]
    )


@pytest.mark.parametrize("max_local_outcomes", [100, 0])
def test_q_table_matches_for_local_and_distributed_fit(spark, max_local_outcomes):
    transitions = [
        ([0], 0, 1.0, False, [0]),
        ([0], 1, 0.0, False, [1]),
        ([0], 1, 1.0, False, [9]),
        ([1], 0, -3.0, True, [0]),
        ([1], 2, -1.0, False, None),
        ([1], 1, -1.0, True, None),
    ]
    q_table_df = fit_q_table(
        make_transitions_df(spark, transitions, "int"),
        0.1,
        max_local_outcomes=max_local_outcomes,
    )
    expected = [([0], 0, 1, 1 / 0.9, True), ([0], 1, 2, 0.45, False)]
    expected += [
        ([1], 0, 1, -3.0, False),
        ([1], 1, 1, -1.0, True),
        ([1], 2, 1, -1.0, False),
    ]
    assert_same_rows(q_table_df, expected, tolerance=1e-11)


def test_q_table_handles_non_terminating_cycle_and_empty_input(spark):
    cycle_df = make_transitions_df(
        spark, [([0], 0, 1e9, False, [1]), ([1], 0, -1e9 / 3, False, [0])], "int"
    )
    q_values_df = fit_q_table(cycle_df).filter("state[0] = 0").select("q_value")
    assert_same_rows(q_values_df, [(1e9 * (1 - 0.33) / (1 - 0.99**2),)])
    assert fit_q_table(cycle_df.limit(0)).isEmpty()


def test_control_policy_learns_delayed_reward_from_random_actions(spark):
    rng = np.random.default_rng(6)
    transitions = []
    for position, action in rng.uniform(-1, 1, (3_000, 2)).tolist():
        # The action has no immediate reward; only the next step rewards ending near zero.
        transitions.append(
            ([position, 0.0], [action], 0.0, False, [0.0, position + action])
        )
        transitions.append(
            ([0.0, position + action], [0.0], -((position + action) ** 2), True, None)
        )
    policy = fit_control_policy(
        make_transitions_df(spark, transitions, "double"), temperature=0.5
    )

    initial_states_df = create_local_dataframe(
        spark,
        [([position, 0.0],) for position in (-0.8, -0.3, 0.5, 50.0)],
        "state array<double>",
    )
    *in_range_rows, outlier_row = (
        policy.transform(initial_states_df)
        .select(F.col("state")[0], F.col("policy_action")[0])
        .collect()
    )
    assert all(
        abs(position + action) < 0.35 * abs(position)
        for position, action in in_range_rows
    )
    assert outlier_row[1] == -1
