"""Tests for offline policy learning and evaluation from logged episodes."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tallgrove.execution import create_local_dataframe
from tallgrove.plans.episodes import cards, lander, sql
from tallgrove.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, load_rows, run_sql


def test_card_q_values_greedy_actions_and_policy_evaluation(spark, tables):
    transitions = run_sql(tables, sql.CARD_TRANSITIONS).to_pylist()
    q_values = brute_force.compute_action_values(transitions, 0.99)
    visits = Counter(
        (tuple(transition["state"]), transition["action_code"])
        for transition in transitions
    )
    greedy_policy = {}
    for state in {state for state, _ in q_values}:
        action_values = {
            action: value
            for (other, action), value in q_values.items()
            if other == state
        }
        greedy_policy[state] = min(
            action
            for action, value in action_values.items()
            if max(action_values.values()) - value <= 1e-9
        )

    expected_q_table = [
        (
            state[0],
            state[1],
            bool(state[2]),
            action,
            visits[state, action],
            value,
            action == greedy_policy[state],
        )
        for (state, action), value in q_values.items()
    ]
    assert_same_rows(cards.card_policy_learning_run(spark, tables), expected_q_table)

    expected_actions = set()
    for step in load_rows(tables, "card_steps"):
        state = (step["player_sum"], step["dealer_card"], step["usable_ace"])
        action = greedy_policy.get(state)
        matches_logged = (
            None
            if None in (action, step["action_code"])
            else action == step["action_code"]
        )
        expected_actions.add(
            (
                step["episode_id"],
                step["step_no"],
                action,
                q_values.get((state, action)),
                matches_logged,
            )
        )
    assert_same_rows(cards.card_greedy_actions(spark, tables), list(expected_actions))

    episode_counts = Counter(
        episode["policy_name"]
        for episode in run_sql(tables, sql.CARD_RETURNS).to_pylist()
    )
    estimates = cards.card_learned_policy_evaluation(spark, tables).collect()
    assert {
        row.policy_name: row.episodes + row.left_out for row in estimates
    } == episode_counts
    # The house edge makes the expected return negative for every policy.
    assert (
        sum(row.episodes * row.learned_return for row in estimates if row.episodes) < 0
    )


def test_policy_evaluation_recovers_true_return_with_noisy_rewards(spark, tmp_path):
    """Each of 600 initial states is visited about 20 times, and the expected return is 0.5 for either action."""
    rng, steps = np.random.default_rng(8), []
    for episode_id in range(12_000):
        initial_state = rng.integers(600)
        action = rng.integers(2)
        noise = rng.choice([-1.0, 1.0])
        if action:
            steps.append(
                (
                    episode_id,
                    0,
                    "random",
                    None,
                    initial_state,
                    1,
                    False,
                    1,
                    noise,
                    False,
                    False,
                )
            )
            steps.append(
                (episode_id, 1, "random", None, -1, 1, False, 0, 0.5, True, False)
            )
        else:
            steps.append(
                (
                    episode_id,
                    0,
                    "random",
                    None,
                    initial_state,
                    1,
                    False,
                    0,
                    noise + 0.5,
                    True,
                    False,
                )
            )
    steps.append((-1, 1, "opening lost", None, -1, 1, False, 0, 0.5, True, False))
    create_local_dataframe(spark, steps, SCHEMAS["card_steps"]).write.parquet(
        f"{tmp_path}/card_steps.parquet"
    )

    missing_first_step, random_policy = sorted(
        cards.card_learned_policy_evaluation(spark, str(tmp_path)).collect()
    )
    assert tuple(missing_first_step) == ("opening lost", 0, 1, None, None)
    assert (
        random_policy.learned_return == pytest.approx(0.5, abs=0.04)
        and 0 < random_policy.left_out < 600
    )
    biased_estimate = (
        cards.card_policy_learning_run(spark, str(tmp_path))
        .filter("is_greedy")
        .groupBy()
        .avg("q_value")
    )
    assert biased_estimate.first()[0] > 0.62


def test_lander_policy_covers_valid_observations_and_resembles_best_logged_policy(
    spark, tables
):
    steps = {
        (row["episode_id"], row["step_no"]): row
        for row in load_rows(tables, "lander_steps")
    }
    observations = {
        key: np.array(row["observation"] or [], float) for key, row in steps.items()
    }
    valid_keys = [
        key
        for key, values in observations.items()
        if len(values) == 8 and np.isfinite(values).all()
    ]
    predictions = lander.lander_policy_learning(spark, tables).collect()
    assert sorted(row[:2] for row in predictions) == sorted(valid_keys)
    assert all(
        -1 <= row.main_thrust <= 1 and -1 <= row.side_thrust <= 1 for row in predictions
    )

    def mean_thrust_gap(policy_name):
        gaps = [
            row.thrust_gap
            for row in predictions
            if steps[row[:2]]["policy_name"] == policy_name
        ]
        return fmean(gap for gap in gaps if gap is not None)

    best_policy = max(
        run_sql(tables, sql.LANDER_POLICY_STATS).to_pylist(),
        key=lambda row: row["mean_return"],
    )
    assert mean_thrust_gap(best_policy["policy_name"]) < 0.7 * mean_thrust_gap("random")
