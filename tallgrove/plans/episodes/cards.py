"""Card game jobs: returns per policy, and offline policy learning from logged episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import broadcast_if_small
from tallgrove.functions.arrays import flatten_state
from tallgrove.operators.episodes.returns import (
    episode_returns,
    gain_over_baseline,
    return_stats,
)
from tallgrove.operators.episodes.steps import build_transitions
from tallgrove.operators.episodes.tabular import (
    apply_policy,
    evaluate_policy,
    fit_q_table,
)
from tallgrove.operators.profile import histogram
from tallgrove.operators.sampling import seeded_hash
from tallgrove.sources.sinks import write_table
from tallgrove.sources.tables import read_table
from tallgrove.workspace import checkpoint, resolve_output_folder

STATE_COLUMNS = ("player_sum", "dealer_card", "usable_ace")
BASELINE_POLICY = "random"
DISCOUNT = 0.99

# Maximum number of steps evaluated per episode.
MAX_STEPS = 100_000

# Histogram bin edges for losses, draws, wins and bonus wins.
RETURN_BIN_EDGES = (-1.5, -0.5, 0.5, 1.25, 1.75)


def learn_card_policy(
    steps_df: DataFrame, output: str, discount: float = DISCOUNT
) -> DataFrame:
    """Fit a Q-table on the logged steps, write it to ``<output>/policy`` and return the reloaded table."""
    return write_table(
        fit_q_table(_build_transitions(steps_df), discount), f"{output}/policy"
    )


def card_episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total reward of each logged episode, up to its first terminal or truncated step."""
    returns_df = episode_returns(
        read_table(spark, data_dir, "card_steps").filter(F.col("step_no") < MAX_STEPS)
    )
    has_ended = (F.col("ending") != "open").alias("ended")
    return returns_df.select(
        "episode_id", "policy_name", "step_count", "total_reward", has_ended
    )


def card_policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each policy's returns, and its gain over the random baseline."""
    stats_df = checkpoint(return_stats(card_episode_returns(spark, data_dir)))
    return stats_df.withColumn(
        "gain_over_random", gain_over_baseline(stats_df, BASELINE_POLICY)
    )


def card_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each policy's losses, draws, wins and bonus wins."""
    counts_df = histogram(
        card_episode_returns(spark, data_dir),
        "total_reward",
        RETURN_BIN_EDGES,
        ["policy_name"],
    )
    return counts_df.withColumnRenamed("row_count", "episodes")


def card_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw steps to training transitions with flattened integer states."""
    return _build_transitions(
        read_table(spark, data_dir, "card_steps")
    ).withColumnRenamed("action", "action_code")


def card_policy_learning_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Fit a Q-table on the logs of all policies, and save it as the learned policy."""
    policy_df = learn_card_policy(
        read_table(spark, data_dir, "card_steps"),
        resolve_output_folder(spark, output),
        discount,
    )
    state = F.col("state")
    return policy_df.select(
        state[0].alias("player_sum"),
        state[1].alias("dealer_card"),
        (state[2] == 1).alias("usable_ace"),
        F.col("action").alias("action_code"),
        "visits",
        "q_value",
        "is_greedy",
    )


def card_greedy_actions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the learned policy to every logged state, and flag whether the logged action matches the greedy one."""
    steps_df = read_table(spark, data_dir, "card_steps")
    policy_df = learn_card_policy(steps_df, resolve_output_folder(spark, output))
    logged_actions_df = steps_df.select(
        "episode_id", "step_no", *STATE_COLUMNS, "action_code"
    ).distinct()
    greedy_actions_df = apply_policy(
        logged_actions_df, flatten_state(STATE_COLUMNS), policy_df
    )
    matches_greedy = (F.col("action_code") == F.col("greedy_action")).alias("agrees")
    return greedy_actions_df.select(
        "episode_id", "step_no", "greedy_action", "q_value", matches_greedy
    )


def card_learned_policy_evaluation(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42
) -> DataFrame:
    """Estimate a learned policy's return from the initial states of each logged policy, using cross-fitting.

    Episodes are hashed into folds. For each fold, a policy is trained on the other folds, then held fixed and evaluated
    without discounting on that fold, so no episode is used both to select and to evaluate an action. ``learned_return``
    is the mean value of the initial states, and ``logged_return`` is the mean observed return of the same episodes.
    ``left_out`` counts episodes excluded from both means because their initial state is missing, or their fold
    never logs the learned action for that state.
    """
    if folds < 2:
        raise ValueError("cross-fitting needs at least two folds")
    steps_df = read_table(spark, data_dir, "card_steps")
    episode_fold = F.pmod(seeded_hash(["episode_id"], seed), F.lit(folds)).cast("int")

    def prefix_with_fold(state: Column) -> Column:
        """Prepend the fold number to the state so that all folds can be solved together."""
        return F.concat(F.array("fold"), state)

    transitions_df = checkpoint(_build_transitions(steps_df))
    fold_state_cols = {
        name: prefix_with_fold(F.col(name)) for name in ("state", "next_state")
    }
    train_df = transitions_df.withColumn(
        "fold", F.explode(F.array_remove(F.lit(list(range(folds))), episode_fold))
    )
    policies_df = fit_q_table(train_df.withColumns(fold_state_cols), DISCOUNT)
    state_values_df = checkpoint(
        evaluate_policy(
            transitions_df.withColumn("fold", episode_fold).withColumns(
                fold_state_cols
            ),
            policies_df,
        )
    )

    first_steps_df = steps_df.filter(F.col("step_no") == 0).withColumn(
        "fold", episode_fold
    )
    initial_states_df = first_steps_df.select(
        "episode_id", prefix_with_fold(flatten_state(STATE_COLUMNS)).alias("state")
    ).distinct()
    initial_values_df = initial_states_df.join(
        broadcast_if_small(state_values_df), "state"
    )
    episodes_df = card_episode_returns(spark, data_dir).join(
        initial_values_df, "episode_id", "left"
    )
    has_value = F.col("value").isNotNull()
    return episodes_df.groupBy("policy_name").agg(
        F.count_if(has_value).alias("episodes"),
        F.count_if(~has_value).alias("left_out"),
        F.avg(F.when(has_value, F.col("total_reward"))).alias("logged_return"),
        F.avg("value").alias("learned_return"),
    )


def _build_transitions(steps_df: DataFrame) -> DataFrame:
    return build_transitions(
        steps_df, flatten_state(STATE_COLUMNS), F.col("action_code")
    )
