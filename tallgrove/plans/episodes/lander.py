"""Lander jobs: returns per policy, and a thrust control policy learned from logged episodes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.functions.arrays import is_valid_vector, squared_distance
from tallgrove.operators.episodes.continuous import fit_control_policy
from tallgrove.operators.episodes.returns import (
    episode_returns,
    gain_over_baseline,
    return_stats,
)
from tallgrove.operators.episodes.steps import build_transitions
from tallgrove.sources.models import load_model, save_model
from tallgrove.sources.tables import read_table, stream_table
from tallgrove.streaming.episodes import upsert_finished_episodes
from tallgrove.workspace import checkpoint, resolve_output_folder

OBSERVATION_SIZE = 8
THRUST_SIZE = 2
BASELINE_POLICY = "random"
DISCOUNT = 0.99

# Baseline episodes are truncated after 100 steps. A landing succeeds with a return of at least 200,
# and a policy meets the goal if its mean return exceeds 50.
BASELINE_STEP_CAP = 100
SUCCESS_RETURN_THRESHOLD = 200
TARGET_MEAN_RETURN = 50


def learn_lander_policy(
    steps_df: DataFrame, output: str, discount: float = DISCOUNT
) -> PipelineModel:
    """Fit a thrust control policy, save it to ``<output>/models/policy`` and return the reloaded model."""
    transitions_df = build_transitions(
        steps_df,
        _null_if_malformed("observation", OBSERVATION_SIZE),
        _null_if_malformed("thrust", THRUST_SIZE),
    )
    model_path = f"{output}/models/policy"
    save_model(
        steps_df.sparkSession, fit_control_policy(transitions_df, discount), model_path
    )
    return load_model(steps_df.sparkSession, model_path)


def lander_episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total reward of each logged episode, both in full and under the baseline's 100-step cap."""
    return episode_returns(
        read_table(spark, data_dir, "lander_steps"), BASELINE_STEP_CAP
    ).drop("last_step")


def lander_policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each policy's return mean and standard deviation, its success rate and whether it meets the goal."""
    returns_df = episode_returns(read_table(spark, data_dir, "lander_steps"))
    stats_df = return_stats(
        returns_df, [F.avg(_is_success().cast("int")).alias("success_share")]
    )
    return stats_df.withColumn("meets_goal", F.col("mean_return") > TARGET_MEAN_RETURN)


def lander_baseline_comparison(
    spark: SparkSession, data_dir: str, step_cap: int = BASELINE_STEP_CAP
) -> DataFrame:
    """Compare each policy with the random baseline, truncating all episodes at ``step_cap`` for a fair comparison."""
    capped_steps_df = read_table(spark, data_dir, "lander_steps").filter(
        F.col("step_no") < step_cap
    )
    stats_df = checkpoint(return_stats(episode_returns(capped_steps_df)))
    return stats_df.withColumn(
        "gain_over_random", gain_over_baseline(stats_df, BASELINE_POLICY)
    )


def lander_returns_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each finished episode's return from a stream with late, out-of-order and duplicate steps."""
    episodes_df = upsert_finished_episodes(
        stream_table(spark, data_dir, "lander_steps"),
        resolve_output_folder(spark, output),
    ).catch_up()
    end_step = F.col("last_step").alias("end_step")
    success = _is_success().alias("success")
    return episodes_df.select(
        "episode_id", "policy_name", end_step, "step_count", "total_reward", success
    )


def lander_policy_learning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Fit and save a continuous control policy, and predict its action for each step with a valid observation.

    ``thrust_gap`` is the Euclidean distance between the predicted and logged thrust.
    """
    steps_df = read_table(spark, data_dir, "lander_steps")
    policy = learn_lander_policy(
        steps_df, resolve_output_folder(spark, output), discount
    )
    valid_steps_df = steps_df.filter(
        is_valid_vector("observation", OBSERVATION_SIZE)
    ).withColumnRenamed("observation", "state")
    policy_action = F.col("policy_action")
    thrust_gap = F.sqrt(
        squared_distance(policy_action, _null_if_malformed("thrust", THRUST_SIZE))
    ).alias("thrust_gap")
    thrust_cols = policy_action[0].alias("main_thrust"), policy_action[1].alias(
        "side_thrust"
    )
    return (
        policy.transform(valid_steps_df)
        .select("episode_id", "step_no", *thrust_cols, thrust_gap)
        .distinct()
    )


def _null_if_malformed(column: str, length: int) -> Column:
    return F.when(is_valid_vector(column, length), F.col(column))


def _is_success() -> Column:
    return F.col("total_reward") >= SUCCESS_RETURN_THRESHOLD
