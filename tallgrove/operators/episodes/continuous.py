"""Offline learning of a continuous control policy with advantage-weighted regression (Peng et al., 2019).

The policy imitates the logged actions, giving more weight to those with a higher advantage. It stays
close to the behaviour policy, because the logs provide no evidence about other actions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import map_concurrently
from tallgrove.functions.numbers import double_sql
from tallgrove.operators.vectors import to_matrix
from tallgrove.workspace import checkpoint

# Clip advantages at this multiple of the mean absolute advantage so that a few outliers cannot dominate the fit.
MAX_RELATIVE_ADVANTAGE = 3.0

_RIDGE_PENALTY = 1e-6


def with_advantage(transitions: DataFrame, discount: float) -> DataFrame:
    """Add ``advantage``: the reward plus the next state's discounted value, minus the current state's value.

    The value function is quadratic in the state and is fitted in one pass by least-squares temporal
    difference learning (Bradtke and Barto, 1996). Tasks compute partial sums of the normal equations, and only
    that small system is solved on the driver. A step that is not done and has no next state has advantage 0.
    """
    has_outcome = F.col("done") | F.col("next_state").isNotNull()
    effective_discount = F.when(F.col("done"), 0.0).otherwise(discount)
    next_state = F.coalesce("next_state", "state")
    observed_df = transitions.filter(has_outcome).select(
        "state",
        next_state.alias("next_state"),
        "reward",
        effective_discount.alias("continuation"),
    )
    sums_df = (
        observed_df.mapInArrow(_normal_equations, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    entries = np.array([total for _, total in sorted(sums_df.collect())])
    if entries.size == 0:
        raise ValueError("the logs hold no step with a known outcome")
    augmented_matrix = entries.reshape(int(np.sqrt(entries.size)), -1)
    matrix = augmented_matrix[:, :-1]
    target = augmented_matrix[:, -1]
    coefficients = np.linalg.lstsq(
        matrix + _RIDGE_PENALTY * np.diag(np.abs(matrix.diagonal())), target
    )[0]

    @F.arrow_udf("double")
    def predict_value(states: pa.Array) -> pa.Array:
        return pa.array(_quadratic_terms(states) @ coefficients)

    advantage = (
        F.col("reward")
        + effective_discount * predict_value(next_state)
        - predict_value("state")
    )
    return transitions.withColumn(
        "advantage", F.when(has_outcome, advantage).otherwise(0.0)
    )


def fit_control_policy(
    transitions: DataFrame,
    discount: float = 0.99,
    temperature: float = 1.0,
    action_range: tuple[float, float] = (-1.0, 1.0),
) -> PipelineModel:
    """Fit a linear controller to transitions whose ``state`` and ``action`` are arrays of doubles.

    The model adds ``policy_action`` to any DataFrame with a ``state`` column. A lower ``temperature`` gives
    more weight to high-advantage steps; it is expressed in units of the mean absolute advantage.
    """
    advantages_df = checkpoint(
        with_advantage(checkpoint(transitions), discount).select(
            "state", "action", "advantage"
        )
    )
    state_dim, action_dim, mean_abs_advantage = advantages_df.agg(
        F.max(F.array_size("state")),
        F.max(F.array_size("action")),
        F.avg(F.abs("advantage")),
    ).first()

    input_cols = [f"state_{dim}" for dim in range(state_dim)]
    state_cols_sql = ", ".join(
        f"state[{dim}] AS {name}" for dim, name in enumerate(input_cols)
    )
    feature_pipeline = PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {state_cols_sql} FROM __THIS__"),
            VectorAssembler(inputCols=input_cols, outputCol="features"),
        ]
    )
    weight = F.exp(
        _clip(F.col("advantage") / (mean_abs_advantage or 1.0), MAX_RELATIVE_ADVANTAGE)
        / temperature
    )
    weighted_df = feature_pipeline.transform(advantages_df).withColumn(
        "row_weight", weight
    )

    def fit_action_model(dim: int):
        regression = LinearRegression(
            weightCol="row_weight",
            predictionCol=f"action_{dim}",
            regParam=_RIDGE_PENALTY,
        )
        return regression.fit(weighted_df.withColumn("label", F.get("action", dim)))

    action_models = map_concurrently(
        transitions.sparkSession, fit_action_model, range(action_dim)
    )
    low, high = map(double_sql, action_range)
    clipped_actions_sql = ", ".join(
        f"least(greatest(action_{dim}, {low}), {high})" for dim in range(action_dim)
    )
    action_assembler = SQLTransformer(
        statement=f"SELECT *, array({clipped_actions_sql}) AS policy_action FROM __THIS__"
    )
    return PipelineModel([*feature_pipeline.stages, *action_models, action_assembler])


def _clip(value: Column, bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(-bound)), F.lit(bound))


def _quadratic_terms(states: pa.Array) -> np.ndarray:
    """Expand states into degree-2 polynomial features: an intercept, linear terms, squares and pairwise products."""
    with_intercept = np.column_stack([np.ones(len(states)), to_matrix(states)])
    i, j = np.triu_indices(with_intercept.shape[1])
    return with_intercept[:, i] * with_intercept[:, j]


def _normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = _quadratic_terms(batch["state"])
        next_features = _quadratic_terms(batch["next_state"])
        td_features = (
            features - batch["continuation"].to_numpy()[:, None] * next_features
        )
        partial_sums = (
            features.T @ np.column_stack([td_features, batch["reward"].to_numpy()])
        ).ravel()
        yield pa.record_batch(
            {"cell": np.arange(partial_sums.size), "amount": partial_sums}
        )
