"""Fit preprocessing and any MLlib classifier as a single pipeline model."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import cached, map_concurrently
from tallgrove.operators.learning.classifiers import VALIDATION_COLUMN
from tallgrove.operators.learning.features import (
    Scaler,
    with_balanced_weights,
    fit_feature_pipeline,
    standard_scale,
)
from tallgrove.operators.learning.large_forest import fit_large_forest, is_large_forest
from tallgrove.operators.learning.roles import ColumnRoles, select_role_columns
from tallgrove.operators.learning.shallow_forest import (
    fit_shallow_forest,
    is_shallow_forest,
)
from tallgrove.operators.sampling import count_classes, seeded_hash, stratified_holdout
from tallgrove.workspace import checkpoint

# Approximate overhead of launching a task and of merging its statistics per leaf, in rows routed through one tree.
_ROWS_WORTH_A_TASK, _ROWS_WORTH_A_LEAF = 4_000, 4
_MAX_TASK_ROWS = 200_000

# One in this many training rows is used for validation. Both seeds differ from those that jobs use for splits.
_VALIDATION_SPACING = 5
_VALIDATION_SEED, _FIT_SAMPLE_SEED = -1, -2

# Declaring both classes in the label metadata saves MLlib a scan and allows single-class training sets.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class PreprocessingConfig:
    """Settings for building a classifier's input: column roles, scaler and class balancing.

    If ``max_fit_rows`` is set, classifiers are fitted on a seeded, stratified sample of at most that many rows,
    which caps the size of models that grow with the data. Preprocessing is always fitted on all rows.
    ``max_task_rows`` is an approximate limit on rows per training task; within that limit, a lower ``task_cost``
    (per-task overhead, measured in rows) gives more tasks.
    """

    roles: ColumnRoles
    scaler: Scaler = standard_scale
    balanced: bool = False
    max_fit_rows: int | None = None
    max_task_rows: int = _MAX_TASK_ROWS
    task_cost: int = _ROWS_WORTH_A_TASK

    def suited_to(self, classifier: Estimator) -> PreprocessingConfig:
        """Return this config with ``task_cost`` tuned for a single classifier.

        A random forest routes every row through all its trees on each pass, so smaller partitions pay off,
        unless the trees are so deep that merging per-task statistics cancels out the gain.
        """
        if not isinstance(classifier, RandomForestClassifier):
            return self
        cost = (
            self.task_cost // classifier.getNumTrees()
            + _ROWS_WORTH_A_LEAF * 2 ** classifier.getMaxDepth()
        )
        return replace(self, task_cost=min(cost, self.task_cost))


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is encoded once and reused across classifiers.

    ``row_count`` is the total number of training rows, even if ``matrix`` holds only a sample of ``fit_count`` rows.
    """

    matrix: DataFrame
    encoder: PipelineModel
    row_count: int
    fit_count: int

    def fit(self, classifier: Estimator) -> PipelineModel:
        """Fit a probabilistic classifier that uses MLlib's default column names.

        A forest that may be too large for one process is trained and stored on the cluster. A shallow forest on a
        large dataset is trained block-wise and yields the same trees as MLlib.
        """
        weight_params = (
            {classifier.getParam("weightCol"): "row_weight"}
            if "row_weight" in self.matrix.columns
            else {}
        )
        estimator = classifier.copy(weight_params)
        if is_large_forest(estimator, self.fit_count):
            return PipelineModel(
                [*self.encoder.stages, fit_large_forest(self.matrix, estimator)]
            )
        if is_shallow_forest(self.matrix, estimator, self.fit_count):
            return PipelineModel(
                [
                    *self.encoder.stages,
                    fit_shallow_forest(self.matrix, estimator, self.fit_count),
                ]
            )
        return PipelineModel([*self.encoder.stages, estimator.fit(self.matrix)])


@dataclass(frozen=True)
class CandidateModel:
    """A fitted model and its training time."""

    model: PipelineModel
    fit_seconds: float


def prepare_training_set(
    train_df: DataFrame,
    config: PreprocessingConfig,
    class_counts: Mapping | None = None,
) -> TrainingSet:
    """Fit the preprocessing on complete, labelled rows and encode them.

    The input is scanned once if ``class_counts`` is known from the holdout split; otherwise it is counted first.
    The encoded rows are checkpointed because tree learners make hundreds of passes over them, so recovering
    from a lost executor takes one read instead of recomputing the full lineage.
    """
    roles = config.roles
    counts = class_counts or count_classes(train_df, roles.label)
    row_count = sum(counts.values())
    if row_count == 0:
        raise ValueError("there are no training rows")
    fit_count = min(row_count, config.max_fit_rows or row_count)

    with cached(
        _repartition_deterministically(
            select_role_columns(train_df, roles), config, row_count
        )
    ) as full_df:
        encoder, fit_df = fit_feature_pipeline(full_df, roles, config.scaler), full_df
        if fit_count < row_count:
            split = stratified_holdout(
                fit_df,
                roles.key,
                roles.label,
                Fraction(fit_count, row_count),
                _FIT_SAMPLE_SEED,
            )
            fit_df = _repartition_deterministically(split.test, config, fit_count)
            counts = {
                label: counts[label] - unsampled_count
                for label, unsampled_count in split.train_sizes.items()
            }
        columns = [
            "features",
            F.col(roles.label).cast("double").alias("label", metadata=_BINARY_LABEL),
            (seeded_hash(roles.key, _VALIDATION_SEED) % _VALIDATION_SPACING == 0).alias(
                VALIDATION_COLUMN
            ),
        ]
        if config.balanced:
            fit_df, columns = with_balanced_weights(fit_df, roles.label, counts), [
                *columns,
                "row_weight",
            ]
        return TrainingSet(
            checkpoint(encoder.transform(fit_df).select(*columns)),
            encoder,
            row_count,
            fit_count,
        )


def fit_pipeline(
    train_df: DataFrame, config: PreprocessingConfig, classifier: Estimator
) -> PipelineModel:
    """Fit the preprocessing and the classifier using only the training data."""
    return prepare_training_set(train_df, config.suited_to(classifier)).fit(classifier)


def train_candidates(
    training_set: TrainingSet, classifiers: Mapping[str, Estimator]
) -> dict[str, CandidateModel]:
    """Fit the named classifiers concurrently, raising if any fit fails."""

    def fit_candidate(classifier: Estimator) -> CandidateModel:
        start_time = time.perf_counter()
        model = training_set.fit(classifier)
        return CandidateModel(model, time.perf_counter() - start_time)

    return dict(
        zip(
            classifiers,
            map_concurrently(
                training_set.matrix.sparkSession, fit_candidate, classifiers.values()
            ),
        )
    )


def estimate_num_partitions(
    row_count: int,
    max_task_rows: int = _MAX_TASK_ROWS,
    task_cost: int = _ROWS_WORTH_A_TASK,
) -> int:
    """Return the number of partitions to use for an iterative learner.

    Each pass has a per-row cost and a per-partition merge cost; the square root balances the two
    until partitions would exceed ``max_task_rows``. Cluster size is deliberately ignored so that the
    model is reproducible across clusters.
    """
    optimal_partitions = math.sqrt(row_count / task_cost)
    return max(math.ceil(optimal_partitions), math.ceil(row_count / max_task_rows), 2)


def _repartition_deterministically(
    df: DataFrame, config: PreprocessingConfig, row_count: int
) -> DataFrame:
    """Repartition and sort by key for reproducibility, since MLlib's sampling depends on partition and row order."""
    key_columns = config.roles.key
    num_partitions = estimate_num_partitions(
        row_count, config.max_task_rows, config.task_cost
    )
    return df.repartition(num_partitions, *key_columns).sortWithinPartitions(
        *key_columns
    )
