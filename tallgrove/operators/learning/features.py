"""Feature scaling, one-hot encoding and class weights.

MLlib's scalers use the sample standard deviation and uninterpolated quartiles, and map a column with
zero spread to all zeros, which erases rare binary flags. The transforms here are instead fitted with
aggregations and applied as SQL with the fitted parameters inlined as literals. They therefore run as
built-in pipeline stages, which support saving, loading and streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import (
    collect_bounded,
    create_local_dataframe,
    columns_except,
    run_parallel_jobs,
)
from tallgrove.functions.numbers import double_sql, finite
from tallgrove.operators.learning.roles import ColumnRoles
from tallgrove.operators.profile import exact_quartiles
from tallgrove.operators.sampling import count_classes
from tallgrove.sources.sinks import write_table

MAX_INDICATORS = 10_000

_SCALING_SCHEMA = "column_name string, centre double, spread double"


@dataclass(frozen=True)
class ScalingParams:
    """Per-column parameters for ``(x - centre) / spread``. The centre is None if there were no values to fit."""

    figures: Mapping[str, tuple[float | None, float]]

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression for each scaled column. Non-finite values become null."""
        return {
            name: f"(if(abs(double(`{name}`)) < double('inf'), `{name}`, NULL) - {double_sql(centre)})"
            f" / {double_sql(spread)}"
            for name, (centre, spread) in self.figures.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.expressions().items()}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a table with one row per column."""
        param_rows = [(name, *params) for name, params in self.figures.items()]
        write_table(create_local_dataframe(spark, param_rows, _SCALING_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScalingParams:
        """Load parameters written by :meth:`save`."""
        param_rows = spark.read.schema(_SCALING_SCHEMA).parquet(path).collect()
        return cls({name: (centre, spread) for name, centre, spread in param_rows})


Scaler = Callable[[DataFrame, Sequence[str]], ScalingParams]


def standard_scale(train: DataFrame, columns: Sequence[str]) -> ScalingParams:
    """Fit the mean and population standard deviation of finite values. A standard deviation of 0 becomes 1."""
    aggregations = [
        F.array(F.min(value), F.max(value), F.avg(value), F.stddev_pop(value))
        for value in map(finite, columns)
    ]
    params = {}
    for name, (min_value, max_value, mean, stddev) in zip(
        columns, train.agg(*aggregations).first() if columns else ()
    ):
        # Floating-point error can give a constant column a tiny nonzero standard deviation.
        params[name] = (
            (min_value, 1.0) if min_value == max_value else (mean, stddev or 1.0)
        )
    return ScalingParams(params)


def robust_scale(train: DataFrame, columns: Sequence[str]) -> ScalingParams:
    """Fit the exact median and interquartile range (IQR) of finite values. An IQR of 0 becomes 1."""
    params = {
        name: (stats.median, (stats.q3 - stats.q1) or 1.0)
        for name, stats in exact_quartiles(train, columns).items()
    }
    return ScalingParams({name: params.get(name, (None, 1.0)) for name in columns})


def identity_scaler(train: DataFrame, columns: Sequence[str]) -> ScalingParams:
    """Return parameters that leave values unscaled."""
    return ScalingParams({name: (0.0, 1.0) for name in columns})


@dataclass(frozen=True)
class OneHotEncoding:
    """One indicator per known category code of each column. Null and unseen codes encode as all zeros."""

    codes: Mapping[str, Sequence[int | str]]

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression for each indicator, keyed by names like ``education_level_3``."""
        return {
            f"{name}_{code}": f"int(`{name}` <=> {_to_sql_literal(code)})"
            for name, codes in self.codes.items()
            for code in codes
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``indicators``, a 0/1 array, and ``active_names``, the names of the indicators set to 1."""
        indicators = F.expr(f"array({', '.join(self.expressions().values())})").cast(
            "array<int>"
        )
        active_names = [
            F.when(
                F.col(name).isin(list(codes)),
                F.concat(F.lit(f"{name}_"), F.col(name).cast("string")),
            )
            for name, codes in self.codes.items()
        ]
        return df.withColumns(
            {
                "indicators": indicators,
                "active_names": F.array_compact(F.array(*active_names)),
            }
        )


def fit_one_hot(train: DataFrame, columns: Sequence[str]) -> OneHotEncoding:
    """Collect the sorted distinct integer or string codes of each column in a single scan."""
    if not columns:
        return OneHotEncoding({})
    distinct_codes_df = train.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("_rows")
    )
    table = collect_bounded(
        distinct_codes_df, MAX_INDICATORS, "category codes to encode"
    )
    return OneHotEncoding(
        {name: sorted(table[name].drop_null().to_pylist()) for name in columns}
    )


def fit_feature_pipeline(
    train: DataFrame, roles: ColumnRoles, scaler: Scaler = standard_scale
) -> PipelineModel:
    """Fit the stages that add a ``features`` vector: scaled numeric features, then one-hot indicators."""
    scaling, encoding = run_parallel_jobs(
        train.sparkSession,
        lambda: scaler(train, roles.numeric),
        lambda: fit_one_hot(train, roles.categorical),
    )
    expressions = scaling.expressions() | encoding.expressions()
    sql_by_column = {
        _feature_column_name(index, name): sql
        for index, (name, sql) in enumerate(expressions.items())
    }
    select_list = ", ".join(
        f"{sql} AS `{column}`" for column, sql in sql_by_column.items()
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(sql_by_column), outputCol="features"),
        ]
    )


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the feature names of a fitted or reloaded pipeline, in feature vector order."""
    return list(_slots(model))


def encode_features(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the encoded values that the pipeline's classifier receives, as columns named after the features."""
    column_by_feature = _slots(model)
    encoded_columns = [
        F.col(column).alias(name) for name, column in column_by_feature.items()
    ]
    return (
        model.stages[0]
        .transform(df)
        .select(*columns_except(df, *column_by_feature), *encoded_columns)
    )


def with_balanced_weights(
    df: DataFrame, label_column: str, class_counts: Mapping | None = None
) -> DataFrame:
    """Add ``row_weight`` so that the weights sum to the row count and every class has the same total weight.

    Class counts are computed from ``df`` unless ``class_counts`` is given.
    """
    counts = {
        label: count
        for label, count in (class_counts or count_classes(df, label_column)).items()
        if count
    }
    weight = F.lit(None).cast("double")
    for label, count in counts.items():
        weight = F.when(
            F.col(label_column) == label, sum(counts.values()) / (len(counts) * count)
        ).otherwise(weight)
    return df.withColumn("row_weight", weight)


def _to_sql_literal(code: int | str) -> str:
    """Return the SQL literal for a category code. Strings are hex-encoded so they need no escaping."""
    return f"string(X'{code.encode().hex()}')" if isinstance(code, str) else str(code)


def _feature_column_name(index: int, name: str) -> str:
    """Return a valid, unique column name from which the feature name can be decoded."""
    escaped = quote(name, safe="").replace(".", "%2E").replace("__", "%5F%5F")
    return f"x{index}_{escaped}"


def _slots(model: PipelineModel) -> dict[str, str]:
    assembler = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    return {
        unquote(column.partition("_")[2]): column for column in assembler.getInputCols()
    }
