"""The tables behind the usual charts of Shapley values. All take the output of ``shap_values``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.functions.numbers import rounded_sort_key

# Contributions closer to zero than this have no sign.
SIGN_TOLERANCE = 1e-12


def shap_table(explained: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key and ``feature``, with ``feature_value``, ``contribution`` and ``base_value``."""
    terms = [
        F.struct(*_contribution_columns(name))
        for name in _explained_feature_names(explained)
    ]
    return explained.select(*key, F.inline(F.array(*terms)), "base_value")


def shap_waterfall(
    explained: DataFrame, key: Sequence[str], max_lines: int = 10
) -> DataFrame:
    """Each row's contributions from the largest down, with the running total from the base value.

    If there are more features than lines, the last line, 'other', sums the smallest ones.
    """
    features = sorted(_explained_feature_names(explained))
    terms = [
        F.struct(
            -rounded_sort_key(F.abs(amount)),
            F.lit(number).alias("feature_no"),
            amount.alias("amount"),
        )
        for number, amount in enumerate(map(_contribution, features))
    ]
    values = F.array(*[F.col("feature_values")[name] for name in features]).alias(
        "values"
    )
    ranked = explained.select(
        *key, "base_value", values, F.sort_array(F.array(*terms)).alias("terms")
    )

    named = len(features) if len(features) <= max_lines else max_lines - 1
    amounts = F.slice("terms.amount", 1, named)
    if named < len(features):
        rest = F.slice("terms.amount", max_lines, len(features))
        amounts = F.concat(
            amounts,
            F.array(
                F.aggregate(rest, F.lit(0.0), lambda total, amount: total + amount)
            ),
        )
    shown = ranked.select(
        *key, "base_value", "values", "terms.feature_no", amounts.alias("amounts")
    )
    # An inner explode would be given a filter for empty lists, which computes all contributions again.
    lines = shown.select(
        "*", F.posexplode_outer("amounts").alias("position", "contribution")
    )

    position = F.col("position")
    feature_no = F.when(position < named, F.get("feature_no", position))
    so_far = (
        F.when(position >= line, F.get("amounts", line)).otherwise(0.0)
        for line in range(named + 1)
    )
    return lines.select(
        *key,
        (position + 1).alias("line_no"),
        F.coalesce(F.get(F.lit(features), feature_no), F.lit("other")).alias("feature"),
        F.get("values", feature_no).alias("feature_value"),
        "contribution",
        sum(so_far, F.col("base_value")).alias("running_total"),
    )


def shap_signs(explained: DataFrame, key: Sequence[str]) -> DataFrame:
    """The sorted names of the features that are ``raising`` and ``lowering`` each row's output."""
    contributions = {
        name: _contribution(name) for name in _explained_feature_names(explained)
    }
    return explained.select(
        *key,
        _positive_features(contributions).alias("raising"),
        _negative_features(contributions).alias("lowering"),
    )


def common_drivers(explained: DataFrame, group: Sequence[str]) -> DataFrame:
    """The features that raise (``raising_all``) or lower (``lowering_all``) every row of a group.

    A feature raises all rows if its least contribution is positive, so two numbers per feature are all
    that a group of any size has to shuffle.
    """
    features = _explained_feature_names(explained)
    return explained.groupBy(*group).agg(
        F.count("*").alias("row_count"),
        _positive_features(
            {name: F.min(_contribution(name)) for name in features}
        ).alias("raising_all"),
        _negative_features(
            {name: F.max(_contribution(name)) for name in features}
        ).alias("lowering_all"),
    )


def shap_summary(explained: DataFrame) -> DataFrame:
    """The features ranked by mean absolute contribution, ties by name, with their extreme contributions."""

    def summary(name: str) -> Column:
        contribution = _contribution(name)
        mean_abs = F.avg(F.abs(contribution))
        return F.struct(
            (-rounded_sort_key(mean_abs)).alias("order"),
            F.lit(name).alias("feature"),
            mean_abs.alias("mean_abs"),
            F.min(contribution).alias("min_contribution"),
            F.max(contribution).alias("max_contribution"),
        )

    ranked = explained.agg(
        F.sort_array(F.array(*map(summary, _explained_feature_names(explained)))).alias(
            "ranked"
        )
    )
    return ranked.select(F.posexplode("ranked").alias("position", "entry")).select(
        "entry.feature",
        (F.col("position") + 1).alias("rank_no"),
        "entry.mean_abs",
        "entry.min_contribution",
        "entry.max_contribution",
    )


def leading_features(explained: DataFrame, count: int = 5) -> list[str]:
    """The names of the most influential features, the strongest first."""
    return [
        row.feature
        for row in sorted(
            shap_summary(explained).collect(), key=lambda row: row.rank_no
        )
    ][:count]


def shap_dependence(
    explained: DataFrame, key: Sequence[str], count: int = 5
) -> DataFrame:
    """Each row's value and contribution for the leading features, beside its ``probability``.

    The input is read twice, first to rank the features, so it should be a stored table.
    """
    leaders = enumerate(leading_features(explained, count), start=1)
    terms = [
        F.struct(F.lit(rank_no).alias("rank_no"), *_contribution_columns(name))
        for rank_no, name in leaders
    ]
    long = explained.select(*key, F.inline(F.array(*terms)), "probability")
    return long.select(
        *key, "feature", "rank_no", "feature_value", "contribution", "probability"
    )


def _explained_feature_names(explained: DataFrame) -> list[str]:
    return explained.schema["contributions"].dataType.names


def _contribution(name: str) -> Column:
    return F.col("contributions")[name]


def _contribution_columns(name: str) -> list[Column]:
    value = F.col("feature_values")[name]
    return [
        F.lit(name).alias("feature"),
        value.alias("feature_value"),
        _contribution(name).alias("contribution"),
    ]


def _positive_features(contributions: Mapping[str, Column]) -> Column:
    return _names_where(
        {name: value > SIGN_TOLERANCE for name, value in contributions.items()}
    )


def _negative_features(contributions: Mapping[str, Column]) -> Column:
    return _names_where(
        {name: value < -SIGN_TOLERANCE for name, value in contributions.items()}
    )


def _names_where(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )
