"""DuckDB SQL fragments shared by the job packages' ``sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence


def parse_decimal(expr: str) -> str:
    """Build an expression that parses a decimal string as a double, or null if it is invalid or non-finite."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def all_finite(columns: Sequence[str]) -> str:
    """Build a predicate that checks that all columns are finite."""
    return " AND ".join(f"isfinite({name}::DOUBLE)" for name in columns)


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def extract_json_numbers(
    table: str, key: str, field_names: Sequence[str], columns: Sequence[str]
) -> str:
    """Build a query that extracts top-level numeric fields from the JSON ``record`` column, one row per key.

    If a field name is repeated, its last occurrence is used.
    """
    aggregates = ", ".join(
        f"arg_max_null(number, id) FILTER (name = '{name}') AS {column}"
        for name, column in zip(field_names, columns)
    )
    return f"""
        SELECT {key}, {aggregates}
        FROM (SELECT {key}, field.id, field.key AS name, {parse_decimal("(field.value ->> '$')")} AS number
              FROM {table}, json_each(record) AS field)
        GROUP BY {key}"""


def tree_scores(
    table: str, key: str, features: Sequence[str], model_names: Sequence[str]
) -> str:
    """Build a query that scores ``table`` by traversing every tree of the given models.

    Adds ``model_name``, ``leaf_sum``, ``probability`` and ``prediction`` columns.
    """
    feature_value = f"CASE node.feature {' '.join(f'WHEN {name!r} THEN {name}::DOUBLE' for name in features)} END"
    return f"""
        WITH RECURSIVE walk AS (
            SELECT {key}, model_name, tree_no, node_no FROM {table} JOIN tree_nodes ON node_no = 0
            WHERE model_name IN {list(model_names)}
            UNION ALL
            SELECT {key}, model_name, tree_no,
                   if(if(coalesce(isnan({feature_value}), true), missing_left, {feature_value} <= threshold), left_no, right_no)
            FROM walk JOIN tree_nodes AS node USING (model_name, tree_no, node_no) JOIN {table} USING ({key})
            WHERE left_no <> -1),
        totals AS (
            SELECT {key}, model_name, sum(leaf_value) AS leaf_sum,
                   if(model_kind = 'forest', avg(leaf_value), 1 / (1 + exp(-sum(leaf_value)))) AS probability
            FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no)
            WHERE left_no = -1 GROUP BY {key}, model_name, model_kind)
        SELECT *, (probability > 0.5)::INT AS prediction FROM {table} JOIN totals USING ({key})"""


def confusion_counts(predicted: str, label: str) -> str:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, where ``predicted`` is the predicate for class 1."""
    return f"""
        count(*) FILTER (({predicted}) AND {label} = 1) AS tp, count(*) FILTER (({predicted}) AND {label} = 0) AS fp,
        count(*) FILTER (NOT ({predicted}) AND {label} = 1) AS fn,
        count(*) FILTER (NOT ({predicted}) AND {label} = 0) AS tn"""


ACCURACY = safe_divide("tp + tn", "tp + fp + fn + tn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
