"""Key, label and feature column roles, and filters for selecting training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.functions.numbers import all_finite


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles. ``key`` identifies a row; ``label`` is 1 for the positive class and 0 for the negative class."""

    key: tuple[str, ...]
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns, numeric followed by categorical."""
        return self.numeric + self.categorical


def select_role_columns(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Select the key, feature and label columns, in that order."""
    return df.select(*roles.key, *roles.features, roles.label)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns`` (all columns by default)."""
    columns = list(df.columns if columns is None else columns)
    float_columns = [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]
    is_complete = all_finite(float_columns)
    for name in columns:
        is_complete &= F.col(name).isNotNull()
    return df.filter(is_complete)


def filter_labelled(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return df.filter(F.col(roles.label).isin(0, 1))


def select_trainable_rows(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the key, feature and label columns of labelled rows with no missing or non-finite features."""
    return drop_incomplete(
        select_role_columns(filter_labelled(df, roles), roles), roles.features
    )
