"""Numeric expressions for missing values, safe division, tie handling and bucketing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to nine decimal places are treated as ties, so rankings do not depend on floating-point noise.
TIE_SCALE = 1e9

# Stricter than Spark's cast, which also accepts "7d", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def as_double(value: Column | str) -> Column:
    """Cast a column, given by name or as an expression, to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for infinity or NaN (which Spark sorts above infinity), null for null."""
    return F.abs(as_double(value)) < float("inf")


def all_finite(values: Iterable[Column | str]) -> Column:
    """Check that all values are finite numbers."""
    return reduce(lambda left, right: left & right, map(is_finite, values), F.lit(True))


def finite(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    return F.when(is_finite(value), as_double(value))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, or return null. Exponents and surrounding spaces are allowed."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_sort_key(score: Column | str) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties."""
    return F.rint(as_double(score) * TIE_SCALE)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def bucket_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the number of ascending ``edges`` at or below ``value``. Null and NaN yield null."""
    bucket = F.when(value.isNull() | F.isnan(value), F.lit(None))
    for index, edge in enumerate(edges):
        bucket = bucket.when(value < edge, index)
    return bucket.otherwise(len(edges))


def double_sql(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles, sent to the JVM in a single call regardless of length."""
    return F.expr(f"array({', '.join(map(double_sql, values))})").cast("array<double>")
