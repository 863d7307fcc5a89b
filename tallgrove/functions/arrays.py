"""Array expressions for feature vectors, state arrays and key-value entries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallgrove.functions.numbers import as_double, is_finite


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced multiple times."""
    return F.get(F.transform(F.array(value), func), 0)


def assemble_features(columns: Sequence[str]) -> Column:
    """Assemble the named columns, in order, into an array of doubles."""
    return F.array(*map(as_double, columns))


def flatten_state(columns: Sequence[str]) -> Column:
    """Combine integer and boolean columns into one integer array, or return null if any of them is null."""
    state = F.array(*[F.col(name).cast("int") for name in columns])
    return F.when(F.forall(state, lambda x: x.isNotNull()), state)


def is_valid_vector(values: Column | str, length: int) -> Column:
    """Check that an array contains exactly ``length`` numbers, all finite."""
    return (F.array_size(values) == length) & F.forall(values, is_finite)


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two arrays of doubles."""
    diffs = F.zip_with(left, right, lambda a, b: a - b)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def last_value_for_key(entries: Column | str, key: str) -> Column:
    """Return the last value for ``key`` in an array of ``(k, v)`` entries, or null if the key is absent."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["k"] == key), F.lit(-1)
    )["v"]
