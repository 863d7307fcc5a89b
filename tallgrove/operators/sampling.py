"""Seeded sampling, train/test splits and fold assignment with exact counts.

Rows are ordered pseudo-randomly by hashing their unique key with the seed, so results are
deterministic regardless of input partitioning or task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallgrove.execution import collect_bounded
from tallgrove.operators.ordering import BLOCK_COLUMN, with_running_count

MAX_CLASSES = 256

_HASH_BITS = 64
_BITS_PER_PASS = 12
_BLOCKS_PER_PARTITION = 16
_MAX_SORTED_ROWS = 1_000_000


class _HashBucket(NamedTuple):
    """The rows of a class that share a hash ``prefix``, with the 1-based ``rank`` of the target row among them."""

    prefix: int
    rank: int
    size: int


class Holdout(NamedTuple):
    """A train/test split: the rows tagged with ``split_name``, and the training row count per class."""

    rows: DataFrame
    train_sizes: dict[Hashable, int]

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return get_train_test(self.rows)[0]

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return get_train_test(self.rows)[1]


def seeded_hash(key_cols: Sequence[str], seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and key columns."""
    return F.xxhash64(F.lit(seed), *key_cols)


def sample_n(df: DataFrame, key_cols: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all if there are fewer, and add a 1-based ``draw_no``."""
    order_cols = [seeded_hash(key_cols, seed), *key_cols]
    sampled_df = df.orderBy(*order_cols).limit(n)
    return sampled_df.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("draw_no"), "*"
    )


def with_random_position(
    df: DataFrame, key_cols: Sequence[str], group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add ``position``, the row's 0-based index in an independent, uniformly random permutation of its group."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = (num_partitions * _BLOCKS_PER_PARTITION).bit_length()
    hashed_df = df.withColumn("_hash", seeded_hash([*group_cols, *key_cols], seed))
    blocked_df = hashed_df.withColumn(
        BLOCK_COLUMN, F.shiftright("_hash", _HASH_BITS - block_bits)
    )
    return with_running_count(blocked_df, group_cols, ["_hash", *key_cols]).select(
        *df.columns, "position"
    )


def assign_stratified_folds(
    df: DataFrame, key_cols: Sequence[str], label_col: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a 0-based ``fold_no``. Within each class, fold sizes differ by at most one row."""
    positioned_df = with_random_position(df, key_cols, [label_col], seed)
    return positioned_df.withColumn(
        "fold_no", (F.col("position") % num_folds).cast("int")
    ).drop("position")


def count_classes(df: DataFrame, label_col: str) -> dict[Hashable, int]:
    """Return the row count for each non-null label."""
    counts_df = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"))
        .count()
    )
    return {
        row["label"]: row["count"]
        for row in collect_bounded(counts_df, MAX_CLASSES, "classes").to_pylist()
    }


def allocate_test_quotas(
    class_sizes: Mapping[Hashable, int], test_size: Fraction | float
) -> dict[Hashable, int]:
    """Allocate ``ceil(total_rows * test_size)`` test rows to classes by largest remainder, breaking ties by label."""
    total_rows = sum(class_sizes.values())
    test_fraction = (
        test_size
        if isinstance(test_size, Fraction)
        else Fraction(test_size).limit_denominator()
    )
    test_count = math.ceil(total_rows * test_fraction)
    quotas = {
        label: size * test_count // total_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(class_sizes[label] * test_count % total_rows), label),
    )
    for label in by_remainder[: test_count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    test_size: Fraction | float,
    seed: int,
    max_sorted_rows: int = _MAX_SORTED_ROWS,
) -> DataFrame:
    """Run :func:`stratified_holdout` and return only the DataFrame."""
    return stratified_holdout(
        df, key_cols, label_col, test_size, seed, max_sorted_rows
    ).rows


def stratified_holdout(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    test_size: Fraction | float,
    seed: int,
    max_sorted_rows: int = _MAX_SORTED_ROWS,
) -> Holdout:
    """Add ``split_name`` ('train' or 'test'), giving each class exactly its quota of test rows.

    Avoids shuffling the input rows. Hash histograms narrow down each class's cutoff until at most
    ``max_sorted_rows`` keys per class remain to be sorted. Each row is then assigned by comparing
    its sort key with the cutoff for its class.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    sort_key = F.struct(seeded_hash(key_cols, seed).alias("_hash"), *key_cols)
    sort_keys_df = df.select(F.col(label_col).alias("label"), sort_key.alias("place"))
    sort_key_type = sort_keys_df.schema["place"].dataType

    cutoffs, train_sizes = _find_test_cutoffs(sort_keys_df, test_size, max_sorted_rows)
    is_test = F.lit(False)
    for label, cutoff in cutoffs.items():
        is_test |= (F.col(label_col) == label) & (
            sort_key <= F.struct(*map(F.lit, cutoff)).cast(sort_key_type)
        )
    return Holdout(
        df.withColumn("split_name", F.when(is_test, "test").otherwise("train")),
        train_sizes,
    )


def get_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, dropping ``split_name``."""
    train_df, test_df = (
        split_df.filter(F.col("split_name") == name).drop("split_name")
        for name in ("train", "test")
    )
    return train_df, test_df


def _find_test_cutoffs(
    sort_keys_df: DataFrame, test_size: Fraction | float, max_sorted_rows: int
) -> tuple[dict, dict]:
    """Return the last test row's sort key for each class with a nonzero quota, and every class's training row count."""
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _compute_hash_histograms(sort_keys_df, shift)
    if None in histograms:
        raise ValueError("rows without a label cannot be stratified")
    sizes = {label: sum(counts.values()) for label, counts in histograms.items()}
    quotas = allocate_test_quotas(sizes, test_size)
    buckets = {
        label: _find_bucket_for_rank(histograms[label], quota)
        for label, quota in quotas.items()
        if quota
    }

    while shift > 0 and any(
        bucket.size > max_sorted_rows for bucket in buckets.values()
    ):
        candidates_df = _filter_to_buckets(sort_keys_df, buckets, shift)
        shift = max(shift - _BITS_PER_PASS, 0)
        histograms = _compute_hash_histograms(candidates_df, shift)
        buckets = {
            label: _find_bucket_for_rank(histograms[label], bucket.rank)
            for label, bucket in buckets.items()
        }

    is_cutoff = F.lit(False)
    for label, bucket in buckets.items():
        is_cutoff |= (F.col("label") == label) & (F.col("rank") == bucket.rank)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("place"))
    cutoffs_df = (
        _filter_to_buckets(sort_keys_df, buckets, shift)
        .withColumn("rank", rank)
        .filter(is_cutoff)
    )
    return dict(cutoffs_df.select("label", "place").collect()), {
        label: sizes[label] - quotas[label] for label in sizes
    }


def _compute_hash_histograms(
    sort_keys_df: DataFrame, shift: int
) -> dict[Hashable, dict[int, int]]:
    counts_df = sort_keys_df.groupBy(
        "label", F.shiftright("place._hash", shift).alias("prefix")
    ).count()
    histograms = defaultdict(dict)
    for row in collect_bounded(
        counts_df, MAX_CLASSES << _BITS_PER_PASS, "class buckets"
    ).to_pylist():
        histograms[row["label"]][row["prefix"]] = row["count"]
    if len(histograms) > MAX_CLASSES:
        raise ValueError(f"too many classes: more than {MAX_CLASSES}")
    return histograms


def _find_bucket_for_rank(histogram: Mapping[int, int], rank: int) -> _HashBucket:
    for prefix, size in sorted(histogram.items()):
        if rank <= size:
            return _HashBucket(prefix, rank, size)
        rank -= size
    raise RuntimeError("the input changed while it was being split")


def _filter_to_buckets(
    sort_keys_df: DataFrame, buckets: Mapping[Hashable, _HashBucket], shift: int
) -> DataFrame:
    in_bucket = F.lit(False)
    for label, bucket in buckets.items():
        in_bucket |= (F.col("label") == label) & (
            F.shiftright("place._hash", shift) == bucket.prefix
        )
    return sort_keys_df.filter(in_bucket)
