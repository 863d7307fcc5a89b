"""Skew-resistant top-k and exact row positions within groups of any size.

A plain window function sorts each group in a single task. These operators either limit each group to
its top rows before the shuffle, or range-partition it into blocks that are sorted in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallgrove.workspace import checkpoint

BLOCK_COLUMN = "_block"


def preview(df: DataFrame, key_columns: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the rows with the lowest keys, using a per-partition top-k rather than a global sort."""
    return df.orderBy(*key_columns).limit(limit)


def top_k_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark also applies the limit on the map side, so a hot key shuffles at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_columns`` values."""
    return top_k_per_group(
        df, key_columns, [F.desc(name) for name in version_columns], 1
    ).drop("rank_no")


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into evenly sized, numbered blocks for :func:`with_running_count`.

    The range boundaries come from a sample, so the result is checkpointed to ensure that downstream
    readers and retried tasks all see the same blocks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def with_running_count(
    blocked_df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[str],
    weight_column: str | None = None,
) -> DataFrame:
    """Add ``position``, the count (or total weight) of preceding rows in the group, and ``group_size``.

    ``blocked_df`` must have a ``BLOCK_COLUMN`` that is non-decreasing along ``order_by`` within each group,
    and no nulls in ``group_columns``. Each block is counted and sorted independently; only the block totals
    are combined per group.
    """
    row_weight = F.col(weight_column) if weight_column else F.lit(1)
    block_keys = [*group_columns, BLOCK_COLUMN]
    group_window = Window.partitionBy(*group_columns)
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            *block_keys,
            (
                F.sum("_size").over(group_window.orderBy(BLOCK_COLUMN)) - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted_df = blocked_df.withColumn(
        "position", F.sum(row_weight).over(running_window) - row_weight
    ).join(offsets_df, block_keys)
    return counted_df.withColumn("position", F.col("_offset") + F.col("position")).drop(
        BLOCK_COLUMN, "_offset"
    )
