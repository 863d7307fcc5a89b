"""Size checks and scheduling utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tens of megabytes for rows with a few fixed-width columns.
MAX_BROADCAST_ROWS = 500_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def collect_if_small(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = frame.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame that must be small, such as a model, raising ValueError if it exceeds ``max_rows``."""
    table = collect_if_small(frame, max_rows)
    if table is None:
        raise ValueError(f"too many {description}: more than {max_rows:,}")
    return table


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``frame`` has at most ``max_rows`` rows; otherwise leave it to a shuffle join.

    The count triggers an extra scan, so the DataFrame should be materialized or checkpointed.
    """
    return F.broadcast(frame) if frame.count() <= max_rows else frame


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows that can be read without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan that already has enough partitions, as any large one does, is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Each batch is copied several times off-heap, so ten thousand documents would use hundreds of megabytes
    per executor. The setting is read at execution time, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def with_pushdown_barrier(frame: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst inlines a column's expression into each filter that it pushes down. It cannot push a
    filter below the generator that produces its input, so the value is wrapped in a one-row explode.
    """
    return frame.withColumn(name, F.explode(F.array(expression)))


def columns_except(frame: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of ``frame`` that are not in ``excluded``, such as an operator's pass-through columns."""
    return [name for name in frame.columns if name not in excluded]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_jobs: int = 8,
) -> list[Result]:
    """Run one Spark job per item concurrently. Return the results in input order, or raise the first error."""
    with ThreadPoolExecutor(max_jobs) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_parallel_jobs(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run several independent jobs concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
