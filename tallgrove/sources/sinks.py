"""Batch writers. Each reads back and returns its output, so downstream steps avoid recomputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import map_concurrently
from tallgrove.operators.sampling import get_train_test
from tallgrove.sources.files import CSV_OPTIONS, read_csv
from tallgrove.sources.filesystem import require_safe_to_overwrite

SECTION = "section"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet, overwriting any previous output."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as CSV with a header, overwriting any previous output."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    has_string_columns = any(dtype == "string" for _, dtype in rows.dtypes)
    return read_csv(rows.sparkSession, path, rows.schema, multi_line=has_string_columns)


def write_split(split_df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write a train/test split as CSV to ``<folder>/train`` and ``<folder>/test``."""
    write_args = zip(get_train_test(split_df), (f"{folder}/train", f"{folder}/test"))
    train_df, test_df = map_concurrently(
        split_df.sparkSession, lambda args: write_csv(*args), write_args
    )
    return train_df, test_df


def write_with_quarantine(rows: DataFrame, path: str, is_rejected: Column) -> DataFrame:
    """Write accepted and rejected rows to separate partitions in a single pass.

    ``<path>/section=accepted`` and ``<path>/section=quarantine`` are each a Parquet table. The returned
    DataFrame covers both; :func:`accepted` and :func:`get_quarantined_rows` each read only one partition.
    """
    require_safe_to_overwrite(rows.sparkSession, path)
    tagged_df = rows.withColumn(
        SECTION, F.when(is_rejected, QUARANTINE).otherwise(ACCEPTED)
    )
    tagged_df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=SECTION
    )
    return rows.sparkSession.read.schema(tagged_df.schema).parquet(path)


def accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows of a table written by :func:`write_with_quarantine`."""
    return df.filter(F.col(SECTION) == ACCEPTED).drop(SECTION)


def get_quarantined_rows(df: DataFrame) -> DataFrame:
    """Return the rejected rows of a table written by :func:`write_with_quarantine`."""
    return df.filter(F.col(SECTION) == QUARANTINE).drop(SECTION)
