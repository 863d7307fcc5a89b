"""Streaming ingestion of CSV files into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import cached, repartition_if_needed
from tallgrove.operators.records import Field, parse_csv_files
from tallgrove.sources.incremental import AppendTable
from tallgrove.streaming.job import StreamJob


def ingest_new_files(
    files: DataFrame, fields: Sequence[Field], folder: str
) -> StreamJob:
    """Append each file's valid lines to ``<folder>/lines`` and its invalid lines to ``<folder>/quarantine``."""
    lines = parse_csv_files(files, fields)
    spark = files.sparkSession
    valid_table = AppendTable(
        spark, f"{folder}/lines", lines.drop("line_status", "raw_line").schema
    )
    quarantine_table = AppendTable(
        spark,
        f"{folder}/quarantine",
        lines.drop(*[field.column for field in fields]).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("line_status") == "ok"
        with cached(
            parse_csv_files(repartition_if_needed(batch_df), fields)
        ) as parsed_df:
            valid_table.write(parsed_df.filter(is_valid), batch_id)
            quarantine_table.write(parsed_df.filter(~is_valid), batch_id)

    return StreamJob(files, process_batch, valid_table.read, folder)
