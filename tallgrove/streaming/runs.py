"""Streaming job that upserts run reports into a table of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallgrove.operators.runs import REPORT_ORDER, current_runs
from tallgrove.sources.incremental import UpsertTable
from tallgrove.streaming.job import StreamJob


def upsert_runs(reports: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest report for each run into ``<folder>/runs``, replacing the entire row.

    Reports are versioned, so the stream is stateless: a stale or duplicate report never overwrites
    the stored one.
    """
    runs = UpsertTable(
        reports.sparkSession, f"{folder}/runs", reports.schema, ["run_id"], REPORT_ORDER
    )
    return StreamJob(
        reports,
        lambda df, batch_id: runs.write(current_runs(df), batch_id),
        runs.read,
        folder,
    )
