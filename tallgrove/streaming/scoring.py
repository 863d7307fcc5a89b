"""Streaming jobs that validate and score raw JSON requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import cached
from tallgrove.operators.learning.scoring import Model, score_requests
from tallgrove.operators.records import Field
from tallgrove.sources.incremental import AppendTable, UpsertTable
from tallgrove.streaming.job import StreamJob


def score_stream(
    requests: DataFrame,
    key: str,
    fields: Sequence[Field],
    model: Model,
    folder: str,
    alert_class: int | None = None,
) -> StreamJob:
    """Score and deduplicate requests, appending valid ones to ``<folder>/scored``.

    Invalid requests are appended to ``<folder>/quarantine`` with their rejection reason. If ``alert_class``
    is set, requests predicted as that class are also appended to ``<folder>/alerts``, and the job reads
    back that table instead of the scored one.
    """
    scored_df = _score_and_deduplicate(requests, key, fields, model)
    spark = requests.sparkSession
    scored_schema = scored_df.drop("reason", "raw_body").schema
    scored_table = AppendTable(spark, f"{folder}/scored", scored_schema)
    alerts_table = AppendTable(spark, f"{folder}/alerts", scored_schema)
    quarantine_table = AppendTable(
        spark,
        f"{folder}/quarantine",
        scored_df.drop("probability", "prediction").schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if alert_class is not None:
                alerts_table.write(
                    batch_df.filter(F.col("prediction") == alert_class), batch_id
                )
            scored_table.write(batch_df.filter(F.col("reason").isNull()), batch_id)
            quarantine_table.write(
                batch_df.filter(F.col("reason").isNotNull()), batch_id
            )

    return StreamJob(
        scored_df,
        write_batch,
        scored_table.read if alert_class is None else alerts_table.read,
        folder,
    )


def count_stream(
    requests: DataFrame,
    key: str,
    fields: Sequence[Field],
    model: Model,
    group_by: Sequence[Column | str],
    folder: str,
    alert_class: int = 0,
) -> StreamJob:
    """Maintain ``requests``, ``rejected``, ``alerts`` and ``mean_probability`` per group in ``<folder>/counts``.

    Each batch upserts only the groups it affects. Late requests are still counted in their own group.
    """
    counts = (
        _score_and_deduplicate(requests, key, fields, model)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("requests"),
            F.count("reason").alias("rejected"),
            F.count_if(F.col("prediction") == alert_class).alias("alerts"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    table = UpsertTable(
        requests.sparkSession,
        f"{folder}/counts",
        counts.schema,
        key=counts.columns[: len(group_by)],
    )
    return StreamJob(counts, table.write, table.read, folder, output_mode="update")


def _score_and_deduplicate(
    requests: DataFrame, key: str, fields: Sequence[Field], model: Model
) -> DataFrame:
    """Score requests and deduplicate them by ``key``.

    Duplicates can arrive arbitrarily far apart, so the state store retains every key, but no other columns.
    Deduplicating after scoring avoids shuffling the bodies of valid requests.
    """
    return score_requests(requests, fields, model).dropDuplicates([key])
