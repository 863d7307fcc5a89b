"""Reports on tracked training runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallgrove.operators import runs
from tallgrove.operators.schedule import monthly_dates
from tallgrove.sources.run_log import RunLog
from tallgrove.sources.tables import read_table, stream_table
from tallgrove.streaming.runs import upsert_runs
from tallgrove.workspace import resolve_output_folder


def run_table_listing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write run reports to the run log, then list each logged run's parameters, metrics and artifacts."""
    run_log = RunLog(spark, f"{resolve_output_folder(spark, output)}/run_log")
    run_log.log_reports(read_table(spark, data_dir, "run_reports"))
    entries = runs.run_entries(run_log.runs())
    return entries.select(
        "run_id",
        "entry_kind",
        "entry_name",
        "experiment_id",
        "text_value",
        "number_value",
    )


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest F1 in each experiment, with its hyperparameters and model path."""
    hyperparams = [
        runs.param(name) for name in ("n_estimators", "max_depth", "learning_rate")
    ]
    return runs.best_run(
        read_table(spark, data_dir, "run_reports"),
        "f1",
        [*hyperparams, runs.model_path()],
    )


def model_metric_by_month(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 10, 1),
    last: date = date(2025, 4, 1),
) -> DataFrame:
    """Pivot accuracy and fit time by month for each model in each monthly experiment."""
    months = monthly_dates(first.replace(day=1), last)
    return runs.metric_by_period(
        read_table(spark, data_dir, "run_reports"), ["accuracy", "fit_seconds"], months
    )


def monthly_champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly run's champion model and accuracy, alongside those of the previous run date."""
    return runs.champion_history(read_table(spark, data_dir, "run_reports"))


def run_artifact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the experiment name, trial name and date-stamped model path for each run."""
    return runs.run_labels(read_table(spark, data_dir, "run_reports"))


def run_report_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed reports into one row per run, handling late, corrected and duplicate reports."""
    runs_df = upsert_runs(
        stream_table(spark, data_dir, "run_reports"),
        resolve_output_folder(spark, output),
    ).catch_up()
    metadata_columns = (
        "run_id",
        "report_id",
        "experiment_id",
        "run_name",
        "run_status",
        "logged_at",
    )
    return runs_df.select(
        *metadata_columns, runs.metric("f1"), runs.metric("accuracy"), runs.model_path()
    )
