"""Shared storage for checkpoints and for results without an explicit output path.

Everything is written under the folder configured in ``spark.checkpoint.dir``, so that it
survives executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

from tallgrove.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder and ensure that a checkpoint directory is set.

    The setting is optional only in local mode, which falls back to a temporary folder. On a cluster,
    a ``file:`` path triggers a warning because there is no way to verify that every node mounts it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallgrove-")
    elif folder.startswith("file:") and not sc.master.startswith("local"):
        warnings.warn(
            f"{folder} is safe only if every machine mounts the same folder there",
            stacklevel=2,
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/tallgrove-{uuid.uuid4().hex}"
    fs, path = filesystem.locate(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch folder."""
    return output.rstrip("/") if output else create_scratch_folder(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage and return it with its lineage truncated."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
