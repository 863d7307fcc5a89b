"""Storage helpers built on the Hadoop FileSystem that Spark uses for each path."""

from __future__ import annotations

import re
from collections.abc import Collection
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETE_MARKER = "_SUCCESS"
MANIFEST = "_manifest"

# File and folder names that Spark and these jobs create in a table or model folder.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"_SUCCESS|_manifest|_temporary|__magic.*|\.spark-staging-.*|part-.*|\w+=.*|metadata|stages"
)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _get_status_paths(spark, fs.listStatus(hadoop_path))
    )


def find_complete_subfolders(
    spark: SparkSession, folder: str, names: Collection[str]
) -> set[str]:
    """Return the subfolders in ``names`` that have a ``_SUCCESS`` marker, using a single glob."""
    if not names:
        return set()
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, pattern = locate(
        spark, f"{escaped_folder}/{{{','.join(names)}}}/{COMPLETE_MARKER}"
    )
    return {
        path.split("/")[-2] for path in _get_status_paths(spark, fs.globStatus(pattern))
    }


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a status or manifest, overwriting any existing file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`, or return an empty string if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than job output, so a mistyped path cannot cause data loss."""
    unexpected_names = [
        name
        for name in list_child_names(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not replaced, as it holds {unexpected_names[0]}, which no job wrote"
        )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker to indicate that ``folder`` is fully written."""
    fs, marker_path = locate(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.createNewFile(marker_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def _get_status_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return the paths of a ``FileStatus`` array, fetched as one string to avoid a Py4J call per path."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return (
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )
