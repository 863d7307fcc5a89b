"""Readers for raw CSV, JSON and document files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallgrove.execution import broadcast_if_small
from tallgrove.sources import filesystem
from tallgrove.workspace import checkpoint

# These options preserve strings on a round trip and keep the files compatible with other tools.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limits the broadcast size: each file split's row includes a header line of a few hundred bytes.
_MAX_BROADCAST_PARTS = 50_000

_LINES_PER_TASK = 100_000


class FolderLines(NamedTuple):
    """The lines read from a folder and its file count, including empty files."""

    lines: DataFrame
    file_count: int


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema unless one is given.

    A header that does not match the schema or the other files raises an error, so columns are never
    mislabelled by position. ``multi_line`` allows line breaks in quoted fields, but makes files
    non-splittable.
    """
    # Use a null marker that never occurs, so an empty field is null and a quoted one is an empty string.
    reader = spark.read.options(
        **CSV_OPTIONS, nullValue="\0", multiLine=multi_line, enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read files that each contain one JSON array, possibly multiline, as one row per object."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def read_whole_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read one row per file under ``path``: ``file_id``, ``folder``, ``file_name``, ``modified_at``, ``body``."""
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    path_parts = F.split("path", "/")
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.element_at(path_parts, -2).alias("folder"),
        F.element_at(path_parts, -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("body"),
    )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> FolderLines:
    """Read the non-empty lines (LF or CRLF) of all matching files under ``folder``; raise if no file matches.

    Each row has the relative ``file`` path, a zero-based ``line_no``, the ``line`` and the file's ``first_line``.
    Large files are read in parallel, and line numbering only needs to shuffle a summary of each split.
    """
    reader = spark.read.options(
        lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    raw_df = reader.text([folder] if filesystem.exists(spark, folder) else [])
    file_count = len(raw_df.inputFiles())
    if file_count == 0:
        raise FileNotFoundError(f"{folder} has no file that matches {pattern}")

    fs, root = filesystem.locate(spark, folder)
    prefix_pattern = (
        rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{fs.makeQualified(root).depth()}}}"
    )
    lines = raw_df.select(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    # IDs are consecutive within a split. Checkpoint them so they cannot change on recomputation.
    lines = checkpoint(
        lines.filter(F.col("line") != "").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    first_row = F.min(F.struct("number", "line")).alias("top")
    splits = lines.groupBy("file", "part").agg(F.count("*").alias("size"), first_row)
    file_window = Window.partitionBy("file").orderBy("part")
    offset = F.sum("size").over(file_window) - F.col("size") - F.col("top.number")
    splits = checkpoint(
        splits.withColumns(
            {"shift": offset, "first_line": F.first("top.line").over(file_window)}
        ).drop("top")
    )
    # Small files are read only a few per task, so coalesce to avoid many near-empty tasks downstream.
    num_partitions = max(
        (splits.agg(F.sum("size")).first()[0] or 0) // _LINES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    joined_df = lines.coalesce(num_partitions).join(
        broadcast_if_small(splits, _MAX_BROADCAST_PARTS), ["file", "part"]
    )
    return FolderLines(
        joined_df.selectExpr("file", "number + shift AS line_no", "line", "first_line"),
        file_count,
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def read_existing_paths(
    spark: SparkSession,
    paths: Sequence[str],
    reader: Callable[[SparkSession, str], DataFrame] = read_csv,
) -> DataFrame:
    """Read and union the paths that exist, raising ``FileNotFoundError`` if none do."""
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    if not existing_paths:
        raise FileNotFoundError(f"none of these inputs exists: {', '.join(paths)}")
    return union_batches(reader(spark, path) for path in existing_paths)


def read_numeric_rows(
    spark: SparkSession,
    source: DataFrame | str,
    key: str,
    columns: Sequence[str],
    optional_ids: Sequence[str] = (),
) -> DataFrame:
    """Select a key and numeric columns from a DataFrame or a path to CSV files with a header.

    Header matching ignores case and underscores, so ``GenHlth`` matches ``gen_hlth``. Non-numeric CSV
    values become null. If the files have no key column, a surrogate key is generated from row position.
    ``optional_ids`` are additional integer columns, which are null if missing from the source.
    """

    def build_id_columns(available: Mapping[str, Column]) -> list[Column]:
        return [
            available.get(_normalize_column_name(name), F.lit(None))
            .try_cast("bigint")
            .alias(name)
            for name in optional_ids
        ]

    if isinstance(source, DataFrame):
        return source.select(
            key, *columns, *build_id_columns(_columns_by_normalized_name(source))
        )

    raw_df = spark.read.options(**CSV_OPTIONS).csv(source, enforceSchema=False)
    csv_columns = _columns_by_normalized_name(raw_df)
    missing_columns = [
        name for name in columns if _normalize_column_name(name) not in csv_columns
    ]
    if missing_columns:
        raise ValueError(f"{source} has no column for {', '.join(missing_columns)}")

    value_columns = [
        csv_columns[_normalize_column_name(name)].try_cast("double").alias(name)
        for name in columns
    ] + build_id_columns(csv_columns)
    if _normalize_column_name(key) in csv_columns:
        return raw_df.select(
            csv_columns[_normalize_column_name(key)].cast("bigint").alias(key),
            *value_columns,
        )
    return checkpoint(
        raw_df.select(F.monotonically_increasing_id().alias(key), *value_columns)
    )


def _columns_by_normalized_name(df: DataFrame) -> dict[str, Column]:
    return {_normalize_column_name(name): df[f"`{name}`"] for name in df.columns}


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").strip().lower()
