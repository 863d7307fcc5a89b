"""Parse raw CSV files, JSON uploads and JSON requests from a ``body`` column into typed rows.

Invalid input never fails a job: it produces a row that describes the error. All other input columns
are passed through. The parsers require no shuffle and also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import with_pushdown_barrier, columns_except
from tallgrove.functions.formats import (
    parse_csv_fields,
    split_csv_lines,
    parse_json_record,
    parse_json_records,
)
from tallgrove.functions.numbers import is_finite, parse_decimal

# CSV cell values that are treated as null.
MISSING_MARKERS = ("", "NA", "NaN")

# Column types, ordered from narrowest to widest.
_INFERRED_TYPES = ("bigint", "double", "string")


@dataclass(frozen=True)
class Field:
    """A numeric field: its source name, its output column, and whether CSV values must be integers."""

    name: str
    column: str
    whole: bool = False


def parse_csv_files(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per data line, mapping each file's columns to ``fields`` using its own header.

    Adds ``line_no`` (1-based), ``line_status`` ('ok', 'bad_width' or 'bad_value') and one column per
    field. Lines that are not 'ok' have null values and keep their text in ``raw_line``.
    """
    passthrough_cols = columns_except(files, "body")
    with_header = _with_lines_and_header(files).withColumns(
        _layout(F.col("_header"), fields)
    )
    lines = with_header.select(
        *passthrough_cols,
        "_width",
        "_positions",
        F.posexplode("_lines").alias("line_no", "_line"),
    )
    return _parse_lines(lines.filter(F.col("line_no") > 0), passthrough_cols, fields)


def parse_csv_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Like :func:`parse_csv_files`, but for rows with ``line_no``, ``line`` and their file's ``first_line``."""
    passthrough_cols = columns_except(lines, "line_no", "line", "first_line")
    with_header = with_pushdown_barrier(
        lines.filter(F.col("line_no") > 0),
        "_header",
        parse_csv_fields(F.col("first_line")),
    )
    with_layout = with_header.withColumns(
        {"_line": F.col("line"), **_layout(F.col("_header"), fields)}
    )
    return _parse_lines(with_layout, passthrough_cols, fields)


def _layout(header: Column, fields: Sequence[Field]) -> dict[str, Column]:
    names = F.array(*[F.lit(field.name) for field in fields])
    positions = F.transform(
        names, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
    return {"_width": F.array_size(header), "_positions": positions}


def _parse_lines(
    lines: DataFrame, passthrough_cols: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    lines = lines.withColumn("_cells", parse_csv_fields(F.col("_line")))
    texts = F.transform(
        "_positions", lambda position: F.trim(F.get("_cells", position))
    )
    # Fast path: most lines contain only digits, dots and commas, for which Spark's built-in cast is strict enough.
    is_plain_numeric = F.col("_line").rlike(r"\A[0-9.,]*+\z")
    numbers = F.when(
        is_plain_numeric,
        _parse_numeric_cells(texts, lambda text: text.try_cast("double")),
    ).otherwise(_parse_numeric_cells(texts, parse_decimal))
    validated = F.zip_with(
        numbers, F.lit([field.whole for field in fields]), _validate_number
    )
    parsed = with_pushdown_barrier(
        lines, "_numbers", F.when(F.array_size("_cells") == F.col("_width"), validated)
    )

    status = (
        F.when(F.col("_numbers").isNull(), "bad_width")
        .when(F.array_contains("_numbers", float("nan")), "bad_value")
        .otherwise("ok")
    )
    is_ok = F.col("line_status") == "ok"
    values = [
        F.when(is_ok, F.get("_numbers", position))
        .cast("int" if field.whole else "double")
        .alias(field.column)
        for position, field in enumerate(fields)
    ]
    return parsed.withColumn("line_status", status).select(
        *passthrough_cols,
        "line_no",
        "line_status",
        *values,
        F.when(~is_ok, F.col("_line")).alias("raw_line"),
    )


def infer_csv_types(files: DataFrame, key: str) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its present and missing values.

    Lines whose field count differs from the header's are skipped.
    """
    lines = _with_lines_and_header(files).select(
        key, "_header", F.posexplode("_lines").alias("line_no", "_line")
    )
    cells = (
        with_pushdown_barrier(lines, "_cells", parse_csv_fields(F.col("_line")))
        .filter(F.array_size("_cells") == F.array_size("_header"))
        .select(
            key,
            "line_no",
            F.posexplode(F.arrays_zip("_header", "_cells")).alias("column_no", "cell"),
        )
    )
    # Keep the header cells so that a file with no data rows still reports its columns.
    is_data_row = F.col("line_no") > 0
    text = F.trim("cell._cells")
    is_missing = text.isin(*MISSING_MARKERS)
    type_index = (
        F.when(text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull(), 0)
        .when(parse_decimal(text).isNotNull(), 1)
        .otherwise(2)
    )
    widest_type_index = F.max(F.when(is_data_row & ~is_missing, type_index))
    return cells.groupBy(
        key, "column_no", F.col("cell._header").alias("column_name")
    ).agg(
        F.get(F.lit(list(_INFERRED_TYPES)), widest_type_index).alias("inferred_type"),
        F.count_if(is_data_row & ~is_missing).alias("filled_values"),
        F.count_if(is_data_row & is_missing).alias("missing_values"),
    )


def parse_json_files(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode each JSON array into one row per object, with ``record_no`` (0-based) and a double per field.

    A file that is not a single array of objects yields one row with ``readable`` false, ``record_no``
    -1 and its text in ``raw_body``. A field is null unless it holds a finite number, quoted or unquoted.
    """
    passthrough_cols = columns_except(files, "body")
    parsed = with_pushdown_barrier(
        files,
        "_records",
        parse_json_records(F.col("body"), [field.name for field in fields]),
    )
    is_readable = F.col("_records").isNotNull()
    records = parsed.withColumns(
        {"readable": is_readable, "raw_body": F.when(~is_readable, F.col("body"))}
    ).select(
        *passthrough_cols,
        "readable",
        "raw_body",
        F.posexplode_outer("_records").alias("record_no", "_record"),
    )
    return records.filter(F.col("record_no").isNotNull() | ~F.col("readable")).select(
        *passthrough_cols,
        F.coalesce("record_no", F.lit(-1)).alias("record_no"),
        "readable",
        *[
            F.get("_record", position).alias(field.column)
            for position, field in enumerate(fields)
        ],
        "raw_body",
    )


def validate_records(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate that each body is a single JSON object with a finite number, quoted or unquoted, in every field.

    Adds ``is_valid``, ``reason`` and a double per field. The reason is 'malformed' or a comma-separated
    list of the invalid fields. Rejected rows have null values and keep their text in ``raw_body``.
    """
    passthrough_cols = columns_except(requests, "body")
    names = [field.name for field in fields]
    parsed = with_pushdown_barrier(
        requests, "_numbers", parse_json_record(F.col("body"), names)
    )

    invalid_fields = [
        F.when(F.get("_numbers", position).isNull(), name)
        for position, name in enumerate(names)
    ]
    reason = F.when(F.col("_numbers").isNull(), "malformed").otherwise(
        F.nullif(F.concat_ws(",", *invalid_fields), F.lit(""))
    )
    is_valid = F.col("reason").isNull()
    values = [
        F.when(is_valid, F.get("_numbers", position)).alias(field.column)
        for position, field in enumerate(fields)
    ]
    return parsed.withColumn("reason", reason).select(
        *passthrough_cols,
        is_valid.alias("is_valid"),
        "reason",
        *values,
        F.when(~is_valid, F.col("body")).alias("raw_body"),
    )


def _with_lines_and_header(files: DataFrame) -> DataFrame:
    with_lines = with_pushdown_barrier(files, "_lines", split_csv_lines("body"))
    return with_pushdown_barrier(
        with_lines, "_header", parse_csv_fields(F.get("_lines", 0))
    )


def _parse_numeric_cells(texts: Column, parse: Callable[[Column], Column]) -> Column:
    """Parse cells as numbers, returning null for missing cells and NaN for non-numeric ones."""
    nan = F.lit(float("nan"))
    return F.transform(
        texts,
        lambda text: F.when(~text.isin(*MISSING_MARKERS), F.coalesce(parse(text), nan)),
    )


def _validate_number(number: Column, must_be_whole: Column) -> Column:
    """Return the number, or NaN if it is infinite or is required to be a 32-bit integer and is not."""
    is_int32 = (number == F.rint(number)) & number.between(-(2**31), 2**31 - 1)
    return F.when(
        ~is_finite(number) | (must_be_whole & ~is_int32), float("nan")
    ).otherwise(number)
