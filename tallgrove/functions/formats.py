"""Strict parsers for CSV lines and JSON bodies stored in string columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from tallgrove.functions.arrays import bind_once
from tallgrove.functions.numbers import finite, parse_decimal

# As in RFC 4180, a quote is special only at the start of a field, and is escaped by doubling inside a quoted field.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'

_BODY_HASH_FIELD = "_body_hash"
_CORRUPT_RECORD_FIELD = "failed_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}


def split_csv_lines(body: Column | str) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return F.array_remove(F.split(body, r"\r?\n"), "")


def parse_csv_fields(line: Column) -> Column:
    """Parse a CSV line into a variable-length array of unquoted fields, or null if a quote is unterminated."""
    terminated_line = F.concat(line, F.lit(","))
    quoted_fields = F.regexp_extract_all(terminated_line, F.lit(rf"\G({_CSV_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD},)*+\z"),
        F.transform(quoted_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    pattern = rf'\A"({_QUOTED_TEXT})"'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_replace(field, pattern, ""))
    ).otherwise(field)


def parse_json_record(body: Column, field_names: Sequence[str]) -> Column:
    """Parse one record as in :func:`parse_json_records`, or return null unless the body is exactly one JSON object.

    Most bodies contain unquoted numbers and end at their only closing brace, which rules out trailing
    content. These take a fast path at a third of the cost.
    """

    def extract_numbers(record: Column) -> Column:
        return F.when(
            record[_CORRUPT_RECORD_FIELD].isNull(),
            _numbers(record, field_names, finite),
        )

    schema = _record_type(field_names, DoubleType()).add(
        _CORRUPT_RECORD_FIELD, StringType()
    )
    fast_path = F.when(
        body.rlike(r"\A\{[^}]*+\}\z"),
        bind_once(F.from_json(body, schema, _STRICT_JSON_OPTIONS), extract_numbers),
    )
    records = parse_json_records(F.concat(F.lit("["), body, F.lit("]")), field_names)
    return F.coalesce(
        fast_path,
        bind_once(
            records, lambda parsed: F.when(F.array_size(parsed) == 1, F.get(parsed, 0))
        ),
    )


def parse_json_records(body: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields of each object into a numeric array, or return null unless the body is one array of objects.

    A field without a finite number, quoted or unquoted, yields null. For duplicate keys, the last value is used.
    """
    # from_json stops after the first value and ignores trailing content. To detect that, wrap the body in a
    # two-element array whose second element is a sentinel, reached only if there is no trailing content.
    # The sentinel holds the body's hash so that it cannot appear in the body by accident.
    body_hash = F.xxhash64(body).cast("string")
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(f',[{{"{_BODY_HASH_FIELD}":"'), body_hash, F.lit('"}]]')
    )

    def extract_if_valid(parsed: Column) -> Column:
        records = F.get(parsed, 0)
        sentinel = F.get(F.get(parsed, 1), 0)
        is_valid = (sentinel[_BODY_HASH_FIELD] == body_hash) & F.forall(
            records, lambda record: record.isNotNull()
        )
        return F.when(
            is_valid,
            F.transform(
                records, lambda record: _numbers(record, field_names, parse_decimal)
            ),
        )

    schema = ArrayType(
        ArrayType(_record_type([*field_names, _BODY_HASH_FIELD], StringType()))
    )
    return bind_once(
        F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS), extract_if_valid
    )


def _record_type(field_names: Sequence[str], field_type: DataType) -> StructType:
    return StructType([StructField(name, field_type) for name in field_names])


def _numbers(
    record: Column, field_names: Sequence[str], to_number: Callable[[Column], Column]
) -> Column:
    return F.transform(F.array(*[record[name] for name in field_names]), to_number)
