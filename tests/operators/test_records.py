"""Tests for parsing raw files and requests. The malformed inputs are synthetic."""

import csv
import itertools
import json

from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.functions.formats import parse_csv_fields
from tallgrove.operators.records import (
    Field,
    infer_csv_types,
    parse_csv_files,
    parse_json_files,
    validate_records,
)
from tests.support import assert_same_rows, get_physical_plan

FIELDS = (Field("Age", "age", whole=True), Field("Score", "score"))


def make_bodies_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "id int, body string")


def expected_rows(cases):
    return [
        (case_id, *row) for case_id, rows in enumerate(cases.values()) for row in rows
    ]


def test_parse_csv_fields_matches_stdlib_on_all_short_lines(spark):
    def parse_with_stdlib(line):
        first, *rest = csv.reader([line, "next"])
        return first if rest else None

    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in itertools.product('a," ', repeat=length)
    ]
    parsed_df = make_bodies_df(spark, lines).select(
        "body", parse_csv_fields(F.col("body"))
    )
    assert_same_rows(parsed_df, [(line, parse_with_stdlib(line)) for line in lines])


def test_parse_csv_files_uses_per_file_headers(spark):
    bad_value = ("bad_value", None, None)
    bad_width = ("bad_width", None, None)
    cases = {
        None: [],
        "": [],
        "Age,Score\n": [],
        "\r\n\nScore,Age\r\n\r\n1.5,25.0\r\n1.5,25.0": [
            (1, "ok", 25, 1.5),
            (2, "ok", 25, 1.5),
        ],
        'Note,"Age",Age\n"a, ""b""",7,word': [(1, "ok", 7, None)],
        "age, Score\nword,word": [(1, "ok", None, None)],
        'Age,Score\n NA ,"NaN"\n,\n +2e1 ,.5': [
            (1, "ok", None, None),
            (2, "ok", None, None),
            (3, "ok", 20, 0.5),
        ],
        "Age\n-2147483648\n2147483648\n25.5": [
            (1, "ok", -(2**31), None),
            (2, *bad_value),
            (3, *bad_value),
        ],
        "Score\n7d\nInfinity\n1e999\n0x1p3\nnan\n\t1\n٣\nScore": [
            (line_no, *bad_value) for line_no in range(1, 9)
        ],
        'Age,Score\n1\n1,2,3\n1,"2\n \nword': [
            (line_no, *bad_width) for line_no in range(1, 6)
        ],
    }
    lines_df = parse_csv_files(make_bodies_df(spark, cases), FIELDS)
    assert_same_rows(lines_df.drop("raw_line"), expected_rows(cases))
    assert lines_df.filter(
        F.col("raw_line").isNull() != (F.col("line_status") == "ok")
    ).isEmpty()


def test_type_inference_considers_every_value(spark):
    cases = {
        None: [],
        "a,a": [(0, "a", None, 0, 0), (1, "a", None, 0, 0)],
        'i,"d",s\n 1 ,1,1\n-2,2.0,7d\nNA,,NaN\nshort': [
            (0, "i", "bigint", 2, 1),
            (1, "d", "double", 2, 1),
            (2, "s", "string", 2, 1),
        ],
        f"fits,wide\n{2**63 - 1},{2**63}": [
            (0, "fits", "bigint", 1, 0),
            (1, "wide", "double", 1, 0),
        ],
        "n\n1\nn": [(0, "n", "string", 2, 0)],
    }
    assert_same_rows(
        infer_csv_types(make_bodies_df(spark, cases), "id"), expected_rows(cases)
    )


def test_parse_json_files_requires_single_array_of_objects(spark):
    malformed = [None, " ", "null", '""', "{}", '{"Age":1}']
    malformed += ["[1]", "[{},2]", '[{},""]', "[{},null]", "[[{}]]", "[{},[]]"]
    malformed += [
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "[{}],[{}]]",
        "[{},]",
        "[{'Age':1}]",
        '[{"Age":NaN}]',
    ]
    cases = {
        "[]": [],
        ' [\n{"Age": 1.5, "Score": " 2e0 "},\n{}\n]\n': [
            (0, True, 1.5, 2.0),
            (1, True, None, None),
        ],
        '[{"Age":1,"Age":2,"score":3,"more":{"Score":4}}]': [(0, True, 2.0, None)],
        '[{"Age":true,"Score":[1]},{"Age":"NaN","Score":1e999}]': [
            (0, True, None, None),
            (1, True, None, None),
        ],
        **dict.fromkeys(malformed, [(-1, False, None, None)]),
    }
    assert_same_rows(
        parse_json_files(make_bodies_df(spark, cases), FIELDS).drop("raw_body"),
        expected_rows(cases),
    )


def test_validate_records_reports_invalid_fields(spark):
    valid_body = '{"Score":"-1.5e1","Age":7,"Age":8,"note":{"Age":"x"}}'
    malformed = [
        None,
        "",
        "7",
        "null",
        f"[{valid_body}]",
        valid_body + "]",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"{valid_body},{valid_body}]",
    ]
    malformed += [f']],"values":[[],[{valid_body}', f'{valid_body}],[]],"more":[[']
    malformed += [valid_body[:length] for length in range(1, len(valid_body))]
    invalid_values = [
        None,
        True,
        [1],
        {"value": 1},
        "",
        "7,2",
        "7.2f",
        "NaN",
        "Infinity",
        "1e999",
        "1 2",
        "1\n",
        "1_0",
    ]
    cases = {
        valid_body: [(True, None, 8.0, -15.0)],
        '{"age":1}': [(False, "Age,Score", None, None)],
        '{"Age":1,"Score":2,"Age":null}': [(False, "Age", None, None)],
        '{"Age":1,"Score":2,"Age":"x"}': [(False, "Age", None, None)],
        '{"Age":1,"Score":2,"Age":"3"}': [(True, None, 3.0, 2.0)],
        '{"Age":1e999,"Score":2}': [(False, "Age", None, None)],
        **{
            json.dumps({"Age": 1, "Score": value}): [(False, "Score", None, None)]
            for value in invalid_values
        },
        **dict.fromkeys(malformed, [(False, "malformed", None, None)]),
    }
    assert_same_rows(
        validate_records(make_bodies_df(spark, cases), FIELDS).drop("raw_body"),
        expected_rows(cases),
    )


def test_filtering_on_parse_result_does_not_reparse_or_shuffle(spark):
    bodies_df = spark.range(3).select(F.col("id").cast("string").alias("body"))
    validation_plan = get_physical_plan(
        validate_records(bodies_df, FIELDS).filter("is_valid AND age > 1")
    )
    csv_plan = get_physical_plan(
        parse_csv_files(bodies_df, FIELDS).filter("line_status = 'ok' AND age > 1")
    )
    assert (
        validation_plan.count("explode") == 1
        and validation_plan.count("from_json") == 2
        and csv_plan.count("zip_with") == 1
    )
    assert "Exchange" not in validation_plan + csv_plan
