"""Tests for reading and writing standalone files and dated stage outputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.sources import files, sinks
from tests.support import INF, NAN, assert_same_rows

MAY, JUNE = date(2025, 5, 5), date(2025, 6, 5)


def test_csv_round_trip_preserves_values(spark, folder):
    rows = [
        (1, 0.1 + 0.2, ' a,"b"\\\n'),
        (None, NAN, ""),
        (-(2**31), -INF, None),
        (0, 1e-300, "ñ"),
    ]
    df = create_local_dataframe(spark, rows, "i int, x double, text string")
    assert_same_rows(sinks.write_csv(df, folder), rows, tolerance=0)
    assert_same_rows(
        files.read_csv(spark, folder, df.schema, multi_line=True), rows, tolerance=0
    )


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            sinks.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_existing_paths_unions_by_column_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2.5\n1,2.5\n")
    (tmp_path / "two.csv").write_text("c,a\nx,3\n")
    paths = [str(tmp_path / name) for name in ("one.csv", "absent.csv", "two.csv")]
    assert_same_rows(
        files.read_existing_paths(spark, paths),
        [(1, 2.5, None), (1, 2.5, None), (3, None, "x")],
    )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        files.read_existing_paths(spark, paths[1:2])
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        files.read_csv(spark, paths[0], "b double, a double").collect()


def test_read_json_records_supports_multiline_arrays(spark, tmp_path):
    (tmp_path / "upload.json").write_text(
        '[\n  {"Age": 25},\n  {"Age": 30, "more": 1}\n]'
    )
    assert_same_rows(
        files.read_json_records(spark, str(tmp_path), "Age int"), [(25,), (30,)]
    )


def test_read_whole_files_includes_folder_and_file_name(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "año 1+2%.txt").write_bytes(b"\xff\f")
    (tmp_path / "feed" / "skipped.md").write_bytes(b"no")
    files_df = files.read_whole_files(spark, str(tmp_path), "*.txt")
    assert_same_rows(
        files_df["folder", "file_name", "body"], [("feed", "año 1+2%.txt", b"\xff\f")]
    )


def test_read_numeric_rows_matches_normalized_headers(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("GenHlth,BMI\n1,\n1,\n2,word\n")
    df = files.read_numeric_rows(spark, str(tmp_path), "id", ["bmi", "gen_hlth"])
    assert_same_rows(df.drop("id"), [(None, 1.0), (None, 1.0), (None, 2.0)])
    assert df.select("id").distinct().count() == 3
    with pytest.raises(ValueError, match="no column for age"):
        files.read_numeric_rows(spark, str(tmp_path), "id", ["age"])


def test_overwrite_clears_stale_quarantine_in_dynamic_partition_mode(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    first_write = sinks.write_with_quarantine(
        session.range(2), folder, F.col("id") == 1
    )
    assert_same_rows(sinks.get_quarantined_rows(first_write), [(1,)])
    second_write = sinks.write_with_quarantine(
        session.range(1), folder, F.col("id") == 1
    )
    assert_same_rows(sinks.accepted(second_write), [(0,)])
    assert sinks.get_quarantined_rows(second_write).isEmpty()


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "feed").mkdir(parents=True)
    (input_dir / "feed" / "large.csv").write_bytes(
        b"\r\n\n" + b"".join(b"line %d\r\n\n" % line_no for line_no in range(5_000))
    )
    for name, body in (
        ("small.csv", b"head\na\rb"),
        ("empty.csv", b""),
        ("other.txt", b"skipped"),
    ):
        (input_dir / name).write_bytes(body)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5k")

    lines_df, file_count = files.read_lines(session, str(input_dir), "*.csv")
    expected = [
        ("feed/large.csv", line_no, f"line {line_no}", "line 0")
        for line_no in range(5_000)
    ]
    assert_same_rows(
        lines_df,
        [*expected, ("small.csv", 0, "head", "head"), ("small.csv", 1, "a\rb", "head")],
    )
    assert file_count == 3
    for path in (input_dir / "absent", input_dir):
        with pytest.raises(FileNotFoundError):
            files.read_lines(spark, str(path), "*.tsv")
