"""Synthetic text, test tables and assertions shared by the corpus operator tests."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan

# Syllables for each synthetic language, keyed by language code.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa", "ri"),
    "bb": ("sch", "ung", "ein", "ver", "keit", "ü", "tz"),
    "cc": ("eau", "oi", "é", "ment", "que", "eux", "ç"),
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "root",
        "group",
        "weight",
        "score",
        "kept",
        "guess",
        "matches",
        "n_words",
        "ids",
        "shard",
        "host",
        "path",
    ),
    *(
        "rule",
        "verdict",
        "rank",
        "lists",
        "lot",
        "position",
        "_key",
        "_block",
        "is_target",
        "quality",
        "url_length",
    ),
)


def generate_text(seed, n_words: int, language: str = "aa") -> str:
    """Generate deterministic text of ``n_words`` words in a synthetic language."""
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def alphanumeric_words(text: str | None) -> list[str]:
    """Tokenize text the same way as license scanning and decontamination."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_df_with_conflicting_columns(
    spark, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_local_dataframe(spark, rows, schema)
    extra_columns = {
        name: F.lit("clash")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect a DataFrame into a mapping from the ``key`` column to row dictionaries."""
    return {row[key]: row for row in df.toArrow().to_pylist()}


def assert_filters_without_shuffle(spark, filter_fn) -> None:
    """Assert that ``filter_fn`` processes well-partitioned documents in one Python UDF pass with no shuffle or join."""
    ids = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    plan = get_physical_plan(
        filter_fn(
            ids.selectExpr("id AS doc_id", "repeat('kalo mitu ', int(id)) AS text")
        )
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )


def write_tables(directory: Path, **tables: dict) -> str:
    """Write each table, given as a dict of columns, to Parquet and return the directory for use as job input."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


def assert_agrees_with_sql(result: DataFrame, tables_dir: str, query: str) -> None:
    """Assert that the leading columns of ``result`` match the output of ``query`` in DuckDB over the same tables."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(query).to_arrow_table()
    assert result.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(result.select(*expected.column_names), expected)
