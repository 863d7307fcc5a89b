"""Corpus table readers and DataFrame helpers shared by several operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.execution import (
    broadcast_if_small,
    with_pushdown_barrier,
    limit_arrow_batch_size,
    repartition_if_needed,
)
from tallgrove.workspace import checkpoint

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which is one of:

    - ``documents``: doc_id, text, lang and any other columns
    - ``labels``: doc_id and quality (1 good, 0 bad), for a subset of the documents
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str = "") -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning if needed to use every core."""
    limit_arrow_batch_size(documents.sparkSession)
    return repartition_if_needed(
        documents.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    )


def uniform_hash(seed: int | str, *key: Column | str) -> Column:
    """Hash each key to a uniform value in the open interval (0, 1). The result is stable across task retries."""
    return (F.shiftright(F.xxhash64(*key, F.lit(seed)), 12) + 0.5) / float(
        1 << 52
    ) + 0.5


def bounded_sample(
    df: DataFrame, sample_key: Column, size: int, n_rows: int | None = None
) -> DataFrame:
    """Return the ``size`` rows with the lowest ``sample_key``. A prefilter leaves one task only about twice as many."""
    n_rows = df.count() if n_rows is None else n_rows
    return (
        df.filter(sample_key * n_rows < 2 * size + 50).orderBy(sample_key).limit(size)
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_keys: int = _MAX_HOT_KEYS,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Join ``df``, whose join key may be arbitrarily skewed, to a narrow lookup table with one row per key.

    The lookup table is checkpointed and counted, and broadcast if it is small. Otherwise both sides are shuffled, and
    each hot key is salted so that a task gets about ``rows_per_salt`` of its rows. Hot keys are identified from the
    lookup table's ``size`` column if present, or else by counting the rows of ``df`` per key.
    """
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= max_broadcast_keys:
        return df.join(F.broadcast(lookup_df), key, how)

    key_counts = (
        lookup_df
        if "size" in lookup_df.columns
        else df.groupBy(key).agg(F.count("*").alias("size"))
    )
    salt_counts = key_counts.select(
        key, F.ceil(F.col("size") / rows_per_salt).alias("_salts")
    ).filter("_salts > 1")
    hot_keys = salt_counts.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS).toArrow()
    if hot_keys.num_rows == 0:
        return df.join(lookup_df, key, how)
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), n_salts)
    )
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def filter_documents(documents: DataFrame, predicate: Column) -> DataFrame:
    """Filter documents by an expensive predicate on their own columns, evaluated once per row and without a join."""
    limit_arrow_batch_size(documents.sparkSession)
    flag_col = _temp_column_name(documents)
    return (
        with_pushdown_barrier(repartition_if_needed(documents), flag_col, predicate)
        .filter(F.col(flag_col))
        .drop(flag_col)
    )


def without(
    documents: DataFrame, excluded_keys: DataFrame, key: Column | None = None
) -> DataFrame:
    """Anti-join ``documents`` on ``key`` (``doc_id`` by default) against the first column of ``excluded_keys``.

    The texts are shuffled only if ``excluded_keys`` is too large to broadcast.
    """
    key_col = _temp_column_name(documents)
    keys = broadcast_if_small(
        checkpoint(excluded_keys.select(F.col(excluded_keys.columns[0]).alias(key_col)))
    )
    return documents.join(
        keys, F.col(key_col) == (F.col("doc_id") if key is None else key), "left_anti"
    )


def _temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than every column name in ``df``, so it cannot collide."""
    return "_working".ljust(1 + max(map(len, df.columns)), "_")
