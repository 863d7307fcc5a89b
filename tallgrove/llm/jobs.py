"""Predefined jobs that apply each corpus operator to the tables described in :mod:`tallgrove.llm.frames`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.llm.decontamination import DecontaminationConfig, find_contamination
from tallgrove.llm.frames import read_corpus_table, resolve_tokenizer_path
from tallgrove.llm.importance_resampling import ResamplingConfig, resample_by_quality
from tallgrove.llm.language_id import fit_language_model, identify_languages
from tallgrove.llm.licenses import scan_licenses
from tallgrove.llm.main_text import extract_main_text
from tallgrove.llm.merge_dropout import encode_pieces
from tallgrove.llm.minhash import MinHashConfig, find_near_duplicates
from tallgrove.llm.posting_lists import build_posting_index, search_posting_index
from tallgrove.llm.token_store import write_token_store
from tallgrove.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    generate_weak_labels,
)
from tallgrove.workspace import resolve_output_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# License names for which every mention is counted.
BASE_PHRASES = ("mit license", "apache license", "general public license")

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def quality_resampling(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Weight documents by similarity to those labelled good, and sample the estimated number of good documents."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(documents, labels, settings=ResamplingConfig(seed=seed))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe mentions of the MIT, Apache and General
    Public licenses by name. ``labels`` also includes the labels of all template ``spans``, and ``score`` is the
    highest coverage among those spans.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base",
        F.filter("mentions", lambda mention: mention["phrase"].isin(*BASE_PHRASES)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _join_distinct(F.col("base.label")).alias("base_labels"),
        _join_distinct(F.concat("base.label", "labels")).alias("labels"),
        "score",
        "spans",
    )


def language_identification(
    spark: SparkSession, data_dir: str, max_rows_per_language: int = 10_000
) -> DataFrame:
    """Train on 75% of the documents, predict the language of all of them, and flag the held-out rows."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents,
        fit_language_model(documents.filter(~held_out), max_rows_per_language),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None, tokenizers: str = ""
) -> DataFrame:
    """Write each document's byte-level BPE ids, terminated by id 0, to ``<output>/tokens``, and checksum the output.

    Returns each document's offset in the token stream, its length and the CRC-32 of its ids, read back from the files.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    path = f"{resolve_output_folder(spark, output)}/tokens"
    store = write_token_store(
        documents, path, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizers), end_id=0
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Cluster documents whose word shingles overlap by at least ``percent``, and mark the first per cluster as kept."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        MinHashConfig(shingle_words, percent),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Index all embeddings, and run a top-``k`` inner product search for those whose id is a multiple of ``every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_posting_index(
        build_posting_index(embeddings),
        embeddings.filter(F.col("vec_id") % every == 0),
        k,
    )


def url_filtering(
    spark: SparkSession, data_dir: str, max_fit_rows: int = 200_000
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on allowed and abusive URLs."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_url_model(
        generate_weak_labels(pages, URL_RULES), max_fit_rows=max_fit_rows
    )
    return classify_urls(pages, URL_RULES, model, key=["page_id"]).drop("url")


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Measure each document's overlap with the benchmark, and flag it as contaminated at 5% of its words or more.

    ``items_sha256`` is a digest of the ids of the ``n_items`` matched items, and ``matches`` gives their positions.
    """
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return find_contamination(
        documents, benchmark, DecontaminationConfig(window)
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(_join_distinct(item_ids), 256).alias("items_sha256"),
        *("contaminated", "matches"),
    )


def dropout_encoding(
    spark: SparkSession,
    data_dir: str,
    dropout: float = 0.1,
    seed: int = 42,
    tokenizers: str = "",
) -> DataFrame:
    """Encode every document as SentencePiece ids with BPE-dropout, and check that they decode to the original text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(
        documents, resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizers), dropout, seed
    )


def _join_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
