"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the output of the previous stage and the directory containing its auxiliary input tables.
All stages but the last return rows of the documents table and pass extra columns through, regardless of their names.
Every stage processes the full text without truncation and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrove.llm.decontamination import remove_contaminated
from tallgrove.llm.frames import read_corpus_table, resolve_tokenizer_path
from tallgrove.llm.importance_resampling import filter_resampled
from tallgrove.llm.jobs import PIECE_MODEL_FILE
from tallgrove.llm.language_id import fit_language_model, filter_identified
from tallgrove.llm.merge_dropout import encode_pieces
from tallgrove.llm.minhash import MinHashConfig, drop_near_duplicates
from tallgrove.sources import filesystem
from tallgrove.sources.sinks import write_table
from tallgrove.workspace import resolve_output_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the corpus's own tags and drop undetermined or ambiguous documents.

    Texts that are null, contain no letters, or tie between two languages are dropped. A null tag or id does not
    exclude a row, and duplicate rows are kept or dropped together. If no row is tagged, all texts with a letter are kept.
    """
    return filter_identified(docs, fit_language_model(docs))


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution.

    Null and empty texts have weight 1 and are eligible for sampling, as are rows with a null id. Ties at the cutoff
    are kept, so duplicate rows are kept or dropped together. If no document is labelled good, all are kept.
    """
    return filter_resampled(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more.

    The smallest id in each group is kept, and rows with the same id and text are reduced to one. Rows with a null
    id, a null text or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Only the text is checked, so null ids and duplicate rows need no special handling. Null and empty texts are kept.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids with merge dropout, and verify the round trip.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` for every row. Null and empty texts yield no tokens, a
    null id is seeded as 0, duplicate rows get identical tokens, and ties between merges go to the leftmost.
    """
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("language_id", identify_language),
    ("quality", select_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents, writing each result as Parquet to ``<output>/<stage>``.

    With ``resume``, leading stages completed by an interrupted run on the same input are read instead of recomputed.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        resume = resume and filesystem.is_complete(spark, path)
        docs = (
            spark.read.parquet(path)
            if resume
            else write_table(stage(spark, docs, sf_dir), path)
        )
    return docs
