"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models of hashed unigrams and bigrams are fitted, one to the target text and one to the whole raw
corpus. A document's weight is its likelihood ratio under the two models. Then k documents are sampled without
replacement in proportion to their weights, by taking the top k of log weight plus Gumbel noise.

Tokens are case-sensitive runs of letters and digits, or of punctuation. A token that repeats the previous one is
replaced by a sentinel, so that the models can detect repetitive text regardless of which word is repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallgrove.llm.arrays import GOLDEN_RATIO, mix64, segment_sums
from tallgrove.llm.frames import (
    bounded_sample,
    filter_documents,
    uniform_hash,
    select_texts,
    sanitize_utf8,
)
from tallgrove.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    WordSpans,
    split_text_batches,
    text_slices,
)
from tallgrove.operators.ordering import assign_range_blocks, with_running_count
from tallgrove.workspace import checkpoint

_START_OF_TEXT = np.uint64(0)
_REPEATED = np.uint64(1)


@dataclass(frozen=True)
class ResamplingConfig:
    """Size and smoothing of the two models, and the sampling seed.

    N-grams are hashed into ``2 ** hash_bits`` buckets. The raw model is fitted on every document. The target model
    is fitted on a seeded sample of at most ``max_target_rows`` labelled documents, and is smoothed toward the raw
    model with an average of ``prior_per_bucket`` pseudo-counts per bucket.
    """

    hash_bits: int = 13
    max_target_rows: int = 200_000
    prior_per_bucket: float = 2.0
    seed: int = 42


def fit_log_ratios(
    documents: DataFrame,
    target_ids: DataFrame,
    settings: ResamplingConfig = ResamplingConfig(),
) -> np.ndarray:
    """Return each bucket's log ratio of its probability in the ``target_ids`` documents to that in all documents.

    Both models are counted in one pass, and each task emits only its partial totals. Without any target text the
    two models are equal and every log ratio is 0.
    """
    n_buckets = 1 << settings.hash_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, n_buckets), np.int64)
        for batch in split_text_batches(batches):
            ngram_buckets, bounds = _hashed_ngrams(batch["text"], settings.hash_bits)
            in_target = np.repeat(
                batch["is_target"].is_valid().to_numpy(zero_copy_only=False),
                np.diff(bounds),
            )
            for buckets in ngram_buckets:
                raw_counts += np.bincount(buckets, minlength=n_buckets)
                target_counts += np.bincount(buckets[in_target], minlength=n_buckets)
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    ids = target_ids.select("doc_id").distinct()
    sample = bounded_sample(
        ids, uniform_hash(f"target {settings.seed}", "doc_id"), settings.max_target_rows
    )
    totals = (
        select_texts(documents)
        .join(
            F.broadcast(sample.withColumn("is_target", F.lit(True))), "doc_id", "left"
        )
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(totals["bucket"], totals[name], n_buckets)
        for name in ("raw", "target")
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    target_counts = target_counts + settings.prior_per_bucket * n_buckets * raw_probs
    return np.log(target_counts / target_counts.sum() / raw_probs)


def importance_weights(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``log_weight`` for every row. A null or empty text has log weight 0."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_compute_log_weights(batch["text"], log_ratios),
                }
            )

    return select_texts(documents).mapInArrow(
        compute_weights, "doc_id long, n_tokens long, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Sample ``k`` rows from the output of :func:`importance_weights`, or all rows if there are fewer.

    Adds ``draw_no``, the row's one-based sampling rank, and ``kept``. The noise is a hash of ``doc_id``, so it is
    stable across task retries; ties go to the lower id. The ranking is exact and no task sorts more than one range
    block. ``weights`` is read twice, so it should be checkpointed.
    """
    keyed = weights.withColumn("_key", -_add_gumbel_noise(F.col("log_weight"), seed))
    order_by = ["_key", "doc_id"]
    draw_no = F.col("position") + 1
    ranked = with_running_count(assign_range_blocks(keyed, order_by), [], order_by)
    return ranked.select(
        *weights.columns, draw_no.alias("draw_no"), (draw_no <= k).alias("kept")
    )


def resample_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Sample ``k`` documents that resemble those whose ``quality`` in ``labels`` is 1.

    Returns ``doc_id``, ``n_tokens``, ``log_weight``, ``draw_no`` and ``kept`` for every row. By default ``k`` is the
    upper confidence bound on the number of good documents, estimated from the labels, and at least the number of
    documents with a weight above 1, so that the sample is large enough to include every clean document.

    Null labels are ignored. If no document is labelled good there is no target distribution, and by default all are
    kept. Null and empty texts have weight 1, and long texts are not truncated. Duplicate rows are weighted and
    sampled as separate rows. An empty input returns no rows.
    """
    return _fit_and_sample(documents, labels, k, settings)[0]


def filter_resampled(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`resample_by_quality` samples, plus any tied with the last one.

    The sample reduces to a single threshold, its lowest perturbed log weight. Each weight is recomputed and compared
    with that threshold, so the texts are not joined or shuffled, regardless of how many are dropped.
    """
    ranked, log_ratios = _fit_and_sample(documents, labels, k, settings)
    threshold = (
        ranked.filter("kept")
        .select(F.min(_add_gumbel_noise(F.col("log_weight"), settings.seed)))
        .first()[0]
    )

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_log_weights(texts[rows], log_ratios)["log_weight"]
                    for rows in text_slices(texts)
                ]
            )
        )

    return filter_documents(
        documents,
        _add_gumbel_noise(log_weight(sanitize_utf8("text")), settings.seed)
        >= F.lit(threshold),
    )


def _fit_and_sample(
    documents: DataFrame, labels: DataFrame, k: int | None, settings: ResamplingConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return the :func:`gumbel_top_k` result and the log ratios used to compute its weights."""
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    valid_labels = checkpoint(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    log_ratios = fit_log_ratios(
        documents, valid_labels.filter(F.col("quality") == 1), settings
    )
    weights = checkpoint(importance_weights(documents, log_ratios))
    if k is None:
        n_good, n_labels = valid_labels.select(
            F.count_if(F.col("quality") == 1), F.count("*")
        ).first()
        n_target_like, n_rows = weights.select(
            F.count_if(F.col("log_weight") > 0), F.count("*")
        ).first()
        k = (
            max(
                math.ceil(n_rows * _wilson_upper_bound(n_good, n_labels)), n_target_like
            )
            if n_good
            else n_rows
        )
    return gumbel_top_k(weights, k, settings.seed), log_ratios


def _add_gumbel_noise(log_weight: Column, seed: int) -> Column:
    """Perturb a log weight with Gumbel noise derived from the row's ``doc_id``."""
    return log_weight - F.log(-F.log(uniform_hash(seed, F.col("doc_id").cast("long"))))


def _compute_log_weights(
    texts: pa.Array, log_ratios: np.ndarray
) -> dict[str, np.ndarray]:
    (unigrams, bigrams), bounds = _hashed_ngrams(
        texts, len(log_ratios).bit_length() - 1
    )
    return {
        "n_tokens": np.diff(bounds),
        "log_weight": segment_sums(log_ratios[unigrams] + log_ratios[bigrams], bounds),
    }


def _hashed_ngrams(
    texts: pa.Array, hash_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and the token offsets of each text."""
    words = WordSpans.split(texts, ALPHANUMERIC_OR_PUNCTUATION, lower=False)
    text_starts = words.bounds[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = _START_OF_TEXT
        return shifted

    tokens = words.hashes()
    tokens[tokens == lag(tokens)] = _REPEATED
    ngrams = (tokens, (lag(tokens) + GOLDEN_RATIO) * GOLDEN_RATIO + tokens)
    return [
        (mix64(hashes) >> np.uint64(64 - hash_bits)).view(np.int64) for hashes in ngrams
    ], words.bounds


def _wilson_upper_bound(successes: int, trials: int, z: float = 1.645) -> float:
    """Return the upper bound of the one-sided 95% Wilson interval for a proportion, or 1 if there are no trials."""
    if successes == trials:
        return 1.0
    return (
        successes
        + z * z / 2
        + z * math.sqrt(successes * (trials - successes) / trials + z * z / 4)
    ) / (trials + z * z)
