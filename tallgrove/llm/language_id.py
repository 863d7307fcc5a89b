"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit splits the languages into two classes and is predicted by a binary
naive Bayes classifier over hashed byte n-grams. Prediction uses loss-weighted decoding: it selects the codeword with
the lowest loss, weighting each bit by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallgrove.execution import (
    collect_bounded,
    create_local_dataframe,
    repartition_if_needed,
)
from tallgrove.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from tallgrove.llm.frames import (
    filter_documents,
    limit_arrow_batch_size,
    uniform_hash,
    select_texts,
    sanitize_utf8,
)
from tallgrove.llm.words import (
    LETTERS,
    WordSpans,
    pad_sequences,
    split_text_batches,
    text_slices,
    utf8_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 17
# Each distinct word is scored only once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 4 << 20
# Margins are scaled so that a long, typical text has roughly this magnitude in log-odds.
_TYPICAL_MARGIN = 4.0
# Pseudo-count of zero-weight n-grams added when averaging a text's weights, which lowers confidence for short texts.
_NEUTRAL_NGRAMS = 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` (+1 or -1) and ``trust`` (per-bit loss weights) have one row per language. ``weights`` has one
    row per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each bit classifier's margin for each text. A positive margin predicts +1."""
        ngrams = _NgramBatch.of(texts)
        ngram_counts = (
            ngrams.per_text(np.ones(1 << _HASH_BITS, np.float32)) + _NEUTRAL_NGRAMS
        )
        return np.column_stack(
            [ngrams.per_text(weights) / ngram_counts for weights in self.weights]
        )

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text against each language's codeword."""
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        pairs = zip(self.codewords, self.trust)
        return np.column_stack(
            [
                (np.where(bits > 0, pos_loss, neg_loss) * w).sum(axis=1)
                for bits, w in pairs
            ]
        )

    def guess(self, text: Column, min_gap: float) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``ambiguous``. See :func:`identify_languages`."""
        if not self.languages:
            fields = {"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}
            return F.struct(
                *(F.lit(value).alias(name) for name, value in fields.items())
            )

        @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._decode(texts[rows], min_gap)
                    for rows in text_slices(texts, _SLICE_BYTES)
                ]
            )

        return predict_language(text)

    def _decode(self, texts: pa.Array, min_gap: float) -> pa.Array:
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, _LETTER_PATTERN), False
        ).to_numpy(zero_copy_only=False)
        losses = self.losses(self.margins(texts))
        probs = np.exp(len(self.weights) * (losses.min(axis=1, keepdims=True) - losses))
        probs = np.sort(probs / probs.sum(axis=1, keepdims=True), axis=1)
        gap = probs[:, -1] - probs[:, :-1].max(axis=1, initial=0)
        language = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letter, losses.argmin(axis=1), len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [language, probs[:, -1] * has_letter, has_letter & (gap < min_gap)],
            ["lang_pred", "score", "ambiguous"],
        )


def fit_language_model(
    labelled_df: DataFrame, max_rows_per_language: int = 10_000, seed: int = 42
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using a seeded sample of at most ``max_rows_per_language`` documents per language.

    ``doc_id`` is used only for sampling. Rows with a null ``lang`` are ignored, and null texts contribute nothing.
    Languages are weighted equally regardless of row count. The first pass counts n-grams and the second measures
    per-bit accuracy for each language. Tasks emit only partial aggregates.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    languages, sample_df = _sample_per_language(
        labelled_df, max_rows_per_language, seed
    )
    codewords = make_codewords(len(languages), seed)
    frequencies = _ngram_frequencies(sample_df, len(languages))
    weights = np.stack(
        [_fit_bit_weights(frequencies, bit_labels) for bit_labels in codewords.T]
    )
    model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
    accuracy = _bit_accuracy(sample_df, model)
    return replace(model, trust=accuracy / accuracy.sum(axis=1, keepdims=True))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_gap: float = 0.1
) -> DataFrame:
    """Predict each row's language using only its full text, without a shuffle.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the predicted codeword's normalised likelihood, from 0 to 1) and
    ``ambiguous``, which is true when the top two scores differ by less than ``min_gap``. Ties resolve to the first
    language by name and are flagged as ambiguous. Null texts and texts without letters get 'und' with score 0, as
    do all texts if the model has no languages. Duplicate rows get identical results, and empty input yields no rows.
    """
    predictions_df = select_texts(documents).select(
        "doc_id", model.guess(F.col("text"), min_gap).alias("guess")
    )
    return predictions_df.select("doc_id", "guess.*")


def filter_identified(
    documents: DataFrame, model: LanguageModel, min_gap: float = 0.1
) -> DataFrame:
    """Return the rows of ``documents`` whose language is neither undetermined nor ambiguous.

    A model with no languages cannot classify anything, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return documents.filter(sanitize_utf8("text").rlike(_LETTER_PATTERN))
    prediction = model.guess(sanitize_utf8("text"), min_gap)
    return filter_documents(
        documents, (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    )


def make_codewords(n_languages: int, seed: int = 42) -> np.ndarray:
    """Build a code matrix with one row of +1 and -1 values per language.

    Uses an exhaustive code for up to six languages. Otherwise, generates 200 random codes and picks the one with
    the largest minimum Hamming distance.
    """
    if n_languages <= 6:
        split_masks = np.arange(1, max(2, 2**n_languages // 2))
        return 2 * ((split_masks >> np.arange(n_languages)[:, None]) & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1, -1], n_languages)[:, None], n_bits)
    rng = np.random.default_rng(seed)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class _NgramBatch:
    """Hashed n-grams of each distinct word (space-padded at both ends), plus the word IDs of each text."""

    buckets_by_length: list[tuple[np.ndarray, np.ndarray]]
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NgramBatch:
        words = WordSpans.split(texts, LETTERS)
        encoded = words.spellings().dictionary_encode()
        data, offsets = utf8_bytes(
            pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
        )
        padded, starts = pad_sequences(data, offsets, 0, ord(" "))
        padded = np.insert(padded, 0, ord(" ")).astype(np.uint64)
        packed = np.zeros(len(padded) + 1, np.uint64)
        buckets_by_length = []
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            packed = (packed[:-1] << np.uint64(8)) | padded[length - 1 :]
            counts = np.maximum(np.diff(offsets) + 3 - length, 0)
            buckets = (
                packed[concat_ranges(starts[:-1], counts)] * GOLDEN_RATIO
            ) >> np.uint64(64 - _HASH_BITS)
            buckets_by_length.append((buckets.view(np.int64), sizes_to_offsets(counts)))
        return cls(
            buckets_by_length, encoded.indices.to_numpy().astype(np.int64), words.bounds
        )

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        word_scores = sum(
            segment_sums(weights[buckets], offsets)
            for buckets, offsets in self.buckets_by_length
        )
        return segment_sums(word_scores.astype(np.float64)[self.words], self.bounds)

    def counts(self) -> np.ndarray:
        word_counts = np.bincount(self.words)
        return sum(
            np.bincount(
                buckets, np.repeat(word_counts, np.diff(offsets)), 1 << _HASH_BITS
            ).astype(np.int64)
            for buckets, offsets in self.buckets_by_length
        )


def _sample_per_language(
    labelled_df: DataFrame, max_rows: int, seed: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted languages and a sample of texts stratified by language.

    Sampling cutoffs come from a log-scale histogram of ``doc_id`` hashes, which gives rare and common languages
    the same resolution. Computing the cutoffs does not read the text column.
    """
    hash_bin = F.floor(100 * F.log(uniform_hash(seed, "doc_id"))).alias("lot")
    binned_df = labelled_df.select(
        F.col("lang").cast("string"), sanitize_utf8("text"), hash_bin
    ).dropna(subset="lang")
    histogram_df = binned_df.groupBy("lang", "lot").count()
    cumsum = F.sum("count").over(Window.partitionBy("lang").orderBy("lot"))
    bins_df = histogram_df.withColumn("so_far", cumsum).filter(
        F.col("so_far") <= F.greatest("count", F.lit(max_rows))
    )
    cutoffs = collect_bounded(
        bins_df.groupBy("lang").agg(F.max("lot").alias("last")),
        MAX_LANGUAGES,
        "languages",
    )
    lookup_rows = [
        (row["lang"], i, row["last"])
        for i, row in enumerate(cutoffs.sort_by("lang").to_pylist())
    ]
    lookup_df = create_local_dataframe(
        labelled_df.sparkSession, lookup_rows, "lang string, language long, last long"
    )
    sample_df = (
        repartition_if_needed(binned_df)
        .join(F.broadcast(lookup_df), "lang")
        .filter(F.col("lot") <= F.col("last"))
    )
    return tuple(name for name, _, _ in lookup_rows), sample_df.select(
        "language", "text"
    )


def _texts_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        for language in batch["language"].unique():
            yield language.as_py(), batch["text"].filter(
                pc.equal(batch["language"], language)
            )


def _sum_counts_by_language(
    sample_df: DataFrame,
    count_fn: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to batches of texts and sum the resulting count vectors by language."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for language, texts in _texts_by_language(batches):
            totals[language] = totals.get(language, 0) + count_fn(texts)
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": language * shape[1] + nonzero, "count": counts[nonzero]}
            )

    counts_df = (
        sample_df.mapInArrow(aggregate_partition, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    table = counts_df.toArrow()
    return np.bincount(table["cell"], table["count"], shape[0] * shape[1]).reshape(
        shape
    )


def _ngram_frequencies(sample_df: DataFrame, n_languages: int) -> np.ndarray:
    counts = _sum_counts_by_language(
        sample_df,
        lambda texts: _NgramBatch.of(texts).counts(),
        (n_languages, 1 << _HASH_BITS),
    )
    # Use the same smoothing term for every language so that unseen n-grams do not bias the prediction.
    return (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.1 / counts.shape[1]
    )


def _fit_bit_weights(frequencies: np.ndarray, bit_labels: np.ndarray) -> np.ndarray:
    if len(set(bit_labels)) < 2:
        return np.zeros(frequencies.shape[1], np.float32)
    log_ratio = np.log(
        frequencies[bit_labels > 0].mean(axis=0)
        / frequencies[bit_labels < 0].mean(axis=0)
    )
    mean_abs_margin = np.abs(frequencies @ log_ratio).mean()
    return (log_ratio * _TYPICAL_MARGIN / max(mean_abs_margin, 1e-6)).astype(np.float32)


def _bit_accuracy(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    def count_predictions(texts: pa.Array) -> np.ndarray:
        margins = model.margins(texts)
        return np.concatenate([(margins > 0).sum(axis=0), (margins < 0).sum(axis=0)])

    n_languages, n_bits = model.codewords.shape
    n_pos, n_neg = np.hsplit(
        _sum_counts_by_language(
            sample_df, count_predictions, (n_languages, 2 * n_bits)
        ),
        2,
    )
    return (np.where(model.codewords > 0, n_pos, n_neg) + 1) / (n_pos + n_neg + 2)
