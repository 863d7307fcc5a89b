"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. A single pass computes each text's LSH band keys and a signature that packs the lowest bits of its MinHash values.
2. Documents with identical shingle sets are deduplicated.
3. Documents that share a band are candidates. Their similarity is estimated from the bits on which their
   signatures differ, and pairs that may reach the threshold are clustered.
4. Only the texts of clustered documents are shuffled, and their links are verified against the full shingle sets.

Steps 3 and 4 use :mod:`tallgrove.llm.linking`, so buckets are never capped or exploded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import broadcast_if_small
from tallgrove.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from tallgrove.llm.components import connected_components
from tallgrove.llm.frames import skew_join, select_texts, without
from tallgrove.llm.linking import PairPredicate, link_within_groups
from tallgrove.llm.words import (
    NON_WHITESPACE,
    WordSpans,
    pad_sequences,
    split_text_batches,
    utf8_bytes,
    window_hashes,
)
from tallgrove.workspace import checkpoint

# When sizing chunks of texts, a document counts as one row per this many shingles, rounded up.
_SHINGLES_PER_ROW = 2_000
# Broadcast up to this many ids, to avoid shuffling the texts or sketches they are joined to.
_MAX_BROADCAST_IDS = 200_000


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Documents are linked if their shingle sets have Jaccard similarity >= ``percent`` / 100.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text. Words are split on ASCII
    whitespace, with A-Z lowercased. The band width and the minimum estimated similarity are each chosen so that
    a pair exactly at the threshold is missed with probability at most ``miss_chance``.
    ``chunk_rows`` limits how many rows a task compares at once and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 192
    bits: int = 2
    miss_chance: float = 1e-6
    chunk_rows: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if self.permutations % 64 or not 0 < self.percent <= 100:
            raise ValueError(
                "permutations must be a multiple of 64, and percent between 1 and 100"
            )

    @property
    def band_width(self) -> int:
        """The largest number of MinHash values per band that keeps the false negative rate within ``miss_chance``."""
        similarity = self.percent / 100
        n_perms = self.permutations
        valid_widths = (
            r
            for r in range(1, n_perms + 1)
            if (1 - similarity**r) ** (n_perms // r) <= self.miss_chance
        )
        return max(valid_widths, default=1)

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair, from the binomial CDF of matching MinHash values."""
        n_perms = self.permutations
        p_match = 1 - (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        cdf = accumulate(
            math.comb(n_perms, k) * p_match**k * (1 - p_match) ** (n_perms - k)
            for k in range(n_perms + 1)
        )
        return self._corrected(
            sum(probability <= self.miss_chance for probability in cdf)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and its offsets."""
        words = WordSpans.split(texts, NON_WHITESPACE)
        stream, starts = pad_sequences(
            words.hashes(), words.bounds, self.shingle_words, 0
        )
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = window_hashes(stream, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]
        offsets = sizes_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], sizes_to_offsets(
            segment_sums(is_first, offsets, np.int64)
        )

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute ``n_shingles``, a 128-bit shingle set ``digest``, the packed ``signature`` and LSH ``bands``."""
        shingles, offsets = self.shingle_sets(texts)
        minhashes = self._minima(shingles, offsets)
        bit_planes = [
            np.packbits(minhashes.astype(np.uint8) & (1 << bit), axis=1)
            for bit in range(self.bits)
        ]
        width = self.band_width
        n_bands = self.permutations // width
        bands = (
            minhashes[:, : n_bands * width]
            .reshape(-1, n_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": _rows_to_binary(
                np.column_stack(
                    [
                        segment_sums(shingles, offsets),
                        segment_sums(mix64(shingles), offsets),
                    ]
                )
            ),
            "signature": _rows_to_binary(np.hstack(bit_planes)),
            "bands": to_list_array(bands.ravel(), n_bands * np.arange(len(offsets))),
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity for pairs of unpacked signatures. A value matches if all bit planes agree."""
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(self.permutations - n_mismatches)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Return the signatures as 64-bit words, indexed by document and bit plane."""
        return (
            utf8_bytes(signatures)[0]
            .view(np.uint64)
            .reshape(-1, self.bits, self.permutations // 64)
        )

    def _corrected(self, n_matches: int | np.ndarray) -> float | np.ndarray:
        """Convert a match count to a similarity estimate, correcting for random collisions in the low bits."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.permutations - p_collision) / (1 - p_collision)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash value for each text and permutation, rehashed so that all bits are unbiased."""
        salts = mix64(
            (
                np.arange(self.permutations, dtype=np.uint64)
                + np.uint64(self.seed << 20 | 1)
            )
            * GOLDEN_RATIO
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        minhashes = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        for index, multiplier in enumerate(salts.astype(np.uint32) | 1):
            minhashes[non_empty, index] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(minhashes + salts)


def find_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept`` (whether the
    row has that id) for each row. Texts are compared in full, regardless of length. Rows with null text, no words
    or a null id are never linked and are always kept. Duplicate rows count as one document and get identical
    results. Empty input returns no rows.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch({"id": batch["id"], **config.sketch(batch["text"])})

    texts = select_texts(documents).withColumnRenamed("doc_id", "id")
    sketches = checkpoint(
        texts.mapInArrow(
            sketch_batches,
            "id long, n_shingles long, digest binary, signature binary, bands array<long>",
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    exact_duplicates = checkpoint(
        _exact_duplicate_links(valid_sketches.select("id", "digest"))
    )
    distinct_sketches = valid_sketches.join(
        broadcast_if_small(exact_duplicates.select("id"), _MAX_BROADCAST_IDS),
        "id",
        "left_anti",
    )

    clusters = connected_components(_candidate_links(distinct_sketches, config))
    components = connected_components(
        _verified_links(clusters, distinct_sketches, texts, config)
    )

    root_mapping = components.select(
        F.col("id").alias("root"), F.col("root").alias("least")
    )
    duplicate_roots = skew_join(exact_duplicates, root_mapping, "root", "left").select(
        "id", F.coalesce("least", "root")
    )
    roots = (
        components.union(duplicate_roots).groupBy("id").agg(F.min("root").alias("root"))
    )
    return sketches.join(roots, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``documents``, keeping the minimum id in each component from :func:`find_near_duplicates`.

    Rows with the same id and text are reduced to one. Only rows with a repeated id are shuffled for that step.
    """
    id_counts = (
        find_near_duplicates(documents, config)
        .groupBy("doc_id", "kept")
        .agg(F.count("*").alias("n_rows"))
    )
    affected_ids = checkpoint(
        id_counts.filter("doc_id IS NOT NULL AND (n_rows > 1 OR NOT kept)")
    )
    unaffected_rows = without(documents, affected_ids)
    repeated_ids = affected_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unaffected_rows
    repeated_rows = documents.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    )
    return unaffected_rows.unionByName(repeated_rows.dropDuplicates(["doc_id", "text"]))


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return to_binary_array(data.ravel(), data.shape[1] * np.arange(len(data) + 1)).cast(
        pa.binary()
    )


def _exact_duplicate_links(digests: DataFrame) -> DataFrame:
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("id").alias("root"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        skew_join(digests, duplicate_groups, "digest")
        .filter("root < id")
        .select("id", "root")
    )


def _candidate_links(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    min_estimate = config.lowest_estimate

    def build_predicate(batch: pa.RecordBatch) -> PairPredicate:
        signatures = config.unpack(batch["signature"])
        return (
            lambda left, right: config.estimate(signatures[left], signatures[right])
            >= min_estimate
        )

    members = sketches.select(
        F.explode("bands").alias("group"), "id", F.lit(1).alias("weight")
    )
    signatures = sketches.select("id", "signature")
    return link_within_groups(
        members, signatures, build_predicate, config.chunk_rows, chunks_per_batch=64
    )


def _verified_links(
    clusters: DataFrame, sketches: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    def build_predicate(batch: pa.RecordBatch) -> PairPredicate:
        shingles, offsets = config.shingle_sets(batch["text"])
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        in_pivot = np.zeros(len(shingle_ids), bool)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            n_shared = np.zeros(len(left), np.int64)
            runs = run_offsets(left)
            for start, stop in zip(runs, runs[1:]):
                pivot_shingles = shingle_ids[
                    offsets[left[start]] : offsets[left[start] + 1]
                ]
                candidates = right[start:stop]
                in_pivot[pivot_shingles] = True
                is_shared = in_pivot[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                n_shared[start:stop] = segment_sums(
                    is_shared, sizes_to_offsets(sizes[candidates]), np.int64
                )
                in_pivot[pivot_shingles] = False
            return 100 * n_shared >= config.percent * (
                sizes[left] + sizes[right] - n_shared
            )

        return meets_threshold

    nodes = clusters.union(clusters.select("root", "root").distinct())
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW).alias("weight")
    members = checkpoint(
        sketches.join(nodes, "id").select(F.col("root").alias("group"), "id", weight)
    )
    return link_within_groups(
        members,
        texts,
        build_predicate,
        config.chunk_rows,
        max_broadcast=_MAX_BROADCAST_IDS,
    )
