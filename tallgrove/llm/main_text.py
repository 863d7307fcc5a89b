"""Extract the main text of web pages by detecting boilerplate that repeats across pages of the same host.

1. Pages are parsed into blocks, and blocks that the markup identifies as boilerplate are dropped. The rest are
   compressed and shuffled once, by host. Large hosts are hash-partitioned into shards of bounded size.
2. The word streams of a shard's pages are concatenated. A suffix array groups equal substrings and gives the
   number of distinct pages containing each. Shards that share a substring exchange their counts for it, so counts
   are exact regardless of host size or sharding.
3. Spans not covered by repeated substrings locate each page's article. Layout slots that contain only covered
   text are treated as boilerplate.

Articles also quote, copy and share text, so an article's own paragraphs are removed only if they repeat on nearly
all pages of the host or section. A section is the first directory of the URL path, such as ``/fr/``.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallgrove.execution import MAX_BROADCAST_ROWS, repartition_if_needed
from tallgrove.llm.arrays import (
    sizes_to_offsets,
    segment_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tallgrove.llm.frames import skew_join, limit_arrow_batch_size, sanitize_utf8
from tallgrove.llm.html_blocks import Block, extract_content_blocks
from tallgrove.llm.shard_counts import (
    EMPTY_SHARD_COUNTS,
    SHARD_COUNTS_SCHEMA,
    sum_other_shard_counts,
    decode_counts,
    encode_shard_counts,
)
from tallgrove.llm.suffix_array import SEPARATOR, SuffixArray
from tallgrove.llm.urls import extract_host, extract_path
from tallgrove.llm.words import NON_WHITESPACE, WordSpans, pad_sequences, window_hashes

# Far exceeds the substrings per shard, so collisions are rare. They add shuffle traffic but never change a count.
_FINGERPRINTS_PER_SHARD = 1 << 24


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting repeated text.

    A substring is ``min_words`` consecutive words, or an entire shorter block. It is repeated if it occurs on at
    least ``min_pages`` distinct pages of its host, regardless of host size. It is site-wide if it occurs on at least
    ``site_wide_pages`` pages and ``site_wide_share`` of the pages in its host or section. A block is site-wide if
    such substrings cover at least ``min_cover`` of its words.

    A shard holds about ``shard_pages`` pages, or fewer if their HTML exceeds ``shard_bytes``. These two limits
    bound task memory and do not affect the results.
    """

    min_words: int = 6
    min_pages: int = 2
    site_wide_pages: int = 8
    site_wide_share: float = 0.8
    min_cover: float = 0.7
    shard_pages: int = 1_000
    shard_bytes: int = 16 << 20


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``page_id``, ``url`` and ``html``.

    The text is the article's blocks in order, joined by newlines, with character references decoded and whitespace
    collapsed. Null or empty HTML, or a boilerplate-only page, yields an empty string. Long text is never truncated.
    Pages whose URL is null or has no host are grouped as one host. Duplicate rows and duplicate pages all keep
    their article, and ties between parts of a page go to the first. Empty input returns no rows.
    """

    def extract_shard(shard: pa.Table, stats: pa.Table) -> pa.Table:
        texts = pa.array(_extract_shard_texts(shard, stats, config), pa.string())
        return shard.select(["page_id", "url"]).append_column("text", texts)

    limit_arrow_batch_size(pages.sparkSession)
    pages = pages.select("page_id", sanitize_utf8("url"), sanitize_utf8("html"))
    shards = _shard_pages_by_host(pages, config)
    schema = pages.withColumnRenamed("html", "text").schema.toNullable()
    return shards.cogroup(
        _cross_shard_stats(shards, config).groupBy("site", "for_shard")
    ).applyInArrow(extract_shard, schema)


def _shard_pages_by_host(pages: DataFrame, config: BoilerplateConfig) -> GroupedData:
    """Parse pages and group them by shard. All passes in a query reuse one shuffle, so each page is parsed once."""
    pages = pages.withColumn("host", extract_host(F.col("url")))
    shards_needed = F.greatest(
        F.count("*") / config.shard_pages,
        F.sum(F.octet_length("html")) / config.shard_bytes,
    )
    large_hosts = (
        pages.groupBy("host")
        .agg(F.ceil(shards_needed).alias("n_shards"))
        .filter("n_shards > 1")
    )
    n_shards = F.coalesce("n_shards", F.lit(1))
    parsed = skew_join(
        repartition_if_needed(pages), large_hosts, "host", "left", MAX_BROADCAST_ROWS
    ).select(
        F.xxhash64("host").alias("host"),
        F.pmod(F.xxhash64("page_id", "url"), n_shards).alias("shard"),
        n_shards.alias("n_shards"),
        *("page_id", "url"),
        F.xxhash64(F.regexp_extract(extract_path(F.col("url")), "^/([^/]*)/", 1)).alias(
            "section"
        ),
        F.arrow_udf(_compress_blocks, "binary")("html").alias("blocks"),
    )
    digests = {
        "digest": F.xxhash64("blocks"),
        "digest_in_section": F.xxhash64("blocks", "section"),
    }
    return parsed.withColumns(digests).groupBy("host", "shard")


def _cross_shard_stats(shards: GroupedData, config: BoilerplateConfig) -> DataFrame:
    """Compute the host-level statistics that each shard needs, as three kinds of rows.

    ``page`` identifies a page that this shard counts for its host or section; duplicates are counted only in the
    lowest-numbered shard. ``site_pages`` is the host's distinct page count. ``counts`` holds the page frequencies of
    the shard's substrings in other shards, overall and per section. Most substrings occur in no other shard, so
    shards compare short fingerprints first and send full hashes only for matches. Equal substrings always have
    equal fingerprints, so there are no false negatives.
    """

    def list_page_digests(shard: pa.Table) -> pa.Table:
        def select_digests(digest_col: str) -> pa.Table:
            renames = {
                "host": "site",
                "n_shards": "site_shards",
                "shard": "for_shard",
                digest_col: "page",
            }
            for_host = pa.repeat(digest_col == "digest", shard.num_rows)
            return (
                shard.select(list(renames))
                .rename_columns(renames)
                .append_column("for_host", for_host)
            )

        return pa.concat_tables(
            [select_digests("digest"), select_digests("digest_in_section")]
        )

    def emit_fingerprints(shard: pa.Table) -> pa.Table:
        site, shard_id, n_shards = _shard_key(shard)
        if n_shards == 1:
            return EMPTY_SHARD_COUNTS
        stream = _WordHashStream.of(shard["blocks"].unique(), min_words)
        local_fingerprints = _dedupe_sorted(
            _fingerprints(stream.substrings(min_words), n_shards)
        )
        return encode_shard_counts(
            site,
            shard_id,
            local_fingerprints,
            np.ones_like(local_fingerprints),
            _FINGERPRINTS_PER_SHARD,
        )

    def emit_counts(shard: pa.Table, stats: pa.Table) -> pa.Table:
        site, shard_id, n_shards = _shard_key(shard)
        if n_shards == 1:
            return EMPTY_SHARD_COUNTS
        stream, (shared_fingerprints, _) = _WordHashStream.of(
            shard["blocks"], min_words
        ), decode_counts(stats["counts"])
        substrings = stream.substrings(min_words)
        is_shared = np.asarray(
            pc.is_in(_fingerprints(substrings, n_shards), pa.array(shared_fingerprints))
        )
        shared_substrings = substrings[is_shared]
        page_indices = stream.page_nos[stream.starts(min_words)[is_shared]]
        host_keys, key_indices = np.unique(shared_substrings, return_inverse=True)
        host_counts = _page_frequencies(
            key_indices, page_indices, _counted_page_mask(shard["digest"], stats)
        )
        section_keys, section_counts, _ = _section_counts(
            shared_substrings, page_indices, shard, stats
        )
        keys = np.append(host_keys, section_keys)
        counts = np.append(host_counts, section_counts)
        order = np.argsort(keys)
        return encode_shard_counts(
            site, shard_id, keys[order], counts[order], (1 << 64) // n_shards + 1
        )

    min_words = config.min_words
    page_digests = shards.applyInArrow(
        list_page_digests,
        "site long, site_shards long, for_shard long, page long, for_host boolean",
    )
    distinct_pages = page_digests.groupBy(
        "site", "site_shards", "page", "for_host"
    ).agg(F.min("for_shard").alias("for_shard"))
    site_pages = F.count(F.when(F.col("for_host"), F.col("for_shard"))).alias(
        "site_pages"
    )
    host_stats = _replicate_to_shards(
        distinct_pages.groupBy("site", "site_shards").agg(site_pages)
    ).drop("site_shards")
    counted_pages = distinct_pages.select("site", "for_shard", "page")
    fingerprints = sum_other_shard_counts(
        shards.applyInArrow(emit_fingerprints, SHARD_COUNTS_SCHEMA)
    )
    count_requests = counted_pages.unionByName(
        fingerprints, allowMissingColumns=True
    ).groupBy("site", "for_shard")
    counts = sum_other_shard_counts(
        shards.cogroup(count_requests).applyInArrow(emit_counts, SHARD_COUNTS_SCHEMA)
    )
    return counted_pages.unionByName(host_stats, allowMissingColumns=True).unionByName(
        counts, allowMissingColumns=True
    )


def _shard_key(shard: pa.Table) -> tuple[int, ...]:
    return tuple(shard[name][0].as_py() for name in ("host", "shard", "n_shards"))


def _fingerprints(substrings: np.ndarray, n_shards: int) -> np.ndarray:
    return substrings % np.uint64(n_shards * _FINGERPRINTS_PER_SHARD)


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _counted_page_mask(digests: pa.ChunkedArray, stats: pa.Table) -> np.ndarray:
    """Return a mask selecting the first occurrence of each page counted in this shard."""
    is_counted = np.zeros(len(digests), bool)
    is_counted[
        pc.index_in(stats["page"], digests.combine_chunks()).drop_null().to_numpy()
    ] = True
    return is_counted


def _page_frequencies(
    key_indices: np.ndarray, page_indices: np.ndarray, is_counted: np.ndarray
) -> np.ndarray:
    """Return the number of counted pages containing each key, given the key and page index of every occurrence."""
    key_page_pairs = _dedupe_sorted(
        (key_indices * len(is_counted) + page_indices)[is_counted[page_indices]]
    )
    return np.bincount(
        key_page_pairs // len(is_counted), minlength=key_indices.max(initial=-1) + 1
    )


def _section_counts(
    substrings: np.ndarray, page_indices: np.ndarray, shard: pa.Table, stats: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (substring, section) keys, their page frequencies, and the key index of each occurrence.

    One empty substring per page is appended to the given occurrences, so its frequency is the section's page count.
    """
    page_indices = np.append(page_indices, np.arange(shard.num_rows))
    sections = shard["section"].to_numpy().view(np.uint64)[page_indices]
    keys, key_indices = np.unique(
        np.pad(substrings, (0, shard.num_rows)) ^ sections, return_inverse=True
    )
    return (
        keys,
        _page_frequencies(
            key_indices,
            page_indices,
            _counted_page_mask(shard["digest_in_section"], stats),
        ),
        key_indices,
    )


def _replicate_to_shards(site_stats: DataFrame) -> DataFrame:
    return site_stats.withColumn(
        "for_shard", F.explode(F.sequence(F.lit(0), F.col("site_shards") - 1))
    )


def _compress_blocks(pages: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(1)
    serialized = (
        json.dumps(extract_content_blocks(html.as_py() or ""), ensure_ascii=False)
        for html in pages
    )
    return pa.array(
        [compressor.compress(blocks.encode()) for blocks in serialized], pa.binary()
    )


@dataclass(frozen=True)
class _WordHashStream:
    """Concatenated word hashes of pages. Each block is padded to the substring length and followed by a separator."""

    pages: list[list[Block]]
    hashes: np.ndarray
    block_bounds: np.ndarray
    block_words: np.ndarray

    @classmethod
    def of(
        cls, compressed: pa.Array | pa.ChunkedArray, min_words: int
    ) -> _WordHashStream:
        decompressor = zstandard.ZstdDecompressor()
        pages = [
            [Block(*fields) for fields in json.loads(decompressor.decompress(page))]
            for page in compressed.to_pylist()
        ]
        words = WordSpans.split(
            pa.array(
                [block.text for page in pages for block in page], pa.large_string()
            ),
            NON_WHITESPACE,
        )
        return cls(
            pages,
            *pad_sequences(words.hashes(), words.bounds, min_words, 0),
            words.counts,
        )

    @property
    def page_nos(self) -> np.ndarray:
        """The page index of each position in the stream."""
        return segment_indices(
            self.block_bounds[sizes_to_offsets([len(page) for page in self.pages])]
        )

    def starts(self, min_words: int) -> np.ndarray:
        """Return the start position of each substring."""
        return concat_ranges(
            self.block_bounds[:-1], np.diff(self.block_bounds) - min_words
        )

    def substrings(self, min_words: int) -> np.ndarray:
        """Return the hash of each substring occurrence, including duplicates."""
        return window_hashes(self.hashes, min_words)[self.starts(min_words)]

    def suffix_ranks(self, min_words: int) -> np.ndarray:
        """Return the suffix array rank of each substring. Equal substrings share a rank."""
        symbols = pa.array(self.hashes).dictionary_encode().indices.to_numpy().copy()
        symbols[self.block_bounds[1:] - 1] = SEPARATOR
        return SuffixArray.build(symbols, depth=min_words).rank[self.starts(min_words)]

    def novelty(self, page_counts: np.ndarray, min_words: int) -> np.ndarray:
        """Return the mean inverse page frequency of each block's substrings."""
        counts = np.diff(self.block_bounds) - min_words
        return segment_sums(1 / page_counts, sizes_to_offsets(counts)) / counts

    def cover(self, mask: np.ndarray, min_words: int) -> np.ndarray:
        """Return the fraction of each block covered by the substrings that ``mask`` selects."""
        starts = self.starts(min_words)[mask]
        is_covered = np.zeros(len(self.hashes) + min_words, bool)
        is_covered[concat_ranges(starts, np.full(len(starts), min_words))] = True
        is_covered[self.block_bounds[1:] - 1] = False
        return segment_sums(
            is_covered[: len(self.hashes)], self.block_bounds, np.int64
        ) / (np.diff(self.block_bounds) - 1)


def _measure_repetition(
    stream: _WordHashStream, shard: pa.Table, stats: pa.Table, config: BoilerplateConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each substring's distinct page count across the host, and whether it is site-wide."""
    shared_keys, remote_counts = decode_counts(stats["counts"])

    def lookup_remote_counts(keys: np.ndarray) -> np.ndarray:
        return np.append(remote_counts, 0)[
            pc.index_in(keys, pa.array(shared_keys)).fill_null(-1).to_numpy()
        ]

    def site_wide_threshold(n_pages: np.ndarray | int) -> np.ndarray:
        return np.maximum(
            config.site_wide_pages, np.round(config.site_wide_share * n_pages, 6)
        )

    substrings = stream.substrings(config.min_words)
    ranks = stream.suffix_ranks(config.min_words)
    page_indices = stream.page_nos[stream.starts(config.min_words)]
    page_counts = _page_frequencies(
        ranks, page_indices, _counted_page_mask(shard["digest"], stats)
    )[ranks] + lookup_remote_counts(substrings)
    is_site_wide = page_counts >= site_wide_threshold(
        pc.max(stats["site_pages"]).as_py()
    )

    # A section count never exceeds the host count, so only these substrings need a per-section check.
    candidates = np.flatnonzero(~is_site_wide & (page_counts >= config.site_wide_pages))
    keys, local_counts, key_indices = _section_counts(
        substrings[candidates], page_indices[candidates], shard, stats
    )
    section_counts, section_sizes = np.split(
        (local_counts + lookup_remote_counts(keys))[key_indices], [len(candidates)]
    )
    is_site_wide[candidates] = (
        section_counts >= site_wide_threshold(section_sizes)[page_indices[candidates]]
    )
    return page_counts, is_site_wide


def _extract_shard_texts(
    shard: pa.Table, stats: pa.Table, config: BoilerplateConfig
) -> Iterator[str]:
    stream = _WordHashStream.of(shard["blocks"], config.min_words)
    page_counts, is_site_wide = _measure_repetition(stream, shard, stats, config)
    is_repeated = page_counts >= config.min_pages
    novelty = stream.novelty(np.where(is_repeated, page_counts, 1), config.min_words)
    site_wide_coverage = stream.cover(is_repeated & is_site_wide, config.min_words)
    block_features = zip(
        stream.block_words.tolist(),
        novelty.tolist(),
        (site_wide_coverage >= config.min_cover).tolist(),
    )
    for page in stream.pages:
        blocks = [_ScoredBlock(block, *next(block_features)) for block in page]
        yield "\n".join(scored.block.text for scored in _select_article_blocks(blocks))


@dataclass(frozen=True, slots=True)
class _ScoredBlock:
    block: Block
    n_words: int
    novelty: float
    is_site_wide: bool

    @property
    def weight(self) -> float:
        """The novelty-weighted word count, or 0 for link-heavy blocks. Text shared by n pages is weighted 1/n."""
        return 0 if self.block.is_mostly_links else self.n_words * self.novelty


def _select_article_blocks(blocks: Sequence[_ScoredBlock]) -> Sequence[_ScoredBlock]:
    marked = (
        []
        if _marks_only_teasers(blocks)
        else [scored for scored in blocks if scored.block.article]
    )
    article = _best_marked_article(marked) if marked else _find_main_container(blocks)
    filtered = [
        scored for scored in _drop_repeated_slots(article) if not scored.is_site_wide
    ]
    # If filtering would remove most of the article, treat it as a near-duplicate rather than a template.
    is_near_duplicate = (
        2 * sum(scored.n_words for scored in filtered)
        < sum(scored.n_words for scored in article)
        if marked
        else not filtered
    )
    return article if is_near_duplicate else filtered


def _marks_only_teasers(blocks: Sequence[_ScoredBlock]) -> bool:
    """Return whether the page's own headline and most of its weight are both outside the marked articles."""
    headlines = [
        scored.block
        for scored in blocks
        if scored.block.is_headline and not scored.is_site_wide
    ]
    net_unmarked_weight = sum(
        -scored.weight if scored.block.article else scored.weight for scored in blocks
    )
    return (
        bool(headlines)
        and not any(block.article for block in headlines)
        and net_unmarked_weight > 0
    )


def _best_marked_article(blocks: Sequence[_ScoredBlock]) -> Sequence[_ScoredBlock]:
    """Return the blocks of the highest-weight marked article, preferring articles with a headline."""
    weights: Counter[int] = Counter()
    for scored in blocks:
        weights[scored.block.article] += scored.weight
    with_headline = dict.fromkeys(
        scored.block.article for scored in blocks if scored.block.is_headline
    )
    best = max(with_headline or weights, key=weights.get)
    # The headline may be in the main content element, above a nested article that holds nearly all of the text.
    nested = max(
        (scored.block.article for scored in blocks if best in scored.block.containers),
        key=weights.get,
        default=best,
    )
    body_weight = sum(
        scored.weight
        for scored in blocks
        if scored.block.article == best and not scored.block.is_heading
    )
    selected = {best, nested} if weights[nested] > 5 * body_weight else {best}
    return [scored for scored in blocks if scored.block.article in selected]


def _find_main_container(blocks: Sequence[_ScoredBlock]) -> Sequence[_ScoredBlock]:
    """Return the blocks of the main container of a page without article markup.

    This is the innermost container with the headline and at least a fifth of the body weight or, if there is no
    headline, with more than two thirds of that weight.
    """
    weights: Counter[int] = Counter()
    body_blocks = [scored for scored in blocks if not scored.block.is_heading]
    for scored in body_blocks:
        weights.update(dict.fromkeys(scored.block.containers, scored.weight))
    total_weight = sum(scored.weight for scored in body_blocks)
    headlines = [
        scored
        for scored in blocks
        if scored.block.is_headline and scored.weight and not scored.is_site_wide
    ]
    if headlines:
        candidates = [
            container
            for container in headlines[0].block.containers
            if 5 * weights[container] >= total_weight
        ]
    else:
        candidates = [
            container
            for container, weight in weights.items()
            if 3 * weight > 2 * total_weight
        ]
    main_blocks = [
        scored
        for scored in blocks
        if not candidates or candidates[-1] in scored.block.containers
    ]
    content_indices = [
        index
        for index, scored in enumerate(main_blocks)
        if scored.weight or scored.block.is_heading
    ]
    return (
        main_blocks[content_indices[0] : content_indices[-1] + 1]
        if content_indices
        else []
    )


def _drop_repeated_slots(blocks: Sequence[_ScoredBlock]) -> Sequence[_ScoredBlock]:
    """Drop layout slots that contain only links and text with much lower novelty than the article."""
    mean_novelty = sum(scored.weight * scored.novelty for scored in blocks) / (
        sum(scored.weight for scored in blocks) or 1
    )
    content_slots = {
        scored.block.slot
        for scored in blocks
        if scored.block.is_headline
        or scored.weight >= 0.6 * mean_novelty * scored.n_words
    }
    return [scored for scored in blocks if scored.block.slot in content_slots]
