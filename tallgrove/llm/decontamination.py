"""Benchmark decontamination with suffix arrays of the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard and binary-searches it for
every suffix of every benchmark item. The training text is never shuffled: the benchmark is sent to the tasks in
size-bounded blocks, with one pass over the documents per block. A single block is broadcast; multiple blocks are
checkpointed to shared storage, from which each task reads the one it needs.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. They are compared as strings
rather than by hash, so all results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallgrove.llm.arrays import (
    to_list_array,
    bounded_slices,
    segment_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from tallgrove.llm.frames import filter_documents, select_texts, sanitize_utf8, without
from tallgrove.llm.suffix_array import SEPARATOR, SuffixArray
from tallgrove.llm.words import (
    ALPHANUMERIC,
    WordSpans,
    pad_sequences,
    split_text_batches,
)
from tallgrove.operators.ordering import top_k_per_group
from tallgrove.workspace import checkpoint

_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<first_word long, n_words long, item_id string>>"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Contamination thresholds and search partitioning. The shard and block sizes do not affect results.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. A document is
    contaminated if matching windows cover at least ``min_hit_percent`` of its words, and at least one word.
    """

    window: int = 13
    min_hit_percent: int = 5
    shard_bytes: int = 4 << 20
    benchmark_block_bytes: int = 8 << 20


@dataclass(frozen=True)
class _BenchmarkBlock:
    """One block of benchmark items, with dictionary-encoded words."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _BenchmarkBlock:
        words = WordSpans.split(block["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        return cls(
            block["item_id"].combine_chunks(),
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.bounds,
        )


@dataclass(frozen=True)
class _DocumentShard:
    """A suffix array over concatenated texts, plus their other columns. Words not in the block act as separators."""

    keys: dict[str, pa.Array]
    bounds: np.ndarray
    suffixes: SuffixArray

    @classmethod
    def of(cls, documents: pa.RecordBatch, items: _BenchmarkBlock) -> _DocumentShard:
        words = WordSpans.split(documents["text"], ALPHANUMERIC)
        stream, bounds = pad_sequences(
            words.numbers_in(items.vocabulary), words.bounds, 0, SEPARATOR
        )
        keys = {
            name: documents[name] for name in documents.column_names if name != "text"
        }
        return cls(keys, bounds, SuffixArray.build(stream))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(self.bounds, positions, side="right") - 1
        return rows, positions - self.bounds[rows]


_ShardSearchFn = Callable[[_DocumentShard, _BenchmarkBlock], pa.RecordBatch]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find occurrences of benchmark text (``item_id``, ``text``) in every document.

    Returns, per document, ``doc_id`` and ``n_words``; ``matches``, the sorted maximal runs of consecutive windows of
    one item, as (zero-based ``first_word``, ``n_words``, ``item_id`` as a string); ``n_hit``, the number of words
    covered by any match; and ``contaminated``.

    A null or empty text has no words: such a document is clean, and such an item matches nothing. An empty
    benchmark also matches nothing. Long texts are not truncated. Duplicate rows count once on both sides, items with
    identical texts all match, and an item without an id matches with a null id. Distinct texts with the same or a
    null ``doc_id`` are evaluated separately.
    """
    return _measure_contamination(
        documents, _build_benchmark_blocks(benchmark, settings), settings
    ).drop("key")


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`find_contamination` does not flag as contaminated.

    If the benchmark fits in one block, documents are filtered in a single pass without a join. Otherwise matches
    are first aggregated across blocks, and contaminated documents are then removed with an anti join.
    """
    blocks = _build_benchmark_blocks(benchmark, settings)
    if isinstance(blocks, DataFrame):
        contaminated_keys = (
            _measure_contamination(documents, blocks, settings)
            .filter("contaminated")
            .select("key")
        )
        return without(documents, contaminated_keys, _document_key())

    @F.arrow_udf(_MATCHES_SCHEMA)
    def find_matches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in _search_block(
            blocks, settings, partial(_find_window_matches, settings.window), batches
        ):
            yield batch.to_struct_array()

    result = find_matches(sanitize_utf8("text"))
    return filter_documents(
        documents,
        ~_is_contaminated(
            _count_covered_words(result["matches"]), result["n_words"], settings
        ),
    )


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find each item's longest word sequence that appears verbatim in any document, with no minimum length.

    Returns ``item_id`` as a string, ``n_words``, and the start of the match: ``item_word``, ``doc_id`` and
    ``doc_word``. Ties are broken by the earliest position in the item, and one occurrence of that match is reported.
    Items that share no word with the documents are omitted.
    """
    schema = "item_id string, n_words long, item_word long, doc_id long, doc_word long"
    blocks = _build_benchmark_blocks(benchmark, settings)
    candidates = _search_shards(
        select_texts(documents), blocks, settings, _find_longest_matches, schema
    ).drop("block")
    return top_k_per_group(
        candidates,
        ["item_id"],
        [F.desc("n_words"), "item_word", "doc_id", "doc_word"],
        1,
    ).drop("rank_no")


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even when their ids are duplicated or null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_utf8("text")).alias("text_hash"),
    )


def _measure_contamination(
    documents: DataFrame, blocks: Broadcast | DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    texts = select_texts(documents).select(_document_key().alias("key"), "text")
    schema = f"key struct<doc_id long, text_hash long>, {_MATCHES_SCHEMA}"
    block_matches = _search_shards(
        texts, blocks, settings, partial(_find_window_matches, settings.window), schema
    )
    # Duplicate rows have identical matches, so collect_set keeps at most one list per document and block.
    matches = F.sort_array(
        F.flatten(F.collect_set(F.struct("block", "matches"))["matches"])
    )
    per_document = block_matches.groupBy("key").agg(
        F.max("n_words").alias("n_words"), matches.alias("matches")
    )
    with_hits = per_document.select(
        "key.doc_id", "*", _count_covered_words(F.col("matches")).alias("n_hit")
    )
    return with_hits.withColumn(
        "contaminated", _is_contaminated(F.col("n_hit"), F.col("n_words"), settings)
    )


def _is_contaminated(
    n_hit: Column, n_words: Column, settings: DecontaminationConfig
) -> Column:
    return 100 * n_hit >= F.greatest(settings.min_hit_percent * n_words, F.lit(1))


def _search_shards(
    texts: DataFrame,
    blocks: Broadcast | DataFrame,
    settings: DecontaminationConfig,
    report: _ShardSearchFn,
    schema: str,
) -> DataFrame:
    """Apply ``report`` to every (shard, block) pair and add the block id as the ``block`` column."""
    if isinstance(blocks, Broadcast):
        return texts.mapInArrow(
            partial(_search_block, blocks, settings, report), schema
        ).withColumn("block", F.lit(0))

    def pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, settings.shard_bytes):
            yield pa.record_batch(
                {
                    "texts": to_list_array(
                        batch.to_struct_array(), np.array([0, batch.num_rows])
                    )
                }
            )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block_id, block in zip(
                batch["texts"], batch["block"], batch["items"]
            ):
                items = _BenchmarkBlock.of(pa.Table.from_struct_array(block.values))
                result = report(
                    _DocumentShard.of(
                        pa.RecordBatch.from_struct_array(shard.values), items
                    ),
                    items,
                )
                yield result.append_column(
                    "block", pa.repeat(block_id, result.num_rows)
                )

    shards = texts.mapInArrow(
        pack_shards, StructType().add("texts", ArrayType(texts.schema.toNullable()))
    )
    # The hint forces a Cartesian product of the existing partitions. Otherwise Spark might collect a side to broadcast.
    return shards.crossJoin(blocks.hint("shuffle_replicate_nl")).mapInArrow(
        search, f"{schema}, block int"
    )


def _search_block(
    block: Broadcast,
    settings: DecontaminationConfig,
    report: _ShardSearchFn,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    items = _BenchmarkBlock.of(block.value)
    for batch in split_text_batches(batches, settings.shard_bytes):
        yield report(_DocumentShard.of(batch, items), items)


def _build_benchmark_blocks(
    benchmark: DataFrame, settings: DecontaminationConfig
) -> Broadcast | DataFrame:
    """Deduplicate the items, then broadcast them if they fit in one block or checkpoint one row and partition per block.

    Items are hash-partitioned by both id and text, so that a frequently repeated id cannot skew a block.
    """
    items = benchmark.select(sanitize_utf8("item_id"), sanitize_utf8("text")).distinct()
    total_bytes = (
        items.select(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    )
    n_blocks = math.ceil(total_bytes / settings.benchmark_block_bytes)
    if n_blocks <= 1:
        return benchmark.sparkSession.sparkContext.broadcast(items.toArrow())
    with_block_id = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).cast("int")
    )
    by_block = with_block_id.repartitionById(n_blocks, "block").groupBy("block")
    return checkpoint(
        by_block.agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )


def _find_window_matches(
    window: int, shard: _DocumentShard, items: _BenchmarkBlock
) -> pa.RecordBatch:
    item_lengths = np.diff(items.bounds)
    widths = np.minimum(item_lengths, window)
    n_windows = np.where(item_lengths > 0, item_lengths - widths + 1, 0)
    item_idx = np.repeat(np.arange(len(item_lengths)), n_windows)
    length, low, high = shard.suffixes.search(
        items.symbols, concat_ranges(items.bounds[:-1], n_windows), widths[item_idx]
    )
    # Deduplicate windows within each item, so that no item has more occurrences than the shard has words.
    item_idx, low, count = np.unique(
        np.stack([item_idx, low, high - low])[:, length == widths[item_idx]], axis=1
    )

    runs = [np.zeros((3, 0), np.int64)]
    for item_slice in bounded_slices(
        np.bincount(item_idx, count).astype(np.int64), len(shard.suffixes.order)
    ):
        window_slice = slice(
            *np.searchsorted(item_idx, [item_slice.start, item_slice.stop])
        )
        positions = shard.suffixes.order[
            concat_ranges(low[window_slice], count[window_slice])
        ]
        runs.append(
            _consecutive_runs(
                np.repeat(item_idx[window_slice], count[window_slice]), positions
            )
        )
    item_idx, positions, n_consecutive = np.concatenate(runs, axis=1)

    sort_order = np.argsort(positions)
    item_idx, (row, first_word) = item_idx[sort_order], shard.locate(
        positions[sort_order]
    )
    matches = pa.StructArray.from_arrays(
        [
            first_word,
            n_consecutive[sort_order] + widths[item_idx] - 1,
            items.ids.take(item_idx),
        ],
        ["first_word", "n_words", "item_id"],
    )
    per_document = to_list_array(
        matches, np.searchsorted(row, np.arange(len(shard.bounds)))
    )
    return pa.record_batch(
        {**shard.keys, "n_words": np.diff(shard.bounds) - 1, "matches": per_document}
    )


def _consecutive_runs(item_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the item index, start position and length of every run of consecutive positions."""
    sort_order = np.lexsort([positions, item_idx])
    item_idx = item_idx[sort_order]
    positions = positions[sort_order]
    bounds = run_offsets(item_idx, positions - np.arange(len(positions)))
    return np.stack([item_idx[bounds[:-1]], positions[bounds[:-1]], np.diff(bounds)])


def _find_longest_matches(
    shard: _DocumentShard, items: _BenchmarkBlock
) -> pa.RecordBatch:
    item_idx = segment_indices(items.bounds)
    start = np.arange(len(items.symbols))
    length, low, _ = shard.suffixes.search(
        items.symbols, start, items.bounds[item_idx + 1] - start
    )
    best = np.lexsort([-length, item_idx])[run_start_mask(item_idx)]
    best = best[length[best] > 0]
    row, doc_word = shard.locate(shard.suffixes.order[low[best]])
    return pa.record_batch(
        {
            "item_id": items.ids.take(item_idx[best]),
            "n_words": length[best],
            "item_word": best - items.bounds[item_idx[best]],
            "doc_id": shard.keys["doc_id"].take(row),
            "doc_word": doc_word,
        }
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by ``first_word``."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["first_word"] + match["n_words"])
        added = end - F.greatest(acc["end"], match["first_word"])
        return F.struct(end.alias("end"), (acc["covered"] + added).alias("covered"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("end"), zero.alias("covered")), merge_match
    )["covered"]
