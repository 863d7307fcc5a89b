"""SentencePiece BPE encoding with seeded merge-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

Encoding starts from characters and processes a priority queue of adjacent pairs that form a piece, highest score
first and leftmost on ties. A candidate merge is permanently dropped if a hash of the seed, document, position and
piece falls below the dropout rate. The segmentation therefore depends on the seed, but not on partitioning or
task retries. Without dropout, it matches SentencePiece's own output.

Text is never normalized. Out-of-vocabulary characters and literal occurrences of the model's space marker are
encoded with byte fallback, so decoding reproduces the input exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallgrove.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    to_list_array,
    bounded_slices,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
)
from tallgrove.llm.frames import select_texts
from tallgrove.llm.words import SLICE_BYTES, split_text_batches, utf8_bytes

SPACE_MARKER = "▁"

_UNKNOWN, _ABSORBED = -1, -2
_NO_MERGE = np.iinfo(np.int32).max
# Segments up to this many characters are vectorized as rows of a matrix; longer ones are merged using a heap.
_LONGEST_ROW = 64
# The merge queue uses about 80 bytes per character, so texts are encoded in chunks of about this many characters.
_PART_CHARACTERS = SLICE_BYTES // 2


def encode_pieces(
    documents: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 42
) -> DataFrame:
    """Encode the full text of each row using a BPE model with byte fallback. Requires no shuffle.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``, which is true if the ids decode to the original text.
    Null text is treated as empty, and empty text has no ids. A null ``doc_id`` is hashed as 0. Duplicate rows get
    identical ids, and empty input returns no rows. Very long texts are processed in chunks, split only where no
    merge can cross, so chunking does not affect the ids. Use a different ``seed`` for each epoch.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = PieceModel(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _PART_CHARACTERS):
            texts = pc.fill_null(batch["text"], "")
            keys = mix64(
                mix64(pc.fill_null(batch["doc_id"], 0).to_numpy().view(np.uint64))
                + np.uint64(seed % 2**64)
            )
            ids = model.encode(texts, keys, dropout)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "lossless": pc.equal(model.decode(ids), texts),
                }
            )

    return select_texts(documents).mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string. Control pieces, null elements and out-of-vocabulary ids are
    skipped, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    model = PieceModel(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(
                pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(),
                SLICE_BYTES,
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": model.decode(batch["ids"][rows]),
                    }
                )

    ids_df = encoded_df.select(
        encoded_df["doc_id"].cast("long"), encoded_df["ids"].cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceModel:
    """Lookup tables for the vocabulary of a SentencePiece BPE model.

    A merge is a pair of pieces whose concatenation is also a piece. Tables indexed by piece or by merge end with
    a sentinel entry, so that index -1 means "none".
    """

    def __init__(self, model_path: str) -> None:
        processor = SentencePieceProcessor(model_file=model_path)
        self.size = processor.get_piece_size()
        self.byte_pieces = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if not all(processor.is_byte(self.byte_pieces.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text without loss"
            )
        self.prefix = " " if processor.normalize("a").startswith(SPACE_MARKER) else ""

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_bytes = {piece_id: text.encode() for text, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_pieces.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size + 1)],
            pa.large_binary(),
        )
        self.widths = np.ones(self.size + 1, np.int64)
        self.widths[list(vocab.values())] = [len(text) for text in vocab]
        char_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self.of_character = np.full(max(char_to_id) + 2, _UNKNOWN, np.int32)
        self.of_character[list(char_to_id)] = list(char_to_id.values())

        merges = {
            self._pair(vocab[text[:split]], vocab[text[split:]]): piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self.pairs = pd.Index(list(merges))
        self.merged = np.array([*merges.values(), _UNKNOWN])
        self.multipliers = mix64(self.merged.view(np.uint64)) | np.uint64(1)
        _, merge_ranks = np.unique(
            np.negative(processor.get_score(list(merges.values()))), return_inverse=True
        )
        self.turns = np.append(merge_ranks, _NO_MERGE).astype(np.int32)
        bigrams = {
            (a, b)
            for text in vocab
            for a, b in zip(text, text[1:])
            if a in vocab and b in vocab
        }
        self.neighbours = pd.Index(
            sorted(self._pair(vocab[a], vocab[b]) for a, b in bigrams)
        )
        self.merge_of_neighbours = np.append(
            self.pairs.get_indexer(self.neighbours), -1
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as a list of ids, using the text's 64-bit key to seed merge dropout."""
        strings = [self.prefix + text if text else "" for text in texts.to_pylist()]
        chunk_offsets = [self._cuts(text) for text in strings]
        chunks = [
            text[start:stop]
            for text, offsets in zip(strings, chunk_offsets)
            for start, stop in pairwise(offsets)
        ]
        n_chunks = [len(offsets) - 1 for offsets in chunk_offsets]
        starts = [start for offsets in chunk_offsets for start in offsets[:-1]]
        # Advance each chunk's key by its start offset, so dropout decisions match those for the unsplit text.
        keys = np.repeat(keys, n_chunks) + np.array(starts, np.uint64) * GOLDEN_RATIO
        batches = bounded_slices([len(chunk) for chunk in chunks], _PART_CHARACTERS)
        encoded = [
            self._encode_parts(chunks[batch], keys[batch], dropout) for batch in batches
        ]
        ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        return to_list_array(
            ids.flatten(), ids.offsets.to_numpy()[sizes_to_offsets(n_chunks)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        data, offsets = utf8_bytes(
            self.spellings.take(
                np.where((flat_ids < 0) | (flat_ids > self.size), self.size, flat_ids)
            )
        )
        raw = to_binary_array(
            data,
            offsets[
                sizes_to_offsets(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
            ],
        )
        texts = [
            text.decode(errors="replace").removeprefix(self.prefix)
            for text in raw.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge index for each pair of pieces, or -1 if there is none."""
        return self.pairs.get_indexer(self._pair(left, right))

    def merge_of(self, left: int, right: int) -> int:
        """Return the merge index for a single pair of pieces, or -1 if there is none."""
        return self._merge_numbers.get(self._pair(left, right), -1)

    @cached_property
    def _merge_numbers(self) -> dict[int, int]:
        return {pair: index for index, pair in enumerate(self.pairs.tolist())}

    def neighbours_in(self, char_ids: np.ndarray) -> np.ndarray:
        """Return the index of the bigram that each character forms with the next, or -1 if no piece contains it."""
        return self.neighbours.get_indexer(self._pair(char_ids, np.roll(char_ids, -1)))

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * (self.size + 1) + right

    def _cuts(self, text: str) -> list[int]:
        """Return chunk offsets, including both ends, splitting only between characters adjacent in no piece."""
        offsets, position = [0], _PART_CHARACTERS
        while position < len(text):
            pieces = self.of_character.take(
                _code_points(text[position - 1 : position + _LONGEST_ROW]), mode="clip"
            )
            safe_splits = np.flatnonzero(
                self.neighbours_in(pieces.astype(np.int64))[:-1] < 0
            )
            if len(safe_splits):
                offsets.append(position + safe_splits.item(0))
                position = offsets[-1] + _PART_CHARACTERS
            else:
                position += _LONGEST_ROW
        return [*offsets, len(text)]

    def _encode_parts(
        self, chunks: list[str], keys: np.ndarray, dropout: float
    ) -> pa.Array:
        offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        code_points = _code_points("".join(chunks))
        positions = concat_ranges(
            np.zeros(len(chunks), np.int64), np.diff(offsets)
        ).view(np.uint64)
        salts = mix64(
            np.repeat(keys, np.diff(offsets))
            + (positions + np.uint64(1)) * GOLDEN_RATIO
        )
        queue = _MergeQueue(
            self,
            self.of_character.take(code_points, mode="clip"),
            offsets,
            salts,
            dropout,
        )
        return self._with_byte_fallback(queue.work_off(), code_points, offsets)

    def _with_byte_fallback(
        self, pieces: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        piece_starts = np.flatnonzero(pieces != _ABSORBED)
        pieces = pieces[piece_starts].astype(np.int32)
        unknown_indices = np.flatnonzero(pieces == _UNKNOWN)
        unknown_chars = code_points[piece_starts[unknown_indices]]
        counts = np.ones(len(pieces), np.int64)
        counts[unknown_indices] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(pieces, counts)
        ids[ids == _UNKNOWN] = self.byte_pieces[
            np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return to_list_array(
            ids, sizes_to_offsets(counts)[np.searchsorted(piece_starts, offsets)]
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _MergeQueue:
    """Pending merges for a batch of texts. Each piece is stored at the position of its first character.

    Two characters that are not adjacent in any piece can never merge. These boundaries split the texts into
    independent, roughly word-sized segments, so one vectorized step can process the best candidate in each.
    """

    def __init__(
        self,
        model: PieceModel,
        pieces: np.ndarray,
        offsets: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ) -> None:
        self.model = model
        self.pieces = pieces.astype(np.int64)
        # A candidate's hash is its position's salt times its merge's odd multiplier.
        self.salts = salts
        self.lowest_kept_hash = round(dropout * 2**64)
        bigrams = model.neighbours_in(self.pieces)
        bigrams[offsets[offsets > 0] - 1] = -1
        self.is_edge = np.append(True, bigrams < 0)
        self.previous = np.arange(-1, len(pieces))
        self.merges = model.merge_of_neighbours[bigrams]
        self.turns = model.turns[self.merges]

    def work_off(self) -> np.ndarray:
        boundaries = np.flatnonzero(self.is_edge)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_long = lengths > _LONGEST_ROW
        self._work_off_rows(starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long], lengths[is_long]):
            self._work_off_heap(slice(start, start + length))
        return self.pieces

    def _work_off_rows(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        by_length = np.argsort(lengths.astype(np.uint8), kind="stable")
        runs = run_offsets(lengths[by_length])
        matrices = [
            (
                sliding_window_view(self.turns, lengths[by_length[start]]),
                starts[by_length[start:stop]],
            )
            for start, stop in zip(runs, runs[1:])
        ]
        while matrices:
            best_positions, unfinished = [], []
            for windows, rows in matrices:
                positions = rows + windows[rows].argmin(axis=1)
                has_candidate = self.turns[positions] != _NO_MERGE
                best_positions.append(positions[has_candidate])
                if len(best_positions[-1]):
                    unfinished.append((windows, rows[has_candidate]))
            self._take(np.concatenate(best_positions))
            matrices = unfinished

    def _take(self, positions: np.ndarray) -> None:
        """Apply or drop the merge at each position (at most one per segment), then enqueue the new candidates."""
        self.turns[positions] = _NO_MERGE
        positions = positions[
            self.salts[positions] * self.model.multipliers[self.merges[positions]]
            >= self.lowest_kept_hash
        ]
        merged = self.model.merged[self.merges[positions]]
        absorbed = positions + self.model.widths[self.pieces[positions]]
        next_positions = positions + self.model.widths[merged]
        self.pieces[positions], self.pieces[absorbed], self.turns[absorbed] = (
            merged,
            _ABSORBED,
            _NO_MERGE,
        )
        self.previous[next_positions] = positions

        right = np.concatenate([positions, next_positions])
        right = right[~self.is_edge[right]]
        left = self.previous[right]
        merges = self.model.merges_of(self.pieces[left], self.pieces[right])
        self.merges[left], self.turns[left] = merges, self.model.turns[merges]

    def _work_off_heap(self, segment: slice) -> None:
        model = self.model
        pieces = self.pieces[segment].tolist()
        salts = self.salts[segment]
        previous, heap = list(range(-1, len(pieces))), []

        def push_candidate(right: int) -> None:
            if 0 < right < len(pieces):
                merge = model.merge_of(pieces[previous[right]], pieces[right])
                if merge >= 0:
                    heapq.heappush(
                        heap, (model.turns.item(merge), previous[right], right, merge)
                    )

        for position in range(len(pieces)):
            push_candidate(position)
        while heap:
            _, left, right, merge = heapq.heappop(heap)
            if (
                _ABSORBED in (pieces[left], pieces[right])
                or model.merge_of(pieces[left], pieces[right]) != merge
            ):
                continue
            if (
                salts.item(left) * model.multipliers.item(merge) % 2**64
                >= self.lowest_kept_hash
            ):
                pieces[left], pieces[right] = model.merged.item(merge), _ABSORBED
                next_position = left + model.widths.item(pieces[left])
                previous[next_position] = left
                push_candidate(left)
                push_candidate(next_position)
        self.pieces[segment] = pieces
