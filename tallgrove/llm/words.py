"""Vectorized word tokenization of Arrow text batches, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallgrove.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    bounded_slices,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
)

# Process texts in slices of about this size to keep temporary arrays small.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_classes(word_chars: str, punctuation: str = "") -> bytes:
    return bytes(
        1 if byte > 127 or chr(byte) in word_chars else 2 * (chr(byte) in punctuation)
        for byte in range(256)
    )


# Tokenizer lookup tables. A word is a maximal run of bytes of one nonzero class; non-ASCII bytes count as letters.
LETTERS = _build_byte_classes(string.ascii_letters)
ALPHANUMERIC = _build_byte_classes(string.ascii_letters + string.digits)
ALPHANUMERIC_OR_PUNCTUATION = _build_byte_classes(
    string.ascii_letters + string.digits, string.punctuation
)
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` each, unless a single text exceeds that limit."""
    return bounded_slices(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), max_bytes
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, using :func:`text_slices`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class WordSpans:
    """Tokenized texts: each word's byte span in ``data``, with per-text word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, byte_classes: bytes, lower: bool = True
    ) -> WordSpans:
        """Tokenize texts using a byte-class lookup table. ``lower`` lowercases ASCII letters only."""
        data, text_offsets = utf8_bytes(texts)
        class_ids = translate(data, byte_classes)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        return cls(
            data,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
        return pc.fill_null(
            pc.index_in(self.spellings(), value_set=vocabulary), -1
        ).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
            sizes_to_offsets(n_extra_chunks),
        )
        return hashes


def pad_sequences(
    values: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each sequence to at least ``width``, append one more ``pad_value``, and return the values and new offsets."""
    sizes = np.diff(offsets)
    new_offsets = sizes_to_offsets(np.maximum(sizes, width) + 1)
    padded = np.full(new_offsets[-1], pad_value, values.dtype)
    padded[concat_ranges(new_offsets[:-1], sizes)] = values
    return padded, new_offsets


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position. Trailing windows are truncated."""
    windows = mix64(hashes)
    for shift in range(1, width):
        windows[:-shift] += hashes[shift:]
        windows = mix64(windows)
    return windows
