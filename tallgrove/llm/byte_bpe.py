"""Batch encoding with the ``tokenizers`` library that tokenizes each distinct piece of text only once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and never merges across those boundaries. Text
can therefore be split wherever that pattern is guaranteed to split, and the ids of the pieces concatenated. Most
pieces are common words, whose ids are cached. Other tokenizer types receive the unsplit text.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallgrove.llm.arrays import to_binary_array, concat_ranges
from tallgrove.llm.words import translate, utf8_bytes

_ALPHANUMERIC, _MARK, _BLANK, _LINE_BREAK, _OTHER, _SOLID_LEAD = range(6)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if byte >= 0xC2:
        return _OTHER if byte in _WHITESPACE_LEAD_BYTES else _SOLID_LEAD
    if 32 < byte < 127:
        return _ALPHANUMERIC if chr(byte).isalnum() else _MARK
    return {32: _BLANK, 10: _LINE_BREAK}.get(byte, _OTHER)


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))
_PIECES_PER_CALL = 20_000


class BatchEncoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding."""

    def __init__(self, definition: str, max_cache_bytes: int = 64 << 20) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._can_cut = (
            not config["normalizer"]
            and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._max_remembered_bytes = max_cache_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts yield no tokens."""
        data, offsets = utf8_bytes(texts)
        piece_offsets = np.flatnonzero(self._cuts(texts, data, offsets))
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)],
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            byte_classes = np.pad(
                translate(data, _BYTE_CLASS_TABLE), 2, constant_values=_OTHER
            )
            # The split rules inspect adjacent bytes, so mask text boundaries to avoid matching across texts.
            byte_classes[offsets + 1] = byte_classes[offsets + 2] = _OTHER
            prev2, prev1, current, next1 = (
                byte_classes[shift : shift + len(split_mask)] for shift in range(4)
            )
            split_mask = (prev1 == _ALPHANUMERIC) & (current == _MARK)
            split_mask |= (prev1 <= _MARK) & (
                (current == _BLANK) | (current == _LINE_BREAK)
            )
            split_mask |= (current == _BLANK) & (
                (next1 <= _MARK) | (next1 == _SOLID_LEAD)
            )
            split_mask |= (
                (prev2 <= _MARK)
                & (prev1 == _LINE_BREAK)
                & ((current <= _MARK) | (current == _SOLID_LEAD))
            )
            for token in self._added_tokens:
                rows = (
                    pc.indices_nonzero(pc.match_substring(texts, token))
                    .to_numpy()
                    .astype(np.int64)
                )
                split_mask[
                    concat_ranges(offsets[rows], offsets[rows + 1] - offsets[rows])
                ] = False
        split_mask[offsets] = True
        return split_mask

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._pieces, value_set=unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))

        new_pieces = unique_pieces.take(cache_misses)
        ids = [self._ids]
        for start in range(0, len(new_pieces), _PIECES_PER_CALL):
            batch = new_pieces[start : start + _PIECES_PER_CALL].cast(pa.large_string())
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_numpy(False).tolist(), add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        ids = pa.concat_arrays(ids)
        if (
            self._pieces.nbytes + new_pieces.nbytes + ids.nbytes
            <= self._max_remembered_bytes
        ):
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_indices)
