"""Block compression of token ids by transposing them into bit or byte planes.

The high bits of ids are far more predictable than the low bits. Storing the same byte or bit of every
id in a block contiguously lets zstandard model each plane separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard


@dataclass(frozen=True)
class BitPlaneCodec:
    """Codec for ids of up to ``id_bits`` bits, using blocks of ``block_ids`` ids and ``plane_bits``-bit planes (1 or 8)."""

    id_bits: int = 16
    plane_bits: int = 8
    block_ids: int = 1 << 16
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or not 1 <= self.id_bits <= 31:
            raise ValueError("planes are 1 or 8 bits wide, and ids have 1 to 31 bits")

    @property
    def shifts(self) -> range:
        """The bit offset of each plane."""
        return range(0, self.id_bits, self.plane_bits)

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Compress ids into one chunk per block and plane, in block order. Only the last block may be partial."""
        if len(ids) and (ids.min() < 0 or ids.max() >> self.id_bits):
            raise ValueError(f"an id does not fit into {self.id_bits} bits")
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        chunks = []
        for start in range(0, len(ids), self.block_ids):
            for shift in self.shifts:
                plane = (ids[start : start + self.block_ids] >> shift).astype(np.uint8)
                chunks.append(
                    compressor.compress(
                        np.packbits(plane & 1) if self.plane_bits == 1 else plane
                    )
                )
        return chunks

    def decompress(
        self, data: bytes, chunk_offsets: Sequence[int], start: int, stop: int
    ) -> np.ndarray:
        """Return the ids at ``start .. stop - 1`` from concatenated chunks, decompressing only the blocks needed."""
        decompressor = zstandard.ZstdDecompressor()
        blocks = range(start // self.block_ids, -(-stop // self.block_ids))
        ids = np.zeros((len(blocks), self.block_ids), np.int32)
        for block, values in zip(blocks, ids):
            for chunk, shift in enumerate(self.shifts, block * len(self.shifts)):
                plane = np.frombuffer(
                    decompressor.decompress(
                        data[slice(*chunk_offsets[chunk : chunk + 2])]
                    ),
                    np.uint8,
                )
                plane = (
                    np.unpackbits(plane)[: self.block_ids]
                    if self.plane_bits == 1
                    else plane
                )
                values[: len(plane)] |= plane.astype(np.int32) << shift
        return ids.ravel()[start % self.block_ids :][: stop - start]
