"""Split pages into overlapping chunks at paragraph, line and word boundaries."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.execution import limit_arrow_batch_size, columns_except

# Unicode whitespace characters.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class Chunker:
    """A recursive text splitter. Chunks have at most ``size`` code points and overlap by up to ``overlap``.

    Text is split before each occurrence of the first separator it contains, and the segments are
    merged into chunks. A segment of ``size`` or more is split recursively on the remaining separators,
    falling back to individual characters.
    """

    size: int = 1000
    overlap: int = 200
    separators: tuple[str, ...] = ("\n\n", "\n", " ")

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                "the overlap must be at least 0 and less than the chunk size"
            )

    def split(self, text: str) -> list[str]:
        """Split the text into trimmed, non-empty chunks."""
        trimmed = (
            chunk.strip(WHITESPACE) for chunk in self._chunks(text, self.separators)
        )
        return [chunk for chunk in trimmed if chunk]

    def _chunks(self, text: str, separators: Sequence[str]) -> Iterator[str]:
        found_separators = [separator for separator in separators if separator in text]
        if not found_separators:
            yield from self._packed(text, range(len(text) + 1))
            return

        separator_offsets = (
            match.start() for match in re.finditer(re.escape(found_separators[0]), text)
        )
        boundaries = [0]
        for offset in (*filter(None, separator_offsets), len(text)):
            if offset - boundaries[-1] >= self.size:
                yield from self._packed(text, boundaries)
                yield from self._chunks(
                    text[boundaries[-1] : offset], found_separators[1:]
                )
                boundaries = []
            boundaries.append(offset)
        yield from self._packed(text, boundaries)

    def _packed(self, text: str, boundaries: Sequence[int]) -> Iterator[str]:
        """Yield chunks that start and end on boundaries, covering the text from the first boundary to the last."""
        start, last = 0, len(boundaries) - 1
        while start < last:
            end = bisect_right(boundaries, boundaries[start] + self.size) - 1
            yield text[boundaries[start] : boundaries[end]]
            if end == last:
                return
            start = bisect_left(
                boundaries,
                max(boundaries[end] - self.overlap, boundaries[end + 1] - self.size),
            )


def chunk_text(pages: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Explode ``page_text`` into one row per chunk, with ``chunk_no`` (0-based) and ``chunk_text``.

    A row with null ``page_text`` represents an unreadable file and is kept as one row with null ``chunk_text``.
    """

    @F.arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        chunk_lists = [
            [None] if text is None else chunker.split(text)
            for text in texts.to_pylist()
        ]
        return pa.array(chunk_lists, pa.list_(pa.string()))

    limit_arrow_batch_size(pages.sparkSession)
    passthrough_cols = columns_except(pages, "page_text")
    return pages.select(
        *passthrough_cols,
        F.posexplode(split_texts("page_text")).alias("chunk_no", "chunk_text"),
    )
