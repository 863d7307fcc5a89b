"""Test batch word splitting, hashing and suffix arrays against plain Python implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallgrove.llm.arrays import bounded_slices
from tallgrove.llm.suffix_array import SEPARATOR, SuffixArray
from tallgrove.llm.words import ALPHANUMERIC, NON_WHITESPACE, WordSpans
from tests.llm.support import alphanumeric_words, ascii_lower

TEXTS = st.lists(
    st.none() | st.text("aAbÉ9 \t\n\x00\x1c.,_😀 ", max_size=40), max_size=6
)
SYMBOLS = st.lists(st.integers(SEPARATOR, 2), max_size=60).map(
    lambda symbols: [*symbols, SEPARATOR]
)


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_regex_and_hashes_are_equal_iff_words_are(texts):
    column = pa.array(["a slice does not start at zero", *texts], pa.string())[1:]
    for char_classes, expected in (
        (ALPHANUMERIC, [alphanumeric_words(text) for text in texts]),
        (
            NON_WHITESPACE,
            [re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for text in texts],
        ),
    ):
        spans = WordSpans.split(column, char_classes)
        words = [word.decode() for word in spans.spellings().to_pylist()]
        assert words == sum(expected, []) and spans.counts.tolist() == [
            len(expected_words) for expected_words in expected
        ]
        hashes = spans.hashes().tolist()
        assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hash_depends_on_chunk_order():
    words = pa.array(["0" * 8 + "a" * 8 + "b" * 8, "0" * 8 + "b" * 8 + "a" * 8])
    first_hash, second_hash = WordSpans.split(words, NON_WHITESPACE).hashes()
    assert first_hash != second_hash


def test_bounded_slices_isolates_oversized_item():
    assert list(bounded_slices(np.array([2, 2, 9, 0, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@settings(deadline=None)
@given(SYMBOLS, st.integers(1, 7))
def test_suffix_ranks_are_equal_iff_prefixes_match(symbols, depth):
    rank = SuffixArray.build(np.array(symbols), depth).rank
    for left in range(len(symbols)):
        for right in range(left):
            prefix = symbols[left : left + depth]
            assert (rank[left] == rank[right]) == (
                SEPARATOR not in prefix and prefix == symbols[right : right + depth]
            )


@settings(deadline=None)
@given(SYMBOLS, st.lists(st.integers(0, 2), min_size=1, max_size=12))
def test_search_finds_all_occurrences_of_longest_match_per_suffix(symbols, pattern):
    def find_occurrences(substring):
        return [
            i
            for i in range(len(symbols))
            if symbols[i : i + len(substring)] == substring
        ]

    suffix_array = SuffixArray.build(np.array(symbols))
    starts = np.arange(len(pattern))
    for start, length, low, high in zip(
        starts, *suffix_array.search(np.array(pattern), starts, len(pattern) - starts)
    ):
        assert sorted(suffix_array.order[low:high]) == find_occurrences(
            pattern[start : start + length]
        )
        assert start + length == len(pattern) or not find_occurrences(
            pattern[start : start + length + 1]
        )
