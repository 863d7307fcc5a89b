"""License scanning with a generalised suffix automaton built from tokenised license templates.

Each document is streamed through the automaton to compute its matching statistics: for each word, the longest
word sequence ending there that also occurs in a template. Long matches that appear in the same order in the
document and in one template are chained into a span, so notices are detected even with inserted names or edits.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Line breaks, punctuation and
comment markers therefore do not affect matching.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.llm.arrays import to_list_array
from tallgrove.llm.frames import select_texts
from tallgrove.llm.license_templates import TEMPLATES
from tallgrove.llm.suffix_automaton import SuffixAutomaton
from tallgrove.llm.words import ALPHANUMERIC, WordSpans, split_text_batches

_MENTION_TYPE = pa.struct(
    {"first_word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)
_SCHEMA = """
    doc_id long, n_words long, mentions array<struct<first_word long, phrase string, label string>>,
    spans array<struct<first_word long, n_words long, label string, coverage double>>"""


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matches into spans.

    A match must have at least ``min_match`` words or cover an entire shorter template. Matches are chained across
    gaps of at most ``max_gap`` words in both the document and the template. A chain must cover at least a
    ``min_coverage`` fraction of its template's words.
    """

    min_match: int = 5
    max_gap: int = 20
    min_coverage: float = 0.5


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    config: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Scan each row's full text for the given (label, text) templates, without a shuffle.

    Returns ``doc_id``, ``n_words`` and the following columns, with zero-based word positions:

    - ``mentions``: every exact match of a full template, including matches nested in another, with the matched
      words as ``phrase``;
    - ``spans``: the match chains. Where chains overlap, the one with the most matched words is kept, with ties
      broken by higher template coverage and then by template order;
    - ``labels``: the sorted, distinct span labels;
    - ``score``: the highest span coverage, or 0 if there are no spans.

    Null or empty texts have no words and no matches. Duplicate rows get identical results, and empty input yields
    no rows. Templates are deduplicated by word sequence, keeping the first.
    """
    scanner = _LicenseScanner(templates, config)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(scanner.scan, split_text_batches(batches))

    summary_columns = {
        "labels": F.sort_array(F.array_distinct("spans.label")),
        "score": F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)),
    }
    return (
        select_texts(documents)
        .mapInArrow(scan_partition, _SCHEMA)
        .withColumns(summary_columns)
    )


@dataclass
class _MatchChain:
    template: int
    start: int
    end: int
    template_end: int
    covered: int


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], config: ChainingConfig
    ) -> None:
        words = WordSpans.split(
            pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC
        )
        encoded = words.spellings().dictionary_encode()
        label_by_seq: dict[tuple[int, ...], str] = {}
        for (label, _), seq in zip(
            templates, np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ):
            if len(seq):
                label_by_seq.setdefault(tuple(seq.tolist()), label)

        self.chaining = config
        self.vocabulary = encoded.dictionary
        self.labels = list(label_by_seq.values())
        self.sizes = [len(seq) for seq in label_by_seq]
        self.phrases = [
            b" ".join(self.vocabulary.take(list(seq)).to_pylist()).decode()
            for seq in label_by_seq
        ]
        self.pairs = np.unique(
            [
                self._pair(*bigram)
                for seq in label_by_seq
                for bigram in zip(seq, seq[1:])
            ]
        )
        self.automaton = SuffixAutomaton(list(label_by_seq))
        # The last entry handles out-of-vocabulary words, which have ID -1.
        self.first_states = np.array(
            [
                *(
                    self.automaton.moves[0][word]
                    for word in range(len(self.vocabulary))
                ),
                0,
            ]
        )
        self.needed = self._shortest_notable_matches()

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans.split(batch["text"], ALPHANUMERIC)
        states, lengths = self._matching_statistics(words)
        candidates = np.flatnonzero(lengths >= self.needed[states])
        offsets = np.searchsorted(candidates, words.bounds)
        mentions, spans = [], []
        running_totals = np.zeros((2, len(offsets)), np.int64)
        for row in np.flatnonzero(np.diff(offsets)):
            positions = candidates[offsets[row] : offsets[row + 1]]
            matches = list(
                self._matches(
                    positions - words.bounds[row] + 1,
                    states[positions],
                    lengths[positions],
                )
            )
            mentions += sorted(
                (end - length, self.phrases[template], self.labels[template])
                for template, end, _, length in matches
                if length == self.sizes[template]
            )
            spans += self._spans(self._chains(matches))
            running_totals[:, row + 1] = len(mentions), len(spans)
        mention_offsets, span_offsets = np.maximum.accumulate(running_totals, axis=1)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "mentions": to_list_array(
                    pa.array(mentions, _MENTION_TYPE), mention_offsets
                ),
                "spans": to_list_array(pa.array(spans, _SPAN_TYPE), span_offsets),
            }
        )

    def _shortest_notable_matches(self) -> np.ndarray:
        """Return each state's minimum length for a match to reach ``min_match`` or end with a full template."""
        automaton = self.automaton
        min_lengths = np.full(len(automaton.link), self.chaining.min_match)
        for state in np.argsort(automaton.longest)[1:]:
            full_match_lengths = [
                end
                for template, end in automaton.ends[state]
                if end == self.sizes[template]
            ]
            min_lengths[state] = min(
                [min_lengths[automaton.link[state]], *full_match_lengths]
            )
        return min_lengths

    def _pair(
        self, first: int | np.ndarray, second: int | np.ndarray
    ) -> int | np.ndarray:
        return (first + 1) * (len(self.vocabulary) + 1) + second + 1

    def _matching_statistics(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the automaton state and match length after each word.

        The automaton restarts at any bigram that occurs in no template. This covers almost every position and is
        vectorised, so only the remaining words are processed sequentially.
        """
        word_ids = words.numbers_in(self.vocabulary).astype(np.int64)
        states = self.first_states[word_ids]
        lengths = (word_ids >= 0).astype(np.int64)
        extends_match = np.isin(self._pair(np.roll(word_ids, 1), word_ids), self.pairs)
        extends_match[words.bounds[:-1][words.counts > 0]] = False
        for i, word_id in zip(
            np.flatnonzero(extends_match).tolist(), word_ids[extends_match].tolist()
        ):
            states[i], lengths[i] = self.automaton.step(
                states.item(i - 1), lengths.item(i - 1), word_id
            )
        return states, lengths

    def _matches(
        self, ends: np.ndarray, states: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (template, text end, template end, length) for each sufficiently long match, in text order.

        Suffix links are also followed because a template may contain only a suffix of the longest match.
        """
        automaton = self.automaton
        for end, state, length in zip(ends.tolist(), states.tolist(), lengths.tolist()):
            seen: Sequence[tuple[int, int]] = ()
            while state > 0:
                if length >= self.needed[state]:
                    for template, template_end in sorted(
                        set(automaton.ends[state]).difference(seen)
                    ):
                        if length >= min(self.chaining.min_match, self.sizes[template]):
                            yield template, end, template_end, length
                seen = automaton.ends[state]
                state = automaton.link[state]
                length = automaton.longest[state]

    def _chains(self, matches: Iterable[tuple[int, ...]]) -> list[_MatchChain]:
        max_gap = self.chaining.max_gap
        chains = []
        open_chains = defaultdict(list)
        for template, end, template_end, length in matches:
            active = open_chains[template] = [
                c for c in open_chains[template] if end - length - c.end <= max_gap
            ]
            extendable = [
                c
                for c in active
                if c.end < end and 0 < template_end - c.template_end <= length + max_gap
            ]
            if extendable:
                chain = max(extendable, key=lambda c: c.covered)
                chain.covered += min(
                    length, end - chain.end, template_end - chain.template_end
                )
                chain.end, chain.template_end = end, template_end
            else:
                chains.append(
                    _MatchChain(template, end - length, end, template_end, length)
                )
                active.append(chains[-1])
        return chains

    def _spans(self, chains: list[_MatchChain]) -> list[tuple]:
        spans, used_positions = [], set()
        for chain in sorted(
            chains, key=lambda c: (-c.covered, self.sizes[c.template], c.template)
        ):
            coverage = chain.covered / self.sizes[chain.template]
            positions = range(chain.start, chain.end)
            if coverage >= self.chaining.min_coverage and used_positions.isdisjoint(
                positions
            ):
                used_positions.update(positions)
                spans.append(
                    (chain.start, len(positions), self.labels[chain.template], coverage)
                )
        return sorted(spans)
