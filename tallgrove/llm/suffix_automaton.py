"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """Each state represents the substrings with the same set of end positions. State 0 is the empty string.

    For each state, ``moves`` holds its transitions, ``longest`` the length of its longest substring, ``link`` its
    suffix link, and ``ends`` its end positions as (sequence index, exclusive end offset).
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefix_states = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                prefix_states.append((state, (sequence_index, end)))

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefix_states:
            while state > 0:
                self.ends[state].append(end_position)
                state = self.link[state]

    def step(self, state: int, match_length: int, symbol: int) -> tuple[int, int]:
        """Consume a symbol and return the state and length of the longest matching suffix of the input so far."""
        while symbol not in self.moves[state]:
            if state == 0:
                return 0, 0
            state = self.link[state]
            match_length = self.longest[state]
        return self.moves[state][symbol], match_length + 1

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
