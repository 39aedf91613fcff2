"""Generalised suffix automaton for substring matching against multiple token sequences.

See Blumer et al., "Complete inverted files for efficient text retrieval and analysis", 1987.
"""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Substring index. ``ends[state]`` lists all occurrences of a state as (sequence index, exclusive end offset)."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        self._final_for: dict[int, list[int]] = {}
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for token in sequence:
                state = self._extend(state, token)
            self._final_for.setdefault(state, []).append(sequence_idx)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_idx, sequence in enumerate(sequences):
            for length, state in self.matching_statistics(sequence):
                while state:
                    self.ends[state].append((sequence_idx, length))
                    state = self._links[state]

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor whose longest substring is exactly one token longer, cloning a state if needed."""
        successor = self._moves[state][token]
        if self._lengths[successor] == self._lengths[state] + 1:
            return successor
        clone = self._add_state(
            self._lengths[state] + 1,
            self._links[successor],
            dict(self._moves[successor]),
        )
        self._links[successor] = clone
        while state >= 0 and self._moves[state][token] == successor:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._lengths[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def whole_sequences(self, state: int) -> list[int]:
        """Return the indices of the complete sequences that are suffixes of the state's longest substring."""
        matches = []
        while state > 0:
            matches += self._final_for.get(state, [])
            state = self._links[state]
        return matches

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield length, state
