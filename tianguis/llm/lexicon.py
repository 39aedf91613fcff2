"""Fuzzy word lookup using a Levenshtein automaton intersected with the trie of a lexicon.

A state of the intersection is the set of trie nodes reachable from the characters read so far, each with
its minimum edit distance. States and transitions are built lazily and cached, so a word costs one table
lookup per character regardless of lexicon size, and most words are rejected after three or four.

See Schulz and Mihov, "Fast string correction with Levenshtein automata", 2002.
"""

from collections.abc import Mapping

State = frozenset[tuple[int, int]]

MAX_STATES = 100_000


class FuzzyLexicon:
    """A lexicon with a maximum edit distance (insertions, deletions and substitutions) for each term."""

    def __init__(self, tolerances: Mapping[str, int]):
        self._tolerances = tolerances
        self._children: list[dict[str, int]] = [{}]
        self._budget = [max(tolerances.values(), default=0)]
        self._term_at: dict[int, str] = {}
        for term, tolerance in tolerances.items():
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._budget.append(0)
                self._budget[node] = max(self._budget[node], tolerance)
            self._term_at[node] = term
        self._start = self._closure([(0, 0)])
        self._moves: dict[State, dict[str, State]] = {}
        self._known: dict[State, State] = {}

    def _closure(self, frontier: list[tuple[int, int]]) -> State:
        """Add the nodes reachable through deletions, and prune those that exceed their subtree's edit budget."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return frozenset(min_edits.items())

    def _move(self, state: State, char: str) -> State:
        frontier = [(node, edits + 1) for node, edits in state]
        for node, edits in state:
            frontier += [
                (child, edits + (edge_char != char))
                for edge_char, child in self._children[node].items()
            ]
        next_state = self._closure(frontier)
        if len(self._known) > MAX_STATES:
            self._known.clear()
            self._moves.clear()
        next_state = self._moves.setdefault(state, {})[char] = self._known.setdefault(
            next_state, next_state
        )
        return next_state

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the nearest term within its tolerance, or None. Ties break by sort order."""
        state = self._start
        for char in word:
            try:
                state = self._moves[state][char]
            except KeyError:
                state = self._move(state, char)
            if not state:
                return None
        candidates = (
            (edits, self._term_at[node])
            for node, edits in state
            if node in self._term_at
        )
        return min(
            (
                (edits, term)
                for edits, term in candidates
                if edits <= self._tolerances[term]
            ),
            default=None,
        )
