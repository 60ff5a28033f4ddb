"""Fuzzy matching using the lexicon terms' Levenshtein automata intersected with their trie."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

# Suffix that marks a lexicon entry as a stem. Stems match by exact prefix, with no edits.
STEM_MARK = "*"
# Minimum term lengths for allowing one edit and two edits, respectively.
LENGTHS_FOR_EDITS = (5, 9)

# Pairs of a trie node, identified by its prefix, and its edit distance from the input so far.
State = frozenset[tuple[str, int]]


def allowed_edits(term: str) -> int:
    """Return the maximum Levenshtein distance at which a word can match `term`."""
    return (
        0
        if term.endswith(STEM_MARK)
        else sum(len(term) >= n for n in LENGTHS_FOR_EDITS)
    )


class TermAutomaton:
    """Automaton that matches a word against all terms in one pass. States are built lazily."""

    def __init__(self, terms: Iterable[str]):
        self._terms = set(terms)
        self._children: dict[str, set[str]] = defaultdict(set)
        self._edits_below: dict[str, int] = defaultdict(int)
        for term in self._terms:
            for end in range(len(term) + 1):
                node = term[:end]
                self._edits_below[node] = max(
                    self._edits_below[node], allowed_edits(term)
                )
                if end:
                    self._children[node[:-1]].add(node)
        self._alphabet = {char for term in self._terms for char in term}
        self._numbers: dict[State, int] = {}
        self._states: list[State] = []
        self._moves: list[dict[str, int]] = []
        self._stems: list[str | None] = []
        self._nearest: list[tuple[int, str] | None] = []
        self._dead, self._start = self._state([]), self._state([("", 0)])

    def match(self, word: str) -> tuple[str, int] | None:
        """Return (term, edits) for the exact match, longest stem or nearest term, in that order."""
        state_id, stem = self._start, None
        for char in word:
            next_state_id = self._moves[state_id].get(char)
            state_id = (
                self._move(state_id, char) if next_state_id is None else next_state_id
            )
            if state_id == self._dead:
                break
            stem = self._stems[state_id] or stem
        edits, term = self._nearest[state_id] or (None, None)
        if stem and edits != 0:
            return stem, 0
        return (term, edits) if term else None

    def _move(self, state_id: int, char: str) -> int:
        # Characters outside the alphabet all lead to the same state, so they share one transition.
        char = char if char in self._alphabet else ""
        if char not in self._moves[state_id]:
            frontier = [(node, edits + 1) for node, edits in self._states[state_id]]
            for node, edits in self._states[state_id]:
                for child in self._children[node]:
                    frontier.append((child, edits + (child[-1] != char)))
            self._moves[state_id][char] = self._state(frontier)
        return self._moves[state_id][char]

    def _state(self, frontier: list[tuple[str, int]]) -> int:
        """Get or create the state id for the epsilon closure (skipped characters) of `frontier`."""
        min_edits: dict[str, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._edits_below[node] + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in self._children[node]]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            stems = (node + STEM_MARK for node, edits in state if edits == 0)
            terms = ((edits, node) for node, edits in state if node in self._terms)
            matches = (
                (edits, term) for edits, term in terms if edits <= allowed_edits(term)
            )
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            self._stems.append(
                next((stem for stem in stems if stem in self._terms), None)
            )
            self._nearest.append(min(matches, default=None))
        return self._numbers[state]
