"""Minimal finite-state acceptors for word lists, and their composition with a single-edit transducer."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

# Transducer states: BEFORE or AFTER the edit. Immediately after a deletion, the state is the deleted character.
BEFORE, AFTER = 0, 1

# End-of-word sentinel. A lone surrogate never occurs in valid text.
END = "\ud800"

# (input acceptor state, transducer state, output acceptor state)
ComposedState = tuple[int, int | str, int]


class Acceptor:
    """A minimal acyclic acceptor with one initial state per word list (Daciuk et al., 2000).

    `arcs[state][char]` holds the next state and the number of words skipped by taking that arc. Summing these
    offsets along a word's path gives its index in its list (Lucchesi and Kowaltowski, 1993).
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.is_final: list[bool] = []
        self._n_words: list[int] = []
        self._register: dict[tuple, int] = {}

    def add(self, words: Sequence[str]) -> int:
        """Add a word list and return its initial state. Words must be distinct, non-empty and in ascending order."""
        # States on the current word's path, which may still gain arcs. Each is stored as [is_final, *arcs].
        path: list[list] = [[False]]
        for prev_word, word in pairwise(["", *words, ""]):
            prefix_len = len(commonprefix([prev_word, word]))
            for char in reversed(prev_word[prefix_len:]):
                state = self._registered(tuple(path.pop()))
                path[-1].append((char, state))
            path += ([i == len(word) - 1] for i in range(prefix_len, len(word)))
        return self._registered(tuple(path[0]))

    def _registered(self, signature: tuple) -> int:
        """Get or create the state for an (is_final, *arcs) signature. Deduplicating states keeps the acceptor minimal."""
        state = self._register.setdefault(signature, len(self.arcs))
        if state == len(self.arcs):
            arcs, n_words = {}, int(signature[0])
            for char, target in signature[1:]:
                arcs[char] = target, n_words
                n_words += self._n_words[target]
            self.arcs.append(arcs)
            self.is_final.append(signature[0])
            self._n_words.append(n_words)
        return state


def single_edit_arcs(
    state: int | str, char: str, alphabet: Collection[str]
) -> Iterator[tuple[str, int | str]]:
    """Yield (output, next state) for each transducer arc that reads `char`. The output is empty or in `alphabet`.

    To give each word pair a unique path, a character is only substituted with one that sorts after it, insertions
    are treated as deletions from the other word, and a deletion must be followed by a different character or `END`.
    """
    if char in alphabet and char != state:
        yield char, BEFORE if state == BEFORE else AFTER
    if state == BEFORE:
        yield "", char
        yield from (
            (replacement, AFTER) for replacement in alphabet if replacement > char
        )


class Composition:
    """An acceptor composed with `single_edit_arcs` and then with itself. States are built lazily and memoized."""

    def __init__(self, acceptor: Acceptor):
        self._acceptor = acceptor
        self._accepted: dict[ComposedState, list[tuple[int, int]]] = {}

    def accepted_pairs(self, source: int, target: int) -> list[tuple[int, int]]:
        """Return the index pairs of words connected by one edit, from the initial states `source` and `target`."""
        initial_state = (source, BEFORE, target)
        stack: list[tuple[ComposedState, list | None]] = [(initial_state, None)]
        while stack:
            state, arcs = stack.pop()
            if arcs is not None:
                pairs = [
                    (i + left, j + right)
                    for next_state, i, j in arcs
                    for left, right in self._accepted[next_state]
                ]
                self._accepted[state] = (
                    [(0, 0), *pairs] if self._is_final(state) else pairs
                )
            elif state not in self._accepted:
                arcs = list(self._arcs(state))
                stack += [
                    (state, arcs),
                    *((next_state, None) for next_state, _, _ in arcs),
                ]
        return self._accepted[initial_state]

    def _is_final(self, state: ComposedState) -> bool:
        left, edit_state, right = state
        return (
            edit_state == AFTER
            and self._acceptor.is_final[left]
            and self._acceptor.is_final[right]
        )

    def _arcs(self, state: ComposedState) -> Iterator[tuple[ComposedState, int, int]]:
        """Yield each successor state with its left and right word index offsets."""
        left, edit_state, right = state
        right_arcs = self._acceptor.arcs[right]
        for char, (next_left, left_offset) in self._acceptor.arcs[left].items():
            for output_char, next_edit_state in single_edit_arcs(
                edit_state, char, right_arcs
            ):
                next_right, right_offset = (
                    right_arcs[output_char] if output_char else (right, 0)
                )
                yield (
                    next_left,
                    next_edit_state,
                    next_right,
                ), left_offset, right_offset
