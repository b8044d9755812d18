"""A double-array trie of phrases, walked by all positions of many texts at once.

States are places in two arrays. The child of state s for digit d lies at ``base[s] + d`` and is real if ``owner`` there is s. Words are
numbers written with digits below 256, so no state has more than 256 children.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIGITS = 256
#: States with at least so many children get a stretch of the arrays for themselves.
CROWDED = 16


@dataclass(frozen=True)
class PhraseTrie:
    """``symbols`` are the sorted words; a phrase ends in the state ``final``."""
    symbols: np.ndarray
    digits: int
    base: np.ndarray
    owner: np.ndarray
    final: np.ndarray

    def _step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more word, and which of the given positions are still in the trie."""
        alive = np.arange(len(state))
        for k in reversed(range(self.digits)):
            after = self.base[state] + (word[alive] >> 8 * k & 255)
            real = self.owner[after] == state
            state, alive = after[real], alive[real]
        return state, alive

    def count(self, words: np.ndarray, joined: np.ndarray, longest: int, times: np.ndarray | None = None) -> np.ndarray:
        """How often each state is reached at the end of a word. ``joined`` tells which words the next one follows, ``times`` how
        often a phrase begins at each word, which is once if not given."""
        place = np.minimum(np.searchsorted(self.symbols, words), len(self.symbols) - 1)
        position = np.flatnonzero(self.symbols[place] == words)
        known = np.zeros(len(words) + 1, bool)
        known[position] = True
        times = np.ones(len(words), np.int64) if times is None else times
        position = position[times[position] > 0]
        times = times[position]
        state, counts = np.zeros(len(position), np.int64), np.zeros(len(self.base), np.int64)
        for _ in range(longest):
            state, alive = self._step(state, place[position])
            position, times = position[alive], times[alive]
            counts += np.bincount(state, times, len(counts)).astype(np.int64)
            goes_on = joined[position] & known[position + 1]
            state, position, times = state[goes_on], position[goes_on] + 1, times[goes_on]
        return counts


def _place(parent: np.ndarray, digit: np.ndarray, n: int) -> tuple[np.ndarray, int]:
    """Where the children of each of n nodes begin, so that no two children meet, and the size of the arrays."""
    size = np.bincount(parent, minlength=n)
    begin = np.zeros(n, np.int64)
    crowded = np.flatnonzero(size >= CROWDED)
    begin[crowded] = 1 + np.arange(len(crowded)) * DIGITS
    low = 1 + len(crowded) * DIGITS
    room = 2 * int(size[size < CROWDED].sum()) + 2 * DIGITS
    taken, rng = np.zeros(low + room + DIGITS, bool), np.random.default_rng(0)
    open_ = (size > 0) & (size < CROWDED)
    order = np.argsort(-size[parent], kind="stable")
    parent, digit = parent[order], digit[order]
    rounds = 0
    while open_.any():
        # nodes with the most children choose first, as long as there is much room
        waiting = np.flatnonzero(open_)
        chosen = waiting[size[waiting] >= max(CROWDED - 1 - rounds // 4, 1)]
        begin[chosen] = low + rng.integers(0, room, len(chosen))
        trying = np.zeros(n, bool)
        trying[chosen] = True
        own = np.flatnonzero(trying[parent])
        slots = begin[parent[own]] + digit[own]
        first = np.zeros(len(own), bool)
        first[np.unique(slots, return_index=True)[1]] = True
        failed = np.zeros(n, bool)
        failed[parent[own[taken[slots] | ~first]]] = True
        taken[slots[~failed[parent[own]]]] = True
        open_[chosen] = failed[chosen]
        rounds += 1
    return begin, len(taken)


def build_trie(phrases: np.ndarray) -> PhraseTrie:
    """The trie of distinct phrases, one in each row; words are numbers above 0, and a shorter phrase ends with zeros."""
    symbols = np.unique(phrases[phrases != 0])
    digits = max(1, -(-int(len(symbols) - 1).bit_length() // 8))
    words = np.searchsorted(symbols, phrases)
    node, parents, steps, nodes = np.zeros(len(phrases), np.int64), [], [], 1
    for column in range(phrases.shape[1]):
        rows = np.flatnonzero(phrases[:, column] != 0)
        for k in reversed(range(digits)):
            edges, which = np.unique(node[rows] * DIGITS + (words[rows, column] >> 8 * k & 255), return_inverse=True)
            parents.append(edges // DIGITS)
            steps.append(edges % DIGITS)
            node[rows] = nodes + which
            nodes += len(edges)
    parent, step = np.concatenate(parents), np.concatenate(steps)
    begin, size = _place(parent, step, nodes)
    state = np.concatenate([[0], begin[parent] + step])
    base, owner = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    base[state], owner[state[1:]] = begin, state[parent]
    return PhraseTrie(symbols, digits, base, owner, state[node])
