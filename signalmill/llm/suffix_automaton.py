"""A word-level generalised suffix automaton (Blumer et al., 1987) over multiple benchmark items."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np


def _group_by_state(
    n_states: int, triples: list[tuple[int, int, int]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ``(state, a, b)`` triples into CSR layout: per-state offsets, then the ``a`` and ``b`` columns."""
    states, first, second = np.array(sorted(triples), np.int32).reshape(-1, 3).T.copy()
    return (
        np.searchsorted(states, np.arange(n_states + 1)).astype(np.int32),
        first,
        second,
    )


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton whose states represent the word n-grams of all items, stored as flat arrays indexed by state.

    ``edges`` holds each state's ``(word, next state)`` transitions, and ``windows`` the ``(length, item)`` of the
    windows it represents. ``nearest_window`` is the first state with windows on the suffix link path, including the
    state itself, or 0 if there is none.
    """

    lengths: np.ndarray
    links: np.ndarray
    edges: tuple[np.ndarray, ...]
    windows: tuple[np.ndarray, ...] = ()
    nearest_window: np.ndarray | None = None

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match against any item ending at each word."""
        lengths, links, offsets, labels, targets = map(
            memoryview, (self.lengths, self.links, *self.edges)
        )
        state = length = 0
        for word in words:
            while True:
                end = offsets[state + 1]
                edge = bisect_left(labels, word, offsets[state], end)
                if edge < end and labels[edge] == word:
                    state, length = targets[edge], length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield state, length

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each window match's first and last position, item, and the longest match length ending there."""
        links, nearest, offsets, sizes, items = map(
            memoryview, (self.links, self.nearest_window, *self.windows)
        )
        for position, (state, length) in enumerate(self.walk(words)):
            while state := nearest[state]:
                for entry in range(offsets[state], offsets[state + 1]):
                    if sizes[entry] <= length:
                        yield position - sizes[entry] + 1, position, items[
                            entry
                        ], length
                state = links[state]


def build_automaton(
    items: Sequence[Sequence[int]], window_sizes: Sequence[int]
) -> SuffixAutomaton:
    """Index sequences of word IDs. The windows of item ``i`` are its n-grams of length ``window_sizes[i]``."""
    lengths, links, edges = [0], [-1], [{}]

    def add_state(length: int, link: int, outgoing: dict[int, int]) -> int:
        lengths.append(length)
        links.append(link)
        edges.append(outgoing)
        return len(lengths) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            lengths[state] + 1, links[target], dict(edges[target])
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for item in items:
        last = 0
        for word in item:
            if word in edges[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state(lengths[last] + 1, 0, {})
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)

    flat_edges = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    base = SuffixAutomaton(
        np.array(lengths, np.int32),
        np.array(links, np.int32),
        _group_by_state(len(links), flat_edges),
    )

    windows = set()
    for item_idx, (item, size) in enumerate(zip(items, window_sizes)):
        state = 0
        for position, word in enumerate(item, 1):
            state = edges[state][word]
            while lengths[links[state]] >= size:
                state = links[state]
            if position >= size:
                windows.add((state, size, item_idx))
    nearest = [0] * len(links)
    for state, _, _ in windows:
        nearest[state] = state
    for state in sorted(range(1, len(links)), key=lengths.__getitem__):
        nearest[state] = nearest[state] or nearest[links[state]]
    return replace(
        base,
        windows=_group_by_state(len(links), list(windows)),
        nearest_window=np.array(nearest, np.int32),
    )
