"""A generalised suffix automaton over the words of test items (Blumer et al., 1985), stored in flat arrays."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import EncodedWords, sizes_to_offsets

_ROOT = 0


class Automaton(NamedTuple):
    """Accepts every contiguous word sequence in any item, and records the windows that end in each state.

    Each ``first_x`` field holds per-state or per-window offsets into the arrays that follow it.
    """

    numbers: dict[bytes, int]
    # Per word: the length of the shortest window starting with it. Then all adjacent word pairs, sorted.
    shortest_window: np.ndarray
    word_pairs: np.ndarray
    # Per state: its longest match length, its suffix link, and the nearest suffix-link ancestor where a window ends.
    longest: np.ndarray
    link: np.ndarray
    window_link: np.ndarray
    first_edge: np.ndarray
    edge_words: np.ndarray
    edge_targets: np.ndarray
    first_window: np.ndarray
    window_lengths: np.ndarray
    first_item: np.ndarray
    window_items: np.ndarray

    def items_of(self, window_id: int) -> list[int]:
        return self.window_items[
            self.first_item[window_id] : self.first_item[window_id + 1]
        ].tolist()

    def _stretches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate spans of ``word_ids`` that are long enough to contain a window.

        A match cannot cross a text boundary or a word pair that occurs in no item, so the rest can be skipped.
        """
        continues_span = np.zeros(len(word_ids) + 1, bool)
        pair_starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        pairs = word_ids[pair_starts] * len(self.numbers) + word_ids[pair_starts + 1]
        continues_span[pair_starts + 1] = (
            self.word_pairs[np.searchsorted(self.word_pairs, pairs)] == pairs
        )
        continues_span[offsets] = False
        boundaries = np.flatnonzero(~continues_span)
        min_lengths = np.minimum.reduceat(
            self.shortest_window[word_ids], boundaries[:-1]
        )
        candidates = np.flatnonzero(np.diff(boundaries) >= min_lengths)
        return zip(boundaries[candidates].tolist(), boundaries[candidates + 1].tolist())

    def occurrences(self, words: EncodedWords) -> Iterator[tuple[int, int, int]]:
        """Scan the words and yield the start, end and window id of each match."""
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        word_ids = np.array(
            [self.numbers.get(word, -1) for word in vocabulary], np.int64
        )[words.codes]
        longest, link, window_link = map(
            memoryview, (self.longest, self.link, self.window_link)
        )
        first_edge, edge_words, edge_targets = map(
            memoryview, (self.first_edge, self.edge_words, self.edge_targets)
        )
        first_window = memoryview(self.first_window)
        window_lengths = memoryview(self.window_lengths)
        for start, stop in self._stretches(word_ids, words.offsets):
            state, match_length = _ROOT, 0
            for end, word in enumerate(word_ids[start:stop].tolist(), start + 1):
                while True:
                    edge = bisect_left(
                        edge_words, word, first_edge[state], first_edge[state + 1]
                    )
                    if edge < first_edge[state + 1] and edge_words[edge] == word:
                        break
                    state = link[state]
                    match_length = longest[state]
                state = edge_targets[edge]
                match_length = match_length + 1
                suffix = state
                while suffix != _ROOT:
                    for window_id in range(
                        first_window[suffix], first_window[suffix + 1]
                    ):
                        if window_lengths[window_id] <= match_length:
                            yield end - window_lengths[window_id], end, window_id
                    suffix = window_link[suffix]


class _AutomatonBuilder:
    """Builds the suffix automaton incrementally."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]

    def _add_state(self, longest: int, link: int, edges: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Follow an edge, cloning the target state if it also represents longer sequences."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.edges[target])
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, item: Sequence[int]) -> None:
        last = _ROOT
        for word in item:
            if word in self.edges[last]:
                last = self._exact_target(last, word)
                continue
            state = last
            last = self._add_state(self.longest[last] + 1, _ROOT, {})
            while state >= 0 and word not in self.edges[state]:
                self.edges[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._exact_target(state, word)

    def window_states(self, item: Sequence[int], length: int) -> Iterator[int]:
        """Yield the state for each window of ``length`` words in a previously added item."""
        state = _ROOT
        for prefix_length, word in enumerate(item, 1):
            state = self.edges[state][word]
            while self.longest[self.link[state]] >= length:
                state = self.link[state]
            if prefix_length >= length:
                yield state


def build_automaton(items: EncodedWords, window_size: int) -> Automaton:
    """Index each item's windows of ``window_size`` words. A shorter item is one window, and an empty item has none."""
    vocab_size = len(items.vocabulary)
    sequences = [codes.tolist() for codes in np.split(items.codes, items.offsets[1:-1])]
    builder = _AutomatonBuilder()
    for item in sequences:
        builder.add(item)

    # The last entries are sentinels for unknown words and pairs.
    shortest_window = np.append(
        np.full(vocab_size, window_size), np.iinfo(np.int64).max
    )
    word_pairs = {vocab_size * vocab_size}
    items_by_window: dict[tuple[int, int], set[int]] = defaultdict(set)
    for item_id, item in enumerate(sequences):
        length = min(window_size, len(item))
        shortest_window[item[:1]] = np.minimum(shortest_window[item[:1]], length)
        word_pairs.update(
            first * vocab_size + second for first, second in zip(item, item[1:])
        )
        for state in builder.window_states(item, length):
            items_by_window[state, length].add(item_id)
    windows = sorted(items_by_window)
    windows_per_state = np.bincount(
        [state for state, _ in windows], minlength=len(builder.link)
    )

    window_link = [_ROOT] * len(builder.link)
    for state in np.argsort(builder.longest)[1:].tolist():
        parent = builder.link[state]
        window_link[state] = (
            parent if windows_per_state[parent] else window_link[parent]
        )
    edges = np.array(
        [edge for edges in builder.edges for edge in sorted(edges.items())], np.int32
    ).reshape(-1, 2)
    return Automaton(
        numbers={
            word: word_id for word_id, word in enumerate(items.vocabulary.to_pylist())
        },
        shortest_window=shortest_window,
        word_pairs=np.array(sorted(word_pairs)),
        longest=np.int32(builder.longest),
        link=np.int32(builder.link),
        window_link=np.int32(window_link),
        first_edge=np.int32(sizes_to_offsets([len(edges) for edges in builder.edges])),
        edge_words=edges[:, 0].copy(),
        edge_targets=edges[:, 1].copy(),
        first_window=np.int32(sizes_to_offsets(windows_per_state)),
        window_lengths=np.int32([length for _, length in windows]),
        first_item=np.int32(
            sizes_to_offsets([len(items_by_window[key]) for key in windows])
        ),
        window_items=np.int32(
            [item_id for key in windows for item_id in sorted(items_by_window[key])]
        ),
    )
