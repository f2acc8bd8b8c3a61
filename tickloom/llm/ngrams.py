"""Encoding and sharding of word n-grams, stored as integer columns in reverse word order."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.llm.batches import GOLDEN_RATIO, hash_words, sizes_to_offsets, spans
from tickloom.llm.packed import LARGE, find_run_starts

START, END = 0, 1
_MIN_HASH_CODE = 1 << 62


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode words into indices, distinct 62-bit hashes (offset above all ranks) and per-text offsets."""
    hashes, offsets = hash_words(texts)
    word_ids, unique_hashes = pd.factorize(hashes)
    return (
        word_ids,
        (unique_hashes >> np.uint64(2)).astype(np.int64) | _MIN_HASH_CODE,
        offsets,
    )


class Vocabulary(NamedTuple):
    """The most frequent words, encoded by rank because small integers compress well.

    Other words are encoded by hash and are still counted. ``counts`` and ``parts`` (the number of shards a word is
    split across) are indexed by code, with a final entry for all out-of-vocabulary words.
    """

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    parts: np.ndarray
    shards: int

    @classmethod
    def ranked(
        cls, hashes: np.ndarray, estimates: np.ndarray, num_shards: int, part_size: int
    ) -> "Vocabulary":
        """Rank and split words, including ``END``, by estimated count. Exact ``counts`` must be filled in later."""
        end_count = estimates[hashes == END].sum()
        ranking = np.lexsort((hashes, -estimates))
        ranking = ranking[hashes[ranking] != END]
        hashes = hashes[ranking]
        estimates = np.concatenate([[0, end_count], estimates[ranking], [0]]).astype(
            np.int64
        )
        order = np.argsort(hashes)
        parts = np.minimum(1 + estimates // part_size, num_shards)
        return cls(hashes[order], order + 2, np.zeros_like(parts), parts, num_shards)

    def ngrams(
        self, texts: pa.Array, order: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-gram ending at each token, including ``END``, and the per-text token offsets."""
        word_ids, codes, offsets = encode_words(texts)
        indices, in_vocab = _search_hashes(self.hashes, codes)
        codes[in_vocab] = self.codes[indices[in_vocab]]
        lengths = np.diff(offsets)
        starts = offsets[:-1] + order * np.arange(len(lengths)) + order - 1
        padded = np.full(len(word_ids) + order * len(lengths), START)
        padded[spans(starts, lengths)], padded[starts + lengths] = codes[word_ids], END
        token_idx = spans(starts, lengths + 1)
        return [padded[token_idx - lag] for lag in range(order)], sizes_to_offsets(
            lengths + 1
        )

    def count_of(self, words: np.ndarray, shard_counts: np.ndarray) -> np.ndarray:
        """Return global word counts given shard-local ones. Only in-vocabulary words are split across shards."""
        return np.maximum(self.counts.take(words, mode="clip"), shard_counts)

    def _shard(self, last_words: np.ndarray, salt: np.ndarray) -> np.ndarray:
        shards = hash_to_range(last_words, self.shards) + salt
        return shards - self.shards * (shards >= self.shards)

    def shard_of(
        self, last_words: np.ndarray, previous_words: np.ndarray
    ) -> np.ndarray:
        """Assign n-grams to shards by their last word, salting frequent last words with the preceding word."""
        return self._shard(
            last_words,
            hash_to_range(previous_words, self.parts.take(last_words, mode="clip")),
        )

    def all_shards_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and shard ids, covering every shard each word is split across."""
        parts = self.parts.take(words, mode="clip")
        word_idx = np.repeat(np.arange(len(words)), parts)
        return word_idx, self._shard(
            words[word_idx], spans(np.zeros_like(parts), parts)
        )


def hash_to_range(values: np.ndarray, limits: np.ndarray | int) -> np.ndarray:
    """Map values uniformly to ``[0, limit)`` using Fibonacci hashing."""
    return (
        (values.view(np.uint64) * GOLDEN_RATIO >> np.uint64(33)).view(np.int64) * limits
    ) >> 31


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in the sorted keys, and whether it was found."""
    indices = np.searchsorted(keys, queries)
    return indices, (
        keys.take(indices, mode="clip") == queries
        if len(keys)
        else np.zeros(len(queries), bool)
    )


def _search_hashes(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`_search_sorted` on unordered queries, sorting them first for CPU cache locality."""
    order = np.argsort(queries)
    indices = np.empty(len(queries), np.int64)
    found = np.empty(len(queries), bool)
    indices[order], found[order] = _search_sorted(keys, queries[order])
    return indices, found


class SuffixTrie:
    """A trie of sorted, distinct n-grams in reverse word order. Level ``n`` holds the suffixes of n + 1 words."""

    def __init__(self, columns: Sequence[np.ndarray]) -> None:
        rare_words = np.sort(
            np.concatenate([column[column >= LARGE] for column in columns])
        )
        self._rare = rare_words[find_run_starts(rare_words)]
        self.starts, self.parents, self._keys = [], [], []
        changed = np.arange(len(columns[0])) == 0
        for column in columns:
            new_parent = changed.copy()
            changed[1:] |= column[1:] != column[:-1]
            self.starts.append(np.flatnonzero(changed))
            self.parents.append(np.cumsum(new_parent[self.starts[-1]]) - 1)
            self._keys.append(self._key(self.parents[-1], column[self.starts[-1]]))

    def _key(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        rare_idx = np.flatnonzero(words >= LARGE)
        keys = parents << 32 | words
        indices, found = _search_hashes(self._rare, words[rare_idx])
        keys[rare_idx] = parents[rare_idx] << 32 | LARGE + np.where(
            found, indices, len(self._rare)
        )
        return keys

    def find(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the node index of each n-gram's suffix at every level, or -1 if it is missing."""
        nodes = [np.zeros(len(columns[0]), np.int64)]
        for keys, column in zip(self._keys, columns):
            indices, found = _search_sorted(keys, self._key(nodes[-1], column))
            nodes.append(np.where(found, indices, -1))
        return nodes[1:]
