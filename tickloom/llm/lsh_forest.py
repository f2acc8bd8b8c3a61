"""MinHash signatures of word shingles, and similarity search with an LSH forest (Bawa, Condie and Ganesan, 2005).

A signature is split into one label per tree. Each tree is a prefix trie of labels, stored as a sorted array, so each
node covers a contiguous range. Texts with similarity s share a prefix of length d with probability s ** d.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import (
    chunk_by_size,
    hash_words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    spans,
)

_CELLS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds each pair at or above the Jaccard ``threshold`` with probability at least ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.chance(self.threshold, 1) < self.recall:
            raise ValueError(
                "The forest has too few trees to reach this recall at this threshold"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def chance(self, similarity, prefix_length: int):
        """Return the probability that two texts share a prefix of the given length in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    @property
    def safe_prefix(self) -> int:
        """The longest prefix length that meets the target recall for a pair exactly at the threshold."""
        return next(
            length
            for length in range(self.depth, 0, -1)
            if self.chance(self.threshold, length) >= self.recall
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit shingle hashes and per-text offsets. A non-empty text shorter than a shingle yields one."""
        word_hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        starts = offsets[:-1] + self.shingle_words * np.arange(len(texts))
        padded = np.zeros(len(word_hashes) + self.shingle_words * len(texts), np.uint64)
        padded[spans(starts, lengths)] = word_hashes
        hashes = np.zeros(len(padded), np.uint64)
        for shift in range(self.shingle_words):
            hashes = splitmix64(hashes ^ np.roll(padded, -shift))
        counts = np.maximum(lengths - self.shingle_words + 1, np.minimum(lengths, 1))
        return hashes[spans(starts, counts)], sizes_to_offsets(counts)

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = self.shingles(texts)
        sets = [
            np.unique(text_hashes)
            for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return a signature of ``trees * depth`` one-byte MinHash values per text, or null if it has no words."""
        hashes, offsets = self.shingles(texts)
        values = hashes.astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        num_perm = self.trees * self.depth
        multipliers = splitmix64(np.arange(num_perm) + self.seed * num_perm + 1).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.zeros((len(texts), num_perm), np.uint32)
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        min_hashes[non_empty] = np.array(
            [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
        ).T
        labels = splitmix64(min_hashes).astype(np.uint8)
        return pa.array(
            [
                row.tobytes() if present else None
                for row, present in zip(labels, non_empty)
            ],
            pa.binary(),
        )


class Block(NamedTuple):
    """A batch of texts: ``labels`` indexed by text, tree and level, and ``shingles`` sets delimited by ``offsets``."""

    labels: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray


class Tries:
    """A block's prefix tries in one sorted array. Each key is a tree index followed by a text's label in that tree."""

    def __init__(self, labels: np.ndarray) -> None:
        self.size, self.trees, depth = labels.shape
        keys = self._keys(labels, depth, 0)
        order = np.argsort(keys)
        self.keys, self.texts = keys[order], order // self.trees

    def _keys(
        self, labels: np.ndarray, prefix_length: int, fill_value: int
    ) -> np.ndarray:
        keys = np.full((*labels.shape[:2], 2 + labels.shape[2]), fill_value, np.uint8)
        keys[:, :, 0], keys[:, :, 1] = divmod(np.arange(self.trees), 256)
        keys[:, :, 2 : 2 + prefix_length] = labels[:, :, :prefix_length]
        return keys.view(f"S{keys.shape[2]}").ravel()

    def matches(self, labels: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return a mask of the (query, indexed text) pairs that share a prefix of the given length in any tree."""
        starts = np.searchsorted(self.keys, self._keys(labels, prefix_length, 0))
        sizes = (
            np.searchsorted(
                self.keys, self._keys(labels, prefix_length, 255), side="right"
            )
            - starts
        )
        matched = np.zeros((len(labels), self.size), bool)
        for chunk in chunk_by_size(sizes, _CELLS_PER_STEP):
            query_idx = np.repeat(
                np.arange(chunk.start, chunk.stop) // self.trees, sizes[chunk]
            )
            matched[query_idx, self.texts[spans(starts[chunk], sizes[chunk])]] = True
        return matched


class _IntersectionCounter:
    """Computes exact intersection sizes between texts of two blocks, using bitsets of their shared shingles."""

    def __init__(self, left: Block, right: Block) -> None:
        if left is right:
            shingles, counts = np.unique(left.shingles, return_counts=True)
            self.common = shingles[counts > 1]
        else:
            self.common = np.intersect1d(left.shingles, right.shingles)
        self.left = self._bit_sets(left)
        self.right = self.left if left is right else self._bit_sets(right)

    def _bit_sets(self, block: Block) -> np.ndarray:
        indices = np.searchsorted(self.common, block.shingles)
        present = indices != np.searchsorted(self.common, block.shingles, side="right")
        words, bits = divmod(indices[present], 64)
        sets = np.zeros((len(block.labels), len(self.common) // 64 + 1), np.uint64)
        np.add.at(
            sets,
            (offsets_to_segment_ids(block.offsets)[present], words),
            np.uint64(1) << bits.astype(np.uint64),
        )
        return sets

    def between(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        sizes = np.zeros(len(left_idx), np.int64)
        chunk_size = _CELLS_PER_STEP // self.left.shape[1] + 1
        for start in range(0, len(left_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            sizes[chunk] = np.bitwise_count(
                self.left[left_idx[chunk]] & self.right[right_idx[chunk]]
            ).sum(axis=1)
        return sizes


def find_links(forest: LshForest, left: Block, right: Block) -> np.ndarray:
    """Return a mask of the similar pairs between ``left`` and ``right``. A self-join marks each pair once.

    The prefix is shortened one level at a time, and each level's new candidate pairs are verified exactly. A match
    with detection probability p represents 1 / p matches, which gives an estimate of how many are still missing. The
    search stops when no pairs remain, or when the prefix is at most ``safe_prefix`` long and the expected number of
    misses is negligible. Many pairs near the threshold therefore need more levels than a few near-exact duplicates.
    """
    numer = forest.ratio.numerator
    denom = forest.ratio.denominator
    left_sizes = np.diff(left.offsets)
    right_sizes = np.diff(right.offsets)
    pending = (
        np.minimum.outer(left_sizes, right_sizes) * denom
        >= np.maximum.outer(left_sizes, right_sizes) * numer
    )
    if left is right:
        pending = np.triu(pending, 1)
    tries = Tries(right.labels)
    counter = _IntersectionCounter(left, right)
    linked = np.zeros_like(pending)
    similarities = np.zeros(0)
    for level in range(forest.depth, 0, -1):
        query_idx = np.flatnonzero(pending.any(axis=1))
        if not len(query_idx):
            break
        left_idx, right_idx = np.nonzero(
            tries.matches(left.labels[query_idx], level) & pending[query_idx]
        )
        left_idx = query_idx[left_idx]
        intersection = counter.between(left_idx, right_idx)
        union = left_sizes[left_idx] + right_sizes[right_idx] - intersection
        is_similar = intersection * denom >= union * numer
        pending[left_idx, right_idx], linked[left_idx, right_idx] = False, is_similar
        similarities = np.append(
            similarities, intersection[is_similar] / union[is_similar]
        )
        if (
            level <= forest.safe_prefix
            and np.sum(1 / forest.chance(similarities, level) - 1) <= 1 - forest.recall
        ):
            break
    return linked
