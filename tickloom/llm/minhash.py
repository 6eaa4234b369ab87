"""Executor-side helpers for near-duplicate detection: MinHash signatures, LSH tree traversal and exact checks."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from typing import NamedTuple

import numpy as np

from tickloom.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    sorted_unique,
)

# The number of tree levels below a region, and the number of MinHash bits stored per level.
_PATH_DIGITS, _DIGIT_BITS = 5, 12
_CACHED_SHINGLES = 1024
# Floating-point tolerance, so that filters do not reject a pair exactly at the threshold.
ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class LSHForest:
    """Parameters of an LSH forest for finding shingle sets whose Jaccard similarity is at least ``threshold``.

    A *region* is an LSH bucket: the sets that agree on a tree's first ``region_depth`` MinHashes. The number of
    trees is chosen so that a pair exactly at the threshold shares no region with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    region_depth: int = 5
    leaf_size: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1).")

    @property
    def trees(self) -> int:
        tree_miss_rate = 1 - self.threshold**self.region_depth
        return (
            math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))
            if tree_miss_rate
            else 1
        )

    def hashed_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes. If a text is too short, all its words form a single shingle."""
        words = TokenizedTexts(texts, WHITESPACE_TABLE)
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        shingles = words.shingles(self.shingle_words, counts)
        return [
            sorted_unique(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        ]

    def places(
        self, shingle_sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return regions and paths, each of shape (sets, trees). A path packs the MinHashes below the region."""
        depth = self.region_depth + _PATH_DIGITS
        multipliers = (
            mix64(np.arange(1, self.trees * depth + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), 0xFFFFFFFF, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _CACHED_SHINGLES):
                permuted = np.multiply.outer(
                    multipliers,
                    shingles[start : start + _CACHED_SHINGLES].astype(np.uint32),
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        levels = (
            signatures.reshape(len(shingle_sets), self.trees, depth)
            .astype(np.uint64)
            .transpose(2, 0, 1)
        )
        regions = np.arange(self.trees, dtype=np.uint64) << 32
        paths = np.uint64(0)
        for level in levels[: self.region_depth]:
            regions = mix64(regions ^ level)
        for level in levels[self.region_depth :]:
            paths = paths << _DIGIT_BITS | mix64(level) >> 64 - _DIGIT_BITS
        return regions.view(np.int64), paths.view(np.int64)

    def are_similar(self, left_text: bytes, right_text: bytes) -> bool:
        """Check Jaccard similarity against the threshold, using unhashed shingles and exact arithmetic."""
        left = self._spelled_set(left_text)
        right = self._spelled_set(right_text)
        overlap = len(left & right)
        return overlap > 0 and overlap >= Fraction(str(self.threshold)) * (
            len(left) + len(right) - overlap
        )

    def _spelled_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def parity_bits(shingles: np.ndarray) -> bytes:
    """Build a bitmap with four to eight bits per shingle. A bit is set if an odd number of shingles hash to it."""
    width = max(64, 4 << len(shingles).bit_length())
    counts = np.bincount((shingles >> 32).astype(np.int64) % width, minlength=width)
    return np.packbits(counts & 1, bitorder="little").tobytes()


class Sketch(dict):
    """A shingle set's parity bitmaps keyed by width. Narrower bitmaps are computed lazily by XOR folding.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference,
    so a sketch never rejects a similar pair.
    """

    def __init__(self, bits: bytes, size: int, threshold: float):
        self.width = 8 * len(bits)
        self.allowance = size * (1 - threshold) / (1 + threshold) + ROUNDING_MARGIN
        self[self.width] = int.from_bytes(bits, "little")

    def __missing__(self, width: int) -> int:
        wider_bits = self[2 * width]
        return self.setdefault(
            width, wider_bits >> width ^ wider_bits & (1 << width) - 1
        )

    def may_match(self, other: "Sketch") -> bool:
        width = self.width if self.width < other.width else other.width
        return (
            self[width] ^ other[width]
        ).bit_count() <= self.allowance + other.allowance


class Leaf(NamedTuple):
    path: int
    node: int
    sketch: Sketch


def prefix_neighbours(
    leaves: list[Leaf], leaf_size: int, depth: int = 0
) -> Iterator[tuple[Leaf, Leaf]]:
    """Pair each of a region's sorted leaves with those that share the longest prefix with it.

    Recurses into any branch with more than ``leaf_size`` leaves, so the number of pairs stays
    linear in the number of leaves however dense the region is.
    """
    if len(leaves) <= leaf_size:
        yield from combinations(leaves, 2)
    elif depth == _PATH_DIGITS:
        yield from pairwise(leaves)
    else:
        suffix_bits = (_PATH_DIGITS - depth - 1) * _DIGIT_BITS
        branches = [
            list(branch)
            for _, branch in groupby(leaves, lambda leaf: leaf.path >> suffix_bits)
        ]
        for branch in branches:
            yield from prefix_neighbours(branch, leaf_size, depth + 1)
        yield from ((left[-1], right[0]) for left, right in pairwise(branches))


def spanning_pairs(pairs: Iterable[tuple[Leaf, Leaf]]) -> Iterator[tuple[int, int]]:
    """Yield the pairs that pass the sketch filter, using union-find to skip those that are already connected."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for left, right in pairs:
        if left.sketch.may_match(right.sketch) and find_root(left.node) != find_root(
            right.node
        ):
            parents[find_root(right.node)] = find_root(left.node)
            yield left.node, right.node
