"""Simple tree matching: the maximum matching of same-label nodes that preserves sibling order and parent links.

The result is exact for trees of any width and depth. Comparisons are memoised by subtree shape, and sibling lists
are aligned by divide and conquer: see Hirschberg, "A linear space algorithm for computing maximal common
subsequences", 1975.
"""

from collections.abc import Sequence
from typing import Protocol

import numpy as np


class Tree(Protocol):
    label: str
    children: Sequence["Tree"]


def match_trees(left_tree: Tree, right_tree: Tree) -> dict[Tree, Tree]:
    """Map each matched node of ``right_tree`` to its match in ``left_tree``. The roots always match."""
    matcher, pairs = _SubtreeMatcher(left_tree, right_tree), [(left_tree, right_tree)]
    for left, right in pairs:
        aligned = matcher.align(matcher.of(left.children), matcher.of(right.children))
        pairs += [(left.children[i], right.children[j]) for i, j in aligned]
    return {right: left for left, right in pairs}


def nodes_bottom_up(tree: Tree) -> list[Tree]:
    """Return all nodes in reverse breadth-first order, so children come before their parent."""
    nodes = [tree]
    for node in nodes:
        nodes += node.children
    return nodes[::-1]


class _SubtreeMatcher:
    """Assigns an id to each distinct subtree shape and aligns sequences of these ids."""

    def __init__(self, *trees: Tree):
        self._numbers: dict[Tree, int] = {}
        shape_ids: dict[tuple[str, tuple[int, ...]], int] = {}
        for tree in trees:
            for node in nodes_bottom_up(tree):
                self._numbers[node] = shape_ids.setdefault(
                    (node.label, self.of(node.children)), len(shape_ids)
                )
        self._labels, self._children = zip(*shape_ids)
        self._sizes: dict[tuple[int, int], int] = {}

    def of(self, nodes: Sequence[Tree]) -> tuple[int, ...]:
        return tuple(self._numbers[node] for node in nodes)

    def align(self, left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
        """Return the index pairs of an optimal alignment. Ties prefer earlier positions in ``left``."""
        if all(left_id == right_id for left_id, right_id in zip(left, right)):
            return [(i, i) for i in range(min(len(left), len(right)))]
        if len(left) == 1:
            prefix_length = int(self._best_sizes(left, right).argmax())
            return [(0, prefix_length - 1)] if prefix_length else []
        middle = len(left) // 2
        totals = self._best_sizes(left[:middle], right)[::-1] + self._best_sizes(
            left[middle:][::-1], right[::-1]
        )
        split = len(right) - int(totals.argmax())
        head = self.align(left[:middle], right[:split])
        tail = self.align(left[middle:], right[split:])
        return head + [(middle + i, split + j) for i, j in tail]

    def _best_sizes(self, left: Sequence[int], right: Sequence[int]) -> np.ndarray:
        """Return the maximum matching size between ``left`` and each prefix of ``right``, including the empty one."""
        id_to_code = {
            shape_id: code for code, shape_id in enumerate(dict.fromkeys(right))
        }
        codes = np.array([id_to_code[shape_id] for shape_id in right], np.intp)
        by_label = self._by_label(right)
        best = np.zeros(len(right) + 1, np.int64)
        for left_id in left:
            if candidates := by_label.get(self._labels[left_id]):
                sizes = np.zeros(len(id_to_code), np.int64)
                sizes[[id_to_code[right_id] for right_id in candidates]] = [
                    self._size(left_id, right_id) for right_id in candidates
                ]
                best[1:] = np.maximum.accumulate(
                    np.maximum(best[1:], best[:-1] + sizes[codes])
                )
        return best

    def _size(self, left_id: int, right_id: int) -> int:
        """Return the matching size of two same-label subtrees. Child pairs are resolved first, without recursion."""
        stack = [(left_id, right_id)]
        while stack:
            if self._is_settled(*stack[-1]):
                stack.pop()
                continue
            left, right = (self._children[shape_id] for shape_id in stack[-1])
            by_label = self._by_label(right)
            child_pairs = (
                (a, b) for a in set(left) for b in by_label.get(self._labels[a], ())
            )
            if unresolved := [
                pair for pair in child_pairs if not self._is_settled(*pair)
            ]:
                stack += unresolved
            else:
                self._sizes[stack.pop()] = 1 + int(self._best_sizes(left, right)[-1])
        return self._sizes.get((left_id, right_id), 1)

    def _is_settled(self, left_id: int, right_id: int) -> bool:
        return (
            not (self._children[left_id] and self._children[right_id])
            or (left_id, right_id) in self._sizes
        )

    def _by_label(self, shape_ids: Sequence[int]) -> dict[str, list[int]]:
        ids_by_label: dict[str, list[int]] = {}
        for shape_id in set(shape_ids):
            ids_by_label.setdefault(self._labels[shape_id], []).append(shape_id)
        return ids_by_label
