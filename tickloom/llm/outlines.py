"""Text-free page outlines, and the per-host fingerprint counts used to separate boilerplate from content.

A page emits one fingerprint for each DOM location that contains text, and one for each text at its location.
A fingerprint is a hash of the host, the label path and the text, so counts can be aggregated regardless of which
pages are aligned with each other.
"""

import marshal
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from typing import NamedTuple

from tickloom.llm.dom import HEADINGS, Node

# Elements that contain prose, as opposed to layout elements.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre text ul".split()
)
# Bit flags for the scopes in which fingerprints are counted: all of a host's pages, or those that share a layout.
HOST, LAYOUT = 1, 2

# Articles occasionally share a line, so prose is boilerplate only if it is on several pages and nearly all in scope.
_CONSTANT_PROSE_PAGES = 4
_CONSTANT_PROSE_SHARE = 0.9
_CONSTANT_SHARE = 0.6
# Later marshal versions use back-references for repeated objects, so equal values may serialize to different bytes.
_PLAIN_FORMAT = 2


class BlockSummary(NamedTuple):
    """The text hash and character counts that an outline stores for a block."""

    digest: int
    chars: int
    link_chars: int


def pack_outline(page: Node, site: int) -> bytes:
    """Serialize the page's outline. Pages of a site with the same structure and text produce identical bytes."""
    nodes = []
    for node in page.walk():
        summaries = [
            (_hash_text(block.text), len(block.text), block.link_chars)
            for block in node.blocks
        ]
        nodes.append(
            (
                node.tag,
                node.label,
                node.is_article,
                node.is_main,
                len(node.children),
                summaries,
            )
        )
    return marshal.dumps((site, nodes), _PLAIN_FORMAT)


def block_texts(page: Node) -> list[str]:
    return [block.text for node in page.walk() for block in node.blocks]


class Outline:
    """A deserialized page tree with ``BlockSummary`` blocks. ``layout`` hashes its site and top-level structure."""

    def __init__(self, packed: bytes):
        self._site, nodes = marshal.loads(packed)
        stack: list[Node] = []
        for tag, label, is_article, is_main, n_children, summaries in reversed(nodes):
            node = Node(tag)
            node.label, node.is_article, node.is_main = label, is_article, is_main
            node.blocks, node.children = list(map(BlockSummary._make, summaries)), [
                stack.pop() for _ in range(n_children)
            ]
            stack.append(node)
        (self.root,) = stack
        self.layout = _hash_text(f"{self._site} {_layout_signature(self.root)}")
        self._paths = {self.root: _hash_text(str(self._site))}
        # Also key containers by their previous sibling, to distinguish a same-label one that only some pages have.
        self._spots: dict[Node, int] = {}
        for node in self.root.walk():
            for prev_sibling, child in zip([None, *node.children], node.children):
                self._paths[child] = _hash_text(f"{self._paths[node]}/{child.label}")
                if child.blocks and child.label not in PROSE_TAGS:
                    self._spots[child] = _hash_text(
                        f"{self._paths[child]} {prev_sibling and prev_sibling.label}"
                    )

    def leaves(self) -> Iterator[Node]:
        return (node for node in self.root.walk() if node.blocks)

    def ballots(self) -> list[int]:
        fingerprints = {self._site, self.layout}
        for leaf in self.leaves():
            fingerprints.update(locations := self._places(leaf))
            for location in (*locations, self._paths[leaf] ^ self.layout):
                fingerprints.update(location ^ block.digest for block in leaf.blocks)
        return sorted(fingerprints)

    def pages_with(
        self, leaf: Node, block: BlockSummary, counts: Mapping[int, int]
    ) -> int:
        """Count the host's pages with this text at this location. ``counts`` may omit fingerprints seen only once."""
        return counts.get(self._paths[leaf] ^ block.digest, 1)

    def everywhere(
        self, leaf: Node, block: BlockSummary, counts: Mapping[int, int]
    ) -> int:
        """Return a bitmask of the scopes in which nearly all pages have this text at this location."""
        fingerprint = self._paths[leaf] ^ block.digest
        if fingerprint not in counts:
            return 0
        return sum(
            scope
            for scope, text_key, scope_key in (
                (HOST, fingerprint, self._site),
                (LAYOUT, fingerprint ^ self.layout, self.layout),
            )
            if counts.get(text_key, 1)
            >= max(
                _CONSTANT_PROSE_PAGES, _CONSTANT_PROSE_SHARE * counts.get(scope_key, 1)
            )
        )

    def is_constant(self, leaf: Node, counts: Mapping[int, int]) -> bool:
        """Return whether every text in the leaf appears at the same location on most pages."""

        def is_frequent(block: BlockSummary, location: int) -> bool:
            return counts.get(location ^ block.digest, 1) >= max(
                2, _CONSTANT_SHARE * counts.get(location, 1)
            )

        return all(
            any(is_frequent(block, location) for location in self._places(leaf))
            or self.everywhere(leaf, block, counts)
            for block in leaf.blocks
        )

    def _places(self, leaf: Node) -> list[int]:
        return [
            locations[leaf]
            for locations in (self._paths, self._spots)
            if leaf in locations
        ]


def _layout_signature(node: Node) -> list:
    """Return the labels of the page's wrapper elements and, outside an article, its distinct top-level sections."""
    wrappers = []
    while (
        len(node.children) == 1
        and not node.is_article
        and node.children[0].tag not in PROSE_TAGS
    ):
        node = node.children[0]
        wrappers.append(node.label)
    sections = (
        "prose" if child.tag in PROSE_TAGS else (child.label, bool(child.blocks))
        for child in node.children
    )
    return wrappers if node.is_article else [*wrappers, *dict.fromkeys(sections)]


def _hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)
