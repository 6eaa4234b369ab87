"""Extract articles from a site's pages by aligning their DOM trees and removing boilerplate shared across pages.

Trees are aligned by simple tree matching: see Yang, "Identifying syntactic differences between two programs",
1991, and Zhai and Liu, "Web data extraction based on partial tree alignment", 2005.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from tickloom.llm.dom import HEADINGS, MAX_LINK_SHARE, Node, compute_subtree_stats
from tickloom.llm.outlines import (
    HOST,
    LAYOUT,
    PROSE_TAGS,
    Outline,
    block_texts,
    pack_outline,
)
from tickloom.llm.tree_matching import nodes_bottom_up, match_trees

_BODY_TO_TITLE_RATIO = 5
# A condition flag that no page satisfies, so the block is always dropped.
_NEVER = 4


class Slot:
    """A node of the wrapper tree. ``varying`` is its character count, down-weighted for text that pages share."""

    def __init__(self, label: str):
        self.label = label
        self.children: list[Slot] = []
        self.pages = self.chars = self.link_chars = 0
        self.varying = self.variety = 0.0

    def weigh(self) -> None:
        """Set ``variety``: the amount of non-link text in this subtree that differs between pages."""
        own_variety = self.varying * (1 - self.link_chars / max(self.chars, 1))
        self.variety = own_variety + sum(child.variety for child in self.children)


class PageClassification(NamedTuple):
    """The result of classifying a page's blocks with a wrapper.

    Pages that share most of their prose are versions of one article, not different articles in one template. This
    holds for a scope (host or layout) if its pages' agreement scores sum to more than 0. ``conditions`` has one
    bitmask per block: the scopes for which this must hold for the block to count as content.
    """

    conditions: list[int]
    host_agreement: int
    layout_agreement: int


class Wrapper:
    """The union of several pages' trees, in which each page node maps to a slot. The pages must be distinct.

    ``key_counts`` holds the counts of the keys from ``Outline.ballots`` over all distinct pages of the host.
    """

    def __init__(self, pages: Sequence[Outline], key_counts: Mapping[int, int]):
        self._root, self._votes = Slot("body"), key_counts
        self._slots: dict[Node, Slot] = {}
        self._constant = {
            leaf
            for page in pages
            for leaf in page.leaves()
            if page.is_constant(leaf, key_counts)
        }
        for page in pages:
            self._absorb(page.root)
            for leaf in page.leaves():
                slot = self._slots[leaf]
                for block in leaf.blocks:
                    slot.chars += block.chars
                    slot.link_chars += block.link_chars
                    slot.varying += (
                        block.chars / page.pages_with(leaf, block, key_counts) ** 3
                    )
        for slot in nodes_bottom_up(self._root):
            slot.weigh()

    def judge(self, page: Outline) -> PageClassification:
        """Classify a page's blocks. Blocks in the varying slots of its article are content."""
        article_leaves = set(self._article_leaves(page.root))
        conditions = []
        agreements = {HOST: 0, LAYOUT: 0}
        for leaf in page.leaves():
            for block in leaf.blocks:
                shared_scopes = page.everywhere(leaf, block, self._votes)
                conditions.append(
                    self._condition(leaf, shared_scopes)
                    if leaf in article_leaves
                    else _NEVER
                )
                if leaf in article_leaves and leaf.label in PROSE_TAGS:
                    for scope in agreements:
                        agreements[scope] += (
                            block.chars if shared_scopes & scope else -block.chars
                        )
        return PageClassification(conditions, *agreements.values())

    def _condition(self, leaf: Node, shared_scopes: int) -> int:
        slot = self._slots[leaf]
        if leaf.tag not in HEADINGS and slot.link_chars > MAX_LINK_SHARE * slot.chars:
            return _NEVER
        if leaf.label in PROSE_TAGS:
            return shared_scopes
        if leaf.tag in ("td", "th") or not (shared_scopes or leaf in self._constant):
            return 0
        return (shared_scopes or HOST) if leaf.tag in PROSE_TAGS else _NEVER

    def _absorb(self, page: Node) -> None:
        """Map each page node to a slot. An unmatched node gets a new slot after its left sibling's."""
        self._slots.update(match_trees(self._root, page))
        for node in page.walk():
            slot, insert_index = self._slots[node], 0
            slot.pages += 1
            for child in node.children:
                if child not in self._slots:
                    self._slots[child] = Slot(child.label)
                    slot.children.insert(insert_index, self._slots[child])
                insert_index = slot.children.index(self._slots[child], insert_index) + 1

    def _variety(self, node: Node) -> float:
        """Return the slot's mean ``variety`` per page, so that rare layouts are not outweighed."""
        return self._slots[node].variety / self._slots[node].pages

    def _article_leaves(self, page: Node) -> list[Node]:
        parts = self._article_parts(
            next((node for node in page.walk() if node.is_main), page)
        )
        return [node for part in parts for node in part.walk() if node.blocks]

    def _article_parts(self, node: Node) -> list[Node]:
        """Descend towards the varying text and return the article's preceding headings and its container."""
        stats = compute_subtree_stats(node)
        titled = self._titled_boxes(node)
        titles = []
        while not node.is_article and (
            containers := [
                child for child in node.children if child.tag not in PROSE_TAGS
            ]
        ):
            best = max(
                containers,
                key=lambda child: (
                    stats[child].has_titled_article,
                    child in titled,
                    self._variety(child),
                ),
            )
            if not stats[best].has_titled_article:
                is_repeated = (
                    best.label not in ("div", "td", "tr")
                    and sum(child.label == best.label for child in containers) > 1
                )
                has_prose = any(
                    child.tag in PROSE_TAGS - HEADINGS and self._varies(child)
                    for child in node.children
                )
                is_dominant = best in titled or 2 * self._variety(best) >= sum(
                    map(self._variety, containers)
                )
                if (
                    (is_repeated and not best.is_article)
                    or has_prose
                    or not is_dominant
                ):
                    break
                titles += [
                    element
                    for sibling in node.children[: node.children.index(best)]
                    for element in sibling.walk()
                    if (
                        element.tag == "h1"
                        or (element is sibling and element.tag in HEADINGS)
                    )
                    and self._varies(element)
                ]
            node = best
        return [*titles, node]

    def _titled_boxes(self, root: Node) -> set[Node]:
        """Find containers with a page-specific ``h1`` and much more text, which distinguishes articles from comments."""
        titles: dict[Node, Node] = {}
        for node in nodes_bottom_up(root):
            if node.tag == "h1" and self._varies(node):
                titles[node] = node
            elif child_titles := [
                titles[child] for child in node.children if child in titles
            ]:
                titles[node] = child_titles[0]
        return {
            container
            for container, title in titles.items()
            if self._variety(container) > _BODY_TO_TITLE_RATIO * self._variety(title)
        }

    def _varies(self, node: Node) -> bool:
        return (
            bool(node.blocks) and self._variety(node) > 0 and node not in self._constant
        )


def extract_articles(pages: Sequence[Node]) -> list[str]:
    """Extract the article text from each page of a site that fits in memory.

    Duplicate pages count once; otherwise a repeated article would be mistaken for boilerplate.
    """
    packed_outlines = [pack_outline(page, site=0) for page in pages]
    outlines = {packed: Outline(packed) for packed in packed_outlines}
    key_counts = Counter(
        key for outline in outlines.values() for key in outline.ballots()
    )
    outlines_by_layout: dict[int, list[Outline]] = {}
    for outline in outlines.values():
        outlines_by_layout.setdefault(outline.layout, []).append(outline)
    wrappers = {
        layout: Wrapper(group, key_counts)
        for layout, group in outlines_by_layout.items()
    }
    classifications = {
        outline: wrappers[outline.layout].judge(outline)
        for outline in outlines.values()
    }
    host_flag = HOST * (
        sum(
            classification.host_agreement for classification in classifications.values()
        )
        > 0
    )
    agreement_masks = {
        layout: host_flag
        + LAYOUT
        * (sum(classifications[outline].layout_agreement for outline in group) > 0)
        for layout, group in outlines_by_layout.items()
    }

    def extract_text(page: Node, outline: Outline) -> str:
        blocks = zip(
            block_texts(page), classifications[outline].conditions, strict=True
        )
        return "\n".join(
            text
            for text, condition in blocks
            if not condition & ~agreement_masks[outline.layout]
        )

    return [
        extract_text(page, outlines[packed])
        for page, packed in zip(pages, packed_outlines)
    ]
