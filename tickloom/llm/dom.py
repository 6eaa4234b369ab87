"""Leniently parse HTML into a tree of text blocks, dropping elements that the markup identifies as boilerplate."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import islice
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Standard HTML elements, grouped by parsing behavior.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _BLOCK_TAGS)),
}

# Tags, ARIA roles and class/id keywords that identify menus, notices, ads and comments.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element's features or topic, not its role.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

MAX_LINK_SHARE = 2 / 3
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block(NamedTuple):
    text: str
    link_chars: int

    @property
    def chars(self) -> int:
        return len(self.text)

    @property
    def is_mostly_links(self) -> bool:
        return self.link_chars > MAX_LINK_SHARE * len(self.text)


class Node:
    """A block-level element. In a finalized tree, it holds either text ``blocks`` or ``children``."""

    def __init__(self, tag: str, attributes: dict[str, str | None] | None = None):
        self.tag = self.label = tag
        self.blocks: list[Block] = []
        self.children: list[Node] = []
        self.is_article = tag == "article"
        self.is_main = tag == "main"
        self.is_header = tag == "header"
        self.is_furniture = tag in _BOILERPLATE_TAGS
        if attributes:
            self._read(attributes)

    def _read(self, attributes: dict[str, str | None]) -> None:
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
        structural_names = (
            name for name in names if not name.startswith(_DESCRIPTIVE_PREFIXES)
        )
        words = {
            word.lower()
            for name in structural_names
            for word in _NAME_WORD.findall(name)
        }
        if names:
            # Strip digits: they are usually post ids and would prevent template elements from matching across pages.
            self.label = f"{self.tag}.{'-'.join(_NAME_WORD.findall(names[0]))}"
        self.is_main |= attributes.get("role") == "main"
        self.is_header |= "header" in words
        self.is_furniture |= attributes.get("role") in _BOILERPLATE_ROLES or bool(
            words & _BOILERPLATE_WORDS
        )

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            stack += reversed(node.children)
            yield node


def parse(html: str) -> Node:
    """Parse HTML into a tree, merging runs of similar text-only siblings (e.g. paragraphs) into multi-block nodes."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHAR_REF.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\ufeff")
        )
    )
    builder.close()
    _finish(builder.root)
    return builder.root


class _OpenElement(NamedTuple):
    tag: str
    holder: Node
    is_muted: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body")
        self._stack = [_OpenElement("body", self.root, False, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _SKIPPED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(
            HEADINGS if tag in HEADINGS else {tag},
            () if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS else _BLOCK_TAGS,
        )

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_muted:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].is_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The standard library parser may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing. Drop an unterminated tag or comment, as browsers do, to avoid quadratic-time reparsing."""
        if not re.match("<[A-Za-z!?/]", self.rawdata):
            super().close()
        self._end_block()

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        node = Node(tag, attributes)
        style = (attributes.get("style") or "").replace(" ", "").lower()
        skip_text = (
            tag in _SKIPPED_TAGS or "hidden" in attributes or "display:none" in style
        )
        if tag in _BLOCK_TAGS:
            parent.holder.children.append(node)
        else:
            # Exempt code listings, since syntax highlighters also use the "comment" class.
            skip_text |= node.is_furniture and not (
                self._depths["pre"] or self._depths["code"]
            )
            node = parent.holder
        is_link = tag == "a" and "href" in attributes
        self._stack.append(
            _OpenElement(
                tag, node, parent.is_muted or skip_text, parent.is_link or is_link
            )
        )
        self._depths[tag].append(len(self._stack) - 1)

    def _close(
        self,
        tags: set[str] | frozenset[str],
        boundary_tags: frozenset[str] | set[str] | tuple,
    ) -> None:
        """Close the innermost open element in ``tags`` and its open descendants, unless a boundary tag intervenes."""
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._stack) - 1 or depth >= self._innermost(boundary_tags)
        ):
            while len(self._stack) > depth:
                self._depths[self._stack.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0. Cost is independent of nesting depth."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            leaf = Node("text")
            leaf.blocks.append(Block(text, min(self._link_chars, len(text))))
            self._stack[-1].holder.children.append(leaf)
        self._pieces, self._link_chars = [], 0


class SubtreeStats(NamedTuple):
    """Aggregate statistics for a node and its descendants. ``chars`` excludes link text."""

    chars: int
    has_title: bool
    has_article: bool
    has_main: bool
    has_titled_article: bool


def compute_subtree_stats(root: Node) -> dict[Node, SubtreeStats]:
    stats: dict[Node, SubtreeStats] = {}
    for node in reversed(list(root.walk())):
        chars = sum(block.chars - block.link_chars for block in node.blocks)
        has_title = node.tag == "h1"
        has_article = node.is_article
        has_main = node.is_main
        has_titled_article = False
        for child_stats in map(stats.get, node.children):
            chars += child_stats.chars
            has_title |= child_stats.has_title
            has_article |= child_stats.has_article
            has_main |= child_stats.has_main
            has_titled_article |= child_stats.has_titled_article
        stats[node] = SubtreeStats(
            chars,
            has_title,
            has_article,
            has_main,
            has_titled_article or (has_title and node.is_article),
        )
    return stats


def _finish(root: Node) -> None:
    _drop_boilerplate(root)
    for node in reversed(list(root.walk())):
        children, node.children = node.children, []
        for child in children:
            if node.children and _continues_run(node.children[-1], child):
                node.children[-1].blocks += child.blocks
            elif child.blocks or child.children:
                node.children.append(child)
        if len(node.children) == 1 and node.children[0].tag == "text":
            node.blocks = node.children.pop().blocks


def _drop_boilerplate(root: Node) -> None:
    stats = compute_subtree_stats(root)
    stack = [(root, False)]
    while stack:
        node, in_article = stack.pop()
        children, node.children = node.children, []
        for child in children:
            if child.is_furniture and not _is_page_wrapper(
                child, stats[child], stats[root].chars
            ):
                if not (in_article and child.is_header):
                    continue
                # Keep only the title from an article's own header.
                if child.tag not in HEADINGS:
                    child.children = list(
                        islice(
                            (
                                descendant
                                for descendant in child.walk()
                                if descendant.tag in HEADINGS
                            ),
                            1,
                        )
                    )
            node.children.append(child)
            stack.append((child, in_article or child.is_article or child.is_main))


def _continues_run(run: Node, sibling: Node) -> bool:
    """Return whether ``sibling`` can merge into ``run``. Link-heavy divs and cells are menus, kept apart from text."""
    if not (run.blocks and sibling.blocks and run.label == sibling.label):
        return False
    return (
        run.tag not in ("div", "td")
        or run.blocks[-1].is_mostly_links == sibling.blocks[0].is_mostly_links
    )


def _is_page_wrapper(node: Node, stats: SubtreeStats, page_chars: int) -> bool:
    """Return whether apparent boilerplate wraps the content, e.g. ``<div class="sidebar-layout">`` or a page-wide form."""
    if node.tag in _BOILERPLATE_TAGS - {"form"}:
        return False
    return stats.has_main or (
        stats.has_title and (stats.has_article or 2 * stats.chars > page_chars)
    )
