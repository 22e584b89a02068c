"""Parse HTML into a tree of block elements with text blocks as leaves, and extract per-node features."""

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from itertools import islice
from typing import NamedTuple

import numpy as np

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p blockquote pre".split())
_LIST_AND_TABLE_TAGS = frozenset(
    "ul ol dl li dt dd table caption thead tbody tfoot tr td th".split()
)
_BOILERPLATE_TAGS = frozenset("nav footer aside form fieldset menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "address article center details div figcaption figure header main section summary".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | _LIST_AND_TABLE_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class names, ids and roles that identify boilerplate, headers and main content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:main|site|sub|top)?(?:ad|adsense|advert\w*|alert|aside|banner|breadcrumb|comment|complementary|consent"
    r"|contentinfo|cookie\w*|copyright|dialog|discussion|disqus|foot|footer|gdpr|legal|login|masthead|menu|modal|nav"
    r"|navigation|newsletter|notice|pager|pagination|popup|promo\w*|recommended|related|replies|reply|response"
    r"|search|share|sharing|side|signup|social|sponsor\w*|subscribe|tags|toolbar|topbar|trending|widget)"
    r"s?(?:area|bar|box|form|links|list|slot)?\b"
)
# Modifier classes that do not indicate an element's role, such as "has-sidebar" or "category-advertising".
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_HEADER_NAME_PATTERN = re.compile(r"\b(?:head|header)\b")
_CONTENT_NAME_PATTERN = re.compile(
    r"\b(?:article|body|content|entry|main|post|story|text)\b"
)
# Keywords typical of legal notices, ads and comment threads.
_NOTICE_PATTERN = re.compile(
    r"©|advertis|cookie|copyright|log in|newsletter|privacy|reply|sign in|sponsored|subscribe|wrote:"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_SPLIT_PATTERN = re.compile(r"[_0-9]|(?<=[a-z])(?=[A-Z])")
# Text shorter than this is more likely a notice or tagline than an article.
_SHORT_TEXT_CHARS = 300


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``text`` is set. ``has_`` flags cover the subtree, ``holds_`` nearby content."""

    parent: int
    depth: int
    tag: str = ""
    names: str = ""
    text: str = ""
    chars: int = 0
    unlinked: int = 0
    near_prose: int = 0
    has_title: bool = False
    has_main: bool = False
    has_chrome: bool = False
    holds_field: bool = False
    holds_notice: bool = False
    in_chrome: bool = False

    @property
    def is_marked_as_chrome(self) -> bool:
        return self.tag in _BOILERPLATE_TAGS or bool(
            self.names and _BOILERPLATE_NAME_PATTERN.search(self.names)
        )

    def wraps_story(self, root: "Node") -> bool:
        """Return whether this node wraps the main content despite any boilerplate markup, e.g. a page-wide form."""
        is_large = self.unlinked > max(root.unlinked / 3, _SHORT_TEXT_CHARS / 2)
        return self.has_main or (
            is_large and (self.has_title or (self.tag == "form" and self.has_chrome))
        )


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unseen: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    """Parser that tolerates unbalanced tags. Inline elements create no nodes, and a line break ends a text block."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 0)]
        self._open = [_OpenElement("", 0, False, False)]
        self._counts = Counter()
        self._parts, self._linked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in ("input", "textarea", "button"):
            self.nodes[self._open[-1].node].holds_field = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and (
            open_tag := self.nodes[self._open[-1].node].tag
        ) in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self.handle_endtag(open_tag)
        attributes = {name: value or "" for name, value in attrs}
        names = _MODIFIER_NAME_PATTERN.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        names = _NAME_SPLIT_PATTERN.sub(" ", names).lower()
        _, node_id, is_hidden, is_link = self._open[-1]
        is_hidden = (
            is_hidden
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag in _BLOCK_TAGS and not is_hidden:
            self._end_block()
            node_id = self._add(node_id, tag=tag, names=names.strip())
        elif tag in ("a", "label") or _BOILERPLATE_NAME_PATTERN.search(names):
            is_link = True
        self._open.append(_OpenElement(tag, node_id, is_hidden, is_link))
        self._counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._counts[tag]
        while open_count and self._counts[tag] == open_count:
            if self._open[-1].node != self._open[-2].node:
                self._end_block()
            self._counts[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) * self._open[-1].linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises an error on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._add(
                self._open[-1].node,
                text=text,
                chars=len(text),
                unlinked=max(0, len(text) - self._linked_chars),
            )
        self._parts, self._linked_chars = [], 0

    def _add(self, parent_id: int, **fields: str | int) -> int:
        self.nodes.append(Node(parent_id, self.nodes[parent_id].depth + 1, **fields))
        return len(self.nodes) - 1


class Page:
    """A parsed page with its ``nodes`` in document order. The first node is the root, which is its own parent."""

    def __init__(self, html: str):
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
        self.nodes = nodes = builder.nodes
        for node in reversed(nodes[1:]):
            parent = nodes[node.parent]
            parent.chars += node.chars
            parent.unlinked += node.unlinked
            parent.has_title |= node.has_title or (
                node.tag == "h1" and node.unlinked > 0
            )
            node.has_main |= node.tag == "main" or (
                node.tag == "article" and node.has_title
            )
            parent.has_main |= node.has_main and parent.tag != "aside"
            parent.has_chrome |= node.has_chrome or (
                node.tag != "fieldset" and node.is_marked_as_chrome
            )
        for node in nodes[1:]:
            parent = nodes[node.parent]
            node.in_chrome = parent.in_chrome or (
                node.is_marked_as_chrome and not node.wraps_story(nodes[0])
            )
            if node.text and not node.in_chrome:
                # Attribute a paragraph's text to the element that contains the paragraph.
                container = (
                    nodes[parent.parent]
                    if parent.chars == node.chars and parent.tag != "td"
                    else parent
                )
                container.near_prose += node.unlinked
                node.holds_notice = node.chars < _SHORT_TEXT_CHARS and bool(
                    _NOTICE_PATTERN.search(node.text.lower())
                )
                container.holds_notice |= (
                    node.holds_notice
                    and container.chars < 2 * _SHORT_TEXT_CHARS
                    and not container.has_title
                )

    def marked_blocks(self) -> list[str]:
        """Return the non-boilerplate text blocks inside ``<article>``, falling back to ``<main>``."""
        content_mask = self._below(self._tagged("article") or self._tagged("main"))
        return [
            node.text
            for node, is_content in zip(self.nodes, content_mask)
            if is_content and node.text and not node.in_chrome
        ]

    def features(self) -> np.ndarray:
        """Return one feature row per node: its markup, text statistics and position relative to key page regions."""
        nodes = self.nodes
        article_ids = self._tagged("article")
        densest_id = max(
            range(len(nodes)),
            key=lambda i: (not nodes[i].holds_notice, nodes[i].near_prose),
        )
        title_ids = self._title(densest_id)
        container_ids, next_sibling_ids = (
            self._around_title(*title_ids) if title_ids else ([], [])
        )
        regions = (
            [node_id for node_id in article_ids if nodes[node_id].has_title],
            [node_id for node_id in article_ids if not nodes[node_id].has_title],
            self._tagged("main"),
            self._free(
                lambda node: node.names and _CONTENT_NAME_PATTERN.search(node.names)
            ),
            self._free(
                lambda node: node.tag == "header"
                or (node.names and _HEADER_NAME_PATTERN.search(node.names))
            ),
            self._free(
                lambda node: (node.holds_field and not node.has_title)
                or node.holds_notice
            ),
            [densest_id] if densest_id else [],
            title_ids,
            container_ids,
            next_sibling_ids,
        )
        columns = [np.arange(len(nodes)) < min(title_ids, default=0)]
        for node_ids in regions:
            in_region = self._below(node_ids)
            is_ancestor = self._above(node_ids)
            columns += [
                in_region,
                is_ancestor,
                ~(in_region | is_ancestor) & bool(node_ids),
            ]
        node_features = np.array(
            [_node_features(node, nodes[node.parent], nodes[0]) for node in nodes],
            np.float32,
        )
        # Zero out boilerplate, so comments and sidebars get no credit for length or proximity to the article.
        content_mask = np.array([[not node.in_chrome] for node in nodes])
        return np.hstack(
            [
                np.hstack([node_features, np.array(columns).T]) * content_mask,
                ~content_mask,
            ]
        )

    def _title(self, densest_id: int) -> list[int]:
        """Return the most likely headline, if any. With two ``h1`` elements, the first is usually the site name."""
        h1_ids = self._tagged("h1")
        content_h1_ids = [
            node_id
            for node_id in h1_ids
            if densest_id and self.nodes[node_id].parent == densest_id
        ]
        return content_h1_ids[:1] or h1_ids[:2][-1:] or self._tagged("h2")[:1]

    def _around_title(self, node_id: int) -> tuple[list[int], list[int]]:
        """Return the title's nearest non-root ancestor with more text, and that ancestor's next content child."""
        nodes = self.nodes
        while (container_id := nodes[node_id].parent) and nodes[
            container_id
        ].unlinked == nodes[node_id].unlinked:
            node_id = container_id
        sibling_ids = (
            i
            for i in range(node_id + 1, len(nodes))
            if nodes[i].parent == container_id and not nodes[i].in_chrome
        )
        return [container_id] if container_id else [], list(islice(sibling_ids, 1))

    def _tagged(self, tag: str) -> list[int]:
        return self._free(lambda node: node.tag == tag)

    def _free(self, predicate: Callable[[Node], object]) -> list[int]:
        """Return the ids of non-boilerplate elements that have non-link text and match ``predicate``."""
        return [node_id for node_id, node in self._free_elements if predicate(node)]

    @cached_property
    def _free_elements(self) -> list[tuple[int, Node]]:
        return [
            (i, node)
            for i, node in enumerate(self.nodes)
            if node.tag and node.unlinked and not node.in_chrome
        ]

    def _below(self, node_ids: list[int]) -> np.ndarray:
        """Return a boolean mask of ``node_ids`` and their descendants."""
        mask = [False] * len(self.nodes)
        selected_ids = set(node_ids)
        for node_id in range(min(node_ids, default=len(mask)), len(mask)):
            mask[node_id] = node_id in selected_ids or mask[self.nodes[node_id].parent]
        return np.array(mask)

    def _above(self, node_ids: list[int]) -> np.ndarray:
        """Return a boolean mask of the ancestors of ``node_ids``."""
        mask = np.zeros(len(self.nodes), bool)
        for node_id in node_ids:
            while not mask[node_id := self.nodes[node_id].parent]:
                mask[node_id] = True
        return mask


def _node_features(node: Node, parent: Node, root: Node) -> tuple[float, ...]:
    tag = node.tag or parent.tag
    link_density = 1 - node.unlinked / node.chars if node.chars else 0
    return (
        1,
        node is root,
        bool(node.text),
        node.chars == 0,
        tag in _HEADING_TAGS,
        tag in _PROSE_TAGS,
        tag in _LIST_AND_TABLE_TAGS,
        tag in _CONTAINER_TAGS,
        min(math.log1p(node.chars) / 6, 1),
        node.unlinked / max(root.unlinked, 1),
        node.chars == parent.chars,
        link_density,
        link_density > 0.6,
        node.text.endswith((".", "!", "?", "。")),
        node.holds_notice,
        tag == "h3",
        link_density > 0.1,
        parent is root,
    )
