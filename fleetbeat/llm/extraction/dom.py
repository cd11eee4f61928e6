"""Parse HTML pages into trees of block-level elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from html import unescape

import numpy as np


class NodeKind(IntEnum):
    TEXT = 0
    PARAGRAPH = 1
    HEADLINE = 2
    HEADING = 3
    LIST = 4
    TABLE = 5
    CONTAINER = 6
    HEADER = 7


class SemanticHint(IntEnum):
    """A content or boilerplate hint from an element's tag or attributes. May be unreliable."""

    NONE = 0
    CONTENT = 1
    FURNITURE = 2


_BLOCK_TAGS = {
    (
        NodeKind.PARAGRAPH,
        SemanticHint.NONE,
    ): "p pre blockquote figcaption caption address",
    (NodeKind.HEADLINE, SemanticHint.NONE): "h1",
    (NodeKind.HEADING, SemanticHint.NONE): "h2 h3 h4 h5 h6 summary",
    (NodeKind.LIST, SemanticHint.NONE): "ul ol li dl dt dd",
    (NodeKind.TABLE, SemanticHint.NONE): "table thead tbody tfoot tr td th",
    (NodeKind.CONTAINER, SemanticHint.NONE): "div section center figure details hgroup",
    (NodeKind.HEADER, SemanticHint.NONE): "header",
    (NodeKind.CONTAINER, SemanticHint.CONTENT): "article main",
    (
        NodeKind.CONTAINER,
        SemanticHint.FURNITURE,
    ): "nav aside footer form fieldset menu dialog button select",
}
_TRAITS_BY_TAG = {
    tag: traits for traits, tags in _BLOCK_TAGS.items() for tag in tags.split()
}

# Each start tag implicitly closes the listed tags while one is the innermost open element.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Words in class, id and role attributes that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    recommended related replies reply search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    """.split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Every alternative can terminate at end of input, so malformed markup causes no backtracking.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 256


class Forest:
    """DOM nodes of multiple pages, stored in document order with parents before their children."""

    def __init__(self, pages: Iterable[str]):
        builder = _ForestBuilder()
        self.bounds = np.array([0, *map(builder.add_page, pages)])
        self.texts = builder.texts
        columns = np.array(builder.nodes, np.int64).reshape(-1, 5).T.copy()
        self.parent, depth, self.kind, self.mark, self.link_chars = columns
        order = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            order, np.flatnonzero(np.diff(depth[order])) + 1
        )

    def __len__(self) -> int:
        return len(self.parent)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent + 1, values, len(self) + 1)[1:]

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Propagate values down the tree, filling zeros from the nearest non-zero ancestor."""
        result = values.copy()
        for level in self.levels:
            result[level] = np.where(
                values[level], values[level], result[self.parent[level]]
            )
        return result

    def page_texts(self, node_mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by `node_mask`, joined by newlines."""
        blocks = np.flatnonzero(node_mask & (self.kind == NodeKind.TEXT))
        by_page = np.split(blocks, np.searchsorted(blocks, self.bounds))[1:-1]
        return [
            "\n".join(self.texts[node] for node in nodes.tolist()) for nodes in by_page
        ]


class _ForestBuilder:
    """Builds (parent, depth, kind, hint, link_chars) nodes, storing each node's text in `texts`."""

    def __init__(self):
        self.nodes: list[tuple[int, int, int, int, int]] = []
        self.texts: list[str] = []
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = self._link_depth = 0

    def add_page(self, html: str) -> int:
        """Append a page's nodes and return the total node count."""
        self._start("", NodeKind.CONTAINER, SemanticHint.NONE)
        parts = _MARKUP.split(html)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
        self._add_text(parts[-1])
        self._end_block()
        self._close("")
        return len(self.nodes)

    def _add_text(self, text: str) -> None:
        self._pending.append(unescape(text))
        if self._link_depth:
            self._link_chars += len(self._pending[-1])

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._link_depth = 0 if is_closing else len(self._open)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _TRAITS_BY_TAG:
            self._end_block()
            if not is_closing:
                while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    self._close(self._open[-1][0])
                kind, hint = _TRAITS_BY_TAG[tag]
                self._start(
                    tag,
                    kind,
                    (
                        max(hint, _hint_from_attributes(attributes))
                        if attributes
                        else hint
                    ),
                )
            elif self._open_tags[tag]:
                self._close(tag)

    def _start(self, tag: str, kind: NodeKind, hint: SemanticHint) -> None:
        self._add_node(kind, hint, "", 0)
        self._open.append((tag, len(self.nodes) - 1))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._add_node(
                    NodeKind.TEXT,
                    SemanticHint.NONE,
                    text,
                    min(self._link_chars, len(text)),
                )
            self._pending, self._link_chars = [], 0

    def _add_node(
        self, kind: NodeKind, hint: SemanticHint, text: str, link_chars: int
    ) -> None:
        depth = min(len(self._open), MAX_DEPTH)
        parent = self._open[depth - 1][1] if depth else -1
        self.nodes.append((parent, depth, kind, hint, link_chars))
        self.texts.append(text)


def _hint_from_attributes(attributes: str) -> SemanticHint:
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    if is_hidden or words & _BOILERPLATE_WORDS:
        return SemanticHint.FURNITURE
    return SemanticHint.CONTENT if words & _CONTENT_WORDS else SemanticHint.NONE
