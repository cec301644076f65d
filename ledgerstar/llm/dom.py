"""Parse HTML into a simplified DOM tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

# In labelled pages, marks whether an element is main content ("yes" or "no"). Inherited from the nearest labelled ancestor.
LABEL_ATTRIBUTE = "data-main"

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PARAGRAPH_TAGS = (
    "p",
    "pre",
    "blockquote",
    "figure",
    "figcaption",
    "caption",
    "address",
    "details",
    "summary",
    "hgroup",
)
LIST_TAGS = ("ul", "ol", "li", "dl", "dt", "dd")
TABLE_TAGS = ("table", "thead", "tbody", "tfoot", "tr", "td", "th")
SECTION_TAGS = (
    "body",
    "div",
    "section",
    "center",
    "article",
    "main",
    "header",
    "footer",
    "nav",
    "menu",
    "aside",
    "dialog",
)
FORM_TAGS = ("form", "fieldset", "legend", "label", "button")
BLOCK_TAGS = (
    *HEADING_TAGS,
    *PARAGRAPH_TAGS,
    *LIST_TAGS,
    *TABLE_TAGS,
    *SECTION_TAGS,
    *FORM_TAGS,
)

_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Maps each start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# HTMLParser raises on numeric character references with thousands of digits and, in some versions, on unknown "<![".
_UNPARSEABLE_MARKUP_PATTERN = re.compile(r"&#\d{100,};?|<!\[(?!CDATA\[)[^<>]*>")


class Node(NamedTuple):
    """An element or text node. ``names`` holds the class, id and role of the element, or of one wrapping all the text."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    is_labelled_main: bool = False


class Page(NamedTuple):
    """A parsed page. ``nodes`` are in document order, starting with the body, so parents precede their children."""

    title: str
    nodes: list[Node]


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Character references are decoded and whitespace is collapsed.

    Scripts, styles, comments, form control values and hidden elements are skipped.
    """
    builder = _TreeBuilder()
    builder.feed(_UNPARSEABLE_MARKUP_PATTERN.sub("", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_run()
    return Page(" ".join("".join(builder.title).split()), builder.nodes)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title: list[str] = []
        self.nodes = [Node(-1, 0, "body")]
        # Stack of open elements as (tag, node index). The index is None for hidden or ignored elements.
        self._open: list[tuple[str, int | None]] = [("body", 0)]
        self._open_counts: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._link_depth = 0
        # Attributes of the inline element that wraps all buffered text, and its tag while it is still open.
        self._wrapper: dict[str, str | None] = {}
        self._wrapper_tag = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = tag in _BLOCK_TAG_SET
        attributes = dict(attrs)
        while is_block and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        parent_index = self._open[-1][1]
        if (
            parent_index is None
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            self._push(tag, None)
        elif is_block:
            self.end_run()
            self._push(tag, len(self.nodes))
            self._add(parent_index, tag, attributes)
        else:
            if tag == "a" and "href" in attributes:
                self._link_depth = len(self._open)
            if not self._run and not self._wrapper_tag:
                self._wrapper, self._wrapper_tag = attributes, tag

    def handle_endtag(self, tag: str) -> None:
        if tag == self._wrapper_tag:
            self._wrapper_tag = ""
        if self._open_counts[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        tag, node_index = self._open[-1]
        if node_index is None:
            if tag == "title" and not self._open_counts["svg"]:
                self.title.append(data)
        elif visible_chars := len(data.strip()):
            self._run.append(data)
            self._link_chars += visible_chars if self._link_depth else 0
            if not self._wrapper_tag:
                self._wrapper = {}
        elif self._run:
            self._run.append(data)

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            parent_index = next(
                node_index
                for _, node_index in reversed(self._open)
                if node_index is not None
            )
            self._add(
                parent_index,
                TEXT,
                self._wrapper,
                text,
                min(self._link_chars, len(text)),
            )
        self._run, self._link_chars, self._wrapper, self._wrapper_tag = [], 0, {}, ""

    def _add(
        self,
        parent_index: int,
        tag: str,
        attributes: dict[str, str | None],
        text: str = "",
        link_chars: int = 0,
    ) -> None:
        parent_node = self.nodes[parent_index]
        label = attributes.get(LABEL_ATTRIBUTE)
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        is_main = label == "yes" if label else parent_node.is_labelled_main
        self.nodes.append(
            Node(
                parent_index,
                parent_node.depth + 1,
                tag,
                names,
                text,
                link_chars,
                is_main,
            )
        )

    def _push(self, tag: str, node_index: int | None) -> None:
        self._open.append((tag, node_index))
        self._open_counts[tag] += 1

    def _close(self) -> str:
        tag, node_index = self._open[-1]
        if node_index is not None:
            self.end_run()
        self._open.pop()
        self._open_counts[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag
