"""Parse a page's HTML into a tree of layout nodes and their text blocks.

Paragraphs, headings and list items without attributes are content rather than layout, so their
text belongs to the enclosing node. Parsing is a single pass that accepts any input.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_CONTAINERS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)
_TEXT_BLOCKS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li "
    "ol p pre summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright foot footer form header login masthead menu nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe topbar".split()
)

_IGNORED_TAGS = "script|style|title|noscript|template|textarea|select|button|iframe|svg"
_TAG_REST = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_IGNORED_TAGS})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_TAG_REST})(?:>|\Z)|[!?][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SERIAL_NUMBER = re.compile(r"\d{3,}|(?<=[-_])\d+")
_WORD = re.compile("[a-z]+")
# Python refuses to parse integers with thousands of digits. Eight significant digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """A layout element. ``label`` identifies it among its siblings, and ``style`` lists its children's labels."""

    parent: int
    label: str
    is_article: bool = False
    in_article: bool = False
    is_furniture: bool = False
    named_as_furniture: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)


class Page:
    """A parsed page: ``nodes`` lists parents before children, ``blocks`` holds (node index, text) in document order."""

    def __init__(self, source: str | None) -> None:
        self.nodes = [Node(-1, "")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._fragments: list[str] = []
        self._in_link = False
        leading_text, *parts = _MARKUP.split((source or "").removeprefix("\ufeff"))
        self._text(leading_text)
        for closing_slash, tag, raw_attrs, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if tag:
                self._tag(tag.lower(), bool(closing_slash), raw_attrs)
            if text:
                self._text(text)
        self._end_block()

    def path_up(self, node_index: int) -> list[int]:
        """Return the indices of a node and its ancestors, ending with the root."""
        path = [node_index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _text(self, text: str) -> None:
        self._fragments.append(
            html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if self._in_link:
            self.nodes[self._open[-1][1]].link_chars += len(
                " ".join(self._fragments[-1].split())
            )

    def _tag(self, tag: str, is_closing: bool, raw_attrs: str) -> None:
        if tag in _TEXT_BLOCKS or tag in _CONTAINERS:
            self._end_block()
            if is_closing:
                self._close(tag)
            else:
                self._start(tag, raw_attrs)
        elif tag == "a":
            self._in_link = not is_closing and "href" in raw_attrs.lower()
        elif tag == "br":
            self._fragments.append(" ")

    def _end_block(self) -> None:
        if self._fragments:
            text, self._fragments = " ".join("".join(self._fragments).split()), []
            if text:
                self.blocks.append((self._open[-1][1], text))
                self.nodes[self._open[-1][1]].chars += len(text)

    def _close(self, tag: str) -> None:
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            self._open_tags[self._open.pop()[0]] -= 1
        self._in_link = False

    def _start(self, tag: str, raw_attrs: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(self._open[-1][0])
        node_index = self._open[-1][1]
        parent = self.nodes[node_index]
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        identifiers = (
            " ".join(attrs[key] for key in ("class", "id", "role") if key in attrs)
            if attrs
            else ""
        )
        label = f"{tag} {_SERIAL_NUMBER.sub('', identifiers)}" if identifiers else tag
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        if (
            tag in _CONTAINERS
            or identifiers
            or is_hidden
            or (tag in ("td", "ul") and not parent.in_article)
        ):
            self._siblings[node_index, label] += 1
            # A header inside an article holds the article's title, so it is not boilerplate.
            exempt = {"header"} if parent.in_article else set()
            is_article = tag in ("article", "main") or attrs.get("role") == "main"
            self.nodes.append(
                Node(
                    node_index,
                    f"{label} {self._siblings[node_index, label]}",
                    is_article=is_article,
                    in_article=is_article or parent.in_article,
                    is_furniture=is_hidden or tag in _BOILERPLATE_TAGS - exempt,
                    named_as_furniture=not (_BOILERPLATE_KEYWORDS - exempt).isdisjoint(
                        _WORD.findall(label)
                    ),
                )
            )
            node_index = len(self.nodes) - 1
        self.nodes[node_index].has_title |= tag in ("h1", "main")
        if tag != "hr":
            self._open.append((tag, node_index))
            self._open_tags[tag] += 1
