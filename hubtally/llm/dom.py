"""Parse an HTML page into leaf blocks: runs of visible text uninterrupted by block-level tags.

The parser tolerates arbitrarily malformed markup. Time and memory are linear in the length of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)

# Open elements that each start tag implicitly closes, innermost first. Any block-level tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?![^\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1(?![^\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
    | <[!?/][^>]*>?
    | ([^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """A block-level element and the range of blocks it contains. `names` holds its class, id, role and itemprop."""

    __slots__ = ("tag", "names", "parent", "first_block", "end_block")

    def __init__(
        self, tag: str, names: str, parent: Element | None, first_block: int
    ) -> None:
        self.tag = tag
        self.names = names
        self.parent = parent
        self.first_block = self.end_block = first_block


class Block(NamedTuple):
    """A text block with HTML entities decoded and whitespace collapsed. `link_share` is its link density."""

    text: str
    words: int
    link_share: float
    element: Element


class Page:
    """A parsed page. `elements` begins with a root, and parents come before their children."""

    def __init__(self, markup: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0)]
        self._element = self.elements[0]
        self._open: list[tuple[str, bool, bool]] = []
        self._depths: Counter[str] = Counter()
        self._hiding = self._link_length = 0
        self._pieces: list[str] = []

        for token in _TOKEN.finditer(
            _OVERLONG_REFERENCE.sub("�", markup.removeprefix("﻿"))
        ):
            raw_tag, raw_text, closing_slash, tag, raw_attributes, text = token.groups()
            if text:
                self._add_text(html.unescape(text))
            elif closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(html.unescape(raw_text).split())
        self._end_block()
        while self._open:
            self._pop()
        self._element.end_block = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if not self._hiding:
            self._pieces.append(text)
            self._link_length += len(text.strip()) if self._depths["a"] else 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_block = tag in BLOCK_TAGS and not (
            self._hiding and any(self._depths[name] for name in NON_TEXT_TAGS)
        )
        if is_block:
            self._end_block()
            for end_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._element.tag == end_tag:
                    self._close(end_tag)
        elif tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or tag in NON_TEXT_TAGS and raw_attributes.endswith("/"):
            return

        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        self._open.append((tag, is_block, is_hidden))
        self._depths[tag] += 1
        self._hiding += is_hidden
        if is_block:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            )
            self._element = Element(tag, names, self._element, len(self.blocks))
            self.elements.append(self._element)

    def _close(self, tag: str) -> None:
        if self._depths[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._add_text(" ")

    def _pop(self) -> str:
        tag, is_block, is_hidden = self._open.pop()
        self._depths[tag] -= 1
        self._hiding -= is_hidden
        if is_block:
            self._end_block()
            self._element.end_block = len(self.blocks)
            self._element = self._element.parent
        return tag

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.blocks.append(
                Block(
                    text,
                    len(words),
                    min(1.0, self._link_length / len(text)),
                    self._element,
                )
            )
        self._pieces, self._link_length = [], 0
