"""Parse a possibly malformed HTML page into text segments and their enclosing elements.

Only non-prose content is skipped: scripts, styles, markup, controls and hidden inline text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from loadswing.llm.html_traits import (
    BOILERPLATE_TAGS,
    UNLIKELY,
    ElementTraits,
    get_element_traits,
)

# HTML tags grouped by their effect on a page's text structure.
CONTAINER_TAGS = frozenset("article main section div td center form header".split())
LIST_TAGS = frozenset(("ul", "ol"))
_BLOCK_TAGS = CONTAINER_TAGS | LIST_TAGS | BOILERPLATE_TAGS
_BLOCK_TAGS |= frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr legend li p pre summary table tbody tfoot th thead tr".split()
)
HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Maps an open tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_STRUCTURAL_TAGS = CONTAINER_TAGS | LIST_TAGS | BOILERPLATE_TAGS

_TOKEN_PATTERN = re.compile(
    r"""
    (?:
        <!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?![^\s/>])
        (?:(?:[^>]*["'\s])?/>|.*?(?:</\1(?![^\s/>])[^>]*>?|\Z))
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?
    )?
    ([^<]*(?:<(?![a-z!?/])[^<]*)*)
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# These exceed any valid code point, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """A container or other named element, spanning the text segments in `[first, end)`."""

    tag: str
    traits: ElementTraits
    parent: int
    first: int
    end: int = 0
    links: int = 0
    has_end_tag: bool = False


class TextSegment(NamedTuple):
    """The text of one block, or part of it if the block contains likely inline boilerplate.

    `linked` is the number of characters inside links. `rank` is the heading level, or 0 if none.
    """

    text: str
    block: int
    linked: int
    rank: int
    owner: int


def parse_html(html: str) -> tuple[list[Element], list[TextSegment]]:
    """Return elements and segments in document order. Element 0 is the body and its own parent."""
    parser = _Parser()
    for _, closing_slash, tag, attributes, text in _TOKEN_PATTERN.findall(
        html.lstrip("\ufeff")
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.write(text)
    return parser.finish()


class _OpenTag(NamedTuple):
    tag: str
    is_element: bool
    mutes: bool
    innermost_block: str


class _Parser:
    """Tracks open tags on a stack and implicitly closes them as a browser would."""

    def __init__(self) -> None:
        self.elements = [Element("body", ElementTraits("body"), 0, 0)]
        self.pieces = []
        self.stack = [_OpenTag("body", False, False, "body")]
        self.open_tags = Counter()
        self.current = self.block = self.linked = self.muted = 0
        self.written, self.known_traits = [], {}

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1].innermost_block, ()):
                self.close(self.stack[-1].innermost_block)
        # A trailing slash in an `a` tag is part of an unquoted URL, so the tag is not self-closing.
        if tag in _NON_NESTING_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        # A footer inside a blockquote or figure is a source attribution, not boilerplate.
        is_attribution = tag == "footer" and (
            self.open_tags["blockquote"] or self.open_tags["figure"]
        )
        cache_key = (
            "p" if is_attribution else tag,
            attributes,
            self.stack[-1].innermost_block == "h1",
        )
        if (traits := self.known_traits.get(cache_key)) is None:
            traits = self.known_traits[cache_key] = get_element_traits(*cache_key)
        if traits.is_bookmark:
            return
        if is_block:
            is_element = tag in _STRUCTURAL_TAGS or traits.is_named or traits.is_hidden
            suppresses_text = False
        else:
            suppresses_text = tag in _CONTROL_TAGS or traits.is_hidden
            # In code blocks, classes such as `comment` are only for syntax highlighting.
            is_code = self.open_tags["pre"] or self.open_tags["code"]
            is_element = traits.trust == UNLIKELY and not (suppresses_text or is_code)
        if is_element:
            self._end_piece()
            self.elements.append(Element(tag, traits, self.current, len(self.pieces)))
            self.current = len(self.elements) - 1
        self.muted += suppresses_text
        self.elements[self.current].links += tag == "a"
        self.open_tags[tag] += 1
        innermost_block = tag if is_block else self.stack[-1].innermost_block
        self.stack.append(_OpenTag(tag, is_element, suppresses_text, innermost_block))

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None if self.open_tags[tag] else tag
        while closed_tag != tag:
            if self.stack[-1].is_element:
                self.elements[self.current].has_end_tag = self.stack[-1].tag == tag
            closed_tag = self._pop()

    def write(self, text: str) -> None:
        if self.muted:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        self.written.append(text)
        if self.open_tags["a"]:
            self.linked += len(text.strip())

    def finish(self) -> tuple[list[Element], list[TextSegment]]:
        self._end_block()
        while len(self.stack) > 1:
            self._pop()
        self.elements[0].end = len(self.pieces)
        return self.elements, self.pieces

    def _pop(self) -> str:
        tag, is_element, suppresses_text, _ = self.stack[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
        if is_element:
            self._end_piece()
            element = self.elements[self.current]
            element.end, self.current = len(self.pieces), element.parent
        self.stack.pop()
        self.open_tags[tag] -= 1
        self.muted -= suppresses_text
        return tag

    def _end_block(self) -> None:
        self._end_piece()
        self.block += 1

    def _end_piece(self) -> None:
        if not self.written:
            return
        raw = "".join(self.written)
        text = " ".join(raw.split())
        if text or (self.pieces and self.pieces[-1].block == self.block):
            # Keep leading and trailing whitespace, which separates segments of the same block.
            padded_text = " " * raw[:1].isspace() + text + " " * raw[-1:].isspace()
            rank = HEADING_RANKS.get(self.stack[-1].innermost_block, 0)
            link_chars = min(self.linked, len(text))
            self.pieces.append(
                TextSegment(padded_text, self.block, link_chars, rank, self.current)
            )
        self.written, self.linked = [], 0
