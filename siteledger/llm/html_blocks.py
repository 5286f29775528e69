"""Parse a web page into a token stream and the text blocks within it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

# HTML tags, grouped by their role in a page.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_EMBEDDED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in a class, id or role that indicate boilerplate. Layout keywords may also appear on an article's wrapper.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies navigation newsletter notice popup promo related replies share sponsor sponsored".split()
)
_LAYOUT_KEYWORDS = frozenset(
    "banner footer header masthead menu nav navbar sidebar widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S*|([a-z]+)")

# Every alternative can also terminate at end of input, so malformed markup parses in linear time and leaks no tags.
_MARKUP_PATTERN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    | <(/?[a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
    | <[!?/][^>]*>?
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Python rejects integer strings with thousands of digits, which are not valid code points anyway.
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{1000,}")


class Block(NamedTuple):
    """A text block with its token range ``start:end``, its DOM path ID (``place``) and flags derived from markup.

    ``in_article`` is true inside ``article`` or ``main``; ``in_article_element`` is true only inside ``article``.
    """

    text: str
    start: int
    end: int
    place: int
    in_article: bool
    is_furniture: bool
    is_link: bool
    in_article_element: bool


class _Element(NamedTuple):
    tag: str = ""
    place: int = 0
    in_article: bool = False
    in_furniture: bool = False
    in_frame: bool = False
    in_object: bool = False
    is_hidden: bool = False
    in_article_element: bool = False


def parse_page(
    html: str, path_ids: dict[tuple[int, str], int]
) -> tuple[str, list[Block]]:
    """Return the page's space-joined block tags and words, and its blocks. New DOM paths are added to ``path_ids``."""
    parser, parts = _PageParser(path_ids), _MARKUP_PATTERN.split(
        _OVERSIZED_CHAR_REF_PATTERN.sub("&#xFFFD", html)
    )
    for text, tag, attributes in zip_longest(parts[::4], parts[2::4], parts[3::4]):
        if text:
            parser.add_text(unescape(text))
        if tag and tag[0] == "/":
            parser.end_element(tag[1:].lower())
        elif tag:
            parser.start_element(tag.lower(), attributes.lower())
    parser.end_block()
    return " ".join(parser.stream), parser.blocks


class _PageParser:
    def __init__(self, path_ids: dict[tuple[int, str], int]) -> None:
        self.stream: list[str] = []
        self.blocks: list[Block] = []
        self._places = path_ids
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._holder = self._open[0]
        self._tokens = self._linked = 0

    def start_element(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        path_id = self._open[-1].place
        if self._breaks_text(tag):
            self.end_block()
            if tag != "br":
                self._close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self._close(tag)
            token = f"<{'.'.join([tag, *attributes.get('class', '').split()[:1]])}>"
            self._add(token, 1)
            path_id = self._places.setdefault(
                (self._open[-1].place, token), len(self._places) + 1
            )
        if tag not in _VOID_TAGS and not (
            tag in _EMBEDDED_TAGS and raw_attributes.endswith("/")
        ):
            self._open.append(
                _create_child_element(self._open[-1], tag, attributes, path_id)
            )
            self._open_tags[tag] += 1

    def end_element(self, tag: str) -> None:
        if self._breaks_text(tag):
            self.end_block()
            self._add(f"</{tag}>", 1)
        self._close(tag)

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not (element.in_object or element.is_hidden):
            self._pieces.append(text)
            self._holder = element
            self._linked += len(text) * bool(self._open_tags["a"])

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            start = self._tokens
            element = self._holder
            self._add(text, len(words))
            is_boilerplate = element.in_furniture or element.in_frame
            is_link = 3 * self._linked > 2 * len(text)
            flags = (
                element.in_article,
                is_boilerplate,
                is_link,
                element.in_article_element,
            )
            self.blocks.append(Block(text, start, self._tokens, element.place, *flags))
        self._pieces, self._linked = [], 0

    def _breaks_text(self, tag: str) -> bool:
        return not (
            tag in _INLINE_TAGS or tag in _EMBEDDED_TAGS or self._open[-1].in_object
        )

    def _add(self, text: str, n_tokens: int) -> None:
        self.stream.append(text)
        self._tokens += n_tokens

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str], path_id: int
) -> _Element:
    keywords = set()
    if attributes and tag not in ("html", "body", "main"):
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        keywords = set(_NAME_WORD_PATTERN.findall(attribute_text))
    is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    is_article = tag in ("article", "main") or attributes.get("role") == "main"
    # A form or layout container may wrap the article, and an article's own header contains its headline.
    resets_layout = is_article or (tag == "h1" and parent.in_article)
    is_layout = tag in ("form", "header") or not keywords.isdisjoint(_LAYOUT_KEYWORDS)
    is_hidden = "hidden" in attributes or (is_boilerplate and tag in _INLINE_TAGS)
    return _Element(
        tag,
        path_id,
        parent.in_article or is_article,
        parent.in_furniture or is_boilerplate,
        (parent.in_frame or is_layout) and not resets_layout,
        parent.in_object or tag in _EMBEDDED_TAGS,
        parent.is_hidden or is_hidden,
        parent.in_article_element or tag == "article",
    )
