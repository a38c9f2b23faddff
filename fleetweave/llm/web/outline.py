"""Parse an HTML page into text blocks and a tree of the block elements that contain them."""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

from xxhash import xxh3_64_intdigest

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain body text.
PROSE_TAGS = _HEADING_TAGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
# Elements that surround an article without being part of it.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
# Elements used only for page layout.
_LAYOUT_TAGS = frozenset(
    "address article center details div fieldset hgroup main section summary table td th tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
# Void elements, and elements whose class or id says nothing about their content.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source wbr".split()
)
# The open elements that each start tag implicitly closes; any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class or id prefixes that describe an element's state or topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_RENDERED_TAGS = "iframe|noscript|script|style|svg|template|textarea|title"
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z!?/]))++)
    |<({_NON_RENDERED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\2\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |<!--.*?(?:-->|\Z)
    |<[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text blocks from ``first`` to ``end`` (exclusive).

    ``digest`` hashes the tags and text of its whole subtree. Attributes are excluded because they
    differ between pages even in a shared menu. ``named`` is true if it has a class or an id.
    """

    tag: str
    first: int
    named: bool = False
    furniture: bool = False
    landmark: str | None = None
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


class Outline:
    """The visible text of a page, parsed in linear time even from malformed HTML.

    ``blocks`` are trimmed, with HTML entities decoded and whitespace collapsed. ``linked`` holds
    each block's link text length. ``elements`` lists the elements with text, parents first.
    """

    def __init__(self, markup: str) -> None:
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.elements = [Element("", 0)]
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_characters, self._in_link = 0, False
        for text, _, closing_slash, tag, attributes in _TOKEN.findall(markup):
            if text:
                self._add_text(text)
            elif closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        while self._open:
            self._close()
        self.elements = [
            element for element in self.elements if element.first < element.end
        ]

    def packed(self) -> bytes:
        """Serialize the outline as compressed JSON, which is far cheaper to shuffle than HTML."""
        elements = [
            (
                elem.tag,
                elem.first,
                elem.named,
                elem.furniture,
                elem.landmark,
                elem.end,
                elem.digest,
            )
            for elem in self.elements
        ]
        columns = self.blocks, self.linked, *zip(*elements)
        return zlib.compress(
            json.dumps(columns, ensure_ascii=False, separators=(",", ":")).encode()
        )

    @classmethod
    def unpacked(cls, data: bytes) -> Outline:
        """Deserialize an outline produced by :meth:`packed`."""
        outline = cls("")
        outline.blocks, outline.linked, *element_columns = json.loads(
            zlib.decompress(data)
        )
        outline.elements = [Element(*values) for values in zip(*element_columns)]
        return outline

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._text.append(text)
        if self._in_link:
            self._link_characters += len(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            self._begin(tag, attributes)
        elif tag in ("br", "hr"):
            self._text.append(" ")
        elif tag not in _IGNORED_TAGS:
            self._in_link |= tag == "a"
            # Track inline elements only from a boilerplate start tag to its matching end tag.
            may_be_boilerplate = attributes and not attributes.endswith("/")
            if (
                self._open_tags.get(tag)
                or may_be_boilerplate
                and self._meaning_here(tag, attributes)[1]
            ):
                self._end_block()
                self._begin(tag, attributes)

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags.get(tag):
            while self._close().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _meaning_here(self, tag: str, attributes: str) -> tuple[bool, bool, str | None]:
        return _classify_start_tag(
            tag, attributes, bool(self._open_tags.get("article"))
        )

    def _begin(self, tag: str, attributes: str) -> None:
        element = Element(tag, len(self.blocks), *self._meaning_here(tag, attributes))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self) -> Element:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._in_link = False
        element.end = len(self.blocks)
        element.digest = (
            xxh3_64_intdigest("\n".join([element.tag, *element.content]).encode()) >> 1
        )
        if self._open and element.content:
            self._open[-1].content.append(f"\t{element.digest}")
        return element

    def _end_block(self) -> None:
        if not self._text:
            return
        if block := " ".join("".join(self._text).split()):
            self.blocks.append(block)
            self.linked.append(min(self._link_characters, len(block)))
            self._open[-1].content.append(block)
        self._text, self._link_characters = [], 0


@lru_cache(maxsize=1024)
def _classify_start_tag(
    tag: str, attributes: str, in_article: bool
) -> tuple[bool, bool, str | None]:
    """Return whether a start tag has a class or id, whether it is boilerplate, and its landmark.

    Within an article, a header counts as content, and a heading's id is ignored because it only
    repeats the heading text.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    element_id = "" if in_article and tag in _HEADING_TAGS else attrs.get("id", "")
    names = f"{attrs.get('class', '')} {element_id}".split()
    role = attrs.get("role", "")
    landmark = next((kind for kind in ("article", "main") if kind in (tag, role)), None)
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(
        attrs.get("style", "").lower()
    )
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in [*names, role]
    )
    words = {
        word
        for tokens in tokenized_names
        for word in tokens
        if tokens[0] not in _QUALIFIERS
    }
    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if in_article:
        boilerplate_markers.discard("header")
    return bool(names), bool(boilerplate_markers or is_hidden), landmark
