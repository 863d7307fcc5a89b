"""Split a page of possibly malformed HTML into text blocks annotated with their structural context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements whose content is neither markup nor readable page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
        |(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that group the blocks of a page into sections.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li".split(),
    "menu ol p pre summary table tbody tfoot th thead tr ul".split(),
)
# Elements that are implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())

# Boilerplate is identified by its tag, its ARIA role, or a keyword in its class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# A class such as has-sidebar describes the layout around an element, not the element.
_LAYOUT_KEYWORDS = frozenset("category free has layout no tag with without".split())


class Block(NamedTuple):
    """A text block. ``containers`` holds the ids of its enclosing container elements, outermost first.

    ``article`` is the id of the container marked up as an article or the main content, or 0 if there is none. Blocks
    share a ``slot`` if they are nested the same way in containers with the same tags and classes, as an article's are.
    """

    text: str
    containers: tuple[int, ...]
    article: int
    slot: int
    is_heading: bool
    is_headline: bool
    is_mostly_links: bool


def extract_content_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks of a page in document order, excluding those marked up as boilerplate.

    Boilerplate markers on ancestors of the article's headline are ignored, since such an element is a wrapper or was
    never closed. If no blocks would remain, the same rule is applied to a headline outside any marked article.
    """
    parser, position = _PageParser(), 0
    for markup in _MARKUP_RE.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["name"].lower())
        elif markup["name"]:
            parser.open(markup["name"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks_within(parser.wrappers) or parser.blocks_within(
        parser.last_resort
    )


@dataclass(slots=True)
class _Element:
    """An open element and its inherited state. ``furniture`` is the id of the innermost boilerplate element, or 0."""

    name: str = ""
    containers: tuple[int, ...] = ()
    article: int = 0
    slot: int = 0
    in_paragraph: bool = False
    furniture: int = 0
    heading: str = ""
    in_header: bool = False
    in_link: bool = False
    is_silent: bool = False


class _PageParser:
    # Browsers flatten deeper nesting too.
    MAX_DEPTH = 256

    def __init__(self) -> None:
        self.blocks: list[tuple[Block, int]] = []
        self.wrappers, self.last_resort = {0}, {0}
        self._stack = [_Element()]
        self._open_names = Counter()
        self._parts: list[str] = []
        self._slots: dict[tuple[int, str, str], int] = {}
        self._n_elements = self._link_chars = 0
        self._has_headline = False

    def open(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if self._stack[-1].name == "p" and tag != "br":
                self.close("p")
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        if tag in _OPTIONAL_END_TAGS and (self._stack[-1].name == tag or tag == "p"):
            self.close(tag)

        self._n_elements += 1
        parent = self._stack[-1]
        element_id = self._n_elements
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        kind = _classify_element(tag, attrs)
        slot_key = (parent.slot, tag, attrs.get("class", ""))
        is_container = (tag in _CONTAINER_TAGS or kind == "article") and len(
            parent.containers
        ) < self.MAX_DEPTH
        is_boilerplate = kind == "furniture" or kind == "header" and not parent.article
        self._open_names[tag] += 1
        self._stack.append(
            _Element(
                name=tag,
                containers=(
                    (*parent.containers, element_id)
                    if is_container
                    else parent.containers
                ),
                article=element_id if kind == "article" else parent.article,
                slot=(
                    self._slots.setdefault(slot_key, element_id)
                    if is_container
                    else parent.slot
                ),
                in_paragraph=not is_container and (is_block or parent.in_paragraph),
                furniture=(
                    element_id if is_boilerplate and is_block else parent.furniture
                ),
                heading=(
                    tag if tag in _HEADING_TAGS else "" if is_block else parent.heading
                ),
                in_header=parent.in_header
                and kind != "article"
                or kind in ("header", "article header"),
                in_link=tag == "a" or parent.in_link,
                is_silent=parent.is_silent or is_boilerplate and not is_block,
            )
        )
        if (
            tag == "h1"
            and parent.article
            and parent.furniture <= parent.article
            and not self._has_headline
        ):
            self._has_headline = parent.furniture == 0
            self.wrappers = self._open_furniture()
        elif tag == "h1" and not parent.in_header:
            self.last_resort = self._open_furniture()

    def blocks_within(self, wrapper_ids: set[int]) -> list[Block]:
        return [
            block
            for block, boilerplate_id in self.blocks
            if boilerplate_id in wrapper_ids
        ]

    def _open_furniture(self) -> set[int]:
        return {element.furniture for element in self._stack[: self.MAX_DEPTH]}

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_names[tag]:
            if self._stack[-1].name in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().name
            self._open_names[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_silent:
            self._parts.append(
                unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._link_chars += self._stack[-1].in_link * len(text.strip())

    def end_block(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        element = self._stack[-1]
        if text and (element.heading or not element.in_header):
            flags = (
                bool(element.heading),
                element.heading == "h1",
                2 * self._link_chars > len(text),
            )
            slot = 2 * element.slot + element.in_paragraph
            self.blocks.append(
                (
                    Block(text, element.containers, element.article, slot, *flags),
                    element.furniture,
                )
            )
        self._parts, self._link_chars = [], 0


def _classify_element(tag: str, attrs: dict[str, str]) -> str:
    """Classify an element as 'furniture' (boilerplate), 'header', 'article header', 'article', or '' otherwise."""
    if tag in ("html", "body"):
        return ""
    keywords = set()
    for (
        identifier
    ) in f"{attrs.get('class', '')} {'' if tag in _HEADING_TAGS else attrs.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART_RE.findall(identifier)}
        if parts.isdisjoint(_LAYOUT_KEYWORDS):
            keywords |= parts
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_KEYWORDS
        or is_hidden
    ):
        return "furniture"
    if tag == "header" or "header" in keywords:
        return (
            "article header"
            if keywords & {"article", "entry", "post", "story"}
            else "header"
        )
    is_article = tag in ("article", "main") or role in ("article", "main")
    return "article" if is_article else ""
