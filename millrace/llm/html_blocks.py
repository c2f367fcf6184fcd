"""Segment an HTML page into text blocks annotated with markup metadata. Any string is accepted as input."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles and class/id keywords that identify boilerplate around the article.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright
    disclaimer foot footer gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
# Class names containing these words describe an element's features or topic, not its role (e.g. "has-sidebar").
QUALIFIERS = frozenset("category has no tag with without".split())
ARTICLE_WORDS = frozenset("article content entry post story".split())
HEADER_WORDS = frozenset("banner header logo masthead navbar topbar".split())

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Compound names without a separator, such as "commentlist", "topnav" or "adbox".
_COMPOUND = re.compile(
    rf"""(?:bottom|left|main|page|right|site|sub|top|user)?
      ({"|".join(sorted(BOILERPLATE_WORDS | HEADER_WORDS))})
      (?:area|bar|block|box|form|links|list|posts|section|slot|wrap|wrapper)?""",
    re.VERBOSE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{99,};?")


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that an element is boilerplate. Inherited by child elements."""

    OPEN = 0
    ARTICLE_HEADER = 1
    SUSPECT = 2
    PAGE_HEADER = 3
    BOILERPLATE = 4


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the index range of the blocks it contains."""

    tag: str
    classes: str
    parent: Element | None
    zone: BoilerplateLevel
    in_content: bool
    """Whether this element or an ancestor has a tag, role, class or id that indicates article content."""
    blocks: range
    box: Element | None = None
    """This element if it is block-level, otherwise its nearest block-level ancestor."""


class Block(NamedTuple):
    text: str
    link_chars: int
    box: Element


class Page(NamedTuple):
    blocks: list[Block]
    """All blocks in document order, excluding those the markup identifies as boilerplate."""
    articles: list[Element]
    mains: list[Element]


def segment_html(markup: str) -> Page:
    """Split HTML at block-level tags and double line breaks, decoding entities and collapsing whitespace."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(markup, position):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["closes"]:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS:
            if not match["attributes"].endswith("/"):
                end_tag = re.compile(
                    rf"</{tag}(?:[\s/][^>]*+)?>", re.IGNORECASE
                ).search(markup, position)
                position = end_tag.end() if end_tag else len(markup)
        elif tag:
            builder.open(tag, match["attributes"])
    builder.add_text(markup[position:])
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page([], [], [])
        self.current = Element("", "", None, BoilerplateLevel.OPEN, False, range(0))
        self.current.box = self.current
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.after_line_break = self.has_headline = False

    def add_text(self, text: str) -> None:
        level = self.current.zone
        if text and (
            level == BoilerplateLevel.OPEN
            or level == BoilerplateLevel.ARTICLE_HEADER
            and self.current.box.tag in HEADINGS
        ):
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self.pieces.append(text)
            self.link_chars += len(" ".join(text.split())) if self.open_tags["a"] else 0
            self.after_line_break &= text.isspace()

    def open(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            if self.after_line_break:
                self._end_block()
            self.pieces.append(" ")
            self.after_line_break = True
        elif tag in BLOCK_TAGS:
            self._end_block()
            while (
                unclosed := self.current.box.tag
            ) == "p" or unclosed in IMPLIED_END_TAGS.get(tag, ()):
                self.close(unclosed)
        elif tag == "a":
            self.close("a")
        if tag in VOID_TAGS or tag == "svg" and attribute_text.endswith("/"):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        if tag != "a" or "href" in attributes:
            self._push(tag, attributes)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self.open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def finish(self) -> Page:
        self._end_block()
        while self.current.parent:
            self._pop()
        self.current.blocks = range(len(self.page.blocks))
        return self.page

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        is_main = tag == "main" or attributes.get("role") == "main"
        words = self._naming_words(tag, attributes)
        is_headline = (
            tag == "h1"
            and self.current.zone <= BoilerplateLevel.SUSPECT
            and not self.has_headline
        )
        self.has_headline |= is_headline
        if is_main or is_headline:
            # A form or layout element enclosing the main content is only a wrapper, so reset its boilerplate level.
            wrapper = self.current
            while wrapper.zone in (
                BoilerplateLevel.SUSPECT,
                BoilerplateLevel.PAGE_HEADER,
            ):
                wrapper.zone, wrapper = BoilerplateLevel.OPEN, wrapper.parent
        in_content = (
            self.current.in_content
            or is_main
            or tag == "article"
            or not ARTICLE_WORDS.isdisjoint(words)
        )
        level = max(
            self.current.zone, self._own_zone(tag, attributes, words, in_content)
        )
        start = len(self.page.blocks)
        element = Element(
            tag,
            attributes.get("class", ""),
            self.current,
            level,
            in_content,
            range(start, start),
        )
        element.box = element if tag in BLOCK_TAGS else self.current.box
        self.current = element
        self.open_tags[tag] += 1
        if tag == "article" or is_main:
            (self.page.mains if is_main else self.page.articles).append(element)

    def _pop(self) -> Element:
        element = self.current
        if element.box is element:
            self._end_block()
        element.blocks = range(element.blocks.start, len(self.page.blocks))
        self.open_tags[element.tag] -= 1
        self.current = element.parent
        return element

    def _naming_words(self, tag: str, attributes: dict[str, str]) -> set[str]:
        words = set()
        if (
            attributes
            and tag not in ("html", "body", "main")
            and not (self.open_tags["pre"] or self.open_tags["code"])
        ):
            for name in [
                *attributes.get("class", "").split(),
                "" if tag in HEADINGS else attributes.get("id", ""),
            ]:
                if QUALIFIERS.isdisjoint(
                    tokens := {word.lower() for word in _NAME_WORD.findall(name)}
                ):
                    words |= tokens | {
                        match[1] for match in map(_COMPOUND.fullmatch, tokens) if match
                    }
        return words

    def _own_zone(
        self, tag: str, attributes: dict[str, str], words: set[str], in_content: bool
    ) -> BoilerplateLevel:
        if (
            tag in BOILERPLATE_TAGS
            or attributes
            and _is_hidden_or_boilerplate(attributes)
        ):
            return BoilerplateLevel.BOILERPLATE
        is_header = tag == "header" or not HEADER_WORDS.isdisjoint(words)
        if is_header and not in_content:
            return BoilerplateLevel.PAGE_HEADER
        # The HTML standard uses nested <article> elements for user comments.
        if tag == "form" or tag == "article" and self.open_tags["article"]:
            return BoilerplateLevel.SUSPECT
        if words & BOILERPLATE_WORDS and not (
            tag == "article" and words & ARTICLE_WORDS and not self.page.articles
        ):
            return BoilerplateLevel.SUSPECT
        return BoilerplateLevel.ARTICLE_HEADER if is_header else BoilerplateLevel.OPEN

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.page.blocks.append(Block(text, self.link_chars, self.current.box))
        self.pieces, self.link_chars, self.after_line_break = [], 0, False


def _is_hidden_or_boilerplate(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    hidden |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    return hidden or attributes.get("role") in BOILERPLATE_ROLES
