"""Task-local HTML parsing: stream a page through the standard library's parser and emit one line per block."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain body text, and elements that lay out or group such blocks.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd blockquote caption figcaption summary address".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center td form header footer nav aside".split()
)
_BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "ul ol dl menu table tr th figure details hgroup fieldset dialog".split()
    )
)
_LINE_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = _LINE_BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": {"td", "th", "tr"}, "a": {"a"}}

# Elements and roles that never contain article text.
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas video audio "
    "nav aside footer menu dialog button select textarea label".split()
)
_NON_CONTENT_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alert alertdialog".split()
)
# Words in class names and ids that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer sidebar aside "
    "widget related recommended share sharing social cookie cookies consent gdpr notice alert banner popup modal "
    "copyright disclaimer ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter "
    "subscribe signup login comment comments reply replies respond".split()
)
# Words that describe an element's position or shape rather than its purpose, and words that mark a name as a modifier.
_LAYOUT_WORDS = frozenset(
    "top bottom left right inner outer main primary secondary mobile area bar block body box column container content "
    "panel section slot text unit wrap wrapper list item items links buttons icons form media "
    "posts articles stories".split()
)
_MODIFIER_WORDS = frozenset("has is no not with without category tag topic".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits. References over eight digits are out of range anyway.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element and its line range. ``is_suspect`` is set if its tag, class or id suggests boilerplate."""

    tag: str
    classes: str
    parent: "Element | None"
    first: int
    stop: int = 0
    is_muted: bool = False
    is_suspect: bool = False


class Line(NamedTuple):
    """A block's text, with its link character and tag counts. The text is empty if all of it was suppressed."""

    text: str
    n_link_characters: int
    n_tags: int
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its lines and block elements, both in document order. The first element is the root."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("html", "", None, 0)]
        self._open, self._block, self._n_open = (
            [*self.blocks],
            self.blocks[0],
            Counter(),
        )
        self._parts: list[str] = []
        self._n_tags = self._n_link_characters = 0
        self._has_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self._end_line()
        if (
            tag in _BLOCK_TAGS
            and self._block.tag == "p"
            and self._open[-1].is_muted == self._block.is_muted
        ):
            self._close("p")
        while (
            open_tag := (self._block if tag in _BLOCK_TAGS else self._open[-1]).tag
        ) in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(open_tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        # The end tag of an inline element does not close a block that was opened inside it.
        for element in reversed(self._open) if self._n_open[tag] else ():
            if element.tag == tag:
                return self._close(tag)
            if (
                element.tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and not element.is_muted
                and tag != "a"
            ):
                return

    def handle_data(self, data: str) -> None:
        self._has_text = self._has_text or not data.isspace()
        if not self._open[-1].is_muted:
            self._parts.append(data)
            self._n_link_characters += (
                len(" ".join(data.split())) if self._n_open["a"] else 0
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard library fails on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # If the page was truncated inside a tag or comment, the remaining input is markup and must not become text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_line()
        for element in self._open:
            element.stop = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(
            tag, attributes.get("class", ""), self._block, len(self.lines)
        )
        keywords = {
            _extract_name_keyword(name)
            for name in f"{element.classes} {attributes.get('id', '')}".split()
        }
        has_boilerplate_name = not (
            keywords.isdisjoint(_BOILERPLATE_WORDS)
            or self._n_open["pre"]
            or self._n_open["code"]
        )
        is_page_header = (tag == "header" or "header" in keywords) and not self._n_open[
            "article"
        ]
        element.is_suspect = tag not in ("html", "body", "main") and (
            has_boilerplate_name or is_page_header or tag == "form"
        )
        element.is_muted = (
            self._open[-1].is_muted
            or tag in _NON_CONTENT_TAGS
            or (element.is_suspect and tag not in _BLOCK_TAGS)
            or (bool(attributes) and _has_non_content_attributes(attributes))
        )
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self.blocks.append(element)
            self._block = element

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element is self._block:
                self._end_line()
                element.stop, self._block = len(self.lines), element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._has_text:
            text = " ".join("".join(self._parts).split())
            self.lines.append(
                Line(text, self._n_link_characters, self._n_tags, self._block)
            )
            self._n_tags = 0
        self._parts, self._n_link_characters, self._has_text = [], 0, False


def _extract_name_keyword(name: str) -> str:
    """Return the purpose keyword of a class or id, e.g. 'notice' for 'cookie-notice-bar' and '' for 'has-sidebar'."""
    words = [
        word
        for word in map(str.lower, _NAME_WORD_PATTERN.findall(name))
        if word not in _LAYOUT_WORDS
    ]
    return words[-1] if words and _MODIFIER_WORDS.isdisjoint(words) else ""


def _has_non_content_attributes(attributes: dict[str, str]) -> bool:
    return (
        attributes.get("role") in _NON_CONTENT_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
