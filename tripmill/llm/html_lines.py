"""Split a page into lines of text, one per block element, using the standard library's parser."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that group other blocks, and blocks that contain prose.
CONTAINER_TAGS = frozenset("html body main article section div center td".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote caption figcaption th td".split()
)

# Tags, ARIA roles and class/id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alertdialog"
    " alert".split()
)
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer copyright"
    " sidebar widget related share social cookie cookies consent notice popup modal newsletter"
    " subscribe ad ads advert advertisement banner promo sponsor sponsored comment comments"
    " reply".split()
)

_LAYOUT_TAGS = "ul ol dl table thead tbody tfoot tr figure address details summary fieldset hr".split()
_BLOCK_TAGS = CONTAINER_TAGS.union(PROSE_TAGS, _BOILERPLATE_TAGS, _LAYOUT_TAGS)
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of lines it spans. ``is_furniture`` flags boilerplate."""

    tag: str
    is_furniture: bool
    block: str
    first_line: int
    end_line: int = 0


class Line(NamedTuple):
    """A block's text, with the tag count since the previous line and the link character count."""

    text: str
    tags: int
    link_chars: int
    block: str


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines in order, and its containers and boilerplate, innermost first."""
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections, so treat them as comments, as browsers do.
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_elements(0)
    return parser.lines, parser.regions


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.regions: list[Element] = []
        self._open = [Element("", False, "body", 0)]
        self._depths: dict[str, list[int]] = {"": [0]}
        self._unseen_from = 0
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._unseen_from:
            self._end_line()
            self._end("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
            self.end_elements(len(self._open) - 1)
        if tag == "a":
            self._end("a")
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        if tag == "main" or (tag == "h1" and self._depths.get("article")):
            self._clear_wrappers()
        attributes = dict(attrs)
        is_boilerplate = _is_boilerplate(tag, attributes)
        is_ignored = (
            tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        if is_ignored and not self._unseen_from:
            self._unseen_from = len(self._open)
        self._depths.setdefault(tag, []).append(len(self._open))
        block_tag = tag if tag in _BLOCK_TAGS else self._open[-1].block
        self._open.append(
            Element(tag, is_boilerplate and not is_ignored, block_tag, len(self.lines))
        )

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen_from:
            self._pieces.append(data)
            if self._depths.get("a"):
                self._link_chars += len(" ".join(data.split()))

    def end_elements(self, depth: int) -> None:
        """Close all open elements at ``depth`` or deeper."""
        while len(self._open) > depth:
            element = self._open[-1]
            if (
                element.tag in _BLOCK_TAGS or not element.tag
            ) and not self._unseen_from:
                self._end_line()
            self._depths[self._open.pop().tag].pop()
            if self._unseen_from == len(self._open):
                self._unseen_from = 0
            element.end_line = len(self.lines)
            if element.is_furniture or element.tag in CONTAINER_TAGS or not element.tag:
                self.regions.append(element)

    def _end(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            self.end_elements(depths[-1])

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._tags, self._link_chars, self._open[-1].block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on all ancestors of <main> or of an article's headline."""
        for element in self._open:
            element.is_furniture = False


def _is_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if not attributes or tag in ("html", "body", "main") or tag in HEADING_TAGS:
        return False
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return any(
        word.lower() in _BOILERPLATE_NAMES for word in _NAME_WORD_PATTERN.findall(names)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
