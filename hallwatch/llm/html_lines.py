"""An event-based HTML parser that extracts lines of text along with their markup statistics."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p pre figcaption caption dt summary".split())
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside blockquote body center dd details dialog div dl fieldset figure footer form header hgroup "
    "hr li main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words commonly found in the classes and ids of boilerplate elements.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{1000,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element with its enclosing ``container`` and the line range ``[first, stop)`` that it spans."""

    tag: str
    first: int
    container: "Element | None" = None
    classes: str = ""
    furniture: bool = False
    unseen: bool = False
    stop: int = 0


class Line(NamedTuple):
    """The text of one block, with its link text length and the number of tags since the previous line."""

    text: str
    linked: int
    tags: int
    block: Element


class Page(NamedTuple):
    """A page's title, visible lines and non-empty block elements (children before parents)."""

    title: str
    lines: list[Line]
    blocks: list[Element]


def parse_page(html: str) -> Page:
    """Parse a page in a single pass, without building a DOM tree."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    return Page(" ".join(parser.title.split()), parser.lines, parser.blocks)


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = ""
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._open = [Element("body", 0)]
        self._open_blocks = self._open[:]
        self._depth = Counter()
        self._pieces: list[str] = []
        self._unseen = self._tags = self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            if self._open_blocks[-1].tag == "p":
                self._close("p")
            while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open_blocks[-1].tag)
            self._end_line()
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            if self._depth["a"]:
                self._close("a")
            if "href" not in dict(attrs):
                return
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        parent_block = self._open_blocks[-1]
        is_boilerplate, is_hidden = (
            _classify_attributes(attributes) if attributes else (False, False)
        )
        element = Element(
            tag,
            len(self.lines),
            (
                parent_block
                if parent_block.tag in CONTAINER_TAGS
                else parent_block.container
            ),
            attributes.get("class") or "",
            is_boilerplate or tag in _BOILERPLATE_TAGS,
            is_hidden or tag in _INVISIBLE_TAGS,
        )
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        elif not self._depth["pre"] and not self._depth["code"]:
            element.unseen |= is_boilerplate
        self._open.append(element)
        self._depth[tag] += 1
        self._unseen += element.unseen

    def handle_endtag(self, tag):
        self._tags += 1
        if self._depth[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data):
        if self._open[-1].tag == "title":
            self.title = self.title or data
        elif not self._unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._depth["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Treat ``<![...>`` as a comment, as browsers do. The standard library parser can fail on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard an incomplete tag or comment at the end of a truncated page.
        if re.match(r"<[!/?a-zA-Z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close("body")

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._depth[element.tag] -= 1
            self._unseen -= element.unseen
            if element.tag in _BLOCK_TAGS:
                self._end_line()
                self._open_blocks.pop().stop = len(self.lines)
                if element.stop > element.first:
                    self.blocks.append(element)
            if element.tag == tag:
                return

    def _break_line(self) -> None:
        """Treat ``<br>`` as whitespace. Two in a row start a new paragraph if the current block is a container."""
        if self._after_break and self._open_blocks[-1].tag in CONTAINER_TAGS:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if self._pieces and not self._unseen:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(text, self._linked, self._tags, self._open_blocks[-1])
                )
                self._tags = 0
            self._pieces, self._linked = [], 0


def _classify_attributes(attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_hidden)`` for an element with these attributes."""
    is_boilerplate = attributes.get("role") in _BOILERPLATE_ROLES
    if "class" in attributes or "id" in attributes:
        names = _MODIFIER_CLASS.sub(
            "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        )
        is_boilerplate |= any(
            word.lower() in _BOILERPLATE_WORDS for word in _CLASS_WORD.findall(names)
        )
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return is_boilerplate, is_hidden or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
