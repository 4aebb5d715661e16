"""Parse an HTML page into blocks of visible text with the standard library's streaming parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

LINK_DENSITY_THRESHOLD = 0.8

# HTML tags, grouped by how their text content is handled.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set(
    "article aside body center dialog div fieldset footer form header html main menu nav section "
    "td".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | _PARAGRAPH_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_OVERLONG_REFERENCE = re.compile("&#[0-9]{99,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block of text.

    Attributes:
        tags: Number of start and end tags since the previous line.
        block: Index of the block element that contains the text.
        inline: Tags of the inline elements that start within the line.
    """

    text: str
    link_chars: int
    tags: int
    block: int
    inline: tuple[str, ...]

    @property
    def prose_chars(self) -> int:
        return max(0, len(self.text) - self.link_chars)

    @property
    def is_link(self) -> bool:
        """Whether link density exceeds the threshold, ignoring one separator between links."""
        n_chars = (
            len(self.text) - self.text.count(" ") - max(0, self.inline.count("a") - 1)
        )
        return self.link_chars > LINK_DENSITY_THRESHOLD * max(0, n_chars)


@dataclass
class Block:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attrs: dict[str, str | None]
    parent: int
    first: int
    end: int = 0
    holds_blocks: bool = False


class Page(NamedTuple):
    """A page's lines and block elements in document order. Block 0 is the page root."""

    lines: list[Line]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a page, tolerating missing or unmatched end tags.

    As in a browser, an unterminated tag or comment hides the rest of the page. Closing the parser
    would emit it as text, in quadratic time, so trailing text is flushed with a newline instead.
    """
    parser = _PageParser()
    parser.feed(_OVERLONG_REFERENCE.sub("&#0", html) + "\n")
    return parser.finish()


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unseen: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._page = Page([], [Block("body", {}, 0, 0)])
        self._open = [_OpenElement("", 0, False)]
        self._open_tags = Counter()
        self._parts = []
        self._inline = []
        self._link_chars = 0
        self._tags = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
            while (top := self._open[-1].tag) == "p" or top in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(top)
        self._tags += 1
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag == "br":
            self._break_line()
        elif tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            self._close(tag)
        self._tags += 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].unseen:
            return
        self._parts.append(data)
        self._after_break &= data.isspace()
        if self._in_link:
            self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. Some Python versions raise on unknown sections."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> Page:
        self._end_line()
        for element in self._open:
            self._page.blocks[element.block].end = len(self._page.lines)
        return self._page

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        (lines, blocks), (_, block_idx, parent_hidden) = self._page, self._open[-1]
        hidden = tag in _IGNORED_TAGS or bool(attrs) and _is_hidden(attrs)
        if tag in _BLOCK_TAGS:
            blocks[block_idx].holds_blocks = True
            blocks.append(Block(tag, attrs, block_idx, len(lines)))
            block_idx = len(blocks) - 1
        elif not hidden and not parent_hidden:
            self._inline.append(tag)
        # Inline elements are tracked only to find the end of a hidden element.
        if tag in _BLOCK_TAGS or hidden or self._open_tags[tag]:
            self._open.append(_OpenElement(tag, block_idx, parent_hidden or hidden))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block_idx, hidden = self._open[-1]
            if closed_tag in _BLOCK_TAGS:
                if not hidden:
                    self._end_line()
                    self._in_link &= closed_tag in HEADING_TAGS
                self._page.blocks[block_idx].end = len(self._page.lines)
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            markup = self._open[-1].block, tuple(self._inline)
            self._page.lines.append(Line(text, self._link_chars, self._tags, *markup))
            self._tags = 0
        self._parts, self._inline, self._link_chars, self._after_break = (
            [],
            [],
            0,
            False,
        )

    def _break_line(self) -> None:
        if self._after_break:
            self._end_line()
        self._parts.append(" ")
        self._after_break = True


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    style_match = _HIDDEN_STYLE.search(attrs.get("style") or "")
    return "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(style_match)
