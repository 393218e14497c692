"""Parse HTML into one line per text block with the standard library's event-based parser, without building a DOM."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements do not break a line, void elements have no end tag, and skipped elements contain no readable prose.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment"
    " commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead"
    " menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply"
    " share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Block:
    """A block-level element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: Block | None
    first: int
    end: int = 0
    classes: str = ""
    marks: frozenset[str] = (
        frozenset()
    )  # boilerplate markers from the element's own tag and attributes


@dataclass(eq=False)
class Line:
    text: str
    tags: int  # number of tags since the previous line
    links: int
    plain_chars: int  # non-whitespace characters outside links
    link_chars: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Parse a page into lines and blocks. Blocks are in start-tag order, beginning with a root block for the page."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("", None, 0)]
        self._block = self.blocks[0]
        self._stack: list[str] = []
        self._open: Counter[str] = Counter()
        self._silent = (
            0  # number of elements at the top of the stack whose text is suppressed
        )
        self._in_link = False
        self._pieces: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = {name: value or "" for name, value in attrs}
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        while (
            is_block
            and self._stack
            and (
                self._stack[-1] == "p"
                or self._stack[-1] in _IMPLIED_END_TAGS.get(tag, ())
            )
        ):
            self._pop()
        skip_text = (
            self._silent
            or tag in _SKIPPED_TAGS
            or (attr_map and tag not in ("html", "body") and _is_hidden(attr_map))
        )
        if is_block and not skip_text:
            self._end_line()
        self._tags += 1

        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
        elif skip_text:
            self._silent += 1
            self._push(tag)
        elif is_block:
            block_tag = "main" if attr_map.get("role") == "main" else tag
            self._block = Block(
                block_tag,
                self._block,
                len(self.lines),
                0,
                attr_map.get("class", ""),
                _get_boilerplate_markers(block_tag, attr_map),
            )
            self.blocks.append(self._block)
            self._push(tag)
        elif tag == "a":
            self._in_link = "href" in attr_map
            self._links += self._in_link

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some parser versions raise an error on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._stack:
            self._pop()
        self._end_line()
        self._block.end = len(self.lines)

    def _push(self, tag: str) -> None:
        self._stack.append(tag)
        self._open[tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop()
        self._open[tag] -= 1
        if self._silent:
            self._silent -= 1
        else:
            # A link opened in this block ends with the block, even if its end tag is missing.
            self._in_link &= not self._links
            self._end_line()
            self._block.end, self._block = len(self.lines), self._block.parent
        return tag

    def _end_line(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            plain_chars = len(text) - (len(words) - 1) - self._link_chars
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._links,
                    plain_chars,
                    self._link_chars,
                    self._block,
                )
            )
            self._tags = 0
        self._pieces.clear()
        self._links = self._link_chars = 0


def _is_hidden(attr_map: dict[str, str]) -> bool:
    return (
        "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
    )


def _get_boilerplate_markers(tag: str, attr_map: dict[str, str]) -> frozenset[str]:
    if tag in _BOILERPLATE_TAGS:
        return frozenset([tag])
    if not attr_map or tag in HEADINGS or tag in ("html", "body", "main"):
        return frozenset()
    attr_text = " ".join(
        attr_map.get(attribute, "") for attribute in ("class", "id", "role")
    )
    return _BOILERPLATE_WORDS.intersection(
        word.lower() for word in _NAME_WORD.findall(attr_text)
    )
