"""Split an HTML page into text blocks, each with its enclosing element. Malformed markup is parsed best-effort."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags by their role in text extraction: void elements, elements with no page text, headings and block boundaries.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords that identify an ad or a notice in the tag name or class of an inline or custom element.
_AD_OR_NOTICE_PATTERN = re.compile(
    r"\b(ad|ads|adsbygoogle|advert|advertisement|consent|cookie-(banner|notice)|sponsored)\b"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric character references: eight digits already exceed any code point, and int() raises on thousands.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's blocks from index `start` (inclusive) to `end` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    start: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text between two block-level tags. `link_chars` counts the characters inside links."""

    text: str
    link_chars: int
    element: Element


def split_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty text blocks and the block-level elements, both in document order."""
    parser = _BlockParser()
    # Browsers treat a marked section (`<![`) as a comment, but some versions of HTMLParser raise on it.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<!")))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = Element("html", {}, None, 0)
        self.blocks, self.elements = [], [self._current]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        # The element in which the current link was opened. An unclosed link ends when this element does.
        self._link_holder: Element | None = None
        # The tag whose content is being skipped, if any, and counts of the tags open inside it.
        self._skipped = ""
        self._open_in_skipped = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped:
            self._open_in_skipped[tag] += 1
        elif tag in BLOCK_TAGS:
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._end_element()
            if tag not in VOID_TAGS:
                self._current = Element(
                    tag, dict(attrs), self._current, len(self.blocks)
                )
                self.elements.append(self._current)
                self._open[tag] += 1
        elif tag in VOID_TAGS:
            self._pieces.append(" " if tag == "br" else "")
        elif tag in NON_CONTENT_TAGS or (
            (attrs or "-" in tag) and _should_skip_element(tag, dict(attrs))
        ):
            self._skipped, self._open_in_skipped = tag, Counter()
        elif tag == "a":
            self._link_holder = self._current if "href" in dict(attrs) else None

    def handle_endtag(self, tag: str) -> None:
        if self._skipped and self._open_in_skipped[tag]:
            self._open_in_skipped[tag] -= 1
        elif tag == self._skipped:
            self._skipped = ""
        elif tag == "a":
            self._link_holder = None
        elif tag in BLOCK_TAGS:
            self._end_block()
            target_depth = self._open[tag] - 1
            while self._open[tag] > target_depth >= 0:
                self._end_element()

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._pieces.append(data)
            if self._link_holder:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._current:
            self._end_element()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._link_chars, self._current))
            self._pieces, self._link_chars = [], 0

    def _end_element(self) -> None:
        self._skipped = ""
        if self._link_holder is self._current:
            self._link_holder = None
        self._current.end = len(self.blocks)
        self._open[self._current.tag] -= 1
        self._current = self._current.parent


def is_hidden(attributes: dict[str, str | None]) -> bool:
    """Return whether an element is hidden by its `hidden` attribute or inline style."""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _should_skip_element(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an inline or custom element is hidden, an ad or a notice."""
    return is_hidden(attributes) or bool(
        _AD_OR_NOTICE_PATTERN.search(f"{tag} {attributes.get('class') or ''}")
    )
