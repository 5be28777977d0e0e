"""Parse HTML into text lines using the standard library's streaming parser.

Published HTML is often a single source line, so a line here means a rendered line: the text
between two block boundaries.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that hold body text, and the layout containers that group them.
_TEXT_BLOCKS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption address summary details hgroup"
    " table caption thead tbody tfoot tr th".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div td center header footer nav aside menu form fieldset"
    " dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text or belongs to a form control.
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video select textarea"
    " button label datalist noframes noembed".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu form dialog".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead"
    " footer foot contentinfo copyright legal sidebar side aside complementary widget related"
    " cookie cookies consent gdpr notice alert banner popup modal dialog ad ads advert adverts"
    " advertisement advertising sponsor sponsored promo newsletter subscribe signup login search"
    " share sharing social comment comments reply replies respond discussion".split()
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Headings that, when matched in full, mark a container as reader comments or related content.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?:?|\d+ responses?|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
# Classes such as "has-sidebar" or "tag-social" describe the content, not the element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
# Python's int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_CHUNK_SIZE = 1 << 18


@dataclass(eq=False)
class Element:
    """A block element spanning the lines from ``start`` to ``end`` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    box: "Element | None"
    """The nearest enclosing layout container."""
    is_furniture: bool
    start: int
    end: int = 0

    @property
    def own_box(self) -> "Element":
        return self if self.tag in _CONTAINER_TAGS else self.box


@dataclass
class Line:
    """Decoded, whitespace-normalized text with the number of tags since the previous line."""

    text: str
    n_linked: int
    """The number of characters inside links."""
    n_tags: int
    element: Element


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse any string into its non-empty lines and all block elements, both in document order."""
    html = html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    html = _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    reader = _LineReader()
    for start in range(0, len(html), _CHUNK_SIZE):
        reader.feed(html[start : start + _CHUNK_SIZE])
    reader.close()
    return reader.lines, reader.elements


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("html", "", None, None, False, 0)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._n_open: Counter[str] = Counter()
        # The enclosing block of each open ``_IGNORED_TAGS`` element; nested tags cannot close it.
        self._shielded: list[Element] = []
        self._pieces: list[str] = []
        self._is_in_link = False
        self._n_silent = self._n_linked = self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TEXT_BLOCKS or tag in _CONTAINER_TAGS
        if (is_block or tag in ("br", "hr")) and not self._n_silent:
            self._end_line()
        self._n_tags += 1
        attr_map = dict(attrs)
        is_anchor = (
            tag == "a"
            and "href" not in attr_map
            and ("name" in attr_map or "id" in attr_map)
        )
        if tag in _VOID_TAGS or is_anchor:
            return
        self._is_in_link |= tag == "a"
        is_boilerplate = self._is_furniture(tag, attr_map)
        if is_block:
            while self._is_ended_by(tag):
                self._close(self._block.tag)
            parent = self._block
            classes = attr_map.get("class") or ""
            start = len(self.lines)
            self._block = Element(
                tag, classes, parent, parent.own_box, is_boilerplate, start
            )
            self.elements.append(self._block)
        elif tag in _IGNORED_TAGS:
            self._shielded.append(self._block)
        is_ignored = (
            tag in _IGNORED_TAGS
            or (is_boilerplate and not is_block)
            or _is_hidden(attr_map)
        )
        self._open.append((tag, is_ignored))
        self._n_open[tag] += 1
        self._n_silent += is_ignored

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._n_open[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._n_silent:
            self._pieces.append(data)
            if self._is_in_link:
                self._n_linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment like browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        self._end_line()
        while self._open:
            self._close(self._open[-1][0])
        self._block.end = len(self.lines)

    def _is_ended_by(self, tag: str) -> bool:
        """Return whether this block-level start tag implicitly closes the current block."""
        if self._shielded and self._shielded[-1] is self._block:
            return False
        return self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        )

    def _is_furniture(self, tag: str, attr_map: dict[str, str | None]) -> bool:
        words = ()
        if attr_map and (
            names := [attr_map[key] for key in _NAMING_ATTRIBUTES if attr_map.get(key)]
        ):
            raw_words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", " ".join(names)))
            words = [word.lower() for word in raw_words]
        if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(words):
            return tag not in ("html", "body", "main") and not self._n_open["pre"]
        is_header = tag == "header" or "header" in words
        return is_header and not self._n_open["article"] and not self._n_open["main"]

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any elements still open inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_ignored = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._n_silent -= is_ignored
            if closed_tag in _TEXT_BLOCKS or closed_tag in _CONTAINER_TAGS:
                if not self._shielded:
                    self._end_line()
                self._block.end, self._block = len(self.lines), self._block.parent
            elif closed_tag in _IGNORED_TAGS:
                self._shielded.pop()
            elif closed_tag == "a":
                # Links don't nest, so this also ends any earlier unclosed link.
                self._is_in_link = False

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            container = self._block.own_box
            if self._block.tag in HEADINGS and container.start == len(self.lines):
                is_subheading = self._block.tag != "h1" and container.tag in (
                    "div",
                    "section",
                )
                container.is_furniture |= is_subheading and bool(
                    _BOILERPLATE_HEADING.fullmatch(text)
                )
            self.lines.append(Line(text, self._n_linked, self._n_tags, self._block))
            self._n_tags = 0
        self._pieces, self._n_linked = [], 0


def _is_hidden(attr_map: dict[str, str | None]) -> bool:
    style = attr_map.get("style")
    return "hidden" in attr_map or bool(style and _HIDDEN_STYLE.search(style))
