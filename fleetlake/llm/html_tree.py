"""Parse HTML into an element tree, inferring omitted tags."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

_MAX_IDENTICAL_FORMATTING_ELEMENTS = 3
"""The HTML standard reopens all unclosed formatting elements, but at most three identical ones."""

# Element categories of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("thead", "tbody", "tfoot"))
BLOCKS = HEADINGS.union(
    LISTS,
    """
    address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li listing main nav p pre search section summary table xmp
    """.split(),
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_SCOPES = CELLS | {
    "applet",
    "button",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
}
_TABLE_SCOPES = frozenset(("table", "template"))
_SPECIAL = BLOCKS | _SCOPES | TABLE_PARTS
_SKIP_FIRST_LINE_FEED = frozenset(("listing", "pre", "textarea"))
_INERT = frozenset(("noscript", "template"))
_DOCUMENT_PARTS = frozenset(("html", "head", "body"))

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "a": ({"a"}, _SPECIAL),
    "button": ({"button"}, _SCOPES),
    "li": ({"li"}, _SCOPES | LISTS),
    "option": ({"option"}, _SPECIAL),
    "optgroup": ({"option", "optgroup"}, _SPECIAL),
    "tr": (TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SPECIAL)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SPECIAL)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPES)),
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, (TABLE_PARTS, _TABLE_SCOPES)),
}

_LONG_CHAR_REFERENCE_PATTERN = re.compile(r"&#(\d{9,})")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


@dataclass(frozen=True)
class Page:
    body: Element
    style_sheets: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and closing open elements at EOF."""
    html = (
        html.lstrip("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    # Truncate long references: int() rejects thousands of digits, and eight exceed any code point.
    html = _LONG_CHAR_REFERENCE_PATTERN.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.page


class _TreeBuilder(HTMLParser):
    """Build the element tree. There is no ``head`` node, as its content is invisible anywhere."""

    def __init__(self) -> None:
        super().__init__()
        self.page = Page(Element("body"), [])
        self._open = [self.page.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._interrupted: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_PARTS or (tag in TABLE_PARTS and not self._depths["table"]):
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
        while tag in _IMPLIED_ENDS and self._close(*_IMPLIED_ENDS[tag]):
            pass
        if tag in TABLE_PARTS:
            while (
                self._open[-1].tag not in TABLE_PARTS | _TABLE_SCOPES
                and len(self._open) > 1
            ):
                self._pop()
            if tag in CELLS and self._open[-1].tag != "tr":
                self._add(Element("tr"))
        elif tag == "a":
            self._forget_interrupted(tag)
        self._add(Element(tag, {name: value or "" for name, value in reversed(attrs)}))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Handle a self-closing tag. The slash closes the element only in SVG and MathML."""
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and (self._depths["svg"] or self._depths["math"]):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" or tag in TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPES)
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPES)
        elif tag == "li":
            self._close(*_IMPLIED_ENDS[tag])
        elif tag in ("p", "br"):
            if not self._close({tag}, _SCOPES):
                self._open[-1].children.append(Element(tag))
        elif tag in _FORMATTING:
            if not self._forget_interrupted(tag) and not self._close({tag}, _SPECIAL):
                self._end_misnested(tag)
        elif tag in _INERT:
            self._close({tag}, ())
        else:
            self._close({tag}, _SPECIAL if tag == "span" else _SCOPES)

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag in _SKIP_FIRST_LINE_FEED and not self._open[-1].children:
            data = data.removeprefix("\n")
        if not data.isspace():
            while self._interrupted:
                formatting = self._interrupted.pop()
                self._add(Element(formatting.tag, formatting.attributes))
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as HTML does; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _add(self, element: Element) -> None:
        self._open[-1].children.append(element)
        if element.tag == "style" and not any(map(self._depths.get, _INERT)):
            self.page.style_sheets.append(element)
        if element.tag not in _VOID:
            self._push(element)

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop(self) -> Element:
        self._depths[self._open[-1].tag].pop()
        return self._open.pop()

    def _innermost(self, tags: set[str]) -> int:
        depth = 0
        for depths in filter(None, map(self._depths.get, tags)):
            depth = max(depth, depths[-1])
        return depth

    def _depth_of(self, tags: set[str], boundary_tags: set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        if self._open[-1].tag in tags:
            return len(self._open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(boundary_tags) else 0

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close an element and its open descendants, queueing formatting ones to be reopened."""
        depth = self._depth_of(tags, boundary_tags)
        if depth:
            *descendants, closed = (self._pop() for _ in range(len(self._open) - depth))
            if descendants:
                self._interrupt(descendants)
            if closed.tag in _SCOPES or closed.tag in TABLE_PARTS:
                self._interrupted.clear()
        return bool(depth)

    def _interrupt(self, closed: list[Element]) -> None:
        pending = self._interrupted + [
            element for element in closed if element.tag in _FORMATTING
        ]
        self._interrupted, counts = [], Counter()
        for element in pending:
            key = element.tag, frozenset(element.attributes.items())
            counts[key] += 1
            if counts[key] <= _MAX_IDENTICAL_FORMATTING_ELEMENTS:
                self._interrupted.append(element)

    def _forget_interrupted(self, tag: str) -> bool:
        previous_count = len(self._interrupted)
        self._interrupted = [
            element for element in self._interrupted if element.tag != tag
        ]
        return len(self._interrupted) < previous_count

    def _end_misnested(self, tag: str) -> None:
        """Move blocks out of misnested formatting: ``<b>1<p>2</b>3`` -> ``<b>1</b><p><b>2</b>3``."""
        depth = self._depth_of({tag}, _SCOPES)
        if not depth:
            return
        *descendants, formatting = (self._pop() for _ in range(len(self._open) - depth))
        for element in reversed(descendants):
            self._push(element)
        for parent, child in zip(self._open[depth - 1 :], self._open[depth:]):
            parent.children.append(formatting.children.pop())
            formatting = Element(tag, formatting.attributes, child.children)
            child.children = [formatting]
