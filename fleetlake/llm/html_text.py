"""Extract the visible text from HTML pages, with a layout similar to a text browser's."""

import re
import unicodedata
from collections.abc import Generator, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.llm.html_style import Styles
from fleetlake.llm.html_tree import (
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_page,
)
from fleetlake.llm.texts import map_texts

MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1000
"""Padding is capped at these widths. A longer cell is not truncated and shifts only its own line."""
MAX_INDENT = 256
"""Lists and quotes beyond this column keep all lines and markers, but are indented no further."""

_LINE, _PARAGRAPH = 1, 2
_SPACED_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
_BOXED_DISPLAYS = {"inline-block", "inline-flex", "table-cell"}
_PRESERVE_WHITESPACE_MODES = {"pre", "pre-wrap", "break-spaces"}
_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_COLUMN_GAP = 2
_INDENT = "    "
_LEFT_PADDING_RATIOS = {"center": 0.5, "end": 1, "right": 1}
# ``input`` types that do not display their value as text.
_TEXTLESS_INPUTS = frozenset(
    "checkbox color file hidden image password radio range".split()
)
# Roman numerals, including subtractive pairs, in descending order.
_ROMAN_SYMBOLS = "m cm d cd c xc l xl x ix v iv i".split()
_ROMAN_VALUES = 1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace the ``text`` column with the visible text of the HTML in ``html_col``.

    Scripts, styles, comments, closed ``details`` and content hidden by an attribute or a style are
    dropped; menus and footers are visible and are kept. Whitespace is collapsed except in
    preformatted text. Blocks start a new line, and paragraphs, headings, lists and tables are
    separated by a blank line. List items get the bullet, number or letter of their list style, and
    table cells are padded into left-, right- or centre-aligned columns. Form fields are rendered
    as their values.

    Null or empty HTML yields an empty string, and malformed HTML is repaired, never rejected. Each
    row, including duplicates, is rendered in full and independently, without a shuffle.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array([render_page(page) for page in batch.to_pylist()], pa.string())

    return pages.withColumn("text", map_texts(render_batch, "string", html_col))


def render_page(html: str) -> str:
    page = parse_page(html)
    context = _Context(Styles.from_sheets(page.style_sheets))
    return "\n".join(_run_trampoline(_render_lines(page.body, context)))


def _run_trampoline(root: Generator) -> list[str]:
    """Run nested generators on an explicit stack, so deep pages cannot hit the recursion limit.

    A generator calls another by yielding it, and receives its return value through ``send``.
    """
    stack, result = [root], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


class _Context(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    styles: Styles
    is_visible: bool = True
    white_space: str = "normal"
    text_align: str = "left"
    list_style: str = "disc"
    in_list: bool = False
    indent: int = 0

    def within(self, style: dict[str, str], styles: Styles) -> "_Context":
        """Return the context for an element's children, given the element's own style."""
        overrides = {} if styles is self.styles else {"styles": styles}
        for name, value in style.items():
            if name == "visibility" and value != "inherit":
                overrides["is_visible"] = value not in ("hidden", "collapse")
            elif (
                name in ("white-space", "text-align", "list-style")
                and value != "inherit"
            ):
                overrides[name.replace("-", "_")] = value
        return self._replace(**overrides) if overrides else self


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    text_align: str


class _TextFlow:
    """A text buffer that defers spaces and line breaks until more text is written."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def write(self, text: str, white_space: str) -> None:
        if white_space in _PRESERVE_WHITESPACE_MODES or white_space == "pre-line":
            for line_index, line in enumerate(text.split("\n")):
                self._breaks += line_index > 0
                if white_space == "pre-line":
                    self.write(line, "normal")
                else:
                    self._set(line)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._space |= text.startswith(" ")
            self._set(text.strip(" "))
            self._space |= text.endswith(" ")

    def separate(self, breaks: int) -> None:
        """Request at least ``breaks`` line breaks; adjacent margins collapse to the larger one."""
        self._breaks = max(self._breaks, breaks)

    def write_block(
        self, lines: list[str], first_prefix: str = "", indent: int = 0
    ) -> None:
        self.separate(_LINE)
        if lines:
            self._set(first_prefix + ("\n" + " " * indent).join(lines))
        self.separate(_LINE)

    def lines(self) -> list[str]:
        text = "".join(self._parts).rstrip()
        return [line.rstrip() for line in text.split("\n")] if text else []

    def _set(self, text: str) -> None:
        if text:
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(text)
            self._breaks, self._space = 0, False


def _iter_displayed_children(parent: Element, context: _Context) -> Iterator[tuple]:
    """Yield ``(child, display, context)`` for each child that takes part in the layout."""
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ][:1]
    for child in children:
        if isinstance(child, str):
            yield child, "inline", context
            continue
        style, styles = context.styles.of(child)
        if style.get("display") != "none" and style.get("opacity") not in ("0", "0.0"):
            yield child, style.get("display", "inline"), context.within(style, styles)


def _render_lines(element: Element, context: _Context) -> Generator:
    flow = _TextFlow()
    yield _render_children(element, flow, context)
    return flow.lines()


def _render_children(parent: Element, flow: _TextFlow, context: _Context) -> Generator:
    return _render_displayed_children(
        parent, list(_iter_displayed_children(parent, context)), flow
    )


def _render_indented(
    element: Element, prefix: str, flow: _TextFlow, context: _Context
) -> Generator:
    indent = len(prefix) if context.indent < MAX_INDENT else 0
    lines = yield _render_lines(
        element, context._replace(indent=context.indent + indent)
    )
    flow.write_block(lines, prefix if indent else prefix.lstrip(), indent)


def _render_displayed_children(
    parent: Element, children: list[tuple], flow: _TextFlow
) -> Generator:
    item_numbers = _item_numbers(parent, [child for child, _, _ in children])
    for child, display, context in children:
        if isinstance(child, str):
            flow.write(child if context.is_visible else " ", context.white_space)
            continue
        is_spaced = child.tag in _SPACED_TAGS and not (
            child.tag in LISTS and context.in_list
        )
        margin = (
            0 if display not in _BLOCK_DISPLAYS else _PARAGRAPH if is_spaced else _LINE
        )
        flow.separate(margin)
        if child.tag == "br":
            flow.write("\n", "pre")
        elif child.tag == "table":
            yield _render_table(child, flow, context)
        elif child.tag == "li" and margin:
            marker = _format_list_marker(next(item_numbers), context.list_style)
            yield _render_indented(child, marker, flow, context._replace(in_list=True))
        elif child.tag == "input":
            has_text = child.attributes.get("type", "").lower() not in _TEXTLESS_INPUTS
            if has_text and context.is_visible:
                flow.write(f" {child.attributes.get('value', '')} ", "normal")
        elif child.tag in ("blockquote", "dd") and margin:
            yield _render_indented(child, _INDENT, flow, context)
        else:
            yield _render_children(child, flow, context)
            if child.tag in ("button", "li") or display in _BOXED_DISPLAYS:
                flow.write(" ", "normal")
        flow.separate(margin)


def _item_numbers(parent: Element, children: list[Element | str]) -> Iterator[int]:
    """Yield the ordinal value of each ``li`` child."""
    items = [child for child in children if getattr(child, "tag", "") == "li"]
    step = -1 if "reversed" in parent.attributes else 1
    number = _parse_int_attribute(parent, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _parse_int_attribute(item, "value", number)
        yield number
        number += step


def _format_list_marker(number: int, list_style: str) -> str:
    """Format a list marker, using digits for numbers outside the alphabetic or Roman range."""
    case, _, system = list_style.partition("-")
    if case not in ("decimal", "lower", "upper"):
        return "" if list_style == "none" else "* "
    label = ""
    if system in ("alpha", "latin") and number > 0:
        while number:
            number, letter_index = divmod(number - 1, 26)
            label = chr(ord("a") + letter_index) + label
    elif system == "roman" and 0 < number < 4000:
        for symbol, value in zip(_ROMAN_SYMBOLS, _ROMAN_VALUES):
            count, number = divmod(number, value)
            label += symbol * count
    else:
        label = str(number)
    return f"{label.upper() if case == 'upper' else label}. "


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_table(table: Element, flow: _TextFlow, context: _Context) -> Generator:
    """Render a table, placing the caption and any content outside its cells above the grid."""
    sections = {"thead": [], "tbody": [], "tfoot": []}
    non_cell_content = []

    def collect_rows(
        parent: Element, section: str, parent_context: _Context
    ) -> Generator:
        for child, display, child_context in _iter_displayed_children(
            parent, parent_context
        ):
            tag = getattr(child, "tag", "")
            if tag in ROW_GROUPS:
                yield collect_rows(child, tag, child_context)
            elif tag == "tr":
                sections[section].append([])
                yield collect_rows(child, section, child_context)
            elif tag in CELLS and parent.tag == "tr":
                lines = yield _render_lines(child, child_context)
                sections[section][-1].append((child, lines, child_context.text_align))
            else:
                non_cell_content.append((child, display, child_context))

    yield collect_rows(table, "tbody", context)
    yield _render_displayed_children(table, non_cell_content, flow)
    flow.write_block(
        _align_grid(_place_cells([row for rows in sections.values() for row in rows]))
    )


def _place_cells(rows: list[list[tuple[Element, list[str], str]]]) -> list[list[_Cell]]:
    """Assign each cell to the first column not occupied by an earlier colspan or rowspan."""
    grid, occupied_until = [], {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element, lines, text_align in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            colspan = max(
                1,
                min(
                    _parse_int_attribute(element, "colspan", 1),
                    MAX_TABLE_WIDTH - column,
                ),
            )
            rowspan = _parse_int_attribute(element, "rowspan", 1) or len(rows)
            if rowspan > 1:
                occupied_until.update(
                    dict.fromkeys(range(column, column + colspan), row_index + rowspan)
                )
            cells.append(_Cell(column, colspan, lines, text_align))
            column += colspan
        grid.append(cells)
    return grid


def _align_grid(grid: list[list[_Cell]]) -> list[str]:
    cells = sorted(
        (cell for row in grid for cell in row if cell.lines), key=lambda cell: cell.span
    )
    if len(cells) == 1 and cells[0].text_align not in _LEFT_PADDING_RATIOS:
        return cells[0].lines
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, lines, _ in cells:
        required_width = (
            min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[column + span - 1] += max(
            0, required_width - sum(widths[column : column + span])
        )
    offsets = [min(start, MAX_TABLE_WIDTH) for start in accumulate(widths, initial=0)]

    aligned_lines = []
    for row in grid:
        parts = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
        line_widths = [0] * len(parts)
        for column, span, lines, text_align in row:
            for i, line in enumerate(lines):
                slack = max(
                    0,
                    offsets[column + span]
                    - offsets[column]
                    - _COLUMN_GAP
                    - _display_width(line),
                )
                start = offsets[column] + int(
                    slack * _LEFT_PADDING_RATIOS.get(text_align, 0)
                )
                padding = max(
                    start - line_widths[i], _COLUMN_GAP if line_widths[i] else 0
                )
                parts[i].append(" " * padding + line)
                line_widths[i] += padding + _display_width(line)
        aligned_lines += map("".join, parts)
    return aligned_lines


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    wide_count = sum(
        unicodedata.east_asian_width(character) in "WF" for character in line
    )
    return len(line) + wide_count - sum(map(bool, map(unicodedata.combining, line)))
