"""Extract visible text from HTML pages, preserving blocks, lists and table alignment."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)
from starmill.llm.texts import map_texts

# Tags that default browser stylesheets render with margins, indentation or preserved whitespace.
BLANK_LINE_TAGS = {
    *HEADING_TAGS,
    *LIST_TAGS,
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
}
LINE_BREAK_TAGS = {*BLOCK_TAGS, *CELL_TAGS, "caption", "option", "tr"}
INDENTED_TAGS = {"blockquote", "dd"}
PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}

INDENT = "  "
COLUMN_GAP = 2

# Longer lines overflow their column, so one very wide cell does not pad every other row.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 100

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(
    pages_df: DataFrame, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Return ``page_id``, ``title`` and all visible ``text`` per row, in one pass without a shuffle.

    Paragraphs and headings are separated by a blank line, and other blocks by a line break. List
    items get a bullet or number, and table cells are padded into columns. Scripts, comments and
    content hidden by attributes or simple CSS rules are excluded.

    Malformed HTML of any length or nesting depth is repaired as in a browser. A null or empty page
    yields an empty title and text. Null and duplicate ids pass through.
    """
    result_type = pa.struct([("title", pa.string()), ("text", pa.string())])

    def render_batch(pages: pa.Array) -> pa.Array:
        return pa.array([render(html) for html in pages.to_pylist()], result_type)

    rendered = map_texts(render_batch, "title string, text string", html_col).alias(
        "shown"
    )
    return pages_df.select(F.col(id_col).alias("page_id"), rendered).select(
        "page_id", "shown.*"
    )


def render(html: str) -> tuple[str, str]:
    """Return the title and visible text of one page."""
    page = Page(html)
    return _COLLAPSIBLE_WHITESPACE.sub(" ", page.title).strip(), "\n".join(
        _TextBox().lay_out(page.root.children)
    )


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    alignment: str


class _TextBox:
    """Builds the text lines of one layout box: the page, a list item, a blockquote or a table cell."""

    def __init__(self, in_list_item: bool = False):
        self._lines: list[str] = []
        self._line: list[str] = []
        self._blanks = 0
        self._in_item = in_list_item
        self._number, self._step = None, 1

    def lay_out(self, nodes: list, preformatted: bool = False) -> list[str]:
        self._add(nodes, preformatted)
        self._break(blank=False)
        return self._lines

    def _add(self, nodes: list, preformatted: bool) -> None:
        for node in nodes:
            if not isinstance(node, str):
                self._element(node, preformatted)
            elif preformatted:
                *complete_lines, remainder = node.split("\n")
                for text in complete_lines:
                    self._line.append(text)
                    self._end_line()
                self._line += [remainder] if remainder else []
            else:
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", node)
                if not self._line or self._line[-1].endswith(" "):
                    text = text.lstrip(" ")
                self._line += [text] if text else []

    def _element(self, element: Element, preformatted: bool) -> None:
        tag = element.tag
        display = element.style.get("display")
        white_space = element.style.get(
            "white-space", "pre" if preformatted or tag in PREFORMATTED_TAGS else ""
        )
        preformatted = white_space.startswith("pre")
        if tag == "br":
            return self._end_line()
        if display not in BLOCK_DISPLAYS and (
            tag not in LINE_BREAK_TAGS or display == "inline"
        ):
            return self._add(element.children, preformatted)
        needs_blank_line = tag in BLANK_LINE_TAGS and not (
            tag in LIST_TAGS and self._in_item
        )
        self._break(needs_blank_line)
        if tag == "table":
            self._table(element, preformatted)
        elif tag in LIST_TAGS:
            self._list(element, preformatted)
        elif tag == "li":
            self._hang(
                self._marker(element),
                _TextBox(True).lay_out(element.children, preformatted),
            )
        elif tag in INDENTED_TAGS:
            self._hang(INDENT, _TextBox().lay_out(element.children, preformatted))
        else:
            self._add(element.children, preformatted)
        return self._break(needs_blank_line)

    def _list(self, element: Element, preformatted: bool) -> None:
        outer_numbering = self._number, self._step
        self._step = -1 if "reversed" in element.attributes else 1
        default_start = len(_find_children(element, {"li"})) if self._step < 0 else 1
        self._number = (
            _get_int_attribute(element, "start", default_start)
            if element.tag == "ol"
            else None
        )
        self._add(element.children, preformatted)
        self._number, self._step = outer_numbering

    def _marker(self, item: Element) -> str:
        if self._number is None:
            return "- "
        number = _get_int_attribute(item, "value", self._number)
        self._number = number + self._step
        return f"{number}. "

    def _table(self, table: Element, preformatted: bool) -> None:
        """Render the caption and any content outside cells, then the header, body and footer rows."""
        row_groups = [table, *_find_children(table, ROW_GROUP_TAGS)]
        row_groups.sort(key=lambda group: {"thead": -1, "tfoot": 1}.get(group.tag, 0))
        rows = [row for group in row_groups for row in _find_children(group, {"tr"})]
        for container in row_groups + rows:
            structural_tags = (
                CELL_TAGS if container.tag == "tr" else {"tr", *ROW_GROUP_TAGS}
            )
            self._add(
                [
                    node
                    for node in container.children
                    if _tag(node) not in structural_tags
                ],
                preformatted,
            )
        self._break(blank=False)

        grid, occupied_until = [], {}
        for row_index, row in enumerate(rows):
            grid.append([])
            column = 0
            for cell in _find_children(row, CELL_TAGS):
                while occupied_until.get(column, 0) > row_index:
                    column += 1
                end_column = column + min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
                )
                end_row = row_index + (
                    _get_int_attribute(cell, "rowspan", 1) or len(rows)
                )
                occupied_until |= dict.fromkeys(range(column, end_column), end_row)
                lines = _TextBox().lay_out(cell.children, preformatted)
                alignment = cell.style.get("text-align") or cell.attributes.get(
                    "align", ""
                )
                grid[-1].append(_Cell(column, end_column, lines, alignment.lower()))
                column = end_column
        self._hang("", list(_format_table(grid)))

    def _hang(self, marker: str, lines: list[str]) -> None:
        """Append a nested box's lines with a hanging indent, prefixing the first with ``marker``."""
        for line_index, line in enumerate(lines):
            self._line = [" " * len(marker) if line_index else marker, line]
            self._end_line()

    def _break(self, blank: bool) -> None:
        if self._line:
            self._end_line()
        self._blanks = max(self._blanks, blank)

    def _end_line(self) -> None:
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(), []
        if line:
            self._lines += [""] * self._blanks * bool(self._lines) + [line]
        self._blanks = 0 if line else self._blanks + 1


def _format_table(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, sizing each column to its widest cell."""
    cells = [cell for row in grid for cell in row if cell.lines]
    widths = [0] * max((cell.end_column for cell in cells), default=0)
    for first_column, end_column, lines, _ in sorted(
        cells, key=lambda cell: cell.end_column - cell.first_column
    ):
        required_width = (
            min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[end_column - 1] += max(
            required_width - sum(widths[first_column:end_column]), 0
        )
    offsets = [0, *accumulate(widths)]
    for row in grid:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for first_column, end_column, lines, alignment in row:
            for line_index, line in enumerate(lines):
                free_width = max(
                    offsets[end_column]
                    - COLUMN_GAP
                    - offsets[first_column]
                    - _display_width(line),
                    0,
                )
                start = offsets[first_column] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(alignment, 0)
                padding = max(
                    start - line_widths[line_index],
                    COLUMN_GAP if line_parts[line_index] else 0,
                )
                line_parts[line_index] += [" " * padding, line]
                line_widths[line_index] += padding + _display_width(line)
        yield from map("".join, line_parts)


def _display_width(line: str) -> int:
    """Return a line's display width, counting wide characters as two and combining marks as zero."""
    if line.isascii():
        return len(line)
    spacing_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in spacing_chars
    )


def _tag(node: Element | str) -> str | None:
    return None if isinstance(node, str) else node.tag


def _find_children(element: Element, tags: set[str]) -> list[Element]:
    return [child for child in element.children if _tag(child) in tags]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
