"""Extract all visible text from web pages, laid out as a text browser would render it.

Paragraphs are separated by blank lines, list items get markers and hanging indents, and table cells are padded into
columns. Boilerplate is not removed. Visibility is determined by tags, attributes and inline styles; style sheets and
scripts are not evaluated.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import PassthroughFrame, sanitize_text, limit_arrow_batch_size
from tillhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse,
)

_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_LINE_BREAKING_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = 2
# Wider cells overflow their column and larger spans are clamped; otherwise padding could far exceed the text.
_MAX_COLUMN_WIDTH = 80
_MAX_SPAN = 100


def with_visible_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``. Needs no shuffle, and a task holds one parse tree at a time.

    Malformed markup is repaired, never rejected, and pages are never truncated. A null or empty page yields empty
    text, and a missing title yields null. All rows are preserved, including duplicates, and empty input returns an
    empty result. Existing columns with the same names as the output columns are replaced.
    """
    limit_arrow_batch_size(pages.sparkSession)
    passthrough = PassthroughFrame(
        pages, page=render_html_column(sanitize_text(html_col))
    )
    return passthrough.restore(
        passthrough.rows, title=F.col("page.title"), text=F.col("page.text")
    )


def render_html_column(html: Column) -> Column:
    """Render an HTML column to a struct of ``title`` and ``text``. The column must not contain nulls."""

    def render_batch(pages: pa.Array) -> pa.Array:
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array([render(page.as_py()) for page in pages], result_type)

    return F.arrow_udf(render_batch, "title string, text string")(html)


def render(html: str) -> tuple[str | None, str]:
    """Return one page's title and visible text."""
    body, title = parse(html)
    return title, "\n".join(_TextFlow().lines_of(body, visible=True))


class _TextFlow:
    """Lays out one block container as lines. Inline text is buffered until a block or line break flushes it."""

    def __init__(self, preformatted: bool = False, in_list: bool = False) -> None:
        self._preformatted = preformatted
        self._in_list = in_list
        self._lines: list[str] = []
        self._inline: list[str] = []
        self._gap_due = False

    def lines_of(self, container: Element, visible: bool) -> list[str]:
        self._add_children(container, visible)
        self._end_line()
        nonempty_indices = [index for index, line in enumerate(self._lines) if line]
        return (
            self._lines[nonempty_indices[0] : nonempty_indices[-1] + 1]
            if nonempty_indices
            else []
        )

    def _add_children(self, parent: Element, visible: bool) -> None:
        children = parent.children
        if parent.tag == "details" and "open" not in parent.attributes:
            children = [child for child in children if _tag(child) == "summary"][:1]
        markers = _number_list_items(parent) if parent.tag == "ol" else {}
        for child in children:
            if isinstance(child, str):
                self._inline.append(child if visible else " ")
            elif child.is_displayed:
                self._add(child, _is_visible(child, visible), markers.get(child, "- "))

    def _add(self, element: Element, visible: bool, marker: str) -> None:
        tag = element.tag
        display = element.style.get("display")
        if tag == "br":
            self._end_line(even_if_empty=True)
            return
        if tag != "table" and (
            display.startswith(("inline", "contents"))
            if display
            else tag not in _LINE_BREAKING_TAGS
        ):
            self._add_children(element, visible)
            return

        has_margin = tag in SPACED_BLOCK_TAGS and not (
            tag in LIST_TAGS and self._in_list
        )
        self._end_line()
        self._gap_due |= has_margin
        if tag == "table":
            self._add_lines(_render_table(element, visible))
        elif tag in _PREFORMATTED_TAGS or element.style.get(
            "white-space", ""
        ).startswith("pre"):
            self._add_lines(_TextFlow(preformatted=True).lines_of(element, visible))
        elif tag == "li" or tag in _INDENTS:
            prefix = _INDENTS.get(tag, marker)
            lines = _TextFlow(self._preformatted, in_list=tag == "li").lines_of(
                element, visible
            )
            self._add_lines(
                [
                    line and (" " * len(prefix) if index else prefix) + line
                    for index, line in enumerate(lines)
                ]
            )
        else:
            self._add_children(element, visible)
            self._end_line()
        self._gap_due |= has_margin

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self._inline or even_if_empty:
            text, self._inline = "".join(self._inline), []
            if even_if_empty or text.strip():
                lines = (
                    [line.rstrip() for line in text.split("\n")]
                    if self._preformatted
                    else [" ".join(text.split())]
                )
                self._add_lines(lines)

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._gap_due and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._gap_due = False


def _number_list_items(ordered_list: Element) -> dict[Element, str]:
    items = [
        child
        for child in ordered_list.children
        if _tag(child) == "li" and child.is_displayed
    ]
    step = -1 if "reversed" in ordered_list.attributes else 1
    number = ordered_list.number("start", len(items) if step < 0 else 1) - step
    markers = {}
    for item in items:
        number = item.number("value", number + step)
        markers[item] = f"{number}. "
    return markers


def _render_table(table: Element, visible: bool) -> list[str]:
    """Render a table as aligned columns, with its caption and any other content outside the cells above it."""
    non_cell_content, rows = Element("div"), []

    def collect_rows(parent: Element, visible: bool) -> None:
        for child in sorted(
            parent.children,
            key=lambda child: {"thead": -1, "tfoot": 1}.get(_tag(child), 0),
        ):
            if _tag(child) and not child.is_displayed:
                continue
            if _tag(child) in CELL_TAGS and rows:
                rows[-1].append(
                    (child, _TextFlow().lines_of(child, _is_visible(child, visible)))
                )
            elif _tag(child) == "tr" or _tag(child) in ROW_GROUP_TAGS:
                if child.tag == "tr":
                    rows.append([])
                collect_rows(child, _is_visible(child, visible))
            else:
                non_cell_content.children.append(child)

    collect_rows(table, visible)
    return _TextFlow().lines_of(non_cell_content, visible) + _align_cells(rows)


def _align_cells(rows: list[list[tuple[Element, list[str]]]]) -> list[str]:
    """Align rows of (cell, lines) pairs into columns, skipping columns occupied by an earlier rowspan."""
    layout = []
    widths = defaultdict(int)
    occupied_until = {}
    for row, cells in enumerate(rows):
        column, fragments_by_line = 0, defaultdict(list)
        for cell, lines in cells:
            while occupied_until.get(column, 0) > row:
                column += 1
            colspan, rowspan = (
                min(max(cell.number(attr, 1), 1), _MAX_SPAN)
                for attr in ("colspan", "rowspan")
            )
            width = (
                min(max(map(len, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
                if lines
                else 0
            )
            for spanned in range(column, column + colspan):
                widths[spanned], occupied_until[spanned] = (
                    max(widths[spanned], -(-width // colspan)),
                    row + rowspan,
                )
            for index, line in enumerate(lines):
                fragments_by_line[index].append((column, line))
            column += colspan
        layout += fragments_by_line.values()

    column_offsets = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0))),
    ]
    lines = []
    for fragments in layout:
        line = ""
        for column, fragment in fragments:
            line += (
                " "
                * max(column_offsets[column] - len(line), _COLUMN_GAP if line else 0)
                + fragment
            )
        lines.append(line.rstrip())
    return lines


def _tag(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag


def _is_visible(element: Element, parent_visible: bool) -> bool:
    """Resolve CSS ``visibility``. Unlike ``display``, it is inherited and a descendant can override it."""
    return {"visible": True, "hidden": False, "collapse": False}.get(
        element.style.get("visibility"), parent_visible
    )
