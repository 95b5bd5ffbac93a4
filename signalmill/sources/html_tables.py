"""Extract table cells from HTML pages."""

import re
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from signalmill.operators.python_rows import flat_map_rows

_TAG_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+(?:>|\Z)"""
_HIDDEN_MARKUP = rf"<!--.*?(?:-->|\Z)|<script{_TAG_NAME_END}.*?(?:</script\s*>|\Z)|<style{_TAG_NAME_END}.*?(?:</style\s*>|\Z)"
_ANY_TAG = rf"<(?:/?[a-z]|[!?]){_TAG_REST}"
# Match other markup too, so that table tags inside comments, scripts and attribute values are skipped.
TABLE_TAG = re.compile(
    rf"(?is)<(/?)(table|thead|tbody|tfoot|tr|td|th){_TAG_NAME_END}{_TAG_REST}|{_HIDDEN_MARKUP}|{_ANY_TAG}"
)
INLINE_MARKUP = re.compile(
    rf"(?is)</?(br){_TAG_NAME_END}{_TAG_REST}|{_HIDDEN_MARKUP}|{_ANY_TAG}"
)

CELL_TYPE = "struct<table_idx: int, row_idx: int, cell_idx: int, is_header: boolean, cell_text: string>"


@dataclass
class _OpenTable:
    index: int
    row: int = -1
    cell: int = -1
    in_row: bool = False
    cell_start: int | None = None
    is_header: bool = False


def _plain_text(markup: str) -> str:
    if "<" in markup:
        markup = INLINE_MARKUP.sub(lambda tag: " " if tag[1] else "", markup)
    return " ".join(unescape(markup).split())


def _scan_page(
    html: str, table_filter: int | None, column_filter: int | None
) -> tuple[int, list[tuple]]:
    n_tables, open_tables, cells = 0, [], []

    def close_cell(table: _OpenTable, end: int) -> None:
        if table.cell_start is not None:
            text = _plain_text(html[table.cell_start : end])
            cells.append((table.index, table.row, table.cell, table.is_header, text))
            table.cell_start = None

    for tag in TABLE_TAG.finditer(html):
        closing, name = tag[1], (tag[2] or "").lower()
        if name == "table" and not closing:
            open_tables.append(_OpenTable(n_tables))
            n_tables += 1
        elif name and open_tables:
            table = open_tables[-1]
            close_cell(table, tag.start())
            if name == "table":
                open_tables.pop()
            elif name not in ("td", "th"):
                table.in_row = name == "tr" and not closing
                table.row, table.cell = table.row + table.in_row, -1
            elif not closing:
                table.row, table.cell, table.in_row = (
                    table.row + (not table.in_row),
                    table.cell + 1,
                    True,
                )
                if table_filter in (None, table.index) and column_filter in (
                    None,
                    table.cell,
                ):
                    table.cell_start, table.is_header = tag.end(), name == "th"
    for table in open_tables:
        close_cell(table, len(html))
    return n_tables, cells


def with_table_cells(
    pages: DataFrame, table: int | None = None, column: int | None = None
) -> DataFrame:
    """Replace ``html`` with ``n_tables`` and a ``cells`` array, optionally filtered to one table or column.

    Tables, rows and cells are zero-indexed in document order, and a row belongs to its innermost table. Missing
    end tags are inferred. Cell text has markup stripped, entities decoded and whitespace collapsed.
    ``pages`` may be a streaming DataFrame.
    """
    return flat_map_rows(
        pages,
        lambda html: [_scan_page(html or "", table, column)],
        ["html"],
        f"n_tables int, cells array<{CELL_TYPE}>",
    )
