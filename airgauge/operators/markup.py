"""Extraction of elements from saved pages with the standard library's HTML parser.

Python only extracts the required elements from each page, in Arrow batches. They are interpreted
in Spark by :mod:`~airgauge.operators.vintage` and :mod:`~airgauge.operators.releases`.
"""

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import suppress
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from airgauge.functions.text import WHITESPACE
from airgauge.operators.scaling import repartition_if_small

# Pickle the parsers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that have no end tag or content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CODE_TAGS = frozenset({"script", "style"})

# Python rejects integers with thousands of digits. Eight digits already exceed the max code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def parse_pages(
    pages: DataFrame,
    output_col: str,
    type_ddl: str,
    parse_page: Callable[[str | None], list],
) -> DataFrame:
    """Replace ``html`` with a column of ``parse_page`` results, parsing each page once."""
    data_type = DataType.fromDDL(type_ddl)
    arrow_type = to_arrow_type(data_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = pa.array(
                [parse_page(html.as_py()) for html in batch["html"]], arrow_type
            )
            yield batch.drop_columns("html").append_column(output_col, parsed)

    schema = StructType(
        [*pages.drop("html").schema, StructField(output_col, data_type)]
    )
    # A truncated download may end in an incomplete UTF-8 sequence, which Python cannot decode.
    return (
        repartition_if_small(pages)
        .withColumn("html", make_valid_utf8("html"))
        .mapInArrow(parse_batches, schema)
    )


class _StopParsing(Exception):
    """Raised to stop early when the rest of the page cannot change the parser's result."""


class _BaseParser(HTMLParser):
    """Base parser that tracks open elements and text nodes for subclasses to extract from.

    An end tag closes the nearest matching open element and its open descendants, and is ignored
    if there is no match. Unclosed elements are closed at the end of the page.
    """

    def __init__(self) -> None:
        super().__init__()
        self.pieces: list[str] = []
        self.stack: list[tuple[str, list]] = []
        self.open_count: Counter[str] = Counter()
        self._within_piece = False

    def opened(self, tag: str, attributes: list) -> None:
        """Called for each non-void start tag, while ``stack`` holds the element's ancestors."""

    def closed(self, tag: str) -> None:
        """Called when an element closes, while ``stack`` holds its ancestors."""

    def read(self, html: str | None) -> None:
        """Parse a page, tolerating malformed markup as a browser would."""
        with suppress(_StopParsing):
            self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html or ""))
            self.close()
            while self.stack:
                self._pop()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._within_piece = False
        if tag not in VOID_TAGS:
            self.opened(tag, attrs)
            self.stack.append((tag, attrs))
            self.open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._within_piece = False
        if self.open_count[tag]:
            while self._pop() != tag:
                pass

    def handle_comment(self, data: str) -> None:
        self._within_piece = False

    def handle_data(self, data: str) -> None:
        if self._within_piece:
            self.pieces[-1] += data
        elif not self.stack or self.stack[-1][0] not in CODE_TAGS:
            self.pieces.append(data)
            self._within_piece = True

    def _pop(self) -> str:
        tag, _ = self.stack.pop()
        self.open_count[tag] -= 1
        self.closed(tag)
        return tag


class _NestedTableParser(_BaseParser):
    def __init__(self, column: int, last_row: int | None) -> None:
        super().__init__()
        self.cells: list[str | None] = []
        self._column, self._last_row = column, last_row
        self._cells_in_row = 0
        self._wanted: dict[int, tuple[int, int]] = {}

    def opened(self, tag: str, attributes: list) -> None:
        if tag == "tr" and self.open_count["table"] == 2:
            if len(self.cells) == self._last_row and not self._wanted:
                raise _StopParsing
            self.cells.append(None)
            self._cells_in_row = 0
        elif tag == "td" and self.open_count["table"] == 2 and self.cells:
            self._cells_in_row += 1
            if self._cells_in_row == self._column:
                self._wanted[len(self.stack)] = (len(self.cells) - 1, len(self.pieces))

    def closed(self, tag: str) -> None:
        if len(self.stack) in self._wanted:
            row_index, text_start = self._wanted.pop(len(self.stack))
            self.cells[row_index] = "".join(self.pieces[text_start:])
        elif tag == "table" and self.open_count["table"] == 1:
            raise _StopParsing


def nested_table_column(
    html: str | None, column: int, last_row: int | None = None
) -> list[str | None]:
    """Return the text of the ``column``-th ``td``, or None, for each row of the first nested table.

    Rows and columns are one-based. Pass ``last_row`` to stop parsing after that row.
    """
    parser = _NestedTableParser(column, last_row)
    parser.read(html)
    return parser.cells[:last_row]


class _BlockParser(_BaseParser):
    TAGS = frozenset({"p", "ul", "li", "select", "option"})
    LIST_OF_ITEM = {"li": "ul", "option": "select"}

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[dict] = []
        self._open: list[tuple[dict, int]] = []

    def opened(self, tag: str, attributes: list) -> None:
        if tag not in self.TAGS:
            return
        parent_id = dict(self.stack[-1][1]).get("id") if self.stack else None
        block = {
            "tag": tag,
            "id": dict(attributes).get("id"),
            "parent_id": parent_id,
            "items": [],
        }
        if tag in self.LIST_OF_ITEM:
            for ancestor, _ in self._open:
                if ancestor["tag"] == self.LIST_OF_ITEM[tag]:
                    ancestor["items"].append(block)
        self.blocks.append(block)
        self._open.append((block, len(self.pieces)))

    def closed(self, tag: str) -> None:
        if tag in self.TAGS:
            block, text_start = self._open.pop()
            block["text"] = "".join(
                text.strip(WHITESPACE) for text in self.pieces[text_start:]
            )


BLOCKS_SCHEMA = """
    array<struct<tag: string, id: string, parent_id: string, text: string, items: array<string>>>
"""


def page_blocks(html: str | None) -> list[dict]:
    """Return the ``p``, ``ul``, ``select`` and ``option`` elements in document order.

    The result matches ``BLOCKS_SCHEMA``. ``text`` concatenates an element's trimmed text nodes
    without a separator. ``items`` holds the texts of a list's ``li`` or a select's ``option``
    elements at any depth.
    """
    parser = _BlockParser()
    parser.read(html)
    return [
        block | {"items": [item["text"] for item in block["items"]]}
        for block in parser.blocks
        if block["tag"] != "li"
    ]
