"""Parse CSV text stored in a column and cast its cells.

Spark's CSV reader binds columns by position and silently repairs malformed records. Collector files
vary in column order and must be rejected entirely when malformed, so they are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    try_element_at,
    when,
)

from airgauge.functions.columns import ColumnOrName, as_column, bind_once
from airgauge.functions.times import parse_date

# Missing-value markers written by spreadsheet and DataFrame tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A quote is special only at the start of a cell. The quantifiers are possessive, so matching takes
# linear time and constant stack space regardless of input length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINE_PATTERN = rf"(?:{_BYTE_ORDER_MARK})?+({_RECORD_PATTERN}|(?s:.++))(?:\r?\n|\z)"


def split_records(text: ColumnOrName) -> Column:
    """Parse CSV text into an array of records, header first, each an array of unquoted cells.

    Blank lines are skipped. Returns null if a quote is unterminated.
    """
    # An unterminated quote consumes the rest of the text, so only the last line can be malformed.
    lines = F.filter(
        regexp_extract_all(text, lit(_LINE_PATTERN), 1), lambda line: line.rlike(r"\S")
    )

    def parse_lines(lines: Column) -> Column:
        last_line = coalesce(try_element_at(lines, lit(-1)), lit(""))
        return when(
            last_line.rlike(rf"\A{_RECORD_PATTERN}\z"), transform(lines, _split_cells)
        )

    return bind_once(lines, parse_lines)


def _split_cells(line: Column) -> Column:
    cells = regexp_extract_all(concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def null_if_missing(cell: ColumnOrName) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    cell = as_column(cell)
    return when(~cell.isin(*MISSING_TOKENS), cell)


def coerce_integer(cell: ColumnOrName) -> Column:
    """Cast ASCII digits with an optional sign to bigint; anything else becomes null."""
    cell = as_column(cell)
    return when(cell.rlike(r"\A[+-]?[0-9]++\z"), cell.try_cast("bigint"))


def coerce_numeric(cell: ColumnOrName) -> Column:
    """Cast a plain decimal number to double; exponents, ``NaN`` and ``97.5%`` become null."""
    cell = as_column(cell)
    return when(
        cell.rlike(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"), cell.try_cast("double")
    )


_COERCIONS = {
    "string": null_if_missing,
    "bigint": coerce_integer,
    "double": coerce_numeric,
    "date": parse_date,
}


def coerce(cell: ColumnOrName, type_name: str) -> Column:
    """Cast a cell to a layout field type; missing or invalid values become null."""
    return _COERCIONS[type_name](cell)
