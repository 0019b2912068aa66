"""Operators for DataFrames that hold one whole CSV file per row.

Each file is parsed, validated and cast within its own row, so none of this needs a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    col,
    concat,
    get,
    posexplode,
    struct,
    transform,
    when,
)

from airgauge.functions.cells import coerce, split_records
from airgauge.functions.columns import bind_once
from airgauge.layouts import Field
from airgauge.operators.scaling import evaluate_once, repartition_if_small

FILE_COLUMNS = ("file_id", "folder", "file_name")

ACCEPTED = "accepted"
IGNORED = "ignored"
UNREADABLE = "unreadable"


def matches_file_prefix(prefix: str) -> Column:
    """Return whether ``file_name`` matches ``<prefix>*.csv`` (case-sensitive)."""
    return col("file_name").startswith(prefix) & col("file_name").endswith(".csv")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` and ``records``, both null if the file is unreadable.

    A file is unreadable if it is null or blank, has an unclosed quote, or has a record with more
    cells than its header.
    """

    def null_if_unreadable(lines: Column) -> Column:
        cell_counts = transform(lines, array_size)
        return when(array_max(cell_counts) == array_size(get(lines, 0)), lines)

    parsed = evaluate_once(
        repartition_if_small(files),
        "lines",
        bind_once(split_records("content"), null_if_unreadable),
    )
    return parsed.select(
        *files.drop("content").columns,
        get("lines", 0).alias("header"),
        F.slice("lines", 2, array_size("lines")).alias("records"),
    )


def find_header_index(header: str) -> Column:
    """Return the zero-based index of the first matching header cell, or -1 if there is none."""
    return (array_position("header", header) - 1).cast("int")


def get_column_values(header: str) -> Column:
    """Return an array of each record's value for this header, with null for missing cells."""
    return bind_once(
        find_header_index(header),
        lambda index: transform("records", lambda r: get(r, index)),
    )


def typed_records(fields: Sequence[Field]) -> Column:
    """Return a parsed file's records as an array of typed structs, matching fields by header."""

    def to_struct(indexes: Column, cells: Column) -> Column:
        values = [
            coerce(get(cells, indexes[i]), field.type) for i, field in enumerate(fields)
        ]
        return struct(
            *[value.alias(field.name) for value, field in zip(values, fields)]
        )

    indexes = array(*[find_header_index(field.header) for field in fields])
    return bind_once(
        indexes,
        lambda indexes: transform("records", lambda cells: to_struct(indexes, cells)),
    )


def explode_files(
    validated: DataFrame, fields: Sequence[Field], keep: Sequence[str]
) -> DataFrame:
    """Explode each parsed, validated file into a metadata row and, if accepted, its records.

    The metadata row has ``row_no`` 0 and a ``file`` struct of all columns except ``header`` and
    ``records``. Record rows have the ``keep`` columns and the typed fields. Combining them in one
    DataFrame yields verdicts and records from a single read; use :func:`select_file_rows` and
    :func:`select_record_rows` to separate them.
    """
    file_row = array(array().cast("array<string>"))
    rows = when(col("verdict") == ACCEPTED, concat(file_row, "records")).otherwise(
        file_row
    )
    file_struct = struct(*validated.drop("header", "records").columns).alias("file")
    indexes = [find_header_index(field.header).alias(field.name) for field in fields]
    return (
        validated.select(file_struct, *keep, *indexes, "verdict", "records")
        .select("*", posexplode(rows).alias("row_no", "cells"))
        .select(
            when(col("row_no") == 0, col("file")).alias("file"),
            "file.file_id",
            col("row_no").cast("bigint"),
            *keep,
            *[
                coerce(get("cells", field.name), field.type).alias(field.name)
                for field in fields
            ],
        )
    )


def select_file_rows(exploded: DataFrame) -> DataFrame:
    """Return the file metadata rows, including their verdicts."""
    return exploded.filter(col("file").isNotNull()).select("file.*")


def select_record_rows(exploded: DataFrame) -> DataFrame:
    """Return the records of the accepted files."""
    return exploded.filter(col("file").isNull()).drop("file")


def rejected_files(audit: DataFrame) -> DataFrame:
    """Return the files that were neither accepted nor ignored, with the rejection reason."""
    rejected = audit.filter(~col("verdict").isin(ACCEPTED, IGNORED))
    return rejected.select(*FILE_COLUMNS, col("verdict").alias("reason"))
