"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def bind_once(column: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(column)``, evaluating the column once however often ``func`` references it."""
    return transform(array(column), func)[0]


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def sums(*column_names: str) -> list[Column]:
    """Build a sum aggregate per column, aliased to the same name and defaulting to 0."""
    return [zero_if_null(F.sum(name)).alias(name) for name in column_names]
