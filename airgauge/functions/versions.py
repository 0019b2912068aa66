"""Sort driver versions numerically rather than lexicographically."""

from pyspark.sql import Column
from pyspark.sql.functions import split, struct

from airgauge.functions.columns import ColumnOrName, as_column


def is_numeric_version(version: ColumnOrName) -> Column:
    """Check whether a version consists of dot-separated groups of one to nine ASCII digits."""
    return as_column(version).rlike(r"\A[0-9]{1,9}(?:\.[0-9]{1,9})*+\z")


def parse_version(version: ColumnOrName) -> Column:
    """Parse a version into an integer array, which sorts element-wise with prefixes first."""
    return split(version, r"\.").try_cast("array<int>")


def version_sort_key(version: ColumnOrName) -> Column:
    """Build a total-order key for numeric versions: ``numbers``, then ``text`` (1.02 before 1.2)."""
    return struct(
        parse_version(version).alias("numbers"), as_column(version).alias("text")
    )
