"""Mapping between DataFrame column names and the display headers used in files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airgauge.layouts import Layout


def project_report_columns(
    df: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the layout's columns aliased to their display headers."""
    return df.select(*keep, *[col(field.name).alias(field.header) for field in layout])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase all column names, which undoes most manual edits."""
    return df.toDF(*[name.strip().lower() for name in df.columns])


def resolve_column(df: DataFrame, candidates: Sequence[str]) -> Column:
    """Return the first candidate column that exists in ``df``."""
    for name in candidates:
        if name in df.columns:
            return col(f"`{name}`")
    raise ValueError(
        f"Expected one of the columns {list(candidates)}, found {df.columns}."
    )
