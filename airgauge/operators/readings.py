"""Operators for flat readings, whether decoded from responses or read from the telemetry feed."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airgauge.functions.columns import ColumnOrName, zero_if_null, sums
from airgauge.functions.scores import total_minutes
from airgauge.functions.text import clean_key, strip_provider
from airgauge.functions.times import in_trailing_window, get_window_dates
from airgauge.settings import LOOKBACK_DAYS

# A feed's optional partition column: the UTC date of observed_at.
DATE_COLUMN = "observed_date"


def filter_named_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings attributable to a driver: those with a non-null provider and version."""
    return readings.filter(col("provider").isNotNull() & col("driver").isNotNull())


def filter_trailing_window(
    df: DataFrame, as_of: date | datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the rows observed in the ``days`` before ``as_of``.

    The bounds are pushed down to the Parquet scan, and date partitions outside them are pruned.
    """
    if DATE_COLUMN in df.columns:
        df = df.filter(col(DATE_COLUMN).isin(get_window_dates(as_of, days)))
    return df.filter(in_trailing_window("observed_at", as_of, days))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union feeds or snapshots by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def adapter_label() -> Column:
    """Build a named reading's ``adapter``: its provider without the publisher."""
    return _null_to_empty(strip_provider("provider")).alias("adapter")


def key_label() -> Column:
    """Build a named reading's ``adapter_driver``: provider and version without the publisher."""
    return _null_to_empty(clean_key("provider", "driver")).alias("adapter_driver")


def _null_to_empty(label: Column) -> Column:
    # A nullable join key makes Spark compute the label for every scanned row just for a null check.
    return coalesce(label, lit(""))


def sum_minutes_by(readings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate the named readings into ``total_minutes`` and ``critical_minutes`` by ``keys``.

    Most analyses start here. Partial aggregation before the shuffle limits skew: even an account
    or driver with a third of all readings produces only a few rows per task.
    """
    return (
        filter_named_readings(readings)
        .groupBy(*keys)
        .agg(
            F.sum(total_minutes()).alias("total_minutes"),
            F.sum(zero_if_null("critical_sum")).alias("critical_minutes"),
        )
    )


def sum_minutes_by_adapter(readings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum minutes by ``keys``, ``adapter`` and ``driver``; see :func:`sum_minutes_by`."""
    return _sum_minutes_by_labels(readings, keys, [adapter_label(), "driver"])


def sum_minutes_by_key(readings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum minutes by ``keys`` and ``adapter_driver``; see :func:`sum_minutes_by`."""
    return _sum_minutes_by_labels(readings, keys, [key_label()])


def _sum_minutes_by_labels(
    readings: DataFrame, keys: Sequence[ColumnOrName], labels: Sequence[ColumnOrName]
) -> DataFrame:
    # Cleaning a name costs about as much as reading the row, so pre-aggregate before cleaning.
    raw_sums = sum_minutes_by(readings, *keys, "provider", "driver")
    grouped = raw_sums.groupBy(*raw_sums.columns[: len(keys)], *labels)
    return grouped.agg(*sums("total_minutes", "critical_minutes"))
