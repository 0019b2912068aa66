"""Readers for Parquet inputs with explicit schemas.

A feed may be partitioned by ``observed_date=<UTC date>``. A job that covers only a few days then
prunes the other partitions without listing or opening their files.
"""

import re
from datetime import date, datetime
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from airgauge import conventions, schemas, workspace
from airgauge.functions.times import get_window_dates
from airgauge.operators.readings import DATE_COLUMN, filter_trailing_window
from airgauge.settings import HISTORY_TABLE, LOOKBACK_DAYS


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path. The history table is found by its ``_history`` suffix."""
    if name != HISTORY_TABLE:
        return f"{data_dir}/{name}.parquet"
    matches = workspace.entries(spark, data_dir, "*_history.parquet") or [
        f"{name}.parquet"
    ]
    if len(matches) > 1:
        raise ValueError(f"{data_dir} has several stored histories: {matches}.")
    return f"{data_dir}/{matches[0]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, either a single file or a directory."""
    return load_feed(
        spark, _create_reader(spark, name), table_location(spark, data_dir, name)
    )


def read_recent(
    spark: SparkSession,
    data_dir: str,
    name: str,
    as_of: date | datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Read the rows of a feed that were observed in the ``days`` before ``as_of``."""
    location = table_location(spark, data_dir, name)
    return load_feed(spark, _create_reader(spark, name), location, as_of, days)


def read_responses(
    spark: SparkSession,
    data_dir: str,
    as_of: date | datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> tuple[DataFrame, str]:
    """Return the raw responses and their KPI type, optionally for the ``days`` before ``as_of``.

    If no KPI type is configured and the table is partitioned by date, the type is inferred only
    from the dates that are read.
    """
    location = table_location(spark, data_dir, "kpi_responses")
    responses_df = load_feed(
        spark, _create_reader(spark, "kpi_responses"), location, as_of, days
    )
    if _count_date_partitions(spark, location):
        return responses_df, conventions.resolve_kpi_type(responses_df)
    return responses_df, read_kpi_type(spark, data_dir)


def load_feed(
    spark: SparkSession,
    reader: DataFrameReader,
    location: str,
    as_of: date | datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Load all rows, or only the ``days`` before ``as_of``. ``reader`` must have a schema set."""
    num_partitions = _count_date_partitions(spark, location)
    if num_partitions and num_partitions < workspace.count_entries(
        spark, location, "[!_.]*"
    ):
        # Files outside the date partitions may hold any date, and partition discovery skips them.
        df = reader.load(location, recursiveFileLookup=True)
    elif num_partitions and as_of:
        paths = [
            f"{location}/{DATE_COLUMN}={day}" for day in get_window_dates(as_of, days)
        ]
        existing_paths = [path for path in paths if workspace.exists(spark, path)]
        df = reader.load(existing_paths, basePath=location).drop(DATE_COLUMN)
    else:
        df = reader.load(location).drop(DATE_COLUMN)
    return filter_trailing_window(df, as_of, days) if as_of else df


def read_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``, which may also be a single file.

    ``batch_bytes`` limits the micro-batch size so that a backlog is processed incrementally.
    """
    # With the default maxFileAge, Spark ignores files more than a week older than the newest.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # Spark can stream a single file only if its path is a glob pattern.
    return reader.parquet(re.sub(r"\.parquet\Z", "[.]parquet", inbox))


def read_kpi_type(spark: SparkSession, data_dir: str, inbox: str | None = None) -> str:
    """Return the configured KPI type, or the most common in the responses table or ``inbox``."""
    setting = conventions.KPI_TYPE_SETTING
    return conventions.or_default(
        resolve_setting(spark, data_dir, setting, inbox), setting
    )


def resolve_naming(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> conventions.NamingConvention:
    """Return the configured naming, or the most common in the snapshot files or ``inbox``."""
    settings = conventions.PREFIX_SETTING, conventions.HEADER_SETTING
    values = [resolve_setting(spark, data_dir, setting, inbox) for setting in settings]
    return conventions.NamingConvention(*map(conventions.or_default, values, settings))


def resolve_setting(
    spark: SparkSession, data_dir: str, setting: str, inbox: str | None = None
) -> str | None:
    """Resolve a :mod:`~airgauge.conventions` setting from config or input data, if possible."""
    table = (
        "kpi_responses" if setting == conventions.KPI_TYPE_SETTING else "snapshot_files"
    )
    value = spark.conf.get(setting, None)
    for location in (table_location(spark, data_dir, table), inbox):
        if not value and location and (stamp := workspace.stamp(spark, location)):
            value = _infer_setting(spark, table, location, stamp, setting)
    return value


@lru_cache
def _infer_setting(
    spark: SparkSession, table: str, location: str, stamp: tuple, setting: str
) -> str | None:
    """Infer a setting from the data, cached per session until the table's ``stamp`` changes.

    Falls back to a recursive lookup because an inbox, unlike a table, may have files at any depth.
    """
    table_df = load_feed(spark, _create_reader(spark, table), location)
    return conventions.get_most_common_value(
        table_df, setting
    ) or conventions.get_most_common_value(
        _create_reader(spark, table).load(location, recursiveFileLookup=True), setting
    )


def _create_reader(spark: SparkSession, name: str) -> DataFrameReader:
    return spark.read.format("parquet").schema(schemas.TABLE_SCHEMAS[name])


def _count_date_partitions(spark: SparkSession, location: str) -> int:
    return workspace.count_entries(spark, location, f"{DATE_COLUMN}=*")
