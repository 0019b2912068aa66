"""Fleet-specific naming conventions: KPI type, snapshot prefix and percent header.

Each is a Spark setting. If one is unset, the job infers it from the most common value in its input,
which costs an extra scan. Scheduled jobs should therefore set all three.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    desc,
    get,
    lit,
    regexp_extract,
    split,
    substring_index,
    transform,
)

from airgauge.layouts import Layout
from airgauge.settings import KPI_TYPE, PERCENT_HEADER, SNAPSHOT_PREFIX

KPI_TYPE_SETTING = "spark.airgauge.kpiType"
PREFIX_SETTING = "spark.airgauge.snapshotPrefix"
HEADER_SETTING = "spark.airgauge.percentHeader"

_DEFAULTS = {
    KPI_TYPE_SETTING: KPI_TYPE,
    PREFIX_SETTING: SNAPSHOT_PREFIX,
    HEADER_SETTING: PERCENT_HEADER,
}


class NamingConvention(NamedTuple):
    """A fleet's snapshot file prefix and the score column header used in all its files."""

    prefix: str = SNAPSHOT_PREFIX
    percent_header: str = PERCENT_HEADER

    def titled(self, layout: Layout) -> Layout:
        """Return the layout with this fleet's header on the score column."""
        return tuple(
            (
                field._replace(header=self.percent_header)
                if field.header == PERCENT_HEADER
                else field
            )
            for field in layout
        )


def resolve_kpi_type(responses_df: DataFrame) -> str:
    """Return the configured KPI type, falling back to the most common one in the responses."""
    return _resolve_setting(responses_df, KPI_TYPE_SETTING)


def resolve_naming(files_df: DataFrame) -> NamingConvention:
    """Return the configured naming convention, inferring unset values from the snapshot files."""
    return NamingConvention(
        _resolve_setting(files_df, PREFIX_SETTING), resolve_percent_header(files_df)
    )


def resolve_percent_header(files_df: DataFrame) -> str:
    """Return the configured percent header, or the most common header ending in ``(%)``."""
    return _resolve_setting(files_df, HEADER_SETTING)


def get_session_kpi_type(spark: SparkSession) -> str:
    """Return the session's KPI type, for streams with no responses to infer it from."""
    return or_default(spark.conf.get(KPI_TYPE_SETTING, None), KPI_TYPE_SETTING)


def get_session_naming(spark: SparkSession) -> NamingConvention:
    """Return the session's naming convention, for writers or streams with no files to infer from."""
    prefix = spark.conf.get(PREFIX_SETTING, SNAPSHOT_PREFIX)
    return NamingConvention(prefix, spark.conf.get(HEADER_SETTING, PERCENT_HEADER))


def get_most_common_value(df: DataFrame, setting: str) -> str | None:
    """Return a setting's most common value in the input, breaking ties by the smallest value."""
    counts_df = (
        df.groupBy(_extract_setting_value(setting).alias("value"))
        .count()
        .filter(col("value") != "")
    )
    top_row = counts_df.orderBy(desc("count"), "value").first()
    return top_row and top_row["value"]


def or_default(value: str | None, setting: str) -> str:
    """Return the value or the setting's default, logging a warning if the value is None."""
    if value is None:
        message = "%s is not set and the input does not show it. Using %r."
        logging.getLogger(__name__).warning(message, setting, _DEFAULTS[setting])
    return value or _DEFAULTS[setting]


def _resolve_setting(df: DataFrame, setting: str) -> str:
    value = df.sparkSession.conf.get(setting, None) or get_most_common_value(
        df, setting
    )
    return or_default(value, setting)


def _extract_setting_value(setting: str) -> Column:
    if setting == KPI_TYPE_SETTING:
        return col("kpi_type")
    if setting == PREFIX_SETTING:
        return regexp_extract("file_name", r"\A(.*?)_[0-9]{4}-[0-9]{2}-[0-9]{2}", 1)
    raw_headers = split(substring_index("content", "\n", 1), ",")
    headers = transform(raw_headers, lambda header: btrim(header, lit('\ufeff"\r')))
    return coalesce(
        get(F.filter(headers, lambda header: header.endswith("(%)")), 0), lit("")
    )
