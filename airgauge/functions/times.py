"""Dates, windows and durations. Days and weeks use UTC regardless of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    regexp_substr,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_to_date,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

from airgauge.functions.columns import ColumnOrName, as_column
from airgauge.settings import LOOKBACK_DAYS

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1_440
MINUTES_PER_YEAR = 525_600

VINTAGE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

_DATE_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    **dict.fromkeys(["yy", "MM", "dd"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d"], "[0-9]{1,2}"),
}


def to_utc_datetime(value: date | datetime) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def add_hours(instant: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time transitions."""
    return timestamp_micros(
        unix_micros(instant) + hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def time_bucket(instant: ColumnOrName, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, in intervals of ``bucket_seconds`` since the epoch."""
    return _floor_divide(unix_seconds(instant), bucket_seconds)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def in_trailing_window(
    instant: ColumnOrName, as_of: date | datetime, days: int = LOOKBACK_DAYS
) -> Column:
    """Check whether a timestamp is in the half-open window ``[as_of - days, as_of)``."""
    instant = as_column(instant)
    end = to_utc_datetime(as_of)
    return (instant >= lit(end - timedelta(days=days))) & (instant < lit(end))


def get_window_dates(as_of: date | datetime, days: int = LOOKBACK_DAYS) -> list[date]:
    """Return the UTC dates that overlap the :func:`in_trailing_window` range, in order."""
    end = to_utc_datetime(as_of)
    first_date = (end - timedelta(days)).date()
    last_date = (end - timedelta.resolution).date()
    return [
        first_date + timedelta(offset)
        for offset in range((last_date - first_date).days + 1)
    ]


def run_window(as_of: ColumnOrName, days: Column | int = LOOKBACK_DAYS) -> Column:
    """Build a struct of the run date and the KPI service request bounds in epoch milliseconds."""
    to_ms = unix_millis(as_of)
    duration_ms = lit(days).cast("bigint") * SECONDS_PER_DAY * 1000
    return struct(
        utc_date(as_of).alias("run_date"),
        (to_ms - duration_ms).alias("from_ms"),
        to_ms.alias("to_ms"),
    )


def split_duration(minutes: ColumnOrName) -> list[Column]:
    """Split a duration in minutes into ``years`` (365 days), ``days``, ``hours`` and ``minutes``."""
    year_remainder = pmod(minutes, lit(MINUTES_PER_YEAR))
    day_remainder = pmod(minutes, lit(MINUTES_PER_DAY))
    return [
        _floor_divide(minutes, MINUTES_PER_YEAR).alias("years"),
        _floor_divide(year_remainder, MINUTES_PER_DAY).alias("days"),
        _floor_divide(day_remainder, MINUTES_PER_HOUR).alias("hours"),
        pmod(minutes, lit(MINUTES_PER_HOUR)).alias("minutes"),
    ]


def parse_date(text: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse a date, returning null unless the text fully matches ``pattern`` and is a valid date."""
    parsed = when(
        as_column(text).rlike(_date_format_to_regex(pattern)),
        try_to_date(text, pattern),
    )
    return when(year(parsed) > 0, parsed)


def _date_format_to_regex(pattern: str) -> str:
    """Build a regex that enforces field widths. Spark alone would parse ``003`` as March."""
    fields = re.findall(r"y+|M+|d+|.", pattern)
    return rf"\A{''.join(_DATE_FIELD_PATTERNS.get(field, '[^0-9]*') for field in fields)}\z"


def parse_vintage(
    text: ColumnOrName, formats: Sequence[str] = VINTAGE_FORMATS
) -> Column:
    """Parse a catalog date in the first matching format; ``Not Found`` and free text become null."""
    return coalesce(*[parse_date(text, pattern) for pattern in formats])


def date_in_name(name: ColumnOrName) -> Column:
    """Parse the first ``YYYY-MM-DD`` in a file name, returning null if it is missing or invalid."""
    return parse_date(regexp_substr(name, lit("[0-9]{4}-[0-9]{2}-[0-9]{2}")))


def _floor_divide(value: ColumnOrName, divisor: int) -> Column:
    multiple = as_column(value) - pmod(value, lit(divisor))
    return call_function("div", multiple, lit(divisor))
