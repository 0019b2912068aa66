"""Forecast each account's daily critical minutes for the coming week.

The forecast is the account's level times the fleet's day-of-week seasonality, both estimated from
all days before the cutoff. Both use medians, because accounts have outlier days and days without
data, which would bias every forecast based on a mean.
"""

import statistics
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from airgauge.functions.columns import zero_if_null, sums
from airgauge.functions.times import to_utc_datetime, utc_date
from airgauge.workspace import materialize

DAYS_PER_WEEK = 7


def forecast_critical_minutes(telemetry: DataFrame, first_date: date) -> DataFrame:
    """Return seven daily forecasts from ``first_date`` for each account with earlier readings.

    ``baseline_minutes`` is the seasonal naive forecast (the same weekday of the previous week), and
    ``actual_minutes`` is the observed value.
    """
    day_offset = datediff(utc_date("observed_at"), lit(first_date))
    daily = materialize(
        telemetry.filter(
            col("observed_at")
            < lit(to_utc_datetime(first_date + timedelta(DAYS_PER_WEEK)))
        )
        .groupBy("account_id", day_offset.alias("day"))
        .agg(*sums("critical_sum"))
    )
    fleet_daily = daily.filter(col("day") < 0).groupBy("day").agg(F.sum("critical_sum"))
    fleet_minutes = dict(fleet_daily.collect())
    # Exclude days with no readings from any account: they are gaps in the feed, not true zeros.
    training_days = sorted(fleet_minutes) or [-1]
    weekday_weights = lit(_compute_weekday_weights(fleet_minutes, training_days))

    def get_minutes(day: Column) -> Column:
        return zero_if_null(try_element_at("by_day", day))

    def get_weight(day: Column) -> Column:
        return get(weekday_weights, pmod(day, lit(DAYS_PER_WEEK)))

    account_days = F.filter(lit(training_days), lambda day: day >= col("first_day"))
    levels = sort_array(
        transform(account_days, lambda day: get_minutes(day) / get_weight(day))
    )
    median_indices = [shiftright(array_size("levels") - offset, 1) for offset in (0, 1)]
    median = (get("levels", median_indices[0]) + get("levels", median_indices[1])) / 2
    days_ahead = col("ahead")
    return (
        daily.groupBy("account_id")
        .agg(
            map_from_entries(collect_list(struct("day", "critical_sum"))).alias(
                "by_day"
            ),
            F.min("day").alias("first_day"),
        )
        .filter(col("first_day") < 0)
        .withColumn("levels", levels)
        .withColumn("ahead", explode(lit(list(range(DAYS_PER_WEEK)))))
        .select(
            "account_id",
            date_add(lit(first_date), days_ahead).alias("forecast_date"),
            (greatest(median, lit(0.0)) * get_weight(days_ahead)).alias(
                "forecast_minutes"
            ),
            get_minutes(days_ahead - DAYS_PER_WEEK).alias("baseline_minutes"),
            get_minutes(days_ahead).alias("actual_minutes"),
        )
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of forecast and baseline, and their ratio."""

    def total_absolute_error(prediction_col: str) -> Column:
        return F.sum(F.abs(col(prediction_col) - col("actual_minutes")))

    return forecasts.agg(
        count("*").alias("account_days"),
        total_absolute_error("forecast_minutes").alias("absolute_error"),
        total_absolute_error("baseline_minutes").alias("baseline_absolute_error"),
    ).withColumn("error_ratio", try_divide("absolute_error", "baseline_absolute_error"))


def _compute_weekday_weights(
    fleet_minutes: dict[int, int], days: list[int]
) -> list[float]:
    """Return the median fleet minutes for each weekday, plus 1 to avoid zero weights."""
    days_by_weekday = [
        [day for day in days if day % DAYS_PER_WEEK == weekday] or days
        for weekday in range(DAYS_PER_WEEK)
    ]
    return [
        1.0
        + statistics.median(max(fleet_minutes.get(day, 0), 0) for day in weekday_group)
        for weekday_group in days_by_weekday
    ]
