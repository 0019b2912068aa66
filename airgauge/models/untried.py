"""Predict how driver versions that an account has not run yet would perform on its network."""

from datetime import date, datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from airgauge.functions.scores import total_minutes
from airgauge.functions.text import driver_key
from airgauge.functions.times import to_utc_datetime
from airgauge.models.effects import fit_factors, smoothed_ratio
from airgauge.operators.readings import sum_minutes_by_adapter
from airgauge.operators.scaling import join_lookup
from airgauge.workspace import materialize

# Hyperparameter grids. The carry-over exponent sets how strongly the account factor applies to a
# new driver, and the scale corrects for the typical share being below the expected share. The pair
# with the lowest error on historical data is used.
CARRY_OVER_GRID = (0.0, 0.5, 0.75, 1.0)
SCALE_GRID = (0.6, 0.7, 0.8, 0.9, 1.0)


def untried_driver_scores(telemetry: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Score the untried driver versions for each account and adapter it ran before the cutoff.

    A version is untried if only other accounts ran it on that adapter. ``predicted_share`` of
    critical minutes combines the account and driver factors, and ``fleet_share`` is the baseline
    that ignores the account. ``actual_share`` is the share observed from the cutoff onwards, if the
    account went on to run the version.
    """
    is_past = (col("observed_at") < lit(to_utc_datetime(cutoff))).alias("is_past")
    valid_readings = telemetry.filter(total_minutes() > 0)
    cells = materialize(sum_minutes_by_adapter(valid_readings, is_past, "account_id"))
    history = cells.filter("is_past").withColumn(
        "adapter_driver", driver_key("adapter", "driver")
    )

    factors = fit_factors(history)
    factor_or_one = coalesce("factor", lit(1.0))
    versions = materialize(
        history.groupBy("adapter_driver", "adapter", "driver")
        .agg((F.sum("critical_minutes") / F.sum("total_minutes")).alias("fleet_share"))
        .join(
            factors.drivers.select("adapter_driver", "factor"), "adapter_driver", "left"
        )
        .select(
            "adapter",
            "driver",
            "fleet_share",
            (factor_or_one * factors.fleet_rate).alias("rate"),
        )
    )
    carry_over, scale = _calibrate(history, versions)

    # Aggregate to one row per account and adapter before joining to the adapter's versions, so the
    # much larger join output is never shuffled.
    future_share = when(~col("is_past"), struct("driver", _share()))
    account_adapters = (
        cells.groupBy("account_id", "adapter")
        .agg(
            collect_list(when(col("is_past"), col("driver"))).alias("tried"),
            map_from_entries(collect_list(future_share)).alias("later_shares"),
        )
        .filter(array_size("tried") > 0)
        .join(factors.accounts.select("account_id", "factor"), "account_id", "left")
    )
    return (
        join_lookup(account_adapters, versions, ["adapter"], spread_by=["account_id"])
        .filter(~array_contains("tried", col("driver")))
        .select(
            "account_id",
            "adapter",
            "driver",
            "fleet_share",
            _predict(factor_or_one, carry_over, scale).alias("predicted_share"),
            try_element_at("later_shares", "driver").alias("actual_share"),
        )
    )


def untried_quality(scores: DataFrame) -> DataFrame:
    """Return one row with the model and baseline mean absolute errors on versions run later."""

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("actual_share")))

    return scores.filter(col("actual_share").isNotNull()).agg(
        count("*").alias("outcomes"),
        mean_absolute_error("predicted_share").alias("absolute_error"),
        mean_absolute_error("fleet_share").alias("baseline_absolute_error"),
    )


def _share() -> Column:
    return col("critical_minutes") / col("total_minutes")


def _predict(account_factor: Column, carry_over: float, scale: float) -> Column:
    return least(col("rate") * account_factor**carry_over * scale, lit(1.0))


def _calibrate(history: DataFrame, versions: DataFrame) -> tuple[float, float]:
    """Grid-search the carry-over and scale that minimize the leave-one-out error.

    Each historical cell is predicted from its account's other cells, as if the driver were untried.
    """
    account_window = Window.partitionBy("account_id")

    def leave_one_out_sum(value: Column) -> Column:
        return greatest(F.sum(value).over(account_window) - value, lit(0))

    exposure = col("rate") * col("total_minutes")
    held_out = join_lookup(
        history, versions, ["adapter", "driver"], ["account_id"]
    ).withColumn(
        "factor",
        smoothed_ratio(
            leave_one_out_sum(col("critical_minutes")), leave_one_out_sum(exposure)
        ),
    )
    param_grid = list(product(CARRY_OVER_GRID, SCALE_GRID))
    errors = held_out.agg(
        *[
            avg(F.abs(_predict(col("factor"), *params) - _share()))
            for params in param_grid
        ]
    ).first()
    return min(zip((error or 0.0 for error in errors), param_grid))[1]
