"""Decompose critical minutes into multiplicative account and driver effects.

A *cell* holds the minutes of one (account, driver) pair. Its critical minutes are modelled as

    fleet rate x minutes x account factor x driver factor

and each factor is (its critical minutes + prior) / (its exposure + prior), where the exposure is
the expected critical minutes of its cells before that factor is applied. The prior shrinks factors
with little data towards 1, the fleet average.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, octet_length

from airgauge.functions.columns import zero_if_null, sums
from airgauge.operators.readings import sum_minutes_by_key
from airgauge.operators.scaling import get_broadcast_threshold, join_lookup
from airgauge.workspace import materialize

PRIOR_MINUTES = 10
TOLERANCE = 0.002
SWEEPS_PER_CHECK = 5
MAX_SWEEPS = 1_000
CELLS_PER_TASK = 50_000

# Size of a driver row excluding its key: two doubles, an offset and the row header.
_FACTOR_ROW_BYTES = 32


class Factors(NamedTuple):
    """Minute totals and the fitted ``factor`` per ``account_id`` and per ``adapter_driver``."""

    accounts: DataFrame
    drivers: DataFrame
    fleet_rate: float


def estimate_account_driver_effects(
    telemetry: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate one factor per account and per driver; above 1 is worse than the fleet average."""
    factors = fit_factors(sum_minutes_by_key(telemetry, "account_id"), tolerance)

    def label_factors(kind: str, df: DataFrame, key_col: str) -> DataFrame:
        renamed = df.withColumnRenamed(key_col, "name")
        return renamed.select(lit(kind).alias("kind"), *renamed.columns)

    accounts = label_factors("account", factors.accounts, "account_id")
    return accounts.unionByName(
        label_factors("driver", factors.drivers, "adapter_driver")
    )


def fit_factors(cells: DataFrame, tolerance: float = TOLERANCE) -> Factors:
    """Iterate until every factor satisfies its equation within the relative ``tolerance``.

    The cells are partitioned by account once and cached. Each iteration joins the driver factors
    to them, computes the account factors within each partition and shuffles one sum per driver.
    """
    valid_cells = cells.filter(
        (col("total_minutes") > 0) & (col("critical_minutes") >= 0)
    )
    solver = _FactorSolver(materialize(valid_cells))
    try:
        return solver.solve(tolerance)
    finally:
        solver.cells.unpersist()


def smoothed_ratio(critical: Column, exposure: Column) -> Column:
    """Return the ratio of observed to expected critical minutes, shrunk towards 1 by the prior."""
    return (critical + PRIOR_MINUTES) / (exposure + PRIOR_MINUTES)


class _FactorSolver:
    """Iterative solver that tracks ``log_factor``, last ``step`` and ``residual`` per driver."""

    def __init__(self, cells: DataFrame) -> None:
        spark = cells.sparkSession
        self.totals = cells.groupBy("adapter_driver").agg(
            *sums("total_minutes", "critical_minutes"), count("*").alias("cells")
        )
        minutes, critical, num_cells, factor_bytes = self.totals.agg(
            *sums("total_minutes", "critical_minutes", "cells"),
            zero_if_null(F.sum(octet_length("adapter_driver") + _FACTOR_ROW_BYTES)),
        ).first()
        self.rate = critical / minutes if minutes else 0.0
        self.small = factor_bytes <= get_broadcast_threshold(spark)

        # AQE does not coalesce the partitions of a cached DataFrame, so size them explicitly.
        max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        by_account = cells.repartition(
            min(max_partitions, 2 + num_cells // CELLS_PER_TASK), "account_id"
        )
        self.cells = by_account.sortWithinPartitions("account_id").persist()

    def solve(self, tolerance: float) -> Factors:
        initial_factor = smoothed_ratio(
            col("critical_minutes"), col("total_minutes") * self.rate
        )
        drivers = self.totals.withColumns(
            {"log_factor": log(initial_factor), "step": lit(0.0)}
        )
        steps_since_restart = 0
        prev_max_residual = float("inf")
        for iteration in range(1, MAX_SWEEPS + 1):
            drivers = self._with_residuals(drivers)
            if iteration % SWEEPS_PER_CHECK == 0:
                drivers = materialize(drivers)
                max_residual = drivers.agg(F.max(F.abs("residual"))).first()[0] or 0.0
                if max_residual <= tolerance:
                    return self._factors(drivers)
                if max_residual > prev_max_residual:
                    steps_since_restart = 0
                prev_max_residual = max_residual
            steps_since_restart += 1
            drivers = _apply_momentum_step(drivers, steps_since_restart)
        raise RuntimeError(f"The factors did not settle within {MAX_SWEEPS} sweeps.")

    def _with_account_factors(self, drivers: DataFrame) -> DataFrame:
        state = drivers.select("adapter_driver", "log_factor", "step")
        cells = join_lookup(
            self.cells, state, ["adapter_driver"], ["account_id"], small=self.small
        )
        account_window = Window.partitionBy("account_id")
        exposure = (
            F.sum(col("total_minutes") * exp("log_factor")).over(account_window)
            * self.rate
        )
        factor = smoothed_ratio(
            F.sum("critical_minutes").over(account_window), exposure
        )
        return cells.withColumn("account_factor", factor)

    def _with_residuals(self, drivers: DataFrame) -> DataFrame:
        exposure = F.sum(col("total_minutes") * col("account_factor")) * self.rate
        target_log_factor = log(smoothed_ratio(F.sum("critical_minutes"), exposure))
        return (
            self._with_account_factors(drivers)
            .groupBy("adapter_driver", "log_factor", "step")
            .agg(
                *sums("total_minutes", "critical_minutes"),
                (target_log_factor - col("log_factor")).alias("residual"),
            )
        )

    def _factors(self, drivers: DataFrame) -> Factors:
        minute_cols = ("total_minutes", "critical_minutes")
        accounts = (
            self._with_account_factors(drivers)
            .groupBy("account_id")
            .agg(*sums(*minute_cols), F.max("account_factor").alias("factor"))
        )
        drivers = drivers.select(
            "adapter_driver", *minute_cols, exp("log_factor").alias("factor")
        )
        return Factors(materialize(accounts), drivers, self.rate)


def _apply_momentum_step(drivers: DataFrame, iteration: int) -> DataFrame:
    """Update the log factors along the residual, with momentum from Brakhage's nu-method (nu = 2).

    Plain alternating updates need about ten times as many iterations, because corrections
    propagate slowly between a large account and the drivers that few other accounts run.
    """
    scale = (2 * iteration + 3) / ((iteration + 3) * (2 * iteration + 7))
    momentum = scale * (iteration - 1) * (2 * iteration - 3) / (2 * iteration + 1)
    step = momentum * col("step") + scale * 4 * (iteration + 1) * col("residual")
    return drivers.withColumns({"step": step, "log_factor": col("log_factor") + step})
