"""Approximate distinct counts, quantiles and heavy hitters using bounded-size sketches."""

import math
import sys
from collections.abc import Iterator
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_divide,
    unix_date,
)

from airgauge.functions.columns import zero_if_null, sums
from airgauge.functions.scores import non_critical_pct, total_minutes
from airgauge.functions.times import utc_date
from airgauge.operators.readings import adapter_label, key_label, filter_named_readings
from airgauge.settings import LOOKBACK_DAYS

# Pickle the mapInArrow function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 2**13 HyperLogLog buckets take at most 4 KB and have a standard error of 1.2%.
SKETCH_BITS = 13
# Quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5}
HEAVY_HITTER_MIN_SHARE = 0.001

REACH_SUMMARY_SCHEMA = (
    "adapter_driver string, run_date date, readings bigint, account_sketch binary"
)


def reach_summaries(telemetry: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of account IDs per driver and date."""
    return (
        filter_named_readings(telemetry)
        .groupBy("provider", "driver", utc_date("observed_at").alias("run_date"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("account_id", SKETCH_BITS).alias("account_sketch"),
        )
        .groupBy(key_label(), "run_date")
        .agg(*sums("readings"), hll_union_agg("account_sketch").alias("account_sketch"))
    )


def estimate_trailing_reach(
    summaries: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Sum readings and estimate distinct accounts per driver over a trailing ``days``-day window."""
    trailing_window = (
        Window.partitionBy("adapter_driver")
        .orderBy(unix_date("run_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return summaries.select(
        "adapter_driver",
        "run_date",
        F.sum("readings").over(trailing_window).alias("readings"),
        hll_sketch_estimate(
            hll_union_agg("account_sketch").over(trailing_window)
        ).alias("accounts"),
    )


def estimate_reach_between(
    summaries: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Sum readings and estimate distinct accounts per driver over an inclusive date range."""
    return (
        summaries.filter(col("run_date").between(first_date, last_date))
        .groupBy("adapter_driver")
        .agg(
            *sums("readings"),
            hll_sketch_estimate(hll_union_agg("account_sketch")).alias("accounts"),
        )
    )


def estimate_score_quantiles(telemetry: DataFrame) -> DataFrame:
    """Estimate the 5th, 25th and 50th percentiles of per-reading scores for each adapter."""
    score = non_critical_pct(zero_if_null("critical_sum"), total_minutes())
    estimates = percentile_approx(score, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_named_readings(telemetry)
        .filter(total_minutes() > 0)
        .groupBy(adapter_label())
        .agg(
            count("*").alias("readings"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_critical_heavy_hitters(
    telemetry: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find account-provider pairs with at least ``min_share`` of all critical minutes.

    Each task builds a Misra-Gries summary with ``4 / min_share`` counters, and the summaries are
    merged (Agarwal et al., "Mergeable Summaries", 2012). A pair's share is never overestimated, and
    is underestimated by at most ``min_share / 4``. The result therefore includes every heavy hitter
    and no pair below 3/4 of ``min_share``.
    """
    num_counters = math.ceil(4 / min_share)
    critical_readings = telemetry.filter(
        col("provider").isNotNull() & (col("critical_sum") > 0)
    ).select("account_id", "provider", col("critical_sum").alias("weight"))
    return (
        critical_readings.mapInArrow(
            partial(frequent_items, counters=num_counters), critical_readings.schema
        )
        .groupBy("account_id", "provider")
        .agg(F.sum("weight").alias("critical_minutes"))
        .withColumn(
            "fleet_critical_minutes", critical_readings.agg(F.sum("weight")).scalar()
        )
        .filter(
            try_divide("critical_minutes", "fleet_critical_minutes")
            >= min_share - 1 / num_counters
        )
    )


def frequent_items(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of at most ``counters`` rows. The last column must be ``weight``."""
    summary: list[pa.RecordBatch] = []
    for batch in batches:
        column_names = batch.schema.names
        totals = (
            pa.Table.from_batches([*summary, batch])
            .group_by(column_names[:-1], use_threads=False)
            .aggregate([("weight", "sum")])
            .rename_columns({"weight_sum": "weight"})
            .select(column_names)
        )
        if totals.num_rows > counters:
            decrement = totals["weight"].sort("descending")[counters]
            totals = totals.filter(pc.greater(totals["weight"], decrement))
            adjusted_weights = pc.subtract(totals["weight"], decrement)
            totals = totals.set_column(
                len(column_names) - 1, "weight", adjusted_weights
            )
        summary = totals.cast(batch.schema).to_batches()
    yield from summary
