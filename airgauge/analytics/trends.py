"""Driver score change points, score trends by vintage and estimated upgrade savings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    least,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from airgauge.functions.columns import sums
from airgauge.functions.scores import good_pct
from airgauge.functions.text import normalize_adapter
from airgauge.operators.scaling import join_lookup

MIN_DAYS_EACH_SIDE = 7
DAYS_PER_YEAR = 365


def detect_quality_change_points(
    history: DataFrame, min_days: int = MIN_DAYS_EACH_SIDE
) -> DataFrame:
    """Find the strongest change point in each driver's daily critical rate.

    A split's ``strength`` is the squared difference between the rates before and after it, weighted
    by the minutes on both sides. History is aggregated by day first, so each window partition has
    at most one row per date.
    """
    required_cols = ["snapshot_date", "adapter_driver", "critical_sum", "total_sum"]
    driver_window = Window.partitionBy("adapter_driver")
    preceding_window = driver_window.orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggs = (count("*"), F.sum("critical_sum"), F.sum("total_sum"))
    days_before, critical_before, total_before = (
        agg.over(preceding_window) for agg in aggs
    )
    days_after, critical_after, total_after = (
        agg.over(driver_window) - agg.over(preceding_window) for agg in aggs
    )

    old_rate = critical_before / total_before
    new_rate = critical_after / total_after
    strength = (
        total_before.cast("double")
        * total_after
        / (total_before + total_after)
        * F.pow(new_rate - old_rate, 2)
    )
    split = struct(
        (-strength).alias("weakness"),
        col("snapshot_date").alias("shift_date"),
        ((1 - old_rate) * 100).alias("before_pct"),
        ((1 - new_rate) * 100).alias("after_pct"),
        strength.alias("strength"),
    )
    return (
        history.dropna(subset=required_cols)
        .groupBy("adapter_driver", "snapshot_date")
        .agg(*sums("critical_sum", "total_sum"))
        .filter(col("total_sum") > 0)
        .withColumn(
            "split", when(least(days_before, days_after) >= max(min_days, 1), split)
        )
        .groupBy("adapter_driver")
        .agg(count("*").alias("days"), F.min("split").alias("split"))
        .select("adapter_driver", "days", "split.*")
        .drop("weakness")
    )


def fit_score_trends(enriched: DataFrame) -> DataFrame:
    """Regress score on vintage per adapter, weighted by minutes. The slope is in points per year."""
    drivers = (
        enriched.dropna(subset="adapter")
        .select(
            normalize_adapter("adapter").alias("adapter"),
            "adapter_driver",
            "driver_vintage",
            good_pct("good_sum", "total_sum").alias("score"),
            col("total_sum").cast("double").alias("weight"),
        )
        .distinct()
    )
    has_vintage = col("driver_vintage").isNotNull()
    weighted_mean = try_divide(F.sum(col("score") * col("weight")), F.sum("weight"))
    vintage_stats = drivers.groupBy("adapter", "driver_vintage").agg(
        count("*").alias("drivers"),
        when(has_vintage, F.sum("weight")).alias("minutes"),
        when(has_vintage, weighted_mean).alias("level"),
        when(has_vintage, F.min("score")).alias("lowest"),
        when(has_vintage, F.max("score")).alias("highest"),
    )

    # Mean-center before multiplying to avoid precision loss with large day numbers and minutes.
    adapter_window = Window.partitionBy("adapter")
    minutes = col("minutes")
    adapter_minutes = F.sum(minutes).over(adapter_window)
    centered_cols = {
        name: value
        - try_divide(F.sum(value * minutes).over(adapter_window), adapter_minutes)
        for name, value in (
            ("day", unix_date("driver_vintage")),
            ("level", col("level")),
        )
    }
    day = col("day")
    slope = try_divide(F.sum(minutes * day * col("level")), F.sum(minutes * day * day))
    annual_slope = when(F.min("lowest") == F.max("highest"), 0.0).otherwise(
        slope * DAYS_PER_YEAR
    )
    return (
        vintage_stats.withColumns(centered_cols)
        .groupBy("adapter")
        .agg(
            F.sum("drivers").alias("drivers"),
            F.sum(col("drivers") * has_vintage.cast("int")).alias("dated_drivers"),
            F.min("driver_vintage").alias("oldest_vintage"),
            F.max("driver_vintage").alias("newest_vintage"),
            when(count("driver_vintage") > 1, annual_slope).alias("points_per_year"),
        )
    )


def estimate_upgrade_savings(
    poor_drivers: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each poor driver's best replacement, estimated minutes saved and ``priority``.

    The replacement is always one of the adapter's top two versions. These are collected into one
    row per adapter, so the join does not fan out.
    """
    candidate_struct = struct(
        try_divide("critical_sum", "total_sum").alias("share"),
        -col("total_sum"),
        "adapter_driver",
        "driver",
    )
    top_candidates = (
        candidates.groupBy(normalize_adapter("adapter").alias("adapter"), "driver")
        .agg(F.min(candidate_struct).alias("offer"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("adapter").orderBy("offer"))
        )
        .filter(col("place") <= 2)
        .groupBy("adapter")
        .agg(sort_array(collect_list("offer")).alias("offers"))
    )
    replacement = get(
        F.filter("offers", lambda candidate: candidate["driver"] != col("driver")), 0
    )
    saved_minutes = (
        col("critical_minutes") - col("total_minutes") * replacement["share"]
    )
    savings_window = Window.partitionBy("account_name").orderBy(
        desc("saved_minutes"), "row_no"
    )
    priority = when(col("replacement").isNotNull(), row_number().over(savings_window))
    return (
        join_lookup(
            poor_drivers, top_candidates, ["adapter"], ["account_name"], how="left"
        )
        .select(
            "account_name",
            "row_no",
            "adapter_driver",
            "critical_minutes",
            "total_minutes",
            replacement["adapter_driver"].alias("replacement"),
            saved_minutes.alias("saved_minutes"),
        )
        .withColumn("priority", priority.cast("bigint"))
    )
