"""Fleet-wide analyses of critical time: its sources, the accounts affected and its duration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    grouping_id,
    lit,
    rint,
    struct,
    when,
)

from airgauge.functions.columns import sums
from airgauge.functions.scores import account_score, good_pct, total_minutes
from airgauge.functions.text import (
    normalize_adapter_name,
    extract_adapter_name,
    manufacturer,
)
from airgauge.functions.times import utc_date
from airgauge.operators.poor import filter_poor
from airgauge.operators.readings import (
    adapter_label,
    sum_minutes_by,
    sum_minutes_by_key,
    filter_named_readings,
    union_by_name,
)
from airgauge.operators.scaling import with_running_total
from airgauge.settings import POOR_SCORE_THRESHOLD
from airgauge.workspace import materialize

MIN_EPISODE_DAYS = 3
SWEEP_THRESHOLD_TENTHS = range(950, 1000)
SWEEP_MIN_MINUTES = (0, 1_000, 10_000)

_ACCOUNT_DRIVER_KEYS = ("account_id", "provider", "driver")


def subtotals(telemetry: DataFrame) -> DataFrame:
    """Roll up account counts, minutes and good score from version (level 3) to fleet (level 0)."""
    rollup_cols = ("manufacturer", "adapter", "driver")
    counter_cols = ("good_sum", "critical_sum", "warning_sum")
    return (
        filter_named_readings(telemetry)
        .groupBy(*_ACCOUNT_DRIVER_KEYS)
        .agg(*sums(*counter_cols))
        .withColumn("adapter", adapter_label())
        .withColumn("manufacturer", manufacturer("adapter"))
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("level"),
            count_distinct("account_id").alias("accounts"),
            *sums(*counter_cols),
        )
        .select(
            "level",
            *rollup_cols,
            "accounts",
            total_minutes().alias("total_minutes"),
            col("critical_sum").alias("critical_minutes"),
            good_pct("good_sum", total_minutes()).alias("good_pct"),
        )
    )


def compute_critical_pareto(telemetry: DataFrame) -> DataFrame:
    """Rank account-driver pairs by critical minutes and flag those making up 80% of the total."""
    critical_totals = (
        sum_minutes_by(telemetry, *_ACCOUNT_DRIVER_KEYS)
        .drop("total_minutes")
        .filter(col("critical_minutes") > 0)
    )
    sort_order = [desc("critical_minutes"), *_ACCOUNT_DRIVER_KEYS]
    ranked = with_running_total(
        critical_totals, sort_order, "critical_minutes", "running_minutes"
    )
    grand_total = ranked.agg(F.sum("critical_minutes")).scalar()
    preceding_total = col("running_minutes") - col("critical_minutes")
    return ranked.select(
        *critical_totals.columns,
        "row_no",
        "running_minutes",
        (col("running_minutes") / grand_total * 100).alias("running_pct"),
        (preceding_total * 5 < grand_total * 4).alias("in_top_80"),
    )


def compute_poor_driver_reach(
    telemetry: DataFrame, below: float = POOR_SCORE_THRESHOLD
) -> DataFrame:
    """Return account counts and the most affected account for drivers rated poor in any account."""
    is_poor = account_score() < below
    critical_minutes = col("critical_minutes")
    worst_account = F.min(when(is_poor, struct(-critical_minutes, "account_id")))
    return (
        sum_minutes_by_key(telemetry, "account_id")
        .groupBy("adapter_driver")
        .agg(
            count("*").alias("accounts"),
            count_if(is_poor).alias("poor_accounts"),
            F.sum(when(is_poor, critical_minutes)).alias("poor_critical_minutes"),
            worst_account.account_id.alias("worst_account_id"),
        )
        .filter(col("poor_accounts") > 0)
    )


def find_poor_episodes(
    telemetry: DataFrame,
    below: float = POOR_SCORE_THRESHOLD,
    min_days: int = MIN_EPISODE_DAYS,
) -> DataFrame:
    """Find runs of consecutive poor days per account and driver. A day without data ends a run."""
    poor_days = (
        sum_minutes_by(
            telemetry, *_ACCOUNT_DRIVER_KEYS, utc_date("observed_at").alias("day")
        )
        .withColumn("non_critical_pct", account_score())
        .transform(filter_poor, below)
    )
    # Gaps and islands: the date minus the row number is constant within a run and identifies it.
    row_number = F.row_number().over(
        Window.partitionBy(*_ACCOUNT_DRIVER_KEYS).orderBy("day")
    )
    return (
        poor_days.withColumn("run", date_sub("day", row_number))
        .groupBy(*_ACCOUNT_DRIVER_KEYS, "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").cast("int").alias("days"),
            *sums("critical_minutes", "total_minutes"),
            F.min("non_critical_pct").alias("worst_pct"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def sweep_thresholds(
    telemetry: DataFrame,
    threshold_tenths: range = SWEEP_THRESHOLD_TENTHS,
    min_minutes: Sequence[int] = SWEEP_MIN_MINUTES,
) -> DataFrame:
    """Count account-driver pairs flagged as poor per threshold (in tenths) and ``min_minutes``.

    Each pair is counted once, at the lowest threshold that flags it, and each account at the
    lowest that flags any of its pairs. Cumulative sums then give the counts for higher thresholds.
    """
    grid_cols = ("threshold_tenths", "min_minutes")
    minutes_cutoff = explode(lit(list(min_minutes)).cast("array<bigint>"))
    pair_threshold = greatest(rint(account_score() * 10) + 1, lit(threshold_tenths[0]))
    account_threshold = F.min("threshold_tenths").over(
        Window.partitionBy("account_id", "min_minutes")
    )
    increments = (
        sum_minutes_by(telemetry, *_ACCOUNT_DRIVER_KEYS)
        .filter(pair_threshold <= threshold_tenths[-1])
        .withColumns(
            {
                "threshold_tenths": pair_threshold.cast("int"),
                "min_minutes": minutes_cutoff,
            }
        )
        .filter(col("total_minutes") >= col("min_minutes"))
        .groupBy("account_id", *grid_cols)
        .agg(count("*").alias("flagged"), *sums("critical_minutes"))
        .withColumn(
            "accounts", (col("threshold_tenths") == account_threshold).cast("int")
        )
    )
    grid = telemetry.sparkSession.range(
        threshold_tenths[0], threshold_tenths[-1] + 1, numPartitions=1
    ).select(
        col("id").cast("int").alias("threshold_tenths"),
        minutes_cutoff.alias("min_minutes"),
    )
    counter_cols = ("flagged", "accounts", "critical_minutes")
    cumulative_window = Window.partitionBy("min_minutes").orderBy("threshold_tenths")
    return (
        union_by_name(increments, grid)
        .groupBy(*grid_cols)
        .agg(*sums(*counter_cols))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in counter_cols}
        )
        .filter(col("threshold_tenths").isin(list(threshold_tenths)))
    )


def resolve_adapter_aliases(telemetry: DataFrame) -> DataFrame:
    """Map each raw provider to its adapter's most used name, with totals across all aliases."""
    account_totals = materialize(
        telemetry.dropna(subset="provider")
        .groupBy("provider", "account_id")
        .agg(F.sum(total_minutes()).alias("total_minutes"))
        .withColumn(
            "identity", normalize_adapter_name(extract_adapter_name("provider"))
        )
    )
    account_counts = account_totals.groupBy("identity").agg(
        count_distinct("account_id").alias("adapter_accounts")
    )
    adapter_window = Window.partitionBy("identity")
    minutes = F.sum("total_minutes")
    return (
        account_totals.groupBy("identity", "provider")
        .agg(*sums("total_minutes"))
        .join(account_counts, "identity")
        .withColumn("name", extract_adapter_name("provider"))
        .withColumn(
            "use", struct(-minutes.over(Window.partitionBy("identity", "name")), "name")
        )
        .select(
            "provider",
            F.min("use").over(adapter_window)["name"].alias("canonical_name"),
            "total_minutes",
            count("*").over(adapter_window).alias("spellings"),
            minutes.over(adapter_window).alias("adapter_minutes"),
            "adapter_accounts",
        )
    )
