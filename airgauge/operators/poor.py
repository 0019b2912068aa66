"""Per-account driver scores and detection of poorly performing drivers.

Unlike the scorecard, these operators apply no denylist or minimum-minutes threshold, because an
account needs to see every driver that causes it problems.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from airgauge.functions.columns import sums
from airgauge.functions.scores import account_score, total_minutes
from airgauge.functions.text import normalize_adapter, strip_provider
from airgauge.functions.times import to_utc_datetime, in_trailing_window
from airgauge.operators.readings import key_label, filter_named_readings, union_by_name
from airgauge.operators.roster import attach_account
from airgauge.schemas import READING_COUNTERS
from airgauge.settings import LOOKBACK_DAYS, POOR_SCORE_THRESHOLD

ACCOUNT_DRIVER_KEYS = ("account_name", "provider", "driver")

OPEN_PROBLEMS_SCHEMA = """
    account_name string, provider string, driver string,
    non_critical_pct double, critical_minutes bigint, flagged_since timestamp
"""


def sum_by_account_driver(
    readings: DataFrame, accounts: DataFrame, counters: Sequence[str] = READING_COUNTERS
) -> DataFrame:
    """Sum the counters by account name, raw provider and driver version.

    Readings are pre-aggregated by account id, so the roster joins to aggregates, not raw readings.
    """
    grouped = filter_named_readings(readings).groupBy(
        "account_id", "provider", "driver"
    )
    account_sums = attach_account(grouped.agg(*sums(*counters)), accounts)
    return account_sums.groupBy(*ACCOUNT_DRIVER_KEYS).agg(*sums(*counters))


def build_account_driver_rollup(
    response_readings: DataFrame, telemetry: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute minutes and scores per account and driver across both feeds, with no score filter."""
    readings = union_by_name(
        response_readings.withColumn("reply_rows", lit(1)),
        telemetry.withColumn("telemetry_rows", lit(1)),
    )
    counters = ("reply_rows", "telemetry_rows", *READING_COUNTERS)
    return (
        sum_by_account_driver(readings, accounts, counters)
        .withColumn("total_sum", total_minutes())
        .withColumn("non_critical_pct", account_score("critical_sum", "total_sum"))
    )


def score_account_drivers(account_sums: DataFrame) -> DataFrame:
    """Alias the sums to their account report names and add the rounded non-critical score."""
    return account_sums.select(
        *ACCOUNT_DRIVER_KEYS,
        col("critical_sum").alias("critical_minutes"),
        "client_count",
        total_minutes().alias("total_minutes"),
    ).withColumn("non_critical_pct", account_score())


def filter_poor(scored: DataFrame, below: float = POOR_SCORE_THRESHOLD) -> DataFrame:
    """Keep the rows whose rounded non-critical score is strictly below the threshold."""
    return scored.filter(col("non_critical_pct") < below)


def sort_poor_drivers(df: DataFrame) -> DataFrame:
    """Add a one-based ``row_no`` within each account, lowest score first."""
    account_window = Window.partitionBy("account_name")
    rank_window = account_window.orderBy("non_critical_pct", "provider", "driver")
    return df.withColumn("row_no", row_number().over(rank_window).cast("bigint"))


def poor_drivers(
    readings: DataFrame, accounts: DataFrame, below: float = POOR_SCORE_THRESHOLD
) -> DataFrame:
    """Build the account report rows for the period covered by ``readings``."""
    scored = score_account_drivers(sum_by_account_driver(readings, accounts))
    return sort_poor_drivers(filter_poor(scored, below)).select(
        "account_name",
        "row_no",
        normalize_adapter(strip_provider("provider")).alias("adapter"),
        "driver",
        key_label(),
        "critical_minutes",
        "client_count",
        "total_minutes",
        "non_critical_pct",
    )


def score_runs(
    readings: DataFrame,
    accounts: DataFrame,
    old_as_of: date | datetime,
    new_as_of: date | datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute ``old`` and ``new`` run scores and critical minutes per account and driver.

    Metrics are null where a run has no readings. Both runs are aggregated in one pass, and their
    windows may overlap.
    """
    counters, output_cols = {}, []
    for run, as_of in (("old", old_as_of), ("new", new_as_of)):
        in_window = in_trailing_window("observed_at", as_of, days)
        count_col = f"{run}_readings"
        critical_col = f"{run}_critical_minutes"
        total_col = f"{run}_minutes"
        counters[count_col] = when(in_window, 1)
        counters[critical_col] = when(in_window, col("critical_sum"))
        counters[total_col] = when(in_window, total_minutes())
        has_readings = col(count_col) > 0
        output_cols.append(
            when(has_readings, account_score(critical_col, total_col)).alias(
                f"{run}_pct"
            )
        )
        output_cols.append(when(has_readings, col(critical_col)).alias(critical_col))

    account_sums = sum_by_account_driver(
        readings.withColumns(counters), accounts, list(counters)
    )
    return account_sums.select(*ACCOUNT_DRIVER_KEYS, *output_cols)


def detect_problem_changes(
    stored: DataFrame, scores: DataFrame, below: float = POOR_SCORE_THRESHOLD
) -> DataFrame:
    """Compare the new run from :func:`score_runs` with the stored problems and classify changes.

    ``status`` is ``new``, ``continuing``, ``recovered`` or, if the driver is now unused, ``gone``.
    """
    was_poor = col("stored_pct").isNotNull()
    is_poor = col("new_pct") < below
    status = (
        when(was_poor & is_poor, "continuing")
        .when(is_poor, "new")
        .when(col("new_pct").isNotNull(), "recovered")
        .otherwise("gone")
    )
    return (
        stored.withColumnRenamed("non_critical_pct", "stored_pct")
        .join(scores, list(ACCOUNT_DRIVER_KEYS), "full")
        .filter(was_poor | is_poor)
        .withColumns({"status": status, "old_pct": coalesce("stored_pct", "old_pct")})
        .select(
            *ACCOUNT_DRIVER_KEYS, "status", "old_pct", "new_pct", "new_critical_minutes"
        )
    )


def get_run_problems(
    comparison: DataFrame, run: str, below: float = POOR_SCORE_THRESHOLD
) -> DataFrame:
    """Return the poor drivers from the ``old`` or ``new`` run of a comparison."""
    scored = comparison.select(
        *ACCOUNT_DRIVER_KEYS,
        col(f"{run}_pct").alias("non_critical_pct"),
        col(f"{run}_critical_minutes").alias("critical_minutes"),
    )
    return filter_poor(scored, below)


def merge_problems(
    stored: DataFrame, problems: DataFrame, as_of: date | datetime
) -> DataFrame:
    """Return the open problems table after merging in a run's problems.

    New problems are inserted, continuing ones are updated but keep their original
    ``flagged_since``, and all others are deleted.
    """
    first_flagged = stored.select(*ACCOUNT_DRIVER_KEYS, "flagged_since")
    return problems.join(first_flagged, list(ACCOUNT_DRIVER_KEYS), "left").withColumn(
        "flagged_since", coalesce("flagged_since", lit(to_utc_datetime(as_of)))
    )
