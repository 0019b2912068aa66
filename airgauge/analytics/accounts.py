"""Account-level analyses: fetch health, reporting gaps, critical time and peer comparison."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lag,
    lit,
    try_divide,
    when,
)

from airgauge.functions.columns import zero_if_null, sums
from airgauge.functions.times import (
    add_hours,
    run_window,
    split_duration,
    utc_date,
    utc_midnight,
)
from airgauge.operators import roster
from airgauge.operators.readings import (
    filter_trailing_window,
    sum_minutes_by_key,
    union_by_name,
)
from airgauge.operators.responses import has_failed
from airgauge.operators.scaling import join_lookup, with_running_total
from airgauge.settings import MIN_SAMPLES
from airgauge.workspace import materialize

LATE_AFTER_HOURS = 24


def get_fetch_health(
    responses: DataFrame, accounts: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count total, failed and late responses per account, full outer joined with the roster."""
    is_late = col("landed_at") > add_hours("observed_at", late_after_hours)
    response_stats = (
        responses.select(
            "response_id", "account_id", "observed_at", "landed_at", "status"
        )
        .distinct()
        .groupBy("account_id")
        .agg(
            count("*").alias("responses"),
            count_if(has_failed()).alias("failed"),
            count_if(is_late).alias("late"),
            F.max(when(~has_failed(), col("observed_at"))).alias("last_success_at"),
        )
    )
    roster_ids = roster.get_distinct_account_ids(accounts).withColumn(
        "listed", lit(True)
    )
    return response_stats.join(roster_ids, "account_id", "full").select(
        "account_id",
        col("listed").isNotNull().alias("on_roster"),
        *[zero_if_null(name).alias(name) for name in ("responses", "failed", "late")],
        (try_divide("failed", "responses") * 100).alias("failure_pct"),
        "last_success_at",
    )


def find_reporting_gaps(
    telemetry: DataFrame, accounts: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Find date ranges with no telemetry for each roster account, with bounds for a backfill."""
    day_before = first_date - timedelta(1)
    day_after = last_date + timedelta(1)
    reported_days = (
        filter_trailing_window(telemetry, day_after, (day_after - first_date).days)
        .select("account_id", utc_date("observed_at").alias("day"))
        .distinct()
    )
    # A gap is detected from the row that follows it, so add a sentinel day after the period.
    sentinel_days = roster.get_distinct_account_ids(accounts).withColumn(
        "day", lit(day_after)
    )
    prev_day = lag("day").over(Window.partitionBy("account_id").orderBy("day"))
    backfill_range = run_window(utc_midnight("day"), col("days"))
    return (
        roster.filter_by_roster(reported_days, accounts)
        .unionByName(sentinel_days)
        .withColumn("days", datediff("day", coalesce(prev_day, lit(day_before))) - 1)
        .filter(col("days") > 0)
        .select(
            "account_id",
            date_sub("day", "days").alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
            "days",
            (col("day") == lit(day_after)).alias("ongoing"),
            backfill_range.from_ms.alias("from_ms"),
            backfill_range.to_ms.alias("to_ms"),
        )
    )


def rank_accounts_by_critical_time(
    telemetry: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Rank roster account names by critical minutes, also given as a duration. Ties share a rank."""
    totals_by_id = telemetry.groupBy("account_id").agg(*sums("critical_sum"))
    totals_by_name = materialize(
        union_by_name(
            roster.attach_account(totals_by_id, accounts),
            roster.get_distinct_account_names(accounts),
        )
        .groupBy("account_name")
        .agg(zero_if_null(F.sum("critical_sum")).alias("total_minutes"))
    )
    tie_counts = totals_by_name.groupBy("total_minutes").agg(count("*").alias("names"))
    ranks = with_running_total(
        tie_counts, [desc("total_minutes")], "names", "names_so_far"
    ).select(
        "total_minutes", (col("names_so_far") - col("names") + 1).alias("loss_rank")
    )
    return join_lookup(
        totals_by_name, ranks, ["total_minutes"], spread_by=["account_name"]
    ).select(
        "account_name", "total_minutes", *split_duration("total_minutes"), "loss_rank"
    )


def compare_accounts_to_fleet(
    telemetry: DataFrame, min_peer_minutes: int = MIN_SAMPLES
) -> DataFrame:
    """Compare each account's critical minutes with those expected from peers on the same drivers.

    An ``excess_ratio`` well above 1 suggests a problem with the account's network rather than its
    drivers. Only drivers with at least ``min_peer_minutes`` in other accounts are included. Peer
    totals are fleet totals minus the account's own, which avoids a pairwise join of accounts.
    """
    account_totals = sum_minutes_by_key(telemetry, "account_id")
    fleet_totals = account_totals.groupBy("adapter_driver").agg(
        F.sum("total_minutes").alias("fleet_minutes"),
        F.sum("critical_minutes").alias("fleet_critical"),
    )
    peer_minutes = col("fleet_minutes") - col("total_minutes")
    peer_critical_rate = try_divide(
        col("fleet_critical") - col("critical_minutes"), peer_minutes
    )
    return (
        join_lookup(
            account_totals, fleet_totals, ["adapter_driver"], spread_by=["account_id"]
        )
        .filter(peer_minutes >= min_peer_minutes)
        .groupBy("account_id")
        .agg(
            count("*").alias("drivers"),
            *sums("total_minutes", "critical_minutes"),
            F.sum(col("total_minutes") * peer_critical_rate).alias("expected_minutes"),
        )
        .withColumn("excess_ratio", try_divide("critical_minutes", "expected_minutes"))
    )
