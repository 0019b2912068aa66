"""Point-in-time recommendation history and decomposition of account score changes."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from airgauge.functions.columns import sums
from airgauge.functions.scores import non_critical_pct, total_minutes
from airgauge.functions.times import to_utc_datetime, parse_vintage, utc_date
from airgauge.operators import scorecard
from airgauge.operators.readings import filter_trailing_window, filter_named_readings
from airgauge.operators.scaling import filter_by_keys
from airgauge.operators.sequences import running_count
from airgauge.operators.vintage import extract_catalog_lookups
from airgauge.settings import DENYLIST, GOOD_SCORE_THRESHOLD, LOOKBACK_DAYS, MIN_SAMPLES
from airgauge.workspace import materialize


def build_recommendation_history(
    history: DataFrame,
    pages: DataFrame,
    denylist: scorecard.Denylist = DENYLIST,
    min_samples: int = MIN_SAMPLES,
    score_threshold: float = GOOD_SCORE_THRESHOLD,
) -> DataFrame:
    """Build an SCD Type 2 history of each scorecard key's recommendation and vintage.

    Each row is a maximal date range on the scorecard in which neither value changed. A date's
    state uses only the snapshots and pages available by that date. ``good_pct`` and ``total_sum``
    are as of ``last_date``. Undated snapshots are excluded, and no range extends past the latest
    snapshot date.

    A key's state can only change on dates when it has a snapshot or page. Only those dates get a
    row, aggregated before the shuffle, so each window partition has at most one row per date.
    """
    day = col("snapshot_date")
    key = "adapter_driver"
    grouped = history.filter(day.isNotNull()).groupBy(day, key, "driver")
    daily_totals = materialize(grouped.agg(*sums("good_sum", "total_sum")))
    last_date = lit(daily_totals.agg(F.max(day)).first()[0]).cast("date")
    eligible = scorecard.eligible_rows(daily_totals, denylist)

    matched_pages = filter_by_keys(
        pages, materialize(eligible.select(key).distinct()), ["page_id"]
    )
    fetch_date = utc_date("hit.fetched_at").alias("snapshot_date")
    hits = (
        extract_catalog_lookups(matched_pages)
        .select(key, fetch_date, "hit")
        .filter(day <= last_date)
    )

    date_window = Window.partitionBy(key).orderBy(day)
    is_on_scorecard = (col("total_sum") >= min_samples) & (col("good_pct") != 0)
    recommendation = struct(
        (col("good_pct") > score_threshold).alias("recommended"),
        parse_vintage("hit.text").alias("driver_vintage"),
    )
    return (
        eligible.unionByName(hits, allowMissingColumns=True)
        .groupBy(key, day)
        .agg(
            F.sum(F.sum("good_sum")).over(date_window).alias("good_sum"),
            F.sum(F.sum("total_sum")).over(date_window).alias("total_sum"),
            F.max(F.max("hit")).over(date_window).alias("hit"),
            coalesce(date_sub(lead(day).over(date_window), 1), last_date).alias(
                "until"
            ),
        )
        .transform(scorecard.with_good_pct)
        .withColumn("advice", when(is_on_scorecard, recommendation))
        .withColumn(
            "is_new", ~col("advice").eqNullSafe(lag("advice").over(date_window))
        )
        .withColumn("run", running_count(col("is_new"), date_window))
        .filter(col("advice").isNotNull())
        .groupBy(key, "run", "advice")
        .agg(
            F.min(day).alias("first_date"),
            F.max("until").alias("last_date"),
            *[max_by(name, day).alias(name) for name in ("good_pct", "total_sum")],
        )
        .select(key, "first_date", "last_date", "advice.*", "good_pct", "total_sum")
    )


def decompose_score_change(
    readings: DataFrame, as_of: date | datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Decompose each account's score change between the last ``days`` days and the prior period.

    Per driver, ``mix_points`` is the effect of the change in its share of minutes and
    ``quality_points`` the effect of the change in its critical rate. Each is weighted by the other
    factor's two-period mean, so they sum to the account's total change. A driver used in only one
    period is attributed entirely to mix. Accounts must have minutes in both periods.
    """
    active_readings = filter_trailing_window(readings, as_of, 2 * days).filter(
        total_minutes() > 0
    )
    is_after = col("observed_at") >= to_utc_datetime(as_of) - timedelta(days)
    account_window = Window.partitionBy("account_id")
    counters, metrics = {}, {}
    for period, in_period in (("before", ~is_after), ("after", is_after)):
        critical_col = f"{period}_critical"
        minutes_col = f"{period}_minutes"
        counters[critical_col] = when(in_period, col("critical_sum"))
        counters[minutes_col] = when(in_period, total_minutes())
        account_minutes = F.sum(minutes_col).over(account_window)
        metrics[f"{period}_share"] = try_divide(minutes_col, account_minutes)
        metrics[f"{period}_rate"] = try_divide(critical_col, minutes_col)
        metrics[f"{period}_pct"] = non_critical_pct(
            F.sum(critical_col).over(account_window), account_minutes
        )

    old_share = col("before_share")
    new_share = col("after_share")
    old_rate = coalesce("before_rate", "after_rate")
    new_rate = coalesce("after_rate", "before_rate")
    return (
        filter_named_readings(active_readings)
        .withColumns(counters)
        .groupBy("account_id", "provider", "driver")
        .agg(*sums(*counters))
        .withColumns(metrics)
        .filter(old_share.isNotNull() & new_share.isNotNull())
        .select(
            "account_id",
            "provider",
            "driver",
            (100 * (old_share - new_share) * (old_rate + new_rate) / 2).alias(
                "mix_points"
            ),
            (100 * (old_rate - new_rate) * (old_share + new_share) / 2).alias(
                "quality_points"
            ),
            "before_pct",
            "after_pct",
        )
    )
