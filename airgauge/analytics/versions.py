"""Driver version adoption, version switches, outdated drivers and upgrade paths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    lag,
    lead,
    struct,
    substring_index,
    try_divide,
    when,
)

from airgauge.functions.columns import zero_if_null, sums
from airgauge.functions.scores import non_critical_pct
from airgauge.functions.text import adapter_fingerprint
from airgauge.functions.times import utc_date, utc_week
from airgauge.functions.versions import (
    is_numeric_version,
    parse_version,
    version_sort_key,
)
from airgauge.operators import releases
from airgauge.operators.readings import (
    adapter_label,
    sum_minutes_by_adapter,
    filter_named_readings,
)
from airgauge.operators.scaling import join_lookup
from airgauge.workspace import materialize


def compute_version_adoption(telemetry: DataFrame) -> DataFrame:
    """Compute each version's weekly accounts, first-time accounts and share of adapter minutes."""
    first_week = F.min("week_start").over(
        Window.partitionBy("account_id", "adapter", "driver")
    )
    adapter_minutes = F.sum("total_minutes").over(
        Window.partitionBy("week_start", "adapter")
    )
    return (
        _aggregate_weekly_minutes(telemetry)
        .withColumn("is_new", col("week_start") == first_week)
        .groupBy("week_start", "adapter", "driver")
        .agg(
            count("*").alias("accounts"),
            count_if("is_new").alias("new_accounts"),
            *sums("total_minutes"),
        )
        .withColumn("share_pct", try_divide("total_minutes", adapter_minutes) * 100)
    )


def find_version_switches(telemetry: DataFrame) -> DataFrame:
    """Find the weeks in which an account's most used version of an adapter changed.

    Each row includes the scores before and after the switch. ``returned`` flags a switch back to a
    version that was previously the most used, such as a rollback.
    """
    group_keys = ("account_id", "adapter")
    version_usage = struct(
        (-col("total_minutes")).alias("most_used_first"),
        col("driver").alias("to_driver"),
        non_critical_pct("critical_minutes", "total_minutes").alias("after_pct"),
    )
    week_window = Window.partitionBy(*group_keys).orderBy("week_start")
    first_dominant_week = F.min("week_start").over(
        Window.partitionBy(*group_keys, "to_driver")
    )
    return (
        _aggregate_weekly_minutes(telemetry)
        .groupBy(*group_keys, "week_start")
        .agg(F.min(version_usage).alias("leader"))
        .select(
            *group_keys,
            "week_start",
            lag("leader.to_driver").over(week_window).alias("from_driver"),
            "leader.to_driver",
            lag("leader.after_pct").over(week_window).alias("before_pct"),
            "leader.after_pct",
        )
        .withColumn("returned", first_dominant_week < col("week_start"))
        .filter(col("from_driver") != col("to_driver"))
    )


def get_latest_offered_versions(pages: DataFrame) -> DataFrame:
    """Return the highest version currently offered at any URL for each adapter ``fingerprint``.

    Uses each URL's latest page with a numeric version, and applies it to every item on that page.
    """
    version = substring_index(releases.extract_latest_version(), " ", 1)
    list_items = array_distinct(flatten(releases.list_items_after_marker()))
    release = struct(
        "fetched_at", "page_id", version.alias("version"), list_items.alias("texts")
    )
    return (
        releases.with_blocks(pages, "url", "fetched_at", "page_id")
        .filter(is_numeric_version(version))
        .groupBy("url")
        .agg(F.max(release).alias("offer"))
        .select("offer.version", explode("offer.texts").alias("text"))
        .groupBy(adapter_fingerprint("text").alias("fingerprint"))
        .agg(F.max(version_sort_key("version")).text.alias("latest_version"))
    )


def find_outdated_drivers(telemetry: DataFrame, pages: DataFrame) -> DataFrame:
    """Find each account's drivers for which the vendor offers a higher version."""
    driver_usage = sum_minutes_by_adapter(telemetry, "account_id").withColumn(
        "fingerprint", adapter_fingerprint("adapter")
    )
    is_outdated = parse_version("driver") < parse_version("latest_version")
    return (
        join_lookup(
            driver_usage,
            get_latest_offered_versions(pages),
            ["fingerprint"],
            spread_by=["account_id"],
        )
        .filter(when(is_numeric_version("driver"), is_outdated))
        .select("account_id", "adapter", "driver", "latest_version", "total_minutes")
    )


def find_most_common_upgrades(telemetry: DataFrame) -> DataFrame:
    """Find the upgrade target chosen by the most accounts for each adapter and numeric version.

    An upgrade is an account's next new version of the adapter, if that is higher and first appears
    on a later day. Ties go to the highest version.
    """
    first_seen = (
        filter_named_readings(telemetry)
        .filter(is_numeric_version("driver"))
        .groupBy("account_id", "provider", "driver")
        .agg(F.min("observed_at").alias("since"))
        .groupBy("account_id", adapter_label(), "driver")
        .agg(F.min("since").alias("since"))
        .withColumn("version", version_sort_key("driver"))
    )
    first_seen_window = Window.partitionBy("account_id", "adapter").orderBy(
        "since", "version"
    )
    next_version = lead("version").over(first_seen_window)
    is_later_day = utc_date(lead("since").over(first_seen_window)) > utc_date("since")
    top_upgrade = F.max(when(col("target").isNotNull(), struct("upgraders", "target")))
    return (
        first_seen.withColumn(
            "target", when((next_version > col("version")) & is_later_day, next_version)
        )
        .groupBy("adapter", "driver", "target")
        .agg(count("*").alias("upgraders"))
        .groupBy("adapter", "driver")
        .agg(
            top_upgrade.target.text.alias("next_driver"),
            zero_if_null(top_upgrade.upgraders).alias("upgraders"),
        )
    )


def resolve_upgrade_paths(telemetry: DataFrame) -> DataFrame:
    """Follow the most common upgrades from each version to ``final_driver``, counting ``hops``.

    Uses pointer jumping: each self-join doubles the resolved path length, so n hops take about
    log2(n) joins. Versions strictly increase, so there are no cycles and the loop terminates.
    """
    paths = materialize(
        find_most_common_upgrades(telemetry).withColumns(
            {
                "final_driver": coalesce("next_driver", "driver"),
                "hops": col("next_driver").isNotNull().cast("int"),
                "arrived": col("next_driver").isNull(),
            }
        )
    )
    while not paths.filter(~col("arrived")).isEmpty():
        next_segments = paths.select(
            "adapter",
            col("driver").alias("final_driver"),
            struct("final_driver", "hops", "arrived").alias("onward"),
        )
        paths = materialize(
            paths.join(next_segments, ["adapter", "final_driver"]).select(
                "adapter",
                "driver",
                "next_driver",
                "upgraders",
                "onward.final_driver",
                (col("hops") + col("onward.hops")).alias("hops"),
                "onward.arrived",
            )
        )
    return paths.drop("arrived")


def _aggregate_weekly_minutes(telemetry: DataFrame) -> DataFrame:
    week = utc_week("observed_at").alias("week_start")
    return sum_minutes_by_adapter(telemetry, "account_id", week)
