"""Pipeline steps from per-account aggregates to impact report recommendations."""

from pyspark.sql import DataFrame, SparkSession

from airgauge.operators import impact, poor
from airgauge.plans import dashboard
from airgauge.plans.reports import find_poor_drivers
from airgauge.plans.steps.feeds import sum_by_account_driver


def filter_poor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's poor drivers, scored over the full telemetry feed."""
    return poor.filter_poor(
        poor.score_account_drivers(sum_by_account_driver(spark, data_dir))
    )


def sort_poor_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's poor drivers, scored over the full telemetry feed."""
    return poor.sort_poor_drivers(filter_poor(spark, data_dir))


def distinct_account_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct account and adapter pairs that have a poor driver."""
    return impact.distinct_account_adapters(find_poor_drivers(spark, data_dir))


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's poor drivers and sum their device counts and critical minutes."""
    return impact.account_totals(find_poor_drivers(spark, data_dir))


def filter_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard drivers that score high enough to be recommended."""
    return impact.filter_good(dashboard.driver_scorecard(spark, data_dir))


def match_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return good drivers for each account's affected adapters, with their scorecard rank."""
    flagged = find_poor_drivers(spark, data_dir)
    return impact.match_replacements(flagged, filter_good(spark, data_dir))


def sort_replacements_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the good drivers for each account's affected adapters, newest first."""
    good_drivers = impact.filter_good(dashboard.enriched_scorecard(spark, data_dir))
    replacements = impact.match_replacements(
        find_poor_drivers(spark, data_dir), good_drivers
    )
    return impact.sort_replacements(replacements, "vintage").select(
        "account_name",
        "row_no",
        "adapter_driver",
        "total_sum",
        "good_pct",
        "driver_vintage",
    )
