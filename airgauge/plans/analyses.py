"""Analysis jobs for accounts, the fleet and its driver versions.

Jobs that take a ``store_dir`` can read their lookback window from the ``telemetry_retention`` store.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from airgauge.analytics import (
    accounts,
    changes,
    fleet,
    similarity,
    sketches,
    trends,
    versions,
)
from airgauge.functions.times import to_utc_datetime
from airgauge.operators.scorecard import score_drivers
from airgauge.operators.snapshot_files import load_snapshot_files
from airgauge.operators.vintage import enrich_scorecard
from airgauge.settings import (
    AS_OF,
    GOOD_SCORE_THRESHOLD,
    LOOKBACK_DAYS,
    MIN_SAMPLES,
    POOR_SCORE_THRESHOLD,
)
from airgauge.sinks.tables import PartitionedTable
from airgauge.sources.tables import resolve_naming, read_recent, read_table
from airgauge.streaming.retention import read_stored_window
from airgauge.workspace import create_scratch_folder

FEED_START = date(2024, 6, 3)


def account_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed and late fetches per account, including unlisted and non-reporting accounts."""
    responses = read_table(spark, data_dir, "kpi_responses")
    return accounts.get_fetch_health(responses, read_table(spark, data_dir, "accounts"))


def account_reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = FEED_START,
    last_date: date = AS_OF.date(),
) -> DataFrame:
    """Find dates on which a listed account sent no telemetry and is missing from the snapshots."""
    roster = read_table(spark, data_dir, "accounts")
    return accounts.find_reporting_gaps(
        _read_telemetry(spark, data_dir), roster, first_date, last_date
    )


def account_critical_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum critical minutes per customer and rank customers by the total."""
    roster = read_table(spark, data_dir, "accounts")
    return accounts.rank_accounts_by_critical_time(
        _read_telemetry(spark, data_dir), roster
    )


def account_versus_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accounts with peers on the same drivers to separate network from driver issues."""
    return accounts.compare_accounts_to_fleet(_read_telemetry(spark, data_dir))


def similar_account_fleets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = similarity.MIN_SIMILARITY,
) -> DataFrame:
    """Find peer accounts by the Jaccard similarity of their driver sets."""
    return similarity.find_similar_fleets(
        _read_telemetry(spark, data_dir), min_similarity
    )


def manufacturer_adapter_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up telemetry at the fleet, manufacturer, adapter and version levels."""
    return fleet.subtotals(_read_telemetry(spark, data_dir))


def adapter_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw provider string to a canonical adapter name."""
    return fleet.resolve_adapter_aliases(_read_telemetry(spark, data_dir))


def critical_minutes_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of critical minutes by account and driver."""
    return fleet.compute_critical_pareto(_read_telemetry(spark, data_dir))


def poor_driver_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    below: float = POOR_SCORE_THRESHOLD,
    store_dir: str | None = None,
) -> DataFrame:
    """Count the accounts on which each driver scored poorly during the lookback window."""
    recent_telemetry = _read_recent_telemetry(spark, data_dir, store_dir, as_of, days)
    return fleet.compute_poor_driver_reach(recent_telemetry, below)


def poor_driver_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    below: float = POOR_SCORE_THRESHOLD,
    min_days: int = fleet.MIN_EPISODE_DAYS,
) -> DataFrame:
    """Find runs of consecutive poor days per account and driver to identify persistent issues."""
    return fleet.find_poor_episodes(_read_telemetry(spark, data_dir), below, min_days)


def poor_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    store_dir: str | None = None,
) -> DataFrame:
    """Report how much would be flagged across a grid of score thresholds and minimum minutes."""
    return fleet.sweep_thresholds(
        _read_recent_telemetry(spark, data_dir, store_dir, as_of, days)
    )


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's weekly share of its adapter's usage."""
    return versions.compute_version_adoption(_read_telemetry(spark, data_dir))


def account_version_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when an account moved an adapter to another version, with scores before and after."""
    return versions.find_version_switches(_read_telemetry(spark, data_dir))


def outdated_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    store_dir: str | None = None,
) -> DataFrame:
    """List drivers still in use that have a newer version on the vendor's release page."""
    recent_telemetry = _read_recent_telemetry(spark, data_dir, store_dir, as_of, days)
    return versions.find_outdated_drivers(
        recent_telemetry, read_table(spark, data_dir, "release_pages")
    )


def upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each version's upgrade path by following the most common upgrade at each step."""
    return versions.resolve_upgrade_paths(_read_telemetry(spark, data_dir))


def driver_quality_shifts(
    spark: SparkSession, data_dir: str, *, min_days: int = trends.MIN_DAYS_EACH_SIDE
) -> DataFrame:
    """Detect the strongest change point in each driver's score across the snapshot files."""
    return trends.detect_quality_change_points(
        _load_file_history(spark, data_dir), min_days
    )


def vintage_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of score against driver vintage for each adapter, in points per year."""
    scored = score_drivers(
        _load_file_history(spark, data_dir), read_table(spark, data_dir, "denylist")
    )
    pages = read_table(spark, data_dir, "catalog_pages")
    return trends.fit_score_trends(enrich_scorecard(scored, pages))


def recommendation_history(
    spark: SparkSession,
    data_dir: str,
    *,
    min_samples: int = MIN_SAMPLES,
    above: float = GOOD_SCORE_THRESHOLD,
) -> DataFrame:
    """Backfill each driver's recommendation status history with point-in-time vintages."""
    pages = read_table(spark, data_dir, "catalog_pages")
    history = _load_file_history(spark, data_dir)
    denylist = read_table(spark, data_dir, "denylist")
    return changes.build_recommendation_history(
        history, pages, denylist, min_samples, above
    )


def score_change_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    store_dir: str | None = None,
) -> DataFrame:
    """Decompose each account's score change between periods into driver mix and quality effects."""
    both_periods = _read_recent_telemetry(spark, data_dir, store_dir, as_of, 2 * days)
    return changes.decompose_score_change(both_periods, as_of, days)


def approx_driver_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = LOOKBACK_DAYS,
    since: date | None = None,
) -> DataFrame:
    """Write daily ``reach_summaries`` and estimate rolling distinct accounts per driver from them.

    If ``since`` is set, only telemetry from that date onward is read; earlier summaries are kept.
    """
    table = _get_reach_summaries_table(spark, output_dir)
    telemetry = _read_telemetry(spark, data_dir)
    if since:
        telemetry = telemetry.filter(telemetry.observed_at >= to_utc_datetime(since))
    table.replace(sketches.reach_summaries(telemetry), table.dates(since or date.min))
    return sketches.estimate_trailing_reach(table.read(), days)


def approx_reach_between(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_date: date = FEED_START,
    last_date: date = date.max,
) -> DataFrame:
    """Estimate distinct accounts per driver over a date range from the stored ``reach_summaries``.

    The telemetry is read only if there are no summaries yet.
    """
    table = _get_reach_summaries_table(spark, output_dir)
    if not table.dates():
        table.replace(sketches.reach_summaries(_read_telemetry(spark, data_dir)), [])
    return sketches.estimate_reach_between(table.read(), first_date, last_date)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each adapter's typical and worst-case scores, which pooled percentages hide."""
    return sketches.estimate_score_quantiles(_read_telemetry(spark, data_dir))


def approx_critical_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = sketches.HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find heavy-hitter (account, adapter) pairs by critical minutes, using bounded memory."""
    return sketches.find_critical_heavy_hitters(_read_telemetry(spark, data_dir), share)


def _read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def _read_recent_telemetry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    as_of: datetime,
    days: int,
) -> DataFrame:
    if store_dir:
        return read_stored_window(spark, store_dir, as_of, days)
    return read_recent(spark, data_dir, "telemetry", as_of, days)


def _load_file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "snapshot_files")
    return load_snapshot_files(files, resolve_naming(spark, data_dir))


def _get_reach_summaries_table(
    spark: SparkSession, output_dir: str | None
) -> PartitionedTable:
    table_path = (
        f"{output_dir or create_scratch_folder(spark, 'reach')}/reach_summaries"
    )
    return PartitionedTable(
        spark, table_path, sketches.REACH_SUMMARY_SCHEMA, "run_date"
    )
