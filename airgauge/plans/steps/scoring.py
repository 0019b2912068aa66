"""Pipeline steps from the history table to the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from airgauge import layouts
from airgauge.functions.columns import sums
from airgauge.operators import headers, headlines, scorecard, vintage
from airgauge.operators.scaling import with_row_number
from airgauge.plans import dashboard
from airgauge.schemas import COUNTERS
from airgauge.settings import HISTORY_TABLE
from airgauge.sources.tables import resolve_naming, read_table


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop history rows with a null driver key or version."""
    return scorecard.drop_missing_keys(_history(spark, data_dir))


def drop_numeric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows whose driver key does not start with a digit."""
    return scorecard.drop_numeric_keys(_history(spark, data_dir))


def filter_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop history rows that match the denylist."""
    denylist = read_table(spark, data_dir, "denylist")
    return scorecard.filter_denylist(_history(spark, data_dir), denylist)


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the history counters by driver key, adapter and version."""
    return scorecard.sum_by_labels(drop_missing_keys(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver key's totals, repeated for each of its adapter and version pairs."""
    return scorecard.rollup_history(distinct_labels(spark, data_dir))


def rollup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the history counters by driver key, before any threshold is applied."""
    return (
        drop_missing_keys(spark, data_dir)
        .groupBy("adapter_driver")
        .agg(*sums(*COUNTERS))
    )


def filter_min_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver keys that meet the scorecard's minimum total minutes."""
    return scorecard.filter_min_samples(rollup_history(spark, data_dir))


def drop_zero_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver keys with a nonzero ``good_pct``, regardless of sample size."""
    return scorecard.drop_zero_scores(
        scorecard.with_good_pct(rollup_history(spark, data_dir))
    )


def first_catalog_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source catalog page for each driver key's vintage."""
    hits = vintage.first_catalog_hit(read_table(spark, data_dir, "catalog_pages"))
    return hits.select("adapter_driver", "hit.*").dropna()


def merge_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the vintage to every driver key in the history, including those not on the scorecard."""
    hits = vintage.first_catalog_hit(read_table(spark, data_dir, "catalog_pages"))
    return vintage.merge_vintage(
        rollup_history(spark, data_dir), vintage.get_cached_vintages(hits)
    )


def count_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scorecard rows by manufacturer."""
    denylist = read_table(spark, data_dir, "denylist")
    scores = scorecard.score_drivers(_history(spark, data_dir), denylist)
    return headlines.count_manufacturers(scores)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's percentage of the scorecard's total minutes."""
    df = dashboard.driver_scorecard(spark, data_dir)
    share = headlines.share_of_total(df, "total_sum")
    return df.select("row_no", "adapter_driver", share.alias("percentage"))


def sort_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the manufacturers by their share of the scorecard."""
    shares = dashboard.manufacturer_share(spark, data_dir)
    return with_row_number(shares, headlines.manufacturer_order())


def project_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the snapshot file columns from the history, aliased to their display headers."""
    layout = resolve_naming(spark, data_dir).titled(layouts.SNAPSHOT)
    return headers.project_report_columns(_history(spark, data_dir), layout)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with the normalized headers used to match snapshot file columns."""
    return headers.normalize_headers(project_report_columns(spark, data_dir))


def resolve_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the manufacturer to the history, derived from whichever source column is available."""
    return headlines.with_manufacturer(_history(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY_TABLE)
