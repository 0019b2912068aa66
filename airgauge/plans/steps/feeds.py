"""Pipeline steps from raw responses and telemetry to daily aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number, to_json

from airgauge.functions.scores import parse_pct
from airgauge.operators import (
    poor,
    readings,
    responses,
    roster,
    snapshot_files,
    snapshots,
)
from airgauge.operators.scaling import repartition_if_small
from airgauge.plans.replies import response_flatten
from airgauge.settings import AS_OF, HISTORY_TABLE
from airgauge.sources.tables import resolve_naming, read_recent, read_table


def filter_kpi_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw responses to the configured KPI type."""
    return responses.filter_kpi_type(read_table(spark, data_dir, "kpi_responses"))


def drop_failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw responses that succeeded and contain results."""
    raw_responses = repartition_if_small(read_table(spark, data_dir, "kpi_responses"))
    return responses.drop_failed_responses(raw_responses).drop("reply")


def flatten_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid response bodies without defaults, keeping provider and driver as JSON text."""
    flattened = _load_flattened_results(spark, data_dir)
    return flattened.withColumns(
        {column: to_json(column) for column in ("provider", "driver")}
    )


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid response bodies and fill missing names and counters with defaults."""
    return responses.apply_defaults(_load_flattened_results(spark, data_dir))


def filter_trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten days of telemetry."""
    return read_recent(spark, data_dir, "telemetry", AS_OF)


def attach_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join telemetry to accounts, producing one row per reading and matching account name."""
    telemetry = read_table(spark, data_dir, "telemetry")
    accounts = read_table(spark, data_dir, "accounts")
    return roster.attach_account(
        telemetry, accounts, spread_by=["landed_at", "provider", "driver"]
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all accounts' readings from the responses and the telemetry feed."""
    telemetry = read_table(spark, data_dir, "telemetry")
    return readings.union_by_name(response_flatten(spark, data_dir), telemetry)


def sum_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate telemetry by date, raw provider and driver version."""
    return snapshots.sum_by_driver(read_table(spark, data_dir, "telemetry"))


def sum_by_account_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate telemetry by account name, raw provider and driver version."""
    telemetry = read_table(spark, data_dir, "telemetry")
    return poor.sum_by_account_driver(
        telemetry, read_table(spark, data_dir, "accounts")
    )


def sort_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily snapshots from telemetry and number each date's rows in snapshot file order."""
    df = snapshots.daily_snapshot(read_table(spark, data_dir, "telemetry"))
    date_window = Window.partitionBy("snapshot_date").orderBy(
        *snapshots.snapshot_order()
    )
    return df.withColumn("row_no", row_number().over(date_window).cast("bigint"))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history table with the snapshot files that have not been loaded yet."""
    files = read_table(spark, data_dir, "snapshot_files")
    file_snapshots = snapshot_files.load_snapshot_files(
        files, resolve_naming(spark, data_dir)
    )
    history = read_table(spark, data_dir, HISTORY_TABLE).withColumn(
        "pct", parse_pct("pct_label")
    )
    return readings.union_by_name(history.drop("pct_label"), file_snapshots)


def _load_flattened_results(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_responses = repartition_if_small(read_table(spark, data_dir, "kpi_responses"))
    return responses.flatten_results(responses.decode_bodies(raw_responses))
