"""Jobs that process raw responses from the KPI service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airgauge.concurrency import run_together
from airgauge.operators import responses, snapshots
from airgauge.operators.roster import filter_by_roster
from airgauge.sinks.reports import write_snapshot
from airgauge.sinks.tables import write_table
from airgauge.sources.tables import resolve_naming, read_responses, read_table
from airgauge.workspace import materialize, create_scratch_folder


def response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid responses for roster accounts and flatten them into readings."""
    readings_df = responses.extract_valid_readings(*read_responses(spark, data_dir))
    return filter_by_roster(
        readings_df, read_table(spark, data_dir, "accounts"), ["response_id"]
    )


def response_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every response and write the invalid ones to ``quarantine``."""
    output_dir = output_dir or create_scratch_folder(spark, "validation")
    responses_df, kpi_type = read_responses(spark, data_dir)
    accounts_df = read_table(spark, data_dir, "accounts")
    validation_df = materialize(
        responses.validate_responses(responses_df, accounts_df, kpi_type)
    )
    write_table(
        responses.filter_invalid_responses(validation_df), f"{output_dir}/quarantine"
    )
    return validation_df.drop("observed_at", "status", "body")


def daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    before_date: date | None = None,
    days: int = 1,
) -> DataFrame:
    """Aggregate responses into daily fleet snapshots and write one CSV per date to ``snapshots``.

    All dates are built unless ``before_date`` limits the run to the ``days`` before it.
    """
    output_dir = output_dir or create_scratch_folder(spark, "snapshots")

    def build_snapshots() -> DataFrame:
        readings_df = responses.extract_valid_readings(
            *read_responses(spark, data_dir, before_date, days)
        )
        accounts_df = read_table(spark, data_dir, "accounts")
        return materialize(snapshots.daily_snapshot(readings_df, accounts_df))

    snapshots_df, naming = run_together(
        spark, build_snapshots, lambda: resolve_naming(spark, data_dir)
    )
    write_snapshot(snapshots_df, f"{output_dir}/snapshots", naming)
    return snapshots_df
