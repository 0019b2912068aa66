"""Jobs that each export a single report.

Each job reads its output files back and returns the result, which is what a consumer will see.
"""

from pyspark.sql import DataFrame, SparkSession

from airgauge import layouts
from airgauge.operators import snapshots
from airgauge.plans import dashboard, reports
from airgauge.settings import IMPACT_REPORT_PREFIX
from airgauge.sinks.reports import (
    write_csv_report,
    write_json_records,
    write_json_summary,
    write_snapshot,
)
from airgauge.sources import files
from airgauge.sources.tables import resolve_naming, read_table
from airgauge.workspace import make_folder, materialize, create_scratch_folder


def export_telemetry_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the roster accounts' telemetry as daily CSV files to ``telemetry_snapshots``."""
    folder = (
        f"{output_dir or create_scratch_folder(spark, 'export')}/telemetry_snapshots"
    )
    telemetry_df = read_table(spark, data_dir, "telemetry")
    accounts_df = read_table(spark, data_dir, "accounts")
    naming = resolve_naming(spark, data_dir)
    make_folder(spark, folder)
    write_snapshot(
        materialize(snapshots.daily_snapshot(telemetry_df, accounts_df)), folder, naming
    )
    return files.scan_history(spark, folder, naming)


def export_scorecard_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``scorecard`` CSV from the history table, worst driver first."""
    folder = f"{output_dir or create_scratch_folder(spark, 'export')}/scorecard"
    scorecard_df = dashboard.driver_scorecard(spark, data_dir)
    layout = resolve_naming(spark, data_dir).titled(layouts.SCORECARD)
    write_csv_report(scorecard_df, folder, layout)
    return files.scan_stage_csv(spark, folder, layout)


def export_main_table_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scorecard with vintages as a JSON array to ``main_table_json``."""
    folder = f"{output_dir or create_scratch_folder(spark, 'export')}/main_table_json"
    main_df = dashboard.enriched_scorecard(spark, data_dir)
    layout = resolve_naming(spark, data_dir).titled(layouts.ENRICHED)
    write_json_records(main_df, [folder], layout)
    return files.scan_json_records(spark, folder, layout)


def export_critical_time_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history table's total critical time as one JSON object to ``critical_time``."""
    folder = f"{output_dir or create_scratch_folder(spark, 'export')}/critical_time"
    critical_time_df = dashboard.history_critical_time(spark, data_dir)
    write_json_summary(critical_time_df, folder)
    return spark.read.schema(critical_time_df.schema).json(folder)


def export_account_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each affected account's poor drivers to ``account_reports``."""
    output_dir = output_dir or create_scratch_folder(spark, "export")
    reports.poor_drivers(spark, data_dir, output_dir)
    folder = f"{output_dir}/account_reports"
    return files.scan_account_reports(
        spark, folder, resolve_naming(spark, data_dir)
    ).drop("file_id")


def export_impact_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each affected account's impact report to ``impact_reports``."""
    output_dir = output_dir or create_scratch_folder(spark, "export")
    reports.impact_report(spark, data_dir, output_dir)
    layout = resolve_naming(spark, data_dir).titled(layouts.IMPACT_REPORT)
    return files.scan_stage_csv(
        spark, f"{output_dir}/impact_reports", layout, IMPACT_REPORT_PREFIX
    )
