"""Jobs that process collected CSV files: daily snapshots and per-account reports."""

from pyspark.sql import DataFrame, SparkSession

from airgauge import layouts
from airgauge.concurrency import run_together
from airgauge.operators import headlines, report_files, scorecard, snapshot_files
from airgauge.operators.csv_files import (
    select_file_rows,
    select_record_rows,
    rejected_files,
)
from airgauge.operators.scaling import filter_by_keys
from airgauge.settings import MIN_SAMPLES
from airgauge.sinks.reports import write_csv_report, write_json_summary
from airgauge.sinks.tables import PartitionedTable
from airgauge.sources.tables import resolve_naming, read_table, table_location
from airgauge.workspace import materialize, create_scratch_folder

LOADED_HISTORY = """
    file_id bigint, row_no bigint, snapshot_date date,
    adapter string, driver string, adapter_driver string,
    good_sum bigint, critical_sum bigint, warning_sum bigint, client_count bigint,
    total_sum bigint, pct double
"""


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file in the history folders for the scorecard and give any rejection reason."""
    files_df = read_table(spark, data_dir, "snapshot_files")
    return snapshot_files.audit_snapshot_files(
        files_df, resolve_naming(spark, data_dir)
    )


def snapshot_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid snapshot files to the date-partitioned ``history``; write ``rejected_files``.

    The load is idempotent: files already in the table are skipped without being read.
    """
    output_dir = output_dir or create_scratch_folder(spark, "history")
    history_table = PartitionedTable(
        spark, f"{output_dir}/history", LOADED_HISTORY, "snapshot_date"
    )
    files_df = read_table(spark, data_dir, "snapshot_files")
    loaded_ids_df = history_table.read().select("file_id").distinct()
    new_ids_df = materialize(
        files_df.select("file_id").join(loaded_ids_df, "file_id", "left_anti")
    )
    new_files_df = filter_by_keys(files_df, new_ids_df, ["file_id"])
    parsed_df = materialize(
        snapshot_files.read_snapshot_files(
            new_files_df, resolve_naming(spark, data_dir)
        )
    )
    rejected_df = rejected_files(select_file_rows(parsed_df))
    run_together(
        spark,
        lambda: history_table.append(select_record_rows(parsed_df)),
        lambda: write_csv_report(rejected_df, f"{output_dir}/rejected_files"),
    )
    return history_table.read()


def driver_scorecard_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Build the ``scorecard`` CSV directly from snapshot files and write ``rejected_files``."""
    output_dir = output_dir or create_scratch_folder(spark, "scorecard")
    files_df = read_table(spark, data_dir, "snapshot_files")
    naming = resolve_naming(spark, data_dir)
    digest = snapshot_files.digest_snapshot_files(files_df, naming)
    denylist_df = read_table(spark, data_dir, "denylist")
    layout = naming.titled(layouts.SCORECARD)
    scorecard_df = scorecard.driver_scorecard(
        digest.label_sums, denylist_df, min_samples
    )
    run_together(
        spark,
        lambda: write_csv_report(scorecard_df, f"{output_dir}/scorecard", layout),
        lambda: write_csv_report(
            rejected_files(digest.audit), f"{output_dir}/rejected_files"
        ),
    )
    return scorecard_df


def critical_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the snapshot files' critical minutes; write ``critical_time`` and ``skipped_files``."""
    output_dir = output_dir or create_scratch_folder(spark, "critical-time")
    files_df = read_table(spark, data_dir, "snapshot_files")
    file_totals_df = materialize(
        snapshot_files.critical_sums(files_df, resolve_naming(spark, data_dir))
    )
    critical_time_df = headlines.critical_time(file_totals_df)
    run_together(
        spark,
        lambda: write_json_summary(critical_time_df, f"{output_dir}/critical_time"),
        lambda: write_csv_report(
            rejected_files(file_totals_df), f"{output_dir}/skipped_files"
        ),
    )
    return critical_time_df


def report_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the per-account poor-driver files into one typed table and write ``skipped_files``."""
    output_dir = output_dir or create_scratch_folder(spark, "report-files")
    files_df = read_table(spark, data_dir, "report_files")
    naming = resolve_naming(
        spark, data_dir, table_location(spark, data_dir, "report_files")
    )
    parsed_df = materialize(report_files.read_report_files(files_df, naming))
    write_csv_report(
        rejected_files(select_file_rows(parsed_df)), f"{output_dir}/skipped_files"
    )
    return select_record_rows(parsed_df)
