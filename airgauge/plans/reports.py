"""Per-account report jobs.

Unknown accounts are dropped when the aggregates are joined to the accounts table, so the raw
responses are never joined to it.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airgauge.analytics import trends
from airgauge.concurrency import run_together
from airgauge.functions.times import to_utc_datetime
from airgauge.operators import impact, poor, report_files, roster
from airgauge.operators.csv_files import (
    select_file_rows,
    select_record_rows,
    rejected_files,
)
from airgauge.operators.responses import extract_valid_readings
from airgauge.operators.scorecard import score_drivers
from airgauge.operators.snapshot_files import load_snapshot_files
from airgauge.plans.dashboard import enriched_scorecard
from airgauge.settings import (
    AS_OF,
    GOOD_SCORE_THRESHOLD,
    LOOKBACK_DAYS,
    POOR_SCORE_THRESHOLD,
)
from airgauge.sinks.reports import (
    write_account_reports,
    write_csv_report,
    write_impact_reports,
    write_impact_reports_from_files,
)
from airgauge.sinks.tables import UnpartitionedTable, write_if_absent, write_table
from airgauge.sources.tables import resolve_naming, read_responses, read_table
from airgauge.workspace import materialize, create_scratch_folder

SYNC_INTERVAL_DAYS = 7


def account_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a unique, path-safe report name for each account."""
    return roster.account_slugs(read_table(spark, data_dir, "accounts"))


def account_driver_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minutes by account and driver across the responses and the telemetry feed."""
    return poor.build_account_driver_rollup(
        extract_valid_readings(*read_responses(spark, data_dir)),
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "accounts"),
    )


def find_poor_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    below: float = POOR_SCORE_THRESHOLD,
) -> DataFrame:
    """Rank each account's poor drivers in the lookback window before ``as_of``, worst first."""
    readings = _load_recent_readings(spark, data_dir, as_of, days)
    return poor.poor_drivers(readings, read_table(spark, data_dir, "accounts"), below)


def poor_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    below: float = POOR_SCORE_THRESHOLD,
) -> DataFrame:
    """Find the poor drivers and write one CSV per affected account to ``account_reports``."""
    output_dir = output_dir or create_scratch_folder(spark, "poor-drivers")
    flagged = find_poor_drivers(spark, data_dir, as_of=as_of, days=days, below=below)
    report, report_names, naming = run_together(
        spark,
        lambda: materialize(flagged),
        lambda: materialize(account_slugs(spark, data_dir)),
        lambda: resolve_naming(spark, data_dir),
    )
    write_account_reports(report, report_names, f"{output_dir}/account_reports", naming)
    return report


def poor_report_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    below: float = POOR_SCORE_THRESHOLD,
    interval_days: int = SYNC_INTERVAL_DAYS,
) -> DataFrame:
    """Merge the current run into the ``open_problems`` table and return the change log.

    The log compares this run with the stored table, regardless of its age, and is also written to
    ``change_log``, partitioned by run. If the table does not exist, it is first initialized from
    the run ``interval_days`` earlier. Reruns are idempotent.
    """
    output_dir = output_dir or create_scratch_folder(spark, "problems")
    as_of = to_utc_datetime(as_of)
    last_run_at = as_of - timedelta(interval_days)
    run_partition = f"run={as_of:%Y%m%dT%H%M%SZ}"
    readings = _load_recent_readings(spark, data_dir, as_of, days + interval_days)
    accounts = read_table(spark, data_dir, "accounts")
    scores = materialize(poor.score_runs(readings, accounts, last_run_at, as_of, days))
    table = UnpartitionedTable(
        spark, f"{output_dir}/open_problems", poor.OPEN_PROBLEMS_SCHEMA
    )

    def merge_run(run_label: str, run_at: datetime) -> None:
        problems = poor.get_run_problems(scores, run_label, below)
        table.merge(partial(poor.merge_problems, problems=problems, as_of=run_at))

    if not table.exists():
        merge_run("old", last_run_at)
    baseline = write_if_absent(
        table.read(), f"{output_dir}/problems_before/{run_partition}"
    )
    changes = poor.detect_problem_changes(baseline, scores, below)
    write_table(changes, f"{output_dir}/change_log/{run_partition}")
    merge_run("new", as_of)
    return changes


def impact_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    below: float = POOR_SCORE_THRESHOLD,
    above: float = GOOD_SCORE_THRESHOLD,
    order: str = "score",
) -> DataFrame:
    """Report each account's poor drivers, their totals and good versions for the same adapters.

    If ``output_dir`` is set, one CSV per account is written to ``impact_reports``.
    """
    find_poor = partial(
        find_poor_drivers, spark, data_dir, as_of=as_of, days=days, below=below
    )
    flagged, scorecard = run_together(
        spark,
        lambda: materialize(find_poor()),
        lambda: enriched_scorecard(spark, data_dir, output_dir),
    )
    report = impact.impact_report(flagged, scorecard, above, order)
    if output_dir:
        dfs = report, account_slugs(spark, data_dir)
        report, report_names = run_together(
            spark, *[partial(materialize, df) for df in dfs]
        )
        report_dir = f"{output_dir}/impact_reports"
        write_impact_reports(
            report, report_names, report_dir, resolve_naming(spark, data_dir)
        )
    return report


def impact_report_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    above: float = GOOD_SCORE_THRESHOLD,
    order: str = "vintage",
) -> DataFrame:
    """Build an impact report for each stored poor-driver file, newest replacements first.

    If ``output_dir`` is set, the reports are written to ``impact_reports`` and rejected files are
    listed in ``skipped_reports``.
    """
    files = read_table(spark, data_dir, "report_files")
    naming = resolve_naming(spark, data_dir)
    parsed, scorecard = run_together(
        spark,
        lambda: materialize(report_files.read_report_files(files, naming)),
        lambda: enriched_scorecard(spark, data_dir, output_dir),
    )
    report_names = report_files.impact_names(parsed)
    valid_files = report_names.drop("report_name")
    report = impact.impact_report(
        select_record_rows(parsed), scorecard, above, order, valid_files
    )
    if output_dir:
        report = materialize(report)
        write_impact_reports_from_files(
            report, report_names, f"{output_dir}/impact_reports", naming
        )
        write_csv_report(
            rejected_files(select_file_rows(parsed)), f"{output_dir}/skipped_reports"
        )
    return report


def upgrade_savings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    below: float = POOR_SCORE_THRESHOLD,
    above: float = GOOD_SCORE_THRESHOLD,
) -> DataFrame:
    """Estimate the critical minutes saved by replacing each poor driver and rank the upgrades."""
    flagged = find_poor_drivers(spark, data_dir, as_of=as_of, days=days, below=below)
    files = read_table(spark, data_dir, "snapshot_files")
    history = load_snapshot_files(files, resolve_naming(spark, data_dir))
    scores = score_drivers(history, read_table(spark, data_dir, "denylist"))
    return trends.estimate_upgrade_savings(flagged, impact.filter_good(scores, above))


def _load_recent_readings(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> DataFrame:
    return extract_valid_readings(*read_responses(spark, data_dir, as_of, days))
