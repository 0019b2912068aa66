"""Streaming jobs that incrementally process the Parquet files in their input tables.

Each call processes, in arrival order, the files not yet seen by a call with the same
``output_dir``, and returns the job's result table. Set ``every`` to a trigger interval such as
``"5 minutes"`` to keep the job running instead. ``inbox`` overrides the source directory. Parquet
files must not be modified after they arrive.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airgauge import schemas
from airgauge.operators.scaling import estimate_size_bytes
from airgauge.settings import AS_OF, HISTORY_TABLE, LOOKBACK_DAYS
from airgauge.sources.files import resolve_folder_naming
from airgauge.sources.journal import FolderJournal
from airgauge.sources.tables import (
    read_kpi_type,
    resolve_naming,
    read_stream,
    read_table,
    table_location,
)
from airgauge.streaming.alerts import CriticalIncidents, FetchOutages
from airgauge.streaming.daily import ClosedDays, DailySnapshots
from airgauge.streaming.headlines import CriticalTime, HistoryScorecard, Scorecard
from airgauge.streaming.ingest import ResponseIngest
from airgauge.streaming.job import StreamJob, await_any_termination
from airgauge.streaming.retention import TelemetryRetention
from airgauge.streaming.windows import PoorDriverWindows
from airgauge.workspace import exists, create_scratch_folder

# Per-core size limit for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode each incoming response exactly once into a date-partitioned readings table."""
    accounts = read_table(spark, data_dir, "accounts")
    kpi_type = read_kpi_type(spark, data_dir, inbox)
    job = ResponseIngest(
        spark, _get_job_folder(spark, output_dir, "ingest"), accounts, kpi_type
    )
    return _run_stream(job, data_dir, "kpi_responses", inbox, every)


def stream_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build daily fleet snapshots as telemetry arrives, accepting rows up to one day late."""
    accounts = read_table(spark, data_dir, "accounts")
    job = DailySnapshots(
        spark, _get_job_folder(spark, output_dir, "snapshots"), accounts
    )
    return _run_stream(job, data_dir, "telemetry", inbox, every)


def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish each day's snapshot file as soon as its cutoff for late telemetry has passed."""
    accounts = read_table(spark, data_dir, "accounts")
    naming = resolve_naming(spark, data_dir)
    job = ClosedDays(
        spark,
        _get_job_folder(spark, output_dir, "closed_days"),
        accounts,
        naming=naming,
    )
    return _run_stream(job, data_dir, "telemetry", inbox, every)


def stream_poor_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each account's poor drivers over a ten-day sliding window with a one-day slide."""
    accounts = read_table(spark, data_dir, "accounts")
    job = PoorDriverWindows(
        spark, _get_job_folder(spark, output_dir, "poor_drivers"), accounts
    )
    return _run_stream(job, data_dir, "telemetry", inbox, every)


def stream_critical_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each account's severely critical readings into incidents as telemetry arrives."""
    job = CriticalIncidents(spark, _get_job_folder(spark, output_dir, "incidents"))
    return _run_stream(job, data_dir, "telemetry", inbox, every)


def stream_fetch_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on accounts with repeated fetch failures, and record when they recover."""
    job = FetchOutages(spark, _get_job_folder(spark, output_dir, "outages"))
    return _run_stream(job, data_dir, "kpi_responses", inbox, every)


def stream_critical_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the critical time summary metric as snapshot files arrive."""
    naming = resolve_naming(spark, data_dir, inbox)
    job = CriticalTime(
        spark, _get_job_folder(spark, output_dir, "critical_time"), naming=naming
    )
    return _run_stream(job, data_dir, "snapshot_files", inbox, every)


def stream_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    history_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the scorecard as snapshot files are created, overwritten and deleted.

    The source is the CSV files under ``history_dir`` if set, otherwise ``snapshot_deliveries``.
    """
    job_dir = _get_job_folder(spark, output_dir, "scorecard")
    denylist = read_table(spark, data_dir, "denylist")
    if not history_dir:
        source_dir = inbox or table_location(spark, data_dir, "snapshot_deliveries")
        job = Scorecard(
            spark, job_dir, denylist, naming=resolve_naming(spark, data_dir, source_dir)
        )
        return _run_stream(job, data_dir, "snapshot_deliveries", inbox, every)

    naming = resolve_folder_naming(
        spark, history_dir, data_dir, memo=f"{job_dir}/naming"
    )
    job = Scorecard(spark, job_dir, denylist, naming=naming)
    journal = FolderJournal(spark, history_dir, naming.prefix, f"{job_dir}/journal")
    journal.poll()
    query = job.start(journal.stream(_get_max_batch_bytes(spark)), every)
    await_any_termination(query, *([journal.keep_polling(every)] if every else []))
    return job.result()


def stream_history_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the scorecard as daily snapshots are appended to the history table."""
    job_dir = _get_job_folder(spark, output_dir, "history_scorecard")
    naming = resolve_naming(spark, data_dir)
    job = HistoryScorecard(
        spark, job_dir, read_table(spark, data_dir, "denylist"), naming=naming
    )
    return _run_stream(job, data_dir, HISTORY_TABLE, inbox, every)


def telemetry_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = AS_OF.date(),
    days: int = LOOKBACK_DAYS,
    inbox: str | None = None,
) -> DataFrame:
    """Store telemetry by date: raw readings for the last ``days``, daily aggregates before that.

    To use this store in the ten-day analyses, pass its ``telemetry`` directory as ``store_dir``.
    """
    store_dir = f"{output_dir or create_scratch_folder(spark, 'retention')}/telemetry"
    return _run_stream(
        TelemetryRetention(spark, store_dir, run_date, days),
        data_dir,
        "telemetry",
        inbox,
    )


def _get_job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or create_scratch_folder(spark, 'stream')}/stream_{name}"


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _run_stream(
    job: StreamJob,
    data_dir: str,
    table_name: str,
    inbox: str | None,
    every: str | None = None,
) -> DataFrame:
    inbox = inbox or table_location(job.spark, data_dir, table_name)
    schema = schemas.TABLE_SCHEMAS[table_name]
    batch_bytes = _get_max_batch_bytes(job.spark)
    if job.keeps_state:
        reader = job.spark.read.schema(schema).option("recursiveFileLookup", True)
        backlog_bytes = (
            estimate_size_bytes(reader.parquet(inbox))
            if exists(job.spark, inbox)
            else 0
        )
        batch_bytes = min(batch_bytes, job.size_state(backlog_bytes))
    return job.run(read_stream(job.spark, inbox, schema, batch_bytes), every)
