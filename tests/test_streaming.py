"""Tests for streaming jobs: late and duplicate input, batch replays and restarts."""

import re
import shutil
from datetime import date
from os.path import getsize
from pathlib import Path
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airgauge import schemas
from airgauge.plans import streams, streams_sql
from airgauge.settings import HISTORY_TABLE, SNAPSHOT_PREFIX
from airgauge.sources.tables import read_stream
from airgauge.streaming.alerts import CriticalIncidents, FetchOutages
from airgauge.streaming.daily import ClosedDays, DailySnapshots
from airgauge.streaming.headlines import CriticalTime, HistoryScorecard, Scorecard
from airgauge.streaming.ingest import ResponseIngest
from airgauge.streaming.retention import TelemetryRetention
from airgauge.streaming.windows import PoorDriverWindows, current_rows
from tests.support import (
    assert_same_table,
    at,
    list_data_files,
    make_df,
    read_json_document,
    append_table_file,
    list_partition_values,
    make_reading,
    reply,
    result,
    collect_sorted_rows,
    run_sql,
    table_path,
)

STREAMS = {
    "stream_response_ingest": (ResponseIngest, "kpi_responses"),
    "stream_daily_snapshot": (DailySnapshots, "telemetry"),
    "stream_closed_days": (ClosedDays, "telemetry"),
    "stream_poor_drivers": (PoorDriverWindows, "telemetry"),
    "stream_critical_incidents": (CriticalIncidents, "telemetry"),
    "stream_fetch_outages": (FetchOutages, "kpi_responses"),
    "stream_critical_time": (CriticalTime, "snapshot_files"),
    "stream_scorecard": (Scorecard, "snapshot_deliveries"),
    "stream_history_scorecard": (HistoryScorecard, HISTORY_TABLE),
    "telemetry_retention": (TelemetryRetention, "telemetry"),
}


@pytest.fixture
def accounts(spark):
    return make_df(spark, schemas.ACCOUNTS_SCHEMA, [("a", "A"), ("a", "A")])


def append_and_run_job(job, schema, rows):
    """Append rows to the landing directory, then start the job and process all pending input."""
    landing_dir = f"{job.output_dir}/landing"
    make_df(job.spark, schema, rows).coalesce(1).write.parquet(
        landing_dir, mode="append"
    )
    return job.run(read_stream(job.spark, landing_dir, schema, batch_bytes=1_000_000))


@pytest.mark.parametrize("name", STREAMS)
def test_incremental_runs_count_new_files_exactly_once_after_failure(
    spark, tiny_dir, tmp_path, out, monkeypatch, name
):
    run_job, (job_class, table) = getattr(streams, name), STREAMS[name]
    apply_batch = job_class.apply_batch
    applied_batch_ids = []

    def apply_batch_and_fail_once(self, batch_df, batch_id):
        apply_batch(self, batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise OSError("stopped before the batch was marked as done")

    monkeypatch.setattr(job_class, "apply_batch", apply_batch_and_fail_once)
    for static_table in ("accounts", "denylist"):
        shutil.copy(f"{tiny_dir}/{static_table}.parquet", tmp_path)
    rows = pq.read_table(table_path(tiny_dir, table)).to_pylist()
    chunk_size = len(rows) // 3

    run_job(spark, append_table_file(tmp_path, table, rows[:chunk_size]), out)
    with pytest.raises(StreamingQueryException):
        run_job(
            spark, append_table_file(tmp_path, table, rows[chunk_size:-chunk_size]), out
        )
    resumed_df = run_job(
        spark, append_table_file(tmp_path, table, rows[-chunk_size:]), out
    )
    assert applied_batch_ids == [0, 1, 1, 2]
    assert_same_table(resumed_df, run_sql(tiny_dir, getattr(streams_sql, name.upper())))


def test_failure_between_writing_readings_and_ids_creates_no_duplicates(
    spark, out, accounts, monkeypatch
):
    job = ResponseIngest(spark, out, accounts)
    responses = [reply(1, result()), reply(2, status=500)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.replies, "append", None)
        append_and_run_job(job, schemas.RESPONSES_SCHEMA, responses)
    assert (
        append_and_run_job(job, schemas.RESPONSES_SCHEMA, responses).count()
        == job.quarantine.read().count()
        == 1
    )


@pytest.mark.parametrize("job_class", [CriticalIncidents, FetchOutages])
def test_single_account_batch_writes_only_its_bucket(spark, out, job_class):
    all_account_ids = list(ascii_lowercase)
    job = job_class(spark, out, buckets=3)

    def ingest_alert_events(first_id, account_ids):
        if job_class is not FetchOutages:
            return append_and_run_job(
                job,
                schemas.TELEMETRY_SCHEMA,
                [make_reading(account_id, critical=50) for account_id in account_ids],
            )
        failures = [
            reply(n, account=account_id, status=500)
            for n, account_id in enumerate(account_ids, first_id)
        ]
        return append_and_run_job(job, schemas.RESPONSES_SCHEMA, failures)

    alert_count = ingest_alert_events(0, all_account_ids * 3).count()
    files_before = list_data_files(out)
    assert ingest_alert_events(99, ["a"]).count() == alert_count >= len(all_account_ids)
    assert len(set(re.findall(r"bucket=\d", str(files_before)))) == 3
    assert (
        len(set(re.findall(r"bucket=\d", str(files_before ^ list_data_files(out)))))
        == 1
    )
    with pytest.raises(ValueError, match="buckets"):
        job_class(spark, out, buckets=4)


def test_redelivered_response_is_ingested_or_quarantined_once(spark, out, accounts):
    job = ResponseIngest(spark, out, accounts)
    valid_response = reply(1, result(), result())
    failed_response = reply(2, result(), status=500)
    append_and_run_job(
        job,
        schemas.RESPONSES_SCHEMA,
        [
            valid_response,
            valid_response,
            failed_response,
            reply(3, result(), account="unlisted"),
        ],
    )
    append_and_run_job(
        job, schemas.RESPONSES_SCHEMA, [reply(4, result(), when="2025-01-01")]
    )
    late_response = reply(5, result(), when="2020-01-01")
    readings_df = append_and_run_job(
        job, schemas.RESPONSES_SCHEMA, [valid_response, failed_response, late_response]
    )

    assert collect_sorted_rows(readings_df, "response_id", "result_no") == [
        (1, 1),
        (1, 2),
        (4, 1),
        (5, 1),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "response_id", "verdict") == [
        (2, "http_error")
    ]
    assert list_partition_values(f"{out}/readings") == [
        "2020-01-01",
        "2024-07-10",
        "2025-01-01",
    ]


def test_lateness_is_independent_of_other_rows(spark, out, accounts):
    job = DailySnapshots(spark, out, accounts)
    future_reading = make_reading(when="2030-01-01", landed_at=at("2024-07-10"))
    on_time_reading = make_reading(good=20, landed_at=at("2024-07-11T23:59:59"))
    late_reading = make_reading(
        when="2024-07-10T23:59:59", good=3, landed_at=at("2024-07-12")
    )
    append_and_run_job(
        job,
        schemas.TELEMETRY_SCHEMA,
        [make_reading(), future_reading, make_reading(driver=None), make_reading("b")],
    )
    append_and_run_job(job, schemas.TELEMETRY_SCHEMA, [on_time_reading])
    snapshots_df = append_and_run_job(job, schemas.TELEMETRY_SCHEMA, [late_reading])

    assert collect_sorted_rows(snapshots_df, "snapshot_date", "total_sum") == [
        (date(2024, 7, 10), 120),
        (date(2030, 1, 1), 100),
    ]
    assert collect_sorted_rows(job.late_rows(), "good_sum", "batch_id") == [(3, 2)]


def test_day_is_published_after_lateness_cutoff(spark, out, accounts):
    job = ClosedDays(spark, out, accounts)
    future_reading = make_reading(when="2030-01-01", landed_at=at("2024-07-10"))
    clock_skewed_reading = make_reading(
        when="2024-07-10T12:00", good=7, landed_at=at("2024-07-10T10:00")
    )
    next_day_reading = make_reading(
        when="2024-07-12T00:30", landed_at=at("2024-07-11T23:30")
    )
    assert append_and_run_job(
        job,
        schemas.TELEMETRY_SCHEMA,
        [make_reading(), future_reading, clock_skewed_reading, next_day_reading],
    ).isEmpty()

    on_time_reading = make_reading(good=20, landed_at=at("2024-07-11T23:59:59"))
    late_reading = make_reading(good=3, landed_at=at("2024-07-12"))
    published_df = append_and_run_job(
        job, schemas.TELEMETRY_SCHEMA, [on_time_reading, late_reading]
    )
    assert collect_sorted_rows(published_df, "snapshot_date", "total_sum") == [
        (date(2024, 7, 10), 127)
    ]
    assert collect_sorted_rows(job.late_rows(), "good_sum") == [(3,)]

    after_out_of_order_df = append_and_run_job(
        job, schemas.TELEMETRY_SCHEMA, [make_reading(good=1000)]
    )
    assert collect_sorted_rows(after_out_of_order_df, "snapshot_date", "total_sum") == [
        (date(2024, 7, 10), 1127)
    ]


def test_driver_is_removed_from_windows_where_its_score_recovers(spark, out, accounts):
    job = PoorDriverWindows(spark, out, accounts)
    windows_df = append_and_run_job(
        job,
        schemas.TELEMETRY_SCHEMA,
        [make_reading(when="2024-07-01T12:00", critical=10)],
    )
    assert collect_sorted_rows(windows_df, "window_end") == [
        (at(f"2024-07-{day:02}"),) for day in range(2, 12)
    ]

    windows_df = append_and_run_job(
        job, schemas.TELEMETRY_SCHEMA, [make_reading(when="2024-07-03", good=10_000)]
    )
    assert collect_sorted_rows(windows_df, "window_end") == [
        (at("2024-07-02"),),
        (at("2024-07-03"),),
    ]
    assert current_rows(spark.read.parquet(f"{out}/poor_drivers")).count() == 2

    closed_windows_df = append_and_run_job(
        job, schemas.TELEMETRY_SCHEMA, [make_reading(when="2024-07-12")]
    )
    assert (
        closed_windows_df.count()
        == spark.read.parquet(f"{out}/poor_drivers").count()
        == 2
    )


def test_write_volume_scales_with_changes_even_if_batch_touches_every_account(
    spark, out
):
    account_ids = list(ascii_lowercase)
    job = PoorDriverWindows(
        spark,
        out,
        make_df(spark, schemas.ACCOUNTS_SCHEMA, zip(account_ids, account_ids)),
    )

    def ingest_and_measure_writes(driver_count):
        paths_before = set(Path(out).rglob("*"))
        rows = [
            make_reading(account_id, critical=50, driver=str(n))
            for account_id in account_ids
            for n in range(driver_count)
        ]
        assert (
            append_and_run_job(
                job, schemas.TELEMETRY_SCHEMA, [*rows, make_reading()]
            ).count()
            == 26 * 100 * 10
        )
        paths_after = set(Path(out).rglob("*"))
        assert paths_before <= paths_after
        part_files = [
            file
            for file in list_data_files(f"{out}/poor_drivers")
            if file not in paths_before
        ]
        state_files = [
            file for file in paths_after - paths_before if file.suffix == ".changelog"
        ]
        return sum(pq.read_metadata(file).num_rows for file in part_files), sum(
            map(getsize, state_files)
        )

    (initial_rows, initial_state_bytes), (update_rows, update_state_bytes) = (
        ingest_and_measure_writes(100),
        ingest_and_measure_writes(1),
    )
    assert (initial_rows, update_rows) == (
        26 * 100 * 10,
        26 * 10,
    ) and 0 < update_state_bytes < initial_state_bytes / 20


def test_backlog_adds_state_partitions_on_first_run_and_batches_on_later_runs(
    spark, tmp_path, out, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    critical_readings = [make_reading(critical=50)]
    append_table_file(tmp_path, "accounts", [("a", "A")])
    data_dir = append_table_file(tmp_path, "telemetry", critical_readings)
    bytes_per_partition = (
        getsize(f"{data_dir}/telemetry.parquet/0.parquet") // (2 * cores) + 1
    )
    for limit_name in ("BACKLOG_BYTES_PER_PARTITION", "BATCH_BYTES_PER_PARTITION"):
        monkeypatch.setattr(f"airgauge.streaming.job.{limit_name}", bytes_per_partition)

    streams.stream_poor_drivers(spark, data_dir, out)
    for _ in range(2):
        append_table_file(tmp_path, "telemetry", critical_readings)
    windows_df = streams.stream_poor_drivers(spark, data_dir, out)

    checkpoint_dir = Path(out, "stream_poor_drivers/checkpoint")
    assert collect_sorted_rows(windows_df, "critical_minutes") == [(150,)] * 10
    assert len(list(checkpoint_dir.glob("state/0/[0-9]*"))) == 2 * cores
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 3


def test_state_is_evicted_by_ingestion_time_only_and_expired_rows_raise(
    spark, out, accounts
):
    job = PoorDriverWindows(spark, out, accounts, days=1, disorder_days=3)
    critical_reading = make_reading(when="2024-07-01", critical=50)
    future_reading = make_reading(when="2030-01-01", landed_at=at("2024-07-01"))
    for rows in (
        [critical_reading, future_reading],
        [make_reading(when="2024-07-05")],
        [critical_reading, make_reading()],
    ):
        windows_df = append_and_run_job(job, schemas.TELEMETRY_SCHEMA, rows)
    assert collect_sorted_rows(windows_df, "window_end", "critical_minutes") == [
        (at("2024-07-02"), 100)
    ]

    append_and_run_job(job, schemas.TELEMETRY_SCHEMA, [make_reading()])
    with pytest.raises(RuntimeError, match="older than the kept state"):
        append_and_run_job(job, schemas.TELEMETRY_SCHEMA, [critical_reading])
    assert collect_sorted_rows(job.result(), "critical_minutes") == [(100,)]


def test_late_reading_merges_incidents_across_week_boundary(spark, out):
    def make_severe_readings(*times):
        return [
            make_reading("a", f"2024-07-{time}", 94, 6, provider=None) for time in times
        ]

    job = CriticalIncidents(spark, out)
    sunday_readings = make_severe_readings("07T10:00", "07T16:00", "07T22:00")
    monday_readings = make_severe_readings("08T10:00", "08T10:00")
    reading_at_threshold = make_reading(when="2024-07-08T04:00", good=95, critical=5)
    readings_after_gap = make_severe_readings("08T16:00:01")
    incidents_df = append_and_run_job(
        job,
        schemas.TELEMETRY_SCHEMA,
        [*sunday_readings, *monday_readings, *readings_after_gap, reading_at_threshold],
    )
    assert collect_sorted_rows(incidents_df) == [
        ("a", at("2024-07-07T10:00"), at("2024-07-07T22:00"), 3, 18, 300)
    ]

    incidents_df = append_and_run_job(
        job, schemas.TELEMETRY_SCHEMA, make_severe_readings("08T04:00")
    )
    assert collect_sorted_rows(incidents_df) == [
        ("a", at("2024-07-07T10:00"), at("2024-07-08T10:00"), 6, 36, 600)
    ]
    assert spark.read.parquet(f"{out}/incidents").count() == 1


def test_outages_open_recover_and_are_split_by_late_success(spark, out):
    def make_response(response_id, day, status):
        return reply(response_id, when=f"2024-06-{day:02}", status=status)

    def detect_outages(*responses):
        outages_df = append_and_run_job(job, schemas.RESPONSES_SCHEMA, responses)
        return collect_sorted_rows(
            outages_df, "first_response_id", "failures", "recovered_at"
        )

    job = FetchOutages(spark, out)
    assert (
        detect_outages(
            make_response(10, 1, 401),
            make_response(20, 8, None),
            make_response(20, 8, None),
        )
        == []
    )
    assert detect_outages(make_response(30, 15, 500), make_response(40, 22, 400)) == [
        (10, 4, None)
    ]
    assert detect_outages(make_response(50, 29, 200), make_response(30, 15, 500)) == [
        (10, 4, at("2024-06-29"))
    ]
    assert detect_outages(make_response(11, 1, 204)) == [(20, 3, at("2024-06-29"))]
    assert detect_outages(make_response(39, 22, 200)) == []


def test_critical_time_summary_is_rewritten_after_each_batch(spark, out):
    job = CriticalTime(spark, out)
    valid_file = (1, "c", f"{SNAPSHOT_PREFIX}_1.csv", "Critical Sum\n61")
    unreadable_file = (2, "c", f"{SNAPSHOT_PREFIX}_2.csv", None)
    append_and_run_job(
        job,
        schemas.FILES_SCHEMA,
        [valid_file, unreadable_file, (3, "c", "notes.txt", "Critical Sum\n1")],
    )
    assert read_json_document(f"{out}/critical_time")["total_minutes"] == 61

    copied_file = (4, "c", f"{SNAPSHOT_PREFIX}_1 (1).csv", valid_file[3])
    assert collect_sorted_rows(
        append_and_run_job(
            job, schemas.FILES_SCHEMA, [valid_file, unreadable_file, copied_file]
        )
    ) == [(2, 1, 122, 0, 0, 2, 2)]
    assert read_json_document(f"{out}/critical_time")["hours"] == 2
    skipped_df = spark.read.csv(f"{out}/skipped_files", header=True)
    assert collect_sorted_rows(skipped_df) == [
        ("2", "c", unreadable_file[2], "unreadable", 0)
    ]
