"""Tests that alert streams write only each batch's changes and compact logs without data loss."""

from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airgauge import schemas
from airgauge.sinks import change_log
from airgauge.sinks.change_log import ChangeLog, compute_changes, get_active_rows
from airgauge.streaming.alerts import CriticalIncidents, FetchOutages
from tests.support import (
    at,
    list_data_files,
    make_df,
    make_reading,
    reply,
    collect_sorted_rows,
)
from tests.test_streaming import append_and_run_job


def test_batch_without_alert_changes_appends_new_rows_without_rewriting_files(
    spark, out
):
    def make_responses(hours, status):
        return [
            reply(
                100 * hour + n,
                account=name,
                when=f"2024-07-10T{hour:02}:00",
                status=status,
            )
            for hour in hours
            for n, name in enumerate(ascii_lowercase)
        ]

    job = FetchOutages(spark, out)
    append_and_run_job(
        job,
        schemas.RESPONSES_SCHEMA,
        make_responses(range(3), 500) + make_responses(range(3, 20), 200),
    )
    files_before = list_data_files(f"{out}/fetches"), list_data_files(f"{out}/outages")
    assert (
        append_and_run_job(
            job, schemas.RESPONSES_SCHEMA, make_responses([19, 20], 200)
        ).count()
        == 26
    )

    assert (
        list_data_files(f"{out}/fetches") > files_before[0]
        and list_data_files(f"{out}/outages") == files_before[1]
    )
    new_files = list_data_files(f"{out}/fetches") - files_before[0]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 26


@pytest.mark.parametrize("table", ["evidence", "alerts"])
def test_restart_after_failed_compaction_counts_readings_exactly_once(
    spark, out, monkeypatch, table
):
    def ingest_severe_readings(hour):
        severe_reading = make_reading(when=f"2024-07-10T{hour:02}:00", critical=50)
        return collect_sorted_rows(
            append_and_run_job(job, schemas.TELEMETRY_SCHEMA, [severe_reading] * 3),
            "ended_at",
            "readings",
        )

    monkeypatch.setattr(change_log, "FOLD_EVERY", 2)
    job = CriticalIncidents(spark, out)
    ingest_severe_readings(0)
    assert ingest_severe_readings(1) == [(at("2024-07-10T01:00"), 6)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(getattr(job, table), "replace", None)
        ingest_severe_readings(2)

    assert ingest_severe_readings(3) == [(at("2024-07-10T03:00"), 12)]
    assert set(collect_sorted_rows(job.evidence.read(), "readings")) == {
        (6,),
        (9,),
        (12,),
    }


def test_change_log_can_extend_existing_parquet_table(spark, out):
    schema = "name string, part int"
    old_df, new_df = (make_df(spark, schema, [(None, 0), (name, 0)]) for name in "ab")
    old_df.write.partitionBy("part").parquet(out)
    log = ChangeLog(spark, out, schema, "part")
    log.record(compute_changes(old_df, new_df), 0)

    assert log.read().count() == 4
    assert set(collect_sorted_rows(get_active_rows(log.entries([0], before=0)))) == {
        (None, 0),
        ("a", 0),
    }
    assert set(collect_sorted_rows(get_active_rows(log.entries([0], before=1)))) == {
        (None, 0),
        ("b", 0),
    }
