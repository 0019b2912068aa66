"""Tests for stored aggregates per snapshot file and streaming retraction of replaced days."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from airgauge import schemas
from airgauge.conventions import NamingConvention
from airgauge.operators.scorecard import driver_scorecard
from airgauge.plans import streams
from airgauge.settings import SNAPSHOT_PREFIX
from airgauge.sources.files import scan_history_with_rejects
from tests.support import (
    assert_same_table,
    read_csv_rows,
    make_df,
    read_json_document,
    collect_sorted_rows,
    make_session,
    make_snapshot_csv,
    write_files,
    write_tables,
)

MONDAY, TUESDAY, UNDATED = (
    f"{SNAPSHOT_PREFIX}_{day}.csv" for day in ("2024-07-01", "2024-07-02", "x")
)


def deliveries(spark, *versions):
    """Build deliveries of Monday's file from (id, critical minutes) pairs.

    A version whose critical minutes are None represents a deletion.
    """
    rows = [
        (
            delivery_id,
            "c",
            MONDAY,
            None,
            critical is None,
            critical and make_snapshot_csv(("1.0", 100, critical)),
        )
        for delivery_id, critical in versions
    ]
    return make_df(spark, schemas.DELIVERIES_SCHEMA, rows)


def test_streaming_scorecard_matches_batch_scorecard(spark, tmp_path, out):
    input_dir = write_tables(tmp_path / "tables")
    history_dir = tmp_path / "history"

    def ingest_and_verify(files):
        source_dir = write_files(history_dir, files)
        scorecard_df = streams.stream_scorecard(
            spark, input_dir, out, history_dir=source_dir
        )
        assert_same_table(
            scorecard_df,
            driver_scorecard(
                scan_history_with_rejects(spark, source_dir, NamingConvention())[0]
            ),
        )
        critical_minutes = read_json_document(f"{out}/stream_scorecard/critical_time")[
            "total_minutes"
        ]
        return collect_sorted_rows(scorecard_df, "driver", "good_pct"), critical_minutes

    monday_csv = make_snapshot_csv(("1", 9_000, 1_000))
    tuesday_csv = make_snapshot_csv(("1", 10_000, 0))
    assert ingest_and_verify(
        {f"_north/{MONDAY}": monday_csv, TUESDAY: tuesday_csv}
    ) == ([("1", 95)], 1_000)
    replacement_csv = make_snapshot_csv(("2", 9_900, 100))
    assert ingest_and_verify({f"_north/{MONDAY}": replacement_csv}) == (
        [("1", 100), ("2", 99)],
        100,
    )
    (history_dir / TUESDAY).unlink()
    assert ingest_and_verify({f"_north/{MONDAY}": "Critical Sum\n7"}) == ([], 7)
    _, rejected_row = read_csv_rows(f"{out}/stream_scorecard/rejected_files")
    assert rejected_row[1:] == [f"{history_dir}/_north", MONDAY, "no_percent"]


def test_running_stream_detects_replaced_snapshot(spark, tmp_path, out):
    session = make_session(spark, {})
    input_dir = write_tables(tmp_path / "tables")
    history_dir = write_files(
        tmp_path / "history", {MONDAY: make_snapshot_csv(("1", 10_000, 0))}
    )

    def await_batch(batch_id):
        commit_path = Path(out, f"stream_scorecard/checkpoint/commits/{batch_id}")
        deadline = time.monotonic() + 180
        while not (
            commit_path.exists() or stream_future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        return [
            row[0] for row in read_csv_rows(f"{out}/stream_scorecard/scorecard_csv")[1:]
        ]

    with ThreadPoolExecutor(1) as pool:
        options = {"history_dir": history_dir, "every": "1 second"}
        stream_future = pool.submit(
            streams.stream_scorecard, session, input_dir, out, **options
        )
        try:
            assert await_batch(0) == ["W6 - 1"]
            write_files(Path(history_dir), {"new": make_snapshot_csv(("2", 10_000, 0))})
            Path(history_dir, "new").replace(Path(history_dir, MONDAY))
            assert await_batch(1) == ["W6 - 2"]
        finally:
            for query in session.streams.active:
                query.stop()
