"""Tests for directory manifests and the readers built on them. All files are synthetic."""

import os
from pathlib import Path

import pytest
from airgauge.settings import SNAPSHOT_PREFIX
from airgauge.sources import files
from airgauge.workspace import materialize
from tests.support import collect_sorted_rows, make_snapshot_csv, write_files

EDGE_CASE_FILE_NAMES = [
    ".DS_Store",
    "_notes.txt",
    "a:b.csv",
    "50% [of] {it}*?.csv",
    "two\nlines",
    ".lone.crc",
]


def test_unopenable_files_are_rejected_as_unreadable(spark, tmp_path):
    paths = [
        f"{subdir}{SNAPSHOT_PREFIX}_2024-07-01.csv" for subdir in ("_old/", "gone/")
    ]
    write_files(tmp_path, dict.fromkeys(paths, make_snapshot_csv(("1.0", 9, 1))))
    Path(tmp_path, os.fsdecode(SNAPSHOT_PREFIX.encode() + b"_\xff.csv")).write_text(
        "Adapter"
    )
    history_df, rejected_df = files.scan_history_with_rejects(spark, str(tmp_path))
    (tmp_path / paths[1]).unlink()

    assert collect_sorted_rows(history_df, "driver", "total_sum") == [("1.0", 10)]
    assert collect_sorted_rows(rejected_df, "file_name", "reason") == [
        (f"{SNAPSHOT_PREFIX}_2024-07-01.csv", "unreadable"),
        (f"{SNAPSHOT_PREFIX}_\\xff.csv", "unreadable"),
    ]


def test_report_scan_includes_hidden_directories_and_names_with_colons(spark, tmp_path):
    paths = ["_archive/bad_drivers_for_B.csv", "bad_drivers_for_A:B.csv", ".DS_Store"]
    root = write_files(tmp_path, dict.fromkeys(paths, "Adapter\nW6"))
    assert collect_sorted_rows(files.scan_account_reports(spark, root), "account") == [
        ("A:B",),
        ("B",),
    ]
    assert (".DS_Store", None) in collect_sorted_rows(
        files.scan_files(spark, root, "bad"), "file_name", "content"
    )
