"""Tests for CSV validation and loading. All files are synthetic, many deliberately malformed."""

from datetime import date

import pytest

from airgauge import layouts
from airgauge.plans import files
from airgauge.settings import SNAPSHOT_PREFIX
from tests.support import (
    SNAPSHOT_HEADER,
    read_csv_rows,
    read_json_document,
    list_partition_values,
    collect_sorted_rows,
    write_tables,
)

PERCENT = layouts.PERCENT_HEADER
VALID_RECORD = "W6,1.10,W6 - 1.10,9990,10,0,2,10000,99.9%"
TWO_RECORD_CSV = f"{SNAPSHOT_HEADER}\r\n{VALID_RECORD}\r\n\r\n{VALID_RECORD}"
DUPLICATE_HEADER_CSV = f"{PERCENT},Driver,Driver,X\n5%,N/A,2\n7, 1 "

# Each case is (file name, content, scorecard verdict, critical time rejection reason).
SNAPSHOT_CASES = [
    (f"{SNAPSHOT_PREFIX}_2024-03-01.csv", TWO_RECORD_CSV, "accepted", None),
    (f"{SNAPSHOT_PREFIX}_2024-02-30.csv", f"{SNAPSHOT_HEADER}\n", "accepted", None),
    (f"{SNAPSHOT_PREFIX}.csv", DUPLICATE_HEADER_CSV, "accepted", "no_critical_sum"),
    (
        f"{SNAPSHOT_PREFIX}_a.csv",
        f"Critical Sum,{PERCENT}\nsoon,1%\n3",
        "accepted",
        "bad_critical_sum",
    ),
    (
        f"{SNAPSHOT_PREFIX}_b.csv",
        f"Critical Sum,{PERCENT}\n100,1%\nnan,oops",
        "bad_percent",
        None,
    ),
    (
        f"{SNAPSHOT_PREFIX}_c.csv",
        f"Critical Sum,{PERCENT}\n+1000,99.5",
        "bad_percent",
        None,
    ),
    (f"{SNAPSHOT_PREFIX}_d.csv", f"Critical Sum,{PERCENT}\n-1,\n", "bad_percent", None),
    (
        f"{SNAPSHOT_PREFIX}_e.csv",
        f"{SNAPSHOT_HEADER.lower()}\n{VALID_RECORD}",
        "no_percent",
        "no_critical_sum",
    ),
    (
        f"{SNAPSHOT_PREFIX}_f.csv",
        f"{SNAPSHOT_HEADER}\n{VALID_RECORD}\n{VALID_RECORD},",
        "unreadable",
        "unreadable",
    ),
    (
        f"{SNAPSHOT_PREFIX}_g.csv",
        f'{SNAPSHOT_HEADER}\n{VALID_RECORD}\n"W6, R',
        "unreadable",
        "unreadable",
    ),
    (f"{SNAPSHOT_PREFIX}_h.csv", " \n", "unreadable", "unreadable"),
    (f"{SNAPSHOT_PREFIX}_i.csv", None, "unreadable", "unreadable"),
    (
        f"{SNAPSHOT_PREFIX}_2024-03-01.CSV",
        f"{SNAPSHOT_HEADER}\n{VALID_RECORD}",
        "ignored",
        None,
    ),
    (f"old_{SNAPSHOT_PREFIX}.csv", None, "ignored", None),
]


def make_file_rows(cases):
    return [(file_id, "collector", *case[:2]) for file_id, case in enumerate(cases)]


def read_rejection_reasons(directory):
    return {name: reason for _, _, name, reason in read_csv_rows(directory)[1:]}


@pytest.fixture
def snapshots(tmp_path):
    return write_tables(tmp_path, snapshot_files=make_file_rows(SNAPSHOT_CASES))


def test_audit_assigns_first_matching_verdict_to_each_file(spark, snapshots):
    audit_df = files.snapshot_file_audit(spark, snapshots)
    rows = collect_sorted_rows(
        audit_df, "file_id", "verdict", "records", "absent_columns"
    )
    assert [row[1] for row in rows] == [case[2] for case in SNAPSHOT_CASES]
    assert [row[2:] for row in rows[:3]] == [(2, 0), (0, 0), (2, 7)]
    assert {row[2:] for row in rows[8:]} == {(None, None)}


def test_load_resolves_columns_by_name_and_casts_types(spark, snapshots):
    columns = ("file_id", "row_no", "snapshot_date", "driver", "critical_sum", "pct")
    assert collect_sorted_rows(
        files.snapshot_file_load(spark, snapshots), *columns
    ) == [
        (0, 1, date(2024, 3, 1), "1.10", 10, 99.9),
        (0, 2, date(2024, 3, 1), "1.10", 10, 99.9),
        (2, 1, None, None, None, 5.0),
        (2, 2, None, " 1 ", None, 7.0),
        (3, 1, None, None, None, 1.0),
        (3, 2, None, None, 3, None),
    ]


def test_load_is_idempotent_and_adds_only_new_files(spark, tmp_path, snapshots, out):
    initial_rows = collect_sorted_rows(files.snapshot_file_load(spark, snapshots, out))
    assert (
        collect_sorted_rows(files.snapshot_file_load(spark, snapshots, out))
        == initial_rows
    )
    assert "2024-03-01" in list_partition_values(f"{out}/history")
    assert len(read_rejection_reasons(f"{out}/rejected_files")) == 8

    extended_file_rows = make_file_rows([*SNAPSHOT_CASES, SNAPSHOT_CASES[0]])
    extended_input_dir = write_tables(
        tmp_path / "more", snapshot_files=extended_file_rows
    )
    assert (
        files.snapshot_file_load(spark, extended_input_dir, out).count()
        == len(initial_rows) + 2
    )


def test_scorecard_excludes_rejected_files(spark, snapshots, out):
    files.driver_scorecard_from_files(spark, snapshots, out)
    assert read_csv_rows(f"{out}/scorecard") == [
        [field.header for field in layouts.SCORECARD],
        ["W6 - 1.10", "19980", "20", "0", "4", "20000", "W6", "1.10", "99.9"],
    ]
    assert read_rejection_reasons(f"{out}/rejected_files") == {
        name: verdict
        for name, _, verdict, _ in SNAPSHOT_CASES
        if verdict not in ("accepted", "ignored")
    }


def test_critical_time_requires_only_valid_critical_sum_column(spark, snapshots, out):
    assert collect_sorted_rows(files.critical_time(spark, snapshots, out)) == [
        (1119, 0, 0, 18, 39)
    ]
    assert read_json_document(f"{out}/critical_time") == {
        "total_minutes": 1119,
        "years": 0,
        "days": 0,
        "hours": 18,
        "minutes": 39,
    }
    assert read_rejection_reasons(f"{out}/skipped_files") == {
        case[0]: case[3] for case in SNAPSHOT_CASES if case[3]
    }


def test_loads_manually_edited_reports_and_lists_invalid_files(spark, tmp_path, out):
    header = f" {PERCENT.upper()},adapter\t,Adapter,Client Count"
    edited_csv = f"{header}\n97.5%, W6\xa0,x,2 or 3\n98, ,x,4\n,,"
    reports = [
        ("bad_drivers_for_bad_drivers_for_A.csv.csv", edited_csv),
        ("bad_drivers_B.csv", "Adapter\nW7"),
        ("bad_drivers_for_C.csv", "Driver\n1.0"),
        ("bad_drivers_for_D.csv", "Adapter\nW6,extra"),
        ("Bad_Drivers_for_E.csv", "Adapter\nW6"),
    ]
    input_dir = write_tables(tmp_path, report_files=make_file_rows(reports))
    loaded_df = files.report_file_load(spark, input_dir, out)
    assert collect_sorted_rows(
        loaded_df, "account", "row_no", "adapter", "driver", "client_count", "pct"
    ) == [
        ("A", 1, "w6", None, None, None),
        ("A", 2, "", None, 4, 98.0),
        ("A", 3, None, None, None, None),
        ("bad_drivers_B", 1, "w7", None, None, None),
    ]
    assert read_rejection_reasons(f"{out}/skipped_files") == {
        "bad_drivers_for_C.csv": "no_adapter",
        "bad_drivers_for_D.csv": "unreadable",
    }
