"""Tests for poor driver reports, their output files and change log, and impact reports."""

from datetime import date

import pytest

from airgauge import layouts, schemas
from airgauge.operators import roster
from airgauge.plans import reports
from tests.support import (
    at,
    make_catalog_page,
    read_csv_rows,
    make_df,
    list_partition_values,
    reply,
    result,
    collect_sorted_rows,
    series,
    write_tables,
)

POOR_RESULT = result(good=90, critical=10)


def collect_account_slugs(spark, names):
    accounts_df = make_df(
        spark, schemas.ACCOUNTS_SCHEMA, [("id", name) for name in names]
    )
    return dict(
        collect_sorted_rows(
            roster.account_slugs(accounts_df), "account_name", "report_name"
        )
    )


def test_threshold_applies_to_rounded_score_in_lookback_window(spark, tmp_path):
    responses = [
        reply(1, result(driver="rounds to 99.0", good=9_896, critical=104)),
        reply(
            2, result(driver="rounds to 98.9", good=9_794, critical=106, warning=100)
        ),
        reply(3, POOR_RESULT | {"driverVersion": "first instant"}, when="2024-07-04"),
        reply(
            4, POOR_RESULT | {"driverVersion": "too early"}, when="2024-07-03T23:59:59"
        ),
        reply(5, POOR_RESULT | {"driverVersion": "too late"}, when="2024-07-14"),
        reply(6, result(driver="no minutes", good=0)),
    ]
    input_dir = write_tables(tmp_path, accounts=[("a", "A")], kpi_responses=responses)
    assert collect_sorted_rows(
        reports.poor_drivers(spark, input_dir), "row_no", "driver", "non_critical_pct"
    ) == [
        (1, "first instant", 90.0),
        (2, "rounds to 98.9", 98.9),
    ]
    custom_report_df = reports.poor_drivers(
        spark, input_dir, as_of=at("2024-07-15"), days=5, below=95
    )
    assert collect_sorted_rows(custom_report_df, "driver") == [("too late",)]


def test_account_ids_are_aggregated_under_each_of_their_names(spark, tmp_path):
    accounts = [("a", "One"), ("a", "One"), ("a", "Both"), ("b", "Both"), ("c", None)]
    responses = [
        reply(response_id, POOR_RESULT, account=account)
        for response_id, account in enumerate("abcd")
    ]
    input_dir = write_tables(tmp_path, accounts=accounts, kpi_responses=responses)
    flagged_df = reports.poor_drivers(spark, input_dir)
    assert collect_sorted_rows(flagged_df, "account_name", "total_minutes") == [
        ("Both", 200),
        ("One", 100),
    ]


def test_writes_one_file_per_flagged_account_and_removes_stale_files(
    spark, tmp_path, out
):
    names = ["A B", "A/B", ' Süd, "物流" ', "", "x" * 400, "x" * 401]

    def run_report(directory, num_flagged_accounts):
        worse_result = result("Acme - \tW7\xa0", good=1, critical=1)
        responses = [
            reply(n, POOR_RESULT, worse_result, account=str(n))
            for n in range(num_flagged_accounts)
        ]
        accounts = [(str(account_id), name) for account_id, name in enumerate(names)]
        input_dir = write_tables(directory, accounts=accounts, kpi_responses=responses)
        reports.poor_drivers(spark, input_dir, out)
        return series(f"{out}/account_reports")

    rows_by_file = run_report(tmp_path / "first", len(names))
    assert sorted(rows[1][0] for rows in rows_by_file.values()) == sorted(names)
    index_rows = read_csv_rows(f"{out}/account_reports_index")[1:]
    assert sorted(index_rows) == sorted(
        [rows[1][0], name] for name, rows in rows_by_file.items()
    )
    assert rows_by_file["bad_drivers_for__Süd___物流__.csv"] == [
        [field.header for field in layouts.POOR_DRIVERS],
        [names[2], "w7", "1.0", "W7\xa0 - 1.0", "1", "1", "2", "50.0"],
        [names[2], "w6", "1.0", "W6 - 1.0", "10", "1", "100", "90.0"],
    ]
    (remaining_report,) = run_report(tmp_path / "second", 1).items()
    assert remaining_report in rows_by_file.items()
    assert run_report(tmp_path / "third", 0) == {}


def test_slugs_are_deterministic_and_unique_when_name_collides_with_slug(spark):
    names = ["A B", "A/B", "a b"]
    slugs = collect_account_slugs(spark, [*names, None, "A B"])
    assert slugs == collect_account_slugs(spark, reversed(names))
    assert slugs["a b"] == "a_b" and slugs["A B"].startswith("A_B-")

    colliding_name = slugs["A B"]
    updated_slugs = collect_account_slugs(spark, [*names, colliding_name])
    assert updated_slugs[colliding_name] == colliding_name
    assert len(set(updated_slugs.values())) == 4


def test_sync_inserts_updates_and_deletes_idempotently(spark, tmp_path, out):
    def make_response(when, **critical_by_driver):
        results = [
            result(driver=name, good=100 - n, critical=n)
            for name, n in critical_by_driver.items()
        ]
        return reply(at(when).toordinal(), *results, when=when)

    responses = [
        make_response(
            "2024-06-27", continuing=10, recovered=10, gone=10, worsened=0, fine=0
        ),
        make_response("2024-07-05", overlap=30),
        make_response(
            "2024-07-13", continuing=20, recovered=0, new=5, worsened=5, fine=0
        ),
    ]
    input_dir = write_tables(tmp_path, accounts=[("a", "A")], kpi_responses=responses)
    for _ in range(2):
        changes_df = reports.poor_report_sync(spark, input_dir, out)
        assert collect_sorted_rows(changes_df.drop("account_name", "provider")) == [
            ("continuing", "continuing", 90.0, 80.0, 20),
            ("gone", "gone", 90.0, None, None),
            ("new", "new", None, 95.0, 5),
            ("overlap", "continuing", 70.0, 70.0, 30),
            ("recovered", "recovered", 90.0, 100.0, 0),
            ("worsened", "new", 100.0, 95.0, 5),
        ]
        open_problems_df = spark.read.parquet(f"{out}/open_problems")
        assert collect_sorted_rows(
            open_problems_df, "driver", "non_critical_pct", "flagged_since"
        ) == [
            ("continuing", 80.0, at("2024-07-07")),
            ("new", 95.0, at("2024-07-14")),
            ("overlap", 70.0, at("2024-07-07")),
            ("worsened", 95.0, at("2024-07-14")),
        ]
        assert list_partition_values(f"{out}/change_log") == ["20240714T000000Z"]
        assert spark.read.parquet(f"{out}/change_log").count() == 6


def test_sync_logs_problem_that_ended_during_skipped_week(spark, tmp_path, out):
    responses = [
        reply(1, POOR_RESULT, when="2024-07-05"),
        reply(2, result(driver="2"), when="2024-07-25"),
    ]
    input_dir = write_tables(tmp_path, accounts=[("a", "A")], kpi_responses=responses)
    reports.poor_report_sync(spark, input_dir, out)
    for _ in range(2):
        changes_df = reports.poor_report_sync(
            spark, input_dir, out, as_of=at("2024-07-28")
        )
        assert collect_sorted_rows(changes_df, "driver", "status", "old_pct") == [
            ("1.0", "gone", 90.0)
        ]
        assert spark.read.parquet(f"{out}/open_problems").isEmpty()


@pytest.fixture
def impact_data(tmp_path):
    def make_history_row(driver, good):
        adapter = " w6\t" if driver == "4" else "W6"
        return (
            date(2024, 1, 1),
            adapter,
            driver,
            f"W6 - {driver}",
            good,
            0,
            0,
            1,
            10_000,
        )

    return write_tables(
        tmp_path,
        accounts=[("a", "A"), ("b", " B")],
        kpi_responses=[
            reply(1, POOR_RESULT, result(driver="2", good=80, critical=20, clients=4)),
            reply(2, POOR_RESULT | {"driverProvider": "Acme - W7"}, account="b"),
        ],
        history=map(make_history_row, "1234", [9_954, 9_956, 9_990, 9_980]),
        catalog_pages=[
            (1, "W6 - 3", at("2024-01-01"), make_catalog_page("1/1/2023")),
            (2, "W6 - 4", at("2024-01-01"), make_catalog_page("12/1/2022")),
        ],
        report_files=[
            (
                1,
                "run",
                "bad_drivers_for_A.csv",
                "Adapter,Client Count\nW6,2\nW6,many\n,3",
            ),
            (2, "run", "bad_drivers_for_B.csv", "Adapter"),
        ],
    )


def test_impact_report_includes_poor_drivers_totals_and_replacements(
    spark, impact_data, out
):
    reports.impact_report(spark, impact_data, out)
    rows_by_file = series(f"{out}/impact_reports")
    assert [row[1:7] for row in rows_by_file["driver_summary_for_A.csv"][1:]] == [
        ["poor", "", "W6 - 2", "4", "20", "80.0"],
        ["poor", "", "W6 - 1.0", "1", "10", "90.0"],
        ["totals", "Totals:", "", "5", "30", ""],
        ["good", "", "W6 - 2", "1", "0", "99.6"],
        ["good", "", "W6 - 4", "1", "0", "99.8"],
        ["good", "", "W6 - 3", "1", "0", "99.9"],
    ]
    assert rows_by_file["driver_summary_for__B.csv"][-1][:3] == [
        " B",
        "good",
        "No good drivers found.",
    ]


def test_impact_report_from_files_sorts_newest_first_and_marks_empty_sections(
    spark, impact_data, out
):
    report_df = reports.impact_report_from_files(spark, impact_data, out)
    file_names = list_partition_values(f"{out}/impact_reports")
    assert file_names == ["driver_summary_for_A-1.csv", "driver_summary_for_B-2.csv"]
    rows = collect_sorted_rows(
        report_df, "account", "section", "row_no", "driver", "client_count", "note"
    )
    assert [row[3] for row in rows if row[:2] == ("A", "good")] == ["3", "4", "2"]
    assert ("A", "totals", 1, None, 5, "Totals:") in rows
    assert rows[-3:] == [
        ("B", "good", 1, None, None, "No good drivers found."),
        ("B", "poor", 1, None, None, "No bad drivers found."),
        ("B", "totals", 1, None, 0, "Totals:"),
    ]
