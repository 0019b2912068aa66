"""Tests for the command-line interface."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from airgauge import cli
from tests.support import (
    at,
    reply,
    result,
    collect_sorted_rows,
    write_tables,
)

OLD_RECORD = "W6,1.0,W6 - 1.0,2999,1,0,1,3000,100.0%"
EXISTING_REPORT = "Adapter,Client Count,Critical Minutes\n w6 ,2,30\nW6,1,"


def test_job_parameters_are_parsed_as_typed_options():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        ["poor_drivers", "in", "--as-of", "2024-07-01T00:00Z", "--below", "98.5"]
    )
    assert (options.as_of, options.below, options.days) == (at("2024-07-01"), 98.5, 10)
    options = parse_args(["daily_snapshot", "in", "--before-date", "2024-07-01"])
    assert options.before_date == date(2024, 7, 1)


def test_as_of_defaults_to_current_time():
    as_of = cli.build_parser().parse_args(["poor_drivers", "in"]).as_of
    assert abs(datetime.now(timezone.utc) - as_of) < timedelta(minutes=1)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())


def test_job_saves_or_prints_result(spark, tmp_path, out, capsys):
    responses = [reply(1, result(critical=50), when="2025-01-01")]
    input_dir = write_tables(tmp_path, accounts=[("a", "A")], kpi_responses=responses)
    cli.main(["poor_drivers", input_dir, "--as-of", "2025-01-02", "--save", out])
    assert collect_sorted_rows(
        spark.read.parquet(out), "account_name", "critical_minutes"
    ) == [("A", 50)]

    cli.main(["account_slugs", input_dir])
    assert "report_name" in capsys.readouterr().out
