"""Tests for parsing, validating and aggregating KPI service responses."""

import json
from datetime import date
from pathlib import Path

from airgauge.plans import replies
from airgauge.settings import KPI_TYPE, SNAPSHOT_PREFIX
from tests.support import (
    SNAPSHOT_HEADER,
    reply,
    result,
    collect_sorted_rows,
    series,
    write_tables,
)

ROSTER = [("a", "A"), ("a", "A"), ("a", "Also A"), ("b", None), (None, "No id")]

# Synthetic response bodies that are intentionally malformed.
INVALID_BODIES = [
    None,
    "",
    "null",
    "5",
    "<html>Bad gateway</html>",
    '{"results":[{"driverProvider":"Ac',
    '{"results":[]} and more',
    '{"results":[]}}',
    '{"results":[{"types":[{}]}]},"x":1',
    '{"results":[]},"reply":{"results":[{"types":[{}]}]}',
    '{"results":[{"types":[{}]}]}]',
    '{"results":[{"types":[{}]}]},{}',
    '{"results":[]}{"results":[]}',
    '{"results":[{"types":[{}]}]}],"x":[{}',
    '{"results":[{"types":[{}]}]},{}]}',
    '[{"results":[]}]',
    "{'results':[]}",
    '{"results":{}}',
    '{"results":[7]}',
    '{"results":[{"driverVersion":1.10,"types":[{}]}]}',
    '{"results":[{"types":[{"goodSum":1}]},{"types":[{"goodSum":"2"}]}]}',
    '{"results":[{"types":[{"goodSum":NaN}]}]}',
]


def test_missing_fields_get_defaults_and_explicit_null_names_drop_result(
    spark, tmp_path
):
    results = [
        result(provider=None),
        result(driver=None),
        {"driverProvider": "null", "types": None},
        {"types": []},
        None,
        {
            "clientCount": 3,
            "types": [{"goodSum": 5, "criticalSum": None, "other": [1]}, {}],
        },
        result(provider=" null", driver="") | {"previous": {"driverVersion": None}},
    ]
    data_dir = write_tables(
        tmp_path, accounts=ROSTER, kpi_responses=[reply(1, *results)]
    )
    columns = (
        "result_no",
        "type_no",
        "raw_key",
        "good_sum",
        "critical_sum",
        "client_count",
    )
    assert collect_sorted_rows(replies.response_flatten(spark, data_dir), *columns) == [
        (6, 1, "Unknown - Unknown", 5, 0, 3),
        (6, 2, "Unknown - Unknown", 0, 0, 3),
        (7, 1, " null - ", 100, 0, 1),
    ]
    assert collect_sorted_rows(replies.response_validation(spark, data_dir)) == [
        (1, "a", 1, "ok", 7, 5)
    ]


def test_decodes_escapes_and_line_breaks_in_body(spark, tmp_path):
    body = json.dumps({"results": [result(provider='霧 - "W6"')]}, indent=2)
    data_dir = write_tables(
        tmp_path, accounts=ROSTER, kpi_responses=[reply(1, body=f"\n{body}\n")]
    )
    assert collect_sorted_rows(
        replies.response_flatten(spark, data_dir), "provider"
    ) == [('霧 - "W6"',)]


def test_rejects_bodies_that_do_not_fully_match_schema(spark, tmp_path):
    responses = [
        reply(response_id, body=body) for response_id, body in enumerate(INVALID_BODIES)
    ]
    data_dir = write_tables(tmp_path, accounts=ROSTER, kpi_responses=responses)
    verdicts = collect_sorted_rows(
        replies.response_validation(spark, data_dir), "response_id", "verdict"
    )
    assert verdicts == [
        (response_id, "bad_body") for response_id in range(len(INVALID_BODIES))
    ]
    assert replies.response_flatten(spark, data_dir).isEmpty()


def test_applies_first_matching_verdict_and_quarantines_failed_responses_once(
    spark, tmp_path, out
):
    responses = [
        reply(1, account="unlisted", kpi_type=None, status=None),
        reply(2, kpi_type=KPI_TYPE.lower(), status=None),
        reply(3, kpi_type=None),
        reply(4, status=None, body=None),
        *[reply(5, result(), status=400)] * 3,
        reply(6, body="{"),
        reply(7, body="{}"),
        reply(8),
        *[reply(9, result(), status=399, account="b")] * 2,
    ]
    data_dir = write_tables(tmp_path, accounts=ROSTER, kpi_responses=responses)
    validation_df = replies.response_validation(spark, data_dir, out)
    assert collect_sorted_rows(
        validation_df, "response_id", "deliveries", "verdict", "results"
    ) == [
        (1, 1, "unlisted_account", None),
        (2, 1, "other_kpi", None),
        (3, 1, "other_kpi", None),
        (4, 1, "no_reply", None),
        (5, 3, "http_error", None),
        (6, 1, "bad_body", None),
        (7, 1, "no_results", None),
        (8, 1, "no_results", None),
        (9, 2, "ok", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine"), "response_id", "verdict", "body"
    ) == [
        (4, "no_reply", None),
        (5, "http_error", responses[4]["body"]),
        (6, "bad_body", "{"),
    ]
    assert collect_sorted_rows(
        replies.response_flatten(spark, data_dir), "response_id"
    ) == [(9,)]


def test_snapshot_keeps_providers_with_same_adapter_separate_and_sorts_labels_as_text(
    spark, tmp_path, out
):
    results = [
        result("Acme - W6", good=1993, critical=7),
        result("Other - W6", good=73, critical=7),
        result("Acme - Idle, Rev B", good=0),
        result("Acme - Bad", good=1, critical=23),
    ]
    data_dir = write_tables(
        tmp_path, accounts=ROSTER, kpi_responses=[reply(1, *results)]
    )
    replies.daily_snapshot(spark, data_dir, out)
    (part_file,) = Path(out).glob(
        f"snapshots/file_name={SNAPSHOT_PREFIX}_2024-07-10.csv/part-*"
    )
    assert part_file.read_text().splitlines() == [
        SNAPSHOT_HEADER,
        "W6,1.0,W6 - 1.0,1993,7,0,1,2000,99.7%",
        "W6,1.0,W6 - 1.0,73,7,0,1,80,91.2%",
        "Bad,1.0,Bad - 1.0,1,23,0,1,24,4.2%",
        '"Idle, Rev B",1.0,"Idle, Rev B - 1.0",0,0,0,1,0,100.0%',
    ]


def test_rerun_overwrites_only_selected_dates(spark, tmp_path, out):
    def run_snapshot(good, **options):
        responses = [
            reply(day, result(good=good), when=f"2024-07-0{day}T23:59")
            for day in (1, 2)
        ]
        data_dir = write_tables(
            tmp_path / str(good), accounts=ROSTER, kpi_responses=responses
        )
        replies.daily_snapshot(spark, data_dir, out, **options)

    run_snapshot(10)
    run_snapshot(20, before_date=date(2024, 7, 3))
    snapshots = series(f"{out}/snapshots")
    files = {name: list(map(",".join, lines[1:])) for name, lines in snapshots.items()}
    assert files == {
        f"{SNAPSHOT_PREFIX}_2024-07-01.csv": ["W6,1.0,W6 - 1.0,10,0,0,1,10,100.0%"],
        f"{SNAPSHOT_PREFIX}_2024-07-02.csv": ["W6,1.0,W6 - 1.0,20,0,0,1,20,100.0%"],
    }


def test_writes_nothing_without_readings(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, accounts=ROSTER, kpi_responses=[reply(1, status=503)]
    )
    assert replies.daily_snapshot(spark, data_dir, out).isEmpty()
    assert not Path(out).exists()
