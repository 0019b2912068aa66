"""Tests that run jobs on small inputs and compare against hand-calculated results."""

from datetime import date, timedelta

import pytest

from airgauge.analytics import trends
from airgauge.plans import analyses, reports, streams
from airgauge.plans.steps import feeds, values
from airgauge.settings import HISTORY_TABLE, SNAPSHOT_PREFIX
from tests.support import (
    SNAPSHOT_HEADER,
    at,
    make_catalog_page,
    list_data_files,
    make_df,
    append_table_file,
    make_reading,
    reply,
    result,
    collect_sorted_rows,
    make_snapshot_csv,
    write_tables,
)

DAY = date(2024, 7, 1)


def make_history_row(driver, good, critical, total=None, label=None):
    total = good + critical if total is None else total
    return DAY, "W6", driver, f"W6 - {driver}", good, critical, 0, 1, total, label


def test_feeds_are_unioned_and_aggregated_by_account_name(spark, tmp_path):
    response = reply(1, result(good=90, critical=10, clients=3))
    data_dir = write_tables(
        tmp_path,
        accounts=[("a", "A"), ("b", "A"), ("b", "B")],
        kpi_responses=[response, response, reply(2, result(), account="unlisted")],
        telemetry=[make_reading("b", good=48, critical=2)] * 2
        + [make_reading("b", good=7, driver=None)],
    )
    assert collect_sorted_rows(
        reports.account_driver_rollup(spark, data_dir).drop("provider", "driver")
    ) == [
        ("A", 1, 2, 186, 14, 0, 5, 200, 93.0),
        ("B", 0, 2, 96, 4, 0, 2, 100, 96.0),
    ]
    unioned_rows = collect_sorted_rows(
        feeds.union_feeds(spark, data_dir), "response_id", "good_sum"
    )
    assert unioned_rows == [(None, 7), (None, 48), (None, 48), (1, 90)]


def test_drops_failed_and_empty_responses(spark, tmp_path):
    responses = [
        reply(1, result()),
        reply(2, result(), status=400),
        reply(3),
        reply(4, body="{}"),
    ]
    valid_df = feeds.drop_failed_responses(
        spark, write_tables(tmp_path, kpi_responses=responses)
    )
    assert collect_sorted_rows(valid_df, "response_id") == [(1,)]


def test_fleet_comparison_requires_ten_thousand_peer_minutes(spark, tmp_path):
    rows = [
        make_reading("a", good=9_899, critical=100),
        make_reading("b", good=9_950, critical=50),
    ]
    comparison_df = analyses.account_versus_fleet(
        spark, write_tables(tmp_path, telemetry=rows)
    )
    assert collect_sorted_rows(comparison_df) == [
        ("a", 1, 9_999, 100, *map(pytest.approx, (49.995, 100 / 49.995)))
    ]


def test_subtotals_count_distinct_accounts_at_every_level(spark, tmp_path):
    rows = [
        make_reading("a", good=30, critical=10, provider="P - Acme(R) W6"),
        make_reading("a", good=60, provider="P - Acme(R) W6", driver="2"),
        make_reading("b", good=0, provider="P - "),
    ]
    data_dir = write_tables(tmp_path, telemetry=rows)
    assert collect_sorted_rows(
        analyses.manufacturer_adapter_subtotals(spark, data_dir)
    ) == [
        (0, None, None, None, 2, 100, 10, 90.0),
        (1, "Acme", None, None, 1, 100, 10, 90.0),
        (1, "Unknown", None, None, 1, 0, 0, 0.0),
        (2, "Acme", "Acme(R) W6", None, 1, 100, 10, 90.0),
        (2, "Unknown", "", None, 1, 0, 0, 0.0),
        (3, "Acme", "Acme(R) W6", "1.0", 1, 40, 10, 75.0),
        (3, "Acme", "Acme(R) W6", "2", 1, 60, 0, 100.0),
        (3, "Unknown", "", "1.0", 1, 0, 0, 0.0),
    ]


def test_worst_account_requires_poor_score_and_ties_break_by_code_point(
    spark, tmp_path
):
    rows = [make_reading(account_id, critical=20) for account_id in "aB"] + [
        make_reading("fine", good=9_900, critical=100)
    ]
    rows.append(make_reading("too early", "2024-07-03", critical=90))
    reach_df = analyses.poor_driver_reach(spark, write_tables(tmp_path, telemetry=rows))
    assert collect_sorted_rows(reach_df) == [("W6 - 1.0", 3, 2, 40, "B")]


def test_sweep_returns_one_row_per_threshold_and_minimum(spark, tmp_path):
    rows = [
        make_reading(good=970, critical=30),
        make_reading(good=979, critical=20, driver="2"),
    ]
    sweep_df = analyses.poor_threshold_sweep(
        spark, write_tables(tmp_path, telemetry=rows)
    )
    metrics = {row[:2]: row[2:] for row in collect_sorted_rows(sweep_df)}
    assert len(metrics) == 150
    assert [metrics[threshold_tenths, 0] for threshold_tenths in (970, 971, 981)] == [
        (0, 0, 0),
        (1, 1, 30),
        (2, 1, 50),
    ]
    assert [metrics[999, min_minutes] for min_minutes in (1_000, 10_000)] == [
        (1, 1, 30),
        (0, 0, 0),
    ]


def test_adoption_counts_new_accounts_and_share_is_null_for_zero_minutes(
    spark, tmp_path
):
    rows = [
        make_reading("a", "2024-07-07", good=0),
        make_reading("a", "2024-07-08", good=10),
        make_reading("b", "2024-07-14", good=20),
        make_reading("b", "2024-07-14", good=90, driver="2"),
    ]
    adoption_df = analyses.version_adoption(
        spark, write_tables(tmp_path, telemetry=rows)
    )
    assert collect_sorted_rows(adoption_df.drop("adapter")) == [
        (date(2024, 7, 1), "1.0", 1, 1, 0, None),
        (date(2024, 7, 8), "1.0", 2, 1, 30, 25.0),
        (date(2024, 7, 8), "2", 1, 1, 90, 75.0),
    ]


def test_streaming_scorecard_includes_driver_at_ten_thousand_minutes(
    spark, tmp_path, out
):
    def update_scorecard(*rows):
        scorecard_df = streams.stream_history_scorecard(
            spark, append_table_file(tmp_path, HISTORY_TABLE, rows), out
        )
        return collect_sorted_rows(scorecard_df, "row_no", "driver", "good_pct")

    append_table_file(tmp_path, "denylist", [("3",)])
    initial_rows = update_scorecard(
        make_history_row("1", 9_900, 99),
        make_history_row("2", 10_000, 0),
        make_history_row("3", 10_000, 0),
    )
    assert initial_rows == [(1, "2", 100.0)]
    assert update_scorecard(make_history_row("1", 0, 1)) == [
        (1, "1", 99.0),
        (2, "2", 100.0),
    ]


def test_history_totals_and_labels_are_validated_and_unioned_with_snapshot_files(
    spark, tmp_path
):
    snapshot_file = (
        1,
        "c",
        f"{SNAPSHOT_PREFIX}_{DAY}.csv",
        f"{SNAPSHOT_HEADER}\nW6,3,W6 - 3,1,1,0,1,2,50.0%",
    )
    rows = [
        make_history_row("1", 3, 1, label="75.0%"),
        make_history_row("2", 0, 0, total=5, label="0.0%"),
    ]
    data_dir = write_tables(tmp_path, history=rows, snapshot_files=[snapshot_file])
    assert collect_sorted_rows(values.history_consistency(spark, data_dir)) == [
        (DAY, "W6 - 1", 4, True, 75.0, 75.0, True, 75.0),
        (DAY, "W6 - 2", 0, False, 0.0, 100.0, False, 0.0),
    ]
    unioned_rows = collect_sorted_rows(
        feeds.union_snapshots(spark, data_dir), "driver", "pct", "file_id"
    )
    assert unioned_rows == [("1", 75.0, None), ("2", 0.0, None), ("3", 50.0, 1)]


def test_adapter_aliases_resolve_to_most_used_name(spark, tmp_path):
    minutes_by_provider = {
        "TP-Link - W6(R) #2": 3,
        "Acme - W6(R) #2": 3,
        "w 6™\t": 5,
        "W6 #2 Pro": 1,
    }
    rows = [
        make_reading(provider[0], good=minutes, provider=provider, driver=None)
        for provider, minutes in minutes_by_provider.items()
    ]
    assert collect_sorted_rows(
        analyses.adapter_aliases(spark, write_tables(tmp_path, telemetry=rows))
    ) == [
        ("Acme - W6(R) #2", "W6(R) #2", 3, 3, 11, 3),
        ("TP-Link - W6(R) #2", "W6(R) #2", 3, 3, 11, 3),
        ("W6 #2 Pro", "W6 #2 Pro", 1, 1, 1, 1),
        ("w 6™\t", "W6(R) #2", 5, 3, 11, 3),
    ]


def test_change_point_requires_seven_active_days_on_each_side(spark):
    rows = [("K", DAY + timedelta(2 * n), 25 * (n >= 8), 100) for n in range(16)]
    rows += [("L", DAY + timedelta(n), 0, n) for n in range(14)]
    schema = "adapter_driver string, snapshot_date date, critical_sum bigint, total_sum bigint"
    assert collect_sorted_rows(
        trends.detect_quality_change_points(make_df(spark, schema, rows))
    ) == [
        ("K", 16, date(2024, 7, 17), 100.0, 75.0, 25.0),
        ("L", 13, None, None, None, None),
    ]


def test_score_trend_weights_dated_drivers_by_minutes(spark):
    vintages = [DAY + timedelta(365 * n) for n in range(3)]
    rows = [
        ("W6", "a", vintages[0], 90, 100),
        (" w6", "b", vintages[1], 90, 100),
        ("W6", "c", vintages[2], 200, 200),
    ]
    rows += [("W6", "d", None, 1, 100), ("W7", "e", DAY, 1, 3), ("W8", "f", DAY, 1, 3)]
    rows += [("W8", "g", vintages[2], 7, 21), (None, "h", DAY, 1, 1)]
    schema = """
        adapter string, adapter_driver string, driver_vintage date, good_sum int, total_sum int
    """
    assert collect_sorted_rows(
        trends.fit_score_trends(make_df(spark, schema, rows))
    ) == [
        ("w6", 4, 3, DAY, vintages[2], pytest.approx(60 / 11)),
        ("w7", 1, 1, DAY, DAY, None),
        ("w8", 2, 2, DAY, vintages[2], 0.0),
    ]


def test_upgrade_recommends_best_alternative_version_and_ranks_by_savings(
    spark, tmp_path
):
    records = [
        f"W6,{n},W6 - {n},{10_000 - 10 * n},{10 * n},0,1,10000,99%" for n in (1, 2, 3)
    ]
    snapshot_file = (
        1,
        "c",
        f"{SNAPSHOT_PREFIX}_{DAY}.csv",
        "\n".join([SNAPSHOT_HEADER, *records]),
    )
    results = [
        result(driver="1", good=900, critical=100),
        result(driver="9", good=1_850, critical=150),
    ]
    responses = [reply(1, *results, result("Acme - W7", critical=900))]
    data_dir = write_tables(
        tmp_path,
        accounts=[("a", "A")],
        kpi_responses=responses,
        snapshot_files=[snapshot_file],
    )
    savings_df = reports.upgrade_savings(spark, data_dir)
    assert collect_sorted_rows(
        savings_df, "row_no", "replacement", "saved_minutes", "priority"
    ) == [
        (1, None, None, None),
        (2, "W6 - 2", 98.0, 2),
        (3, "W6 - 1", 148.0, 1),
    ]


def test_reach_summaries_append_by_date_and_serve_range_queries_without_source_data(
    spark, tmp_path, out
):
    initial_rows = [make_reading("a", "2024-07-01")]
    new_rows = [make_reading(account_id, "2024-07-02") for account_id in "ab"]
    analyses.approx_driver_reach(
        spark, append_table_file(tmp_path, "telemetry", initial_rows), out
    )
    files_before = list_data_files(out)
    analyses.approx_driver_reach(
        spark,
        append_table_file(tmp_path, "telemetry", new_rows),
        out,
        since=date(2024, 7, 2),
    )
    assert files_before < list_data_files(out)
    assert collect_sorted_rows(
        analyses.approx_reach_between(spark, "nowhere", out)
    ) == [("W6 - 1.0", 3, 2)]
    assert collect_sorted_rows(
        analyses.approx_reach_between(spark, "nowhere", out, last_date=DAY), "accounts"
    ) == [(1,)]


def test_recommendation_history_uses_point_in_time_data(spark, tmp_path):
    rows_by_day = {
        "2024-07-01": [("1", 9_000, 0)],
        "2024-07-03": [("1", 1_000, 0)],
        "2024-07-10": [("1", 9_900, 100)],
        "2024-07-12": [("1", 20_000, 0)],
        "2024-07-14": [("1", 60_000, 0)],
        "2024-07-20": [("barred", 10_000, 0)],
        "undated": [("1", 0, 99_999)],
    }
    files = [
        (
            file_id,
            "c",
            f"{SNAPSHOT_PREFIX}_{day}.csv",
            make_snapshot_csv(*rows_by_day[day]),
        )
        for file_id, day in enumerate(rows_by_day)
    ]
    catalog_dates = {
        "05T23:59": ["1/1/2023"],
        "07": [],
        "16": ["2023-01-01"],
        "20": ["soon"],
    }
    pages = [
        (page_id, "W6 - 1", at(f"2024-07-{day}"), make_catalog_page(*dates))
        for page_id, (day, dates) in enumerate(
            [*catalog_dates.items(), ("21", ["2/2/2024"])]
        )
    ]
    data_dir = write_tables(
        tmp_path, snapshot_files=files, catalog_pages=pages, denylist=[("barred",)]
    )
    intervals = collect_sorted_rows(analyses.recommendation_history(spark, data_dir))
    vintage = date(2023, 1, 1)
    assert [
        (start_date.day, end_date.day, *rest)
        for _, start_date, end_date, *rest in intervals
    ] == [
        (3, 4, True, None, 100.0, 10_000),
        (5, 9, True, vintage, 100.0, 10_000),
        (10, 11, False, vintage, 99.5, 20_000),
        (12, 19, True, vintage, 99.9, 100_000),
        (20, 20, True, None, 99.9, 100_000),
    ]


def test_score_change_is_decomposed_into_usage_and_quality_effects(spark, tmp_path):
    telemetry = [
        make_reading(when="2024-06-24", driver="kept", good=90, critical=10),
        make_reading(when="2024-07-03T23:59", driver="dropped", good=70, critical=30),
        make_reading(when="2024-07-04", driver="kept", good=98, critical=2),
        make_reading(driver="idle", good=0),
        make_reading("only lately"),
    ]
    breakdown_df = analyses.score_change_breakdown(
        spark, write_tables(tmp_path, telemetry=telemetry)
    )
    assert collect_sorted_rows(breakdown_df.drop("account_id", "provider")) == [
        pytest.approx(("dropped", 15, 0, 80, 98)),
        pytest.approx(("kept", -3, 6, 80, 98)),
    ]
