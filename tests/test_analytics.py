"""Tests for analytics edge cases and the accuracy of approximations against exact results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa

from airgauge import schemas
from airgauge.analytics import accounts, fleet, similarity, sketches, versions
from airgauge.plans import analyses
from airgauge.plans.common_sql import FEED_CTE
from tests.support import at, make_df, make_reading, reply, collect_sorted_rows, run_sql


def telemetry(spark, readings):
    return make_df(spark, schemas.TELEMETRY_SCHEMA, readings)


def test_fetch_health_includes_unlisted_accounts_and_accounts_without_responses(spark):
    responses = [
        *[reply(1, landed_at=at("2024-07-11"))] * 2,
        reply(
            2,
            when="2024-07-12",
            landed_at=at("2024-07-13T00:00:00.000001"),
            status=None,
        ),
        reply(3, account="unlisted", status=400),
    ]
    accounts_df = make_df(
        spark,
        schemas.ACCOUNTS_SCHEMA,
        [("a", None), ("a", "A"), ("silent", "S"), (None, "N")],
    )
    assert collect_sorted_rows(
        accounts.get_fetch_health(
            make_df(spark, schemas.RESPONSES_SCHEMA, responses), accounts_df
        )
    ) == [
        ("a", True, 2, 1, 1, 50.0, at("2024-07-10")),
        ("silent", True, 0, 0, 0, None, None),
        ("unlisted", False, 1, 1, 0, 100.0, None),
    ]


def test_reporting_gaps_include_period_boundaries(spark):
    rows = [
        make_reading(when=f"2024-07-0{day}", provider=None) for day in (1, 4, 5, 9)
    ] + [make_reading("x")]
    accounts_df = make_df(
        spark, schemas.ACCOUNTS_SCHEMA, [("a", "A"), ("a", "B"), ("silent", None)]
    )
    period = date(2024, 7, 2), date(2024, 7, 6)
    gaps_df = accounts.find_reporting_gaps(telemetry(spark, rows), accounts_df, *period)
    assert collect_sorted_rows(gaps_df) == [
        (
            "a",
            date(2024, 7, 2),
            date(2024, 7, 3),
            2,
            False,
            1719878400000,
            1720051200000,
        ),
        (
            "a",
            date(2024, 7, 6),
            date(2024, 7, 6),
            1,
            True,
            1720224000000,
            1720310400000,
        ),
        (
            "silent",
            date(2024, 7, 2),
            date(2024, 7, 6),
            5,
            True,
            1719878400000,
            1720310400000,
        ),
    ]


def test_tied_accounts_share_a_rank(spark):
    rows = [
        make_reading(name, critical=minutes)
        for name, minutes in zip("abc", [61, 61, 5])
    ]
    accounts_df = make_df(
        spark, schemas.ACCOUNTS_SCHEMA, [*zip("abc", "ABC"), (None, "D")]
    )
    ranked_df = accounts.rank_accounts_by_critical_time(
        telemetry(spark, rows), accounts_df
    )
    assert collect_sorted_rows(ranked_df, "account_name", "loss_rank") == list(
        zip("ABCD", [1, 1, 3, 4])
    )


def test_pareto_top_80_stops_at_80_percent_cumulative_share(spark):
    rows = [
        make_reading(name, critical=minutes)
        for name, minutes in zip("abcd", [40, 40, 20, 0])
    ]
    pareto_df = fleet.compute_critical_pareto(telemetry(spark, rows))
    assert collect_sorted_rows(
        pareto_df, "account_id", "row_no", "running_pct", "in_top_80"
    ) == [
        ("a", 1, 40.0, True),
        ("b", 2, 80.0, True),
        ("c", 3, 100.0, False),
    ]


def test_missing_or_healthy_day_ends_poor_episode(spark):
    critical_by_day = {1: 5, 2: 5, 4: 5, 5: 25, 6: 5, 7: 0, 8: 5, 9: 5}
    rows = [
        make_reading(when=f"2024-07-0{day}", critical=n)
        for day, n in critical_by_day.items()
    ]
    episodes_df = fleet.find_poor_episodes(telemetry(spark, rows))
    assert collect_sorted_rows(episodes_df, "first_date", "days", "worst_pct") == [
        (date(2024, 7, 4), 3, 80.0)
    ]


def test_switch_to_previously_used_version_is_rollback(spark):
    rows = [
        make_reading(when="2024-06-03", driver="10"),
        make_reading(when="2024-06-09", driver="9"),
        make_reading(when="2024-06-24", driver="9", good=50, critical=50),
        make_reading(when="2024-07-01", driver="10", good=0),
    ]
    switches_df = versions.find_version_switches(telemetry(spark, rows))
    assert collect_sorted_rows(switches_df.drop("account_id", "adapter")) == [
        (date(2024, 6, 24), "10", "9", 100.0, 50.0, False),
        (date(2024, 7, 1), "9", "10", 50.0, 100.0, True),
    ]


def test_outdated_drivers_are_compared_numerically_with_latest_release_page(spark):
    def make_release_page(page_id, url, day, version):
        dropdown = (
            f'<select id="version-driver-select"><option>{version}</option></select>'
        )
        notes = "<p>Purpose</p><ul><li>w&reg; 6</li></ul>"
        return page_id, url, at(f"2024-01-0{day}"), dropdown + notes

    page_rows = [
        make_release_page(1, "u", 2, "1.10 (Latest)"),
        make_release_page(2, "u", 1, "9"),
        make_release_page(3, "u", 3, "beta"),
    ]
    pages_df = make_df(
        spark,
        schemas.RELEASE_PAGES_SCHEMA,
        [*page_rows, make_release_page(4, "v", 1, "1.010")],
    )
    rows = [
        make_reading(driver=driver)
        for driver in ("1", "1.9", "1.010", "1.10.0", "+1", "module")
    ]
    outdated_df = versions.find_outdated_drivers(telemetry(spark, rows), pages_df)
    assert collect_sorted_rows(outdated_df, "driver", "latest_version") == [
        ("1", "1.10"),
        ("1.9", "1.10"),
    ]


def test_long_upgrade_paths_are_fully_resolved(spark):
    start = date(2024, 1, 1)
    rows = [
        make_reading(when=str(start + timedelta(step)), driver=f"1.{step}")
        for step in range(41)
    ]
    same_day_rows = [
        make_reading("b", driver="1.0"),
        make_reading("b", when="2024-07-10T23:00", driver="7"),
    ]
    downgrade_row = make_reading("b", when="2024-07-11", driver="1.5")
    tied_rows = [
        make_reading("c", driver="1.1"),
        make_reading("c", when="2024-07-11", driver="1.10"),
    ]
    paths_df = versions.resolve_upgrade_paths(
        telemetry(spark, [*rows, *same_day_rows, downgrade_row, *tied_rows])
    )
    paths_by_driver = {
        row[0]: row[1:] for row in collect_sorted_rows(paths_df.drop("adapter"))
    }
    assert paths_by_driver["1.2"] == ("1.3", 1, "1.40", 38)
    assert paths_by_driver["1.0"] == ("1.1", 1, "1.40", 32)
    assert paths_by_driver["7"] == (None, 0, "7", 0)


def test_similar_fleets_match_brute_force_jaccard(spark):
    rng = random.Random(5)
    templates = [rng.sample(range(30), size) for size in (5, 6, 10, 20, 29)]
    fleets = {
        f"account {index:02}": {d for d in rng.choice(templates) if rng.random() < 0.9}
        for index in range(100)
    }
    rows = [
        make_reading(name, driver=str(d))
        for name, drivers in fleets.items()
        for d in drivers
    ]
    rows += [*rows[:50], *[make_reading(name, driver=None) for name in fleets]]

    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(fleets.items(), 2)
        if min(len(left), len(right)) >= 5
        and 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert {row[3] for row in expected} >= {0.8, 1.0}
    assert (
        collect_sorted_rows(similarity.find_similar_fleets(telemetry(spark, rows)))
        == expected
    )


def test_drivers_common_to_all_fleets_do_not_generate_candidate_pairs(spark):
    rows = [
        (fleet_id, 10, "Acme - W6", str(driver))
        for fleet_id in range(300)
        for driver in [*range(8), f"own {fleet_id}", f"also own {fleet_id}"]
    ]
    fleet_drivers_df = make_df(
        spark, "fleet int, size bigint, provider string, driver string", rows
    )
    assert similarity.find_candidate_fleet_pairs(fleet_drivers_df).isEmpty()


EDGE_CASE_READINGS = [
    *[make_reading("a", "2024-07-01", good=50, critical=50)] * 2,
    make_reading("b", "2024-07-10", good=10, critical=None, provider="Other - W6"),
    make_reading("b", "2024-07-11", good=None, critical=None, warning_sum=None),
    make_reading("c", "2024-07-11", good=0, critical=999_000, driver=None),
    make_reading("d", "2024-07-11", critical=7, provider=None),
    make_reading("e", "2024-07-11", good=0, critical=1_900, provider=""),
]


def test_sketches_are_exact_on_small_edge_case_input(spark):
    telemetry_df = telemetry(spark, EDGE_CASE_READINGS)
    assert collect_sorted_rows(
        sketches.estimate_trailing_reach(sketches.reach_summaries(telemetry_df))
    ) == [
        ("1.0", date(2024, 7, 11), 1, 1),
        ("W6 - 1.0", date(2024, 7, 1), 2, 1),
        ("W6 - 1.0", date(2024, 7, 10), 3, 2),
        ("W6 - 1.0", date(2024, 7, 11), 2, 1),
    ]
    assert collect_sorted_rows(sketches.estimate_score_quantiles(telemetry_df)) == [
        ("", 1, 0, 0, 0),
        ("W6", 3, 50, 50, 50),
    ]
    assert collect_sorted_rows(sketches.find_critical_heavy_hitters(telemetry_df)) == [
        ("c", "Acme - W6", 999_000, 1_001_000),
        ("e", "", 1_900, 1_001_000),
    ]


def test_reach_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        f"""WITH {FEED_CTE}
        SELECT adapter_driver, run_date, count(*), count(DISTINCT account_id)
        FROM (SELECT DISTINCT adapter_driver, day AS run_date FROM feed)
        JOIN feed USING (adapter_driver)
        WHERE day BETWEEN run_date - 9 AND run_date GROUP BY ALL""",
    )
    estimates = collect_sorted_rows(analyses.approx_driver_reach(spark, data_dir))
    for estimate, expected in zip(
        estimates, collect_sorted_rows(exact_table), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(1, 0.05 * expected[3])


def test_reach_sketch_size_is_bounded_at_high_account_cardinality(spark):
    rows = [
        make_reading(str(n), when=f"2024-07-{1 + n % 11:02}") for n in range(55_000)
    ]
    summaries_df = sketches.reach_summaries(telemetry(spark, rows))
    assert (
        max(
            len(sketch)
            for (sketch,) in collect_sorted_rows(summaries_df, "account_sketch")
        )
        < 10_000
    )
    *_, reading_count, estimate = collect_sorted_rows(
        sketches.estimate_trailing_reach(summaries_df)
    )[-1]
    assert reading_count == 50_000 and abs(estimate - 50_000) < 2_500
    two_day_reach_df = sketches.estimate_reach_between(
        summaries_df, date(2024, 7, 2), date(2024, 7, 3)
    )
    ((_, reading_count, estimate),) = collect_sorted_rows(two_day_reach_df)
    assert reading_count == 10_000 and abs(estimate - 10_000) < 500


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        f"""WITH {FEED_CTE}
        SELECT adapter, list((1 - critical_minutes / total_minutes) * 100)
        FROM feed WHERE total_minutes > 0 GROUP BY adapter""",
    )
    estimates = collect_sorted_rows(analyses.approx_score_quantiles(spark, data_dir))
    for (adapter, count, *quantiles), (name, scores) in zip(
        estimates, collect_sorted_rows(exact_table), strict=True
    ):
        assert (adapter, count) == (name, len(scores)) and quantiles == sorted(
            quantiles
        )
        for value, q in zip(quantiles, (0.05, 0.25, 0.5)):
            assert np.sum(np.array(scores) < value) <= (q + 0.01) * count + 1
            assert np.sum(np.array(scores) <= value) >= (q - 0.01) * count - 1


def test_heavy_hitters_meet_error_bounds_with_more_keys_than_counters(spark, large_dir):
    exact_table = run_sql(
        large_dir,
        """SELECT account_id, provider, sum(critical_sum)::BIGINT FROM telemetry
        WHERE provider IS NOT NULL AND critical_sum > 0 GROUP BY ALL""",
    )
    weights = {row[:2]: row[2] for row in collect_sorted_rows(exact_table)}
    total = sum(weights.values())
    assert len(weights) > 4_000

    heavy_hitters = collect_sorted_rows(
        analyses.approx_critical_heavy_hitters(spark, large_dir)
    )
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, n in weights.items() if n >= total / 1000
    }
    for account, provider, estimate, fleet_minutes in heavy_hitters:
        weight = weights[account, provider]
        assert fleet_minutes == total and weight >= total / 2000
        assert 0 <= weight - estimate <= total / 4000


def test_frequent_items_summary_respects_counter_limit():
    rng = random.Random(1)
    items = [
        {"item": int(rng.paretovariate(0.5)), "weight": n % 7 + 1} for n in range(5_000)
    ]
    weights = Counter()
    for item in items:
        weights[item["item"]] += item["weight"]

    batches = pa.Table.from_pylist(items).to_batches(max_chunksize=100)
    summary = dict(
        collect_sorted_rows(
            pa.Table.from_batches(sketches.frequent_items(iter(batches), 20))
        )
    )
    assert len(summary) <= 20
    assert all(
        0 <= n - summary.get(item, 0) <= weights.total() / 21
        for item, n in weights.items()
    )
