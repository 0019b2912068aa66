"""Tests for the fitted models: estimating equations, holdout accuracy and data leakage."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, length

from airgauge import schemas
from airgauge.functions.times import to_utc_datetime
from airgauge.models import (
    effects,
    forecast,
    head_to_head,
    poor_risk,
    segments,
    untried,
)
from airgauge.operators.readings import sum_minutes_by_adapter, sum_minutes_by_key
from airgauge.plans import learning
from airgauge.plans.common_sql import FEED_CTE, score
from airgauge.sources.tables import read_table
from tests.support import (
    assert_same_table,
    make_df,
    read_json_document,
    make_reading,
    collect_sorted_rows,
    run_sql,
)

EDGE_CASE_READINGS = [
    make_reading("only nulls", good=None, critical=None, warning_sum=None),
    make_reading("no driver", driver=None, critical=5),
    make_reading("never critical", provider="", good=5_000),
    make_reading("always critical", driver="", good=0, critical=5_000),
    make_reading("negative", good=2_000, critical=-5),
]


@pytest.fixture(params=["sample", "extreme"])
def telemetry(request, spark, data_dir):
    if request.param == "sample":
        return read_table(spark, data_dir, "telemetry")
    rng = random.Random(3)
    rows = list(EDGE_CASE_READINGS)
    for account in range(40):
        for driver in range(account // 2, account // 2 + 3):
            minutes = 10 ** rng.randint(1, 7)
            critical = int(minutes * rng.choice([0, 0.001, 0.001, 0.02, 0.9]))
            counters = {"good": minutes - critical, "critical": critical}
            rows.append(make_reading(str(account), driver=str(driver), **counters))
    return make_df(spark, schemas.TELEMETRY_SCHEMA, rows)


def test_account_and_driver_effects_satisfy_fixed_point_equations(telemetry):
    cells = [
        c
        for c in collect_sorted_rows(sum_minutes_by_key(telemetry, "account_id"))
        if c[2] > 0 and c[3] >= 0
    ]
    base_rate = sum(cell[3] for cell in cells) / sum(cell[2] for cell in cells)
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            effects.estimate_account_driver_effects(telemetry)
        )
    }

    totals = defaultdict(lambda: np.zeros(3))
    for account, driver, minutes, critical in cells:
        for effect_key, other_key in permutations(
            [("account", account), ("driver", driver)]
        ):
            totals[effect_key] += (
                minutes,
                critical,
                base_rate * minutes * estimates[other_key][2],
            )
    assert estimates.keys() == totals.keys()
    for key, (minutes, critical, exposure) in totals.items():
        factor = (critical + 10) / (exposure + 10)
        assert estimates[key] == (minutes, critical, pytest.approx(factor, 0.005))


def test_strengths_satisfy_bradley_terry_equations(telemetry):
    entries = collect_sorted_rows(
        sum_minutes_by_adapter(telemetry, "account_id").filter("total_minutes >= 1000")
    )
    ratings = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(head_to_head.compare_drivers_pairwise(telemetry))
    }

    totals = defaultdict(lambda: np.zeros(3))
    for _, group in groupby(entries, lambda entry: entry[:2]):
        for left, right in permutations(group, 2):
            left_strength = ratings[left[1:3]][2]
            right_strength = ratings[right[1:3]][2]
            outcome = (1 + np.sign(right[4] * left[3] - left[4] * right[3])) / 2
            totals[left[1:3]] += (
                1,
                outcome,
                left_strength / (left_strength + right_strength),
            )
    assert totals and ratings.keys() == totals.keys()
    for key, (matches, wins, expected_wins) in totals.items():
        strength = ratings[key][2]
        assert ratings[key][:2] == (matches, wins)
        assert wins + 1 == pytest.approx(
            2 * strength / (strength + 1) + expected_wins, 1e-6
        )


def test_strengths_stay_finite_for_undefeated_version():
    match_counts = head_to_head.MatchCounts(
        ["1", "2"], *map(np.array, ([1e7, 0], [0], [1], [1e7]))
    )
    winner, loser = head_to_head.fit_bradley_terry(match_counts)
    assert winner * loser == pytest.approx(1)
    assert 2 * loser / (loser + 1) + 1e7 * loser / (loser + winner) == pytest.approx(1)


def test_bradley_terry_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(head_to_head, "MAX_STEPS", 2)
    match_counts = head_to_head.MatchCounts(
        ["1", "2"], *map(np.array, ([1e7, 0], [0], [1], [1e7]))
    )
    with pytest.raises(RuntimeError, match="settle"):
        head_to_head.fit_bradley_terry(match_counts)


def test_merging_match_counts_early_does_not_change_ratings(telemetry, monkeypatch):
    expected = head_to_head.compare_drivers_pairwise(telemetry).toArrow()
    monkeypatch.setattr(head_to_head, "PAIRS_PER_FOLD", 3)
    assert_same_table(head_to_head.compare_drivers_pairwise(telemetry), expected)


def area_under_curve(scores, labels):
    differences = np.subtract.outer(scores[labels], scores[~labels])
    return (1 + np.sign(differences).mean()) / 2


def test_prediction_auc_beats_recent_share_baseline(spark, data_dir, out):
    holdout_filter = "FILTER (day BETWEEN '2024-07-04' AND '2024-07-13')"
    holdout_score = score(
        f"(sum(critical_sum) {holdout_filter})", f"sum(total_minutes) {holdout_filter}"
    )
    recent_filter = "FILTER (day BETWEEN '2024-06-24' AND '2024-07-03')"
    expected = collect_sorted_rows(
        run_sql(
            data_dir,
            f"""WITH {FEED_CTE}
            SELECT account_id, provider, driver,
                   CASE WHEN sum(total_minutes) {holdout_filter} > 0 THEN {holdout_score} < 99 END,
                   sum(critical_sum) {recent_filter} / sum(total_minutes) {recent_filter}
            FROM feed GROUP BY ALL HAVING sum(total_minutes) {recent_filter} > 0""",
        )
    )
    predictions_df = learning.poor_driver_prediction(spark, data_dir, out)
    rows = collect_sorted_rows(
        predictions_df, "account_id", "provider", "driver", "actual_poor", "probability"
    )
    assert [row[:4] for row in rows] == [row[:4] for row in expected]

    paired = [(*row[3:], expected_row[4]) for row, expected_row in zip(rows, expected)]
    labeled = np.array([row for row in paired if row[0] is not None])
    labels = labeled[:, 0] == 1
    probability = labeled[:, 1]
    recent_share = labeled[:, 2]
    assert area_under_curve(probability, labels) > area_under_curve(
        recent_share, labels
    )
    assert np.mean((probability - labels) ** 2) < labels.var()

    metrics = read_json_document(f"{out}/prediction_quality")
    assert metrics["auc"] == pytest.approx(
        area_under_curve(probability, labels), abs=0.002
    )
    assert metrics["baseline_auc"] == pytest.approx(
        area_under_curve(recent_share, labels), abs=0.002
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, out):
    expected = run_sql(
        data_dir,
        f"""WITH {FEED_CTE},
        days AS (
            SELECT DISTINCT account_id, DATE '2024-07-08' + unnest(range(7))::INT AS forecast_date
            FROM whole_feed WHERE day < '2024-07-08')
        SELECT account_id, forecast_date,
               coalesce(sum(critical_sum) FILTER (day = forecast_date - 7), 0)::BIGINT
                   AS baseline_minutes,
               coalesce(sum(critical_sum) FILTER (day = forecast_date), 0)::BIGINT AS actual_minutes
        FROM days JOIN whole_feed USING (account_id) GROUP BY ALL""",
    )
    forecast_df = learning.critical_minutes_forecast(spark, data_dir, out)
    assert_same_table(forecast_df.drop("forecast_minutes"), expected)

    predicted, baseline, actual = np.array(
        [row[2:] for row in collect_sorted_rows(forecast_df)]
    ).T
    error_ratio = np.abs(predicted - actual).sum() / np.abs(baseline - actual).sum()
    assert predicted.min() >= 0 and error_ratio < 0.95
    assert read_json_document(f"{out}/forecast_quality")[
        "error_ratio"
    ] == pytest.approx(error_ratio)


def test_untried_scores_beat_fleet_share_baseline(spark, large_dir, out):
    share_sql = "sum(critical_sum)::DOUBLE / sum(total_minutes)::DOUBLE"
    expected = run_sql(
        large_dir,
        f"""WITH {FEED_CTE},
        past AS (SELECT * FROM feed WHERE total_minutes > 0 AND day < '2024-06-24'),
        fleet AS (SELECT adapter, driver, {share_sql} AS fleet_share FROM past GROUP BY ALL),
        later AS (
            SELECT account_id, adapter, driver, {share_sql} AS actual_share
            FROM feed WHERE total_minutes > 0 AND day >= '2024-06-24' GROUP BY ALL)
        SELECT * FROM (SELECT DISTINCT account_id, adapter FROM past) JOIN fleet USING (adapter)
        ANTI JOIN past USING (account_id, adapter, driver)
        LEFT JOIN later USING (account_id, adapter, driver)""",
    )
    scores_df = learning.untried_driver_scores(spark, large_dir, out)
    assert_same_table(scores_df.drop("predicted_share"), expected)
    assert scores_df.filter(~col("predicted_share").between(0, 1)).isEmpty()

    baseline, predicted, actual = np.array(
        [row[3:] for row in collect_sorted_rows(scores_df.dropna())]
    ).T
    mae = np.abs(predicted - actual).mean()
    assert len(actual) >= 500 and mae < np.abs(baseline - actual).mean()
    assert read_json_document(f"{out}/untried_quality")[
        "absolute_error"
    ] == pytest.approx(mae)


@pytest.mark.parametrize(
    "model, cutoff, outcome",
    [
        (poor_risk.predict_poor_drivers, learning.PREDICTION_CUTOFF, "actual_poor"),
        (forecast.forecast_critical_minutes, learning.FORECAST_START, "actual_minutes"),
        (untried.untried_driver_scores, learning.UNTRIED_CUTOFF, "actual_share"),
    ],
)
def test_rows_at_or_after_cutoff_do_not_leak_into_predictions(
    spark, tiny_dir, model, cutoff, outcome
):
    full_df = read_table(spark, tiny_dir, "telemetry")
    train_df = full_df.filter(col("observed_at") < to_utc_datetime(cutoff))
    assert_same_table(
        model(full_df, cutoff).drop(outcome), model(train_df, cutoff).drop(outcome)
    )


def test_segments_are_compact_and_assign_accounts_to_nearest_centroid(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""WITH {FEED_CTE}
        SELECT account_id, ln(sum(total_minutes)) AS log_minutes,
               ln(count(DISTINCT (provider, driver))) AS log_drivers,
               sum(critical_sum) / sum(total_minutes) AS critical_share,
               sum(warning_sum) / sum(total_minutes) AS warning_share
        FROM feed GROUP BY account_id HAVING sum(total_minutes) > 0""",
    )
    segments_df = learning.account_segments(spark, data_dir)
    assert_same_table(segments_df.drop("segment"), expected)

    values = np.array([row[1:] for row in collect_sorted_rows(segments_df)])
    features = values[:, :4]
    labels = values[:, 4].astype(int)
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [standardized[labels == label].mean(axis=0) for label in range(6)]
    )
    squared_distances = ((standardized[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((standardized - centroids[labels]) ** 2).sum() <= 0.55 * (
        standardized**2
    ).sum()


@pytest.fixture
def planted(spark):
    """Return six weeks of synthetic telemetry with known account and driver effects.

    Every fourth account and driver version 2 each multiply the critical rate by five.
    Weekends have half the minutes, and accounts 0 and 1 never run version 2.
    """
    rows = list(EDGE_CASE_READINGS)
    for account, version, offset in product(range(12), (1, 2), range(42)):
        day = date(2024, 6, 3) + timedelta(offset)
        minutes = 1_000 if day.weekday() >= 5 else 2_000
        critical = (
            minutes
            // 1_000
            * (5 if account % 4 == 0 else 1)
            * (5 if version == 2 else 1)
        )
        if version == 1 or account > 1:
            counters = minutes - critical, critical
            rows.append(
                make_reading(f"{account:02}", str(day), *counters, driver=str(version))
            )
    return make_df(spark, schemas.TELEMETRY_SCHEMA, rows)


def test_prediction_identifies_known_poor_drivers(planted):
    predictions_df = poor_risk.predict_poor_drivers(planted, learning.PREDICTION_CUTOFF)
    high_risk_df = predictions_df.filter(col("probability") > 0.5)
    expected = [("04", "2", True), ("08", "2", True)]
    assert (
        collect_sorted_rows(high_risk_df, "account_id", "driver", "actual_poor")
        == expected
    )


def test_forecast_recovers_weekly_seasonality_despite_outlier(spark, planted):
    outlier_df = make_df(
        spark,
        schemas.TELEMETRY_SCHEMA,
        [make_reading("05", "2024-07-02", critical=5_000)],
    )
    forecast_df = forecast.forecast_critical_minutes(
        planted.union(outlier_df), learning.FORECAST_START
    )
    predicted, actual = np.array(
        collect_sorted_rows(forecast_df, "forecast_minutes", "actual_minutes")
    ).T
    assert len(actual) == 12 * 7 and predicted == pytest.approx(actual, rel=0.02)


def test_forecast_uses_earliest_weeks_of_history(spark):
    start = learning.FORECAST_START
    rows = [
        make_reading(when=str(start - timedelta(n)), critical=n) for n in range(1, 71)
    ]
    forecast_df = forecast.forecast_critical_minutes(
        make_df(spark, schemas.TELEMETRY_SCHEMA, rows), start
    )
    assert forecast_df.agg(avg("forecast_minutes")).first()[0] == pytest.approx(
        35.5, rel=0.02
    )


def test_untried_scores_reflect_known_account_effects(planted):
    scores_df = untried.untried_driver_scores(planted, learning.UNTRIED_CUTOFF)
    assert collect_sorted_rows(
        scores_df, "account_id", "driver", "predicted_share"
    ) == [
        ("00", "2", pytest.approx(0.025, rel=0.25)),
        ("01", "2", pytest.approx(0.005, rel=0.25)),
    ]


def test_clustering_recovers_known_account_groups(planted):
    regular_accounts_df = planted.filter(length("account_id") == 2)
    segment_by_account = dict(
        collect_sorted_rows(
            segments.cluster_accounts(regular_accounts_df, segments=4),
            "account_id",
            "segment",
        )
    )
    groups = {
        (segment_by_account[f"{account:02}"], account % 4 == 0, account > 1)
        for account in range(12)
    }
    assert len(groups) == len(set(segment_by_account.values())) == 4


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_READINGS, [make_reading()], [make_reading("a"), make_reading("b")]],
)
def test_model_outputs_stay_in_range_on_minimal_input(spark, rows):
    minimal_df = make_df(spark, schemas.TELEMETRY_SCHEMA, rows)
    cutoff = learning.AS_OF
    for (probability,) in collect_sorted_rows(
        poor_risk.predict_poor_drivers(minimal_df, cutoff), "probability"
    ):
        assert 0 < probability < 1
    forecast_df = forecast.forecast_critical_minutes(minimal_df, cutoff.date())
    for (minutes,) in collect_sorted_rows(forecast_df, "forecast_minutes"):
        assert math.isfinite(minutes) and minutes >= 0
    for (share,) in collect_sorted_rows(
        untried.untried_driver_scores(minimal_df, cutoff), "predicted_share"
    ):
        assert 0 <= share <= 1
    for (segment,) in collect_sorted_rows(
        segments.cluster_accounts(minimal_df), "segment"
    ):
        assert segment in range(6)
