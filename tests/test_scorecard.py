"""Tests for scorecard filters, thresholds and summary metrics."""

import pytest

from airgauge import schemas
from airgauge.operators.scorecard import driver_scorecard
from tests.support import make_df, collect_sorted_rows


def day(
    adapter_driver,
    good_sum=10_000,
    total_sum=10_000,
    adapter="W6",
    driver="1.0",
    critical_sum=1,
):
    return {
        "adapter_driver": adapter_driver,
        "adapter": adapter,
        "driver": driver,
        "good_sum": good_sum,
        "critical_sum": critical_sum,
        "total_sum": total_sum,
    }


def history(spark, *days):
    return make_df(spark, schemas.HISTORY_SCHEMA, days)


@pytest.mark.parametrize("as_table", [False, True])
def test_denylist_requires_exact_key_or_version_match(spark, as_table):
    entries = ["module", "module", "W  6 - 1.0"]
    denylist = (
        make_df(spark, schemas.DENYLIST_SCHEMA, zip(entries)) if as_table else entries
    )
    history_df = history(
        spark,
        day("barred by version", driver="module"),
        day("W  6 - 1.0"),
        day("W 6 - 1.0"),
        day("near miss", driver="module2"),
        day("other case", driver="MODULE", adapter="module"),
    )
    allowed_keys = collect_sorted_rows(
        driver_scorecard(history_df, denylist), "adapter_driver"
    )
    assert allowed_keys == [("W 6 - 1.0",), ("near miss",), ("other case",)]


def test_thresholds_apply_after_aggregation_and_rounding(spark):
    history_df = history(
        spark,
        day("too few", 9_999, 9_999),
        day("just enough", 4_000, 5_000),
        day("just enough", 5_000, 5_000),
        day("rounds to zero", 4),
        day("rounds up", 6),
        day("no counters", None, None),
        day("wrong total", 200_000),
    )
    scorecard_df = driver_scorecard(history_df)
    assert collect_sorted_rows(
        scorecard_df, "row_no", "adapter_driver", "good_pct", "warning_sum"
    ) == [
        (1, "rounds up", 0.1, 0),
        (2, "just enough", 90.0, 0),
        (3, "wrong total", 2000.0, 0),
    ]
