"""Build the driver scorecard: each driver's all-time good score, sorted worst first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from airgauge.functions.columns import sums
from airgauge.functions.scores import format_pct, good_pct, parse_pct
from airgauge.operators.scaling import with_row_number
from airgauge.schemas import COUNTERS
from airgauge.settings import DENYLIST, MIN_SAMPLES

Denylist = DataFrame | Sequence[str]


def sum_by_labels(history: DataFrame) -> DataFrame:
    """Sum the counters across all dates, grouped by key, adapter and version.

    Only this step processes every history row. Stored totals are summed, not recomputed.
    """
    return history.groupBy("adapter_driver", "adapter", "driver").agg(*sums(*COUNTERS))


def drop_missing_keys(history: DataFrame) -> DataFrame:
    """Drop rows with a null key or version. A null adapter name is allowed."""
    return history.filter(col("adapter_driver").isNotNull() & col("driver").isNotNull())


def drop_numeric_keys(history: DataFrame) -> DataFrame:
    """Drop rows whose key starts with a digit, which happens when the provider has no hyphen."""
    return history.filter(~col("adapter_driver").rlike(r"\A\p{Nd}"))


def filter_denylist(history: DataFrame, denylist: Denylist = DENYLIST) -> DataFrame:
    """Drop rows whose key or version exactly matches a denylist entry.

    ``denylist`` is a sequence of strings or a DataFrame with an ``entry`` column.
    """
    for col_name in ("adapter_driver", "driver"):
        if isinstance(denylist, DataFrame):
            history = history.join(denylist, col(col_name) == col("entry"), "left_anti")
        else:
            history = history.filter(
                col(col_name).isNull() | ~col(col_name).isin(list(denylist))
            )
    return history


def eligible_rows(history: DataFrame, denylist: Denylist = DENYLIST) -> DataFrame:
    """Return rows that pass the scorecard's missing-key, numeric-key and denylist filters."""
    return filter_denylist(drop_numeric_keys(drop_missing_keys(history)), denylist)


def rollup_history(label_sums: DataFrame) -> DataFrame:
    """Replace the counters with per-key totals, keeping each of a key's adapter/version rows."""
    key_window = Window.partitionBy("adapter_driver")
    return label_sums.withColumns(
        {name: F.sum(name).over(key_window) for name in COUNTERS}
    )


def with_good_pct(totals: DataFrame) -> DataFrame:
    """Add ``good_pct``, rounded to match its formatted label."""
    return totals.withColumn(
        "good_pct", parse_pct(format_pct(good_pct("good_sum", "total_sum")))
    )


def filter_min_samples(totals: DataFrame, minimum: int = MIN_SAMPLES) -> DataFrame:
    """Keep drivers with at least ``minimum`` minutes, as smaller samples give unreliable scores."""
    return totals.filter(col("total_sum") >= minimum)


def drop_zero_scores(scored: DataFrame) -> DataFrame:
    """Drop drivers with a rounded score of 0, which indicates they cannot be measured."""
    return scored.filter(col("good_pct") != 0)


def sort_scorecard(scored: DataFrame) -> DataFrame:
    """Number rows by ascending score, breaking ties by key, adapter (nulls last) and version."""
    order_by = ["good_pct", "adapter_driver", asc_nulls_last("adapter"), "driver"]
    return with_row_number(scored, order_by)


def score_drivers(
    history: DataFrame, denylist: Denylist = DENYLIST, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute unsorted scorecard rows, for callers that aggregate or enrich them before sorting."""
    return (
        history.transform(sum_by_labels)
        .transform(eligible_rows, denylist)
        .transform(rollup_history)
        .transform(filter_min_samples, min_samples)
        .transform(with_good_pct)
        .transform(drop_zero_scores)
    )


def driver_scorecard(
    history: DataFrame, denylist: Denylist = DENYLIST, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Aggregate daily snapshots into the sorted, numbered scorecard."""
    return sort_scorecard(score_drivers(history, denylist, min_samples))
