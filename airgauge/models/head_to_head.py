"""Bradley-Terry ratings of an adapter's driver versions, from pairwise comparisons within accounts.

Comparing within an account controls for its network. A *lineup* is the set of versions that an
account ran on an adapter, and each pair in it counts as one match. Individual matches are never
materialized: wins are derived from ranks, and pair counts are stored as one sparse matrix per
adapter. Its size depends on the number of released versions, not of accounts or readings.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    rank,
    sort_array,
    struct,
)

from airgauge.operators.readings import sum_minutes_by_adapter

# Pickle this module's functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_MINUTES = 1_000
TOLERANCE = 1e-7
MAX_STEPS = 500

# Partial match counts are merged whenever this many pairs have been buffered.
PAIRS_PER_FOLD = 1_000_000

_TALLIES = """
    adapter string, drivers array<string>, wins array<double>,
    first array<bigint>, second array<bigint>, meetings array<double>
"""
_RATINGS = "adapter string, driver string, matches bigint, wins double, strength double"


class MatchCounts(NamedTuple):
    """Wins per version, and the match count between versions ``first[i]`` and ``second[i]``."""

    drivers: Sequence[str]
    wins: np.ndarray
    first: np.ndarray
    second: np.ndarray
    meetings: np.ndarray

    def per_version(
        self, first_values: np.ndarray, second_values: np.ndarray
    ) -> np.ndarray:
        """Sum per-pair values by version, given one value for each side of every pair."""
        size = len(self.drivers)
        return np.bincount(self.first, first_values, size) + np.bincount(
            self.second, second_values, size
        )


def compare_drivers_pairwise(
    telemetry: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Compute each version's match count, wins and Bradley-Terry strength.

    The version with the lower critical share wins a match, and a tie counts as half a win.

    Identical lineups are aggregated, and that shuffle spreads a popular adapter across all
    partitions. Each pre-aggregates its rows, so the solver gets at most one matrix per partition.
    """
    critical_share = col("critical_minutes") / col("total_minutes")
    rank_window = Window.partitionBy("account_id", "adapter").orderBy(
        critical_share.desc()
    )
    strict_wins = rank().over(rank_window) - 1
    wins_or_ties = count("*").over(rank_window) - 1
    return (
        sum_minutes_by_adapter(telemetry, "account_id")
        .filter(col("total_minutes") >= max(min_minutes, 1))
        .withColumn("wins", (strict_wins + wins_or_ties) / 2)
        .groupBy("account_id", "adapter")
        .agg(sort_array(collect_list(struct("driver", "wins"))).alias("lineup"))
        .filter(array_size("lineup") > 1)
        .groupBy("adapter", col("lineup.driver").alias("drivers"), "lineup.wins")
        .agg(count("*").alias("accounts"))
        .sortWithinPartitions("adapter")
        .mapInArrow(_count_matches_by_adapter, _TALLIES)
        .repartition("adapter")
        .sortWithinPartitions("adapter")
        .mapInArrow(_fit_strengths_by_adapter, _RATINGS)
    )


def fit_bradley_terry(counts: MatchCounts) -> np.ndarray:
    """Fit the strengths at which each version's expected wins equal its observed wins.

    As a prior, each version gets one win and one loss against a reference of strength 1, which
    makes the solution unique and finite. Newton steps are damped so each increases the likelihood.
    """
    # Use wins minus losses so the prior is not lost to rounding error when counts are large.
    margin = 2 * counts.wins - counts.per_version(counts.meetings, counts.meetings)
    log_strength = np.zeros(len(counts.drivers))
    for _ in range(MAX_STEPS):
        pair_margin = np.tanh(
            (log_strength[counts.first] - log_strength[counts.second]) / 2
        )
        reference_margin = np.tanh(log_strength / 2)
        expected_margin = counts.per_version(
            counts.meetings * pair_margin, -counts.meetings * pair_margin
        )
        step = _newton_step(
            counts,
            surplus=margin - expected_margin - 2 * reference_margin,
            coupling=counts.meetings * (1 - pair_margin**2) / 2,
            anchor=1 - reference_margin**2,
        )
        step_norm = np.abs(step).max()
        if step_norm < TOLERANCE:
            return np.exp(log_strength)
        log_strength += step * np.log1p(2 * step_norm) / (2 * step_norm)
    raise RuntimeError(f"The strengths did not settle within {MAX_STEPS} steps.")


def _newton_step(
    counts: MatchCounts, surplus: np.ndarray, coupling: np.ndarray, anchor: np.ndarray
) -> np.ndarray:
    """Solve ``H @ step = surplus`` by conjugate gradients, without forming the Hessian ``H``."""
    diagonal = anchor + counts.per_version(coupling, coupling)
    step = np.zeros_like(surplus)
    residual = surplus
    direction = surplus / diagonal
    error = initial_error = residual @ direction
    while error > initial_error * TOLERANCE**2:
        pair_terms = coupling * (direction[counts.first] - direction[counts.second])
        hessian_product = anchor * direction + counts.per_version(
            pair_terms, -pair_terms
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return step


def _merge_match_counts(partials: Sequence[MatchCounts]) -> MatchCounts:
    """Merge partial match counts over the union of their versions."""
    drivers = sorted({driver for partial in partials for driver in partial.drivers})
    size = len(drivers)
    driver_to_index = {driver: i for i, driver in enumerate(drivers)}
    wins, pair_keys = np.zeros(size), []
    for partial in partials:
        indices = np.array([driver_to_index[driver] for driver in partial.drivers])
        wins[indices] += partial.wins
        pair_keys.append(indices[partial.first] * size + indices[partial.second])
    unique_keys, inverse = np.unique(np.concatenate(pair_keys), return_inverse=True)
    pair_counts = np.bincount(
        inverse, np.concatenate([partial.meetings for partial in partials])
    )
    return MatchCounts(drivers, wins, *np.divmod(unique_keys, size), pair_counts)


def _count_lineup_matches(lineup: dict) -> MatchCounts:
    second, first = np.tri(len(lineup["drivers"]), k=-1, dtype=bool).nonzero()
    num_accounts = lineup["accounts"]
    wins = np.multiply(lineup["wins"], num_accounts)
    return MatchCounts(
        lineup["drivers"], wins, first, second, np.full(len(first), num_accounts)
    )


def _reduce_match_counts(partials: Iterable[MatchCounts]) -> MatchCounts:
    """Merge counts incrementally, so memory scales with the number of versions, not lineups."""
    buffer, buffered_pairs = [], 0
    for partial in partials:
        buffer.append(partial)
        buffered_pairs += len(partial.first)
        if buffered_pairs >= PAIRS_PER_FOLD:
            buffer = [_merge_match_counts(buffer)]
            buffered_pairs = 0
    return _merge_match_counts(buffer)


def _group_by_adapter(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[dict]]]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    return groupby(rows, itemgetter("adapter"))


def _count_matches_by_adapter(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for adapter, lineups in _group_by_adapter(batches):
        counts = _reduce_match_counts(map(_count_lineup_matches, lineups))
        yield pa.RecordBatch.from_pylist([{"adapter": adapter, **counts._asdict()}])


def _fit_strengths_by_adapter(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for adapter, rows in _group_by_adapter(batches):
        counts = _reduce_match_counts(
            MatchCounts(*(row[name] for name in MatchCounts._fields)) for row in rows
        )
        yield pa.record_batch(
            {
                "adapter": [adapter] * len(counts.drivers),
                "driver": counts.drivers,
                "matches": counts.per_version(counts.meetings, counts.meetings).astype(
                    "int64"
                ),
                "wins": counts.wins,
                "strength": fit_bradley_terry(counts),
            }
        )
