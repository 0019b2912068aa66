"""Resample a corpus to meet token targets using entropy balancing.

Among all sampling rates that meet the targets, entropy balancing picks those that stay closest to
the original token distribution. They have the form ``base rate * exp(sum of multipliers)``, capped
at the maximum number of copies, with one multiplier for each target that a document counts
towards. The multipliers minimise a convex dual objective. Each Newton iteration runs one Spark
aggregation, which returns a row per cell: a combination of values of the target columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from airgauge.llm.frames import unique_column_name, materialize

Shares = Mapping[str | None, float]

# Upper bound on the number of rows collected to the driver or broadcast.
MAX_CELLS = 200_000

MAX_PASSES = 100
TOLERANCE = 1e-9
MAX_STEP = 4.0
RIDGE = 1e-7

# Sampling keys are first aggregated into this many bins, so only one bin per cell needs sorting.
DRAW_BINS = 4096


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def sum_sizes_by(docs: DataFrame, column: str) -> dict[str | None, int]:
    """Return the total ``size`` for each value of ``column``."""
    return {
        value: size or 0
        for value, size in _collect_bounded(docs.groupBy(column).sum("size"))
    }


def compute_capped_targets(
    sizes: Shares, weights: Shares, max_copies: int
) -> dict[str | None, float]:
    """Allocate the total size across values in proportion to their positive weights.

    Each target is capped at ``max_copies`` times the value's size. Any excess is redistributed
    among the other values by weight.
    """
    remaining_size = Fraction(sum(sizes.values()))
    remaining_weight = sum(Fraction(weights[v]) for v in sizes)
    targets = {}
    for value in sorted(
        sizes, key=lambda value: sizes[value] / Fraction(weights[value])
    ):
        weight = Fraction(weights[value])
        target = min(
            remaining_size * weight / remaining_weight, max_copies * sizes[value]
        )
        remaining_size = remaining_size - target
        remaining_weight = remaining_weight - weight
        targets[value] = float(target)
    return targets


@dataclass(frozen=True)
class SamplingPlan:
    """A solved corpus mix. Rows are evaluated independently, so applying it needs no shuffle."""

    columns: Sequence[str]
    base_rate: str | None
    max_copies: int
    cells: DataFrame

    def with_copies(
        self, docs: DataFrame, rate_col: str = "rate", copies_col: str = "copies"
    ) -> DataFrame:
        """Add the sampling rate and integer copy count, replacing columns with the same names."""
        key_col = unique_column_name(docs, "cell")
        plan_col = unique_column_name(docs, "plan")
        plans = self.cells.select(
            col("cell").alias(key_col), struct("tilt", "cut").alias(plan_col)
        )
        rate = _rate(
            _base_rate(self.base_rate), col(f"{plan_col}.tilt"), self.max_copies
        )
        round_up = coalesce(
            _pareto_sampling_key(rate) <= col(f"{plan_col}.cut"), lit(False)
        )
        return (
            docs.withColumn(key_col, _cell_key(self.columns))
            .join(broadcast(plans), key_col)
            .withColumns(
                {
                    rate_col: rate,
                    copies_col: (floor(rate) + round_up.cast("int")).cast("int"),
                }
            )
            .drop(key_col, plan_col)
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated according to its copy count."""
        rate_col = unique_column_name(docs, "rate")
        copies_col = unique_column_name(docs, "copies")
        repeats = explode(array_repeat(lit(0), col(copies_col)))
        return (
            self.with_copies(docs, rate_col, copies_col)
            .withColumn(copies_col, repeats)
            .drop(rate_col, copies_col)
        )


def solve_sampling_plan(
    docs: DataFrame,
    targets: Mapping[str, Shares],
    max_copies: int = 3,
    base_rate: str | None = None,
) -> SamplingPlan:
    """Solve for a plan that meets the target total ``size`` of each column value in ``targets``.

    ``docs`` needs ``doc_id``, ``size`` and the target columns. ``base_rate`` may name a column of
    prior weights, such as a quality score. Rounding is deterministic and leaves each cell within
    half a document of its expected size. Raises ``ValueError`` if the targets are infeasible.

    Null is treated as a regular value, and values without a target are not reweighted. A null size
    defaults to 0 and a null base rate to 1. Rows that share an ID, including null, are rounded the
    same way. Other columns are ignored, and empty input returns an empty plan.
    """
    keyed_docs = docs.select(
        "doc_id",
        _cell_key(list(targets)).alias("cell"),
        coalesce("size", lit(0)).alias("size"),
        _base_rate(base_rate).alias("base"),
    )
    size_totals = materialize(
        keyed_docs.groupBy("cell", "base").agg(F.sum("size").alias("size"))
    )
    tilts = _DualObjective(size_totals, targets, max_copies).solve()
    doc_rates = keyed_docs.join(broadcast(tilts), "cell").withColumn(
        "rate", _rate(col("base"), col("tilt"), max_copies)
    )
    cells = materialize(
        tilts.join(_compute_rounding_cutoffs(doc_rates), "cell", "left")
    )
    return SamplingPlan(list(targets), base_rate, max_copies, cells)


class _DualObjective:
    """The dual objective: the sum of document potentials minus ``multipliers @ targets``."""

    def __init__(
        self, size_totals: DataFrame, targets: Mapping[str, Shares], max_copies: int
    ) -> None:
        self.sums = size_totals
        self.max_copies = max_copies
        self.cells = [
            row.cell for row in _collect_bounded(size_totals.select("cell").distinct())
        ]
        target_by_key = {
            (col_idx, value): target
            for col_idx, column_targets in enumerate(targets.values())
            for value, target in column_targets.items()
        }
        target_indices = {
            key: idx
            for idx, key in enumerate(k for k in target_by_key if target_by_key[k] > 0)
        }
        self.targets = np.array([target_by_key[key] for key in target_indices], float)
        self.barred = [
            any(target_by_key.get(key) == 0 for key in enumerate(cell))
            for cell in self.cells
        ]
        memberships = [
            (cell_idx, target_indices[key])
            for cell_idx, cell in enumerate(self.cells)
            for key in enumerate(cell)
            if key in target_indices
        ]
        self.cell_of, self.target_of = np.array(memberships, int).reshape(-1, 2).T

    def solve(self) -> DataFrame:
        """Find each cell's optimal ``tilt`` using Newton's method with backtracking line search."""
        best = step = np.zeros(len(self.targets))
        best_value = np.inf
        value_tolerance = 1e-12 * self.targets.sum()
        for _ in range(MAX_PASSES):
            # Rates grow exponentially, so damp positive steps to avoid overshooting.
            trial = best + np.minimum(step, np.log1p(np.abs(step)))
            value, gradient, curvature = self._evaluate(trial)
            if np.all(np.abs(gradient) <= TOLERANCE * self.targets):
                return self._tilts(trial).drop("number")
            if value <= best_value + value_tolerance:
                best = trial
                best_value = value
                step = self._newton_step(gradient, curvature)
            else:
                step = step / 2
        raise ValueError(
            f"No rates of at most {self.max_copies} copies meet these targets."
        )

    def _per_cell(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.cell_of, values[self.target_of], len(self.cells))

    def _per_target(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.target_of, values[self.cell_of], len(self.targets))

    def _tilts(self, multipliers: np.ndarray) -> DataFrame:
        table = {
            "number": np.arange(len(self.cells)),
            "cell": pa.array(self.cells, pa.list_(pa.string())),
            "tilt": np.where(self.barred, 0.0, np.exp(self._per_cell(multipliers))),
        }
        return self.sums.sparkSession.createDataFrame(pa.table(table))

    def _evaluate(
        self, multipliers: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        size = col("size")
        raw_rate = col("base") * col("tilt")
        within_cap = raw_rate <= self.max_copies
        capped_potential = self.max_copies * (1 + log(raw_rate / self.max_copies))
        cell_totals = (
            self.sums.join(broadcast(self._tilts(multipliers)), "cell")
            .groupBy("number")
            .agg(
                F.sum(size * when(within_cap, raw_rate).otherwise(capped_potential)),
                F.sum(size * when(within_cap, raw_rate).otherwise(self.max_copies)),
                F.sum(size * when(within_cap, raw_rate).otherwise(0)),
            )
        )
        _, potential, expected_size, curvature = (
            np.array(sorted(cell_totals.collect())).reshape(-1, 4).T
        )
        value = potential.sum() - multipliers @ self.targets
        return value, self._per_target(expected_size) - self.targets, curvature

    def _newton_step(self, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Solve the Newton system by conjugate gradients, as the Hessian is sparse."""
        ridge = RIDGE * self.targets
        diagonal = self._per_target(curvature) + ridge
        step = np.zeros(len(gradient))
        residual = -gradient
        direction = residual / diagonal
        error = initial_error = residual @ direction
        for _ in range(2 * len(gradient)):
            hessian_product = (
                self._per_target(curvature * self._per_cell(direction))
                + ridge * direction
            )
            step_size = error / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            error, previous_error = residual @ (residual / diagonal), error
            if error <= TOLERANCE * initial_error:
                break
            direction = residual / diagonal + error / previous_error * direction
        return step * min(1.0, MAX_STEP / np.abs(step).max())


def _compute_rounding_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Return each cell's sampling key cutoff, at or below which rates are rounded up."""
    sampling_keys = doc_rates.select(
        "cell",
        "size",
        (col("rate") % 1 * col("size")).alias("due"),
        _pareto_sampling_key(col("rate")),
    ).withColumn("bin", floor(col("draw") * DRAW_BINS))
    cell_window = Window.partitionBy("cell")
    preceding_size = F.sum("size").over(cell_window.orderBy("bin")) - col("size")
    cutoff_bins = (
        sampling_keys.dropna(subset="draw")
        .groupBy("cell", "bin")
        .agg(
            F.sum("size").alias("size"),
            F.sum(col("due").cast("decimal(28, 6)")).alias("due"),
        )
        .withColumn("left", F.sum("due").over(cell_window) - preceding_size)
        .filter(col("left") >= 0)
        .groupBy("cell")
        .agg(F.max("bin").alias("bin"), F.min("left").alias("left"))
    )
    cumulative_midpoint = (
        F.sum("size").over(cell_window.orderBy("draw")) - col("size") / 2
    )
    return (
        sampling_keys.join(broadcast(cutoff_bins), ["cell", "bin"])
        .groupBy("cell", "bin", "left", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken", when(cumulative_midpoint <= col("left"), col("draw")))
        .groupBy("cell")
        .agg(coalesce(F.max("taken"), F.min("bin") / DRAW_BINS).alias("cut"))
    )


def _pareto_sampling_key(rate: Column) -> Column:
    """Return the Pareto order sampling key for an extra copy, or null for an integer rate."""
    uniform = (shiftrightunsigned(xxhash64(lit("mix"), "doc_id"), 12) + 0.5) / 2.0**52
    fraction = rate % 1
    numerator = uniform * (1 - fraction)
    return when(fraction > 0, numerator / (numerator + fraction * (1 - uniform))).alias(
        "draw"
    )


def _rate(base: Column, tilt: Column, max_copies: int) -> Column:
    return least(base * tilt, lit(float(max_copies)))


def _base_rate(column: str | None) -> Column:
    raw_rate = col(column).cast("double") if column else lit(None)
    return greatest(coalesce(raw_rate, lit(1.0)), lit(0.0))


def _cell_key(columns: Sequence[str]) -> Column:
    return array(*[col(column).cast("string") for column in columns])


def _collect_bounded(df: DataFrame) -> list:
    rows = df.limit(MAX_CELLS + 1).collect()
    if len(rows) > MAX_CELLS:
        raise ValueError(
            f"A mix can tell {MAX_CELLS} cells apart; group the values more coarsely."
        )
    return rows
