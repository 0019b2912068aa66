"""A linear support vector machine, trained by dual coordinate descent on working sets.

The weights ``w`` minimize ``|w|^2 / 2 + cost * sum(max(0, 1 - y * dot(w, x)))``. In the dual, each
example has a multiplier between 0 and ``cost``, and ``w`` is the sum of ``multiplier * y * x``.
Each step optimizes one multiplier and updates only the weights of that example's features.

Most multipliers converge to zero, so few examples need updating. In each round, all tasks compute
their examples' margins, which give the duality gap and each example's contribution to it. Descent
then runs on a bounded working set: the examples on the margin and those contributing most to the
gap (selective block minimization, Chang and Roth). Tasks keep no state between rounds, so losing
one is safe.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airgauge.llm.frames import ddl_to_arrow_schema, pieces

# Soft limit on feature values per working set. The example that reaches it is still included.
WORKING_VALUES = 1 << 21
PASSES_PER_ROUND = 50
MAX_ROUNDS = 100

# A working set has converged once every projected gradient is below this in magnitude.
_FLAT = 1e-3

# Tolerance for the rounding error left in a weight after all its multipliers return to zero.
_ROUNDING = 1e-14

_MEASURED = "number int, size int, margin double"
_STEP = "multipliers array<double>, features array<int>, weights array<double>"

SparseRow = tuple[np.ndarray, np.ndarray]
Vectorize = Callable[[bytes], SparseRow]


@dataclass(frozen=True)
class SvmFitResult:
    """Fitted weights, per-example multipliers, relative duality gap and number of rounds."""

    weights: np.ndarray
    multipliers: np.ndarray
    gap: float
    rounds: int


def fit_svm(
    examples: DataFrame,
    make_vectorizer: Callable[[], Vectorize],
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.01,
    working_set_budget: int = WORKING_VALUES,
) -> SvmFitResult:
    """Fit an SVM on materialized examples until the relative duality gap is within ``tolerance``.

    Each example has a unique ``number``, a ``label`` of 0 or 1 and a binary ``text``. Each task
    calls ``make_vectorizer`` to get a function that maps a text to distinct feature indices below
    ``num_features`` and their values, which must not all be zero. Vectors are larger than their
    texts, so they are never stored or shuffled.

    Only a few values per example and per feature are collected to the driver. Empty input gives
    all-zero weights.
    """
    passes = _TrainingPasses(examples, make_vectorizer)
    weights = np.zeros(num_features)
    example_ids, sizes, margins = passes.measure(weights)
    multipliers = np.zeros(len(example_ids))
    for num_rounds in range(MAX_ROUNDS):
        losses = cost * np.maximum(0, 1 - margins)
        gap_terms = losses + multipliers * (margins - 1)
        gap = gap_terms.sum() / (weights @ weights / 2 + losses.sum() or 1)
        if gap <= tolerance:
            return SvmFitResult(weights, multipliers, gap, num_rounds)

        on_margin = (0 < multipliers) & (multipliers < cost)
        working_set = _select_working_set(
            gap_terms, margins, on_margin, sizes, working_set_budget
        )
        update = passes.descend_on(
            example_ids[working_set], multipliers[working_set], weights, cost
        )
        multipliers[working_set], changed_indices, new_weights = update
        weights[changed_indices] = np.where(
            np.abs(new_weights) > _ROUNDING * cost, new_weights, 0
        )
        *_, margins = passes.measure(weights)
    raise RuntimeError(
        f"The duality gap was still {gap:.2g} after {MAX_ROUNDS} rounds."
    )


def run_coordinate_descent(
    rows: list[SparseRow], weights: np.ndarray, multipliers: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run coordinate descent on sparse ``y * x`` rows and return the new weights and multipliers.

    Uses shrinking: each pass skips examples that the previous pass found held at a bound by their
    gradient. All examples are rechecked before convergence is declared.
    """
    weights = weights.copy()
    multipliers = multipliers.tolist()
    squared_norms = [float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    active = range(len(rows))
    threshold = 0.1
    for _ in range(PASSES_PER_ROUND):
        next_active, max_gradient = [], 0.0
        for i in rng.permutation(active).tolist():
            (features, values), old_multiplier = rows[i], multipliers[i]
            row_weights = weights.take(features)
            gradient = float(row_weights @ values) - 1
            if (
                old_multiplier == 0
                and gradient > 0
                or old_multiplier == cost
                and gradient < 0
            ):
                continue
            multipliers[i] = min(
                max(old_multiplier - gradient / squared_norms[i], 0.0), cost
            )
            weights[features] = row_weights + values * (multipliers[i] - old_multiplier)
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(i)
        if max_gradient < _FLAT and len(active) == len(rows):
            break
        active, threshold = (
            (next_active, threshold)
            if max_gradient > threshold
            else (range(len(rows)), threshold / 4)
        )
    return weights, np.array(multipliers)


def _select_working_set(
    gap_terms: np.ndarray,
    margins: np.ndarray,
    on_margin: np.ndarray,
    sizes: np.ndarray,
    budget: int,
) -> np.ndarray:
    """Return sorted example indices. On-margin examples get priority for up to half the budget."""
    order = np.lexsort((np.abs(margins - 1), -gap_terms))
    has_priority = on_margin[order] & (
        np.cumsum((sizes * on_margin)[order]) <= budget // 2
    )
    order = np.append(order[has_priority], order[~has_priority])
    return np.sort(order[np.cumsum(sizes[order]) - sizes[order] < budget])


@dataclass(frozen=True)
class _TrainingPasses:
    """The two Spark jobs used in training: margin computation and working-set descent."""

    examples: DataFrame
    make_vectorizer: Callable[[], Vectorize]

    def measure(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return example ids, feature counts and margins ``y * dot(w, x)``, sorted by id."""
        make_vectorizer = self.make_vectorizer
        schema = ddl_to_arrow_schema(_MEASURED)
        unpack_weights = _pack_sparse_weights(weights)

        def compute_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vectorize = make_vectorizer()
            current_weights = unpack_weights()
            for batch in pieces(batches):
                rows = list(_iter_signed_rows(batch, vectorize))
                margins = [
                    current_weights.take(features) @ values for features, values in rows
                ]
                sizes = [len(features) for features, _ in rows]
                yield pa.record_batch([batch["number"], sizes, margins], schema=schema)

        margins_table = (
            self.examples.mapInArrow(compute_margins, _MEASURED)
            .toArrow()
            .sort_by("number")
        )
        return [column.to_numpy() for column in margins_table.columns]

    def descend_on(
        self,
        example_ids: np.ndarray,
        multipliers: np.ndarray,
        weights: np.ndarray,
        cost: float,
    ) -> list[np.ndarray]:
        """Optimize a working set and return its multipliers, changed features and their weights."""
        make_vectorizer = self.make_vectorizer
        schema = ddl_to_arrow_schema(_STEP)
        unpack_weights = _pack_sparse_weights(weights)

        def optimize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectorize = make_vectorizer()
            current_weights = unpack_weights()
            if rows := [
                row for batch in batches for row in _iter_signed_rows(batch, vectorize)
            ]:
                new_weights, new_multipliers = run_coordinate_descent(
                    rows, current_weights, multipliers, cost
                )
                changed_indices = np.flatnonzero(new_weights != current_weights).astype(
                    np.int32
                )
                yield pa.record_batch(
                    [
                        [new_multipliers],
                        [changed_indices],
                        [new_weights[changed_indices]],
                    ],
                    schema=schema,
                )

        ids_df = self.examples.sparkSession.createDataFrame(
            pa.table({"number": example_ids})
        )
        working_set_df = self.examples.join(ids_df, "number", "left_semi").repartition(
            1
        )
        update = (
            working_set_df.sortWithinPartitions("number")
            .mapInArrow(optimize, _STEP)
            .toArrow()
        )
        return [column[0].values.to_numpy() for column in update.columns]


def _pack_sparse_weights(weights: np.ndarray) -> Callable[[], np.ndarray]:
    """Return a closure that rebuilds the weights in a task. Only the few nonzeros are shipped."""
    size = len(weights)
    nonzero_indices = np.flatnonzero(weights).astype(np.int32)
    values = weights[nonzero_indices]
    return lambda: np.bincount(nonzero_indices, values, size).astype(np.float64)


def _iter_signed_rows(
    batch: pa.RecordBatch, vectorize: Vectorize
) -> Iterator[SparseRow]:
    for label, text in zip(batch["label"].to_pylist(), batch["text"]):
        features, values = vectorize(text.as_py())
        yield features, values if label else -values
