"""PCA whitening of embeddings: centre, project onto principal components, scale to unit variance.

Spark makes two passes over the vectors, one for the mean and one for the scatter matrix. Each task
emits a single partial matrix, and these are summed in a shuffle, so memory is quadratic in the
dimension and independent of the row count. :mod:`~airgauge.llm.eigen` does the eigendecomposition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    forall,
    posexplode,
    size,
    sort_array,
    struct,
)

from airgauge.llm.eigen import compute_principal_axes
from airgauge.llm.frames import pieces


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension sums and population covariance of a set of vectors.

    Integer sums are exact. The mean is ``centre + correction``, stored in two parts because a
    single double would lose precision for vectors far from the origin.
    """

    count: int
    sums: np.ndarray
    centre: np.ndarray
    correction: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening transform: moments, leading eigenvalues and components (as columns)."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    def explained(self) -> np.ndarray:
        """Return each component's explained variance ratio."""
        return self.eigenvalues / np.trace(self.moments.covariance)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Whiten ``embedding`` into a new ``whitened`` column with one value per component.

        Rows are dropped if the vector is null, does not match the fitted dimension or contains a
        null or non-finite value. All other columns are preserved, and no shuffle is needed.
        """
        centre = self.moments.centre
        correction = self.moments.correction
        projection = self.components / np.sqrt(self.eigenvalues)

        @arrow_udf("array<double>")
        def whiten(embeddings: pa.Array) -> pa.Array:
            values = (
                _to_matrix(embeddings, len(centre)) - centre - correction
            ) @ projection
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(offsets, values.ravel())

        valid_vectors = filter_valid_vectors(vectors).filter(
            size("embedding") == len(centre)
        )
        return valid_vectors.withColumn("whitened", whiten("embedding"))

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity."""
        whitened = self.transform(vectors).select(col("whitened").alias("embedding"))
        covariance = measure(whitened).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def fit(vectors: DataFrame, components: int | None = None) -> Whitener:
    """Fit a whitener to ``embedding``, keeping the leading ``components`` (all by default).

    Rows are filtered as in :func:`measure`. Zero-variance directions cannot be whitened and are
    dropped, so a single vector or empty input gives no components. For repeated eigenvalues, the
    components are an arbitrary orthonormal basis of the eigenspace.
    """
    moments = measure(vectors)
    eigenvalues, axes = compute_principal_axes(moments.covariance)
    return Whitener(moments, eigenvalues[:components], axes[:, :components])


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows whose ``embedding`` is non-empty and contains only finite numbers."""
    all_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return vectors.filter((size("embedding") > 0) & all_finite)


def measure(vectors: DataFrame) -> Moments:
    """Compute the moments of the valid vectors with the most common length.

    Validity is defined by :func:`filter_valid_vectors`. Ties are broken by the greatest length.
    Vectors are not deduplicated, and other columns are ignored. Empty input gives zero dimensions.
    """
    vectors = filter_valid_vectors(vectors.select("embedding"))
    count, sums = _count_and_sums(vectors)
    if not count:
        return Moments(0, sums, sums, sums, np.zeros((0, 0)))
    centre = sums / count
    scaled_scatter = (
        _compute_scatter_matrix(vectors.filter(size("embedding") == len(sums)), centre)
        / count
    )
    correction = scaled_scatter[-1]
    return Moments(
        count,
        sums,
        centre,
        correction,
        scaled_scatter[:-1] - np.outer(correction, correction),
    )


def _count_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    exploded = vectors.select(
        size("embedding").alias("length"), posexplode("embedding")
    )
    most_common = (
        exploded.groupBy("length", "pos")
        .agg(F.count("*").alias("count"), F.sum("col").alias("sum"))
        .groupBy("length", "count")
        .agg(sort_array(collect_list(struct("pos", "sum")))["sum"].alias("sums"))
        .orderBy(desc("count"), desc("length"))
        .first()
    )
    return (
        (most_common["count"], np.array(most_common["sums"]))
        if most_common
        else (0, np.zeros(0))
    )


def _compute_scatter_matrix(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Return the scatter matrix about ``centre``, with the centred sums as an extra last row."""
    dim = len(centre)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((dim + 1, dim))
        for chunk in pieces(batches):
            centred = _to_matrix(chunk["embedding"], dim) - centre
            totals[:-1] += centred.T @ centred
            totals[-1] += centred.sum(axis=0)
        flat_indices = np.flatnonzero(np.tril(totals))
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    cell_sums = (
        vectors.mapInArrow(compute_partial_scatter, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.zeros((dim + 1, dim))
    totals.put(*(column.to_numpy() for column in cell_sums.toArrow().columns))
    totals[:-1] += np.tril(totals[:-1], -1).T
    return totals


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dim)
