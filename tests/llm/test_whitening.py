"""Tests for PCA whitening, checked against NumPy decompositions and exact arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from airgauge.llm import eigen, queries, whitening
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import make_df, collect_sorted_rows

DOUBLE_VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def generate_correlated_vectors(num_rows, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(num_rows, dimensions)) @ rng.normal(size=(dimensions,) * 2)


def assert_whitened(actual_df, vectors_by_id, num_components=16):
    """Assert that the output of ``whitened_components`` matches a LAPACK reference."""
    distinct_vectors = np.array(sorted(set(map(tuple, vectors_by_id.values()))))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    eigenvalues, axes = np.linalg.eigh(
        np.cov((distinct_vectors - distinct_vectors[0]).T, bias=True)
    )
    variance_ratios = eigenvalues[::-1] / eigenvalues.sum()
    eigenvalues = eigenvalues[::-1]
    axes = axes[:, ::-1]
    scaled_deviations = np.array(
        [n * np.array(vectors_by_id[vec_id]) - sums for vec_id in sorted(vectors_by_id)]
    )
    expected = (scaled_deviations / n @ axes / np.sqrt(eigenvalues))[:, :num_components]

    rows = collect_sorted_rows(actual_df)
    assert [row[:4] for row in rows] == [
        (vec_id, component, n, sum(int(deviation) ** 2 for deviation in deviations))
        for vec_id, deviations in zip(sorted(vectors_by_id), scaled_deviations)
        for component in range(1, expected.shape[1] + 1)
    ]
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, *expected.shape
    )
    signs = np.sign((whitened * expected).sum(axis=0))
    assert whitened * signs == pytest.approx(expected, abs=1e-9)
    assert np.allclose(explained, variance_ratios[:num_components], rtol=1e-11, atol=0)
    assert np.ptp(errors) == 0 and errors.max() < 1e-12


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_principal_axes_match_lapack(size):
    covariance = np.atleast_2d(np.cov(generate_correlated_vectors(200, size).T))
    eigenvalues, axes = eigen.compute_principal_axes(covariance)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(covariance)[::-1], rel=1e-8)
    assert np.allclose(axes.T @ axes, np.eye(size), rtol=0, atol=1e-13)
    assert np.allclose(
        covariance @ axes, axes * eigenvalues, rtol=0, atol=1e-13 * eigenvalues[0]
    )


def test_pivoted_cholesky_is_triangular_and_rank_revealing_with_decreasing_pivots():
    vectors = generate_correlated_vectors(50, 4) @ np.random.default_rng(1).normal(
        size=(4, 9)
    )
    factor = eigen.pivoted_cholesky(vectors.T @ vectors)
    assert factor.shape == (9, 4) and np.allclose(
        factor @ factor.T, vectors.T @ vectors
    )
    pivoted = factor[np.abs(factor).argmax(axis=0)]
    assert not np.triu(pivoted, 1).any() and (np.diff(pivoted.diagonal()) < 0).all()


def test_small_eigenvalues_retain_relative_accuracy():
    scales = 10.0 ** np.array([-12, 0, -20, -4, -16, -8])
    correlation = np.corrcoef(generate_correlated_vectors(100, 6).T)
    eigenvalues, _ = eigen.compute_principal_axes(
        correlation * np.outer(scales, scales)
    )
    expected_min = (
        1
        / np.linalg.eigvalsh(np.linalg.inv(correlation) / np.outer(scales, scales))[-1]
    )
    assert eigenvalues[-1] / expected_min == pytest.approx(1, rel=1e-10)
    assert eigenvalues.prod() / scales.prod() ** 2 == pytest.approx(
        np.linalg.det(correlation), rel=1e-10
    )


def test_whitening_is_numerically_stable_with_large_mean(spark):
    vectors_df = make_df(
        spark,
        DOUBLE_VECTORS_SCHEMA,
        enumerate(generate_correlated_vectors(500, 12) + 1e11),
    ).repartition(5)
    whitener = whitening.fit(vectors_df)
    whitened = np.array(
        [
            row[0]
            for row in collect_sorted_rows(whitener.transform(vectors_df), "whitened")
        ]
    )
    assert np.abs(whitened.mean(axis=0)).max() < 1e-10
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(12)).max() < 1e-10
    assert whitener.explained().sum() == pytest.approx(1)
    assert (
        whitener.identity_error(vectors_df)
        < 1e-10
        < 0.01
        < whitener.identity_error(vectors_df.limit(50))
    )


def test_whitened_components_fits_on_deduplicated_vectors(spark):
    vectors = (8 * generate_correlated_vectors(300, 20)).astype(int) + 1_000_000
    vectors[::3] = vectors[0]
    actual_df = queries.whitened_components(
        make_df(spark, INTEGER_VECTORS_SCHEMA, enumerate(vectors))
    )
    assert_whitened(actual_df, dict(enumerate(vectors)))


def test_deviation_is_null_on_bigint_overflow(spark):
    actual_df = queries.whitened_components(
        make_df(spark, INTEGER_VECTORS_SCHEMA, [(1, [0]), (2, [2**40])])
    )
    assert collect_sorted_rows(actual_df, "whitened", "deviation") == [
        (-1, None),
        (1, None),
    ]


def test_whitening_handles_invalid_vectors_and_empty_input(spark):
    collinear_rows = [(1, [0, 0, 5]), (1, [0, 0, 5]), (None, [6, 8, 5]), (2, [6, 8, 5])]
    invalid_vectors = [
        None,
        [],
        [1, None, 1],
        [1, math.nan, 1],
        [-math.inf, 1, 1],
        [1, 2],
        [1, 2, 3, 4],
    ]
    vectors_df = make_df(
        spark,
        DOUBLE_VECTORS_SCHEMA,
        collinear_rows + [(9, vector) for vector in invalid_vectors],
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("own") for name in (*CONFLICTING_COLUMNS, "pos", "whitened")}
    )
    whitener = whitening.fit(vectors_df, components=2)
    assert whitener.eigenvalues == pytest.approx([25])
    assert whitener.components[:, 0] == pytest.approx([0.6, 0.8, 0])
    whitened_df = whitener.transform(vectors_df)
    assert whitened_df.columns == vectors_df.columns
    assert [row[0] for row in collect_sorted_rows(whitened_df, "vec_id")] == [
        None,
        1,
        1,
        2,
    ]
    assert np.allclose(
        [row[1] for row in collect_sorted_rows(whitened_df, "vec_id", "whitened")],
        [[1], [-1], [-1], [1]],
    )

    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        assert (
            queries.whitened_components(
                make_df(spark, INTEGER_VECTORS_SCHEMA, rows)
            ).count()
            == 0
        )
