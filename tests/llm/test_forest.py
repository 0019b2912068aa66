"""Tests for nearest neighbour search, using brute force as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airgauge.llm import forest, queries, routing
from airgauge.llm.tables import read_table
from tests.support import assert_same_table, make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def brute_force_neighbours(ids, vectors, query_ids, k=5):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        )


def test_query_reaches_90_percent_recall_with_exact_scores(spark, large_dir):
    rows = collect_sorted_rows(
        read_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows))
    expected_df = make_df(
        spark,
        NEIGHBOURS_SCHEMA,
        brute_force_neighbours(ids, vectors, ids[ids % 50 == 0]),
    )
    actual_df = make_df(
        spark,
        NEIGHBOURS_SCHEMA,
        collect_sorted_rows(queries.embedding_neighbours(spark, large_dir)),
    )
    assert (
        actual_df.count() == expected_df.count()
        and forest.measure_recall(actual_df, expected_df) >= 0.9
    )

    matched_df = actual_df.join(expected_df, ["query_id", "vec_id"])
    assert matched_df.filter(
        F.abs(actual_df["score"] - expected_df["score"]) > 1e-14
    ).isEmpty()


def test_full_recall_is_exact_across_shards_and_blocks_with_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "QUERY_BLOCK_ROWS", 20)
    ids = np.arange(300)
    vectors = np.random.default_rng(1).normal(size=(300, 9))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, zip(ids, vectors))
    actual_df = forest.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 50"), recall=1, shard_rows=70
    )
    assert_same_table(
        actual_df,
        make_df(
            spark, NEIGHBOURS_SCHEMA, brute_force_neighbours(ids, vectors, range(50))
        ),
    )


def test_search_on_clustered_data_scores_few_candidates(monkeypatch):
    rng, candidates = np.random.default_rng(2), []
    vectors = np.repeat(rng.normal(size=(400, 32)), 10, axis=0)
    vectors += 0.2 * rng.normal(size=vectors.shape)
    lsh_forest = forest.LshForest(np.arange(4000), vectors, trees=32)
    monkeypatch.setattr(
        forest, "distinct", lambda rows: candidates.extend(set(rows)) or np.unique(rows)
    )
    ids, _ = lsh_forest.search(
        0, vectors[0], lsh_forest.hashes(vectors[:1])[:, 0], k=5, recall=0.99
    )
    assert set(ids) < set(range(1, 10)) and len(candidates) < 200


def test_queries_on_clustered_data_probe_few_shards(spark, monkeypatch):
    rng = np.random.default_rng(3)
    ids = np.arange(8000)
    vectors = np.repeat(rng.normal(size=(400, 32)), 20, axis=0)
    vectors += 0.15 * rng.normal(size=vectors.shape)
    search_shards = forest._search_shards
    probe_counts = []

    def search_shards_spy(*args):
        probe_counts.append(args[2].count())
        return search_shards(*args)

    monkeypatch.setattr(forest, "_search_shards", search_shards_spy)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    actual_df = forest.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), shard_rows=64
    )
    expected_df = make_df(
        spark, NEIGHBOURS_SCHEMA, brute_force_neighbours(ids, vectors, ids[::50])
    )
    assert forest.measure_recall(actual_df, expected_df) >= 0.95
    assert (
        2 ** routing.compute_prefix_bits(8000, 64) == 128
        and sum(probe_counts) / 160 < 8
    )


@pytest.mark.parametrize("cosine", [-0.3, 0.5, 0.9, 0.99])
def test_probed_shards_achieve_target_recall(cosine):
    query_projections, orthogonal_projections = np.random.default_rng(4).normal(
        size=(2, 2000, 8)
    )
    neighbour_shards = routing.compute_shard_prefix(
        cosine * query_projections + (1 - cosine**2) ** 0.5 * orthogonal_projections
    )
    probed_shards = [
        routing.select_probe_prefixes(projections, cosine, 0.9, 256)
        for projections in query_projections
    ]
    assert (
        0.88
        < np.mean(
            [shard in shards for shard, shards in zip(neighbour_shards, probed_shards)]
        )
        < 0.98
    )


def test_probe_order_is_stable_across_limits_with_ties():
    projections = np.array([0.5, -0.5, 0, 1, 0, -1])
    all_prefixes = routing.select_probe_prefixes(projections, 1.0, 1, 512).tolist()
    assert sorted(all_prefixes) == list(range(64)) and all_prefixes[
        0
    ] == routing.compute_shard_prefix(projections)
    for limit in range(1, 64):
        assert (
            routing.select_probe_prefixes(projections, None, 0.9, limit).tolist()
            == all_prefixes[:limit]
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, -float("inf")],
    ]
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [1e300, 0]),
        (2, [1e-300, 0]),
        (3, [-1, 0]),
        (4, [1]),
    ]
    rows = [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).withColumns(
        {"score": lit(1), "shard": lit(1)}
    )
    queries_df = vectors_df.filter("vec_id NOT BETWEEN 1 AND 3")
    assert collect_sorted_rows(
        forest.find_nearest_neighbours(vectors_df, queries_df)
    ) == [(0, 1, 1, 1), (0, 2, 2, 1), (0, 3, 3, -1)]

    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert forest.find_nearest_neighbours(empty_df, vectors_df).isEmpty()
    assert forest.find_nearest_neighbours(vectors_df, empty_df).isEmpty()
