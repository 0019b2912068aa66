"""Test shard assignment with weighted rendezvous hashing."""

import zlib
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id, when
from xxhash import xxh64

from airgauge.llm import queries, sharding
from airgauge.llm.tables import read_table
from tests.llm.support import make_edge_case_corpus
from tests.support import assert_same_table, collect_sorted_rows, make_session


def assert_contiguous(assigned_df):
    shard_slots = collect_sorted_rows(assigned_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


@pytest.fixture
def records(spark):
    return spark.range(40_000).toDF("doc_id")


def test_shard_sizes_match_weights_regardless_of_partitioning_and_key_type(records):
    weights = {0: 1, 5: 2, 9: 5}
    assigned_df = sharding.assign_shards(records, weights)
    assert assert_contiguous(assigned_df) == pytest.approx(
        {0: 5000, 5: 10_000, 9: 25_000}, rel=0.04
    )

    int_key_df = records.select(records.doc_id.cast("int")).repartition(3)
    assert collect_sorted_rows(
        sharding.assign_shards(int_key_df, dict(reversed(weights.items())))
    ) == collect_sorted_rows(assigned_df)


@pytest.mark.parametrize(
    "after, column, share",
    [
        ({0: 1, 1: 1, 2: 1, 3: 1, 4: 1}, "to_shard", 1 / 5),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "to_shard", 1 / 4),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1 / 4),
    ],
)
def test_changing_one_shard_causes_minimal_data_movement(records, after, column, share):
    moved_df = sharding.find_moved_records(
        records, sharding.uniform_shard_weights(4), after
    )
    ((_, count),) = collect_sorted_rows(moved_df.groupBy(column).count())
    assert count == pytest.approx(40_000 * share, rel=0.04)


@pytest.mark.parametrize("hot_key", [None, 7])
def test_hot_key_maps_to_one_shard_without_partition_skew(spark, hot_key):
    ids_df = make_session(spark, {"spark.sql.adaptive.enabled": "false"}).range(8000)
    skewed_df = ids_df.select(
        when(ids_df.id < 2000, ids_df.id).otherwise(hot_key).alias("doc_id")
    )
    assigned_df = sharding.assign_shards(skewed_df, sharding.uniform_shard_weights(4))
    assert sum(assert_contiguous(assigned_df).values()) == 8000
    assert (
        len(
            set(
                collect_sorted_rows(
                    assigned_df.filter(assigned_df.doc_id.eqNullSafe(hot_key)), "shard"
                )
            )
        )
        == 1
    )
    partition_sizes = Counter(
        row[0] for row in assigned_df.select(spark_partition_id(), "slot").collect()
    )
    assert max(partition_sizes.values()) < 1500


def test_assigns_each_key_to_highest_scoring_shard(spark):
    weights = {0: 1, 5: 2, 9: 5}

    def score_shard(key, shard):
        hash_value = 42
        for data in (
            xxh64(b"%d" % key, 42).digest()[::-1],
            shard.to_bytes(4, "little"),
        ):
            hash_value = xxh64(data, hash_value).intdigest()
        return (hash_value / 2**64) ** (1 / weights[shard])

    expected = [
        (key, max(weights, key=partial(score_shard, key))) for key in range(500)
    ]
    assert (
        collect_sorted_rows(
            sharding.assign_shards(spark.range(500), weights, "id"), "id", "shard"
        )
        == expected
    )


@pytest.mark.parametrize("per_key", [12, 300])
def test_slots_for_duplicate_keys_are_independent_of_input_order(spark, per_key):
    rows = [(i % 5, f"text {i % 1000}") for i in range(5 * per_key)]
    forward_df, reversed_df = (
        sharding.assign_shards(make_edge_case_corpus(spark, input_rows), {0: 1})
        for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted_rows(forward_df, "text", "slot") == collect_sorted_rows(
        reversed_df, "text", "slot"
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        sharding.shard_for_key("doc_id", weights)


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_corpus(spark)
    assigned_df = sharding.assign_shards(docs_df, sharding.uniform_shard_weights(3))
    assert set(assert_contiguous(assigned_df)) <= {0, 1, 2}
    assert_same_table(assigned_df.drop("shard", "slot"), docs_df.drop("shard"))
    assert assigned_df.filter("doc_id = 5").select("shard").distinct().count() == 1
    assert sharding.assign_shards(make_edge_case_corpus(spark, []), {0: 1}).isEmpty()


def test_query_computes_document_sizes_and_checksums_without_python_udfs(
    spark, data_dir
):
    shards_df = queries.document_shards(spark, data_dir)
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(shards_df, "doc_id", "size", "text_crc32") == expected
    assert set(assert_contiguous(shards_df)) == set(range(8))
    assert shards_df.filter("grown_shard NOT IN (shard, 8)").isEmpty()

    plan = shards_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "SinglePartition"))
