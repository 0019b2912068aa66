"""Tests comparing skew-handling operators with naive reference implementations."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from airgauge.operators import scaling, sequences
from airgauge.session import session_settings
from tests.support import assert_same_table, at, make_df, collect_sorted_rows

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        yield


@pytest.mark.parametrize("count", [0, 3, 3_000])
def test_row_numbers_and_running_totals_continue_across_partitions(spark, count):
    rows = [(1 if row_id % 3 else row_id * 7 % 101, row_id) for row_id in range(count)]
    df = make_df(spark, "minutes bigint, id bigint", rows)
    order_by = [desc("minutes"), "id"]

    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    totals = accumulate(minutes for minutes, _ in sorted_rows)
    expected = [
        (i + 1, *row, total) for i, (row, total) in enumerate(zip(sorted_rows, totals))
    ]
    assert (
        collect_sorted_rows(
            scaling.with_running_total(df, order_by, "minutes", "so_far")
        )
        == expected
    )
    assert collect_sorted_rows(scaling.with_row_number(df, order_by)) == [
        row[:3] for row in expected
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 200 + ["cold", "alone", None]
    df = make_df(spark, "key string, id int", zip(keys, range(len(keys))))
    lookup_df = make_df(
        spark, "key string, name string", [("hot", "a"), ("hot", "b"), ("cold", "c")]
    )
    joined_df = scaling.join_lookup(df, lookup_df, ["key"], ["id"], how)
    assert_same_table(joined_df, df.join(lookup_df, "key", how))


def test_hot_key_is_salted_unless_lookup_is_small_enough_to_broadcast(spark):
    df = spark.range(4_000).withColumn("key", col("id") % 1)
    lookup_df = spark.range(1).select(col("id").alias("key"))
    joined_df = scaling.join_lookup(df, lookup_df, ["key"], ["id"])
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 4_000 / 3

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        broadcast_join_df = scaling.join_lookup(df, lookup_df, ["key"], ["id"])
        salted_join_df = scaling.join_lookup(
            df, spark.range(999).toDF("key"), ["key"], ["id"]
        )
    assert "_salt" not in str(broadcast_join_df._jdf.queryExecution().analyzed())
    assert "_salt" in str(salted_join_df._jdf.queryExecution().analyzed())


def generate_skewed_events(seed):
    """Yield events skewed toward a few hours, with gaps and variable-length runs of values."""
    rng = random.Random(seed)
    for group in "ab":
        event_time, value = at("2024-07-01"), "x"
        for event_id in range(400):
            event_time += timedelta(minutes=rng.choice([1, 1, 1, 5, 20, 300]))
            value = rng.choice([value, value, "x", "y"])
            yield group, event_time, event_id, value


EVENTS_SCHEMA = "g string, t timestamp, id int, v string"


@pytest.mark.parametrize("seed", [1, 2])
def test_merges_runs_across_hour_boundaries(spark, seed):
    rows = list(generate_skewed_events(seed))
    runs = [
        (*key, list(run)) for key, run in groupby(rows, lambda row: (row[0], row[3]))
    ]
    expected = [
        (
            group,
            value,
            run[0][1],
            next_run[2][0][1] if next_run and next_run[0] == group else None,
            len(run),
        )
        for (group, value, run), next_run in zip(runs, [*runs[1:], None])
    ]
    actual_df = sequences.collapse_runs(
        make_df(spark, EVENTS_SCHEMA, rows), "g", "t", "v"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_finds_next_match_across_hour_boundaries(spark):
    rows = [
        (group, event_time.replace(minute=0), -event_id, value)
        for group, event_time, event_id, value in generate_skewed_events(3)
    ]

    def find_next_match_id(row):
        candidates = [
            other
            for other in rows
            if other[0] == row[0] and other[3] == "y" and other >= row
        ]
        return min(candidates)[2] if candidates else None

    is_match = col("v") == "y"
    actual_df = sequences.with_next_match(
        make_df(spark, EVENTS_SCHEMA, rows), "g", "t", "id", is_match, "m"
    )
    assert collect_sorted_rows(
        actual_df.select("g", "id", col("m.id").alias("next"))
    ) == sorted((row[0], row[2], find_next_match_id(row)) for row in rows)


@pytest.mark.parametrize(
    "count, words, others", [(0, 9, 0), (5_000, 9_999, 0.01), (5_000, 9, 1)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, count, words, others
):
    monkeypatch.setattr(scaling, "MAX_FILTER_WORDS", words)
    probe_df = spark.range(50_000).select(col("id").cast("int"))
    filtered_df = probe_df.filter(scaling.might_contain(spark.range(count), "id"))
    assert filtered_df.filter(col("id") < count).count() == count
    assert filtered_df.count() - count <= others * 45_000
