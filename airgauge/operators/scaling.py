"""Skew-tolerant DataFrame utilities for joins, filtering, repartitioning and global ordering."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from airgauge.functions.columns import ColumnOrName, as_column, zero_if_null
from airgauge.workspace import materialize

# Salts are hash-partitioned, so a key needs a few dozen salt values to distribute evenly.
SALT_BITS = 5
SMALL_SCAN_BYTES_PER_CORE = 16 * 1024 * 1024

# Bloom filter sizing: keys per 64-bit word, with the total size capped at 32 MB.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 22

# monotonically_increasing_id stores the position within the partition in this many low bits.
_POSITION_BITS = 33
_ROW_BYTES = 24


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable_by_estimate(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame can be broadcast, measuring it if the estimate is too large."""
    size_bytes = zero_if_null(
        F.sum(octet_length(struct("*").cast("string")) + _ROW_BYTES)
    )
    return is_broadcastable_by_estimate(df) or df.agg(size_bytes).first()[
        0
    ] <= get_broadcast_threshold(df.sparkSession)


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Partitions by ``partition_cols`` if given, otherwise round-robin. A large input already has a
    scan task for every core and is never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df) > num_cores * SMALL_SCAN_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores, *partition_cols)


def evaluate_once(df: DataFrame, output_col: str, expression: Column) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from duplicating its expression."""
    return df.select("*", explode(array(expression)).alias(output_col))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    small: bool | None = None,
    salt_bits: int = SALT_BITS,
) -> DataFrame:
    """Join ``df`` to a lookup table on possibly skewed keys (inner, left, semi or anti join).

    The lookup is broadcast if its size is within the session's broadcast threshold; pass ``small``
    if it has already been measured. Otherwise, every join key is salted with a hash of the
    ``spread_by`` columns, and adaptive query execution splits any shuffle partition that is still
    too large. The salt is deterministic, so task retries are safe.

    The lookup is replicated once per salt value. Keep ``salt_bits`` low if it grows with ``df``.
    """
    if small is None:
        small = is_broadcastable_by_estimate(lookup)
    if small:
        return df.join(broadcast(lookup), list(join_keys), how)
    # Unlike modulo, a bitmask is non-nullable, so no null filter is pushed down to the scan.
    mask = 2**salt_bits - 1
    salted = df.withColumn("_salt", F.hash(*spread_by).bitwiseAND(mask))
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), lit(mask))))
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys``, a materialized single-column DataFrame.

    ``keys`` is measured and broadcast whenever possible to avoid shuffling wide rows. Otherwise,
    only the rows that pass its Bloom filter are shuffled.
    """
    (key_col,) = keys.columns
    is_broadcastable = can_broadcast(keys)
    candidates = df if is_broadcastable else df.filter(might_contain(keys, key_col))
    return join_lookup(
        candidates,
        keys,
        [key_col],
        spread_by,
        "left_semi",
        small=is_broadcastable,
        salt_bits=3,
    )


def might_contain(keys: DataFrame, value: ColumnOrName) -> Column:
    """Build a Bloom filter predicate from ``keys``, a materialized single-column DataFrame.

    The filter is applied map-side, with no false negatives and a false positive rate under 1%. Its
    size is capped, so that rate rises beyond about 16 million keys. Follow it with an exact check.
    """
    (key_field,) = keys.schema
    num_words = min(MAX_FILTER_WORDS, keys.count() // KEYS_PER_FILTER_WORD + 1)

    def get_index_and_mask(value: ColumnOrName) -> tuple[Column, Column]:
        hashed = xxhash64(as_column(value).cast(key_field.dataType))
        one = lit(1).cast("bigint")
        shifts = [
            shiftright(hashed, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
        ]
        masks = [call_function("shiftleft", one, shift) for shift in shifts]
        bitmask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        return (shiftrightunsigned(hashed, 24) % num_words).cast("int"), bitmask

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, value_col)))[value_col]

    zero_words = keys.sparkSession.range(num_words).select(
        col("id").alias("at"), lit(0).alias("bits")
    )
    bloom_filter = (
        zero_words.union(keys.select(*get_index_and_mask(key_field.name)))
        .groupBy("at")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(shiftright("at", 12).alias("page"))
        .agg(collect_sorted("at", "bits").alias("words"))
        .agg(flatten(collect_sorted("page", "words")))
    )
    word_index, bitmask = get_index_and_mask(value)
    return get(bloom_filter.scalar(), word_index).bitwiseAND(bitmask) == bitmask


def with_row_number(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the DataFrame globally and prepend a 1-based ``row_no`` column.

    An unpartitioned window would run in a single task. Instead, each task sorts one range
    partition, and only the per-partition row counts are collected.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    (row_offset,) = _compute_partition_offsets(partitioned, count("*"))
    return partitioned.select(
        (row_offset + col("_position")).alias("row_no"), *df.columns
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Like :func:`with_row_number`, but also add the running total of ``value_col``."""
    partitioned = _range_partition_and_sort(df, order_by)
    row_offset, sum_offset = _compute_partition_offsets(
        partitioned, count("*"), zero_if_null(F.sum(value_col))
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.select(
        (row_offset + col("_position")).alias("row_no"),
        *df.columns,
        (sum_offset + zero_if_null(F.sum(value_col).over(cumulative_window))).alias(
            output_col
        ),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give all consumers the same partitioning.
    position = monotonically_increasing_id() % (1 << _POSITION_BITS) + 1
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": spark_partition_id(), "_position": position})
    )


def _compute_partition_offsets(
    partitioned: DataFrame, *aggregates: Column
) -> list[Column]:
    """Return each aggregate's total over preceding partitions. Collects one row per partition."""
    totals = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_range").agg(*aggregates).collect()
    }
    partition_ids = range(max(totals, default=0))
    offset_cols = []
    for index in range(len(aggregates)):
        subtotals = [
            totals[pid][index] if pid in totals else 0 for pid in partition_ids
        ]
        offsets = accumulate(subtotals, initial=0)
        offset_cols.append(get(lit(list(offsets)).cast("array<bigint>"), "_range"))
    return offset_cols
