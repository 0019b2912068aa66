"""Sharding by weighted rendezvous hashing, using only DataFrame functions.

Each (key, shard) pair is scored with a hash, and a record goes to its highest-scoring shard. Scores
do not depend on which other shards exist. Adding a shard or raising its weight therefore only moves
records into it, and removing one only moves that shard's records.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from airgauge.llm.frames import unique_column_name, materialize

ShardWeights = Mapping[int, float]

# monotonically_increasing_id stores the position within the partition in this many low bits.
_POSITION_BITS = 33


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: str, weights: ShardWeights) -> Column:
    """Map each value of column ``key`` to a shard, with probability proportional to its weight.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated as a regular key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite."
        )
    key_hash = xxhash64(col(key).cast("string"))

    def score_shard(shard: int, weight: float) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, lit(shard)), 12) + 0.5
        ) / 2.0**52
        return struct((log(uniform) / weight).alias("bid"), lit(shard).alias("shard"))

    return array_max(array(*[score_shard(*entry) for entry in weights.items()]))[
        "shard"
    ]


def assign_shards(
    df: DataFrame, weights: ShardWeights, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, to each record.

    Slots are ordered by a hash of the key and then a hash of the row, so each shard is shuffled
    deterministically. No task sorts a whole shard or all rows of a hot key: each sorts one range
    partition and offsets it by the row counts of the preceding partitions.

    Rows with the same key, including null keys and duplicate rows, get consecutive slots in one
    shard. Empty input returns no rows. Existing ``shard`` and ``slot`` columns are overwritten, and
    all other columns are preserved.
    """
    sort_col, tiebreak_col, partition_col, offset_col = (
        unique_column_name(df, n) for n in ("place", "tie", "part", "shift")
    )
    sort_key = struct(
        shard_for_key(key, weights).alias("shard"),
        xxhash64(lit("slot"), col(key).cast("string")),
        xxhash64(struct("*").cast("string")),
    )
    # Identical rows are interchangeable, so any tiebreaker that is stable across retries works.
    sorted_df = df.withColumn(sort_col, sort_key).sortWithinPartitions(sort_col)
    sorted_df = sorted_df.withColumn(tiebreak_col, monotonically_increasing_id())
    partitioned_df = sorted_df.repartitionByRange(
        sort_col, tiebreak_col
    ).sortWithinPartitions(sort_col)
    # Range bounds are sampled. Materialize so that every reader and retry sees the same bounds.
    assignment_cols = {
        "shard": col(f"{sort_col}.shard"),
        "slot": monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        partitioned_df.withColumns(assignment_cols).drop(sort_col, tiebreak_col)
    )
    indexed_df = partitioned_df.withColumn(
        partition_col, shiftright("slot", _POSITION_BITS)
    )

    # The offsets are small enough to broadcast: at most one row per partition plus one per shard.
    running_count = F.sum(count("*")).over(
        Window.partitionBy("shard").orderBy(partition_col)
    )
    offsets_df = indexed_df.groupBy("shard", partition_col).agg(
        (running_count - 1 - F.max("slot")).alias(offset_col)
    )
    joined_df = indexed_df.join(broadcast(offsets_df), ["shard", partition_col])
    return joined_df.withColumn("slot", col("slot") + col(offset_col)).to(
        partitioned_df.schema
    )


def find_moved_records(
    df: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key: str = "doc_id",
) -> DataFrame:
    """Return the records that move during resharding, with ``from_shard`` and ``to_shard``.

    Rows with the same key, including null, move together. Existing columns with those two names are
    overwritten, all other columns are preserved, and empty input returns no rows.
    """
    shard_cols = {
        "from_shard": shard_for_key(key, old_weights),
        "to_shard": shard_for_key(key, new_weights),
    }
    return df.withColumns(shard_cols).filter(col("from_shard") != col("to_shard"))
