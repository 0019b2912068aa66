"""Set similarity join that finds accounts running nearly the same drivers.

An account's *fleet* is its set of distinct provider and version pairs. To avoid comparing accounts
pairwise, identical fleets are deduplicated first. Two distinct fleets become a candidate pair only
if they share both a rare driver and a MinHash band. Each candidate pair is then verified with its
exact Jaccard similarity.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from airgauge.operators.readings import filter_named_readings
from airgauge.operators.scaling import join_lookup
from airgauge.workspace import materialize

MIN_FLEET_SIZE = 5
MIN_SIMILARITY = 0.8

# Two fleets with Jaccard similarity 0.2 collide in a given band with probability 1/625. The number
# of bands is derived from the allowed false negative rate for a pair exactly at the threshold.
BAND_LENGTH = 4
MAX_FALSE_NEGATIVE_RATE = 1e-4

_DRIVER_KEYS = ("provider", "driver")
_ROUNDING_TOLERANCE = 1e-9


def find_similar_fleets(
    telemetry: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_size: int = MIN_FLEET_SIZE,
) -> DataFrame:
    """Find account pairs whose fleets have a Jaccard similarity of at least ``min_similarity``."""
    account_drivers = materialize(
        filter_named_readings(telemetry).select("account_id", *_DRIVER_KEYS).distinct()
    )
    account_fleets = materialize(
        _compute_fleet_digests(account_drivers).filter(col("size") >= min_size)
    )
    fleets = account_fleets.groupBy("fleet", "size").agg(
        F.min("account_id").alias("account_id"), count("*").alias("owners")
    )
    fleet_drivers = materialize(
        account_drivers.join(fleets, "account_id").select(
            "fleet", "size", *_DRIVER_KEYS
        )
    )

    scored_pairs = _count_shared_drivers(
        find_candidate_fleet_pairs(fleet_drivers, min_similarity), fleet_drivers
    )
    exact_matches = fleets.filter(col("owners") > 1).select(
        col("fleet").alias("fleet_a"),
        col("fleet").alias("fleet_b"),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    matches = scored_pairs.filter(col("similarity") >= min_similarity).unionByName(
        exact_matches
    )
    return _expand_to_account_pairs(materialize(matches), account_fleets)


def _compute_fleet_digests(account_drivers: DataFrame) -> DataFrame:
    """Hash each account's fleet to a 128-bit digest, using XOR to avoid collecting the set."""
    digest_parts = [
        bit_xor(xxhash64(lit(part), *_DRIVER_KEYS)).alias(part)
        for part in ("high", "low")
    ]
    return account_drivers.groupBy("account_id").agg(
        struct(*digest_parts).alias("fleet"), count("*").alias("size")
    )


def find_candidate_fleet_pairs(
    fleet_drivers: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Generate candidate pairs, smaller fleet first, using prefix filtering and MinHash LSH.

    With each fleet's drivers sorted by ascending frequency, two similar fleets must share a driver
    in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). This filter has no false negatives and prunes the many pairs that share only common
    drivers. LSH banding prunes the pairs that share only a rare driver.
    """
    tokens = fleet_drivers.select(
        "fleet", "size", xxhash64(*_DRIVER_KEYS).alias("token")
    )
    token_counts = tokens.groupBy("token").agg(count("*").alias("popularity"))
    frequency_window = Window.partitionBy("fleet").orderBy(desc("popularity"), "token")
    suffix_fraction = (
        row_number().over(frequency_window) / col("size") + _ROUNDING_TOLERANCE
    )
    blocking_keys = (
        join_lookup(tokens, token_counts, ["token"], spread_by=["fleet"])
        .select("fleet", "size", "token", suffix_fraction.alias("share_left"))
        .join(_compute_band_hashes(tokens, min_similarity), "fleet")
    )

    def build_join_side(side: str, min_overlap_ratio: float) -> DataFrame:
        return blocking_keys.filter(col("share_left") >= min_overlap_ratio).select(
            xxhash64("token", "band_hash").alias("bucket"),
            col("fleet").alias(f"fleet_{side}"),
            col("size").alias(f"size_{side}"),
        )

    size_a, size_b = col("size_a"), col("size_b")
    is_smaller_first = (size_a < size_b) | (
        (size_a == size_b) & (col("fleet_a") < col("fleet_b"))
    )
    return (
        build_join_side("a", 2 * min_similarity / (1 + min_similarity))
        .join(build_join_side("b", min_similarity), "bucket")
        .filter(is_smaller_first & (size_a / size_b >= min_similarity))
        .drop("bucket")
        .distinct()
    )


def _compute_band_hashes(tokens: DataFrame, min_similarity: float) -> DataFrame:
    band_miss_prob = 1 - min_similarity**BAND_LENGTH
    num_bands = (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, band_miss_prob))
        if band_miss_prob
        else 1
    )
    minhashes = [
        F.min(xxhash64("token", "band", lit(row))) for row in range(BAND_LENGTH)
    ]
    return (
        tokens.repartition("fleet")
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("fleet", "band")
        .agg(xxhash64(*minhashes).alias("band_hash"))
    )


def _count_shared_drivers(candidates: DataFrame, fleet_drivers: DataFrame) -> DataFrame:
    def select_drivers(fleet_col: str) -> DataFrame:
        return fleet_drivers.select(col("fleet").alias(fleet_col), *_DRIVER_KEYS)

    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        candidates.join(select_drivers("fleet_a"), "fleet_a")
        .join(select_drivers("fleet_b"), ["fleet_b", *_DRIVER_KEYS], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .select(
            "fleet_a",
            "fleet_b",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _expand_to_account_pairs(
    matches: DataFrame, account_fleets: DataFrame
) -> DataFrame:
    """Expand fleet pairs to account pairs, distributing common fleets by account to avoid skew."""

    def select_accounts(fleet_col: str, account_col: str) -> DataFrame:
        return account_fleets.select(
            col("fleet").alias(fleet_col), col("account_id").alias(account_col)
        )

    left_matches = join_lookup(
        select_accounts("fleet_a", "one"), matches, ["fleet_a"], spread_by=["one"]
    )
    right_accounts = select_accounts("fleet_b", "other").join(
        matches, "fleet_b", "left_semi"
    )
    account_pairs = join_lookup(
        left_matches, right_accounts, ["fleet_b"], spread_by=["one"]
    )
    is_canonical_pair = (col("fleet_a") != col("fleet_b")) | (col("one") < col("other"))
    return account_pairs.filter(is_canonical_pair).select(
        least("one", "other").alias("account_a"),
        greatest("one", "other").alias("account_b"),
        "shared",
        "similarity",
    )
