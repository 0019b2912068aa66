"""Deduplication of redelivered rows without shuffling the full dataset.

Duplicates are rare and rows are large, so only the ids are shuffled to find duplicate keys. Unique
rows stay in their input partition, where they can be decoded and aggregated.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from airgauge.operators.scaling import (
    can_broadcast,
    is_broadcastable_by_estimate,
    might_contain,
)
from airgauge.workspace import materialize


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming that rows with the same key are identical.

    Parquet rows are identified by file and row index. If the duplicate ids are few enough to
    broadcast, an anti join keeps one occurrence of each without shuffling any rows. Otherwise a
    Bloom filter on those ids selects the rows to shuffle. All rows with a null key are kept.
    """
    row_id = _place(df)
    duplicate_keys = (
        df.select(
            col(key).alias("repeated_id"), lit(row_id).cast("bigint").alias("place")
        )
        .groupBy("repeated_id")
        .agg(
            F.min("place").alias("kept_place"), count("repeated_id").alias("deliveries")
        )
        .filter(col("deliveries") > 1)
        .drop("deliveries")
    )
    if row_id is None or not is_broadcastable_by_estimate(duplicate_keys):
        duplicate_keys = materialize(duplicate_keys)
    if row_id is not None and can_broadcast(duplicate_keys):
        is_duplicate = (col(key) == col("repeated_id")) & (
            col("_place") != col("kept_place")
        )
        with_row_id = df.withColumn("_place", row_id)
        return with_row_id.join(
            broadcast(duplicate_keys), is_duplicate, "left_anti"
        ).drop("_place")

    maybe_duplicate = col(key).isNotNull() & might_contain(
        duplicate_keys.select("repeated_id"), key
    )
    return df.filter(~maybe_duplicate).union(
        df.filter(maybe_duplicate).dropDuplicates([key])
    )


def _place(df: DataFrame) -> Column | None:
    """Return a hash of each row's file path and row index, or None without that file metadata."""
    try:
        metadata_col = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if "row_index" not in df.select(metadata_col).schema[0].dataType.names:
        return None
    return xxhash64("_metadata.file_path", "_metadata.row_index")
