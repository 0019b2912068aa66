"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgauge.session import session_settings
from airgauge.workspace import create_scratch_folder, scratch_scope

ROW_KEY = "struct<doc_id: bigint, text_hash: bigint>"

# A key with more rows than this is hot. If there are too many to list, all keys are treated as hot.
HOT_ROWS = 256
MAX_LISTED_KEYS = 1024
SALTS = 256

PIECE_BYTES = 1 << 20

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def sanitized_text() -> Column:
    """Return ``text`` with null as empty and invalid UTF-8 replaced so Python can decode it."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_bytes() -> Column:
    """Return the UTF-8 bytes of ``text``, or empty bytes for null."""
    return coalesce(col("text").cast("binary"), lit(b""))


def row_key() -> Column:
    """Build a ``ROW_KEY`` join key that distinguishes rows even if ``doc_id`` is null or reused."""
    doc_id = col("doc_id").cast("bigint")
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def filter_by_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows flagged ``kept``, deduplicated. ``keep_flags`` holds each row's ``key``.

    Only the keys of dropped and duplicate rows are joined, so the texts are not shuffled as long as
    Spark can broadcast those keys. Rows with hot keys are deduplicated map-side before any shuffle.
    """
    key_stats = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), count("*").alias("count")
    )
    affected_keys = materialize(key_stats.where(~col("kept") | (col("count") > 1)))
    key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key, row_key())
    if (hot_keys := find_hot_keys(affected_keys, "key", "count")) != []:
        is_hot = xxhash64(key).isin(hot_keys) if hot_keys else lit(True)
        keyed_docs = keyed_docs.where(~is_hot).union(
            materialize(keyed_docs.where(is_hot).dropDuplicates([key]))
        )

    retained_docs = keyed_docs.join(
        affected_keys.select("key").toDF(key), key, "left_anti"
    )
    duplicate_keys = affected_keys.where("kept").select("key").toDF(key)
    if not duplicate_keys.isEmpty():
        retained_docs = retained_docs.union(
            keyed_docs.join(duplicate_keys, key, "left_semi").dropDuplicates([key])
        )
    return retained_docs.drop(key)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table on shared storage and read it back.

    The table survives executor loss, so the upstream shuffle files are released immediately.
    """
    return _materialize_in(create_scratch_folder(df.sparkSession, "corpus"), df)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build()``, then remove the scratch tables ``build`` created."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    with scratch_scope(spark):
        return _materialize_in(scratch_dir, build())


def _materialize_in(scratch_dir: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = f"{scratch_dir}/rows"
    with session_settings(spark, _RELEASE_SHUFFLES):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def find_hot_keys(groups: DataFrame, key: str, size: str) -> list[int] | None:
    """Return the hashes of all hot keys, or None if there are more than ``MAX_LISTED_KEYS``."""
    hashes = groups.where(col(size) > HOT_ROWS).select(xxhash64(key).alias("hash"))
    hot_keys = [
        row[0] for row in hashes.orderBy("hash").limit(MAX_LISTED_KEYS + 1).collect()
    ]
    return hot_keys if len(hot_keys) <= MAX_LISTED_KEYS else None


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    hot_keys: Sequence[int] | None,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, salting the keys from :func:`find_hot_keys` by ``spread_by``.

    Only hot groups are replicated per salt, so ``groups`` may be as large as ``df``. If
    ``hot_keys`` is None, all rows are salted and each group is replicated only for the salts that
    its rows use.
    """
    if hot_keys is None:
        salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(SALTS)))
        replicated = salted.select(key, "salt").distinct().join(groups, key)
        return salted.join(replicated, [key, "salt"], how).drop("salt")
    if not hot_keys:
        return df.join(groups, key, how)
    num_salts = when(xxhash64(key).isin(list(hot_keys)), SALTS).otherwise(1)
    salted = df.withColumn("salt", pmod(F.hash(spread_by), num_salts))
    replicated = groups.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``PIECE_BYTES``. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > PIECE_BYTES:
            midpoint = batch.num_rows // 2
            yield from pieces([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``func(*columns)`` to each row, processing Arrow batches in size-bounded slices."""
    row_type = pa.struct(ddl_to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            results = list(map(func, *(column.to_pylist() for column in batch.columns)))
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_batches, schema)
