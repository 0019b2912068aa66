"""Exact deduplication using content-defined chunk manifests.

Each text is split into content-defined chunks, and each chunk gets a short digest as its ID. The
chunks are shuffled once to check for ID collisions with a byte-for-byte comparison. Each document
is then represented by its manifest (the ``recipe`` column), the ordered list of its chunk IDs.
Equal manifests imply equal texts, so only manifests are grouped and joined. No shuffled record
holds more than one chunk of a long text.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, lower, struct

from airgauge.llm.arrays import GOLDEN_RATIO_64
from airgauge.llm.frames import (
    ROW_KEY,
    find_hot_keys,
    join_salted,
    filter_by_keep_flags,
    map_rows,
    row_key,
    materialize,
    text_bytes,
)
from airgauge.operators.scaling import repartition_if_small

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# After the minimum chunk size, each position is a boundary with probability 1 / 2 ** CUT_BITS.
MIN_CHUNK, MAX_CHUNK = 256, 8192
CUT_BITS = 10
WINDOW = 8

# Number of bytes scanned for boundaries at a time. Must exceed the maximum chunk size.
SLICE_BYTES = 1 << 18


def find_exact_duplicates(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without whitespace. Each group keeps the text with the most code
    points, breaking ties by smallest ID. Chunk IDs start at ``id_bytes`` bytes and are widened on
    collision.

    Null text is treated as empty, and long texts are compared in full. Null IDs sort last in ties.
    Repeated rows each count towards ``group_size`` and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    return _with_canonical_keys(docs, id_bytes).select(
        "key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, unchanged and without repeats."""
    return filter_by_keep_flags(docs, _with_canonical_keys(docs, id_bytes))


def split_content_defined_chunks(data: bytes) -> Iterator[bytes]:
    """Split where a sliding-window hash is small, so an edit only moves nearby boundaries."""
    start = 0
    while len(data) - start > SLICE_BYTES:
        *complete_chunks, partial_chunk = _chunk_slice(
            data[start : start + SLICE_BYTES]
        )
        yield from complete_chunks
        start += SLICE_BYTES - len(partial_chunk)
    yield from _chunk_slice(data[start:])


def _chunk_slice(data: bytes) -> Iterator[bytes]:
    boundaries = []
    if len(data) > MIN_CHUNK:
        windows = np.ndarray(len(data) - WINDOW + 1, "<u8", data, strides=(1,))
        boundaries = (
            np.flatnonzero(windows * GOLDEN_RATIO_64 < 1 << (64 - CUT_BITS)) + WINDOW
        ).tolist()
    start = 0
    while start < len(data):
        idx = bisect_left(boundaries, start + MIN_CHUNK)
        end = min(
            boundaries[idx] if idx < len(boundaries) else len(data), start + MAX_CHUNK
        )
        yield data[start:end]
        start = end


def _chunk_id(chunk: bytes, id_bytes: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=id_bytes).digest()


def _has_chunk_id_collision(texts: DataFrame, id_bytes: int) -> bool:
    def hash_chunks(text: bytes) -> tuple:
        chunks = split_content_defined_chunks(text.translate(None, WHITE_SPACE))
        return ([(_chunk_id(chunk, id_bytes), chunk) for chunk in chunks],)

    schema = "chunks array<struct<id: binary, chunk: binary>>"
    chunks = map_rows(texts.select("text"), hash_chunks, schema).select(
        inline("chunks")
    )
    # Map-side partial aggregation prevents a very common chunk from becoming a hot key.
    collision_flags = chunks.groupBy("id").agg(
        (F.min("chunk") != F.max("chunk")).alias("collides")
    )
    return not materialize(collision_flags.filter("collides")).isEmpty()


def _build_verified_chunk_manifests(docs: DataFrame, id_bytes: int) -> DataFrame:
    length = coalesce(F.length("text"), lit(0))
    texts = repartition_if_small(docs.select("doc_id", "text")).select(
        row_key().alias("key"), length.alias("length"), text_bytes().alias("text")
    )
    while _has_chunk_id_collision(texts, id_bytes):
        id_bytes *= 2

    def build_manifest(key: dict, length: int, text: bytes) -> tuple:
        data = text.translate(None, WHITE_SPACE)
        ids = b"".join(
            _chunk_id(chunk, id_bytes) for chunk in split_content_defined_chunks(data)
        )
        return key, length, ids, hashlib.sha256(data).digest()

    schema = f"key {ROW_KEY}, length int, recipe binary, digest binary"
    return materialize(map_rows(texts, build_manifest, schema))


def _with_canonical_keys(docs: DataFrame, id_bytes: int) -> DataFrame:
    manifests = _build_verified_chunk_manifests(docs, id_bytes)
    sort_key = struct(-col("length"), col("key.doc_id").isNull(), "key")
    duplicate_groups = materialize(
        manifests.groupBy("recipe")
        .agg(F.min(sort_key)["key"].alias("keeper"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    hot_keys = find_hot_keys(duplicate_groups, "recipe", "group_size")
    canonical_key = coalesce("keeper", "key")
    group_size = coalesce("group_size", lit(1))
    return join_salted(
        manifests, duplicate_groups, "recipe", hot_keys, "key", "left"
    ).withColumns(
        {
            "keeper": canonical_key,
            "group_size": group_size,
            "kept": col("key") == canonical_key,
        }
    )
