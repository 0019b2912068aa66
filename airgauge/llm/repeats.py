"""Remove long repeated substrings by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``length`` bytes. A byte is removed if any window covering it occurs
more than once. A single merge would need random access to the entire corpus, so the work is first
partitioned such that identical windows always end up together:

1. A window's *anchor* is its minimizer: the 64-byte substring with the smallest hash. Adjacent
   windows usually share an anchor and form a *segment*. If an anchor occurs only once, its windows
   are unique. This is the common case.
2. The remaining segments are deduplicated and shuffled by anchor. Oversized anchor groups are split
   by progressively longer substrings that their windows have in common.
3. Each task distributes its segments across shards, computes each shard's BWT and merges them by
   interleave refinement. Windows in no interval with a common prefix of ``length`` are unique.

Any window not proven unique by these steps is repeated. Hashes are only used to group segments, so
collisions affect performance but never the result.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from airgauge.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64
from airgauge.llm.bwt import find_repeat_offsets
from airgauge.llm.frames import (
    ROW_KEY,
    ddl_to_arrow_schema,
    find_hot_keys,
    join_salted,
    map_rows,
    pieces,
    row_key,
    materialize,
    materialize_and_clean_up,
    text_bytes,
)
from airgauge.operators.scaling import repartition_if_small

ANCHOR_BYTES = 64
MIN_LENGTH = 16
MAX_GROUP_SIZE = 1024

# Bytes hashed or merged per block. Arrays with this many entries fit in a core's cache.
BLOCK_BYTES = 1 << 16

_WORD_CODE_DTYPE = np.dtype("<u4")

# Windows are identified by their start offset, and window ranges are half-open.
_RANGE_SCHEMA = f"key {ROW_KEY}, first int, end int"
_SEGMENT_SCHEMA = f"{_RANGE_SCHEMA}, anchor bigint, copies bigint"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, max_group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove all occurrences of every repeated ``length``-byte substring.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the removed ranges, as byte
    offsets ``start`` and ``end``) and ``kept``, the remaining bytes, which may contain partial
    characters. Occurrences may overlap or be in the same text, but never span texts.
    ``max_group_size`` limits the segments per anchor in a merge and does not affect the result.

    Null texts are treated as empty, and long texts are searched in full. Null ids are preserved,
    and duplicate rows count as repeats. Other columns are ignored; an empty input produces no rows.
    """
    texts = _select_keyed_texts(docs)
    unique_ranges = _find_unique_windows(texts, length, max_group_size)

    def remove_spans(key: dict, text: bytes, repeated_ranges: list[dict]) -> tuple:
        starts, ends = [], []
        for window_range in repeated_ranges:
            if ends and window_range["first"] <= ends[-1]:
                ends.pop()
            else:
                starts.append(window_range["first"])
            ends.append(window_range["end"] + length - 1)
        remaining_text = b"".join(
            text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
        )
        return key["doc_id"], len(text), list(zip(starts, ends)), remaining_text

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return map_rows(
        _with_candidate_ranges(texts, materialize(unique_ranges), length),
        remove_spans,
        schema,
    )


def find_repeated_words(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Count the words covered by repeated sequences of at least ``min_words`` words.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``n_repeated_words``. Text is split
    on ASCII whitespace and each word is encoded as a 32-bit hash, so spacing is ignored. Edge cases
    are handled as in :func:`remove_repeated_substrings`.
    """

    def encode_words(key: dict, text: bytes) -> tuple:
        codes = np.fromiter(map(xxh32_intdigest, text.split()), _WORD_CODE_DTYPE)
        return key, codes.tobytes(), len(codes)

    def add_range_words(acc: Column, window_range: Column) -> Column:
        # Round inwards, since a match may include bytes of the adjacent words by chance.
        first = greatest(ceil(window_range["first"] / bytes_per_word), acc["end"])
        end = floor((window_range["end"] + length - 1) / bytes_per_word)
        return struct((acc["words"] + end - first).alias("words"), end.alias("end"))

    def count_repeated_words() -> DataFrame:
        schema = f"key {ROW_KEY}, text binary, n_words bigint"
        encoded = materialize(map_rows(_select_keyed_texts(docs), encode_words, schema))
        unique_bounds = _collect_range_bounds(
            _find_unique_windows(encoded, length, MAX_GROUP_SIZE)
        )
        window_count = greatest(
            col("n_words") * bytes_per_word - length + 1, lit(0)
        ).cast("int")
        initial = struct(lit(0), lit(0)).cast("struct<words: bigint, end: bigint>")
        n_repeated = aggregate(
            _complement_ranges(window_count), initial, add_range_words
        )["words"]
        joined = encoded.drop("text").join(unique_bounds, "key", "left")
        return joined.select(
            "key.doc_id", "n_words", n_repeated.alias("n_repeated_words")
        )

    bytes_per_word = _WORD_CODE_DTYPE.itemsize
    length = min_words * bytes_per_word
    return materialize_and_clean_up(docs.sparkSession, count_repeated_words)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return texts.select(row_key().alias("key"), text_bytes().alias("text"))


def _find_unique_windows(
    texts: DataFrame, length: int, max_group_size: int
) -> DataFrame:
    """Return the ranges of windows that occur exactly once."""
    if length < MIN_LENGTH:
        raise ValueError(f"Repeats must be at least {MIN_LENGTH} bytes long.")
    unique_anchor_ranges = materialize(
        _merge_adjacent_ranges(_find_unique_anchor_segments(texts, length))
    )
    candidates = _with_candidate_ranges(texts, unique_anchor_ranges, length).filter(
        F.size("stretches") > 0
    )
    segments = _split_oversized_groups(
        _split_into_segments(candidates, length, with_text=True), length, max_group_size
    )
    return unique_anchor_ranges.unionByName(
        _find_unique_windows_by_bwt_merge(segments, length)
    )


def _window_count(length: int) -> Column:
    return greatest(F.length("text") - length + 1, lit(0))


def _all_windows(length: int) -> Column:
    return array(struct(lit(0).alias("first"), _window_count(length).alias("end")))


def _collect_range_bounds(ranges: DataFrame) -> DataFrame:
    """Collect each text's range bounds into one row. The text's length limits the array sizes."""
    bounds = [collect_list(name).alias(name) for name in ("first", "end")]
    return ranges.groupBy("key").agg(*bounds)


def _bounds_to_ranges(starts: Column, ends: Column) -> Column:
    """Build sorted ranges from start and end offsets, merging adjacent ranges."""
    return arrays_zip(
        sort_array(array_except(starts, ends)).alias("first"),
        sort_array(array_except(ends, starts)).alias("end"),
    )


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    return _collect_range_bounds(ranges).select(
        "key", inline(_bounds_to_ranges(col("first"), col("end")))
    )


def _with_candidate_ranges(
    texts: DataFrame, unique_ranges: DataFrame, length: int
) -> DataFrame:
    """Add ``stretches``, the window ranges of each text that ``unique_ranges`` does not cover."""
    joined = texts.join(_collect_range_bounds(unique_ranges), "key", "left")
    return joined.select(
        "key", "text", _complement_ranges(_window_count(length)).alias("stretches")
    )


def _complement_ranges(window_count: Column) -> Column:
    """Return the complement of a text's window ranges from :func:`_collect_range_bounds`."""
    starts = array_prepend(coalesce("end", array()), 0)
    return _bounds_to_ranges(
        starts, array_append(coalesce("first", array()), window_count)
    )


def _find_unique_anchor_segments(texts: DataFrame, length: int) -> DataFrame:
    segments = _split_into_segments(
        texts.withColumn("stretches", _all_windows(length)), length
    )
    return _count_occurrences(segments, "anchor").filter(col("copies") == 1)


def _count_occurrences(segments: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` by ``keys``. The location columns are only meaningful when ``copies`` is 1."""
    location_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "first", "end")
    ]
    return (
        segments.select("*", "key.*")
        .groupBy(*keys)
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .select(
            struct("doc_id", "text_hash").alias("key"), "first", "end", "copies", *keys
        )
    )


def _split_oversized_groups(
    segments: DataFrame, length: int, max_group_size: int
) -> DataFrame:
    """Deduplicate segments and repeatedly split anchor groups that exceed ``max_group_size``."""
    finalized, width = [], length
    while True:
        segments = materialize(_count_occurrences(segments, "anchor", "text"))
        oversized = materialize(
            segments.groupBy("anchor").count().filter(col("count") > max_group_size)
        )
        if width == 1 or oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, segments)
        hot_keys = find_hot_keys(oversized, "anchor", "count")
        segments = materialize(
            join_salted(segments, oversized, "anchor", hot_keys, "text", "left")
        )
        finalized.append(segments.filter(col("count").isNull()).drop("count"))

        width = -(-width // 4)
        to_split = segments.dropna(subset="count").withColumn(
            "stretches", _all_windows(length)
        )
        segments = _split_into_segments(to_split, length, with_text=True, width=width)


def _split_into_segments(
    df: DataFrame, length: int, with_text: bool = False, width: int = 0
) -> DataFrame:
    """Split each text's ``stretches`` into segments, or subdivide segments if ``width`` is set.

    ``copies`` counts occurrences of the segment if ``with_text`` is set, otherwise of its anchor.
    """
    schema = _SEGMENT_SCHEMA + ", text binary" * with_text
    arrow_schema = ddl_to_arrow_schema(schema)

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for block in _batch_by_size(
                _iter_slices(batch, length), lambda item: len(item[2])
            ):
                slice_rows, slice_offsets, slices = zip(*block)
                slice_indices, starts, ends, anchors, copies = _split_at_anchors(
                    slices, length, width
                )
                row_indices = np.array(slice_rows)[slice_indices]
                offsets = np.array(slice_offsets)[slice_indices]
                texts = []
                if with_text:
                    locations = zip(
                        slice_indices.tolist(), starts.tolist(), ends.tolist()
                    )
                    texts.append(
                        [
                            slices[i][start : end + length - 1]
                            for i, start, end in locations
                        ]
                    )
                    copies = np.ones_like(copies)
                if width:
                    offsets = offsets + batch["first"].take(row_indices)
                    copies = batch["copies"].take(row_indices)
                columns = [
                    batch["key"].take(row_indices),
                    starts + offsets,
                    ends + offsets,
                    anchors,
                    copies,
                ]
                yield pa.record_batch(columns + texts, schema=arrow_schema)

    return df.mapInArrow(segment_partition, schema)


def _iter_slices(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield bounded-size slices of each window range as (row index, start offset, bytes)."""
    texts = batch["text"].to_pylist()
    ranges = batch["stretches"].to_pylist()
    for row_index, text in enumerate(texts):
        for window_range in ranges[row_index]:
            for start in range(window_range["first"], window_range["end"], BLOCK_BYTES):
                end = min(start + BLOCK_BYTES, window_range["end"])
                yield row_index, start, text[start : end + length - 1]


def _batch_by_size(items: Iterable, size_fn: Callable) -> Iterator[list]:
    block, size = [], 0
    for item in items:
        block.append(item)
        size += size_fn(item)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _split_at_anchors(
    slices: tuple[bytes, ...], length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's slice index, window range in that slice, group key and anchor count.

    If ``width`` is set, windows share a segment only if their anchor offsets round down to the same
    multiple of it. The group key then hashes all the bytes that any such window must contain.
    """
    data = b"".join(slices)
    hashes, anchors = _find_anchors(data, length)
    slice_starts = np.cumsum([0, *map(len, slices)])
    window_limits = slice_starts[1:] - length + 1
    anchor_changes = np.flatnonzero(run_start_mask(anchors))
    if width:
        band = (anchors - np.arange(len(anchors))) // width
        split_points = np.flatnonzero(run_start_mask(anchors) | run_start_mask(band))
    else:
        # In periodic text the anchor position changes with every window, but its bytes do not.
        split_points = anchor_changes[
            run_start_mask(hashes[anchors[anchor_changes]])
            | run_start_mask(anchor_changes // length)
        ]

    bounds = np.unique(np.concatenate([split_points, slice_starts[:-1], window_limits]))
    slice_indices = np.searchsorted(slice_starts, bounds[:-1], "right") - 1
    within_slice = bounds[:-1] < window_limits[slice_indices]
    slice_indices = slice_indices[within_slice]
    starts = bounds[:-1][within_slice]
    ends = bounds[1:][within_slice]
    keys = hashes[anchors[starts]]
    if width:
        common_starts = anchors[starts] - band[starts] * width
        common_substrings = (
            data[offset : offset + length - width + 1]
            for offset in common_starts.tolist()
        )
        keys = np.fromiter(
            map(xxh3_64_intdigest, common_substrings, band[starts].tolist()), np.uint64
        )
    anchor_counts = (
        1
        + np.searchsorted(anchor_changes, ends)
        - np.searchsorted(anchor_changes, starts, "right")
    )
    return (
        slice_indices,
        starts - slice_starts[slice_indices],
        ends - slice_starts[slice_indices],
        keys.view(np.int64),
        anchor_counts,
    )


def _find_anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every anchor-sized substring and the offset of each window's anchor."""
    hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    size = 8
    while 2 * size <= min(ANCHOR_BYTES, length // 2):
        hashes = (
            hashes[:-size] * (GOLDEN_RATIO_64 + np.uint64(2 * size)) + hashes[size:]
        )
        size = 2 * size

    offset_mask = np.uint64((1 << (2 * (BLOCK_BYTES + length)).bit_length()) - 1)
    rolling_min = hashes & ~offset_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < length - size + 1:
        step = min(span, length - size + 1 - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    return hashes, (rolling_min & offset_mask).view(np.int64)


def _find_unique_windows_by_bwt_merge(segments: DataFrame, length: int) -> DataFrame:
    """Merge the segments' BWTs to find the ranges of windows that occur exactly once."""
    row_type = pa.struct(ddl_to_arrow_schema(_RANGE_SCHEMA))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in pieces(batches) for row in batch.to_pylist())
        groups = (list(group) for _, group in groupby(rows, itemgetter("anchor")))
        unresolved_groups = (
            group for group in groups if any(row["copies"] == 1 for row in group)
        )
        for block in _batch_by_size(
            unresolved_groups, lambda group: sum(len(row["text"]) for row in group)
        ):
            # Give each shard one segment per anchor, so it has no long repeats and sorts quickly.
            shards = [list(filter(None, shard)) for shard in zip_longest(*block)]
            repeat_masks = find_repeat_offsets(
                [[row["text"] for row in shard] for shard in shards], length
            )
            unique_ranges = []
            for row, is_repeated in zip(
                (row for shard in shards for row in shard), repeat_masks
            ):
                if row["copies"] == 1:
                    bounds = np.flatnonzero(
                        np.diff(is_repeated, prepend=True, append=True)
                    )
                    pairs = (bounds + row["first"]).reshape(-1, 2).tolist()
                    unique_ranges += [(row["key"], *pair) for pair in pairs]
            yield pa.RecordBatch.from_struct_array(pa.array(unique_ranges, row_type))

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(merge_partition, _RANGE_SCHEMA)
    )
