"""Build a prefix trie of conversations using vertical bitmaps.

Each node is a distinct prefix of turns, and its members are the conversations with that prefix.
The trie measures the savings from prefix caching and identifies duplicate conversations.

Turns are hashed map-side to avoid shuffling text. Conversations are then split into *shards* by id
rather than by content, which avoids skew: a first turn or an entire conversation shared by a third
of the input is still spread across all tasks. Each shard builds an inverted index from (position,
turn) to a bitset of conversations. During depth-first traversal, intersecting a node's bitset with
a posting gives a child's bitset, whose popcount is the child's member count.

A node's id is a digest of its path, so partial nodes from different shards can be aggregated. A
node counts towards its ancestors only in its *owner shard*, which holds its smallest member. This
makes subtree sums additive too, so the number of shuffles is independent of the depth.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from airgauge.llm.frames import ddl_to_arrow_schema, pieces, materialize
from airgauge.llm.mixing import word_count

# Target turns per shard. A shard ends with the conversation that reaches this threshold.
SHARD_TURNS = 1 << 14

NODE_ID_BYTES = 16
ROOT = bytes(NODE_ID_BYTES)

# A shard's nodes are numbered in preorder, so the range [``at``, ``end``) is a node's subtree.
_PARTIAL_NODE_SCHEMA = """
    shard bigint, at int, parent_at int, end int, node binary, depth bigint, words bigint,
    first bigint, members bigint, ends array<bigint>
"""
_NODE_ATTRIBUTES_SCHEMA = """
    node binary, parent binary, depth bigint, words bigint, conv_id bigint, parent_conv_id bigint
"""
_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_ROWS_PER_BATCH = 1 << 13


class Trie(NamedTuple):
    """The result of :func:`build_trie`.

    ``nodes`` has one row per ``node``: its ``parent``, its ``depth``, the word count of its last
    turn (``words``), its smallest member ``conv_id`` and ``parent_conv_id``, and the counts
    ``n_convs``, ``n_ends`` (conversations ending at the node) and ``n_children``. Two columns are
    aggregated over the subtree, including the node itself: ``n_leaves`` counts leaf nodes, and
    ``saved_tokens`` counts the words saved by processing each node once instead of once per member.

    ``endings`` lists the conversations that end at each ``node``, as ascending ``conv_ids`` in
    chunks of bounded size. The id ranges of a node's chunks do not overlap.
    """

    nodes: DataFrame
    endings: DataFrame


class Conversation(NamedTuple):
    """A conversation's id, with the digest and word count of each turn."""

    conv_id: int
    turns: tuple[bytes, ...]
    words: tuple[int, ...]


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_shard: int = SHARD_TURNS,
) -> Trie:
    """Build the prefix trie from a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are equal if their role and text match, treating null as empty; long texts are compared in
    full. Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A duplicate
    row counts as another turn. Rows with a null ``conv_id`` are dropped; other columns are ignored.

    ``conversations`` may supply additional ids, which belong to the root even if they have no
    turns. An input with no conversations produces no nodes. Each task holds one shard's digests in
    memory, which is at least one full conversation. ``turns_per_shard`` does not affect the result.
    """
    row_type = pa.struct(ddl_to_arrow_schema(_PARTIAL_NODE_SCHEMA))

    def build_partial_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(_iter_conversations(batches), turns_per_shard):
            for nodes in batched(build_shard_nodes(shard), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(nodes, row_type))

    partial_nodes = materialize(
        _sort_turns(turns, conversations).mapInArrow(
            build_partial_nodes, _PARTIAL_NODE_SCHEMA
        )
    )
    endings = partial_nodes.filter(F.size("ends") > 0).select(
        "node", col("ends").alias("conv_ids")
    )
    return Trie(_merge_partial_nodes(partial_nodes), endings)


def build_shard_nodes(shard: list[Conversation]) -> Iterator[tuple]:
    """Yield the trie of a shard sorted by id as ``_PARTIAL_NODE_SCHEMA`` rows, in postorder."""
    postings = defaultdict(int)
    ends_by_depth = defaultdict(int)
    for conv_index, conversation in enumerate(shard):
        ends_by_depth[len(conversation.turns)] |= 1 << conv_index
        for position_and_turn in enumerate(conversation.turns):
            postings[position_and_turn] |= 1 << conv_index

    # Stack entries: node index, node id, members, and members not yet assigned to a child.
    all_members = (1 << len(shard)) - 1
    stack = [[0, ROOT, all_members, all_members & ~ends_by_depth[0]]]
    next_index = 1
    while stack:
        depth, (node_index, node_id, members, unassigned) = len(stack) - 1, stack[-1]
        if unassigned:
            turn = shard[_lowest_set_bit(unassigned)].turns[depth]
            child_members = members & postings[depth, turn]
            stack[-1][-1] ^= child_members
            child_id = hashlib.blake2b(
                node_id + turn, digest_size=NODE_ID_BYTES
            ).digest()
            stack.append(
                [
                    next_index,
                    child_id,
                    child_members,
                    child_members & ~ends_by_depth[depth + 1],
                ]
            )
            next_index += 1
        else:
            stack.pop()
            first_member = shard[_lowest_set_bit(members)]
            location = (
                shard[0].conv_id,
                node_index,
                stack[-1][0] if stack else None,
                next_index,
            )
            n_words = first_member.words[depth - 1] if depth else 0
            ending_ids = [
                shard[conv_index].conv_id
                for conv_index in _iter_set_bits(members & ends_by_depth[depth])
            ]
            yield *location, node_id, depth, n_words, first_member.conv_id, members.bit_count(), ending_ids


def digest_endings(endings: DataFrame) -> DataFrame:
    """Hash each node's sorted, comma-separated ids in ``Trie.endings`` into ``ends_sha256``.

    SHA-256 cannot be parallelized, so a single task streams a node's chunks in order, holding only
    one in memory at a time.
    """
    row_type = pa.struct(ddl_to_arrow_schema("node binary, ends_sha256 string"))

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        for node, chunks in groupby(_iter_rows(batches), itemgetter(0)):
            digest = hashlib.sha256(next(chunks)[1])
            for _, ids in chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return (
        endings.repartition("node")
        .sortWithinPartitions("node", col("conv_ids")[0])
        .select(
            "node",
            array_join(col("conv_ids").cast("array<string>"), ",").cast("binary"),
        )
        .mapInArrow(digest_partition, "node binary, ends_sha256 string")
    )


def _sort_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return ``conv_id``, ``digest`` and ``words``, range-partitioned by id and in turn order.

    A null digest marks a placeholder row, not a turn.
    """
    conv_id = col("conv_id").cast("bigint").alias("conv_id")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    position = struct("turn").alias("place")
    turns_with_text = turns.select(conv_id, position, role, text).dropna(
        subset="conv_id"
    )
    hash_input = concat(octet_length("role").cast("string"), lit(":"), "role", "text")
    turns_with_text = turns_with_text.withColumns(
        {"digest": unhex(sha2(hash_input, 256)), "words": word_count()}
    )
    hashed_turns = materialize(turns_with_text.drop("role", "text"))

    # Text is only needed to break ties between different turns at the same position.
    key_cols = ["conv_id", "place"]
    has_conflict = F.min(xxhash64("digest")) < F.max(xxhash64("digest"))
    tied_keys = materialize(
        hashed_turns.groupBy(*key_cols)
        .agg(has_conflict.alias("differ"))
        .filter("differ")
        .select(*key_cols)
    )
    if not tied_keys.isEmpty():
        tied_turns = turns_with_text.join(tied_keys, key_cols, "left_semi")
        hashed_turns = hashed_turns.join(tied_keys, key_cols, "left_anti").unionByName(
            tied_turns, allowMissingColumns=True
        )
    if conversations is not None:
        placeholders = conversations.select(conv_id).dropna().distinct()
        hashed_turns = hashed_turns.unionByName(placeholders, allowMissingColumns=True)
    sort_cols = [
        name for name in (*key_cols, "role", "text") if name in hashed_turns.columns
    ]
    sorted_turns = hashed_turns.repartitionByRange("conv_id").sortWithinPartitions(
        *sort_cols
    )
    return sorted_turns.select("conv_id", "digest", "words")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in pieces(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _iter_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    for conv_id, rows in groupby(_iter_rows(batches), itemgetter(0)):
        turns = [row for row in rows if row[1] is not None]
        yield Conversation(conv_id, *(tuple(map(itemgetter(i), turns)) for i in (1, 2)))


def _iter_shards(
    conversations: Iterator[Conversation], turns_per_shard: int
) -> Iterator[list[Conversation]]:
    shard, size = [], 0
    for conversation in conversations:
        shard.append(conversation)
        size += len(conversation.turns) or 1
        if size >= turns_per_shard:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate partial nodes across shards. Even the root has only one input row per shard."""
    partial_nodes = partial_nodes.withColumn("ends", F.size("ends").cast("bigint"))
    has_children = col("members") > col("ends")
    global_aggs = F.min("first").alias("conv_id"), bool_or(has_children).alias(
        "goes_on"
    )
    shared_nodes = materialize(
        partial_nodes.groupBy("node")
        .agg(*global_aggs, count("*").alias("n"))
        .filter("n > 1")
    )
    enriched_nodes = partial_nodes.join(
        shared_nodes.drop("n"), "node", "left"
    ).withColumns(
        {
            "conv_id": coalesce("conv_id", "first"),
            "goes_on": coalesce("goes_on", has_children),
        }
    )
    schema = ", ".join(
        [_NODE_ATTRIBUTES_SCHEMA, *(f"{name} bigint" for name in _SUM_COLUMNS)]
    )
    shard_counts = enriched_nodes.groupBy("shard").applyInArrow(
        _compute_shard_counts, schema
    )
    attribute_cols = shard_counts.drop(*_SUM_COLUMNS).columns
    return shard_counts.groupBy(*attribute_cols).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def _compute_shard_counts(nodes: pa.Table) -> pa.Table:
    """Compute one shard's contribution to the counts of each of its nodes."""
    nodes = nodes.sort_by("at")
    has_children, member_counts, word_counts, subtree_ends = (
        nodes[name].to_numpy() for name in ("goes_on", "members", "words", "end")
    )
    is_owner = nodes["first"].to_numpy() == nodes["conv_id"].to_numpy()
    parent_indices = nodes["parent_at"]

    def sum_over_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
        return prefix_sums[subtree_ends] - prefix_sums[:-1]

    return pa.table(
        {name: nodes[name] for name in ("node", "depth", "words", "conv_id")}
        | {
            "parent": nodes["node"].take(parent_indices),
            "parent_conv_id": nodes["conv_id"].take(parent_indices),
            "n_convs": member_counts,
            "n_ends": nodes["ends"],
            "n_children": np.bincount(
                parent_indices[1:].to_numpy()[is_owner[1:]], minlength=len(subtree_ends)
            ),
            "n_leaves": sum_over_subtrees(is_owner & ~has_children),
            "saved_tokens": sum_over_subtrees((member_counts - is_owner) * word_counts),
        }
    )
