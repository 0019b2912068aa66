"""Build Burrows-Wheeler transforms (BWTs) of string shards and merge them by interleave refinement.

This runs inside a task, on a block of bounded size. Every string has a unique terminator, so common
prefixes never cross string boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from airgauge.llm.arrays import run_start_mask

TERMINATOR = 0

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol (byte value plus one) and start offset of each suffix, in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute one shard's BWT. Positions index the concatenated strings, including terminators."""
    text = np.frombuffer(
        b"\0".join(strings) + bytes(_SYMBOLS_PER_KEY), np.uint8
    ) + np.uint16(1)
    ends = np.cumsum([len(string) + 1 for string in strings]) - 1
    size = ends[-1] + 1
    text[ends] = TERMINATOR

    # Pack each suffix's leading symbols, up to its terminator, into a sort key.
    keys = np.zeros(size, np.int64)
    in_string = np.ones(size, bool)
    for offset in range(_SYMBOLS_PER_KEY):
        symbols = text[offset : offset + size]
        in_string &= symbols != TERMINATOR
        keys = keys << _SYMBOL_BITS | symbols * in_string

    # Apply prefix doubling to rows that are still tied. Exhausted suffixes sort by string index.
    suffix_ends = np.repeat(ends, np.diff(ends, prepend=-1))
    suffix_array = np.arange(size)
    rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    depth = _SYMBOLS_PER_KEY
    while len(rows):
        key_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffix_array[rows][key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        next_ranks = size + ranks[np.minimum(suffixes + depth, size - 1)]
        is_exhausted = suffixes + depth > suffix_ends[suffixes]
        keys = ranks[suffixes] * 2 * size + np.where(is_exhausted, suffixes, next_ranks)
        depth *= 2
    return BurrowsWheelerTransform(text[:size][suffix_array - 1], suffix_array)


def merge(shards: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, sorted by their first ``depth`` symbols.

    Returns the global row indices in merged order, and a mask of the rows that share a prefix of at
    least ``depth`` symbols with the previous row. Only the BWT symbols are read.

    Each pass refines an interleave sorted to depth ``k`` using the ranks of the suffixes ``k``
    symbols ahead. Rows within a shard are already sorted and keep their order, so each pass is a
    merge of sorted runs. Passes double or increment the depth, following the bits of ``depth``.
    """
    first_symbols, successors = _build_successor_links(shards)
    block_ids, jump_table = first_symbols, successors
    interleave, is_block_start = _refine_interleave(first_symbols)
    for bit in f"{depth:b}"[1:]:
        interleave, is_block_start = _refine_interleave(
            block_ids << 32 | block_ids[jump_table]
        )
        block_ids = _assign_block_ids(interleave, is_block_start)
        jump_table = jump_table[jump_table]
        if bit == "1":
            interleave, is_block_start = _refine_interleave(
                first_symbols << 32 | block_ids[successors]
            )
            block_ids = _assign_block_ids(interleave, is_block_start)
            jump_table = jump_table[successors]
    return interleave, ~is_block_start


def find_repeat_offsets(
    shards: Sequence[Sequence[bytes]], length: int
) -> list[np.ndarray]:
    """Return a mask per string, in shard order, of where repeated ``length``-byte substrings start."""
    transforms = [transform(strings) for strings in shards]
    interleave, matches_previous = merge(
        [shard.symbols for shard in transforms], length
    )
    in_lcp_interval = matches_previous | np.append(matches_previous[1:], False)

    offsets = np.cumsum([0, *(len(shard.positions) for shard in transforms)])
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(transforms, offsets)]
    )
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[positions[interleave[in_lcp_interval]]] = True
    ends = np.cumsum([len(string) + 1 for strings in shards for string in strings])
    return [mask[:-length] for mask in np.split(is_repeated, ends[:-1])]


def _build_successor_links(
    shards: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and next-suffix row. Terminators are unique and self-linked."""
    offsets = np.cumsum([0, *map(len, shards)])
    successors = np.concatenate(
        [
            np.argsort(symbols, kind="stable") + offset
            for symbols, offset in zip(shards, offsets)
        ]
    )
    first_symbols = np.concatenate(shards)[successors].astype(np.int64)
    terminators = np.flatnonzero(first_symbols == TERMINATOR)
    first_symbols += len(terminators)
    first_symbols[terminators], successors[terminators] = (
        np.arange(len(terminators)),
        terminators,
    )
    return first_symbols, successors


def _refine_interleave(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # For 64-bit keys, the stable sort detects the shards' sorted runs and only merges them.
    interleave = np.argsort(keys, kind="stable")
    return interleave, run_start_mask(keys[interleave])


def _assign_block_ids(interleave: np.ndarray, is_block_start: np.ndarray) -> np.ndarray:
    block_ids = np.empty(len(interleave), np.int64)
    block_ids[interleave] = np.cumsum(is_block_start)
    return block_ids
