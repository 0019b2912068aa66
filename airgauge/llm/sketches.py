"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup).

Each round hashes every shingle to one of the sketch's bins, and a bin keeps the minimum value from
the first round that hits it. After as many rounds as there are bins, one extra round per bin hashes
every shingle to that bin, so all bins are filled even for small sets. Two sketches match in a bin
with probability equal to the sets' Jaccard similarity, with the same concentration bounds as
independent hash functions.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, count

import numpy as np
from xxhash import xxh3_64_intdigest

from airgauge.llm.arrays import GOLDEN_RATIO_64, distinct, mix64

# Chunk size: in bytes when splitting text into words, and in shingles when sketching.
SLICE_LENGTH = 1 << 18

_WHITE_SPACE = re.compile(rb"\s")
_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = np.uint64(48)


def hash_shingles(text: bytes, size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    A shingle is ``size`` consecutive words with ASCII letters lowercased. A text with fewer words
    forms a single shingle.
    """
    word_hashes = _encode_words(text, xxh3_64_intdigest, np.uint64)
    hashes = word_hashes
    for offset in range(1, min(size, len(word_hashes))):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[offset:]
    return distinct(hashes)


def count_shingle_overlap(text: bytes, other: bytes, size: int) -> tuple[int, int, int]:
    """Return the exact number of shared shingles and each text's distinct shingle count.

    Both texts must contain words. Instead of hashing, words get ids starting at 1 and each shingle
    is encoded as an integer with those ids as its digits.
    """
    vocab = defaultdict(count(1).__next__)
    left, right = (
        _encode_words(doc, vocab.__getitem__, np.int32) for doc in (text, other)
    )
    right_start = max(len(left), size)
    base = len(vocab) + 1
    word_ids = np.zeros(right_start + max(len(right), size), np.int32)
    word_ids[: len(left)], word_ids[right_start : right_start + len(right)] = (
        left,
        right,
    )

    codes = word_ids.astype(np.int64)
    upper_bound = base
    for offset in range(1, size):
        if upper_bound * base >= 1 << 63:
            codes, upper_bound = np.searchsorted(distinct(codes), codes), len(codes)
        codes = codes[:-1] * base + word_ids[offset:]
        upper_bound = upper_bound * base
    left = distinct(codes[: right_start - size + 1])
    right = distinct(codes[right_start:])
    is_shared = right.take(np.searchsorted(right, left), mode="clip") == left
    return int(is_shared.sum()), len(left), len(right)


def build_similarity_sketch(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Build the sketch of a non-empty set. Each value stores its round number in the high bits."""
    sketch = np.full(num_bins, _EMPTY)
    # Estimated rounds to fill all bins. Extra rounds are harmless: they never overwrite a bin.
    batch_size = math.ceil(num_bins * (math.log(num_bins) + 2) / len(hashes))
    for start in range(0, num_bins, batch_size):
        round_hashes, values = _hash_for_rounds(
            hashes, np.arange(start, min(start + batch_size, num_bins))
        )
        np.minimum.at(
            sketch,
            (round_hashes % np.uint64(num_bins)).view(np.int64).ravel(),
            values.ravel(),
        )
        if sketch.max() != _EMPTY:
            return sketch
    empty_bins = np.flatnonzero(sketch == _EMPTY)
    sketch[empty_bins] = _hash_for_rounds(hashes, num_bins + empty_bins)[1].min(axis=1)
    return sketch


def band_keys(hashes: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per band of a set's sketch, or no keys for an empty set."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    # The sketch of a union is the element-wise minimum of its subsets' sketches.
    chunks = (
        hashes[start : start + SLICE_LENGTH]
        for start in range(0, len(hashes), SLICE_LENGTH)
    )
    sketch = reduce(
        np.minimum,
        (build_similarity_sketch(chunk, num_bands * rows_per_band) for chunk in chunks),
    )
    return mix64(sketch).reshape(num_bands, rows_per_band).sum(axis=1).view(np.int64)


def build_parity_bitmap(hashes: np.ndarray, words: int) -> np.ndarray:
    """Build a bitmap of 64-bit words. Each shingle flips one bit, so shared shingles cancel out."""
    flip_counts = np.bincount(
        (hashes % np.uint64(64 * words)).view(np.int64), minlength=64 * words
    )
    return np.packbits(flip_counts % 2).view(np.int64)


def choose_rows_per_band(
    similarity: float, num_bands: int, max_miss_rate: float
) -> int:
    """Return the largest band size whose miss rate at ``similarity`` is within the limit."""
    candidates = [
        rows
        for rows in range(1, 33)
        if (1 - similarity**rows) ** num_bands <= max_miss_rate
    ]
    if not candidates:
        raise ValueError(
            f"{num_bands} bands miss too many pairs of similarity {similarity}."
        )
    return candidates[-1]


def _encode_words(
    text: bytes, encode: Callable[[bytes], int], dtype: type
) -> np.ndarray:
    words = chain.from_iterable(chunk.lower().split() for chunk in _iter_slices(text))
    return np.fromiter(map(encode, words), dtype)


def _iter_slices(text: bytes) -> Iterator[bytes]:
    start = 0
    while match := _WHITE_SPACE.search(text, start + SLICE_LENGTH):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def _hash_for_rounds(
    hashes: np.ndarray, rounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rounds = rounds.astype(np.uint64)[:, None]
    round_hashes = mix64(hashes + rounds * GOLDEN_RATIO_64)
    return round_hashes, rounds << _VALUE_BITS | round_hashes >> (
        np.uint64(64) - _VALUE_BITS
    )
