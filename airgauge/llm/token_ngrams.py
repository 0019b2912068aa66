"""Hashed n-gram features over a text's tokens and word shapes.

A token is a run of letters and digits, of punctuation or of line breaks; all non-ASCII bytes count
as letters. Token n-grams ignore ASCII case and capture a text's topic. Shape n-grams capture its
style in any language: a word's shape encodes its character classes and approximate length, and a
token that repeats the previous one gets a special repeat marker.
"""

from collections.abc import Iterator

import numpy as np

from airgauge.llm.arrays import GOLDEN_RATIO_64, distinct, run_start_mask, mix64

HASH_BITS = 22
LONGEST_SPELT, LONGEST_SHAPED = 2, 4

# Chunk size in bytes. Only tokens longer than this are split across chunks.
SLICE_BYTES = 1 << 16

_SPACE, _WORD, _LINE_BREAK, _PUNCTUATION = range(4)
_DITTO = np.uint64(1 << 16)


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return _LINE_BREAK if byte == b"\n" else _SPACE
    return _WORD if byte.isalnum() or not byte.isascii() else _PUNCTUATION


_BYTES = [bytes([byte]) for byte in range(256)]
_KINDS = bytes(map(_classify_byte, _BYTES))
_TRAITS = bytes(
    byte.islower() + 2 * byte.isupper() + 4 * byte.isdigit() for byte in _BYTES
)


class NgramHasher:
    """Hashes texts of any length in bounded memory. Create one instance per task and reuse it."""

    def __init__(self) -> None:
        # The inverse powers make a token's polynomial hash independent of its start offset.
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._powers = np.cumprod(np.full(SLICE_BYTES, GOLDEN_RATIO_64))
        self._inverse_powers = np.cumprod(np.full(SLICE_BYTES, inverse))

    def __call__(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct hashes of a text's n-grams, each below ``2 ** HASH_BITS``."""
        features = np.zeros(0, np.int32)
        token_hashes = np.zeros(0, np.uint64)
        shapes = token_hashes
        for new_token_hashes, new_shapes in self._tokens(text):
            token_hashes = np.concatenate(
                [token_hashes[1 - LONGEST_SHAPED :], new_token_hashes]
            )
            shapes = np.concatenate([shapes[1 - LONGEST_SHAPED :], new_shapes])
            shapes[1:][token_hashes[1:] == token_hashes[:-1]] = _DITTO
            ngrams = [
                *_iter_ngram_hashes(token_hashes, LONGEST_SPELT),
                *_iter_ngram_hashes(~shapes, LONGEST_SHAPED),
            ]
            hashes = np.concatenate(ngrams) >> np.uint64(64 - HASH_BITS)
            features = distinct(np.concatenate([features, hashes.astype(np.int32)]))
        return features

    def _tokens(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token hashes and shape codes for each chunk of the text."""
        offset = 0
        while offset < len(text):
            chunk = text[offset : offset + SLICE_BYTES]
            kinds = np.frombuffer(chunk.translate(_KINDS), np.uint8)
            starts = np.flatnonzero(run_start_mask(kinds))
            if offset + len(chunk) < len(text) and len(starts) > 1:
                chunk, starts = chunk[: starts[-1]], starts[:-1]
            offset, kinds = offset + len(chunk), kinds[starts]

            terms = np.frombuffer(chunk.lower(), np.uint8) * self._powers[: len(chunk)]
            token_hashes = np.add.reduceat(terms, starts) * self._inverse_powers[starts]
            char_flags = np.frombuffer(chunk.translate(_TRAITS), np.uint8)
            char_flags = np.bitwise_or.reduceat(char_flags, starts)
            length_bits = np.frexp(np.diff(starts, append=len(chunk)))[1]
            word_shapes = (length_bits << 3 | char_flags).astype(np.uint64) + _DITTO
            shapes = np.where(kinds == _WORD, word_shapes, token_hashes)
            yield token_hashes[kinds != _SPACE], shapes[kinds != _SPACE]


def _iter_ngram_hashes(tokens: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    hashes = tokens = mix64(tokens)
    yield hashes
    for length in range(2, max_length + 1):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + tokens[length - 1 :]
        yield hashes
