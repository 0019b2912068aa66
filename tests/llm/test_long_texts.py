"""Test that processing long texts in slices bounds memory usage without changing results."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airgauge.llm import bpe, exact_copies, sketches, splitting
from tests.llm.support import prose

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def reference_shingles(text: bytes, size: int) -> set:
    words = text.lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    }


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@settings(deadline=None, max_examples=500)
@given(st.text(" \n\u00a0'srelé漢1²?.", max_size=60), st.integers(2, 7))
def test_slicing_preserves_pretokenization(text, slice_length):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(splitting, "SLICE_LENGTH", slice_length)
        pieces_per_slice = [
            splitting.split(text_slice).to_pylist()
            for text_slice in splitting.iter_slices(text)
        ]
    assert sum(pieces_per_slice, []) == splitting.split(text).to_pylist()


def test_slicing_preserves_token_ids_across_batches(monkeypatch):
    tokenizer = bpe.Tokenizer([*BYTE_TOKENS, b"an", b" an", b"be", b"anbe"])
    texts = [
        "",
        prose(1, 500),
        "",
        "",
        prose(2, 3),
        "an" * 200,
        prose(3, 300).replace(" ", "。"),
    ]
    expected_ids = list(map(tokenizer.encode, texts))
    monkeypatch.setattr(splitting, "SLICE_LENGTH", 50)
    monkeypatch.setattr(bpe, "MAX_WAITING_BYTES", 700)
    assert list(tokenizer.encode_all(texts)) == expected_ids
    assert max(map(len, splitting.iter_slices(texts[-1]))) < 100


@pytest.mark.parametrize("kind", ["prose", "zeros", "letters"])
def test_slicing_preserves_chunk_boundaries(monkeypatch, kind):
    text = {"prose": prose(4, 20_000), "zeros": "\0" * 99_999, "letters": "a" * 99_999}[
        kind
    ]
    expected_chunks = list(exact_copies.split_content_defined_chunks(text.encode()))
    monkeypatch.setattr(exact_copies, "SLICE_BYTES", exact_copies.MAX_CHUNK + 1)
    assert (
        list(exact_copies.split_content_defined_chunks(text.encode()))
        == expected_chunks
    )


def test_slicing_preserves_shingle_hashes_and_band_keys(monkeypatch):
    text = prose(5, 2000).title().encode()
    hashes = sketches.hash_shingles(text, 5)
    bands = sketches.band_keys(hashes, 32, 6)
    monkeypatch.setattr(sketches, "SLICE_LENGTH", 13)
    assert np.array_equal(sketches.hash_shingles(text, 5), hashes)
    assert np.array_equal(sketches.band_keys(hashes, 32, 6), bands)


@pytest.mark.parametrize("size", [1, 3, 5, 30])
def test_shingle_overlap_matches_set_intersection(size):
    rng = random.Random(size)
    for _ in range(300):
        vocabulary = ["A", "a", *prose(6, rng.choice([1, 400])).split()]
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 4, 5, 40, 600]))
        edited_words = words[: rng.randint(1, len(words))] + words[rng.randrange(50) :]
        texts = [" ".join(word_list).encode() for word_list in (words, edited_words)]
        left_shingles, right_shingles = (
            reference_shingles(text, size) for text in texts
        )
        expected = (
            len(left_shingles & right_shingles),
            len(left_shingles),
            len(right_shingles),
        )
        assert sketches.count_shingle_overlap(*texts, size) == expected


def test_peak_memory_is_a_small_multiple_of_text_size():
    text = prose(7, 100_000) * 6
    data = text.encode()
    splitting.split("é")
    assert measure_peak_bytes(
        lambda: list(map(splitting.split, splitting.iter_slices(text)))
    ) < 4 * len(data)
    assert measure_peak_bytes(
        lambda: sum(map(len, exact_copies.split_content_defined_chunks(data)))
    ) < len(data)
    assert measure_peak_bytes(lambda: sketches.hash_shingles(data, 5)) < 5 * len(data)
