"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airgauge.llm import bpe, queries, splitting
from airgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_corpus, prose
from tests.support import make_df, collect_sorted_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'slé1=.霧😀\x00",
    "  ",
    "ll",
    "the",
    "ing",
    "<|endoftext|>",
]

texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()
thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "", pat_str=splitting.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    tokens = bpe.read_vocabulary(request.param)
    return bpe.Tokenizer(tokens), make_reference_encoder(tokens)


@thorough_settings
@given(text=texts)
def test_encoding_matches_reference_and_round_trips(encoders, text):
    tokenizer, reference_encode = encoders
    assert tokenizer.encode(text) == reference_encode(text)
    assert tokenizer.decode(reference_encode(text)) == text.encode()


def test_pretokenization_matches_tiktoken_for_every_character():
    # These tokens form only if a letter, digit or punctuation mark shares a piece with the next character.
    tokens = BYTE_TOKENS + [
        prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTE_TOKENS
    ]
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE1000),
        0x10FFFF,
    ]
    tokenizer = bpe.Tokenizer(tokens)
    reference_encode = make_reference_encoder(tokens)
    for prefix in "a1!":
        text = "\n".join(prefix + chr(code_point) for code_point in code_points)
        matches_reference = tokenizer.encode(text) == reference_encode(text)
        assert matches_reference, prefix


def test_concatenated_tokens_and_long_runs_match_reference(encoders):
    tokenizer, reference_encode = encoders
    rng = random.Random(1)
    words = [token.strip().decode(errors="ignore") for token in tokenizer.merges.tokens]
    concatenated = " ".join("".join(rng.choices(words, k=3)) for _ in range(20_000))
    for text in (
        concatenated,
        "a" * 3001,
        "=" * 3001,
        " " * 300,
        "ab" * 999,
        "0" * 777,
    ):
        assert tokenizer.encode(text) == reference_encode(text)


@pytest.mark.parametrize("seed", range(20))
def test_small_vocabularies_with_overlapping_tokens_match_reference(seed):
    rng = random.Random(seed)
    tokens = list(BYTE_TOKENS)
    text = "".join(rng.choices("ab", [3, 1], k=2000))
    while len(tokens) < 290:
        ids = np.frombuffer(make_reference_encoder(tokens)(text), "<u4")
        index = rng.randrange(len(ids) - 1)
        tokens.append(tokens[ids[index]] + tokens[ids[index + 1]])
    assert bpe.Tokenizer(tokens).encode(text[::-1]) == make_reference_encoder(tokens)(
        text[::-1]
    )


def test_prefix_table_matches_reference_after_appends_and_edits(encoders):
    tokenizer, reference_encode = encoders
    word = "unconstitutionallyish"
    table = bpe.PrefixTable(tokenizer.merges)
    prefixes = [word[:end] for end in range(1, len(word) + 1)]
    for piece in [*prefixes, "unconventionallyish", "", word]:
        table.update(piece.encode())
        assert table.ids() == np.frombuffer(reference_encode(piece), "<u4").tolist()
    assert table.last_tokens[1:] == [
        np.frombuffer(reference_encode(prefix), "<u4")[-1] for prefix in prefixes
    ]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    tokenizer, reference_encode = encoders
    monkeypatch.setattr(bpe, "MAX_ENTRIES", 50)
    monkeypatch.setattr(bpe, "MAX_WAITING_BYTES", 500)
    batch = [prose(seed, seed) for seed in range(40)]
    assert list(tokenizer.encode_all(batch)) == list(map(reference_encode, batch))


@thorough_settings
@given(head=texts, old=texts, tail=texts, new=texts)
def test_edit_matches_full_reencoding(encoders, head, old, tail, new):
    tokenizer, reference_encode = encoders
    edited_ids = tokenizer.edit(
        reference_encode(head + old + tail), len(head), len(head + old), new
    )
    assert edited_ids == reference_encode(head + new + tail)


def test_apply_edits_updates_stored_token_ids(spark):
    tokenizer = bpe.Tokenizer(bpe.read_vocabulary())
    ids = tokenizer.encode("one two thre")
    edits = [
        (0, ids, None, None, "e"),
        (1, ids, 3, 7, None),
        (2, ids, 0, None, "n"),
        (3, None),
    ]
    schema = "doc_id bigint, ids binary, start int, end int, replacement string"
    edited_rows = collect_sorted_rows(
        bpe.apply_edits(make_df(spark, schema, edits), tokenizer), "doc_id", "ids"
    )
    expected = ["one two three", "one thre", "none two thre", ""]
    assert edited_rows == list(enumerate(map(tokenizer.encode, expected)))


def test_rejects_invalid_vocabularies_and_token_ids():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer(BYTE_TOKENS[1:])
    with pytest.raises(IndexError):
        bpe.Tokenizer(BYTE_TOKENS).decode(np.array([256], "<u4").tobytes())


def test_handles_edge_case_rows_and_empty_input(spark):
    tokenizer = bpe.Tokenizer(bpe.read_vocabulary())
    encoded_df = bpe.encode_texts(make_edge_case_corpus(spark), tokenizer, verify=True)
    decoded_rows = collect_sorted_rows(
        bpe.decode_ids(encoded_df, tokenizer), "doc_id", "decoded"
    )
    assert sorted(decoded_rows, key=str) == sorted(
        [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS], key=str
    )
    assert bpe.encode_texts(make_edge_case_corpus(spark, []), tokenizer).isEmpty()
    rows_without_doc_id = collect_sorted_rows(
        bpe.decode_ids(encoded_df.select("ids"), tokenizer)
    )
    assert rows_without_doc_id == sorted(row[1:] for row in decoded_rows)


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, data_dir):
    reference_encode = make_reference_encoder(bpe.read_vocabulary())
    expected = [
        (
            doc_id,
            len(reference_encode(text)) // 4,
            *[
                hashlib.sha256(data).hexdigest()
                for data in (reference_encode(text), text.encode())
            ],
        )
        for doc_id, text in collect_sorted_rows(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(queries.token_round_trip(spark, data_dir)) == expected
