"""Test repeated-substring detection and its Burrows-Wheeler transforms against brute force."""

import hashlib
import random
from collections import Counter
from operator import add

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airgauge.llm import bwt, queries, repeats
from airgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, corpus, make_edge_case_corpus, prose
from tests.support import collect_sorted_rows

byte_string_strategy = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"abababab"]), max_size=12
).map(b"".join)
shards_strategy = st.lists(
    st.lists(byte_string_strategy, min_size=1, max_size=4), min_size=1, max_size=4
)
thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def brute_force_remove_repeats(texts, length):
    """Return the removed byte spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    results = []
    for text, hashes in zip(texts, window_hashes):
        is_removed = np.zeros(len(text), bool)
        for start in (
            i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            is_removed[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (spans.tolist(), np.frombuffer(text, np.uint8)[~is_removed].tobytes())
        )
    return results


def count_repeated_words(texts, length):
    """Count the words in each text covered by a repeated n-gram of ``length`` words."""
    texts = [tuple(text.encode().split()) for text in texts]
    ngram_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(ngram_hash for hashes in ngram_hashes for ngram_hash in hashes)
    repeat_starts = [
        [i for i, ngram_hash in enumerate(hashes) if counts[ngram_hash] > 1]
        for hashes in ngram_hashes
    ]
    return [
        len({i for start in starts for i in range(start, start + length)})
        for starts in repeat_starts
    ]


def removed(docs_df, *args):
    rows = sorted(
        repeats.remove_repeated_substrings(docs_df, *args).collect(),
        key=lambda row: row.doc_id or 0,
    )
    return [([list(span) for span in row.spans], bytes(row.kept)) for row in rows]


def build_suffixes(strings, start_id=0):
    """Return all suffixes in text order.

    Each ends in a terminator that sorts before all bytes and the terminators of later strings.
    """
    indexed_strings = enumerate(strings, start_id)
    return [
        (*text[i:], string_id - 999)
        for string_id, text in indexed_strings
        for i in range(len(text) + 1)
    ]


@thorough_settings
@given(shards_strategy, st.integers(1, 30))
def test_bwt_merge_sorts_suffixes_and_flags_common_prefixes(shards, depth):
    transforms, suffixes = [bwt.transform(strings) for strings in shards], []
    for shard_id, (strings, transform) in enumerate(zip(shards, transforms)):
        shard_suffixes = build_suffixes(strings, 10 * shard_id)
        assert [shard_suffixes[i] for i in transform.positions] == sorted(
            shard_suffixes
        )
        suffixes += sorted(shard_suffixes)

    interleave, shares_prefix = bwt.merge(
        [transform.symbols for transform in transforms], depth
    )
    prefixes = [suffixes[i][:depth] for i in interleave]
    assert prefixes == sorted(suffix[:depth] for suffix in suffixes)
    assert shares_prefix.tolist() == [
        a == b for a, b in zip([None, *prefixes], prefixes)
    ]


def test_length_is_in_bytes_and_matches_do_not_cross_document_boundaries(spark):
    passage = prose(1, 99).encode("ascii", "ignore").decode()
    short_text = prose(2, 40)
    text_to_split = prose(3, 80)
    texts = [
        *[f"{n}{passage[:400]}{n}" for n in (1, 2)],
        *[f"{n}{passage[-399:]}{n}" for n in (3, 4)],
        *(text_to_split, text_to_split[:300], text_to_split[300:]),
        *("é" * 201, "è" * 200, f"{short_text} {short_text} {short_text}"),
    ]
    actual = removed(corpus(spark, texts))
    assert actual == brute_force_remove_repeats(texts, 400)
    assert [spans for spans, _ in actual[:9]] == [[[1, 401]]] * 2 + [[]] * 5 + [
        [[0, 402]],
        [],
    ]


@pytest.mark.parametrize("length, max_group", [(16, 1024), (50, 3), (400, 8)])
def test_removes_repeats_in_any_context_despite_anchor_skew(spark, length, max_group):
    rng = random.Random(length)
    passages = [
        prose(seed, num_words) for seed, num_words in enumerate((3, 12, 40, 70, 150))
    ]
    passages += ["ab" * 150, "\0" * 210]

    def sample_fragment():
        filler = prose(rng.getrandbits(30), rng.randrange(40))
        return rng.choice([filler, rng.choice(passages)[rng.randrange(9) :]])

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(7))) for _ in range(150)
    ]
    assert removed(
        corpus(spark, texts), length, max_group
    ) == brute_force_remove_repeats(texts, length)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = EDGE_CASE_ROWS[3][1]
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"{long_text[50_000:200_000]}!{long_text[-500:]}"),
        (11, "z" * 300_000),
    ]
    expected = brute_force_remove_repeats([row[1] for row in rows], 400)
    assert sorted(removed(make_edge_case_corpus(spark, rows))) == sorted(expected)
    assert repeats.remove_repeated_substrings(
        make_edge_case_corpus(spark, [])
    ).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        repeats.remove_repeated_substrings(make_edge_case_corpus(spark, []), length=8)


def test_query_hashes_remaining_text(spark, data_dir):
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            docs, brute_force_remove_repeats([text for _, text in docs], 400)
        )
    ]
    word_stats = [
        (n, n > 0) for n in count_repeated_words([text for _, text in docs], 51)
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == list(
        map(add, expected, word_stats)
    )


def test_finds_repeated_passages_of_short_words_ignoring_whitespace(spark):
    passage = [f"w{n}" for n in range(51)]
    short_passage = [f"v{n}" for n in range(50)]
    texts = [
        f"{prose(n, 9)} {separator.join(passage)} {prose(-n, 9)}"
        for n, separator in ((1, " "), (2, "\n "))
    ]
    texts += [f"{prose(n, 9)} {' '.join(short_passage)}" for n in (3, 4)] + [None, ""]
    actual = collect_sorted_rows(repeats.find_repeated_words(corpus(spark, texts)))
    assert actual == [
        (0, 69, 51),
        (1, 69, 51),
        (2, 59, 0),
        (3, 59, 0),
        (4, 0, 0),
        (5, 0, 0),
    ]
