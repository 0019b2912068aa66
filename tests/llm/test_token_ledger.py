"""Test token counts and their incrementally maintained totals."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from airgauge.llm.bpe import Tokenizer
from airgauge.llm.token_ledger import (
    TokenLedger,
    bpe_counter,
    compute_token_deltas,
    token_counts,
)
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_corpus
from tests.support import make_df, collect_sorted_rows

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens bigint, old_tokens bigint"
)
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def changes(spark, **rows_by_type):
    return compute_token_deltas(
        **{
            change_type: make_df(spark, COUNTS_SCHEMA, rows)
            for change_type, rows in rows_by_type.items()
        }
    )


def test_totals_match_full_recompute_after_each_batch(spark, out):
    rng, ledger, current_rows = random.Random(1), TokenLedger(spark, out), []
    for batch_id in range(4):
        rng.shuffle(current_rows)
        deleted, rows_to_update, current_rows = (
            current_rows[:8],
            current_rows[8:16],
            current_rows[16:],
        )
        updated = [(*row[:3], rng.randrange(99), row[3]) for row in rows_to_update]
        column_values = (["web", "books", None], ["en", None], ["v1", "v2"], range(99))
        inserted = [tuple(map(rng.choice, column_values)) for _ in range(20)]
        current_rows += inserted + [row[:4] for row in updated]
        assert ledger.commit(
            batch_id,
            changes(spark, inserted=inserted, deleted=deleted, revised=updated),
        )

        doc_counts = Counter(row[:3] for row in current_rows)
        expected = {
            (*key, n, sum(row[3] for row in current_rows if row[:3] == key))
            for key, n in doc_counts.items()
        }
        assert set(collect_sorted_rows(ledger.totals())) == expected


def test_commit_is_idempotent_even_for_late_replays(spark, out):
    batch_df = changes(spark, inserted=[("web", "en", "v1", 5)] * 2)
    results = [
        TokenLedger(spark, out).commit(batch_id, batch_df)
        for batch_id in ("a/1", "a/1", "b", "a/1")
    ]
    assert results == [True, False, True, False]
    assert collect_sorted_rows(TokenLedger(spark, out).totals()) == [
        ("web", "en", "v1", 4, 20)
    ]


def test_interrupted_or_rejected_commit_preserves_totals_and_can_be_retried(spark, out):
    ledger = TokenLedger(spark, out)
    row = ("web", "en", "v1", 5)
    ledger.commit(1, changes(spark, inserted=[row]))
    with pytest.raises(PySparkException, match="does not fit"):
        ledger.commit(2, changes(spark, deleted=[row, row]))
    ledger.commit(3, changes(spark, inserted=[row]))
    (max(Path(out).iterdir()) / "_SUCCESS").unlink()
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 5)]

    assert ledger.commit(3, changes(spark, inserted=[row]))
    assert ledger.commit(2, changes(spark, deleted=[row, row]))
    assert ledger.totals().isEmpty()


def test_commit_ignores_extra_columns(spark, out):
    batch_df = changes(spark, inserted=[("web", "en", "v1", 5)]).selectExpr(
        "'own' AS level", "*"
    )
    assert TokenLedger(spark, out).commit(1, batch_df)
    assert collect_sorted_rows(TokenLedger(spark, out).totals()) == [
        ("web", "en", "v1", 1, 5)
    ]


def test_subtotals_distinguish_null_source_from_rollup(spark, out):
    ledger = TokenLedger(spark, out)
    ledger.commit(
        1, changes(spark, inserted=[("web", "en", "v1", 5), (None, "en", "v1", 2)])
    )
    assert collect_sorted_rows(ledger.subtotals(), "level", "source", "tokens") == [
        ("lang,tokenizer", None, 7),
        ("source,lang,tokenizer", None, 2),
        ("source,lang,tokenizer", "web", 5),
        ("source,tokenizer", None, 2),
        ("source,tokenizer", "web", 5),
        ("tokenizer", None, 7),
    ]


def test_bpe_counter_handles_long_words_and_whitespace_runs():
    vocabulary = [*BYTE_TOKENS, b"  ", b" a", b"aa"]
    count_tokens = bpe_counter(vocabulary)
    tokenizer = Tokenizer(vocabulary)
    for run_length in (999, 1000, 1001, 1002, 2001):
        for text in (
            " " * run_length,
            f"a{' ' * run_length}a",
            "\n" * run_length + "a" * run_length,
        ):
            assert count_tokens(text) == len(tokenizer.encode(text)) // 4
    assert count_tokens(" " * 2_000_001 + "a" * 1_000_001) == 1_000_000 + 1 + 500_000


def test_handles_edge_cases_and_empty_input(spark, out):
    token_counters = {
        "bytes": bpe_counter(BYTE_TOKENS),
        "merged": bpe_counter([*BYTE_TOKENS, b"be"]),
    }
    ledger = TokenLedger(spark, out)
    assert ledger.commit(
        "none",
        compute_token_deltas(
            token_counts(make_edge_case_corpus(spark, []), token_counters)
        ),
    )
    assert ledger.totals().isEmpty()

    ledger.commit(
        "odd",
        compute_token_deltas(
            token_counts(make_edge_case_corpus(spark), token_counters)
        ),
    )
    corpus_bytes = "".join(row[1] or "" for row in EDGE_CASE_ROWS).encode()
    assert collect_sorted_rows(
        ledger.totals().groupBy("tokenizer").sum("documents", "tokens")
    ) == [
        ("bytes", len(EDGE_CASE_ROWS), len(corpus_bytes)),
        ("merged", len(EDGE_CASE_ROWS), len(corpus_bytes) - corpus_bytes.count(b"be")),
    ]
