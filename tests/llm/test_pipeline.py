"""Test the pipeline stages end to end and individually on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from airgauge.llm import bpe
from airgauge.llm.frames import materialize
from airgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_corpus
from tests.llm.test_near_copies import brute_force_near_duplicates
from tests.support import assert_same_table, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, tiny_dir):
    stage_dfs = [read_table(spark, tiny_dir, "documents")]
    for stage in STAGES.values():
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tiny_dir)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    labels = dict(
        collect_sorted_rows(read_table(spark, tiny_dir, "labels"), "doc_id", "toxic")
    )
    assert {
        labels[doc_id] for doc_id, _ in set(raw) - set(non_toxic) if doc_id in labels
    } == {1}
    normalized_texts = [b"".join(text.encode().split()) for _, text in non_toxic]
    assert set(exact_deduped) < set(non_toxic) and len(exact_deduped) == len(
        set(normalized_texts)
    )
    reference_rows = brute_force_near_duplicates(
        [text for _, text in exact_deduped], 5, 80
    )
    assert (
        near_deduped
        == [
            row for row, reference in zip(exact_deduped, reference_rows) if reference[3]
        ]
        != exact_deduped
    )
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2, 3}

    tokenizer = bpe.Tokenizer(bpe.read_vocabulary())
    assert collect_sorted_rows(stage_dfs[-1], "doc_id", "ids") == [
        (doc_id, tokenizer.encode(text)) for doc_id, text in mixed
    ]
    assert_same_table(corpus_pipeline.run(spark, tiny_dir), stage_dfs[-1])


@pytest.mark.parametrize(
    "name, rows, dropped",
    [
        ("toxicity", 10, set()),
        ("exact_dedup", 7, {1, 2}),
        ("near_dedup", 9, set()),
        ("mix_sources", 25, {3}),
        ("bpe_encode", 10, set()),
    ],
)
def test_handles_edge_cases_and_empty_input(spark, tiny_dir, name, rows, dropped):
    docs_df = make_edge_case_corpus(spark, EDGE_CASE_ROWS)
    result_df = materialize(STAGES[name](spark, docs_df, tiny_dir))
    assert result_df.count() == rows
    assert {row[0] for row in EDGE_CASE_ROWS} - {
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    } == dropped
    if name != "bpe_encode":
        assert (
            result_df.columns == docs_df.columns
            and result_df.subtract(docs_df).isEmpty()
        )
    assert STAGES[name](spark, make_edge_case_corpus(spark, []), tiny_dir).isEmpty()
