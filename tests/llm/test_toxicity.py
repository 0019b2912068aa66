"""Test the toxicity classifier. The toxic terms are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, when

from airgauge.llm import queries, toxicity
from airgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, corpus, make_edge_case_corpus, prose
from tests.support import assert_same_table, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        f"{prose(n, 30)} {'xyzzwick' * (n % 4 == 0)} {prose(-n, 9)}" for n in range(200)
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (4, 1), (999, 1), (2, 7)]
    labels = [
        (doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)
    ] + edge_case_labels
    return corpus(spark, texts), make_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train(*labelled)


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    scores, predicted, labels = np.array(
        collect_sorted_rows(held_out_df, "score", "predicted", "toxic")
    ).T
    assert ((0 <= scores) & (scores <= 1) & (predicted == (scores >= 0.7))).all()
    assert predicted[labels == 1].mean() > 0.9 and predicted[labels == 0].mean() < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    labels_df = read_table(spark, tiny_dir, "labels")
    flipped_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_table(spark, tiny_dir, "documents")
    baseline_model, flipped_model = (
        queries.train_toxicity(docs_df, str(path)) for path in (tiny_dir, tmp_path)
    )
    assert len(baseline_model.weights) and baseline_model.weights == pytest.approx(
        flipped_model.weights
    )


def test_detects_single_toxic_term_in_long_text_regardless_of_position_or_case(
    spark, model
):
    long_text = prose(1, 60_000)
    slice_boundary_text = f"{long_text[: (1 << 18) - 6]} xyzzwick {long_text}"
    texts = [long_text, f"{long_text} (XyzzWick)", "XYZZWICK!", slice_boundary_text]
    scores = collect_sorted_rows(toxicity.score_toxicity(corpus(spark, texts), model))
    assert [row[2] for row in scores] == [0, 1, 1, 1]


def test_log_count_ratios_match_naive_bayes(labelled):
    docs_df, _ = labelled
    examples_df = docs_df.select(
        "text", (col("doc_id") % 4 == 0).cast("int").alias("label")
    )
    ratios = dict(
        zip(*toxicity._compute_log_count_ratios(examples_df.repartition(3), 150, 50))
    )
    (toxic_ngrams,) = toxicity.iter_ngram_hashes("xyzzwick")
    assert np.median([ratios[ngram] for ngram in toxic_ngrams]) == pytest.approx(
        np.log(51 / 52 * 152)
    )


def test_model_scores_match_dense_newton_reference(labelled, model):
    docs_df, _ = labelled
    ngram_hashes = [
        next(toxicity.iter_ngram_hashes(text))
        for _, text in collect_sorted_rows(docs_df)
    ]
    counts = np.array(
        [(hashes[:, None] == model.features).sum(axis=0) for hashes in ngram_hashes]
    )
    is_toxic = np.arange(200) % 4 == 0
    is_present = counts > 0
    ratios = np.log(
        (is_present[is_toxic].sum(axis=0) + 1)
        / 52
        / (is_present[~is_toxic].sum(axis=0) + 1)
        * 152
    )
    x = np.column_stack(
        [is_present * (1 + np.log(np.maximum(counts, 1))) * ratios, np.ones(200)]
    )
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.2] * len(ratios) + [0])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probabilities * (1 - probabilities)) @ x + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - is_toxic) + penalty @ weights
        )
    scores = [
        row[1] for row in collect_sorted_rows(toxicity.score_toxicity(docs_df, model))
    ]
    assert scores == pytest.approx(probabilities, abs=0.005)


def test_training_respects_max_rows(labelled):
    assert len(toxicity.train(*labelled, max_rows=3).features) == 0


def test_training_deduplicates_rows(labelled, model):
    docs_df, labels_df = labelled
    duplicates_df = docs_df.filter("doc_id = 4").withColumn(
        "text", explode(array_repeat("text", 100))
    )
    retrained_model = toxicity.train(docs_df.union(duplicates_df), labels_df)
    assert np.array_equal(retrained_model.features, model.features)
    assert retrained_model.weights == pytest.approx(model.weights, abs=1e-4)


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = make_edge_case_corpus(spark, [*EDGE_CASE_ROWS, (None, "xyzzwick")])
    scores = collect_sorted_rows(
        toxicity.score_toxicity(docs_df, model), "score", "predicted"
    )
    assert [predicted for _, predicted in scores] == [0] * len(EDGE_CASE_ROWS) + [
        1
    ] and scores[0][0] > 0
    assert_same_table(toxicity.drop_toxic(docs_df, model), make_edge_case_corpus(spark))

    empty_df = make_edge_case_corpus(spark, [])
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    assert toxicity.score_toxicity(empty_df, model).isEmpty()
    for labels_df, expected_score in (
        (empty_labels_df, 1 / 2),
        (make_df(spark, LABELS_SCHEMA, [(1, 0), (4, 0)]), 1 / 4),
    ):
        scores = collect_sorted_rows(
            toxicity.score_toxicity(docs_df, toxicity.train(docs_df, labels_df)),
            "score",
        )
        assert np.allclose(scores, expected_score)
