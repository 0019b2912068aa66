"""Test the quality classifier and its SVM solver. The low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, when

from airgauge.llm import quality, queries, svm, token_ngrams
from airgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, corpus, make_edge_case_corpus, prose
from tests.support import assert_same_table, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
EXAMPLES_SCHEMA = "number int, label int, text binary"


def junk(seed, words):
    tokens = prose(seed, words).split()
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * words),
    ][seed % 3]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [prose(n, 40) if n % 4 else junk(n, 40) for n in range(240)]
    edge_case_labels = [(None, 1), (1, None), (0, 1), (4, 0), (999, 1), (2, 7)]
    return corpus(spark, texts), make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(240)] + edge_case_labels,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return quality.train(*labelled)


def reference_ngrams(text):
    """Return the set of unhashed token and shape n-grams in the text."""
    tokens = re.findall(rb"[A-Za-z0-9\x80-\xff]+|\n+|[^A-Za-z0-9\x80-\xff\s]+", text)
    lowercased = [token.lower() for token in tokens]
    shapes = []
    for i, token in enumerate(tokens):
        char_class_flags = [
            bool(re.search(pattern, token))
            for pattern in (b"[a-z]", b"[A-Z]", b"[0-9]")
        ]
        is_word = re.match(rb"[A-Za-z0-9\x80-\xff]", token)
        shape = (*char_class_flags, len(token).bit_length()) if is_word else token
        shapes.append("ditto" if i and lowercased[i] == lowercased[i - 1] else shape)
    return {
        (kind, *items[i : i + n])
        for kind, items, max_n in (("spelt", lowercased, 2), ("shape", shapes, 4))
        for n in range(1, max_n + 1)
        for i in range(len(items) - n + 1)
    }


def test_hash_overlap_matches_ngram_overlap_for_any_slice_size(monkeypatch):
    texts = [
        b"",
        b" ",
        b"Go go GO, go 4 it!!\n\n\xc3\xa9h go",
        b"it!! Go go",
        prose(1, 60).encode(),
    ]
    unsliced_hashes = list(map(token_ngrams.NgramHasher(), texts))
    for text, hashes in zip(texts, unsliced_hashes):
        for other_text, other_hashes in zip(texts, unsliced_hashes):
            shared_ngrams = reference_ngrams(text) & reference_ngrams(other_text)
            assert len(np.intersect1d(hashes, other_hashes)) == len(shared_ngrams)
    for slice_size in (10, 13, 64):
        monkeypatch.setattr(token_ngrams, "SLICE_BYTES", slice_size)
        assert all(
            map(np.array_equal, map(token_ngrams.NgramHasher(), texts), unsliced_hashes)
        )


def test_log_count_ratios_match_binarized_naive_bayes(spark):
    texts = [(prose(n % 9, 6) + " spam spam" * (n % 2) * n).encode() for n in range(60)]
    examples_df = make_df(
        spark, "text binary, label int", zip(texts, [1, 0] * 30)
    ).repartition(3)
    hasher = token_ngrams.NgramHasher()
    pos_counts, neg_counts = (
        Counter(np.concatenate(list(map(hasher, texts[i::2])))) for i in (0, 1)
    )
    vocabulary = sorted(
        ngram
        for ngram, count in (pos_counts + neg_counts).items()
        if count >= quality.MIN_EXAMPLES
    )
    p, q = (
        np.array([counts[ngram] + 1 for ngram in vocabulary])
        for counts in (pos_counts, neg_counts)
    )
    ngrams, ratios = quality.compute_log_count_ratios(examples_df)
    assert list(ngrams) == vocabulary and ratios == pytest.approx(
        np.log(p / p.sum()) - np.log(q / q.sum())
    )


@pytest.mark.parametrize("working_values", [10_000, 500])
def test_solver_matches_dense_reference_optimum(spark, working_values):
    rng, cost = np.random.default_rng(0), 0.05
    x = rng.normal(size=(150, 40)) * (rng.random((150, 40)) < 0.2)
    x[:, -1] = 1
    labels = (x[:, :5].sum(axis=1) + rng.normal(size=150) > 0).astype(int)
    examples_df = make_df(
        spark, EXAMPLES_SCHEMA, [(n, labels[n], bytes([n])) for n in range(150)]
    )
    vectors = {bytes([n]): (row.nonzero()[0], row[row != 0]) for n, row in enumerate(x)}
    fit = svm.fit_svm(examples_df, lambda: vectors.get, 40, cost, 1e-3, working_values)

    signed_x = x * (2 * labels - 1)[:, None]
    kernel = signed_x @ signed_x.T
    multipliers = np.zeros(150)
    step_size = 1 / np.linalg.norm(kernel, 2)
    for _ in range(20_000):
        multipliers = np.clip(
            multipliers + step_size * (1 - kernel @ multipliers), 0, cost
        )

    def objective(weights):
        return (
            weights @ weights / 2 + cost * np.maximum(0, 1 - signed_x @ weights).sum()
        )

    assert objective(fit.weights) == pytest.approx(
        objective(multipliers @ signed_x), rel=1.1e-3
    )
    assert fit.weights == pytest.approx(fit.multipliers @ signed_x, abs=1e-9)
    assert fit.multipliers.min() == 0 and fit.multipliers.max() == cost


def test_solver_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(svm, "MAX_ROUNDS", 1)
    vectors = {b"": (np.zeros(1, int), np.ones(1))}
    with pytest.raises(RuntimeError, match="gap"):
        svm.fit_svm(
            make_df(spark, EXAMPLES_SCHEMA, [(0, 1, b"")]), lambda: vectors.get, 1
        )


def test_calibration_recovers_parameters_and_defaults_to_prior():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(0.5 - 1.5 * margins))
    assert quality.fit_calibration_curve(margins, labels) == pytest.approx(
        (1.5, -0.5), abs=0.06
    )
    assert quality.fit_calibration_curve(margins[:0], labels[:0]) == (
        quality.PRIOR_SLOPE,
        0,
    )


def test_scores_match_formula_for_unseen_texts_of_any_length(spark, model):
    texts = [
        make_text(seed, num_words)
        for make_text in (junk, prose)
        for seed in (300, 301, 302)
        for num_words in (25, 30_000)
    ]
    _, scores, predicted = zip(
        *collect_sorted_rows(quality.score_quality(corpus(spark, texts), model))
    )
    assert predicted == (0,) * 6 + (1,) * 6
    for text, score in zip(texts, scores):
        vector = (
            np.isin(model.ngrams, token_ngrams.NgramHasher()(text.encode()))
            * model.ratios
        )
        margin = model.weights @ np.append(vector / np.linalg.norm(vector), 1)
        assert score == pytest.approx(
            1 / (1 + np.exp(-model.slope * margin - model.offset))
        )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scores_df = queries.quality_scores(spark, large_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    scores, predicted, labels = np.array(
        collect_sorted_rows(held_out_df, "score", "predicted", "quality")
    ).T
    assert ((0 <= scores) & (scores <= 1) & (predicted == (scores >= 0.7))).all()
    assert predicted[labels == 1].mean() > 0.98 and predicted[labels == 0].mean() < 0.1


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped_label = when(queries.held_out(4, 2), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = read_table(spark, tiny_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, tiny_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_table(
        *(queries.quality_scores(spark, str(path)) for path in (tiny_dir, tmp_path))
    )


def test_training_deduplicates_rows_and_respects_max_rows(labelled, model):
    docs_df, labels_df = labelled
    duplicates_df = docs_df.filter("doc_id = 4").withColumn(
        "text", explode(array_repeat("text", 100))
    )
    assert quality.train(
        docs_df.union(duplicates_df), labels_df
    ).weights == pytest.approx(model.weights)
    assert len(quality.train(docs_df, labels_df, max_rows=2).ngrams) == 0


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = make_edge_case_corpus(spark, [*EDGE_CASE_ROWS, (7, junk(1, 50))])
    empty_df = make_edge_case_corpus(spark, [])
    scores = collect_sorted_rows(quality.score_quality(docs_df, model))
    assert [row[0] for row in scores] == [None, -9, 1, 2, 3, 4, 5, 5, 6, 6, 7]
    assert scores[2][1:] == scores[3][1:] and all(0 < row[1] < 1 for row in scores)
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        row[:1] for row in scores[:-1] if row[2]
    ]
    assert quality.score_quality(empty_df, model).isEmpty()

    for train_df, labels, expected_score in (
        (empty_df, [], 1 / 2),
        (docs_df, [(1, 1), (6, 1)], 3 / 4),
    ):
        constant_model = quality.train(train_df, make_df(spark, LABELS_SCHEMA, labels))
        assert np.allclose(
            collect_sorted_rows(
                quality.score_quality(docs_df, constant_model), "score"
            ),
            expected_score,
        )
    blank_text_model = quality.train(
        docs_df, make_df(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
    )
    assert np.allclose(
        collect_sorted_rows(quality.score_quality(docs_df, blank_text_model), "score"),
        1 / 2,
    )
