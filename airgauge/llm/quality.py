"""A quality classifier: a support vector machine on n-grams scaled by naive Bayes ratios.

Each n-gram in a text is weighted by its log-count ratio, the log of its relative frequency in good
texts over that in bad texts (Wang and Manning). Feature vectors are L2-normalized so that short and
long documents are comparable. :mod:`~airgauge.llm.svm` minimizes the hinge loss on these vectors,
and a logistic calibration curve, fitted on held-out examples, converts margins to probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, row_number, xxhash64

from airgauge.llm.frames import materialize, text_bytes
from airgauge.llm.svm import Vectorize, fit_svm
from airgauge.llm.token_ngrams import HASH_BITS, NgramHasher
from airgauge.operators.scaling import repartition_if_small

THRESHOLD = 0.7

# Minimum document frequency for an n-gram to be used as a feature.
MIN_EXAMPLES = 3

# Every Nth example is held out from SVM training to fit the calibration curve.
CALIBRATION_STRIDE = 5

# With few calibration examples the slope stays near this prior, which maps a margin of 1 to 95%.
PRIOR_SLOPE = 3.0

_EXAMPLES_PER_TASK = 4000


@dataclass(frozen=True)
class QualityModel:
    """Sorted n-gram hashes, log-count ratios, SVM weights (bias last) and the calibration curve."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    slope: float = PRIOR_SLOPE
    offset: float = 0.0

    def margin(self) -> Column:
        """Return the SVM margin of ``text``, where positive means good quality.

        Null is treated as empty, and long texts are not truncated.
        """

        @arrow_udf("double")
        def margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorize = _make_vectorizer(self.ngrams, self.ratios)
            for texts in batches:
                vectors = (vectorize(text.as_py()) for text in texts)
                yield pa.array(
                    [self.weights[indices] @ values for indices, values in vectors],
                    pa.float64(),
                )

        return margins(text_bytes())

    def score(self) -> Column:
        """Return the calibrated probability that ``text`` is of good quality."""
        return 1 / (1 + exp(-self.slope * self.margin() - self.offset))


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, cost: float = 1.0
) -> QualityModel:
    """Train a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Training uses the full text of at most ``max_rows`` labelled documents, sampled by a hash of the
    id. ``cost`` weights the hinge loss relative to the L2 penalty.

    Labels with a null id or value, or with no matching document, are skipped. Conflicting labels
    resolve to 0. Examples are deduplicated by id, keeping the lexicographically smallest text. If
    the training split has fewer than two classes, every text is scored with the smoothed fraction
    of good labels, which is 0.5 for an empty table. Other columns are ignored.
    """
    sample = materialize(_sample_labelled_examples(docs, labels, max_rows))
    is_calibration = (col("number") + 1) % CALIBRATION_STRIDE == 0
    counts = np.zeros((2, 2))
    for split, label, count in (
        sample.groupBy(is_calibration.cast("int"), "label").count().collect()
    ):
        counts[split, label] = count
    if not counts[0].all():
        (n_bad, n_good), empty = counts.sum(axis=0), np.zeros(0, np.int32)
        return QualityModel(
            empty, empty, np.zeros(1), offset=math.log((n_good + 1) / (n_bad + 1))
        )

    train_set = sample.filter(~is_calibration)
    ngrams, ratios = compute_log_count_ratios(train_set)
    broadcast_features = docs.sparkSession.sparkContext.broadcast((ngrams, ratios))
    svm_fit = fit_svm(
        train_set,
        lambda: _make_vectorizer(*broadcast_features.value),
        len(ngrams) + 1,
        cost,
    )
    model = QualityModel(ngrams, ratios, svm_fit.weights)

    calibration_set = (
        sample.filter(is_calibration)
        .select("number", model.margin(), "label")
        .toArrow()
    )
    slope, offset = fit_calibration_curve(
        *(column.to_numpy() for column in calibration_set.sort_by("number").columns[1:])
    )
    return replace(model, slope=slope, offset=offset)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Null or empty texts are scored using only the bias. Null and duplicate ids are preserved,
    other columns are ignored, and an empty input produces no rows.
    """
    scores = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", model.score().alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows :func:`score_quality` predicts to be good, unchanged and without a shuffle."""
    return docs.filter(model.score() >= threshold)


def compute_log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams that meet ``MIN_EXAMPLES`` and their smoothed log-count ratios.

    Counts are pre-aggregated per partition. The hash space bounds the data collected to the driver.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher()
        doc_freqs = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                doc_freqs[label][hasher(text.as_py())] += 1
        for ngrams in np.array_split(
            np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32), 16
        ):
            yield pa.record_batch(
                [ngrams, *doc_freqs[:, ngrams]], ["ngram", "bad", "good"]
            )

    counts = (
        examples.mapInArrow(count_ngrams, "ngram int, bad int, good int")
        .groupBy("ngram")
        .agg(
            F.sum("bad").cast("int").alias("bad"),
            F.sum("good").cast("int").alias("good"),
        )
        .filter(col("bad") + col("good") >= MIN_EXAMPLES)
        .toArrow()
        .sort_by("ngram")
    )
    n_bad, n_good = (counts[name].to_numpy() + 1.0 for name in ("bad", "good"))
    return counts["ngram"].to_numpy(), np.log(
        n_good / n_good.sum() / (n_bad / n_bad.sum())
    )


def fit_calibration_curve(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the MAP slope and offset of a logistic curve, with unit-variance Gaussian priors.

    The slope is clamped to be positive, so a larger margin always gives a higher score.
    """
    features = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([PRIOR_SLOPE, 0.0])
    # Use an upper bound on the Hessian, so every step improves the fit without a line search.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    params, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-9:
        probabilities = (1 + np.tanh(features @ params / 2)) / 2
        step = inv_hessian_bound @ (
            features.T @ (labels - probabilities) + prior - params
        )
        params = params + step
    return max(float(params[0]), 1e-3), float(params[1])


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` examples, returning ``number``, ``label`` and ``text``."""
    hash_order = xxhash64("doc_id"), col("doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .orderBy(*hash_order)
        .limit(max_rows)
        .withColumn("number", row_number().over(Window.orderBy(*hash_order)) - 1)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = texts.groupBy("number", "label").agg(F.min("text").alias("text"))
    return sample.repartition(math.ceil(max_rows / _EXAMPLES_PER_TASK), "number")


def _make_vectorizer(ngrams: np.ndarray, ratios: np.ndarray) -> Vectorize:
    """Build a function mapping text to feature indices and values, ending with a 1 for the bias."""
    hasher = NgramHasher()
    index_by_hash = np.full(1 << HASH_BITS, -1, np.int32)
    index_by_hash[ngrams] = np.arange(len(ngrams))

    def vectorize(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        indices = index_by_hash.take(hasher(text))
        indices = indices[indices >= 0]
        values = ratios.take(indices)
        values = values / (math.sqrt(values @ values) or 1)
        return np.append(indices, len(ngrams)), np.append(values, 1.0)

    return vectorize
