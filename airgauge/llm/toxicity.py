"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature is the sublinear term frequency of a hashed n-gram, ``1 + ln(count)``, multiplied by
its log-count ratio between toxic and clean texts. Regularisation then favours the n-grams that are
informative under naive Bayes. Counts are not normalised by length, so toxic content is not diluted
in a long text.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    log,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgauge.llm.arrays import GOLDEN_RATIO_64, distinct
from airgauge.llm.frames import pieces, materialize, sanitized_text
from airgauge.operators.scaling import repartition_if_small

SHORTEST, LONGEST = 4, 7
HASH_BITS = 22
THRESHOLD = 0.7
MAX_STEPS = 1000

# An n-gram is selected if its G statistic is at least this factor times the log of the example
# count. Larger training sets have more n-grams, so more of them correlate with a class by chance.
EVIDENCE_FACTOR = 3.0
MIN_LOG_RATIO = 1.0

_SLICE_SIZE = 1 << 18
_SPARSE_VECTOR_TYPE = 0
_TRAINING_ROWS_PER_TASK = 4000
_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights premultiplied by log-count ratios, and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic.

        Null is treated as an empty string, and long texts are not truncated.
        """

        @arrow_udf("double")
        def compute_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorize = _make_vectorizer(self.features)
            for texts in batches:
                vectors = (vectorize(text.as_py()) for text in texts)
                yield pa.array(
                    [self.weights[indices] @ values for indices, values in vectors],
                    pa.float64(),
                )

        return 1 / (1 + exp(-compute_margin(sanitized_text()) - self.intercept))


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, l2_penalty: float = 0.2
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples at most ``max_rows`` labels by a hash of the id, and uses every n-gram that
    discriminates between the classes. ``l2_penalty`` is relative to the summed loss.

    Labels with a null id, a null value or no matching document are skipped, and an id with
    conflicting labels is treated as toxic. Duplicate rows count as one example. With fewer than two
    classes, the model scores every text with the smoothed share of toxic labels, which is 0.5 for
    empty input. Other columns are ignored.
    """
    sampled_labels = (
        labels.where(col("toxic").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    examples = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .select("text", "label")
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    num_clean = class_counts.get(0, 0)
    num_toxic = class_counts.get(1, 0)

    examples = examples.repartition(
        1 + (num_clean + num_toxic) // _TRAINING_ROWS_PER_TASK
    )
    features = ratios = np.zeros(0, int)
    if num_clean and num_toxic:
        features, ratios = _compute_log_count_ratios(examples, num_clean, num_toxic)
    if not len(features):
        return ToxicityModel(
            features, np.zeros(0), math.log((num_toxic + 1) / (num_clean + 1))
        )

    vectors = materialize(_build_scaled_vectors(examples, features, ratios))
    # Standardisation would undo the log-count ratio scaling.
    lr_model = LogisticRegression(
        regParam=l2_penalty / (num_clean + num_toxic),
        standardization=False,
        maxIter=MAX_STEPS,
        tol=1e-4,
    ).fit(vectors)
    if lr_model.summary.totalIterations >= MAX_STEPS:
        raise RuntimeError(f"The weights did not settle within {MAX_STEPS} steps.")
    return ToxicityModel(
        features, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each input row.

    ``predicted`` is 1 if the score is at least ``threshold``. Null and duplicate ids are preserved,
    other columns are ignored, and empty input gives an empty result.
    """
    scores = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", model.score().alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.where(model.score() < threshold)


def iter_ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams in chunks of bounded size, ignoring case and punctuation."""
    normalized = f" {text.lower().encode().translate(_SEPARATORS).decode()} "
    for start in range(0, len(normalized), _SLICE_SIZE):
        chunk = normalized[start : start + _SLICE_SIZE + LONGEST - 1].encode(
            "utf-32-le"
        )
        code_points = np.frombuffer(chunk, "<u4").astype(np.uint64)
        hashes = code_points * GOLDEN_RATIO_64
        ngram_hashes = []
        for length in range(2, LONGEST + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * GOLDEN_RATIO_64
            if length >= SHORTEST:
                ngram_hashes.append(hashes[:_SLICE_SIZE])
        yield (np.concatenate(ngram_hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _make_vectorizer(
    features: np.ndarray,
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps a text to its feature indices and sublinear term frequencies."""
    feature_mask = np.zeros(1 << HASH_BITS, bool)
    feature_mask[features] = True

    def vectorize(text: str) -> tuple[np.ndarray, np.ndarray]:
        matches = np.concatenate(
            [hashes[feature_mask.take(hashes)] for hashes in iter_ngram_hashes(text)]
        )
        unique_hashes, counts = np.unique(matches, return_counts=True)
        return np.searchsorted(features, unique_hashes), 1 + np.log(counts)

    return vectorize


def _build_scaled_vectors(
    examples: DataFrame, features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Build each example's ``label`` and scaled sparse ``features`` vector in Arrow batches."""
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    row_type = pa.struct(to_arrow_schema(schema))

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectorize = _make_vectorizer(features)
        for chunk in pieces(batches):
            vectors = map(vectorize, chunk["text"].to_pylist())
            sparse = [
                (_SPARSE_VECTOR_TYPE, len(ratios), indices, values * ratios[indices])
                for indices, values in vectors
            ]
            rows = list(zip(chunk["label"].to_pylist(), sparse))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return examples.mapInArrow(vectorize_batches, schema)


def _compute_log_count_ratios(
    examples: DataFrame, num_clean: int, num_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of discriminative n-grams and their naive Bayes log-count ratios."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            for text, label in zip(*batch.columns):
                chunks = [
                    distinct(hashes.astype(np.int32))
                    for hashes in iter_ngram_hashes(text.as_py())
                ]
                doc_freqs[label.as_py()][np.concatenate(chunks)] += 1
        for indices in np.array_split(
            np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32), 16
        ):
            yield pa.record_batch(
                [indices, *doc_freqs[:, indices]], ["feature", "clean", "toxic"]
            )

    def log_likelihood(doc_freq: Column, num_docs: int) -> Column:
        return sum(
            coalesce(n * log(n / num_docs), lit(0.0))
            for n in (doc_freq, num_docs - doc_freq)
        )

    clean_freq = F.sum("clean")
    toxic_freq = F.sum("toxic")
    per_class_loglik = log_likelihood(clean_freq, num_clean) + log_likelihood(
        toxic_freq, num_toxic
    )
    g_statistic = 2 * (
        per_class_loglik
        - log_likelihood(clean_freq + toxic_freq, num_clean + num_toxic)
    )
    log_ratio = log(
        (toxic_freq + 1) / (num_toxic + 2) / ((clean_freq + 1) / (num_clean + 2))
    )
    min_g_statistic = EVIDENCE_FACTOR * math.log(num_clean + num_toxic)
    selected_features = (
        examples.mapInArrow(count_doc_freqs, "feature int, clean int, toxic int")
        .groupBy("feature")
        .agg(g_statistic.alias("evidence"), log_ratio.alias("ratio"))
        .where((col("evidence") >= min_g_statistic) & (F.abs("ratio") >= MIN_LOG_RATIO))
        .drop("evidence")
        .toArrow()
        .sort_by("feature")
    )
    return (
        selected_features["feature"].to_numpy(),
        selected_features["ratio"].to_numpy(),
    )
