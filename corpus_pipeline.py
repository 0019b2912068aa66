"""Turn raw documents into training tokens: filter toxic text, deduplicate, mix sources, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All but the last return rows of ``docs`` unchanged,
including any extra columns. Null text is treated as empty, long texts are never truncated, and
empty input produces empty output. See each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession

from airgauge.llm import bpe, exact_copies, near_copies, queries, toxicity
from airgauge.llm.frames import materialize
from airgauge.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir``, classify each row independently and drop toxic rows."""
    return toxicity.drop_toxic(docs, queries.train_toxicity(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts differing only in whitespace, keeping the longest, then the smallest id."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and all rows with no id or no words."""
    return near_copies.drop_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the source weights. Null counts as a source."""
    sampling_plan, _ = queries.plan_source_mix(docs)
    return sampling_plan.sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``ids`` per row, verified by round-trip decoding."""
    return bpe.encode_texts(docs, bpe.Tokenizer(bpe.read_vocabulary()), verify=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
