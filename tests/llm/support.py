"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airgauge.llm.tables import DOCUMENTS_SCHEMA
from tests.support import make_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    key Key_ repeat salt size count score predicted kept ids first end cell plan rate copies before
    node bucket tokens spans recipe label features tokenizer shard length
""".split()


def prose(seed: int, words: int) -> str:
    """Generate random text that shares no long word sequence with texts from other seeds."""
    rng = random.Random(seed)
    syllables = "an be co de el fa gi ho in ju ka lo mu né op qü ra si tu vo".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))


# Covers a null in each column, blank and very long texts, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\n\v\f\r", "en", None, 6),
    (4, prose(4, 60_000), "de", "books", 1),
    (5, prose(5, 90), "en", "web", 1),
    (5, prose(5, 90), "en", "web", 1),
    (6, prose(6, 90), "en", "web", 1),
    (6, prose(7, 90), "en", "web", 1),
    (None, prose(8, 90), "en", "web", 1),
    (-9, "\x00 \U0001f600   İß", "xx", "", 1),
]


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def make_edge_case_corpus(
    spark: SparkSession, rows: Iterable[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    """Build a documents DataFrame with all ``CONFLICTING_COLUMNS`` added."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS}
    )


def run_documents_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
