"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so each batch of inserts, deletes and updates is aggregated into a small delta
and added to the latest totals. No document is read twice, and commit cost scales with batch size.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    grouping,
    inline,
    lit,
    raise_error,
    when,
)

from airgauge import workspace
from airgauge.llm.frames import map_rows, sanitized_text
from airgauge.llm.splitting import SPLIT_PATTERN
from airgauge.operators.scaling import repartition_if_small

GROUP_KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)

# Equivalent to SPLIT_PATTERN, but matches whitespace in chunks to keep tiktoken's stack small.
_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{1000}(?=\s\s))*+\s+(?!\S)")


def bpe_counter(vocab: Sequence[bytes]) -> Callable[[str], int]:
    """Return a function that counts a text's tokens using a byte-level BPE vocabulary."""
    ranks = {token: rank for rank, token in enumerate(vocab) if token}
    encoding = tiktoken.Encoding(
        "own", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def token_counts(
    docs: DataFrame, tokenizers: Mapping[str, Callable[[str], int]]
) -> DataFrame:
    """Count tokens for each input row and tokenizer version.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``. Null text has no
    tokens, and long text is counted in full. Null and duplicate ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """

    def count_row_tokens(doc_id: int, source: str, lang: str, text: str) -> tuple:
        return (
            doc_id,
            source,
            lang,
            [(name, count(text)) for name, count in tokenizers.items()],
        )

    texts_df = docs.select(
        col("doc_id").cast("bigint"), "source", "lang", sanitized_text()
    )
    schema = """
        doc_id bigint, source string, lang string,
        counts array<struct<tokenizer: string, n_tokens: bigint>>
    """
    counts_df = map_rows(repartition_if_small(texts_df), count_row_tokens, schema)
    return counts_df.select("doc_id", "source", "lang", inline("counts"))


def compute_token_deltas(
    inserted: DataFrame | None = None,
    deleted: DataFrame | None = None,
    revised: DataFrame | None = None,
) -> DataFrame:
    """Convert :func:`token_counts` rows into signed ``documents`` and ``tokens`` deltas.

    Revised rows also need ``old_tokens``, the count that ``n_tokens`` replaces. Pass a change of
    source or language as a delete plus an insert. Null counts are treated as 0.
    """
    new_tokens, old_tokens = (
        coalesce(name, lit(0)).cast("bigint") for name in ("n_tokens", "old_tokens")
    )
    changes = (
        (inserted, 1, new_tokens),
        (deleted, -1, -new_tokens),
        (revised, 0, new_tokens - old_tokens),
    )
    delta_dfs = [
        df.select(
            *GROUP_KEYS, lit(doc_delta).alias("documents"), token_delta.alias("tokens")
        )
        for df, doc_delta, token_delta in changes
        if df is not None
    ]
    return reduce(DataFrame.unionByName, delta_dfs)


class TokenLedger:
    """Versioned token totals in a directory, supporting a single writer and concurrent readers.

    Each commit writes a snapshot to a subdirectory named by version number and batch id hash. It
    only becomes visible once Spark marks the write complete, so interrupted commits have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def totals(self) -> DataFrame:
        """Return the latest totals per source, language and tokenizer, including null keys."""
        latest_version = self._latest(workspace.entries(self.spark, self.folder))
        if latest_version is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self.folder}/{latest_version}"
        )

    def subtotals(self) -> DataFrame:
        """Return each tokenizer's totals per ``level``: source and language, either, or overall."""
        grouped_keys = [when(grouping(key) == 0, key) for key in GROUP_KEYS]
        return (
            self.totals()
            .groupingSets(
                [GROUP_KEYS, GROUP_KEYS[1:], GROUP_KEYS[::2], GROUP_KEYS[2:]],
                *GROUP_KEYS,
            )
            .agg(concat_ws(",", *grouped_keys).alias("level"), *_sums())
        )

    def commit(self, batch_id: str | int, changes: DataFrame) -> bool:
        """Apply :func:`compute_token_deltas` output, or return False if already committed.

        Rows are not deduplicated, and an empty batch is recorded like any other. Keys with no
        documents left are removed. A batch that subtracts more than a key's totals fails and leaves
        the totals unchanged. Other columns are ignored.
        """
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        versions = workspace.entries(self.spark, self.folder)
        if self._latest([name for name in versions if name.endswith(batch_hash)]):
            return False

        documents = col("documents")
        tokens = col("tokens")
        is_invalid = (documents < 0) | (tokens < 0) | ((documents == 0) & (tokens > 0))
        error_message = concat_ws(
            " ", lit(f"Batch {batch_id} does not fit the totals of"), *GROUP_KEYS
        )
        delta_df = changes.select(*GROUP_KEYS, documents, tokens)
        merged_df = (
            self.totals().unionByName(delta_df).groupBy(*GROUP_KEYS).agg(*_sums())
        )
        validated_df = merged_df.filter(
            when(is_invalid, raise_error(error_message)).otherwise(documents > 0)
        )
        validated_df.write.parquet(f"{self.folder}/{len(versions):010d}-{batch_hash}")
        return True

    def _latest(self, versions: list[str]) -> str | None:
        for version in reversed(versions):
            if workspace.is_write_complete(self.spark, f"{self.folder}/{version}"):
                return version
        return None


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("documents", "tokens")]
