"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree hashes a vector to the sign bits of its random projections and is stored as a sorted array
of those hashes. Vectors at a small angle share long prefixes. A search descends each tree to the
longest prefix shared with the query, then ascends all trees synchronously, one bit at a time,
scoring new candidates. It stops once a vector as close as the current k-th neighbour would have
been found with probability ``recall``, so the guarantee holds for any data distribution and size.

Vectors are sharded by hash prefix, with one forest per shard. A query probes its own shard first.
Later passes probe increasingly many shards, but only those still likely to hold a vector closer
than the k-th neighbour; see :mod:`airgauge.llm.routing`. Closer neighbours mean fewer probes. If
the vectors have no structure, most shards are probed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from airgauge.llm.arrays import distinct, concat_ranges
from airgauge.llm.frames import ddl_to_arrow_schema, map_rows, pieces, materialize
from airgauge.llm.routing import (
    project_onto_hyperplanes,
    select_probe_prefixes,
    compute_prefix_bits,
    compute_shard_prefix,
)
from airgauge.operators.scaling import join_lookup

HASH_BITS = 48
QUERY_BLOCK_ROWS = 8192

# The cumulative limit on shards probed per query grows by this factor with each pass.
WIDENING = 8

_SHARD = ["dimensions", "prefix"]
_FOUND = "query_id bigint, vec_id bigint, score double"


class LshForest:
    """A shard's LSH trees, concatenated with the tree index in the high bits of each hash."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int) -> None:
        self.ids = ids
        self.vectors = vectors
        self.trees = trees
        self.norms = _norms(vectors)
        self.planes = np.random.default_rng(0).normal(
            size=(trees, vectors.shape[1], HASH_BITS)
        )
        hashes = self.hashes(vectors)
        self.rows = np.argsort(hashes).astype(np.int32).ravel()
        self.sorted = np.sort(hashes).ravel()

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash the vectors, returning one row of hashes per tree."""
        bit_weights = 2.0 ** np.arange(HASH_BITS)
        hashes = np.array(
            [(vectors @ planes > 0) @ bit_weights for planes in self.planes], np.int64
        )
        return hashes | np.arange(self.trees)[:, None] << HASH_BITS

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        hashes: np.ndarray,
        k: int,
        recall: float,
        min_score: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and cosine similarities of the approximate ``k`` nearest neighbours.

        ``hashes`` holds the query's hash in each tree. Vectors scoring below ``min_score`` are
        neither searched for nor returned.
        """
        low = high = np.searchsorted(self.sorted, hashes)
        adjacent_hashes = self.sorted.take(np.array([low - 1, low]), mode="clip")
        min_suffix_bits = min(
            HASH_BITS, int((adjacent_hashes ^ hashes).min()).bit_length()
        )

        seen = self.ids == query_id
        norm = _norms(query[None])[0]
        ids, scores = self.ids[:0], np.zeros(0)
        for suffix_bits in range(min_suffix_bits, HASH_BITS + 1):
            prefixes = hashes >> suffix_bits << suffix_bits
            bounds = np.searchsorted(
                self.sorted, [prefixes, prefixes + (1 << suffix_bits)]
            )
            rows = self.rows[
                concat_ranges(np.append(bounds[0], high), np.append(low, bounds[1]))
            ]
            rows, (low, high) = distinct(rows[~seen[rows]]), bounds
            seen[rows] = True

            # Unlike a matrix product, einsum gives identical vectors exactly equal scores.
            cosines = np.einsum("ij,j->i", self.vectors[rows], query) / (
                self.norms[rows] * norm
            )
            mask = cosines >= min_score
            ids = np.append(ids, self.ids[rows[mask]])
            scores = np.append(scores, cosines[mask])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            min_score = scores[-1] if len(ids) == k else min_score
            if self._miss_chance(min_score, HASH_BITS - suffix_bits) < 1 - recall:
                break
        return ids, scores

    def _miss_chance(self, cosine: float, prefix_bits: int) -> float:
        bit_match_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return (1 - bit_match_prob**prefix_bits) ** self.trees


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, excluding the query itself.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the cosine similarity in double precision. Ties are broken by smallest ID. With
    ``recall`` 1, every vector is scored and the result is exact. A shard with more than
    ``shard_rows`` vectors, for example due to many duplicates, is searched in partitions.

    Rows with a null ID are skipped, as are vectors that are null, empty, zero or contain a null or
    non-finite value. Only vectors of equal dimension are compared. If rows share an ID, the
    lexicographically greatest vector is used. Other columns are ignored, and empty input returns
    no rows.
    """
    bits = compute_prefix_bits(_filter_valid_vectors(vectors).count(), shard_rows)
    index = materialize(_assign_vector_shards(vectors, bits).drop("leanings"))
    shards = materialize(
        index.groupBy(_SHARD).agg(ceil(count("*") / shard_rows).alias("parts"))
    )
    query_vectors = materialize(_assign_vector_shards(queries, bits).drop("prefix"))

    # Finding a neighbour requires both shard routing and the search within the shard to succeed.
    step_recall = math.sqrt(recall)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    top_k = vectors.sparkSession.createDataFrame(
        ddl_to_arrow_schema(f"{_FOUND}, rank int").empty_table()
    )
    pending_queries, num_probed = query_vectors, 0
    while num_probed < 1 << bits:
        limit = max(1, num_probed * WIDENING)
        kth_scores = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS to_beat"
        )
        pending_queries = pending_queries.join(kth_scores, "vec_id", "left")
        routes = materialize(
            _route_queries(pending_queries, num_probed, limit, step_recall)
        )
        if routes.isEmpty():
            break
        probes = routes.join(query_vectors, "vec_id").select(
            "vec_id",
            "embedding",
            "floor",
            "dimensions",
            explode("prefixes").alias("prefix"),
        )
        candidates = _search_shards(index, shards, probes, k, step_recall, trees)
        candidates = candidates.unionByName(top_k.drop("rank"))
        top_k = materialize(candidates.select("*", rank).filter(col("rank") <= k))
        pending_queries = routes.filter(size("prefixes") == limit - num_probed)
        num_probed = limit
    return top_k.select("query_id", "rank", "vec_id", "score")


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits = approximate.select("query_id", "vec_id", lit(1.0).alias("hit"))
    recall = coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))
    return exact.join(hits, ["query_id", "vec_id"], "left").agg(recall).first()[0]


def _assign_vector_shards(df: DataFrame, bits: int) -> DataFrame:
    """Deduplicate vectors by ID and assign each to a shard.

    Adds the hyperplane projections (``leanings``) and the shard key (``dimensions``, ``prefix``).
    """

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for dimensions in batch["dimensions"].unique():
                group = pa.table(
                    batch.filter(pc.equal(batch["dimensions"], dimensions))
                )
                vectors = _to_scaled_matrix(group)
                projections = project_onto_hyperplanes(
                    vectors / _norms(vectors)[:, None], bits
                )
                projection_lists = pa.ListArray.from_arrays(
                    np.arange(len(group) + 1) * bits, projections.ravel()
                )
                group = group.append_column(
                    "prefix", pa.array(compute_shard_prefix(projections))
                )
                yield from group.append_column(
                    "leanings", projection_lists
                ).to_batches()

    deduplicated = (
        _filter_valid_vectors(df)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    with_dims = deduplicated.withColumn("dimensions", size("embedding"))
    return with_dims.mapInArrow(
        assign_shards,
        f"{with_dims.schema.toDDL()}, prefix bigint, leanings array<double>",
    )


def _route_queries(
    queries: DataFrame, num_probed: int, limit: int, recall: float
) -> DataFrame:
    """Return the queries with shards left to probe, along with the next shards' ``prefixes``."""

    def route_query(
        vec_id: int, projections: list[float], min_score: float | None
    ) -> tuple:
        prefixes = select_probe_prefixes(
            np.array(projections), min_score, recall, limit
        )
        return vec_id, projections, min_score, prefixes[num_probed:]

    schema = (
        "vec_id bigint, leanings array<double>, floor double, prefixes array<bigint>"
    )
    routes = map_rows(
        queries.select("vec_id", "leanings", "to_beat"), route_query, schema
    )
    return routes.filter(size("prefixes") > 0)


def _search_shards(
    index: DataFrame,
    shards: DataFrame,
    visits: DataFrame,
    k: int,
    recall: float,
    trees: int,
) -> DataFrame:
    """Return each probe's candidates. A task handles one shard partition and one query block."""
    arrow_schema = ddl_to_arrow_schema(_FOUND)
    num_blocks = ceil(count("*") / QUERY_BLOCK_ROWS).alias("blocks")
    probed_shards = materialize(
        visits.groupBy(_SHARD).agg(num_blocks).join(shards, _SHARD)
    )

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        return (
            join_lookup(df, probed_shards, _SHARD, ["vec_id"])
            .select(
                *df.columns,
                pmod(xxhash64("vec_id"), col(f"{partition_col}s")).alias(partition_col),
                explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(
                    replica_col
                ),
            )
            .groupBy(*_SHARD, "part", "block")
        )

    def search_partition(partition: pa.Table, query_block: pa.Table) -> pa.Table:
        if not partition.num_rows or not query_block.num_rows:
            return arrow_schema.empty_table()
        forest = LshForest(
            partition["vec_id"].to_numpy(), _to_scaled_matrix(partition), trees
        )
        query_ids = query_block["vec_id"].to_numpy()
        query_vectors = _to_scaled_matrix(query_block)
        min_scores = query_block["floor"].fill_null(-math.inf).to_numpy()
        search_args = zip(
            query_ids, query_vectors, forest.hashes(query_vectors).T, min_scores
        )
        ids, scores = zip(
            *(
                forest.search(*query, k, recall, min_score)
                for *query, min_score in search_args
            )
        )
        result_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=arrow_schema,
        )

    cogrouped = partition_and_replicate(index, "part", "block").cogroup(
        partition_and_replicate(visits, "block", "part")
    )
    return cogrouped.applyInArrow(search_partition, _FOUND)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as doubles. Power-of-two scaling is exact and keeps squares in range."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(table.num_rows, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
