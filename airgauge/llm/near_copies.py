"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a bucket. Comparing all pairs in a bucket would be
quadratic for a large group of near duplicates, so edges are found in two steps with no recall loss:

1. Each member is compared with the bucket's most central node, which connects most components.
2. Members of buckets that still span several components go through an exact prefix filter: two
   similar sets must share one of their rarest shingles. Only cross-component pairs are generated.
   They are pruned using parity bitmaps, whose Hamming distance is a lower bound on the size of the
   sets' symmetric difference.

Rows with the same shingle set are processed once, regardless of their count or IDs.
"""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from airgauge.llm.components import connected_components
from airgauge.llm.frames import (
    ROW_KEY,
    find_hot_keys,
    join_salted,
    filter_by_keep_flags,
    map_rows,
    row_key,
    materialize,
    text_bytes,
)
from airgauge.llm.sketches import (
    band_keys,
    build_parity_bitmap,
    choose_rows_per_band,
    hash_shingles,
    count_shingle_overlap,
)
from airgauge.operators.scaling import might_contain, repartition_if_small

BANDS = 32
BITMAP_WORDS = 16

# LSH false negative rate for a pair exactly at the threshold. It drops steeply above the threshold.
MISS_CHANCE = 1e-4


def find_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose ``words``-word shingle sets reach ``percent`` Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
    the connected component) and ``kept``, which is true if that is the row's own ID.

    Texts that are null or have no words are never matched, and long texts are compared in full.
    Rows with a null ID are never matched and always kept. Rows that share an ID are each evaluated
    on their own text, so repeated rows get the same result. Other columns are ignored, and empty
    input returns no rows.
    """
    doc_id = col("key.doc_id")
    component_id = col("keeper.doc_id")
    return (
        _NearCopies(docs, words, percent)
        .with_keepers()
        .select(
            doc_id,
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(doc_id).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, unchanged.

    If several rows share a component's smallest ID, the text hash breaks the tie.
    """
    canonical_keys = _NearCopies(docs, words, percent).with_keepers()
    return filter_by_keep_flags(
        docs, canonical_keys.withColumn("kept", col("key") == col("keeper"))
    )


class _NearCopies:
    """A single near-duplicate search. A *node* is the numeric ID of a distinct shingle set."""

    def __init__(self, docs: DataFrame, words: int, percent: int) -> None:
        self.docs = repartition_if_small(docs.select("doc_id", "text"))
        self.words, self.percent = words, percent

    def with_keepers(self) -> DataFrame:
        """Return each row's ``key``, set ``size`` and ``keeper`` (its component's smallest key)."""
        sketches = materialize(self._sketches())
        valid_sketches = sketches.dropna(subset="digest")
        shingle_sets = valid_sketches.groupBy("digest").agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        # Materialize so the generated IDs are stable across reads and retries.
        shingle_sets = materialize(
            shingle_sets.withColumn("node", monotonically_increasing_id())
        )
        canonical_keys = _select_canonical_keys(
            shingle_sets, self._components(shingle_sets, _select_keyed_texts(self.docs))
        )
        hot_keys = find_hot_keys(shingle_sets, "digest", "copies")
        return (
            join_salted(
                valid_sketches, canonical_keys, "digest", hot_keys, "key", "left"
            )
            .unionByName(
                sketches.filter(col("digest").isNull()), allowMissingColumns=True
            )
            .select("key", "size", coalesce("keeper", "key").alias("keeper"))
        )

    def _sketches(self) -> DataFrame:
        words = self.words
        rows_per_band = choose_rows_per_band(self.percent / 100, BANDS, MISS_CHANCE)

        def build_sketch(key: dict, text: bytes) -> tuple:
            hashes = hash_shingles(text, words)
            if not len(hashes) or key["doc_id"] is None:
                return key, len(hashes), None, None
            digest = hashlib.blake2b(hashes, digest_size=20).digest()
            return key, len(hashes), digest, band_keys(hashes, BANDS, rows_per_band)

        schema = f"key {ROW_KEY}, size bigint, digest binary, bands array<bigint>"
        return map_rows(_select_keyed_texts(self.docs), build_sketch, schema)

    def _components(self, shingle_sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Find the connected components. A node's centrality is the sum of its shared bucket sizes."""
        node_buckets = shingle_sets.select("node", explode("bands").alias("bucket"))
        buckets = materialize(
            node_buckets.groupBy("bucket").count().filter(col("count") > 1)
        )
        hot_keys = find_hot_keys(buckets, "bucket", "count")
        centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
        members = join_salted(node_buckets, buckets, "bucket", hot_keys, "node")
        members = materialize(members.select("bucket", "node", centrality))
        candidate_keys = materialize(
            shingle_sets.select("node", "key").join(
                members.select("node").distinct(), "node"
            )
        )
        prefiltered_texts = texts.filter(
            might_contain(candidate_keys.select("key"), "key")
        )
        texts = materialize(
            prefiltered_texts.dropDuplicates(["key"])
            .join(candidate_keys, "key")
            .select("node", "text")
        )

        centre = F.max(struct("company", "node"))["node"].alias("other")
        centres = members.groupBy("bucket").agg(centre)
        centre_pairs = materialize(
            join_salted(members, centres, "bucket", hot_keys, "node").filter(
                "node != other"
            )
        )
        components = connected_components(self._verified(centre_pairs, texts))

        labelled = centre_pairs.join(components, "node", "left").select(
            "bucket", "node", coalesce("component", "node").alias("component")
        )
        unresolved = (
            _filter_cross_component_keys(materialize(labelled), "bucket")
            .select("node", "component")
            .distinct()
        )
        unresolved = materialize(unresolved)
        if unresolved.isEmpty():
            return components
        edges = self._verified(
            self._pairs_across_groups(unresolved.join(texts, "node")), texts
        )
        return connected_components(components.union(edges))

    def _pairs_across_groups(self, nodes: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that pass the prefix and positional filters."""
        words = self.words

        def build_shingle_set(node: int, component: int, text: bytes) -> tuple:
            hashes = hash_shingles(text, words)
            return (
                node,
                component,
                hashes.view("int64"),
                build_parity_bitmap(hashes, BITMAP_WORDS),
            )

        schema = (
            "node bigint, component bigint, set array<bigint>, bitmap array<bigint>"
        )
        shingle_sets = materialize(map_rows(nodes, build_shingle_set, schema))
        return self._joined_on_shingle(
            _select_prefix_shingles(shingle_sets, self.percent)
        )

    def _joined_on_shingle(self, prefix_shingles: DataFrame) -> DataFrame:
        """Generate candidate pairs by self-joining on prefix shingles.

        Every pair has a node outside the shingle's largest component, so one side of the join is
        restricted to those few nodes.
        """
        shingle_stats = materialize(
            prefix_shingles.groupBy("shingle", "component")
            .agg(count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                max_by("component", "count").alias("largest"),
                F.min("size").alias("least_size"),
                F.sum("count").alias("count"),
            )
        )
        hot_keys = find_hot_keys(shingle_stats, "shingle", "count")
        size = col("size")
        positional_bound = col("offered")
        members = join_salted(
            prefix_shingles, shingle_stats, "shingle", hot_keys, "node"
        ).filter(self._enough(positional_bound, size, col("least_size")))
        in_largest = col("component") == col("largest")
        other = col("stray")
        minority_members = members.filter(~in_largest).select(
            "shingle",
            struct("node", "size", "component", "offered", "bitmap").alias("stray"),
        )
        hamming_distance = sum(
            bit_count(col("bitmap")[idx].bitwiseXOR(other["bitmap"][idx]))
            for idx in range(BITMAP_WORDS)
        )
        max_overlap = least(
            positional_bound,
            other["offered"],
            (size + other["size"] - hamming_distance) / 2,
        )
        return (
            join_salted(members, minority_members, "shingle", hot_keys, "node")
            .filter(in_largest | (col("component") < other["component"]))
            .filter(self._enough(max_overlap, size, other["size"]))
            .select("node", other["node"].alias("other"))
        )

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``(node, other)`` pairs whose exact Jaccard similarity meets the threshold."""
        words = self.words

        def compute_overlap(
            node: int, other: int, text: bytes, other_text: bytes
        ) -> tuple:
            return node, other, *count_shingle_overlap(text, other_text, words)

        pairs = materialize(pairs.select("node", "other").distinct())
        endpoints = pairs.select(explode(array("node", "other")).alias("node"))
        hot_keys = find_hot_keys(endpoints.groupBy("node").count(), "node", "count")
        pairs = join_salted(pairs, texts, "node", hot_keys, "other")
        pairs = join_salted(
            pairs, texts.toDF("other", "other_text"), "other", hot_keys, "node"
        )
        schema = "node bigint, other bigint, common bigint, ours bigint, theirs bigint"
        return (
            map_rows(
                pairs.select("node", "other", "text", "other_text"),
                compute_overlap,
                schema,
            )
            .filter(self._enough(col("common"), col("ours"), col("theirs")))
            .select("node", "other")
        )

    def _enough(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        overlap = overlap.cast("bigint")
        return 100 * overlap >= self.percent * (left_size - overlap + right_size)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("key"), text_bytes().alias("text"))


def _select_canonical_keys(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest`` and ``keeper`` for the sets whose component has more than one row."""
    roots = components.select(col("component").alias("node"), "component").distinct()
    duplicate_sets = materialize(
        shingle_sets.join(components.union(roots), "node", "left")
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select("digest", "key", coalesce("component", "node").alias("component"))
    )
    component_stats = materialize(
        duplicate_sets.groupBy("component").agg(
            F.min("key").alias("keeper"), count("*").alias("count")
        )
    )
    hot_keys = find_hot_keys(component_stats, "component", "count")
    return join_salted(
        duplicate_sets, component_stats, "component", hot_keys, "digest"
    ).select("digest", "keeper")


def _select_prefix_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Select each set's shingles for the prefix filter.

    A shingle qualifies if it could be the rarest one shared with a similar set in another
    component. The overlap is then at most ``offered``, the number of shingles that are no rarer.
    """
    shingle_sets = shingle_sets.withColumn("size", F.size("set").cast("bigint"))
    shingles = shingle_sets.select("node", "component", explode("set").alias("shingle"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    return materialize(
        _filter_cross_component_keys(shingles, "shingle")
        .withColumn("offered", row_number().over(frequency_window).cast("bigint"))
        .join(shingle_sets.select("node", "size", "bitmap"), "node")
        .filter(100 * col("offered") >= percent * col("size"))
        .drop("count")
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` spans multiple components, with that key's row ``count``."""
    spans_components = (F.min("component") < F.max("component")).alias("divided")
    keys = materialize(
        df.groupBy(key)
        .agg(count("*").alias("count"), spans_components)
        .filter("divided")
    )
    return join_salted(
        df, keys.drop("divided"), key, find_hot_keys(keys, key, "count"), "node"
    )
