"""Queries that run the corpus operators on a directory of tables with production parameters."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from airgauge.llm import (
    bpe,
    exact_copies,
    forest,
    mixing,
    near_copies,
    prefix_trie,
    quality,
    repeats,
    secret_scan,
    sharding,
    toxicity,
    whitening,
)
from airgauge.llm.frames import materialize, text_bytes
from airgauge.llm.tables import read_table
from airgauge.operators.scaling import repartition_if_small

SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and its match count for each known pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = [rule.kind for rule in secret_scan.RULES]
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """Return whether a document is in the fold held out from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold


def train_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled rows of ``docs``, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, train_toxicity(docs, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer(bpe.read_vocabulary(vocabulary))
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode_ids(
        encoded.withColumn("ids_sha256", sha2("ids", 256)), tokenizer
    ).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Measure long repeated passages in each document and hash the text left after removing them.

    Removal uses a byte threshold, which a passage of short words may not reach. ``repeated``
    therefore flags documents with a repeated passage of at least ``min_words`` words, and
    ``n_repeated_words`` counts the words in those passages.
    """
    docs = read_table(spark, data_dir, "documents")
    word_repeats = repeats.find_repeated_words(docs, min_words)
    repeated_word_counts = word_repeats.groupBy("doc_id").agg(
        F.max("n_repeated_words").alias("n_repeated_words")
    )
    removal_stats = repeats.remove_repeated_substrings(docs, min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    has_repeats = col("n_repeated_words") > 0
    return removal_stats.join(repeated_word_counts, "doc_id", "left").withColumn(
        "repeated", has_repeats
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return forest.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, shingle_size: int = 3, threshold_pct: int = 85
) -> DataFrame:
    """Group near-duplicate documents and mark the one to keep in each group."""
    return near_copies.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_size, threshold_pct
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return exact_copies.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def plan_source_mix(docs: DataFrame) -> tuple[mixing.SamplingPlan, DataFrame]:
    """Plan how to allocate the total word count across sources, cycling through ``SOURCE_WEIGHTS``.

    Sources are ordered by code point, nulls last. Also returns each document's ``source`` and
    ``size``, with ``source_size`` and ``target``.
    """
    texts = repartition_if_small(docs.select("doc_id", "source", "text"))
    doc_sizes = materialize(
        texts.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    source_sizes = mixing.sum_sizes_by(doc_sizes, "source")
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = mixing.compute_capped_targets(
        source_sizes, dict(zip(sources, cycle(SOURCE_WEIGHTS))), MAX_COPIES
    )
    source_stats = docs.sparkSession.createDataFrame(
        [(source, source_sizes[source], targets[source]) for source in sources],
        "name string, source_size bigint, target double",
    )
    doc_stats = doc_sizes.join(
        broadcast(source_stats), col("source").eqNullSafe(col("name"))
    )
    return mixing.solve_sampling_plan(
        doc_sizes, {"source": targets}, MAX_COPIES
    ), doc_stats.drop("name")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the weighted source mix, including copies."""
    plan, doc_stats = plan_source_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.with_copies(doc_stats).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, and its assignment if one more shard were added."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.assign_shards(
        doc_stats, sharding.uniform_shard_weights(n_shards)
    ).withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.uniform_shard_weights(n_shards + 1)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4, fold=2)
    model = quality.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each distinct conversation prefix, with a digest of the ids that end at it."""
    trie = prefix_trie.build_trie(turns, conversations)
    return trie.nodes.join(
        prefix_trie.digest_endings(trie.endings), "node", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def whitened_components(vectors: DataFrame, n_components: int = 16) -> DataFrame:
    """Whiten integer vectors, returning one row per vector and component with fit diagnostics.

    Vectors are deduplicated before fitting so that duplicates do not bias the components.
    ``deviation`` is a vector's squared distance from the mean, multiplied by ``n`` squared to make
    it an exact integer. It is null on 64-bit overflow.
    """
    distinct_vectors = materialize(
        whitening.filter_valid_vectors(vectors.select("embedding")).distinct()
    )
    whitener = whitening.fit(distinct_vectors, n_components)
    n = lit(whitener.moments.count).cast("bigint")
    sums = lit(whitener.moments.sums.tolist()).cast("array<bigint>")
    scaled_diffs = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        scaled_diffs, n * 0, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    explained = lit(whitener.explained().tolist()).cast("array<double>")
    return (
        whitener.transform(vectors)
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select("vec_id", "deviation", posexplode("whitened").alias("at", "value"))
        .select(
            "vec_id",
            (col("at") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            col("value").alias("whitened"),
            get(explained, "at").alias("explained"),
            lit(whitener.identity_error(distinct_vectors)).alias("identity_error"),
        )
    )
