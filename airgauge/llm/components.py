"""Connected components by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from airgauge.llm.frames import find_hot_keys, join_salted, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component``, its smallest reachable ID.

    The smallest node of each component is omitted. The number of iterations is logarithmic in the
    size of the largest component, and the edge count never increases between iterations.
    """
    src, dst = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    )
    while True:
        edges_df = materialize(edges_df.filter(col("node") != col("other")).distinct())
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        neighbor_aggs = F.min("other").alias("least"), count("*").alias("degree")
        nodes_df = materialize(symmetric_df.groupBy("node").agg(*neighbor_aggs))
        if nodes_df.filter(
            (col("least") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges_df.withColumnRenamed("other", "component")
        hot_keys = find_hot_keys(nodes_df, "node", "degree")

        # Large-star: link each node's larger neighbors to the minimum of it and its neighbors.
        reversed_df = edges_df.select(
            col("other").alias("node"), col("node").alias("larger")
        )
        edges_df = join_salted(
            reversed_df, nodes_df, "node", hot_keys, "larger"
        ).select(col("larger").alias("node"), least("least", "node").alias("other"))
        # Small-star: link each node and its smaller neighbors to the smallest of them.
        min_neighbor_df = edges_df.groupBy("node").agg(F.min("other").alias("least"))
        relinked_node = when(col("other") == col("least"), col("node")).otherwise(
            col("other")
        )
        edges_df = join_salted(
            edges_df, min_neighbor_df, "node", hot_keys, "other"
        ).select(relinked_node.alias("node"), col("least").alias("other"))
