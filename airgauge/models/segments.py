"""Cluster accounts into segments with similar size, driver diversity and quality."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
    struct,
)

from airgauge.functions.columns import sums
from airgauge.functions.scores import total_minutes
from airgauge.operators.readings import filter_named_readings
from airgauge.workspace import materialize

NUM_SEGMENTS = 6
SEED = 7
FEATURE_COLUMNS = ("log_minutes", "log_drivers", "critical_share", "warning_share")

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 1000


def build_account_features(telemetry: DataFrame) -> DataFrame:
    """Compute the ``FEATURE_COLUMNS`` for every account with positive total minutes."""
    minutes = total_minutes()
    return (
        filter_named_readings(telemetry)
        .groupBy("account_id")
        .agg(
            count_distinct("provider", "driver").alias("drivers"),
            *sums("good_sum", "critical_sum", "warning_sum"),
        )
        .filter(minutes > 0)
        .select(
            "account_id",
            log(minutes).alias("log_minutes"),
            log("drivers").alias("log_drivers"),
            (col("critical_sum") / minutes).alias("critical_share"),
            (col("warning_sum") / minutes).alias("warning_share"),
        )
    )


def cluster_accounts(
    telemetry: DataFrame, segments: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Return each account's features and ``segment``, using k-means on standardized features."""
    accounts = materialize(
        build_account_features(telemetry).sortWithinPartitions("account_id")
    )
    num_accounts, *feature_stats = accounts.agg(
        count("*"), *[struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    if num_accounts < 2:
        return accounts.withColumn("segment", lit(0))

    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    points = accounts.withColumn("features", array_to_vector(array(*scaled_features)))
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=segments, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS, solver="row"
    )
    model = kmeans.setPredictionCol("segment").fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The centres did not settle within {MAX_ITERATIONS} iterations."
        )
    return model.transform(points).drop("features")
