"""Predict which of an account's drivers will score as poor in the next period.

Time is split into periods numbered backwards from the cutoff. A logistic regression is trained to
predict each recent period from the two before it, and is then applied to periods 0 and 1. Period
-1, which follows the cutoff, is held out and only supplies the labels for evaluation.
"""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    struct,
    var_pop,
    when,
)

from airgauge.functions.columns import zero_if_null
from airgauge.functions.scores import account_score, total_minutes
from airgauge.functions.times import in_trailing_window
from airgauge.operators.readings import filter_trailing_window, filter_named_readings
from airgauge.operators.scaling import join_lookup
from airgauge.settings import LOOKBACK_DAYS, POOR_SCORE_THRESHOLD
from airgauge.workspace import materialize

TRAINING_PERIODS = 2
PRIOR_CRITICAL_MINUTES = 2
MAX_STEPS = 1000
REGULARIZATION = 0.001
# The last digits of floating-point sums depend on task order; rounding makes reruns reproducible.
PROBABILITY_DIGITS = 6

_GROUP_KEYS = ("account_id", "provider", "driver")


def predict_poor_drivers(
    telemetry: DataFrame,
    cutoff: date | datetime,
    days: int = LOOKBACK_DAYS,
    below: float = POOR_SCORE_THRESHOLD,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Predict the probability of a poor score for each driver that an account ran recently.

    Covers the drivers run in the ``days`` before the cutoff. The classifier is trained on the
    outcomes of the last ``training_periods`` periods of that length. ``recent_share`` is the
    driver's critical share in the latest period and serves as the baseline. ``actual_poor`` is the
    observed outcome, or null if the driver had no minutes in the period after the cutoff.
    """
    period_sums = _aggregate_by_period(
        telemetry, cutoff, days, range(-1, training_periods + 2)
    )
    examples = materialize(_build_examples(period_sums, below, training_periods))
    training_set = examples.filter(col("for_training") & col("actual_poor").isNotNull())
    scored = _fit_and_predict(training_set, examples.filter(~col("for_training")))
    probability = F.round("probability", PROBABILITY_DIGITS).alias("probability")
    return materialize(
        scored.select(*_GROUP_KEYS, probability, "actual_poor", "recent_share")
    )


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and mean squared error, plus a baseline for each."""
    labelled = predictions.withColumn(
        "label", col("actual_poor").cast("double")
    ).dropna()
    has_both_classes = labelled.select("label").distinct().count() == 2

    def compute_auc(score_col: str) -> Column:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        return lit(evaluator.evaluate(labelled) if has_both_classes else None).cast(
            "double"
        )

    return labelled.agg(
        count("*").alias("outcomes"),
        count_if("actual_poor").alias("poor_outcomes"),
        compute_auc("probability").alias("auc"),
        compute_auc("recent_share").alias("baseline_auc"),
        avg((col("probability") - col("label")) ** 2).alias("squared_error"),
        var_pop("label").alias("best_constant_squared_error"),
    )


def _aggregate_by_period(
    telemetry: DataFrame, cutoff: date | datetime, days: int, periods: range
) -> DataFrame:
    aggregates = []
    for period in periods:
        in_period = in_trailing_window(
            "observed_at", cutoff - timedelta(days * period), days
        )
        for name, metric in (
            ("critical", col("critical_sum")),
            ("minutes", total_minutes()),
        ):
            aggregates.append(
                zero_if_null(F.sum(when(in_period, metric))).alias(f"{name}_{period}")
            )
    readings = filter_trailing_window(
        telemetry, cutoff + timedelta(days), len(periods) * days
    )
    return filter_named_readings(readings).groupBy(*_GROUP_KEYS).agg(*aggregates)


def _build_examples(
    period_sums: DataFrame, below: float, training_periods: int
) -> DataFrame:
    """Build point-in-time examples per key, as of the cutoff and each training period's start."""

    def build_snapshot(period: int) -> Column:
        critical = col(f"critical_{period}")
        minutes = col(f"minutes_{period}")
        next_critical = col(f"critical_{period - 1}")
        next_minutes = col(f"minutes_{period - 1}")
        is_poor_next = when(
            next_minutes > 0, account_score(next_critical, next_minutes) < below
        )
        return struct(
            lit(period).alias("period"),
            critical.alias("recent_critical"),
            minutes.alias("recent_minutes"),
            (critical + col(f"critical_{period + 1}")).alias("critical"),
            (minutes + col(f"minutes_{period + 1}")).alias("minutes"),
            is_poor_next.alias("actual_poor"),
        )

    def log_excess_ratio(critical: Column | str, minutes: Column | str) -> Column:
        """Return the smoothed log ratio of observed to allowed critical minutes; 0 without data."""
        allowed = greatest(minutes, lit(0)) * max(1 - below / 100, 0)
        observed = greatest(critical, lit(0))
        return log(
            (observed + PRIOR_CRITICAL_MINUTES) / (allowed + PRIOR_CRITICAL_MINUTES)
        )

    snapshot_array = array(*map(build_snapshot, range(training_periods + 1)))
    snapshots = period_sums.select(*_GROUP_KEYS, inline(snapshot_array))
    join_keys = ["period", "provider", "driver"]
    driver_stats = snapshots.groupBy(*join_keys).agg(
        log_excess_ratio(F.sum("critical"), F.sum("minutes")).alias("driver_excess")
    )
    account_window = Window.partitionBy("period", "account_id")
    features = array(
        log_excess_ratio("recent_critical", "recent_minutes"),
        log_excess_ratio("critical", "minutes"),
        log_excess_ratio(
            F.sum("critical").over(account_window),
            F.sum("minutes").over(account_window),
        ),
        "driver_excess",
    )
    return (
        join_lookup(snapshots, driver_stats, join_keys, spread_by=["account_id"])
        .withColumn("features", features)
        .filter(col("recent_minutes") > 0)
        .select(
            *_GROUP_KEYS,
            (col("period") > 0).alias("for_training"),
            array_to_vector("features").alias("features"),
            "actual_poor",
            (col("recent_critical") / col("recent_minutes")).alias("recent_share"),
        )
    )


def _fit_and_predict(training_set: DataFrame, scoring_set: DataFrame) -> DataFrame:
    num_examples, num_poor = training_set.agg(
        count("*"), count_if("actual_poor")
    ).first()
    if num_poor in (0, num_examples):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return scoring_set.withColumn(
            "probability", lit((num_poor + 1) / (num_examples + 2))
        )
    labelled = training_set.withColumn("label", col("actual_poor").cast("double"))
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_STEPS).fit(labelled)
    if model.summary.totalIterations >= MAX_STEPS:
        raise RuntimeError(f"The weights did not settle within {MAX_STEPS} steps.")
    return model.transform(scoring_set).withColumn(
        "probability", vector_to_array("probability")[1]
    )
