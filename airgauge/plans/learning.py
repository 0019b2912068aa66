"""Jobs that fit a model to the telemetry.

Predictive jobs train only on data observed before their cutoff and are evaluated on later data.
Each writes its evaluation metrics, alongside those of a simple baseline, as one JSON object.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airgauge.models import (
    effects,
    forecast,
    head_to_head,
    poor_risk,
    segments,
    untried,
)
from airgauge.settings import AS_OF, LOOKBACK_DAYS, POOR_SCORE_THRESHOLD
from airgauge.sinks.reports import write_json_summary
from airgauge.sources.tables import read_table
from airgauge.workspace import create_scratch_folder

PREDICTION_CUTOFF = AS_OF - timedelta(LOOKBACK_DAYS)
UNTRIED_CUTOFF = AS_OF - timedelta(2 * LOOKBACK_DAYS)
FORECAST_START = AS_OF.date() - timedelta(AS_OF.weekday())


def account_driver_effects(
    spark: SparkSession, data_dir: str, *, tolerance: float = effects.TOLERANCE
) -> DataFrame:
    """Estimate account and driver effects to separate driver quality from network quality."""
    return effects.estimate_account_driver_effects(
        read_table(spark, data_dir, "telemetry"), tolerance
    )


def driver_head_to_head(
    spark: SparkSession, data_dir: str, *, min_minutes: int = head_to_head.MIN_MINUTES
) -> DataFrame:
    """Rate each adapter's driver versions by pairwise comparison within the same accounts."""
    return head_to_head.compare_drivers_pairwise(
        read_table(spark, data_dir, "telemetry"), min_minutes
    )


def account_segments(
    spark: SparkSession, data_dir: str, *, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster accounts into comparable peer groups by size, driver diversity and quality."""
    return segments.cluster_accounts(read_table(spark, data_dir, "telemetry"), count)


def poor_driver_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = PREDICTION_CUTOFF,
    days: int = LOOKBACK_DAYS,
    below: float = POOR_SCORE_THRESHOLD,
    training_periods: int = poor_risk.TRAINING_PERIODS,
) -> DataFrame:
    """Predict which drivers will be poor after the cutoff, and report ``prediction_quality``."""
    output_dir = output_dir or create_scratch_folder(spark, "prediction")
    telemetry_df = read_table(spark, data_dir, "telemetry")
    predictions_df = poor_risk.predict_poor_drivers(
        telemetry_df, cutoff, days, below, training_periods
    )
    write_json_summary(
        poor_risk.prediction_quality(predictions_df), f"{output_dir}/prediction_quality"
    )
    return predictions_df.drop("recent_share")


def critical_minutes_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_date: date = FORECAST_START,
) -> DataFrame:
    """Forecast each account's critical minutes for seven days and write ``forecast_quality``."""
    output_dir = output_dir or create_scratch_folder(spark, "forecast")
    forecast_df = forecast.forecast_critical_minutes(
        read_table(spark, data_dir, "telemetry"), first_date
    )
    write_json_summary(
        forecast.forecast_quality(forecast_df), f"{output_dir}/forecast_quality"
    )
    return forecast_df


def untried_driver_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = UNTRIED_CUTOFF,
) -> DataFrame:
    """Predict scores for driver versions an account has not used and write ``untried_quality``."""
    output_dir = output_dir or create_scratch_folder(spark, "untried")
    predictions_df = untried.untried_driver_scores(
        read_table(spark, data_dir, "telemetry"), cutoff
    )
    write_json_summary(
        untried.untried_quality(predictions_df), f"{output_dir}/untried_quality"
    )
    return predictions_df
