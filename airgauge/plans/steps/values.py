"""Pipeline steps that evaluate column expressions against the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode

from airgauge.functions import scores, text
from airgauge.operators import releases
from airgauge.operators.readings import sum_minutes_by
from airgauge.settings import HISTORY_TABLE
from airgauge.sources.tables import read_table


def driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived name columns and minute totals for each raw provider and version."""
    return sum_minutes_by(
        read_table(spark, data_dir, "telemetry"), "provider", "driver"
    ).withColumns(
        {
            "raw_key": text.driver_key("provider", "driver"),
            "adapter_driver": text.clean_key("provider", "driver"),
            "adapter": text.strip_provider("provider"),
            "adapter_norm": text.normalize_adapter("adapter"),
            "manufacturer": text.manufacturer("adapter"),
        }
    )


def history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute history totals and scores per row, flagging mismatches with collector values."""
    minutes = scores.total_minutes()
    score = scores.non_critical_pct(coalesce("critical_sum", lit(0)), minutes)
    return read_table(spark, data_dir, HISTORY_TABLE).select(
        "snapshot_date",
        "adapter_driver",
        minutes.alias("total_minutes"),
        col("total_sum").eqNullSafe(minutes).alias("total_agrees"),
        scores.parse_pct("pct_label").alias("stored_pct"),
        scores.round_pct(score).alias("non_critical_pct"),
        col("pct_label").eqNullSafe(scores.format_pct(score)).alias("label_agrees"),
        scores.good_pct("good_sum", minutes).alias("good_pct"),
    )


def paragraphs_after_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate summary paragraphs for each download page and marker."""
    pages = releases.with_blocks(
        read_table(spark, data_dir, "release_pages"), "page_id"
    )
    candidates = posexplode(releases.paragraphs_after_marker()).alias(
        "marker_at", "paragraphs"
    )
    return pages.select("page_id", candidates).select(
        "page_id", (col("marker_at") + 1).alias("marker_no"), "paragraphs"
    )
