"""Operators on time-ordered groups that avoid processing an entire group in one task.

Each runs in two stages. The first sorts rows within each group and hour. The second sorts a fixed
number of summaries per hour, so its input is bounded by the time range regardless of skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from airgauge.functions.times import SECONDS_PER_HOUR, time_bucket


def running_count(condition: Column, window: WindowSpec) -> Column:
    """Count matching rows up to and including the current row. Used to assign run IDs."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return count_if(condition).over(cumulative_window)


def collapse_runs(
    df: DataFrame, group_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each group's consecutive rows with the same ``value_col`` into one row per run.

    Each run has ``started_at``, ``length`` (row count) and ``next_at`` (start of the next run).
    ``time_col`` must be unique within a group.
    """
    hour_window = Window.partitionBy(group_col, "hour").orderBy(time_col)
    is_first = lag(time_col).over(hour_window).isNull()
    changed = is_first | ~lag(value_col).over(hour_window).eqNullSafe(col(value_col))
    segments = (
        df.withColumn("hour", time_bucket(time_col, SECONDS_PER_HOUR))
        .withColumns({"changed": changed, "next_at": lead(time_col).over(hour_window)})
        .withColumn("piece", running_count(col("changed"), hour_window))
        .groupBy(group_col, "hour", "piece", value_col)
        .agg(
            F.min(time_col).alias("started_at"),
            max_by("next_at", time_col).alias("next_at"),
            count("*").alias("length"),
        )
    )

    # Only an hour's first and last segments can merge across hours, so they share a null "lane".
    # Interior segments stay partitioned by hour.
    is_first_segment = col("piece") == 1
    is_last_segment = col("next_at").isNull()
    merge_window = Window.partitionBy(group_col, "lane").orderBy("started_at")
    continues_run = is_first_segment & lag(value_col).over(merge_window).eqNullSafe(
        col(value_col)
    )
    next_at = coalesce("next_at", lead("started_at").over(merge_window))
    return (
        segments.withColumn(
            "lane", when(~is_first_segment & ~is_last_segment, col("hour"))
        )
        .withColumns({"continues": continues_run, "next_at": next_at})
        .withColumn("run", running_count(~col("continues"), merge_window))
        .groupBy(group_col, "lane", "run", value_col)
        .agg(
            F.min("started_at").alias("started_at"),
            max_by("next_at", "started_at").alias("next_at"),
            F.sum("length").alias("length"),
        )
        .drop("lane", "run")
    )


def with_next_match(
    df: DataFrame,
    group_col: str,
    time_col: str,
    tiebreak_col: str,
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add the group's first match at or after each row, as a (time, tiebreak) struct."""
    bucketed = df.withColumns(
        {
            "hour": time_bucket(time_col, SECONDS_PER_HOUR),
            "match": when(condition, struct(time_col, tiebreak_col)),
        }
    )
    # Both windows sort descending because only an expanding frame is evaluated in linear time.
    later_hours_window = (
        Window.partitionBy(group_col)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rest_of_hour_window = (
        Window.partitionBy(group_col, "hour")
        .orderBy(desc(time_col), desc(tiebreak_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later_matches = (
        bucketed.groupBy(group_col, "hour")
        .agg(F.min("match").alias("match"))
        .select(
            group_col,
            "hour",
            F.min("match").over(later_hours_window).alias("later_match"),
        )
    )
    return bucketed.join(later_matches, [group_col, "hour"]).select(
        *df.columns,
        coalesce(F.min("match").over(rest_of_hour_window), "later_match").alias(
            output_col
        )
    )
