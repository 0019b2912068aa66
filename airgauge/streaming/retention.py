"""A telemetry store that retains recent readings and rolls up older ones into daily totals."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airgauge import workspace
from airgauge.functions.columns import zero_if_null, sums
from airgauge.functions.times import (
    to_utc_datetime,
    utc_date,
    utc_midnight,
    get_window_dates,
)
from airgauge.operators.readings import DATE_COLUMN, filter_trailing_window
from airgauge.schemas import READING_COUNTERS
from airgauge.settings import LOOKBACK_DAYS
from airgauge.sinks.tables import PartitionedTable
from airgauge.streaming.job import StreamJob

RECENT, DAILY = "recent", "daily"

STORE_SCHEMA = """
    observed_date date, tier string, account_id string, provider string, driver string,
    observed_at timestamp, readings bigint,
    good_sum bigint, critical_sum bigint, warning_sum bigint, client_count bigint, batch_id bigint
"""


class TelemetryRetention(StreamJob):
    """Updates the ``store`` table and applies retention as of ``run_date`` in a single run.

    Incoming rows are appended to their date partitions, and those older than ``days`` are
    aggregated first. Expired partitions that hold raw readings or totals from several batches are
    then re-aggregated from the store. No other partition is rewritten, and no past input is reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        run_date: date,
        days: int = LOOKBACK_DAYS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.first_recent = run_date - timedelta(days)
        self.store = _get_store_table(spark, output_dir)

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        if interval:
            raise ValueError(
                "Days age only when the run date moves, so start one run per day."
            )
        self.store.recover()
        super().run(stream)
        expired_dates = [day for day in self.store.flagged() if day < self.first_recent]
        self.store.merge(expired_dates, daily_sums)
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumns(
            {name: zero_if_null(name) for name in READING_COUNTERS}
            | {DATE_COLUMN: utc_date("observed_at"), "tier": lit(RECENT)}
            | {"readings": lit(1).cast("bigint")}
        ).drop("landed_at")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        df = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
        dates = self.store.parts_of(df)
        marker = f"{self.output_dir}/last_started_batch"
        existing_dates = dates & set(self.store.dates())
        if workspace.read_marker(self.spark, marker) == str(batch_id):
            self.store.merge(
                existing_dates,
                lambda stored_df: stored_df.filter(col("batch_id") != batch_id),
            )
        else:
            workspace.write_marker(self.spark, marker, str(batch_id))

        is_recent = col(DATE_COLUMN) >= self.first_recent
        self.store.flag(
            existing_dates | {day for day in dates if day >= self.first_recent}
        )
        self.store.append(
            df.filter(is_recent).unionByName(daily_sums(df.filter(~is_recent)))
        )

    def result(self) -> DataFrame:
        return self.store.read().drop("batch_id")


def daily_sums(rows: DataFrame) -> DataFrame:
    """Aggregate store rows from either tier by date, account, raw provider and driver version."""
    return (
        rows.groupBy(DATE_COLUMN, "account_id", "provider", "driver")
        .agg(*sums("readings", *READING_COUNTERS), F.max("batch_id").alias("batch_id"))
        .withColumns({"tier": lit(DAILY), "observed_at": lit(None).cast("timestamp")})
    )


def read_stored_window(
    spark: SparkSession, folder: str, as_of: date | datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Read the telemetry for the ``days`` before ``as_of`` from the store in ``folder``.

    Files in other date partitions are neither listed nor opened. Daily totals are timestamped at
    midnight UTC, and a window that starts or ends partway through a rolled-up day is rejected.
    """
    store = _get_store_table(spark, folder)
    dates = get_window_dates(as_of, days)
    if not workspace.exists(spark, store.folder):
        raise FileNotFoundError(f"There is no telemetry store in {folder}.")
    if to_utc_datetime(as_of).time() != time.min:
        if not store.read({dates[0], dates[-1]}).filter(col("tier") == DAILY).isEmpty():
            raise ValueError(
                "A window that reaches summed days must start and end at midnight UTC."
            )
    observed_at = coalesce("observed_at", utc_midnight(DATE_COLUMN))
    df = store.read(dates).withColumn("observed_at", observed_at)
    return filter_trailing_window(df, as_of, days).drop(DATE_COLUMN, "tier", "batch_id")


def _get_store_table(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{folder}/store", STORE_SCHEMA, DATE_COLUMN)
