"""Streaming jobs that aggregate telemetry into daily fleet snapshots.

Lateness is determined from each row's own event and arrival times, so results do not depend on
micro-batch boundaries.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, date_sub, datediff, when

from airgauge import schemas, workspace
from airgauge.concurrency import run_together
from airgauge.conventions import NamingConvention, get_session_naming
from airgauge.functions.columns import sums
from airgauge.functions.times import utc_date
from airgauge.operators import snapshots
from airgauge.operators.readings import union_by_name
from airgauge.sinks.reports import write_snapshot
from airgauge.sinks.tables import PartitionedTable, write_table
from airgauge.sources.files import scan_history
from airgauge.streaming.job import StreamJob

GRACE_DAYS = 1

SNAPSHOTS_SCHEMA = """
    snapshot_date date, provider string, driver string, adapter string, adapter_driver string,
    good_sum bigint, critical_sum bigint, warning_sum bigint, client_count bigint,
    total_sum bigint, pct_label string
"""


def is_late(grace_days: int = GRACE_DAYS) -> Column:
    """Check whether a row arrived more than ``grace_days`` calendar days after its event date."""
    return datediff(utc_date("landed_at"), utc_date("observed_at")) > grace_days


class DailySnapshots(StreamJob):
    """Updates ``snapshots``, including open days, and routes late rows to ``late_rows``.

    Running totals are stored in the date-partitioned table itself, and each batch updates only the
    partitions for its own dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        accounts: DataFrame,
        grace_days: int = GRACE_DAYS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.accounts = accounts
        self.grace_days = grace_days
        self.snapshots = PartitionedTable(
            spark, f"{output_dir}/snapshots", SNAPSHOTS_SCHEMA, "snapshot_date"
        )
        self._late_folder = f"{output_dir}/late_rows"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        late_condition = is_late(self.grace_days)
        late_folder = f"{self._late_folder}/batch_id={batch_id}"
        run_together(
            self.spark,
            lambda: self._add(batch.filter(~late_condition), batch_id),
            lambda: write_table(batch.filter(late_condition), late_folder),
        )

    def _add(self, on_time_df: DataFrame, batch_id: int) -> None:
        batch_totals = workspace.materialize(
            snapshots.sum_by_driver(on_time_df, self.accounts)
        )
        dates = self.snapshots.parts_of(batch_totals)

        def merge_totals(stored_df: DataFrame) -> DataFrame:
            grouped = union_by_name(stored_df, batch_totals).groupBy(
                *snapshots.SNAPSHOT_KEY
            )
            return snapshots.score_snapshot(
                grouped.agg(*sums(*schemas.READING_COUNTERS))
            )

        self.snapshots.replace(
            self.snapshots.stage(batch_id, dates, merge_totals), dates
        )

    def result(self) -> DataFrame:
        return self.snapshots.read()

    def late_rows(self) -> DataFrame:
        """Return the telemetry excluded for arriving late, with each row's batch ID."""
        schema = f"{schemas.TELEMETRY_SCHEMA}, batch_id bigint"
        return self.spark.read.schema(schema).parquet(self._late_folder)


class ClosedDays(DailySnapshots):
    """Also publishes each day's CSV file to ``closed_days`` once its grace period has ended.

    A day is closed by the first row that arrives after its grace period, so device clock skew
    cannot close it. If out-of-order files add rows to a closed day, that day is republished.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        accounts: DataFrame,
        grace_days: int = GRACE_DAYS,
        naming: NamingConvention | None = None,
    ) -> None:
        super().__init__(spark, output_dir, accounts, grace_days)
        self.naming = naming or get_session_naming(spark)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().apply_batch(batch, batch_id)
        on_time_date = when(~is_late(self.grace_days), utc_date("observed_at"))
        cutoff = date_sub(utc_date(F.max("landed_at")), self.grace_days)
        batch_dates, cutoff = batch.agg(collect_set(on_time_date), cutoff).first()

        marker = f"{self.output_dir}/first_open_day"
        old_cutoff = date.fromisoformat(
            workspace.read_marker(self.spark, marker) or str(date.min)
        )
        cutoff = max(cutoff or date.min, old_cutoff)
        closed_dates = [
            day
            for day in {*batch_dates, *self.snapshots.dates(old_cutoff)}
            if day < cutoff
        ]
        write_snapshot(
            self.snapshots.read(closed_dates),
            f"{self.output_dir}/closed_days",
            self.naming,
        )
        workspace.write_marker(self.spark, marker, str(cutoff))

    def result(self) -> DataFrame:
        workspace.make_folder(self.spark, f"{self.output_dir}/closed_days")
        return scan_history(self.spark, f"{self.output_dir}/closed_days", self.naming)
