"""Streaming jobs that update the dashboard's all-time metrics as snapshots arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from airgauge import layouts, workspace
from airgauge.concurrency import run_together
from airgauge.conventions import NamingConvention, get_session_naming
from airgauge.functions.columns import sums
from airgauge.functions.times import split_duration
from airgauge.operators import csv_files, headlines, scorecard, snapshot_files
from airgauge.settings import DENYLIST, MIN_SAMPLES
from airgauge.sinks.reports import write_csv_report, write_json_summary
from airgauge.sinks.snapshot_sums import SnapshotSums
from airgauge.sinks.tables import (
    PartitionedTable,
    UnpartitionedTable,
    key_bucket,
    write_table,
)
from airgauge.streaming.job import StreamJob

COUNTED_FILES_SCHEMA = "file_id bigint, batch_id bigint, bucket int"
RUNNING_TOTALS_SCHEMA = (
    "files_counted bigint, files_skipped bigint, total_minutes bigint"
)
SCORECARD_SCHEMA = """
    row_no bigint, adapter_driver string, adapter string, driver string,
    good_sum bigint, critical_sum bigint, warning_sum bigint, client_count bigint,
    total_sum bigint, good_pct double
"""


class CriticalTime(StreamJob):
    """Overwrites ``critical_time`` and appends to ``skipped_files`` for each batch of snapshots.

    Each file is read once on arrival, and each batch adds its sums to the running totals.
    Only file IDs are retained, to deduplicate redelivered files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        buckets: int | None = None,
        naming: NamingConvention | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.naming = naming or get_session_naming(spark)
        self.files = PartitionedTable(
            spark, f"{output_dir}/files", COUNTED_FILES_SCHEMA, "bucket"
        )
        self.totals = PartitionedTable(
            spark, f"{output_dir}/totals", RUNNING_TOTALS_SCHEMA, "batch_id"
        )
        self._bucket = key_bucket(spark, self.files.folder, "file_id", buckets)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        files_df = snapshot_files.critical_sums(batch, self.naming).dropDuplicates(
            ["file_id"]
        )
        files_df = workspace.materialize(files_df.withColumn("bucket", self._bucket))
        seen_df = self.files.read(self.files.parts_of(files_df)).filter(
            col("batch_id") < batch_id
        )
        new_df = workspace.materialize(files_df.join(seen_df, "file_id", "left_anti"))

        batch_totals = new_df.agg(
            count("critical_sum").alias("files_counted"),
            count_if(col("critical_sum").isNull()).alias("files_skipped"),
            F.sum("critical_sum").alias("total_minutes"),
        )
        totals = batch_totals.unionByName(self.totals.read([batch_id - 1])).agg(
            *sums(*batch_totals.columns)
        )
        skipped_folder = f"{self.output_dir}/skipped_files/batch_id={batch_id}"
        run_together(
            self.spark,
            lambda: write_table(totals, self.totals.folder_of(batch_id)),
            lambda: write_csv_report(csv_files.rejected_files(new_df), skipped_folder),
            lambda: self.files.append(
                new_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            ),
        )
        write_json_summary(self.result(), f"{self.output_dir}/critical_time")

    def result(self) -> DataFrame:
        batch_ids = sorted(map(int, self.totals.values()))
        get_path = self.totals.folder_of
        completed_ids = [
            i
            for i in batch_ids[-2:]
            if workspace.is_write_complete(self.spark, get_path(i))
        ]
        latest = self.totals.read(completed_ids[-1:])
        return latest.agg(*sums(*latest.columns)).select(
            "*", *split_duration("total_minutes")
        )


class _ScorecardJob(StreamJob):
    """Overwrites ``scorecard``, its CSV report and ``critical_time`` after each batch."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        denylist: scorecard.Denylist = DENYLIST,
        min_samples: int = MIN_SAMPLES,
        naming: NamingConvention | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.denylist = denylist
        self.min_samples = min_samples
        self.naming = naming or get_session_naming(spark)
        self.table = UnpartitionedTable(
            spark, f"{output_dir}/scorecard", SCORECARD_SCHEMA
        )

    def _publish(self, label_sums: DataFrame, critical_sums: DataFrame) -> None:
        scorecard_df = scorecard.driver_scorecard(
            label_sums, self.denylist, self.min_samples
        )
        layout = self.naming.titled(layouts.SCORECARD)
        critical_time_df = headlines.critical_time(critical_sums)
        run_together(
            self.spark,
            lambda: write_table(scorecard_df, self.table.folder),
            lambda: write_csv_report(
                scorecard_df, f"{self.output_dir}/scorecard_csv", layout
            ),
            lambda: write_json_summary(
                critical_time_df, f"{self.output_dir}/critical_time"
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class Scorecard(_ScorecardJob):
    """Maintains the scorecard as snapshot files are created, overwritten and deleted.

    The input stream must match ``schemas.DELIVERIES_SCHEMA``, as produced by
    :class:`~airgauge.sources.journal.FolderJournal`. After every batch, the metrics reflect each
    file's latest version, so a regenerated day replaces its previous values.
    """

    @cached_property
    def sums(self) -> SnapshotSums:
        """Per-file validation results and sums, along with the overall totals."""
        return SnapshotSums(self.spark, f"{self.output_dir}/snapshot_sums", self.naming)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.sums.apply(batch)
        run_together(
            self.spark,
            lambda: self._publish(self.sums.label_sums(), self.sums.lost_minutes()),
            lambda: write_csv_report(
                self.rejected_files(), f"{self.output_dir}/rejected_files"
            ),
        )

    def rejected_files(self) -> DataFrame:
        """Return the files whose latest version was rejected, with the rejection reason."""
        return csv_files.rejected_files(self.sums.digest().audit)


class HistoryScorecard(_ScorecardJob):
    """Maintains the scorecard from a typed, append-only history table.

    All-time sums are held in streaming state, one entry per driver, to avoid rereading snapshots.
    """

    output_mode = "complete"
    keeps_state = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return scorecard.sum_by_labels(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        totals = workspace.materialize(batch)
        self._publish(totals, totals)
