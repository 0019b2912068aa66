"""Streams whole files from a directory, capturing overwrites and deletions.

Spark's file source processes each path once and reads it when the batch runs, so it misses a
regenerated daily file and cannot replay a batch whose file has since changed. Each poll therefore
copies the changes into an append-only journal, and the stream reads from that journal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import StreamingQuery

from airgauge import schemas, workspace
from airgauge.functions.columns import zero_if_null
from airgauge.operators.csv_files import FILE_COLUMNS, matches_file_prefix
from airgauge.sinks.tables import create_append_writer
from airgauge.sources.folders import Folder
from airgauge.sources.tables import read_stream

_ENTRIES_SCHEMA = f"{schemas.DELIVERIES_SCHEMA}, file_id bigint, stamp bigint"


class FolderJournal:
    """Records each version of the ``<prefix>*.csv`` files under ``source_dir`` in ``folder``."""

    def __init__(
        self, spark: SparkSession, source_dir: str, prefix: str, folder: str
    ) -> None:
        self.spark = spark
        self.watched = Folder(spark, source_dir)
        self.prefix = prefix
        self.folder = folder
        workspace.make_folder(spark, folder)

    def poll(self) -> bool:
        """Record files written or deleted since the last poll, and return whether there were any.

        All changes from one poll share a monotonically increasing ``delivery_id``. If a poll is
        interrupted, the next one picks up the unrecorded changes.
        """
        entries = self.spark.read.schema(_ENTRIES_SCHEMA).parquet(self.folder)
        latest_exprs = [
            max_by(name, "delivery_id").alias(name) for name in ("stamp", "removed")
        ]
        known_files = (
            entries.groupBy(*FILE_COLUMNS).agg(*latest_exprs).filter(~col("removed"))
        )
        changes = self.watched.changes(known_files, matches_file_prefix(self.prefix))
        if changes is None:
            return False
        last_id = entries.agg(zero_if_null(F.max("delivery_id"))).scalar()
        create_append_writer(changes.withColumn("delivery_id", last_id + 1)).parquet(
            self.folder
        )
        return True

    def keep_polling(self, interval: str) -> StreamingQuery:
        """Poll at an interval such as ``"5 minutes"``, until the query is stopped."""
        rate_stream = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        writer = rate_stream.writeStream.foreachBatch(lambda *_: self.poll())
        checkpoint = workspace.create_scratch_folder(self.spark, "polls")
        return writer.trigger(processingTime=interval).start(
            checkpointLocation=checkpoint
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the recorded writes and deletions using ``schemas.DELIVERIES_SCHEMA``."""
        return read_stream(
            self.spark, self.folder, schemas.DELIVERIES_SCHEMA, batch_bytes
        )
