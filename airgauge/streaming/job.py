"""Base class and shared utilities for streaming jobs."""

import math
from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airgauge import workspace
from airgauge.session import session_settings

# Start jobs one at a time, because startup may temporarily override the session config.
_START_LOCK = Lock()

# Keep state on disk and checkpoint only each batch's changes. Expired state is evicted by the next
# batch that has data.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition has its own write buffer, and an executor may host dozens of partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# A task holds all of a batch's keys for its state partition. The partition count is therefore
# derived from the initial backlog size, and the batch size is capped per partition.
BACKLOG_BYTES_PER_PARTITION = 4 * 1024 * 1024
BATCH_BYTES_PER_PARTITION = 16 * 1024 * 1024
MAX_PARTITIONS_PER_CORE = 16

_POLL_INTERVAL_SECONDS = 10


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to tables under one output directory.

    On restart, Spark replays the unfinished batch with the same ID and rows. Every job applies
    batches idempotently, so each input row is counted exactly once. The checkpoint is stored in the
    output directory because the two are only valid together.
    """

    output_mode = "append"
    keeps_state = False

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._state_partitions = spark.sparkContext.defaultParallelism

    def size_state(self, backlog_bytes: int) -> int:
        """Set the state partition count from the backlog and return the maximum bytes per batch.

        The first batch fixes the partition count, so a larger backlog later on is split into more
        batches instead.
        """
        cores = self.spark.sparkContext.defaultParallelism
        marker = f"{self.output_dir}/state_partitions"
        offsets_dir = f"{self.output_dir}/checkpoint/offsets"
        if not workspace.count_entries(self.spark, offsets_dir, "[0-9]*"):
            partitions_per_core = math.ceil(
                backlog_bytes / BACKLOG_BYTES_PER_PARTITION / cores
            )
            num_partitions = cores * min(
                max(partitions_per_core, 1), MAX_PARTITIONS_PER_CORE
            )
            workspace.write_marker(self.spark, marker, str(num_partitions))
        self._state_partitions = int(workspace.read_marker(self.spark, marker) or cores)
        return self._state_partitions * BATCH_BYTES_PER_PARTITION

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``.

        Without an interval, process all available data and then stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
        )
        # Every state partition commits files in every batch, so use only as many as the input
        # needs, regardless of the session's setting for large shuffles.
        shuffle_settings = {"spark.sql.shuffle.partitions": str(self._state_partitions)}
        settings = _STATE_STORE_SETTINGS | shuffle_settings if self.keeps_state else {}
        with _START_LOCK, session_settings(stream.sparkSession, settings):
            return writer.start()

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Call :meth:`start`, wait for the query to terminate and return the result."""
        await_any_termination(self.start(stream, interval))
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the stream and can be pushed down to the source."""
        return stream

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""


def await_any_termination(*queries: StreamingQuery) -> None:
    """Wait for any query to terminate, then stop the others.

    Raises an error if a watermark drops late rows, which Spark would otherwise discard silently.
    """
    try:
        terminated = False
        while not terminated:
            terminated = any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
            )
            for progress in (
                progress for query in queries for progress in query.recentProgress
            ):
                if any(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ):
                    raise RuntimeError(
                        f"Batch {progress.batchId} had rows older than the kept state."
                    )
    finally:
        for query in queries:
            query.stop()
