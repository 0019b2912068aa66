"""Plain Parquet tables with crash-safe merges.

Overwriting a table with a query on itself would lose data if the job failed midway. A merge
therefore writes its result to a staging folder first and records that in a marker file. Copying the
staged result into the table is then idempotent. Concurrent writers are not supported.
"""

import math
import secrets
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from airgauge import workspace
from airgauge.concurrency import map_concurrently

CombineFn = Callable[[DataFrame], DataFrame]
PartitionValue = date | int | tuple

MIN_BUCKETS = 4

_PENDING = "pending"
_UNMERGED_MARKER = "_UNMERGED"


def create_overwrite_writer(
    rows: DataFrame, folder: str, *output_patterns: str
) -> DataFrameWriter:
    """Create an overwrite writer after checking that ``folder`` contains only previous output."""
    workspace.check_replaceable(rows.sparkSession, folder, *output_patterns)
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append writer that commits each task's rows atomically, even if the job fails."""
    # With the default attempt ID, the commit would include files left behind by a killed job.
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    return rows.write.mode("append").options(maxRecordsPerFile=0, **attempt_options)


def write_table(rows: DataFrame, folder: str) -> None:
    """Overwrite a Parquet table."""
    create_overwrite_writer(rows, folder).parquet(folder)


def write_if_absent(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to ``folder`` unless an earlier write completed, and return the table."""
    if not workspace.is_write_complete(rows.sparkSession, folder):
        write_table(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class _ParquetTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._staging = f"{folder}.staged"
        self._marker = f"{folder}.marker"

    def _scan(self, *folders: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(**options)
        return self._conform(reader.parquet(*folders))

    def _empty(self) -> DataFrame:
        columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*columns).limit(0)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names)

    def _stage(self, rows: DataFrame, label: str) -> None:
        write_table(self._conform(rows), self._staging)
        workspace.write_marker(self.spark, self._marker, label)

    def _is_staged(self, label: str) -> bool:
        return workspace.read_marker(self.spark, self._marker) == label


class UnpartitionedTable(_ParquetTable):
    """A summary table that is always overwritten in full."""

    def exists(self) -> bool:
        """Return whether the table has been written or has a pending merge."""
        return self._is_staged(_PENDING) or workspace.exists(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if self._is_staged(_PENDING):
            return self._scan(self._staging)
        return self._scan(self.folder) if self.exists() else self._empty()

    def merge(self, combine: CombineFn) -> None:
        """Overwrite the table with ``combine(rows)``. ``combine`` must be idempotent."""
        if self._is_staged(_PENDING):
            self._publish()
        self._stage(combine(self.read()), _PENDING)
        self._publish()

    def _publish(self) -> None:
        write_table(self._scan(self._staging), self.folder)
        workspace.write_marker(self.spark, self._marker, "")


class PartitionedTable(_ParquetTable):
    """A table partitioned by date or bucket, read and overwritten a few partitions at a time.

    A partition is identified by its partition column value, or by a tuple for multiple columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, *partition_by: str
    ) -> None:
        super().__init__(spark, folder, schema)
        self.by = partition_by

    def folder_of(self, partition: PartitionValue) -> str:
        """Return a partition's path, or the parent path if only leading values are given."""
        values = partition if isinstance(partition, tuple) else (partition,)
        return "/".join(
            [
                self.folder,
                *(f"{column}={value}" for column, value in zip(self.by, values)),
            ]
        )

    def values(self, parent: PartitionValue = ()) -> list[str]:
        """Return the values of the next partition column by listing the folder of ``parent``."""
        names = workspace.entries(self.spark, self.folder_of(parent))
        return [name.split("=")[1] for name in names if "=" in name]

    def dates(self, since: date = date.min, parent: PartitionValue = ()) -> list[date]:
        """Return the partition dates on or after ``since``."""
        return [
            day for day in map(date.fromisoformat, self.values(parent)) if day >= since
        ]

    def parts_of(self, rows: DataFrame) -> set[PartitionValue]:
        """Collect the distinct partitions of ``rows``, bounded by the date and bucket counts."""
        partitions = rows.select(*self.by).distinct().collect()
        return {tuple(row) if len(row) > 1 else row[0] for row in partitions}

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing other partitions' files."""
        folders = self._stored_folders([()] if partitions is None else partitions)
        return self._scan(*folders, basePath=self.folder) if folders else self._empty()

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions.

        Each task writes one file per partition, so its rows for that partition are committed
        atomically, even if the job fails.
        """
        create_append_writer(self._by_part(rows)).partitionBy(*self.by).parquet(
            self.folder
        )

    def replace(self, rows: DataFrame, partitions: Collection[PartitionValue]) -> None:
        """Overwrite the partitions in ``rows`` and truncate any others listed in ``partitions``."""
        folders = list(map(self.folder_of, partitions))
        list_files = partial(workspace.entries, self.spark)
        old_listings = map_concurrently(list_files, folders)
        writer = self._by_part(rows).write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.by).parquet(self.folder, mode="overwrite")

        # Dynamic overwrite skips partitions with no new rows; detect them by unchanged file names.
        for folder, old_files, new_files in zip(
            folders, old_listings, map_concurrently(list_files, folders)
        ):
            if old_files and new_files == old_files:
                write_table(self._empty().drop(*self.by), folder)

    def stage(
        self, batch_id: int, partitions: Collection[PartitionValue], combine: CombineFn
    ) -> DataFrame:
        """Stage ``combine(rows)`` for ``partitions`` once per batch and return it for ``replace``.

        Retrying the latest batch after a failure returns the originally staged rows, even if some
        already reached the table. ``combine`` therefore need not be idempotent and may sum counters.
        """
        if not self._is_staged(str(batch_id)):
            self._stage(combine(self.read(partitions)), str(batch_id))
        return self._scan(self._staging)

    def merge(self, dates: Collection[date], combine: CombineFn) -> None:
        """Overwrite ``dates`` with ``combine(rows)``. After a failure, call :meth:`recover`."""
        if dates:
            self._stage(
                combine(self.read(dates)), " ".join([_PENDING, *map(str, dates)])
            )
            self.recover()

    def recover(self) -> None:
        """Complete a pending :meth:`merge` from its staged rows."""
        state, *dates = workspace.read_marker(self.spark, self._marker).split(" ")
        if state == _PENDING:
            self.replace(
                self._scan(self._staging), list(map(date.fromisoformat, dates))
            )
            workspace.write_marker(self.spark, self._marker, "")

    def flag(self, dates: Collection[date]) -> None:
        """Flag date partitions as needing a merge. Overwriting a partition clears its flag."""
        for day in dates:
            workspace.write_marker(
                self.spark, f"{self.folder_of(day)}/{_UNMERGED_MARKER}", ""
            )

    def flagged(self) -> list[date]:
        """Return the dates flagged as needing a merge."""
        names = workspace.list_folders_containing(
            self.spark, self.folder, _UNMERGED_MARKER
        )
        return [date.fromisoformat(name.split("=")[1]) for name in names]

    def _stored_folders(self, partitions: Collection[PartitionValue]) -> list[str]:
        return [
            path
            for path in map(self.folder_of, partitions)
            if workspace.exists(self.spark, path)
        ]

    def _by_part(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return self._conform(rows).hint("rebalance", *self.by)


def key_bucket(
    spark: SparkSession, folder: str, key: str, num_buckets: int | None = None
) -> Column:
    """Return the hash bucket of column ``key`` for the table at ``folder``.

    The bucket count is fixed on first use. By default it is derived from the cluster's parallelism.
    """
    marker_path = f"{folder}.buckets"
    stored_count = workspace.read_marker(spark, marker_path)
    if not stored_count:
        stored_count = str(
            num_buckets
            or max(MIN_BUCKETS, math.isqrt(spark.sparkContext.defaultParallelism))
        )
        workspace.write_marker(spark, marker_path, stored_count)
    if num_buckets not in (None, int(stored_count)):
        raise ValueError(
            f"{folder} has {stored_count} buckets and cannot change to {num_buckets}."
        )
    return pmod(F.hash(key), lit(int(stored_count))).alias("bucket")
