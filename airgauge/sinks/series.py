"""Incremental writer for a series of CSV files that rewrites only files whose content changed.

Each file is a Spark-style partition folder ``file_name=<name>`` with one part file. Write cost is
dominated by the number of files, and most are unchanged from day to day. A digest of each file is
therefore stored in ``<folder>_digests`` and compared before anything is written.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    struct,
    to_csv,
    to_json,
    xxhash64,
)

from airgauge import workspace
from airgauge.concurrency import map_concurrently, run_together
from airgauge.functions.columns import ColumnOrName
from airgauge.layouts import Layout
from airgauge.operators.headers import project_report_columns
from airgauge.operators.scaling import filter_by_keys
from airgauge.sinks.parts import can_reach, write_parts
from airgauge.sinks.tables import UnpartitionedTable, write_table

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# On a mounted disk, Hadoop would write a checksum file next to every file. That doubles the write
# cost and makes a report unreadable after a manual edit.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_FILE_NAME_BATCH_SIZE = 1000


class FileSeries:
    """The ``<prefix>*`` files in a folder, written from rows with a ``file_name`` column.

    ``order_by`` sorts the lines within a file and accepts any column name or expressions on layout
    columns. Stored digests are used only if the last run completed and the folder's file count is
    unchanged since then. Otherwise all files are written.

    Files are written by :mod:`~airgauge.sinks.parts`. If ``use_python`` is false, Spark's writer is
    used instead, which is much slower per file but does not require Python on the executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str,
        layout: Layout,
        order_by: Sequence[ColumnOrName],
        use_python: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.prefix = prefix
        self.layout = layout
        self.order = order_by
        self.use_python = use_python
        self._digests = UnpartitionedTable(
            spark, f"{self.folder}_digests", "file_name string, known string"
        )
        self._count_marker = f"{self._digests.folder}/_FILES"

    def update(self, lines: DataFrame) -> None:
        """Create or update the files named in ``lines``, leaving all others unchanged."""
        self._publish(lines, keep_others=True)

    def replace(self, lines: DataFrame) -> None:
        """Replace the entire series with ``lines``.

        Files that no longer have any lines are archived to a numbered folder in
        ``<folder>_retired``, where their last version remains available.
        """
        workspace.check_replaceable(
            self.spark, self.folder, f"file_name={self.prefix}*"
        )
        self._publish(lines, keep_others=False)

    def _publish(self, lines: DataFrame, keep_others: bool) -> None:
        digests = self._digests_of(lines)
        recorded_count = workspace.read_marker(self.spark, self._count_marker)
        if recorded_count != self._count():
            steps = [
                partial(self._write, lines, "dynamic" if keep_others else "static")
            ]
        else:
            digests = workspace.materialize(
                digests.join(self._digests.read(), "file_name", "full")
            )
            steps = self._steps_for_changes(lines, digests, keep_others)
            if not steps:
                return
            if keep_others:
                digests = digests.withColumn("digest", coalesce("digest", "known"))

        if recorded_count:
            workspace.write_marker(self.spark, self._count_marker, "")
        new_digests = digests.select("file_name", col("digest").alias("known")).dropna()
        run_together(
            self.spark, *steps, partial(write_table, new_digests, self._digests.folder)
        )
        file_count = self._count() if keep_others else str(self._digests.read().count())
        workspace.write_marker(self.spark, self._count_marker, file_count)

    def _steps_for_changes(
        self, lines: DataFrame, digests: DataFrame, keep_others: bool
    ) -> list[Callable[[], None]]:
        is_removed = col("digest").isNull()
        has_changed = ~is_removed & ~col("digest").eqNullSafe(col("known"))
        changed_files, removed_files = (
            digests.filter(condition).select("file_name")
            for condition in (has_changed, is_removed)
        )
        any_changed, any_removed = digests.agg(
            bool_or(has_changed), bool_or(is_removed)
        ).first()
        steps = []
        if any_changed:
            steps.append(
                partial(
                    self._write,
                    filter_by_keys(lines, changed_files, ["file_name"]),
                    "dynamic",
                )
            )
        if any_removed and not keep_others:
            steps.append(partial(self._retire, removed_files))
        return steps

    def _digests_of(self, lines: DataFrame) -> DataFrame:
        """Compute a digest of each file's headers, cells and row order.

        The digest is a sum of row hashes, which allows map-side partial aggregation.
        """
        cells = [col(field.name).alias(field.header) for field in self.layout]
        sort_columns = [name for name in self.order if isinstance(name, str)]
        row_json = to_json(struct(*sort_columns, *cells), {"ignoreNullFields": "false"})
        digest = F.sum(xxhash64(row_json).cast("decimal(38,0)")).cast("string")
        return lines.groupBy("file_name").agg(digest.alias("digest"))

    def _write(self, lines: DataFrame, overwrite_mode: str) -> None:
        """Write files directly from tasks where possible, falling back to Spark's writer."""
        workspace.make_folder(self.spark, self.folder)
        if not (
            self.use_python
            and can_reach(workspace.storage_uri(self.spark, self.folder))
        ):
            self._writer(lines, overwrite_mode).csv(self.folder)
            return

        is_full_overwrite = overwrite_mode == "static"
        if is_full_overwrite and workspace.count_entries(self.spark, self.folder):
            self._writer(lines.limit(0), overwrite_mode).options(
                **_NO_SUCCESS_MARKER_OPTIONS
            ).csv(self.folder)
        line = _to_csv_line([col(field.name) for field in self.layout])
        header = _to_csv_line([lit(field.header) for field in self.layout])
        csv_lines = self._by_file(lines).select("file_name", line.alias("line"))
        unwritten_files = write_parts(csv_lines, header, self.folder)
        if unwritten_files.count():
            self._writer(
                filter_by_keys(lines, unwritten_files, ["file_name"]), "dynamic"
            ).csv(self.folder)
        if is_full_overwrite:
            workspace.write_marker(self.spark, f"{self.folder}/_SUCCESS", "")

    def _by_file(self, lines: DataFrame) -> DataFrame:
        """Repartition by file and sort each file's lines. A file has at most one row per driver."""
        # Set the partition count explicitly: AQE coalesces by size, but the cost here is per file.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return lines.repartition(num_partitions, "file_name").sortWithinPartitions(
            "file_name", *self.order
        )

    def _writer(self, lines: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        report_df = project_report_columns(
            self._by_file(lines), self.layout, keep=["file_name"]
        )
        writer = report_df.write.options(
            **CSV_OPTIONS, partitionOverwriteMode=overwrite_mode
        )
        return (
            writer.options(**_NO_CHECKSUM_OPTIONS)
            .partitionBy("file_name")
            .mode("overwrite")
        )

    def _retire(self, file_names: DataFrame) -> None:
        archive_number = workspace.count_entries(self.spark, f"{self.folder}_retired")
        archive_dir = (
            f"{self.folder}_retired/{archive_number:06d}-{uuid.uuid4().hex[:8]}"
        )
        workspace.make_folder(self.spark, archive_dir)

        def archive_file(name: str) -> None:
            partition = workspace.partition_name(self.spark, "file_name", name)
            workspace.move(
                self.spark, f"{self.folder}/{partition}", f"{archive_dir}/{partition}"
            )

        for batch in batched(file_names.toLocalIterator(), _FILE_NAME_BATCH_SIZE):
            map_concurrently(archive_file, [name for (name,) in batch])

    def _count(self) -> str:
        return str(workspace.count_entries(self.spark, self.folder, "file_name=*"))


def _to_csv_line(cells: Sequence[Column]) -> Column:
    return concat(to_csv(struct(*cells), CSV_OPTIONS | {"header": False}), lit("\n"))
