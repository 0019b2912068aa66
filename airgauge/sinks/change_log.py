"""A change log that maintains a set of rows by appending each micro-batch's inserts and deletes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from airgauge.sinks.tables import PartitionedTable, PartitionValue

# Number of batches between log compactions, which keep the file count low.
FOLD_EVERY = 100

_MARKS = "holds boolean, batch_id bigint"


class ChangeLog(PartitionedTable):
    """A partitioned table in which a row is active if its latest entry has ``holds`` set to true.

    A batch reads only entries from earlier batches, so a replay after a failure starts from the
    same state. It then appends the same changes, and the duplicates do not affect the result.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, *by: str) -> None:
        super().__init__(spark, folder, f"{schema}, {_MARKS}", *by)

    def entries(self, partitions: Collection[PartitionValue], before: int) -> DataFrame:
        """Return the entries in ``partitions`` with a batch ID lower than ``before``.

        Rows without change log metadata are treated as active and older than any batch.
        """
        entries_df = self.read(partitions).fillna({"holds": True, "batch_id": -1})
        return entries_df.filter(col("batch_id") < before)

    def record(self, changes: DataFrame, batch_id: int) -> None:
        """Append the output of :func:`compute_changes`, tagged with the batch ID."""
        self.append(changes.withColumn("batch_id", lit(batch_id).cast("bigint")))

    def fold_if_due(self, batch_id: int) -> None:
        """Compact recently changed partitions every ``FOLD_EVERY`` batches, dropping deleted rows.

        Call this before the batch reads any partition.
        """
        if batch_id and not batch_id % FOLD_EVERY:
            partitions = self.parts_of(
                self.read().filter(col("batch_id") >= batch_id - FOLD_EVERY)
            )
            metadata = {
                "holds": lit(True),
                "batch_id": lit(batch_id - 1).cast("bigint"),
            }
            compacted_df = get_active_rows(
                self.entries(partitions, batch_id)
            ).withColumns(metadata)
            self.replace(self.stage(batch_id, (), lambda _: compacted_df), ())


def get_active_rows(entries: DataFrame) -> DataFrame:
    """Return the rows whose latest entry has ``holds`` set to true."""
    columns = entries.drop("holds", "batch_id").columns
    latest_df = entries.groupBy(*columns).agg(
        max_by("holds", "batch_id").alias("holds")
    )
    return latest_df.filter("holds").drop("holds")


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two sets of rows. ``holds`` is true for inserted rows and false for deleted rows."""
    signed_df = old.withColumn("sign", lit(-1)).unionByName(
        new.withColumn("sign", lit(1))
    )
    net_df = signed_df.groupBy(*old.columns).agg(F.sum("sign").alias("sign"))
    return net_df.filter(col("sign") != 0).select(
        *old.columns, (col("sign") > 0).alias("holds")
    )
