"""Streaming ingestion and parsing of incoming responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airgauge import workspace
from airgauge.concurrency import run_together
from airgauge.conventions import get_session_kpi_type
from airgauge.functions.times import utc_date
from airgauge.operators import responses
from airgauge.operators.roster import filter_by_roster
from airgauge.operators.scaling import repartition_if_small
from airgauge.sinks.tables import PartitionedTable
from airgauge.streaming.job import StreamJob

TABLE_SCHEMAS = {
    "readings": f"{responses.READINGS_SCHEMA}, observed_date date",
    "quarantine": """
        response_id bigint, account_id string, observed_at timestamp, status int, verdict string,
        body string, observed_date date
    """,
    "replies": "response_id bigint, observed_date date",
}


class ResponseIngest(StreamJob):
    """Appends valid responses' readings to ``readings`` and invalid responses to ``quarantine``.

    A response may be redelivered at any time, so deduplicating in streaming state would grow that
    state without bound. IDs are stored in the ``replies`` table instead, one row each. A duplicate
    has the same date as its original, so only the batch's date partitions are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        accounts: DataFrame,
        kpi_type: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.accounts = accounts
        self.kpi_type = kpi_type or get_session_kpi_type(spark)
        self.readings, self.quarantine, self.replies = [
            PartitionedTable(spark, f"{output_dir}/{name}", schema, "observed_date")
            for name, schema in TABLE_SCHEMAS.items()
        ]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return responses.filter_kpi_type(stream, self.kpi_type).drop("landed_at")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        ids = _with_observed_date(batch).select(
            "response_id", "account_id", "observed_date"
        )
        dates = self.replies.parts_of(ids)
        eligible_ids = (
            filter_by_roster(ids, self.accounts, ["response_id"])
            .drop("account_id")
            .distinct()
        )
        new_ids = eligible_ids.join(
            self.replies.read(dates), "response_id", "left_anti"
        )

        # Classify responses before any shuffle so that only invalid bodies cross the network.
        classified_df = responses.classify_responses(
            repartition_if_small(batch, "response_id"), self.kpi_type
        )
        deduped_df = classified_df.dropDuplicates(["response_id"])
        classified_df = workspace.materialize(deduped_df.join(new_ids, "response_id"))

        marker = f"{self.output_dir}/last_started_batch"
        is_retry = workspace.read_marker(self.spark, marker) == str(batch_id)
        if not is_retry:
            workspace.write_marker(self.spark, marker, str(batch_id))

        def append_new_rows(table: PartitionedTable, df: DataFrame) -> None:
            # An interrupted attempt may have already written some responses, each in full.
            stored_df = table.read(dates if is_retry else [])
            table.append(
                _with_observed_date(df).join(stored_df, "response_id", "left_anti")
            )

        valid_df = classified_df.filter(col("verdict") == "ok")
        run_together(
            self.spark,
            lambda: append_new_rows(
                self.readings, responses.extract_readings(valid_df)
            ),
            lambda: append_new_rows(
                self.quarantine, responses.filter_invalid_responses(classified_df)
            ),
        )
        self.replies.append(classified_df)

    def result(self) -> DataFrame:
        return self.readings.read().drop("observed_date")


def _with_observed_date(df: DataFrame) -> DataFrame:
    return df.withColumn("observed_date", utc_date("observed_at"))
