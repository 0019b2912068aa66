"""Streaming jobs that detect critical incidents and fetch outages per account.

Late rows are always accepted and may merge or split previously detected intervals. Both jobs
therefore partition their state by account bucket and by the week in which each interval ended
(``settled_week``). A row can only affect its own account's intervals that end at or after its
timestamp, so a batch recomputes just those weeks for its accounts. Only changed rows are appended
to the evidence change log. The much smaller alerts table keeps no superseded rows, and its
partitions are overwritten when an alert changes.
"""

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from airgauge.concurrency import run_together
from airgauge.functions.columns import zero_if_null, sums
from airgauge.functions.scores import total_minutes
from airgauge.functions.times import SECONDS_PER_HOUR, add_hours, time_bucket, utc_week
from airgauge.operators.readings import union_by_name
from airgauge.operators.responses import has_failed
from airgauge.operators.scaling import join_lookup
from airgauge.operators.sequences import running_count, with_next_match
from airgauge.sinks.change_log import ChangeLog, compute_changes, get_active_rows
from airgauge.sinks.tables import PartitionedTable, key_bucket
from airgauge.streaming.job import StreamJob
from airgauge.workspace import materialize

SEVERE_THRESHOLD_PCT = 5
INCIDENT_GAP_HOURS = 6
MIN_INCIDENT_READINGS = 3
MIN_OUTAGE_FAILURES = 3

# Sentinel week partition that holds consecutive failures until a successful fetch ends them.
PENDING_PARTITION_DATE = date.max

BURSTS_SCHEMA = """
    account_id string, started_at timestamp, ended_at timestamp,
    readings bigint, critical_minutes bigint, total_minutes bigint, bucket int, settled_week date
"""
FETCHES_SCHEMA = """
    account_id string, response_id bigint, observed_at timestamp, failed boolean,
    recovery struct<observed_at: timestamp, response_id: bigint>, bucket int, settled_week date
"""
OUTAGES_SCHEMA = """
    account_id string, first_response_id bigint, started_at timestamp, last_failure_at timestamp,
    failures bigint, recovered_at timestamp, bucket int, settled_week date
"""


class _AlertJob(StreamJob):
    """Maintains an evidence change log and a derived alerts table, both partitioned by week."""

    def _keep(
        self, evidence: tuple[str, str], alerts: tuple[str, str], buckets: int | None
    ) -> None:
        """Initialize the evidence and alerts tables from ``(name, schema)`` pairs."""
        self.evidence, self.alerts = [
            table_cls(
                self.spark,
                f"{self.output_dir}/{name}",
                schema,
                "bucket",
                "settled_week",
            )
            for table_cls, (name, schema) in (
                (ChangeLog, evidence),
                (PartitionedTable, alerts),
            )
        ]
        self._bucket = key_bucket(self.spark, self.alerts.folder, "account_id", buckets)

    @abstractmethod
    def _reach(self) -> Column:
        """Return the earliest timestamp that a prepared row can affect."""

    @abstractmethod
    def _settle(self, df: DataFrame) -> DataFrame:
        """Recompute the evidence from the union of stored evidence and new rows."""

    @abstractmethod
    def _alerts_in(self, evidence: DataFrame) -> DataFrame:
        """Derive the alerts, each in the same week partition as its evidence."""

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.evidence.fold_if_due(batch_id)
        first_week = utc_week(F.min(self._reach())).alias("since")
        affected_accounts = materialize(batch.groupBy("account_id").agg(first_week))
        start_weeks = (
            affected_accounts.groupBy(self._bucket).agg(F.min("since")).collect()
        )
        if not start_weeks:
            return

        partitions = [
            (bucket, week)
            for bucket, since in start_weeks
            for week in self.evidence.dates(since, bucket)
        ]
        stored_df = self.evidence.entries(partitions, before=batch_id)
        joined_df = join_lookup(
            stored_df, affected_accounts, ["account_id"], stored_df.columns
        )
        affected_df = joined_df.filter(col("settled_week") >= col("since")).drop(
            "since"
        )
        old_df = materialize(get_active_rows(affected_df))
        new_df = self._settle(union_by_name(old_df.drop("bucket"), batch))
        new_df = materialize(
            new_df.withColumn("bucket", self._bucket).select(old_df.columns)
        )

        def build_alerts(evidence: DataFrame) -> DataFrame:
            return self._alerts_in(evidence).withColumn("bucket", self._bucket)

        changed_partitions, _ = run_together(
            self.spark,
            lambda: self.alerts.parts_of(
                compute_changes(build_alerts(old_df), build_alerts(new_df))
            ),
            lambda: self.evidence.record(compute_changes(old_df, new_df), batch_id),
        )
        if changed_partitions:
            current = get_active_rows(
                self.evidence.entries(changed_partitions, before=batch_id + 1)
            )
            self.alerts.replace(build_alerts(current), changed_partitions)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("bucket", "settled_week")


class CriticalIncidents(_AlertJob):
    """Sessionizes each account's severe readings into ``incidents``.

    Severe readings at most ``gap_hours`` apart form a burst, and a burst with enough readings is an
    incident. Smaller bursts are also kept in ``bursts``, as late rows may turn them into incidents.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        severe_above_pct: float = SEVERE_THRESHOLD_PCT,
        gap_hours: int = INCIDENT_GAP_HOURS,
        min_readings: int = MIN_INCIDENT_READINGS,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.severe_above_pct = severe_above_pct
        self.gap_hours = gap_hours
        self.min_readings = min_readings
        self._keep(("bursts", BURSTS_SCHEMA), ("incidents", BURSTS_SCHEMA), buckets)

    def prepare(self, stream: DataFrame) -> DataFrame:
        minutes = total_minutes()
        critical_minutes = zero_if_null("critical_sum")
        is_severe = (minutes > 0) & (
            critical_minutes * 100 > minutes * self.severe_above_pct
        )
        return stream.filter(is_severe).select(
            "account_id",
            col("observed_at").alias("started_at"),
            col("observed_at").alias("ended_at"),
            lit(1).alias("readings"),
            critical_minutes.alias("critical_minutes"),
            minutes.alias("total_minutes"),
        )

    def _reach(self) -> Column:
        return add_hours("started_at", -self.gap_hours)

    def _settle(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sums("readings", "critical_minutes", "total_minutes"),
        ]
        # Rows starting in the same gap-sized time slot always belong to one burst. Aggregating them
        # before the shuffle limits the window to a few rows per account and day at any volume.
        time_slot = time_bucket("started_at", self.gap_hours * SECONDS_PER_HOUR)
        window = Window.partitionBy("account_id").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.groupBy("account_id", time_slot)
            .agg(*agg_exprs)
            .withColumn("after_gap", self._reach() > previous_end)
            .withColumn("burst", running_count(col("after_gap"), window))
            .groupBy("account_id", "burst")
            .agg(*agg_exprs)
            .withColumn("settled_week", utc_week("ended_at"))
        )

    def _alerts_in(self, evidence: DataFrame) -> DataFrame:
        return evidence.filter(col("readings") >= self.min_readings)


class FetchOutages(_AlertJob):
    """Detects each account's runs of consecutive failed fetches and stores them in ``outages``.

    ``fetches`` holds every response's outcome and its ``recovery``, the account's next successful
    fetch. Failures with the same recovery belong to the same run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        min_failures: int = MIN_OUTAGE_FAILURES,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.min_failures = min_failures
        self._keep(("fetches", FETCHES_SCHEMA), ("outages", OUTAGES_SCHEMA), buckets)

    def prepare(self, stream: DataFrame) -> DataFrame:
        failed = has_failed().alias("failed")
        return stream.select("account_id", "response_id", "observed_at", failed)

    def _reach(self) -> Column:
        return col("observed_at")

    def _settle(self, df: DataFrame) -> DataFrame:
        deduped_df = df.drop("recovery", "settled_week").distinct()
        fetches = with_next_match(
            deduped_df,
            "account_id",
            "observed_at",
            "response_id",
            ~col("failed"),
            "recovery",
        )
        week = coalesce(utc_week("recovery.observed_at"), lit(PENDING_PARTITION_DATE))
        return fetches.withColumn("settled_week", week)

    def _alerts_in(self, evidence: DataFrame) -> DataFrame:
        sort_key = struct("observed_at", "response_id")
        return (
            evidence.filter("failed")
            .groupBy("account_id", "recovery", "settled_week")
            .agg(
                min_by("response_id", sort_key).alias("first_response_id"),
                F.min("observed_at").alias("started_at"),
                F.max("observed_at").alias("last_failure_at"),
                count("*").alias("failures"),
            )
            .filter(col("failures") >= self.min_failures)
            .withColumn("recovered_at", col("recovery.observed_at"))
        )
