"""Track each account's poor drivers over a daily sliding window.

Sums per window, account and driver are held in Spark's keyed state, and each micro-batch emits only
the updated ones. Rows that are poor, or were previously poor, are appended to a table, so write
volume scales with the batch size rather than the fleet size.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    explode,
    lit,
    max_by,
    sequence,
    struct,
)

from airgauge.functions.columns import sums
from airgauge.functions.scores import account_score, total_minutes
from airgauge.functions.times import utc_date, utc_midnight
from airgauge.operators.poor import ACCOUNT_DRIVER_KEYS
from airgauge.operators.readings import filter_named_readings
from airgauge.operators.roster import attach_account
from airgauge.settings import LOOKBACK_DAYS, POOR_SCORE_THRESHOLD
from airgauge.sinks.tables import PartitionedTable
from airgauge.streaming.daily import GRACE_DAYS, is_late
from airgauge.streaming.job import StreamJob
from airgauge.workspace import materialize

# Days to retain a closed window in state, in case files arrive out of order.
MAX_OUT_OF_ORDER_DAYS = 60

# Number of batches between compactions of open windows, to limit their file count.
FOLD_EVERY = 100

WINDOW_CHANGES_SCHEMA = """
    end_date date, account_name string, provider string, driver string,
    critical_minutes bigint, client_count bigint, total_minutes bigint, non_critical_pct double,
    is_poor boolean, batch_id bigint
"""
_KEY_COLUMNS = ["end_date", *ACCOUNT_DRIVER_KEYS]
_COUNTER_COLUMNS = ("critical_minutes", "client_count", "total_minutes")


class PoorDriverWindows(StreamJob):
    """Maintain ``poor_drivers`` for sliding windows of ``days`` days ending at each UTC midnight.

    The table is partitioned by window end date. While a window is open, a driver may have several
    row versions, and :func:`current_rows` selects the latest. Once no more on-time data can
    arrive, the partition is compacted to just its poor drivers.
    """

    output_mode = "update"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        accounts: DataFrame,
        days: int = LOOKBACK_DAYS,
        below: float = POOR_SCORE_THRESHOLD,
        grace_days: int = GRACE_DAYS,
        disorder_days: int = MAX_OUT_OF_ORDER_DAYS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.accounts = accounts
        self.days = days
        self.below = below
        self.grace_days = grace_days
        self.disorder_days = disorder_days
        self.windows = PartitionedTable(
            spark, f"{output_dir}/poor_drivers", WINDOW_CHANGES_SCHEMA, "end_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        on_time_df = filter_named_readings(stream_df).filter(~is_late(self.grace_days))
        watermarked_df = on_time_df.withWatermark(
            "landed_at", f"{self.grace_days + self.disorder_days} days"
        )
        enriched_df = attach_account(
            watermarked_df, self.accounts, ["landed_at", "provider", "driver"]
        )
        # The watermark uses ingestion time, so device clocks cannot advance it. Copying that column's
        # metadata to the window end makes Spark evict a window's state once the watermark passes it.
        window_end = utc_midnight(date_add("observed_date", "days_later"))
        return (
            enriched_df.select(
                *ACCOUNT_DRIVER_KEYS,
                utc_date("observed_at").alias("observed_date"),
                utc_date("landed_at").alias("landed_date"),
                col("critical_sum").alias("critical_minutes"),
                "client_count",
                total_minutes().alias("total_minutes"),
            )
            # Each task then aggregates only its own drivers, not every driver in its input files.
            .repartition(*ACCOUNT_DRIVER_KEYS)
            .withColumn("days_later", explode(sequence(lit(1), lit(self.days))))
            .withColumn("window_end", window_end)
            .withMetadata("window_end", watermarked_df.schema["landed_at"].metadata)
            .groupBy("window_end", *ACCOUNT_DRIVER_KEYS)
            .agg(*sums(*_COUNTER_COLUMNS), F.max("landed_date").alias("landed_date"))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.recover()
        scored_df = batch_df.withColumn(
            "non_critical_pct", account_score()
        ).withColumns(
            {
                "end_date": utc_date("window_end"),
                "is_poor": col("non_critical_pct") < self.below,
                "batch_id": lit(batch_id).cast("bigint"),
            }
        )
        updates_df = materialize(scored_df.drop("window_end"))
        end_dates, latest_landed_date = updates_df.agg(
            collect_set("end_date"), F.max("landed_date")
        ).first()
        if not end_dates:
            return

        # Replaying a batch is safe because the re-appended rows are identical.
        existing_dates = set(end_dates) & set(self.windows.dates(since=min(end_dates)))
        previously_poor_df = self.windows.read(existing_dates).filter("is_poor")
        recovered_df = updates_df.filter(~col("is_poor")).join(
            previously_poor_df, _KEY_COLUMNS, "left_semi"
        )
        self.windows.flag(existing_dates)
        self.windows.append(updates_df.filter("is_poor").unionByName(recovered_df))

        last_closed_date = latest_landed_date - timedelta(self.grace_days)
        compaction_cutoff = (
            last_closed_date if (batch_id + 1) % FOLD_EVERY else date.max
        )
        self.windows.merge(
            [end for end in self.windows.flagged() if end <= compaction_cutoff],
            current_rows,
        )

    def result(self) -> DataFrame:
        return current_rows(self.windows.read()).select(
            utc_midnight("end_date").alias("window_end"),
            *ACCOUNT_DRIVER_KEYS,
            *_COUNTER_COLUMNS,
            "non_critical_pct",
        )


def current_rows(changes: DataFrame) -> DataFrame:
    """Return the latest ``poor_drivers`` row per window, account and driver, if it is marked poor."""
    latest = max_by(struct(*changes.drop(*_KEY_COLUMNS).columns), "batch_id").alias(
        "latest"
    )
    return (
        changes.groupBy(*_KEY_COLUMNS)
        .agg(latest)
        .select(*_KEY_COLUMNS, "latest.*")
        .filter("is_poor")
    )
