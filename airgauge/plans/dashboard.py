"""Jobs that build the dashboard's tables and metrics, individually or as a full refresh."""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airgauge import layouts
from airgauge.concurrency import run_together
from airgauge.conventions import NamingConvention
from airgauge.operators import headlines, releases, scorecard, snapshots, vintage
from airgauge.operators.csv_files import rejected_files
from airgauge.operators.readings import union_by_name
from airgauge.operators.responses import extract_valid_readings
from airgauge.operators.snapshot_files import digest_snapshot_files
from airgauge.settings import HISTORY_TABLE, MIN_SAMPLES
from airgauge.sinks import reports
from airgauge.sinks.page_stores import VintageCache
from airgauge.sinks.tables import write_if_absent
from airgauge.sources.tables import resolve_naming, read_responses, read_table
from airgauge.workspace import (
    materialize,
    read_marker,
    create_scratch_folder,
    write_marker,
)


def driver_scorecard(
    spark: SparkSession, data_dir: str, *, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Rank drivers with at least ``min_samples`` minutes of history by good score, worst first."""
    return scorecard.sort_scorecard(_load_driver_scores(spark, data_dir, min_samples))


def driver_vintage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Look up each scorecard driver's raw release date in the saved catalog pages.

    If ``output_dir`` is set, dates come from its ``vintage_cache`` and only new pages are parsed.
    """
    scores_df = _load_driver_scores(spark, data_dir, min_samples)
    pages_df = read_table(spark, data_dir, "catalog_pages")
    if not output_dir:
        return scorecard.sort_scorecard(vintage.driver_vintage(scores_df, pages_df))
    hits_df = VintageCache(spark, f"{output_dir}/vintage_cache").upsert(pages_df)
    return scorecard.sort_scorecard(vintage.lookup_vintage(scores_df, hits_df))


def enriched_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Build the dashboard's main table: the scorecard with each driver's release date."""
    vintage_df = driver_vintage(spark, data_dir, output_dir, min_samples=min_samples)
    return vintage.with_vintage_date(vintage_df).drop("vintage_raw")


def manufacturer_share(
    spark: SparkSession, data_dir: str, *, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute each manufacturer's share of the drivers in the scorecard."""
    return headlines.manufacturer_share(
        _load_driver_scores(spark, data_dir, min_samples)
    )


def total_samples(
    spark: SparkSession, data_dir: str, *, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Sum the device minutes included in the scorecard."""
    return headlines.total_samples(_load_driver_scores(spark, data_dir, min_samples))


def history_critical_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total critical time in the history table."""
    return headlines.critical_time(read_table(spark, data_dir, HISTORY_TABLE))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_samples: int = MIN_SAMPLES,
    run_id: str | None = None,
) -> DataFrame:
    """Publish all dashboard outputs and return the main table with the headline metrics.

    History is the union of the collectors' snapshot files and the snapshots built from the KPI
    responses. Outputs are overwritten, never appended to, so rerunning recovers from an interrupted
    run. The ``status`` file reads ``complete`` only when all outputs come from one finished run.

    If ``run_id`` is set, the stages that scan large inputs are checkpointed under
    ``runs/<run_id>``, and a retry with the same ID skips completed stages. With or without it,
    catalog pages are parsed only once and cached in ``vintage_cache``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "dashboard")
    load_table = partial(read_table, spark, data_dir)
    run_folder = run_id and f"{output_dir}/runs/{run_id}"
    checkpoint = partial(_checkpoint_stage, run_folder)
    naming = _resolve_run_naming(spark, data_dir, run_folder)

    def build_snapshots() -> DataFrame:
        readings_df = extract_valid_readings(*read_responses(spark, data_dir))
        return checkpoint(
            "snapshots", snapshots.daily_snapshot(readings_df, load_table("accounts"))
        )

    new_snapshots_df, digest, hits_df, release_info_df = run_together(
        spark,
        build_snapshots,
        lambda: digest_snapshot_files(
            load_table("snapshot_files"), naming, partial(checkpoint, "files")
        ),
        lambda: VintageCache(spark, f"{output_dir}/vintage_cache").upsert(
            load_table("catalog_pages")
        ),
        lambda: checkpoint(
            "releases", releases.release_info(load_table("release_pages"))
        ),
    )
    history_df = union_by_name(digest.label_sums, snapshots.as_stored(new_snapshots_df))
    scores_df = scorecard.score_drivers(history_df, load_table("denylist"), min_samples)
    main_df = scorecard.sort_scorecard(
        vintage.with_vintage_date(vintage.lookup_vintage(scores_df, hits_df))
    )
    critical_time_df = headlines.critical_time(
        union_by_name(digest.critical_sums, new_snapshots_df)
    )

    def make_csv_writer(
        name: str, rows: DataFrame, layout: layouts.Layout = ()
    ) -> Callable[[], None]:
        folder = f"{output_dir}/{name}"
        return partial(reports.write_csv_report, rows, folder, naming.titled(layout))

    json_folders = [f"{output_dir}/main_table_json", f"{output_dir}/data_json"]
    write_marker(spark, f"{output_dir}/status", "publishing")
    run_together(
        spark,
        partial(
            reports.write_snapshot, new_snapshots_df, f"{output_dir}/snapshots", naming
        ),
        make_csv_writer("rejected_files", rejected_files(digest.audit)),
        make_csv_writer("skipped_files", rejected_files(digest.critical_sums)),
        make_csv_writer("scorecard", main_df, layouts.SCORECARD),
        make_csv_writer("vintages", main_df, layouts.VINTAGE),
        make_csv_writer("main_table", main_df, layouts.ENRICHED),
        partial(
            reports.write_json_records,
            main_df,
            json_folders,
            naming.titled(layouts.ENRICHED),
        ),
        make_csv_writer(
            "manufacturers",
            headlines.manufacturer_share(main_df),
            layouts.MANUFACTURERS,
        ),
        make_csv_writer(
            "total_samples", headlines.total_samples(main_df), layouts.TOTAL_SAMPLES
        ),
        partial(
            reports.write_json_summary, critical_time_df, f"{output_dir}/critical_time"
        ),
        make_csv_writer("release_info", release_info_df.orderBy("page_id")),
    )
    write_marker(spark, f"{output_dir}/status", "complete")
    return headlines.with_headlines(main_df.drop("vintage_raw"), critical_time_df)


def _load_driver_scores(
    spark: SparkSession, data_dir: str, min_samples: int
) -> DataFrame:
    history_df = read_table(spark, data_dir, HISTORY_TABLE)
    return scorecard.score_drivers(
        history_df, read_table(spark, data_dir, "denylist"), min_samples
    )


def _resolve_run_naming(
    spark: SparkSession, data_dir: str, run_folder: str | None
) -> NamingConvention:
    """Resolve the naming convention, reusing the first attempt's when a named run is retried."""
    saved_naming = run_folder and read_marker(spark, f"{run_folder}/naming")
    naming = (
        NamingConvention(*json.loads(saved_naming))
        if saved_naming
        else resolve_naming(spark, data_dir)
    )
    if run_folder and not saved_naming:
        write_marker(spark, f"{run_folder}/naming", json.dumps(naming))
    return naming


def _checkpoint_stage(run_folder: str | None, name: str, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, checkpointing them for reuse by retries if ``run_folder`` is set."""
    return (
        write_if_absent(rows, f"{run_folder}/{name}")
        if run_folder
        else materialize(rows)
    )
