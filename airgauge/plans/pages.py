"""Jobs that parse saved web pages: driver catalog search results and vendor download pages."""

from pyspark.sql import DataFrame, SparkSession

from airgauge.operators import releases, vintage
from airgauge.sinks.page_stores import VersionPeriods, VintageCache
from airgauge.sinks.reports import write_csv_report
from airgauge.sources.tables import read_table
from airgauge.workspace import materialize, create_scratch_folder


def catalog_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every search result and its last-updated date from the saved catalog pages."""
    return vintage.extract_catalog_rows(read_table(spark, data_dir, "catalog_pages"))


def vintage_cache_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new catalog pages into ``vintage_cache`` and return the cache.

    The cache holds the best known date per driver; failed or older searches never overwrite it.
    Pages that have already been processed are skipped, so the job is idempotent.
    """
    cache = VintageCache(
        spark, f"{output_dir or create_scratch_folder(spark, 'vintages')}/vintage_cache"
    )
    return vintage.get_cached_vintages(
        cache.upsert(read_table(spark, data_dir, "catalog_pages"))
    )


def release_page_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved download pages into paragraphs, lists and options in document order."""
    return releases.extract_page_blocks(read_table(spark, data_dir, "release_pages"))


def release_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full list of release notes and supported adapters that the summary truncates."""
    return releases.extract_release_list_items(
        read_table(spark, data_dir, "release_pages")
    )


def release_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each download page for the dashboard and write the ``release_info`` CSV."""
    output_dir = output_dir or create_scratch_folder(spark, "releases")
    release_info_df = materialize(
        releases.release_info(read_table(spark, data_dir, "release_pages"))
    )
    write_csv_report(
        release_info_df, f"{output_dir}/release_info", order_by=["page_id"]
    )
    return release_info_df


def release_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new download pages into ``version_periods``, the version validity intervals per URL.

    Out-of-order and duplicate pages are supported.
    """
    folder = f"{output_dir or create_scratch_folder(spark, 'versions')}/version_periods"
    return VersionPeriods(spark, folder).upsert(
        read_table(spark, data_dir, "release_pages")
    )
