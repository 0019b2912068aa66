"""Extract driver vintages (last-updated dates) from saved driver catalog search pages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from airgauge.functions.text import normalize_whitespace
from airgauge.functions.times import VINTAGE_FORMATS, parse_vintage
from airgauge.operators import markup
from airgauge.operators.scaling import filter_by_keys
from airgauge.settings import NOT_FOUND
from airgauge.workspace import materialize

# The results table starts with a header row and has the date in its fifth column.
FIRST_RESULT_ROW = 2
DATE_COLUMN = 5

VINTAGE_CACHE_SCHEMA = """
    adapter_driver string, lookups bigint, last_fetched_at timestamp,
    hit struct<fetched_at: timestamp, page_id: bigint, text: string>
"""
LOOKUPS_SCHEMA = f"page_id bigint, {VINTAGE_CACHE_SCHEMA}"


def extract_catalog_rows(pages: DataFrame, column: int = DATE_COLUMN) -> DataFrame:
    """Return one row per search result on each page, with its last-updated text and parsed date."""
    result_cells = F.slice("cells", FIRST_RESULT_ROW, array_size("cells"))
    return (
        _extract_date_cells(pages, column)
        .select("*", posexplode(result_cells).alias("result_at", "cell"))
        .select(
            "page_id",
            (col("result_at") + 1).alias("position"),
            "adapter_driver",
            "fetched_at",
            normalize_whitespace("cell").alias("last_updated"),
        )
        .withColumn("updated_on", parse_vintage("last_updated"))
    )


def extract_catalog_lookups(pages: DataFrame, column: int = DATE_COLUMN) -> DataFrame:
    """Return one ``LOOKUPS_SCHEMA`` row per page.

    ``hit`` is the page's first result, which is not necessarily the most recent.
    """
    cell = get("cells", FIRST_RESULT_ROW - 1)
    hit = struct("fetched_at", "page_id", normalize_whitespace(cell).alias("text"))
    return _extract_date_cells(pages, column, last_row=FIRST_RESULT_ROW).select(
        "page_id",
        "adapter_driver",
        lit(1).cast("bigint").alias("lookups"),
        col("fetched_at").alias("last_fetched_at"),
        when(cell.isNotNull(), hit).alias("hit"),
    )


def first_catalog_hit(pages: DataFrame, column: int = DATE_COLUMN) -> DataFrame:
    """Aggregate catalog lookups into one ``VINTAGE_CACHE_SCHEMA`` row per key.

    ``hit`` comes from the key's latest page with a result, so a failed search never overwrites an
    earlier result.
    """
    return _aggregate_lookups(extract_catalog_lookups(pages, column))


def lookup_vintage(scorecard: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``vintage_raw``: the unparsed catalog date, or ``Not Found`` if there is no hit."""
    joined = scorecard.join(
        hits.select("adapter_driver", "hit"), "adapter_driver", "left"
    )
    return joined.select(*scorecard.columns, _vintage_raw())


def driver_vintage(scorecard: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each driver's raw catalog date, parsing only the pages for drivers in the scorecard."""
    scorecard = materialize(scorecard)
    matched_pages = filter_by_keys(
        pages, scorecard.select("adapter_driver"), spread_by=["page_id"]
    )
    return lookup_vintage(scorecard, first_catalog_hit(matched_pages))


def with_vintage_date(
    df: DataFrame, formats: Sequence[str] = VINTAGE_FORMATS
) -> DataFrame:
    """Add ``driver_vintage``: ``vintage_raw`` parsed as a date, or null if unparseable."""
    return df.withColumn("driver_vintage", parse_vintage("vintage_raw", formats))


def merge_vintage(
    scorecard: DataFrame, vintages: DataFrame, formats: Sequence[str] = VINTAGE_FORMATS
) -> DataFrame:
    """Add ``driver_vintage`` from any DataFrame with ``adapter_driver`` and ``vintage_raw``.

    Keys are deduplicated to their latest date, so the join never fans out scorecard rows.
    """
    grouped = with_vintage_date(vintages, formats).groupBy("adapter_driver")
    latest_dates = grouped.agg(F.max("driver_vintage").alias("driver_vintage"))
    joined = scorecard.join(latest_dates, "adapter_driver", "left")
    return joined.select(*scorecard.columns, "driver_vintage")


def enrich_scorecard(scorecard: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the main dashboard table by adding each driver's vintage date to the scorecard."""
    return with_vintage_date(driver_vintage(scorecard, pages)).drop("vintage_raw")


def upsert_lookups(cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """Upsert new lookups into the cache, deduplicating them so each ``page_id`` counts once."""
    return _aggregate_lookups(
        cache.unionByName(lookups.distinct(), allowMissingColumns=True)
    )


def get_cached_vintages(cache: DataFrame) -> DataFrame:
    """Return the cached catalog date for each key, as both raw text and a parsed date."""
    return cache.select(
        "adapter_driver",
        "lookups",
        "last_fetched_at",
        col("hit.page_id").alias("hit_page_id"),
        _vintage_raw(),
        parse_vintage("hit.text").alias("driver_vintage"),
    )


def _extract_date_cells(
    pages: DataFrame, column: int, last_row: int | None = None
) -> DataFrame:
    parse_page = partial(markup.nested_table_column, column=column, last_row=last_row)
    projected = pages.select("page_id", "adapter_driver", "fetched_at", "html")
    return markup.parse_pages(projected, "cells", "array<string>", parse_page)


def _aggregate_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.groupBy("adapter_driver").agg(
        F.sum("lookups").alias("lookups"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.max("hit").alias("hit"),
    )


def _vintage_raw() -> Column:
    return coalesce("hit.text", lit(NOT_FOUND)).alias("vintage_raw")
