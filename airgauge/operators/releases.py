"""Extraction of the latest driver release details from vendors' saved download pages.

A page is parsed once into an array of blocks, and everything else is an array expression on that
row. A *marker* is a paragraph that contains the heading keyword of the release notes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from airgauge.functions.text import element_or_empty, join_truncate
from airgauge.operators import markup
from airgauge.operators.sequences import collapse_runs
from airgauge.settings import NOT_FOUND

MARKER = "Purpose"
VERSION_SELECT_ID = "version-driver-select"
PURPOSE_NOT_FOUND = "Purpose section not found."

OBSERVATIONS_SCHEMA = "url string, fetched_at timestamp, page_id bigint, version string"
PERIODS_SCHEMA = "url string, valid_from timestamp, valid_to timestamp, version string, fetches bigint"


def with_blocks(pages: DataFrame, *keep: str) -> DataFrame:
    """Parse each page into ``blocks``, retaining the ``keep`` columns."""
    projected = pages.select(*keep, "html")
    return markup.parse_pages(
        projected, "blocks", markup.BLOCKS_SCHEMA, markup.page_blocks
    )


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per paragraph, list and option, numbered in document order."""
    blocks = F.filter("blocks", lambda block: block.tag != "select")
    return (
        with_blocks(pages, "page_id")
        .select("page_id", posexplode(blocks).alias("block_at", "block"))
        .select("page_id", (col("block_at") + 1).alias("position"), "block.*")
        .drop("id")
    )


def extract_latest_version(select_id: str = VERSION_SELECT_ID) -> Column:
    """Return the version dropdown's first option, or null. Assumes the latest is listed first."""
    dropdowns = F.filter(
        "blocks", lambda block: (block.tag == "select") & (block.id == select_id)
    )
    return get(get(dropdowns, 0).items, 0)


def paragraphs_after_marker(marker: str = MARKER, count: int = 3) -> Column:
    """Return the texts of up to ``count`` paragraphs following each marker."""
    texts = F.filter("blocks", lambda block: block.tag == "p").text
    following = transform(
        texts,
        lambda text, index: when(
            text.contains(marker), F.slice(texts, index + 2, count)
        ),
    )
    return array_compact(following)


def list_items_after_marker(marker: str = MARKER) -> Column:
    """For each marker, return the items of every list that starts anywhere after it on the page.

    An item appears once per list that encloses it.
    """

    def get_items_after(block: Column, index: Column) -> Column:
        lists = F.filter(
            "blocks",
            lambda other, other_index: (other_index > index) & (other.tag == "ul"),
        )
        return when(
            (block.tag == "p") & block.text.contains(marker), flatten(lists.items)
        )

    return array_compact(transform("blocks", get_items_after))


def extract_release_list_items(pages: DataFrame, marker: str = MARKER) -> DataFrame:
    """Return the untruncated notes and adapters, one row per marker and subsequent list item."""

    def add_marker_no(items: Column, index: Column) -> Column:
        return transform(
            items,
            lambda text: struct((index + 1).alias("marker_no"), text.alias("text")),
        )

    items = flatten(transform(list_items_after_marker(marker), add_marker_no))
    return (
        with_blocks(pages, "page_id")
        .select("page_id", posexplode(items).alias("item_at", "item"))
        .select("page_id", (col("item_at") + 1).alias("item_no"), "item.*")
    )


def release_info(
    pages: DataFrame, marker: str = MARKER, select_id: str = VERSION_SELECT_ID
) -> DataFrame:
    """Summarize each page for the dashboard: version, purpose, two notes and supported adapters.

    The purpose is the paragraph after the last marker that has one. The notes are the second and
    third paragraphs after each marker, taken in marker order.
    """
    purposes = array_compact(transform("following", lambda texts: get(texts, 0)))
    notes = flatten(transform("following", lambda texts: F.slice(texts, 2, 2)))
    version = coalesce(extract_latest_version(select_id), lit(NOT_FOUND))
    return (
        with_blocks(pages, "page_id")
        .withColumn("following", paragraphs_after_marker(marker))
        .select(
            "page_id",
            version.alias("latest_driver_version"),
            coalesce(try_element_at(purposes, lit(-1)), lit(PURPOSE_NOT_FOUND)).alias(
                "purpose"
            ),
            element_or_empty(notes, 0).alias("additional_info_1"),
            element_or_empty(notes, 1).alias("additional_info_2"),
            join_truncate(flatten(list_items_after_marker(marker))).alias(
                "supported_adapters"
            ),
        )
    )


def extract_version_observations(pages: DataFrame) -> DataFrame:
    """Return the latest version listed on each fetched page, or null if there is none."""
    keep = ("url", "fetched_at", "page_id")
    return with_blocks(pages, *keep).select(
        *keep, extract_latest_version().alias("version")
    )


def version_periods(observations: DataFrame) -> DataFrame:
    """Collapse consecutive observations of a version into contiguous validity periods per URL.

    Pages without a version are ignored. Ties on ``fetched_at`` are broken by the highest
    ``page_id``, which is the last page to arrive.
    """
    versioned = observations.filter(col("version") != NOT_FOUND)
    fetches = versioned.groupBy("url", "fetched_at").agg(
        max_by("version", "page_id").alias("version")
    )
    return collapse_runs(fetches, "url", "fetched_at", "version").select(
        "url",
        col("started_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        "version",
        col("length").alias("fetches"),
    )
