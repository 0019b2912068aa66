"""Tests for the persisted set of seen IDs and the page stores that deduplicate against it."""

import random

from airgauge.plans import pages
from tests.support import (
    at,
    make_catalog_page,
    list_data_files,
    append_table_file,
    collect_sorted_rows,
)

BOUNDARY_IDS = [
    -(2**63),
    -32_769,
    -32_768,
    -1,
    0,
    7,
    8,
    31,
    32,
    32_767,
    32_768,
    2**63 - 1,
]


def test_out_of_order_id_is_counted_once_without_reading_log(spark, tmp_path, out):
    def upsert_pages(*page_ids):
        rows = [
            (page_id, "W6 - 1", at("2024-01-01"), make_catalog_page("1/1/2023"))
            for page_id in page_ids
        ]
        cache_df = pages.vintage_cache_upsert(
            spark, append_table_file(tmp_path, "catalog_pages", rows), out
        )
        return collect_sorted_rows(cache_df, "lookups")

    assert upsert_pages(5, 90_000) == [(2,)]
    # Corrupt the log to verify that it is not read again.
    for file in list_data_files(f"{out}/vintage_cache_log"):
        file.write_text("no table")
    assert upsert_pages(1, 5) == upsert_pages(1) == [(3,)]
