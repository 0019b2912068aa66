"""Tests for naming conventions, whether configured or inferred from the data."""

import pytest

from airgauge import conventions
from airgauge.conventions import NamingConvention
from airgauge.plans import dashboard, replies
from airgauge.settings import HISTORY_TABLE
from airgauge.sources.files import resolve_folder_naming
from airgauge.sources.tables import read_kpi_type, resolve_naming
from tests.support import (
    reply,
    result,
    collect_sorted_rows,
    series,
    make_session,
    table_path,
    write_files,
    write_tables,
)

FILES = {
    "day_sum_2024-07-01.csv": '\ufeff"Fine (%)",Driver\r\n9%,1',
    "day_sum_2024-07-02_processed.csv": "Driver,Fine (%)\r\n1,9%",
    "day_sum_2024-07-03.csv": "driver,fine (%)\n1,9%",
    "a_copy_2024-07-01.csv": "Driver\n1",
}


@pytest.fixture
def data(tmp_path):
    kpi_types = ["RANGE", "RANGE", "NOISE", None, None, None]
    return write_tables(
        tmp_path / "tables",
        accounts=[("a", "A")],
        kpi_responses=[
            reply(n, result(good=10**n), kpi_type=kpi_type)
            for n, kpi_type in enumerate(kpi_types)
        ],
        snapshot_files=[
            (file_id, "c", *file) for file_id, file in enumerate(FILES.items())
        ],
    )


def test_conventions_default_to_most_frequent_values(spark, data, out):
    assert read_kpi_type(spark, data) == "RANGE"
    assert resolve_naming(spark, data) == NamingConvention("day_sum", "Fine (%)")
    assert collect_sorted_rows(
        replies.daily_snapshot(spark, data, out), "good_sum"
    ) == [(11,)]
    assert series(f"{out}/snapshots")["day_sum_2024-07-10.csv"][0][-1] == "Fine (%)"


def test_settings_override_inferred_conventions(spark, data, out):
    settings = {
        conventions.KPI_TYPE_SETTING: "NOISE",
        conventions.PREFIX_SETTING: "noise",
        conventions.HEADER_SETTING: "Quiet",
    }
    replies.daily_snapshot(make_session(spark, settings), data, out)
    header, record = series(f"{out}/snapshots")["noise_2024-07-10.csv"]
    assert (header[-1], record[3]) == ("Quiet", "100")


def test_inferred_folder_naming_is_cached(spark, tmp_path):
    history_dir = write_files(tmp_path / "history", FILES)
    cache_path = f"{tmp_path}/naming"
    assert resolve_folder_naming(
        spark, history_dir, memo=cache_path
    ) == NamingConvention("day_sum", "Fine (%)")
    assert resolve_folder_naming(
        spark, f"{tmp_path}/nowhere", memo=cache_path
    ) == NamingConvention("day_sum", "Fine (%)")


def test_history_table_is_resolved_by_suffix(spark, data):
    table_path(data, HISTORY_TABLE).rename(f"{data}/range_history.parquet")
    assert collect_sorted_rows(
        dashboard.history_critical_time(spark, data), "total_minutes"
    ) == [(0,)]
    write_tables(table_path(data, HISTORY_TABLE).parent)
    with pytest.raises(ValueError, match="several"):
        dashboard.history_critical_time(spark, data)
