"""Tests for incremental writes of report series, where only changed files are rewritten."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from airgauge import layouts, workspace
from airgauge.sinks.series import FileSeries
from airgauge.sources.files import scan_stage_csv
from tests.support import (
    list_data_files,
    make_df,
    collect_sorted_rows,
    series,
    make_session,
)

LINES_SCHEMA = "file_name string, row_no int, driver string"
INITIAL_FILES = {"r_a": ["1", "2"], "r_b": ["3"], "r_c:d": ["4"]}


def publish_series(
    spark, series_dir, files, write_method=FileSeries.replace, field=layouts.DRIVER
):
    """Write a series and return the names of the files that were written."""
    files_before = list_data_files(series_dir)
    rows = [
        (name, *row) for name, drivers in files.items() for row in enumerate(drivers)
    ]
    write_method(
        FileSeries(spark, series_dir, "r_", (field,), ["row_no"]),
        make_df(spark, LINES_SCHEMA, rows),
    )
    return sorted(
        path.parent.name.split("=")[1]
        for path in list_data_files(series_dir) - files_before
    )


def read_series_contents(series_dir):
    return {
        name: [row[0] for row in rows[1:]] for name, rows in series(series_dir).items()
    }


def test_rerun_with_unchanged_input_writes_nothing(spark, tmp_path, out):
    assert len(publish_series(spark, out, INITIAL_FILES)) == 3
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert publish_series(spark, out, dict(reversed(INITIAL_FILES.items()))) == []
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_replace_writes_changed_files_and_archives_stale_files(spark, out):
    publish_series(spark, out, INITIAL_FILES)
    updated_files = {"r_a": ["2", "1"], "r_b": ["3"], "r_e": ["4"]}
    assert (
        publish_series(spark, out, updated_files) == ["r_a", "r_e"]
        and read_series_contents(out) == updated_files
    )
    (archive_dir,) = Path(f"{out}_retired").iterdir()
    assert read_series_contents(archive_dir) == {"r_c%3Ad": ["4"]}
    assert publish_series(spark, out, updated_files | {"r_c:d": ["4"]}) == ["r_c%3Ad"]


def test_update_preserves_other_files_and_their_digests(spark, out):
    publish_series(spark, out, INITIAL_FILES, FileSeries.update)
    assert publish_series(spark, out, {"r_b": ["3", "3"]}, FileSeries.update) == ["r_b"]
    assert publish_series(spark, out, INITIAL_FILES, FileSeries.update) == ["r_b"]


def test_header_change_or_missing_file_triggers_full_rewrite(spark, tmp_path, out):
    publish_series(
        spark, out, INITIAL_FILES, field=layouts.DRIVER._replace(header="Version")
    )
    assert len(publish_series(spark, out, INITIAL_FILES)) == 3
    Path(out, "file_name=r_b").rename(tmp_path / "taken away")
    assert len(publish_series(spark, out, INITIAL_FILES)) == 3


def test_interrupted_write_invalidates_digests(spark, out, monkeypatch):
    publish_series(spark, out, INITIAL_FILES)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(workspace, "move", None)
        publish_series(spark, out, {"r_a": ["9"]})
    assert publish_series(spark, out, {"r_a": ["9"]}) == [
        "r_a"
    ] and read_series_contents(out) == {"r_a": ["9"]}


def test_rejects_directory_with_unmanaged_files(spark, out):
    publish_series(spark, out, INITIAL_FILES)
    Path(out, "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        publish_series(spark, out, {})


def test_direct_task_writes_match_spark_writer_directories_and_bytes(
    spark, tmp_path, monkeypatch
):
    # Synthetic file names and cell values that require escaping and quoting.
    names = [
        "r_Süd 5%+.csv",
        "r_" + "".join(map(chr, range(1, 48))),
        "r_:=?[\\]^{|}~\x7f",
    ]
    cells = [None, "", " a\t", '"b", c', "d\ne", "f\r\ng", "h\r", "\\", "#1 霧"]
    rows = [
        (name, n, *pair)
        for name in names
        for n, pair in enumerate(product(cells, cells))
    ]
    session = make_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    lines_df = make_df(session, f"{LINES_SCHEMA}, adapter string", rows)

    def write_and_read_bytes(series_dir):
        layout = layouts.DRIVER, layouts.ADAPTER._replace(header='A, "B"')
        FileSeries(session, str(series_dir), "r_", layout, ["row_no"]).replace(lines_df)
        return sorted(
            (part_file.parent.name, part_file.read_bytes())
            for part_file in list_data_files(series_dir)
        )

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "csv", None)
        task_output = write_and_read_bytes(tmp_path / "by tasks")
    monkeypatch.setattr("airgauge.sinks.series.can_reach", lambda uri: False)
    assert task_output == write_and_read_bytes(tmp_path / "by the writer") and len(
        task_output
    ) == len(names)
    assert [path.name for path in (tmp_path / "by tasks").glob("_*")] == ["_SUCCESS"]


def test_rewrite_replaces_all_part_files_in_partition(spark, out):
    publish_series(spark, out, INITIAL_FILES)
    Path(out, "file_name=r_b", "part-9.csv").write_text("Driver\n9\n")
    assert publish_series(spark, out, INITIAL_FILES | {"r_b": ["5"]}) == [
        "r_b"
    ] and read_series_contents(out)["r_b"] == ["5"]


def test_reads_series_without_collecting_file_paths(spark, out):
    publish_series(spark, out, {"r_a.csv": ["1", 'two\n"lines"'], "r_b.csv": ["3"]})
    df = scan_stage_csv(spark, out, (layouts.DRIVER,), "r_")
    assert (
        collect_sorted_rows(df) == [("1",), ("3",), ('two\n"lines"',)]
        and not df.inputFiles()
    )
    with pytest.raises(PySparkException, match="no readable CSV"):
        scan_stage_csv(spark, out, (layouts.ADAPTER,), "r_").collect()
