"""End-to-end tests for the dashboard refresh."""

from pathlib import Path

import pytest

from airgauge import layouts
from airgauge.plans import dashboard
from airgauge.sinks import reports
from airgauge.sources.tables import resolve_naming
from tests.support import (
    assert_same_table,
    read_csv_rows,
    read_json_document,
    write_tables,
)


@pytest.fixture(scope="module")
def published(spark, tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("dashboard")
    return (
        output_dir,
        dashboard.dashboard_refresh(spark, tiny_dir, str(output_dir)).toArrow(),
    )


def test_published_files_match_returned_table(spark, tiny_dir, published):
    (output_dir, table), naming = published, resolve_naming(spark, tiny_dir)
    rows = table.sort_by("row_no").to_pylist()
    assert rows and Path(output_dir, "status").read_text() == "complete"

    def to_csv_rows(layout):
        cells = [
            ["" if row[f.name] is None else str(row[f.name]) for f in layout]
            for row in rows
        ]
        return [[field.header for field in naming.titled(layout)], *cells]

    assert read_csv_rows(output_dir / "scorecard") == to_csv_rows(layouts.SCORECARD)
    assert read_csv_rows(output_dir / "main_table") == to_csv_rows(layouts.ENRICHED)
    assert [
        line[:-1] for line in read_csv_rows(output_dir / "vintages")
    ] == to_csv_rows(layouts.SCORECARD)

    records = read_json_document(output_dir / "main_table_json")
    assert records == read_json_document(output_dir / "data_json")
    assert [record["Driver Vintage"] for record in records] == [
        row["driver_vintage"] and row["driver_vintage"].isoformat() for row in rows
    ]

    shares = {
        name: float(share)
        for name, share in read_csv_rows(output_dir / "manufacturers")[1:]
    }
    assert shares == {row["manufacturer"]: row["manufacturer_pct"] for row in rows}
    assert list(shares.values()) == sorted(shares.values(), reverse=True)
    assert read_csv_rows(output_dir / "total_samples") == [
        ["Total Sum"],
        [str(rows[0]["total_samples"])],
    ]
    assert (
        read_json_document(output_dir / "critical_time")["total_minutes"]
        == rows[0]["critical_minutes"]
    )
    assert len(read_csv_rows(output_dir / "release_info")) > 1
    assert len(read_csv_rows(output_dir / "rejected_files")) > 1
    assert list(output_dir.glob(f"snapshots/file_name={naming.prefix}_*.csv"))


def test_failed_run_resumes_without_rereading_large_inputs(
    spark, tiny_dir, published, tmp_path, out, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(reports, "write_json_records", raise_storage_error)
        dashboard.dashboard_refresh(spark, tiny_dir, out, run_id="monday")
    assert Path(out, "status").read_text() != "complete"

    denylist = spark.read.parquet(f"{tiny_dir}/denylist.parquet").collect()
    denylist_only_dir = write_tables(tmp_path / "inputs", denylist=denylist)
    resumed_df = dashboard.dashboard_refresh(
        spark, denylist_only_dir, out, run_id="monday"
    )

    expected_dir, expected_table = published
    assert_same_table(resumed_df, expected_table)
    assert Path(out, "status").read_text() == "complete"
    assert read_csv_rows(f"{out}/main_table") == read_csv_rows(
        expected_dir / "main_table"
    )
    assert read_json_document(f"{out}/data_json") == read_json_document(
        expected_dir / "data_json"
    )
