"""Test helpers for building small inputs and comparing results."""

import csv
import json
import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgauge import layouts, schemas
from airgauge.settings import HISTORY_TABLE, KPI_TYPE

SNAPSHOT_HEADER = ",".join(field.header for field in layouts.SNAPSHOT)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a small DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables as Parquet, empty by default. ``history`` aliases the history table."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables.setdefault(HISTORY_TABLE, tables.get("history", []))
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(
    data_dir: Path | str, name: str, rows: Iterable[dict | tuple]
) -> str:
    """Append a Parquet file to a table stored as a directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
        table_dir / f"{file_index}.parquet",
    )
    return str(data_dir)


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Write text files under a directory from a mapping of relative path to content."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def make_snapshot_csv(*drivers: tuple[str, int, int]) -> str:
    """Build a valid snapshot CSV from (version, good minutes, critical minutes) tuples."""
    records = [
        f"W6,{v},W6 - {v},{good},{critical},0,1,{good + critical},9%"
        for v, good, critical in drivers
    ]
    return "\n".join([SNAPSHOT_HEADER, *records])


def make_reading(
    account="a", when="2024-07-10", good=100, critical=0, **overrides
) -> dict:
    """Build a telemetry row, with no ingestion delay by default."""
    return {
        "account_id": account,
        "observed_at": at(when),
        "landed_at": at(when),
        "provider": "Acme - W6",
        "driver": "1.0",
        "good_sum": good,
        "critical_sum": critical,
        "warning_sum": 0,
        "client_count": 1,
    } | overrides


def result(
    provider="Acme - W6", driver="1.0", good=100, critical=0, warning=0, clients=1
) -> dict:
    """Build one element of a KPI response's ``results`` array."""
    return {
        "driverProvider": provider,
        "driverVersion": driver,
        "clientCount": clients,
        "types": [{"goodSum": good, "criticalSum": critical, "warningSum": warning}],
    }


def reply(
    response_id: int, *results: dict, account="a", when="2024-07-10", **overrides
) -> dict:
    """Build a KPI response row, with HTTP status 200 by default."""
    return {
        "response_id": response_id,
        "account_id": account,
        "observed_at": at(when),
        "landed_at": at(when),
        "kpi_type": KPI_TYPE,
        "status": 200,
        "body": json.dumps({"results": results}),
    } | overrides


def make_catalog_page(*dates: str) -> str:
    """Build a synthetic catalog search page with one result per date string."""
    results = "".join(f"<tr>{'<td>x</td>' * 4}<td>{text}</td></tr>" for text in dates)
    return f"<table><tr><td><table><tr><th>Name</th></tr>{results}</table></td></tr></table>"


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first and with timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    arrays = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in (arrow_table.select(columns) if columns else arrow_table).columns
    ]
    return sorted(zip(*[column.to_pylist() for column in arrays]), key=_sort_key)


def _sort_key(row: tuple) -> list:
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in rounded]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ], f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def table_path(data_dir: Path | str, name: str) -> Path:
    """Return the path of an input table. The history table is matched by its suffix."""
    (path,) = Path(data_dir).glob(
        f"{'*_history' if name == HISTORY_TABLE else name}.parquet"
    )
    return path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            for view in (name, path.stem):
                connection.read_parquet(str(path)).create_view(view)
        return connection.sql(statement).to_arrow_table()


def read_csv_rows(directory: Path | str) -> list[list[str]]:
    """Read a directory's CSV part files in order, returning one header and all records."""
    rows: list[list[str]] = []
    for part in sorted(Path(directory).glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as file:
            rows += list(csv.reader(file))[1 if rows else 0 :]
    return rows


def read_json_parts(directory: Path | str) -> list:
    """Parse each part file in a directory as JSON, in file name order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [json.loads(part.read_text(encoding="utf-8")) for part in parts]


def read_json_document(directory: Path | str):
    """Parse the single part file in a directory as JSON."""
    (document,) = read_json_parts(directory)
    return document


def series(directory: Path | str) -> dict[str, list[list[str]]]:
    """Read the CSV header and records of each ``file_name`` partition, keyed by file name."""
    return {
        name: read_csv_rows(f"{directory}/file_name={name}")
        for name in list_partition_values(directory)
    }


def list_data_files(directory: Path | str) -> set[Path]:
    """Return a table's part files. Rewritten files always get new names."""
    return set(Path(directory).rglob("part-*"))


def list_partition_values(directory: Path | str) -> list[str]:
    """Return the sorted values of a directory's top-level partitions."""
    return sorted(path.name.split("=", 1)[1] for path in Path(directory).glob("*=*"))


def make_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session that shares the SparkContext but has its own SQL configuration."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
