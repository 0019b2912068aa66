"""Storage-agnostic writers for CSV and JSON reports, which are published only once fully written.

A single report is a folder of part files that preserve row order when read in name order. Snapshots
and account reports are each written as a :class:`~airgauge.sinks.series.FileSeries`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    floor,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)

from airgauge import layouts
from airgauge.concurrency import run_together
from airgauge.conventions import NamingConvention, get_session_naming
from airgauge.functions.columns import ColumnOrName
from airgauge.operators.headers import project_report_columns
from airgauge.operators.impact import SECTIONS
from airgauge.operators.snapshots import snapshot_order
from airgauge.settings import ACCOUNT_REPORT_PREFIX, IMPACT_REPORT_PREFIX
from airgauge.sinks.series import CSV_OPTIONS, FileSeries
from airgauge.sinks.tables import create_overwrite_writer

ROWS_PER_JSON_PART = 1_000_000

# File systems limit names to 255 bytes, and a code point takes up to four bytes.
MAX_NAME_BYTES = 200
SHORTENED_NAME_LENGTH = 32

_KEEP_NULLS = {"ignoreNullFields": "false"}


def write_csv_report(
    rows: DataFrame,
    folder: str,
    layout: layouts.Layout | None = None,
    order_by: Sequence[ColumnOrName] = (),
) -> None:
    """Overwrite a CSV report.

    Without a layout, the column names are used as headers. Without ``order_by``, the existing row
    order is preserved.
    """
    sorted_df = rows.orderBy(*order_by) if order_by else rows
    report_df = project_report_columns(sorted_df, layout) if layout else sorted_df
    create_overwrite_writer(report_df, folder).options(**CSV_OPTIONS).csv(folder)


def write_json_summary(summary: DataFrame, folder: str) -> None:
    """Write the single row of ``summary`` as one JSON object, overwriting previous output."""
    create_overwrite_writer(summary, folder).options(**_KEEP_NULLS).json(folder)


def write_json_records(
    numbered: DataFrame,
    folders: Sequence[str],
    layout: layouts.Layout,
    rows_per_part: int = ROWS_PER_JSON_PART,
) -> None:
    """Write rows with a 1-based ``row_no`` to each folder as JSON arrays of records.

    Every part file is a complete array of up to ``rows_per_part`` records. Each row is serialized
    to one line with its brackets or comma, so a full array is never held in memory.
    """
    row_count = numbered.count()
    row_no = col("row_no")
    record = struct(*[col(field.name).alias(field.header) for field in layout])
    line = concat(
        when((row_no - 1) % rows_per_part == 0, "[").otherwise(" "),
        to_json(record, _KEEP_NULLS),
        when((row_no % rows_per_part == 0) | (row_no == row_count), "]").otherwise(","),
    )
    if row_count:
        partition_id = floor((row_no - 1) / rows_per_part).cast("int")
        partitioned_df = numbered.repartitionById(
            math.ceil(row_count / rows_per_part), partition_id
        )
        lines = partitioned_df.sortWithinPartitions(row_no).select(line)
    else:
        lines = numbered.sparkSession.range(1, numPartitions=1).select(lit("[]"))
    for folder in folders:
        create_overwrite_writer(lines, folder).text(folder)


def write_snapshot(
    snapshots: DataFrame, folder: str, naming: NamingConvention | None = None
) -> None:
    """Write one CSV snapshot per date, overwriting only those dates. Empty input is a no-op."""
    if not snapshots.isEmpty():
        spark = snapshots.sparkSession
        naming = naming or get_session_naming(spark)
        file_name = concat(lit(f"{naming.prefix}_"), "snapshot_date", lit(".csv"))
        layout = naming.titled(layouts.SNAPSHOT)
        series = FileSeries(
            spark, folder, naming.prefix, layout, snapshot_order(), use_python=False
        )
        series.update(snapshots.withColumn("file_name", file_name))


def write_account_reports(
    poor_drivers: DataFrame,
    report_names: DataFrame,
    folder: str,
    naming: NamingConvention | None = None,
) -> None:
    """Write one CSV per account that has poor drivers, sorted worst first.

    ``report_names`` maps each account to its ``report_name``, and the report ``<folder>_index``
    maps accounts to files. Only changed reports are written, and those of accounts that no longer
    have poor drivers are removed.
    """
    layout = (naming or get_session_naming(poor_drivers.sparkSession)).titled(
        layouts.POOR_DRIVERS
    )
    series = FileSeries(
        poor_drivers.sparkSession,
        folder,
        ACCOUNT_REPORT_PREFIX,
        layout,
        ["row_no"],
        use_python=False,
    )
    _write_reports(poor_drivers, report_names, series)


def write_impact_reports(
    report: DataFrame,
    report_names: DataFrame,
    folder: str,
    naming: NamingConvention | None = None,
) -> None:
    """Write one CSV per impact report, ordered by section. See :func:`write_account_reports`."""
    layout = (naming or get_session_naming(report.sparkSession)).titled(
        layouts.IMPACT_REPORT
    )
    order_by = [array_position(lit(list(SECTIONS)), col("section")), "row_no"]
    series = FileSeries(
        report.sparkSession, folder, IMPACT_REPORT_PREFIX, layout, order_by
    )
    _write_reports(report, report_names, series)


def write_impact_reports_from_files(
    report: DataFrame,
    report_names: DataFrame,
    folder: str,
    naming: NamingConvention | None = None,
) -> None:
    """Call :func:`write_impact_reports` for file-based reports, using ``account`` as the name."""
    write_impact_reports(
        report.withColumn("account_name", col("account")), report_names, folder, naming
    )


def _write_reports(
    rows: DataFrame, report_names: DataFrame, series: FileSeries
) -> None:
    """Write one file per report, keyed by the columns common to ``rows`` and ``report_names``.

    If ``rows`` already has a ``report_name`` column, the lookup join and its shuffle are skipped.
    """
    # Truncate long names and append a hash for uniqueness. The dot separator never occurs in slugs.
    name = col("report_name")
    truncated_name = concat(
        name.substr(1, SHORTENED_NAME_LENGTH), lit("."), sha2(name, 256)
    )
    safe_name = when(octet_length(name) <= MAX_NAME_BYTES, name).otherwise(
        truncated_name
    )
    join_keys = [
        column
        for column in report_names.drop("report_name").columns
        if column in rows.columns
    ]
    file_name = concat(lit(series.prefix), safe_name, lit(".csv")).alias("file_name")
    report_names = report_names.select(*join_keys, file_name)
    lines = (
        rows.select("*", file_name)
        if "report_name" in rows.columns
        else rows.join(report_names, join_keys)
    )
    index_df = report_names.join(
        rows.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    run_together(
        rows.sparkSession,
        lambda: series.replace(lines),
        lambda: write_csv_report(index_df, f"{series.folder}_index"),
    )
