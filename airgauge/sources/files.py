"""Readers for folders of CSV or JSON files.

A snapshot or account report may be a plain file, as delivered by collectors, or a
``file_name=<name>`` partition folder written by :mod:`airgauge.sinks.series`.
"""

import json
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    lower,
    raise_error,
    regexp_substr,
    replace,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from airgauge import layouts, schemas, workspace
from airgauge.conventions import (
    HEADER_SETTING,
    PREFIX_SETTING,
    NamingConvention,
    get_most_common_value,
    or_default,
)
from airgauge.functions.cells import coerce
from airgauge.functions.text import trim_whitespace
from airgauge.functions.times import date_in_name
from airgauge.operators import csv_files, report_files, snapshot_files
from airgauge.operators.csv_files import ACCEPTED
from airgauge.operators.headers import normalize_headers, resolve_column
from airgauge.operators.readings import union_by_name
from airgauge.settings import LOOKBACK_DAYS, REPORT_PREFIX, SNAPSHOT_PREFIX
from airgauge.sources.folders import Folder
from airgauge.sources.tables import resolve_setting, load_feed

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
}


def scan_responses(
    spark: SparkSession,
    path: str,
    as_of: date | datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Read landed responses from JSON Lines, one envelope per line.

    Bodies are kept as unvalidated strings. A malformed envelope indicates a fault in the landing
    process and fails the job. With ``as_of``, only the preceding ``days`` are returned, and other
    dates are pruned if the data is partitioned as ``observed_date=<date>``.
    """
    reader = (
        spark.read.format("json")
        .schema(schemas.RESPONSES_SCHEMA)
        .option("mode", "FAILFAST")
    )
    return load_feed(spark, reader, path, as_of, days)


def scan_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read account IDs and names from a CSV export, dropping other columns such as credentials."""
    accounts = normalize_headers(spark.read.options(**_CSV_OPTIONS).csv(path))
    return accounts.select(
        resolve_column(accounts, ["account_id", "client_id"]).alias("account_id"),
        resolve_column(accounts, ["account_name"]).alias("account_name"),
    )


def scan_stage_csv(
    spark: SparkSession,
    path: str,
    layout: layouts.Layout,
    series_prefix: str | None = None,
) -> DataFrame:
    """Read a published CSV report into a typed DataFrame.

    Header matching ignores order, case and padding, but all files under ``path`` must have the same
    headers.

    With a ``series_prefix``, the report is the file series ``<series_prefix>*.csv``. These many
    small files are listed and read whole by tasks, so no single process collects their paths.
    """
    if series_prefix is not None:
        return _scan_series(Folder(spark, path), series_prefix, layout)
    reader = spark.read.options(**_CSV_OPTIONS, pathGlobFilter="*.csv")
    try:
        report = normalize_headers(reader.csv(path))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # There are no files to infer headers from, e.g. when no account has a report.
        report = normalize_headers(reader.schema(_string_schema(layout)).csv(path))
    return report.select(
        *[
            coerce(resolve_column(report, [field.header.lower()]), field.type).alias(
                field.name
            )
            for field in layout
        ]
    )


def scan_json_records(
    spark: SparkSession, folder: str, layout: layouts.Layout
) -> DataFrame:
    """Read published JSON arrays as typed rows. One record per line keeps the files splittable."""
    schema = ", ".join(f"`{field.header}` {field.type}" for field in layout)
    record = from_json(btrim("value", lit("[ ,]")), schema)
    records = (
        spark.read.text(folder)
        .filter(col("value") != "[]")
        .select(record.alias("record"))
    )
    return records.select(
        *[col("record")[field.header].alias(field.name) for field in layout]
    )


def scan_history(
    spark: SparkSession, folder: str, naming: NamingConvention | None = None
) -> DataFrame:
    """Read all snapshots under ``folder`` into a history table with Spark's built-in CSV reader.

    This is the fast path for trusted folders. Non-snapshot files and names starting with ``_`` or
    ``.`` are ignored, but a snapshot with a non-standard header fails the job rather than being
    read with misaligned columns.
    """
    naming = naming or resolve_folder_naming(spark, folder)
    layout = naming.titled(layouts.SNAPSHOT)
    reader = spark.read.schema(_string_schema(layout))
    raw_df = reader.options(**_CSV_OPTIONS, recursiveFileLookup=True).csv(folder)

    # Decoding a file name costs far more than reading a record, so do it once per file. This
    # listing opens no files and is no larger than the file index the reader above already holds.
    path = col("_metadata.file_path")
    is_snapshot = csv_files.matches_file_prefix(naming.prefix)
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    file_names = listing.select(
        path.alias("path"), _file_name(_url_decode(path)).alias("file_name")
    )
    file_dates = file_names.select(
        "path", date_in_name("file_name").alias("snapshot_date")
    )
    excluded_paths = [
        row.path for row in file_names.filter(~is_snapshot.eqNullSafe(True)).collect()
    ]
    return (
        raw_df.withColumn("path", path)
        .filter(~col("path").isin(excluded_paths))
        .join(broadcast(file_dates), "path", "left")
        .select(
            "snapshot_date",
            *[
                coerce(f"`{field.header}`", field.type).alias(field.name)
                for field in layout
            ],
        )
    )


def scan_files(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Return a file table with one row per file under ``folder``, regardless of name.

    Only files matching ``<prefix>*.csv`` are opened. Content is null for all other files and for
    those that are unreadable or not valid UTF-8.
    """
    source = Folder(spark, folder)
    matches_prefix = csv_files.matches_file_prefix(prefix)
    manifest = source.manifest()
    loaded_files = source.read(manifest.filter(matches_prefix)).drop("stamp")
    return union_by_name(
        loaded_files, manifest.filter(~matches_prefix).select(*csv_files.FILE_COLUMNS)
    )


def scan_history_with_rejects(
    spark: SparkSession, folder: str, naming: NamingConvention | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return records from valid snapshots under ``folder``, and the rejected files with reasons."""
    naming = naming or resolve_folder_naming(spark, folder)
    files = scan_files(spark, folder, naming.prefix)
    rejected_df = csv_files.rejected_files(
        snapshot_files.audit_snapshot_files(files, naming)
    )
    return snapshot_files.load_snapshot_files(files, naming), rejected_df


def scan_account_reports(
    spark: SparkSession, folder: str, naming: NamingConvention | None = None
) -> DataFrame:
    """Read the records of all per-account poor-driver reports under ``folder``."""
    return report_files.load_report_files(
        scan_files(spark, folder, REPORT_PREFIX), naming
    )


def resolve_folder_naming(
    spark: SparkSession,
    folder: str,
    data_dir: str | None = None,
    memo: str | None = None,
) -> NamingConvention:
    """Resolve naming from the session config, then the tables in ``data_dir``, then the folder.

    Inferring the header from the folder requires opening its snapshots. If a ``memo`` file is
    given, the result is cached there so that they are opened only the first time.
    """
    settings = PREFIX_SETTING, HEADER_SETTING
    cached_settings = json.loads(memo and workspace.read_marker(spark, memo) or "{}")

    def get_setting(setting: str) -> str | None:
        value = spark.conf.get(setting, None) or cached_settings.get(setting)
        return (
            resolve_setting(spark, data_dir, setting)
            if data_dir and not value
            else value
        )

    prefix, header = map(get_setting, settings)
    if not (prefix and header):
        source = Folder(spark, folder)
        manifest = source.manifest()
        prefix = prefix or get_most_common_value(manifest, PREFIX_SETTING)
        snapshots = manifest.filter(
            csv_files.matches_file_prefix(prefix or SNAPSHOT_PREFIX)
        )
        header = header or get_most_common_value(source.read(snapshots), HEADER_SETTING)
    if memo and prefix and header and not cached_settings:
        workspace.write_marker(
            spark, memo, json.dumps(dict(zip(settings, (prefix, header))))
        )
    return NamingConvention(*map(or_default, (prefix, header), settings))


def _scan_series(source: Folder, prefix: str, layout: layouts.Layout) -> DataFrame:
    """Read a file series, failing the job if a file is unreadable or is missing a column."""
    fields = [field._replace(header=field.header.lower()) for field in layout]
    headers = [field.header for field in fields]
    has_all_headers = array_size(array_except(lit(headers), "header")) == 0
    error_message = concat(
        "file_name", lit(f" is no readable CSV with the columns {headers}.")
    )
    validated_files = (
        csv_files.parse_csv_files(
            source.read(source.manifest().filter(csv_files.matches_file_prefix(prefix)))
        )
        .withColumn(
            "header", transform("header", lambda cell: lower(trim_whitespace(cell)))
        )
        .withColumn(
            "verdict",
            when(has_all_headers, ACCEPTED).otherwise(raise_error(error_message)),
        )
    )
    records = csv_files.select_record_rows(
        csv_files.explode_files(validated_files, fields, keep=[])
    )
    return records.select(*[field.name for field in layout])


def _string_schema(layout: layouts.Layout) -> str:
    return ", ".join(f"`{field.header}` string" for field in layout)


def _file_name(path: Column) -> Column:
    """Extract the file name from a path, using the ``file_name`` partition value for part files."""
    partition_value = regexp_substr(
        path, lit(r"(?<=/file_name=)[^/]+(?=/part-[^/]*\z)")
    )
    return coalesce(_url_decode(partition_value), substring_index(path, "/", -1))


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
