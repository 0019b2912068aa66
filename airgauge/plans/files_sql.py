"""DuckDB reference queries for :mod:`airgauge.plans.files`.

Lines and cells are split at delimiters preceded by an even number of quotes, which is a different
CSV parsing approach from the one the library uses.
"""

from airgauge.functions.cells import MISSING_TOKENS
from airgauge.plans.common_sql import (
    PERCENT_HEADER,
    SCORECARD_CTE,
    SNAPSHOT_PREFIX,
    duration_columns,
    trim_whitespace,
)


def null_if_missing(cell: str) -> str:
    """Return SQL that converts a cell to null if it holds a missing-value token."""
    return f"(CASE WHEN {cell} NOT IN {MISSING_TOKENS} THEN {cell} END)"


def _text_cell_by_expression(header_expression: str) -> str:
    return null_if_missing(f"cells[list_position(header, {header_expression})]")


def _text_cell(header: str) -> str:
    return _text_cell_by_expression(f"'{header}'")


def _integer_cell(header: str) -> str:
    return f"try_cast(regexp_extract({_text_cell(header)}, '^[+-]?[0-9]+$') AS BIGINT)"


def _parse_decimal(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)"


def _csv_cte(table: str, prefix: str, header_expression: str = "lines[1]") -> str:
    return rf"""
    {table}_marked AS (
        SELECT file_id, folder, file_name, array_to_string(list_transform(
                   string_split(regexp_replace(content, '^\x{{feff}}', ''), '"'),
                   lambda part, i: CASE WHEN i % 2 = 0 THEN part ELSE
                       replace(regexp_replace(part, '\r?\n', chr(30), 'g'), ',', chr(31)) END
               ), '"') AS marked
        FROM {table}
        WHERE starts_with(file_name, {prefix}) AND ends_with(file_name, '.csv')
    ),
    {table}_lines AS (
        SELECT *, list_transform(
                   list_filter(string_split(marked, chr(30)), lambda l: regexp_matches(l, '\S')),
                   lambda l: list_transform(
                       string_split(l, chr(31)),
                       lambda c: CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END)
               ) AS lines
        FROM {table}_marked
    ),
    {table}_split AS MATERIALIZED (
        SELECT file_id, folder, file_name, {header_expression} AS header, lines[2:] AS records,
               coalesce(len(string_split(marked, '"')) % 2 = 1
                        AND list_max(list_transform(lines, lambda l: len(l))) = len(lines[1]),
                        false) AS readable
        FROM {table}_lines
    ),
    {table}_records AS (
        SELECT file_id, file_name, header, unnest(records) AS cells,
               generate_subscripts(records, 1) AS row_no
        FROM {table}_split
        WHERE readable
    )
    """


SNAPSHOT_FILES_CTE = f"""
{_csv_cte("snapshot_files", SNAPSHOT_PREFIX)},
typed_records AS MATERIALIZED (
    SELECT file_id, row_no,
           try_cast(regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)
               AS snapshot_date,
           {_text_cell("Adapter")} AS adapter,
           {_text_cell("Driver")} AS driver,
           {_text_cell("Adapter-Driver")} AS adapter_driver,
           {_integer_cell("Good Sum")} AS good_sum,
           {_integer_cell("Critical Sum")} AS critical_sum,
           {_integer_cell("Warning Sum")} AS warning_sum,
           {_integer_cell("Client Count")} AS client_count,
           {_integer_cell("Total Sum")} AS total_sum,
           {_text_cell("Critical Sum")} AS critical_text,
           {_text_cell_by_expression(PERCENT_HEADER)} AS pct_text,
           {_parse_decimal(f"replace({_text_cell_by_expression(PERCENT_HEADER)}, '%', '')")} AS pct
    FROM snapshot_files_records
),
file_facts AS (
    SELECT file_id,
           count(pct) < count(pct_text) OR count(*) FILTER (contains(pct_text, '%')) = 0
               AS bad_percent,
           count(critical_sum) < count(critical_text) AS bad_critical,
           sum(critical_sum) AS critical_sum
    FROM typed_records
    GROUP BY file_id
),
judged_files AS (
    SELECT *,
           CASE WHEN NOT readable THEN 'unreadable'
                WHEN NOT list_contains(header, {PERCENT_HEADER}) THEN 'no_percent'
                WHEN bad_percent THEN 'bad_percent'
                ELSE 'accepted' END AS verdict,
           readable AND list_contains(header, 'Critical Sum') AND bad_critical IS NOT TRUE
               AS counted
    FROM snapshot_files_split LEFT JOIN file_facts USING (file_id)
),
loaded AS (
    SELECT * EXCLUDE (critical_text, pct_text) FROM typed_records
    WHERE file_id IN (SELECT file_id FROM judged_files WHERE verdict = 'accepted')
),
time_lost AS (
    SELECT count(*) FILTER (counted) AS files_counted,
           count(*) FILTER (NOT counted) AS files_skipped,
           coalesce(sum(critical_sum) FILTER (counted), 0)::BIGINT AS total_minutes
    FROM judged_files
)
"""

_NORMALIZED_HEADER = (
    f"list_transform(lines[1], lambda c: lower({trim_whitespace('c')}))"
)

REPORT_FILES_CTE = f"""
{_csv_cte("report_files", "'bad_drivers'", _NORMALIZED_HEADER)},
kept_reports AS (
    SELECT file_id, replace(replace(file_name, 'bad_drivers_for_', ''), '.csv', '') AS account
    FROM report_files_split
    WHERE readable AND list_contains(header, 'adapter')
),
report_rows AS (
    SELECT file_id, row_no, account,
           lower({trim_whitespace(_text_cell("adapter"))}) AS adapter,
           {_text_cell("driver")} AS driver,
           {_text_cell("adapter-driver")} AS adapter_driver,
           {_integer_cell("critical minutes")} AS critical_minutes,
           {_integer_cell("client count")} AS client_count,
           {_integer_cell("total minutes")} AS total_minutes,
           {_parse_decimal(_text_cell_by_expression(f"lower({PERCENT_HEADER})"))} AS pct
    FROM report_files_records JOIN kept_reports USING (file_id)
)
"""

SNAPSHOT_FILE_AUDIT = f"""
WITH {SNAPSHOT_FILES_CTE}
SELECT file_id, f.folder, f.file_name, coalesce(verdict, 'ignored') AS verdict,
       CASE WHEN readable THEN len(records) END AS records,
       CASE WHEN readable THEN 9 - len(list_intersect(header, [
           'Adapter', 'Driver', 'Adapter-Driver', 'Good Sum', 'Critical Sum', 'Warning Sum',
           'Client Count', 'Total Sum', percent_header])) END::INT AS absent_columns
FROM (SELECT *, {PERCENT_HEADER} AS percent_header FROM snapshot_files) f
LEFT JOIN judged_files USING (file_id)
"""

SNAPSHOT_FILE_LOAD = f"WITH {SNAPSHOT_FILES_CTE} SELECT * FROM loaded"

DRIVER_SCORECARD_FROM_FILES = f"""
WITH {SNAPSHOT_FILES_CTE}, history AS (SELECT * FROM loaded), {SCORECARD_CTE}
SELECT * FROM scorecard
"""

CRITICAL_TIME = f"""
WITH {SNAPSHOT_FILES_CTE} SELECT total_minutes, {duration_columns("total_minutes")} FROM time_lost
"""

REPORT_FILE_LOAD = f"WITH {REPORT_FILES_CTE} SELECT * FROM report_rows"
