"""Pieces shared by the DuckDB statements that the tests compare the jobs with.

Expressions are small functions that return SQL text. Constants that end in ``_CTE`` are entries
for a ``WITH`` clause. The input tables are expected as views under the names in
``schemas.TABLES``.
"""

SPACE = r"[\s\x{0b}\x{85}\p{Z}]"
WORD = r"[^\s\x{0b}\x{85}\p{Z}]+"
NUMERIC_VERSION = r"[0-9]{1,9}(\.[0-9]{1,9})*"
LAST_TEN_DAYS = "day BETWEEN DATE '2024-07-04' AND DATE '2024-07-13'"


def to_utc(instant: str) -> str:
    """An instant as a plain UTC timestamp."""
    return f"make_timestamp(epoch_us({instant}))"


def strip_publisher(text: str) -> str:
    """Text without its publisher."""
    return f"regexp_replace({text}, '^[^-]*-{SPACE}*', '')"


def trim_whitespace(text: str) -> str:
    """Text without Unicode white space at its ends."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def extract_manufacturer(text: str) -> str:
    """The manufacturer in an adapter name or key."""
    first_word = f"nullif(regexp_extract({text}, '{WORD}'), '')"
    return rf"coalesce(regexp_replace({first_word}, '\(R\)|®', '', 'g'), 'Unknown')"


def raw_score(critical: str, total: str) -> str:
    """The unrounded non-critical score."""
    return f"coalesce((1 - {critical}::DOUBLE / nullif({total}, 0)::DOUBLE) * 100, 100)"


def score(critical: str, total: str) -> str:
    """The non-critical score as account reports round it."""
    return f"(round_even({raw_score(critical, total)} * 10, 0) / 10)"


def duration_columns(minutes: str) -> str:
    """The four columns into which minutes are split."""
    return f"""
        ({minutes} // 525600)::BIGINT AS years, ({minutes} % 525600 // 1440)::BIGINT AS days,
        ({minutes} % 1440 // 60)::BIGINT AS hours, ({minutes} % 60)::BIGINT AS minutes
    """


def totals(*names: str) -> str:
    """Each counter's sum under its own name."""
    return ", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in names)


def most_frequent(value: str, table: str) -> str:
    """The commonest text that an expression has over a table."""
    return f"""(
        SELECT v FROM (SELECT {value} AS v FROM {table}) WHERE v <> ''
        GROUP BY v ORDER BY count(*) DESC, v LIMIT 1
    )"""


KPI_TYPE = most_frequent("kpi_type", "kpi_responses")
SNAPSHOT_PREFIX = most_frequent(
    "regexp_extract(file_name, '^(.*?)_[0-9]{4}-[0-9]{2}-[0-9]{2}', 1)",
    "main.snapshot_files",
)
PERCENT_HEADER = most_frequent(
    r"""regexp_extract(content, '[^,"\n]*\(%\)')""", "main.snapshot_files"
)

NAMES_CTE = """
names AS (SELECT DISTINCT account_id, account_name FROM accounts WHERE account_name IS NOT NULL)
"""

FEED_CTE = f"""
whole_feed AS (
    SELECT account_id, provider, driver,
           {strip_publisher("provider")} AS adapter,
           {strip_publisher("provider || ' - ' || driver")} AS adapter_driver,
           {to_utc("observed_at")} AS observed_at,
           {to_utc("landed_at")} AS landed_at,
           {to_utc("observed_at")}::DATE AS day,
           date_trunc('week', {to_utc("observed_at")})::DATE AS week_start,
           {to_utc("landed_at")}::DATE - {to_utc("observed_at")}::DATE >= 2 AS late,
           coalesce(good_sum, 0) AS good_sum,
           coalesce(critical_sum, 0) AS critical_sum,
           coalesce(warning_sum, 0) AS warning_sum,
           coalesce(client_count, 0) AS client_count,
           coalesce(critical_sum, 0) AS critical_minutes,
           coalesce(good_sum, 0) + coalesce(critical_sum, 0) + coalesce(warning_sum, 0)
               AS total_minutes
    FROM telemetry
),
feed AS (SELECT * FROM whole_feed WHERE provider IS NOT NULL AND driver IS NOT NULL)
"""

# Expects a relation named history.
SCORECARD_CTE = rf"""
eligible AS (
    SELECT * FROM history
    WHERE adapter_driver IS NOT NULL AND driver IS NOT NULL
      AND adapter_driver NOT IN (SELECT entry FROM denylist)
      AND driver NOT IN (SELECT entry FROM denylist)
      AND NOT regexp_matches(adapter_driver, '^\p{{Nd}}')
),
key_totals AS (
    SELECT adapter_driver,
           {totals("good_sum", "critical_sum", "warning_sum", "client_count", "total_sum")}
    FROM eligible
    GROUP BY adapter_driver
),
labels AS (SELECT DISTINCT adapter_driver, adapter, driver FROM eligible),
scored AS (
    SELECT *, printf('%.1f', coalesce(good_sum / nullif(total_sum, 0) * 100, 0))::DOUBLE AS good_pct
    FROM labels JOIN key_totals USING (adapter_driver)
),
scorecard AS (
    SELECT row_number() OVER (ORDER BY good_pct, adapter_driver, adapter NULLS LAST, driver)
               AS row_no, *
    FROM scored
    WHERE good_pct <> 0 AND total_sum >= 10000
)
"""
