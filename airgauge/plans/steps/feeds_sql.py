"""DuckDB SQL equivalents of the steps in :mod:`airgauge.plans.steps.feeds`."""

from airgauge.plans.common_sql import FEED_CTE, KPI_TYPE, NAMES_CTE, totals, to_utc
from airgauge.plans.files_sql import SNAPSHOT_FILES_CTE
from airgauge.plans.replies_sql import REPLIES_CTE, SNAPSHOT_MEASURES
from airgauge.schemas import READING_COUNTERS
from airgauge.settings import HISTORY_TABLE

FILTER_KPI_TYPE = f"SELECT * FROM kpi_responses WHERE kpi_type = {KPI_TYPE}"

DROP_FAILED_RESPONSES = """
SELECT * FROM kpi_responses
WHERE status < 400 AND json_array_length(CASE WHEN json_valid(body) THEN body END, '$.results') > 0
"""

FLATTEN_RESULTS = """
WITH bodies AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]') AS results
    FROM kpi_responses
),
results AS (
    SELECT response_id, account_id, observed_at, unnest(results) AS result,
           generate_subscripts(results, 1)::INT AS result_no
    FROM bodies
),
elements AS (
    SELECT *, unnest(json_extract(result, '$.types[*]')) AS element,
           generate_subscripts(json_extract(result, '$.types[*]'), 1)::INT AS type_no
    FROM results
)
SELECT response_id, result_no, type_no, account_id, observed_at,
       (result -> 'driverProvider')::VARCHAR AS provider,
       (result -> 'driverVersion')::VARCHAR AS driver,
       (element ->> 'goodSum')::BIGINT AS good_sum,
       (element ->> 'criticalSum')::BIGINT AS critical_sum,
       (element ->> 'warningSum')::BIGINT AS warning_sum,
       (result ->> 'clientCount')::BIGINT AS client_count
FROM elements
"""

APPLY_DEFAULTS = f"""
SELECT * REPLACE (
    coalesce(provider ->> '$', 'Unknown') AS provider,
    coalesce(driver ->> '$', 'Unknown') AS driver,
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in READING_COUNTERS)})
FROM ({FLATTEN_RESULTS})
WHERE provider IS DISTINCT FROM 'null' AND driver IS DISTINCT FROM 'null'
"""

FILTER_TRAILING_WINDOW = f"""
SELECT * FROM telemetry
WHERE {to_utc("observed_at")}::DATE BETWEEN DATE '2024-07-04' AND DATE '2024-07-13'
"""

ATTACH_ACCOUNT = (
    f"WITH {NAMES_CTE} SELECT * FROM telemetry JOIN names USING (account_id)"
)

UNION_FEEDS = f"""
WITH {REPLIES_CTE}
SELECT * FROM readings
UNION ALL BY NAME
SELECT * REPLACE ({to_utc("observed_at")} AS observed_at) FROM telemetry
"""

SUM_BY_DRIVER = f"""
WITH {FEED_CTE}
SELECT day AS snapshot_date, provider, driver, {totals(*READING_COUNTERS)} FROM feed GROUP BY ALL
"""

SUM_BY_ACCOUNT_DRIVER = f"""
WITH {FEED_CTE}, {NAMES_CTE}
SELECT account_name, provider, driver, {totals(*READING_COUNTERS)}
FROM feed JOIN names USING (account_id) GROUP BY ALL
"""

SORT_SNAPSHOT = f"""
WITH {FEED_CTE},
snapshots AS (
    SELECT day AS snapshot_date, adapter, driver, adapter_driver, {SNAPSHOT_MEASURES}
    FROM feed GROUP BY day, provider, driver, adapter, adapter_driver
)
SELECT *, row_number() OVER (
    PARTITION BY snapshot_date
    ORDER BY pct_label DESC, adapter_driver, adapter, driver, {", ".join(READING_COUNTERS)}
) AS row_no
FROM snapshots
"""

UNION_SNAPSHOTS = f"""
WITH {SNAPSHOT_FILES_CTE}
SELECT * EXCLUDE (pct_label), try_cast(replace(pct_label, '%', '') AS DOUBLE) AS pct
FROM {HISTORY_TABLE} UNION ALL BY NAME SELECT * FROM loaded
"""
