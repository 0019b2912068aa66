"""DuckDB batch SQL for the expected final output of the jobs in :mod:`airgauge.plans.streams`."""

from airgauge.layouts import SNAPSHOT
from airgauge.plans.common_sql import (
    FEED_CTE,
    NAMES_CTE,
    duration_columns,
    score,
    totals,
    to_utc,
)
from airgauge.plans.dashboard_sql import DRIVER_SCORECARD
from airgauge.plans.exports_sql import csv_round_trip_columns
from airgauge.plans.files_sql import DRIVER_SCORECARD_FROM_FILES, SNAPSHOT_FILES_CTE
from airgauge.plans.replies_sql import RESPONSE_FLATTEN, SNAPSHOT_MEASURES

STREAM_RESPONSE_INGEST = RESPONSE_FLATTEN

STREAM_HISTORY_SCORECARD = DRIVER_SCORECARD

STREAM_SCORECARD = f"""
WITH snapshot_files AS (
    SELECT delivery_id AS file_id, folder, file_name, content FROM snapshot_deliveries
    QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY delivery_id DESC) = 1
        AND NOT removed
)
SELECT * FROM ({DRIVER_SCORECARD_FROM_FILES})
"""

TELEMETRY_RETENTION = f"""
WITH {FEED_CTE}
SELECT day AS observed_date, 'recent' AS tier, account_id, provider, driver, observed_at,
       1::BIGINT AS readings, good_sum, critical_sum, warning_sum, client_count
FROM whole_feed WHERE day >= DATE '2024-07-04'
UNION ALL
SELECT day, 'daily', account_id, provider, driver, NULL, count(*),
       {totals("good_sum", "critical_sum", "warning_sum", "client_count")}
FROM whole_feed WHERE day < DATE '2024-07-04' GROUP BY day, account_id, provider, driver
"""

STREAM_DAILY_SNAPSHOT = f"""
WITH {FEED_CTE}
SELECT day AS snapshot_date, provider, driver, adapter, adapter_driver, {SNAPSHOT_MEASURES}
FROM feed SEMI JOIN accounts USING (account_id)
WHERE NOT late
GROUP BY day, provider, driver, adapter, adapter_driver
"""

STREAM_CLOSED_DAYS = f"""
SELECT snapshot_date, {csv_round_trip_columns(SNAPSHOT)} FROM ({STREAM_DAILY_SNAPSHOT})
WHERE snapshot_date + 2 <= (SELECT {to_utc("max(landed_at)")}::DATE FROM telemetry)
"""

STREAM_POOR_DRIVERS = f"""
WITH {FEED_CTE}, {NAMES_CTE},
windowed AS (
    SELECT *, (day + unnest(range(1, 11))::INT)::TIMESTAMP AS window_end
    FROM feed JOIN names USING (account_id) WHERE NOT late
)
SELECT window_end, account_name, provider, driver,
       {totals("critical_minutes", "client_count", "total_minutes")},
       {score("sum(critical_minutes)", "sum(total_minutes)")} AS non_critical_pct
FROM windowed GROUP BY window_end, account_name, provider, driver
HAVING non_critical_pct < 99.0
"""

STREAM_CRITICAL_INCIDENTS = f"""
WITH {FEED_CTE},
severe AS (
    SELECT *, coalesce(observed_at > lag(observed_at) OVER in_time + INTERVAL 6 HOUR, true) AS opens
    FROM whole_feed WHERE total_minutes > 0 AND critical_minutes * 20 > total_minutes
    WINDOW in_time AS (PARTITION BY account_id ORDER BY observed_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY observed_at) AS incident
    FROM severe
)
SELECT account_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS readings, {totals("critical_minutes", "total_minutes")}
FROM numbered GROUP BY account_id, incident HAVING count(*) >= 3
"""

STREAM_FETCH_OUTAGES = f"""
WITH fetches AS (
    SELECT DISTINCT account_id, response_id, {to_utc("observed_at")} AS observed_at,
           coalesce(status >= 400, true) AS failed
    FROM kpi_responses
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_time AS successes_before,
           lead(observed_at) OVER in_time AS next_at
    FROM fetches WINDOW in_time AS (PARTITION BY account_id ORDER BY observed_at, response_id)
)
SELECT account_id, first(response_id ORDER BY observed_at, response_id) AS first_response_id,
       min(observed_at) AS started_at, max(observed_at) AS last_failure_at, count(*) AS failures,
       last(next_at ORDER BY observed_at, response_id) AS recovered_at
FROM numbered WHERE failed GROUP BY account_id, successes_before HAVING count(*) >= 3
"""

STREAM_CRITICAL_TIME = f"""
WITH {SNAPSHOT_FILES_CTE} SELECT *, {duration_columns("total_minutes")} FROM time_lost
"""
