"""DuckDB SQL equivalents of the jobs in :mod:`airgauge.plans.replies`."""

from airgauge.plans.common_sql import (
    KPI_TYPE,
    raw_score,
    strip_publisher,
    totals,
    to_utc,
)

REPLIES_CTE = f"""
replies AS (
    SELECT response_id, account_id, {to_utc("observed_at")} AS observed_at, kpi_type, status,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc, count(*) AS deliveries
    FROM kpi_responses
    GROUP BY ALL
),
judged_replies AS (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = replies.account_id)
            THEN 'unlisted_account'
        WHEN (kpi_type = {KPI_TYPE}) IS NOT TRUE THEN 'other_kpi'
        WHEN status IS NULL THEN 'no_reply'
        WHEN status >= 400 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN coalesce(json_array_length(doc, '$.results'), 0) = 0 THEN 'no_results'
        ELSE 'ok' END AS verdict
    FROM replies
),
listed_results AS (
    SELECT response_id, account_id, observed_at,
           unnest(json_extract(doc, '$.results[*]')) AS result,
           generate_subscripts(json_extract(doc, '$.results[*]'), 1)::INT AS result_no
    FROM judged_replies
    WHERE verdict = 'ok'
),
listed_types AS (
    SELECT *,
           coalesce(result ->> 'driverProvider', 'Unknown') AS provider,
           coalesce(result ->> 'driverVersion', 'Unknown') AS driver,
           unnest(json_extract(result, '$.types[*]')) AS element,
           generate_subscripts(json_extract(result, '$.types[*]'), 1)::INT AS type_no
    FROM listed_results
    WHERE json_type(result, '$.driverProvider') IS DISTINCT FROM 'NULL'
      AND json_type(result, '$.driverVersion') IS DISTINCT FROM 'NULL'
),
readings AS (
    SELECT response_id, result_no, type_no, account_id, observed_at, provider, driver,
           provider || ' - ' || driver AS raw_key,
           coalesce((element ->> 'goodSum')::BIGINT, 0) AS good_sum,
           coalesce((element ->> 'criticalSum')::BIGINT, 0) AS critical_sum,
           coalesce((element ->> 'warningSum')::BIGINT, 0) AS warning_sum,
           coalesce((result ->> 'clientCount')::BIGINT, 0) AS client_count
    FROM listed_types
),
reply_feed AS (
    SELECT *, observed_at::DATE AS day, critical_sum AS critical_minutes,
           good_sum + critical_sum + warning_sum AS total_minutes
    FROM readings
)
"""

SNAPSHOT_MEASURES = f"""
    {totals("good_sum", "critical_sum", "warning_sum", "client_count")},
    sum(total_minutes)::BIGINT AS total_sum,
    printf('%.1f%%', {raw_score("sum(critical_sum)", "sum(total_minutes)")}) AS pct_label
"""

SNAPSHOTS_CTE = f"""
snapshots AS (
    SELECT day AS snapshot_date, {strip_publisher("provider")} AS adapter, driver,
           {strip_publisher("raw_key")} AS adapter_driver, {SNAPSHOT_MEASURES}
    FROM reply_feed
    GROUP BY day, provider, driver, raw_key
)
"""

RESPONSE_FLATTEN = f"WITH {REPLIES_CTE} SELECT * FROM readings"

RESPONSE_VALIDATION = f"""
WITH {REPLIES_CTE},
kept AS (SELECT response_id, count(DISTINCT result_no) AS kept FROM readings GROUP BY ALL)
SELECT response_id, account_id, deliveries, verdict,
       CASE WHEN verdict = 'ok' THEN json_array_length(doc, '$.results')::BIGINT END AS results,
       results - coalesce(kept, 0) AS dropped_results
FROM judged_replies LEFT JOIN kept USING (response_id)
"""

DAILY_SNAPSHOT = f"WITH {REPLIES_CTE}, {SNAPSHOTS_CTE} SELECT * FROM snapshots"
