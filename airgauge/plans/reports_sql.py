"""DuckDB SQL equivalents of the jobs in :mod:`airgauge.plans.reports`."""

from airgauge.plans.common_sql import (
    FEED_CTE,
    LAST_TEN_DAYS,
    NAMES_CTE,
    score,
    strip_publisher,
    totals,
    trim_whitespace,
)
from airgauge.plans.dashboard_sql import ENRICHED_CTE, STORED_SCORECARD_CTE
from airgauge.plans.files_sql import DRIVER_SCORECARD_FROM_FILES, REPORT_FILES_CTE
from airgauge.plans.replies_sql import REPLIES_CTE


def _period_scores_sql(date_predicate: str) -> str:
    return f"""
        SELECT account_name, provider, driver,
               {totals("critical_minutes", "client_count", "total_minutes")},
               {score("sum(critical_minutes)", "sum(total_minutes)")} AS non_critical_pct
        FROM reply_feed JOIN names USING (account_id)
        WHERE {date_predicate}
        GROUP BY account_name, provider, driver
    """


def _impact_sections_sql(key_cols: str, order_by: str) -> str:
    """Build the impact report SQL. Requires the ``reports``, ``flagged`` and ``enriched`` CTEs."""
    return f"""
    offers AS (
        SELECT {key_cols}, enriched.* REPLACE (
                   row_number() OVER (PARTITION BY {key_cols} ORDER BY {order_by}) AS row_no)
        FROM (SELECT DISTINCT {key_cols}, adapter AS wanted FROM flagged)
        JOIN enriched ON lower({trim_whitespace("adapter")}) = wanted
        WHERE good_pct > 99.5
    ),
    sections AS (
        SELECT 'poor' AS section, *, critical_minutes AS critical_sum, total_minutes AS total_sum
        FROM flagged
        UNION ALL BY NAME
        SELECT 'poor' AS section, *, 1 AS row_no, 'No bad drivers found.' AS note
        FROM reports ANTI JOIN flagged USING ({key_cols})
        UNION ALL BY NAME
        SELECT 'totals' AS section, {key_cols}, 1 AS row_no, 'Totals:' AS note, {totals("client_count")},
               coalesce(sum(critical_minutes), 0)::BIGINT AS critical_sum
        FROM reports LEFT JOIN flagged USING ({key_cols}) GROUP BY {key_cols}
        UNION ALL BY NAME
        SELECT 'good' AS section, *, good_pct AS pct FROM offers
        UNION ALL BY NAME
        SELECT 'good' AS section, *, 1 AS row_no, 'No good drivers found.' AS note
        FROM reports ANTI JOIN offers USING ({key_cols})
    )
    SELECT {key_cols}, section, row_no, adapter_driver, adapter, driver, good_sum, critical_sum,
           warning_sum, client_count, total_sum, pct, driver_vintage, note
    FROM sections
    """


POOR_CTE = f"""
{REPLIES_CTE}, {NAMES_CTE},
this_run AS ({_period_scores_sql(LAST_TEN_DAYS)}),
poor AS (
    SELECT account_name,
           row_number() OVER (PARTITION BY account_name ORDER BY non_critical_pct, provider, driver)
               AS row_no,
           lower({trim_whitespace(strip_publisher("provider"))}) AS adapter, driver,
           {strip_publisher("provider || ' - ' || driver")} AS adapter_driver,
           critical_minutes, client_count, total_minutes, non_critical_pct
    FROM this_run
    WHERE non_critical_pct < 99.0
)
"""

ACCOUNT_SLUGS = r"""
SELECT *, CASE WHEN names_sharing = 1 THEN slug
               ELSE slug || '-' || sha256(account_name)[:16] END AS report_name
FROM (
    SELECT *, count(*) OVER (PARTITION BY slug) AS names_sharing
    FROM (
        SELECT DISTINCT account_name,
               regexp_replace(account_name, '[^\p{L}\p{N}_-]', '_', 'g') AS slug
        FROM accounts WHERE account_name IS NOT NULL
    )
)
"""

ACCOUNT_DRIVER_ROLLUP = f"""
WITH {REPLIES_CTE}, {NAMES_CTE}, {FEED_CTE},
both_feeds AS (SELECT * FROM reply_feed UNION ALL BY NAME SELECT * FROM feed)
SELECT account_name, provider, driver,
       count(response_id) AS reply_rows, count(*) - count(response_id) AS telemetry_rows,
       {totals("good_sum", "critical_sum", "warning_sum", "client_count")},
       sum(total_minutes)::BIGINT AS total_sum,
       {score("sum(critical_sum)", "sum(total_minutes)")} AS non_critical_pct
FROM both_feeds JOIN names USING (account_id)
GROUP BY account_name, provider, driver
"""

POOR_DRIVERS = f"WITH {POOR_CTE} SELECT * FROM poor"

POOR_REPORT_SYNC = f"""
WITH {REPLIES_CTE}, {NAMES_CTE},
last_run AS ({_period_scores_sql("day BETWEEN DATE '2024-06-27' AND DATE '2024-07-06'")}),
this_run AS ({_period_scores_sql(LAST_TEN_DAYS)})
SELECT account_name, provider, driver,
       CASE WHEN n.non_critical_pct IS NULL THEN 'gone'
            WHEN n.non_critical_pct >= 99.0 THEN 'recovered'
            WHEN o.non_critical_pct < 99.0 THEN 'continuing'
            ELSE 'new' END AS status,
       o.non_critical_pct AS old_pct, n.non_critical_pct AS new_pct,
       n.critical_minutes AS new_critical_minutes
FROM last_run o FULL JOIN this_run n USING (account_name, provider, driver)
WHERE o.non_critical_pct < 99.0 OR n.non_critical_pct < 99.0
"""

IMPACT_REPORT = f"""
WITH {POOR_CTE}, {STORED_SCORECARD_CTE}, {ENRICHED_CTE},
flagged AS (SELECT *, non_critical_pct AS pct FROM poor),
reports AS (SELECT DISTINCT account_name FROM poor),
{_impact_sections_sql("account_name", "row_no")}
"""

IMPACT_REPORT_FROM_FILES = f"""
WITH {REPORT_FILES_CTE}, {STORED_SCORECARD_CTE}, {ENRICHED_CTE},
flagged AS (SELECT * FROM report_rows),
reports AS (SELECT * FROM kept_reports),
{_impact_sections_sql("file_id, account", "driver_vintage DESC NULLS LAST, row_no")}
"""

UPGRADE_SAVINGS = f"""
WITH {POOR_CTE},
best AS (
    SELECT account_name, p.row_no, p.adapter_driver, critical_minutes, total_minutes,
           c.adapter_driver AS replacement,
           critical_minutes - total_minutes * (critical_sum / total_sum) AS saved_minutes
    FROM poor p LEFT JOIN ({DRIVER_SCORECARD_FROM_FILES}) c
      ON lower({trim_whitespace("c.adapter")}) = p.adapter AND c.driver <> p.driver AND good_pct > 99.5
    QUALIFY row_number() OVER (
        PARTITION BY account_name, p.row_no
        ORDER BY critical_sum / total_sum, total_sum DESC, c.adapter_driver) = 1
)
SELECT *, CASE WHEN replacement IS NOT NULL THEN row_number() OVER (
    PARTITION BY account_name ORDER BY saved_minutes DESC NULLS LAST, row_no) END AS priority
FROM best
"""
