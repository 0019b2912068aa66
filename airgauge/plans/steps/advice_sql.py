"""DuckDB SQL equivalents of the steps in :mod:`airgauge.plans.steps.advice`."""

from airgauge.plans.common_sql import score, totals, trim_whitespace
from airgauge.plans.dashboard_sql import DRIVER_SCORECARD
from airgauge.plans.reports_sql import IMPACT_REPORT, POOR_DRIVERS
from airgauge.plans.steps.feeds_sql import SUM_BY_ACCOUNT_DRIVER

FILTER_POOR = f"""
SELECT account_name, provider, driver, critical_sum AS critical_minutes, client_count,
       good_sum + critical_sum + warning_sum AS total_minutes,
       {score("critical_sum", "total_minutes")} AS non_critical_pct
FROM ({SUM_BY_ACCOUNT_DRIVER}) WHERE non_critical_pct < 99.0
"""

SORT_POOR_DRIVERS = f"""
SELECT *, row_number() OVER (PARTITION BY account_name ORDER BY non_critical_pct, provider, driver)
           AS row_no
FROM ({FILTER_POOR})
"""

DISTINCT_ACCOUNT_ADAPTERS = f"""
SELECT DISTINCT account_name, adapter AS adapter_norm FROM ({POOR_DRIVERS})
"""

ACCOUNT_TOTALS = f"""
SELECT account_name, count(*) AS poor_drivers, {totals("client_count", "critical_minutes")}
FROM ({POOR_DRIVERS}) GROUP BY account_name
"""

FILTER_GOOD = f"SELECT * FROM ({DRIVER_SCORECARD}) WHERE good_pct > 99.5"

MATCH_REPLACEMENTS = f"""
SELECT account_name, good.*
FROM ({DISTINCT_ACCOUNT_ADAPTERS})
JOIN ({FILTER_GOOD}) good ON lower({trim_whitespace("adapter")}) = adapter_norm
"""

SORT_REPLACEMENTS_BY_VINTAGE = f"""
SELECT account_name,
       row_number() OVER (PARTITION BY account_name ORDER BY driver_vintage DESC NULLS LAST, row_no)
           AS row_no,
       adapter_driver, total_sum, pct AS good_pct, driver_vintage
FROM ({IMPACT_REPORT}) WHERE section = 'good' AND note IS NULL
"""
