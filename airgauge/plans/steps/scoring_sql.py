"""DuckDB SQL equivalents of the steps in :mod:`airgauge.plans.steps.scoring`."""

from airgauge.layouts import SNAPSHOT
from airgauge.plans.common_sql import PERCENT_HEADER, extract_manufacturer, totals
from airgauge.plans.dashboard_sql import DRIVER_SCORECARD, MANUFACTURER_SHARE
from airgauge.plans.pages_sql import CATALOG_CTE
from airgauge.schemas import COUNTERS
from airgauge.settings import HISTORY_TABLE

DROP_MISSING_KEYS = f"""
SELECT * FROM {HISTORY_TABLE} WHERE adapter_driver IS NOT NULL AND driver IS NOT NULL
"""

DROP_NUMERIC_KEYS = rf"""
SELECT * FROM {HISTORY_TABLE} WHERE NOT regexp_matches(adapter_driver, '^\p{{Nd}}')
"""

FILTER_DENYLIST = f"""
SELECT * FROM {HISTORY_TABLE}
WHERE NOT EXISTS (SELECT 1 FROM denylist WHERE entry IN (adapter_driver, driver))
"""

DISTINCT_LABELS = f"""
SELECT adapter_driver, adapter, driver, {totals(*COUNTERS)} FROM ({DROP_MISSING_KEYS}) GROUP BY ALL
"""

ROLLUP_HISTORY = f"""
SELECT adapter_driver, {totals(*COUNTERS)} FROM ({DROP_MISSING_KEYS}) GROUP BY ALL
"""

ATTACH_LABELS = f"""
SELECT * FROM (SELECT DISTINCT adapter_driver, adapter, driver FROM ({DROP_MISSING_KEYS}))
JOIN ({ROLLUP_HISTORY}) USING (adapter_driver)
"""

FILTER_MIN_SAMPLES = f"SELECT * FROM ({ROLLUP_HISTORY}) WHERE total_sum >= 10000"

DROP_ZERO_SCORES = f"""
SELECT *, printf('%.1f', coalesce(good_sum / nullif(total_sum, 0) * 100, 0))::DOUBLE AS good_pct
FROM ({ROLLUP_HISTORY}) WHERE good_pct <> 0
"""

FIRST_CATALOG_HIT = f"""
WITH {CATALOG_CTE} SELECT adapter_driver, fetched_at, page_id, last_updated AS text FROM hits
"""

MERGE_VINTAGE = f"""
WITH {CATALOG_CTE}, keys AS ({ROLLUP_HISTORY})
SELECT keys.*, updated_on AS driver_vintage FROM keys LEFT JOIN hits USING (adapter_driver)
"""

COUNT_MANUFACTURERS = f"""
SELECT {extract_manufacturer("adapter_driver")} AS manufacturer, count(*) AS drivers
FROM ({DRIVER_SCORECARD}) GROUP BY ALL
"""

SHARE_OF_TOTAL = f"""
SELECT row_no, adapter_driver, total_sum / (sum(total_sum) OVER ())::DOUBLE * 100 AS percentage
FROM ({DRIVER_SCORECARD})
"""

SORT_MANUFACTURERS = f"""
SELECT row_number() OVER (ORDER BY percentage DESC, manufacturer) AS row_no, *
FROM ({MANUFACTURER_SHARE})
"""

_FIXED_COLUMNS = ", ".join(
    f'{field.name} AS "{field.header}"' for field in SNAPSHOT[:-1]
)

# PIVOT is the only way to derive a column name from the data at query time.
_HEADER_PIVOT_TEMPLATE = f"""
SELECT * EXCLUDE (n) FROM (
    PIVOT (SELECT row_number() OVER () AS n, {{}}, pct_label, {{}} AS header FROM {HISTORY_TABLE})
    ON header USING first(pct_label)
)
"""

PROJECT_REPORT_COLUMNS = _HEADER_PIVOT_TEMPLATE.format(_FIXED_COLUMNS, PERCENT_HEADER)

NORMALIZE_HEADERS = _HEADER_PIVOT_TEMPLATE.format(
    _FIXED_COLUMNS.lower(), f"lower({PERCENT_HEADER})"
)

RESOLVE_COLUMN = f"SELECT *, {extract_manufacturer('adapter_driver')} AS manufacturer FROM {HISTORY_TABLE}"
