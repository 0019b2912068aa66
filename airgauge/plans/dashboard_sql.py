"""DuckDB reference queries for :mod:`airgauge.plans.dashboard`."""

from airgauge.plans.common_sql import (
    SCORECARD_CTE,
    duration_columns,
    extract_manufacturer,
    totals,
)
from airgauge.plans.files_sql import SNAPSHOT_FILES_CTE, null_if_missing
from airgauge.plans.pages_sql import CATALOG_CTE
from airgauge.plans.replies_sql import REPLIES_CTE, SNAPSHOTS_CTE
from airgauge.settings import HISTORY_TABLE

STORED_SCORECARD_CTE = f"history AS (SELECT * FROM {HISTORY_TABLE}), {SCORECARD_CTE}"

ENRICHED_CTE = f"""
{CATALOG_CTE},
enriched AS (
    SELECT scorecard.*, updated_on AS driver_vintage
    FROM scorecard LEFT JOIN hits USING (adapter_driver)
)
"""

DRIVER_SCORECARD = f"WITH {STORED_SCORECARD_CTE} SELECT * FROM scorecard"

DRIVER_VINTAGE = f"""
WITH {STORED_SCORECARD_CTE}, {CATALOG_CTE}
SELECT scorecard.*, coalesce(last_updated, 'Not Found') AS vintage_raw
FROM scorecard LEFT JOIN hits USING (adapter_driver)
"""

ENRICHED_SCORECARD = (
    f"WITH {STORED_SCORECARD_CTE}, {ENRICHED_CTE} SELECT * FROM enriched"
)

MANUFACTURER_SHARE = f"""
WITH {STORED_SCORECARD_CTE}
SELECT {extract_manufacturer("adapter_driver")} AS manufacturer,
       count(*) / (sum(count(*)) OVER ())::DOUBLE * 100 AS percentage
FROM scorecard GROUP BY 1
"""

TOTAL_SAMPLES = (
    f"WITH {STORED_SCORECARD_CTE} SELECT {totals('total_sum')} FROM scorecard"
)

HISTORY_CRITICAL_TIME = f"""
SELECT total_minutes, {duration_columns("total_minutes")}
FROM (SELECT coalesce(sum(critical_sum), 0)::BIGINT AS total_minutes FROM {HISTORY_TABLE})
"""

DASHBOARD_REFRESH = f"""
WITH {REPLIES_CTE}, {SNAPSHOTS_CTE}, {SNAPSHOT_FILES_CTE},
history AS (
    SELECT * FROM loaded
    UNION ALL BY NAME
    SELECT * REPLACE ({null_if_missing("adapter")} AS adapter, {null_if_missing("driver")} AS driver,
                      {null_if_missing("adapter_driver")} AS adapter_driver)
    FROM snapshots
),
{SCORECARD_CTE}, {ENRICHED_CTE}
SELECT *,
       count(*) OVER (PARTITION BY manufacturer) / count(*) OVER () * 100 AS manufacturer_pct,
       (sum(total_sum) OVER ())::BIGINT AS total_samples,
       (SELECT total_minutes FROM time_lost) + (SELECT {totals("critical_sum")} FROM snapshots)
           AS critical_minutes
FROM (SELECT *, {extract_manufacturer("adapter_driver")} AS manufacturer FROM enriched)
"""
