"""DuckDB SQL equivalents of the steps in :mod:`airgauge.plans.steps.values`."""

from airgauge.plans.common_sql import (
    FEED_CTE,
    extract_manufacturer,
    raw_score,
    score,
    totals,
    trim_whitespace,
)
from airgauge.plans.pages_sql import RELEASES_CTE
from airgauge.settings import HISTORY_TABLE

DRIVER_NAMES = f"""
WITH {FEED_CTE}
SELECT provider, driver, {totals("total_minutes", "critical_minutes")},
       provider || ' - ' || driver AS raw_key, adapter_driver, adapter,
       lower({trim_whitespace("adapter")}) AS adapter_norm, {extract_manufacturer("adapter")} AS manufacturer
FROM feed GROUP BY ALL
"""

HISTORY_CONSISTENCY = f"""
SELECT snapshot_date, adapter_driver, total_minutes,
       total_sum IS NOT DISTINCT FROM total_minutes AS total_agrees,
       try_cast(replace(pct_label, '%', '') AS DOUBLE) AS stored_pct,
       {score("critical", "total_minutes")} AS non_critical_pct,
       pct_label IS NOT DISTINCT FROM printf('%.1f%%', {raw_score("critical", "total_minutes")})
           AS label_agrees,
       coalesce(good_sum / nullif(total_minutes, 0) * 100, 0) AS good_pct
FROM (
    SELECT *, coalesce(critical_sum, 0) AS critical,
           coalesce(good_sum, 0) + critical + coalesce(warning_sum, 0) AS total_minutes
    FROM {HISTORY_TABLE}
)
"""

PARAGRAPHS_AFTER_MARKER = f"""
WITH {RELEASES_CTE}
SELECT m.page_id, marker_no,
       coalesce(list(p.text ORDER BY p.starts) FILTER (p.text IS NOT NULL), []) AS paragraphs
FROM markers m LEFT JOIN paragraphs p
  ON p.page_id = m.page_id AND p.paragraph_no BETWEEN m.paragraph_no + 1 AND m.paragraph_no + 3
GROUP BY m.page_id, marker_no
"""
