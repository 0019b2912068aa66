"""DuckDB reference queries for the read-back output of :mod:`airgauge.plans.exports`."""

from airgauge import layouts
from airgauge.plans import dashboard_sql, reports_sql
from airgauge.plans.common_sql import FEED_CTE
from airgauge.plans.files_sql import null_if_missing
from airgauge.plans.replies_sql import SNAPSHOT_MEASURES


def csv_round_trip_columns(layout: layouts.Layout) -> str:
    """Return a select list that mimics a CSV round trip, where missing-value tokens become null."""
    return ", ".join(
        (
            f"{null_if_missing(field.name)} AS {field.name}"
            if field.type == "string"
            else field.name
        )
        for field in layout
    )


EXPORT_TELEMETRY_SNAPSHOTS = f"""
WITH {FEED_CTE},
snapshots AS (
    SELECT day AS snapshot_date, adapter, driver, adapter_driver, {SNAPSHOT_MEASURES}
    FROM feed SEMI JOIN accounts USING (account_id)
    GROUP BY day, provider, driver, adapter, adapter_driver
)
SELECT snapshot_date, {csv_round_trip_columns(layouts.SNAPSHOT)} FROM snapshots
"""

EXPORT_SCORECARD_CSV = f"""
SELECT {csv_round_trip_columns(layouts.SCORECARD)} FROM ({dashboard_sql.DRIVER_SCORECARD})
"""

EXPORT_MAIN_TABLE_JSON = f"""
SELECT {", ".join(field.name for field in layouts.ENRICHED)}
FROM ({dashboard_sql.ENRICHED_SCORECARD})
"""

EXPORT_CRITICAL_TIME_JSON = dashboard_sql.HISTORY_CRITICAL_TIME

EXPORT_ACCOUNT_REPORTS = f"""
SELECT row_no, report_name AS account, {csv_round_trip_columns(layouts.LABEL_FIELDS)},
       critical_minutes, client_count, total_minutes, non_critical_pct AS pct
FROM ({reports_sql.POOR_DRIVERS}) JOIN ({reports_sql.ACCOUNT_SLUGS}) USING (account_name)
"""

EXPORT_IMPACT_REPORTS = f"""
SELECT {csv_round_trip_columns(layouts.IMPACT_REPORT)} FROM ({reports_sql.IMPACT_REPORT})
"""
