"""Explicit input table schemas. Nothing is inferred, so a version such as 1.10 stays a string."""

from airgauge.settings import HISTORY_TABLE

# One sample is one device minute, rated good, critical or warning. Client counts are summed over
# readings, so they measure exposure and not distinct devices.
READING_COUNTERS = ("good_sum", "critical_sum", "warning_sum", "client_count")
COUNTERS = (*READING_COUNTERS, "total_sum")
LABEL_COLUMNS = ("adapter", "driver", "adapter_driver")

ACCOUNTS_SCHEMA = "account_id string, account_name string"

RESPONSES_SCHEMA = """
    response_id bigint, account_id string, observed_at timestamp, landed_at timestamp,
    kpi_type string, status int, body string
"""

TELEMETRY_SCHEMA = """
    account_id string, observed_at timestamp, landed_at timestamp, provider string, driver string,
    good_sum bigint, critical_sum bigint, warning_sum bigint, client_count bigint
"""

HISTORY_SCHEMA = """
    snapshot_date date, adapter string, driver string, adapter_driver string,
    good_sum bigint, critical_sum bigint, warning_sum bigint, client_count bigint,
    total_sum bigint, pct_label string
"""

DENYLIST_SCHEMA = "entry string"

FILES_SCHEMA = "file_id bigint, folder string, file_name string, content string"

# Whole-file write and delete events. For a given file, later deliveries have higher IDs.
DELIVERIES_SCHEMA = """
    delivery_id bigint, folder string, file_name string, landed_at timestamp, removed boolean,
    content string
"""

CATALOG_PAGES_SCHEMA = (
    "page_id bigint, adapter_driver string, fetched_at timestamp, html string"
)

RELEASE_PAGES_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"

TABLE_SCHEMAS = {
    "accounts": ACCOUNTS_SCHEMA,
    "kpi_responses": RESPONSES_SCHEMA,
    "telemetry": TELEMETRY_SCHEMA,
    HISTORY_TABLE: HISTORY_SCHEMA,
    "denylist": DENYLIST_SCHEMA,
    "snapshot_files": FILES_SCHEMA,
    "snapshot_deliveries": DELIVERIES_SCHEMA,
    "report_files": FILES_SCHEMA,
    "catalog_pages": CATALOG_PAGES_SCHEMA,
    "release_pages": RELEASE_PAGES_SCHEMA,
}
