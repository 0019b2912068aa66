"""Default thresholds, labels and file names. Jobs take the thresholds as parameters."""

from datetime import datetime, timezone

# Fallbacks for values neither configured nor inferred from the input; see airgauge.conventions.
KPI_TYPE = "HANDOVER"
SNAPSHOT_PREFIX = "snapshot"
PERCENT_HEADER = "Score (%)"

# Internal alias for the input table whose name ends in _history.
HISTORY_TABLE = "stored_history"

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own time.
AS_OF = datetime(2024, 7, 14, tzinfo=timezone.utc)
LOOKBACK_DAYS = 10

# Both thresholds are exclusive and apply to scores that are already rounded to one decimal.
POOR_SCORE_THRESHOLD = 99.0
GOOD_SCORE_THRESHOLD = 99.5
MIN_SAMPLES = 10_000

UNKNOWN = "Unknown"
NOT_FOUND = "Not Found"

REPORT_PREFIX = "bad_drivers"
ACCOUNT_REPORT_PREFIX = "bad_drivers_for_"
IMPACT_REPORT_PREFIX = "driver_summary_for_"

# Keys and versions excluded from the scorecard because they do not identify a real driver release.
DENYLIST = (
    "N/A",
    "nan",
    "Wi-Fi - 16.0 (1657)",
    "Fi - 16.0 (1657)",
    "Wi-Fi  (0x14E4, 0x4387) - 16.0 (1657)",
    "iwlwifi",
    "ath10k_pci",
    "rtw89_8852be",
    "Intel Corporation Wi-Fi 5(802.11ac) Wireless-AC 9x6x [Thunder Peak] [8086:2526] (rev 29) - iwlwifi",
    "Intel Corporation Wireless-AC 9260 [8086:2526] (rev 29) - iwlwifi",
)
