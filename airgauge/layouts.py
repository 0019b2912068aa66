"""Column order, display headers and types of the files read by users and the dashboard."""

from typing import NamedTuple

from airgauge.settings import PERCENT_HEADER


class Field(NamedTuple):
    """A column definition: DataFrame column name, file header and data type."""

    name: str
    header: str
    type: str


Layout = tuple[Field, ...]

ACCOUNT_NAME = Field("account_name", "Account Name", "string")
ADAPTER = Field("adapter", "Adapter", "string")
DRIVER = Field("driver", "Driver", "string")
ADAPTER_DRIVER = Field("adapter_driver", "Adapter-Driver", "string")
GOOD_SUM = Field("good_sum", "Good Sum", "bigint")
CRITICAL_SUM = Field("critical_sum", "Critical Sum", "bigint")
WARNING_SUM = Field("warning_sum", "Warning Sum", "bigint")
CLIENT_COUNT = Field("client_count", "Client Count", "bigint")
TOTAL_SUM = Field("total_sum", "Total Sum", "bigint")
CRITICAL_MINUTES = Field("critical_minutes", "Critical Minutes", "bigint")
TOTAL_MINUTES = Field("total_minutes", "Total Minutes", "bigint")
DRIVER_VINTAGE = Field("driver_vintage", "Driver Vintage", "date")

LABEL_FIELDS = (ADAPTER, DRIVER, ADAPTER_DRIVER)
COUNTER_FIELDS = (GOOD_SUM, CRITICAL_SUM, WARNING_SUM, CLIENT_COUNT, TOTAL_SUM)

SNAPSHOT = (
    *LABEL_FIELDS,
    *COUNTER_FIELDS,
    Field("pct_label", PERCENT_HEADER, "string"),
)

SCORECARD = (
    ADAPTER_DRIVER,
    *COUNTER_FIELDS,
    ADAPTER,
    DRIVER,
    Field("good_pct", PERCENT_HEADER, "double"),
)

VINTAGE = (*SCORECARD, Field("vintage_raw", "Driver Vintage", "string"))

ENRICHED = (*SCORECARD, DRIVER_VINTAGE)

POOR_DRIVERS = (
    ACCOUNT_NAME,
    *LABEL_FIELDS,
    CRITICAL_MINUTES,
    CLIENT_COUNT,
    TOTAL_MINUTES,
    Field("non_critical_pct", PERCENT_HEADER, "double"),
)

IMPACT_REPORT = (
    ACCOUNT_NAME,
    Field("section", "Section", "string"),
    Field("note", "Note", "string"),
    ADAPTER_DRIVER,
    CLIENT_COUNT,
    Field("critical_sum", "Critical Minutes", "bigint"),
    Field("pct", PERCENT_HEADER, "double"),
    GOOD_SUM,
    WARNING_SUM,
    Field("total_sum", "Total Samples", "bigint"),
    ADAPTER,
    DRIVER,
    DRIVER_VINTAGE,
)

MANUFACTURERS = (
    Field("manufacturer", "Manufacturer", "string"),
    Field("percentage", "Percentage", "double"),
)

TOTAL_SAMPLES = (TOTAL_SUM,)
