"""Quality scores and their rounding rules.

The *non-critical* score treats warning minutes as acceptable and is reported to accounts. The
*good* score counts only good minutes and ranks the scorecard. Thresholds apply to rounded scores,
so the rounding and the order of operations are part of each definition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    replace,
    rint,
    try_divide,
)

from airgauge.functions.cells import coerce_numeric
from airgauge.functions.columns import ColumnOrName, as_column, zero_if_null


def total_minutes(
    good: ColumnOrName = "good_sum",
    critical: ColumnOrName = "critical_sum",
    warning: ColumnOrName = "warning_sum",
) -> Column:
    """Sum a row's good, critical and warning minutes, treating null as 0."""
    return zero_if_null(good) + zero_if_null(critical) + zero_if_null(warning)


def non_critical_pct(critical: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the percentage of non-critical minutes, or 100 if there are no minutes."""
    return coalesce((1 - try_divide(critical, total)) * 100, lit(100.0))


def good_pct(good: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the percentage of good minutes, or 0 if there are no minutes."""
    return coalesce(try_divide(good, total) * 100, lit(0.0))


def format_pct(score: ColumnOrName) -> Column:
    """Format a score as a label like ``99.7%``, rounding its exact binary value half to even."""
    return concat(call_function("format_number", score, lit("0.0")), lit("%"))


def parse_pct(label: ColumnOrName) -> Column:
    """Parse a percentage label, returning null if it is not a plain decimal number."""
    return coerce_numeric(replace(label, lit("%"), lit("")))


def round_pct(score: ColumnOrName) -> Column:
    """Scale by ten, round half to even and scale back: 99.65 gives 99.6, unlike ``format_pct``."""
    return rint(as_column(score) * 10) / 10


def account_score(
    critical: ColumnOrName = "critical_minutes", total: ColumnOrName = "total_minutes"
) -> Column:
    """Return the rounded non-critical score used to flag an account's poor drivers."""
    return round_pct(non_critical_pct(critical, total))
