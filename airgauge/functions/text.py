"""Clean and normalize provider, adapter and account names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    substring,
    trim,
)

from airgauge.functions.columns import ColumnOrName
from airgauge.settings import UNKNOWN

# The characters with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def driver_key(adapter: ColumnOrName, driver: ColumnOrName) -> Column:
    """Build the ``adapter - version`` key that identifies a driver."""
    return concat(adapter, lit(" - "), driver)


def strip_provider(text: ColumnOrName) -> Column:
    """Strip the publisher prefix: everything through the first hyphen and any whitespace after it.

    Hyphens inside words also match, so ``Wi-Fi`` becomes ``Fi``. Stored history and denylists
    contain names stripped this way; apply it exactly once, to raw text.
    """
    return regexp_replace(text, r"(?U)\A[^-]*+-\s*", "")


def clean_key(provider: ColumnOrName, driver: ColumnOrName) -> Column:
    """Build the driver key without the publisher. A provider with no hyphen leaves only the version."""
    return strip_provider(driver_key(provider, driver))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace from both ends."""
    return btrim(text, lit(WHITESPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim, as in HTML rendering."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def normalize_adapter(adapter: ColumnOrName) -> Column:
    """Build the trimmed, lowercase join key that matches poor drivers to their replacements."""
    return lower(trim_whitespace(adapter))


def adapter_fingerprint(adapter: ColumnOrName) -> Column:
    """Lowercase a name and strip trademark symbols and whitespace, which vary by vendor and feed."""
    return regexp_replace(lower(adapter), r"(?U)\(r\)|®|\s", "")


def extract_adapter_name(provider: ColumnOrName) -> Column:
    """Strip any prefix through the first `` - `` and trim. Hyphens inside words do not match."""
    return trim_whitespace(regexp_replace(provider, r"(?s)\A.*? - ", ""))


def normalize_adapter_name(name: ColumnOrName) -> Column:
    """Lowercase a name and strip trademark symbols, whitespace and device suffixes like ``#2``."""
    base_name = regexp_replace(lower(name), r"#[0-9]+\z", "")
    return regexp_replace(base_name, r"(?U)\(r\)|\(tm\)|[®™\s]", "")


def manufacturer(adapter: ColumnOrName) -> Column:
    """Return the first word without trademark symbols, or ``Unknown`` for null or blank input."""
    first_word = regexp_substr(adapter, lit(r"(?U)\S+"))
    return coalesce(regexp_replace(first_word, r"\(R\)|®", ""), lit(UNKNOWN))


def account_slug(name: ColumnOrName) -> Column:
    """Build a path-safe slug, replacing all but letters, numbers, ``_`` and ``-`` with ``_``."""
    return regexp_replace(name, r"[^\p{L}\p{N}_-]", "_")


def join_truncate(
    items: ColumnOrName, separator: str = "<br>", limit: int = 325
) -> Column:
    """Join strings and truncate to ``limit`` code points to fit the dashboard."""
    return substring(array_join(items, separator), 1, limit)


def element_or_empty(items: ColumnOrName, index: int) -> Column:
    """Return the element at zero-based ``index``, or an empty string if it is missing."""
    return coalesce(get(items, index), lit(""))
