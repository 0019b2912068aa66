"""Operators for the manually maintained customer roster.

The roster has duplicate rows and a many-to-many mapping between ids and names. Joins must not
duplicate readings, except that an id with several names is reported under each of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    regexp_substr,
    sha2,
    when,
    xxhash64,
)

from airgauge.functions.text import account_slug
from airgauge.operators.scaling import join_lookup

SUFFIX_DIGITS = 16


def get_distinct_account_ids(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null account ids on the roster."""
    return accounts.select("account_id").dropna().distinct()


def get_distinct_account_names(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null account names on the roster."""
    return accounts.select("account_name").dropna().distinct()


def filter_by_roster(
    df: DataFrame, accounts: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose ``account_id`` is on the roster; see :func:`attach_account`."""
    return _join_roster(df, accounts.select("account_id"), spread_by, "left_semi")


def attach_account(
    df: DataFrame, accounts: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every distinct ``account_name`` for its id, dropping unmatched ids.

    The roster grows with the customer base and is broadcast only while it is small. Where possible,
    jobs pre-aggregate by id to avoid skew. Other inputs are salted by ``spread_by``.
    """
    names = accounts.select("account_id", "account_name").dropna().distinct()
    return _join_roster(df, names, spread_by, "inner")


def _join_roster(
    df: DataFrame, roster: DataFrame, spread_by: Sequence[str], how: str
) -> DataFrame:
    if spread_by:
        joined = join_lookup(df, roster, ["account_id"], spread_by, how)
    else:
        joined = df.join(roster, "account_id", how)
    return joined.select(*df.columns, *joined.drop(*df.columns).columns)


def account_slugs(accounts: DataFrame) -> DataFrame:
    """Assign each account name a unique, path-safe ``report_name``.

    This is the plain slug unless several names share it (``names_sharing`` > 1). Colliding slugs
    are suffixed with a digest of the name, which does not depend on the roster's order.
    """
    names = get_distinct_account_names(accounts).withColumn(
        "slug", account_slug("account_name")
    )

    # A name may already look like a slug with a digest suffix. Mix its hash into the digests for
    # that base slug so that no generated name can collide with it.
    base_slug = regexp_substr("slug", lit(rf"\A.*(?=-[0-9a-f]{{{SUFFIX_DIGITS}}}\z)"))
    suffixed_name_hashes = names.select(
        base_slug.alias("slug"), xxhash64("account_name").alias("lookalike")
    )
    colliding_slugs = (
        names.unionByName(suffixed_name_hashes.dropna(), allowMissingColumns=True)
        .groupBy("slug")
        .agg(
            count("account_name").alias("sharing"), bit_xor("lookalike").alias("pepper")
        )
        .filter(col("sharing") > 1)
    )

    digest = sha2(concat_ws("/", "account_name", "pepper"), 256).substr(
        1, SUFFIX_DIGITS
    )
    suffix = when(col("sharing").isNotNull(), digest)
    return join_lookup(
        names, colliding_slugs, ["slug"], ["account_name"], how="left"
    ).select(
        "account_name",
        "slug",
        coalesce("sharing", lit(1)).alias("names_sharing"),
        concat_ws("-", "slug", suffix).alias("report_name"),
    )
