"""Decoding and validation of raw responses from the KPI service."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    exists,
    from_json,
    get,
    is_variant_null,
    lit,
    posexplode,
    schema_of_variant,
    when,
)

from airgauge.conventions import resolve_kpi_type
from airgauge.functions.columns import zero_if_null, bind_once
from airgauge.functions.text import driver_key
from airgauge.operators.redeliveries import deduplicate_by_key
from airgauge.operators.roster import get_distinct_account_ids
from airgauge.operators.scaling import evaluate_once, join_lookup, repartition_if_small
from airgauge.schemas import READING_COUNTERS
from airgauge.settings import UNKNOWN

FIRST_ERROR_STATUS = 400
QUARANTINE_VERDICTS = ("no_reply", "http_error", "bad_body")

READINGS_SCHEMA = """
    response_id bigint, result_no int, type_no int, account_id string, observed_at timestamp,
    provider string, driver string, raw_key string,
    good_sum bigint, critical_sum bigint, warning_sum bigint, client_count bigint
"""

# Provider and version are read as variants, the only type that distinguishes an explicit null
# from a missing field.
RESULTS_SCHEMA = """
    array<struct<
        driverProvider: variant,
        driverVersion: variant,
        clientCount: bigint,
        types: array<struct<goodSum: bigint, criticalSum: bigint, warningSum: bigint>>
    >>
"""

# The field name is random so that a response body cannot spoof the sentinel.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def has_failed() -> Column:
    """Return whether a request got no response or an HTTP error."""
    return col("status").isNull() | (col("status") >= FIRST_ERROR_STATUS)


def filter_kpi_type(responses: DataFrame, kpi_type: str | None = None) -> DataFrame:
    """Filter to one KPI type (case-sensitive). See :mod:`airgauge.conventions` for the default."""
    return responses.filter(
        col("kpi_type") == (kpi_type or resolve_kpi_type(responses))
    )


def drop_failed_responses(responses: DataFrame) -> DataFrame:
    """Keep the successful responses that have results, with the body decoded into ``reply``."""
    successful = responses.filter(col("status") < FIRST_ERROR_STATUS)
    return decode_bodies(successful).filter(array_size("reply.results") > 0)


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Decode ``body`` into ``reply``, which is null unless the whole body is schema-valid JSON."""
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body
    # in an array followed by a sentinel, which is the second and last element only if the body is
    # exactly one value.
    wrapped_body = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        "body",
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        payload = get(parsed[_SENTINEL_FIELD], 0)
        sentinel = get(parsed[_SENTINEL_FIELD], 1)
        has_invalid_names = exists(
            payload.results,
            lambda result: _is_non_string(result.driverProvider)
            | _is_non_string(result.driverVersion),
        )
        matches_schema = parsed.corrupt.isNull() & ~coalesce(
            has_invalid_names, lit(False)
        )
        return when(
            matches_schema & sentinel[_SENTINEL_FIELD],
            payload.dropFields(_SENTINEL_FIELD),
        )

    schema = f"{_SENTINEL_FIELD} array<struct<results: {RESULTS_SCHEMA}, {_SENTINEL_FIELD}: boolean>>, corrupt string"
    parsed = from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)
    return evaluate_once(responses, "reply", bind_once(parsed, unwrap_if_valid))


def _is_non_string(value: Column) -> Column:
    return ~schema_of_variant(value).isin("STRING", "VOID")


def flatten_results(decoded: DataFrame) -> DataFrame:
    """Explode each result into one row per ``types`` element, repeating the result's fields."""
    metadata_cols = ["response_id", "account_id", "observed_at"]
    return (
        decoded.select(
            *metadata_cols, posexplode("reply.results").alias("result_at", "result")
        )
        .select("*", posexplode("result.types").alias("type_at", "sums"))
        .select(
            "response_id",
            (col("result_at") + 1).alias("result_no"),
            (col("type_at") + 1).alias("type_no"),
            "account_id",
            "observed_at",
            col("result.driverProvider").alias("provider"),
            col("result.driverVersion").alias("driver"),
            col("sums.goodSum").alias("good_sum"),
            col("sums.criticalSum").alias("critical_sum"),
            col("sums.warningSum").alias("warning_sum"),
            col("result.clientCount").alias("client_count"),
        )
    )


def apply_defaults(df: DataFrame) -> DataFrame:
    """Default a missing provider or driver to ``Unknown`` and missing counters to 0.

    Rows whose provider or driver is an explicit JSON null are dropped.
    """
    name_cols = ("provider", "driver")
    return df.filter(
        ~is_variant_null("provider") & ~is_variant_null("driver")
    ).withColumns(
        {name: coalesce(col(name).cast("string"), lit(UNKNOWN)) for name in name_cols}
        | {name: zero_if_null(name) for name in READING_COUNTERS}
    )


def extract_readings(decoded: DataFrame) -> DataFrame:
    """Flatten decoded responses into readings with the columns of ``READINGS_SCHEMA``."""
    readings = apply_defaults(flatten_results(decoded))
    return readings.select(
        *readings.drop(*READING_COUNTERS).columns,
        driver_key("provider", "driver").alias("raw_key"),
        *READING_COUNTERS,
    )


def extract_valid_readings(
    responses: DataFrame, kpi_type: str | None = None
) -> DataFrame:
    """Extract the readings from all valid responses, deduplicated by ``response_id``.

    Failed responses, other KPI types and duplicates are dropped in the scan. Bodies are decoded in
    the task that reads them, so the readings can be aggregated before any shuffle.
    """
    successful = filter_kpi_type(responses, kpi_type).filter(
        col("status") < FIRST_ERROR_STATUS
    )
    deduplicated = repartition_if_small(
        deduplicate_by_key(successful, "response_id"), "response_id"
    )
    return extract_readings(drop_failed_responses(deduplicated))


def classify_responses(responses: DataFrame, kpi_type: str | None = None) -> DataFrame:
    """Decode responses and add ``verdict``: the first applicable rejection reason, or ``ok``.

    The raw ``body`` is kept only for responses that belong in quarantine.
    """
    verdict = (
        when(
            ~col("kpi_type").eqNullSafe(kpi_type or resolve_kpi_type(responses)),
            "other_kpi",
        )
        .when(col("status").isNull(), "no_reply")
        .when(has_failed(), "http_error")
        .when(col("reply").isNull(), "bad_body")
        .when(array_size("reply.results") > 0, "ok")
        .otherwise("no_results")
    )
    classified = decode_bodies(responses).withColumn("verdict", verdict)
    return classified.withColumn(
        "body", when(classified.verdict.isin(*QUARANTINE_VERDICTS), classified.body)
    )


def validate_responses(
    responses: DataFrame, accounts: DataFrame, kpi_type: str | None = None
) -> DataFrame:
    """Return one row per response with its delivery count, verdict and result counts.

    Responses are classified before the shuffle, so valid bodies are never shuffled.
    """
    passthrough_cols = ("observed_at", "status", "body")
    classified = (
        classify_responses(repartition_if_small(responses), kpi_type)
        .groupBy(
            "response_id",
            "account_id",
            "verdict",
            array_size("reply.results").alias("results"),
            array_size(F.filter("reply.results", _has_no_readings)).alias(
                "dropped_results"
            ),
            *passthrough_cols,
        )
        .agg(count("*").alias("deliveries"))
    )
    roster = get_distinct_account_ids(accounts).withColumn("listed", lit(True))
    verdict = when(col("listed"), col("verdict")).otherwise("unlisted_account")
    count_cols = [
        when(verdict == "ok", col(name).cast("bigint")).alias(name)
        for name in ("results", "dropped_results")
    ]
    joined = join_lookup(
        classified, roster, ["account_id"], ["response_id"], how="left", salt_bits=2
    )
    return joined.select(
        "response_id",
        "account_id",
        "deliveries",
        verdict.alias("verdict"),
        *count_cols,
        *passthrough_cols,
    )


def _has_no_readings(result: Column) -> Column:
    return (
        is_variant_null(result.driverProvider)
        | is_variant_null(result.driverVersion)
        | (zero_if_null(array_size(result.types)) == 0)
    )


def filter_invalid_responses(classified: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their verdict and raw body."""
    return classified.filter(col("verdict").isin(*QUARANTINE_VERDICTS)).select(
        "response_id", "account_id", "observed_at", "status", "verdict", "body"
    )
