"""Tests for column expressions, checked against plain Python equivalents where possible."""

import csv
import io
from datetime import date

import numpy as np
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, size

from airgauge.functions import cells, scores, text, times, versions
from airgauge.session import session_settings
from tests.support import at, make_df

SPECIAL_CHARACTER_CELLS = st.text('a é,"\n\\$', max_size=5)
FEW_LARGE_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def apply(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, expression, cases, data_type))) == cases


def test_whitespace_matches_unicode_property():
    all_characters = "".join(map(chr, range(0xD800)))
    assert text.WHITESPACE == "".join(regex.findall(r"\p{White_Space}", all_characters))


def test_strip_provider_removes_prefix_through_first_hyphen(spark):
    cases = {
        "Acme - Acme(R) Wi-Fi 6": "Acme(R) Wi-Fi 6",
        "Zo-Brith Ltd. - Zo-Brith W6": "Brith Ltd. - Zo-Brith W6",
        "Wi-Fi": "Fi",
        "Acme -\xa0\tW6 ": "W6 ",
        "two\nlines - W6": "W6",
        " Acme": " Acme",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.strip_provider, cases)


def test_clean_key_returns_only_version_when_provider_has_no_hyphen(spark):
    cases = {"Acme": "1.2.3", "Acme - W6": "W6 - 1.2.3", None: None}
    assert_expression_results(
        spark, lambda provider: text.clean_key(provider, lit("1.2.3")), cases
    )


def test_adapter_names_are_normalized(spark):
    assert_expression_results(
        spark, text.normalize_adapter, {"\t Hélv(R) W6\xa0": "hélv(r) w6", " ": ""}
    )
    spellings = dict.fromkeys(["Acme® Wi-Fi 6", "ACME(R)\xa0Wi-Fi 6\t"], "acmewi-fi6")
    assert_expression_results(spark, text.adapter_fingerprint, spellings)


def test_manufacturer_is_first_word_without_trademarks(spark):
    cases = {
        "Acme(R) W6": "Acme",
        "\xa0Acme®\xa0W6": "Acme",
        "Acme(r) W6": "Acme(r)",
        "(R) W6": "",
        " \t": "Unknown",
        None: "Unknown",
    }
    assert_expression_results(spark, text.manufacturer, cases)


def test_account_slug_replaces_each_unsafe_code_point_once(spark):
    cases = {
        "Café & Co/1-x": "Café___Co_1-x",
        " 物流\N{SATELLITE}": "_物流_",
        "../x": "___x",
    }
    assert_expression_results(spark, text.account_slug, cases)


def test_arrays_are_joined_and_truncated_by_code_point(spark):
    arrays = [["a", "\N{SATELLITE}bc"], []]
    joined = apply(
        spark, lambda items: text.join_truncate(items, limit=7), arrays, "array<string>"
    )
    assert joined == ["a<br>\N{SATELLITE}b", ""]
    first_items = apply(
        spark, lambda items: text.element_or_empty(items, 0), arrays, "array<string>"
    )
    assert first_items == ["a", ""]


def test_non_critical_and_good_pct_differ_on_warnings_and_zero_minutes(spark):
    df = make_df(
        spark,
        "good_sum bigint, critical_sum bigint, warning_sum bigint",
        [(90, 4, 6), (0, 0, None)],
    )
    total = scores.total_minutes()
    scores_df = df.select(
        scores.non_critical_pct("critical_sum", total),
        scores.good_pct("good_sum", total),
    )
    assert [tuple(row) for row in scores_df.collect()] == [(96.0, 90.0), (100.0, 0.0)]


def test_pct_formatting_and_rounding_match_python_on_ties(spark):
    values = [
        (1 - critical / total) * 100
        for total in (80, 400, 2000)
        for critical in range(total + 9)
    ]
    values += [0.05, 0.15, 0.04, 1234.55, 99.95]
    assert apply(spark, scores.format_pct, values, "double") == [
        f"{x:.1f}%" for x in values
    ]
    assert apply(spark, scores.round_pct, values, "double") == list(np.round(values, 1))


def test_cell_type_coercion_is_strict(spark):
    invalid_integers = dict.fromkeys(
        ["1.0", " 1", "1\n", "1,000", "１", "9" * 20, "", None]
    )
    assert_expression_results(
        spark, cells.coerce_integer, {"+7": 7, "-007": -7} | invalid_integers
    )
    invalid_numbers = dict.fromkeys(
        ["97.5%", "1e3", "NaN", "Infinity", "1d", ".", " 1"]
    )
    assert_expression_results(
        spark,
        cells.coerce_numeric,
        {"97.5": 97.5, "-.5": -0.5, "5.": 5.0} | invalid_numbers,
    )
    assert_expression_results(
        spark, scores.parse_pct, {"99.9%": 99.9, "%9%9": 99.0, "%": None, "9,9%": None}
    )
    assert_expression_results(
        spark,
        cells.null_if_missing,
        {"": None, "N/A": None, "NAN": "NAN", " nan": " nan"},
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.lists(
                st.lists(SPECIAL_CHARACTER_CELLS, min_size=2, max_size=4), max_size=4
            ),
            st.sampled_from(["\n", "\r\n"]),
            st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ),
        min_size=25,
    )
)
def test_split_records_round_trips_csv_writer_output(spark, tables):
    csv_texts = []
    for records, line_terminator, quoting in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            records
        )
        csv_texts.append(buffer.getvalue())
    assert apply(spark, cells.split_records, csv_texts) == [
        records for records, _, _ in tables
    ]


def test_split_records_handles_bom_blank_lines_and_stray_quotes(spark):
    bom = "\N{BYTE ORDER MARK}"
    cases = {
        f'{bom}"a,1",b\r\n\r\n  \nc,': [["a,1", "b"], ["c", ""]],
        'a,5" disk\n"b"c,d': [["a", '5" disk'], ["bc", "d"]],
        bom: [],
    }
    unclosed_quotes = dict.fromkeys(['a\n"b', f'{bom}"a', 'a,"b""', 'a\n"b\nc\n\n'])
    assert_expression_results(spark, cells.split_records, cases | unclosed_quotes)


def test_very_long_csv_text_does_not_overflow_the_stack(spark):
    content = 'a,"' + 'x""' * 100_000 + '"\n' + "1,2\n" * 100_000
    assert apply(spark, lambda value: size(cells.split_records(value)), [content]) == [
        100_001
    ]


def test_only_complete_valid_dates_are_parsed(spark):
    invalid_dates = [
        "2/30/2024",
        "3/5/24",
        "2024-3-5",
        "3/5/2024 x",
        "1/1/0000",
        "1/1/+12024",
    ]
    invalid_dates += ["003/5/2024", "Not Found", ""]
    valid_dates = dict.fromkeys(
        ["3/5/2024", "03/05/2024", "2024-03-05"], date(2024, 3, 5)
    )
    assert_expression_results(
        spark, times.parse_vintage, valid_dates | dict.fromkeys(invalid_dates)
    )
    file_names = {
        "a_2024-02-29_2024-03-01.csv": date(2024, 2, 29),
        "a_2023-02-29_2024-03-01": None,
    }
    assert_expression_results(spark, times.date_in_name, file_names | {"a.csv": None})


def test_days_and_weeks_are_utc_in_any_session_time_zone(spark):
    timestamps = [
        at("2024-06-09T23:59:59.999999"),
        at("2024-06-10"),
        at("1969-12-31T23:59:59.5"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        days = apply(spark, times.utc_date, timestamps, "timestamp")
        weeks = apply(spark, times.utc_week, timestamps, "timestamp")
        midnights = apply(spark, times.utc_midnight, days, "date")
    assert days == [timestamp.date() for timestamp in timestamps]
    assert weeks == [date(2024, 6, 3), date(2024, 6, 10), date(1969, 12, 29)]
    assert midnights == [times.to_utc_datetime(day) for day in days]


def test_trailing_window_includes_start_and_excludes_end(spark):
    cases = {
        at("2024-07-03T23:59:59"): False,
        at("2024-07-04"): True,
        at("2024-07-14"): False,
    }
    assert_expression_results(
        spark,
        lambda t: times.in_trailing_window(t, date(2024, 7, 14)),
        cases,
        "timestamp",
    )
    assert apply(spark, times.run_window, [at("2024-07-14T12:00")], "timestamp") == [
        {
            "run_date": date(2024, 7, 14),
            "from_ms": 1720094400000,
            "to_ms": 1720958400000,
        }
    ]


@FEW_LARGE_EXAMPLES
@given(st.lists(st.integers(-(2**62), 2**62), min_size=25))
def test_duration_components_sum_to_total_minutes(spark, totals):
    components = apply(
        spark, lambda value: array(*times.split_duration(value)), totals, "bigint"
    )
    for total, (years, days, hours, minutes) in zip(totals, components):
        assert ((years * 365 + days) * 24 + hours) * 60 + minutes == total
        assert days in range(365) and hours in range(24) and minutes in range(60)


def test_versions_sort_numerically_then_lexicographically(spark):
    sorted_versions = ["1", "1.0", "1.02", "1.2", "1.9.9", "1.10", "999999999"]
    df = make_df(spark, "version string", zip(reversed(sorted_versions)))
    sorted_df = df.orderBy(versions.version_sort_key("version"))
    assert [row.version for row in sorted_df.collect()] == sorted_versions
    invalid_versions = dict.fromkeys(
        ["", "1.", "1..2", "７.２", "1234567890", "41.0 (2203)", "1\n"], False
    )
    assert_expression_results(
        spark,
        versions.is_numeric_version,
        dict.fromkeys(sorted_versions, True) | invalid_versions,
    )
