"""Tests for catalog and download pages. All HTML is synthetic, and some is deliberately malformed."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from airgauge.operators import markup, releases, vintage
from airgauge.plans import pages
from tests.support import (
    assert_same_table,
    at,
    make_catalog_page,
    read_csv_rows,
    make_df,
    append_table_file,
    collect_sorted_rows,
    write_tables,
)

DEFAULTS = ("Not Found", "Purpose section not found.", "", "", "")

TAGS = ("table", "tr", "td", "p", "ul", "li", "select", "option", "script", "br")
FRAGMENTS = [
    template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>", "<{} id/>")
]
FRAGMENTS += ["x", "<", "&", "&#xD800;", "<!--", "-->", "<![", '"']


def make_download_page(version):
    return f'<select id="version-driver-select"><option>{version}</option></select>'


def write_release_pages(directory, *html_pages):
    rows = [
        (page_id, "u", at("2024-01-01"), html)
        for page_id, html in enumerate(html_pages)
    ]
    return write_tables(directory, release_pages=rows)


def test_catalog_rows_come_from_the_first_nested_table(spark, tmp_path):
    ignored_html = make_catalog_page("1/1/2000")
    html = f"""
        <script>var t = "{ignored_html}";</script><!-- {ignored_html} -->
        <table><tr><td>a menu</td></tr><tr><td>not nested</td></tr></table>
        <TABLE><TBODY><TR><TD><TABLE><TR><TH>Name</TH></TR>
          <TR><TH>h</TH>{"<TD>x</TD>" * 4}
            <TD>\n <b>3</b>&#47;5/2024<!-- 1/1/2000 -->&nbsp;</TD></TR>
          <tr><td>short</td></tr>
          <tr><td><table><tr><td>inner</td></tr></table></td>{"<td></td>" * 3}
            <td>last \t week</td></tr>
          <tr>{"<td></td>" * 5}</tr>
        </TABLE>{ignored_html}</TD></TR></TBODY></TABLE>
    """
    truncated_html = make_catalog_page("2024-02-03")[: -len("</td></tr></table>") * 2]
    html_pages = [html, truncated_html, None, "<p>No match</p>", make_catalog_page()]
    rows = [
        (page_id, "K", at("2024-01-01"), text)
        for page_id, text in enumerate(html_pages)
    ]
    results_df = pages.catalog_result_rows(
        spark, write_tables(tmp_path, catalog_pages=rows)
    )
    assert collect_sorted_rows(
        results_df, "page_id", "position", "last_updated", "updated_on"
    ) == [
        (0, 1, "3/5/2024", date(2024, 3, 5)),
        (0, 2, None, None),
        (0, 3, "last week", None),
        (0, 4, "", None),
        (1, 1, "2024-02-03", date(2024, 2, 3)),
    ]


def test_early_exit_matches_full_parse_at_every_truncation_point():
    html = make_catalog_page("<b>1</b>/2/2024", "3/4/2024")
    for length in range(len(html) + 1):
        full_column = markup.nested_table_column(html[:length], 5)
        assert (
            markup.nested_table_column(html[:length], 5, last_row=2) == full_column[:2]
        )


@pytest.mark.parametrize("deliveries", [[range(6)] * 2, [[0, 5], [1, 1, 2], [0, 3, 4]]])
def test_failed_and_older_searches_do_not_overwrite_cached_vintage(
    spark, tmp_path, out, deliveries
):
    searches = [
        (1, "K", at("2024-02-01"), make_catalog_page("1/1/2020")),
        (2, "K", at("2024-02-01"), make_catalog_page("2/2/2020", "9/9/2023")),
        (3, "K", at("2024-03-01"), None),
        (4, "K", at("2024-01-01"), make_catalog_page("3/3/2020")),
        (5, "never found", at("2024-01-01"), make_catalog_page()),
        (6, "free text", at("2024-01-01"), make_catalog_page("soon")),
    ]
    expected = [
        ("K", 4, at("2024-03-01"), 2, "2/2/2020", date(2020, 2, 2)),
        ("free text", 1, at("2024-01-01"), 6, "soon", None),
        ("never found", 1, at("2024-01-01"), None, "Not Found", None),
    ]
    for batch in deliveries:
        input_dir = append_table_file(
            tmp_path, "catalog_pages", [searches[index] for index in batch]
        )
        cache_df = pages.vintage_cache_upsert(spark, input_dir, out)
    assert collect_sorted_rows(cache_df) == expected


def test_duplicate_vintage_keys_do_not_fan_out_join(spark):
    scorecard_df = make_df(
        spark, "row_no bigint, adapter_driver string", [(1, "K"), (2, "K"), (3, "L")]
    )
    vintage_rows = [("K", "1/2/2020"), ("K", "2021-03-04"), ("K", "Not Found")]
    vintages_df = make_df(
        spark, "adapter_driver string, vintage_raw string", vintage_rows
    )
    assert collect_sorted_rows(vintage.merge_vintage(scorecard_df, vintages_df)) == [
        (1, "K", date(2021, 3, 4)),
        (2, "K", date(2021, 3, 4)),
        (3, "L", None),
    ]


def test_blocks_are_ordered_by_start_position(spark, tmp_path):
    html = """
        <DIV ID="about"><P> <b>1.2</b> for X <!-- <p>no</p> --> a &lt; b < c<br>&nbsp;d </P>
        <img id="void">
        <ul id="outer"><li>A<ul><li>B</li></ul><script>"<li>no</li>"</script></li></ul>
        </span></DIV><p></p><select id="s"><option>one</option><option> cut off
    """
    assert collect_sorted_rows(
        pages.release_page_blocks(spark, write_release_pages(tmp_path, html, None))
    ) == [
        (0, 1, "p", "about", "1.2for Xa < b < cd", []),
        (0, 2, "ul", "about", "AB", ["AB", "B"]),
        (0, 3, "ul", None, "B", ["B"]),
        (0, 4, "p", None, "", []),
        (0, 5, "option", "s", "one", []),
        (0, 6, "option", "s", "cut off", []),
    ]


def test_release_parsing_handles_multiple_markers_and_nested_lists(
    spark, tmp_path, out
):
    html = """
        <ul><li>menu</li></ul><select id="language"><option>English</option></select>
        <select id="version-driver-select"><optgroup><option> 2.0 </option></optgroup>
          <option>3.0 (Latest)</option></select>
        <p>purpose</p><p>Our <b>Purpose</b></p><p>one</p><p>two®</p>
        <ul><li>A<ul><li>B</li></ul></li></ul>
        <p>Purpose</p><p>three</p><ul><li>C</li></ul><ol><li>no</li></ol><p>Purpose last</p>
    """
    input_dir = write_release_pages(tmp_path, html)
    expected = ("2.0", "three", "two®", "Purpose", "AB<br>B<br>B<br>C<br>C")
    assert collect_sorted_rows(pages.release_info(spark, input_dir, out)) == [
        (0, *expected)
    ]
    assert read_csv_rows(f"{out}/release_info")[1:] == [["0", *expected]]
    assert collect_sorted_rows(
        pages.release_list_items(spark, input_dir), "item_no", "marker_no", "text"
    ) == [
        (1, 1, "AB"),
        (2, 1, "B"),
        (3, 1, "B"),
        (4, 1, "C"),
        (5, 2, "C"),
    ]


def test_long_list_is_truncated_in_summary_but_not_in_list_items(spark, tmp_path):
    input_dir = write_release_pages(
        tmp_path, f"<p>Purpose</p><ul>{'<li>adapter</li>' * 2000}"
    )
    (summary,) = collect_sorted_rows(
        pages.release_info(spark, input_dir), "supported_adapters"
    )
    assert summary == (("adapter<br>" * 30)[:325],)
    assert pages.release_list_items(spark, input_dir).count() == 2000


def test_malformed_pages_return_defaults(spark, tmp_path):
    empty_select = '<select id="version-driver-select"></select>' + make_download_page(
        "2.0"
    )
    oversized_entity = f"<p>&#{'9' * 5000};"
    html_pages = [
        None,
        "",
        "<![bad[ x",
        "</p></ul><",
        oversized_entity,
        "<div>" * 5000,
        empty_select,
    ]
    summaries = collect_sorted_rows(
        pages.release_info(spark, write_release_pages(tmp_path, *html_pages))
    )
    assert summaries == [(page_id, *DEFAULTS) for page_id in range(len(html_pages))]


@pytest.mark.parametrize(
    "token",
    ["<![bad[ x]]>", "<![ ]>", f"&#{'9' * 5000};", f"<a id='&#{'0' * 5000}65;'></a>"],
    ids=["unknown section", "nameless section", "huge reference", "padded reference"],
)
def test_parsing_continues_after_malformed_markup(token):
    release_html = make_download_page("2.0") + "<p>Purpose</p><ul><li>A</li></ul>"
    assert (
        markup.page_blocks(token + release_html)
        == markup.page_blocks(release_html)
        != []
    )
    assert markup.nested_table_column(token + make_catalog_page("1/2/2024"), 5) == [
        None,
        "1/2/2024",
    ]


def test_overlong_character_references_match_browser_decoding():
    (block,) = markup.page_blocks(f"<p>&#{'0' * 5000}65;&#{'9' * 5000};</p>")
    assert block["text"] == "A\N{REPLACEMENT CHARACTER}"


def test_page_truncated_mid_character_is_still_parsed(spark):
    truncated_bytes = "<p>Purpose</p><p>W6®".encode()[:-1]
    pages_df = make_df(spark, "page_id bigint, html binary", [(1, truncated_bytes)])
    summary_df = releases.release_info(
        pages_df.withColumn("html", pages_df.html.cast("string"))
    )
    assert collect_sorted_rows(summary_df, "purpose") == [
        ("W6\N{REPLACEMENT CHARACTER}",)
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10).map("".join))
def test_parsers_handle_fuzzed_markup(fuzzed_html):
    assert all("text" in block for block in markup.page_blocks(fuzzed_html))
    html = f"<table><table>{fuzzed_html}"
    full_column = markup.nested_table_column(html, 1)
    assert markup.nested_table_column(html, 1, last_row=2) == full_column[:2]


def test_late_arriving_fetch_splits_existing_validity_period(spark, tmp_path, out):
    fetches = [
        ("01", "1"),
        ("09", "1"),
        ("10", "1"),
        ("11", None),
        ("05", "0"),
        ("05", "2"),
    ]
    rows = [
        (page_id, "u", at(f"2024-01-{day}"), version and make_download_page(version))
        for page_id, (day, version) in enumerate(fetches)
    ]
    other_url_row = (-1, "other", at("2024-01-01"), make_download_page("7"))
    for batch in ([other_url_row, *rows[:4]], rows[4:]):
        input_dir = append_table_file(tmp_path, "release_pages", batch)
        periods = pages.release_version_history(spark, input_dir, out).toArrow()
    assert collect_sorted_rows(periods) == [
        ("other", at("2024-01-01"), None, "7", 1),
        ("u", at("2024-01-01"), at("2024-01-05"), "1", 1),
        ("u", at("2024-01-05"), at("2024-01-09"), "2", 1),
        ("u", at("2024-01-09"), None, "1", 2),
    ]
    assert_same_table(pages.release_version_history(spark, input_dir, out), periods)
