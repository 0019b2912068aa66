"""Tests for deduplicating redelivered responses and the shuffles this requires."""

import re

import pytest

from airgauge import schemas
from airgauge.operators.redeliveries import deduplicate_by_key
from airgauge.operators.responses import extract_valid_readings
from airgauge.sources.files import scan_responses
from airgauge.sources.tables import read_table
from tests.support import make_df, append_table_file, reply, result, collect_sorted_rows

RESPONSES = [
    reply(response_id, result(), result(driver="2.0", good=1))
    for response_id in range(2_000)
]
DUPLICATE_RESPONSES = RESPONSES[::100] + [RESPONSES[7]] * 1_000
ID_COUNT_COLUMNS = {"repeated_id", "min", "count"}


@pytest.fixture
def landed(tmp_path):
    append_table_file(tmp_path, "kpi_responses", RESPONSES + DUPLICATE_RESPONSES[:5])
    return append_table_file(tmp_path, "kpi_responses", DUPLICATE_RESPONSES)


def collect_shuffle_stats(df):
    """Run a query and return the output columns and row count of each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_stats = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns = set(re.findall(r"(\w+)#", node.output().toString()))
            shuffle_stats.append(
                (columns, node.metrics().apply("shuffleRecordsWritten").value())
            )
    return shuffle_stats


def test_deduplicates_rows_without_file_position_metadata(spark, out):
    null_id_responses = [reply(None, result())] * 2
    responses_df = make_df(
        spark,
        schemas.RESPONSES_SCHEMA,
        RESPONSES[:50] + DUPLICATE_RESPONSES[-9:] + null_id_responses,
    )
    responses_df.write.json(out)
    for source_df in (responses_df, scan_responses(spark, out)):
        deduplicated_df = deduplicate_by_key(source_df, "response_id")
        assert deduplicated_df.columns == responses_df.columns
        assert collect_sorted_rows(deduplicated_df, "response_id") == [(None,)] * 2 + [
            (n,) for n in range(50)
        ]


def test_deduplicates_rows_from_file_read_twice(spark, landed):
    responses_df = read_table(spark, landed, "kpi_responses")
    assert deduplicate_by_key(
        responses_df.union(responses_df), "response_id"
    ).count() == len(RESPONSES)
