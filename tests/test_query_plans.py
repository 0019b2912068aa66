"""Tests for the physical plan properties that determine whether jobs scale."""

import re
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from airgauge import cli
from airgauge.functions.text import WHITESPACE
from airgauge.sources.tables import read_kpi_type
from tests.support import make_session

JOBS = {
    name: job
    for name, job in cli.jobs().items()
    if not re.search(r"\.(steps|streams|exports|cycle)", job.__module__)
}

# Only HTML parsing, the frequent-items summary and the rating solver need Python, all via Arrow.
PAGE_JOBS_PATTERN = (
    "vintage|enriched|dashboard|impact|catalog|release|outdated|recommendation"
)
PYTHON_ALLOWED_PATTERN = re.compile(f"{PAGE_JOBS_PATTERN}|heavy_hitters|head_to_head")

INITIAL_PLAN_PATTERN = re.compile(
    r"^(.*)\+- == Initial Plan ==\n(\1   .*\n)*", re.MULTILINE
)

# Streaming queries clone the session, so they inherit this setting.
JOB_SETTING = "airgauge.test.job"

NO_AUTO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module")
def plan_of(spark, tiny_dir):
    """Yield a function that runs a job and returns the final plans of its result and checkpoints."""
    original_checkpoint = DataFrame.checkpoint
    plans = defaultdict(list)

    def record_plan(df):
        # Strip the WHITESPACE literal, which would split a plan node across multiple lines.
        plan = (
            df._jdf.queryExecution().executedPlan().toString().replace(WHITESPACE, "")
        )
        plans[df.sparkSession.conf.get(JOB_SETTING, "")].append(
            INITIAL_PLAN_PATTERN.sub("", plan)
        )

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        record_plan(df)
        return checkpointed_df

    @cache
    def capture_job_plans(name, may_broadcast):
        label = f"{name} {may_broadcast}"
        session = make_session(spark, NO_AUTO_BROADCAST_SETTINGS | {JOB_SETTING: label})
        if may_broadcast:
            session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        result_df = cli.jobs()[name](session, tiny_dir)
        result_df.collect()
        record_plan(result_df)
        return "".join(plans[label])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", checkpoint_and_record)
        # Apply the default outside @cache, which keys omitted and explicit arguments differently
        # and would record the same job twice.
        yield lambda name, may_broadcast=False: capture_job_plans(name, may_broadcast)


@pytest.mark.parametrize("name", JOBS)
def test_jobs_avoid_cartesian_products_and_single_partition_bottlenecks(
    ahead, plan_of, name
):
    plan = ahead(plan_of)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    assert PYTHON_ALLOWED_PATTERN.search(name) or not re.search(
        "Arrow|Pandas|Python", plan
    )
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate" in child_node


@pytest.mark.parametrize(
    "name, table",
    [
        ("account_versus_fleet", "telemetry"),
        ("similar_account_fleets", "telemetry"),
        ("poor_driver_prediction", "telemetry"),
        ("manufacturer_share", "_history"),
        ("dashboard_refresh", "snapshot_files"),
        ("impact_report_from_files", "report_files"),
    ],
)
def test_reused_table_is_scanned_once(plan_of, name, table):
    assert len(re.findall(rf"FileScan.*{table}\.parquet", plan_of(name))) == 1


@pytest.mark.parametrize("may_broadcast, body_scans", [(True, 1), (False, 2)])
def test_two_runs_share_response_scans(plan_of, may_broadcast, body_scans):
    """Without a broadcast, potential duplicates are scanned separately from the other responses."""
    plan = plan_of("poor_report_sync", may_broadcast)
    scans = re.findall(r"FileScan.*kpi_responses\.parquet.*", plan)
    assert sorted("body" in scan for scan in scans) == [False] + [True] * body_scans


@pytest.mark.parametrize(
    "name",
    [
        "response_flatten",
        "daily_snapshot",
        "dashboard_refresh",
        "union_feeds",
        "attach_account",
        "export_telemetry_snapshots",
        "stream_response_ingest",
        "stream_daily_snapshot",
        "stream_closed_days",
    ],
)
def test_only_aggregated_or_salted_rows_are_shuffled_by_account(ahead, plan_of, name):
    account_shuffles = re.findall(
        r"Exchange hashpartitioning\(account_id#\d+, (.*)\n(.*)", ahead(plan_of)
    )
    assert account_shuffles
    for remaining_args, child_node in account_shuffles:
        is_account_lookup = re.search(
            r"Filter isnotnull\(account_id#\d+\)$", child_node
        )
        assert (
            not remaining_args[0].isdigit()
            or is_account_lookup
            or "sum(good_sum" in child_node
        )


def test_envelope_filters_are_pushed_down_to_response_scans(spark, tiny_dir, plan_of):
    scans = re.findall(
        r"FileScan.*kpi_responses\.parquet.*", plan_of("find_poor_drivers")
    )
    assert ["body" in scan for scan in scans] == [False, True, True]
    for scan in scans:
        assert f"EqualTo(kpi_type,{read_kpi_type(spark, tiny_dir)})" in scan
        assert "LessThan(status,400)" in scan
        assert (
            "GreaterThanOrEqual(observed_at" in scan and "LessThan(observed_at" in scan
        )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("account_fetch_health", "body"),
        ("account_critical_time", "provider"),
        ("account_reporting_gaps", "good_sum"),
        ("history_critical_time", "adapter"),
        ("driver_scorecard", "pct_label"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, unread):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert read_schemas and unread not in "".join(read_schemas)
