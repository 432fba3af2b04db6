"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import re

import pytest

from feedops import cli
from feedops.plans.refresh import fetch_payloads
from feedops.plans.snapshots import SNAPSHOT_KEY
from tests.awkward import timestamp_at

JOBS_BY_NAME = {job.__name__: job for job in cli.JOBS}


@pytest.fixture
def plan(spark, recorded, capsys):
    def explain(job_name_or_df) -> str:
        (
            JOBS_BY_NAME[job_name_or_df](spark, recorded)
            if isinstance(job_name_or_df, str)
            else job_name_or_df
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["running_bytes", "progress_samples", "download_stalls", "watchdog_verdicts"],
)
def test_deduplication_windowing_and_throttling_share_one_shuffle_and_sort(plan, name):
    operator_names = operators(plan(name))
    assert (operator_names.count("Exchange"), operator_names.count("Sort")) == (1, 1)


def test_limits_are_applied_before_shuffle(plan):
    assert operators(plan("recent_updates")).count("WindowGroupLimit") == 2
    assert "TakeOrderedAndProject" in operators(plan("history_report"))


def test_catalogue_audit_prunes_payload_columns(plan):
    assert not re.search(r"ReadSchema: .*(body|sidecar)", plan("catalogue_audit"))


def test_refresh_plan_pushes_candidate_month_filter_down_to_archive_scans(
    plan, settings
):
    settings("spark.sql.maxMetadataStringLength", 2000)
    pushed_filters = re.findall(
        r"archives\.parquet\]\nPushedFilters: (.*)", plan("refresh_plan")
    )
    assert pushed_filters and all(
        "StringEndsWith(file_name,_2025Mar.zip)" in filters
        for filters in pushed_filters
    )


def test_payloads_are_not_aggregated_or_hashed_before_semi_join(
    spark, recorded, store, plan, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    snapshots_df = spark.read.parquet(f"{recorded}/csv_snapshots.parquet")
    plan_text = plan(
        fetch_payloads(
            snapshots_df,
            snapshots_df.select(*SNAPSHOT_KEY).limit(3),
            SNAPSHOT_KEY,
            store,
        )
    )
    assert not any("Aggregate" in name for name in operators(plan_text))
    assert plan_text.index("sha2(") > plan_text.index("Join type: LeftSemi")


def test_snapshot_changes_shuffles_snapshot_text_once(plan, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan("snapshot_changes")
    )
    assert (
        sum(
            bool(re.search(r"\b(body|block|first)#", columns))
            for columns in shuffle_inputs
        )
        == 1
    )


def test_poll_responses_and_version_files_are_parsed_once(plan):
    assert plan("poll_versions").count("from_json(") == 1
    assert plan("refresh_lag").count("from_json(") == 2


@pytest.mark.parametrize(
    "name",
    [
        "heartbeat_gaps",
        "downloads_hit_by_outage",
        "missed_nightly_runs",
        "candidate_month_probes",
    ],
)
def test_time_range_queries_avoid_cartesian_and_nested_loop_joins(plan, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        operators(plan(name))
    )


@pytest.fixture
def hot_listing(tables, settings) -> str:
    """Write a skewed manifest where one of 1,000 feeds has a third of the files, and disable broadcast joins."""
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k")
    feeds = [(f"Crash{i}", "ftp", "") for i in range(1000)]
    feed_names = (f"Crash{i % 1000 if i % 3 else 0}" for i in range(60_000))
    files = [
        (feed, "remote", f"{feed}_2025Jan.zip.{i}", i, timestamp_at(0))
        for i, feed in enumerate(feed_names)
    ]
    return tables(feeds=feeds, file_manifest=files)


def test_hot_key_triggers_skew_join(spark, hot_listing, plan):
    result_df = JOBS_BY_NAME["file_name_months"](spark, hot_listing)
    assert len(result_df.collect()) == 60_000
    assert "skew=true" in plan(result_df)


def test_hot_key_is_aggregated_before_join_when_possible(spark, hot_listing, plan):
    result_df = JOBS_BY_NAME["newest_files"](spark, hot_listing)
    operator_names = operators(plan(result_df))
    assert not any(
        "Aggregate" in name
        for name in operator_names[operator_names.index("SortMergeJoin") :]
    )
    assert len(result_df.collect()) == 1000
