import json
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object

from feedops.defaults import CHECK_DATE, FAMILIES
from feedops.plans import refresh
from feedops.plans import refresh_sql as sql
from feedops.plans.archives import BLOCK_SCHEMA
from feedops.plans.freshness import (
    check_report,
    dataset_table,
    get_local_versions,
    refresh_plan,
)
from feedops.plans.history import (
    current_status,
    history_report,
    latest_status_by_type,
    logged_status,
    recent_updates,
    status_report,
)
from feedops.plans.refresh import (
    advance_versions,
    compact_mirror,
    ftp_refresh,
    read_current_files,
    read_current_snapshots,
    nightly_refresh,
    refresh_backfill,
    run_families,
    sms_refresh,
    store_due_snapshots,
    store_snapshots,
    triggered_refresh,
)
from feedops.sources.folders import read_current_rows, list_active_loads
from tests import brute_force
from tests.awkward import (
    START,
    make_poll_response,
    timestamp_at,
    make_sidecar,
    write_tables,
    make_zip,
)
from tests.comparison import assert_rows, run_sql
from tests.failures import dying_after_writes

OLD, NEW = timestamp_at(0), timestamp_at(60)


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    """Write input tables with one successful and one failing feed download per family."""
    family_by_feed = {
        "Good": "socrata",
        "Lost": "socrata",
        "Crash": "ftp",
        "Cut": "ftp",
        "Marks": "sms",
        "Page": "sms",
    }
    monthly_feeds = [
        feed for feed, family in family_by_feed.items() if family != "socrata"
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        feeds=[(feed, family, "") for feed, family in family_by_feed.items()],
        feed_metadata=[
            (1, "Good", START, 200, make_poll_response(NEW)),
            (2, "Lost", START, 200, make_poll_response(NEW)),
        ],
        feed_state=[
            (7, "Good", datetime(2999, 1, 1), make_sidecar(OLD)),
            (8, "Lost", START, make_sidecar(OLD)),
        ],
        csv_snapshots=[
            ("Good", NEW, START, "new"),
            ("Good", NEW, START, "new"),
            ("Lost", NEW, START, None),
        ],
        file_manifest=[
            (feed, side, name, 1, None)
            for feed in monthly_feeds
            for side, name in [
                ("remote", f"{feed}_2025Mar.zip"),
                ("local", f"{feed}_2025Jan.zip"),
                ("local", "notes"),
            ]
        ],
        archives=[
            (
                "Crash",
                "Crash_2025Jan.zip",
                START,
                None,
                None,
                make_zip(("2025Jan_Crash.txt", "january")),
            ),
            (
                "Crash",
                "Crash_2025Mar.zip",
                START,
                None,
                None,
                make_zip(("2025Mar_Crash.txt", "march")),
            ),
            (
                "Cut",
                "Cut_2025Jan.zip",
                START,
                None,
                None,
                make_zip(("2025Jan_Cut.txt", "kept")),
            ),
            ("Cut", "Cut_2025Mar.zip", START, None, None, None),
            (
                "Marks",
                "Marks_2025Mar.zip",
                START,
                200,
                None,
                make_zip(("other.txt", "")),
            ),
            ("Page", "Page_2025Mar.zip", START, 200, "text/html", make_zip()),
        ],
        update_history=[(41, None, "ada", "ftp", "success", START, None)],
    )


def read_extracted_members(spark, store):
    return read_current_rows(
        spark, f"{store}/extracted", BLOCK_SCHEMA, ["feed"]
    ).filter(col("outcome") == "extracted")


def content(spark, store) -> list[list]:
    commits = spark.read.parquet(*list_active_loads(spark, f"{store}/socrata/commits"))
    tables = (
        read_current_snapshots(spark, store),
        commits,
        read_current_files(spark, store),
        read_extracted_members(spark, store),
    )
    return [sorted(table.collect(), key=repr) for table in tables]


def volume_full(*_):
    raise OSError("volume full")


def test_nightly_refresh_combines_family_and_extraction_results(spark, tables_dir):
    extracted_archives = {
        (archive.feed, archive.name)
        for archive in brute_force.read_landed_archives(tables_dir)
        if archive.outcome == "extracted"
    }
    expected = []
    for feed, outcome, _, local_version, *_ in run_sql(tables_dir, sql.SOCRATA_REFRESH)[
        1
    ]:
        outcome = "failed" if outcome.endswith("failed") else outcome
        expected.append(
            (
                feed,
                "socrata",
                outcome,
                local_version and local_version.isoformat(timespec="seconds"),
                None,
                True,
            )
        )
    for family, statement in (("sms", sql.SMS_REFRESH), ("ftp", sql.FTP_REFRESH)):
        for feed, _, _, outcome, local_file, *_ in run_sql(tables_dir, statement)[1]:
            expected.append(
                (
                    feed,
                    family,
                    outcome.replace("no_remote", "no_update"),
                    local_file,
                    (feed, local_file) in extracted_archives,
                    True,
                )
            )
    assert_rows(nightly_refresh(spark, tables_dir), expected)


def test_refresh_replaces_only_fetched_data_and_is_idempotent(
    spark, frame, fleet, store, stored
):
    started_at = datetime.now(UTC)
    old_snapshots = frame(
        "csv_snapshots", [("Good", OLD, START, "old"), ("Lost", OLD, START, "old")]
    )
    store_snapshots(old_snapshots, old_snapshots.select("feed", "version_ts"), store)
    nightly_refresh(spark, fleet, store)

    assert_rows(
        read_current_snapshots(spark, store).select("feed", "body"),
        [("Good", b"new"), ("Lost", b"old")],
    )
    assert_rows(
        get_local_versions(stored("socrata/commits")).select("feed", "local_ts"),
        [("Good", NEW), ("Lost", OLD)],
    )
    expected_files = {
        "Crash": ["Crash_2025Mar.zip"],
        "Cut": ["Cut_2025Jan.zip", "notes"],
    }
    expected_files |= {
        "Marks": ["Marks_2025Mar.zip", "notes"],
        "Page": ["Page_2025Jan.zip", "notes"],
    }
    listing_df = stored("ftp/listing").unionByName(stored("sms/listing"))
    assert_rows(
        listing_df.select("feed", "file_name"),
        [(feed, name) for feed in expected_files for name in expected_files[feed]],
    )
    assert_rows(
        read_extracted_members(spark, store).select("target_name", "content"),
        [("2025Mar_Crash.txt", b"march"), ("2025Jan_Cut.txt", b"kept")],
    )
    for family, feed in zip(FAMILIES, ["Lost", "Page", "Cut"], strict=True):
        assert_rows(
            stored(f"{family}/outcomes").dropna(subset="error").select("feed"),
            [(feed,)],
        )

    first_run_content = content(spark, store)
    assert not any(
        row.run_updated for row in nightly_refresh(spark, fleet, store).collect()
    )
    assert content(spark, store) == first_run_content

    compact_mirror(spark, store)
    assert content(spark, store) == first_run_content
    assert_rows(
        stored("socrata/snapshots").select("feed", "body"),
        [("Good", b"new"), ("Lost", b"old")],
    )
    assert_rows(
        stored("ftp/archives").select("file_name"),
        [("Crash_2025Mar.zip",), ("Cut_2025Jan.zip",)],
    )
    seed_entry, *entries = stored("history").orderBy("seq").collect()
    assert seed_entry.seq == 41
    assert [(entry.update_type, entry.status) for entry in entries] == [
        (family, status)
        for final_status in ("success", "no_update")
        for family in FAMILIES
        for status in ("updating", final_status)
    ]
    assert all(
        started_at <= entry.ts.replace(tzinfo=UTC) <= datetime.now(UTC)
        for entry in entries
    )


def test_failed_family_is_logged_and_completed_by_next_run(
    spark, fleet, store, stored, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "record_versions", volume_full)
        summary_df = triggered_refresh(spark, fleet, store, ["socrata", "ftp"])
    assert_rows(
        summary_df,
        [
            ("socrata", 0, False, "failed", 2),
            ("sms", 0, False, None, 0),
            ("ftp", 1, True, "success", 3),
        ],
    )

    entries = stored("history").orderBy("seq").collect()
    run_id = entries[-1].run_id
    assert run_id
    assert [(entry.seq, entry.run_id, entry.status) for entry in entries] == [
        (41, None, "success"),
        (42, run_id, "updating"),
        (43, run_id, "failed"),
        (44, run_id, "updating"),
        (45, run_id, "success"),
    ]
    assert [json.loads(entries[index].details) for index in (2, 4)] == [
        {"error": "volume full"},
        {"updated": True},
    ]
    assert_rows(
        get_local_versions(stored("socrata/commits")).select("local_ts"),
        [(OLD,), (OLD,)],
    )

    advance_versions(store_due_snapshots(spark, fleet, store), store)
    assert len(list_active_loads(spark, f"{store}/socrata/snapshots")) == 1
    assert_rows(
        get_local_versions(stored("socrata/commits")).select("feed", "local_ts"),
        [("Good", NEW), ("Lost", OLD)],
    )

    paths_before = set(Path(store).rglob("*"))
    advance_versions(store_due_snapshots(spark, fleet, store), store)
    assert set(Path(store).rglob("*")) == paths_before


def test_family_failure_marks_feeds_failed_and_keeps_local_versions(
    spark, fleet, monkeypatch
):
    monkeypatch.setattr(refresh, "check_files", volume_full)
    old_version = OLD.isoformat()
    new_version = NEW.isoformat()
    expected_monthly = [
        (feed, "failed", f"{feed}_2025Jan.zip", feed[0] == "C")
        for feed in ("Crash", "Cut", "Marks", "Page")
    ]
    outcomes = nightly_refresh(spark, fleet).select(
        "feed", "outcome", "held", "extracted"
    )
    assert_rows(
        outcomes,
        [
            ("Good", "updated", new_version, None),
            ("Lost", "failed", old_version, None),
            *expected_monthly,
        ],
    )

    monkeypatch.setattr(refresh, "check_versions", volume_full)
    outcomes = nightly_refresh(spark, fleet).select(
        "feed", "outcome", "held", "extracted"
    )
    assert_rows(
        outcomes,
        [
            ("Good", "failed", old_version, None),
            ("Lost", "failed", old_version, None),
            *expected_monthly,
        ],
    )


def test_rerun_stores_and_extracts_nothing_even_for_stale_feeds(
    spark, recorded, store, stored
):
    def get_row_counts() -> list[int]:
        tables = [
            "socrata/snapshots",
            "socrata/commits",
            "sms/archives",
            "ftp/archives",
            "ftp/listing",
            "extracted",
        ]
        return [stored(table).count() for table in tables]

    first_run_rows = nightly_refresh(spark, recorded, store).collect()
    first_run_counts = get_row_counts()
    second_run_df = nightly_refresh(spark, recorded, store)
    assert get_row_counts() == first_run_counts
    assert_rows(
        second_run_df.select("feed", "held", "extracted"),
        [(row.feed, row.held, row.extracted) for row in first_run_rows],
    )
    assert_rows(
        second_run_df.filter(col("outcome") == "updated").select("family").distinct(),
        [("ftp",)],
    )


def test_reports_reflect_mirror_state_after_refresh(spark, fleet, store, monkeypatch):
    monkeypatch.setattr("feedops.sources.folders.COMPACT_FROM_LOADS", 2)
    seconds = count(1)
    run_kwargs = {
        "store": store,
        "worker": "bo",
        "clock": lambda: timestamp_at(next(seconds)),
    }
    nightly_refresh(spark, fleet, **run_kwargs)
    summary_df = triggered_refresh(spark, fleet, **run_kwargs)
    assert_rows(
        summary_df.select("family", "history_entries"),
        [("socrata", 4), ("sms", 2), ("ftp", 3)],
    )
    paths_before = set(Path(store).rglob("*"))

    current_feeds = [("Good",), ("Crash",), ("Marks",)]
    assert_rows(
        refresh_plan(spark, fleet, mirror=store)
        .filter(col("reason") == "current")
        .select("feed"),
        current_feeds,
    )
    assert_rows(
        dataset_table(spark, fleet, mirror=store)
        .filter(col("status") == "Updated")
        .select("feed"),
        current_feeds,
    )
    assert_rows(
        check_report(spark, fleet, mirror=store),
        [(family, 2, 0, 1, 1) for family in FAMILIES],
    )
    assert_rows(
        logged_status(spark, fleet, mirror=store)
        .filter(col("worker") == "bo")
        .drop("worker"),
        [
            ("socrata", timestamp_at(8), "no_update", False, 4),
            ("sms", timestamp_at(4), "success", True, 2),
            ("ftp", timestamp_at(6), "success", True, 2),
        ],
    )
    assert status_report(spark, fleet, mirror=store).count() == 6
    for report in (
        current_status,
        history_report,
        latest_status_by_type,
        recent_updates,
    ):
        assert report(spark, fleet, mirror=store).agg(F.max("ts")).first()[
            0
        ] == timestamp_at(8)
    assert set(Path(store).rglob("*")) == paths_before


def test_old_files_survive_interrupted_refresh_and_are_removed_by_next_run(
    spark, tables, fleet, store, stored
):
    def get_file_names(table: str) -> set[str]:
        return {
            row.file_name
            for row in stored(table).filter(col("feed") == "Crash").collect()
        }

    local_manifest = [
        ("Crash", "local", name, 1, None) for name in ("Crash_2025Jan.zip", "notes")
    ]
    ftp_refresh(
        spark, tables(feeds=[("Crash", "ftp", "")], file_manifest=local_manifest), store
    )
    with dying_after_writes(1):
        ftp_refresh(spark, fleet, store)
    assert (get_file_names("ftp/listing"), get_file_names("ftp/archives")) == (
        {"Crash_2025Jan.zip", "notes"},
        {"Crash_2025Mar.zip"},
    )
    ftp_refresh(spark, fleet, store)
    assert get_file_names("ftp/listing") == {"Crash_2025Mar.zip"}
    assert_rows(
        read_current_files(spark, store).select("body"),
        [(make_zip(("2025Mar_Crash.txt", "march")),)],
    )


def test_families_are_checked_concurrently_in_caller_job_group_and_logged_in_order(
    spark, fleet, store, stored, monkeypatch
):
    barrier = Barrier(2, timeout=60)
    sc = spark.sparkContext

    def wait_and_raise(_feeds, _listing, _archives, family, _check_date):
        barrier.wait()
        raise OSError(f"{family} in {sc.getLocalProperty('spark.jobGroup.id')}")

    monkeypatch.setattr(refresh, "check_files", wait_and_raise)
    sc.setLocalProperty("spark.jobGroup.id", "night")
    try:
        run_families(spark, fleet, store, ["ftp", "sms", "ftp"], CHECK_DATE)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    history_df = (
        stored("history")
        .filter(col("seq") > 41)
        .select("seq", "status", get_json_object("details", "$.error"))
    )
    start_entries = [(42, "updating", None), (44, "updating", None)]
    assert_rows(
        history_df,
        [
            *start_entries,
            (43, "failed", "ftp in night"),
            (45, "failed", "sms in night"),
        ],
    )


def test_rejects_unknown_family(spark, fleet, store):
    with pytest.raises(ValueError, match="gopher"):
        run_families(spark, fleet, store, ["gopher"], CHECK_DATE)


def test_check_date_determines_probed_file_names(spark, fleet):
    outcomes = sms_refresh(spark, fleet, check_date=date(2025, 8, 1)).select("outcome")
    assert_rows(outcomes, [("no_remote",), ("no_remote",)])


def test_backfill_stores_final_snapshots_and_versions(spark, fleet, store, stored):
    refresh_backfill(spark, fleet, store)
    assert_rows(
        read_current_snapshots(spark, store).select("feed", "version_ts", "body"),
        [("Good", NEW, b"new")],
    )
    assert_rows(
        get_local_versions(stored("socrata/commits")).select("feed", "local_ts"),
        [("Good", NEW)],
    )
    with pytest.raises(ValueError, match="empty mirror"):
        refresh_backfill(spark, fleet, store)
