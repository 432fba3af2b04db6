"""Test that streams retry unreadable files without losing or duplicating data."""

import shutil
import time
import uuid
from pathlib import Path

from feedops.plans.faults import read_faults
from feedops.sources.folders import read_current_rows
from feedops.streaming import mirror
from tests.awkward import timestamp_at, make_zip
from tests.comparison import assert_rows
from tests.failures import dying_after_writes
from tests.test_faults import make_unreadable, restore_file
from tests.test_linked_payloads import (
    AVAILABLE_NOW_TRIGGER,
    digest,
    externalize_payloads,
)


def copy_table_to_inbox(tables_dir: str, table: str, inbox: Path) -> None:
    (inbox / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    shutil.copy(
        f"{tables_dir}/{table}.parquet",
        inbox / f"{table}.parquet" / f"{uuid.uuid4().hex}.parquet",
    )


def faults(spark, store: str):
    return read_faults(spark, store).select("feed", "file", "failed_runs", "resolution")


def test_unreadable_snapshot_is_retried_until_stored_or_superseded(
    spark, tables, tmp_path, store
):
    feed_names = ["Good", "Late", "Never", "Overtaken", "Retired"]
    inbox = tmp_path / "inbox"
    tables_dir = tables(
        feeds=[(feed, "socrata", "") for feed in feed_names[:-1]],
        csv_snapshots=[
            (feed, timestamp_at(1), timestamp_at(9), feed) for feed in feed_names * 2
        ]
        + [("Good", timestamp_at(0), timestamp_at(9), "Older")],
    )
    externalize_payloads(tables_dir, tmp_path / "files")
    unreadable_files = {
        body: tmp_path / "files" / digest(body.encode())
        for body in [*feed_names[1:], "Older"]
    }
    for file in unreadable_files.values():
        make_unreadable(file)
    copy_table_to_inbox(tables_dir, "csv_snapshots", inbox)
    mirror.follow_snapshots(
        spark, str(inbox), store, tables_dir, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()

    restore_file(unreadable_files["Late"], b"Late")
    copy_table_to_inbox(
        tables(
            csv_snapshots=[("Overtaken", timestamp_at(2), timestamp_at(9), "Newer")]
        ),
        "csv_snapshots",
        inbox,
    )
    mirror.follow_snapshots(
        spark, str(inbox), store, tables_dir, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()

    stored_df = (
        mirror.summarise_snapshots(spark, store, tables_dir)
        .select("feed", "stored_sha256")
        .dropna()
    )
    assert_rows(
        stored_df,
        [
            ("Good", digest(b"Good")),
            ("Late", digest(b"Late")),
            ("Overtaken", digest(b"Newer")),
        ],
    )
    version = timestamp_at(1).isoformat()
    assert_rows(
        faults(spark, store),
        [
            ("Late", version, 1, "succeeded"),
            ("Never", version, 2, None),
            ("Overtaken", version, 1, "superseded"),
        ],
    )


def test_unreadable_archive_is_extracted_exactly_once_after_recovery(
    spark, tables, tmp_path, store
):
    bodies = {
        feed: make_zip((f"2025Mar_{feed}.txt", feed))
        for feed in ("Good", "Brief", "Late", "Never")
    }
    file_names = {feed: f"{feed}_2025Mar.zip" for feed in bodies}
    inbox = tmp_path / "inbox"
    tables_dir = tables(
        feeds=[(feed, "ftp", "") for feed in bodies],
        archives=[
            (feed, file_names[feed], timestamp_at(0), None, None, body)
            for feed, body in bodies.items()
        ],
    )
    externalize_payloads(tables_dir, tmp_path / "files")
    unreadable_files = {
        feed: tmp_path / "files" / digest(body)
        for feed, body in bodies.items()
        if feed != "Good"
    }
    for file in unreadable_files.values():
        make_unreadable(file)
    copy_table_to_inbox(tables_dir, "archives", inbox)

    def run_stream() -> None:
        mirror.follow_archives(
            spark, str(inbox), store, tables_dir, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    # The first run crashes after recording its faults but before queuing them for retry.
    with dying_after_writes(2):
        run_stream()
    restore_file(unreadable_files["Brief"], bodies["Brief"])
    run_stream()
    # No new input arrives. This run crashes after completing all writes, so the next run replays its batch.
    restore_file(unreadable_files["Late"], bodies["Late"])
    with dying_after_writes(3):
        run_stream()
    run_stream()

    lines = (
        read_current_rows(spark, f"{store}/lines", mirror.STREAMED_LINES_SCHEMA, [])
        .select("line")
        .dropna()
    )
    assert_rows(lines, [("Good",), ("Brief",), ("Late",)])
    assert_rows(
        mirror.summarise_extractions(spark, store),
        [
            *((feed, 1, 0, 1, file_names[feed]) for feed in ("Good", "Brief", "Late")),
            ("Never", 0, 1, 0, None),
        ],
    )
    assert_rows(
        faults(spark, store).drop("failed_runs"),
        [
            (feed, file_names[feed], None if feed == "Never" else "succeeded")
            for feed in unreadable_files
        ],
    )


def test_idle_stream_retries_unreadable_file_automatically(
    spark, tables, tmp_path, store
):
    body = make_zip(("2025Mar_T.txt", "line"))
    inbox = tmp_path / "inbox"
    tables_dir = tables(
        feeds=[("T", "ftp", "")],
        archives=[("T", "T_2025Mar.zip", timestamp_at(0), None, None, body)],
    )
    externalize_payloads(tables_dir, tmp_path / "files")
    make_unreadable(tmp_path / "files" / digest(body))
    copy_table_to_inbox(tables_dir, "archives", inbox)
    query = mirror.follow_archives(spark, str(inbox), store, tables_dir, retry_s=0.5)

    def await_fault(resolution: str | None) -> None:
        deadline = time.monotonic() + 180
        while [fault.resolution for fault in faults(spark, store).collect()] != [
            resolution
        ]:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    try:
        await_fault(None)
        restore_file(tmp_path / "files" / digest(body), body)
        await_fault("succeeded")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        mirror.summarise_extractions(spark, store), [("T", 1, 0, 1, "T_2025Mar.zip")]
    )
