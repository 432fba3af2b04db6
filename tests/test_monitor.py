"""Tests for the download progress events and heartbeats that a refresh emits while running."""

import io
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from feedops.plans.accounts import monitored_refresh
from feedops.plans.accounts_sql import REPORTED_DOWNLOADS
from feedops.plans.freshness import dataset_table
from feedops.plans.history import current_status
from feedops.plans.liveness import heartbeat_gaps
from feedops.plans.monitor import (
    finish_downloads,
    find_latest_run,
    monitored_run,
    run_pulse,
)
from feedops.sources import landing, live_logs
from tests.awkward import make_poll_response, timestamp_at
from tests.comparison import assert_matches_sql, assert_rows


class StalledTransfer(io.BytesIO):
    """Byte stream that delays each read and blocks after the first chunk until the `signal` file exists."""

    def __init__(self, content: bytes, signal: Path):
        super().__init__(content)
        self.signal = signal

    def read(self, length: int) -> bytes:
        time.sleep(0.6)
        while self.tell() and not self.signal.exists():
            time.sleep(0.1)
        return super().read(length)


def read_events(run_dir: str) -> list[tuple]:
    files = Path(run_dir.removeprefix("file:"), "progress.parquet").glob("*.parquet")
    rows = (row for file in files for row in pq.read_table(file).to_pylist())
    return sorted(
        (row["feed"], row["seq"], row["kind"], row["chunk_bytes"]) for row in rows
    )


def test_each_due_download_reports_bytes_with_recent_heartbeat(spark, tables_dir):
    downloads_df = monitored_refresh(spark, tables_dir).cache()
    assert_matches_sql(
        downloads_df.drop("duration_s", "mb_per_s", "beat_age_s"),
        tables_dir,
        REPORTED_DOWNLOADS,
    )
    for row in downloads_df.collect():
        assert row.duration_s >= 0 and 0 <= row.beat_age_s <= 20
        assert row.mb_per_s == pytest.approx(
            row.total_bytes / 2**20 / max(row.duration_s, 0.1)
        )


def test_reports_show_in_progress_download(spark, tables, tmp_path, store, monkeypatch):
    signal_file = tmp_path / "go-on"
    chunk_size = 2**20
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    monkeypatch.setattr(
        landing, "open_payload", lambda body, _: StalledTransfer(body, signal_file)
    )
    tables_dir = tables(
        feeds=[("Roll", "socrata", "")],
        feed_metadata=[
            (1, "Roll", timestamp_at(9), 200, make_poll_response(timestamp_at(0)))
        ],
        csv_snapshots=[
            ("Roll", timestamp_at(0), timestamp_at(9), "é" * (chunk_size + 1))
        ],
    )
    with ThreadPoolExecutor(1) as pool:
        refresh_future = pool.submit(
            monitored_refresh, spark, tables_dir, store, worker="ada"
        )
        try:
            while not (
                find_latest_run(spark, store)
                and len(read_events(find_latest_run(spark, store))) == 2
            ):
                assert not refresh_future.done()
                time.sleep(0.1)
            assert_rows(
                dataset_table(spark, tables_dir, mirror=store).select("status", "mb"),
                [("Updating", 1.0)],
            )
            status_df = current_status(spark, tables_dir, mirror=store).select(
                "worker", "status", "feed", "mb"
            )
            assert_rows(status_df, [("ada", "downloading", "Roll", 1.0)])
            assert_rows(
                run_pulse(spark, store).select("worker", "verdict"), [("ada", "alive")]
            )
        finally:
            signal_file.touch()
        assert_rows(
            refresh_future.result().select("outcome", "events", "total_bytes"),
            [("updated", 5, 2 * chunk_size + 2)],
        )

    run_dir = find_latest_run(spark, store)
    expected_events = [
        ("start", None),
        ("chunk", chunk_size),
        ("chunk", chunk_size),
        ("chunk", 2),
        ("finish", None),
    ]
    assert read_events(run_dir) == [
        ("Roll", seq, *event) for seq, event in enumerate(expected_events)
    ]
    assert_rows(
        dataset_table(spark, tables_dir, mirror=store).select("status", "mb"),
        [("Updated", None)],
    )
    assert_rows(run_pulse(spark, store).select("verdict"), [("ended",)])
    assert heartbeat_gaps(spark, run_dir, limit_s=5).isEmpty()


def test_retry_does_not_duplicate_events_and_interrupted_download_gets_finish_event(
    spark, store, monkeypatch
):
    with monitored_run(spark, store, "r", "ada", 0.2) as run:
        progress = run.progress("ftp")
        with monkeypatch.context() as patch:
            patch.setattr(
                live_logs,
                "TaskContext",
                SimpleNamespace(get=lambda: SimpleNamespace(partitionId=int)),
            )
            attempt_events = [
                ("A", 0, "start"),
                ("A", 1, "finish"),
                ("B", 0, "start"),
                ("B", 1, "chunk", 7),
            ]
            for events in (attempt_events[:3], attempt_events):
                with progress.open("files") as reporter:
                    for event in events:
                        reporter.report(*event)
        finish_downloads(
            spark.createDataFrame([("A",), ("B",), ("C",)], "feed string"), progress
        )
    start_finish_events = [
        (feed, seq, kind, None)
        for feed in "AC"
        for seq, kind in enumerate(["start", "finish"])
    ]
    interrupted_events = [
        ("B", 0, "start", None),
        ("B", 1, "chunk", 7),
        ("B", 2, "finish", None),
    ]
    assert read_events(run.folder) == sorted(start_finish_events + interrupted_events)


def test_run_emits_heartbeats_until_failure_and_is_then_reported_dead(spark, store):
    assert run_pulse(spark, store).isEmpty()
    with pytest.raises(OSError, match="died"), monitored_run(
        spark, store, "r", "ada", 0.05
    ) as run:
        time.sleep(1)
        raise OSError("died on purpose")
    heartbeat_times = sorted(
        row.ts
        for row in spark.read.parquet(f"{run.folder}/heartbeats.parquet").collect()
    )
    assert 5 < len(heartbeat_times) <= 23 and all(
        earlier < later for earlier, later in pairwise(heartbeat_times)
    )
    assert_rows(run_pulse(spark, store, limit_s=0.001).select("verdict"), [("dead",)])
