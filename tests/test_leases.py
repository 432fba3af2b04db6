"""Tests that store leases enforce a single writer across threads and processes."""

import json
import os
import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feedops.plans.accounts import compare_runs
from feedops.plans.monitor import find_latest_run
from feedops.plans.refresh import socrata_refresh, triggered_refresh
from feedops.sources import leases
from feedops.sources.folders import new_load_path
from feedops.sources.leases import (
    EXPIRY_SETTING,
    WAIT_SETTING,
    LeaseLostError,
    StoreBusyError,
    lease,
)
from tests.awkward import make_poll_response, timestamp_at
from tests.comparison import assert_rows

# Acquires a store's lease without starting Spark, prints "held", and renews the lease until the process is killed.
SUBPROCESS_SCRIPT = """
import sys, threading
from types import SimpleNamespace
from feedops.sources import leases
session = SimpleNamespace(conf={leases.EXPIRY_SETTING: "3"}, sparkContext=SimpleNamespace(applicationId="other-app"))
taken = leases._Lease(session, "file:" + sys.argv[1])
taken.acquire(0)
print("held", flush=True)
taken.renew_until(threading.Event())
"""


def test_lease_serializes_threads_and_is_cleaned_up(spark, store):
    active_writers = []

    def write(_) -> int:
        with lease(spark, store), lease(spark, store):
            active_writers.append(None)
            time.sleep(0.02)
            writer_count = len(active_writers)
            active_writers.pop()
        return writer_count

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(write, range(18))) == [1] * 18
    assert not list(Path(store, "_lease").iterdir())


def test_lease_held_by_another_process_blocks_writers_until_it_dies(
    spark, tables, store, settings
):
    command = [sys.executable, "-c", SUBPROCESS_SCRIPT, store]
    repo_root = Path(__file__).parents[1]
    with subprocess.Popen(
        command, cwd=repo_root, stdout=subprocess.PIPE
    ) as lease_holder:
        try:
            assert lease_holder.stdout.readline().strip() == b"held"
            settings(WAIT_SETTING, 4)
            with pytest.raises(StoreBusyError, match="is being written by"):
                socrata_refresh(spark, tables(), store)
            assert os.listdir(store) == ["_lease"]
        finally:
            lease_holder.kill()
    settings(WAIT_SETTING, 60)
    with lease(spark, store):
        assert sorted(os.listdir(f"{store}/_lease")) == ["000000000", "000000001"]


def test_writer_with_expired_lease_fails_before_next_load(
    spark, store, settings, monkeypatch
):
    settings(EXPIRY_SETTING, 0.3)
    monkeypatch.setattr(leases._Lease, "renew_until", lambda *_: None)
    with pytest.raises(LeaseLostError), lease(spark, store):
        time.sleep(0.4)
        new_load_path(spark, f"{store}-other/history")
        with pytest.raises(LeaseLostError):
            new_load_path(spark, f"{store}/history")


def test_concurrent_run_waits_for_active_run_and_uses_its_state(
    spark, tables, store, stored
):
    feeds = [(feed, "socrata", "") for feed in ("Once", "Twice")]
    polls = [
        (1, "Once", timestamp_at(1), 200, make_poll_response(timestamp_at(1))),
        (2, "Twice", timestamp_at(1), 200, make_poll_response(timestamp_at(1))),
    ]
    inputs = {
        "feeds": feeds,
        "csv_snapshots": [
            ("Once", timestamp_at(1), timestamp_at(9), "1"),
            ("Twice", timestamp_at(1), timestamp_at(9), "1"),
            ("Twice", timestamp_at(2), timestamp_at(9), "22"),
        ],
        "update_history": [
            (41, None, "ada", "socrata", "success", timestamp_at(0), "{}")
        ],
    }
    second_tables_dir = tables(
        feed_metadata=[
            *polls,
            (3, "Twice", timestamp_at(2), 200, make_poll_response(timestamp_at(2))),
        ],
        **inputs,
    )
    with ThreadPoolExecutor(1) as pool:
        first_run = pool.submit(
            triggered_refresh, spark, tables(feed_metadata=polls, **inputs), store
        )
        while find_latest_run(spark, store) is None:
            assert not first_run.done()
            time.sleep(0.01)
        triggered_refresh(spark, second_tables_dir, store)
        first_run.result()

    assert_rows(
        compare_runs(spark, store, first=1, second=2),
        [
            ("Once", "socrata", True, False, timestamp_at(1).isoformat(), 1, 1, 5),
            ("Twice", "socrata", True, True, timestamp_at(2).isoformat(), 2, 2, 5),
        ],
    )
    entries = stored("history").orderBy("seq").collect()
    assert [entry.seq for entry in entries] == [41, 42, 43, 44, 45]
    assert (
        entries[1].run_id == entries[2].run_id != entries[3].run_id == entries[4].run_id
    )
    assert [json.loads(entry.details).get("updated") for entry in entries] == [
        None,
        None,
        True,
        None,
        True,
    ]
