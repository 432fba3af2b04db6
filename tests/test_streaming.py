"""Test that streaming results match the batch SQL regardless of input batching, ordering and failures."""

import random
import re
import time
from collections.abc import Callable
from datetime import timedelta
from itertools import batched, count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from feedops.defaults import AVAILABLE_NOW_TRIGGER
from feedops.plans.downloads_sql import PROGRESS_SAMPLES
from feedops.plans.freshness_sql import POLL_VERSIONS
from feedops.sources import folders
from feedops.streaming import deaths, downloads, mirror, workers
from feedops.streaming import results_sql as sql
from tests import brute_force
from tests.awkward import make_arrow_table, timestamp_at
from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tests.executions import executed_plans, count_scans
from tests.failures import dying_after_writes


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(inbox) -> Callable:
    """Return a function that atomically writes a table's rows to a new Parquet file in the inbox."""
    file_numbers = count()

    def write_input_file(table_name: str, rows: pa.Table | list[tuple]) -> None:
        table_dir = Path(inbox, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
            table_dir / ".unfinished",
        )
        (table_dir / ".unfinished").rename(table_dir / f"{next(file_numbers)}.parquet")

    return write_input_file


@pytest.fixture
def catch_up(spark, inbox, store) -> Callable:
    return lambda start_query, **options: start_query(
        spark, inbox, store, trigger=AVAILABLE_NOW_TRIGGER, **options
    ).awaitTermination()


@pytest.fixture
def rough_ride(deliver, catch_up, awkward, monkeypatch) -> Callable:
    """Return a function that streams the shuffled tables in three batches, failing and restarting during the second."""
    monkeypatch.setattr(folders, "COMPACT_FROM_LOADS", 2)

    def run_with_failure(
        start_query,
        *table_names: str,
        order=None,
        fail_after_writes: int = 1,
        **options,
    ) -> None:
        for batch_index in range(3):
            for table_name in table_names:
                rows = pq.read_table(f"{awkward}/{table_name}.parquet")
                rows, batch_size = rows.sort_by(order) if order else rows, len(
                    rows
                ) // 3 + 1
                # Ordered batches overlap to simulate a producer resending unacknowledged rows.
                deliver(
                    table_name,
                    rows.slice(
                        batch_index * batch_size, batch_size + (7 if order else 0)
                    ),
                )
            if batch_index == 1:
                with dying_after_writes(fail_after_writes):
                    catch_up(start_query, **options)
            catch_up(start_query, **options)

    return run_with_failure


def wait_for(
    condition: Callable[[], bool], meanwhile: Callable[[], None] = lambda: None
) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        meanwhile()
        time.sleep(0.3)


def test_incremental_refresh(spark, awkward, store, rough_ride, deliver, catch_up):
    rough_ride(mirror.follow_snapshots, "csv_snapshots", tables_dir=awkward)
    assert_matches_sql(
        mirror.summarise_snapshots(spark, store, awkward),
        awkward,
        sql.INCREMENTAL_REFRESH,
    )

    files_before = set(Path(store, "socrata").rglob("*"))
    deliver("csv_snapshots", pq.read_table(f"{awkward}/csv_snapshots.parquet"))
    catch_up(mirror.follow_snapshots, tables_dir=awkward)
    assert set(Path(store, "socrata").rglob("*")) == files_before


def test_archive_extraction(spark, awkward, store, deliver, catch_up, monkeypatch):
    def inject_failure(*_):
        raise SystemError("died on purpose")

    archives = pq.read_table(f"{awkward}/archives.parquet")
    deliver("archives", archives.slice(0, len(archives) // 2))
    catch_up(mirror.follow_archives, tables_dir=awkward)
    deliver("archives", archives.slice(len(archives) // 2))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="died on purpose"
    ):
        patched.setattr("feedops.plans.archives._unpack_target", inject_failure)
        catch_up(mirror.follow_archives, tables_dir=awkward)
    catch_up(mirror.follow_archives, tables_dir=awkward)
    # Delete the commit file to replay the batch, as if the job had failed between writing and committing.
    for commit_file in Path(store, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    catch_up(mirror.follow_archives, tables_dir=awkward)

    assert_rows(
        mirror.summarise_extractions(spark, store),
        brute_force.extraction_summary(awkward),
    )
    lines_df = folders.read_current_rows(
        spark, f"{store}/lines", mirror.STREAMED_LINES_SCHEMA, []
    )
    lines_df = lines_df.select("feed", "file_name", "line_no", "line").dropna()
    assert_rows(
        lines_df, [(*row[:3], row[-1]) for row in brute_force.extracted_lines(awkward)]
    )


def test_new_versions(awkward, stored, rough_ride):
    rough_ride(mirror.follow_new_versions, "feed_metadata")
    announcements = stored("announcements").collect()
    polls = run_sql(awkward, POLL_VERSIONS)[1]
    polled_versions = {
        (feed, version, poll_id) for poll_id, feed, _, version, *_ in polls if version
    }
    assert set(announcements) <= polled_versions
    assert_rows(
        [row[:2] for row in announcements], {row[:2] for row in polled_versions}
    )


def test_active_downloads(awkward, stored, rough_ride):
    rough_ride(downloads.follow_active_downloads, "progress", slice_s=1.3)
    assert_matches_sql(stored("live"), awkward, sql.ACTIVE_DOWNLOADS)


def test_feed_is_removed_from_live_table_when_download_finishes(
    stored, deliver, catch_up
):
    seconds = [0.2, 0.4, 0.5, 0.9, 1, 1.4]
    events = [
        ("Roll", "r", seq, "ada", timestamp_at(second), "chunk", 2**20)
        for seq, second in enumerate(seconds, 1)
    ]
    batches = [
        (events, [(timestamp_at(1.4), "6.0MB", "5.0MB/s")]),
        (
            [("Roll", "r", 0, "ada", timestamp_at(0), "start", None)],
            [(timestamp_at(1), "5.0MB", "5.0MB/s")],
        ),
        ([("Roll", "r", 7, "ada", timestamp_at(2), "finish", None)], []),
    ]
    for rows, expected in batches:
        deliver("progress", rows)
        catch_up(downloads.follow_active_downloads)
        assert_rows(
            stored("live").select("ts", "progress_text", "speed_text"), expected
        )


def test_active_downloads_in_order(awkward, stored, rough_ride):
    rough_ride(
        downloads.follow_active_downloads,
        "progress",
        order=[("ts", "ascending"), ("seq", "ascending")],
    )
    assert_matches_sql(stored("live"), awkward, sql.ACTIVE_DOWNLOADS)


def test_in_order_events_resume_from_feed_state(stored, deliver, catch_up):
    for seconds in ([0, 1], [1.2, 2]):
        deliver(
            "progress",
            [
                (
                    "Roll",
                    "r",
                    int(second * 10),
                    "ada",
                    timestamp_at(second),
                    "chunk",
                    2**20,
                )
                for second in seconds
            ],
        )
        catch_up(downloads.follow_active_downloads)
    assert_rows(
        stored("live").select("ts", "mb", "mb_per_s"), [(timestamp_at(2), 4.0, 2.0)]
    )


def test_batch_reads_state_only_for_its_own_feeds(
    spark, inbox, store, stored, deliver, catch_up
):
    finish_events = [
        (f"F{i % 500}", f"r{i}", 0, "ada", timestamp_at(i), "finish", None)
        for i in range(5000)
    ]
    deliver("progress", finish_events)
    catch_up(downloads.follow_active_downloads)
    deliver(
        "progress",
        [
            ("F7", "new", seq, "bo", timestamp_at(9000 + seq), "chunk", 2**20)
            for seq in range(2)
        ]
        + finish_events[7:8],
    )
    query = downloads.follow_active_downloads(
        spark, inbox, store, AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    assert_rows(
        stored("live").select("feed", "run_id", "worker", "mb"),
        [("F7", "new", "bo", 2.0)],
    )
    assert (
        0 < query.lastProgress.stateOperators[0].customMetrics["rocksdbGetCount"] < 30
    )


def test_progress_samples(awkward, stored, rough_ride):
    sort_order = [("ts", "ascending"), ("seq", "ascending")]
    rough_ride(
        downloads.follow_progress_samples,
        "progress",
        order=sort_order,
        fail_after_writes=3,
    )
    assert_matches_sql(stored("samples"), awkward, PROGRESS_SAMPLES)


def test_progress_batch_is_scanned_only_for_totals_and_samples(
    spark, deliver, catch_up
):
    for seq in range(2):
        deliver(
            "progress", [("Roll", "r", seq, "ada", timestamp_at(seq), "chunk", 2**20)]
        )
        with executed_plans(spark) as plans:
            catch_up(downloads.follow_progress_samples)
        assert count_scans(plans, "ExistingRDD") == 2
    assert not folders.exists(
        spark, f"{folders.ensure_checkpoint_dir(spark)}/download-totals-*"
    )


@pytest.mark.parametrize("hot_rows", [12, 250_000])
def test_progress_samples_with_duplicates_resent_events_and_null_keys(
    spark, stored, deliver, catch_up, settings, hot_rows
):
    def make_chunks(
        run_id: str | None, *seqs: int, size: int | None = 2**20
    ) -> list[tuple]:
        return [
            ("Roll", run_id, seq, "ada", timestamp_at(seq), "chunk", size)
            for seq in seqs
        ]

    settings("spark.feedops.hotKeyRows", hot_rows)
    deliver(
        "progress",
        20 * make_chunks("copied", 0, 1)
        + make_chunks("resent", 0, 1)
        + make_chunks(None, 0, 1),
    )
    with executed_plans(spark) as plans:
        catch_up(downloads.follow_progress_samples)
    # Duplicates cause skew like any other rows, so they count towards the hot key threshold.
    assert any("rangepartitioning" in plan for plan in plans) == (hot_rows == 12)
    second_batch = (
        make_chunks("copied", 1, 4)
        + make_chunks("copied", 2, size=None)
        + make_chunks("resent", 0, 1)
        + make_chunks(None, 2, 4)
    )
    for rows in (second_batch, [], make_chunks("resent", 1, 2)):
        deliver("progress", rows)
        catch_up(downloads.follow_progress_samples)
    expected = [(run_id, 1, 2.0, 2.0) for run_id in ("copied", "resent", None)]
    # A download with a null key keeps no state between batches.
    expected += [
        ("copied", 2, 2.0, 1.0),
        ("copied", 4, 3.0, 0.75),
        ("resent", 2, 3.0, 1.5),
        (None, 4, 2.0, 1.0),
    ]
    assert_rows(stored("samples").select("run_id", "seq", "mb", "mb_per_s"), expected)


def test_status_ticks(spark, awkward, inbox, store, stored, rough_ride):
    rough_ride(
        downloads.follow_status, "progress", "update_history", fail_after_writes=2
    )
    initial_load_no = folders.get_next_load_no(spark, f"{store}/status")
    query = downloads.follow_status(spark, inbox, store)
    try:
        wait_for(
            lambda: folders.get_next_load_no(spark, f"{store}/status")
            >= initial_load_no + 2
            or not query.isActive
        )
        assert query.exception() is None
    finally:
        query.stop()
    assert_matches_sql(stored("status").drop("ticked_at"), awkward, sql.STATUS_TICKS)


@pytest.mark.parametrize("order", [None, [("ts", "ascending")]])
def test_open_steps(awkward, stored, rough_ride, order):
    rough_ride(workers.follow_open_steps, "update_history", order=order)
    assert_matches_sql(stored("open"), awkward, sql.OPEN_STEPS)


def test_liveness(spark, awkward, store, rough_ride):
    rough_ride(workers.follow_liveness, "heartbeats", fail_after_writes=2)
    series_df = workers.read_heartbeat_series(spark, store)
    assert_matches_sql(series_df, awkward, sql.LIVENESS)
    deaths_df = series_df.select("worker", "last_beat", "dead_at").dropna()
    assert_rows(workers.standing_deaths(spark, store), deaths_df.collect())


def test_late_heartbeat_merges_two_series_and_retracts_death(
    spark, store, stored, deliver, catch_up
):
    for seconds, expected_deaths in [
        ([0, 40], [("ada", timestamp_at(0), timestamp_at(20))]),
        ([20], []),
    ]:
        deliver(
            "heartbeats",
            [("ada", timestamp_at(second), timestamp_at(second)) for second in seconds],
        )
        catch_up(workers.follow_liveness)
        assert_rows(
            workers.read_heartbeat_series(spark, store)
            .select("worker", "last_beat", "dead_at")
            .dropna(),
            expected_deaths,
        )
        assert_rows(workers.standing_deaths(spark, store), expected_deaths)
    assert_rows(stored("withdrawals"), [("ada", timestamp_at(0), timestamp_at(20))])


def test_death_is_written_once_and_only_after_confirmation(stored, deliver, catch_up):
    ada_death = ("ada", timestamp_at(19.9), timestamp_at(39.9))
    bo_death = ("bo", timestamp_at(20.5), timestamp_at(40.5))
    batches = [
        ([("ada", 0, 0), ("bo", 20.5, 20.5)], []),
        ([("ada", 21, 19.9)], []),
        ([("ada", 42, 19.9)], [ada_death]),
        ([("ada", 45, 19.9), ("ada", 101, 101)], [ada_death, bo_death]),
    ]
    for checks, expected_deaths in batches:
        deliver(
            "heartbeats",
            [
                (worker, timestamp_at(checked_s), timestamp_at(heartbeat_s))
                for worker, checked_s, heartbeat_s in checks
            ],
        )
        catch_up(workers.follow_liveness, grace_s=60)
        assert_rows(stored("deaths"), expected_deaths)


def test_death_is_confirmed_after_grace_period_and_revoked_by_late_heartbeat(
    spark, store, deliver, catch_up
):
    death = (
        "ada",
        timestamp_at(0),
        timestamp_at(20),
        timestamp_at(22),
        timestamp_at(32),
    )
    batches = [
        # Bo's check at exactly the timeout does not count as a gap, and Ada's grace period has not expired.
        (
            [
                ("ada", 0, 0, 1),
                ("bo", 0, 0, 1),
                ("bo", 20, 0, 21),
                ("ada", 21, None, 22),
                ("ada", 30, 30, 32),
            ],
            [],
        ),
        (
            [("bo", 21, 0, 32), ("bo", 19, 19, 42), ("cy", 43, None, 43)],
            [(*death, None)],
        ),
        ([("ada", 12, 12, 44), ("ada", 0, 0, 45)], [(*death, timestamp_at(44))]),
    ]
    for arrivals, expected in batches:
        rows = [
            (
                worker,
                *(
                    None if second is None else timestamp_at(second)
                    for second in seconds
                ),
            )
            for worker, *seconds in arrivals
        ]
        deliver("heartbeat_arrivals", [(0, *row) for row in rows])
        catch_up(deaths.follow_confirmed_deaths)
        assert_rows(deaths.confirmed_deaths(spark, store), expected)


def test_confirmed_deaths_are_independent_of_batching_and_restarts(
    spark, tables, store, deliver, catch_up
):
    rng = random.Random(0)
    checks = [
        (
            worker,
            timestamp_at(second),
            rng.choice([timestamp_at(second), timestamp_at(second // 40 * 40), None]),
        )
        for worker in ("ada", "bo", "cy", "di")
        for second in range(0, 900, 5)
        if rng.random() < 0.5
    ]
    delayed_checks = [
        (*check, check[1] + timedelta(seconds=rng.choice([0, 0, 5, 10, 35, 300])))
        for check in checks * 2
    ]
    arrivals = [
        (arrival_index, *row)
        for arrival_index, row in enumerate(
            sorted(delayed_checks[100:-150], key=lambda row: row[-1])
        )
    ]
    for batch_index, batch in enumerate(batched(arrivals, len(arrivals) // 4 + 1)):
        deliver("heartbeat_arrivals", list(batch))
        if batch_index == 2:
            with dying_after_writes(3):
                catch_up(deaths.follow_confirmed_deaths)
        catch_up(deaths.follow_confirmed_deaths)
    deaths_df = deaths.confirmed_deaths(spark, store)
    assert_matches_sql(
        deaths_df, tables(heartbeat_arrivals=arrivals), sql.CONFIRMED_DEATHS
    )
    assert not deaths_df.dropna().isEmpty()


def test_throughput(spark, awkward, store, rough_ride):
    rough_ride(downloads.follow_throughput, "progress", tables_dir=awkward)
    throughput_df = folders.read_current_rows(
        spark, f"{store}/minutes", downloads.THROUGHPUT_SCHEMA, downloads.THROUGHPUT_KEY
    )
    assert_matches_sql(throughput_df, awkward, sql.THROUGHPUT)


def test_clock_rollback_does_not_double_count_chunks(
    spark, awkward, store, deliver, catch_up
):
    deliver("progress", [("Roll", "r", 1, "ada", timestamp_at(1), "chunk", 100)])
    catch_up(downloads.follow_throughput, tables_dir=awkward)
    deliver("progress", [("Roll", "r", 2, "ada", timestamp_at(2), "chunk", 7)])
    with dying_after_writes(1):
        catch_up(downloads.follow_throughput, tables_dir=awkward)
    # Edit the checkpoint's offset log so the second batch is replayed with an earlier timestamp.
    offsets_file = Path(store, "checkpoint", "offsets", "1")
    offsets_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offsets_file.read_text())
    )
    offsets_file.with_name(".1.crc").unlink()
    catch_up(downloads.follow_throughput, tables_dir=awkward)
    throughput_df = folders.read_current_rows(
        spark, f"{store}/minutes", downloads.THROUGHPUT_SCHEMA, downloads.THROUGHPUT_KEY
    )
    assert_rows(throughput_df.select("chunks", "total_bytes"), [(2, 107)])


def test_each_heartbeat_timeout_raises_one_alarm(spark, inbox, store, deliver):
    seconds = count()

    def send_heartbeats() -> None:
        now = timestamp_at(next(seconds))
        deliver(
            "heartbeats",
            [
                ("beating", now, now),
                ("hanging", now, timestamp_at(0)),
                ("flagless", now, None),
            ],
        )

    def read_alarms():
        return spark.read.schema(workers.ALARMS_SCHEMA).parquet(f"{store}/alarms")

    send_heartbeats()
    query = workers.follow_silence(spark, inbox, store, limit_s=6)
    try:
        wait_for(lambda: read_alarms().count() >= 2, meanwhile=send_heartbeats)
        assert_rows(
            read_alarms().select("worker", "last_beat"),
            [("hanging", timestamp_at(0)), ("flagless", None)],
        )
        wait_for(lambda: read_alarms().count() >= 4)
    finally:
        query.stop()
    assert_rows(
        read_alarms().select("scope", "worker", col("silent_s") > 6),
        [
            ("stream", None, True),
            *(
                ("worker", worker, True)
                for worker in ("beating", "hanging", "flagless")
            ),
        ],
    )
