"""An unreadable file fails only its own feed, is recorded as a fault, and is retried."""

from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.sql.functions import col, concat_ws

from feedops.plans import refresh
from feedops.plans.accounts import retry_report
from feedops.plans.archives import BLOCK_SCHEMA
from feedops.plans.faults import read_faults, open_faults, record_attempts
from feedops.plans.plain_files import adopt_mirror, refresh_and_load
from feedops.sources import landing, payloads
from feedops.sources.folders import read_current_rows
from feedops.sources.payloads import FileReadError, open_payload
from tests.awkward import make_poll_response, timestamp_at, make_sidecar, make_zip
from tests.comparison import assert_rows
from tests.test_landing import put
from tests.test_linked_payloads import digest, externalize_payloads


class FlakyFiles:
    """Local filesystem stub that raises OSError on the given reads, numbered from 1."""

    def __init__(self, failing_reads: set[int]):
        self.failing = failing_reads
        self.reads = 0
        self.get_file_info = fs.LocalFileSystem().get_file_info

    def open_input_file(self, path: str) -> "FlakyFiles":
        self.file = fs.LocalFileSystem().open_input_file(path)
        self.size, self.close = self.file.size, self.file.close
        return self

    def read_at(self, length: int, position: int) -> bytes:
        self.reads += 1
        if self.reads in self.failing:
            raise OSError("connection reset")
        return self.file.read_at(length, position)


def make_unreadable(file: Path) -> None:
    file.unlink()
    file.mkdir()


def restore_file(file: Path, content: bytes) -> None:
    file.rmdir()
    file.write_bytes(content)


def test_transient_error_is_retried_and_persistent_error_leaves_no_partial_copy(
    tmp_path, monkeypatch
):
    content = bytes(range(256)) * 20_000
    payload_dir = f"file:{tmp_path}/vault"
    put(tmp_path, {"payload": content})
    monkeypatch.setattr(payloads, "RETRY_PAUSES_S", (0, 0))

    def copy_payload(failing_reads: set[int]) -> list[int]:
        monkeypatch.setattr(
            payloads, "arrow_path", lambda path: (FlakyFiles(failing_reads), path)
        )
        chunk_sizes = []
        landing._copy_and_hash(
            open_payload(None, f"{tmp_path}/payload"),
            10,
            payload_dir,
            chunk_sizes.append,
        )
        return chunk_sizes

    with pytest.raises(FileReadError, match="connection reset"):
        copy_payload({3, 4, 5})
    assert not list((tmp_path / "vault").iterdir())
    assert copy_payload({2, 3, 5}) == [2**20] * 4 + [len(content) % 2**20]
    assert [
        (file.name, file.read_bytes()) for file in (tmp_path / "vault").iterdir()
    ] == [(digest(content), content)]


def test_faults_track_failed_runs_and_resolution(spark, store):
    runs = [
        [
            ("A", "1", "boom"),
            ("B", "1", "boom"),
            ("C", "1", "boom"),
            ("D", "1", "boom"),
            ("E", "1", None),
        ],
        [("A", "1", "bang"), ("B", "1", None), ("C", None, None), ("E", "2", "boom")],
    ]
    for attempts in runs:
        record_attempts(
            spark.createDataFrame(attempts, "feed string, file string, cause string"),
            store,
            "download",
        )
    assert_rows(
        read_faults(spark, store).select(
            "feed", "file", "cause", "failed_runs", "resolution"
        ),
        [
            ("A", "1", "bang", 2, None),
            ("B", "1", "boom", 1, "succeeded"),
            ("C", "1", "boom", 1, "superseded"),
            ("D", "1", "boom", 1, None),
            ("E", "2", "boom", 1, None),
        ],
    )
    persistent_df = open_faults(spark, store, min_runs=2)
    assert_rows(
        persistent_df.select("feed", col("first_failed_at") < col("last_failed_at")),
        [("A", True)],
    )


def test_unreadable_payload_fails_only_its_feed_until_restored_in_all_families(
    spark, tables, tmp_path, store
):
    families = {"S": "socrata", "F": "ftp", "M": "sms"}
    feeds = {
        f"{prefix}{kind}": family
        for prefix, family in families.items()
        for kind in ("Good", "Late", "Never")
    }
    bodies = {
        feed: make_zip((f"{feed}_2025Mar.txt", "a"), (f"2025Mar_{feed}.txt", "a"))
        for feed in feeds
    }
    bodies |= {feed: feed.encode() for feed in feeds if feed[0] == "S"}
    monthly_feeds = [feed for feed in feeds if feed[0] != "S"]
    months = {"remote": "2025Mar", "local": "2025Jan"}
    tables_dir = tables(
        feeds=[(feed, family, "") for feed, family in feeds.items()],
        feed_metadata=[
            (index, feed, timestamp_at(9), 200, make_poll_response(timestamp_at(1)))
            for index, feed in enumerate(feeds)
        ],
        feed_state=[
            (index, feed, timestamp_at(0), make_sidecar(timestamp_at(0)))
            for index, feed in enumerate(feeds)
            if feed[0] == "S"
        ],
        csv_snapshots=[
            (feed, timestamp_at(1), timestamp_at(9), feed)
            for feed in feeds
            if feed[0] == "S"
        ],
        file_manifest=[
            (feed, side, f"{feed}_{months[side]}.zip", 1, None)
            for feed in monthly_feeds
            for side in months
        ],
        archives=[
            (feed, f"{feed}_2025Mar.zip", timestamp_at(0), 200, None, bodies[feed])
            for feed in monthly_feeds
        ],
    )
    externalize_payloads(tables_dir, tmp_path / "files")
    bad_files = {
        feed: tmp_path / "files" / digest(body)
        for feed, body in bodies.items()
        if "Good" not in feed
    }
    for file in bad_files.values():
        make_unreadable(file)

    outcomes_df = refresh.nightly_refresh(spark, tables_dir, store).select(
        "feed", "outcome"
    )
    assert_rows(
        outcomes_df,
        [(feed, "failed" if feed in bad_files else "updated") for feed in feeds],
    )
    for feed in ("SLate", "FLate", "MLate"):
        restore_file(bad_files[feed], bodies[feed])
    refresh.nightly_refresh(spark, tables_dir, store)

    def get_file_id(feed: str, is_new: bool) -> str:
        return (
            timestamp_at(is_new).isoformat()
            if feed[0] == "S"
            else f"{feed}_{'2025Mar' if is_new else '2025Jan'}.zip"
        )

    retry_stats = {"Good": (1, 0), "Late": (2, 1), "Never": (None, 2)}
    stored_sizes = {
        feed: None if "Never" in feed else len(body) for feed, body in bodies.items()
    }
    assert_rows(
        retry_report(spark, store),
        [
            (
                feed,
                feeds[feed],
                *retry_stats[feed[1:]],
                get_file_id(feed, bool(size)),
                size,
            )
            for feed, size in stored_sizes.items()
        ],
    )
    is_directory_error = col("cause").contains("directory")
    faults_df = read_faults(spark, store).select(
        "feed", "step", "file", is_directory_error, "resolution"
    )
    assert_rows(
        faults_df,
        [
            (
                feed,
                "download",
                get_file_id(feed, True),
                True,
                stored_sizes[feed] and "succeeded",
            )
            for feed in bad_files
        ],
    )


def test_extraction_of_unreadable_stored_archive_is_retried_on_next_run(
    spark, tables, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(landing, "INLINE_BYTES", 1)
    bodies = {
        feed: make_zip((f"2025Mar_{feed}.txt", feed)) for feed in ("Good", "Late")
    }
    tables_dir = tables(
        feeds=[(feed, "ftp", "") for feed in bodies],
        file_manifest=[
            (feed, "remote", f"{feed}_2025Mar.zip", 1, None) for feed in bodies
        ],
        archives=[
            (feed, f"{feed}_2025Mar.zip", timestamp_at(0), None, None, body)
            for feed, body in bodies.items()
        ],
    )
    refresh.ftp_refresh(
        spark, externalize_payloads(tables_dir, tmp_path / "files"), store
    )
    feeds_df = spark.read.parquet(f"{tables_dir}/feeds.parquet")
    late_path = Path(store, "payloads", digest(bodies["Late"]))

    def run_extraction() -> tuple[list, list]:
        refresh.extract_held_files(spark, feeds_df, store)
        blocks_df = read_current_rows(
            spark, f"{store}/extracted", BLOCK_SCHEMA, ["feed"]
        ).dropna(subset="outcome")
        faults_df = read_faults(spark, store).select("feed", "step", "resolution")
        return (
            sorted(blocks_df.select("feed", "outcome", "content").collect()),
            faults_df.collect(),
        )

    make_unreadable(late_path)
    good_row = ("Good", "extracted", b"Good")
    assert run_extraction() == (
        [good_row, ("Late", "unreadable", None)],
        [("Late", "extraction", None)],
    )
    restore_file(late_path, bodies["Late"])
    assert run_extraction() == (
        [good_row, ("Late", "extracted", b"Late")],
        [("Late", "extraction", "succeeded")],
    )


@pytest.mark.skipif(
    not Path("/proc/self/mem").exists(),
    reason="needs a file that can be listed but not read",
)
def test_unreadable_file_blocks_adoption_of_its_feed_only(
    spark, tables, tmp_path, store
):
    feeds = {"Good": "socrata", "Data": "socrata", "Note": "socrata", "Crash": "ftp"}
    outcomes = {
        "Good/Good.csv": "adopted",
        "Good/Good_metadata.json": "adopted",
        "Data/Data.csv": "unreadable",
        "Data/Data_metadata.json": "no_snapshot",
        "Note/Note.csv": "no_version",
        "Note/Note_metadata.json": "unreadable",
        "Crash/Crash_2025Feb.zip": "unreadable",
    }
    legacy_dir = tmp_path / "old"
    tables_dir = tables(feeds=[(feed, family, "") for feed, family in feeds.items()])
    put(legacy_dir, dict.fromkeys(outcomes, make_sidecar(timestamp_at(0))))
    unreadable_files = [
        name for name, outcome in outcomes.items() if outcome == "unreadable"
    ]
    for name in unreadable_files:
        (legacy_dir / name).unlink()
        (legacy_dir / name).symlink_to("/proc/self/mem")

    report_df = adopt_mirror(spark, tables_dir, str(legacy_dir), store)
    assert_rows(
        report_df.select(concat_ws("/", "feed", "file_name"), "outcome"),
        outcomes.items(),
    )
    assert_rows(refresh.read_current_versions(spark, store).select("feed"), [("Good",)])
    assert_rows(
        open_faults(spark, store).select("feed", "file"),
        [name.split("/") for name in unreadable_files],
    )


def test_nightly_refresh_extracts_files_only_listed_by_previous_load(
    spark, tables, store
):
    file_name = "Crash_2025Mar.zip"
    tables_dir = tables(
        feeds=[("Crash", "ftp", "")],
        file_manifest=[
            ("Crash", side, file_name, 1, None) for side in ("remote", "local")
        ],
        archives=[
            (
                "Crash",
                file_name,
                timestamp_at(0),
                None,
                None,
                make_zip(("2025Mar_Crash.txt", "a")),
            )
        ],
    )
    assert refresh_and_load(spark, tables_dir, store).isEmpty()
    assert_rows(
        refresh.nightly_refresh(spark, tables_dir, store),
        [("Crash", "ftp", "no_update", file_name, True, False)],
    )
