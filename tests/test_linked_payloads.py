"""A payload gives the same results whether it lies in its row or in a file to which the row points."""

import hashlib
import shutil
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedops import cli
from feedops.defaults import AVAILABLE_NOW_TRIGGER
from feedops.plans import archives, carriers, refresh, snapshots
from feedops.streaming.mirror import (
    summarise_extractions,
    follow_archives,
    follow_snapshots,
    summarise_snapshots,
)
from tests.awkward import make_poll_response, timestamp_at, make_zip
from tests.brute_force import CARRIER_HEADER
from tests.comparison import assert_rows

PAYLOAD_JOBS = [
    archives.payload_screening,
    archives.archive_members,
    archives.archive_extraction,
    snapshots.snapshot_load,
    snapshots.snapshot_quarantine,
    snapshots.snapshot_header_drift,
    snapshots.snapshot_quality,
    snapshots.alias_feed_groups,
    carriers.snapshot_changes,
    carriers.carrier_record_history,
    carriers.unknown_carriers,
    carriers.approx_distinct_carriers,
    carriers.downstream_carrier_analysis,
    refresh.refresh_backfill,
]


def externalize_payloads(tables_dir: str, files: Path, every: int = 1) -> str:
    """Move payloads into files named by their digest, all of them or those whose digest is a multiple of `every`."""
    files.mkdir(exist_ok=True)
    for table_file in (
        Path(tables_dir, f"{name}.parquet") for name in ("csv_snapshots", "archives")
    ):
        table = pq.read_table(table_file)
        rows = table.to_pylist()
        for row in rows:
            content = (
                row["body"].encode() if isinstance(row["body"], str) else row["body"]
            )
            if content is not None and int(digest(content), 16) % every == 0:
                (files / digest(content)).write_bytes(content)
                row.update(
                    body=None,
                    path=f"file:{files / digest(content)}",
                    signature=content[:2],
                )
        schema = pa.schema(
            [*table.schema, ("path", pa.string()), ("signature", pa.binary())]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), table_file)
    return tables_dir


def digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def results(spark, awkward, tmp_path_factory) -> dict[str, list[Future]]:
    """The rows of each job on the awkward tables, and on a copy in which half of the payloads lie in files."""
    folder = tmp_path_factory.mktemp("linked")
    linked = externalize_payloads(
        str(shutil.copytree(awkward, folder / "tables")), folder / "files", every=2
    )

    def run(job, tables_dir: str) -> list:
        return job(spark, tables_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            job.__name__: [pool.submit(run, job, one) for one in (awkward, linked)]
            for job in PAYLOAD_JOBS[::-1]
        }


@pytest.mark.parametrize("name", [job.__name__ for job in PAYLOAD_JOBS])
def test_it_makes_no_difference_where_a_payload_lies(results, name):
    from_rows, from_both = (future.result() for future in results[name])
    assert from_rows
    assert_rows(from_both, from_rows)


def test_a_file_is_read_as_far_as_its_header_or_first_tag_reaches(
    spark, tables, tmp_path
):
    # These payloads are made up for this test.
    long_name = "a\n" * 3000
    blank_lines = "\r\n" * 3000
    bodies = [
        f"\N{BYTE ORDER MARK}{blank_lines}{CARRIER_HEADER}\n1,,,,,,",
        f'{CARRIER_HEADER},"{long_name}"\n1',
    ]
    page = b" " * 5000 + b"<!DOCTYPE html>" + b"x" * 50_000
    tables_dir = tables(
        csv_snapshots=[
            ("Roll", timestamp_at(number), timestamp_at(9), body)
            for number, body in enumerate(bodies)
        ],
        archives=[("Crash", "a.zip", timestamp_at(0), 200, None, page)],
    )
    externalize_payloads(tables_dir, tmp_path / "files")
    assert_rows(
        snapshots.snapshot_header_drift(spark, tables_dir),
        [("Roll", timestamp_at(1), timestamp_at(0), [long_name], [], 8)],
    )
    assert_rows(
        archives.payload_screening(spark, tables_dir).select("body_bytes", "verdict"),
        [(55_015, "web_page")],
    )


def test_blanks_of_any_length_change_no_verdict_and_an_endless_header_is_flagged(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedops.sources.landing._MAX_OPENING_BYTES", 300)
    # These payloads are made up for this test.
    blank_lines = "\n" + "\r\n" * 3000
    bodies = [
        f"{blank_lines}{CARRIER_HEADER}{blank_lines}1,,,,,,",
        "x" * 5000,
        f"\n\ufeff{CARRIER_HEADER}",
    ]
    pages = [b" \n" * 5000 + b"<HTML>", b" " * 5000 + make_zip()]
    tables_dir = tables(
        csv_snapshots=[
            (feed, timestamp_at(number), timestamp_at(9), bodies[number])
            for number, feed in enumerate(["Roll", "Roll", "B"])
        ],
        archives=[
            ("Crash", f"{number}.zip", timestamp_at(0), 200, None, page)
            for number, page in enumerate(pages)
        ],
    )
    externalize_payloads(tables_dir, tmp_path / "files")
    assert_rows(
        archives.payload_screening(spark, tables_dir).select("verdict"),
        [("web_page",), ("not_zip",)],
    )
    rejects = snapshots.snapshot_quarantine(spark, tables_dir).select(
        "version_ts", "reason"
    )
    assert_rows(
        rejects, [(timestamp_at(1), "bad_header"), (timestamp_at(2), "bad_header")]
    )
    assert_rows(
        snapshots.snapshot_header_drift(spark, tables_dir),
        [("Roll", timestamp_at(1), timestamp_at(0), None, None, None)],
    )


def test_a_file_that_has_gone_counts_as_a_failed_transfer(
    spark, tables, tmp_path, store
):
    kept = f"{CARRIER_HEADER}\n1,,,,,,"
    gone = f"{CARRIER_HEADER}\n2,,,,,,"
    files = {
        month: make_zip((f"{month}_Crash.txt", "a\nb"))
        for month in ("2025Jan", "2025Feb")
    }
    tables_dir = tables(
        feeds=[("Roll", "socrata", ""), ("Crash", "ftp", "")],
        csv_snapshots=[
            ("Roll", timestamp_at(1), timestamp_at(9), kept),
            ("Roll", timestamp_at(2), timestamp_at(9), gone),
        ],
        archives=[
            ("Crash", f"Crash_{month}.zip", timestamp_at(0), 200, None, body)
            for month, body in files.items()
        ],
    )
    externalize_payloads(tables_dir, tmp_path / "files")
    for content in (gone.encode(), files["2025Feb"]):
        (tmp_path / "files" / digest(content)).unlink()

    assert_rows(
        snapshots.snapshot_quarantine(spark, tables_dir).select("version_ts", "reason"),
        [(timestamp_at(2), "no_body")],
    )
    assert_rows(
        archives.payload_screening(spark, tables_dir).select("verdict"),
        [("accepted",), ("no_body",)],
    )

    inbox = tmp_path / "inbox"
    for name in ("csv_snapshots.parquet", "archives.parquet"):
        (inbox / name).mkdir(parents=True)
        shutil.copy(Path(tables_dir, name), inbox / name)
    follow_snapshots(
        spark, str(inbox), store, tables_dir, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert_rows(
        summarise_snapshots(spark, store, tables_dir),
        [("Roll", None, timestamp_at(1), True, digest(kept.encode()))],
    )
    follow_archives(
        spark, str(inbox), f"{tmp_path}/lines", tables_dir, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert_rows(
        summarise_extractions(spark, f"{tmp_path}/lines"),
        [("Crash", 1, 1, 2, "Crash_2025Jan.zip")],
    )


def test_a_superseded_payload_file_is_obsolete_once_the_mirror_is_compacted(
    spark, tables, tmp_path, store, monkeypatch, capsys
):
    monkeypatch.setattr("feedops.sources.landing.INLINE_BYTES", 1)
    for number, body in enumerate(["old", "new"]):
        tables_dir = tables(
            feeds=[("Roll", "socrata", "")],
            feed_metadata=[
                (
                    number,
                    "Roll",
                    timestamp_at(9),
                    200,
                    make_poll_response(timestamp_at(number)),
                )
            ],
            csv_snapshots=[("Roll", timestamp_at(number), timestamp_at(9), body)],
        )
        refresh.socrata_refresh(
            spark, externalize_payloads(tables_dir, tmp_path / "files"), store
        )
    assert refresh.obsolete_payloads(spark, store).isEmpty()

    refresh.compact_mirror(spark, store)
    cli.main(["obsolete-payloads", store], spark)
    assert capsys.readouterr().out.split() == [
        f"file:{store}/payloads/{digest(b'old')}"
    ]
    assert len(list(Path(store, "payloads").iterdir())) == 2
