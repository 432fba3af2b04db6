import hashlib
import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, concat_ws, spark_partition_id

from feedops.plans.freshness import get_local_versions, refresh_plan
from feedops.plans.ingest import ingest_landing
from feedops.plans.plain_files import (
    LOADED_CARRIERS_SCHEMA,
    adopt_mirror,
    mirror_export,
    refresh_and_load,
)
from feedops.plans.refresh import read_current_files, read_current_snapshots
from feedops.plans.saved_logs import history_export, history_import
from feedops.plans.snapshots import read_csv_files, snapshot_quarantine
from feedops.sources.folders import read_current_rows
from feedops.sources.landing import list_archives, list_files, read_files, write_files
from feedops.sources.payloads import open_payload
from tests import brute_force
from tests.awkward import make_poll_response, timestamp_at, make_sidecar, make_zip
from tests.brute_force import CARRIER_HEADER, REPORT_HEADER
from tests.comparison import assert_rows

PARTS_SCHEMA = "feed string, file_name string, part_no int, content binary"


def put(root: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def test_files_with_special_names_round_trip(spark, store):
    files = [
        ("_a", ".zip", b""),
        ("a b", "ü: 100%+[1].zip", b"\x00\xff"),
        ("c=1", "x.gz", b"plain"),
        ("d", "x.ZIP", b""),
    ]
    parts = [
        (feed, name, part_no, content[1:] if part_no else content[:1])
        for feed, name, content in files
        for part_no in (1, 0)
    ]
    write_files(spark.createDataFrame(parts, PARTS_SCHEMA), f"file:{store}")
    assert_rows(
        read_files(list_files(spark, store)).select("feed", "file_name", "body"), files
    )
    assert_rows(
        list_archives(spark, store).drop("modified_at"),
        [(feed, name, len(body)) for feed, name, body in files[:2]],
    )


def test_list_files_is_empty_for_missing_directory(spark, store):
    assert list_files(spark, store).isEmpty()


def test_write_files_rejects_existing_directory_and_path_traversal(
    spark, store, tmp_path
):
    with pytest.raises(FileExistsError):
        write_files(
            spark.createDataFrame([("a", "b", 0, b"")], PARTS_SCHEMA), str(tmp_path)
        )
    with pytest.raises(PythonException, match="single file"):
        write_files(spark.createDataFrame([("..", "b", 0, b"")], PARTS_SCHEMA), store)


@pytest.mark.parametrize("range_bytes", [23, 1 << 20])
def test_read_csv_files_matches_reference_records_and_rejects(
    spark, awkward, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr("feedops.sources.csv_files.RANGE_BYTES", range_bytes)
    valid, rejected = [], []
    for index, snapshot in enumerate(brute_force.snapshots(awkward)):
        file_key = f"_{snapshot.feed} +é", f"{index}.csv"
        put(tmp_path, {"/".join(file_key): snapshot.body or ""})
        valid += [
            (*file_key, record.number, *record.values)
            for record in snapshot.records
            if not record.problem
        ]
        errors = [
            (record.number, record.problem, len(record.row), record.bad_value)
            for record in snapshot.records
            if record.problem
        ]
        rejected += [
            (*file_key, *error)
            for error in (
                errors if snapshot.usable else [(0, "bad_header", None, None)]
            )
        ]
    records = read_csv_files(spark, str(tmp_path)).collect()
    assert_rows([row[:-3] for row in records if not row.reason], valid)
    assert_rows([row[:3] + row[-3:] for row in records if row.reason], rejected)


def test_csv_file_is_split_across_tasks_and_unclosed_quote_drops_no_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedops.sources.csv_files.RANGE_BYTES", 10_000)
    # The unclosed quote is synthetic test data.
    remarks = ['"a\n1,,,,,,\nb"'] * 5000 + ['"unclosed'] + ["plain"] * 5000
    rows = [f"{number},,,,,,{remark}" for number, remark in enumerate(remarks, 1)]
    put(tmp_path, {"Roll/1.csv": "\n".join([CARRIER_HEADER, *rows])})
    records = (
        read_csv_files(spark, str(tmp_path))
        .select("record_no", "carrier_no", spark_partition_id())
        .collect()
    )
    assert_rows(
        [row[:2] for row in records], [(number, number) for number in range(1, 10_002)]
    )
    assert len({row[2] for row in records}) > 3


def test_ingest_reports_status_of_every_landing_file(spark, tmp_path):
    statuses = {
        "versions/_Roll/a.json": "ingested",
        "versions/_Roll/b.json": "ingested",
        "versions/_Roll/notes": "unknown_name",
        "snapshots/_Roll/_Roll.csv": "ingested",
        "snapshots/_Roll/5.csv": "repeated_version",
        "snapshots/_Roll/5.0.csv": "ingested",
        "snapshots/_Roll/latest.csv": "no_version",
        "snapshots/_Roll/old/5.csv": "misplaced",
        "snapshots/Bare/Bare.csv": "no_version",
        "remote/loose.zip": "misplaced",
    }
    put(
        tmp_path,
        {name: make_sidecar(timestamp_at(index)) for index, name in enumerate(statuses)}
        | {"feeds.csv": "feed,family,url\n"},
    )
    for name in statuses:
        os.utime(tmp_path / name, (0, 0))
    report_df = ingest_landing(spark, str(tmp_path), f"{tmp_path}/tables")
    assert_rows(
        report_df.select(concat_ws("/", "section", "feed", "file_name"), "status"),
        statuses.items(),
    )
    # Ties on mtime are broken by file name: the one that sorts last is the latest.
    assert get_local_versions(
        spark.read.parquet(f"{tmp_path}/tables/feed_state.parquet")
    ).first().local_ts == timestamp_at(1)


@pytest.mark.parametrize("largest_body", [1 << 20, 4])
def test_ingest_and_export_round_trip(spark, tmp_path, monkeypatch, largest_body):
    monkeypatch.setattr("feedops.sources.landing.INLINE_BYTES", largest_body)
    latin1_body = b"\xef\xbb\xbfcaf\xe9\r\n"
    new_ts = datetime(2024, 11, 11)
    old_ts = datetime(2024, 11, 10)
    crash_zip = make_zip(("2024nov_CRASH.TXT", "a\r\nb"))
    marks_zip = make_zip(("Marks_2024Oct.txt", "m"))
    put(
        tmp_path / "landing",
        {
            "feeds.csv": "feed,family,url\nRoll,socrata,u\nCrash,ftp,u\nMarks,sms,u\n",
            "metadata/Roll/answer.json": make_poll_response(new_ts),
            "versions/Roll/Roll_metadata.json": make_sidecar(old_ts),
            "snapshots/Roll/1731283200.csv": latin1_body,
            "remote/Crash/Crash_2024Nov.zip": crash_zip,
            "local/Crash/Crash_2024Oct.zip": make_zip(),
            "local/Marks/Marks_2024Oct.zip": marks_zip,
            "history/ada/log.json": '[{"type": "ftp", "status": "success", "timestamp": "2024-11-10T00:00:00"}]',
        },
    )
    tables_dir = str(tmp_path / "tables")
    export_dir = tmp_path / "export"
    ingest_landing(spark, str(tmp_path / "landing"), tables_dir, largest_body)
    listing_df = mirror_export(
        spark, tables_dir, folder=str(export_dir), check_date=date(2024, 11, 11)
    )

    expected = {
        "snapshots/Roll/Roll.csv": latin1_body,
        "versions/Roll/Roll_metadata.json": b'{"rowsUpdatedAt":"2024-11-11T00:00:00"}',
        "local/Crash/Crash_2024Nov.zip": crash_zip,
        "local/Marks/Marks_2024Oct.zip": marks_zip,
        "extracted/Crash/2024Nov_Crash.txt": b"a\r\nb",
        "extracted/Marks/Marks_2024Oct.txt": b"m",
    }
    assert {
        str(path.relative_to(export_dir)): path.read_bytes()
        for path in export_dir.glob("*/*/*")
    } == expected
    assert_rows(
        listing_df,
        [(*name.split("/"), len(content)) for name, content in expected.items()],
    )
    assert_rows(
        history_import(spark, tables_dir),
        [("ada/log.json", 0, "ada", "ftp", "success", old_ts, None, None, None)],
    )

    assert {
        row.status
        for row in ingest_landing(spark, str(export_dir), f"{tmp_path}/again").collect()
    } == {"ingested"}
    snapshots_df = spark.read.parquet(f"{tmp_path}/again/csv_snapshots.parquet")
    assert_rows(
        snapshots_df.select("feed", "version_ts", "body"),
        [("Roll", new_ts, latin1_body)],
    )
    assert_rows(
        snapshot_quarantine(spark, f"{tmp_path}/again").select("feed", "reason"),
        [("Roll", "bad_header")],
    )


def test_payloads_over_inline_limit_are_stored_and_loaded_once(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr("feedops.sources.landing.INLINE_BYTES", 5)
    monkeypatch.setattr("feedops.sources.csv_files.RANGE_BYTES", 50)
    # The malformed records and payloads are synthetic test data.
    reports_zip = make_zip(
        (
            "2025Mar_Crash.txt",
            f"{REPORT_HEADER}\n1,,2025-01-01,,,4\n\n2,,2025-01-01,,,\nbad",
        )
    )
    payloads = {
        "snapshots/Roll/9.csv": (
            f'{CARRIER_HEADER}\n1,"a\nb",,7,,,\n-5,,,9,,,\n1,,,,,,'.encode(),
            "loaded",
            2,
            1,
            7,
        ),
        "snapshots/Page/9.csv": (b"<html></html>", "bad_header", 0, 0, 0),
        "snapshots/Void/9.csv": (b"", "bad_header", 0, 0, 0),
        "remote/Crash/Crash_2025Mar.zip": (reports_zip, "loaded", 2, 1, 4),
        "remote/Cut/Cut_2025Mar.zip": (reports_zip[:-9], "not_extracted", 0, 0, 0),
        "remote/Marks/Marks_2025Mar.zip": (
            make_zip(("Marks_2025Mar.txt", "")),
            "bad_header",
            0,
            0,
            0,
        ),
    }
    families = dict(
        zip(
            ["Roll", "Page", "Void", "Crash", "Cut", "Marks"],
            ["socrata"] * 3 + ["ftp", "ftp", "sms"],
        )
    )
    put(tmp_path, {name: content for name, (content, *_) in payloads.items()})
    put(
        tmp_path,
        {f"metadata/{feed}/a.json": '{"rowsUpdatedAt": 9}' for feed in families},
    )
    put(
        tmp_path,
        {
            "feeds.csv": "\n".join(
                [
                    "feed,family,url",
                    *(f"{feed},{families[feed]},u" for feed in families),
                ]
            )
        },
    )
    ingest_landing(spark, str(tmp_path), f"{tmp_path}/tables", max_body_bytes=0)

    expected = [
        (
            *feed_and_family,
            len(content),
            hashlib.sha256(content).hexdigest(),
            *load_stats,
        )
        for feed_and_family, (content, *load_stats) in zip(
            families.items(), payloads.values()
        )
    ]
    assert_rows(refresh_and_load(spark, f"{tmp_path}/tables", store), expected)
    assert refresh_and_load(spark, f"{tmp_path}/tables", store).isEmpty()
    carriers_df = read_current_rows(
        spark, f"{store}/carriers", LOADED_CARRIERS_SCHEMA, ["feed"]
    ).filter(col("row_no") > 0)
    assert_rows(
        carriers_df.select("row_no", "reason"),
        [(1, None), (2, "carrier_no"), (3, None)],
    )


def test_adopt_mirror_is_idempotent_and_reports_every_file(
    spark, tables, tmp_path, store, monkeypatch
):
    monkeypatch.setattr("feedops.sources.landing.INLINE_BYTES", 3)
    files = {
        "_Roll/_Roll.csv": (b"caf\xe9", "adopted"),
        "_Roll/_Roll_metadata.json": (make_sidecar(timestamp_at(0)), "adopted"),
        "_Roll/_Roll_2025Jan.zip": ("", "stray"),
        "Bare/Bare.csv": ("", "no_version"),
        "Lone/Lone_metadata.json": (make_sidecar(timestamp_at(0)), "no_snapshot"),
        "Crash/Crash_2025Feb.zip": (b"PK", "adopted"),
        "Crash/Crash_2025Jan.zip": ("", "superseded"),
        "Crash/Crash_old/Crash_2025Mar.zip": ("", "stray"),
        "Crash/other.zip": ("", "stray"),
        ".hidden/x": ("", "uncatalogued"),
        "readme": ("", "uncatalogued"),
    }
    put(tmp_path / "old", {name: content for name, (content, _) in files.items()})
    tables_dir = tables(
        feeds=[
            *((feed, "socrata", "") for feed in ("_Roll", "Bare", "Lone")),
            ("Crash", "ftp", ""),
        ],
        feed_metadata=[
            (1, "_Roll", timestamp_at(9), 200, make_poll_response(timestamp_at(0)))
        ],
        file_manifest=[("Crash", "remote", "Crash_2025Feb.zip", 2, None)],
    )
    report_df = adopt_mirror(spark, tables_dir, f"{tmp_path}/old", store)
    outcomes_df = report_df.select(concat_ws("/", "feed", "file_name"), "outcome")
    assert_rows(outcomes_df, [(name, outcome) for name, (_, outcome) in files.items()])
    stored_rows = [
        *read_current_snapshots(spark, store).collect(),
        *read_current_files(spark, store).collect(),
    ]
    assert [open_payload(row.body, row.path).read() for row in stored_rows] == [
        b"caf\xe9",
        b"PK",
    ]
    up_to_date_df = refresh_plan(spark, tables_dir, mirror=store).filter(
        col("reason") == "current"
    )
    assert_rows(up_to_date_df.select("feed"), [("_Roll",), ("Crash",)])

    paths_before = set(tmp_path.rglob("*"))
    assert_rows(
        adopt_mirror(spark, tables_dir, f"{tmp_path}/old", store), report_df.collect()
    )
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.usefixtures("as_if_large")
def test_history_export_writes_json_arrays_and_overwrites_previous_export(
    spark, tables, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", 900)
    edge_case_workers = ["", "_a", "..", "@b/c +%é"]
    history_export(
        spark,
        tables(update_history=[(1, None, "ada", "old", "old", timestamp_at(0), None)]),
        str(tmp_path),
    )
    # The truncated details JSON is synthetic test data.
    details = ['{"n": 1.50,\n "list": [{}]}', '{"cut', '"text"', *[None] * 30]
    entries = [
        (seq, "r", "ada", "ftp", f"s{seq}", timestamp_at(-seq / 4), detail)
        for seq, detail in enumerate(details)
    ]
    entries += [
        (100 + seq, None, worker, "sms", "s0", timestamp_at(0), None)
        for seq, worker in enumerate(edge_case_workers)
    ]
    exported_df = history_export(
        spark, tables(update_history=entries[::-1]), str(tmp_path)
    )
    expected = [
        *(("ada", seq, f"s{seq}") for seq in range(33)),
        *((worker, 0, "s0") for worker in edge_case_workers),
    ]
    assert_rows(exported_df.select("worker", "entry_no", "status"), expected)
    assert json.loads((tmp_path / "ada" / "update_history.json").read_text())[:3] == [
        {
            "type": "ftp",
            "status": "s0",
            "timestamp": "2025-03-09T01:58:00",
            "details": {"n": 1.5, "list": [{}]},
        },
        {
            "type": "ftp",
            "status": "s1",
            "timestamp": "2025-03-09T01:57:59.750000",
            "details": None,
        },
        {
            "type": "ftp",
            "status": "s2",
            "timestamp": "2025-03-09T01:57:59.500000",
            "details": "text",
        },
    ]
    assert len(list(tmp_path.glob("*/*"))) == 5
