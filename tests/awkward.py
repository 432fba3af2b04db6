"""Generate small input tables with ties, duplicates, boundary values and malformed content.

All data is synthetic, including the deliberately corrupted files and texts.
"""

import io
import json
import random
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedops.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import CARRIER_HEADER, REPORT_HEADER

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

# Just before a DST gap: 02:00 does not exist on this date in North American time zones.
START = datetime(2025, 3, 9, 1, 58)
EPOCH = datetime(1970, 1, 1)

SOCRATA_FEEDS = [f"Roll{number}" for number in range(24)]
FTP = ["Crash", "Way_Bill", "A+B (é)", *(f"Stop{number}" for number in range(14))]
SMS_FEEDS = ["_hidden", *(f"SMS_K_Marks{number}" for number in range(14))]
WORKERS = ["ada", "Ada", "bo", "cy"]


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = dict(column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_zip(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_poll_response(version: datetime) -> str:
    return json.dumps(
        {"name": "x", "rowsUpdatedAt": int((version - EPOCH).total_seconds())}
    )


def make_sidecar(version: datetime) -> str:
    return json.dumps({"rowsUpdatedAt": version.isoformat()}, indent=2)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    history = _generate_history(rng)
    tables = {
        "feeds": _generate_feeds(rng),
        "feed_metadata": _with_duplicates(rng, _generate_polls(rng)),
        "feed_state": _generate_commits(rng),
        "csv_snapshots": _with_duplicates(rng, _generate_snapshots(rng)),
        "file_manifest": _with_duplicates(rng, _generate_manifest(rng)),
        "archives": _generate_archives(rng),
        "update_history": history,
        "history_files": _generate_history_files(rng, history),
        "progress": _with_duplicates(rng, _generate_progress(rng)),
        "heartbeats": _with_duplicates(rng, _generate_heartbeats(rng)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20


def _maybe_edge_case(rng: random.Random, default, edge_cases: list, rate: float = 0.2):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_version(rng: random.Random) -> datetime:
    return timestamp_at(rng.choice([-90000, -3600, 0, 600, 601, 30000, 36000, 200000]))


def _generate_feeds(rng: random.Random) -> list[tuple]:
    urls = [
        "https://A.example/x",
        "ftp://a.example:21/",
        "http://b.example?u=x://y",
        "no scheme",
        "file:///x",
    ]
    families = {
        "socrata": [*SOCRATA_FEEDS, "Unused"],
        "ftp": [*FTP, "Bare"],
        "sms": [*SMS_FEEDS, "Silent"],
    }
    return [
        (feed, family, rng.choice(urls))
        for family, feeds in families.items()
        for feed in feeds
    ]


def _generate_polls(rng: random.Random) -> list[tuple]:
    values = [
        "null",
        "0",
        "-5",
        "1",
        "253402300799",
        "253402300800",
        '"17"',
        "17.0",
        "0.0",
        "1e3",
        "true",
        "9" * 25,
    ]
    edge_cases = [
        None,
        "",
        "<html>",
        "[1]",
        "7",
        "null",
        "{}",
        '{"a":{"rowsUpdatedAt":5}}',
        '{"rowsupdatedat":5}',
    ]
    edge_cases += [
        '{"rowsUpdatedAt":5',
        '{"rowsUpdatedAt":5}]',
        '{"rowsUpdatedAt":5} x',
        "{'rowsUpdatedAt':5}",
    ]
    edge_cases += [f' {{"rowsUpdatedAt": {value}}}\n' for value in values]
    return [
        (
            poll_id,
            _maybe_edge_case(
                rng,
                rng.choice([*SOCRATA_FEEDS, "Retired", "Crash"]),
                SOCRATA_FEEDS[:1],
                0.3,
            ),
            timestamp_at(rng.randrange(12) * 30000),
            _maybe_edge_case(rng, 200, [None, 304, 399, 400, 503], 0.1),
            _maybe_edge_case(
                rng, make_poll_response(_generate_version(rng)), edge_cases
            ),
        )
        for poll_id in range(400)
    ]


def _generate_commits(rng: random.Random) -> list[tuple]:
    times = [
        "2025-02-30T00:00:00",
        "2025-03-01 00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T00:00:00Z",
        "2025-03-01",
    ]
    times += [
        "2025-03-01T00:00:00.1234567",
        "2025-03-01T00:00:00\n",
        "0000-01-01T00:00:00",
        "2025-03-09T02:30:00.5",
    ]
    edge_cases = [
        None,
        "",
        "{}",
        "[]",
        '{"note": 1}',
        '{"rowsUpdatedAt": null}',
        '{"rowsUpdatedAt": 5}',
        make_sidecar(START)[:-1],
    ]
    edge_cases += [json.dumps({"rowsUpdatedAt": time}) for time in times]
    return [
        (
            commit_id,
            _maybe_edge_case(
                rng,
                rng.choice([*SOCRATA_FEEDS[:20], "Retired"]),
                SOCRATA_FEEDS[:1],
                0.3,
            ),
            _maybe_edge_case(
                rng,
                timestamp_at(rng.randrange(6) * 60000),
                [datetime(2999, 1, 1)],
                0.03,
            ),
            _maybe_edge_case(
                rng,
                make_sidecar(
                    _generate_version(rng)
                    + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
                ),
                edge_cases,
                0.3,
            ),
        )
        for commit_id in range(-5, 145)
    ]


def _generate_record(rng: random.Random) -> str:
    texts = [
        "",
        '""',
        " Ash ",
        "ash",
        '"Ash"',
        '"a,b"',
        '"a\nb"',
        '"a\r\n\r\nb"',
        '"""q"" x"',
        'a"b',
        'x "y"',
        "é\\😀",
    ]
    fields = [
        _maybe_edge_case(
            rng,
            str(rng.randrange(8)),
            ["", "007", '"3"', "+1", " 1", "1" * 18, "1" * 19, "٣", '"4\n"'],
        ),
        _maybe_edge_case(rng, "Ash", texts),
        _maybe_edge_case(rng, "QA", ["", "ZO"]),
        _maybe_edge_case(
            rng, "2", ["", "0", "02", "-1", "1" * 9, "1" * 10, "1.0"], 0.15
        ),
        _maybe_edge_case(
            rng,
            "10.50",
            ["", "010.50", "10.5", "10", ".50", "9" * 10 + ".99", "1" * 11 + ".00"],
            0.15,
        ),
        _maybe_edge_case(
            rng,
            "2020-02-29",
            ["", "2021-02-29", "2020-2-9", "0000-01-01", "1582-10-10", "2020-02-29 "],
            0.15,
        ),
        _maybe_edge_case(rng, "", texts),
    ]
    return ",".join(
        _maybe_edge_case(rng, fields, [fields[:6], [*fields, ""], ['""'], [" "]], 0.1)
    )


def _generate_snapshot_body(rng: random.Random) -> str | None:
    quoted_header = ",".join(f'"{name}"' for name in CARRIER_HEADER.split(","))
    reordered_header = CARRIER_HEADER.replace("legal_name,area", "area,legal_name")
    header = _maybe_edge_case(
        rng,
        CARRIER_HEADER,
        [
            quoted_header,
            reordered_header,
            CARRIER_HEADER.upper(),
            CARRIER_HEADER + ",,",
            '"a\nb",c,c',
        ],
    )
    rows = [
        header,
        *(_generate_record(rng) for _ in range(rng.choice([0, 1, 4, 9, 12]))),
    ]
    text = rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n"])
    text += "".join(
        row + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]) for row in rows[:-1]
    )
    return _maybe_edge_case(
        rng,
        text + rows[-1] + rng.choice(["", "\n", "\r\n\n"]),
        [None, "", "\ufeff", "\n", "<html>\n<p>"],
        0.15,
    )


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    shared_bodies = [_generate_snapshot_body(rng) for _ in range(14)]
    keys = sorted(
        {
            (feed, _generate_version(rng))
            for feed in [*SOCRATA_FEEDS, "Retired"]
            for _ in range(rng.randrange(14))
        }
    )
    return [
        (
            *key,
            timestamp_at(rng.randrange(9)),
            _maybe_edge_case(rng, _generate_snapshot_body(rng), shared_bodies),
        )
        for key in keys
    ]


def _generate_file_names(feed: str) -> list[str]:
    suffixes = [
        "2024Oct.zip",
        "2024Dec.zip",
        "2025Jan.zip",
        "2025Feb.zip",
        "2025Mar.zip",
        "2025May.zip",
        "2025MAR.zip",
    ]
    suffixes += [
        "2025Xyz.zip",
        "0000Jan.zip",
        "2025Apr.zip.bak",
        "2025Apr.ZIP",
        "2025Feb_old.zip",
        "x_2025Jan.zip",
    ]
    return [
        *(f"{feed}_{suffix}" for suffix in suffixes),
        f"{feed}.zip",
        "übersicht 1%.zip",
        "notes.txt",
        ".zip",
    ]


def _generate_manifest(rng: random.Random) -> list[tuple]:
    return [
        (feed, side, name, rng.choice([None, 0, 10, 10, 20]), rng.choice([None, START]))
        for feed in [*FTP, *SMS_FEEDS, "Retired", SOCRATA_FEEDS[0]]
        for side in ("remote", "local")
        for name in rng.sample(_generate_file_names(feed), rng.choice([0, 1, 2, 3, 8]))
    ]


def _generate_report_table(rng: random.Random) -> bytes:
    lines = [
        _maybe_edge_case(
            rng, REPORT_HEADER, ["", "\ufeff" + REPORT_HEADER, REPORT_HEADER + ","], 0.1
        )
    ]
    for _ in range(rng.choice([0, 2, 9])):
        fields = [
            _maybe_edge_case(
                rng, str(rng.randrange(6)), ["", "03", "-1", "1" * 19], 0.1
            ),
            _maybe_edge_case(rng, str(rng.randrange(14)), ["", "009", "x"]),
            _maybe_edge_case(
                rng, f"2025-01-0{rng.randrange(1, 9)}", ["", "2025-02-30"], 0.1
            ),
            rng.choice(["QA", "", ' "Z ', "a\rb", "\x85\u2028"]),
            rng.choice(["V1", "", "é"]),
            _maybe_edge_case(rng, "3", ["", "40", "1" * 10, "3\r"]),
        ]
        lines.append(
            ",".join(
                _maybe_edge_case(rng, fields, [[], fields[:5], [*fields, ""]], 0.1)
            )
        )
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines[:-1])
    text += lines[-1] + rng.choice(["", "\n", "\n\n"])
    return text.encode().replace(
        "é".encode(), rng.choice(["é".encode(), b"\xe9", b"\xed\xa0\x80"])
    )


def _generate_archive_body(rng: random.Random, feed: str, name: str) -> bytes | None:
    name_parts = [part.split(".")[0] for part in name.split("_")]
    target = (
        f"{feed}_{name_parts[-1]}.txt"
        if feed in SMS_FEEDS
        else f"{name_parts[:2][-1]}_{feed}.txt"
    )
    valid_zip = make_zip(("readme", "x"), (target, _generate_report_table(rng)))
    edge_cases = [
        None,
        b"",
        b"P",
        b"PK",
        b"\r\n <HTML>",
        b"<!DocType html>\xff",
        b"\x0c<html>",
        valid_zip[:-5],
        make_zip(),
    ]
    edge_cases += [
        make_zip((target, "")),
        make_zip(("sub/", ""), (f"sub/{target}", "x")),
        make_zip(
            (target.upper(), _generate_report_table(rng)),
            (target, "second"),
            (target, "third"),
        ),
        make_zip((target, "intact\n"), method=zipfile.ZIP_STORED).replace(
            b"intact", b"broken"
        ),
    ]
    return _maybe_edge_case(rng, valid_zip, edge_cases, 0.35)


def _generate_archives(rng: random.Random) -> list[tuple]:
    return [
        (
            feed,
            name,
            timestamp_at(rng.randrange(9)),
            _maybe_edge_case(rng, 200, [None, 206, 404]),
            _maybe_edge_case(
                rng,
                "application/zip",
                [None, "text/html; charset=utf-8", "TEXT/HTML"],
                0.4,
            ),
            _generate_archive_body(rng, feed, name),
        )
        for feed in [*FTP, *SMS_FEEDS, "Retired", SOCRATA_FEEDS[0]]
        for name in rng.sample(_generate_file_names(feed), rng.choice([3, 12, 17]))
    ]


def _generate_details(rng: random.Random) -> str | None:
    payloads = [
        {"updated": True},
        {"updated": False},
        {"updated": "true"},
        {"updated": 1},
        {"message": ' é\n"'},
        {},
    ]
    payloads += [
        {"error": "Slow\nmore"},
        {"error": "slow"},
        {"error": "Slow"},
        {"error": "\nx"},
        {"error": 5},
    ]
    payloads += [
        {
            "": None,
            "a.b": [1],
            "A/~": {"updated": True},
            "n": -1.5e300,
            "big": 10**25,
            "d": 0.1,
        }
    ]
    return _maybe_edge_case(
        rng,
        json.dumps(rng.choice(payloads)),
        [None, "", "[]", '"x"', '{"updated": tr', '{"updated": true}}'],
    )


def _generate_history(rng: random.Random) -> list[tuple]:
    entries = []
    for run_no in range(90):
        worker = rng.choice([*WORKERS, "ada"])
        run_id = _maybe_edge_case(rng, f"r{run_no}", [None, "shared"], 0.1)
        base_ts = datetime(
            2025, 3, rng.choice([1, 2, 7, 8, 9, 10, 11, 14]), rng.choice([5, 6, 7])
        )
        for _ in range(rng.randrange(1, 9)):
            update_type = _maybe_edge_case(
                rng,
                rng.choice(["socrata", "socrata", "sms", "ftp"]),
                ["FTP", "extract"],
                0.1,
            )
            status = rng.choice(
                [
                    "updating",
                    "updating",
                    "failed",
                    "failed",
                    "success",
                    "no_update",
                    "Success",
                ]
            )
            ts = base_ts + timedelta(microseconds=rng.choice([0, 0, -1, 1, 2_500_000]))
            entries.append(
                (run_id, worker, update_type, status, ts, _generate_details(rng))
            )
    entries += [
        *rng.sample(entries, 30),
        (None, "idle", "extract", "paused", START, None),
    ]
    return [
        (seq, *entry) for seq, entry in enumerate(rng.sample(entries, len(entries)), -3)
    ]


def _generate_history_files(rng: random.Random, history: list[tuple]) -> list[tuple]:
    invalid_entries = [
        None,
        3,
        [],
        {"type": 1, "status": "x", "timestamp": START.isoformat()},
        {"type": "a", "status": "b"},
    ]
    files = [
        (f"odd/{file_no}", "bo", body)
        for file_no, body in enumerate([None, "", "[]", "{}", "[{}", "[] x", "null"])
    ]
    for file_no in range(10):
        worker = rng.choice(WORKERS)
        entries = [
            {
                "type": update_type,
                "status": status,
                "timestamp": (ts - timedelta(days=rng.choice([0, 20]))).isoformat(),
                "details": rng.choice(
                    [
                        None,
                        "text",
                        {"updated": True, "error": 1},
                        {"message": "m", "error": "e"},
                    ]
                ),
            }
            for _, _, entry_worker, update_type, status, ts, _ in rng.sample(
                history, 120
            )
            if entry_worker == worker
        ]
        files.append(
            (
                f"logs/{file_no}",
                worker,
                json.dumps(
                    [
                        _maybe_edge_case(rng, entry, invalid_entries, 0.1)
                        for entry in entries
                    ]
                ),
            )
        )
    return files


def _generate_progress(rng: random.Random) -> list[tuple]:
    events = []
    for run_no in range(130):
        feed = _maybe_edge_case(
            rng,
            rng.choice([*SOCRATA_FEEDS, *FTP[:3], SMS_FEEDS[1], "Retired"]),
            SOCRATA_FEEDS[:1],
            0.3,
        )
        worker = rng.choice([*WORKERS, "unlogged"])
        offset_seconds = rng.choice([0, 20, 60, 120, 120, 200, 79320])
        event_types = ["start"] * (rng.random() < 0.8) + ["chunk"] * (
            300 if run_no == 0 else rng.choice([0, 1, 3, 12])
        )
        for seq, event_type in enumerate(
            event_types + rng.choice([[], ["finish"], ["finish"], ["finish", "chunk"]])
        ):
            ts = timestamp_at(offset_seconds - _maybe_edge_case(rng, 0, [1], 0.05))
            size = rng.choice([None, 0, 1000, 2**20, 2**33])
            events.append(
                (
                    feed,
                    f"r{run_no}",
                    seq,
                    _maybe_edge_case(rng, worker, WORKERS, 0.05),
                    ts,
                    event_type,
                    size,
                )
            )
            offset_seconds += _maybe_edge_case(
                rng,
                rng.choice([0, 0.01, 0.2, 0.25, 0.499999, 0.5]),
                [60, 60.000001, 3600, 7200],
                0.03,
            )
    return events


def _generate_heartbeats(rng: random.Random) -> list[tuple]:
    checks = [
        ("flagless", timestamp_at(3), None),
        ("late", timestamp_at(400), timestamp_at(380)),
    ]
    for worker in WORKERS:
        heartbeat_offset = 0
        for check_offset in rng.sample(range(400), 45):
            heartbeat_offset += rng.choice([0, 0, 0, 1, 1, 3, 20, 20.000001, 30])
            checks.append(
                (
                    worker,
                    timestamp_at(check_offset),
                    _maybe_edge_case(
                        rng,
                        timestamp_at(heartbeat_offset),
                        [
                            None,
                            timestamp_at(check_offset - 20),
                            timestamp_at(check_offset - 20.000001),
                        ],
                    ),
                )
            )
    return checks
