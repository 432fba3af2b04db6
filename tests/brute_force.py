"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

import csv
import hashlib
import io
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

CARRIER_HEADER = "carrier_no,legal_name,area,power_units,coverage_usd,added_on,remark"
REPORT_HEADER = "report_no,carrier_no,event_date,area,code,points"
INVALID = object()

csv.field_size_limit(2**30)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_value(text: str, pattern: str, convert, required: bool = False):
    if text == "":
        return INVALID if required else None
    try:
        return convert(text) if re.fullmatch(pattern, text, re.ASCII) else INVALID
    except ValueError:
        return INVALID


def snapshots(folder: str) -> list[SimpleNamespace]:
    """Return the parsed snapshots, deduplicated and sorted by feed and version."""
    bodies = {
        (row["feed"], row["version_ts"]): row["body"]
        for row in table(folder, "csv_snapshots")
    }
    result = []
    for (feed, version), body in sorted(bodies.items()):
        rows = [
            row
            for row in csv.reader(
                io.StringIO((body or "").removeprefix("\ufeff"), newline="")
            )
            if row
        ]
        has_valid_header = rows[:1] == [CARRIER_HEADER.split(",")]
        records = (
            [parse_carrier(number, row) for number, row in enumerate(rows[1:], 1)]
            if has_valid_header
            else []
        )
        states = {
            record.values[0]: record.values[1:]
            for record in records
            if not record.problem
        }
        result.append(
            SimpleNamespace(
                feed=feed,
                version=version,
                body=body,
                rows=rows,
                usable=has_valid_header,
                records=records,
                states=states,
            )
        )
    return result


def parse_carrier(number: int, row: list[str]) -> SimpleNamespace:
    if len(row) != 7:
        return SimpleNamespace(
            number=number, row=row, problem="field_count", bad_value=None
        )
    values = (
        parse_value(row[0], r"\d{1,18}", int, required=True),
        row[1] or None,
        row[2] or None,
        parse_value(row[3], r"\d{1,9}", int),
        parse_value(row[4], r"\d{1,10}\.\d\d", Decimal),
        parse_value(row[5], r"\d{4}-\d\d-\d\d", date.fromisoformat),
        row[6] or None,
    )
    errors = [
        (name, text or None)
        for name, text, value in zip(CARRIER_HEADER.split(","), row, values)
        if value is INVALID
    ]
    problem, bad_value = errors[0] if errors else (None, None)
    return SimpleNamespace(
        number=number, row=row, values=values, problem=problem, bad_value=bad_value
    )


def group_by_feed(items) -> dict[str, list]:
    groups = defaultdict(list)
    for item in items:
        groups[item.feed].append(item)
    return groups


def get_usable_snapshot_series(folder: str) -> list[list[SimpleNamespace]]:
    return list(
        group_by_feed(
            snapshot for snapshot in snapshots(folder) if snapshot.usable
        ).values()
    )


def snapshot_load(folder: str) -> Iterator[tuple]:
    for *_, latest in get_usable_snapshot_series(folder):
        yield from (
            (latest.feed, record.number, latest.version, *record.values)
            for record in latest.records
            if not record.problem
        )


def snapshot_quarantine(folder: str) -> Iterator[tuple]:
    for snapshot in snapshots(folder):
        if not snapshot.usable:
            yield snapshot.feed, snapshot.version, 0, (
                "no_body" if snapshot.body is None else "bad_header"
            ), None, None
        for record in snapshot.records:
            if record.problem:
                yield snapshot.feed, snapshot.version, record.number, record.problem, len(
                    record.row
                ), record.bad_value


def snapshot_changes(folder: str) -> Iterator[tuple]:
    columns = CARRIER_HEADER.split(",")[1:]
    for series in get_usable_snapshot_series(folder):
        for old, new in pairwise(series):
            for carrier_no in old.states.keys() | new.states.keys():
                before, after = old.states.get(carrier_no), new.states.get(carrier_no)
                change_key = (new.feed, new.version, carrier_no, old.version)
                if before is None or after is None:
                    yield *change_key, "insert" if before is None else "delete", None
                elif before != after:
                    yield *change_key, "update", ",".join(
                        name for name, a, b in zip(columns, before, after) if a != b
                    )


def carrier_record_history(folder: str) -> Iterator[tuple]:
    for series in get_usable_snapshot_series(folder):
        open_states = {}
        for snapshot in series:
            for carrier_no, (valid_from, state) in list(open_states.items()):
                if snapshot.states.get(carrier_no) != state:
                    yield snapshot.feed, carrier_no, valid_from, snapshot.version, *state
                    del open_states[carrier_no]
            for carrier_no, state in snapshot.states.items():
                open_states.setdefault(carrier_no, (snapshot.version, state))
        yield from (
            (series[0].feed, carrier_no, valid_from, None, *state)
            for carrier_no, (valid_from, state) in open_states.items()
        )


def snapshot_header_drift(folder: str) -> Iterator[tuple]:
    for series in group_by_feed(
        snapshot for snapshot in snapshots(folder) if snapshot.rows
    ).values():
        for old, new in pairwise(series):
            old_header, new_header = old.rows[0], new.rows[0]
            if old_header != new_header:
                yield new.feed, new.version, old.version, sorted(
                    {*new_header} - {*old_header}
                ), sorted({*old_header} - {*new_header}), len(new_header)


def snapshot_quality(folder: str) -> Iterator[tuple]:
    for series in get_usable_snapshot_series(folder):
        for old, new in pairwise([None, *series]):
            record_count = len(new.records)
            valid_count = sum(not record.problem for record in new.records)
            comparison = (
                (
                    len(old.records),
                    record_count < len(old.records) / 2,
                    old.body == new.body,
                )
                if old
                else (None,) * 3
            )
            yield new.feed, new.version, len(
                new.body.encode()
            ), record_count, valid_count, len(new.states), *comparison


def alias_feed_groups(folder: str) -> Iterator[tuple]:
    all_snapshots = snapshots(folder)
    groups = {snapshot.feed: {snapshot.feed} for snapshot in all_snapshots}
    first_feed_by_body = {}
    for snapshot in all_snapshots:
        if snapshot.records:
            merged_group = (
                groups[snapshot.feed]
                | groups[first_feed_by_body.setdefault(snapshot.body, snapshot.feed)]
            )
            groups.update(dict.fromkeys(merged_group, merged_group))
    yield from ((feed, min(group), len(group)) for feed, group in groups.items())


def open_zip(body: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(body or b""))
    except zipfile.BadZipFile:
        return None


def parse_month(token: str) -> date | None:
    month = parse_value(
        token, r"\d{4}[A-Za-z]{3}", lambda text: datetime.strptime(text, "%Y%b").date()
    )
    return None if month is INVALID else month


def read_landed_archives(folder: str) -> list[SimpleNamespace]:
    """Extract the landed SMS and FTP archives and return them newest first."""
    family_by_feed = {row["feed"]: row["family"] for row in table(folder, "feeds")}
    result = []
    for row in table(folder, "archives"):
        feed, name, family = (
            row["feed"],
            row["file_name"],
            family_by_feed.get(row["feed"]),
        )
        if family not in ("sms", "ftp") or not name.endswith(".zip"):
            continue
        name_parts = [part.split(".")[0] for part in name.split("_")]
        if family == "sms":
            token = name_parts[-1]
            target = f"{feed}_{name_parts[-1]}.txt"
        else:
            token = "".join(re.findall("_([0-9]{4}[A-Za-z]{3})", name)[:1])
            target = f"{name_parts[1]}_{feed}.txt" if len(name_parts) > 1 else None
        outcome, member, content = extract_archive(row["body"], target)
        *lines, last_line = re.split("\r?\n", (content or b"").decode(errors="replace"))
        result.append(
            SimpleNamespace(
                feed=feed,
                name=name,
                family=family,
                period=parse_month(token),
                target=target,
                outcome=outcome,
                member=member,
                content=content,
                lines=[*lines, last_line] if last_line else lines,
            )
        )
    return sorted(
        result,
        key=lambda archive: (
            -archive.period.toordinal() if archive.period else 0,
            archive.name,
        ),
    )


def extract_archive(body: bytes | None, target: str | None) -> tuple:
    archive = open_zip(body)
    if target is None or archive is None:
        return "bad_name" if target is None else "unreadable", None, None
    for member in archive.infolist():
        if member.filename.lower() == target.lower():
            try:
                return "extracted", member.filename, archive.read(member)
            except (zipfile.BadZipFile, zlib.error):
                return "corrupt", member.filename, None
    return "not_found", None, None


def reports(archive: SimpleNamespace) -> Iterator[tuple]:
    """Yield the line number, raw text and parsed values of each report. The values are None if it is invalid."""
    for line_no, line in enumerate(archive.lines, 1):
        if archive.lines[0] == REPORT_HEADER and line_no > 1 and line:
            row = line.split(",")
            values = len(row) == 6 and (
                parse_value(row[0], r"\d{1,18}", int, required=True),
                parse_value(row[1], r"\d{1,18}", int),
                parse_value(
                    row[2], r"\d{4}-\d\d-\d\d", date.fromisoformat, required=True
                ),
                row[3] or None,
                row[4] or None,
                parse_value(row[5], r"\d{1,9}", int),
            )
            yield line_no, line, values if values and INVALID not in values else None


def get_valid_reports(archive: SimpleNamespace) -> list[tuple]:
    return [values for _, _, values in reports(archive) if values]


def archive_extraction(folder: str) -> Iterator[tuple]:
    for archive in read_landed_archives(folder):
        content = archive.content
        size_and_checksum = (
            (None, None)
            if content is None
            else (len(content), hashlib.sha256(content).hexdigest())
        )
        yield archive.feed, archive.name, archive.target, archive.outcome, archive.member, *size_and_checksum


def extracted_lines(folder: str) -> Iterator[tuple]:
    for archive in read_landed_archives(folder):
        for line_no, line in enumerate(archive.lines, 1):
            yield archive.feed, archive.name, line_no, archive.family, archive.period, archive.target, line


def archive_members(folder: str) -> Iterator[tuple]:
    for row in table(folder, "archives"):
        archive = open_zip(row["body"])
        for member_no, member in enumerate(archive.infolist() if archive else [], 1):
            name = member.filename
            yield row["feed"], row["file_name"], member_no, name, name.split("/")[
                -1
            ], member.compress_size, member.file_size


def extraction_summary(folder: str) -> Iterator[tuple]:
    for feed, archives in group_by_feed(read_landed_archives(folder)).items():
        extracted = [archive for archive in archives if archive.outcome == "extracted"]
        line_count = sum(len(archive.lines) for archive in extracted)
        yield feed, len(extracted), len(archives) - len(extracted), line_count, (
            extracted[0].name if extracted else None
        )


def monthly_reports_load(folder: str) -> Iterator[tuple]:
    for latest, *_ in group_by_feed(
        archive
        for archive in read_landed_archives(folder)
        if archive.outcome == "extracted"
    ).values():
        for line_no, line, values in reports(latest):
            yield latest.feed, line_no, latest.name, *(values or [None] * 6), (
                None if values else line
            )


def monthly_reports_upsert(folder: str) -> Iterator[tuple]:
    versions_by_key = defaultdict(list)
    for archive in reversed(read_landed_archives(folder)):
        for values in get_valid_reports(archive) if archive.period else []:
            versions_by_key[archive.feed, values[0]].append((archive.period, values))
    for (feed, _), versions in versions_by_key.items():
        yield feed, *versions[-1][1], versions[0][0], versions[-1][0], len(versions)


def unknown_carriers(folder: str) -> Iterator[tuple]:
    known_carriers = {
        carrier_no
        for series in get_usable_snapshot_series(folder)
        for carrier_no in series[-1].states
    }
    reports_by_carrier = defaultdict(list)
    for archive in read_landed_archives(folder):
        for report_no, carrier_no, event_date, *_ in get_valid_reports(archive):
            if carrier_no is not None and carrier_no not in known_carriers:
                reports_by_carrier[carrier_no].append(
                    (archive.feed, report_no, event_date)
                )
    for carrier_no, rows in reports_by_carrier.items():
        yield carrier_no, len({row[:2] for row in rows}), len(
            {row[0] for row in rows}
        ), max(row[2] for row in rows)


def count_distinct_carriers(folder: str) -> Iterator[tuple]:
    carriers_by_period = defaultdict(list)
    seen = set()
    for archive in read_landed_archives(folder):
        for _, carrier_no, *_ in get_valid_reports(archive):
            if archive.period and carrier_no is not None:
                carriers_by_period[archive.period].append(carrier_no)
    for period, carriers in sorted(carriers_by_period.items()):
        seen.update(carriers)
        yield period, len(carriers), len(set(carriers)), len(seen)


def downstream_carrier_analysis(folder: str) -> Iterator[tuple]:
    carriers = {}
    reports_by_carrier = defaultdict(list)
    for snapshot in sorted(
        (series[-1] for series in get_usable_snapshot_series(folder)),
        key=lambda item: (item.version, item.feed),
    ):
        carriers.update(snapshot.states)
    for _, _, carrier_no, event_date, _, _, points, *_ in monthly_reports_upsert(
        folder
    ):
        reports_by_carrier[carrier_no].append((event_date, points or 0))
    area_points = defaultdict(int)
    area_units = defaultdict(int)
    for carrier_no, (_, area, units, *_) in carriers.items():
        if units:
            area_points[area or "unknown"] += sum(
                points for _, points in reports_by_carrier[carrier_no]
            )
            area_units[area or "unknown"] += units
    for carrier_no, (name, area, units, coverage, *_) in carriers.items():
        area, report_count, points = (
            area or "unknown",
            len(reports_by_carrier[carrier_no]),
            sum(points for _, points in reports_by_carrier[carrier_no]),
        )
        points_per_unit = points / units if units else None
        ratio = (
            points_per_unit * area_units[area] / area_points[area]
            if units and area_points[area]
            else None
        )
        last_event_date = max(
            (day for day, _ in reports_by_carrier[carrier_no]), default=None
        )
        yield carrier_no, name, area, units, coverage, report_count, points, last_event_date, points_per_unit, ratio, (
            ratio or 0
        ) >= 3 and report_count >= 5
