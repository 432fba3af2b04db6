"""Draft layouts are inferred from feed data, and loading with one rejects exactly the records it predicted."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from feedops.cli import main
from feedops.plans.layout_drafts import draft_layouts
from feedops.plans.layouts import feed_table, loaded_cells
from tests import brute_force
from tests.awkward import timestamp_at
from tests.comparison import assert_rows
from tests.test_layouts import build_snapshot_rows
from tests.test_linked_payloads import externalize_payloads

# These records, including the malformed ones, are synthetic test data.
CRASHES_CSV = """\ufeffreport,zip,lat,usd,day,seen,towed,"a,b",none,,report,change\r
1,00501,-1.25,1.50,2025-02-28,2025-01-01T00:00:00,true,"x\ny",,,x,-1\r
2,90210,40,2.00,2025-02-29,2025-01-01 00:00:00.5,false,7,,,x,2\r
3,10001,7.125,3.10,2025-03-01,,true,,"",,x,3\r
4,10002,0.5,0.99,2025-03-02,,false,z,,,x,0\r
too,short"""
SNAPSHOTS = [
    ("Crash", timestamp_at(0), "older\n1"),
    *[("Crash", timestamp_at(1), CRASHES_CSV)] * 2,
    ("Crash", timestamp_at(2), " <html>,busy"),
    ("Crash", timestamp_at(3), None),
    ("Bare", timestamp_at(0), "only"),
    ("Void", timestamp_at(0), ""),
    ("Void", timestamp_at(1), '{"error": true}'),
]
TYPE_PARSERS = {
    "boolean": ("true|false", str),
    "bigint": (r"-?\d{1,18}", int),
    "decimal": (r"-?\d{1,18}(\.\d{1,18})?", Decimal),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "timestamp_ntz": (
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?",
        datetime.fromisoformat,
    ),
}


def reference_column_profile(values: list[str]) -> tuple:
    """Return a column's base type, required flag, and its record, non-empty and invalid value counts."""
    non_empty = [value for value in values if value]
    stats = bool(non_empty) and non_empty == values, len(values), len(non_empty)
    if non_empty and not any(
        re.fullmatch(r"0\d{1,17}", value, re.ASCII) for value in non_empty
    ):
        for base_type, parser in TYPE_PARSERS.items():
            invalid_count = sum(
                brute_force.parse_value(value, *parser) is brute_force.INVALID
                for value in non_empty
            )
            if 100 * invalid_count <= 5 * len(non_empty):
                return base_type, *stats, invalid_count
    return "string", *stats, 0


@pytest.mark.parametrize("in_files", [False, True])
def test_infers_narrowest_lossless_type_per_column(spark, tables, tmp_path, in_files):
    tables_dir = tables(csv_snapshots=build_snapshot_rows(SNAPSHOTS))
    if in_files:
        externalize_payloads(tables_dir, tmp_path / "files")
    assert_rows(
        draft_layouts(spark, tables_dir, min_percent=75),
        [
            ("Bare", "only", "string", False, None, 0, 0, 0),
            ("Crash", "report", "bigint", True, None, 4, 4, 0),
            ("Crash", "zip", "string", True, None, 4, 4, 0),
            (
                "Crash",
                "lat",
                "decimal(21,3)",
                True,
                r"-?\d{1,18}(?:\.\d{1,3})?",
                4,
                4,
                0,
            ),
            ("Crash", "usd", "decimal(20,2)", True, None, 4, 4, 0),
            ("Crash", "day", "date", True, None, 4, 4, 1),
            ("Crash", "seen", "timestamp_ntz", False, None, 4, 2, 0),
            ("Crash", "towed", "boolean", True, None, 4, 4, 0),
            ("Crash", "a,b", "string", False, None, 4, 3, 0),
            ("Crash", "none", "string", False, None, 4, 0, 0),
            ("Crash", "change", "bigint", True, r"-?\d{1,18}", 4, 4, 0),
        ],
    )


def test_layout_load_accepts_unedited_draft(spark, tables, tmp_path, store):
    tables_dir = tables(csv_snapshots=build_snapshot_rows(SNAPSHOTS[:3]))
    draft_path = str(tmp_path / "draft")
    main(
        [
            "run",
            "draft_layouts",
            tables_dir,
            "--min-percent",
            "75",
            "--output",
            draft_path,
        ],
        spark,
    )
    main(["run", "layout_load", tables_dir, draft_path, "--store", store], spark)
    assert_rows(
        feed_table(spark, store, "Crash").select("report", "zip", "lat", "change"),
        [
            (1, "00501", Decimal("-1.250"), -1),
            (3, "10001", Decimal("7.125"), 3),
            (4, "10002", Decimal("0.500"), 0),
        ],
    )
    rejected_df = loaded_cells(spark, store).select("record_no", "reason").dropna()
    assert_rows(rejected_df, [(2, "day"), (5, "field_count")])


def test_drafts_match_python_reference(spark, tables_dir):
    snapshots = brute_force.snapshots(tables_dir)
    latest_rows = {
        snap.feed: snap.rows
        for snap in snapshots
        if snap.rows and not re.match(r"\s*[<{\[]", snap.rows[0][0])
    }
    expected = [
        (
            feed,
            name,
            *reference_column_profile(
                [row[header.index(name)] for row in rows if len(row) == len(header)]
            ),
        )
        for feed, (header, *rows) in latest_rows.items()
        for name in set(header) - {""}
    ]
    drafts = draft_layouts(spark, tables_dir).drop("pattern").collect()
    assert expected
    assert_rows(
        [
            (feed, name, sql_type.partition("(")[0], *rest)
            for feed, name, sql_type, *rest in drafts
        ],
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_min_percent(spark, tables):
    assert draft_layouts(spark, tables()).isEmpty()
    with pytest.raises(ValueError, match="min_percent"):
        draft_layouts(spark, tables(), min_percent=0)
