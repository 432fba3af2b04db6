"""Tests for loading each feed according to its declared column layout."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from feedops.plans.layouts import (
    LAYOUTS_SCHEMA,
    feed_table,
    layout_load,
    load_by_layout,
    loaded_cells,
    read_loaded_snapshots,
)
from feedops.sources.inputs import read_input
from tests.awkward import timestamp_at
from tests.comparison import assert_rows
from tests.test_linked_payloads import externalize_payloads

DECLARED_COLUMNS = [
    ("Crash", "report", "bigint", True, None),
    ("Crash", "day", "date", False, None),
    ("Crash", "state", "string", None, "[A-Z]{2}"),
    ("Cover", "usd", "decimal(6,2)", False, None),
    ("Cover", "USD", "boolean", False, None),
    ("Cover", "section", "int", True, r"-?\d+"),
    ("Cover", "a.`b c", None, None, None),
]
# The invalid records are synthetic.
SNAPSHOTS = [
    (
        "Crash",
        timestamp_at(0),
        "﻿day,report,extra,report\r\n2025-02-28,007,x,bad\r\n\r\n2025-02-29,,x,1\r\n1,2\r\n,,,",
    ),
    ("Crash", timestamp_at(1), 'state,"report",day\nQA,1,\nqa,2,'),
    ("Crash", timestamp_at(1), 'state,"report",day\nQA,1,\nqa,2,'),
    ("Crash", timestamp_at(2), "<html>"),
    (
        "Cover",
        timestamp_at(0),
        'USD,usd,section,a.`b c,\ntrue,0012.50,-3,"x,""y""\nz",\nno,1.5,1,,',
    ),
    ("Cover", timestamp_at(1), None),
    ("Stray", timestamp_at(0), "a\n1"),
]


def build_snapshot_rows(snapshots: list[tuple]) -> list[tuple]:
    return [(feed, version, timestamp_at(9), body) for feed, version, body in snapshots]


@pytest.mark.parametrize("in_files", [False, True])
def test_loads_feeds_with_different_schemas_in_one_run(
    spark, tables, tmp_path, store, in_files
):
    tables_dir = tables(csv_snapshots=build_snapshot_rows(SNAPSHOTS))
    if in_files:
        externalize_payloads(tables_dir, tmp_path / "files")
    load_by_layout(
        read_input(spark, tables_dir, "csv_snapshots"),
        spark.createDataFrame(DECLARED_COLUMNS, LAYOUTS_SCHEMA),
        store,
    )

    crash_columns = ["day", "report", "state"]
    cover_columns = ["USD", "a.`b c", "section", "usd"]
    assert_rows(
        loaded_cells(spark, store),
        [
            (
                "Crash",
                timestamp_at(0),
                1,
                crash_columns,
                None,
                ["2025-02-28", "7", None],
                None,
            ),
            ("Crash", timestamp_at(0), 2, crash_columns, "day", None, "2025-02-29"),
            ("Crash", timestamp_at(0), 3, crash_columns, "field_count", None, "1,2"),
            ("Crash", timestamp_at(0), 4, crash_columns, "report", None, None),
            ("Crash", timestamp_at(1), 1, crash_columns, None, [None, "1", "QA"], None),
            ("Crash", timestamp_at(1), 2, crash_columns, "state", None, "qa"),
            (
                "Cover",
                timestamp_at(0),
                1,
                cover_columns,
                None,
                ["true", 'x,"y"\nz', "-3", "12.50"],
                None,
            ),
            ("Cover", timestamp_at(0), 2, cover_columns, "USD", None, "no"),
        ],
    )
    assert_rows(
        read_loaded_snapshots(spark, store).select(
            "feed", "version_ts", "missing", "undeclared", "reason"
        ),
        [
            ("Crash", timestamp_at(0), ["state"], ["extra"], None),
            ("Crash", timestamp_at(1), [], [], None),
            (
                "Crash",
                timestamp_at(2),
                crash_columns,
                ["<html>"],
                "missing_required_column",
            ),
            ("Cover", timestamp_at(0), [], [], None),
            ("Cover", timestamp_at(1), cover_columns, [], "no_body"),
            ("Stray", timestamp_at(0), None, ["a"], "no_layout"),
        ],
    )
    typed_df = feed_table(spark, store, "Cover")
    expected_dtypes = [
        ("USD", "boolean"),
        ("a.`b c", "string"),
        ("section_2", "int"),
        ("usd_2", "decimal(6,2)"),
    ]
    assert typed_df.dtypes[2:] == expected_dtypes
    assert_rows(
        typed_df, [(timestamp_at(0), 1, True, 'x,"y"\nz', -3, Decimal("12.50"))]
    )


def test_load_overwrites_only_loaded_feeds_even_after_layout_change(
    spark, tables, tmp_path, store
):
    layouts_path = tmp_path / "layouts.csv"
    runs = [
        (
            "A,n,int,true,\nB,n,int,true,\nC,n,int,true,",
            {"A": "n\n1\n2", "B": "n\n3", "C": "n\n4"},
        ),
        ("A,on,date,true,\nC,n,int,true,", {"A": "n,on\n5,2025-03-01", "C": "<html>"}),
    ]
    for run_index, (layout_csv, bodies) in enumerate(runs):
        layouts_path.write_text(
            f"feed,column_name,sql_type,required,pattern\n{layout_csv}"
        )
        snapshots = build_snapshot_rows(
            [
                ("A", timestamp_at(-1), "n\n9"),
                *(
                    (feed, timestamp_at(run_index), body)
                    for feed, body in bodies.items()
                ),
            ]
        )
        result_df = layout_load(
            spark, tables(csv_snapshots=snapshots), str(layouts_path), store
        )

    assert_rows(feed_table(spark, store, "A"), [(timestamp_at(1), 1, date(2025, 3, 1))])
    cells_df = loaded_cells(spark, store).select("feed", "cell_values")
    assert_rows(cells_df, [("A", ["2025-03-01"]), ("B", ["3"]), ("C", ["4"])])
    assert_rows(
        result_df.filter(col("reason").isNotNull()).select("feed", "version_ts"),
        [("C", timestamp_at(1))],
    )
    with pytest.raises(KeyError):
        feed_table(spark, store, "D")


@pytest.mark.parametrize(
    ("sql_type", "name", "complaint"),
    [("blob", "b", "type"), ("date", "n", "repeated")],
)
def test_rejects_invalid_layout_before_writing(
    spark, frame, store, sql_type, name, complaint
):
    layouts_df = spark.createDataFrame(
        [("A", "n", "int", False, None), ("A", name, sql_type, False, None)],
        LAYOUTS_SCHEMA,
    )
    with pytest.raises(ValueError, match=complaint):
        load_by_layout(
            frame(
                "csv_snapshots", build_snapshot_rows([("A", timestamp_at(0), "n\n1")])
            ),
            layouts_df,
            store,
        )
    assert read_loaded_snapshots(spark, store).isEmpty()
