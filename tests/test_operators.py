import hashlib
import random
import statistics
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, floor, lit, md5, spark_partition_id, when

from feedops.operators.components import connected_components
from feedops.operators.hot_keys import (
    HOT_KEY_ROWS_SETTING,
    assign_range_slices,
    exact_medians,
    find_hot_keys,
    with_preceding_aggregates,
    split_by_hot_keys,
)
from feedops.operators.throttle import throttle
from feedops.plans.archives import extract_blocks, split_lines
from feedops.plans.history import latest_status_by_type
from feedops.plans.saved_logs import parse_history_files
from feedops.plans.snapshots import (
    USABLE_BODY_PATTERN,
    carrier_records,
    current_records,
    open_snapshots,
)
from tests.awkward import START, timestamp_at, make_zip
from tests.brute_force import CARRIER_HEADER
from tests.comparison import assert_rows


@pytest.fixture(params=["plain", "sliced"])
def either_route(request) -> None:
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")


def generate_series() -> dict[str | None, list]:
    rng = random.Random(0)
    return {
        "hot": [rng.choice([None, rng.randrange(-50, 50)]) for _ in range(200)],
        "sparse": [None] * 90 + [7] + [None] * 90,
        "void": [None] * 30,
        None: list(range(40)),
        "halves": [1] * 20 + [4] * 20,
        "even": [4, 1],
        "single": [3],
    }


def create_series_df(spark):
    rows = [
        (key, position, value)
        for key, values in generate_series().items()
        for position, value in enumerate(values)
    ]
    return spark.createDataFrame(rows[::-1], "key string, place int, value int")


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("descending", [False, True])
def test_preceding_aggregates_match_reference(spark, descending):
    expected = []
    for key, values in generate_series().items():
        for position, value in enumerate(values):
            preceding = [
                item
                for item in (values[:position:-1] if descending else values[:position])
                if item is not None
            ]
            expected_aggregates = (
                (preceding[-1], min(preceding), max(preceding), sum(preceding))
                if preceding
                else (None,) * 4
            )
            expected.append((key, position, value, *expected_aggregates))
    df = create_series_df(spark)
    aggregates = {name: (name, col("value")) for name in ("last", "min", "max", "sum")}
    hot_keys = find_hot_keys(df, ["key"])
    result_df = with_preceding_aggregates(
        df.union(df),
        ["key"],
        ["place"],
        hot_keys,
        descending=descending,
        drop_copies=True,
        **aggregates,
    )
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("either_route")
def test_median_is_exact(spark):
    df = create_series_df(spark)
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in generate_series().items()
    }
    assert_rows(
        exact_medians(df, ["key"], "value", find_hot_keys(df, ["key"])),
        [
            (key, float(statistics.median(values)), len(values))
            for key, values in non_null_values.items()
            if values
        ],
    )


def test_hot_key_is_split_into_balanced_slices(spark, settings):
    settings(HOT_KEY_ROWS_SETTING, 3000)
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 20))
    )
    hot_keys = find_hot_keys(df, ["key"])
    sliced_df, _ = assign_range_slices(
        split_by_hot_keys(df, ["key"], hot_keys)[1], ["key", "id"]
    )
    slice_sizes = [row["count"] for row in sliced_df.groupBy("slice").count().collect()]
    assert (hot_keys.count(), sum(slice_sizes)) == (1, 10_000)
    assert max(slice_sizes) < 2500
    counts_df = with_preceding_aggregates(
        df, ["key"], ["id"], hot_keys, earlier=("sum", lit(1))
    )
    rows = counts_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 30_000
    assert len({row.task for row in rows if row.key == -1}) >= 4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_keys", [10, 10_000])
def test_splits_hot_keys_above_and_below_broadcast_threshold(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("feedops.operators.hot_keys._BROADCAST_KEYS", broadcast_keys)
    df = spark.range(1500 * 12).withColumn("key", col("id") % 1500)
    hot_keys = find_hot_keys(df, ["key"])
    assert [
        split_df.count() for split_df in split_by_hot_keys(df, ["key"], hot_keys)
    ] == [0, 1500 * 12]
    counts_df = with_preceding_aggregates(
        df, ["key"], ["id"], hot_keys, earlier=("sum", lit(1))
    )
    assert_rows(counts_df, [(i, i % 1500, i // 1500 or None) for i in range(1500 * 12)])


@pytest.mark.usefixtures("either_route")
def test_throttle_matches_reference(spark):
    rng = random.Random(0)
    intervals_by_key = {
        "dense": [0, 0.001],
        "regular": [0.1],
        "ragged": [0, 0.01, 0.2, 0.499999, 0.5, 3],
        "sparse": [0.5, 9],
    }
    intervals_by_key[None] = [0.3]
    rows = [("short", timestamp_at(0.1), 0, START)]
    expected = []
    for key, intervals in intervals_by_key.items():
        ts = last_emitted_ts = START
        for seq in range(400):
            ts += timedelta(seconds=rng.choice(intervals))
            rows.append((key, ts, seq, START))
            if ts - last_emitted_ts >= timedelta(seconds=0.5):
                expected.append(rows[-1])
                last_emitted_ts = ts
    events_df = spark.createDataFrame(
        rng.sample(rows, len(rows)),
        "key string, ts timestamp_ntz, seq int, since timestamp_ntz",
    )
    assert_rows(
        throttle(
            events_df,
            ["key"],
            ["ts", "seq"],
            find_hot_keys(events_df, ["key"]),
            "since",
            0.5,
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("edges_per_task", [5, 1000])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr("feedops.operators.components.EDGES_PER_TASK", edges_per_task)
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(200, 260)),
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    expected = (
        [(node, 0) for node in range(1, 100)]
        + [(node, 200) for node in [*range(201, 260), 300]]
        + [(401, 400)]
    )
    assert_rows(
        connected_components(spark.createDataFrame(edges, "node int, root int")),
        expected,
    )


def test_latest_status_returns_full_row_including_nulls(spark, tables):
    entries = [
        (1, "r", "ada", "ftp", "failed", timestamp_at(0), "{}"),
        (2, None, "ada", "ftp", "success", timestamp_at(1), None),
    ]
    latest_df = latest_status_by_type(spark, tables(update_history=entries))
    assert_rows(latest_df, [("ftp", 2, None, "ada", "success", timestamp_at(1), None)])


def test_archive_member_blocks_preserve_bytes_and_lines(frame):
    # The Latin-1 byte is synthetic.
    content = b"head\r\n\nshort\n" + b"long" * 50 + b"\r\nlone\rreturn\n\xe9\n\nlast"
    archives_df = frame(
        "archives",
        [("T", "T_1.zip", START, None, None, make_zip(("t_1.TXT", content)))],
    )
    blocks_df = extract_blocks(
        archives_df, frame("feeds", [("T", "sms", "")]), block_bytes=4
    )
    rows = blocks_df.orderBy("first_line_no").collect()
    assert len(rows) > 3
    assert b"".join(row.content for row in rows) == content
    expected_lines = ["head", "", "short", "long" * 50, "lone\rreturn", "�", "", "last"]
    assert_rows(
        split_lines(blocks_df).select("line_no", "line"), enumerate(expected_lines, 1)
    )


@pytest.mark.parametrize("held_bytes", [0, 10_000])
def test_verbatim_extraction_bounds_block_size_without_line_feeds(
    frame, monkeypatch, held_bytes
):
    monkeypatch.setattr("feedops.plans.archives._HELD_BYTES", held_bytes)
    content = b"".join(b"line %d\r" % i for i in range(500))
    archives_df = frame(
        "archives",
        [("T", "T_1.zip", START, None, None, make_zip(("T_1.txt", content)))],
    )
    blocks_df = extract_blocks(
        archives_df, frame("feeds", [("T", "sms", "")]), block_bytes=64, verbatim=True
    )
    rows = blocks_df.orderBy("block_no").collect()
    assert max(len(row.content) for row in rows) == 128
    assert b"".join(row.content for row in rows) == content
    assert {row.member_sha256 for row in rows} == {hashlib.sha256(content).hexdigest()}


def test_splitting_snapshots_into_blocks_preserves_records(spark, awkward, monkeypatch):
    snapshots_df = spark.read.parquet(f"{awkward}/csv_snapshots.parquet").filter(
        col("body").rlike(USABLE_BODY_PATTERN)
    )
    expected = carrier_records(snapshots_df).collect()
    monkeypatch.setattr("feedops.plans.snapshots._ROWS_PER_BLOCK", 2)
    monkeypatch.setattr("feedops.plans.snapshots._SPLIT_FROM_BYTES", 0)
    assert_rows(carrier_records(snapshots_df), expected)


def test_splitting_history_files_into_chunks_preserves_entries(
    spark, awkward, monkeypatch
):
    files_df = spark.read.parquet(f"{awkward}/history_files.parquet")
    expected = parse_history_files(files_df).collect()
    monkeypatch.setattr("feedops.plans.saved_logs._CHUNK_ELEMENTS", 3)
    assert_rows(parse_history_files(files_df), expected)


@pytest.mark.parametrize("read_records", [carrier_records, current_records])
def test_large_snapshot_is_parsed_across_partitions(frame, settings, read_records):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    body = CARRIER_HEADER + "\n1,Ash,QA,2,10.50,2020-02-29," * 30_000
    snapshots_df = open_snapshots(
        frame("csv_snapshots", [("Roll", START, START, body)])
    )
    records_df = read_records(snapshots_df).filter(col("record_no") > 0)
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (2, 30_000)


def test_large_quoted_field_is_not_truncated(frame):
    remark = 'line, "quoted"\r\n' * 100_000
    body = f'{CARRIER_HEADER}\n1,,,,,,"{remark.replace(chr(34), chr(34) * 2)}"\n2,a\rb,,,,,'
    records_df = carrier_records(
        frame("csv_snapshots", [("Roll", START, START, body)])
    ).filter(col("record_no") > 0)
    assert_rows(
        records_df.select("record_no", "legal_name", md5("remark"), "reason"),
        [
            (1, None, hashlib.md5(remark.encode()).hexdigest(), None),
            (2, "a\rb", None, None),
        ],
    )
