"""Test that file processing is distributed across tasks regardless of file size or directory nesting."""

import hashlib
import io
import json
import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    input_file_name,
    lit,
    spark_partition_id,
)

from feedops.operators.balancing import (
    OPEN_COST_BYTES,
    TARGET_PARTITION_BYTES,
    repartition_by_size,
)
from feedops.plans import archives
from feedops.plans.saved_logs import parse_history_files
from feedops.plans.snapshots import read_csv_files
from feedops.sources import landing
from feedops.sources.json_files import read_array_blocks
from tests import brute_force
from tests.awkward import timestamp_at, make_zip
from tests.brute_force import CARRIER_HEADER, REPORT_HEADER
from tests.comparison import assert_rows
from tests.test_landing import put


def collect_by_partition(df, column: str) -> list[list]:
    """Return the column's values for each non-empty partition, ordered by partition ID (task launch order)."""
    partitions = df.groupBy(spark_partition_id()).agg(collect_list(column)).collect()
    return [values for _, values in sorted(partitions)]


def create_linked_payloads_df(spark, root: Path, files: dict[str, bytes]):
    put(root, files)
    rows = [(*name.split("/"), None, f"file:{root}/{name}") for name in files]
    return spark.createDataFrame(
        rows, "feed string, file_name string, body binary, path string"
    ).coalesce(1)


@pytest.mark.parametrize("hot_key_rows", [250_000, 12])
def test_large_files_get_dedicated_partitions_and_are_scheduled_first(
    spark, settings, hot_key_rows
):
    settings("spark.feedops.hotKeyRows", hot_key_rows)
    large_sizes = [9 << 30, 2 << 30, 2 << 30, 100 << 20]
    rng = random.Random(0)
    sizes = [*(rng.randrange(4 << 20) for _ in range(600)), *large_sizes, 0, 0]
    partitions = collect_by_partition(
        repartition_by_size(
            spark.createDataFrame(enumerate(sizes), "id int, size_bytes bigint")
        ),
        "size_bytes",
    )
    assert partitions[:4] == [[size] for size in large_sizes]
    assert sorted(size for partition in partitions for size in partition) == sorted(
        sizes
    )
    partition_costs = [
        sum(partition) + OPEN_COST_BYTES * len(partition)
        for partition in partitions[4:-1]
    ]
    assert partition_costs and all(
        abs(cost - TARGET_PARTITION_BYTES) < 5 << 20 for cost in partition_costs
    )


def test_repartition_by_size_handles_empty_input_and_null_sizes(spark):
    files_df = spark.createDataFrame([(None,), (None,)], "size_bytes bigint")
    assert [
        repartition_by_size(files_df.limit(num_rows)).count() for num_rows in (0, 2)
    ] == [0, 2]


@pytest.mark.parametrize("broadcast_bytes", [10 << 20, -1])
def test_linked_archives_from_one_partition_use_all_cores(
    spark, frame, tmp_path, settings, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    files = {
        f"T/T_{number}.zip": make_zip((f"T_{number}.txt", "a"))
        for number in range(10, 74)
    }
    blocks = archives.extract_blocks(
        create_linked_payloads_df(spark, tmp_path, files),
        frame("feeds", [("T", "sms", "")]),
    )
    # Each decompression task writes its own output file.
    rows_per_task = [spark.read.parquet(file).count() for file in blocks.inputFiles()]
    cores = spark.sparkContext.defaultParallelism
    assert (
        len(rows_per_task) >= min(cores, 64)
        and sum(rows_per_task) == 64
        and max(rows_per_task) <= -(-64 // cores)
    )


def test_large_member_is_decompressed_once_and_requires_valid_checksum(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "_HELD_BYTES", 0)
    content = b"".join(b"line %d\n" % number for number in range(5000))
    valid_zip = make_zip(("T_1.txt", content), method=zipfile.ZIP_STORED)
    # The single-byte corruption is synthetic test data.
    corrupt_zip = make_zip(("T_2.txt", content), method=zipfile.ZIP_STORED).replace(
        b"line 4999", b"line 4998"
    )
    with monkeypatch.context() as patched:
        open_calls = []
        original_open = zipfile.ZipFile.open
        patched.setattr(
            zipfile.ZipFile,
            "open",
            lambda *args: open_calls.append(args) or original_open(*args),
        )
        assert (
            len(
                list(
                    archives._unpack_target(
                        io.BytesIO(valid_zip), "T_1.txt", 64, True, provisional=True
                    )
                )
            )
            > 30
        )
        assert len(open_calls) == 1

    files_df = create_linked_payloads_df(
        spark, tmp_path, {"T/T_1.zip": valid_zip, "T/T_2.zip": corrupt_zip}
    )
    blocks = archives.extract_blocks(
        files_df, frame("feeds", [("T", "sms", "")]), block_bytes=64, verbatim=True
    )
    *valid_rows, corrupt_row = blocks.orderBy("file_name", "block_no").collect()
    assert (corrupt_row.file_name, corrupt_row.outcome, corrupt_row.content) == (
        "T_2.zip",
        "corrupt",
        None,
    )
    assert b"".join(row.content for row in valid_rows) == content
    member_metadata = {(row.member_bytes, row.member_sha256) for row in valid_rows}
    assert member_metadata == {(len(content), hashlib.sha256(content).hexdigest())}


@pytest.mark.parametrize("block_bytes", [1, 4, 7, 64])
def test_lines_within_length_limit_are_not_split_at_block_boundaries(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(archives, "MAX_LINE_BYTES", 10)
    rng = random.Random(block_bytes)
    for _ in range(200):
        lines = [b"x" * rng.choice([0, 1, 9, 10, 11, 12, 40]) for _ in range(6)] + [
            b"x" * rng.choice([1, 10, 11, 40])
        ]
        blocks = archives._iter_line_blocks(
            io.BytesIO(b"\n".join(lines) + rng.choice([b"", b"\n"])), block_bytes
        )
        actual = [
            line
            for block in blocks
            for line in ([block] if isinstance(block, int) else block.splitlines())
        ]
        assert actual == [line if len(line) <= 10 else len(line) for line in lines]


def test_every_line_is_extracted_or_rejected_exactly_once(
    spark, tables, store, monkeypatch
):
    monkeypatch.setattr(archives, "MAX_LINE_BYTES", 60)
    lines = [
        REPORT_HEADER,
        "1,,2025-01-01,,,",
        "2,,2025-01-01," + "a" * 200 + ",,",
        "3,,2025-01-01,,,",
    ]
    archive = (
        "T",
        "T_2025Jan.zip",
        timestamp_at(0),
        200,
        None,
        make_zip(("T_2025Jan.txt", "\n".join(lines))),
    )
    tables_dir = tables(feeds=[("T", "sms", "")], archives=[archive])
    extracted = archives.extracted_lines(spark, tables_dir, store).select(
        "line_no", "line"
    )
    assert_rows(extracted, [(1, lines[0]), (2, lines[1]), (4, lines[3])])
    assert_rows(archives.rejected_lines(spark, store), [("T", "T_2025Jan.zip", 3, 216)])
    reports = archives.monthly_reports_load(spark, tables_dir).select(
        "line_no", "report_no"
    )
    assert_rows(reports, [(2, 1), (3, None), (4, 3)])


def test_oversized_csv_line_is_rejected_without_affecting_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedops.sources.csv_files.RANGE_BYTES", 100)
    monkeypatch.setattr("feedops.sources.csv_files.MAX_LINE_BYTES", 200)
    rows = [f"{number},,,,,," for number in range(100)]
    texts = [
        "\r".join([CARRIER_HEADER, *rows]),
        CARRIER_HEADER + "\n" + "\r".join(rows),
        f"{CARRIER_HEADER}\n1,,,,,,",
    ]
    put(tmp_path, {f"Roll/{number}.csv": text for number, text in enumerate(texts)})
    records = read_csv_files(spark, str(tmp_path)).select(
        "file_name", "record_no", "reason"
    )
    assert_rows(
        records,
        [("0.csv", 0, "bad_header"), ("1.csv", 0, "unreadable"), ("2.csv", 1, None)],
    )


def test_nested_directories_of_one_feed_are_listed_in_parallel(spark, tmp_path):
    hot_feed_paths = [
        f"Hot/{year}/{month}/{day}.zip"
        for year in range(5)
        for month in range(12)
        for day in range(2)
    ]
    paths = [
        *hot_feed_paths,
        "Hot/top.zip",
        *(f"F{number}/a.zip" for number in range(240)),
    ]
    put(tmp_path, dict.fromkeys([*paths, "loose"], "x"))
    files_df = landing.list_files(spark, str(tmp_path))
    assert_rows(
        files_df.select("feed", "file_name"),
        [(None, "loose"), *(path.split("/", 1) for path in paths)],
    )
    # Each listing task writes its own output file.
    rows_per_task = (
        files_df.filter(col("feed") == "Hot")
        .groupBy(input_file_name())
        .count()
        .collect()
    )
    assert len(rows_per_task) > 2 and max(row["count"] for row in rows_per_task) < len(
        hot_feed_paths
    )


@pytest.mark.parametrize("range_bytes", [7, 200, 1 << 20])
def test_history_files_parse_identically_from_byte_ranges_and_inline_bodies(
    spark, awkward, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr("feedops.sources.json_files.RANGE_BYTES", range_bytes)
    entry = {
        "type": "ftp",
        "status": 'a"],[{\\',
        "timestamp": "2025-01-01T00:00:00",
        "details": {"é": [1, ["\\" * 9]]},
    }
    text = json.dumps([entry, [], "\\", entry, {}], indent=2, ensure_ascii=False)
    # The malformed arrays are synthetic test data.
    malformed = [
        text[:-1],
        text + ",",
        f"{text},{text}",
        "[1,           ,2]",
        "[           ,1]",
        "[1,2,3,4,5,6,]",
        "[1]]",
    ]
    bodies = [row["body"] or "" for row in brute_force.table(awkward, "history_files")]
    bodies += [text, " [\n          ] ", '{"a": [1, 2], "b": 3, "c": 4}', *malformed]
    put(tmp_path, {str(number): body for number, body in enumerate(bodies)})
    rows = [
        (str(number), "ada", body, f"file:{tmp_path}/{number}")
        for number, body in enumerate([*bodies, None])
    ]
    files_df = spark.createDataFrame(
        rows, "file_path string, worker string, body string, path string"
    )
    parsed_from_files = parse_history_files(
        files_df.withColumn("body", lit(None).cast("string"))
    )
    assert_rows(parsed_from_files, parse_history_files(files_df.drop("path")).collect())


def test_pretty_printed_json_array_is_read_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feedops.sources.json_files.RANGE_BYTES", 10_000)
    elements = [
        {"number": number, "text": '], "' * (number % 5)} for number in range(3000)
    ]
    put(tmp_path, {"ada/log.json": json.dumps(elements, indent=4)})
    blocks = read_array_blocks(landing.list_files(spark, str(tmp_path)))
    blocks = blocks.select("first_element_no", "block", spark_partition_id()).collect()
    indexed_elements = [
        pair
        for start_index, block, _ in sorted(blocks)
        for pair in enumerate(json.loads(block), start_index)
    ]
    assert indexed_elements == list(enumerate(elements))
    assert len({partition_id for *_, partition_id in blocks}) > 3
