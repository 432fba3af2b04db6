"""Split JSON arrays of any size into blocks of whole elements, using multiple tasks per file.

Spark's JSON reader assigns a pretty-printed array to a single task, because a task cannot tell whether its byte range
starts inside a string or at what nesting depth. Here each task scans its range twice, assuming a start outside and
inside a string, and reports the depth change and the commas at the lowest depth. Prefix sums over these summaries
then give the actual starting state of each range, which identifies the commas separating top-level elements.

Splitting does no validation. The file is a valid array if and only if every block is a valid list of elements,
so parsing the blocks downstream detects every syntax error.
"""

from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lead,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    udf,
    when,
    zeroifnull,
)

from feedops.sources.payloads import FileReadError, open_payload

RANGE_BYTES = 4 << 20

# A block exceeds the range size by less than one element. Blocks above this limit do not fit in a row.
MAX_BLOCK_BYTES = 256 << 20

_SCAN_SCHEMA = "rise bigint, comma_depth bigint, commas bigint, first_comma bigint"
_RANGE_SUMMARY_SCHEMA = (
    f"quotes bigint, outside struct<{_SCAN_SCHEMA}>, inside struct<{_SCAN_SCHEMA}>"
)


def read_array_blocks(files_df: DataFrame) -> DataFrame:
    """Split each file (`path`, `size_bytes`) into rows whose `block` is a JSON array starting at `first_element_no`.

    Each row also has the file's other columns and an `is_only_block` flag. If a file has several blocks, each must
    be non-empty for the file to be valid. `block` is null if it is unreadable or too large to fit in a row.
    """
    range_bytes = RANGE_BYTES
    num_partitions = 4 * files_df.sparkSession.sparkContext.defaultParallelism
    offsets = sequence(
        lit(0).cast("bigint"), greatest(col("size_bytes") - 1, lit(0)), lit(range_bytes)
    )
    ranges_df = files_df.select(
        struct("*").alias("file"), explode(offsets).alias("start")
    )

    @udf(_RANGE_SUMMARY_SCHEMA, useArrow=True)
    def summarise_range_udf(path: str, start: int) -> tuple | None:
        with suppress(FileReadError), open_payload(None, path) as stream:
            return _summarise_range(stream, start, range_bytes)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                column.to_pylist()
                for column in (
                    batch["file"].field("path"),
                    batch["begin"],
                    batch["end"],
                )
            )
            for index, (path, begin, end) in enumerate(zip(*columns, strict=True)):
                text = None
                with suppress(FileReadError), open_payload(None, path) as stream:
                    if end is not None and end - stream.seek(begin) <= MAX_BLOCK_BYTES:
                        text = stream.read(end - begin)
                yield batch.slice(index, 1).append_column(
                    "text", pa.array([text], pa.binary())
                )

    # Per-file windows stay small: a 1 TB file has only about 250,000 range summaries.
    file_window = Window.partitionBy("file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    in_string = F.sum("summary.quotes").over(preceding_window) % 2 == 1
    depth = zeroifnull(F.sum("scan.rise").over(preceding_window))
    is_first = col("start") == 0
    is_last = col("next_comma").isNull()
    is_readable = bool_and(col("summary").isNotNull()).over(Window.partitionBy("file"))
    bounds_df = (
        ranges_df.repartition(num_partitions, "file.path", "start")
        .withColumn("summary", summarise_range_udf("file.path", "start"))
        .withColumn(
            "scan",
            when(in_string, col("summary.inside")).otherwise(col("summary.outside")),
        )
        .withColumn(
            "separators", when(depth + col("scan.comma_depth") == 1, col("scan.commas"))
        )
        .withColumns(
            {
                "before": zeroifnull(F.sum("separators").over(preceding_window)),
                "is_known": is_readable,
            }
        )
        .filter(is_first | col("separators").isNotNull())
        .withColumn("next_comma", lead("scan.first_comma").over(file_window))
        .select(
            "file",
            "start",
            "next_comma",
            when(is_first, 0).otherwise(col("before") + 1).alias("first_element_no"),
            when(is_first, 0).otherwise(col("scan.first_comma") + 1).alias("begin"),
            when(col("is_known"), coalesce("next_comma", "file.size_bytes")).alias(
                "end"
            ),
        )
        .repartition(num_partitions, "file.path", "start")
    )
    text = make_valid_utf8(col("text").cast("string"))
    block = concat(
        when(is_first, "").otherwise("["), text, when(is_last, "").otherwise("]")
    )
    return bounds_df.mapInArrow(
        read_blocks, bounds_df.withColumn("text", lit(None).cast("binary")).schema
    ).select(
        "file.*",
        "first_element_no",
        (is_first & is_last).alias("is_only_block"),
        block.alias("block"),
    )


def _summarise_range(stream: BinaryIO, start: int, range_bytes: int) -> tuple:
    """Return a byte range's unescaped quote count and its scan results for a start outside and inside a string."""
    is_first_byte_escaped = _count_preceding_backslashes(stream, start) % 2 == 1
    stream.seek(start)
    # Mask escaped backslashes and quotes so that every remaining quote opens or closes a string.
    text = (b"\\" if is_first_byte_escaped else b" ") + stream.read(range_bytes)
    data = np.frombuffer(text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)[
        1:
    ]

    offsets = np.flatnonzero(np.isin(data, list(b'"[]{},'), kind="table"))
    tokens = data[offsets]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"]}")
    )
    scans = []
    for parity in (0, 1):
        is_unquoted = np.cumsum(is_quote) % 2 == parity
        depths = np.cumulative_sum(depth_deltas * is_unquoted, include_initial=True)
        commas = np.flatnonzero(is_unquoted & (tokens == ord(",")))
        outer_commas = commas[depths[commas] == depths[commas].min(initial=len(data))]
        comma_stats = (
            (
                int(depths[outer_commas[0]]),
                len(outer_commas),
                start + int(offsets[outer_commas[0]]),
            )
            if len(outer_commas)
            else (None,) * 3
        )
        scans.append((int(depths[-1]), *comma_stats))
    return int(is_quote.sum()), *scans


def _count_preceding_backslashes(stream: BinaryIO, position: int) -> int:
    end = position
    while end:
        begin = stream.seek(max(0, end - 4096))
        if stripped := stream.read(end - begin).rstrip(b"\\"):
            return position - begin - len(stripped)
        end = begin
    return position
