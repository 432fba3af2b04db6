"""Split CSV files of any size into blocks of complete rows, processing each file in parallel.

Spark's CSV reader cannot split a file with multiline quoted fields, because a task does not know whether
its byte range starts inside quotes. Here each task scans its range under both assumptions and returns a
small summary for each. A sequential pass over the summaries then resolves the actual quote state, which
gives the offset and row number of the first row in each range.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence, struct, udf

from feedops.sources.payloads import FileReadError, format_error, open_payload

RANGE_BYTES = 4 << 20

# A task reads at most this far past its range to find the end of a line.
MAX_LINE_BYTES = 256 << 20

# Every repeated group in these patterns is possessive, so long fields cannot overflow the stack.
QUOTED_FIELD_PATTERN = r'"(?:[^"]+|"")*+"'
# A row consists of plain text, quoted sections at the start of a field, literal quotes, and CRs not followed by LF.
ROW_PATTERN = rf'(?=[^\r\n]|\r(?!\n))(?:{QUOTED_FIELD_PATTERN})?+(?:[^"\r\n]+|(?<=,){QUOTED_FIELD_PATTERN}|"|\r(?!\n))*+'

_COMPLETE_ROW_RE = re.compile(ROW_PATTERN.encode())
# Also accepts a quoted section that continues past the end of the byte range.
_PARTIAL_ROW_RE = re.compile(
    ROW_PATTERN.replace(QUOTED_FIELD_PATTERN, r'"(?:[^"]+|"")*+(?:"|\Z)').encode()
)
_QUOTED_FIELD_RE = re.compile(QUOTED_FIELD_PATTERN.encode())
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_HEADER_BYTES = 4096

# Matches a file prefix that contains the complete first row and the start of a second one.
PAST_HEADER_RE = re.compile(
    rb"(?s)(?:%b)?+(?:\r?\n)*+%b(?:\r?\n)++.."
    % (_BYTE_ORDER_MARK, _PARTIAL_ROW_RE.pattern)
)

_BLANK_LINES_RE = re.compile(
    rb"(?:(?:%b)?+(?:\r?(\n))++)?+((?:%b)?+%b)?+(?:\r?(\n))*+"
    % (*[_BYTE_ORDER_MARK] * 2, _PARTIAL_ROW_RE.pattern)
)

_SCAN_SCHEMA = (
    "first_row bigint, rows bigint, ends_inside boolean, rows_if_unclosed bigint"
)
_RANGE_SUMMARY_SCHEMA = f"outside struct<{_SCAN_SCHEMA}>, inside struct<{_SCAN_SCHEMA}>, closes boolean, header binary, fault string"


def squeeze_blank_lines(opening: bytes) -> bytes:
    """Collapse the line breaks before and after the first row of a file prefix to at most one each."""
    match = _BLANK_LINES_RE.match(opening)
    return b"".join(match.groups(b"")) + opening[match.end() :]


def read_row_blocks(files: DataFrame) -> DataFrame:
    """Read files, given by `path` and `size_bytes`, as text `block`s of complete rows with a zero-based `first_row_no`.

    Each block also has a prefix of its file's first row as `header`, and the file's other columns.
    A leading byte order mark and empty lines are skipped, and a file without rows yields one empty block.
    An unclosed quote is treated as a literal character. A file that is unreadable, or has a line too long
    to fit in a row, yields a single empty block with the error in `fault`.
    """
    return read_blocks(locate_blocks(files))


def locate_blocks(files: DataFrame) -> DataFrame:
    """Scan each `file` in full and return its blocks' `start` and `end` offsets, or a single row with its `fault`."""
    range_bytes = RANGE_BYTES
    start_offsets = sequence(
        lit(0).cast("bigint"), greatest(col("size_bytes") - 1, lit(0)), lit(range_bytes)
    )
    ranges = files.select(
        struct("*").alias("file"), explode(start_offsets).alias("start")
    )

    @udf(_RANGE_SUMMARY_SCHEMA, useArrow=True)
    def summarise_range_udf(path: str, start: int) -> tuple:
        try:
            return _summarise_range(path, start, range_bytes)
        except FileReadError as error:
            return None, None, None, None, format_error(error)

    output_schema = f"file {files.schema.simpleString()}, header binary, fault string, start long, end long, first_row_no long"
    summaries = _repartition_ranges(ranges).withColumn(
        "summary", summarise_range_udf("file.path", "start")
    )
    return summaries.groupBy("file").applyInArrow(
        _compute_block_boundaries, output_schema
    )


def read_blocks(block_offsets: DataFrame) -> DataFrame:
    """Read the blocks at the offsets from `locate_blocks`. See `read_row_blocks` for the output columns."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                column.to_pylist()
                for column in (
                    batch["file"].field("path"),
                    batch["start"],
                    batch["end"],
                )
            )
            for index, (path, start, end) in enumerate(zip(*columns)):
                with open_payload(None, path if end > start else None) as stream:
                    stream.seek(start)
                    yield batch.slice(index, 1).append_column(
                        "block", pa.array([stream.read(end - start)])
                    )

    return (
        _repartition_ranges(block_offsets)
        .mapInArrow(
            read_partition,
            block_offsets.withColumn("block", lit(None).cast("binary")).schema,
        )
        .select(
            "file.*",
            col("header").cast("string"),
            "fault",
            "first_row_no",
            col("block").cast("string"),
        )
    )


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.repartition(
        4 * ranges.sparkSession.sparkContext.defaultParallelism, "file.path", "start"
    )


def _summarise_range(path: str, start: int, range_bytes: int) -> tuple:
    """Scan the lines that start in a byte range twice: assuming they start outside quotes, then inside quotes."""
    with open_payload(None, path) as stream:
        stream.seek(max(start - 1, 0))
        lines = stream.read(range_bytes if start else range_bytes - 1)
        if start and b"\n" not in lines:
            lines, is_line_too_long = b"", False
        else:
            line_remainder = stream.readline(MAX_LINE_BYTES + 1)
            is_line_too_long = len(line_remainder.removesuffix(b"\n")) > MAX_LINE_BYTES
            lines += (
                line_remainder[:_HEADER_BYTES] if is_line_too_long else line_remainder
            )
            lines = (
                lines.partition(b"\n")[2]
                if start
                else lines.removeprefix(_BYTE_ORDER_MARK)
            )
        offset = stream.tell() - len(lines)

    scans = []
    for quote_prefix in (b"", b'"'):
        text = quote_prefix + lines
        row_spans = [match.span() for match in _PARTIAL_ROW_RE.finditer(text)]
        # A row can only include the trailing line break if it is inside a quoted section.
        ends_in_quotes = (
            bool(row_spans)
            and row_spans[-1][1] == len(text)
            and (not lines or lines.endswith(b"\n"))
        )
        new_row_spans = row_spans[len(quote_prefix) :]
        extra_rows_if_unclosed = (
            len(_COMPLETE_ROW_RE.findall(text, row_spans[-1][0])) - 1
            if ends_in_quotes
            else 0
        )
        scans.append(
            (
                (
                    offset + new_row_spans[0][0] - len(quote_prefix)
                    if new_row_spans
                    else None
                ),
                len(new_row_spans),
                ends_in_quotes,
                extra_rows_if_unclosed,
            )
        )
    header_match = _PARTIAL_ROW_RE.search(lines)
    error = (
        f"a line is longer than {MAX_LINE_BYTES} bytes" if is_line_too_long else None
    )
    return (
        *scans,
        bool(_QUOTED_FIELD_RE.match(b'"' + lines)),
        header_match[0][:_HEADER_BYTES] if header_match else b"",
        error,
    )


def _compute_block_boundaries(ranges: pa.Table) -> pa.Table:
    """Compute the block boundaries of one file from its range summaries (about 250,000 per terabyte)."""
    summaries = ranges.sort_by("start")["summary"].to_pylist()
    last_closing_index = max(
        (index for index, summary in enumerate(summaries) if summary["closes"]),
        default=-1,
    )
    blocks, row_no, in_quotes = [], 0, False
    if error := next(
        (summary["fault"] for summary in summaries if summary["fault"]), None
    ):
        blocks, summaries = [(None, 0, summaries[0]["header"] or None)], []
    for index, summary in enumerate(summaries):
        scan = summary["inside" if in_quotes else "outside"]
        if scan["rows"]:
            blocks.append((scan["first_row"], row_no, summary["header"]))
        in_quotes = scan["ends_inside"] and index < last_closing_index
        row_no += scan["rows"] + (0 if in_quotes else scan["rows_if_unclosed"])

    file_col = ranges["file"].cast(
        pa.struct([field.with_nullable(True) for field in ranges["file"].type])
    )
    file_size = file_col[0]["size_bytes"].as_py()
    start_offsets, row_nos, headers = zip(*blocks or [(file_size, 0, b"")])
    start_offsets = [file_size] if error else start_offsets
    constant_cols = {
        "file": file_col.take([0] * len(start_offsets)),
        "header": pa.array([headers[0]] * len(start_offsets), pa.binary()),
        "fault": pa.array([error] * len(start_offsets), pa.string()),
    }
    return pa.table(
        {
            **constant_cols,
            "start": start_offsets,
            "end": [*start_offsets[1:], file_size],
            "first_row_no": row_nos,
        }
    )
