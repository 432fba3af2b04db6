"""Validate the ZIP archives of monthly feeds, extract the target text file from each, and load its reports.

Python only handles decompression, and a corrupt file never affects other rows. Members are emitted as
blocks of complete lines, so no task or row ever holds an entire large member. Lines are split,
validated and cast in the JVM. Inline archives are decompressed in the task that reads them, while
archives stored as files are distributed across tasks by size.
"""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched, chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    min_by,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    split,
    substring,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedops.defaults import MONTHLY_FAMILIES
from feedops.functions.file_names import (
    extract_month_token,
    latest_first_sort_key,
    parse_month,
    target_name,
)
from feedops.operators.balancing import repartition_by_size
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
    get_next_load_no,
    new_scratch_path,
    new_shared_path,
    written_down,
)
from feedops.sources.inputs import read_input
from feedops.sources.landing import get_linked_files, read_file_prefixes, with_sizes
from feedops.sources.leases import sole_writer
from feedops.sources.payloads import FileReadError, format_error, open_payload

ARCHIVE_KEY = ["feed", "file_name"]

# Report fields in file order, each with its SQL type and validation regex. Empty fields become null.
REPORT_LAYOUT = {
    "report_no": ("bigint", r"\d{1,18}"),
    "carrier_no": ("bigint", r"\d{0,18}"),
    "event_date": ("date", r"(?!0000)\d{4}-\d\d-\d\d"),
    "area": ("string", "[^,]*"),
    "code": ("string", "[^,]*"),
    "points": ("int", r"\d{0,9}"),
}
_REPORT_HEADER_PATTERN = re.compile(",".join(REPORT_LAYOUT).encode() + rb"(?:\r?\n|\Z)")
REPORT_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, (sql_type, _) in REPORT_LAYOUT.items()
)

_LANDED_SCHEMA = (
    "feed string, file_name string, family string, period date, target_name string"
)
_PAYLOAD_SCHEMA = "feed string, file_name string, sha256 string, body binary, path string, file_bytes bigint"
_MEMBER_SCHEMA = "feed string, file_name string, member_no int, member_name string, packed_bytes bigint, unpacked_bytes bigint"
BLOCK_SCHEMA = (
    f"{_LANDED_SCHEMA}, sha256 string, outcome string, member_name string, member_bytes bigint, member_sha256 string,"
    " has_report_header boolean, block_no bigint, first_line_no bigint, content binary, long_line_bytes bigint,"
    " fault string"
)
LINE_SCHEMA = f"{_LANDED_SCHEMA}, line_no bigint, line string, long_line_bytes bigint"
LATEST_REPORTS_SCHEMA = f"feed string, line_no bigint, file_name string, {REPORT_SCHEMA}, bad_line string, section string"
MERGED_REPORTS_SCHEMA = f"feed string, {REPORT_SCHEMA}, file_name string, period date, line_no bigint, first_period date, statements bigint"
_LEDGER_SCHEMA = "feed string, file_name string, failed_fetch timestamp_ntz"

BLOCK_BYTES = 64 * 1024
# Longer lines do not fit in a row. They are rejected but keep their line number, with the length in `long_line_bytes`.
MAX_LINE_BYTES = 256 << 20
# Members up to this size are buffered in memory until their checksum is verified.
_HELD_BYTES = 32 << 20
# Maximum number of unbuffered members whose outcomes are broadcast when joined to their blocks.
_MAX_BROADCAST_OUTCOMES = 200_000
_BATCH_ROWS = 256

# The file prefix needed to detect HTML: any leading whitespace plus the length of `<!doctype html`.
_CONTENT_SNIFF_PATTERN = re.compile(rb"(?s)[ \t\r\n]*+.{14}")
_LEADING_WHITESPACE_PATTERN = re.compile(rb"\A[ \t\r\n]++")

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


# Payload inspection


def _is_inline_payload() -> Column:
    return col("path").isNull() | col("body").isNotNull()


def payload_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinguish ZIP files from error responses and HTML pages by HTTP status, content type and leading bytes."""
    archives = read_input(spark, tables_dir, "archives")

    payloads_df = archives.withColumns(
        {"opening": col("body"), "size_bytes": length("body").cast("bigint")}
    )
    if (linked_files_df := get_linked_files(archives)) is not None:
        prefixes_df = read_file_prefixes(
            linked_files_df,
            _CONTENT_SNIFF_PATTERN,
            partial(_LEADING_WHITESPACE_PATTERN.sub, b" "),
        )
        payloads_df = payloads_df.where(_is_inline_payload()).unionByName(
            prefixes_df, allowMissingColumns=True
        )

    has_zip_signature = substring("opening", 1, 2).eqNullSafe(lit(b"PK"))
    has_html_prefix = (
        col("opening").cast("string").rlike(r"(?i)\A[ \t\r\n]*+<(!doctype html|html)")
    )
    checks_df = payloads_df.select(
        *ARCHIVE_KEY,
        "http_status",
        col("size_bytes").alias("body_bytes"),
        has_zip_signature.alias("starts_pk"),
        col("content_type").contains("text/html").eqNullSafe(True).alias("html_type"),
        # Short-circuit so that bodies with a ZIP signature are not decoded for the HTML check.
        (~has_zip_signature & has_html_prefix.eqNullSafe(True)).alias("html_body"),
    )
    verdict = (
        when(col("http_status") != 200, "bad_status")
        .when(zeroifnull("body_bytes") == 0, "no_body")
        .when(col("html_type") | col("html_body"), "web_page")
        .when(~col("starts_pk"), "not_zip")
        .otherwise("accepted")
    )
    return checks_df.withColumn("verdict", verdict).drop("http_status")


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the members of every readable ZIP without decompressing them, to help debug empty extractions."""
    archives = read_input(spark, tables_dir, "archives")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MEMBER_SCHEMA))

    def read_central_directory(
        body: bytes | None, path: str | None
    ) -> list[zipfile.ZipInfo]:
        with suppress(FileReadError), open_payload(body, path) as payload:
            if archive := _open_zip(payload):
                return archive.infolist()
        return []

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            (
                row["feed"],
                row["file_name"],
                member_no,
                member.filename,
                member.compress_size,
                member.file_size,
            )
            for batch in batches
            for row in batch.to_pylist()
            for member_no, member in enumerate(
                read_central_directory(row["body"], row["path"]), start=1
            )
        )
        for chunk in batched(members, _BATCH_ROWS):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    # Reading the central directory costs the same for any file size, so there is no need to balance by size.
    payloads_df = archives.select(*ARCHIVE_KEY, "body", "path")
    if (linked_files_df := get_linked_files(payloads_df)) is not None:
        linked_files_df = linked_files_df.repartition(
            spark.sparkContext.defaultParallelism, *ARCHIVE_KEY
        )
        payloads_df = payloads_df.where(_is_inline_payload()).unionByName(
            linked_files_df, allowMissingColumns=True
        )
    return (
        payloads_df.mapInArrow(list_members, _MEMBER_SCHEMA)
        .withColumn("base_name", substring_index("member_name", "/", -1))
        .select(
            *ARCHIVE_KEY,
            "member_no",
            "member_name",
            "base_name",
            "packed_bytes",
            "unpacked_bytes",
        )
    )


# Target member extraction


def _open_zip(payload: BinaryIO) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(payload)
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def _iter_line_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes | int]:
    """Yield blocks of complete lines. For a line longer than `MAX_LINE_BYTES`, yield its length instead."""
    while block := stream.read(min(block_bytes, MAX_LINE_BYTES)):
        last_line_start = block.rfind(b"\n") + 1
        block += stream.readline(MAX_LINE_BYTES + 1 - (len(block) - last_line_start))
        line_length = len(block) - last_line_start
        if line_length <= MAX_LINE_BYTES or block.endswith(b"\n"):
            yield block
            continue
        if last_line_start:
            yield block[:last_line_start]
        while block and not block.endswith(b"\n"):
            block = stream.readline(BLOCK_BYTES)
            line_length += len(block.removesuffix(b"\n"))
        yield line_length


def _iter_bounded_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield blocks of at most twice `block_bytes`, ending on a line boundary where possible."""
    while block := stream.read(block_bytes):
        yield block + stream.readline(block_bytes)


def _unpack_target(
    payload: BinaryIO,
    target: str | None,
    block_bytes: int,
    verbatim: bool,
    provisional: bool,
) -> Iterator[dict]:
    """Yield the blocks of the first member whose full name matches `target` (ignoring case), or a failure outcome.

    The checksum can only be verified at the end of a member, so small members are buffered in memory. A large member
    is either verified in a separate first pass, or its blocks are `provisional`: they have no `member_bytes` and are
    valid only if block 0, which is then emitted last, has the outcome 'extracted'.
    """
    archive = _open_zip(payload)
    if target is None or archive is None:
        yield {"outcome": "bad_name" if target is None else "unreadable"}
        return
    member = next(
        (
            entry
            for entry in archive.infolist()
            if entry.filename.lower() == target.lower()
        ),
        None,
    )
    if member is None:
        yield {"outcome": "not_found"}
        return
    metadata = {"outcome": "extracted", "member_name": member.filename}

    def read_blocks() -> Iterator[dict]:
        digest, line_no = hashlib.sha256(), 1
        with io.BufferedReader(archive.open(member)) as stream:
            chunks = (_iter_bounded_blocks if verbatim else _iter_line_blocks)(
                stream, block_bytes
            )
            for block_no, chunk in enumerate(chain([next(chunks, b"")], chunks)):
                is_content = isinstance(chunk, bytes)
                if block_no == 0:
                    metadata["has_report_header"] = is_content and bool(
                        _REPORT_HEADER_PATTERN.match(chunk)
                    )
                if verbatim:
                    digest.update(chunk)
                position = {"block_no": block_no, "first_line_no": line_no}
                yield position | {"content" if is_content else "long_line_bytes": chunk}
                line_no += chunk.count(b"\n") if is_content else 1
            metadata.update(
                member_bytes=stream.tell(),
                member_sha256=digest.hexdigest() if verbatim else None,
            )

    blocks = read_blocks()
    try:
        if member.file_size <= _HELD_BYTES:
            blocks = list(blocks)
        elif provisional:
            first_block = next(blocks)
            yield from (metadata | block for block in blocks)
            blocks = [first_block]
        else:
            deque(read_blocks(), maxlen=0)
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"outcome": "corrupt", "member_name": member.filename}
    else:
        yield from (metadata | block for block in blocks)


def select_landed_archives(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Select the `.zip` files of the catalogue's monthly feeds, adding `family`, `period` and `target_name`."""
    return (
        files.where(col("file_name").endswith(".zip"))
        .join(
            feeds.where(col("family").isin(*MONTHLY_FAMILIES)).select("feed", "family"),
            "feed",
        )
        .withColumns(
            {"period": parse_month(extract_month_token()), "target_name": target_name()}
        )
    )


def extract_blocks(
    files: DataFrame,
    feeds: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    verbatim: bool = False,
) -> DataFrame:
    """Extract the target member of each landed archive, read from `body` or `path`, into `BLOCK_SCHEMA` rows.

    Every archive has a row with `block_no` 0. Its outcome is 'bad_name', 'unreadable', 'not_found', 'corrupt'
    or 'extracted'; if the file could not be read, `fault` holds the error. Only extracted members have content:
    their raw bytes, in blocks of complete lines. With `verbatim`, the member's SHA-256 is also computed and no
    line is rejected, because blocks are capped at twice `block_bytes` regardless of line boundaries.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def iter_archive_blocks(
        body: bytes | None, path: str | None, target: str | None
    ) -> Iterator[dict]:
        try:
            with open_payload(body, path) as payload:
                yield from _unpack_target(
                    payload, target, block_bytes, verbatim, body is None
                )
        except FileReadError as error:
            yield (
                {"outcome": "unreadable", "fault": format_error(error)}
                if target
                else {"outcome": "bad_name"}
            )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for block in iter_archive_blocks(
                row.pop("body", None), row["path"], row["target_name"]
            ):
                blocks.append(row | {"block_no": 0, "first_line_no": 1} | block)
                buffered_bytes += len(block.get("content", b""))
                if (
                    len(blocks) == _BATCH_ROWS
                    or buffered_bytes > _BATCH_ROWS * BLOCK_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(blocks, arrow_schema)
                    blocks, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(blocks, arrow_schema)

    payloads_df = files.to(StructType.fromDDL(_PAYLOAD_SCHEMA))
    inline_blocks_df = select_landed_archives(
        payloads_df.where(_is_inline_payload()), feeds
    ).mapInArrow(extract_batches, BLOCK_SCHEMA)
    if (linked_files_df := get_linked_files(payloads_df)) is None:
        return inline_blocks_df
    balanced_df = repartition_by_size(
        with_sizes(select_landed_archives(linked_files_df, feeds))
    )
    return inline_blocks_df.unionByName(
        _finalize_blocks(
            written_down(
                balanced_df.mapInArrow(extract_batches, BLOCK_SCHEMA), "inflated"
            )
        )
    )


def _finalize_blocks(blocks_df: DataFrame) -> DataFrame:
    """Backfill metadata on the provisional blocks of verified members and drop all other provisional blocks."""
    metadata_cols = ["member_bytes", "member_sha256"]
    is_provisional = (col("block_no") > 0) & col("member_bytes").isNull()
    provisional_df = blocks_df.where(is_provisional).drop(*metadata_cols)
    if not (member_count := provisional_df.where(col("block_no") == 1).count()):
        return blocks_df
    metadata_df = (
        blocks_df.where((col("block_no") == 0) & (col("outcome") == "extracted"))
        .select(*ARCHIVE_KEY, *metadata_cols)
        .join(
            provisional_df.where(col("block_no") == 1).select(*ARCHIVE_KEY),
            ARCHIVE_KEY,
            "left_semi",
        )
    )
    verified_df = provisional_df.join(
        (
            broadcast(metadata_df)
            if member_count <= _MAX_BROADCAST_OUTCOMES
            else metadata_df
        ),
        ARCHIVE_KEY,
    )
    return blocks_df.where(~is_provisional).unionByName(verified_df)


def split_lines(blocks_df: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Explode blocks into rows of `line_no` and `line`. Lines end at LF or CRLF; invalid UTF-8 becomes U+FFFD.

    `line` is null for oversized lines and in the single row of an archive with no lines. Blocks are repartitioned
    first so that one large member is not processed entirely by the task that extracted it. Blocks with the same
    values in the `together` columns are co-located in as few partitions as practical.
    """
    # Each match is a line plus its terminator; the lookahead stops a trailing newline from adding an empty line.
    line_pattern = lit(r"(?!\z)((?:[^\r\n]+|\r(?!\n))*+)(?:\r?\n)?")
    lines = regexp_extract_all(
        make_valid_utf8(col("content").cast("string")), line_pattern
    )
    repartitioned_df = (
        blocks_df.hint("rebalance", *together)
        if together
        else blocks_df.repartition(*ARCHIVE_KEY, "block_no")
    )
    return (
        repartitioned_df.select("*", posexplode_outer(lines).alias("place", "line"))
        .withColumn("line_no", col("first_line_no") + zeroifnull("place"))
        .drop("content", "block_no", "first_line_no", "place")
    )


@sole_writer
def replace_extracted(files: DataFrame, feeds: DataFrame, store: str) -> DataFrame:
    """Write the target members of the given feeds to the table at `store`, overwriting each feed's previous output.

    Members are stored byte for byte under their feed and target name. A failed archive produces no
    content, only a row with the failure reason. Returns the rows written.
    """
    spark = files.sparkSession
    # A placeholder row per feed overwrites its previous output even if the feed no longer has any archives.
    placeholders_df = feeds.where(col("family").isin(*MONTHLY_FAMILIES)).select("feed")
    blocks_df = extract_blocks(files, feeds, verbatim=True)
    load_path = new_load_path(spark, store)
    blocks_df.unionByName(placeholders_df, allowMissingColumns=True).write.parquet(
        load_path
    )
    compact_loads(spark, store, BLOCK_SCHEMA, ["feed"])
    return spark.read.schema(BLOCK_SCHEMA).parquet(load_path)


def archive_extraction(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Extract every landed archive, overwriting its feed's previous output, and return each archive's outcome."""
    store = store or new_shared_path(spark, "extracted")
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")

    replace_extracted(archives, feeds, store)

    first_blocks_df = read_current_rows(spark, store, BLOCK_SCHEMA, ["feed"]).where(
        col("block_no") == 0
    )
    return first_blocks_df.select(
        *ARCHIVE_KEY,
        "target_name",
        "outcome",
        "member_name",
        "member_bytes",
        "member_sha256",
    )


@sole_writer
def extracted_lines(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Write the lines of all target members to a table partitioned by family and period, and return it.

    A run overwrites only the (family, period) partitions that its archives belong to.
    Oversized lines are not returned; use `rejected_lines` to list them.
    """
    store = store or new_shared_path(spark, "lines")
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")

    columns = [*ARCHIVE_KEY, "line_no", "family", "period", "target_name", "line"]
    lines = split_lines(extract_blocks(archives, feeds), together=["family", "period"])
    lines.select(*columns, "long_line_bytes").write.partitionBy(
        "family", "period"
    ).parquet(new_load_path(spark, store))
    compact_loads(
        spark,
        store,
        LINE_SCHEMA,
        ["family", "period"],
        partition_by=["family", "period"],
    )

    return (
        read_current_rows(spark, store, LINE_SCHEMA, ["family", "period"])
        .where(col("line").isNotNull())
        .select(*columns)
    )


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """Return the archive, line number and length of each oversized line in a table written by `extracted_lines`."""
    lines = read_current_rows(spark, store, LINE_SCHEMA, ["family", "period"])
    return lines.dropna(subset="long_line_bytes").select(
        *ARCHIVE_KEY, "line_no", "long_line_bytes"
    )


# Report parsing and loading


def parse_reports(lines: DataFrame) -> DataFrame:
    """Add `is_report`, true for non-empty lines after a valid header, and a typed `report` struct, null if invalid."""
    line = col("line")
    is_well_formed = line.rlike(
        r"\A" + ",".join(pattern for _, pattern in REPORT_LAYOUT.values()) + r"\z"
    )
    fields = {
        name: nullif(get("fields", index), lit("")).try_cast(sql_type).alias(name)
        for index, (name, (sql_type, _)) in enumerate(REPORT_LAYOUT.items())
    }
    # Spark inlines a plain expression into every downstream filter on its column. A generator is evaluated only once.
    split_fields = explode(
        array(when(col("is_report") & is_well_formed, split(line, ",")))
    )
    return (
        lines.withColumn(
            "is_report",
            col("has_report_header") & (col("line_no") > 1) & ~line.eqNullSafe(""),
        )
        .withColumn("fields", split_fields)
        .withColumn(
            "report", when(fields["event_date"].isNotNull(), F.struct(*fields.values()))
        )
        .drop("fields")
    )


def extract_valid_reports(archives: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the valid reports from all extractable archives, each with its archive, period and line number."""
    reports_df = parse_reports(
        split_lines(extract_blocks(archives, feeds).where(col("has_report_header")))
    )
    return reports_df.where(col("report").isNotNull()).select(
        *ARCHIVE_KEY, "period", "line_no", "report.*"
    )


@sole_writer
def monthly_reports_load(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Overwrite each monthly feed's data from its latest extractable archive; return valid reports and bad lines.

    The table at `store` has three `section` partitions, replaced together in one write: 'reports' (typed records),
    'quarantine' (invalid lines) and 'archives' (one row per loaded file, even if it contains no reports).
    """
    store = store or new_shared_path(spark, "newest-reports")
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")

    # Try each feed's latest archive first, and fall back to the others only if that extraction fails.
    latest_file_name = min_by("file_name", latest_first_sort_key()).alias("file_name")
    latest_files_df = (
        select_landed_archives(archives.select(*ARCHIVE_KEY), feeds)
        .groupBy("feed")
        .agg(latest_file_name)
    )
    scratch_path = new_scratch_path(spark, "newest-members")
    is_extracted = col("outcome") == "extracted"
    extract_blocks(
        archives.join(latest_files_df, ARCHIVE_KEY, "left_semi"), feeds
    ).write.parquet(f"{scratch_path}/first")
    failed_df = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(f"{scratch_path}/first")
        .where(~is_extracted)
    )
    extract_blocks(archives, feeds.join(failed_df, "feed", "left_semi")).write.parquet(
        f"{scratch_path}/others"
    )

    blocks_df = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(f"{scratch_path}/first", f"{scratch_path}/others")
        .where(is_extracted)
    )
    latest_blocks_df = blocks_df.join(
        blocks_df.groupBy("feed").agg(latest_file_name).hint("rebalance"),
        ARCHIVE_KEY,
        "left_semi",
    )
    is_first_line = col("line_no") == 1
    section = (
        when(is_first_line, "archives")
        .when(col("report").isNull(), "quarantine")
        .otherwise("reports")
    )
    output_df = (
        parse_reports(split_lines(latest_blocks_df))
        .where(col("is_report") | is_first_line)
        .withColumn("section", section)
        .withColumn("bad_line", when(col("section") == "quarantine", col("line")))
        .select("feed", "line_no", "file_name", "report.*", "bad_line", "section")
    )
    output_df.write.partitionBy("section").parquet(new_load_path(spark, store))
    compact_loads(
        spark, store, LATEST_REPORTS_SCHEMA, ["feed"], partition_by=["section"]
    )

    return (
        read_current_rows(spark, store, LATEST_REPORTS_SCHEMA, ["feed"])
        .where(col("section") != "archives")
        .drop("section")
    )


@sole_writer
def upsert_reports(archives: DataFrame, feeds: DataFrame, store: str) -> DataFrame:
    """Upsert the reports from archives with a valid period into `<store>/reports`, and return the table.

    Each report takes its values from its last line in the latest archive containing it; `statements` counts its
    occurrences. Files may arrive in any order. Already merged files are skipped, as are failed ones until they are
    fetched again. Each merge records its files in a ledger before writing the reports. A ledger entry takes effect
    only once the reports table has a load with the same number, so an interrupted merge has no effect.
    """
    spark = archives.sparkSession
    merge_key = ["feed", "report_no"]
    ensure_checkpoint_dir(spark)
    merge_no = get_next_load_no(spark, f"{store}/reports")
    existing_df = read_current_rows(
        spark, f"{store}/reports", MERGED_REPORTS_SCHEMA, merge_key
    )
    ledger_df = spark.read.schema(_LEDGER_SCHEMA).parquet(
        *list_active_loads(spark, f"{store}/ledger", before=merge_no)
    )

    is_processed = ledger_df.failed_fetch.isNull() | (
        ledger_df.failed_fetch == archives.fetched_at
    )
    unprocessed_df = archives.join(
        ledger_df,
        [*(archives[name] == ledger_df[name] for name in ARCHIVE_KEY), is_processed],
        "left_anti",
    )
    lines = parse_reports(split_lines(extract_blocks(unprocessed_df, feeds)))
    is_valid_report = col("report").isNotNull() & col("period").isNotNull()
    lines = lines.where(is_valid_report | (col("line_no") == 1)).select(
        *ARCHIVE_KEY, "outcome", "period", "line_no", "report"
    )
    lines = lines.checkpoint()

    updates_df = (
        lines.where(is_valid_report)
        .select(*ARCHIVE_KEY, "period", "line_no", "report.*")
        .withColumns({"first_period": col("period"), "statements": lit(1)})
    )
    report_values = F.struct(
        "carrier_no",
        "event_date",
        "area",
        "code",
        "points",
        "file_name",
        "period",
        "line_no",
    )
    merged_df = (
        existing_df.join(
            updates_df.select(*merge_key).distinct(), merge_key, "left_semi"
        )
        .unionByName(updates_df)
        .groupBy("report_no", "feed")
        .agg(
            min_by(
                report_values, F.struct(latest_first_sort_key(), -col("line_no"))
            ).alias("winner"),
            F.min("first_period").alias("first_period"),
            F.sum("statements").alias("statements"),
        )
        .select(*merge_key, "winner.*", "first_period", "statements")
    )
    failed_fetch = when(col("outcome") != "extracted", col("fetched_at")).alias(
        "failed_fetch"
    )
    ledger_entries_df = (
        lines.where(col("line_no") == 1)
        .join(archives, ARCHIVE_KEY)
        .select(*ARCHIVE_KEY, failed_fetch)
    )
    ledger_entries_df.write.parquet(new_load_path(spark, f"{store}/ledger", merge_no))
    merged_df.write.parquet(new_load_path(spark, f"{store}/reports", merge_no))
    compact_loads(spark, f"{store}/reports", MERGED_REPORTS_SCHEMA, merge_key)
    compact_loads(spark, f"{store}/ledger", _LEDGER_SCHEMA)

    reports_df = read_current_rows(
        spark, f"{store}/reports", MERGED_REPORTS_SCHEMA, merge_key
    )
    return reports_df.select(
        "feed",
        *REPORT_LAYOUT,
        "first_period",
        col("period").alias("last_period"),
        "statements",
    )


def monthly_reports_upsert(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert unprocessed archives into the reports table under `store`; later files override earlier reports."""
    feeds = read_input(spark, tables_dir, "feeds")
    archives = read_input(spark, tables_dir, "archives")

    return upsert_reports(
        archives, feeds, store or new_shared_path(spark, "merged-reports")
    )
