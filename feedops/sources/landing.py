"""List, read, copy and write raw files stored in one directory per feed, `<root>/<feed>/<file_name>`.

Spark's `binaryFile` source skips empty files and names starting with `_` or `.`, fails on the first unreadable
file, and has no writer. Tasks therefore use Arrow file systems instead: local, HDFS, S3, GCS and Azure.
An unreadable file keeps its row, with the error in `fault` and nulls in the columns that would have been read.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from functools import partial
from itertools import batched, chain, count, groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    instr,
    lit,
    substr,
    substring_index,
    udf,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedops.operators.balancing import repartition_by_size
from feedops.sources.folders import (
    resolve_arrow_path,
    arrow_path,
    qualify_path,
    new_scratch_path,
    written_down,
)
from feedops.sources.live_logs import DownloadReporter, ProgressLog
from feedops.sources.payloads import FileReadError, format_error, open_payload

# Payloads up to this size are stored inline in the row; larger ones are stored as separate files.
INLINE_BYTES = 1 << 20

# Chunk size for copying payloads and reporting progress.
CHUNK_BYTES = 1 << 20

# Prefix of temporary files, either in progress or orphaned by a failed task. Listings exclude them.
_TEMP_PREFIX = ".feedops-unfinished-"

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 << 20
_MAX_OPENING_BYTES = 128 << 20
_DIR_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def write_files(
    parts: DataFrame,
    root: str,
    replace: bool = False,
    frame: tuple[bytes, bytes, bytes] = (b"", b"", b""),
) -> None:
    """Write `(feed, file_name, part_no, content)` rows as files under the new directory `root`.

    Each file's parts are concatenated in order, with `frame` as the (header, separator, footer). A part with null
    content is copied from its `path`. Files are written under a temporary name and renamed on completion, so a
    failed or duplicate task never leaves a partial file under the final name. With `replace`, `root` may already
    exist and files with the same name are overwritten.
    """
    spark = parts.sparkSession
    filesystem, path = resolve_arrow_path(spark, root)
    if not replace and filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (feed, file_name), file_parts in groupby(
            rows, key=lambda row: (row["feed"], row["file_name"])
        ):
            for name in (feed, file_name):
                if name in ("", ".", "..") or "/" in name:
                    raise ValueError(
                        f"not the name of a single file or folder: {name!r}"
                    )
            temp_path = f"{path}/{feed}/{_TEMP_PREFIX}{uuid.uuid4().hex}"
            filesystem.create_dir(f"{path}/{feed}")
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                for index, part in enumerate(file_parts):
                    stream.write(frame[1] if index else frame[0])
                    with open_payload(part["content"], part.get("path")) as source:
                        while chunk := source.read(_BATCH_BYTES):
                            stream.write(chunk)
                stream.write(frame[2])
            filesystem.move(temp_path, f"{path}/{feed}/{file_name}")
        yield from ()

    sorted_df = (
        parts.withColumn("content", col("content").cast("binary"))
        .repartition(spark.sparkContext.defaultParallelism, "feed", "file_name")
        .sortWithinPartitions("feed", "file_name", "part_no")
    )
    sorted_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


# Listing


def list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """List the direct children of each directory in the `name` column, with names relative to the qualified `root`.

    The cost is per directory rather than per byte, so the partition count is explicit to prevent AQE coalescing.
    """

    def iter_entries(folder: str) -> Iterator[tuple]:
        filesystem, path = arrow_path(f"{root}/{folder}" if folder else root)
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            is_folder = entry.type == fs.FileType.Directory
            if is_folder or (
                entry.is_file and not entry.base_name.startswith(_TEMP_PREFIX)
            ):
                yield f"{folder}/{entry.base_name}".removeprefix(
                    "/"
                ), is_folder, entry.size, entry.mtime

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for folder in batch["name"].to_pylist()
            for entry in iter_entries(folder)
        )
        for entry_batch in batched(entries, _BATCH_ROWS):
            yield pa.record_batch(
                list(zip(*entry_batch, strict=True)), schema=_DIR_ENTRY_SCHEMA
            )

    partitioned_df = folders_df.select("name").repartition(
        folders_df.sparkSession.sparkContext.defaultParallelism, "name"
    )
    return partitioned_df.mapInArrow(
        list_partition, from_arrow_schema(_DIR_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    )


def list_files(
    spark: SparkSession, root: str, only: Collection[str] | None = None
) -> DataFrame:
    """List `feed`, `file_name`, `size_bytes`, `modified_at` and `path` of every file. A missing root yields no rows.

    No content is read. Nested files include their subdirectory in `file_name`; files directly in the root have a null
    `feed`. `only` restricts the listing to the given root entries. The tree is traversed breadth-first and each
    level's directories are repartitioned across all tasks, so a feed with many directories does not cause skew.
    """
    root = qualify_path(spark, root)
    listing_dir = new_scratch_path(spark, "listing")
    name = col("name")
    is_folder = col("is_folder")
    frontier_df = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    level_paths = []
    while not level_paths or not frontier_df.isEmpty():
        entries_df = list_folders(frontier_df, root)
        if only is not None and not level_paths:
            entries_df = entries_df.where(name.isin(*only))
        level_paths.append(f"{listing_dir}/{len(level_paths)}")
        entries_df.write.parquet(level_paths[-1])
        frontier_df = (
            spark.read.schema(entries_df.schema)
            .parquet(level_paths[-1])
            .where(is_folder)
        )

    files = spark.read.schema(entries_df.schema).parquet(*level_paths).where(~is_folder)
    return files.select(
        when(name.contains("/"), substring_index(name, "/", 1)).alias("feed"),
        substr(name, instr(name, "/") + 1).alias("file_name"),
        "size_bytes",
        "modified_at",
        concat(lit(f"{root}/"), name).alias("path"),
    )


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """List the feed, name, size and mtime of every `<root>/<feed>/*.zip`, including empty ones, without reading any."""
    return list_files(spark, root).where(col("file_name").endswith(".zip")).drop("path")


# Reading


def get_linked_files(payloads_df: DataFrame) -> DataFrame | None:
    """Return the rows that reference an external file, renaming `file_bytes` to `size_bytes`, or None if none do."""
    if "path" not in payloads_df.columns:
        return None
    files = payloads_df.where(col("path").isNotNull() & col("body").isNull()).drop(
        "body"
    )
    return (
        None
        if files.select().isEmpty()
        else files.withColumnRenamed("file_bytes", "size_bytes")
    )


def with_sizes(files: DataFrame) -> DataFrame:
    """Fill in missing `size_bytes` by looking up each `path` on the file system, and materialize the result."""

    @udf("bigint", useArrow=True)
    def get_file_size(location: str, known_size: int | None) -> int | None:
        if known_size is not None:
            return known_size
        with suppress(OSError, ValueError):
            filesystem, path = arrow_path(location)
            return filesystem.get_file_info(path).size

    known_size = (
        col("size_bytes") if "size_bytes" in files.columns else lit(None).cast("bigint")
    )
    return written_down(
        _repartition_by_path(files).withColumn(
            "size_bytes", get_file_size("path", known_size)
        ),
        "sized-files",
    )


def read_files(files: DataFrame, max_bytes: int = -1) -> DataFrame:
    """Read each `path` (or its first `max_bytes`) into `body`, with errors in `fault`. Intended for small files."""

    def read_body(file: dict) -> tuple:
        with open_payload(None, file["path"]) as stream:
            return (stream.read(max_bytes),)

    return _map_files(
        _repartition_by_path(files),
        {"body": pa.binary()},
        partial(nullcontext, read_body),
    )


def read_file_prefixes(
    files: DataFrame,
    stop_pattern: re.Pattern[bytes],
    collapse_whitespace: Callable[[bytes], bytes],
) -> DataFrame:
    """Read a prefix of the file at each `path` into `opening`, and add `size_bytes`, `is_cut` and `fault`.

    Reading stops at EOF or once `stop_pattern` matches at the start. `collapse_whitespace` is applied after each read,
    so whitespace runs can be of any length. `is_cut` marks a prefix that still had to be truncated to fit in a row.
    """

    def read_prefix(file: dict) -> tuple:
        with open_payload(None, file["path"]) as stream:
            prefix, is_truncated = b"", False
            while not stop_pattern.match(prefix) and stream.peek(1):
                if is_truncated := len(prefix) >= _MAX_OPENING_BYTES:
                    break
                prefix = collapse_whitespace(
                    prefix
                    + stream.read(
                        max(256, len(prefix), min(stream.tell(), CHUNK_BYTES))
                    )
                )
            return stream.seek(0, io.SEEK_END), prefix, is_truncated

    added = {"size_bytes": pa.int64(), "opening": pa.binary(), "is_cut": pa.bool_()}
    return _map_files(
        _repartition_by_path(files), added, partial(nullcontext, read_prefix)
    )


def ingest_file_payloads(
    files: DataFrame,
    blob_dir: str | None = None,
    progress: ProgressLog | None = None,
    inline_bytes: int | None = None,
) -> DataFrame:
    """Stream the file at each `path` once, adding `size_bytes`, `sha256`, `fault` and, for small files, `body`.

    If `blob_dir` is given, larger files are copied to `<blob_dir>/<sha256>`. A copy gets its final name only once
    complete, and identical files are deduplicated. Progress is reported to `progress` per `feed` while streaming.
    """
    inline_bytes = INLINE_BYTES if inline_bytes is None else inline_bytes
    return _ingest_payloads(
        repartition_by_size(with_sizes(files)),
        inline_bytes,
        blob_dir,
        progress,
        "files",
    )


def ingest_inline_payloads(payloads_df: DataFrame, progress: ProgressLog) -> DataFrame:
    """Like `ingest_file_payloads`, but for payloads already stored in the `body` column, which stay inline."""
    return _ingest_payloads(payloads_df, 1 << 31, None, progress, "rows")


def _ingest_payloads(
    payloads_df: DataFrame,
    inline_bytes: int,
    blob_dir: str | None,
    progress: ProgressLog | None,
    step: str,
) -> DataFrame:
    blob_dir = blob_dir and qualify_path(payloads_df.sparkSession, blob_dir)

    def copy_payload(reporter: DownloadReporter | None, payload: dict) -> tuple:
        seq_counter = count()

        def report(kind: str, chunk_bytes: int | None = None) -> None:
            if reporter:
                reporter.report(payload["feed"], next(seq_counter), kind, chunk_bytes)

        report("start")
        try:
            with open_payload(payload.get("body"), payload.get("path")) as source:
                result = _copy_and_hash(
                    source, inline_bytes, blob_dir, partial(report, "chunk")
                )
        except (FileReadError, OSError):
            report("finish")
            raise
        report("finish")
        return result

    @contextmanager
    def open_copier() -> Iterator[Callable[[dict], tuple]]:
        with progress.open(step) if progress else nullcontext() as reporter:
            yield partial(copy_payload, reporter)

    return _map_files(
        payloads_df,
        {"size_bytes": pa.int64(), "sha256": pa.string(), "body": pa.binary()},
        open_copier,
    )


def _copy_and_hash(
    source: BinaryIO,
    inline_bytes: int,
    blob_dir: str | None,
    on_chunk: Callable[[int], None],
) -> tuple:
    """Return a stream's size, SHA-256 and, if small, its content. Larger streams go atomically to `blob_dir` if set."""
    digest = hashlib.sha256()

    def read_chunks() -> Iterator[bytes]:
        while chunk := source.read(CHUNK_BYTES):
            digest.update(chunk)
            on_chunk(len(chunk))
            yield chunk

    chunks, buffered_chunks = read_chunks(), []
    for chunk in chunks:
        buffered_chunks.append(chunk)
        if source.tell() > inline_bytes:
            break
    else:
        return source.tell(), digest.hexdigest(), b"".join(buffered_chunks)

    if blob_dir is None:
        for _ in chunks:
            pass
        return source.tell(), digest.hexdigest(), None
    filesystem, folder = arrow_path(blob_dir)
    temp_path = f"{folder}/{_TEMP_PREFIX}{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as sink:
            for chunk in chain(buffered_chunks, chunks):
                sink.write(chunk)
        if not filesystem.get_file_info(f"{folder}/{digest.hexdigest()}").is_file:
            filesystem.move(temp_path, f"{folder}/{digest.hexdigest()}")
    finally:
        with suppress(FileNotFoundError):
            filesystem.delete_file(temp_path)
    return source.tell(), digest.hexdigest(), None


def _repartition_by_path(files: DataFrame) -> DataFrame:
    """Distribute per-file work across all cores. The explicit partition count prevents AQE coalescing."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def _map_files(
    files: DataFrame,
    added: dict[str, pa.DataType],
    reader_factory: Callable[[], AbstractContextManager[Callable[[dict], tuple]]],
) -> DataFrame:
    """Apply a per-task reader from `reader_factory` to each row, adding or replacing the `added` columns and `fault`."""
    result_schema = pa.schema(added | {"fault": pa.string()})
    passthrough_fields = [
        field for field in files.schema if field.name not in result_schema.names
    ]
    column_names = [*(field.name for field in passthrough_fields), *result_schema.names]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with reader_factory() as read_file:
            for batch in batches:
                results, buffered_bytes = [], 0
                for rows_read, file in enumerate(batch.to_pylist(), start=1):
                    try:
                        results.append((*read_file(file), None))
                    except (FileReadError, OSError) as error:
                        results.append((*[None] * len(added), format_error(error)))
                    buffered_bytes += sum(
                        len(value) for value in results[-1] if isinstance(value, bytes)
                    )
                    if buffered_bytes > _BATCH_BYTES or rows_read == len(batch):
                        input_batch = batch[
                            rows_read - len(results) : rows_read
                        ].select(column_names[: len(passthrough_fields)])
                        result_batch = pa.record_batch(
                            list(zip(*results, strict=True)), schema=result_schema
                        )
                        yield pa.record_batch(
                            input_batch.columns + result_batch.columns, column_names
                        )
                        results, buffered_bytes = [], 0

    return files.mapInArrow(
        read_partition,
        StructType([*passthrough_fields, *from_arrow_schema(result_schema)]),
    )
