"""Import, merge and export worker logs saved as JSON arrays. These files have no run ids and may overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    greatest,
    inline,
    lit,
    ltrim,
    map_keys,
    monotonically_increasing_id,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    sequence,
    size,
    split_part,
    struct,
    to_json,
    transform,
    try_variant_get,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from feedops.defaults import FINAL_STATUSES
from feedops.functions.json_values import parse_strict_json, get_typed_value
from feedops.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    seconds_between,
)
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.plans.history import resolve_history_paths, with_detail_fields
from feedops.sources import schemas
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    resolve_optional_paths,
    list_active_loads,
    new_load_path,
    new_shared_path,
    written_down,
)
from feedops.sources.inputs import read_input
from feedops.sources.json_files import read_array_blocks
from feedops.sources.landing import get_linked_files, with_sizes, write_files
from feedops.sources.leases import sole_writer

IMPORTED_HISTORY_SCHEMA = (
    "file_path string, entry_no bigint, worker string, update_type string, status string, ts timestamp_ntz,"
    " details string, kind string"
)
MERGED_HISTORY_SCHEMA = f"{schemas.UPDATE_HISTORY}, file_path string"

# Entries that match on these columns are the same event, regardless of which log they came from.
_DEDUP_KEY = ["worker", "update_type", "status", "ts"]

SAVED_LOG_NAME = "update_history.json"

_CHUNK_ELEMENTS = 2000


def parse_history_files(files: DataFrame) -> DataFrame:
    """Parse history files into one row per array element, plus one row per file without elements.

    `kind` is 'entry', 'broken_element', 'empty_file' or 'unreadable_file'. Details are kept as JSON text.
    File content is either inline in `body` or referenced by `path`, in which case it may be of any size.
    """
    # Split arrays into chunks and repartition, so that a single task does not convert every entry of a huge file.
    chunk_offsets = sequence(
        lit(0), greatest(size("elements") - 1, lit(0)), lit(_CHUNK_ELEMENTS)
    )
    chunks = transform(
        chunk_offsets, lambda offset: F.slice("elements", offset + 1, _CHUNK_ELEMENTS)
    )
    linked_files = get_linked_files(files)
    inline_files = (
        files
        if linked_files is None
        else files.filter(col("path").isNull() | col("body").isNotNull())
    )
    entries = _parse_element_chunks(
        inline_files.withColumn(
            "elements", parse_strict_json(col("body"), "array<variant>")
        )
        .select("file_path", "worker", posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition(
            files.sparkSession.sparkContext.defaultParallelism, "file_path", "chunk_no"
        )
        .withColumn(
            "first_element_no", col("chunk_no").cast("bigint") * _CHUNK_ELEMENTS
        )
    )
    return (
        entries
        if linked_files is None
        else entries.unionByName(_parse_linked_files(linked_files))
    )


def _parse_linked_files(files: DataFrame) -> DataFrame:
    """Parse each block of the linked files once. A file's entries are returned only if all of its blocks are valid."""
    elements = col("elements")
    chunks = (
        read_array_blocks(with_sizes(files))
        .withColumn("elements", parse_strict_json(col("block"), "array<variant>"))
        .withColumn(
            "chunk", when(col("is_only_block") | (size(elements) > 0), elements)
        )
    )
    rows = written_down(_parse_element_chunks(chunks), "history-blocks")
    unreadable = rows.filter(col("kind") == "unreadable_file").distinct()
    return rows.join(
        unreadable.select("file_path").hint("rebalance"), "file_path", "left_anti"
    ).unionByName(unreadable)


def _parse_element_chunks(chunks: DataFrame) -> DataFrame:
    """Explode each `chunk` into typed rows numbered from `first_element_no`. A null chunk marks unreadable input."""
    is_readable = col("chunk").isNotNull().alias("is_readable")
    elements = chunks.select("*", is_readable).select(
        "*", posexplode_outer("chunk").alias("place", "element")
    )

    raw_fields = {
        name: try_variant_get("element", f"$.{name}", "variant")
        for name in ("type", "status", "timestamp")
    }
    details = to_json(try_variant_get("element", "$.details", "variant"))
    kind = (
        when(~col("is_readable"), "unreadable_file")
        .when(col("place").isNull(), "empty_file")
        .when(
            col("update_type").isNull() | col("status").isNull() | col("ts").isNull(),
            "broken_element",
        )
        .otherwise("entry")
    )
    typed_entries = elements.withColumns(
        {
            "entry_no": col("first_element_no") + col("place"),
            "update_type": get_typed_value(raw_fields["type"], "string"),
            "status": get_typed_value(raw_fields["status"], "string"),
            "ts": parse_iso_timestamp(
                get_typed_value(raw_fields["timestamp"], "string")
            ),
            "details": nullif(details, lit("null")),
        }
    )
    return typed_entries.select(
        "file_path", "entry_no", *_DEDUP_KEY, "details", kind.alias("kind")
    )


@sole_writer
def history_import(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Load all saved files into the `store` table and return its entries. Reloading a file replaces its rows.

    Unreadable files and malformed elements do not raise. They are recorded in the same table under their own `kind`.
    """
    store = store or new_shared_path(spark, "imported-history")
    files = read_input(spark, tables_dir, "history_files", optional=True)

    parse_history_files(files).write.parquet(new_load_path(spark, store))
    compact_loads(spark, store, IMPORTED_HISTORY_SCHEMA, ["file_path"])

    entries = read_current_rows(
        spark, store, IMPORTED_HISTORY_SCHEMA, ["file_path"]
    ).filter(col("kind") == "entry")
    return with_detail_fields(entries).drop("details", "kind")


@sole_writer
def history_merge(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill the stored history from the saved files, and return every entry with its origin.

    The `store` table is initialised as a copy of the log. Added entries get new seq values and record their
    source file. The merge is idempotent: rerunning it with the same files adds nothing.
    """
    ensure_checkpoint_dir(spark)
    store = store or new_shared_path(spark, "merged-history")
    log = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *resolve_optional_paths(spark, f"{tables_dir}/update_history.parquet")
    )
    files = read_input(spark, tables_dir, "history_files", optional=True)

    if not list_active_loads(spark, store):
        log.withColumn("file_path", lit(None).cast("string")).write.parquet(
            new_load_path(spark, store)
        )
    history = spark.read.schema(MERGED_HISTORY_SCHEMA).parquet(
        *list_active_loads(spark, store)
    )
    missing_entries = (
        parse_history_files(files)
        .filter(col("kind") == "entry")
        .groupBy(*_DEDUP_KEY)
        .agg(F.min(struct("file_path", "entry_no", "details")).alias("source"))
        .select(*_DEDUP_KEY, "source.details", "source.file_path")
        .join(history.select(*_DEDUP_KEY).distinct(), _DEDUP_KEY, "left_anti")
        .checkpoint()
    )
    if not missing_entries.isEmpty():
        new_seq = (
            history.agg(zeroifnull(F.max("seq") + 1)).scalar()
            + monotonically_increasing_id()
        )
        new_entries = missing_entries.select(
            new_seq.alias("seq"), lit(None).cast("string").alias("run_id"), "*"
        )
        new_entries.write.parquet(new_load_path(spark, store))
        compact_loads(spark, store, MERGED_HISTORY_SCHEMA)

    history = spark.read.schema(MERGED_HISTORY_SCHEMA).parquet(
        *list_active_loads(spark, store)
    )
    is_from_log = col("file_path").isNull()
    return history.select(
        *_DEDUP_KEY,
        when(is_from_log, "log").otherwise("file").alias("origin"),
        when(is_from_log, col("seq")).alias("log_seq"),
        "file_path",
    )


def history_export(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    mirror: str | None = None,
) -> DataFrame:
    """Save each worker's entries, by seq, as the JSON array `<folder>/<worker>/update_history.json`, and read it back.

    A complete file takes the place of an earlier one. Each element is a line of its own, so a file is streamed
    out whatever its length, and many tasks can read it. Worker names are URL-encoded in the folder names.
    """
    folder = folder or new_shared_path(spark, "saved-logs")
    history = spark.read.schema(schemas.UPDATE_HISTORY).parquet(
        *resolve_history_paths(spark, tables_dir, mirror)
    )

    iso_ts = format_iso_timestamp(col("ts"))
    timestamp = (
        when(iso_ts.contains("."), rpad(iso_ts, 26, "0"))
        .otherwise(iso_ts)
        .alias("timestamp")
    )
    json_prefix = rtrim(
        to_json(struct(col("update_type").alias("type"), "status", timestamp)), lit("}")
    )
    # Embed valid details as written. Replacing line breaks is safe, because in JSON they can only be whitespace.
    details = when(
        col("parsed").isNotNull(), regexp_replace("details", r"[\r\n]", " ")
    ).otherwise("null")
    # Prefix `@` where needed: Spark's readers skip folders starting with `_` or `.`, and a folder name cannot be empty.
    subfolder = regexp_replace(url_encode("worker"), r"\A(?=[_.]|\z)", "@")
    elements = history.withColumn(
        "parsed", parse_strict_json(col("details"), "variant")
    ).select(
        subfolder.alias("feed"),
        lit(SAVED_LOG_NAME).alias("file_name"),
        col("seq").alias("part_no"),
        concat(json_prefix, lit(',"details":'), details, lit("}")).alias("content"),
    )
    write_files(elements, folder, replace=True, frame=(b"[\n", b",\n", b"\n]\n"))

    # `_metadata.file_path` adds a second layer of percent-encoding, in which a plus sign is literal.
    subfolder = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
    worker = url_decode(
        ltrim(url_decode(replace(subfolder, lit("+"), lit("%2B"))), lit("@"))
    )
    lines = (
        spark.read.text(
            resolve_optional_paths(spark, folder),
            recursiveFileLookup=True,
            pathGlobFilter=SAVED_LOG_NAME,
        )
        .filter(col("value").startswith("{"))
        .select(
            worker.alias("worker"),
            "_metadata.file_block_start",
            rtrim("value", lit(",")).alias("element"),
        )
        .withColumn("line", monotonically_increasing_id())
    )
    hot_keys = find_hot_keys(history, ["worker"])
    numbered_lines = with_preceding_aggregates(
        lines,
        ["worker"],
        ["file_block_start", "line"],
        hot_keys,
        entry_no=("sum", lit(1)),
    )
    element = from_json(
        "element", "type string, status string, timestamp string, details variant"
    )
    fields = col("fields")
    return (
        numbered_lines.select("worker", "entry_no", inline(array(element)))
        .withColumn("fields", try_variant_get("details", "$", "map<string, variant>"))
        .select(
            "worker",
            zeroifnull("entry_no").alias("entry_no"),
            col("type").alias("update_type"),
            "status",
            col("timestamp").alias("timestamp_text"),
            array_size(map_keys(fields)).alias("detail_fields"),
            get_typed_value(fields["updated"], "boolean").alias("updated"),
            get_typed_value(fields["message"], "string").alias("message"),
            get_typed_value(fields["error"], "string").alias("error"),
        )
    )


def saved_log_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct refresh attempts without run ids by pairing each start entry with the next entry."""
    ensure_checkpoint_dir(spark)
    files = read_input(spark, tables_dir, "history_files", optional=True)

    partition_cols = ["worker", "update_type"]
    entries = (
        parse_history_files(files)
        .filter(
            (col("kind") == "entry") & col("status").isin("updating", *FINAL_STATUSES)
        )
        .select(*_DEDUP_KEY, (col("status") != "updating").alias("is_final"))
        .checkpoint()
    )
    entries_with_next = with_preceding_aggregates(
        entries,
        partition_cols,
        ["ts", "is_final", "status"],
        find_hot_keys(entries, partition_cols),
        descending=True,
        drop_copies=True,
        next=("last", struct("ts", "is_final", "status")),
    )

    has_ended = col("next.is_final")
    outcome = (
        when(has_ended, col("next.status"))
        .when(~has_ended, "abandoned")
        .otherwise("open")
    )
    ended_at = when(has_ended, col("next.ts"))
    return entries_with_next.filter(~col("is_final")).select(
        *partition_cols,
        col("ts").alias("started_at"),
        outcome.alias("outcome"),
        ended_at.alias("ended_at"),
        seconds_between(col("ts"), ended_at).alias("duration_s"),
    )
