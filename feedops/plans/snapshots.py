"""Parse CSV snapshots into typed carrier records, validate them, and detect changes between versions.

Spark's CSV reader requires files, and `from_csv` parses a single row without reporting its field count.
Bodies are therefore split into rows and fields with regular expressions, in the JVM. Rows end at LF or
CRLF; a leading byte order mark and empty lines are skipped. A field that starts with a quote may contain
commas, line breaks and doubled quotes; anywhere else a quote is a literal character.

A snapshot is either inline or in a linked file of any size. Every job gives the same result for both.
A file that cannot be read to the end is treated as entirely unreadable, never as a snapshot with fewer records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    length,
    lit,
    max_by,
    nullif,
    nvl2,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from feedops.operators.components import connected_components
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates
from feedops.sources.csv_files import (
    PAST_HEADER_RE,
    QUOTED_FIELD_PATTERN,
    ROW_PATTERN,
    locate_blocks,
    read_blocks,
    read_row_blocks,
    squeeze_blank_lines,
)
from feedops.sources.folders import (
    compact_loads,
    read_current_rows,
    ensure_checkpoint_dir,
    list_active_loads,
    new_load_path,
    new_shared_path,
    written_down,
)
from feedops.sources.inputs import read_input
from feedops.sources.landing import (
    get_linked_files,
    list_files,
    read_file_prefixes,
    ingest_file_payloads,
)
from feedops.sources.leases import sole_writer

SNAPSHOT_KEY = ["feed", "version_ts"]

# Carrier record fields in order, each with its SQL type and, for non-string fields, a validation pattern.
# A cast alone would accept signs, whitespace and other date formats. Only carrier_no is required.
CARRIER_LAYOUT = {
    "carrier_no": ("bigint", r"\d{1,18}"),
    "legal_name": ("string", None),
    "area": ("string", None),
    "power_units": ("int", r"\d{1,9}"),
    "coverage_usd": ("decimal(12,2)", r"\d{1,10}\.\d\d"),
    "added_on": ("date", r"(?!0000)\d{4}-\d\d-\d\d"),
    "remark": ("string", None),
}
CARRIER_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, (sql_type, _) in CARRIER_LAYOUT.items()
)

LOADED_RECORDS_SCHEMA = (
    f"feed string, record_no bigint, version_ts timestamp_ntz, {CARRIER_SCHEMA}"
)
QUARANTINE_SCHEMA = "feed string, version_ts timestamp_ntz, record_no bigint, reason string, field_count int, bad_value string"

# Every repeated group in these patterns is possessive, so long fields cannot overflow the stack.
_LINE_BREAKS_PATTERN = r"(?:\r?\n)*+"
_FILE_START_PATTERN = rf"\A\x{{FEFF}}?+{_LINE_BREAKS_PATTERN}"
_FIELD_PATTERN = rf"(?:{QUOTED_FIELD_PATTERN})?+[^,]*"
_HEADER_PATTERN = ",".join(f'(?:{name}|"{name}")' for name in CARRIER_LAYOUT)

# A snapshot is usable if its header row has exactly the column names in CARRIER_LAYOUT, quoted or not.
USABLE_BODY_PATTERN = rf"{_FILE_START_PATTERN}{_HEADER_PATTERN}(?:\r?\n|\z)"

_ROWS_PER_BLOCK = 2000
_SPLIT_FROM_BYTES = 256 * 1024


def _split_fields(row: Column) -> Column:
    """Split a CSV row into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(row, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(row.contains('"'), quote_aware_fields).otherwise(split(row, ","))


def unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_body_blocks(snapshots: DataFrame) -> DataFrame:
    """Split each distinct snapshot into `block`s of complete rows with their `first_row_no`. Other columns are kept."""
    # Split long bodies into blocks so that a huge snapshot can be parsed in parallel.
    # A single shuffle both distributes the blocks and deduplicates repeated snapshots.
    body = col("body")
    text = when(body.startswith("\N{BYTE ORDER MARK}"), substr(body, lit(2))).otherwise(
        body
    )
    split_blocks = regexp_extract_all(
        text, lit(f"(?:{ROW_PATTERN}{_LINE_BREAKS_PATTERN}){{1,{_ROWS_PER_BLOCK}}}+"), 0
    )
    blocks = when(octet_length(body) < _SPLIT_FROM_BYTES, array(text)).otherwise(
        split_blocks
    )
    return (
        snapshots.select("*", posexplode(blocks).alias("block_no", "block"))
        .drop("body")
        .dropDuplicates([*SNAPSHOT_KEY, "block_no"])
        .repartition(*SNAPSHOT_KEY, "block_no")
        .withColumn("first_row_no", col("block_no").cast("bigint") * _ROWS_PER_BLOCK)
        .drop("block_no")
    )


def split_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into rows with a `record_no` (0 for the header) and raw `fields` that keep their quotes."""
    return (
        blocks.select(
            "*",
            posexplode(regexp_extract_all("block", lit(ROW_PATTERN), 0)).alias(
                "place", "row"
            ),
        )
        .withColumn("record_no", col("first_row_no") + col("place"))
        .withColumn("fields", _split_fields(col("row")))
    )


def carrier_records(usable: DataFrame) -> DataFrame:
    """Parse usable snapshots into typed records, with `record_no` 0 for the header. Other columns are kept.

    `reason` is null for a valid record. Otherwise it is 'field_count' or the name of the first invalid
    field, whose text is then in `bad_value`. A header row is never valid.
    """
    return _parse_carrier_rows(split_body_blocks(usable))


def read_file_records(files: DataFrame) -> DataFrame:
    """Parse CSV files of any size, given by `path` and `size_bytes`, as `carrier_records` does, adding `is_usable`.

    An unusable file is not parsed and yields only record 0. Its `fault` is set unless the cause is an invalid header.
    """
    is_usable = col("is_usable")
    has_valid_header = col("header").rlike(rf"\A{_HEADER_PATTERN}\z")
    return _parse_carrier_rows(
        read_row_blocks(files)
        .withColumn("fault", when(~has_valid_header.eqNullSafe(False), col("fault")))
        .withColumn("is_usable", has_valid_header & col("fault").isNull())
        .filter(is_usable | (col("first_row_no") == 0))
        .withColumn("block", when(is_usable, col("block")).otherwise("header"))
        .drop("header")
    )


def _parse_carrier_rows(blocks: DataFrame) -> DataFrame:
    passthrough_cols = blocks.drop("block", "first_row_no").columns
    rows = split_rows(blocks)

    text_cols, typed_cols = {}, {}
    has_wrong_field_count = size("fields") != len(CARRIER_LAYOUT)
    reason = when(has_wrong_field_count, "field_count")
    bad_value = when(has_wrong_field_count, None)
    for index, (name, (sql_type, pattern)) in enumerate(CARRIER_LAYOUT.items()):
        text_cols[f"{name}_text"] = nullif(unquote(get("fields", index)), lit(""))
        typed_cols[name] = field = col(f"{name}_text")
        if pattern:
            typed_cols[name] = when(
                field.rlike(rf"\A{pattern}\z"), field.try_cast(sql_type)
            )
            is_invalid = (
                col(name).isNull()
                if name == "carrier_no"
                else col(name).isNull() & field.isNotNull()
            )
            reason = reason.when(is_invalid, name)
            bad_value = bad_value.when(is_invalid, field)

    # Use a generator so the record is evaluated once. Spark would copy a plain expression into every downstream filter on it.
    validation_cols = [
        reason.alias("reason"),
        size("fields").alias("field_count"),
        bad_value.alias("bad_value"),
    ]
    record = inline(array(struct(*CARRIER_LAYOUT, *validation_cols)))
    return (
        rows.withColumns(text_cols)
        .withColumns(typed_cols)
        .select(*passthrough_cols, "record_no", record)
    )


def open_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot with its text as `body` and, as `opening`, a prefix that extends past the header.

    Snapshots in linked files have a `path` and `size_bytes` instead of a body. `opening` is null if the transfer
    failed or the file is unreadable, in which case `fault` holds the error. `is_cut` marks a prefix that is too
    large to fit in a row.
    """
    text = col("body").cast("string")
    inline_cols = [*SNAPSHOT_KEY, text.alias("body"), text.alias("opening")]
    if (files := get_linked_files(snapshots)) is None:
        return snapshots.select(*inline_cols)

    ensure_checkpoint_dir(snapshots.sparkSession)
    files = files.groupBy(*SNAPSHOT_KEY).agg(F.min("path").alias("path"))
    linked_snapshots = read_file_prefixes(files, PAST_HEADER_RE, squeeze_blank_lines)
    linked_snapshots = linked_snapshots.withColumn(
        "opening", col("opening").cast("string")
    ).checkpoint()
    inline_snapshots = snapshots.filter(col("path").isNull() | col("body").isNotNull())
    return inline_snapshots.select(*inline_cols).unionByName(
        linked_snapshots, allowMissingColumns=True
    )


def parse_header_names(opened: DataFrame) -> DataFrame:
    """Return the column `names` of each snapshot that has a header row, or null if that row is too long to read."""
    header_row = regexp_extract("opening", f"{_FILE_START_PATTERN}({ROW_PATTERN})", 1)
    is_truncated = (
        col("is_cut").eqNullSafe(True) if "is_cut" in opened.columns else lit(False)
    )
    return (
        opened.select(
            *SNAPSHOT_KEY, header_row.alias("row"), is_truncated.alias("is_cut")
        )
        .filter(col("row") != "")
        .select(
            *SNAPSHOT_KEY,
            when(~col("is_cut"), transform(_split_fields(col("row")), unquote)).alias(
                "names"
            ),
        )
    )


def read_snapshot_blocks(opened: DataFrame) -> DataFrame:
    """Split inline and linked snapshots as `split_body_blocks` does. A failed read yields one block with its `fault`."""
    opened = opened.drop("opening", "is_cut", "fault")
    blocks = split_body_blocks(opened.filter(col("body").isNotNull())).withColumn(
        "fault", lit(None).cast("string")
    )
    if "path" not in opened.columns:
        return blocks
    return blocks.unionByName(
        read_row_blocks(opened.filter(col("path").isNotNull()).drop("body")).drop(
            "header"
        )
    )


def parse_snapshot_records(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse usable inline and linked snapshots from `open_snapshots`, as `carrier_records` does.

    Return the records and, separately, the snapshots whose files could not be read to the end, each with its
    `fault`. Those snapshots yield no records.
    """
    if "path" not in usable.columns:
        no_read_errors = usable.select(
            *SNAPSHOT_KEY, lit(None).cast("string").alias("fault")
        ).limit(0)
        return carrier_records(usable.select(*SNAPSHOT_KEY, "body")), no_read_errors
    files = usable.filter(col("path").isNotNull()).select(
        *SNAPSHOT_KEY, "path", "size_bytes"
    )
    block_offsets = written_down(locate_blocks(files), "csv-blocks")

    inline_records = carrier_records(
        usable.filter(col("path").isNull()).select(*SNAPSHOT_KEY, "body")
    )
    linked_records = _parse_carrier_rows(
        read_blocks(block_offsets.filter(col("fault").isNull()))
    ).select(*inline_records.columns)
    return inline_records.unionByName(linked_records), block_offsets.select(
        "file.feed", "file.version_ts", "fault"
    ).dropna(subset="fault")


def _get_latest_usable_snapshots(opened: DataFrame) -> DataFrame:
    usable = opened.filter(col("opening").rlike(USABLE_BODY_PATTERN)).drop("opening")
    snapshot = struct(*usable.drop("feed").columns)
    return (
        usable.groupBy("feed")
        .agg(max_by(snapshot, "version_ts").alias("snapshot"))
        .select("feed", "snapshot.*")
    )


def current_records(opened: DataFrame) -> DataFrame:
    """Return the records of each feed's latest usable snapshot, or none if it cannot be read to the end."""
    return parse_snapshot_records(_get_latest_usable_snapshots(opened))[0]


def _compute_digests(opened: DataFrame) -> DataFrame:
    """Compute the `size_bytes` and `sha256` of each snapshot."""
    digest_cols = [
        octet_length("body").cast("bigint").alias("size_bytes"),
        sha2("body", 256).alias("sha256"),
    ]
    inline_digests = opened.filter(col("body").isNotNull()).select(
        *SNAPSHOT_KEY, *digest_cols
    )
    if "path" not in opened.columns:
        return inline_digests
    linked_digests = ingest_file_payloads(
        opened.filter(col("path").isNotNull()).select(*SNAPSHOT_KEY, "path")
    )
    return inline_digests.unionByName(linked_digests.select(*inline_digests.columns))


def _write_quarantine(
    opened: DataFrame,
    parsed_snapshots: DataFrame,
    records: DataFrame,
    read_errors: DataFrame,
    table: str,
) -> None:
    """Write each invalid record with the first rule it violates, and each unusable snapshot once as record 0.

    A previously rejected snapshot that now parses gets a row with a null reason, which clears the rejection.
    """
    spark = opened.sparkSession
    prefix = col("opening")
    unreadable = read_errors.select(
        *SNAPSHOT_KEY,
        lit("unreadable").alias("reason"),
        col("fault").alias("bad_value"),
    )
    unusable = (
        opened.filter(prefix.isNull() | ~prefix.rlike(USABLE_BODY_PATTERN))
        .select(
            *SNAPSHOT_KEY,
            when(prefix.isNull(), "no_body").otherwise("bad_header").alias("reason"),
        )
        .distinct()
        .unionByName(unreadable, allowMissingColumns=True)
        .withColumn("record_no", lit(0))
    )
    invalid_records = records.filter((col("record_no") > 0) & col("reason").isNotNull())
    invalid_records = invalid_records.select(
        *SNAPSHOT_KEY, "record_no", "reason", "field_count", "bad_value"
    )
    rejects = invalid_records.unionByName(unusable, allowMissingColumns=True)
    if list_active_loads(spark, table):
        previously_rejected = (
            read_current_rows(spark, table, QUARANTINE_SCHEMA, SNAPSHOT_KEY)
            .filter(col("record_no") == 0)
            .select(*SNAPSHOT_KEY)
        )
        recovered = previously_rejected.join(
            parsed_snapshots, SNAPSHOT_KEY, "left_semi"
        ).join(read_errors, SNAPSHOT_KEY, "left_anti")
        rejects = rejects.unionByName(recovered, allowMissingColumns=True)
    rejects.write.parquet(new_load_path(spark, table))
    compact_loads(spark, table, QUARANTINE_SCHEMA, SNAPSHOT_KEY)


@sole_writer
def snapshot_load(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Replace each feed's rows with its latest usable snapshot, and return the typed table.

    Valid records, including duplicate carriers, go to `<store>/carriers`, and rejects to `<store>/quarantine`.
    A feed keeps its existing rows if it has no usable snapshot or the latest one cannot be read to the end.
    """
    store = store or new_shared_path(spark, "snapshot-load")
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    opened = open_snapshots(snapshots)
    latest_snapshots = _get_latest_usable_snapshots(opened)
    records, read_errors = parse_snapshot_records(latest_snapshots)
    records.persist()
    try:
        # Store the header too, so that a snapshot without valid records still replaces its feed's rows.
        rows_to_load = records.filter(col("reason").isNull() | (col("record_no") == 0))
        rows_to_load = rows_to_load.select(
            "feed", "record_no", "version_ts", *CARRIER_LAYOUT
        )
        _write_quarantine(
            opened, latest_snapshots, records, read_errors, f"{store}/quarantine"
        )
        rows_to_load.write.parquet(new_load_path(spark, f"{store}/carriers"))
    finally:
        records.unpersist()
    compact_loads(spark, f"{store}/carriers", LOADED_RECORDS_SCHEMA, ["feed"])

    return read_current_rows(
        spark, f"{store}/carriers", LOADED_RECORDS_SCHEMA, ["feed"]
    ).filter(col("record_no") > 0)


def read_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every `<root>/<feed>/*.csv`, of any size, with the same typing and validation as `snapshot_load`.

    `reason` is null for a valid record. A file with a wrong or missing header yields only record 0, with reason
    'bad_header'. A file that cannot be read does the same, with reason 'unreadable'.
    """
    files = (
        list_files(spark, root)
        .filter(col("file_name").endswith(".csv"))
        .drop("modified_at")
    )

    is_usable = col("is_usable")
    reject_reason = nvl2("fault", lit("unreadable"), lit("bad_header"))
    records = (
        read_file_records(files)
        .filter(~is_usable | (col("record_no") > 0))
        .withColumn("reason", when(is_usable, col("reason")).otherwise(reject_reason))
        .withColumn("field_count", when(is_usable, col("field_count")))
    )
    return records.select(
        "feed",
        "file_name",
        "record_no",
        *CARRIER_LAYOUT,
        "reason",
        "field_count",
        "bad_value",
    )


@sole_writer
def snapshot_quarantine(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Validate every version of every feed, write the rejects to `<store>/quarantine`, and return them."""
    store = store or new_shared_path(spark, "snapshot-quarantine")
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    opened = open_snapshots(snapshots)
    usable = opened.filter(col("opening").rlike(USABLE_BODY_PATTERN))
    _write_quarantine(
        opened, usable, *parse_snapshot_records(usable), f"{store}/quarantine"
    )

    return read_current_rows(
        spark, f"{store}/quarantine", QUARANTINE_SCHEMA, SNAPSHOT_KEY
    ).dropna(subset="reason")


def snapshot_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect schema drift: return the versions at which a feed's header changed, with the added and removed columns.

    A header that is too long to read is flagged as a change with a null `column_count`.
    """
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    headers = parse_header_names(open_snapshots(snapshots))
    hot_keys = find_hot_keys(snapshots, ["feed"])
    header = struct("version_ts", "names")
    return (
        with_preceding_aggregates(
            headers,
            ["feed"],
            ["version_ts"],
            hot_keys,
            drop_copies=True,
            earlier=("last", header),
        )
        .filter(
            coalesce(col("names") != col("earlier.names"), col("earlier").isNotNull())
        )
        .select(
            *SNAPSHOT_KEY,
            col("earlier.version_ts").alias("previous_version_ts"),
            sort_array(array_except("names", "earlier.names")).alias("added"),
            sort_array(array_except("earlier.names", "names")).alias("removed"),
            size("names").alias("column_count"),
        )
    )


def snapshot_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the size and record counts of every usable snapshot.

    Flag snapshots that have fewer than half the records of the previous version, or an identical body.
    Bodies are compared by SHA-256 to keep them out of the window operation.
    """
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    usable = open_snapshots(snapshots).filter(col("opening").rlike(USABLE_BODY_PATTERN))
    digests = _compute_digests(usable).withColumnsRenamed(
        {"size_bytes": "body_bytes", "sha256": "digest"}
    )
    is_valid = col("reason").isNull()
    records, _ = parse_snapshot_records(usable)
    profiles = (
        records.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max("record_no").alias("records"),
            count_if(is_valid).alias("valid_records"),
            count_distinct(when(is_valid, col("carrier_no"))).alias("carriers"),
        )
        .join(digests.distinct(), SNAPSHOT_KEY)
    )
    hot_keys = find_hot_keys(snapshots, ["feed"])
    return with_preceding_aggregates(
        profiles,
        ["feed"],
        ["version_ts"],
        hot_keys,
        earlier=("last", struct("records", "digest")),
    ).select(
        *SNAPSHOT_KEY,
        "body_bytes",
        "records",
        "valid_records",
        "carriers",
        col("earlier.records").alias("previous_records"),
        (2 * col("records") < col("earlier.records")).alias("shrunk"),
        (col("digest") == col("earlier.digest")).alias("same_body"),
    )


# Feeds that publish identical files


def alias_feed_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group feeds that share a usable, non-empty snapshot body, directly or transitively.

    Only digests are shuffled, and each feed is linked only to the minimum feed name with the same body,
    so the number of edges is linear, not quadratic, in the feeds that republish a file. Aggregates are
    rebalanced before they are joined back, because only then can Spark split a skewed join key.
    """
    ensure_checkpoint_dir(spark)
    snapshots = read_input(spark, tables_dir, "csv_snapshots")

    non_empty = open_snapshots(snapshots).filter(
        col("opening").rlike(rf"{USABLE_BODY_PATTERN}{_LINE_BREAKS_PATTERN}(?!\z)")
    )
    feed_digests = (
        _compute_digests(non_empty)
        .select(col("feed").alias("node"), unhex("sha256").alias("digest"))
        .checkpoint()
    )
    digest_roots = (
        feed_digests.groupBy("digest")
        .agg(F.min("node").alias("root"))
        .hint("rebalance")
    )
    edges = feed_digests.join(digest_roots, "digest").filter(col("node") != col("root"))
    members = connected_components(edges).toDF("feed", "group_feed")
    group_sizes = (
        members.groupBy("group_feed")
        .agg((count("*") + 1).alias("group_size"))
        .hint("rebalance")
    )
    return (
        snapshots.select("feed")
        .distinct()
        .join(members, "feed", "left")
        .withColumn("group_feed", coalesce("group_feed", "feed"))
        .join(group_sizes, "group_feed", "left")
        .select(
            "feed", "group_feed", coalesce("group_size", lit(1)).alias("group_size")
        )
    )
