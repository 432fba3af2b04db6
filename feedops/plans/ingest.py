"""Incrementally sync the input tables with a landing directory, processing only new or changed files.

Fetchers write files in the following structure. All subdirectories are optional.

    feeds.csv                          feed catalogue, with the header feed,family,url
    metadata/<feed>/<any>.json         server responses to version checks
    versions/<feed>/<any>.json         local version files
    snapshots/<feed>/<version>.csv     CSV snapshot, named by its version in epoch seconds
    snapshots/<feed>/<feed>.csv        CSV snapshot, versioned by the feed's latest version file
    snapshots/<feed>/rows.csv          CSV snapshot, versioned by the latest server response, or else its own mtime
    remote/<feed>/<name>               files available on a monthly feed's server
    local/<feed>/<name>                files already stored locally
    history/<worker>/<any>.json        saved logs

A file's modification time is used as its fetch time. A snapshot's version is fixed at ingestion, so the file that
supplies the version must land first.

The ledger `<tables_dir>/landed_files` tracks the size and modification time of every file seen, plus a `file_id` that
is also stored on the file's rows. Each run stages its new rows, commits by writing a ledger load, and then moves the
staged rows into the tables. A failure before the commit has no visible effect; after the commit, the next run
completes the pending moves. The tables therefore only receive complete Parquet files and can serve as sources for the
streaming jobs. The file IDs of replaced rows are recorded as retired, and the batch jobs filter those rows out.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    instr,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    nvl2,
    regexp_extract,
    row_number,
    struct,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedops.functions.times import from_epoch_micros
from feedops.operators.side_jobs import side_jobs
from feedops.plans.freshness import parse_commits, parse_polls
from feedops.sources import schemas
from feedops.sources.folders import (
    resolve_arrow_path,
    compact_loads,
    read_current_rows,
    list_active_loads,
    new_load_path,
    get_next_load_no,
    written_down,
)
from feedops.sources.inputs import RETIRED_FILES_TABLE
from feedops.sources.landing import (
    INLINE_BYTES,
    list_files,
    read_files,
    ingest_file_payloads,
)
from feedops.sources.leases import lease

LEDGER_SCHEMA = (
    "landed_as string, section string, feed string, file_name string, size_bytes bigint, modified_at timestamp_ntz,"
    " file_id bigint, status string, version_ts timestamp_ntz, sha256 string, fault string, ingest_no bigint,"
    " times_ingested int"
)

_CATALOGUE_FILE = "feeds.csv"

# Source sections for each table. Tables are published in this order, so payload tables come before the tables
# that reference them.
_SECTIONS_BY_TABLE = {
    "csv_snapshots": ["snapshots"],
    "archives": ["remote", "local"],
    "history_files": ["history"],
    "file_manifest": ["remote", "local"],
    "feed_state": ["versions"],
    "feed_metadata": ["metadata"],
    "feeds": [_CATALOGUE_FILE],
}
_SECTIONS = sorted(
    {section for sections in _SECTIONS_BY_TABLE.values() for section in sections}
)
_PUBLISHED = [
    RETIRED_FILES_TABLE,
    *(f"{name}.parquet" for name in _SECTIONS_BY_TABLE | schemas.TABLE_SCHEMAS),
]
_ACCEPTED_STATUSES = ("ingested", "linked")
_SCAN_RESULT_SCHEMA = (
    "file_id bigint, sha256 string, fault string, named_version timestamp_ntz"
)
_STAGING_DIR = "_staged"

# Metadata responses and version files are parsed inline, so each must fit in a single row.
_MAX_TEXT_BYTES = 1 << 30


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest ledger entry for every file seen by an ingestion run."""
    return read_current_rows(
        spark, f"{tables_dir}/landed_files", LEDGER_SCHEMA, ["landed_as"]
    )


def ingest_landing(
    spark: SparkSession,
    root: str,
    tables_dir: str,
    max_body_bytes: int = INLINE_BYTES,
    hash_linked: bool = False,
) -> DataFrame:
    """Sync the input tables in `tables_dir` with the landing directory `root` and return a per-file report.

    `change` is 'new', 'changed' (size or modification time), 'unchanged' or 'gone'. A changed file's rows replace its
    previous rows, and a deleted file's rows are retired. Unchanged files that were already ingested are not reread.

    `status` is 'ingested' for files copied byte for byte, or 'linked' for files larger than `max_body_bytes`. Linked
    files are referenced by path, and their `sha256` is computed only if `hash_linked` is set. A local file that is
    also available on the server is only 'listed'. Other files are rejected as 'misplaced', 'unknown_name',
    'too_large', 'no_version', 'repeated_version' or 'unreadable', and are re-evaluated by later runs.
    """
    ledger_path = f"{tables_dir}/landed_files"
    with lease(spark, tables_dir):
        _publish(spark, tables_dir)
        ingest_no = get_next_load_no(spark, ledger_path)
        files = _detect_file_changes(spark, root, landed_files(spark, tables_dir))
        if ingest_no == 0 or not files.filter(col("is_fresh")).isEmpty():
            _IngestWriter(
                root,
                new_load_path(spark, ledger_path, ingest_no),
                ingest_no,
                max_body_bytes,
                hash_linked,
            ).run(files)
            _publish(spark, tables_dir)
            compact_loads(spark, ledger_path, LEDGER_SCHEMA, ["landed_as"])
        report = landed_files(spark, tables_dir).join(
            files.select("landed_as", "change"), "landed_as"
        )
    return report.filter(col("section") != _CATALOGUE_FILE).select(
        "section",
        "feed",
        "file_name",
        "size_bytes",
        "status",
        "change",
        "times_ingested",
        "sha256",
        "fault",
    )


def _detect_file_changes(
    spark: SparkSession, root: str, ledger: DataFrame
) -> DataFrame:
    """Return current and newly deleted files with their `change`, ledger entry (`known`) and a new `file_id`."""
    section = coalesce("feed", "file_name")
    name = col("file_name")
    listing = list_files(spark, root, only=_SECTIONS)
    data_files = listing.filter(section != _CATALOGUE_FILE).select(
        concat_ws("/", "feed", name).alias("landed_as"),
        section.alias("section"),
        when(name.contains("/"), substring_index(name, "/", 1)).alias("feed"),
        substr(name, instr(name, "/") + 1).alias("file_name"),
        "size_bytes",
        "modified_at",
        "path",
    )
    # Treat the catalogue as a single file even if it is a directory of part files.
    catalogue = (
        listing.filter(section == _CATALOGUE_FILE)
        .groupBy(section.alias("landed_as"), section.alias("section"))
        .agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    if catalogue.isEmpty():
        raise FileNotFoundError(
            f"{root} is no landing folder, since it has no {_CATALOGUE_FILE}"
        )

    exists_now = col("size_bytes").isNotNull()
    existed_before = (col("known.status") != "gone").eqNullSafe(True)
    is_unchanged = (col("size_bytes") == col("known.size_bytes")) & (
        col("modified_at") == col("known.modified_at")
    )
    change = (
        when(~exists_now, "gone")
        .when(~existed_before, "new")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    next_file_id = ledger.agg(zeroifnull(F.max("file_id") + 1)).scalar()
    # Assign IDs in name order, so ties on modification time resolve to the name that sorts last.
    return written_down(
        data_files.unionByName(catalogue, allowMissingColumns=True)
        .join(
            ledger.select("landed_as", struct("*").alias("known")), "landed_as", "full"
        )
        .filter(exists_now | existed_before)
        .withColumns(
            {
                col_name: coalesce(col_name, f"known.{col_name}")
                for col_name in ("section", "feed", "file_name")
            }
        )
        .withColumn("change", change)
        .withColumn(
            "is_fresh",
            (col("change") != "unchanged") | (col("known.status") == "unreadable"),
        )
        .orderBy("landed_as")
        .withColumn("file_id", next_file_id + monotonically_increasing_id()),
        "landed-files",
    )


class _IngestWriter:
    """Stages new rows for all tables under a new ledger load directory, then commits by writing the ledger entries."""

    def __init__(
        self,
        root: str,
        load_path: str,
        number: int,
        max_body_bytes: int,
        hash_linked: bool,
    ):
        self._root = root
        self._load = load_path
        self._number = number
        self._max_body_bytes = max_body_bytes
        self._hash_linked = hash_linked

    def run(self, files: DataFrame) -> None:
        spark = files.sparkSession
        status = col("status")
        previous_status = col("known.status")
        files = files.withColumn("status", self._status_by_name())

        text_scan_results = self._stage(
            files.filter(col("is_fresh")), ["feed_metadata", "feed_state"]
        )
        classified_files = _mark_local_duplicates(
            _with_snapshot_versions(files, text_scan_results)
        )
        pending_files = written_down(
            classified_files.filter(col("is_fresh") | (status != previous_status)),
            "due-files",
        )
        remaining_tables = [
            table
            for table in schemas.TABLE_SCHEMAS
            if table not in ("feed_metadata", "feed_state")
        ]
        scan_results = text_scan_results.union(
            self._stage(pending_files, remaining_tables)
        )

        table_exprs = [
            when(col("section").isin(sections), table)
            for table, sections in _SECTIONS_BY_TABLE.items()
        ]
        replaced_files = pending_files.filter(
            previous_status.isin(*_ACCEPTED_STATUSES, "listed", "unreadable")
        )
        retired_ids = replaced_files.select(
            "known.file_id", explode(array_compact(array(*table_exprs))).alias("table")
        )
        retired_ids.write.partitionBy("table").parquet(
            f"{self._load}/{_STAGING_DIR}/{RETIRED_FILES_TABLE}"
        )

        ledger_entries = (
            pending_files.join(scan_results, "file_id", "left")
            .withColumn("status", nvl2("fault", lit("unreadable"), status))
            .withColumn("version_ts", coalesce("named_version", "version_ts"))
            .withColumn("ingest_no", lit(self._number))
            .withColumn(
                "times_ingested",
                zeroifnull("known.times_ingested")
                + status.isin(*_ACCEPTED_STATUSES).cast("int"),
            )
        )
        ledger_entries.to(StructType.fromDDL(LEDGER_SCHEMA)).write.parquet(
            self._load, mode="append"
        )

    def _status_by_name(self) -> Column:
        section = col("section")
        name = col("file_name")
        size = col("size_bytes")
        is_text = section.isin("metadata", "versions")
        return (
            when(col("change") == "gone", "gone")
            .when(section == _CATALOGUE_FILE, "ingested")
            .when(col("feed").isNull() | name.contains("/"), "misplaced")
            .when(
                (is_text | (section == "history")) & ~name.endswith(".json"),
                "unknown_name",
            )
            .when((section == "snapshots") & ~name.endswith(".csv"), "unknown_name")
            .when(
                is_text, when(size > _MAX_TEXT_BYTES, "too_large").otherwise("ingested")
            )
            .when(size > self._max_body_bytes, "linked")
            .otherwise("ingested")
        )

    def _stage(self, files: DataFrame, tables: list[str]) -> DataFrame:
        """Stage the files' rows for the given tables and return the per-file scan results.

        The first run writes every table so that all of them exist. An unreadable file yields a row with no content.
        """
        spark = files.sparkSession
        sections = {row.section for row in files.select("section").distinct().collect()}
        affected_tables = [
            table
            for table in tables
            if sections.intersection(_SECTIONS_BY_TABLE.get(table, ()))
        ]
        with side_jobs(spark, len(tables)) as submit:
            for table in tables if self._number == 0 else affected_tables:
                submit(
                    self._write,
                    files.filter(
                        col("section").isin(_SECTIONS_BY_TABLE.get(table, []))
                    ),
                    table,
                    table in affected_tables,
                )
        staged_paths = [
            f"{self._load}/{_STAGING_DIR}/{table}.parquet"
            for table in affected_tables
            if table != "file_manifest"
        ]
        return reduce(
            DataFrame.union,
            map(spark.read.schema(_SCAN_RESULT_SCHEMA).parquet, staged_paths),
            _empty_scan_results(spark),
        )

    def _write(self, files: DataFrame, table: str, has_rows: bool) -> None:
        rows = (
            self._rows(files, table)
            if has_rows
            else _empty_scan_results(files.sparkSession)
        )
        schema = StructType.fromDDL(
            f"{schemas.LINKED_TABLE_SCHEMAS[table]}, {_SCAN_RESULT_SCHEMA}"
        )
        rows.to(schema).write.parquet(f"{self._load}/{_STAGING_DIR}/{table}.parquet")

    def _rows(self, files: DataFrame, table: str) -> DataFrame:
        status = col("status")
        file_id = col("file_id")
        modified_at = col("modified_at")
        body_text = make_valid_utf8(col("body").cast("string"))
        files = files.drop("known")
        if table == "feeds":
            reader = files.sparkSession.read.options(
                header=True, escape='"', mode="FAILFAST"
            )
            feeds = reader.csv(f"{self._root}/{_CATALOGUE_FILE}", schemas.FEEDS)
            return feeds.withColumn("file_id", lit(files.first().file_id))
        if table == "file_manifest":
            return files.filter(status.isin(*_ACCEPTED_STATUSES, "listed")).withColumn(
                "side", col("section")
            )
        if table in ("feed_metadata", "feed_state"):
            text_files = ingest_file_payloads(
                files.filter(status == "ingested"), inline_bytes=_MAX_TEXT_BYTES
            )
            text_files = text_files.withColumn("body", body_text).withColumn(
                "kept", col("body")
            )
            if table == "feed_metadata":
                rows = parse_polls(
                    text_files.withColumn("http_status", lit(200))
                ).withColumnRenamed("kept", "body")
                rows = rows.withColumns(
                    {
                        "poll_id": file_id,
                        "polled_at": modified_at,
                        "http_status": lit(200),
                    }
                )
            else:
                rows = parse_commits(
                    text_files.withColumnRenamed("body", "sidecar")
                ).withColumnRenamed("kept", "sidecar")
                rows = rows.withColumns(
                    {"commit_id": file_id, "committed_at": modified_at}
                )
            return rows.withColumnRenamed("version_ts", "named_version")

        payloads = self._payloads(files.filter(status.isin(*_ACCEPTED_STATUSES)))
        if table == "history_files":
            source_columns = {
                "file_path": concat_ws("/", "feed", "file_name"),
                "worker": col("feed"),
            }
            return payloads.withColumns(source_columns | {"body": body_text})
        http_status = when(col("section") == "remote", 200)
        return payloads.withColumns(
            {"fetched_at": modified_at, "http_status": http_status}
        )

    def _payloads(self, files: DataFrame) -> DataFrame:
        needs_full_read = (col("status") == "ingested") | lit(self._hash_linked)
        is_link = col("body").isNull() & col("fault").isNull()
        # Open linked files even when they are not read in full, so broken links are detected at ingestion time.
        probed_links = read_files(files.filter(col("status") == "linked"), max_bytes=2)
        probed_links = probed_links.withColumnRenamed("body", "signature")
        files = files.filter(col("status") == "ingested").unionByName(
            probed_links, allowMissingColumns=True
        )
        files = written_down(files, "opened-files")
        return (
            ingest_file_payloads(
                files.filter(needs_full_read), inline_bytes=self._max_body_bytes
            )
            .unionByName(files.filter(~needs_full_read), allowMissingColumns=True)
            .withColumn("signature", coalesce(substring("body", 1, 2), "signature"))
            .withColumns(
                {
                    "path": when(is_link, col("path")),
                    "file_bytes": when(is_link, col("size_bytes")),
                }
            )
        )


def _empty_scan_results(spark: SparkSession) -> DataFrame:
    return spark.read.schema(_SCAN_RESULT_SCHEMA).parquet()


def _with_snapshot_versions(
    files: DataFrame, text_scan_results: DataFrame
) -> DataFrame:
    """Add `version_ts` to snapshots and reject those with a missing or duplicate version."""
    section = col("section")
    name = col("file_name")
    status = col("status")
    declared_version = when(col("is_fresh"), col("named_version")).otherwise(
        col("known.version_ts")
    )
    recency = struct(
        "modified_at",
        when(col("is_fresh"), col("file_id")).otherwise(col("known.file_id")),
    )
    latest_versions = (
        files.filter(section.isin("metadata", "versions") & (status == "ingested"))
        .join(text_scan_results, "file_id", "left")
        .groupBy("feed")
        .agg(
            *(
                max_by(declared_version, when(section == source, recency)).alias(source)
                for source in ("metadata", "versions")
            )
        )
    )

    is_snapshot = (section == "snapshots") & status.isin(*_ACCEPTED_STATUSES)
    is_already_ingested = ~col("is_fresh") & col("known.status").isin(
        *_ACCEPTED_STATUSES
    )
    epoch_seconds = regexp_extract(
        name, r"\A(-?[0-9]{1,12}(\.[0-9]{1,6})?)\.csv\z", 1
    ).try_cast("decimal(18,6)")
    version_ts = (
        when(is_already_ingested, col("known.version_ts"))
        .when(name == concat("feed", lit(".csv")), col("versions"))
        .when(name == "rows.csv", coalesce("metadata", "modified_at"))
        .otherwise(from_epoch_micros((epoch_seconds * 1_000_000).cast("bigint")))
    )
    dedup_window = Window.partitionBy("feed", "version_ts").orderBy(
        ~is_already_ingested, epoch_seconds.isNull(), name
    )
    snapshots = files.filter(is_snapshot).join(
        latest_versions.hint("rebalance"), "feed", "left"
    )
    snapshots = snapshots.withColumn("version_ts", version_ts).drop(
        "metadata", "versions"
    )
    versioned_snapshots = snapshots.dropna(subset="version_ts")
    return (
        versioned_snapshots.withColumn(
            "status",
            when(row_number().over(dedup_window) > 1, "repeated_version").otherwise(
                status
            ),
        )
        .unionByName(
            snapshots.filter(col("version_ts").isNull()).withColumn(
                "status", lit("no_version")
            )
        )
        .unionByName(files.filter(~is_snapshot), allowMissingColumns=True)
    )


def _mark_local_duplicates(files: DataFrame) -> DataFrame:
    """Mark local files as 'listed' when an accepted remote file has the same feed and name.

    Unchanged accepted files keep their 'ingested' or 'linked' status even if `max_body_bytes` has changed.
    """
    status = col("status")
    previous_status = col("known.status")
    remote_files = files.filter(
        (col("section") == "remote") & status.isin(*_ACCEPTED_STATUSES)
    )
    shadowed_paths = remote_files.select(
        concat_ws("/", lit("local"), "feed", "file_name"), lit(True)
    )
    final_status = (
        when(~status.isin(*_ACCEPTED_STATUSES), status)
        .when(col("is_shadowed"), "listed")
        .when(
            ~col("is_fresh") & previous_status.isin(*_ACCEPTED_STATUSES),
            previous_status,
        )
        .otherwise(status)
    )
    return files.join(
        shadowed_paths.toDF("landed_as", "is_shadowed"), "landed_as", "left"
    ).withColumn("status", final_status)


def _publish(spark: SparkSession, tables_dir: str) -> None:
    """Move any remaining staged files from the last committed run into the tables."""
    for load_path in list_active_loads(spark, f"{tables_dir}/landed_files")[-1:]:
        filesystem, staging_dir = resolve_arrow_path(
            spark, f"{load_path}/{_STAGING_DIR}"
        )
        target_dir = resolve_arrow_path(spark, tables_dir)[1]

        def move_file(path: str) -> None:
            target_path = target_dir + path.removeprefix(staging_dir)
            filesystem.create_dir(target_path.rpartition("/")[0])
            filesystem.move(path, target_path)

        with ThreadPoolExecutor(16) as pool:
            for table in _PUBLISHED:
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{staging_dir}/{table}", True, recursive=True)
                )
                list(
                    pool.map(
                        move_file,
                        [
                            entry.path
                            for entry in entries
                            if entry.base_name.startswith("part-")
                        ],
                    )
                )
