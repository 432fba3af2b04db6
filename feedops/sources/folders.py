"""Storage layout for job output. Tables are append-only: no job overwrites or deletes a table's files.

A stored table is a directory of numbered loads, `<table>/.../load_no=<n>/attempt=<k>`, each produced by a single
plain Parquet write. A load is committed once Spark has written its `_SUCCESS` marker, so a job that fails midway
has no effect. If a load number is written again, e.g. when a stream replays a batch, the latest committed
attempt is used. A load may supersede all loads from a given number onward; a *full* load supersedes all earlier ones.
Loads are partitioned by millions and thousands, so finding the latest one stays fast as the table grows.
A table has one writer at a time: the job that holds the lease on its store.

Intermediate results are kept separately, in scratch directories that the run that created them can clean up.
"""

import logging
import math
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedops.operators.joins import hint_shuffle_join

logger = logging.getLogger(__name__)

# Compaction fan-in: the number of loads merged into one at each tier.
COMPACT_FROM_LOADS = 16

# One entry per lease held by this process: maps a check that raises if the lease is lost to the leased store.
WRITE_GUARDS: dict[Callable[[], None], str] = {}

# Scratch directories created so far in the innermost `releasing_scratch` block.
_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch")

_FROM_MARKER = "-from"
_PARTITION_LEVELS = [("millions", 10**6), ("thousands", 1000), ("load_no", 1)]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Let `DataFrame.checkpoint` use the shared folder named in `spark.checkpoint.dir`, and return where it writes.

    Only a local session that names no folder gets a temporary one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="feedops-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is accessible to all executors."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path for intermediate data, deleted when the enclosing `releasing_scratch` exits."""
    folder = new_shared_path(spark, purpose)
    _SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within the block on exit, even if the block raises.

    A job's result may read from them lazily, so write or collect it inside the block. Stores and the scratch
    directories of other threads or enclosing blocks are not affected.
    """
    scratch_folders = []
    token = _SCRATCH_FOLDERS.set(scratch_folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for folder in scratch_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            try:
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            except Py4JJavaError:
                logger.warning("could not release %s", folder, exc_info=True)


def written_down(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the rows as scratch Parquet, so they are computed once and the optimizer knows their actual size."""
    folder = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, using the session's default file system if it has no scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location. The path is not URL-decoded."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    scheme, _, authority, relative_path = location.split("/", 3)
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}//{authority}"
    )
    return filesystem, f"{base_path.rstrip('/')}/{relative_path}"


def resolve_arrow_path(spark: SparkSession, location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for any location that the session can resolve."""
    return arrow_path(qualify_path(spark, location))


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_glob(spark, path))


def resolve_optional_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths to read for an optional input: an empty list if it is missing but its parent directory exists.

    If the parent is missing too, the path is still returned, so a typo fails the read instead of yielding no rows.
    """
    is_missing = not exists(spark, path) and exists(spark, path.rpartition("/")[0])
    return [] if is_missing else [path]


def get_next_load_no(spark: SparkSession, table: str) -> int:
    """Return the latest committed load number plus one, or 0 if the table has no committed loads."""
    latest_load = _find_latest_load(spark, table, math.inf)
    return latest_load[0] + 1 if latest_load else 0


def new_load_path(
    spark: SparkSession, table: str, load_no: int | None = None, full: bool = False
) -> str:
    """Return an unused attempt directory for load `load_no` of a table, defaulting to the next load.

    The default skips numbers that another write has already started, so two appends cannot shadow each other.
    """
    for guard, store in list(WRITE_GUARDS.items()):
        if f"{table}/".startswith(f"{store}/"):
            guard()
    for number in (
        count(get_next_load_no(spark, table)) if load_no is None else [load_no]
    ):
        folder = "/".join(
            [
                table,
                *(
                    f"{name}={number // bucket_size:012d}"
                    for name, bucket_size in _PARTITION_LEVELS
                ),
            ]
        )
        attempts = [
            status.getPath().getName() for status in _glob(spark, f"{folder}/attempt=*")
        ]
        if not attempts:
            break
    attempt_no = max(
        (
            int(name.removeprefix("attempt=").partition(_FROM_MARKER)[0]) + 1
            for name in attempts
        ),
        default=0,
    )
    return f"{folder}/attempt={attempt_no:06d}" + (f"{_FROM_MARKER}0" if full else "")


def list_active_loads(
    spark: SparkSession, table: str, before: int | None = None, since: int = 0
) -> list[str]:
    """List the load directories that make up a table, oldest first, optionally as of just before load `before`."""
    folders = []
    before = math.inf if before is None else before
    while (
        before > since
        and (latest_load := _find_latest_load(spark, table, before))
        and latest_load[0] >= since
    ):
        load_no, folder = latest_load
        folders.append(folder)
        before = int(folder.rpartition("/")[2].partition(_FROM_MARKER)[2] or load_no)
    return folders[::-1]


def obsolete_loads(spark: SparkSession, table: str) -> list[str]:
    """List the committed load directories that the table's owner can safely delete while no job is running.

    The snapshot preceding the latest load is retained, because a stream may replay that load.
    """
    retained = {
        *list_active_loads(spark, table),
        *list_active_loads(spark, table, before=get_next_load_no(spark, table) - 1),
    }
    markers = _glob(
        spark, f"{table}/millions=*/thousands=*/load_no=*/attempt=*/_SUCCESS"
    )
    return sorted(
        {
            "/".join([table, *marker.getPath().toString().split("/")[-5:-1]])
            for marker in markers
        }
        - retained
    )


def read_current_rows(
    spark: SparkSession,
    table: str,
    schema: str,
    key: Sequence[str],
    before: int | None = None,
    since: int = 0,
    is_narrow: bool = False,
) -> DataFrame:
    """Read a table with merge-on-read semantics: for each key, return the rows from the latest load containing it.

    An upsert therefore only has to write the new rows. Key columns may be null.
    With an empty key, the loads are unioned. Set `is_narrow` if full rows cost little more to shuffle than
    their keys; the keys are then never broadcast.
    """
    load_paths = list_active_loads(spark, table, before, since)
    if len(load_paths) < 2:
        return spark.read.schema(schema).parquet(*load_paths)
    reader = spark.read.schema(f"{schema}, load_no bigint").option("basePath", table)
    stored_df = reader.parquet(*load_paths).alias("stored")
    if not key:
        return stored_df.drop(*dict(_PARTITION_LEVELS), "attempt")
    latest_df = (
        reader.parquet(*load_paths[1:])
        .groupBy(*key)
        .agg(F.max("load_no").alias("load_no"))
        .alias("newest")
    )
    key_conditions = [
        col(f"stored.{name}").eqNullSafe(col(f"newest.{name}")) for name in key
    ]
    is_superseded = [*key_conditions, col("stored.load_no") < col("newest.load_no")]
    latest_df = hint_shuffle_join(latest_df) if is_narrow else latest_df
    return stored_df.join(latest_df, is_superseded, "left_anti").drop(
        *dict(_PARTITION_LEVELS), "attempt"
    )


def compact_loads(
    spark: SparkSession,
    table: str,
    schema: str,
    key: Sequence[str] = (),
    partition_by: list[str] | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Run tiered compaction: merge the last 16 loads on every 16th load, the last 256 on every 256th, and so on.

    Call this after each load. It keeps the number of directories to read small while limiting write amplification.
    """
    num_loads = get_next_load_no(spark, table)
    span = 1
    while num_loads and num_loads % (span * COMPACT_FROM_LOADS) == 0:
        span *= COMPACT_FROM_LOADS
    if span > 1 and len(list_active_loads(spark, table, since=num_loads - span)) > 1:
        folder = f"{new_load_path(spark, table, num_loads - 1)}{_FROM_MARKER}{num_loads - span}"
        merged_df = read_current_rows(spark, table, schema, key, since=num_loads - span)
        keep(merged_df).write.parquet(folder, partitionBy=partition_by)


def _find_latest_load(
    spark: SparkSession, folder: str, before: float, level: int = 0
) -> tuple[int, str] | None:
    """Return the number and last committed attempt directory of the latest load below `before`, or None."""
    name, bucket_size = _PARTITION_LEVELS[level]
    partitions = _glob(spark, f"{folder}/{name}=*")

    def get_first_load_no(status) -> int:
        return int(status.getPath().getName().partition("=")[2]) * bucket_size

    for index in reversed(
        range(bisect_left(partitions, before, key=get_first_load_no))
    ):
        child = f"{folder}/{partitions[index].getPath().getName()}"
        if bucket_size > 1:
            if latest_load := _find_latest_load(spark, child, before, level + 1):
                return latest_load
        elif markers := list(_glob(spark, f"{child}/attempt=*/_SUCCESS")):
            return (
                get_first_load_no(partitions[index]),
                f"{child}/{markers[-1].getPath().getParent().getName()}",
            )
    return None


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop `FileStatus` entries matching the glob pattern, sorted by path."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
