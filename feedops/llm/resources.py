"""Utilities to limit the memory usage of Python tasks and the disk usage of multi-step jobs."""

import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from feedops.sources.folders import new_scratch_path

_STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
}

# Per session: the number of running steps, and the original config saved before the first one started.
_active_step_counts: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str]] = {}
_conf_lock = threading.Lock()


def cut_lineage(rows: DataFrame, name: str) -> DataFrame:
    """Checkpoint `rows` as compressed Parquet in a scratch directory and clean up the upstream shuffle files.

    Spark otherwise keeps shuffle files until they are garbage collected, so a job would need disk space for
    all its steps at once. Arrow batches are kept small during the write because two copies of each are held
    off-heap. If an executor is lost, at most the current step is recomputed.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, name)
    with _override_step_conf(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_step_conf(spark: SparkSession) -> Iterator[None]:
    """Apply `_STEP_CONF` temporarily. Steps may overlap across threads; the last to exit restores the config."""
    with _conf_lock:
        if not _active_step_counts[spark]:
            _saved_conf[spark] = {key: spark.conf.get(key) for key in _STEP_CONF}
            for key, value in _STEP_CONF.items():
                spark.conf.set(key, value)
        _active_step_counts[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_step_counts[spark] -= 1
            if not _active_step_counts[spark]:
                del _active_step_counts[spark]
                for key, value in _saved_conf.pop(spark).items():
                    spark.conf.set(key, value)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so each holds at most `max_bytes` of a string or binary column, or one oversized row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        begin = 0
        while begin < len(batch):
            consumed_bytes = cumulative_bytes[begin - 1] if begin else 0
            end = max(
                begin + 1,
                int(
                    np.searchsorted(
                        cumulative_bytes, consumed_bytes + max_bytes, "right"
                    )
                ),
            )
            yield batch[begin:end]
            begin = end
    # The worker process outlives the task and would otherwise retain Arrow's pooled memory.
    pa.default_memory_pool().release_unused()
