"""Default operational settings. Jobs accept these as parameters and fall back to the values here."""

from datetime import date, time

# Feed families, in the order a refresh processes them.
FAMILIES = ("socrata", "sms", "ftp")
MONTHLY_FAMILIES = ("sms", "ftp")

# Terminal statuses of a family's refresh. The initial status is 'updating'.
FINAL_STATUSES = ("success", "no_update", "failed")

# Timestamps are stored in UTC. This time zone is used for scheduling and for display to operators.
LOCAL_TIMEZONE = "America/Los_Angeles"
NIGHTLY_RUN_TIME = time(22, 0)

# Fixed as-of date for checks on recorded tables, so that reports are reproducible.
CHECK_DATE = date(2025, 3, 31)

# Minimum interval between two progress reports for a download.
SAMPLE_INTERVAL_S = 0.5

# A running refresh sends heartbeats at this interval. A worker is considered dead once it exceeds the timeout.
HEARTBEAT_INTERVAL_S = 0.2
HEARTBEAT_TIMEOUT_S = 20

# Streaming triggers: process all available data and stop, or keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
ONE_SECOND_TRIGGER = {"processingTime": "1 second"}

# Maximum bytes per micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 * 1024**3

# Spark session configuration that the jobs expect.
# Master, memory, partition counts and spark.checkpoint.dir are left to spark-submit.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs about a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no JVM classes, and per-session class loaders would make every stream recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent long-running streams from accumulating per-batch checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams that never drop late data keep too much state for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
