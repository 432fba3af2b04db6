"""Input table schemas. Each table is a file or directory at `<tables_dir>/<name>.parquet`. All timestamps are UTC."""

# Feed catalog: one row per feed.
FEEDS = "feed string, family string, url string"

# Server response to each version poll. May contain duplicates.
FEED_METADATA = (
    "poll_id bigint, feed string, polled_at timestamp_ntz, http_status int, body string"
)

# One row per commit of a feed's local version file.
FEED_STATE = "commit_id bigint, feed string, committed_at timestamp_ntz, sidecar string"

# JSON field holding the version: epoch seconds in a server response, an ISO timestamp in a version file.
VERSION_FIELD = "rowsUpdatedAt"

# CSV snapshot of each feed version; `body` is null if the transfer failed. May contain duplicates.
CSV_SNAPSHOTS = (
    "feed string, version_ts timestamp_ntz, fetched_at timestamp_ntz, body string"
)

# Directory listings of monthly feeds; `side` is 'remote' or 'local'. May contain duplicates.
FILE_MANIFEST = "feed string, side string, file_name string, size_bytes bigint, modified_at timestamp_ntz"

# Server response for each requested file name.
ARCHIVES = "feed string, file_name string, fetched_at timestamp_ntz, http_status int, content_type string, body binary"

# Snapshots and archives may have extra columns. A payload of any size can be stored at `path` instead of in `body`,
# with its size in `file_bytes`. `signature` holds an archive's first two bytes, so validation can skip the file read.
_LINK_FIELDS = "path string, file_bytes bigint"
LINKED_SNAPSHOTS = f"feed string, version_ts timestamp_ntz, fetched_at timestamp_ntz, body binary, {_LINK_FIELDS}"
LINKED_ARCHIVES = f"{ARCHIVES}, {_LINK_FIELDS}, signature binary"

# Worker update log; `seq` is the append order and `details` is free-form JSON.
UPDATE_HISTORY = "seq bigint, run_id string, worker string, update_type string, status string, ts timestamp_ntz, details string"

# Older raw log files saved by the workers, each containing a JSON array.
HISTORY_FILES = "file_path string, worker string, body string"
LINKED_HISTORY_FILES = f"{HISTORY_FILES}, {_LINK_FIELDS}"

# Download events; `kind` is 'start', 'chunk' or 'finish'. May contain duplicates.
PROGRESS = "feed string, run_id string, seq bigint, worker string, ts timestamp_ntz, kind string, chunk_bytes bigint"

# One row per watchdog check of a worker; `ts` is the worker's last heartbeat. May contain duplicates.
HEARTBEATS = "worker string, checked_at timestamp_ntz, ts timestamp_ntz"

# The same checks, timestamped on arrival by a central receiver's clock. Checks may be duplicated, late or missing.
HEARTBEAT_ARRIVALS = f"arrival_id bigint, {HEARTBEATS}, arrived_at timestamp_ntz"

TABLE_SCHEMAS = {
    "feeds": FEEDS,
    "feed_metadata": FEED_METADATA,
    "feed_state": FEED_STATE,
    "csv_snapshots": CSV_SNAPSHOTS,
    "file_manifest": FILE_MANIFEST,
    "archives": ARCHIVES,
    "update_history": UPDATE_HISTORY,
    "history_files": HISTORY_FILES,
    "progress": PROGRESS,
    "heartbeats": HEARTBEATS,
    "heartbeat_arrivals": HEARTBEAT_ARRIVALS,
}

LINKED_TABLE_SCHEMAS = TABLE_SCHEMAS | {
    "csv_snapshots": LINKED_SNAPSHOTS,
    "archives": LINKED_ARCHIVES,
    "history_files": LINKED_HISTORY_FILES,
}
