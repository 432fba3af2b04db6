"""Logs that must be readable while a job is still running: download events and heartbeats.

A Spark job's output only becomes visible when the job commits. These logs are therefore written directly by the tasks,
or by a background thread, as small immutable Parquet files that are renamed into place once complete.
"""

import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from feedops.defaults import SAMPLE_INTERVAL_S
from feedops.sources.folders import arrow_path

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_EVENT_SCHEMA = pa.schema(
    {
        "feed": _TEXT,
        "run_id": _TEXT,
        "seq": _LONG,
        "worker": _TEXT,
        "ts": _TIME,
        "kind": _TEXT,
        "chunk_bytes": _LONG,
    }
)
_HEARTBEAT_SCHEMA = pa.schema({"worker": _TEXT, "checked_at": _TIME, "ts": _TIME})

_HEARTBEAT_FLUSH_INTERVAL_S = 1.0


def wall_clock() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class _BufferedParquetWriter:
    """Buffers rows and writes them to the next `<prefix>-<n>.parquet` file on each flush."""

    def __init__(self, folder: str, prefix: str, schema: pa.Schema):
        self._filesystem, self._folder = arrow_path(folder)
        self._names = (
            f"{self._folder}/{prefix}-{number:06d}.parquet" for number in count()
        )
        self._name = next(self._names)
        self._schema = schema
        self._waiting = deque()

    def written_before(self) -> Iterator[dict]:
        """Yield the rows from existing files with this prefix, advancing the file number past them."""
        while self._filesystem.get_file_info(self._name).is_file:
            with self._filesystem.open_input_file(self._name) as file:
                yield from pq.ParquetFile(file).read().to_pylist()
            self._name = next(self._names)

    def add(self, *row: object) -> None:
        self._waiting.append(row)

    def flush(self) -> None:
        if rows := list(self._waiting.copy()):
            temp_path = f"{self._folder}/.{uuid.uuid4().hex}"
            with self._filesystem.open_output_stream(temp_path) as stream:
                pq.write_table(
                    pa.table(list(zip(*rows, strict=True)), schema=self._schema), stream
                )
            self._filesystem.move(temp_path, self._name)
            self._name = next(self._names)
            for _ in rows:
                self._waiting.popleft()


@contextmanager
def _run_periodically(seconds: float, action: Callable[[], None]) -> Iterator[None]:
    """Run `action` periodically in a background thread, and once more on exit. Only that final call must succeed."""
    stop_event = threading.Event()

    def run_loop() -> None:
        while not stop_event.wait(seconds):
            try:
                action()
            except OSError:
                continue

    thread = threading.Thread(target=run_loop, name="feedops-live-log", daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
        action()


@contextmanager
def beating(folder: str, worker: str, beat_s: float) -> Iterator[None]:
    """Write a heartbeat to the qualified `folder` on entry, every `beat_s` seconds, and on exit."""
    writer = _BufferedParquetWriter(folder, "beats", _HEARTBEAT_SCHEMA)

    def record_heartbeat() -> None:
        now = wall_clock()
        writer.add(worker, now, now)

    record_heartbeat()
    writer.flush()
    with _run_periodically(
        _HEARTBEAT_FLUSH_INTERVAL_S, writer.flush
    ), _run_periodically(beat_s, record_heartbeat):
        yield


class DownloadReporter:
    """Records the download events of one task, dropping duplicates and any event after a download's `finish`."""

    def __init__(self, writer: _BufferedParquetWriter, run_id: str, worker: str):
        self._spool = writer
        self._run_id = run_id
        self._worker = worker
        self._last = {
            event["feed"]: (event["seq"], event["kind"])
            for event in writer.written_before()
        }

    def report(
        self, feed: str, seq: int, kind: str, chunk_bytes: int | None = None
    ) -> None:
        last_seq, last_kind = self._last.get(feed, (-1, None))
        if kind == "finish":
            seq = max(seq, last_seq + 1)
        if seq > last_seq and last_kind != "finish":
            self._last[feed] = seq, kind
            self._spool.add(
                feed, self._run_id, seq, self._worker, wall_clock(), kind, chunk_bytes
            )


@dataclass(frozen=True)
class ProgressLog:
    """Download progress log for one family in a run. `folder` is the qualified path of the progress table."""

    folder: str
    run_id: str
    worker: str
    family: str

    @contextmanager
    def open(self, step: str) -> Iterator[DownloadReporter]:
        """Open a reporter from within a Spark task. A retried task resumes after the events of its earlier attempts."""
        writer = _BufferedParquetWriter(
            self.folder,
            f"{self.family}-{step}-{TaskContext.get().partitionId():06d}",
            _EVENT_SCHEMA,
        )
        reporter = DownloadReporter(writer, self.run_id, self.worker)
        with _run_periodically(SAMPLE_INTERVAL_S, writer.flush):
            yield reporter
