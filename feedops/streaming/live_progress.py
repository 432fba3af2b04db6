"""Track each feed's live progress in keyed state, which is cleared when a download finishes.

Each sample depends on the previous sample and the download's start time, so one late event can shift every sample.
To handle this without scanning a whole download in a single task, processing has two stages:

1. Events are partitioned by download and time slice, which spreads a hot key across tasks. Each slice is sorted,
   deduplicated and packed into one row. Its summary lists the few possible sampling transitions through the slice:
   the first sample falls near the start of the slice and determines the last one.
2. A stateful processor merges those rows into the feed's state. It scans the summaries of the latest download, and
   unpacks a stored slice only when new events arrive for that slice.

For a finished download, only the start is retained, in map state that is accessed by key. This distinguishes a late
duplicate of one of its events from a new download.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from feedops.functions.times import epoch_micros, from_epoch_micros
from feedops.operators.throttle import compute_slice_transitions
from feedops.plans.downloads import DOWNLOAD_KEY, event_bytes, with_rates

SLICE_S = 60

_PACKED_SLICES_SCHEMA = (
    "feed string, run_id string, slice bigint, ts bigint, seq bigint, worker string, finished boolean,"
    " chunks binary, summary binary"
)
_SLICE_KEY = [*DOWNLOAD_KEY, "slice"]
_PACK_BATCH_ROWS = 500_000


def stream_live_changes(
    events: DataFrame, interval_s: float, slice_s: float = SLICE_S
) -> DataFrame:
    """Emit one row per micro-batch for each feed with new events: its latest sample, or nulls if it is inactive."""
    gap = _to_microseconds(interval_s)
    changes = (
        pack_slices(events, interval_s, slice_s)
        .groupBy("feed")
        .transformWithState(
            FeedProgressProcessor(gap),
            "feed string, run_id string, worker string, started_at bigint, ts bigint, total_bytes bigint",
            outputMode="append",
            timeMode="none",
        )
    )
    timestamp_cols = {
        name: from_epoch_micros(col(name)) for name in ("started_at", "ts")
    }
    return with_rates(changes.withColumns(timestamp_cols)).select(
        *DOWNLOAD_KEY, "worker", "ts", "mb", "mb_per_s"
    )


def _to_microseconds(seconds: float) -> int:
    if round(seconds * 1e6) <= 0:
        raise ValueError("an interval must be at least one microsecond")
    return round(seconds * 1e6)


def pack_slices(
    events: DataFrame, interval_s: float, slice_s: float = SLICE_S
) -> DataFrame:
    """Pack each download slice into a row with its first event, a `finished` flag and, if unfinished, its chunks."""
    pack = partial(
        _pack_batches,
        gap=_to_microseconds(interval_s),
        schema=to_arrow_schema(StructType.fromDDL(_PACKED_SLICES_SCHEMA)),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, row_count = [], 0
        for batch in batches:
            buffered.append(batch)
            if (row_count := row_count + len(batch)) >= _PACK_BATCH_ROWS:
                yield pack(buffered)
                buffered, row_count = [], 0
        if row_count:
            yield pack(buffered)

    ts = col("ts")
    is_chunk = col("kind") == "chunk"
    is_finish = col("kind") == "finish"
    return (
        events.withColumn("ts", epoch_micros(ts))
        .withColumn("slice", ts - pmod(ts, lit(_to_microseconds(slice_s))))
        .withColumns(
            {"finished": is_finish, "is_chunk": is_chunk, "bytes": event_bytes()}
        )
        .drop("kind", "chunk_bytes")
        .repartition(*_SLICE_KEY)
        .mapInArrow(pack_partition, _PACKED_SLICES_SCHEMA)
    )


def _pack_batches(
    batches: list[pa.RecordBatch], gap: int, schema: pa.Schema
) -> pa.RecordBatch:
    events = pa.concat_batches(batches).sort_by(
        [(name, "ascending") for name in (*_SLICE_KEY, "ts", "seq")]
    )
    key_changed = [
        pc.not_equal(events[name][1:], events[name][:-1]).to_numpy(zero_copy_only=False)
        for name in _SLICE_KEY
    ]
    slice_starts = np.flatnonzero(np.append(True, np.any(key_changed, axis=0)))
    finished = np.logical_or.reduceat(
        events["finished"].to_numpy(zero_copy_only=False), slice_starts
    )
    is_chunk = events["is_chunk"].to_numpy(zero_copy_only=False)
    triples = np.column_stack(
        [events[name].to_numpy() for name in ("ts", "seq", "bytes")]
    )

    slice_ends = np.append(slice_starts[1:], len(events))
    payloads = [(None, None)] * len(slice_starts)
    for slice_idx in np.flatnonzero(
        np.logical_or.reduceat(is_chunk, slice_starts) & ~finished
    ):
        row_range = slice(slice_starts[slice_idx], slice_ends[slice_idx])
        payloads[slice_idx] = _summarise_chunks(
            triples[row_range][is_chunk[row_range]], gap
        )
    first_event_cols = (
        events.take(slice_starts).select([*_SLICE_KEY, "ts", "seq", "worker"]).columns
    )
    return pa.record_batch(
        [*first_event_cols, finished, *zip(*payloads, strict=True)], schema=schema
    )


def _unpack_triples(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<i8").reshape(-1, 3)


def _summarise_chunks(chunks: np.ndarray, gap: int) -> tuple[bytes, bytes]:
    """Serialize a slice's sorted, deduplicated `(ts, seq, bytes)` chunks and its summary.

    The summary has one row per transition: the latest timestamp of its first sample, the timestamp of its last
    sample, and the slice's cumulative bytes at that last sample. A final row holds the slice's total bytes.
    """
    chunks = chunks[np.lexsort((chunks[:, 1], chunks[:, 0]))]
    chunks = chunks[np.append(True, np.any(chunks[1:, :2] != chunks[:-1, :2], axis=1))]
    timestamps = chunks[:, 0]
    cumulative_bytes = np.cumsum(chunks[:, 2])
    first_ts, last_ts = compute_slice_transitions(np.unique(timestamps), gap)
    summary = np.vstack(
        [
            np.column_stack(
                [
                    first_ts,
                    last_ts,
                    cumulative_bytes[np.searchsorted(timestamps, last_ts)],
                ]
            ),
            [0, 0, cumulative_bytes[-1]],
        ]
    )
    return chunks.astype("<i8").tobytes(), summary.astype("<i8").tobytes()


class _DownloadState(NamedTuple):
    """A download's first event, and whether it has finished."""

    start: int
    seq: int
    worker: str
    finished: bool


class FeedProgressProcessor(StatefulProcessor):
    """Maintain per-feed progress state. State is accessed by key, and only when the feed has new events.

    downloads   map     the first event and finished flag of every download
    latest      value   the most recently started download, and an upper bound on the start times of all others
    pending     list    the summary of each slice of the unfinished downloads
    chunks      map     the packed chunks of those slices
    """

    def __init__(self, gap: int):
        self._gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        download_schema = "start bigint, seq bigint, worker string, finished boolean"
        self._downloads = handle.getMapState(
            "downloads", "run_id string", download_schema
        )
        self._latest = handle.getValueState(
            "latest", "start bigint, run_id string, others_by bigint"
        )
        self._pending = handle.getListState(
            "pending", "run_id string, slice bigint, summary binary"
        )
        self._chunks = handle.getMapState(
            "chunks", "run_id string, slice bigint", "chunks binary"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        latest = self._latest.get()
        stored_pending = (
            {
                (run_id, slice_start): summary
                for run_id, slice_start, summary in self._pending.get()
            }
            if latest
            else {}
        )
        pending = dict(stored_pending)
        downloads = {}
        stored_downloads = {}
        for slice_row in rows:
            run_id, download = slice_row.run_id, _DownloadState(
                slice_row.ts, slice_row.seq, slice_row.worker, slice_row.finished
            )
            if run_id not in stored_downloads:
                stored_downloads[run_id] = latest and self._span(run_id)
            previous = downloads.get(run_id) or stored_downloads[run_id] or download
            downloads[run_id] = min(download, previous)._replace(
                finished=download.finished or previous.finished
            )
            if slice_row.chunks and not downloads[run_id].finished:
                self._add_slice(pending, slice_row)

        for run_id, download in downloads.items():
            if download != stored_downloads[run_id]:
                self._downloads.updateValue((run_id,), tuple(download))
        for finished_key in [
            (run_id, slice_start)
            for run_id, slice_start in pending
            if run_id in downloads and downloads[run_id].finished
        ]:
            self._chunks.removeKey(finished_key)
            del pending[finished_key]
        self._save_pending(stored_pending, pending)

        run_id = self._settle_latest(latest, downloads)
        summaries = [
            pending[slice_key]
            for slice_key in sorted(
                slice_key for slice_key in pending if slice_key[0] == run_id
            )
        ]
        download = summaries and (downloads.get(run_id) or self._span(run_id))
        if sample := download and self._last_sample(download.start, summaries):
            yield Row(
                feed=key[0],
                run_id=run_id,
                worker=download.worker,
                started_at=download.start,
                **sample,
            )
        else:
            yield Row(
                feed=key[0],
                run_id=None,
                worker=None,
                started_at=None,
                ts=None,
                total_bytes=None,
            )

    def _span(self, run_id: str) -> _DownloadState | None:
        value = self._downloads.getValue((run_id,))
        return value and _DownloadState(*value)

    def _add_slice(self, pending: dict, slice_row: Row) -> None:
        slice_key = (slice_row.run_id, slice_row.slice)
        chunks = bytes(slice_row.chunks)
        summary = bytes(slice_row.summary)
        if slice_key in pending:
            chunks, summary = _summarise_chunks(
                _unpack_triples(chunks + self._chunks.getValue(slice_key)[0]), self._gap
            )
        self._chunks.updateValue(slice_key, (chunks,))
        pending[slice_key] = summary

    def _save_pending(self, stored_pending: dict, pending: dict) -> None:
        if pending == stored_pending:
            return
        if not pending:
            self._pending.clear()
        elif all(
            pending.get(slice_key) == summary
            for slice_key, summary in stored_pending.items()
        ):
            self._pending.appendList(
                [
                    (*slice_key, pending[slice_key])
                    for slice_key in pending
                    if slice_key not in stored_pending
                ]
            )
        else:
            self._pending.put(
                [(*slice_key, summary) for slice_key, summary in pending.items()]
            )

    def _settle_latest(
        self, latest: tuple | None, downloads: dict[str, _DownloadState]
    ) -> str:
        """Update the `latest` state and return the run ID of the most recently started download.

        All downloads are scanned only if a late event moves the latest start back so far that another may be newer.
        """
        start, run_id, others_upper_bound = latest or (None, None, None)
        starts = ({run_id: start} if latest else {}) | {
            run: download.start for run, download in downloads.items()
        }
        if (
            others_upper_bound is not None
            and starts[run_id] < start
            and max(starts.values()) <= others_upper_bound
        ):
            starts, others_upper_bound = {
                run: download[0] for (run,), download in self._downloads.iterator()
            }, None
        *others, newest = sorted((start, run) for run, start in starts.items())
        bounds = [start for start, _ in others[-1:]] + (
            [] if others_upper_bound is None else [others_upper_bound]
        )
        if (new_latest := (*newest, max(bounds, default=None))) != latest:
            self._latest.update(new_latest)
        return newest[1]

    def _last_sample(self, start: int, summaries: list[bytes]) -> dict | None:
        next_due_ts = start + self._gap
        bytes_before = 0
        sample = None
        for summary in map(_unpack_triples, summaries):
            transition_idx = np.searchsorted(summary[:-1, 0], next_due_ts)
            if transition_idx < len(summary) - 1:
                _, sample_ts, cumulative_bytes = summary[transition_idx].tolist()
                next_due_ts = sample_ts + self._gap
                sample = {
                    "ts": sample_ts,
                    "total_bytes": bytes_before + cumulative_bytes,
                }
            bytes_before += int(summary[-1, 2])
        return sample
