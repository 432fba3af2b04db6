"""Throttle ordered rows so that the retained rows are at least a given interval apart.

Whether a row is kept depends on the previously kept row, which no window frame can express. Sorted
partitions are processed with NumPy instead, one Arrow batch at a time: a binary search finds each
row's successor (the next row to keep after it), and following the successor chains gives the result.

Hot keys are split into range slices so that no single task processes a whole key. The first row kept
in a slice is near its start and determines the last row kept. Each slice computes these few candidate
(first, last) transitions, the same algorithm selects one per slice, and all slices are then throttled in parallel.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, row_number

from feedops.operators.hot_keys import SLICE_KEY, assign_range_slices, split_by_hot_keys


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: DataFrame | None,
    since_col: str,
    interval_s: float,
) -> DataFrame:
    """Keep each row that is at least `interval_s` seconds after the previously kept row in its group.

    `order_by` must start with the timestamp column. `since_col` holds the start of the first interval, which must
    be constant within a group and no later than the group's first row. Timestamps must not be null.
    """
    gap = round(interval_s * 1e6)
    if gap <= 0:
        raise ValueError("the interval must be at least one microsecond")
    ts_col = order_by[0]
    if hot_keys is None:
        return _throttle_groups(df, keys, order_by, gap, since_col, ts_col, ts_col)

    regular_df, hot_df = split_by_hot_keys(df, keys, hot_keys)
    sliced_df, num_slices = assign_range_slices(hot_df, [*keys, *order_by])
    sliced_df = sliced_df.repartition(num_slices, *SLICE_KEY)
    hot_df = _throttle_groups(
        sliced_df.join(
            _compute_slice_entry_times(sliced_df, gap, since_col, ts_col), SLICE_KEY
        ),
        SLICE_KEY,
        order_by,
        gap,
        "entered_at",
        ts_col,
        ts_col,
    )
    return _throttle_groups(
        regular_df, keys, order_by, gap, since_col, ts_col, ts_col
    ).unionByName(hot_df.drop(*SLICE_KEY, "entered_at"))


def _throttle_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap: int,
    since_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Keep rows whose `start_col` is at least `gap` microseconds after the previously kept row's `end_col`."""

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried_due = 0
        for batch in batches:
            row_numbers, since_times, start_times, end_times = (
                batch[name].cast(pa.int64()).to_numpy()
                for name in ("place", since_col, start_col, end_col)
            )
            group_starts = np.union1d(0, np.flatnonzero(row_numbers == 1))
            # The first group in a batch may continue from the previous batch.
            first_due = np.where(
                row_numbers[group_starts] == 1,
                since_times[group_starts] + gap,
                carried_due,
            )
            kept_idx = _follow_successors(
                start_times, end_times + gap, group_starts, first_due
            )
            carried_due = (
                end_times[kept_idx[-1]] + gap
                if len(kept_idx) and kept_idx[-1] >= group_starts[-1]
                else first_due[-1]
            )
            yield batch.take(kept_idx)

    # The window co-locates each group. After `with_preceding_aggregates`, no extra shuffle or sort is needed.
    numbered_df = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        numbered_df.sortWithinPartitions(*keys, *order_by)
        .mapInArrow(throttle_batches, numbered_df.schema)
        .drop("place")
    )


def _follow_successors(
    times: np.ndarray,
    next_due: np.ndarray,
    group_starts: np.ndarray,
    first_due: np.ndarray,
) -> np.ndarray:
    """Return the indices of the rows to keep: each group's first due row and its chain of successors."""
    waits = next_due - times
    first_waits = np.maximum(first_due - times[group_starts], 0)
    # Build one monotonic timeline across all groups, capping each time delta at the longest wait.
    deltas = np.diff(times, prepend=times[0])
    deltas[group_starts] = max_wait = max(waits.max(), first_waits.max())
    timeline = np.cumsum(np.minimum(deltas, max_wait))

    sentinel = len(times)
    group_ends = np.append(group_starts[1:], len(times))
    kept_idx = np.searchsorted(timeline, timeline[group_starts] + first_waits)
    kept_idx = kept_idx[kept_idx < group_ends]
    jump = np.searchsorted(timeline, timeline + waits)
    jump = np.append(
        np.where(
            jump < np.repeat(group_ends, group_ends - group_starts), jump, sentinel
        ),
        sentinel,
    )
    # Pointer jumping: each pass doubles the distance covered along the successor chains.
    while (next_idx := jump[kept_idx][jump[kept_idx] < sentinel]).size:
        kept_idx = np.append(kept_idx, next_idx)
        jump = jump[jump]
    return np.sort(kept_idx)


def _compute_slice_entry_times(
    sliced_df: DataFrame, gap: int, since_col: str, ts_col: str
) -> DataFrame:
    """For each slice that keeps a row, return `entered_at`: the timestamp of the last row kept before the slice."""

    def list_transitions(table: pa.Table) -> pa.Table:
        micros = np.unique(table[ts_col].cast(pa.int64()).to_numpy())
        first_times, last_times = (
            pa.array(times, table[ts_col].type)
            for times in compute_slice_transitions(micros, gap)
        )
        slice_attrs = table.drop_columns(ts_col).take(
            np.zeros(len(first_times), dtype=np.int64)
        )
        return slice_attrs.append_column(ts_col, first_times).append_column(
            "last_kept", last_times
        )

    times_df = sliced_df.select(*SLICE_KEY, since_col, ts_col)
    schema = times_df.withColumn("last_kept", col(ts_col)).schema.toNullable()
    candidates_df = times_df.groupBy(*SLICE_KEY).applyInArrow(list_transitions, schema)
    selected_df = _throttle_groups(
        candidates_df,
        ["hot_key"],
        ["slice", ts_col],
        gap,
        since_col,
        ts_col,
        "last_kept",
    )
    prev_last_kept = lag("last_kept").over(
        Window.partitionBy("hot_key").orderBy("slice")
    )
    return selected_df.select(
        *SLICE_KEY, coalesce(prev_last_kept, since_col).alias("entered_at")
    )


def compute_slice_transitions(
    times: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (first, last) arrays pairing each possible last kept time with the latest first time that leads to it."""
    successor = np.searchsorted(times, times + gap)
    last_idx = np.where(successor < len(times), successor, np.arange(len(times)))
    # Pointer jumping: each pass doubles the distance covered along the successor chains.
    for _ in range(len(times).bit_length()):
        last_idx = last_idx[last_idx]
    last_idx = last_idx[: successor[0] + 1]
    first_idx = np.flatnonzero(np.append(last_idx[:-1] != last_idx[1:], True))
    return times[first_idx], times[last_idx[first_idx]]
