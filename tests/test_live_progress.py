"""Tests of the stateful live progress processor against a reference implementation, for any event arrival order."""

import random
from itertools import batched
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedops.streaming import live_progress
from feedops.streaming.live_progress import FeedProgressProcessor, pack_slices
from tests.awkward import timestamp_at

GAP_SECONDS = 5


class FakeState(dict):
    """In-memory fake for ValueState, ListState and MapState that counts the entries read."""

    reads = 0

    def getValue(self, key: tuple) -> tuple | None:
        self.reads += 1
        return super().get(key)

    def iterator(self):
        self.reads += len(self)
        return iter(self.items())

    def get(self):
        return self.getValue(()) or ()

    def update(self, value) -> None:
        self[()] = value

    def appendList(self, values: list) -> None:
        self.setdefault((), []).extend(values)

    put, updateValue, removeKey = update, dict.__setitem__, dict.__delitem__


@pytest.fixture
def new_feed(spark):
    """Return a factory for a feed's state and a function that processes a batch of `(run_id, seq, ts, kind, bytes)`."""
    schema = to_arrow_schema(StructType.fromDDL(live_progress._PACKED_SLICES_SCHEMA))

    def create_feed(slice_width: int):
        states = {}
        processor = FeedProgressProcessor(GAP_SECONDS)

        def get_state(name: str, *_) -> FakeState:
            return states.setdefault(name, FakeState())

        def process_batch(events: list[tuple]) -> Row:
            column_names = [
                "feed",
                "run_id",
                "slice",
                "ts",
                "seq",
                "worker",
                "finished",
                "is_chunk",
                "bytes",
            ]
            rows = [
                (
                    "F",
                    run_id,
                    ts // slice_width,
                    ts,
                    seq,
                    f"w{seq}",
                    kind == "finish",
                    kind == "chunk",
                    size,
                )
                for run_id, seq, ts, kind, size in events
            ]
            packed_slices = live_progress._pack_batches(
                [pa.record_batch(list(zip(*rows)), column_names)], GAP_SECONDS, schema
            )
            (output_row,) = processor.handleInputRows(
                ("F",),
                (Row(**packed_slice) for packed_slice in packed_slices.to_pylist()),
                None,
            )
            return output_row

        processor.init(
            SimpleNamespace(
                getMapState=get_state, getValueState=get_state, getListState=get_state
            )
        )
        return states, process_batch

    return create_feed


def expected_live_sample(events: set[tuple]) -> tuple:
    events_by_run = {}
    for event in sorted(events, key=lambda event: (event[2], event[1])):
        events_by_run.setdefault(event[0], []).append(event)
    start_ts, run_id = max(
        (run_events[0][2], run_id) for run_id, run_events in events_by_run.items()
    )
    last_sample_ts = start_ts
    total_bytes = 0
    sample = None
    for _, _, ts, kind, size in events_by_run[run_id]:
        total_bytes += size
        if kind == "chunk" and ts >= last_sample_ts + GAP_SECONDS:
            last_sample_ts = ts
            sample = (
                run_id,
                f"w{events_by_run[run_id][0][1]}",
                start_ts,
                ts,
                total_bytes,
            )
    return (
        sample
        if sample and all(event[3] != "finish" for event in events_by_run[run_id])
        else (None,) * 5
    )


@pytest.mark.parametrize("slice_width", [1, 7, 20, 1000])
def test_sample_matches_reference_after_each_batch_with_late_and_duplicate_events(
    new_feed, slice_width
):
    rng = random.Random(slice_width)
    for _ in range(40):
        events = []
        for run_id in "abcd":
            base_ts = rng.randrange(30)
            kinds = [
                "start",
                *["chunk"] * rng.randrange(25),
                *["finish"] * (rng.random() < 0.4),
            ]
            sizes = [rng.randrange(9) if kind == "chunk" else 0 for kind in kinds]
            events += [
                (run_id, seq, base_ts + rng.randrange(60), kinds[seq], sizes[seq])
                for seq in range(len(kinds))
            ]
        (_, process_batch), seen = new_feed(slice_width), set()
        for batch in batched(
            rng.choices(events, k=2 * len(events)), rng.randint(1, 20)
        ):
            seen |= set(batch)
            assert process_batch(batch)[1:] == expected_live_sample(seen)


def test_finish_clears_event_state_and_finished_downloads_add_no_state_reads(new_feed):
    read_counts = []
    for num_finished in (10, 100_000):
        states, process_batch = new_feed(20)
        process_batch(
            [(f"r{i}", 0, i - num_finished, "finish", 0) for i in range(num_finished)]
        )
        process_batch([("new", seq, 10 * seq, "chunk", 1) for seq in range(1, 9)])
        assert len(states["chunks"]) == len(states["pending"][()]) == 5
        assert (
            process_batch(
                [("new", 0, 0, "start", 0), ("r3", 1, 3 - num_finished, "chunk", 1)]
            ).total_bytes
            == 8
        )
        assert process_batch([("new", 9, 90, "finish", 0)]).ts is None
        assert process_batch([("new", 8, 80, "chunk", 1)]).ts is None
        assert not states["chunks"] and not states["pending"]
        read_counts.append(sum(state.reads for state in states.values()))
    assert read_counts[0] == read_counts[1] < 20


def test_skewed_download_is_packed_into_one_row_per_slice_across_partitions(
    frame, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events_df = frame(
        "progress",
        [
            ("Hot", "r", seq, "ada", timestamp_at(seq / 10), "chunk", 1)
            for seq in range(30_000)
        ],
    )
    partition_counts = (
        pack_slices(events_df, 0.5).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) == 2
        and sum(row["count"] for row in partition_counts) == 50
    )
