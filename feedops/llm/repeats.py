"""Remove every passage that occurs more than once in a corpus, using a hash-based suffix sort.

A *window* is any `min_bytes` consecutive bytes of a text. Its *anchor* is the start of its minimizer, the
fixed-length substring with the smallest hash. Equal windows have anchors at the same relative position, so
only the suffixes at anchors need sorting. A *run* is the text covered by consecutive windows that share an anchor.

1. Bucket suffixes by the hash at their anchor. A suffix that is alone in its bucket has no duplicates.
2. Shuffle the remaining runs by bucket and merge-sort them. Two suffixes are compared by binary-searching
   polynomial prefix hashes for their longest common prefix (LCP), then comparing the next byte.
3. Verify the order and LCPs byte by byte. On a hash collision, retry the sort with another base.
4. Report neighbours as repeats if their left and right match lengths add up to at least a window.

A skewed bucket is salted and sorted in parts. Each part forwards one copy of each of its windows to the next
iteration, which uses longer anchors to spread them over new buckets. No task ever holds an entire skewed
bucket, and the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedops.llm.resources import split_batches_by_size, cut_lineage

# Rows that match on both columns have the same text, and therefore the same repeats.
_TEXT_KEY = ["text_id", "checksum"]
_CHUNK_KEY = [*_TEXT_KEY, "offset"]
_CHUNK_KEY_SCHEMA = "text_id long, checksum long, offset long"
_RUN_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, bucket long, begin long, anchor long, end long"
_CONTEXT_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, bucket long, parts long, anchor long, data binary"
)
_MATCH_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, length long, data binary"
_REMOVAL_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)

_PIECE_BYTES = 1 << 18
_SORT_ROWS = 8192
_HASH_MODULUS = (1 << 31) - 1


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    bucket_rows: int = 1000,
) -> DataFrame:
    """Remove from each text the UTF-8 bytes covered by any `min_bytes`-long substring that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within one text. Returns one row per input
    row: `document`, a struct of its columns; `n_bytes`; `spans`, the maximal removed byte ranges; and `kept`,
    the remaining bytes. With `whole_characters`, partial characters at span boundaries are also dropped from
    `kept`. Buckets with more than `bucket_rows` suffixes are salted, which does not affect the result.

    Null text is treated as empty. `doc_id` may be null or duplicated: every row is a separate text, so a
    duplicate row counts as a repeat. Very long texts are split across tasks. Empty input gives empty output.
    """
    if min_bytes < 2 or bucket_rows < 4:
        raise ValueError("min_bytes must be at least 2 and bucket_rows at least 4")
    texts = documents.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("text_id"),
        crc32(col("text").cast("binary")).alias("checksum"),
        struct("*").alias("document"),
    )
    data = col("document.text").cast("binary")
    offsets = sequence(lit(0).cast("long"), length(data) - min_bytes, lit(_PIECE_BYTES))
    chunks = (
        texts.filter(length(data) >= min_bytes)
        .withColumn("offset", explode(offsets))
        .select(
            *_CHUNK_KEY,
            substring(data, col("offset") + 1, lit(_PIECE_BYTES + min_bytes - 1)).alias(
                "data"
            ),
        )
    )

    span_dfs = []
    anchor_lengths = chain(
        [max(1, min_bytes // 4), max(min_bytes // 2, min_bytes - 15)], repeat(min_bytes)
    )
    for iteration, anchor_bytes in enumerate(anchor_lengths):
        find_runs = partial(
            _find_runs, window=min_bytes, anchor_bytes=anchor_bytes, seed=iteration
        )
        runs = cut_lineage(chunks.mapInArrow(find_runs, _RUN_SCHEMA), "runs")
        periodic = runs.filter(col("bucket").isNull()).withColumn(
            "length", col("end") - col("begin")
        )
        span_dfs.append(
            periodic.select(
                *_TEXT_KEY, (col("offset") + col("begin")).alias("offset"), "length"
            )
        )

        runs = runs.filter(col("bucket").isNotNull())
        # Spark can only split a skewed join key if the counts are reshuffled first.
        buckets = (
            runs.groupBy("bucket").count().filter(col("count") > 1).hint("rebalance")
        )
        n_salts = when(
            col("count") > bucket_rows, ceil(col("count") / max(4, bucket_rows // 4))
        ).otherwise(1)
        candidate_runs = (
            runs.join(buckets.select("bucket", n_salts.alias("parts")), "bucket")
            .groupBy(*_CHUNK_KEY)
            .agg(
                collect_set(struct("bucket", "parts", "begin", "anchor", "end")).alias(
                    "runs"
                )
            )
        )
        matches = (
            chunks.join(cut_lineage(candidate_runs, "wanted-runs"), _CHUNK_KEY)
            .mapInArrow(_extract_run_contexts, _CONTEXT_SCHEMA)
            .repartition("bucket", pmod(xxhash64(*_CHUNK_KEY), col("parts")))
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(
                    _find_repeats_in_buckets, window=min_bytes, bucket_rows=bucket_rows
                ),
                _MATCH_SCHEMA,
            )
        )
        matches = cut_lineage(matches, "repeats")
        span_dfs.append(matches.filter(col("length").isNotNull()).drop("data"))
        chunks = matches.filter(col("length").isNull()).drop("length")
        if chunks.isEmpty():
            break

    spans_by_text = reduce(DataFrame.unionByName, span_dfs).groupBy(*_TEXT_KEY)
    spans_by_text = spans_by_text.agg(
        collect_set(struct("offset", "length")).alias("found")
    )
    schema = StructType(
        [texts.schema["document"], *StructType.fromDDL(_REMOVAL_RESULT_SCHEMA)]
    ).toNullable()
    texts_with_spans = texts.join(spans_by_text, _TEXT_KEY, "left").select(
        "document", "found"
    )
    return texts_with_spans.mapInArrow(
        partial(_remove_spans, whole_characters=whole_characters), schema
    )


def _find_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of each chunk. Runs that repeat with a short period collapse into one row with a null bucket."""
    base = int(np.random.default_rng(seed).integers(1 << 61)) * 8 + 5
    positions = np.arange(_PIECE_BYTES + window, dtype=np.uint64)
    powers = np.cumprod(np.full(len(positions), base, np.uint64))
    inverses = np.cumprod(
        np.full(len(positions), pow(base, -1, 1 << 64), np.uint64)
    ) * np.uint64(base)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)

    for batch in split_batches_by_size(batches, "data", _PIECE_BYTES):
        data, offsets = _concat_with_offsets(batch["data"])
        prefix = np.cumulative_sum(
            np.frombuffer(data, np.uint8) * powers[: len(data)], include_initial=True
        )
        hashes = (prefix[anchor_bytes:] - prefix[:-anchor_bytes]) * inverses[
            : len(prefix) - anchor_bytes
        ]
        # Pack the position into the low bits to break ties in favour of the leftmost hash.
        minimizers = (hashes & ~position_mask) | positions[: len(hashes)]
        covered = 1
        while step := min(covered, window - anchor_bytes + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        begin = np.union1d(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, offsets[:-1]
        )
        chunk_idx = np.searchsorted(offsets, begin, "right") - 1
        end = np.minimum(
            np.append(begin[1:], len(data)) + window - 1, offsets[chunk_idx + 1]
        )
        begin, end, chunk_idx = (
            values[end - begin >= window] for values in (begin, end, chunk_idx)
        )
        anchor = (minimizers[begin] & position_mask).astype(np.int64)
        bucket = hashes[anchor].view(np.int64)

        matches_previous = (
            np.diff([chunk_idx, bucket, anchor - begin, end - begin]) == 0
        ).all(axis=0)
        keep_mask = np.ones(len(begin), bool)
        is_periodic = np.zeros(len(begin), bool)
        for first, last in np.flatnonzero(
            np.diff(matches_previous, prepend=False, append=False)
        ).reshape(-1, 2):
            if data[begin[first] : end[last - 1]] == data[begin[first + 1] : end[last]]:
                keep_mask[first + 1 : last], is_periodic[last], begin[last] = (
                    False,
                    True,
                    begin[first],
                )

        runs = (
            batch.select(_CHUNK_KEY)
            .take(chunk_idx)
            .append_column("bucket", pa.array(bucket, mask=is_periodic))
        )
        for name, values in (("begin", begin), ("anchor", anchor), ("end", end)):
            runs = runs.append_column(name, pa.array(values - offsets[chunk_idx]))
        yield runs.filter(keep_mask)


def _extract_run_contexts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run with its bytes, sorted by bucket so that identical runs compress well in the shuffle."""
    for batch in split_batches_by_size(batches, "data", 8 << 20):
        data, offsets = _concat_with_offsets(batch["data"])
        runs, chunk_idx = (
            batch["runs"].flatten(),
            pc.list_parent_indices(batch["runs"]).to_numpy(),
        )
        # Duplicate rows may have forwarded chunks of different lengths at the same offset.
        in_bounds = np.flatnonzero(
            runs.field("end").to_numpy() <= np.diff(offsets)[chunk_idx]
        )
        order = in_bounds[np.argsort(runs.field("bucket").to_numpy()[in_bounds])]
        chunk_idx, (bucket, n_salts, begin, anchor, end) = chunk_idx[order], map(
            np.asarray, runs.take(order).flatten()
        )
        ranges = zip(
            (offsets[chunk_idx] + begin).tolist(), (offsets[chunk_idx] + end).tolist()
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(chunk_idx) for name in _TEXT_KEY},
                "offset": batch["offset"].to_numpy()[chunk_idx] + begin,
                "bucket": bucket,
                "parts": n_salts,
                "anchor": anchor - begin,
                "data": pa.array([data[low:high] for low, high in ranges], pa.binary()),
            }
        )


def _find_repeats_in_buckets(
    batches: Iterable[pa.RecordBatch], window: int, bucket_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans (`length` is set) and chunks forwarded from skewed buckets (`data` is set)."""
    sorter = SuffixSorter()
    for runs in _rebatch_by_bucket(batches, bucket_rows):
        data, offsets = _concat_with_offsets(runs["data"])
        begin = offsets[:-1]
        end = offsets[1:]
        bucket = runs["bucket"].to_numpy()
        anchor = begin + runs["anchor"].to_numpy()
        right_sorted = sorter.sort(data, anchor, end - anchor, bucket)
        left_sorted = sorter.sort(
            data[::-1], len(data) - anchor, anchor - begin, bucket
        )
        earlier, later, left, right = _find_maximal_matches(*left_sorted, *right_sorted)
        earlier, later, left, right = (
            values[left + right >= window] for values in (earlier, later, left, right)
        )

        # These are ranges of window start positions, so ranges from different runs are never adjacent.
        match_anchors = np.concatenate([anchor[earlier], anchor[later]])
        repeated = _merge_intervals(
            match_anchors - np.tile(left, 2),
            match_anchors + np.tile(right, 2) - window + 1,
        )
        # Only the first copy of a window in suffix order is forwarded, as it is never the later side of a match.
        dup_starts, dup_ends = _merge_intervals(
            anchor[later] - left, anchor[later] + right - window + 1
        )
        low, high = np.sort(np.append(begin, dup_ends)), np.sort(
            np.append(dup_starts, end - window + 1)
        )
        is_skewed = (
            runs["parts"].to_numpy()[np.searchsorted(offsets, low, "right") - 1] > 1
        )
        forwarded = low[is_skewed & (low < high)], high[is_skewed & (low < high)]

        low, high = (
            np.append(repeated[0], forwarded[0]),
            np.append(repeated[1], forwarded[1]) + window - 1,
        )
        run_idx, is_forwarded = np.searchsorted(offsets, low, "right") - 1, np.arange(
            len(low)
        ) >= len(repeated[0])
        contents = [None] * len(repeated[0]) + [
            data[a:b] for a, b in zip(low[is_forwarded], high[is_forwarded])
        ]
        yield pa.record_batch(
            {
                **{name: runs[name].take(run_idx) for name in _TEXT_KEY},
                "offset": runs["offset"].to_numpy()[run_idx] + low - begin[run_idx],
                "length": pa.array(high - low, mask=is_forwarded),
                "data": pa.array(contents, pa.binary()),
            }
        )


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], bucket_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted runs into batches of bounded size, splitting only skewed buckets across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > _SORT_ROWS + bucket_rows:
            buckets = pending["bucket"][: _SORT_ROWS + bucket_rows].to_numpy()
            split_idx = np.searchsorted(buckets, buckets[_SORT_ROWS - 1], "right")
            yield pending[:split_idx]
            pending = pending[split_idx:]
    if pending is not None:
        yield pending


class SuffixSorter:
    """Merge-sorts substrings of a single buffer, using O(log n) hash lookups per comparison."""

    def __init__(self, prime: int = _HASH_MODULUS):
        self._prime = prime
        self._random = np.random.default_rng(0)
        self._draw_base()

    def sort(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array within each group, and the LCP of each entry with the previous one.

        `groups` must be in ascending order. The first entry of a group has an LCP of -1.
        """
        self._bytes, self._starts, self._lengths = (
            np.frombuffer(data + b"\0", np.uint8),
            starts,
            lengths,
        )
        non_first_idx = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        while True:
            while len(self._powers) < len(self._bytes):
                factor = pow(self._base, len(self._powers), self._prime)
                next_powers = (
                    self._powers[: len(self._bytes) - len(self._powers)]
                    * factor
                    % self._prime
                )
                self._powers = np.append(self._powers, next_powers)
            # The prefix sums may overflow, but their difference over a single substring does not.
            self._prefix = np.zeros(len(self._bytes), np.int64)
            np.multiply(
                self._bytes[:-1], self._powers[: len(data)], out=self._prefix[1:]
            )
            np.cumsum(self._prefix, out=self._prefix)

            order = self._mergesort(groups)
            lcps = np.full(len(order), -1)
            lcps[non_first_idx] = self._extension(
                order[non_first_idx - 1], order[non_first_idx]
            )
            suffixes = [
                data[start : start + n]
                for start, n in zip(starts[order].tolist(), lengths[order].tolist())
            ]
            neighbours = zip(suffixes, suffixes[1:], lcps[1:].tolist())
            if all(
                n < 0 or (first <= second and first[:n] == second[:n])
                for first, second, n in neighbours
            ):
                return order, lcps
            self._draw_base()

    def _draw_base(self) -> None:
        self._base, self._powers = int(
            self._random.integers(256, self._prime)
        ), np.ones(1, np.int64)

    def _mergesort(self, groups: np.ndarray) -> np.ndarray:
        """Merge-sort bottom-up, vectorised per pass: binary-search each left-half element in its right half."""
        order = np.arange(len(groups))
        position = order - np.searchsorted(groups, groups)
        group_end = np.searchsorted(groups, groups, "right")
        width = 1
        while width <= position.max(initial=0):
            right_start = np.arange(len(groups)) - position % width + width
            left = np.flatnonzero(
                (position // width % 2 == 0) & (right_start < group_end)
            )
            low = right_start[left]
            high = np.minimum(right_start[left] + width, group_end[left])
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                is_before = self._precedes(order[middle], order[left[active]])
                low[active[is_before]], high[active[~is_before]] = (
                    middle[is_before] + 1,
                    middle[~is_before],
                )
            insert_idx = left - np.arange(len(left)) + low - right_start[left]
            order = np.insert(np.delete(order, left), insert_idx, order[left])
            width *= 2
        return order

    def _precedes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        lcp = self._extension(first, second)
        is_smaller = (
            self._bytes[self._starts[first] + lcp]
            < self._bytes[self._starts[second] + lcp]
        )
        return (lcp < self._lengths[second]) & (
            is_smaller | (lcp == self._lengths[first])
        )

    def _extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair. Most pairs match to the end, so the full length is probed first."""
        low = np.zeros(len(first), np.int64)
        high = np.minimum(self._lengths[first], self._lengths[second])
        first, second, active, probe = (
            self._starts[first],
            self._starts[second],
            np.arange(len(first)),
            high.copy(),
        )
        while active.size:
            a, b = first[active], second[active]
            hash_a = (
                (self._prefix[a + probe] - self._prefix[a])
                % self._prime
                * self._powers[b]
            )
            hash_b = (
                (self._prefix[b + probe] - self._prefix[b])
                % self._prime
                * self._powers[a]
            )
            is_match = (hash_a - hash_b) % self._prime == 0
            low[active[is_match]], high[active[~is_match]] = (
                probe[is_match],
                probe[~is_match] - 1,
            )
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active] + 1) // 2
        return low


def _find_maximal_matches(
    left_order: np.ndarray,
    left_lcps: np.ndarray,
    right_order: np.ndarray,
    right_lcps: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return pairs of runs with their match lengths to the left and to the right of their anchors.

    Within a block of runs that match for a given length to the left, each run's longest match to the right is
    with its neighbour in suffix order. Only the lengths at which such a block branches need to be checked.
    """
    ranks = np.argsort(right_order)[left_order]
    pairs = [np.empty((0, 3), np.int64)]
    for left in np.unique(left_lcps[left_lcps >= 0]):
        block = np.cumsum(left_lcps < left)
        branch = np.cumsum(left_lcps <= left)
        members = np.flatnonzero(np.isin(block, block[left_lcps == left], kind="table"))
        members = members[np.argsort(block[members] * len(ranks) + ranks[members])]
        a, b = members[:-1], members[1:]
        crosses_branch = (block[a] == block[b]) & (branch[a] != branch[b])
        pairs.append(
            np.column_stack(
                [
                    ranks[a[crosses_branch]],
                    ranks[b[crosses_branch]],
                    np.full(crosses_branch.sum(), left),
                ]
            )
        )
    pairs = np.concatenate(pairs)
    right = np.minimum.reduceat(np.append(right_lcps, 0), pairs[:, :2].ravel() + 1)[::2]
    return right_order[pairs[:, 0]], right_order[pairs[:, 1]], pairs[:, 2], right


def _remove_spans(
    batches: Iterable[pa.RecordBatch], whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    text_batches = (
        batch.append_column("text", batch["document"].field("text"))
        for batch in batches
    )
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in split_batches_by_size(text_batches, "text", 4 << 20):
        sizes, spans, cleaned_texts = [], [], []
        for data, matches in zip(
            batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist(),
            batch["found"],
        ):
            starts = ends = []
            if matches.is_valid:
                offsets, lengths = (
                    field.to_numpy() for field in matches.values.flatten()
                )
                starts, ends = (
                    bounds.tolist()
                    for bounds in _merge_intervals(offsets, offsets + lengths)
                )
            sizes.append(len(data))
            spans.append(list(zip(starts, ends)))
            segments = [
                data[low:high] for low, high in zip([0, *ends], [*starts, len(data)])
            ]
            if whole_characters and starts:
                segments = [
                    segment.decode(errors="ignore").encode() for segment in segments
                ]
            cleaned_texts.append(b"".join(segments))
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_bytes": pa.array(sizes, pa.int64()),
                "spans": pa.array(spans, span_type),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )


def _concat_with_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the values into one buffer and return it with their boundary offsets."""
    offsets = np.cumulative_sum(
        pc.binary_length(values).to_numpy(), dtype=np.int64, include_initial=True
    )
    return b"".join(values.to_numpy(zero_copy_only=False)), offsets


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent half-open intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def deduplicate_passages(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeated passages from `text`, and update `n_chars` if that column exists.

    Partially removed characters are dropped entirely, as are documents left with only whitespace.
    Documents without repeats are returned unchanged, even if their text is null or empty.
    """
    has_repeats = size("spans") > 0
    cleaned_text = col("kept").cast("string")
    cleaned_doc = col("document").withField("text", cleaned_text)
    if "n_chars" in documents.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", length(cleaned_text).cast(documents.schema["n_chars"].dataType)
        )
    return (
        remove_repeats(documents, min_bytes, whole_characters=True)
        .filter(~has_repeats | cleaned_text.rlike(r"\S"))
        .select(
            when(has_repeats, cleaned_doc).otherwise(col("document")).alias("document")
        )
        .select("document.*")
    )


def repeated_passages(
    spark: SparkSession, tables_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Return each document's removed byte and span counts, with the remaining `text` and its digest.

    The digest is computed on the raw bytes. In `text`, partial characters at span boundaries become U+FFFD.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return remove_repeats(documents, min_bytes).select(
        "document.doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )
