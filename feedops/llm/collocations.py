"""Find collocations, phrases whose words co-occur far more often than by chance, using Rabin-Karp fingerprints.

Nearly all n-grams in a corpus are rare, so an n-gram is only materialized as text once its fingerprint is frequent.

1. Texts are stored in blocks. Within a block, a polynomial prefix hash over the word hashes gives the fingerprint of
   any n-gram with one subtraction and one multiplication.
2. Each block's distinct fingerprints are shuffled with their counts and the block id. Fingerprints whose total count
   reaches the threshold are routed back to their source blocks. Hash bits do not compress, so fingerprints are
   truncated to the width needed to filter out the rare n-grams in a corpus of this size.
3. Each block verifies all occurrences of those fingerprints word by word and counts the actual phrases.
   Hash collisions can only add candidates, so the counts are exact.
4. Most blocks contain the same frequent phrases, so their counts are pre-aggregated, hundreds of blocks at a time,
   before being converted to Spark rows.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from feedops.llm.dealing import (
    PACKED_ENTRIES_SCHEMA,
    group_by_partition,
    deal,
    pack_entries,
    unpack_entries,
)
from feedops.llm.resources import cut_lineage
from feedops.llm.words import concat_lines, dictionary_encode_words, hash_words

UNDETERMINED = "und"
BLOCK_BYTES = 3 << 20

# Phrases never span these delimiters, and only spaces and tabs separate words. Lowercasing is ASCII-only.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    _PHRASE_DELIMITERS + b"\t", b"\n" * len(_PHRASE_DELIMITERS) + b" "
).lower()
_WORD_END_PATTERN = re.compile(rb"[ \n]|\Z")

# Must be odd so that its powers are invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_POINTER_BITS = 32

# At most one in this many fingerprint values can reach the threshold, which bounds false positives from collisions.
_HASH_SPACE_FACTOR = 32

_TEXT_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "lang": pa.string(),
        "text": pa.binary(),
        "lead_bytes": pa.int64(),
    }
)
_PHRASE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.binary(),
        "words": pa.int32(),
        "count": pa.int64(),
    }
)
_SHARDED_PHRASE_SCHEMA = _PHRASE_SCHEMA.append(pa.field("share", pa.int32()))

# Each merge aggregates one of `_NUM_SHARDS` phrase shards across `_PARTS_PER_MERGE` partitions.
_NUM_SHARDS = 16
_PARTS_PER_MERGE = 512
_MERGED_AT_ONCE = 1 << 20


def frequent_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Return exact counts of phrases of up to `max_words` words that occur at least `min_count` times in a language.

    The output columns are `lang`, `phrase`, `words` and `count`. Texts are split into segments at `.,;:!?` and line
    breaks, then into words at spaces and tabs; ASCII letters are lowercased. Overlapping occurrences are all counted.
    Each language also has a row for the empty phrase (0 words) holding its total word count. Fingerprint width grows
    with corpus size, up to `fingerprint_bits`. Fewer bits cause more collisions but do not change the result.

    A null text is treated as empty and a null `lang` as 'und'. Duplicate rows are counted separately. Very long texts
    are split across blocks. Other columns, including `doc_id`, are ignored. Empty input produces empty output.
    """
    if min_count < 1 or max_words < 1 or not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            "min_count and max_words must be positive, and fingerprint_bits from 1 to 64"
        )
    texts = documents.select(
        coalesce("lang", lit(UNDETERMINED)).alias("lang"), col("text").cast("binary")
    )
    texts = texts.mapInArrow(
        partial(_build_text_blocks, max_words=max_words),
        from_arrow_schema(_TEXT_SCHEMA),
    )
    texts = cut_lineage(texts, "phrase-blocks")
    num_blocks = texts.select("block").distinct().count()
    partition_bits = min(max(num_blocks - 1, 1).bit_length(), _POINTER_BITS)
    fingerprint_bits = min(
        fingerprint_bits,
        max(
            partition_bits,
            _required_fingerprint_bits(num_blocks * BLOCK_BYTES, max_words, min_count),
        ),
    )
    encode_block = partial(
        _EncodedBlock, max_words=max_words, fingerprint_bits=fingerprint_bits
    )

    def count_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, rows in _group_by_block(batches):
            all_fingerprints = np.concatenate(
                [fingerprints for _, _, fingerprints in encode_block(rows).ngrams()]
            )
            distinct, counts = np.unique(all_fingerprints, return_counts=True)
            yield pack_entries(
                np.vstack(
                    [distinct, counts.view(np.uint64), np.full_like(distinct, block_id)]
                ),
                partition_bits,
            )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints, _, block_ids in _filter_frequent_entries(
            unpack_entries(batches, 3), min_count
        ):
            entries = np.vstack(
                [block_ids << np.uint64(64 - _POINTER_BITS), fingerprints]
            )
            yield pack_entries(entries[:, np.argsort(block_ids)], partition_bits)

    def verify_candidates(rows: pa.Table, packed_candidates: pa.Table) -> pa.Table:
        keys, fingerprints = np.hstack(
            [
                np.empty((2, 0), np.uint64),
                *unpack_entries(packed_candidates.to_batches(), 2),
            ]
        )
        block_ids = keys >> np.uint64(64 - _POINTER_BITS)
        phrase_batches = []
        for block_id, block_rows in _group_by_block(rows.sort_by("block").to_batches()):
            phrase_batches += encode_block(block_rows).phrases(
                fingerprints[block_ids == block_id]
            )
        return _serialize_shards(
            pa.Table.from_batches(phrase_batches, _SHARDED_PHRASE_SCHEMA),
            rows["part"][0].as_py() // _PARTS_PER_MERGE,
        )

    candidates = deal(
        texts.mapInArrow(count_fingerprints, PACKED_ENTRIES_SCHEMA), partition_bits, 3
    ).applyInArrow(select_candidates, PACKED_ENTRIES_SCHEMA)
    counts = (
        group_by_partition(
            texts.withColumn(
                "part", shiftright("block", _POINTER_BITS - partition_bits)
            ),
            partition_bits,
        )
        .cogroup(
            deal(cut_lineage(candidates, "frequent-fingerprints"), partition_bits, 2)
        )
        .applyInArrow(verify_candidates, "merge long, share int, bundle binary")
        .repartition(
            _NUM_SHARDS * (2**partition_bits // _PARTS_PER_MERGE + 1), "merge", "share"
        )
        .groupBy("merge", "share")
        .applyInArrow(_merge_phrase_counts, from_arrow_schema(_PHRASE_SCHEMA))
        .groupBy("lang", col("phrase").cast("string").alias("phrase"), "words")
        .agg(F.sum("count").alias("count"))
    )
    return cut_lineage(
        counts.where((col("count") >= min_count) | (col("words") == 0)),
        "frequent-phrases",
    )


def _required_fingerprint_bits(text_bytes: int, max_words: int, min_count: int) -> int:
    """Return the bit width that provides `_HASH_SPACE_FACTOR` hash values per potentially frequent fingerprint.

    A word and its separator take at least two bytes, and a frequent fingerprint needs at least `min_count` n-grams.
    """
    max_ngrams = text_bytes // 2 * max_words
    return int(_HASH_SPACE_FACTOR * max_ngrams // min_count).bit_length()


def _build_text_blocks(
    batches: Iterable[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Normalize texts and group them into blocks of about `BLOCK_BYTES`, with uniformly distributed block ids."""

    def assign_block_ids() -> Iterator[tuple]:
        bytes_processed = 0
        for batch in batches:
            for lang, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                for overlap, chunk in _split_with_overlap(
                    (text or b"").translate(_NORMALIZATION_TABLE), max_words
                ):
                    block_id = xxh32_intdigest(
                        b"%d.%d"
                        % (
                            TaskContext.get().partitionId(),
                            bytes_processed // BLOCK_BYTES,
                        )
                    )
                    bytes_processed += len(chunk) + 16
                    yield block_id, lang, overlap + chunk, len(overlap)

    for _, rows in groupby(assign_block_ids(), key=lambda row: row[0]):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_TEXT_SCHEMA)


def _split_with_overlap(text: bytes, max_words: int) -> Iterator[tuple[bytes, bytes]]:
    """Split a text at word boundaries into `(overlap, chunk)` pairs.

    The overlap holds the preceding words that may start a phrase ending in the chunk.
    """
    start, overlap = 0, b""
    while start < len(text):
        end = _WORD_END_PATTERN.search(text, start + BLOCK_BYTES // 4).start()
        yield overlap, text[start:end]
        if end < len(text):
            last_segment = (overlap + text[start:end]).rpartition(b"\n")[2]
            overlap = b" ".join(last_segment.rsplit(None, max_words)[-max_words:])
        start = end


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(block id, rows)` for each run of consecutive rows with the same block id."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            boundaries = np.append(
                np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)
            )
            yield from (
                (int(block_ids[start]), batch[start:end])
                for start, end in zip(boundaries, boundaries[1:])
            )

    for block_id, runs in groupby(iter_runs(), key=lambda run: run[0]):
        yield block_id, pa.concat_batches([rows for _, rows in runs])


class _EncodedBlock:
    """A block of texts as dictionary-encoded words, with a polynomial prefix hash for n-gram fingerprinting."""

    def __init__(self, rows: pa.RecordBatch, max_words: int, fingerprint_bits: int):
        text, text_offsets = concat_lines(rows["text"])
        data = np.frombuffer(text, np.uint8)
        is_delimiter = data == ord("\n")
        word_offsets, words = dictionary_encode_words(
            data, ~is_delimiter & (data != ord(" "))
        )
        self._max_words = max_words
        self._mask = np.uint64(2**64 - 2 ** (64 - fingerprint_bits))
        self._spellings = words.dictionary
        self._codes = words.indices.to_numpy()

        langs = rows["lang"].dictionary_encode()
        words_per_text = np.diff(
            word_offsets.searchsorted(text_offsets), append=len(word_offsets)
        )
        self._lang_names = langs.dictionary
        self._langs = np.repeat(langs.indices.to_numpy(), words_per_text)
        self._is_own = word_offsets >= np.repeat(
            text_offsets + rows["lead_bytes"].to_numpy(), words_per_text
        )
        self._pieces = np.cumsum(
            np.bincount(word_offsets.searchsorted(np.flatnonzero(is_delimiter)))[
                : len(word_offsets)
            ]
        )

        hashes = (
            hash_words(self._spellings)[self._codes]
            + hash_words(self._lang_names)[self._langs]
        )
        powers, self._inverses = (
            np.cumprod(np.full_like(hashes, base))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._prefixes = np.cumulative_sum(hashes * powers, include_initial=True)

    def ngrams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(size, starts, fingerprints)` for n-grams that lie within one segment and end after the overlap."""
        for size in range(1, self._max_words + 1):
            end_segments = self._pieces[size - 1 :]
            starts = np.flatnonzero(
                (self._pieces[: len(end_segments)] == end_segments)
                & self._is_own[size - 1 :]
            )
            hashes = (
                self._prefixes[starts + size] - self._prefixes[starts]
            ) * self._inverses[starts]
            yield size, starts, hashes & self._mask

    def phrases(self, candidates: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the word count per language, then the counts of phrases that match the candidate fingerprints."""
        totals = np.bincount(self._langs[self._is_own], minlength=len(self._lang_names))
        yield self._rows(
            self._lang_names,
            pa.repeat(b"", len(totals)),
            0,
            totals,
            np.zeros(len(totals), np.int32),
        )

        candidates, shards = pa.array(candidates), (
            candidates // np.uint64(2**64 // _NUM_SHARDS)
        ).astype(np.int32)
        for size, starts, fingerprints in self.ngrams():
            slots = (
                pc.index_in(pa.array(fingerprints), candidates).fill_null(-1).to_numpy()
            )
            starts = starts[slots >= 0]
            slots = slots[slots >= 0]
            # Pick one representative occurrence per fingerprint. Mismatches (hash collisions) go to the next pass.
            while len(starts):
                representatives = np.empty(len(candidates), np.int64)
                representatives[slots] = starts
                reference_starts = representatives[slots]
                is_match = self._langs[starts] == self._langs[reference_starts]
                for offset in range(size):
                    is_match &= (
                        self._codes[starts + offset]
                        == self._codes[reference_starts + offset]
                    )
                counts = np.bincount(slots[is_match], minlength=len(candidates))
                phrase_starts = representatives[counts > 0]
                words = [
                    self._spellings.take(self._codes[phrase_starts + offset])
                    for offset in range(size)
                ]
                phrase_texts = pc.binary_join_element_wise(
                    *words, pa.scalar(b" ", pa.large_binary())
                )
                langs = self._lang_names.take(self._langs[phrase_starts])
                yield self._rows(
                    langs, phrase_texts, size, counts[counts > 0], shards[counts > 0]
                )
                starts = starts[~is_match]
                slots = slots[~is_match]

    @staticmethod
    def _rows(
        langs: pa.Array,
        phrases: pa.Array,
        size: int,
        counts: np.ndarray,
        shards: np.ndarray,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [langs, phrases, np.full(len(counts), size, np.int32), counts, shards],
            schema=_SHARDED_PHRASE_SCHEMA,
        )


def _serialize_shards(phrases: pa.Table, merge: int) -> pa.Table:
    """Serialize each shard as compressed Parquet. Phrases are mostly unique, so they are not dictionary-encoded."""
    buffers = []
    for shard in range(_NUM_SHARDS):
        buffers.append(pa.BufferOutputStream())
        shard_rows = phrases.filter(pc.equal(phrases["share"], shard)).drop_columns(
            "share"
        )
        pq.write_table(
            shard_rows,
            buffers[-1],
            compression="zstd",
            use_dictionary=["lang", "words", "count"],
        )
    payloads = [buffer.getvalue().to_pybytes() for buffer in buffers]
    return pa.table(
        {
            "merge": [merge] * _NUM_SHARDS,
            "share": np.arange(_NUM_SHARDS, dtype=np.int32),
            "bundle": payloads,
        }
    )


def _merge_phrase_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts by phrase. Partial sums are flushed if the buffer gets too large, so a phrase may be emitted again."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(_PHRASE_SCHEMA.names[:3], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(_PHRASE_SCHEMA.names)

    buffered = [_PHRASE_SCHEMA.empty_table()]
    num_rows = 0
    for payload in (payload for batch in batches for payload in batch["bundle"]):
        buffered.append(pq.ParquetFile(payload.as_buffer()).read(use_threads=False))
        if (num_rows := num_rows + len(buffered[-1])) >= _MERGED_AT_ONCE:
            partial_sums = sum_counts(buffered)
            if 2 * len(partial_sums) >= _MERGED_AT_ONCE:
                yield from partial_sums.to_batches()
                partial_sums = _PHRASE_SCHEMA.empty_table()
            buffered = [partial_sums]
            num_rows = len(partial_sums)
    yield from sum_counts(buffered).to_batches()


def _filter_frequent_entries(
    chunks: Iterable[np.ndarray], min_count: int
) -> Iterator[np.ndarray]:
    """Yield the `(fingerprint, count, block id)` entries whose fingerprint has a total count of at least `min_count`.

    Entries are emitted as soon as the threshold is reached, so fewer than `min_count` stay buffered per fingerprint.
    """
    frequent = np.empty(0, np.uint64)
    pending = np.empty((3, 0), np.uint64)
    for entries in chunks:
        entries = np.hstack([pending, entries]) if pending.size else entries
        order = np.argsort(entries[0])
        fingerprints = entries[0][order]
        group_starts = np.flatnonzero(
            np.append(True, fingerprints[1:] != fingerprints[:-1])
        )
        frequent = np.union1d(
            frequent,
            fingerprints[
                group_starts[
                    np.add.reduceat(entries[1][order], group_starts) >= min_count
                ]
            ],
        )
        is_frequent = pc.is_in(pa.array(entries[0]), pa.array(frequent)).to_numpy(
            zero_copy_only=False
        )
        yield entries.compress(is_frequent, axis=1)
        pending = entries.compress(~is_frequent, axis=1)


def score_collocations(phrases: DataFrame, subsumed_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from `frequent_phrases` by its lowest-scoring split, using exact arithmetic.

    A phrase that occurs `a` times among a language's `n` words, split into parts that occur `l` and `r` times, has the
    `score` floor(1000 a n / (l r)). Ties go to the leftmost split. A phrase is excluded if a longer phrase containing
    it accounts for at least `subsumed_percent` percent of its occurrences.
    """
    size = col("words")
    words = split("phrase", " ")
    split_pos = col("cut")
    start = col("start")
    candidates = phrases.where(size >= 2).withColumnRenamed("count", "a")
    enclosing_counts = (
        candidates.where(size >= 3)
        .withColumn("length", explode(sequence(lit(2), size - 1)))
        .withColumn("start", explode(sequence(lit(1), size - col("length") + 1)))
        .groupBy(
            "lang",
            array_join(F.slice(words, start, col("length")), " ").alias("phrase"),
        )
        .agg(F.max("a").alias("longer"))
    )
    splits = (
        candidates.join(enclosing_counts, ["lang", "phrase"], "left")
        .where(~(100 * col("longer") >= subsumed_percent * col("a")).eqNullSafe(True))
        .withColumn("cut", explode(sequence(lit(1), size - 1)))
        .withColumn("l_part", array_join(F.slice(words, 1, split_pos), " "))
        .withColumn(
            "r_part", array_join(F.slice(words, split_pos + 1, size - split_pos), " ")
        )
    )
    for side in ("l", "r"):
        counts = phrases.select(
            "lang", col("phrase").alias(f"{side}_part"), col("count").alias(side)
        )
        splits = splits.join(counts, ["lang", f"{side}_part"])

    phrase_count, total_words, left_count, right_count = (
        col(name).cast("decimal(19,0)") for name in ("a", "n", "l", "r")
    )
    return (
        splits.join(
            phrases.where(size == 0).select("lang", col("count").alias("n")), "lang"
        )
        .withColumn(
            "score",
            call_function(
                "div", phrase_count * total_words * 1000, left_count * right_count
            ),
        )
        .groupBy("phrase", "lang", "a", "n")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_collocations(scored: DataFrame, top: int) -> DataFrame:
    """Return the `top` phrases per language, ranked by score descending, count descending, then phrase byte order."""
    sort_order = [desc("score"), desc("a"), asc("phrase")]
    num_salts = 256
    # Take the top rows per salted partition first to avoid sending all of a language's phrases to a single task.
    salted_window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(num_salts)))
    for window in (salted_window, Window.partitionBy("lang")):
        scored = scored.withColumn(
            "rank", row_number().over(window.orderBy(*sort_order))
        ).where(col("rank") <= top)
    return scored.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def phrase_collocations(
    spark: SparkSession, tables_dir: str, min_count: int = 100, top: int = 2000
) -> DataFrame:
    """Return the highest-scoring collocations of two to five words for each language in the documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return top_collocations(
        score_collocations(frequent_phrases(documents, min_count)), top
    )
