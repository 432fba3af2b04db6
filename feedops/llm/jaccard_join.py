"""Jaccard similarity self-join on word shingles, using an exact T-occurrence search over an inverted index.

A document with n shingles can only match documents that occur in at least T = threshold * n of its posting lists.

1. Build an inverted index of all shingles. Drop singleton lists and merge identical lists into one weighted list.
2. For each document, collect its posting lists of up to `max_list` members and run DivideSkip, which merges the
   shorter lists with a heap and probes the longer ones by binary search.
3. Lists longer than `max_list`, which belong to *frequent* shingles, are never fully materialized. Each document
   stores a sorted array of its frequent shingles, which is binary searched for candidates still below the threshold.
4. For documents that could match on frequent shingles alone, run DivideSkip on segments of those long lists.

To find connected components without enumerating all their pairs, each document is first verified against only
its most likely matches. After that, only candidates that are still in different components are verified. No edge
that would merge two components is missed. Shingles are compared by 64-bit hashes.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from feedops.llm.long_lists import (
    split_merge_and_probe_lists,
    collect_distinct_by_key,
    find_cross_group_edges,
    factorize_lists,
    meets_jaccard_threshold,
)
from feedops.llm.resources import split_batches_by_size, cut_lineage
from feedops.operators.components import connected_components

_POSTINGS_PER_PART = 800_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum number of blocks per batch of postings. Higher partition counts require multiple shuffle passes.
_FAN_OUT = 512


def find_similar_groups(
    documents: DataFrame, words: int = 5, percent: int = 75, max_list: int = 64
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest `doc_id` in its connected component.

    Each document is represented by its distinct shingles of `words` words, after splitting on ASCII whitespace and
    lowercasing A-Z. A text with fewer words forms a single shingle. Two documents match if the Jaccard similarity
    of their shingle sets is at least `percent` percent. `max_list` does not affect the result.

    Null or blank texts have no shingles and match nothing. Rows are deduplicated by `doc_id`, keeping the text
    with the greatest `xxhash64`. Rows with a null `doc_id` are dropped. Other columns are ignored, texts may
    have any length, and empty input produces empty output.
    """
    sizes, profiles, candidates, prefixes = _find_candidates(
        documents, words, percent, max_list
    )

    unverified = candidates.filter(~col("is_link")).drop("is_link")
    top_candidates = (
        unverified.groupBy("doc_id")
        .agg(F.max(struct("overlap", "other")).alias("best"))
        .select("doc_id", "best.*")
    )
    seed_pairs = top_candidates.unionByName(_find_pivot_pairs(prefixes, percent))
    edges = (
        candidates.filter(col("is_link"))
        .select("doc_id", "other")
        .union(_verify_candidates(seed_pairs, profiles, percent))
    )
    groups = connected_components(cut_lineage(edges, "links").toDF("node", "root"))

    cross_group_candidates = (
        unverified.join(groups.toDF("doc_id", "group"), "doc_id", "left")
        .join(groups.toDF("other", "other_group"), "other", "left")
        .filter(coalesce("group", "doc_id") != coalesce("other_group", "other"))
        .select("doc_id", "other", "overlap")
    )
    cross_group_edges = _verify_candidates(
        cross_group_candidates, profiles, percent
    ).union(find_cross_group_edges(prefixes, profiles, groups, percent))
    cross_group_edges = cut_lineage(cross_group_edges, "bridges")
    if not cross_group_edges.isEmpty():
        groups = connected_components(groups.union(cross_group_edges))
    return sizes.join(groups.toDF("doc_id", "group"), "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("group", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame, words: int = 5, percent: int = 75, max_list: int = 64
) -> DataFrame:
    """Return matching pairs as `doc_id`, `other` (the smaller id), `n_common` shingles, `similarity` and `is_copy`.

    Identical texts are represented by their smallest id. The result has one row pairing each exact duplicate with
    its representative, and one row per matching pair of representatives. A cluster of near duplicates produces
    a quadratic number of pairs, so prefer `find_similar_groups` if only the groups are needed. See that function
    for shingling, match criteria and the handling of null or duplicate rows.
    """
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    digests = texts.groupBy("doc_id").agg(
        max_by(unhex(sha2("text", 256)), xxhash64("text")).alias("digest")
    )
    digests = cut_lineage(digests, "text-digests")
    representatives = (
        digests.groupBy("digest").agg(F.min("doc_id").alias("other")).hint("rebalance")
    )
    duplicates = digests.join(representatives, "digest").filter(
        col("doc_id") != col("other")
    )
    duplicates = cut_lineage(duplicates.select("doc_id", "other"), "copies")

    distinct_texts = cut_lineage(
        texts.join(duplicates, "doc_id", "left_anti"), "distinct-texts"
    )
    sizes, profiles, candidates, prefixes = _find_candidates(
        distinct_texts, words, percent, max_list
    )
    singleton_groups = sizes.select("doc_id", col("doc_id").alias("group"))
    pairs = (
        candidates.drop("is_link")
        .unionByName(
            find_cross_group_edges(
                prefixes, profiles, singleton_groups, percent
            ).withColumn("overlap", lit(0))
        )
        .groupBy(
            greatest("doc_id", "other").alias("doc_id"),
            least("doc_id", "other").alias("other"),
        )
        .agg(F.max("overlap").alias("overlap"))
    )
    matches = _compute_overlap(pairs, profiles).filter(
        meets_jaccard_threshold(col("n_common"), percent)
    )
    similarity = col("n_common") / (col("size") + col("other_size") - col("n_common"))
    matches = matches.select(
        "doc_id",
        "other",
        "n_common",
        similarity.alias("similarity"),
        lit(False).alias("is_copy"),
    )

    nonempty_sizes = sizes.filter(col("size") > 0).select(
        col("doc_id").alias("other"), col("size").alias("n_common")
    )
    return matches.unionByName(
        duplicates.join(nonempty_sizes, "other").withColumns(
            {"similarity": lit(1.0), "is_copy": lit(True)}
        )
    )


def _find_candidates(
    documents: DataFrame, words: int, percent: int, max_list: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Build and search the inverted index. Return the set sizes, profiles, candidate pairs and frequent prefixes."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )
    shingle_counts = texts.mapInArrow(
        partial(_count_shingles, words=words), "doc_id long, version long, size long"
    )
    sizes = shingle_counts.groupBy("doc_id").agg(
        max_by("size", "version").alias("size"),
        F.max("version").alias("version"),
        (F.min("version") < F.max("version")).alias("is_ambiguous"),
    )
    sizes = cut_lineage(sizes, "set-sizes")
    num_postings, has_conflicting_texts = sizes.agg(
        F.sum("size"), bool_or("is_ambiguous")
    ).first()
    if has_conflicting_texts:
        texts = texts.join(sizes, ["doc_id", "version"], "left_semi")

    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    index_partitions = max(
        shuffle_partitions, (num_postings or 0) // _POSTINGS_PER_PART
    )
    index = (
        _partition_postings(texts, words, index_partitions, max_list)
        .groupBy("part")
        .applyInArrow(
            lambda part: _build_inverted_index(part, max_list),
            "members array<long>, weight long, frequent array<long>",
        )
    )
    profiles = _build_profiles(cut_lineage(index, "inverted-index"), sizes, percent)

    queries = profiles.select("doc_id", "size", "n_frequent", "lists").repartition(
        shuffle_partitions, "doc_id"
    )
    other_profiles = profiles.select("doc_id", "size", "n_frequent").toDF(
        "other", "other_size", "other_frequent"
    )
    hits_schema = "doc_id long, size long, n_frequent long, other long, overlap long"
    candidates = (
        queries.mapInArrow(partial(_search_index, percent=percent), hits_schema)
        .join(other_profiles, "other")
        .filter(
            meets_jaccard_threshold(
                col("overlap") + least("n_frequent", "other_frequent"), percent
            )
        )
        .select(
            "doc_id",
            "other",
            "overlap",
            meets_jaccard_threshold(col("overlap"), percent).alias("is_link"),
        )
    )
    candidates = cut_lineage(candidates, "candidates")
    prefixes = cut_lineage(
        _build_frequent_prefixes(profiles, percent), "frequent-prefixes"
    )
    return sizes, profiles, candidates, prefixes


def _partition_postings(
    texts: DataFrame, words: int, parts: int, max_list: int
) -> DataFrame:
    """Shuffle postings into at least `parts` partitions, one per task, capping fan-out so that blocks stay large."""
    num_passes = max(1, math.ceil(math.log(parts, _FAN_OUT)))
    ways = math.ceil(parts ** (1 / num_passes))
    schema = "part int, shingles binary, owners binary"
    # Every pass sorts its input because a retried task must produce the same batches.
    emit_postings = partial(_emit_postings, words=words, ways=ways, max_list=max_list)
    blocks = (
        texts.select("doc_id", "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(emit_postings, schema)
    )
    for current_partitions in (ways**pass_idx for pass_idx in range(1, num_passes)):
        blocks = (
            blocks.repartitionById(current_partitions, "part")
            .sortWithinPartitions(xxhash64("shingles", "owners"))
            .mapInArrow(
                partial(
                    _repartition_postings,
                    reached=current_partitions,
                    ways=ways,
                    max_list=max_list,
                ),
                schema,
            )
        )
    return blocks.repartitionById(ways**num_passes, "part")


def _build_profiles(index: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Collect the posting lists and sorted frequent shingles of each document with enough shared shingles to match."""
    posting_lists = (
        index.filter(col("weight").isNotNull())
        .groupBy("members")
        .agg(F.sum("weight").alias("weight"))
    )
    # Keep only the preceding members so that each pair is searched once, from its greater id.
    preceding_members = struct(
        F.slice("members", 1, col("place")).alias("members"), "weight"
    )
    doc_entries = (
        posting_lists.select(
            "members", "weight", posexplode("members").alias("place", "doc_id")
        )
        .select(
            "doc_id", "weight", when(col("place") > 0, preceding_members).alias("list")
        )
        .unionByName(
            index.filter(col("weight").isNull()).select(
                col("members")[0].alias("doc_id"), "frequent"
            ),
            allowMissingColumns=True,
        )
    )
    # A document's rows are spread across the index partitions, so map-side aggregation would not help.
    grouped_by_doc = doc_entries.repartition("doc_id").groupBy("doc_id")
    profiles = (
        grouped_by_doc.agg(
            coalesce(F.sum("weight"), lit(0)).alias("n_listed"),
            collect_list("list").alias("lists"),
            sort_array(array_distinct(flatten(collect_list("frequent")))).alias(
                "frequent"
            ),
        )
        .withColumn("n_frequent", F.size("frequent").cast("long"))
        .join(sizes.select("doc_id", "size"), "doc_id")
        .filter(100 * (col("n_listed") + col("n_frequent")) >= percent * col("size"))
    )
    return cut_lineage(profiles, "profiles")


def _build_frequent_prefixes(profiles: DataFrame, percent: int) -> DataFrame:
    """Apply a prefix filter, keeping shingles that could be the rarest one in a match on frequent shingles alone.

    `rest` is the length of the suffix starting at that shingle, which bounds the overlap. `tail` is the suffix hash.
    """
    eligible_profiles = profiles.filter(
        100 * col("n_frequent") >= percent * col("size")
    )
    postings = eligible_profiles.select(
        "doc_id", "size", "n_frequent", explode("frequent").alias("shingle")
    )
    # Here and in `_find_pivot_pairs`, Spark can only split a skewed join key if the aggregate is reshuffled.
    doc_frequencies = (
        postings.groupBy("shingle").count().filter(col("count") > 1).hint("rebalance")
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    return (
        postings.join(doc_frequencies, "shingle")
        .withColumns(
            {
                "rest": F.count("*").over(suffix_window),
                "tail": bit_xor("shingle").over(suffix_window),
            }
        )
        .filter(100 * col("rest") >= percent * col("size"))
        .drop("count")
    )


def _find_pivot_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair each document with up to two likely matches.

    One is the smallest document with the same suffix hash. The other shares a prefix shingle and has the lowest
    fraction of infrequent shingles.
    """
    size = col("size").cast("double")
    infrequent_ratio = 1 - col("n_frequent") / col("size")
    by_suffix = struct(
        lit("tail").alias("kind"), col("tail").alias("key"), size.alias("cost")
    )
    by_shingle = struct(
        lit("shingle").alias("kind"),
        col("shingle").alias("key"),
        infrequent_ratio.alias("cost"),
    )
    entries = prefixes.select(
        "doc_id", "size", "rest", inline(array(by_suffix, by_shingle))
    )
    pivot_struct = struct(
        "cost",
        col("doc_id").alias("other"),
        col("size").alias("other_size"),
        col("rest").alias("other_rest"),
    )
    pivots = (
        entries.groupBy("kind", "key")
        .agg(F.min(pivot_struct).alias("pivot"))
        .select("kind", "key", "pivot.*")
    )
    return (
        entries.drop("cost")
        .join(pivots.hint("rebalance"), ["kind", "key"])
        .filter(
            (col("doc_id") != col("other"))
            & meets_jaccard_threshold(least("rest", "other_rest"), percent)
        )
        .groupBy("doc_id", "kind")
        .agg(F.min(struct("cost", "other"))["other"].alias("other"))
        .select("doc_id", "other", lit(0).alias("overlap"))
    )


def _verify_candidates(
    pairs: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold after adding shared frequent shingles to their `overlap`."""
    return (
        _compute_overlap(pairs, profiles)
        .filter(meets_jaccard_threshold(col("n_common"), percent))
        .select("doc_id", "other")
    )


def _compute_overlap(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the pairs with `size`, `other_size` and `n_common`, which is `overlap` plus shared frequent shingles."""

    @arrow_udf("long")
    def count_common(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        set_pairs = zip(
            left_sets.to_numpy(zero_copy_only=False),
            right_sets.to_numpy(zero_copy_only=False),
        )
        counts = [
            (
                np.sum(right.take(right.searchsorted(left), mode="clip") == left)
                if len(right)
                else 0
            )
            for left, right in set_pairs
        ]
        return pa.array(counts, pa.int64())

    frequent_sets = profiles.select("doc_id", "size", "frequent")
    return (
        pairs.join(frequent_sets, "doc_id")
        .join(frequent_sets.toDF("other", "other_size", "other_frequent"), "other")
        .withColumn(
            "n_common", col("overlap") + count_common("frequent", "other_frequent")
        )
        .select("doc_id", "other", "size", "other_size", "n_common")
    )


def _hash_shingles(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in split_batches_by_size([batch], "text", 2 << 20):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"].fill_null("")))
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        word_offsets = np.cumulative_sum(
            is_word.to_numpy(zero_copy_only=False), include_initial=True
        )
        for doc_hashes in np.split(
            word_hashes, word_offsets[tokens.offsets.to_numpy()[1:-1]]
        ):
            width = min(words, len(doc_hashes))
            shingles = doc_hashes[: len(doc_hashes) - width + 1].copy()
            for offset in range(1, width):
                shingles = (
                    shingles ^ (shingles >> np.uint64(29))
                ) * _HASH_MULTIPLIER + doc_hashes[offset : offset + len(shingles)]
            shingles.sort()
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def _count_shingles(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.array(
            [len(shingles) for shingles in _hash_shingles(batch, words)], pa.int64()
        )
        yield batch.drop_columns("text").append_column("size", sizes)


def _emit_postings(
    batches: Iterable[pa.RecordBatch], words: int, ways: int, max_list: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", 8 << 20):
        shingle_sets = list(_hash_shingles(batch, words))
        shingles = np.concatenate(shingle_sets)
        owners = np.repeat(
            batch["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
        )
        yield _pack_postings(shingles, owners, 0, 1, ways, max_list)


def _repartition_postings(
    batches: Iterable[pa.RecordBatch], reached: int, ways: int, max_list: int
) -> Iterator[pa.RecordBatch]:
    for blocks in split_batches_by_size(batches, "shingles", 8 << 20):
        shingles, owners = _unpack_postings(blocks)
        yield _pack_postings(
            shingles.view(np.uint64),
            owners,
            blocks["part"][0].as_py(),
            reached,
            ways,
            max_list,
        )


def _pack_postings(
    shingles: np.ndarray,
    owners: np.ndarray,
    part: int,
    reached: int,
    ways: int,
    max_list: int,
) -> pa.RecordBatch:
    """Split postings from one of `reached` partitions into `ways` subpartitions, with one row per nonempty block.

    Hot shingles are salted to limit skew: `max_list + 1` postings go to the shingle's hash partition, and the rest
    (at least as many) go to a partition chosen by a per-batch salt. Both can still detect that it is frequent.
    """
    buckets = (shingles // np.uint64(reached) % np.uint64(ways)).astype(
        np.min_scalar_type(ways)
    )

    shingle_order = np.argsort(shingles)
    starts = np.flatnonzero(
        np.diff(shingles[shingle_order], prepend=~shingles[shingle_order[:1]])
    )
    counts = np.diff(starts, append=len(shingles))
    salt = xxhash.xxh3_64_intdigest(owners[:1].tobytes(), reached)
    for start, count in zip(
        starts[counts > 2 * max_list + 1], counts[counts > 2 * max_list + 1]
    ):
        overflow_indices = np.sort(shingle_order[start : start + count])[max_list + 1 :]
        buckets[overflow_indices] = (int(buckets[overflow_indices[0]]) + salt) % ways

    bucket_order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[bucket_order], return_index=True)
    block_indices = np.split(bucket_order, starts)[1:]
    compressed_deltas = [
        zstandard.compress(np.diff(owners[indices], prepend=0).tobytes(), 1)
        for indices in block_indices
    ]
    return pa.record_batch(
        {
            "part": part + reached * bucket_ids.astype(np.int32),
            "shingles": pa.array(
                [shingles[indices].tobytes() for indices in block_indices], pa.binary()
            ),
            "owners": pa.array(compressed_deltas, pa.binary()),
        }
    )


def _unpack_postings(
    blocks: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.frombuffer(b"".join(blocks["shingles"].to_pylist()), np.int64)
    block_deltas = (
        np.frombuffer(zstandard.decompress(block), np.int64)
        for block in blocks["owners"].to_pylist()
    )
    return shingles, np.concatenate([np.cumsum(deltas) for deltas in block_deltas])


def _build_inverted_index(blocks: pa.Table, max_list: int) -> pa.Table:
    """Build one index partition: distinct posting lists with their `weight`, and each document's `frequent` shingles."""
    shingles, owners = _unpack_postings(blocks)
    shingles, shingle_idx, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_idx] > 1
    shingle_idx, (doc_ids, doc_idx) = shingle_idx[is_shared], np.unique(
        owners[is_shared], return_inverse=True
    )
    is_frequent = counts[shingle_idx] > max_list

    frequent_doc_idx, frequent_shingles = collect_distinct_by_key(
        doc_idx[is_frequent], shingle_idx[is_frequent], shingles
    )
    _, posting_lists = collect_distinct_by_key(
        shingle_idx[~is_frequent], doc_idx[~is_frequent], doc_ids
    )
    _, distinct_idx, weights = np.unique(
        factorize_lists(posting_lists), return_index=True, return_counts=True
    )

    singleton_lists = pa.ListArray.from_arrays(
        np.arange(len(frequent_doc_idx) + 1), doc_ids[frequent_doc_idx]
    )
    tables = [
        {"members": posting_lists.take(distinct_idx), "weight": weights},
        {"members": singleton_lists, "frequent": frequent_shingles},
    ]
    return pa.concat_tables(map(pa.table, tables), promote_options="default")


def _search_index(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Find each document's candidates in its posting lists, assuming they also share all of its frequent shingles."""
    for batch in batches:
        min_overlaps = (
            -(-percent * batch["size"].to_numpy() // 100)
            - batch["n_frequent"].to_numpy()
        )
        hits = []
        for row_idx, (threshold, lists) in enumerate(
            zip(min_overlaps.tolist(), batch["lists"])
        ):
            members, weights = lists.values.flatten()
            weights = weights.to_numpy().tolist()
            if sum(weights) >= threshold:
                members = [
                    doc_ids.tolist()
                    for doc_ids in members.to_numpy(zero_copy_only=False)
                ]
                hits += [
                    (row_idx, *hit)
                    for hit in divide_skip(members, weights, max(1, threshold))
                ]
        row_indices, other_ids, overlaps = map(
            pa.array, np.array(hits, np.int64).reshape(-1, 3).T
        )
        yield batch.drop_columns("lists").take(row_indices).append_column(
            "other", other_ids
        ).append_column("overlap", overlaps)


def divide_skip(
    lists: list[list[int]], weights: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield `(id, total_weight)` for ids whose list weights sum to at least `threshold`. Lists must be sorted and nonempty."""
    merge_indices, probe_indices = split_merge_and_probe_lists(
        lists, weights, threshold
    )
    heap = sorted((lists[list_idx][0], list_idx) for list_idx in merge_indices)
    merge_threshold = threshold - sum(weights[list_idx] for list_idx in probe_indices)

    while heap:
        # Pop until the weight reaches the merge threshold. Smaller ids cannot qualify, so all lists skip to that id.
        popped, total_weight = [], 0
        while heap and (total_weight < merge_threshold or heap[0][0] == popped[-1][0]):
            popped.append(heapq.heappop(heap))
            total_weight += weights[popped[-1][1]]
        if total_weight < merge_threshold:
            return
        target = popped[-1][0]
        if popped[0][0] == target:
            total_weight += threshold - merge_threshold
            for list_idx in probe_indices:
                position = bisect_left(lists[list_idx], target)
                if (
                    position == len(lists[list_idx])
                    or lists[list_idx][position] != target
                ):
                    total_weight -= weights[list_idx]
                    if total_weight < threshold:
                        break
            else:
                yield target, total_weight
            target += 1
        for _, list_idx in popped:
            position = bisect_left(lists[list_idx], target)
            if position < len(lists[list_idx]):
                heapq.heappush(heap, (lists[list_idx][position], list_idx))


def near_duplicate_groups(
    spark: SparkSession, tables_dir: str, words: int = 5, percent: int = 75
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate group."""
    return find_similar_groups(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), words, percent
    )
