import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from feedops.llm import collocations, dealing
from feedops.llm.collocations import (
    top_collocations,
    frequent_phrases,
    phrase_collocations,
    score_collocations,
)
from feedops.llm.collocations_sql import PHRASE_COLLOCATIONS
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

PHRASES_SCHEMA = "lang string, phrase string, words int, count long"


def brute_force_phrase_counts(texts: list, langs: list, min_count: int) -> list[tuple]:
    counts = Counter()
    for text, lang in zip(texts, langs):
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(6):
                starts = range(len(words) - max(size - 1, 0))
                counts.update(
                    (lang or "und", " ".join(words[start : start + size]), size)
                    for start in starts
                )
    return [
        (*key, count)
        for key, count in counts.items()
        if count >= min_count or not key[1]
    ]


@pytest.mark.parametrize(
    ("fingerprint_bits", "block_bytes"), [(64, 1 << 20), (5, 1500)]
)
def test_counts_are_exact_despite_collisions_and_long_texts(
    spark, monkeypatch, fingerprint_bits, block_bytes
):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(collocations, "_PARTS_PER_MERGE", 16)
    monkeypatch.setattr(collocations, "_MERGED_AT_ONCE", 200)
    monkeypatch.setattr(dealing, "FAN_OUT_BITS", 2)
    monkeypatch.setattr(dealing, "_ENTRIES_AT_ONCE", 20)
    rng = random.Random(0)
    words = ["a", "A", "b", "É", "é", "c-d", "x\x00", "\x85"]
    separators = [" "] * 9 + ["  ", "\t", ". ", ",", "\r\n", "\x0b"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(100)
    ]
    texts += [
        *texts[:9],
        *EDGE_CASE_TEXTS * 3,
        "ha " * 3000,
        " ".join(rng.choices(words, k=4000)),
        "w" * 4000 + " a b",
    ]
    langs = [rng.choice(["en", "de", None, "und"]) for _ in texts]
    phrases_df = frequent_phrases(
        create_documents_df(spark, texts, [None] * len(texts), lang=langs),
        3,
        5,
        fingerprint_bits,
    )
    assert_rows(phrases_df, brute_force_phrase_counts(texts, langs, 3))


def test_rare_ngrams_are_shuffled_in_under_three_bytes_each(spark, monkeypatch):
    shuffle_sizes = []

    def record_shuffle_size(packed_df, bits, width):
        shuffle_sizes.append(
            packed_df.agg(F.sum("entries"), F.sum(length("data"))).first()
        )
        return dealing.deal(packed_df, bits, width)

    monkeypatch.setattr(collocations, "deal", record_shuffle_size)
    texts = [
        " ".join(f"w{row}x{position}" for position in range(200)) + ". Over and out"
        for row in range(200)
    ]
    texts += [*texts[:3], None, ""]
    langs = ["en", None] * (len(texts) // 2) + ["en"]
    phrases_df = frequent_phrases(
        create_documents_df(spark, texts, [7] * len(texts), lang=langs).coalesce(1)
    )
    assert_rows(phrases_df, brute_force_phrase_counts(texts, langs, 100))
    (shuffled_entries, shuffled_bytes), (candidate_entries, _) = shuffle_sizes
    assert shuffled_bytes < 3 * shuffled_entries
    assert candidate_entries < shuffled_entries / 32


def test_fingerprint_bits_increase_with_larger_corpus_or_lower_threshold():
    base_bits = collocations._required_fingerprint_bits(1 << 30, 5, 128)
    assert collocations._required_fingerprint_bits(1 << 40, 5, 128) == base_bits + 10
    assert collocations._required_fingerprint_bits(1 << 30, 5, 2) == base_bits + 6


def test_serialized_shards_are_compressed_and_merge_losslessly():
    # Synthetic data: invalid UTF-8 bytes mixed with ordinary phrases.
    phrases = [
        b"",
        b"\xff\x00",
        *(b"exit number %d" % number for number in range(50_000)),
    ]
    rows = [
        ("en", phrase, len(phrase.split()), 2**40 + index % 3, index % 15)
        for index, phrase in enumerate(phrases)
    ]
    serialized = collocations._serialize_shards(
        pa.table(list(zip(*rows)), schema=collocations._SHARDED_PHRASE_SCHEMA), 0
    )
    assert serialized["bundle"].nbytes < sum(map(len, phrases)) / 2
    merged = pa.Table.from_batches(
        collocations._merge_phrase_counts(iter(2 * serialized.to_batches()))
    )
    assert_rows(
        (row.values() for row in merged.to_pylist()),
        [(*row[:3], 2 * row[3]) for row in rows],
    )


def test_entries_are_emitted_as_soon_as_fingerprint_reaches_min_count():
    chunks = [
        np.array([[7, 9], [2, 1], [block, block]], np.uint64) for block in range(4)
    ]
    emitted = [
        entries[::2].T.tolist()
        for entries in collocations._filter_frequent_entries(chunks, 5)
    ]
    assert emitted == [[], [], [[7, 0], [7, 1], [7, 2]], [[7, 3]]]


def test_scores_are_exact_beyond_64_bits_and_ties_break_deterministically(spark):
    big, n = 10**12, 9 * 10**15 + 1
    counts = {
        "": n,
        "a": 3 * big,
        "b": 7 * big,
        "c": 6 * big,
        "a b": big,
        "b c": 2 * big,
        "a b c": big,
    }
    counts |= {"é": big, "z": big, "é z": big, "z é": big}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    assert_rows(
        top_collocations(
            score_collocations(spark.createDataFrame(rows, PHRASES_SCHEMA)), 3
        ),
        [
            ("en", 1, "z é", big, big, big, n, 1000 * n // big),
            ("en", 2, "é z", big, big, big, n, 1000 * n // big),
            # Both split points have the same score, and "a b" occurs only inside this phrase.
            ("en", 3, "a b c", big, 3 * big, 2 * big, n, 1000 * n // (6 * big)),
        ],
    )


def test_matches_reference_sql_on_recorded_documents(spark, recorded):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{recorded}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(PHRASE_COLLOCATIONS).fetchall()
    assert expected
    assert_rows(phrase_collocations(spark, recorded), expected)


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_corpus_without_words_has_no_collocations(spark, texts):
    phrases_df = frequent_phrases(
        create_documents_df(spark, texts, lang=["en"] * len(texts))
    )
    assert top_collocations(score_collocations(phrases_df), 10).collect() == []
