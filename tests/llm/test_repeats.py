import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from feedops.llm.repeats import (
    SuffixSorter,
    remove_repeats,
    repeated_passages,
    deduplicate_passages,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_fixture_texts,
)


def brute_force_remove_repeats(
    texts: list, window: int
) -> list[tuple[int, list, bytes]]:
    """Return the byte length, removed spans and remaining bytes of each text, by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(data[start : start + window]) for start in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    results = []
    for data, hashes in zip(encoded_texts, hashes_per_text):
        is_removed = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                is_removed[start : start + window] = True
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (len(data), spans, np.frombuffer(data, np.uint8)[~is_removed].tobytes())
        )
    return results


def assert_matches_brute_force(
    spark, texts: list, window: int, doc_ids: list | None = None, **options
) -> None:
    rows = remove_repeats(
        create_documents_df(spark, texts, doc_ids), window, **options
    ).collect()
    actual = [
        (row.document.text, row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert_rows(
        actual,
        [
            (text, *result)
            for text, result in zip(texts, brute_force_remove_repeats(texts, window))
        ],
    )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    rng = random.Random(0)
    at_threshold, below_threshold, split_passage, intra_doc_repeat = (
        generate_random_text(rng, 200, "abcdefgh")[:size]
        for size in (400, 399, 600, 450)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_passage,
        split_passage[:300],
        split_passage[300:],
    ]
    texts += [
        f"{intra_doc_repeat}|{generate_random_text(rng, 99)}|{intra_doc_repeat}",
        "z" * 400,
        "y" * 401,
        "<" + "ab" * 700 + ">",
        "é" * 300,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize(("window", "bucket_rows"), [(24, 1000), (40, 6)])
def test_near_duplicates_match_brute_force_regardless_of_bucketing_and_chunking(
    spark, monkeypatch, window, bucket_rows
):
    monkeypatch.setattr("feedops.llm.repeats._PIECE_BYTES", 128)
    monkeypatch.setattr("feedops.llm.repeats._SORT_ROWS", 500)
    rng = random.Random(window)
    sources = [
        "".join(rng.choices("ab", k=300)),
        generate_random_text(rng, 40),
        "abc" * 60,
    ]
    texts = [
        "".join(
            char if rng.random() > 0.03 else rng.choice("abé")
            for char in source[rng.randrange(40) :]
        )
        for source in rng.choices(sources, k=150)
    ]
    doc_ids = [rng.choice([None, 7, i]) for i in range(150)]
    assert_matches_brute_force(
        spark, texts + texts[:9], window, doc_ids + doc_ids[:9], bucket_rows=bucket_rows
    )


def test_very_long_and_periodic_texts(spark):
    long_text = generate_random_text(random.Random(1), 120_000)
    assert_matches_brute_force(
        spark,
        [
            long_text,
            long_text[250_000:270_000],
            "a" * 600_000,
            "start " + "word " * 60_000 + "end",
        ],
        400,
    )


def test_suffix_sort_retries_on_hash_collision():
    rng = random.Random(2)
    # With such a small prime modulus, most sorts of this size hit a hash collision.
    sorter = SuffixSorter(prime=263)
    hash_bases = set()
    for _ in range(30):
        data = bytes(rng.choices(b"abc", k=24))
        starts = np.arange(12)
        order, lcp_lengths = sorter.sort(data, starts, len(data) - starts, np.zeros(12))
        suffixes = [data[start:] for start in order]
        assert suffixes == sorted(suffixes)
        assert lcp_lengths[1:].tolist() == [
            len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
        ]
        hash_bases.add(sorter._base)
    assert len(hash_bases) > 1


def test_deduplicated_texts_are_valid_utf8_and_other_rows_are_unchanged(spark):
    passage = generate_random_text(random.Random(3), 30)
    # The two accented letters share their first UTF-8 byte.
    texts = [f"one{passage}é!", f"two{passage}è?", passage, "clean", "", None]
    df = create_documents_df(spark, texts)
    result = deduplicate_passages(df.withColumn("n_chars", df.doc_id * 0 - 1), 50)
    assert result.columns == [*df.columns, "n_chars"]
    assert_rows(
        result.select("text", "n_chars"),
        [("one!", 4), ("two?", 4), ("clean", -1), ("", -1), (None, -1)],
    )


def test_fixture_documents_match_brute_force(spark, recorded):
    texts = read_fixture_texts(recorded)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            kept_bytes.decode(errors="replace"),
        )
        for doc_id, (size, spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(list(texts.values()), 400)
        )
    ]
    assert_rows(repeated_passages(spark, recorded), expected)


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
