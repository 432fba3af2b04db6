import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from feedops.llm import jaccard_join, long_lists
from feedops.llm.jaccard_join import (
    divide_skip,
    near_duplicate_groups,
    find_similar_groups,
    find_similar_pairs,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_fixture_texts,
)


def build_shingle_sets(texts: dict, width: int) -> dict[int, set[bytes]]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            b" ".join(words[n : n + width])
            for n in range(max(1, len(words) - width + 1))
        } - {b""}
    return shingle_sets


def brute_force_pairs(texts: dict, width: int = 5) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles
        for doc_id, shingles in build_shingle_sets(texts, width).items()
        if shingles
    }
    min_id_by_text = {
        texts[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    pairs = [
        (doc_id, min_id_by_text[texts[doc_id]], len(shingle_sets[doc_id]), 1.0, True)
        for doc_id in shingle_sets.keys() - min_id_by_text.values()
    ]
    for other_id, doc_id in combinations(sorted(min_id_by_text.values()), 2):
        overlap = len(shingle_sets[doc_id] & shingle_sets[other_id])
        union_size = len(shingle_sets[doc_id] | shingle_sets[other_id])
        if 4 * overlap >= 3 * union_size:
            pairs.append((doc_id, other_id, overlap, overlap / union_size, False))
    return pairs


def brute_force_groups(texts: dict, width: int = 5) -> list[tuple]:
    shingle_sets, groups = build_shingle_sets(texts, width), {
        doc_id: doc_id for doc_id in texts
    }
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = (
            len(left & right)
            if 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right))
            else 0
        )
        if (
            overlap
            and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
            and groups[left_id] != groups[right_id]
        ):
            min_group, max_group = sorted([groups[left_id], groups[right_id]])
            groups = {
                doc_id: min_group if group == max_group else group
                for doc_id, group in groups.items()
            }
    return [(doc_id, len(shingle_sets[doc_id]), groups[doc_id]) for doc_id in texts]


def test_divide_skip_matches_brute_force():
    rng = random.Random(0)
    for _ in range(500):
        posting_lists = [
            sorted(rng.sample(range(30), rng.randint(1, 25)))
            for _ in range(rng.randint(0, 12))
        ]
        weights = [rng.choice([1, 1, 2, 9]) for _ in posting_lists]
        totals = Counter(
            doc_id
            for postings, weight in zip(posting_lists, weights)
            for doc_id in postings * weight
        )
        threshold = rng.randint(1, sum(weights) + 1)
        expected = sorted(item for item in totals.items() if item[1] >= threshold)
        assert list(divide_skip(posting_lists, weights, threshold)) == expected


def test_batch_divide_skip_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(500):
        posting_lists = [
            np.sort(rng.choice(30, rng.integers(1, 26), replace=False))
            for _ in range(rng.integers(13))
        ]
        weights = rng.choice([1, 1, 2, 9], len(posting_lists))
        totals = np.zeros(30)
        for postings, weight in zip(posting_lists, weights):
            totals[postings] += weight
        thresholds = rng.integers(1, weights.sum() + 2) + rng.integers(3, size=30)
        assert (
            long_lists.batch_divide_skip(posting_lists, weights, thresholds).tolist()
            == np.flatnonzero(totals >= thresholds).tolist()
        )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    rng = random.Random(1)
    words = generate_random_text(rng, 99).split()
    other_words = generate_random_text(rng, 104).split()
    long_text = generate_random_text(rng, 150_000)
    # Sets of 35 shingles that share 30 match, with a Jaccard similarity of exactly 3/4. Sets of 100 and 74 do not.
    texts = [" ".join(words[start : start + 39]) for start in (10, 0, 15, 5, 21)]
    texts += [
        " ".join(other_words),
        " ".join(other_words[:78]),
        "A b",
        "a\t\tB\n",
        "a b c",
        "É b",
        "é b",
        long_text,
        long_text[9999:],
    ]
    texts += EDGE_CASE_TEXTS * 2
    result = find_similar_groups(create_documents_df(spark, texts)).collect()
    assert_rows(result, brute_force_groups(dict(enumerate(texts))))
    assert [row.component_id for row in sorted(result)[:14]] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
        12,
    ]


def generate_similar_texts(rng: random.Random, width: int) -> list[str]:
    sources = [generate_random_text(rng, size).split() for size in (60, 60, 25, 12)]
    replacement_words = generate_random_text(rng, 40).split()
    texts = []
    for _ in range(400):
        words = rng.choice(sources) + rng.choice(
            [[], [], sources[3], generate_random_text(rng, rng.randint(1, 14)).split()]
        )
        mutation_rate = rng.choice([0, 0.1, 0.2, 0.3]) / width
        mutated_words = [
            word if rng.random() >= mutation_rate else rng.choice(replacement_words)
            for word in words[rng.randrange(12) :]
        ]
        texts.append(" ".join(mutated_words))
    return texts


@pytest.mark.parametrize(("width", "max_list"), [(5, 64), (5, 3), (1, 8), (1, 1)])
def test_dense_groups_match_brute_force_for_any_long_list_threshold(
    spark, width, max_list
):
    texts = generate_similar_texts(random.Random(max_list), width)
    result = find_similar_groups(
        create_documents_df(spark, texts), words=width, max_list=max_list
    )
    assert_rows(result, brute_force_groups(dict(enumerate(texts)), width))


@pytest.mark.parametrize(("width", "max_list"), [(5, 64), (1, 8)])
def test_returns_all_near_duplicate_pairs_and_one_pair_per_exact_duplicate(
    spark, width, max_list
):
    rng = random.Random(max_list)
    long_text = generate_random_text(rng, 20_000)
    texts = [
        *generate_similar_texts(rng, width),
        "A b",
        "a  B",
        long_text,
        long_text[999:],
        *EDGE_CASE_TEXTS * 2,
    ]
    df = create_documents_df(
        spark, [*texts, texts[0], texts[1]], [*range(len(texts)), 0, None]
    )
    expected = brute_force_pairs(dict(enumerate(texts)), width)
    assert_rows(find_similar_pairs(df, words=width, max_list=max_list), expected)


def test_finds_all_pairs_with_small_segments_and_three_stage_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(long_lists, "SEGMENT_POSTINGS", 1000)
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_PART", 2000)
    monkeypatch.setattr(jaccard_join, "_FAN_OUT", 2)
    texts = generate_similar_texts(random.Random(3), 1)
    pairs_df = find_similar_pairs(
        create_documents_df(spark, texts), words=1, max_list=2
    )
    assert_rows(pairs_df, brute_force_pairs(dict(enumerate(texts)), 1))


def test_intermediate_rows_scale_linearly_when_documents_share_paragraphs(
    spark, monkeypatch
):
    rng = random.Random(4)
    row_counts = Counter()
    original_cut_lineage = long_lists.cut_lineage
    paragraphs = [generate_random_text(rng, 40) for _ in range(30)]

    def cut_lineage_and_count(df, name):
        df = original_cut_lineage(df, name)
        if name in ("visits", "bridges"):
            row_counts[len(texts)] += df.count()
        return df

    monkeypatch.setattr(long_lists, "cut_lineage", cut_lineage_and_count)
    monkeypatch.setattr(jaccard_join, "cut_lineage", cut_lineage_and_count)
    for num_docs in (500, 1000):
        texts = ["\n".join(rng.sample(paragraphs, 8)) for _ in range(num_docs)]
        assert_rows(
            find_similar_groups(create_documents_df(spark, texts)),
            brute_force_groups(dict(enumerate(texts))),
        )
    assert 0 < row_counts[1000] < 2.5 * row_counts[500]


def test_empty_input_returns_no_pairs(spark):
    assert find_similar_pairs(create_documents_df(spark, [])).collect() == []


def test_duplicate_and_null_ids(spark):
    rng = random.Random(2)
    text = generate_random_text(rng, 24)
    second_text = generate_random_text(rng, 14)
    third_text = generate_random_text(rng, 14)
    df = create_documents_df(
        spark, [text, text, text, text, second_text, third_text], [5, 5, -3, None, 9, 9]
    )
    assert_rows(find_similar_groups(df), [(-3, 20, -3), (5, 20, -3), (9, 10, 9)])


def test_fixture_documents_match_brute_force(spark, recorded):
    assert_rows(
        near_duplicate_groups(spark, recorded),
        brute_force_groups(read_fixture_texts(recorded)),
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_input_without_shingles(spark, texts):
    assert_rows(
        find_similar_groups(create_documents_df(spark, texts)),
        [(doc_id, 0, doc_id) for doc_id in range(len(texts))],
    )
