import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedops.llm.packing import (
    assemble_sequences,
    non_negative_least_squares,
    pack_pieces,
    packed_pieces,
    plan_packing,
    solve_combination_counts,
    tokenize_into_pieces,
)
from feedops.llm.token_ids import TextEncoder, read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_fixture_texts,
)


def encode_with_reference_tokenizer(
    texts: list, tokenizer_file: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def validate_and_get_sequence_lengths(pieces: list, window: int) -> list[int]:
    """Assert that every sequence is contiguous and fits the window, then return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr("feedops.llm.token_ids._REMEMBERED_BYTES", 50_000)
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS[1:]), k=40)) for _ in range(2000)
    ]
    encoder = TextEncoder(read_tokenizer_file(file))
    text_array = pa.array(texts)
    batches = [
        encoder.encode(text_array[start : start + 10]).to_pylist()
        for start in range(0, len(texts), 10)
    ]
    assert sum(batches, []) == encode_with_reference_tokenizer(texts, file)


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.standard_normal(20) + 1
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() == 0 < solution.max()
    assert gradient.max() < 1e-6 and np.abs(gradient[solution > 0]).max() < 1e-6


def test_nnls_finds_perfect_packing_that_greedy_algorithm_misses():
    # Greedy longest-first packing would put 4 + 4 together and waste a fifth of those sequences.
    assert solve_combination_counts([0, 0, 2000, 1000, 0, 0, 0, 0, 0, 0], depth=3) == [
        ((4, 3, 3), 1000)
    ]
    plan = plan_packing({3: 2 * 10**12, 4: 10**12}, window=10)
    assert (
        max(entry.first_sequence + entry.pieces // entry.per_sequence for entry in plan)
        == 10**12
    )


def brute_force_min_sequences(lengths: list[int], window: int) -> int:
    """Return the minimum number of sequences needed, by trying every placement of every piece."""
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*packing[:i], used_tokens + length, *packing[i + 1 :])))
            for packing in packings
            for i, used_tokens in enumerate((*packing, 0))
            if used_tokens + length <= window
        }
    return min(map(len, packings))


def test_small_inputs_pack_within_one_sequence_of_optimal():
    rng, excess_counts = random.Random(2), Counter()
    for _ in range(200):
        lengths = [rng.randint(1, 9) for _ in range(rng.randint(1, 10))]
        plan = plan_packing(Counter(lengths), window=10)
        assert sum(entry.pieces for entry in plan) == len(lengths)
        num_sequences = max(
            entry.first_sequence + entry.pieces // entry.per_sequence for entry in plan
        )
        excess_counts[num_sequences - brute_force_min_sequences(lengths, 10)] += 1
    assert set(excess_counts) <= {0, 1} and excess_counts[0] >= 180


def test_assembled_sequences_preserve_all_token_ids(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, rng.randrange(40)) for _ in range(200)),
        generate_random_text(rng, 20_000),
        *["same text"] * 100,
    ]
    doc_ids = [*range(len(texts) - 100), *[None, -1] * 50]
    packed_df = pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, texts, doc_ids), window=100),
        window=100,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 7).collect()
    }
    assert sum(validate_and_get_sequence_lengths(pieces, 100)) > 0.99 * 100 * len(
        sequences
    )

    actual = Counter()
    for piece in pieces:
        piece_tokens = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, *item)
            for item in enumerate(piece_tokens.tolist(), piece.start)
        )
    assert actual == Counter(
        (doc_id, *item)
        for doc_id, token_ids in zip(doc_ids, encode_with_reference_tokenizer(texts))
        for item in enumerate([*token_ids, 2])
    )
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [7] * padding
        )


def test_fixture_documents_are_packed_efficiently(spark, recorded):
    texts = read_fixture_texts(recorded)
    pieces = packed_pieces(spark, recorded).collect()
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 2], "<u4")
        for doc_id, token_ids in zip(
            texts, encode_with_reference_tokenizer(list(texts.values()))
        )
    }
    token_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(validate_and_get_sequence_lengths(pieces, 4096)) > 0.99 * 4096


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            window=8,
        )


def test_empty_input(spark):
    assert (
        pack_pieces(tokenize_into_pieces(create_documents_df(spark, []))).collect()
        == []
    )
