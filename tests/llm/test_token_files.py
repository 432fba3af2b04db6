import numpy as np
import pytest

from feedops.llm.token_files import scan_documents, count_unscanned_bytes
from tests.comparison import assert_rows

EOS_TOKEN_ID = 258


@pytest.mark.parametrize(
    ("id_type", "block_tokens", "sliced"),
    [("<u2", 1 << 22, False), ("<u2", 1, False), ("<u4", 7, True)],
)
def test_documents_are_reassembled_across_block_boundaries(
    spark, tmp_path, request, id_type, block_tokens, sliced
):
    if sliced:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(0)
    tokens_by_file = {
        # The EOS byte pattern also occurs unaligned, across the boundary between tokens 512 and 1.
        "mixed 100%.bin": rng.choice(
            [EOS_TOKEN_ID, 512, 1, 9], 700, p=[0.1, 0.3, 0.3, 0.3]
        ).tolist(),
        "long.bin": [5] * 999 + [EOS_TOKEN_ID],
        "blank.bin": [EOS_TOKEN_ID] * 14,
        "unended.bin": [5] * 6 + [EOS_TOKEN_ID] + [5] * 21,
        "endless.bin": [5] * 30,
        "empty.bin": [],
    }
    expected = []
    for filename, token_ids in tokens_by_file.items():
        (tmp_path / filename).write_bytes(
            np.array(token_ids, id_type).tobytes()
            + b"\x02" * (filename == "unended.bin")
        )
        eos_positions = [
            position
            for position, token in enumerate(token_ids)
            if token == EOS_TOKEN_ID
        ]
        for doc_index, (start, end) in enumerate(
            zip(
                [0, *(end + 1 for end in eos_positions)],
                [*eos_positions, len(token_ids)],
            )
        ):
            if start < len(token_ids):
                expected.append(
                    (filename, doc_index, start, end - start, end < len(token_ids))
                )
    assert_rows(
        scan_documents(spark, str(tmp_path), EOS_TOKEN_ID, id_type, block_tokens),
        expected,
    )


def test_scan_includes_nested_and_hidden_files(spark, tmp_path):
    paths = ["0.bin", "_0.bin", ".0.bin", "web/0.bin", "_books/split=train/0.bin"]
    for num_tokens, path in enumerate([*paths, "0.idx"]):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(
            np.array([5] * num_tokens + [EOS_TOKEN_ID], "<u2").tobytes()
        )
    documents_df = scan_documents(spark, str(tmp_path), EOS_TOKEN_ID)
    assert_rows(
        documents_df,
        [(path, 0, 0, num_tokens, True) for num_tokens, path in enumerate(paths)],
    )
    (tmp_path / "odd.bin").write_bytes(b"abc")
    assert_rows(
        count_unscanned_bytes(spark, str(tmp_path)),
        [("0.idx", "other_suffix", 12), ("odd.bin", "stray_bytes", 1)],
    )
    assert_rows(
        scan_documents(spark, str(tmp_path), EOS_TOKEN_ID, suffix=".idx"),
        [("0.idx", 0, 0, 5, True)],
    )


def test_empty_and_missing_directories(spark, tmp_path):
    assert scan_documents(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []
    with pytest.raises(NotADirectoryError):
        scan_documents(spark, f"{tmp_path}/mistyped", EOS_TOKEN_ID)
