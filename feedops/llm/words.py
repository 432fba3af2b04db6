"""Vectorized tokenization of text batches that creates Python objects only for distinct words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def concat_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts concatenated, each newline-terminated, and their start offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy() + 1, include_initial=True
    )
    return b"\n".join([*texts.to_numpy(zero_copy_only=False), b""]), offsets[:-1]


def dictionary_encode_words(
    data: np.ndarray, word_mask: np.ndarray, alone: np.ndarray | None = None
) -> tuple[np.ndarray, pa.Array]:
    """Return the start offset of each run of bytes set in `word_mask`, and the runs as a dictionary array.

    Bytes set in the `alone` mask become single-byte words. Two words share a code only if their bytes are identical.
    """
    is_start = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    if alone is not None:
        is_start = is_start | alone
        word_mask = word_mask | alone
    word_bytes = data[word_mask]
    offsets = np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, word_bytes))],
    )
    return np.flatnonzero(is_start), words.dictionary_encode()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    return np.fromiter(
        map(
            xxh3_64_intdigest,
            words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
