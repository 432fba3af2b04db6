"""Turn batches of text into token ids with a `tokenizers` file, asking it about each distinct word only once."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A tokenizer that gives this the same ids word by word as it does whole may be asked word by word.
_PROBE_TEXT = " One Two,  three.\nÉté's FINE...\t(4,56) déjà, Vu. \r\n"

_MAX_BYTES_PER_CALL = 1 << 18
_REMEMBERED_BYTES = 24 << 20


def read_tokenizer_file(file: str) -> bytes:
    """The content of a tokenizer file, to be sent along with the tasks. A relative path lies in `TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file).read_bytes()


def encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """For each list of strings, the ids of its members end to end. `encode` sees each distinct string once."""
    coded = parts.values.dictionary_encode()
    ids = encode(coded.dictionary).take(coded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def memoize_encoder(
    encode: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """The same function of distinct strings, but what it gave for earlier ones is looked up, in bounded memory."""
    known = results = None

    def encode_new(strings: pa.Array) -> pa.Array:
        nonlocal known, results
        if known is None or known.nbytes + results.nbytes > _REMEMBERED_BYTES:
            known, results = strings, encode(strings)
            return results
        places = pc.index_in(strings, known).fill_null(-1).to_numpy().copy()
        new = strings.filter(places < 0)
        places[places < 0] = np.arange(len(new)) + len(known)
        known, results = pa.concat_arrays([known, new]), pa.concat_arrays(
            [results, encode(new)]
        )
        return results.take(places)

    return encode_new


class TextEncoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    Tokenizers that ignore case and white space, and part a word from the comma or full stop after it, are
    asked word by word, which is several times faster. All others get whole texts.
    With `plain_specials`, the name of a special token in a text is ordinary text.
    """

    def __init__(self, vocabulary: bytes, plain_specials: bool = False):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = plain_specials
        self._encode_whole = partial(_tokenize_texts, tokenizer)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        word_ends = [
            number
            for token, number in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        self._encode_stems = memoize_encoder(
            partial(_tokenize_words_batched, tokenizer, np.array(word_ends, np.uint32))
        )
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. A null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        return encode_parts(pc.ascii_split_whitespace(texts), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        folded = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
        )
        words = pc.if_else(
            pc.match_substring_regex(words, r"^\pL+[.,]?$"), folded, words
        )
        return encode_parts(pc.ascii_split_whitespace(words), self._encode_stems)


def _tokenize_words_batched(
    tokenizer: Tokenizer, word_ends: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Words of letters are sent many to a line, which halves the cost, if the ids show where each word ends."""
    is_plain = pc.match_substring_regex(words, r"^\pL+$").to_numpy(
        zero_copy_only=False
    ) & (len(word_ends) > 0)
    plain = words.filter(is_plain)
    lines = pc.binary_join(
        pa.ListArray.from_arrays([*range(0, len(plain), 200), len(plain)], plain), " "
    )
    ids = _tokenize_texts(tokenizer, lines).values
    ends = np.flatnonzero(np.isin(ids.to_numpy(), word_ends, kind="table")) + 1
    if len(ends) != len(plain):
        return _tokenize_texts(tokenizer, words)
    answers = [
        pa.ListArray.from_arrays(np.append(0, ends), ids),
        _tokenize_texts(tokenizer, words.filter(~is_plain)),
    ]
    return pa.concat_arrays(answers).take(
        np.argsort(np.argsort(~is_plain, kind="stable"))
    )


def _tokenize_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    step = max(1, min(4096, _MAX_BYTES_PER_CALL * len(texts) // (texts.nbytes + 1)))
    chunks = []
    for begin in range(0, len(texts), step):
        some = texts[begin : begin + step].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )
    return pa.chunked_array(chunks, pa.list_(pa.uint32())).combine_chunks()
