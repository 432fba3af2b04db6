"""SentencePiece encoding that tracks each piece's byte offsets in the original text.

Text is normalised by longest-prefix matching against the model's precompiled character map, recording the
source offset of every output byte. The normalised text is split into words, the model's merges are applied
once per distinct word in a batch, and piece boundaries are mapped back to the source through that alignment.
The ids match those that SentencePiece produces for the whole text. No shuffle is required.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from feedops.llm.resources import split_batches_by_size
from feedops.llm.token_ids import encode_parts, read_tokenizer_file, memoize_encoder

# SentencePiece's whitespace marker. Normalised text in this module uses a plain space instead.
_SPACE_MARKER = "▁"
_SPACE_BYTE = ord(" ")


class Normaliser:
    """Applies a model's normalisation rules. The character map is a double-array trie followed by its replacements."""

    def __init__(self, model: "ModelProto"):
        spec = model.normalizer_spec
        charsmap = model.normalizer_spec.precompiled_charsmap
        if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._offsets = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._replacements = charsmap[trie_end:]
        self._protected = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        self._squeezes = spec.remove_extra_whitespaces
        self._adds_space = spec.add_dummy_prefix

    def normalise(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes and their alignment: the source offset of each byte, plus the end offset."""
        data = np.frombuffer(source, np.uint8)
        alignment = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
        )
        deleted_offsets = []
        if len(self._units):
            data, alignment, deleted_offsets = self._apply_map(source, alignment)
        if self._squeezes:
            keep_mask = (data != _SPACE_BYTE) | (
                np.append(_SPACE_BYTE, data)[:-1] != _SPACE_BYTE
            )
            data, alignment = data[keep_mask], alignment[keep_mask]
        if marker_offsets := [
            match.start()
            for match in re.finditer(_SPACE_MARKER.encode(), data.tobytes())
        ]:
            data = np.frombuffer(
                data.tobytes().replace(_SPACE_MARKER.encode(), b" "), np.uint8
            )
            alignment = np.delete(alignment, np.add.outer(marker_offsets, [1, 2]))
        alignment = np.append(alignment, np.int32(len(source)))
        if self._adds_space and source:
            # The dummy prefix aligns to the position after any stripped leading whitespace.
            start = np.int32(
                min([alignment[0], *deleted_offsets]) if self._squeezes else 0
            )
            data, alignment = np.append(np.uint8(_SPACE_BYTE), data), np.append(
                start, alignment
            )
        length = len(data.tobytes().rstrip(b" ")) if self._squeezes else len(data)
        return data[:length], alignment[: length + 1]

    def _apply_map(
        self, source: bytes, alignment: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Apply the character map and return the mapped bytes, their alignment and offsets of deleted characters."""
        # Traverse the trie from all character positions at once. A longer match overwrites a shorter one.
        data = np.frombuffer(source + b"\xff", np.uint8)
        starts, length, matches = np.flatnonzero(data[:-1] & 0xC0 != 0x80), 0, {}
        nodes = np.full(len(starts), self._offsets[0])
        while len(starts):
            nodes = nodes ^ data[starts + length]
            exists = (
                self._units.take(nodes, mode="clip") & 0x800000FF
                == data[starts + length]
            )
            starts = starts[exists]
            nodes = nodes[exists]
            length = length + 1
            has_leaf = self._units[nodes] & 0x100 > 0
            nodes = nodes ^ self._offsets[nodes]
            for start, offset in zip(
                starts[has_leaf].tolist(),
                (self._units[nodes[has_leaf]] & 0x7FFFFFFF).tolist(),
            ):
                matches[start] = (
                    start + length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        for symbol in sorted(self._protected, key=len):
            matches |= {
                match.start(): (match.end(), symbol)
                for match in re.finditer(re.escape(symbol), source)
            }

        parts, alignment_parts, cursor = [], [], 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= cursor:
                parts += [source[cursor:start], replacement]
                alignment_parts += [
                    alignment[cursor:start],
                    np.full(len(replacement), start, np.int32),
                ]
                cursor = end
        mapped = np.frombuffer(b"".join([*parts, source[cursor:]]), np.uint8)
        deleted_offsets = [
            start for start, (_, replacement) in matches.items() if not replacement
        ]
        return (
            mapped,
            np.concatenate([*alignment_parts, alignment[cursor:]]),
            deleted_offsets,
        )


def encode_with_offsets(
    documents: DataFrame,
    model_file: str = "piece_bpe_32k.model",
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row into `doc_id`, `ids` and `borders`, where piece i covers bytes `borders[i]:borders[i + 1]`.

    If a character spans several pieces, the last piece covers all its bytes. Null or empty text gives no ids and
    a single offset. Rows are encoded independently, regardless of `doc_id`; other columns are ignored.
    Long texts are not truncated, duplicate rows are kept, and empty input gives empty output.
    `with_decoded` adds the decoded text, avoiding the second Python worker that `decode` would need.
    """
    model_bytes = read_tokenizer_file(model_file)
    model = ModelProto.FromString(model_bytes)
    normaliser = Normaliser(model)
    piece_bytes = [
        b"?" if p.type == p.BYTE else p.piece.replace(_SPACE_MARKER, " ").encode()
        for p in model.pieces
    ]
    widths = np.array([len(piece) for piece in piece_bytes])
    has_multiword_pieces = any(b" " in piece.lstrip(b" ") for piece in piece_bytes)
    # Disable normalisation so that SentencePiece only applies the merges.
    model.normalizer_spec.precompiled_charsmap = b""
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.remove_extra_whitespaces
    ) = False
    merge_only_model = model.SerializeToString()

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = SentencePieceProcessor(model_proto=merge_only_model)
        decoder = SentencePieceProcessor(model_proto=model_bytes)
        encode_words = memoize_encoder(
            partial(_encode_words, merger=merger, widths=widths)
        )
        for batch in split_batches_by_size(batches, "text", 3 << 20):
            texts, alignments = zip(
                *(normaliser.normalise(text.as_py() or b"") for text in batch["text"])
            )
            pieces = encode_parts(_words(texts, has_multiword_pieces), encode_words)
            row_offsets, ids = pieces.offsets.to_numpy(), pieces.values.field("id")
            ends = np.cumulative_sum(
                pieces.values.field("width").to_numpy(),
                dtype=np.int32,
                include_initial=True,
            )
            source_offsets = [
                alignment[ends[first : last + 1] - ends[first]]
                for alignment, first, last in zip(
                    alignments, row_offsets, row_offsets[1:]
                )
            ]
            boundaries = pa.ListArray.from_arrays(
                row_offsets + np.arange(len(row_offsets)),
                np.concatenate(source_offsets),
            )
            columns = [
                batch["doc_id"],
                pa.ListArray.from_arrays(row_offsets, ids),
                boundaries,
            ]
            encoded = pa.record_batch(columns, ["doc_id", "ids", "borders"])
            yield (
                encoded.append_column("decoded", _decode_ids(encoded["ids"], decoder))
                if with_decoded
                else encoded
            )

    input_df = documents.select(col("doc_id").cast("long"), col("text").cast("binary"))
    schema = "doc_id long, ids array<int>, borders array<int>"
    return input_df.mapInArrow(
        encode_batches, f"{schema}, decoded string" if with_decoded else schema
    )


def _words(texts: tuple[np.ndarray, ...], has_multiword_pieces: bool) -> pa.ListArray:
    """Split each text before every run of spaces, unless the vocabulary has pieces that span word boundaries."""
    data = np.concatenate(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    if not has_multiword_pieces:
        is_boundary[1:-1] = (data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE)
    is_boundary[text_offsets] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(splits, text_offsets), words)


def _encode_words(
    words: pa.Array, merger: SentencePieceProcessor, widths: np.ndarray
) -> pa.ListArray:
    """Encode each word into pieces, returning each piece's id and its width in normalised bytes."""
    texts = words.to_numpy(zero_copy_only=False).tolist()
    encoded = pa.array(
        merger.encode(texts, num_threads=1) if texts else [], pa.list_(pa.int32())
    )
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    piece_widths = widths[ids].astype(np.int32)
    # Without byte fallback, the unknown piece can cover any number of bytes.
    for i in np.unique(
        pc.list_parent_indices(encoded).to_numpy()[ids == merger.unk_id()]
    ):
        pieces = merger.encode(texts[i], out_type=str)
        piece_widths[offsets[i] : offsets[i + 1]] = [
            len(p.replace(_SPACE_MARKER, " ").encode()) for p in pieces
        ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([ids, piece_widths], ["id", "width"])
    )


def decode(ids: Column, model_file: str = "piece_bpe_32k.model") -> Column:
    """Decode an array of ids to text. A null array is treated as empty."""
    model = read_tokenizer_file(model_file)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield _decode_ids(batch, decoder)

    return decode_udf(ids)


def _decode_ids(ids: pa.ListArray, decoder: SentencePieceProcessor) -> pa.Array:
    rows = ids.to_numpy(zero_copy_only=False)
    texts = (
        decoder.decode(row.tolist()) if row is not None and len(row) else ""
        for row in rows
    )
    return pa.array(texts, pa.string(), size=len(rows))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded text."""
    encoded = encode_with_offsets(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
