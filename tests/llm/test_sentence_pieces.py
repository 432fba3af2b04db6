import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from feedops.llm.sentence_pieces import decode, encode_with_offsets, piece_round_trip
from feedops.llm.token_ids import read_tokenizer_file
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_fixture_texts,
)


@pytest.fixture(params=["as published", "nmt_nfkc", "nfkc_cf"])
def model_file(request, tmp_path) -> str:
    """Write a model variant and return its path. The published model has an empty character map, so SentencePiece's precompiled maps are also tested."""
    model = ModelProto.FromString(read_tokenizer_file("piece_bpe_32k.model"))
    if request.param != "as published":
        normalizer_proto = ModelProto.FromString(
            SentencePieceNormalizer(rule_name=request.param).serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            normalizer_proto.normalizer_spec.precompiled_charsmap
        )
        model.normalizer_spec.remove_extra_whitespaces = request.param == "nmt_nfkc"
    if request.param == "nfkc_cf":
        model.pieces.add(piece="ÉCOLE", type=ModelProto.SentencePiece.USER_DEFINED)
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    (tmp_path / "pieces.model").write_bytes(model.SerializeToString())
    return str(tmp_path / "pieces.model")


def test_ids_offsets_and_decoding_match_sentencepiece(spark, model_file):
    rng = random.Random(0)
    reference_tokenizer = SentencePieceProcessor(model_file=model_file)
    alphabet = "".join(EDGE_CASE_TEXTS[1:]) + "㍿ｶﾞ¨각"
    texts = [*EDGE_CASE_TEXTS * 2, generate_random_text(rng, 30_000), "a" * 50_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(1500)]
    encoded_df = encode_with_offsets(create_documents_df(spark, texts), model_file)
    rows = encoded_df.withColumn("decoded", decode(col("ids"), model_file)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        pieces = reference_tokenizer.encode_as_proto(texts[row.doc_id] or "").pieces
        assert list(zip(row.ids, row.borders, row.borders[1:])) == [
            (piece.id, piece.begin, piece.end) for piece in pieces
        ]
        assert row.decoded == (reference_tokenizer.decode(row.ids) if pieces else "")


def test_fixture_documents_match_sentencepiece(spark, recorded):
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file("piece_bpe_32k.model")
    )
    expected = []
    for doc_id, text in read_fixture_texts(recorded).items():
        token_ids = reference_tokenizer.encode(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (
                ",".join(map(str, token_ids)),
                reference_tokenizer.decode(token_ids),
            )
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows(piece_round_trip(spark, recorded), expected)


def test_empty_and_null_input(spark):
    assert encode_with_offsets(create_documents_df(spark, [])).collect() == []
    assert_rows(
        encode_with_offsets(create_documents_df(spark, [None, ""], [None, None])),
        [(None, [], [0])] * 2,
    )
    assert spark.range(1).select(decode(lit(None).cast("array<int>"))).first()[0] == ""
