import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length

from corpus_pipeline import (
    STAGES,
    cut_repeated_passages,
    keep_known_languages,
    pack_sequences,
    run,
)
from feedops.llm.language_id import train_language_model
from feedops.sources.folders import ensure_checkpoint_dir
from tests.comparison import assert_rows
from tests.llm.corpus import create_documents_df, generate_random_text
from tests.llm.test_packing import encode_with_reference_tokenizer


def test_each_stage_produces_expected_rows_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    clean = {
        doc_id: generate_random_text(rng, 60_000 if doc_id == 9 else 120)
        for doc_id in [*range(30), None]
    }
    passage = generate_random_text(rng, 51)
    first = generate_random_text(rng, 80) + "1"
    second = generate_random_text(rng, 80) + "2"
    unknown_language = {
        40: None,
        41: "",
        42: "12 345",
        43: "Это совсем другой язык, которого никто здесь не знает.",
    }
    duplicates = {50: clean[0], 51: clean[1] + " tail"}
    overlapping = {60: first + passage, 61: second + passage}
    rows = [
        *clean.items(),
        (2, clean[2]),
        *duplicates.items(),
        *overlapping.items(),
        *unknown_language.items(),
    ]
    labels = [None if doc_id in (3, 43) else "aa" for doc_id, _ in rows]
    docs_df = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows], lang=labels
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))

    final_rows = [*clean.items(), (60, first), (61, second)]
    for (name, stage), expected in zip(
        STAGES, [rows[:-4], [*clean.items(), *overlapping.items()], final_rows]
    ):
        stage(spark, docs_df, "unused").write.parquet(str(tmp_path / name))
        input_dtypes = docs_df.dtypes
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_dtypes
        assert_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(doc_id, text, len(text)) for doc_id, text in expected],
        )

    token_ids_by_doc = {doc_id: [] for doc_id, _ in final_rows}
    for segment in STAGES[-1][1](spark, docs_df, "unused").orderBy("start").collect():
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert list(token_ids_by_doc.values()) == [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer([text for _, text in final_rows])
    ]


def test_language_filter_requires_model_for_unlabelled_corpus_and_accepts_allowlist(
    spark,
):
    rng = random.Random(0)
    texts = [
        generate_random_text(rng, 200, letters) for letters in ("aeiklmn", "aeouprst")
    ]
    unlabelled_df = create_documents_df(spark, texts, lang=[None, None])
    with pytest.raises(ValueError, match="trained model"):
        keep_known_languages(spark, unlabelled_df, "unused")
    model = train_language_model(create_documents_df(spark, texts, lang=["aa", "bb"]))
    assert_rows(
        keep_known_languages(spark, unlabelled_df, "unused", ["bb"], model).select(
            "text"
        ),
        [(texts[1],)],
    )
    with pytest.raises(ValueError, match="cc"):
        keep_known_languages(spark, unlabelled_df, "unused", ["cc"], model)


def test_downstream_stages_handle_null_empty_and_duplicate_rows(spark):
    long_text = generate_random_text(random.Random(0), 80)
    docs_df = create_documents_df(
        spark, [None, "", "short", "short", long_text, long_text], [0, None, 2, 2, 3, 3]
    )
    cleaned_df = cut_repeated_passages(spark, docs_df, "unused").select(
        "doc_id", "text"
    )
    assert_rows(cleaned_df, [(0, None), (None, ""), (2, "short"), (2, "short")])
    packed_df = pack_sequences(spark, docs_df.limit(4), "unused").select(
        "doc_id", "length"
    )
    assert_rows(packed_df, [(0, 1), (None, 1), (2, 2), (2, 2)])


@pytest.mark.parametrize(("texts", "pieces"), [([], 0), (["one small text"], 1)])
def test_runs_end_to_end_on_empty_or_single_document_corpus(
    spark, tmp_path, texts, pieces
):
    create_documents_df(spark, texts, lang=["aa"] * len(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert run(spark, str(tmp_path)).count() == pieces
    assert {
        folder.name.rpartition("-")[0]
        for folder in set(checkpoint_dir.iterdir()) - existing_paths
    } - {"rdd"} == {"packing"}
