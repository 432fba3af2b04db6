import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from feedops.llm.language_id import (
    LanguageModel,
    VocabularyTrie,
    calibrate,
    identify_language,
    predicted_languages,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_random_text

# Two synthetic languages.
ALPHABETS_BY_LANG = {"aa": "aeiklmn", "bb": "aeouprst"}


def enumerate_segmentations(
    word: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    prefixes = [
        word[:size] for size in range(1, len(word) + 1) if word[:size] in piece_ids
    ]
    return [
        [piece_ids[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], piece_ids)
    ] or [[]]


def test_forward_and_backward_sum_over_all_segmentations():
    vocabulary = VocabularyTrie("piece_bpe_32k.model")
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    probs = np.random.default_rng(0).random(len(piece_ids))
    words = ["internet", "a", "déjà", "日本😀"]
    counts = np.zeros(len(piece_ids))
    likelihoods = []
    for frequency, word in enumerate(words, 1):
        paths = enumerate_segmentations(b" " + word.encode(), piece_ids)
        likelihoods.append(sum(math.prod(probs[path]) for path in paths))
        for path in paths:
            np.add.at(
                counts, path, frequency * math.prod(probs[path]) / likelihoods[-1]
            )
    lattice = vocabulary.lattice(pa.array(words))
    assert np.exp(lattice.forward(np.log(probs))[lattice.last]) == pytest.approx(
        likelihoods
    )
    assert np.allclose(lattice.expected_counts(np.log(probs), np.arange(1, 5)), counts)


def reference_forward(
    word: bytes, piece_ids: dict[bytes, int], log_probs: np.ndarray
) -> np.ndarray:
    log_alphas = [np.zeros(log_probs.shape[1])]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(end - 64, 0), end)
            if word[start:end] in piece_ids
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [
                    log_alphas[start] + log_probs[piece_ids[word[start:end]]]
                    for start in starts
                ]
            )
        )
    return log_alphas[-1]


def test_long_word_scores_match_unchunked_forward_pass():
    vocabulary = VocabularyTrie("piece_bpe_32k.model")
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    log_probs = -9 * np.random.default_rng(0).random((len(piece_ids), 3))
    log_priors = np.log([0.6, 0.3, 0.1])
    model = LanguageModel(vocabulary, ["aa", "bb"], log_probs, log_priors)
    texts = [
        "日本語の文章です" * 25,
        "The " + "internationalisation" * 30 + " ends",
        "a" * 700,
        "Two words",
        "",
    ]
    expected = [
        sum(
            (
                reference_forward(b" " + word.encode(), piece_ids, log_probs)
                for word in text.lower().split()
            ),
            log_priors,
        )
        for text in texts
    ]
    assert model.score_texts(pa.array(texts), model.score_words) == pytest.approx(
        np.array(expected), rel=1e-12
    )


def test_ties_are_broken_alphabetically(spark):
    model = train_language_model(
        create_documents_df(spark, ["same text"] * 2, lang=["bb", "aa"]), passes=1
    )
    prediction = (
        create_documents_df(spark, ["same text"])
        .select(identify_language(col("text"), model))
        .first()[0]
    )
    assert prediction == ("aa", pytest.approx(0.5, abs=0.01))


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    rng = random.Random(0)
    labels = ["aa", "bb"] * 20
    training_texts = [
        generate_random_text(rng, 60, ALPHABETS_BY_LANG[label]) for label in labels
    ]
    training_df = create_documents_df(
        spark,
        [*training_texts, None, "unlabelled"],
        [None, 1, *range(1, 41)],
        lang=[*labels, "aa", None],
    )
    model = train_language_model(training_df, documents_per_language=15)

    mostly_bb = (
        generate_random_text(rng, 5000, ALPHABETS_BY_LANG["aa"])
        + " "
        + generate_random_text(rng, 100_000, ALPHABETS_BY_LANG["bb"])
    )
    uppercase_text = generate_random_text(rng, 9, ALPHABETS_BY_LANG["aa"]).upper()
    unspaced_text = generate_random_text(rng, 9000, ALPHABETS_BY_LANG["aa"]).replace(
        " ", ""
    )
    texts = [uppercase_text, mostly_bb, unspaced_text, *EDGE_CASE_TEXTS]
    predictions = dict(
        create_documents_df(spark, texts * 2)
        .select("text", identify_language(col("text"), model))
        .collect()
    )
    assert [
        (predictions[text].lang, round(predictions[text].score, 2))
        for text in texts[:3]
    ] == [("aa", 1), ("bb", 1), ("aa", 1)]
    assert {text for text in texts if predictions[text] == ("und", 0)} == {
        None,
        "",
        " \t\n ",
        "12 345 !!",
    }
    assert predictions["日本語の文。次の文😀𒀀"].score < 0.01
    assert all(0 <= prediction.score <= 1 for prediction in predictions.values())


def test_calibration_preserves_predictions_and_aligns_scores_with_accuracy(spark):
    rng = random.Random(1)
    true_labels = ["aa", "bb"] * 200
    texts = [
        generate_random_text(rng, 80, ALPHABETS_BY_LANG[language])
        for language in true_labels
    ]
    base_model = train_language_model(
        create_documents_df(spark, texts[:100], lang=true_labels[:100]), passes=1
    )
    # Every fifth label is wrong.
    noisy_labels = [
        true_labels[i + 1] if i % 5 == 0 else true_labels[i] for i in range(100, 400)
    ]
    calibrated_model = calibrate(
        base_model,
        create_documents_df(
            spark,
            [*texts[100:], None, "", "text"],
            lang=[*noisy_labels, "aa", "bb", "unknown"],
        ),
    )

    mixed_text = (
        generate_random_text(rng, 500, ALPHABETS_BY_LANG["aa"])
        + " "
        + generate_random_text(rng, 500, ALPHABETS_BY_LANG["bb"])
    )
    prediction_cols = [
        identify_language(col("text"), model)
        for model in (base_model, calibrated_model)
    ]
    predictions = {
        row[0]: row[1:]
        for row in create_documents_df(spark, [mixed_text, *texts[100:]])
        .select("text", *prediction_cols)
        .collect()
    }
    assert all(
        before.lang == after.lang and before.score > 0.99
        for before, after in predictions.values()
    )
    assert predictions.pop(mixed_text)[1].score < 0.6
    assert np.mean([after.score for _, after in predictions.values()]) == pytest.approx(
        0.8, abs=0.03
    )
    assert calibrate(base_model, create_documents_df(spark, [], lang=[])) is base_model


def test_held_out_accuracy_on_fixture_documents(spark, recorded):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{recorded}/documents.parquet").to_pylist()
    }
    rows = predicted_languages(spark, recorded).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(create_documents_df(spark, [], lang=[]))
    assert create_documents_df(spark, ["words"]).select(
        identify_language(col("text"), model)
    ).first()[0] == ("und", 0)
