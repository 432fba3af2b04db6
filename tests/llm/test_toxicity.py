"""The abusive sentences in this module are synthetic test data."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from feedops.llm import toxicity as scoring
from feedops.llm.abuse_grammar import TRANSDUCER_CASCADE, PRIOR_WEIGHTS, WORD_CLASSES
from feedops.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    toxic_documents,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_random_text

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE PATHETIC",
    "What a stupid moron!",
    "I will kill you.",
    "You should die",
    "Go hang yourself.",
    "You are not clever, you are a fool.",
    "It is not that you aren't stupid.",
    'She said "hello" and you are a clown.',
    'An open quote " ends with its line\nyou idiot',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "He called her an idiot.",
    "The note read “You idiot. I will kill you.” and was unsigned.",
    "Take out the trash.",
    "We will kill the old process before the new one starts.",
    "They beat the record.",
    "Die Kinder sehen die Sonne.",
]


def run_transducers_sequentially(text: str) -> list[list[str]]:
    """Run each transducer in sequence over all tokens and return the pattern names of each matched clause."""
    class_by_word = {
        word: name for name, words in WORD_CLASSES.items() for word in words.split()
    }
    class_by_word |= {"\n": "line_end", "zorblat": "learnt"}
    symbols = [
        frozenset([class_by_word.get(word, "other")])
        for word in re.findall(r"[\w']+|[\n\".,;!?]", f"{text}\n")
    ]
    token_patterns = [[] for _ in symbols]
    for transducer in TRANSDUCER_CASCADE:
        state = transducer.start
        for index, symbol in enumerate(symbols):
            state, symbols[index], names = transducer.arc(state, symbol)
            token_patterns[index] += names
    boundaries = [
        0,
        *(
            index + 1
            for index, symbol in enumerate(symbols)
            if symbol & {"stop", "line_end"}
        ),
    ]
    return [
        names
        for start, end in zip(boundaries, boundaries[1:])
        if (names := sum(token_patterns[start:end], []))
    ]


def classify_texts(spark, texts: list, model: ToxicityModel = ToxicityModel()) -> list:
    scored_df = create_documents_df(spark, texts).select(
        "doc_id", score_toxicity(col("text"), model)
    )
    return [result for _, result in sorted(scored_df.collect())]


def test_flags_only_toxic_texts(spark):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS
    assert [
        text
        for text, result in zip(texts, classify_texts(spark, texts))
        if result.score >= TOXICITY_THRESHOLD
    ] == TOXIC_TEXTS


def test_composed_transducer_matches_sequential_cascade():
    rng = random.Random(0)
    words = [
        *(class_words.split()[0] for class_words in WORD_CLASSES.values()),
        "\n",
        "zorblat",
        *["plain"] * 4,
        "a b c d e f",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(1500)]
    matches = scoring._GrammarMatcher(
        ToxicityModel(learnt_insults=("zorblat",))
    ).clauses(scoring._TokenBatch(pa.array(texts)))
    patterns = [
        [clause["patterns"] for clause in sorted(clauses, key=lambda c: c["start"])]
        for clauses in matches
    ]
    assert patterns == [run_transducers_sequentially(text) for text in texts]
    assert {
        name
        for text_patterns in patterns
        for clause in text_patterns
        for name in clause
    } == set(PRIOR_WEIGHTS)


def test_scores_edge_case_and_long_texts_with_clause_byte_offsets(spark):
    long_text = (
        generate_random_text(random.Random(1), 500_000) + "… You idiot! You moron"
    )
    *edge_results, long_result, repeated_result = classify_texts(
        spark, [*EDGE_CASE_TEXTS, long_text, "He said idiot. " * 5000]
    )
    assert [tuple(result) for result in edge_results] == [(0.0, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert [
        long_text.encode()[clause.start : clause.end] for clause in long_result.clauses
    ] == [b"You idiot", b"You moron"]
    assert long_result.clauses[0].patterns == ["insult", "aimed_insult"]
    assert len(repeated_result.clauses) == 5000 and repeated_result.score < 0.1


def test_training_learns_new_insults_without_overfitting_to_duplicate_texts(spark):
    rng = random.Random(2)
    insults = ["zorblat", "quäxit"]
    vocabulary = generate_random_text(rng, 300).split()
    neutral_texts = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(700)]
    texts = [
        *neutral_texts[:500],
        *(f"{text} {rng.choice(insults)}." for text in neutral_texts[500:600]),
        *["rarity zorblat"] * 300,
    ]
    rows = [(doc_id, int(doc_id >= 500)) for doc_id in range(900)] + [
        (None, 1),
        (900, 1),
        (3, None),
        (4, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, toxic int")
    model = train_toxicity_model(create_documents_df(spark, [*texts, None]), labels_df)
    assert sorted(model.learnt_insults) == sorted(insults)
    assert model.weights["aimed_threat"] == PRIOR_WEIGHTS["aimed_threat"]

    unseen_texts = [
        f"{neutral_texts[600]} QUÄXIT",
        "I will kill you",
        "you are no zorblat",
        "rarity",
        *neutral_texts[601:],
    ]
    assert [
        result.score >= TOXICITY_THRESHOLD
        for result in classify_texts(spark, unseen_texts, model)
    ] == [True] * 2 + [False] * 101


@pytest.mark.parametrize("rows", [[], [(1, 0)], [(1, 0), (2, 1)]])
def test_training_without_labelled_texts_keeps_priors(spark, rows):
    model = train_toxicity_model(
        create_documents_df(spark, []),
        spark.createDataFrame(rows, "doc_id long, toxic int"),
    )
    assert model == ToxicityModel()
    assert classify_texts(spark, [], model) == []


def test_held_out_accuracy_and_precision_on_recorded_documents(spark, recorded):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{recorded}/labels.parquet").to_pylist()
    }
    scored_rows = toxic_documents(spark, recorded).collect()
    assert len(scored_rows) == pq.read_table(f"{recorded}/documents.parquet").num_rows
    cases = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(predicted == label for predicted, label in cases) > 0.9 * len(cases)
    assert cases.count((1, 1)) > 5 * cases.count((1, 0))
