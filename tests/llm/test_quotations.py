"""Tests for reconstructing conversations from quoted text. All messages are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from feedops.llm.quotations import build_conversations
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_text

MESSAGES_SCHEMA = "message_id long, sent long, author string, text string"


def create_conversations_df(spark, rows: list[tuple]):
    conflicting_cols = {name: lit(0) for name in ("body", "depth", "level", "turn")}
    return build_conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA)
        .coalesce(2)
        .withColumns(conflicting_cols)
    )


def test_links_replies_to_parents_and_strips_quotes(spark):
    texts = [
        "The ferry leaves at nine. Shall we take the early one?\n\nBring a coat.",
        "On Monday, Ada wrote:\r\n> the FERRY leaves\r\n> at nine.\r\n\r\nNine is too late for me.",
        "> > The ferry leaves at nine. Shall we take the early one?\n> Nine is too late for me.\nThen seven.",
        "> Shall we take the early one?\nYes.\n> Bring a coat.\nI will, if 2 > 1.",
        ">> Then seven.\n> A lost message said this. Yes.\nSeven suits me.",
        "> Nobody here ever wrote these words.\nWho said that?",
        "Echo here.\n> Echo here.",
    ]
    result = create_conversations_df(
        spark, [(10 - i, i, "ada", text) for i, text in enumerate(texts)]
    )
    assert_rows(
        result.drop("author"),
        [
            (10, 0, 0, 10, None, texts[0]),
            (10, 1, 1, 9, 10, "Nine is too late for me."),
            (10, 2, 1, 7, 10, "Yes.\nI will, if 2 > 1."),
            (10, 3, 2, 8, 9, "Then seven."),
            (10, 4, 3, 6, 8, "Seven suits me."),
            (5, 0, 0, 5, None, "Who said that?"),
            (4, 0, 0, 4, None, "Echo here."),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_deep_threads_wide_threads_and_common_sentences(spark):
    rng = random.Random(0)
    parent_ids = [None, *range(39), *[0] * 40]
    bodies = [f"Thanks. {generate_random_text(rng, 12)}." for _ in parent_ids]
    texts = [
        text if parent_id is None else f"{text}\n> {bodies[parent_id]}"
        for text, parent_id in zip(bodies, parent_ids)
    ]
    result = create_conversations_df(
        spark, [(message_id, 0, None, text) for message_id, text in enumerate(texts)]
    )
    depths = [*range(40), *[1] * 40]
    turn_order = sorted(
        range(80), key=lambda message_id: (depths[message_id], message_id)
    )
    assert_rows(
        result,
        [
            (0, turn_order.index(n), depths[n], n, parent_ids[n], None, bodies[n])
            for n in range(80)
        ],
    )


def test_quote_truncated_mid_sentence_matches_its_source(spark):
    words = generate_random_text(random.Random(0), 30).split()
    quotes = [
        " ".join(part) for part in (words[:14], words[9:18], words[20:], words[3:7])
    ]
    texts = [" ".join(words) + ".", *(f"> {quote} [...]\nReply." for quote in quotes)]
    result = create_conversations_df(
        spark, [(i, i, "ada", text) for i, text in enumerate(texts)]
    )
    assert_rows(
        result.select("message_id", "parent_id"),
        [(0, None), (1, 0), (2, 0), (3, 0), (4, None)],
    )


def test_parent_ids_match_brute_force(spark):
    rng = random.Random(1)
    sentences = [generate_random_text(rng, 1) for _ in range(60)]
    messages = sorted(
        (
            rng.randrange(40),
            message_id,
            rng.sample(sentences, 2),
            rng.sample(sentences, 2),
        )
        for message_id in range(150)
    )
    expected = []
    for i, (_, message_id, _, quoted) in enumerate(messages):
        votes = Counter()
        for sentence in quoted:
            source_ids = [
                earlier_id
                for _, earlier_id, unquoted, _ in messages[:i]
                if sentence in unquoted
            ]
            votes.update(dict.fromkeys(source_ids[-1:], len(sentence)))
        matched_chars, source_id = max(
            ((matched_chars, source_id) for source_id, matched_chars in votes.items()),
            default=(0, None),
        )
        expected.append(
            (
                message_id,
                source_id if 2 * matched_chars >= len("".join(quoted)) else None,
            )
        )
    rows = [
        (message_id, sent, None, f"{'. '.join(unquoted)}\n> {'. '.join(quoted)}")
        for sent, message_id, unquoted, quoted in messages
    ]
    assert_rows(
        create_conversations_df(spark, rows).select("message_id", "parent_id"), expected
    )


def test_edge_case_texts_duplicate_ids_and_nulls(spark):
    long_text = "\n".join(
        generate_random_text(random.Random(line_no), 8) + "."
        for line_no in range(20_000)
    )
    rows = [
        (message_id, None, None, text)
        for message_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    reply = (99, 1, "bo", "> " + long_text.replace("\n", "\n> "))
    result = create_conversations_df(
        spark, [*rows, reply, reply, (99, 2, "bo", "later"), (None, 0, "cy", "no id")]
    )
    expected = [
        (message_id, None, (text or "").replace("\r\n", "\n").strip(" \t\n"))
        for message_id, _, _, text in rows
    ]
    assert_rows(
        result.select("message_id", "parent_id", "text"),
        [*expected, (99, len(EDGE_CASE_TEXTS), "")],
    )


def test_preserves_unquoted_text_with_dashes_colons_and_bare_carriage_returns(spark):
    root_text = "Note: she wrote:\rthe gate -- the old one -- is shut."
    reply = "At 10:30, Ada wrote:  \r\r> the gate -- the old one -- is shut.\rThen use the other."
    result = create_conversations_df(
        spark, [(0, 0, "ada", root_text), (1, 1, "bo", reply)]
    )
    assert_rows(
        result.select("message_id", "text"),
        [(0, root_text.replace("\r", "\n")), (1, "Then use the other.")],
    )


def test_empty_input(spark):
    assert create_conversations_df(spark, []).collect() == []


def test_text_below_original_message_separator_is_treated_as_quoted(spark):
    separator = "\r\n\r\n-----Original Message-----\r\nFrom: someone\r\nSent: Monday\r\nSubject: RE: depot\r\n\r\n"
    question = "When does the depot open on public holidays, and who has the key to the side gate?"
    answer = f"At nine.{separator}{question}"
    texts = [
        question,
        answer,
        f"Thank you.{separator}{answer}",
        f"Agreed.{separator}A mail that was lost.\n> {question}",
    ]
    rows = [(i, i, "ada", text) for i, text in enumerate(texts)]
    turns_df = build_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert_rows(
        turns_df.select("message_id", "parent_id", "turn", "text"),
        [
            (0, None, 0, question),
            (1, 0, 1, "At nine."),
            (2, 1, 3, "Thank you."),
            (3, 0, 2, "Agreed."),
        ],
    )
