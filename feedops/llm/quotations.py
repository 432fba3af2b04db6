"""Reconstruct conversation threads from email or forum messages whose only link to their parent is quoted text.

Each message is parsed into passages with a quote level, where 0 is the author's own text. Each leading `>` adds a
level, as does each "Original Message" separator above the line. Passages are hashed per sentence, ignoring case,
punctuation and line breaks, so re-wrapped quotes still match. Each quoted sentence is joined to the latest earlier
message that wrote it, and the parent is chosen by a weighted vote over these matches. Quotes left unmatched because
they were truncated mid-sentence fall back to matching on six-word shingles. Only built-in DataFrame functions
are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    instr,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from feedops.llm.resources import cut_lineage
from feedops.operators.hot_keys import find_hot_keys, with_preceding_aggregates

# A line like "On Monday, Ada wrote:" directly above a quote. The lookahead skips lines without a colon.
_ATTRIBUTION_PATTERN = r"(?md)^(?=[^:\n]*+:).*(?:wrote|writes):[ \t]*+\n(?=\n?[ \t]*+>)"
# The separator and headers below which some email clients append the original message without quote markers.
_ORIGINAL_MESSAGE_PATTERN = r"(?mdi)^-{2,}+ ?Original Message ?-{2,}+[ \t]*+\n(?:(?:From|Sent|Date|To|Cc|Subject):.*+\n?)*+"
_QUOTED_LINE_PATTERN = r"(?md)^[ \t]*+>.*+\n?"
_QUOTE_PREFIX_PATTERN = r"^[ \t>]*+"
# Consecutive non-blank lines with the same number of quote markers.
_PASSAGE_PATTERN = r"(?md)^(>*+) .++(?:\n\1 .++)*+"
_WORD_PATTERN = r"[\p{L}\p{N}]++"
_SHINGLE_WORDS = 6


def build_conversations(messages_df: DataFrame, match_threshold: int = 40) -> DataFrame:
    """Thread messages (`message_id`, `sent` of any orderable type, `author`, `text`) into conversation turns.

    Returns `conversation_id` (the root message's id), `turn` (0-based, ordered by reply `depth` and then time),
    `depth`, `message_id`, `parent_id`, `author`, and `text` with quotes and attribution lines removed.

    The parent is the source with the most matched alphanumeric characters at the lowest quote level that has a
    confident match: at least `match_threshold` characters or half of that level's text. A message whose parent is
    missing therefore attaches to its grandparent, and one with no matched quotes starts a new conversation.
    Null text is treated as empty. Null timestamps sort first, and ties are broken by id. Rows are deduplicated by
    `message_id`, keeping the earliest, and null ids are dropped. Other columns are ignored, text length is not
    limited, and empty input produces empty output.
    """
    # Most texts have no carriage return or separator, and a substring check is much cheaper than a regex.
    text = col("text")
    normalised_text = when(
        text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")
    ).otherwise(text)
    bodies = when(
        text.contains("--"), split(text, _ORIGINAL_MESSAGE_PATTERN)
    ).otherwise(array(text))
    unquoted_text = btrim(
        regexp_replace(col("bodies")[0], _QUOTED_LINE_PATTERN, ""), lit(" \t\n")
    )
    sentence_hashes = flatten(transform("bodies", _hash_sentences))
    cleaned_df = (
        messages_df.filter(col("message_id").isNotNull())
        .select(
            "message_id",
            "sent",
            "author",
            coalesce(normalised_text, lit("")).alias("text"),
        )
        .withColumn("text", regexp_replace(text, _ATTRIBUTION_PATTERN, ""))
        .withColumn("bodies", bodies)
    )
    parsed_df = cleaned_df.select(
        "message_id",
        "sent",
        "author",
        unquoted_text.alias("text"),
        sentence_hashes.alias("sentences"),
    )
    parsed_df = cut_lineage(parsed_df, "parsed-messages")

    # Check for duplicates on the ids alone to avoid shuffling the texts when no deduplication is needed.
    if not parsed_df.groupBy("message_id").count().filter(col("count") > 1).isEmpty():
        earliest_df = parsed_df.groupBy("message_id").agg(
            F.min(struct("sent", "author", "text", "sentences")).alias("row")
        )
        parsed_df = cut_lineage(
            earliest_df.select("message_id", "row.*"), "distinct-messages"
        )

    sources_df = _resolve_quote_sources(
        parsed_df.select("message_id", "sent", inline("sentences")), match_threshold
    )
    lowest_level_df = sources_df.groupBy("message_id").agg(
        min_by("source", "level").alias("source")
    )
    unmatched_df = lowest_level_df.filter(col("source").isNull())
    if not unmatched_df.isEmpty():
        passages = flatten(transform("bodies", _extract_passages))
        fallback_df = cleaned_df.join(unmatched_df, "message_id", "left_semi").groupBy(
            "message_id"
        )
        fallback_df = fallback_df.agg(
            F.min(struct("sent", "author", "bodies")).alias("row")
        ).select("message_id", "row.*")
        quoted_df = _hash_shingles(
            fallback_df.select("message_id", "sent", inline(passages)).filter(
                col("level") > 0
            )
        )
        quoted_df = cut_lineage(quoted_df, "quoted-windows")
        authored_df = _hash_shingles(parsed_df.withColumn("level", lit(0))).join(
            quoted_df.select("hash").distinct(), "hash"
        )
        sources_df = sources_df.union(
            _resolve_quote_sources(
                quoted_df.unionByName(cut_lineage(authored_df, "written-windows")),
                match_threshold,
            )
        )

    parents_df = (
        sources_df.dropna()
        .groupBy("message_id")
        .agg(min_by("source", "level").alias("parent_id"))
    )
    threads_df = _resolve_thread_roots(
        parsed_df.select("message_id", "sent").join(parents_df, "message_id", "left")
    )

    order_by = ["depth", "sent", "message_id"]
    hot_keys = find_hot_keys(threads_df, ["conversation_id"])
    return (
        with_preceding_aggregates(
            threads_df, ["conversation_id"], order_by, hot_keys, turn=("sum", lit(1))
        )
        .fillna({"turn": 0})
        .join(parsed_df.select("message_id", "author", "text"), "message_id")
        .select(
            "conversation_id",
            "turn",
            "depth",
            "message_id",
            "parent_id",
            "author",
            "text",
        )
    )


def _resolve_quote_sources(hashes_df: DataFrame, match_threshold: int) -> DataFrame:
    """Return the `source` message for each quote level of each message, or null if there is no confident match."""
    # Use an as-of join to avoid a many-to-many row explosion on sentences that are often written and quoted.
    hashes_df = hashes_df.withColumn("is_own", col("level") == 0)
    source_id = when(col("is_own"), col("message_id"))
    order_by = ["sent", "message_id", "is_own"]
    hot_keys = find_hot_keys(hashes_df, ["hash"])
    quotes_df = with_preceding_aggregates(
        hashes_df, ["hash"], order_by, hot_keys, source=("last", source_id)
    ).filter(~col("is_own"))

    candidate = when(col("source").isNotNull(), struct("letters", "source"))
    is_confident = col("best.letters") >= least(lit(match_threshold), col("quoted") / 2)
    sources_df = (
        quotes_df.groupBy("message_id", "level", "source")
        .agg(F.sum("letters").alias("letters"))
        .groupBy("message_id", "level")
        .agg(F.max(candidate).alias("best"), F.sum("letters").alias("quoted"))
        .select(
            "message_id",
            "level",
            when(is_confident, col("best.source")).alias("source"),
        )
    )
    return cut_lineage(sources_df, "quote-sources")


def _extract_passages(body: Column, rules_above: Column) -> Column:
    """Return each passage's quote `level` and `text`. `rules_above` counts the separators preceding `body`."""

    def normalise_quote_prefix(line: Column) -> Column:
        markers = translate(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), " \t", "")
        return concat(
            markers, lit(" "), regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")
        )

    def with_quote_level(passage: Column) -> Column:
        return struct(
            (instr(passage, " ") - 1 + rules_above).alias("level"),
            passage.alias("text"),
        )

    normalised_body = array_join(
        transform(split(body, "\n"), normalise_quote_prefix), "\n"
    )
    return transform(
        regexp_extract_all(normalised_body, lit(_PASSAGE_PATTERN), 0), with_quote_level
    )


def _hash_sentences(body: Column, rules_above: Column) -> Column:
    """Return the quote `level`, `hash` and length (`letters`) of each sentence's alphanumeric content, if it has any."""

    def hash_passage(passage: Column) -> Column:
        sentences = split(lower(passage["text"]), r"[.!?]\s")
        level = passage["level"].alias("level")
        normalised = transform(
            sentences, lambda sentence: regexp_replace(sentence, r"[^\p{L}\p{N}]++", "")
        )
        return transform(
            array_remove(normalised, ""),
            lambda sentence: struct(
                level,
                xxhash64(sentence).alias("hash"),
                length(sentence).alias("letters"),
            ),
        )

    return flatten(transform(_extract_passages(body, rules_above), hash_passage))


def _hash_shingles(passages_df: DataFrame) -> DataFrame:
    """Return the `hash` of each word shingle in `text` and the number of `letters` it adds to the previous shingle."""
    position = col("place")
    shingle = F.slice("words", col("place") - _SHINGLE_WORDS + 2, _SHINGLE_WORDS)
    added_text = when(
        position == _SHINGLE_WORDS - 1, array_join(shingle, "")
    ).otherwise(col("word"))
    return (
        passages_df.withColumn(
            "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
        )
        .select(
            "message_id",
            "sent",
            "level",
            "words",
            posexplode_outer("words").alias("place", "word"),
        )
        .filter(position >= _SHINGLE_WORDS - 1)
        .select(
            "message_id",
            "sent",
            "level",
            xxhash64(shingle).alias("hash"),
            length(added_text).alias("letters"),
        )
    )


def _resolve_thread_roots(replies_df: DataFrame) -> DataFrame:
    """Add `conversation_id` and `depth` by pointer jumping, doubling the ancestor distance on each iteration.

    A parent always precedes its reply, so there are no cycles.
    """
    is_root = col("parent_id").isNull()
    initial_columns = {
        "conversation_id": coalesce("parent_id", "message_id"),
        "depth": (~is_root).cast("long"),
    }
    pending_df = threads_df = cut_lineage(
        replies_df.withColumns({**initial_columns, "is_settled": is_root}), "threads"
    )
    while not (pending_df := pending_df.filter(~col("is_settled"))).isEmpty():
        ancestors_df = threads_df.select(
            col("message_id").alias("ancestor"),
            struct(*initial_columns, "is_settled").alias("above"),
        )
        updated_columns = {
            "conversation_id": col("above.conversation_id"),
            "depth": col("depth") + col("above.depth"),
            "is_settled": col("above.is_settled"),
        }
        joined_df = pending_df.join(
            ancestors_df, col("conversation_id") == col("ancestor")
        )
        pending_df = cut_lineage(
            joined_df.withColumns(updated_columns).drop("ancestor", "above"), "threads"
        )
        threads_df = threads_df.filter(col("is_settled")).unionByName(pending_df)
    return threads_df.drop("is_settled")
