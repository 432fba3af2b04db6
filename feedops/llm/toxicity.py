"""Score text toxicity by matching clauses against a weighted finite-state grammar.

Words are mapped to token classes, and the `abuse_grammar` automaton runs over every line containing an attack word.
A clause's weight depends on whether it is an insult or a threat, and whether it is targeted, negated or reported.
Clause weights are summed in descending order with geometric decay (1, 1/2, ...), so length alone cannot make a text toxic.

Training uses labels to learn additional insults, in any language, and the weights of the patterns seen in the labelled texts.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    crc32,
    get,
    lit,
    log,
    size,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedops.llm.abuse_grammar import (
    TOKEN_CLASSES,
    DECISION_BOUNDARY_WEIGHT,
    PRIOR_WEIGHTS,
    SCOPE_WORDS,
    WORD_CLASSES,
    compile_grammar,
)
from feedops.llm.resources import split_batches_by_size, cut_lineage
from feedops.llm.words import concat_lines, dictionary_encode_words, hash_words

TOXICITY_THRESHOLD = 0.7

_CHUNK_BYTES = 2 << 20
_CLAUSE_WEIGHT_DECAY = 0.5
# Standard deviation of the Gaussian prior on each weight, in log odds.
_PRIOR_SCALE = 3.0

# Maps each ASCII character to the Unicode variants that are normalized to it.
_PUNCTUATION_VARIANTS = {
    '"': "“”„«»",
    ",": "—–",
    ".": "…。！？",
    " ": "¡¿\N{NO-BREAK SPACE}",
}
_BLANK, _LETTER, _MARK = range(3)
_BYTE_CLASS_TABLE = bytes(
    (
        _MARK
        if byte in b'\n".,;!?'
        else (
            _LETTER if byte > 127 or chr(byte).isalnum() or byte == ord("'") else _BLANK
        )
    )
    for byte in range(256)
)
_LINE_END = TOKEN_CLASSES.index("line_end")
_STOP = TOKEN_CLASSES.index("stop")
_ATTACK_CLASS_IDS = [
    TOKEN_CLASSES.index(name) for name in ("insult", "learnt", "violence")
]

_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "weight": pa.float64(),
        "patterns": pa.list_(pa.string()),
    }
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary and pattern weights for the grammar, plus the `base_rate` of toxicity among texts with no match.

    The defaults represent an untrained model.
    """

    word_classes: Mapping[str, str] = field(default_factory=WORD_CLASSES.copy)
    learnt_insults: tuple[str, ...] = ()
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    base_rate: float = 0.0


class _TokenBatch:
    """Dictionary-encoded word and punctuation tokens for a batch of texts.

    `codes` index into the `spellings` vocabulary. `texts` and `starts` hold each token's text index and byte offset,
    and `firsts` holds the index of each text's first token.
    """

    def __init__(self, texts: pa.Array):
        text, text_offsets = concat_lines(texts)
        for replacement, variants in _PUNCTUATION_VARIANTS.items():
            for variant in map(str.encode, variants):
                text = (
                    text.replace(variant, replacement.encode().ljust(len(variant)))
                    if variant[:1] in text
                    else text
                )
        byte_classes = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
        starts, words = dictionary_encode_words(
            np.frombuffer(text, np.uint8),
            byte_classes == _LETTER,
            alone=byte_classes == _MARK,
        )
        decoded = pa.array(
            [
                word.decode(errors="replace")
                for word in words.dictionary.to_numpy(zero_copy_only=False)
            ]
        )
        normalized = pc.utf8_trim(
            pc.replace_substring(pc.utf8_lower(decoded), "’", "'"), "'‘"
        ).dictionary_encode()

        self.spellings = normalized.dictionary
        self.codes = normalized.indices.to_numpy()[words.indices.to_numpy()]
        self.firsts = starts.searchsorted(text_offsets)
        self.texts = np.repeat(
            np.arange(len(texts)), np.diff(self.firsts, append=len(starts))
        )
        self.starts = starts - text_offsets[self.texts]


def _tokenize_in_chunks(texts: pa.Array) -> Iterator[_TokenBatch]:
    return (
        _TokenBatch(chunk["text"])
        for chunk in split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
        )
    )


class _GrammarMatcher:
    def __init__(self, model: ToxicityModel):
        class_by_word = dict.fromkeys(model.learnt_insults, "learnt") | {
            "\n": "line_end"
        }
        class_by_word |= {
            word: name
            for name, words in model.word_classes.items()
            for word in words.split()
        }
        self._words = pa.array(list(class_by_word))
        self._classes = np.array(
            [*map(TOKEN_CLASSES.index, class_by_word.values()), 0], "u1"
        )
        self._arcs = compile_grammar()
        self._weights = model.weights

    def clauses(self, tokens: _TokenBatch) -> list[list[dict]]:
        """Return each text's matched clauses, sorted by descending weight with ties in text order."""
        symbols = self._classes[
            pc.index_in(tokens.spellings, self._words).fill_null(-1).to_numpy()
        ][tokens.codes]
        line_ids = np.cumulative_sum(symbols == _LINE_END, include_initial=True)
        has_attack = (
            np.bincount(
                line_ids[:-1][np.isin(symbols, _ATTACK_CLASS_IDS)],
                minlength=line_ids[-1],
            )
            > 0
        )
        positions = np.flatnonzero(has_attack[line_ids[:-1]])
        # Every line starts in state 0. After SCOPE_WORDS unclassified words in a row, further ones have no effect and are skipped.
        distance_from_classified = positions - np.maximum.accumulate(
            np.where(symbols[positions] > 0, positions, 0)
        )
        positions = positions[
            (distance_from_classified <= SCOPE_WORDS)
            | (symbols[positions - 1] == _LINE_END)
        ]

        clauses_by_text, state, patterns, start = (
            [[] for _ in tokens.firsts],
            0,
            [],
            None,
        )
        token_columns = (
            values[positions].tolist()
            for values in (symbols, tokens.texts, tokens.starts)
        )
        for symbol, text_id, offset in zip(*token_columns, strict=True):
            state, emitted_patterns = self._arcs[state][symbol]
            patterns += emitted_patterns
            start = offset if start is None else start
            if symbol in (_STOP, _LINE_END):
                if patterns:
                    weight = sum(self._weights[name] for name in patterns)
                    clauses_by_text[text_id].append(
                        {
                            "start": start,
                            "end": offset,
                            "weight": weight,
                            "patterns": patterns,
                        }
                    )
                patterns, start = [], None
        return [
            sorted(clauses, key=lambda clause: -clause["weight"])
            for clauses in clauses_by_text
        ]


def score_toxicity(text: Column, model: ToxicityModel = ToxicityModel()) -> Column:
    """Return a struct of the text's toxicity `score` (0 to 1) and its matched `clauses`, by descending weight.

    Each clause has `start` and `end` UTF-8 byte offsets, a `weight`, and the `patterns` contributing to that weight.
    Ties stay in text order. Null or empty texts have no clauses and score the model's base rate. Long texts are
    not truncated. The result depends only on the text, so duplicate rows score the same regardless of other columns.
    """
    matcher = _GrammarMatcher(model)

    def score_clauses(clauses: list[dict]) -> dict:
        weight = sum(
            clause["weight"] * _CLAUSE_WEIGHT_DECAY**rank
            for rank, clause in enumerate(clauses)
        )
        probability = (
            (1 + math.tanh((weight - DECISION_BOUNDARY_WEIGHT) / 2)) / 2
            if clauses
            else 0.0
        )
        return {
            "score": model.base_rate + (1 - model.base_rate) * probability,
            "clauses": clauses,
        }

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                score_clauses(clauses)
                for tokens in _tokenize_in_chunks(texts)
                for clauses in matcher.clauses(tokens)
            ],
            _RESULT_TYPE,
        )

    return score(text)


def train_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    word_classes: Mapping[str, str] = WORD_CLASSES,
    rows_per_label: int = 20_000,
    max_insults: int = 50_000,
    min_precision: float = 0.8,
) -> ToxicityModel:
    """Train the model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Up to `rows_per_label` rows per label are sampled by hash. Exact duplicates and most near-duplicates are removed,
    so rare words in a heavily duplicated text are not mistaken for insults. A word is learned as an insult if at
    least `min_precision` of the texts containing it are toxic and the association is statistically significant;
    the `max_insults` most significant words are kept.
    Null ids, labels and texts are ignored. If either class has no labels, the model keeps its priors.
    """
    model = ToxicityModel(word_classes)
    toxic = col("toxic")
    labels_df = (
        labels_df.select("doc_id", toxic.cast("int"))
        .where(toxic.isin(0, 1))
        .dropna()
        .distinct()
    )
    label_counts = dict(labels_df.groupBy("toxic").count().collect())
    if len(label_counts) < 2:
        return model
    label_samples = [
        labels_df.where(toxic == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    ]
    # Weight each sampled row by the inverse of its label's sampling rate.
    sample_weight = get(
        lit([max(1.0, label_counts[label] / rows_per_label) for label in (0, 1)]), toxic
    )
    sample_df = (
        documents_df.select("doc_id", "text")
        .join(broadcast(label_samples[0].union(label_samples[1])), "doc_id")
        .dropna()
        .groupBy(arrow_udf(_compute_minhash, "long")("text"), "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic", sample_weight.alias("stands_for"))
    )
    sample_df = cut_lineage(sample_df, "toxicity-sample")
    model = replace(
        model,
        learnt_insults=_learn_insults(
            sample_df, word_classes, max_insults, min_precision
        ),
    )
    return _fit_weights(sample_df, model)


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over 5-token shingles, which near-duplicates are likely to share."""
    minhashes = []
    for tokens in _tokenize_in_chunks(texts):
        token_hashes = hash_words(tokens.spellings)[tokens.codes]
        shingle_hashes = token_hashes.copy()
        for shift in range(1, 5):
            shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
            shingle_hashes[:-shift] += token_hashes[shift:] * (
                tokens.texts[shift:] == tokens.texts[:-shift]
            )
        # Truncated shingles at the end of a text collide across unrelated texts, so use one only if there is no full shingle.
        is_valid_shingle = np.zeros(len(shingle_hashes), bool)
        is_valid_shingle[:-4] = tokens.texts[4:] == tokens.texts[:-4]
        is_valid_shingle[tokens.firsts] = True
        minhashes.append(
            np.minimum.reduceat(
                np.where(is_valid_shingle, shingle_hashes, ~np.uint64(0)), tokens.firsts
            )
        )
    return pa.array(np.concatenate(minhashes).view(np.int64))


def _learn_insults(
    sample_df: DataFrame,
    word_classes: Mapping[str, str],
    max_insults: int,
    min_precision: float,
) -> tuple[str, ...]:
    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _CHUNK_BYTES):
            tokens = _TokenBatch(batch["text"])
            pairs = np.sort(tokens.texts * len(tokens.spellings) + tokens.codes)
            text_ids, codes = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(tokens.spellings)
            )
            counts = np.bincount(
                2 * codes + batch["toxic"].to_numpy()[text_ids],
                minlength=2 * len(tokens.spellings),
            )
            yield pa.record_batch(
                {"word": tokens.spellings, "clean": counts[::2], "toxic": counts[1::2]}
            )

    label_totals = sorted(sample_df.groupBy("toxic", "stands_for").count().collect())
    if len(label_totals) < 2:
        return ()
    (_, clean_weight, num_clean), (_, toxic_weight, num_toxic) = label_totals
    word_counts_df = sample_df.mapInArrow(
        count_document_frequencies, "word string, clean long, toxic long"
    ).groupBy("word")
    word_counts_df = cut_lineage(
        word_counts_df.agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        ),
        "labelled-words",
    )

    # By the Chernoff bound, the probability of a word's label split arising by chance is below exp(-log_likelihood_ratio).
    clean = col("clean")
    toxic = col("toxic")
    toxic_rate = num_toxic / (num_clean + num_toxic)
    counts_and_rates = [(toxic, toxic_rate), (clean, 1 - toxic_rate)]
    log_likelihood_ratio = sum(
        zeroifnull(observed * log(observed / (clean + toxic) / rate))
        for observed, rate in counts_and_rates
    )
    meets_min_precision = toxic * toxic_weight >= min_precision * (
        toxic * toxic_weight + clean * clean_weight
    )
    insults_df = (
        word_counts_df.where(
            meets_min_precision
            & (toxic > toxic_rate * (clean + toxic))
            & (log_likelihood_ratio > math.log(10 * word_counts_df.count()))
        )
        .where(
            col("word").rlike(r"\p{L}")
            & ~col("word").isin(" ".join(word_classes.values()).split())
        )
        .orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_insults)
    )
    return tuple(row.word for row in insults_df.collect())


def _fit_weights(sample_df: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit a logistic regression on the decayed pattern counts of each text. Unseen patterns keep their prior weight."""
    pattern_names = list(model.weights)
    clauses = col("clauses")

    def count_pattern(name: str) -> Column:
        def count_in_clause(clause: Column, rank: Column) -> Column:
            return size(
                F.filter(clause["patterns"], lambda pattern: pattern == name)
            ) * F.pow(_CLAUSE_WEIGHT_DECAY, rank)

        return aggregate(
            transform(clauses, count_in_clause), lit(0.0), lambda acc, x: acc + x
        )

    feature_rows = (
        sample_df.withColumn("clauses", score_toxicity(col("text"), model)["clauses"])
        .groupBy("toxic", array(*map(count_pattern, pattern_names)).alias("uses"))
        .agg(F.sum("stands_for").alias("texts"))
        .collect()
    )
    features = np.array([row.uses for row in feature_rows]).reshape(
        -1, len(pattern_names)
    )
    is_toxic, sample_weights = (
        np.array([row[name] for row in feature_rows], float)
        for name in ("toxic", "texts")
    )
    is_unmatched = ~features.any(axis=1)
    base_rate = (is_toxic * sample_weights)[is_unmatched].sum() / (
        sample_weights[is_unmatched].sum() + 1
    )
    prior = np.array(list(model.weights.values()))

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights - DECISION_BOUNDARY_WEIGHT
        prior_deviation = (weights - prior) / _PRIOR_SCALE
        return (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + prior_deviation @ prior_deviation / 2
        )

    weights = prior
    for _ in range(50):
        probabilities = (
            1 + np.tanh((features @ weights - DECISION_BOUNDARY_WEIGHT) / 2)
        ) / 2
        gradient = (
            features.T @ (sample_weights * (probabilities - is_toxic))
            + (weights - prior) / _PRIOR_SCALE**2
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(pattern_names)) / _PRIOR_SCALE**2
        newton_step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(12)),
            key=compute_loss,
        )
    return replace(
        model,
        weights=dict(zip(pattern_names, weights.round(6).tolist(), strict=True)),
        base_rate=float(base_rate),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labels of two thirds of the documents and score them all, flagging the other third as `held_out`."""
    documents_df = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels_df = spark.read.parquet(f"{tables_dir}/labels.parquet")

    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    score = score_toxicity(
        col("text"), train_toxicity_model(documents_df, labels_df.where(~is_held_out))
    )["score"]
    scored_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
