"""Language identification with unigram language models, marginalised over all segmentations of the text.

All languages share one public subword vocabulary, and each has its own piece probabilities. The likelihood
of a word is the sum, over all its segmentations, of the product of the piece probabilities, computed with
the forward algorithm. Training runs expectation maximisation (EM) over the same lattices.
Pieces never cross word boundaries, so the scores of recently seen words are cached.

Words in a text are not independent, so the raw posterior is overconfident: near 1 even for a bilingual text.
Calibration corrects this by fitting a scaling factor that depends on the length of the text.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    crc32,
    explode,
    get,
    lit,
    pmod,
    split,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from feedops.llm.resources import split_batches_by_size, cut_lineage
from feedops.llm.token_ids import read_tokenizer_file, memoize_encoder

UNDETERMINED = "und"

# Fraction of each language's probability mass that is spread uniformly over all pieces, including unseen ones.
_SMOOTHING = 0.001
# Longer words are split into chunks at positions that no piece spans, which leaves the likelihood unchanged.
_WORD_BYTES = 128
_LATTICE_CELLS = 1 << 20

# Candidate (`trust`, `correlation`) pairs for the calibration grid search.
_CALIBRATION_GRID = list(
    product(
        np.geomspace(1, 0.05, 12).tolist(), [0.0, *np.geomspace(1e-4, 1, 13).tolist()]
    )
)


class VocabularyTrie:
    """Byte trie of a SentencePiece vocabulary. Every single byte is also a piece, so any word can be segmented."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_proto=read_tokenizer_file(model_file))
        is_text = [
            not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
            for n in range(len(model))
        ]
        text_pieces = {
            model.id_to_piece(int(n)).replace("▁", " ").encode()
            for n in np.flatnonzero(is_text)
        }
        self.pieces = sorted(text_pieces | {bytes([byte]) for byte in range(256)})

        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        # The position of `parent * 256 + byte` in this index is the child's node ID. The root is node 0.
        self._children = pd.Index(
            [-1, *(node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:])]
        )
        self._piece_at = np.full(len(node_ids), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def lattice(self, words: pa.Array) -> "Lattice":
        """Build the segmentation lattice of the words, each lowercased and prefixed with a space."""
        encoded = [
            b" " + word
            for word in pc.utf8_lower(words)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        ]
        lengths = np.fromiter(map(len, encoded), np.int64)
        data = np.frombuffer(b"".join([*encoded, b" "]), np.uint8)
        ends = np.cumsum(lengths)
        matches = list(self._matches(data, np.repeat(ends, lengths)))

        is_chunk_start = np.repeat(lengths > _WORD_BYTES, lengths)
        for start, length, _ in matches if is_chunk_start.any() else ():
            is_chunk_start[(start[:, None] + np.arange(1, length)).ravel()] = False
        is_chunk_start[ends - lengths] = True
        # A chunk of n bytes has n + 1 states.
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunk_ids = np.cumsum(is_chunk_start) - 1
        edges = []
        for start, length, piece in matches:
            depth = start - chunk_starts[chunk_ids[start]]
            order = np.argsort(
                depth.astype(np.min_scalar_type(depth.max())), kind="stable"
            )
            for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
                edges.append(
                    (
                        depth[level[0]],
                        start[level] + chunk_ids[start[level]],
                        length,
                        piece[level],
                    )
                )
        edges.sort(key=lambda edge: edge[0])
        first, last = (
            offsets + np.arange(len(chunk_starts))
            for offsets in (chunk_starts, np.append(chunk_starts[1:], ends[-1]))
        )
        return Lattice(
            np.searchsorted(ends, chunk_starts, "right"),
            first,
            last,
            [edge[1:] for edge in edges],
        )

    def _matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield `(start offsets, length, piece IDs)` for each length, covering all matches within word boundaries."""
        start = np.arange(len(word_ends))
        node = np.zeros(len(word_ends), np.int64)
        length = 0
        while len(start):
            node = self._children.get_indexer(node * 256 + data[start + length])
            length += 1
            active = np.flatnonzero((node >= 0) & (start + length <= word_ends))
            start = start[active]
            word_ends = word_ends[active]
            node = node[active]
            piece = self._piece_at[node]
            if (piece >= 0).any():
                yield start[piece >= 0], length, piece[piece >= 0]


@dataclass
class Lattice:
    """Word index, first state and last state per chunk, with `(states, length, pieces)` edges in topological order."""

    word: np.ndarray
    first: np.ndarray
    last: np.ndarray
    edges: list[tuple[np.ndarray, int, np.ndarray]]

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute the forward log probability of each state for each column of `log_probs`."""
        log_alpha = np.full((self.last[-1] + 1, *log_probs.shape[1:]), -np.inf)
        log_alpha[self.first] = 0
        for state, length, piece in self.edges:
            incoming = log_alpha.take(state, axis=0) + log_probs.take(piece, axis=0)
            log_alpha[state + length] = np.logaddexp(
                log_alpha.take(state + length, axis=0), incoming
            )
        return log_alpha

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece for one language with the forward-backward algorithm."""
        log_alpha = self.forward(log_probs)
        log_beta = np.full(self.last[-1] + 1, -np.inf)
        log_beta[self.last] = np.log(word_counts[self.word]) - log_alpha[self.last]
        counts = np.zeros(len(log_probs))
        for state, length, piece in reversed(self.edges):
            outgoing = log_probs[piece] + log_beta[state + length]
            log_beta[state] = np.logaddexp(log_beta[state], outgoing)
            np.add.at(counts, piece, np.exp(log_alpha[state] + outgoing))
        return counts


@dataclass
class LanguageModel:
    """Unigram model whose `log_probs` has a row per piece, a column per language and a final uniform background column.

    A text of n words has an effective sample size of `trust * n / (1 + correlation * (n - 1))`.
    """

    vocabulary: VocabularyTrie
    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray
    trust: float = 1.0
    correlation: float = 0.0

    def score_words(self, words: pa.Array) -> pa.FixedSizeListArray:
        """Return the log likelihood of each word under each column of `log_probs`. Empty words score 0."""
        num_classes = self.log_probs.shape[1]
        scores = [np.empty((0, num_classes))]
        for batch in split_batches_by_size(
            [pa.record_batch({"word": words})], "word", _LATTICE_CELLS // num_classes
        ):
            lattice = self.vocabulary.lattice(batch["word"])
            chunk_scores = lattice.forward(self.log_probs)[lattice.last]
            scores.append(
                np.add.reduceat(
                    chunk_scores, np.searchsorted(lattice.word, np.arange(len(batch)))
                )
            )
        scores = np.concatenate(scores)
        scores[pc.binary_length(words).to_numpy() == 0] = 0
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), num_classes)

    def score_texts(
        self, texts: pa.Array, score_words: Callable[[pa.Array], pa.Array]
    ) -> np.ndarray:
        """Return the joint log probability of each text and each column of `log_probs`."""
        word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        encoded = word_lists.values.dictionary_encode()
        word_scores = (
            score_words(encoded.dictionary)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.log_priors))
        )
        # Even an empty text splits into one empty word, so every text has a first word.
        word_ids = encoded.indices.to_numpy()
        text_starts = word_lists.offsets.to_numpy()[:-1]
        sums = [
            np.add.reduceat(column.copy().take(word_ids), text_starts)
            for column in word_scores.T
        ]
        return np.column_stack(sums) + self.log_priors

    def evidence(
        self, texts: pa.Array, score_words: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `score_texts` in size-limited batches, and return the scores and the word count of each text."""
        # The word score matrix has a column per language, so the batch size shrinks as languages are added.
        batches = list(
            split_batches_by_size(
                [pa.record_batch({"text": texts})],
                "text",
                (20 << 20) // len(self.log_priors),
            )
        )
        word_counts = [
            pc.list_value_length(pc.utf8_split_whitespace(batch["text"].fill_null("")))
            for batch in batches
        ]
        return np.concatenate(
            [self.score_texts(batch["text"], score_words) for batch in batches]
        ), np.concatenate(word_counts)

    def log_posteriors(self, log_joint: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return calibrated log posteriors, normalised over the known languages. Scaling preserves their ranking."""
        scaled = (
            log_joint[:, :-1]
            * (self.trust / (1 + self.correlation * (words - 1)))[:, None]
        )
        return scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame,
    model_file: str = "piece_bpe_32k.model",
    documents_per_language: int = 2000,
    passes: int = 3,
    max_languages: int = 500,
) -> LanguageModel:
    """Train a model on `text` and `lang`. Unlabelled rows are skipped; with no labels the model has no languages.

    Languages with more than `documents_per_language` rows are downsampled to about that many by a hash of `doc_id`
    and `text`. Duplicate rows each count, and other columns are ignored. Model size depends only on the number of
    languages. More than `max_languages` distinct labels suggests a wrong label column and raises a ValueError.
    """
    vocabulary = VocabularyTrie(model_file)
    labelled_df = labelled_df.select("doc_id", "text", "lang").where(
        col("lang").isNotNull()
    )
    label_counts = _count_labels(labelled_df, max_languages)
    languages = sorted(label_counts)

    rank, _ = _rank_within_label(label_counts)
    word_counts_df = (
        labelled_df.where(rank < documents_per_language)
        .select(
            _label_index(languages).alias("language"),
            explode(split("text", r"(?U)\s+")).alias("word"),
        )
        .where(col("word") != "")
        .groupBy("language", "word")
        .count()
    )
    word_counts_df = cut_lineage(word_counts_df, "word-counts")

    def compute_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(log_probs.shape)
        for batch in split_batches_by_size(batches, "word", _LATTICE_CELLS // 4):
            for lang_id in batch["language"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], lang_id))
                lattice = vocabulary.lattice(lang_batch["word"])
                totals[:, lang_id] += lattice.expected_counts(
                    log_probs[:, lang_id], lang_batch["count"].to_numpy()
                )
        yield pa.record_batch(
            [*np.nonzero(totals), totals[totals > 0]], ["piece", "language", "count"]
        )

    log_probs = np.full(
        (len(vocabulary.pieces), len(languages) + 1), -np.log(len(vocabulary.pieces))
    )
    for _ in range(passes):
        expected_df = word_counts_df.mapInArrow(
            compute_expected_counts, "piece long, language long, count double"
        )
        piece_ids, lang_ids, piece_counts = (
            expected_df.groupBy("piece", "language").sum("count").toArrow().columns
        )
        counts = np.zeros(log_probs.shape)
        counts[piece_ids.to_numpy(), lang_ids.to_numpy()] = piece_counts.to_numpy()
        counts += _SMOOTHING * np.maximum(counts.sum(axis=0), 1) / len(counts)
        log_probs = np.log(counts / counts.sum(axis=0))
    priors = np.array([*(label_counts[lang] for lang in languages), 1])
    return LanguageModel(
        vocabulary, languages, log_probs, np.log(priors / priors.sum())
    )


def calibrate(
    model: LanguageModel, labelled_df: DataFrame, documents_per_language: int = 1000
) -> LanguageModel:
    """Return the model with its scores calibrated to minimise log loss on `text` and `lang`. Predictions are unchanged.

    Samples about `documents_per_language` rows per language from the opposite end of the hash order used in training,
    so the samples are disjoint if a language has enough rows for both. Labels are smoothed by Laplace's rule of
    succession, so an error-free sample does not imply certainty. Rows with no letters or an unknown label are skipped;
    if none remain, the model is returned unchanged. Duplicate rows each count, and other columns are ignored.
    """
    labelled_df = labelled_df.select("doc_id", "text", "lang").where(
        col("lang").isin(model.languages)
    )
    rank, label_count = _rank_within_label(
        _count_labels(labelled_df, len(model.languages))
    )
    sample_df = labelled_df.where(
        (label_count - rank <= documents_per_language) & col("text").rlike(r"\pL")
    )

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(_CALIBRATION_GRID), 3))
        score_words = memoize_encoder(model.score_words)
        for batch in split_batches_by_size(batches, "text", 8 << 20):
            evidence = model.evidence(batch["text"], score_words)
            labels = batch["label"].to_numpy()
            for total, (trust, correlation) in zip(totals, _CALIBRATION_GRID):
                loss = -replace(
                    model, trust=trust, correlation=correlation
                ).log_posteriors(*evidence)
                total += (
                    len(labels),
                    loss[np.arange(len(labels)), labels].sum(),
                    loss.mean(axis=1).sum(),
                )
        yield pa.record_batch(
            [np.arange(len(totals)), *totals.T],
            ["damping", "texts", "of_label", "of_any"],
        )

    losses_df = (
        sample_df.select("text", _label_index(model.languages).alias("label"))
        .mapInArrow(
            compute_losses, "damping long, texts double, of_label double, of_any double"
        )
        .groupBy("damping")
        .agg(
            F.sum("texts").alias("texts"),
            (F.sum("texts") * F.sum("of_label") + 2 * F.sum("of_any")).alias("loss"),
        )
    )
    if (
        best := losses_df.where(col("texts") > 0).orderBy("loss", "damping").first()
    ) is None:
        return model
    trust, correlation = _CALIBRATION_GRID[best.damping]
    return replace(model, trust=trust, correlation=correlation)


def _count_labels(labelled_df: DataFrame, max_languages: int) -> dict[str, int]:
    label_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(label_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return label_counts


def _label_index(languages: list[str]) -> Column:
    return array_position(lit(languages).cast("array<string>"), col("lang")) - 1


def _rank_within_label(label_counts: dict[str, int]) -> tuple[Column, Column]:
    """Return each row's hash-based pseudo-rank within its label, and the row count of that label."""
    label_count = get(
        lit(list(label_counts.values())).cast("array<long>"),
        _label_index(list(label_counts)),
    )
    return pmod(xxhash64("doc_id", "text"), label_count), label_count


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the most likely language of the whole text, `lang`, and its posterior probability, `score`.

    The score is near 0 if the uniform background model fits better than every language. Ties go to the first language
    alphabetically. Returns 'und' and 0 if the text is null or has no letters, or if the model has no languages.
    Long texts are not truncated. The result depends only on the text, so duplicate rows get the same prediction.
    """

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_words = memoize_encoder(model.score_words)
        for texts in batches:
            log_joint, word_counts = model.evidence(texts, score_words)
            best = log_joint[:, :-1].argmax(axis=1)
            log_prob_known = np.logaddexp.reduce(
                log_joint[:, :-1], axis=1
            ) - np.logaddexp.reduce(log_joint, axis=1)
            score = np.exp(
                log_prob_known
                + model.log_posteriors(log_joint, word_counts)[
                    np.arange(len(texts)), best
                ]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            lang = pc.if_else(
                has_letter, pa.array(model.languages).take(best), UNDETERMINED
            )
            yield pa.StructArray.from_arrays(
                [lang, pc.if_else(has_letter, score, 0.0)], ["lang", "score"]
            )

    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    return predict(text)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, training on an 80% split and flagging the rest as `held_out`."""
    documents_df = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_df = documents_df.where(~is_held_out)
    prediction = identify_language(
        col("text"), calibrate(train_language_model(train_df), train_df)
    )
    return documents_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    ).select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )
