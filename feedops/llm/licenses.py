"""Detect licence notices: a classifier predicts each paragraph's licence families and template matching confirms them.

Paragraphs are split on lines with no letters or digits, so line wrapping and comment markers have no effect. Features
are the unigrams and bigrams shared with known notices. A multinomial logistic regression is trained on augmented
notices mixed with corpus paragraphs, common clauses and other notices. Background text on its own, hard negatives and
unlisted licences make up the 'unknown' class. Probabilities are calibrated on a held-out set.

Each family with high enough odds against 'unknown' is then matched against its templates with a sliding window. The
window has the template's length, so an inserted word is penalised as much as a missing one. Paragraphs are scored
without a shuffle, using only built-in DataFrame functions.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedops.llm.license_texts import (
    BARE_NAMES,
    COMMON_CLAUSES,
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    LICENSE_TEMPLATES,
    UNLISTED_LICENSES,
)
from feedops.llm.resources import cut_lineage

UNKNOWN = "unknown"

# Fraction of a template's n-grams that a span must contain. Names (up to `_MAX_NAME_WORDS` words) need full coverage.
MIN_TEMPLATE_COVERAGE = 0.7
_MAX_NAME_WORDS = 10

# Odds against 'unknown' needed to try template matching. Kept low because a short name in a long paragraph scores low.
MIN_ODDS = 0.02

_PARAGRAPH_BREAK_PATTERN = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
# Matches a word or sentence-ending punctuation.
_TOKEN_PATTERN = r"[\p{L}\p{N}]++|[.!?](?=\s)"
# Detects a negation in the tokens just before a notice.
_NEGATION_PATTERN = r"\b(?:not|never|neither|nor|isn|aren|wasn|no longer|instead of|unlike)\b(?!.*(?:[.!?]|but|except|only))"
_NEGATION_WINDOW_TOKENS = 7

_AUGMENTATIONS_PER_TEXT = 48
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_LOGIT_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


@dataclass
class LicenseModel:
    """Classifier whose size depends only on the templates. Each n-gram has one weight per class, 'unknown' first."""

    classes: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: list[dict]


def train_license_model(
    documents_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    background_paragraphs: int = 2000,
) -> LicenseModel:
    """Train on the templates and a hash-based sample of at most `background_paragraphs` corpus paragraphs."""
    spark = documents_df.sparkSession
    classes = [UNKNOWN, *sorted(templates)]
    texts_by_class = {
        **templates,
        UNKNOWN: [
            "",
            *HARD_NEGATIVES,
            *BARE_NAMES,
            *UNLISTED_LICENSES,
            *COMMON_CLAUSES,
        ],
    }
    seeds = [
        {"label": label, "text": text}
        for label, name in enumerate(classes)
        for text in texts_by_class[name]
    ]
    seeds = _nested_literal(seeds, "array<struct<label: int, text: string>>")
    seeds_df = spark.range(1, numPartitions=1).select(inline(seeds))

    # Augment each copy with a prefix and, if it is longer than a licence name, 10% word dropout.
    augmented_df = seeds_df.withColumn(
        "copy", explode(sequence(lit(0), lit(_AUGMENTATIONS_PER_TEXT - 1)))
    )
    augmented_df = augmented_df.withColumn("lot", xxhash64("text", "copy"))
    words = split("text", " ")
    retained_words = F.filter(
        words, lambda _, i: (size(words) <= 8) | (xxhash64("lot", i) % 10 != 0)
    )
    prefix = lit(NOTICE_PREFIXES)[col("copy") % len(NOTICE_PREFIXES)]
    augmented_df = augmented_df.select(
        "label", "lot", concat_ws(" ", prefix, retained_words).alias("paragraph")
    )

    phrases_df = seeds_df.select(
        explode(array_append(lit(NOTICE_PREFIXES), col("text"))).alias("paragraph")
    )
    vocabulary = (
        _with_ngrams(phrases_df)
        .agg(sort_array(array_distinct(flatten(collect_list("ngrams")))))
        .first()[0]
    )
    templates_df = _with_ngrams(
        seeds_df.filter(col("label") > 0).withColumn("paragraph", col("text"))
    )
    templates_df = templates_df.select(
        "label", size("words").alias("length"), array_distinct("ngrams").alias("ngrams")
    )
    known_templates = [row.asDict() for row in templates_df.collect()]

    sample_df = documents_df.filter(
        pmod(xxhash64("doc_id"), lit(documents_df.count() + 1)) < background_paragraphs
    )
    sample_df = _split_paragraphs(sample_df).select(
        xxhash64("doc_id", "paragraph").alias("lot"), "paragraph"
    )
    has_notice = exists(
        _templates_literal(known_templates),
        lambda template: _template_coverage(template, "features")
        >= MIN_TEMPLATE_COVERAGE,
    )
    background_df = _with_features(
        sample_df.orderBy("lot").limit(background_paragraphs), vocabulary
    ).filter(~has_notice)
    base_df = _with_features(augmented_df, vocabulary).unionByName(
        background_df.withColumn("label", lit(0))
    )
    base_df = cut_lineage(base_df.select("label", "lot", "features"), "license-parts")

    # Mix up to three 'unknown' texts into most examples, and a second notice into a fifth of the notices.
    examples_df = base_df
    is_notice = col("label") > 0
    mixing_rounds = [
        *((~is_notice, lit(True), num_buckets) for num_buckets in (512, 640, 768)),
        (is_notice, is_notice, 1280),
    ]
    for is_source, is_target, num_buckets in mixing_rounds:
        bucket = pmod(xxhash64("lot", lit(num_buckets)), lit(num_buckets))
        context_df = (
            base_df.filter(is_source)
            .groupBy(pmod("lot", lit(256)))
            .agg(min_by("features", "lot"))
        )
        examples_df = examples_df.join(
            context_df.toDF("slot", "more"), is_target & (bucket == col("slot")), "left"
        ).select(
            "label",
            "lot",
            _evaluate_once(coalesce(array_union("features", "more"), "features")).alias(
                "features"
            ),
        )
    multi_hot = transform(
        _nested_literal(vocabulary, "array<string>"),
        lambda ngram: array_contains("features", ngram),
    )
    examples_df = examples_df.withColumn(
        "features", array_to_vector(multi_hot.cast("array<double>"))
    )
    # The dataset is small, and a single sorted partition makes training deterministic.
    examples_df = cut_lineage(
        examples_df.repartition(1).sortWithinPartitions("lot"), "license-examples"
    )
    is_held_out = xxhash64("lot") % 4 == 0

    estimator = LogisticRegression(
        family="multinomial", regParam=2e-5, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(examples_df.filter(~is_held_out))
    held_out_df = lr_model.transform(examples_df.filter(is_held_out))
    temperature, shift = _calibrate(
        held_out_df.withColumn("logits", vector_to_array(col("rawPrediction")))
    )

    weights = dict(
        zip(
            vocabulary,
            (lr_model.coefficientMatrix.toArray().T / temperature).round(3).tolist(),
            strict=True,
        )
    )
    intercepts = lr_model.interceptVector.toArray() / temperature
    intercepts[0] += shift
    return LicenseModel(classes, weights, intercepts.round(3).tolist(), known_templates)


def _calibrate(held_out_df: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and the 'unknown' logit shift that minimise log loss."""
    scaled_logits = transform(
        "logits",
        lambda logit, label: logit / col("temperature")
        + when(label == 0, col("shift")).otherwise(0),
    )
    losses_df = (
        held_out_df.select(
            "label", "logits", explode(lit(_TEMPERATURES)).alias("temperature")
        )
        .withColumn("shift", explode(lit(_UNKNOWN_LOGIT_SHIFTS)))
        .withColumn("logits", _evaluate_once(scaled_logits))
        .groupBy("temperature", "shift")
        .agg(avg(-log(_softmax_probability(col("logits")[col("label")]))).alias("loss"))
    )
    return tuple(losses_df.orderBy("loss", "temperature", "shift").drop("loss").first())


def classify_paragraphs(documents_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return a row per paragraph and confirmed family, plus one for the top class if it is an unconfirmed family.

    Columns are `doc_id`, the zero-based `paragraph_no`, `family`, `template_share` (coverage of the best span),
    `is_confirmed`, and `probability` (softmax excluding the paragraph's other confirmed families). A span does not
    confirm its family if it is negated or overlaps a better match from another family; tied spans both count.

    Null and empty texts yield no notices, and long texts are not truncated. Rows are classified independently, results
    are deduplicated, and a null `doc_id` is passed through. Other columns are ignored; empty input gives empty output.
    """
    weights = _nested_literal(model.weights, "map<string, array<double>>")
    logits = col("logits")
    logit_threshold = logits[0] + math.log(MIN_ODDS)
    logits_expr = aggregate(
        "features",
        lit(model.intercepts),
        lambda acc, feature: zip_with(
            acc, weights[feature], lambda total, weight: total + weight
        ),
    )

    def is_candidate(template: Column) -> Column:
        return (logits[template["label"]] > logit_threshold) & (
            _template_coverage(template, "features") >= _required_coverage(template)
        )

    def is_valid_span(span: Column) -> Column:
        def is_better_match(other: Column) -> Column:
            overlaps = (other["start"] < span["end"]) & (span["start"] < other["end"])
            return (
                overlaps
                & (other["label"] != span["label"])
                & (other["share"] > span["share"])
            )

        return span["is_asserted"] & ~exists("spans", is_better_match)

    label = col("label")
    confirmed_labels = col("standing.label")
    top_label = (array_position(logits, array_max(logits)) - 1).cast("int")
    softmax_logits = F.filter(
        logits,
        lambda _, other_label: (other_label == label)
        | ~array_contains(confirmed_labels, other_label),
    )
    return (
        _with_features(_split_paragraphs(documents_df), list(model.weights))
        .withColumn("logits", _evaluate_once(logits_expr))
        .filter(array_max(F.slice(logits, 2, len(model.classes))) > logit_threshold)
        .withColumn(
            "spans",
            _evaluate_once(
                flatten(
                    transform(
                        F.filter(_templates_literal(model.templates), is_candidate),
                        _find_best_span,
                    )
                )
            ),
        )
        .withColumn("standing", _evaluate_once(F.filter("spans", is_valid_span)))
        .withColumn("label", explode(array_union(confirmed_labels, array(top_label))))
        .filter(label > 0)
        .select(
            "doc_id",
            "paragraph_no",
            lit(model.classes)[label].alias("family"),
            _softmax_probability(logits[label], softmax_logits).alias("probability"),
            array_max(
                F.filter("spans", lambda span: span["label"] == label)["share"]
            ).alias("template_share"),
            array_contains(confirmed_labels, label).alias("is_confirmed"),
        )
        .distinct()
    )


def _find_best_span(template: Column) -> Column:
    """Return the best span with the required coverage, preferring non-negated ones, as an array of zero or one span."""
    length = template["length"]

    def score_span(start: Column) -> Column:
        ngrams = concat(
            F.slice("words", start, length), F.slice("pairs", start, length - 1)
        )
        lookback = least(start - 1, lit(_NEGATION_WINDOW_TOKENS))
        is_negated = array_join(
            F.slice("words", start - lookback, lookback), " "
        ).rlike(_NEGATION_PATTERN)
        return struct(
            (~is_negated).alias("is_asserted"),
            _template_coverage(template, ngrams).alias("share"),
            start.alias("start"),
            (start + length).alias("end"),
            template["label"].alias("label"),
        )

    anchor_ngrams = when(length == 1, col("words")).otherwise(col("pairs"))
    starts = transform(
        anchor_ngrams,
        lambda ngram, i: when(array_contains(template["ngrams"], ngram), i + 1),
    )
    spans = transform(array_compact(starts), score_span)
    return array_compact(
        array(
            array_max(
                F.filter(
                    spans, lambda span: span["share"] >= _required_coverage(template)
                )
            )
        )
    )


def _split_paragraphs(documents_df: DataFrame) -> DataFrame:
    paragraphs = split("text", _PARAGRAPH_BREAK_PATTERN)
    return documents_df.select(
        "doc_id", posexplode(paragraphs).alias("paragraph_no", "paragraph")
    )


def _with_ngrams(paragraphs_df: DataFrame) -> DataFrame:
    """Add lowercase unigrams (`words`), bigrams (`pairs`) and their concatenation (`ngrams`)."""
    words = col("words")
    num_bigrams = greatest(size("words") - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda left, right: concat_ws(" ", left, right),
    )
    return (
        paragraphs_df.withColumn(
            "words",
            _evaluate_once(
                regexp_extract_all(lower("paragraph"), lit(_TOKEN_PATTERN), 0)
            ),
        )
        .withColumn("pairs", bigrams)
        .withColumn("ngrams", concat(words, "pairs"))
    )


def _with_features(paragraphs_df: DataFrame, vocabulary: list[str]) -> DataFrame:
    features = array_intersect("ngrams", _nested_literal(vocabulary, "array<string>"))
    return _with_ngrams(paragraphs_df).withColumn("features", _evaluate_once(features))


def _evaluate_once(expr: Column) -> Column:
    """Wrap the expression in a generator so Spark evaluates it once instead of inlining it into downstream filters."""
    return explode(array(expr))


def _templates_literal(templates: list[dict]) -> Column:
    return _nested_literal(
        templates, "array<struct<label: int, length: int, ngrams: array<string>>>"
    )


def _template_coverage(template: Column, ngrams: Column | str) -> Column:
    return size(array_intersect(template["ngrams"], ngrams)) / size(template["ngrams"])


def _required_coverage(template: Column) -> Column:
    return when(template["length"] <= _MAX_NAME_WORDS, 1.0).otherwise(
        MIN_TEMPLATE_COVERAGE
    )


def _softmax_probability(logit: Column, logits: Column | str = "logits") -> Column:
    """Return the softmax probability of `logit`, which must be one of `logits`."""
    return 1 / aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - logit))


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a large nested literal from JSON, avoiding the JVM call per element that `lit` would make."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's confirmed `licenses`, the most likely of them, and its `unconfirmed` families.

    Many open licences also start with "All rights reserved", so any other family takes precedence over 'proprietary'.
    Ties go to the name that sorts last. Documents with no confirmed notice get `license` 'unknown' and a null
    `probability`. Rows with the same `doc_id` are aggregated into one row covering all their notices.
    """
    documents_df = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    is_confirmed = col("is_confirmed")
    family = col("family")
    return (
        classify_paragraphs(documents_df, train_license_model(documents_df))
        .unionByName(documents_df.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max(
                when(
                    is_confirmed,
                    struct(family != "proprietary", "probability", "family"),
                )
            ).alias("best"),
            sort_array(collect_set(when(is_confirmed, family))).alias("licenses"),
            sort_array(collect_set(when(~is_confirmed, family))).alias("unconfirmed"),
        )
        .withColumn("license", coalesce("best.family", lit(UNKNOWN)))
        .select("doc_id", "license", "best.probability", "licenses", "unconfirmed")
    )
