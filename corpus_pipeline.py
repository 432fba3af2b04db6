"""Pipeline from raw documents to packed training data: language filter, near and passage deduplication, packing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, max_by, struct, xxhash64

from feedops.llm.jaccard_join import find_similar_groups
from feedops.llm.language_id import (
    LanguageModel,
    calibrate,
    identify_language,
    train_language_model,
)
from feedops.llm.packing import pack_pieces, tokenize_into_pieces
from feedops.llm.repeats import deduplicate_passages
from feedops.sources.folders import releasing_scratch, new_scratch_path, new_shared_path

MIN_LANGUAGE_SCORE = 0.65

# About fifty four-letter words, including spaces.
MIN_REPEAT_BYTES = 250


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents confidently classified as one of `languages` (default: any language the model supports).

    If no `model` is given, one is trained on the corpus labels. Raises an error if a requested language is not in the
    model or the training corpus has no labels, since everything would be dropped. Null texts and texts without letters
    are dropped. Filtering uses the prediction, not the document's own label, and duplicate rows are preserved.
    """
    model = model or calibrate(train_language_model(docs), docs)
    target_languages = sorted(model.languages if languages is None else languages)
    if (
        not target_languages or set(target_languages) - set(model.languages)
    ) and not docs.isEmpty():
        raise ValueError(
            f"cannot keep the languages {target_languages} with a model of {model.languages}; pass a trained model"
        )
    prediction = identify_language(col("text"), model)
    return docs.filter(
        (prediction["score"] >= MIN_LANGUAGE_SCORE)
        & prediction["lang"].isin(target_languages)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per group of exact and near duplicates: the document with the smallest id.

    Rows with a null id belong to no group and are kept.
    """
    representatives = find_similar_groups(docs).filter(
        col("doc_id") == col("component_id")
    )
    return (
        docs.select("doc_id", struct("*").alias("document"))
        .join(representatives, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("document", xxhash64("document.text")).alias("document"))
        .select("document.*")
        .unionByName(docs.filter(col("doc_id").isNull()))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once. A document is dropped only if no text remains.

    Null and empty texts are unchanged, very long texts are processed normally, and duplicate rows count as repeats.
    """
    return deduplicate_passages(docs, MIN_REPEAT_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4096-token sequence.

    A null or empty text yields only the end-of-document token, a very long text is split into several chunks,
    and duplicate rows are packed separately.
    """
    pieces = tokenize_into_pieces(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    languages: Collection[str] | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Apply the stages to `documents.parquet`. Each result is written to the shared folder and read from there.

    A stage's intermediate tables go as soon as its result is written, and in the end only the last result stays.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stage_options = {"language_id": {"languages": languages, "model": model}}
    with releasing_scratch(spark):
        for name, stage in STAGES:
            output_path = (
                new_shared_path(spark, name)
                if name == STAGES[-1][0]
                else new_scratch_path(spark, name)
            )
            with releasing_scratch(spark):
                result = stage(spark, docs, sf_dir, **stage_options.get(name, {}))
                result.write.parquet(output_path)
            docs = spark.read.schema(result.schema).parquet(output_path)
    return docs
