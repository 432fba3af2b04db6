"""Synthetic test texts and helpers for building document DataFrames."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "  two  spaces  ",
    "12 345 !!",
    "ÉCOLE École école İstanbul ΟΔΟΣ, Straße. It's DON'T",
    "é ́a ﬁ ½ Ａ b c​d\x1ce\x85f",
    "日本語の文。次の文😀𒀀",
    "nul\x00byte\r\nline\x0bend\x0c",
    "a▁b ▁ <s> <unk> <|endoftext|> <|ENDOFTEXT|> wait... no,, �▁",
]

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = [
    "bucket",
    "checksum",
    "count",
    "data",
    "document",
    "features",
    "ids",
    "length",
    "offset",
    "size",
    "word",
]


def generate_random_text(
    rng: random.Random, words: int, letters: str = "abcdefghilmnoprstué"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame with extra string columns and `CONFLICTING_COLUMNS`. IDs default to the row index."""
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            **columns,
        }
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})
    )


def read_fixture_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
