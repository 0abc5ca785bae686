"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the stage before it kept, and is written
to shared storage before the next one reads it. Texts without a language go
first, then copies, near copies and documents that hold benchmark passages;
what is left is packed into token sequences. All stages but the last return
the columns they were given. Null and empty texts have no language.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.contamination import contamination
from reelwright.llm.exact_duplicates import exact_duplicates
from reelwright.llm.language import UNKNOWN, identify_language, language_samples
from reelwright.llm.near_duplicates import near_duplicates
from reelwright.llm.packing import pack_documents
from reelwright.llm.rows import keep_rows, with_row_key
from reelwright.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    rows, key = with_row_key(docs)
    found = identify_language(rows, language_samples(docs), keep=(key,))
    return keep_rows(rows, key, found.where(F.col("lang_pred") == UNKNOWN).select(key))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of equal documents."""
    rows, key = with_row_key(docs)
    return keep_rows(rows, key, exact_duplicates(rows, key=key).where("not kept").select(F.col("row_key").alias(key)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of nearly equal documents."""
    rows, key = with_row_key(docs)
    return keep_rows(rows, key, near_duplicates(rows, key=key).where("not kept").select(F.col("row_key").alias(key)))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten words in a row with a benchmark item."""
    rows, key = with_row_key(docs)
    found = contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=key)
    return keep_rows(rows, key, found.where("contaminated").select(F.col("row_key").alias(key)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` of a folder to packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
