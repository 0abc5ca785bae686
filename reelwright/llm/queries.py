"""The corpus operators applied to the tables of a folder, one function each.

Every function reads its whole table from ``sf_dir`` and returns its full
result, with texts, spans and token ids condensed to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.contamination import contamination
from reelwright.llm.exact_duplicates import exact_duplicates
from reelwright.llm.importance import resample
from reelwright.llm.language import identify_language, language_samples
from reelwright.llm.language_model import score_texts
from reelwright.llm.near_duplicates import near_duplicates
from reelwright.llm.packing import pack_documents
from reelwright.llm.personal_data import KINDS, personal_data
from reelwright.llm.quality import score_quality
from reelwright.llm.rows import with_row_key
from reelwright.llm.simhash import similar_fingerprints
from reelwright.llm.url_filter import Rule, judge_urls


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def lot(id_col: str, lots: int) -> Column:
    """The share of the documents that a row falls in, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % lots


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = pack_documents(read(spark, sf_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages of at least ten words in every document."""
    return contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")).drop("row_key")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of nearly equal documents of every document, from a similarity of 0.85 on."""
    return near_duplicates(read(spark, sf_dir, "documents"), percent=85).drop("row_key")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labels."""
    docs = read(spark, sf_dir, "documents").withColumn("held_out", lot("doc_id", 4) == 2)
    samples = language_samples(docs.where("not held_out"))
    return identify_language(docs, samples, keep=("doc_id", "held_out"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal documents of every document."""
    return exact_duplicates(read(spark, sf_dir, "documents")).drop("row_key")


# Addresses that are always or never taken: verdict, host with its subdomains, beginning of the path.
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the address of every page may be taken."""
    return judge_urls(read(spark, sf_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labels."""
    held_out = lot("doc_id", 4) == 2
    scored = score_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of personal data in every document.

    The counts and ``base_sha256`` cover the strict patterns, ``spans`` also
    what the model adds.
    """
    docs, key = with_row_key(read(spark, sf_dir, "documents"))
    found = personal_data(docs, key).withColumn("name", F.concat_ws(":", "kind", "start", "end")) \
        .withColumn("place", F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")), "name"))
    counts = [F.count_if(F.col("strict") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    by_doc = found.groupBy(F.col("key").alias(key)).agg(
        *counts, F.sort_array(F.collect_list(F.when(F.col("strict"), F.col("place")))).alias("base"),
        F.sort_array(F.collect_list("place")).alias("all"))
    return docs.select(key, "doc_id").join(by_doc, key, "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in KINDS),
        F.sha2(F.coalesce(F.array_join("base.name", ","), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.array_join("all.name", ","), F.lit("")).alias("spans"))


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a model of four fifths of them."""
    docs, key = with_row_key(read(spark, sf_dir, "documents"))
    held_out = lot("doc_id", 5) == 1
    scored = score_texts(docs, key, ~held_out).withColumnRenamed("key", key)
    return docs.select(key, "doc_id", held_out.alias("held_out")).join(scored, key).drop(key)


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of documents with close fingerprints of every document."""
    found = similar_fingerprints(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resample(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")).drop("row_key")
