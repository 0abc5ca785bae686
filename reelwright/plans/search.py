"""A word index of the catalogue, and searches in it."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelwright.functions import casts
from reelwright.plans import films
from reelwright.session import fresh_location, materialize
from reelwright.sources.tables import read_catalog

SEARCHED = ["title", "original_title", "tagline", "overview"]


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Letters and their accents as one character where there is one (NFC), which Spark has no function for."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def terms(text: F.Column) -> F.Column:
    """The words of a composed text in lower case: runs of letters, marks and digits."""
    return F.regexp_extract_all(F.translate(F.lower(text), "ς", "σ"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def film_search_index(spark: SparkSession, sf_dir: str, index: str | None = None) -> DataFrame:
    """How often each film has each word, and how much that says about the film.

    ``weight`` is the number of occurrences times the logarithm of all films to
    those with the word. The index is stored in the order of its words, so a
    search reads only the stretches that may hold its own; the films of a very
    frequent word spread over several files.
    """
    rows = films.catalog_not_adult(read_catalog(spark, sf_dir)).where(casts.is_integer_text(F.col("id"))) \
        .select(F.col("id").try_cast("bigint").alias("film_id"), *SEARCHED)
    total = rows.agg(F.count_distinct("film_id")).first()[0]
    texts = rows.select("film_id", F.explode(F.array(*SEARCHED)).alias("text")).where("text is not null").distinct()
    found = materialize(texts.select("film_id", F.explode(terms(composed("text"))).alias("term"))
                        .groupBy("term", "film_id").agg(F.count(F.lit(1)).alias("occurrences")))
    spread = found.groupBy("term").agg(F.count(F.lit(1)).alias("films"))
    path = index or fresh_location(spark, "film-search")
    (found.join(spread, "term")
     .select("term", "film_id", "occurrences", (F.col("occurrences") * F.log(F.lit(total) / F.col("films"))).alias("weight"))
     .repartitionByRange("term", "film_id").sortWithinPartitions("term", "film_id").write.parquet(path))
    return spark.read.parquet(path)


def search_films(index: DataFrame, words: str, top: int = 10) -> DataFrame:
    """The ``top`` films that the words of a search say most about, the best first."""
    wanted = index.sparkSession.createDataFrame([(unicodedata.normalize("NFC", words),)], "words string") \
        .select(terms(F.col("words"))).first()[0]
    return index.where(F.col("term").isin(wanted)).groupBy("film_id").agg(F.sum("weight").alias("score")) \
        .orderBy(F.desc("score"), "film_id").limit(top)


# ---------------------------------------------------------------- expected-result SQL

FILM_SEARCH_INDEX_SQL = f"""
WITH films AS (SELECT id::BIGINT AS film_id, {", ".join(SEARCHED)} FROM catalog_films WHERE adult = 'False'),
texts AS ({" UNION ".join(f"SELECT film_id, {c} AS text FROM films WHERE {c} IS NOT NULL" for c in SEARCHED)}),
words AS (SELECT film_id, unnest(regexp_extract_all(replace(lower(nfc_normalize(text)), 'ς', 'σ'),
                                                    '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS term FROM texts),
found AS (SELECT term, film_id, count(*) AS occurrences FROM words GROUP BY ALL)
SELECT term, film_id, occurrences,
       occurrences * ln((SELECT count(DISTINCT film_id) FROM films) / count(*) OVER (PARTITION BY term)) AS weight
FROM found
"""
