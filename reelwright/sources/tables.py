"""Readers for the three film sources as they arrive.

Each source is a Parquet table in one folder: ``wiki_films`` (scraped pages,
one JSON object per row with its file position), ``catalog_films`` (the
catalogue CSV with every column kept as text) and ``film_ratings`` (user
ratings, the large fact table). CSV readers are provided for the same data
in its original form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIKI = "wiki_films"
CATALOG = "catalog_films"
RATINGS = "film_ratings"

# The catalogue's columns in file order, all read as text.
CATALOG_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries",
    "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "title", "video", "vote_average", "vote_count",
]

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A source table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_wiki(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WIKI)


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOG)


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RATINGS)


# Cells that mean a missing value in the CSV files.
NULL_TEXTS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"]


def read_csv_texts(spark: SparkSession, path: str, columns: list[str], multi_line: bool) -> DataFrame:
    """A CSV file with a header as text columns; ``NULL_TEXTS``, quoted or not, are NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", multi_line)
            .option("escape", '"').option("mode", "FAILFAST").csv(path))
    return rows.select(*[F.when(~F.col(c).isin(NULL_TEXTS), F.col(c)).alias(c) for c in columns])


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue CSV with a header, every column as text.

    Quoted fields may span lines and use doubled quotes, so the reader runs in
    multi-line mode, where one task reads each file.
    """
    return read_csv_texts(spark, path, CATALOG_COLUMNS, multi_line=True)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings CSV (userId, movieId, rating, timestamp), splittable; fails on text that is no number."""
    rows = read_csv_texts(spark, path, RATINGS_SCHEMA.names, multi_line=False)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA])
