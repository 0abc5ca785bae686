"""Streaming jobs over the ratings table's folder, each run until every
arrived file is consumed and then read back. The same functions run
continuously when called with ``available_now=False``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwright.plans import films, rules
from reelwright.session import fresh_location
from reelwright.sources.sinks import is_folder
from reelwright.sources.tables import RATINGS, read_catalog, read_wiki
from reelwright.streaming import ratings as st


def table_files(spark: SparkSession, sf_dir: str, table: str) -> tuple[str, str | None]:
    """The folder to watch for a table's files, and the file name to look for in it.

    A table of several files is a folder of its own, in which every file
    counts. A single file cannot be watched, so its parent is.
    """
    name = f"{table}.parquet"
    return (f"{sf_dir}/{name}", None) if is_folder(spark, f"{sf_dir}/{name}") else (sf_dir, name)


def stream_ratings_load(spark: SparkSession, sf_dir: str, table: str | None = None,
                        checkpoint: str | None = None, available_now: bool = True) -> DataFrame:
    """Load arriving ratings into a table exactly once; return the table."""
    table = table or fresh_location(spark, "ratings-stream")
    checkpoint = checkpoint or f"{table}-checkpoint"
    source, pattern = table_files(spark, sf_dir, RATINGS)
    st.stream_ratings_load(spark, source, table, checkpoint, file_pattern=pattern,
                           available_now=available_now)
    return spark.read.parquet(table)


def stream_rating_counts(spark: SparkSession, sf_dir: str, table: str | None = None,
                         checkpoint: str | None = None, available_now: bool = True) -> DataFrame:
    """Per-film, per-star counts kept current as ratings arrive."""
    table = table or fresh_location(spark, "rating-counts-stream")
    checkpoint = checkpoint or f"{table}-checkpoint"
    source, pattern = table_files(spark, sf_dir, RATINGS)
    st.stream_rating_counts(spark, source, table, checkpoint, file_pattern=pattern,
                            available_now=available_now)
    return st.read_rating_counts(spark, table)


def stream_films_rating_refresh(spark: SparkSession, sf_dir: str, table: str | None = None,
                                checkpoint: str | None = None, available_now: bool = True) -> DataFrame:
    """The films table with its rating columns updated as ratings arrive."""
    table = table or fresh_location(spark, "films-stream")
    checkpoint = checkpoint or f"{table}-checkpoint"
    source, pattern = table_files(spark, sf_dir, RATINGS)
    if not st.films_table_exists(spark, table):
        film_table = films.reconcile_film_sources(spark, read_wiki(spark, sf_dir), read_catalog(spark, sf_dir))
        st.init_films_table(film_table, table, rules.STAR_VALUES)
    st.stream_films_rating_refresh(spark, source, table, checkpoint, rules.STAR_VALUES, file_pattern=pattern,
                                   available_now=available_now)
    return st.read_films_table(spark, table)
