"""Ratings as a stream: load them, keep per-film counts, refresh the films table.

Progress lives in each query's checkpoint folder, so a stopped job restarted
with the same checkpoint continues where it stopped. Sinks are written so
that a micro-batch replayed after a failure produces the same files again:
the Parquet file sink keeps its own commit log, and the tables of counts
overwrite a folder named by the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.reconcile import attach_counts, rating_column_name, rating_counts, rating_pivot
from reelwright.sources.sinks import path_exists
from reelwright.sources.tables import RATINGS_SCHEMA
from reelwright.streaming.folded import FoldedTable, keep_current, run


def ratings_stream(spark: SparkSession, source: str, files_per_batch: int = 16,
                   file_pattern: str | None = None) -> DataFrame:
    """Ratings files arriving in the folder ``source`` read as a stream,
    oldest file first; ``file_pattern`` (a glob on file names) selects the
    ratings files when the folder holds other tables too."""
    reader = (spark.readStream.schema(RATINGS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def stream_ratings_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_batch: int = 16, file_pattern: str | None = None,
                        available_now: bool = True,
                        processing_time: str = "1 minute"):
    """Append arriving ratings to the Parquet table ``target``, exactly once.

    The file sink records every committed batch in the table's metadata log,
    and readers of the table see only committed files, so restarts neither
    lose nor double rows. With ``available_now`` the query processes what
    has arrived and stops; otherwise it keeps running on a timer.
    """
    writer = (ratings_stream(spark, source, files_per_batch, file_pattern).writeStream
              .format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(writer, available_now, processing_time)


def counts_table(spark: SparkSession, target: str, compact_every: int = 16) -> FoldedTable:
    """Ratings per film and star value, as increments that add up."""
    return FoldedTable(spark, target, "movie_id bigint, rating double, count bigint", lambda rows: rows.groupBy(
        "movie_id", "rating").agg(F.sum("count").alias("count")), compact_every)


def stream_rating_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_batch: int = 16, file_pattern: str | None = None,
                         available_now: bool = True, processing_time: str = "1 minute",
                         compact_every: int = 16):
    """Keep exact per-(film, star) counts as ratings arrive.

    Each batch writes the counts of its own ratings, late ones like any other;
    every ``compact_every`` batches they are added up, so readers have few
    folders to read.
    """
    return keep_current(counts_table(spark, target, compact_every),
                        ratings_stream(spark, source, files_per_batch, file_pattern), rating_counts, checkpoint,
                        available_now, processing_time)


def read_rating_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current counts."""
    return counts_table(spark, target).read()


def films_table_exists(spark: SparkSession, table: str) -> bool:
    return path_exists(spark, f"{table}/films/_SUCCESS")


def init_films_table(films: DataFrame, table: str, rating_values: Sequence[float]) -> None:
    """The films table before any rating: every film with all rating counts 0."""
    if films_table_exists(films.sparkSession, table):
        return
    base = films.select(*films.columns, *[F.lit(0).cast("bigint").alias(rating_column_name(v))
                                          for v in rating_values])
    base.write.mode("overwrite").parquet(f"{table}/films")


def film_increments(spark: SparkSession, table: str, names: Sequence[str], compact_every: int = 16) -> FoldedTable:
    """Ratings per film, a column per star value, as increments that add up."""
    return FoldedTable(spark, f"{table}/counts", ", ".join(["movie_id bigint", *(f"{n} bigint" for n in names)]),
                       lambda rows: rows.groupBy("movie_id").agg(*(F.sum(n).alias(n) for n in names)), compact_every)


def read_films_table(spark: SparkSession, table: str) -> DataFrame:
    """The films table as of the last finished batch."""
    films = spark.read.parquet(f"{table}/films")
    names = [c for c in films.columns if c.startswith("rating_")]
    return attach_counts(films.drop(*names), film_increments(spark, table, names).read(), "kaggle_id", "movie_id", names)


def stream_films_rating_refresh(spark: SparkSession, source: str, table: str, checkpoint: str,
                                rating_values: Sequence[float], files_per_batch: int = 16,
                                file_pattern: str | None = None, available_now: bool = True,
                                processing_time: str = "1 minute", compact_every: int = 16):
    """Add arriving ratings to the films table's rating columns.

    Each batch writes only the counts of the films it touches, so its work
    follows the batch, not the size of the films table. ``read_films_table``
    joins their sums to the films; rows are never added or removed and only
    the rating columns change. A rating other than ``rating_values`` fails the
    batch instead of being dropped.
    """
    values = list(rating_values)
    star = F.col("rating")
    checked = F.when(star.isNull() | star.isin(values), star).otherwise(
        F.raise_error(F.concat(F.lit("no rating column for "), star.cast("string"))).cast("double"))
    increments = film_increments(spark, table, [rating_column_name(v) for v in values], compact_every)
    arriving = ratings_stream(spark, source, files_per_batch, file_pattern).where(F.col("user_id").isNotNull())
    return keep_current(increments, arriving, lambda batch: rating_pivot(
        batch.withColumn("rating", checked), values, fill_zero=True), checkpoint, available_now, processing_time)
