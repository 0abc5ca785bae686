"""The film table kept current as pages are scraped, and films' popularity and scores as ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelwright.plans import films, rules
from reelwright.session import fresh_location, materialize
from reelwright.sources.tables import WIKI, read_catalog, read_table
from reelwright.streaming.folded import FoldedTable, keep_current
from reelwright.streaming.jobs import table_files

ARRIVALS = "rating_arrivals"
TOP = 10


def arriving_rows(spark: SparkSession, sf_dir: str, name: str, files_per_batch: int) -> DataFrame:
    """A table of a folder as a stream of its files."""
    source, pattern = table_files(spark, sf_dir, name)
    reader = spark.readStream.schema(read_table(spark, sf_dir, name).schema).option("maxFilesPerTrigger", files_per_batch)
    return (reader.option("pathGlobFilter", pattern) if pattern else reader).parquet(source)


# ---------------------------------------------------------------- film pages

def first_pages(rows: DataFrame) -> DataFrame:
    """The film rows of the page with the smallest ``ord`` of each imdb id."""
    place = F.rank().over(Window.partitionBy("imdb_id").orderBy("ord"))
    return rows.withColumn("_place", place).where("_place = 1").drop("_place")


def stream_film_pages(spark: SparkSession, sf_dir: str, table: str | None = None, checkpoint: str | None = None,
                      available_now: bool = True, files_per_batch: int = 16, fold_every: int = 16) -> DataFrame:
    """Keep the film table current while scraped pages arrive in any order.

    A batch parses only its own pages and joins them to the catalogue, which
    is typed once at the start. If a page turns up that stands before the one
    a film was made from, its rows replace that film's. Sparse fields are not
    tested, since the first pages can't tell.
    """
    table = table or fresh_location(spark, "film-pages-stream")
    catalog = materialize(films.clean_catalog_films(read_catalog(spark, sf_dir)))

    def film_rows(batch: DataFrame) -> DataFrame:
        pages = materialize(films.clean_wiki_films(spark, batch, check_sparse=False))
        rows = films.resolve_films(films.wiki_catalog_matches(pages, catalog))
        return rows.join(pages.select("imdb_id", "ord"), "imdb_id").select(*rules.FILM_COLUMNS, "ord")

    nothing = film_rows(read_table(spark, sf_dir, WIKI).limit(0))
    current = FoldedTable(spark, table, nothing.schema, first_pages, fold_every)
    keep_current(current, arriving_rows(spark, sf_dir, WIKI, files_per_batch), film_rows,
                 checkpoint or f"{table}-checkpoint", available_now)
    return current.read().drop("ord")


# ---------------------------------------------------------------- monthly trends

MONTHLY = "month date, movie_id bigint, ratings bigint, valued bigint, stars double"


def monthly_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month", "movie_id").agg(*(F.sum(c).alias(c) for c in ("ratings", "valued", "stars")))


def monthly_counts(ratings: DataFrame) -> DataFrame:
    """Ratings of each film in the month they were given, how many have a value, and the sum of these."""
    month = F.trunc(F.timestamp_seconds("rated_at"), "month").alias("month")
    return ratings.where("user_id is not null").groupBy(month, "movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("valued"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("stars"))


def stream_monthly_film_trends(spark: SparkSession, sf_dir: str, table: str | None = None, checkpoint: str | None = None,
                               available_now: bool = True, files_per_batch: int = 16, fold_every: int = 16) -> DataFrame:
    """The ten films rated most often in each month, while ratings stream in.

    However late a rating arrives, it is added to the month in which it was
    given, so earlier months are corrected. A batch writes only the counts of
    the months and films that it touches.
    """
    table = table or fresh_location(spark, "monthly-trends-stream")
    current = FoldedTable(spark, table, MONTHLY, monthly_sums, fold_every)
    keep_current(current, arriving_rows(spark, sf_dir, ARRIVALS, files_per_batch), monthly_counts,
                 checkpoint or f"{table}-checkpoint", available_now)
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("ratings"), "movie_id"))
    return current.read().withColumn("rank", rank).where(F.col("rank") <= TOP).select(
        "month", "rank", "movie_id", "ratings", F.try_divide("stars", "valued").alias("mean_rating"))


# ---------------------------------------------------------------- current votes

VOTES = "user_id bigint, movie_id bigint, vote struct<rated_at:bigint,arrived_at:bigint,arrival_seq:bigint,rating:double>"


def latest_votes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "movie_id").agg(F.max("vote").alias("vote"))


def given_votes(ratings: DataFrame) -> DataFrame:
    """Each user's latest vote per film among some ratings; of votes given at once the last to arrive counts."""
    vote = F.struct("rated_at", "arrived_at", "arrival_seq", "rating").alias("vote")
    return latest_votes(ratings.where("user_id is not null and rating is not null").select("user_id", "movie_id", vote))


def stream_current_votes(spark: SparkSession, sf_dir: str, table: str | None = None, checkpoint: str | None = None,
                         available_now: bool = True, files_per_batch: int = 16, fold_every: int = 16) -> DataFrame:
    """Voters and mean vote of each film, counting only every user's latest vote, while ratings stream in.

    The table holds the latest vote of each user and film, so a newer one
    replaces it, and one that arrives late but was given before it changes
    nothing. However late that is, no vote has to be kept in memory for it.
    """
    table = table or fresh_location(spark, "current-votes-stream")
    current = FoldedTable(spark, table, VOTES, latest_votes, fold_every)
    keep_current(current, arriving_rows(spark, sf_dir, ARRIVALS, files_per_batch), given_votes,
                 checkpoint or f"{table}-checkpoint", available_now)
    return current.read().groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("voters"), F.avg("vote.rating").alias("mean_rating"))


# ---------------------------------------------------------------- expected-result SQL

MONTHLY_FILM_TRENDS_SQL = f"""
WITH counts AS (
    SELECT date_trunc('month', to_timestamp(rated_at) AT TIME ZONE 'UTC')::DATE AS "month", movie_id,
           count(*) AS ratings, avg(rating) AS mean_rating
    FROM rating_arrivals WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT "month", (row_number() OVER most)::INT AS "rank", movie_id, ratings, mean_rating
FROM counts
WINDOW most AS (PARTITION BY "month" ORDER BY ratings DESC, movie_id)
QUALIFY row_number() OVER most <= {TOP}
"""

CURRENT_VOTES_SQL = """
WITH votes AS (
    SELECT movie_id, rating FROM rating_arrivals WHERE user_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, arrived_at DESC, arrival_seq DESC) = 1)
SELECT movie_id, count(*) AS voters, avg(rating) AS mean_rating FROM votes GROUP BY movie_id
"""
