"""Who and what the films of the film table are linked with: names by relation, and careers of people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.listed import record_names
from reelwright.plans.film_jobs import reconcile_film_sources
from reelwright.session import fresh_location
from reelwright.sources.tables import read_ratings

# Film columns that hold records as text, one record, and names.
RECORD_LISTS = ["genres", "production_companies", "production_countries", "spoken_languages"]
SINGLE_RECORD = "belongs_to_collection"
NAME_LISTS = ["country", "distributor", "producers", "director", "starring", "cinematography", "editors", "writers",
              "composers", "based_on"]
ROLES = ["director", "writers", "producers", "starring", "composers", "cinematography", "editors"]


def named(relation: str, names: F.Column) -> F.Column:
    """Pairs of ``relation`` and each name; none for NULL."""
    pairs = F.transform(names, lambda name: F.struct(F.lit(relation).alias("relation"), name.alias("name")))
    return F.coalesce(pairs, F.array().cast("array<struct<relation:string,name:string>>"))


def film_relations(spark: SparkSession, sf_dir: str, links_table: str | None = None) -> DataFrame:
    """Link every film with its genres, companies, countries, languages, collection and people.

    Writes a new table with one folder per relation, so a query on one
    relation reads only that, and returns it. Repeated films and names give one
    row; cells that hold no well-formed records give none.
    """
    table = links_table or fresh_location(spark, "film-links")
    links = F.concat(*[named(c, record_names(F.col(c))) for c in RECORD_LISTS],
                     named(SINGLE_RECORD, record_names(F.col(SINGLE_RECORD), single=True)),
                     *[named(c, F.col(c)) for c in NAME_LISTS])
    rows = reconcile_film_sources(spark, sf_dir).select("kaggle_id", F.inline(links)).where("name is not null").distinct()
    rows.write.partitionBy("relation").parquet(table)
    return spark.read.schema("kaggle_id bigint, name string, relation string").parquet(table) \
        .select("kaggle_id", "relation", "name")


def people_careers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Films, years and ratings of everyone credited in the film table, by role.

    Ratings are summed per film before they meet the people, so a film with
    very many ratings is one row by then.
    """
    credits = F.concat(*[named(role, F.col(role)) for role in ROLES])
    made = (reconcile_film_sources(spark, sf_dir)
            .select("kaggle_id", F.year("release_date").alias("year"), F.inline(credits)).where("name is not null")
            .groupBy("name", "relation", "kaggle_id").agg(F.min("year").alias("first"), F.max("year").alias("last")))
    rated = read_ratings(spark, sf_dir).where("user_id is not null and rating is not null") \
        .groupBy(F.col("movie_id").alias("kaggle_id")).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    return made.join(rated, "kaggle_id", "left").groupBy(F.col("name").alias("person"), F.col("relation").alias("role")).agg(
        F.count("kaggle_id").alias("films"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"), F.try_divide(F.sum("stars"), F.sum("n")).alias("mean_rating"))
