"""Source readers: the catalogue CSV dialect and the command-line job."""

import os

from pyspark.sql import functions as F

from reelwright.sources.tables import CATALOG_COLUMNS, read_catalog_csv, read_ratings_csv
from tests.helpers import write_catalog, write_ratings, write_wiki
from tests.test_film_job import RATINGS, _catalog, _wiki


def test_catalog_csv_round_trip(spark, scratch):
    # Made-up catalogue text with quotes, commas, newlines and Unicode.
    rows = [{"id": "1", "imdb_id": "tt0000001", "budget": "0", "release_date": "2000-01-01",
             "overview": 'A "quoted" line,\nthen a second line', "title": "Ça va"},
            {"id": "2", "imdb_id": None, "budget": "5", "release_date": None, "overview": None}]
    write_catalog(spark, scratch, rows)
    original = spark.read.parquet(os.path.join(scratch, "catalog_films.parquet"))
    path = os.path.join(scratch, "catalog.csv")
    original.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    back = read_catalog_csv(spark, path)
    assert back.columns == CATALOG_COLUMNS
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_ratings_csv(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,11,4.0,100\n,12,3.5,200\n")
    rows = [tuple(r) for r in read_ratings_csv(spark, path).orderBy("rated_at").collect()]
    assert rows == [(1, 11, 4.0, 100), (None, 12, 3.5, 200)]


def test_command_line_job(spark, scratch):
    from reelwright.__main__ import main

    write_wiki(spark, scratch, _wiki())
    write_catalog(spark, scratch, _catalog())
    write_ratings(spark, scratch, RATINGS)
    report = main([scratch, os.path.join(scratch, "films"), os.path.join(scratch, "ratings")])
    assert report["films_rows"] == 2 and report["ratings_rows"] == 4
    assert spark.read.parquet(os.path.join(scratch, "ratings")).agg(F.sum("rated_at")).first()[0] == 1000
