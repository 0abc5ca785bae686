"""The film job end to end on a hand-built set of sources (all made up)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelwright.functions import casts
from reelwright.plans import film_jobs, rules
from reelwright.sources import sinks
from tests.helpers import write_catalog, write_ratings, write_wiki

EVERY_FIELD = {"Country": "X", "Distributor": "D", "Producer(s)": "P", "Starring": ["S1", "S2"],
               "Cinematography": "C", "Editor(s)": "E", "Writer(s)": "W", "Composer(s)": "M",
               "Based on": "B", "Language": ["English", "French"], "Production company(s)": "PC"}


def _wiki():
    base = {"url": "https://w/1", "year": 1996, "title": "One"}
    return [
        {**base, **EVERY_FIELD, "imdb_link": "https://i/title/tt0000001/", "Directed by": "Dir",
         "Budget": "$10–12 million", "Box office": "$30 million", "Running time": "1 hour 30 minutes",
         "Release date": "July 14, 1996"},
        {**base, "imdb_link": "https://i/title/tt0000001/", "Director": "Dir", "Budget": "$1 million"},
        {"url": "https://w/3", "year": 2006, "title": "Three", "imdb_link": "https://i/title/tt0000002/",
         "Director": "Dir", "Budget": "Unknown", "Box office": "$1,500,000", "Running time": "95 minutes",
         "Release date": "2006"},
        {"url": "https://w/4", "imdb_link": "https://i/title/tt0000003/", "Director": "Dir",
         "No. of episodes": 10},
        {"url": "https://w/5", "imdb_link": "https://i/title/tt0000004/"},
        {"url": "https://w/6", "title": "Six", "imdb_link": "https://i/title/tt0000005/", "Director": "Dir"},
    ]


def _catalog():
    return [
        {"id": "11", "imdb_id": "tt0000001", "budget": "0", "revenue": "0", "runtime": "0",
         "release_date": "1996-07-14", "title": "One K"},
        {"id": "12", "imdb_id": "tt0000002", "budget": "0", "revenue": "2000000", "runtime": None,
         "release_date": "1953-08-05", "title": "Three K"},
        {"id": "13", "imdb_id": "tt0000003", "budget": "5", "revenue": "5", "runtime": "5",
         "release_date": "2000-01-01"},
        {"id": "15", "imdb_id": "tt0000005", "adult": "True", "budget": "5", "revenue": "5",
         "runtime": "5", "release_date": "2000-01-01"},
        {"id": "bad", "imdb_id": None, "adult": "stray text", "budget": "bad", "popularity": None},
    ]


RATINGS = [(1, 11, 4.0, 100), (2, 11, 4.0, 200), (3, 11, 0.5, 300), (1, 99, 5.0, 400)]


@pytest.fixture()
def sources(spark, scratch):
    write_wiki(spark, scratch, _wiki())
    write_catalog(spark, scratch, _catalog())
    write_ratings(spark, scratch, RATINGS)
    return scratch


def test_films_with_rating_counts(spark, sources):
    df = film_jobs.films_with_rating_counts(spark, sources)
    assert df.columns == rules.FILM_COLUMNS + ["rating_0_5", "rating_4_0", "rating_5_0"]
    rows = {r.kaggle_id: r for r in df.collect()}
    assert set(rows) == {11, 12}
    one, three = rows[11], rows[12]
    assert (one.runtime, one.budget, one.revenue) == (90.0, 12000000.0, 30000000.0)
    assert (one.rating_0_5, one.rating_4_0, one.rating_5_0) == (1, 2, 0)
    assert (three.runtime, three.budget, three.revenue) == (None, None, 2000000.0)
    assert (three.rating_0_5, three.rating_4_0, three.rating_5_0) == (0, 0, 0)
    assert one.title == "One K" and one.wikipedia_url == "https://w/1"
    assert one.starring == ["S1", "S2"] and one.director == ["Dir"]
    assert three.release_date == dt.date(1953, 8, 5)


def test_date_conflicts_listed_and_dropped(spark, sources):
    conflicts = film_jobs.date_conflict_matches(spark, sources).collect()
    assert [(r.kaggle_id, r.release_date_wiki) for r in conflicts] == [(12, dt.date(2006, 1, 1))]
    kept = film_jobs.drop_date_conflicts(spark, sources).select("kaggle_id").collect()
    assert [r.kaggle_id for r in kept] == [11]


def test_wiki_catalog_matches_columns_and_suffixes(spark, sources):
    m = film_jobs.wiki_catalog_matches(spark, sources)
    assert {"title_wiki", "title_kaggle", "budget_wiki", "budget_kaggle",
            "release_date_wiki", "release_date_kaggle"} <= set(m.columns)
    assert m.columns.count("imdb_id") == 1 and m.count() == 2


def test_catalog_typing_and_validation(spark, sources):
    typed = film_jobs.clean_catalog_films(spark, sources)
    assert typed.count() == 3 and "adult" not in typed.columns
    reasons = [(r.id, r.reason) for r in film_jobs.catalog_row_validation(spark, sources).collect()]
    assert reasons == [("bad", "adult")]


def test_catalog_typing_fails_on_null_budget(spark, scratch):
    write_catalog(spark, scratch, [{"id": "1", "budget": None, "release_date": "2000-01-01"}])
    with pytest.raises(Exception, match="budget"):
        film_jobs.clean_catalog_films(spark, scratch).collect()
    assert [r.reason for r in film_jobs.catalog_row_validation(spark, scratch).collect()] == ["budget"]


def test_load_films_table_fails_the_second_time(spark, sources, scratch):
    target = f"{scratch}/out/films"
    first = film_jobs.load_films_table(spark, sources, target)
    assert first.count() == 2
    with pytest.raises(Exception):
        film_jobs.load_films_table(spark, sources, target)
    assert spark.read.parquet(target).count() == 2


def test_ratings_append_doubles_on_rerun(spark, sources, scratch):
    target = f"{scratch}/out/ratings"
    audit = film_jobs.load_ratings_table(spark, sources, target).first()
    assert (audit.rows_read, audit.rows_written) == (4, 4) and audit.seconds >= 0
    film_jobs.load_ratings_table(spark, sources, target)
    assert spark.read.parquet(target).count() == 8


def test_whole_job_and_reload(spark, sources, scratch):
    films_t, ratings_t = f"{scratch}/out/f", f"{scratch}/out/r"
    report = film_jobs.run_film_catalog_etl(spark, sources, films_t, ratings_t)
    assert report["films_rows"] == 2 and report["ratings_rows"] == 4
    with pytest.raises(Exception):
        film_jobs.run_film_catalog_etl(spark, sources, films_t, ratings_t)
    reloaded = film_jobs.reload_film_tables(spark, sources, films_t, ratings_t)
    assert reloaded.count() == 2
    assert spark.read.parquet(ratings_t).count() == 4


def test_resume_after_partial_load(spark, scratch):
    rows = [(i % 7, i % 5, 0.5 * (1 + i % 10), i) for i in range(200)] + [(1, 1, 4.0, 5)] * 3
    write_ratings(spark, scratch, rows, files=4)
    target = f"{scratch}/out/resumable"
    first = film_jobs.resume_ratings_load(spark, scratch, target, pieces=4, max_pieces=2)
    assert first.count() < len(rows)
    # A stop in the middle of the third piece: some of its rows are on disk,
    # its marker is not. The restart must rewrite it, not add to it.
    spark.createDataFrame(rows[:5], "user_id bigint, movie_id bigint, rating double, rated_at bigint") \
        .write.parquet(f"{target}/data/piece=000002")
    done = film_jobs.resume_ratings_load(spark, scratch, target, pieces=4)
    again = film_jobs.resume_ratings_load(spark, scratch, target, pieces=4)
    want = sorted(rows)
    assert sorted(tuple(r) for r in done.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want


def test_analysis_variant_collapses_box_office_ranges(spark, scratch):
    pages = _wiki()
    pages[0] = {**pages[0], "Box office": "$10–12 million"}
    write_wiki(spark, scratch, pages)
    write_catalog(spark, scratch, _catalog())
    out = film_jobs.analysis_film_table(spark, scratch, f"{scratch}/out/nb")
    rows = {r.kaggle_id: r for r in out.collect()}
    assert set(rows) == {11} and rows[11].revenue == 12000000.0


def test_resume_survives_a_half_written_plan_and_spaces_in_the_path(spark, scratch):
    rows = [(i, i % 5, 4.0, i) for i in range(40)]
    folder = f"{scratch}/with space"
    write_ratings(spark, folder, rows, files=3)
    target = f"{scratch}/out/resumable"
    # What a stop while writing the plan leaves: a part file under another name.
    os.makedirs(target)
    with open(f"{target}/._pieces.json.part", "w") as file:
        file.write("[[")
    film_jobs.resume_ratings_load(spark, folder, target, pieces=3, max_pieces=1)
    done = film_jobs.resume_ratings_load(spark, folder, target, pieces=3)
    assert sorted(tuple(r) for r in done.collect()) == rows


def test_reload_refuses_columns_that_the_table_lacks(spark, scratch):
    old = spark.createDataFrame([(1, 2)], "a int, b int")
    old.write.parquet(f"{scratch}/t")
    assert sinks.reload_table(spark.createDataFrame([(3, 4), (5, 6)], "a int, b int"), f"{scratch}/t") == 2
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect())) == [(3, 4), (5, 6)]
    with pytest.raises(ValueError, match="c"):
        sinks.reload_table(spark.createDataFrame([(1, 2, 3)], "a int, b int, c int"), f"{scratch}/t")


def test_integer_text_is_strict(spark):
    rows = spark.createDataFrame([("12",), ("-3",), ("12\n",), ("9" * 20,), ("1.0",)], "t string")
    got = [r[0] for r in rows.select(casts.is_integer_text(rows["t"])).collect()]
    assert got == [True, True, False, False, False]


def test_lists_become_json_text(spark):
    rows = spark.createDataFrame([(["a", 'é "b"'], "x"), ([], None), (None, "y")], "names array<string>, other string")
    assert [tuple(r) for r in film_jobs.lists_as_text(rows).collect()] == [('["a","é \\"b\\""]', "x"), ("[]", None), (None, "y")]


def test_film_database_rows(spark, small_dir):
    """Without a database named, the rows are those of the film job, their lists readable again."""
    want = film_jobs.films_with_rating_counts(spark, small_dir)
    got = film_jobs.load_film_database(spark, small_dir)
    back = got.select(*[F.from_json(c, "array<string>").alias(c) if t.startswith("array") else F.col(c) for c, t in want.dtypes])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))
