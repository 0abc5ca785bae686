"""Links, careers, scores, searches and loads of unclean sources, against plain versions."""

import ast
import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.operators import ordered
from reelwright.operators.ordered import with_sums_before
from reelwright.plans import film_jobs, film_links, search
from tests.helpers import write_catalog, write_wiki


def test_links_of_every_film(spark, sf_dir, scratch):
    got = film_links.film_relations(spark, sf_dir, f"{scratch}/links").collect()
    want = set()
    for film in film_jobs.reconcile_film_sources(spark, sf_dir).collect():
        for column in film_links.RECORD_LISTS + [film_links.SINGLE_RECORD]:
            records = ast.literal_eval(film[column] or "[]")
            for record in [records] if isinstance(records, dict) else records:
                want.add((film.kaggle_id, column, record["name"]))
        want |= {(film.kaggle_id, c, name) for c in film_links.NAME_LISTS for name in film[c] or [] if name is not None}
    assert sorted(map(tuple, got)) == sorted(want) and want
    assert sorted(n for n in os.listdir(f"{scratch}/links") if "=" in n) == sorted({f"relation={r[1]}" for r in want})


def test_careers(spark, sf_dir):
    stars = defaultdict(list)
    for r in spark.read.parquet(f"{sf_dir}/film_ratings.parquet").where("user_id is not null and rating is not null").collect():
        stars[r.movie_id].append(r.rating)
    made = defaultdict(lambda: defaultdict(set))
    for film in film_jobs.reconcile_film_sources(spark, sf_dir).collect():
        for role in film_links.ROLES:
            for name in film[role] or []:
                if name is not None:
                    made[name, role][film.kaggle_id].add(film.release_date and film.release_date.year)
    got = {(r.person, r.role): r for r in film_links.people_careers(spark, sf_dir).collect()}
    assert set(got) == set(made) and made
    for key, films in made.items():
        years = {y for ys in films.values() for y in ys} - {None}
        given = [s for f in films for s in stars[f]]
        r = got[key]
        assert (r.films, r.first_year, r.last_year, r.ratings) == (
            len(films), min(years, default=None), max(years, default=None), len(given))
        assert r.mean_rating == (pytest.approx(sum(given) / len(given)) if given else None)


def test_sums_before_in_groups_of_many_stretches(spark):
    rng = random.Random(2)
    rows = [("a" if k % 5 else "b", k, rng.randint(0, 9)) for k in range(3000)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "g string, k int, v int")
    sums, want = defaultdict(int), {}
    for g, k, v in rows:
        want[k] = sums[g]
        sums[g] += v
    assert {r.k: r.v for r in with_sums_before(df, ["g"], ["v"], df.k).collect()} == want


def test_larger_tables_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS", 100)
    df = spark.range(1000).selectExpr("id % 2 as g", "id as k", "1 as v")
    known = with_sums_before(df, ["g"], ["v"], df.k)
    assert sorted((r.k, r.v) for r in known.collect()) == [(k, k // 2) for k in range(1000)]
    rows = known.groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) > 4 and max(r["count"] for r in rows) < 500


def test_search(spark, scratch):
    write_catalog(spark, scratch, [
        {"id": "1", "title": "CAFÉ Σίσυφος", "original_title": "Café Σίσυφος", "overview": "The night, the night"},
        {"id": "1", "title": "CAFÉ Σίσυφος", "original_title": None}, {"id": "2", "title": "The Cafe", "original_title": "The Cafe"},
        {"id": "3", "title": "The Night", "original_title": None}, {"id": "4", "title": "The", "adult": "True"}])
    index = search.film_search_index(spark, scratch)
    rows = {(r.term, r.film_id): r for r in index.collect()}
    assert rows["café", 1].occurrences == 2 and rows["cafe", 2].occurrences == 1 and rows["σίσυφοσ", 1].occurrences == 2
    assert rows["the", 1].weight == 0 and not any(film == 4 for _, film in rows)
    assert [r.film_id for r in search.search_films(index, "Night cafe").collect()] == [2, 1, 3]
    assert search.search_films(index, "nothing?").count() == 0


def test_unclean_sources(spark, small_dir, scratch):
    pages = [json.loads(r.body) for r in spark.read.parquet(f"{small_dir}/wiki_films.parquet").orderBy("ord").collect()]
    catalog = [r.asDict() for r in spark.read.parquet(f"{small_dir}/catalog_films.parquet").collect()]
    good = [r for r in catalog if r["adult"] in ("True", "False")]
    # Made up: pages and catalogue rows that can't be read.
    spoilt = [("id", "7x"), ("id", "9" * 20), ("budget", None), ("budget", "9" * 20), ("popularity", "high"), ("release_date", "2001-02-30")]
    bad = [{**good[0], "adult": "False", column: value} for column, value in spoilt]
    write_wiki(spark, scratch, ["{", "[1]", "", "null", *pages])
    write_catalog(spark, scratch, bad + catalog)
    ratings = spark.read.parquet(f"{small_dir}/film_ratings.parquet")
    ratings.write.parquet(f"{scratch}/film_ratings.parquet")
    tables = [f"{scratch}/{n}" for n in ("films", "ratings", "quarantine")]
    got = {(r.source, r.reason): r.rows for r in film_jobs.load_unclean_sources(spark, scratch, *tables).collect()}
    flags = len(catalog) - len(good)
    assert got == {("wiki_films", "json"): 4, ("wiki_films", "none"): len(pages), ("catalog_films", "id"): 2,
                   ("catalog_films", "budget"): 2, ("catalog_films", "popularity"): 1, ("catalog_films", "release_date"): 1,
                   ("catalog_films", "none"): len(good), ("film_ratings", "none"): ratings.count(),
                   **({("catalog_films", "adult"): flags} if flags else {})}
    loaded, want = spark.read.parquet(tables[0]), film_jobs.films_with_rating_counts(spark, small_dir)
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(tables[1]).count() == ratings.count()
    kept = spark.read.parquet(tables[2])
    assert [r.body for r in kept.where("reason = 'json'").orderBy("ord").collect()] == ["{", "[1]", "", "null"]
    assert kept.where("source = 'catalog_films'").count() == len(bad) + flags
    with pytest.raises(FileExistsError):
        film_jobs.load_unclean_sources(spark, scratch, *tables)
