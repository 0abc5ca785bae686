"""Reports on pages, genres and late ratings, and the job over the original files, against plain versions."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from reelwright.operators.ordered import with_rank
from reelwright.plans import film_jobs, wiki_reports
from reelwright.sources.tables import read_catalog_csv
from tests.helpers import write_catalog, write_ratings, write_wiki
from tests.test_film_job import RATINGS, _catalog, _wiki


def test_rank_over_many_partitions(spark):
    rows = spark.range(0, 5000, numPartitions=7).selectExpr("id", "id * 7919 % 5000 as v")
    assert {r.v: r["rank"] for r in with_rank(rows, rows.v.desc()).collect()} == {v: 5000 - v for v in range(5000)}


def test_page_outcomes(spark, scratch):
    link = "https://www.imdb.com/title/tt000000{}/"
    write_wiki(spark, scratch, [
        {"imdb_link": link.format(1)}, {"Director": "a"}, {"Directed by": None, "imdb_link": link.format(1), "No. of episodes": 1},
        {"Director": "a", "imdb_link": "none"}, {"Director": "a", "imdb_link": link.format(1)},
        {"Directed by": "b", "imdb_link": link.format(1)}, {"Director": "a", "imdb_link": link.format(2)},
        {"Director": "a", "imdb_link": link.format(3)}])
    write_catalog(spark, scratch, [{"id": "1", "imdb_id": "tt0000001"}, {"id": "2", "imdb_id": "tt0000001"},
                                   {"id": "3", "imdb_id": "tt0000003", "adult": "True"}, {"id": "4", "imdb_id": None}])
    got = [(r.outcome, r.film_rows) for r in wiki_reports.scraped_page_outcomes(spark, scratch).orderBy("ord").collect()]
    assert got == [("no director", 0), ("no link", 0), ("episodes", 0), ("no id", 0), ("in film table", 2),
                   ("repeated page", 0), ("not in catalogue", 0), ("not in catalogue", 0)]


def test_page_outcomes_add_up_to_the_film_table(spark, sf_dir):
    total = wiki_reports.scraped_page_outcomes(spark, sf_dir).agg({"film_rows": "sum"}).first()[0]
    assert total == film_jobs.reconcile_film_sources(spark, sf_dir).count()


def test_genres_by_year(spark, scratch):
    drama, other = "{'id': 18, 'name': 'Drama'}", "{'id': 5, 'name': \"Children's\"}"
    write_catalog(spark, scratch, [
        {"id": "1", "genres": f"[{drama}, {other}]"}, {"id": "1", "genres": f"[{drama}]"}, {"id": "2", "genres": f"[{drama}]"},
        {"id": "3", "genres": f"[{drama}, 5]"}, {"id": "x", "genres": f"[{drama}]"}, {"id": "4", "genres": None}])
    write_ratings(spark, scratch, [(1, 1, 4.0, 0), (1, 1, 4.0, 0), (2, 2, 1.0, 5), (None, 2, 1.0, 5), (2, 2, None, 5),
                                   (3, 3, 5.0, 5), (3, 1, 5.0, 40_000_000)])
    got = sorted(map(tuple, film_jobs.genre_ratings_by_year(spark, scratch).collect()))
    assert got == [("Children's", 1970, 1, 2, 4.0), ("Children's", 1971, 1, 1, 5.0), ("Drama", 1970, 2, 3, 3.0),
                   ("Drama", 1971, 1, 1, 5.0)]


def test_late_ratings(spark, sf_dir):
    rows = spark.read.parquet(os.path.join(sf_dir, "rating_arrivals.parquet")).orderBy("arrived_at", "arrival_seq").collect()
    days, newest = defaultdict(list), None
    for r in rows:
        day = datetime.fromtimestamp(r.arrived_at, timezone.utc).date()
        days[day].append(max(0, newest - r.rated_at) if newest is not None else 0)
        newest = max(r.rated_at, newest if newest is not None else r.rated_at)
    want = {d: (len(x), sum(v > 0 for v in x), max(x), sorted(x)[-(-99 * len(x) // 100) - 1]) for d, x in days.items()}
    got = {r.arrival_day: r for r in film_jobs.late_rating_share(spark, sf_dir).collect()}
    assert {d: (r.arrivals, r.late, r.max_late_seconds, r.p99_late_seconds) for d, r in got.items()} == want
    assert all(r.late_share == pytest.approx(r.late / r.arrivals) for r in got.values())


def test_job_over_original_files(spark, scratch):
    from reelwright.__main__ import main

    write_wiki(spark, scratch, _wiki())
    write_catalog(spark, scratch, _catalog())
    write_ratings(spark, scratch, RATINGS)
    pages, catalog, ratings = (os.path.join(scratch, n) for n in ("pages.json", "catalog.csv", "ratings.csv"))
    with open(pages, "w", encoding="utf-8") as file:
        json.dump([json.loads(r.body) for r in spark.read.parquet(f"{scratch}/wiki_films.parquet").orderBy("ord").collect()], file)
    spark.read.parquet(f"{scratch}/catalog_films.parquet").toPandas().to_csv(catalog, index=False, na_rep="NaN")
    with open(ratings, "w") as file:
        file.write("userId,movieId,rating,timestamp\n")
        file.writelines(",".join("" if v is None else str(v) for v in r) + "\n" for r in RATINGS)
    main([scratch, f"{scratch}/films", f"{scratch}/ratings"])
    main([pages, catalog, ratings, f"{scratch}/films2", f"{scratch}/ratings2"])
    for table in ("films", "ratings"):
        one, two = (Counter(map(repr, spark.read.parquet(f"{scratch}/{t}").collect())) for t in (table, table + "2"))
        assert one == two and one


def test_catalogue_null_texts(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    # Made-up cells: three ways to write a missing value, and text that only resembles one.
    cells = ["", '"NA"', "null", " NA ", '"a ""b"" \\\r\nc"']
    with open(path, "w", newline="") as file:
        from reelwright.sources.tables import CATALOG_COLUMNS

        file.write(",".join(CATALOG_COLUMNS) + "\n" + ",".join(cells + ["x"] * (len(CATALOG_COLUMNS) - len(cells))) + "\n")
    assert list(read_catalog_csv(spark, path).first())[:5] == [None, None, None, " NA ", 'a "b" \\\r\nc']
