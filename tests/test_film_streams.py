"""Streamed film tables equal their batch versions, however the rows arrive."""

import os
import shutil

import pytest

from reelwright.plans import film_jobs
from reelwright.streaming import films as film_streams

SPLITS = [(1, 1, 1), (3, 1, 2), (5, 2, 2)]


def arrive(spark, table, folder, name, files, first):
    """Writes every row of ``table``, the last ones first, as ``files`` files; only ``first`` of them arrive now."""
    rows = table.toPandas().iloc[::-1].reset_index(drop=True)
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    waiting = []
    for k in range(files):
        path = os.path.join(folder, f"{name}.parquet", f"{k}.parquet")
        rows.iloc[k::files].to_parquet(path if k < first else f"{folder}/{name}-{k}", index=False)
        if k >= first:
            waiting.append((f"{folder}/{name}-{k}", path))
    return waiting


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


@pytest.mark.parametrize("files,first,fold_every", SPLITS)
def test_film_table_from_pages_in_any_order(spark, small_dir, scratch, files, first, fold_every):
    shutil.copy(f"{small_dir}/catalog_films.parquet", scratch)
    pages = spark.read.parquet(f"{small_dir}/wiki_films.parquet")
    waiting = arrive(spark, pages, scratch, "wiki_films", files, first)
    run = lambda: film_streams.stream_film_pages(spark, scratch, f"{scratch}/films", f"{scratch}/progress",
                                                 files_per_batch=1, fold_every=fold_every)
    run()
    for written, path in waiting:
        os.rename(written, path)
    assert same(film_jobs.reconcile_film_sources(spark, small_dir), run())


@pytest.mark.parametrize("files,first,fold_every", SPLITS)
@pytest.mark.parametrize("stream", [film_streams.stream_monthly_film_trends, film_streams.stream_current_votes])
def test_late_ratings_count_as_if_in_time(spark, small_dir, scratch, stream, files, first, fold_every):
    arrivals = spark.read.parquet(f"{small_dir}/rating_arrivals.parquet")
    waiting = arrive(spark, arrivals, scratch, "rating_arrivals", files, first)
    run = lambda: stream(spark, scratch, f"{scratch}/table", f"{scratch}/progress", files_per_batch=1, fold_every=fold_every)
    run()
    for written, path in waiting:
        os.rename(written, path)
    assert same(stream(spark, small_dir), run())


def test_old_updates_go_once_two_bases_replace_them(spark, small_dir, scratch):
    arrive(spark, spark.read.parquet(f"{small_dir}/rating_arrivals.parquet"), scratch, "rating_arrivals", 9, 9)
    film_streams.stream_monthly_film_trends(spark, scratch, f"{scratch}/months", files_per_batch=1, fold_every=2)
    assert sorted(os.listdir(f"{scratch}/months/bases")) == ["upto=000000006", "upto=000000008"]
    assert sorted(os.listdir(f"{scratch}/months/updates")) == [f"batch={k:09d}" for k in (6, 7, 8)]
