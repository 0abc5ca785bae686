"""Builders for small source tables written as Parquet in a scratch folder."""

import json
import os

from reelwright.sources.tables import CATALOG_COLUMNS


def write_wiki(spark, folder, records):
    """``records``: list of dicts (or raw JSON text), numbered in list order."""
    rows = [(i, r if isinstance(r, str) else json.dumps(r, ensure_ascii=False)) for i, r in enumerate(records)]
    spark.createDataFrame(rows, "ord bigint, body string").coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(folder, "wiki_films.parquet"))


def write_catalog(spark, folder, rows):
    """``rows``: list of dicts with some catalogue columns; the rest get valid text."""
    defaults = {c: None for c in CATALOG_COLUMNS}
    defaults.update({"adult": "False", "video": "False", "popularity": "1.5", "title": "T",
                     "original_title": "T", "vote_average": "6.5", "vote_count": "10",
                     "original_language": "en", "status": "Released"})
    full = []
    for r in rows:
        d = dict(defaults)
        d.update(r)
        full.append(tuple(d[c] for c in CATALOG_COLUMNS))
    schema = ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, "catalog_films.parquet"))


def write_ratings(spark, folder, rows, files=1):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    df.repartition(files).write.mode("overwrite").parquet(os.path.join(folder, "film_ratings.parquet"))
