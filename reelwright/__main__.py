"""Run the whole film job from the command line.

    python -m reelwright SOURCE_FOLDER FILMS_TABLE RATINGS_TABLE [--master local[8]]
    python -m reelwright PAGES_JSON CATALOG_CSV RATINGS_CSV FILMS_TABLE RATINGS_TABLE

SOURCE_FOLDER holds wiki_films, catalog_films and film_ratings as Parquet;
the three files are the same sources in their original form.
The films table is created (the run fails if it exists); the raw ratings are
appended to the ratings table. Rows written and seconds taken are printed.
"""

from __future__ import annotations

import argparse
import json

from reelwright.plans.film_jobs import load_film_files, run_film_catalog_etl
from reelwright.session import build_session


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="reelwright", description=__doc__.splitlines()[0])
    parser.add_argument("source", nargs="+", help="folder holding the three source tables, or the pages as JSON "
                        "and the catalogue and the ratings as CSV")
    parser.add_argument("films_table", help="location of the films table to create")
    parser.add_argument("ratings_table", help="location of the ratings table to append to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if len(args.source) not in (1, 3):
        parser.error("give one folder or three files as the source")
    spark = build_session(args.master)
    job = run_film_catalog_etl if len(args.source) == 1 else load_film_files
    report = job(spark, *args.source, args.films_table, args.ratings_table)
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
