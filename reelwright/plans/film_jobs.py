"""Jobs over the catalogue, the ratings and the reconciled film table,
including the loads into result tables. Each takes the folder holding the
three source tables; loads also take the table locations they write."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.functions import casts
from reelwright.operators import clean, profile, reconcile
from reelwright.operators.ordered import with_highest_before
from reelwright.plans import films, rules
from reelwright.session import apply_job_conf, fresh_location, materialize
from reelwright.sources import sinks
from reelwright.sources.records import is_record, read_json_array_records, scan_records
from reelwright.sources.tables import (CATALOG, CATALOG_COLUMNS, RATINGS, WIKI, read_catalog, read_catalog_csv, read_ratings,
                                       read_ratings_csv, read_table, read_wiki, table_path)

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- sources

def clean_wiki_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature-film pages, one per imdb id, synonyms merged, text parsed."""
    return films.clean_wiki_films(spark, read_wiki(spark, sf_dir))


def clean_catalog_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue rows flagged not adult, typed; fails on text it cannot type."""
    return films.clean_catalog_films(read_catalog(spark, sf_dir))


def clean_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rating with its epoch seconds as a zone-less timestamp."""
    return films.clean_ratings(read_ratings(spark, sf_dir))


def catalog_row_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue rows the typing step would reject, with the first failed check."""
    return films.catalog_row_validation(read_catalog(spark, sf_dir))


def catalog_flag_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw values of the adult and video flags with their counts."""
    return profile.flag_value_counts(read_catalog(spark, sf_dir), ["adult", "video"])


def adult_domain_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue rows whose adult flag is neither 'True' nor 'False'."""
    cat = read_catalog(spark, sf_dir)
    return clean.drop_where(cat, F.col("adult").isin(*rules.FLAG_VALUES))


def catalog_schema_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The narrowest type each catalogue text column reads as."""
    return profile.narrowest_types(read_catalog(spark, sf_dir))


def source_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null and non-null counts of every catalogue and ratings column."""
    return profile.null_profile(read_catalog(spark, sf_dir), "catalog_films").unionByName(
        profile.null_profile(read_ratings(spark, sf_dir), "film_ratings"))


# ---------------------------------------------------------------- ratings

def rating_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings per (film, star value), counting rows with a user id."""
    return reconcile.rating_counts(read_ratings(spark, sf_dir))


def rating_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per film, one count column per star value (NULL: no such pair)."""
    counts, values = films.rating_distribution(read_ratings(spark, sf_dir))
    return reconcile.pivot_counts(counts, values)


def ratings_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and interpolated quartiles of ratings."""
    return profile.describe(read_ratings(spark, sf_dir), "rating")


def rating_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten equal-width bins of the rating values."""
    return profile.histogram(read_ratings(spark, sf_dir), "rating", 10)


def approx_rating_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """q05..q95 of the ratings, each within 0.1% of n in rank (one pass)."""
    return profile.approx_quantiles(read_ratings(spark, sf_dir), "rating",
                                    {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95},
                                    relative_error=0.001)


# ---------------------------------------------------------------- reconcile

def wiki_catalog_matches(spark: SparkSession, sf_dir: str,
                         collapse_box_office_ranges: bool = False) -> DataFrame:
    """Cleaned pages joined to the typed catalogue on imdb id."""
    wiki = films.clean_wiki_films(spark, read_wiki(spark, sf_dir),
                                  collapse_box_office_ranges=collapse_box_office_ranges)
    return films.wiki_catalog_matches(wiki, films.clean_catalog_films(read_catalog(spark, sf_dir)))


def title_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Joined films whose wiki and catalogue titles differ (NULL differs)."""
    m = wiki_catalog_matches(spark, sf_dir)
    return m.filter(clean.differs(F.col("title_wiki"), F.col("title_kaggle"))).select(
        "imdb_id", F.col("id").alias("kaggle_id"), "title_wiki", "title_kaggle")


# Measures compared between the sources: (name, wiki column, catalogue column, bin width).
COMPARED_MEASURES = [
    ("runtime", "running_time", "runtime", 10),
    ("budget", "budget_wiki", "budget_kaggle", 10_000_000),
    ("revenue", "box_office", "revenue", 10_000_000),
]


def source_value_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Binned two-way counts of wiki against catalogue values (NULL as 0)."""
    m = wiki_catalog_matches(spark, sf_dir)

    def pair(name, wiki, cat, width):
        w = F.floor(F.coalesce(wiki.cast("double"), F.lit(0.0)) / width).cast("bigint")
        c = F.floor(F.coalesce(cat.cast("double"), F.lit(0.0)) / width).cast("bigint")
        return F.struct(F.lit(name).alias("measure"), w.alias("wiki_bin"), c.alias("catalog_bin"))

    pairs = [pair(n, F.col(w), F.col(c), width) for n, w, c, width in COMPARED_MEASURES]
    pairs.append(pair("release_year", F.year("release_date_wiki"), F.year("release_date_kaggle"), 1))
    return (m.select(F.inline(F.array(*pairs)))
            .groupBy("measure", "wiki_bin", "catalog_bin").agg(F.count(F.lit(1)).alias("rows")))


def source_gap_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per competing field: missing values on each side and zero-fallback fills."""
    m = wiki_catalog_matches(spark, sf_dir)
    measures = [(n, F.col(w), F.col(c), True) for n, w, c, _ in COMPARED_MEASURES]
    measures.append(("release_date", F.col("release_date_wiki"), F.col("release_date_kaggle"), False))
    aggs, entries = [F.count(F.lit(1)).alias("rows")], []
    for i, (name, wiki, cat, zero_is_missing) in enumerate(measures):
        wiki_missing = wiki.isNull()
        cat_missing = (cat.isNull() | (cat == 0)) if zero_is_missing else cat.isNull()
        filled = ((cat == 0) & wiki.isNotNull()) if zero_is_missing else F.lit(False)
        aggs += [F.count_if(wiki_missing).alias(f"w{i}"),
                 F.count_if(F.coalesce(cat_missing, F.lit(False))).alias(f"c{i}"),
                 F.count_if(wiki_missing & F.coalesce(cat_missing, F.lit(False))).alias(f"b{i}"),
                 F.count_if(F.coalesce(filled, F.lit(False))).alias(f"f{i}")]
        entries.append(F.struct(F.lit(name).alias("measure"), F.col("rows"),
                                F.col(f"w{i}").alias("wiki_missing"), F.col(f"c{i}").alias("catalog_missing"),
                                F.col(f"b{i}").alias("both_missing"), F.col(f"f{i}").alias("filled_from_wiki")))
    return m.agg(*aggs).select(F.inline(F.array(*entries)))


def box_office_below_billion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wiki box office against catalogue revenue for films under $1bn."""
    m = wiki_catalog_matches(spark, sf_dir)
    return m.filter(F.col("box_office") < 1e9).select(
        "imdb_id", F.col("id").alias("kaggle_id"), "box_office",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def date_conflict_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Joined pairs with a recent wiki release but an old catalogue release."""
    m = wiki_catalog_matches(spark, sf_dir)
    return clean.keep_where(m, films.date_conflict(m)).select(
        "imdb_id", F.col("id").alias("kaggle_id"), "title_wiki", "title_kaggle",
        "release_date_wiki", "release_date_kaggle")


def zero_fallback_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runtime, budget and revenue: the catalogue's unless 0, then the wiki's."""
    m = wiki_catalog_matches(spark, sf_dir)
    return m.select("imdb_id", F.col("id").alias("kaggle_id"),
                    reconcile.zero_fallback(F.col("runtime"), F.col("running_time")).alias("runtime"),
                    reconcile.zero_fallback(F.col("budget_kaggle").cast("double"), F.col("budget_wiki")).alias("budget"),
                    reconcile.zero_fallback(F.col("revenue"), F.col("box_office")).alias("revenue"))


def films_missing_catalog_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Joined films whose catalogue title is NULL or empty."""
    m = wiki_catalog_matches(spark, sf_dir)
    return m.filter(F.col("title_kaggle").isNull() | (F.col("title_kaggle") == "")).select(
        "imdb_id", F.col("id").alias("kaggle_id"), "title_wiki", "title_kaggle")


def wiki_language_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency of each wiki language list among joined films."""
    m = wiki_catalog_matches(spark, sf_dir)
    return profile.ranked_counts(m, "languages", F.array_join(F.col("languages"), ", "), tie_break=True)


def original_language_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency of each catalogue language code among joined films."""
    return profile.ranked_counts(wiki_catalog_matches(spark, sf_dir), "original_language")


def constant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns of the joined data holding one value throughout."""
    return profile.constant_columns(wiki_catalog_matches(spark, sf_dir))


def reconcile_film_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 31-column film table."""
    return films.reconcile_film_sources(spark, read_wiki(spark, sf_dir), read_catalog(spark, sf_dir))


def drop_date_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The film table without pairs matched to the wrong film by date."""
    return films.reconcile_film_sources(spark, read_wiki(spark, sf_dir), read_catalog(spark, sf_dir),
                                        drop_date_conflicts=True)


def films_with_rating_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The film table with one rating-count column per star value."""
    return films.films_with_rating_counts(reconcile_film_sources(spark, sf_dir), read_ratings(spark, sf_dir))


def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts at each step of the film job."""
    wiki, cat, ratings = read_wiki(spark, sf_dir), read_catalog(spark, sf_dir), read_ratings(spark, sf_dir)
    feature = films.feature_films(scan_records(spark, wiki))
    dedup = films.checked_pages(spark, wiki)
    report = films.wiki_sparse_report(dedup)
    matches = films.wiki_catalog_matches(dedup.drop(films.FIELD_FLAGS), films.clean_catalog_films(cat))
    film_table = films.resolve_films(matches)
    with_ratings = films.films_with_rating_counts(film_table, ratings)
    values = [c for c in with_ratings.columns if c.startswith("rating_")]

    def count(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).cast("bigint").alias("rows"))

    parts = [count("wiki_raw", wiki), count("wiki_feature_films", feature),
             count("wiki_deduplicated", dedup),
             report.agg(F.lit("wiki_fields_kept").alias("stage"), F.count_if("kept").cast("bigint").alias("rows")),
             count("catalog_raw", cat), count("catalog_not_adult", films.catalog_not_adult(cat)),
             count("ratings_raw", ratings), count("films_joined", film_table),
             count("films_with_ratings", with_ratings),
             spark.range(1).select(F.lit("rating_columns").alias("stage"),
                                   F.lit(len(values)).cast("bigint").alias("rows"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_repeated_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue ids kept more than once by the adult filter, with their row
    count: each extra row repeats the film in the reconciled table."""
    kept = read_catalog(spark, sf_dir).filter(F.col("adult") == F.lit(rules.ADULT_KEEP))
    return (kept.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("imdb_id").alias("imdb_ids"))
            .filter(F.col("rows") > 1))


def rating_duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating rows that occur more than once, exactly, with their copies.

    A grouped count over all four columns with map-side partial aggregation,
    so a row copied many times is pre-counted per partition.
    """
    ratings = read_ratings(spark, sf_dir)
    return (ratings.groupBy("user_id", "movie_id", "rating", "rated_at")
            .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))


def rating_activity_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings per calendar year (UTC) and star value: shows when half stars
    began and how activity grew."""
    ratings = read_ratings(spark, sf_dir).where(F.col("rating").isNotNull())
    year = F.year(casts.epoch_to_timestamp_ntz(F.col("rated_at"))).alias("year")
    return ratings.groupBy(year, "rating").agg(F.count(F.lit(1)).alias("ratings"))


def film_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per film id: ratings, distinct raters, mean rating and the first and
    last rating time. One grouped aggregation; the distinct count is planned
    by Spark as a pre-aggregation on (film, user), so the hot film's users
    are de-duplicated per partition before the final count."""
    ratings = read_ratings(spark, sf_dir).where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    when = casts.epoch_to_timestamp_ntz(F.col("rated_at"))
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"), F.min(when).alias("first_rated_at"),
        F.max(when).alias("last_rated_at"))


# One entry of a genre list; a name with an apostrophe stands in double quotes.
GENRE = r"""\{'id': [0-9]+, 'name': ('[^']*'|"[^"]*")\}"""


def genre_ratings_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per genre and calendar year (UTC): films rated, ratings and their mean.

    A film has the genres of all its catalogue rows flagged not adult. Ratings
    are summed per film and year before they meet the genres, so a film with
    very many ratings is one row by then.
    """
    catalog = films.catalog_not_adult(read_catalog(spark, sf_dir))
    listed = F.when(F.col("genres").rlike(rf"\A\[{GENRE}(, {GENRE})*\]\z"), F.regexp_extract_all("genres", F.lit(GENRE), 1))
    genres = catalog.where(casts.is_integer_text(F.col("id"))).select(
        F.col("id").try_cast("bigint").alias("movie_id"), F.explode(listed).alias("name")) \
        .select("movie_id", F.expr("substring(name, 2, length(name) - 2)").alias("genre")).distinct()
    ratings = read_ratings(spark, sf_dir).where("user_id is not null and rating is not null")
    year = F.year(casts.epoch_to_timestamp_ntz(F.col("rated_at"))).alias("year")
    by_film = ratings.groupBy("movie_id", year).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return by_film.join(genres, "movie_id").groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("films"), F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


def late_rating_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day of arrival (UTC): how many ratings arrive late, and how late.

    A rating is late when an earlier arrival was given after it. A stream that
    waits ``max_late_seconds`` loses none of the day's ratings, one that waits
    ``p99_late_seconds`` at most one in a hundred.
    """
    arrivals = read_table(spark, sf_dir, "rating_arrivals").select("arrived_at", "arrival_seq", "rated_at")
    rows = with_highest_before(arrivals, "rated_at", "newest", F.col("arrived_at"), F.col("arrival_seq"))
    by_delay = rows.select(
        casts.epoch_to_timestamp_ntz(F.col("arrived_at")).cast("date").alias("arrival_day"),
        F.greatest(F.coalesce(F.col("newest") - F.col("rated_at"), F.lit(0)), F.lit(0)).alias("delay")) \
        .groupBy("arrival_day", "delay").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("arrival_day")
    up_to = F.sum("n").over(day.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    enough = 100 * up_to >= 99 * F.sum("n").over(day)
    return by_delay.withColumn("enough", enough).groupBy("arrival_day").agg(
        F.sum("n").alias("arrivals"), F.sum(F.when(F.col("delay") > 0, F.col("n")).otherwise(0)).alias("late"),
        F.max("delay").alias("max_late_seconds"), F.min(F.when(F.col("enough"), F.col("delay"))).alias("p99_late_seconds")) \
        .select("arrival_day", "arrivals", "late", (F.col("late") / F.col("arrivals")).alias("late_share"),
                "max_late_seconds", "p99_late_seconds")


# ---------------------------------------------------------------- loads

def load_films_table(spark: SparkSession, sf_dir: str, films_table: str | None = None) -> DataFrame:
    """Write films with rating counts as a new table (fails if it exists);
    return the table as read back."""
    target = films_table or fresh_location(spark, "films")
    rows = sinks.create_table(films_with_rating_counts(spark, sf_dir), target)
    log.info("films table %s: %d rows written", target, rows)
    return spark.read.parquet(target)


def load_ratings_table(spark: SparkSession, sf_dir: str, ratings_table: str | None = None) -> DataFrame:
    """Append the raw ratings to the ratings table; report rows and seconds."""
    target = ratings_table or fresh_location(spark, "ratings")
    audit = sinks.append_with_audit(read_ratings(spark, sf_dir), target)
    log.info("ratings table %s: %s", target, audit)
    return sinks.audit_frame(spark, audit)


def resume_ratings_load(spark: SparkSession, sf_dir: str, ratings_table: str | None = None,
                        pieces: int = 32, max_pieces: int | None = None) -> DataFrame:
    """Load the ratings in restartable pieces; return the finished table."""
    target = ratings_table or fresh_location(spark, "ratings-resumable")
    state = sinks.resumable_load(spark, table_path(sf_dir, RATINGS), target, pieces=pieces,
                                 max_pieces=max_pieces)
    log.info("resumable ratings load into %s: %s", target, state)
    return sinks.read_resumable(spark, target)


def load_film_tables(spark: SparkSession, wiki: DataFrame, catalog: DataFrame, ratings: DataFrame,
                     films_table: str, ratings_table: str) -> dict:
    """The whole job: build films with rating counts, create the films table,
    append the raw ratings, and report rows written and seconds taken.

    Fails, naming the field, if a needed wiki field is pruned as sparse; fails
    at the films table if it exists. The two writes are separate commits.
    """
    if isinstance(films_table, str) and sinks.path_exists(spark, films_table):
        raise FileExistsError(f"films table {films_table} exists")
    start = time.time()
    film_table = films.films_with_rating_counts(films.reconcile_film_sources(spark, wiki, catalog), ratings)
    film_rows = sinks.create_table(film_table, films_table)
    film_seconds = time.time() - start
    audit = sinks.append_with_audit(ratings, ratings_table)
    report = {"films_rows": film_rows, "films_seconds": film_seconds,
              "ratings_rows": audit["rows_written"], "ratings_seconds": audit["seconds"],
              "seconds": time.time() - start}
    log.info("film catalogue job: %s", report)
    return report


def run_film_catalog_etl(spark: SparkSession, sf_dir: str, films_table: str, ratings_table: str) -> dict:
    """``load_film_tables`` over a folder of Parquet tables."""
    return load_film_tables(spark, read_wiki(spark, sf_dir), read_catalog(spark, sf_dir), read_ratings(spark, sf_dir),
                            films_table, ratings_table)


def load_film_files(spark: SparkSession, pages_json: str, catalog_csv: str, ratings_csv: str,
                    films_table: str, ratings_table: str) -> dict:
    """``load_film_tables`` over the original files: the scraped pages as a
    JSON array, and the catalogue and the ratings as CSV with a header.

    The pages and the ratings feed several steps, so each file is parsed once.
    """
    return load_film_tables(spark, materialize(read_json_array_records(spark, pages_json)),
                            read_catalog_csv(spark, catalog_csv), materialize(read_ratings_csv(spark, ratings_csv)),
                            films_table, ratings_table)


def film_catalog_etl(spark: SparkSession, sf_dir: str, films_table: str | None = None,
                     ratings_table: str | None = None) -> DataFrame:
    """Run the whole job and return the films table as loaded."""
    films_target = films_table or fresh_location(spark, "films")
    ratings_target = ratings_table or fresh_location(spark, "ratings")
    run_film_catalog_etl(spark, sf_dir, films_target, ratings_target)
    return spark.read.parquet(films_target)


def lists_as_text(rows: DataFrame) -> DataFrame:
    """Every column that holds a list as compact JSON text, since SQL databases have no lists; NULL stays NULL."""
    return rows.select(*[F.to_json(name).alias(name) if kind.startswith("array") else F.col(name)
                         for name, kind in rows.dtypes])


def load_film_database(spark: SparkSession, sf_dir: str, films_table: sinks.JdbcTarget | None = None,
                       ratings_table: sinks.JdbcTarget | None = None) -> DataFrame:
    """Load films with their rating counts, and the raw ratings, into a SQL database.

    The films table must not exist yet; ratings are appended. Rows written and
    seconds taken are logged. Returns the film rows as the database gets them;
    a table that is not named is not written.
    """
    rows = materialize(lists_as_text(films_with_rating_counts(spark, sf_dir)))
    if films_table:
        start = time.time()
        log.info("films table: %d rows in %.1f seconds", sinks.create_table(rows, films_table), time.time() - start)
    if ratings_table:
        log.info("ratings table: %s", sinks.append_with_audit(read_ratings(spark, sf_dir), ratings_table))
    return rows


def load_unclean_sources(spark: SparkSession, sf_dir: str, films_table: str | None = None,
                         ratings_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Load all films and ratings that can be loaded, and set the other source rows aside instead of failing.

    The quarantine table gets every bad row unchanged, with its ``source`` and
    the ``reason``: ``json`` for a page that is no JSON object, otherwise the
    catalogue column that can't be typed. Returns the number of rows per source
    and reason, ``none`` for those that were used. The films table must not
    exist yet; the others are appended to. Sparse fields are filled as usual,
    since the pages that remain may be few.
    """
    apply_job_conf(spark)
    films_table = films_table or fresh_location(spark, "films")
    if sinks.path_exists(spark, films_table):
        raise FileExistsError(f"films table {films_table} exists")
    wiki, catalog, ratings = read_wiki(spark, sf_dir), read_catalog(spark, sf_dir), read_ratings(spark, sf_dir)
    bad_pages = wiki.where(~is_record(F.col("body"))).select(F.lit(WIKI).alias("source"), F.lit("json").alias("reason"), "*")
    bad_films = films.catalog_row_validation(catalog).select(F.lit(CATALOG).alias("source"), "reason", *catalog.columns)
    bad = materialize(bad_pages.unionByName(bad_films, allowMissingColumns=True))
    sinks.write_table(bad, quarantine_table or fresh_location(spark, "quarantine"), "append")

    typed = films.clean_catalog_films(catalog.where(films.catalog_row_failure().isNull()))
    pages = films.clean_wiki_films(spark, wiki.where(is_record(F.col("body"))), check_sparse=False)
    film_table = films.resolve_films(films.wiki_catalog_matches(pages, typed))
    sinks.create_table(films.films_with_rating_counts(film_table, ratings), films_table)
    sinks.write_table(ratings, ratings_table or fresh_location(spark, "ratings"), "append")

    found = bad.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))
    totals = [(name, rows.count()) for name, rows in ((WIKI, wiki), (CATALOG, catalog), (RATINGS, ratings))]
    used = spark.createDataFrame(totals, "source string, total bigint").join(
        bad.groupBy("source").agg(F.count(F.lit(1)).alias("bad")), "source", "left") \
        .select("source", F.lit("none").alias("reason"), (F.col("total") - F.coalesce("bad", F.lit(0))).alias("rows"))
    return found.unionByName(used)


def analysis_film_table(spark: SparkSession, sf_dir: str, films_table: str | None = None) -> DataFrame:
    """The analysis variant: box-office ranges collapsed, wrong matches by
    date dropped, no rating columns; written as a new films table."""
    target = films_table or fresh_location(spark, "films-analysis")
    table = films.reconcile_film_sources(spark, read_wiki(spark, sf_dir), read_catalog(spark, sf_dir),
                                         drop_date_conflicts=True, collapse_box_office_ranges=True)
    sinks.create_table(table, target)
    return spark.read.parquet(target)


def reload_film_tables(spark: SparkSession, sf_dir: str, films_table: str, ratings_table: str) -> DataFrame:
    """Empty the existing films and ratings tables, keeping their definitions,
    and fill them with this run's rows; return the films table read back."""
    ratings = read_ratings(spark, sf_dir)
    table = films.films_with_rating_counts(reconcile_film_sources(spark, sf_dir), ratings)
    sinks.reload_table(table, films_table)
    sinks.reload_table(ratings, ratings_table)
    return spark.read.parquet(films_table)


# ---------------------------------------------------------------- expected-result SQL
# Plain SQL stating what some of the queries above return, over views named
# after the source tables. Tests run it in DuckDB and compare.

_HALVES = [0.5 * k for k in range(1, 11)]
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT = r"^-?[0-9]+$"

RATING_COUNTS_SQL = """
SELECT movie_id, rating, CAST(count(user_id) AS BIGINT) AS count
FROM film_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id, rating
"""

RATING_PIVOT_SQL = "SELECT movie_id, " + ", ".join(
    f"CAST(sum(CASE WHEN rating = {v} THEN CASE WHEN user_id IS NOT NULL THEN 1 ELSE 0 END END) AS BIGINT) "
    f"AS {reconcile.rating_column_name(v)}" for v in _HALVES) + """
FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
"""

CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(rated_at) AS rated_at
FROM film_ratings
"""

CATALOG_FLAG_VALUES_SQL = """
SELECT 'adult' AS "column", adult AS value, CAST(count(*) AS BIGINT) AS count FROM catalog_films GROUP BY adult
UNION ALL
SELECT 'video', video, CAST(count(*) AS BIGINT) FROM catalog_films GROUP BY video
"""

ADULT_DOMAIN_VIOLATIONS_SQL = """
SELECT * FROM catalog_films WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

RATINGS_SUMMARY_SQL = """
SELECT CAST(count(rating) AS BIGINT) AS count, avg(rating) AS mean, stddev_samp(rating) AS std,
       min(rating) AS min, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.75) AS q75, max(rating) AS max
FROM film_ratings WHERE rating IS NOT NULL
"""

RATING_HISTOGRAM_SQL = """
WITH v AS (SELECT rating AS x FROM film_ratings WHERE rating IS NOT NULL),
lim AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 10) AS lower,
                lo + b * ((hi - lo) / 10) AS upper
         FROM lim, range(1, 11) t(b))
SELECT bin, lower, upper,
       CAST((SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 10 AND x <= upper)))
            AS BIGINT) AS count
FROM bins
"""

CATALOG_ROW_VALIDATION_SQL = f"""
SELECT * FROM (SELECT *, CASE
    WHEN adult IS NULL OR adult NOT IN ('True', 'False') THEN 'adult'
    WHEN adult <> 'False' THEN NULL
    WHEN id IS NOT NULL AND NOT regexp_matches(id, '{_INT}') THEN 'id'
    WHEN budget IS NULL OR NOT regexp_matches(budget, '{_INT}') THEN 'budget'
    WHEN popularity IS NOT NULL AND NOT regexp_matches(popularity, '{_DEC}') THEN 'popularity'
    WHEN release_date IS NOT NULL AND (NOT regexp_matches(release_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         OR try_strptime(release_date, '%Y-%m-%d') IS NULL) THEN 'release_date'
  END AS reason
FROM catalog_films)
WHERE reason IS NOT NULL
"""

CLEAN_CATALOG_FILMS_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, imdb_id, title, original_title, tagline, belongs_to_collection,
       homepage, CAST(budget AS BIGINT) AS budget,
       CASE WHEN regexp_matches(trim(revenue), '{_DEC}') THEN CAST(trim(revenue) AS DOUBLE) END AS revenue,
       CASE WHEN regexp_matches(trim(runtime), '{_DEC}') THEN CAST(trim(runtime) AS DOUBLE) END AS runtime,
       CAST(release_date AS DATE) AS release_date, CAST(popularity AS DOUBLE) AS popularity,
       CASE WHEN regexp_matches(trim(vote_average), '{_DEC}') THEN CAST(trim(vote_average) AS DOUBLE) END
         AS vote_average,
       CASE WHEN regexp_matches(trim(vote_count), '{_DEC}')
            THEN CAST(trunc(CAST(trim(vote_count) AS DOUBLE)) AS BIGINT) END AS vote_count,
       coalesce(video = 'True', false) AS video, genres, original_language, overview, spoken_languages,
       production_companies, production_countries, poster_path, status
FROM catalog_films WHERE adult = 'False'
"""


def _null_profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
        f"CAST(count({c}) AS BIGINT) AS non_nulls FROM {table}" for c in columns)


SOURCE_NULL_PROFILE_SQL = (
    _null_profile_sql("catalog_films", CATALOG_COLUMNS) + "\nUNION ALL\n"
    + _null_profile_sql("film_ratings", ["user_id", "movie_id", "rating", "rated_at"]))


def _schema_row_sql(position: int, c: str) -> str:
    bad = lambda cond: f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({cond}))"
    return f"""SELECT {position} AS position, '{c}' AS "column",
  CASE WHEN count({c}) = 0 THEN 'STRING'
       WHEN {bad(f"regexp_matches({c}, '{_INT}')")} = 0 THEN 'BIGINT'
       WHEN {bad(f"regexp_matches({c}, '{_DEC}')")} = 0 THEN 'DOUBLE'
       WHEN {bad(f"{c} IN ('True', 'False')")} = 0 THEN 'BOOLEAN'
       WHEN {bad(f"regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL")} = 0
         THEN 'DATE'
       ELSE 'STRING' END AS type,
  CAST(count({c}) AS BIGINT) AS non_nulls
FROM catalog_films"""


RATING_ACTIVITY_BY_YEAR_SQL = """
SELECT CAST(year(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(rated_at)) AS INTEGER) AS year, rating,
       CAST(count(*) AS BIGINT) AS ratings
FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL
"""

FILM_RATING_STATS_SQL = """
SELECT movie_id, CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS raters,
       avg(rating) AS mean_rating,
       min(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(rated_at)) AS first_rated_at,
       max(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(rated_at)) AS last_rated_at
FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
"""

CATALOG_REPEATED_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT imdb_id) AS BIGINT) AS imdb_ids
FROM catalog_films WHERE adult = 'False' GROUP BY id HAVING count(*) > 1
"""

RATING_DUPLICATE_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, CAST(count(*) AS BIGINT) AS copies
FROM film_ratings GROUP BY ALL HAVING count(*) > 1
"""

CATALOG_SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    _schema_row_sql(i + 1, c) for i, c in enumerate(CATALOG_COLUMNS))
