"""The film catalogue job: clean scraped pages and the catalogue, reconcile
them into one film table and attach each film's rating distribution.

Every step is a DataFrame transformation; the only results that reach the
driver are schema-sized (the sparse-field report and the distinct rating
values that name the rating columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions import casts, text
from reelwright.functions.variants import as_bigint, as_string, as_array_of, flatten_text_of, kind
from reelwright.operators import clean, reconcile, records
from reelwright.plans import rules
from reelwright.session import materialize
from reelwright.sources.records import scan_records


def _field(name: str):
    return F.element_at(F.col("rec"), F.lit(name))


# ---------------------------------------------------------------- wiki pages

def feature_films(recs: DataFrame) -> DataFrame:
    """Records with a director key and an imdb link and no episode count."""
    return records.filter_by_keys(recs, any_of=rules.DIRECTOR_KEYS, all_of=rules.REQUIRED_KEYS,
                                  none_of=rules.EXCLUDED_KEYS)


def with_imdb_id(recs: DataFrame) -> DataFrame:
    """Add ``imdb_link`` (a string value only) and the ``imdb_id`` taken from it."""
    link = _field("imdb_link")
    link_text = F.when(kind(link) == "string", F.try_variant_get(link, "$", "string"))
    return recs.withColumn("imdb_link", link_text).withColumn("imdb_id", text.extract_imdb_id(F.col("imdb_link")))


def deduplicated_records(spark: SparkSession, wiki: DataFrame, keep_body: bool = False) -> DataFrame:
    """Feature-film records, the first in file order per imdb id (NULL ids one group)."""
    recs = feature_films(scan_records(spark, wiki, keep_body=keep_body))
    return clean.dedup_first(with_imdb_id(recs), "imdb_id", "ord")


FIELD_FLAGS = "_fields"


def _sql_in(keys) -> str:
    """An IN list of string literals; Catalyst turns long ones into a hash set."""
    return "(" + ", ".join(records.sql_string(k) for k in keys) + ")"


def merged_value(field: str, rec: str = "rec") -> F.Column:
    """The value a field has after synonyms are merged, read straight from
    the raw record: the first present source key wins, JSON null included."""
    keys = rules.SYNONYMS.get(field, [field])
    branches = " ".join(f"WHEN map_contains_key({rec}, {records.sql_string(k)}) "
                        f"THEN element_at({rec}, {records.sql_string(k)})" for k in keys)
    return F.expr(f"CASE {branches} END")


def merged_field_flags(rec: str = "rec") -> F.Column:
    """(field, filled) for every key the record has once alternate titles are
    folded and synonyms merged, plus imdb_id and alt_titles, computed from
    the raw record in one pass without building the merged map."""
    consumed = sorted({k for keys in rules.SYNONYMS.values() for k in keys} | set(rules.SYNONYMS)
                      | set(rules.ALT_TITLE_KEYS))
    plain = (f"transform(filter(map_entries({rec}), e -> NOT e.key IN {_sql_in(consumed)}), "
             f"e -> named_struct('field', e.key, 'filled', NOT is_variant_null(e.value)))")
    canonical = []
    for field, keys in rules.SYNONYMS.items():
        branches = " ".join(f"WHEN map_contains_key({rec}, {records.sql_string(k)}) THEN named_struct("
                            f"'field', {records.sql_string(field)}, 'filled', "
                            f"NOT is_variant_null(element_at({rec}, {records.sql_string(k)})))" for k in keys)
        canonical.append(f"CASE {branches} END")
    alt = f"exists(map_keys({rec}), k -> k IN {_sql_in(rules.ALT_TITLE_KEYS)})"
    extra = (f"array(named_struct('field', 'imdb_id', 'filled', imdb_id IS NOT NULL), "
             f"named_struct('field', {records.sql_string(rules.ALT_TITLES)}, 'filled', {alt}))")
    return F.expr(f"concat({plain}, filter(array({', '.join(canonical)}), x -> x IS NOT NULL), {extra})")


def wiki_sparse_report(pages: DataFrame) -> DataFrame:
    """Null counts of every merged field plus imdb_id and alt_titles, over
    deduplicated pages carrying their field flags."""
    return clean.sparse_report(pages, F.col(FIELD_FLAGS), rules.SPARSE_THRESHOLD)


def clean_wiki_columns(recs: DataFrame, collapse_box_office_ranges: bool = False) -> DataFrame:
    """The cleaned wiki columns, plus the field flags, from feature-film
    records with their imdb id (synonyms are resolved while reading).

    Built in stages, each a projection: raw values, their kinds, flattened
    text, pattern matches, parsed values. Each stage refers to the previous
    one's columns, so every value is looked up, typed and matched once
    instead of being repeated inside nested expressions.
    """
    c = F.col
    arrays = [f for f, _ in rules.ARRAY_FIELDS]
    fields = ["url", "year", "title"] + arrays + rules.TEXT_FIELDS
    slot = {f: f"_v{i}" for i, f in enumerate(fields)}
    kslot = {f: f"_k{i}" for i, f in enumerate(fields)}
    raw = recs.select("ord", "imdb_id", "imdb_link", merged_field_flags().alias(FIELD_FLAGS),
                      *[merged_value(f).alias(slot[f]) for f in fields])
    typed = raw.select("*", *[kind(c(slot[f])).alias(kslot[f]) for f in fields])
    box_office_text = flatten_text_of(slot[rules.BOX_OFFICE], kslot[rules.BOX_OFFICE])
    if collapse_box_office_ranges:
        box_office_text = text.collapse_money_range(box_office_text)
    flat = typed.select(
        "ord", "imdb_id", "imdb_link", FIELD_FLAGS,
        as_string(c(slot["url"])).alias("url"),
        as_bigint(c(slot["year"])).alias("year"),
        as_string(c(slot["title"])).alias("title"),
        *[as_array_of(slot[f], kslot[f]).alias(col) for f, col in rules.ARRAY_FIELDS],
        box_office_text.alias("_bo"),
        text.clean_budget_text(flatten_text_of(slot[rules.BUDGET], kslot[rules.BUDGET])).alias("_bu"),
        flatten_text_of(slot[rules.RELEASE_DATE], kslot[rules.RELEASE_DATE]).alias("_rd"),
        flatten_text_of(slot[rules.RUNNING_TIME], kslot[rules.RUNNING_TIME]).alias("_rt"),
    )
    array_cols = [col for _, col in rules.ARRAY_FIELDS]
    keep = ["ord", "imdb_id", "url", "year", "imdb_link", "title", *array_cols]
    matched = flat.select(
        *keep, FIELD_FLAGS,
        text.money_match(c("_bo")).alias("_m_bo"), text.money_match(c("_bu")).alias("_m_bu"),
        text.date_match(c("_rd")).alias("_m_rd"), text.duration_match(c("_rt")).alias("_m_rt"),
        c("_rt").isNotNull().alias("_has_rt"))
    return matched.select(
        *keep,
        text.money_from_match(c("_m_bo")).alias("box_office"),
        text.money_from_match(c("_m_bu")).alias("budget"),
        text.date_from_match(c("_m_rd")).alias("release_date"),
        text.minutes_from_match(c("_m_rt"), c("_has_rt")).alias("running_time"),
        FIELD_FLAGS,
    )


def clean_pages(spark: SparkSession, wiki: DataFrame, collapse_box_office_ranges: bool = False) -> DataFrame:
    """Feature-film pages parsed into the cleaned columns, then deduplicated.

    Each page is parsed before the dedup shuffle, so the shuffle carries the
    typed columns and a small array of field flags rather than the raw JSON,
    and the grouped ``min_by`` keeps the first page per imdb id. Parsing a
    repeated page is cheaper than moving its raw record across the network.
    """
    recs = with_imdb_id(feature_films(scan_records(spark, wiki)))
    parsed = clean_wiki_columns(recs, collapse_box_office_ranges)
    return clean.dedup_first(parsed, "imdb_id", "ord")


def clean_wiki_films(spark: SparkSession, wiki: DataFrame, check_sparse: bool = True,
                     collapse_box_office_ranges: bool = False, links_needed: bool = False) -> DataFrame:
    """Scraped pages to the cleaned wiki table, one row per kept imdb id.

    Fails, naming the field, when a field the table is built from is null in
    at least nine tenths of the deduplicated pages. With ``links_needed`` the
    page and film links, which the film table also takes, are checked too.
    """
    if not check_sparse:
        return clean_pages(spark, wiki, collapse_box_office_ranges).drop(FIELD_FLAGS)
    return checked_pages(spark, wiki, collapse_box_office_ranges, links_needed).drop(FIELD_FLAGS)


def checked_pages(spark: SparkSession, wiki: DataFrame, collapse_box_office_ranges: bool = False,
                  links_needed: bool = False) -> DataFrame:
    """Deduplicated, parsed pages with their field flags, after the sparse
    check. The check and the table read the same pages, so they are
    computed once and stored."""
    pages = materialize(clean_pages(spark, wiki, collapse_box_office_ranges))
    clean.require_kept(wiki_sparse_report(pages), rules.NEEDED_FIELDS + (rules.NEEDED_LINKS if links_needed else []))
    return pages


# ---------------------------------------------------------------- catalogue

def catalog_not_adult(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("adult") == F.lit(rules.ADULT_KEEP)).drop("adult")


def clean_catalog_films(catalog: DataFrame) -> DataFrame:
    """Rows flagged not adult, with flags, numbers and dates typed.

    ``id``, ``budget``, ``popularity`` and ``release_date`` are strict: text
    that does not parse (or a NULL budget) fails the job. The other numbers
    are lenient and give NULL.
    """
    c = F.col
    kept = catalog.filter(F.col("adult") == F.lit(rules.ADULT_KEEP))
    # The checks run as a row filter, so they hold even when a later step
    # prunes the typed columns; the adult test sits inside the same
    # expression so no reordering can apply them to dropped rows.
    failed = strict_check_failure()
    checked = kept.filter(F.when((c("adult") == F.lit(rules.ADULT_KEEP)) & failed.isNotNull(),
                                 F.raise_error(F.concat(F.lit("catalogue row cannot be typed, column "),
                                                        failed, F.lit(" holds: "),
                                                        F.coalesce(F.to_json(F.struct("id", "budget", "popularity",
                                                                                      "release_date")),
                                                                   F.lit("NULL")))).cast("boolean"))
                          .otherwise(F.lit(True))).drop("adult")
    return checked.select(
        casts.strict_bigint(c("id"), "id").alias("id"),
        c("imdb_id"), c("title"), c("original_title"), c("tagline"),
        c("belongs_to_collection"), c("homepage"),
        casts.strict_bigint(c("budget"), "budget", allow_null=False).alias("budget"),
        casts.lenient_double(c("revenue")).alias("revenue"),
        casts.lenient_double(c("runtime")).alias("runtime"),
        casts.strict_date(c("release_date"), "release_date").alias("release_date"),
        casts.strict_double(c("popularity"), "popularity").alias("popularity"),
        casts.lenient_double(c("vote_average")).alias("vote_average"),
        casts.lenient_bigint(c("vote_count")).alias("vote_count"),
        casts.text_flag(c("video")).alias("video"),
        c("genres"), c("original_language"), c("overview"), c("spoken_languages"),
        c("production_companies"), c("production_countries"), c("poster_path"), c("status"),
    )


def strict_check_failure() -> F.Column:
    """Name of the first strict column a row's text fails to type as, in the
    order id, budget, popularity, release_date; NULL when all pass."""
    c = F.col
    return (
        F.when(c("id").isNotNull() & ~casts.is_integer_text(c("id")), F.lit("id"))
        .when(~F.coalesce(casts.is_integer_text(c("budget")), F.lit(False)), F.lit("budget"))
        .when(c("popularity").isNotNull() & ~casts.is_decimal_text(c("popularity")), F.lit("popularity"))
        .when(c("release_date").isNotNull() & ~casts.is_iso_date_text(c("release_date")), F.lit("release_date"))
    )


def catalog_row_failure() -> F.Column:
    """The first check that a catalogue row fails, NULL if it passes: 'adult'
    for a flag that is neither 'True' nor 'False', otherwise for a row flagged
    not adult the strict column that does not parse."""
    c = F.col
    return (
        F.when(~F.coalesce(casts.is_flag_text(c("adult")), F.lit(False)), F.lit("adult"))
        .when(c("adult") == rules.ADULT_KEEP, strict_check_failure())
    )


def catalog_row_validation(catalog: DataFrame) -> DataFrame:
    """Rows the catalogue typing would reject, with the first failed check."""
    return catalog.withColumn("reason", catalog_row_failure()).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- ratings

def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row, ``rated_at`` as a zone-less timestamp."""
    return ratings.select("user_id", "movie_id", "rating",
                          casts.epoch_to_timestamp_ntz(F.col("rated_at")).alias("rated_at"))


# ---------------------------------------------------------------- reconcile

def wiki_catalog_matches(wiki_clean: DataFrame, catalog_clean: DataFrame) -> DataFrame:
    """Inner join on imdb_id; clashing names get ``_wiki`` / ``_kaggle``."""
    return reconcile.join_with_suffixes(wiki_clean, catalog_clean, "imdb_id")


def date_conflict(matches: DataFrame):
    """Wiki release after 1996-01-01 and catalogue release before 1965-01-01."""
    return ((F.col("release_date_wiki") > F.lit(rules.CONFLICT_WIKI_AFTER).cast("date"))
            & (F.col("release_date_kaggle") < F.lit(rules.CONFLICT_CATALOG_BEFORE).cast("date")))


def resolve_films(matches: DataFrame, drop_date_conflicts: bool = False) -> DataFrame:
    """The 31-column film table from joined pairs.

    Runtime, budget and revenue come from the catalogue unless it holds 0,
    then from the wiki. Titles, release dates, languages and production
    companies come from the catalogue alone.
    """
    if drop_date_conflicts:
        matches = clean.drop_where(matches, date_conflict(matches))
    c = F.col
    resolved = matches.select(
        c("imdb_id"), c("id").alias("kaggle_id"), c("title_kaggle").alias("title"),
        c("original_title"), c("tagline"), c("belongs_to_collection"),
        c("url").alias("wikipedia_url"), c("imdb_link"),
        reconcile.zero_fallback(c("runtime"), c("running_time")).cast("double").alias("runtime"),
        reconcile.zero_fallback(c("budget_kaggle").cast("double"), c("budget_wiki")).alias("budget"),
        reconcile.zero_fallback(c("revenue"), c("box_office")).cast("double").alias("revenue"),
        c("release_date_kaggle").alias("release_date"), c("popularity"), c("vote_average"),
        c("vote_count"), c("genres"), c("original_language"), c("overview"), c("spoken_languages"),
        c("country"), c("production_companies"), c("production_countries"), c("distributor"),
        c("producers"), c("director"), c("starring"), c("cinematography"), c("editors"),
        c("writers"), c("composers"), c("based_on"),
    )
    return resolved.select(*rules.FILM_COLUMNS)


def reconcile_film_sources(spark: SparkSession, wiki: DataFrame, catalog: DataFrame,
                           drop_date_conflicts: bool = False,
                           collapse_box_office_ranges: bool = False) -> DataFrame:
    wiki_clean = clean_wiki_films(spark, wiki, collapse_box_office_ranges=collapse_box_office_ranges, links_needed=True)
    matches = wiki_catalog_matches(wiki_clean, clean_catalog_films(catalog))
    return resolve_films(matches, drop_date_conflicts)


def rating_values(ratings: DataFrame) -> list[float]:
    """Distinct non-NULL ratings among rows with a film id, ascending."""
    return reconcile.distinct_values(ratings.where(F.col("movie_id").isNotNull()), "rating")


def rating_distribution(ratings: DataFrame) -> tuple[DataFrame, list[float]]:
    """Per-(film, star) counts, computed once, and the star values they hold.

    The ratings are read and aggregated once; the small result is kept in
    the shared checkpoint folder so the star values (which name the output
    columns) and the pivot both come from it instead of scanning the ratings
    table twice.
    """
    counts = materialize(reconcile.rating_counts(ratings))
    return counts, reconcile.distinct_values(counts, "rating")


def films_with_rating_counts(films: DataFrame, ratings: DataFrame,
                             values: list[float] | None = None) -> DataFrame:
    """Each film with one count column per star value, 0 for films nobody rated.

    Ratings are aggregated to one row per film before the left join.
    """
    counts, found = rating_distribution(ratings)
    values = found if values is None else values
    pivot = reconcile.pivot_counts(counts, values, fill_zero=True)
    names = [reconcile.rating_column_name(v) for v in values]
    return reconcile.attach_counts(films, pivot, "kaggle_id", "movie_id", names)
