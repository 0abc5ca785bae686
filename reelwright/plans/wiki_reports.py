"""Jobs over the scraped pages: record views, key inventories, cleaning stages
and the text-pattern reports behind the money, date and duration parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelwright.functions import text
from reelwright.functions.variants import flatten_text, is_present_value, json_text, kind
from reelwright.operators import clean, profile, records
from reelwright.plans import films, rules
from reelwright.session import materialize
from reelwright.sources.records import fields_as_text, scan_records
from reelwright.sources.tables import read_catalog, read_wiki


def _records(spark: SparkSession, sf_dir: str, keep_body: bool = False) -> DataFrame:
    return scan_records(spark, read_wiki(spark, sf_dir), keep_body=keep_body)


def scan_wiki_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as ``(ord, fields, n_keys)``: each key mapped to its value's
    compact JSON text. Fails naming the page when a body is not a JSON object."""
    recs = _records(spark, sf_dir)
    return recs.select("ord", fields_as_text(F.col("rec")).alias("fields"),
                       F.size("rec").cast("int").alias("n_keys"))


def wiki_key_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every key with the records holding it and the kinds of value it takes."""
    return records.key_inventory(_records(spark, sf_dir))


def widen_wiki_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One column per key seen (values as JSON text), NULL where absent."""
    return records.widen(_records(spark, sf_dir))


def filter_feature_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages with a director key and an imdb link and no episode count."""
    return films.feature_films(_records(spark, sf_dir, keep_body=True)).select("ord", "body")


def fold_alt_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alternate-title keys folded into one map; the remaining keys listed."""
    folded = records.fold_keys(_records(spark, sf_dir), rules.ALT_TITLE_KEYS, rules.ALT_TITLES)
    return folded.select("ord", rules.ALT_TITLES, F.array_sort(F.map_keys("rec")).alias("other_keys"))


def merge_synonym_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page and canonical field, the source key that wins and its value."""
    return records.synonym_sources(_records(spark, sf_dir), rules.SYNONYMS)


def extract_imdb_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page, the imdb link and the 'tt' + seven digits id taken from it."""
    return films.with_imdb_id(_records(spark, sf_dir)).select("ord", "imdb_link", "imdb_id")


def dedup_wiki_by_imdb(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first feature-film page in file order per imdb id."""
    return films.deduplicated_records(spark, read_wiki(spark, sf_dir), keep_body=True) \
        .select("ord", "imdb_id", "body")


def sparse_column_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null counts of the merged fields and whether each is kept."""
    return films.wiki_sparse_report(films.clean_pages(spark, read_wiki(spark, sf_dir)))


def text_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(ord, field, value)`` for the money, date and duration fields of the
    deduplicated, merged pages, where the value is present and not null.

    The merged values are taken before repeated pages are dropped, so the
    shuffle carries four values of each page instead of its whole record.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("field"), films.merged_value(f).alias("value"))
                      for f in rules.TEXT_FIELDS])
    pages = films.with_imdb_id(films.feature_films(_records(spark, sf_dir))).select("ord", "imdb_id", cells.alias("cells"))
    return (clean.dedup_first(pages, "imdb_id", "ord").select("ord", F.inline("cells"))
            .filter(is_present_value(F.col("value"))).withColumn("kind", kind(F.col("value"))))


def flatten_list_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Money, date and duration cells as one string each (lists joined by a space)."""
    return text_cells(spark, sf_dir).select(
        "ord", "field", flatten_text(F.col("value"), F.col("kind")).alias("text"))


def _texts(spark: SparkSession, sf_dir: str, field: str) -> DataFrame:
    return flatten_list_cells(spark, sf_dir).filter(F.col("field") == field)


def parse_box_office(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _texts(spark, sf_dir, rules.BOX_OFFICE).select("ord", text.parse_money(F.col("text")).alias("box_office"))


def clean_budget_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _texts(spark, sf_dir, rules.BUDGET).select("ord", text.clean_budget_text(F.col("text")).alias("cleaned"))


def parse_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _texts(spark, sf_dir, rules.BUDGET).select(
        "ord", text.parse_money(text.clean_budget_text(F.col("text"))).alias("budget"))


def parse_release_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _texts(spark, sf_dir, rules.RELEASE_DATE).select(
        "ord", text.parse_release_date(F.col("text")).alias("release_date"))


def parse_running_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _texts(spark, sf_dir, rules.RUNNING_TIME).select(
        "ord", text.parse_running_time(F.col("text")).alias("running_time"))


def money_pattern_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per money field: texts, and how many contain form A, form B, both or neither."""
    cells = flatten_list_cells(spark, sf_dir)
    a, b = text.has_money_form_a(F.col("text")), text.has_money_form_b(F.col("text"))
    aggs = []
    for i, f in enumerate([rules.BOX_OFFICE, rules.BUDGET]):
        is_f = F.col("field") == f
        aggs += [F.count_if(is_f).alias(f"cells{i}"), F.count_if(is_f & a).alias(f"a{i}"),
                 F.count_if(is_f & b).alias(f"b{i}"), F.count_if(is_f & a & b).alias(f"ab{i}"),
                 F.count_if(is_f & ~a & ~b).alias(f"n{i}")]
    wide = cells.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"cells{i}").alias("cells"),
                              F.col(f"a{i}").alias("form_a"), F.col(f"b{i}").alias("form_b"),
                              F.col(f"ab{i}").alias("both"), F.col(f"n{i}").alias("neither"))
                     for i, f in enumerate([rules.BOX_OFFICE, rules.BUDGET])])
    return wide.select(F.inline(rows))


def money_pattern_residue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Money texts no known form matches: the values the parser turns to NULL."""
    cells = flatten_list_cells(spark, sf_dir).filter(F.col("field").isin(rules.BOX_OFFICE, rules.BUDGET))
    return cells.filter(~text.has_money_form_a(F.col("text")) & ~text.has_money_form_b(F.col("text")))


def duration_pattern_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running-time texts: all, those only in minutes, those starting with minutes."""
    cells = _texts(spark, sf_dir, rules.RUNNING_TIME)
    return cells.agg(F.count(F.lit(1)).alias("cells"),
                     F.count_if(text.minutes_only(F.col("text"))).alias("minutes_only"),
                     F.count_if(text.starts_with_minutes(F.col("text"))).alias("starts_with_m"))


def duration_pattern_residue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running-time texts that do not start with a minutes figure."""
    return _texts(spark, sf_dir, rules.RUNNING_TIME).filter(
        ~text.starts_with_minutes(F.col("text"))).select("ord", "text")


def irregular_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Money, date and duration cells that are not plain strings."""
    cells = text_cells(spark, sf_dir)
    return cells.filter(F.col("kind") != "string").select(
        "ord", "field", "kind", json_text(F.col("value")).alias("value"))


def wiki_records_with_key(spark: SparkSession, sf_dir: str, key: str = "Arabic") -> DataFrame:
    """Pages holding a non-null value under ``key``, with that value."""
    recs = _records(spark, sf_dir, keep_body=True)
    return records.key_value_records(recs, key).select("ord", "value", "body")


def first_wiki_records(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    return profile.head(read_wiki(spark, sf_dir).select("ord", "body"), "ord", n)


def last_wiki_records(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    return profile.tail(read_wiki(spark, sf_dir).select("ord", "body"), "ord", n)


def wiki_records_slice(spark: SparkSession, sf_dir: str, start: int = 3600, stop: int = 3605) -> DataFrame:
    return profile.positional_slice(read_wiki(spark, sf_dir).select("ord", "body"), "ord", start, stop)


def wiki_stage_widths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and distinct keys at each cleaning stage of the pages.

    Each page is parsed once, into its keys and the stages it reaches.
    """
    rec = F.col("rec")
    linked = records.key_presence_filter(rec, any_of=rules.DIRECTOR_KEYS, all_of=rules.REQUIRED_KEYS)
    feature = records.key_presence_filter(rec, any_of=rules.DIRECTOR_KEYS, all_of=rules.REQUIRED_KEYS,
                                          none_of=rules.EXCLUDED_KEYS)
    parsed = materialize(films.with_imdb_id(_records(spark, sf_dir)).select(
        "ord", "imdb_id", F.map_keys(rec).alias("keys"), films.merged_field_flags().alias("fields"),
        F.lit(True).alias("raw"), linked.alias("with_director_and_link"), feature.alias("feature_films")))
    stages = ["raw", "with_director_and_link", "feature_films"]
    by_key = parsed.select(F.explode("keys").alias("key"), *stages).groupBy("key").agg(
        *[F.max(s).alias(s) for s in stages])

    def by_stage(counted: DataFrame, name: str) -> DataFrame:
        return counted.agg(*[F.count_if(s).alias(s) for s in stages]).select(
            F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias(name)) for s in stages])))

    pages = clean.dedup_first(parsed.where("feature_films").select("ord", "imdb_id", "fields"), "imdb_id", "ord")
    # Alternate titles are a key only where a page has some.
    held = F.filter("fields", lambda e: (e["field"] != rules.ALT_TITLES) | e["filled"])
    merged = pages.agg(F.count(F.lit(1)).alias("records")).crossJoin(
        pages.select(F.explode(held).alias("e")).agg(F.count_distinct("e.field").alias("keys"))).crossJoin(
        clean.sparse_report(pages, F.col("fields"), rules.SPARSE_THRESHOLD).agg(F.count_if("kept").alias("kept")))
    last = merged.select(F.inline(F.array(
        F.struct(F.lit("deduplicated").alias("stage"), "records", "keys"),
        F.struct(F.lit("pruned").alias("stage"), "records", F.col("kept").alias("keys")))))
    return by_stage(parsed, "records").join(by_stage(by_key, "keys"), "stage").unionByName(last)


def scraped_page_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every page, whether it reached the film table or which rule dropped it.

    ``outcome`` is the first rule that applies; ``film_rows`` is how many rows
    of the film table the page gives, one per catalogue row with its id.
    """
    rec = F.col("rec")
    dropped = (F.when(~records.key_presence_filter(rec, any_of=rules.DIRECTOR_KEYS), "no director")
               .when(~records.key_presence_filter(rec, all_of=rules.REQUIRED_KEYS), "no link")
               .when(~records.key_presence_filter(rec, none_of=rules.EXCLUDED_KEYS), "episodes")
               .when(F.col("imdb_id").isNull(), "no id"))
    pages = materialize(films.with_imdb_id(_records(spark, sf_dir)).select("ord", "imdb_id", dropped.alias("dropped")))
    firsts = pages.where("dropped is null").groupBy("imdb_id").agg(F.min("ord").alias("first"))
    listed = films.catalog_not_adult(read_catalog(spark, sf_dir)).groupBy("imdb_id").agg(F.count(F.lit(1)).alias("rows"))
    outcome = F.coalesce("dropped", F.when(F.col("ord") > F.col("first"), "repeated page"),
                         F.when(F.col("rows").isNull(), "not in catalogue"), F.lit("in film table"))
    return pages.join(firsts.join(listed, "imdb_id", "left"), "imdb_id", "left").select(
        "ord", "imdb_id", outcome.alias("outcome"),
        F.when(outcome == "in film table", F.col("rows")).otherwise(0).alias("film_rows"))


def plain_title(title: F.Column) -> F.Column:
    """A title's letters and digits in lower case, without a final remark in round brackets; NULL if none are left."""
    bare = F.regexp_replace(F.trim(title), r"\([^()]*\)$", "")
    return F.nullif(F.regexp_replace(F.lower(bare), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def match_unlinked_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Film pages without a usable link, matched to the catalogue by title and year.

    Left out are catalogue films that a linked page already has. ``sure`` is
    true if the page fits one film only, and the film one page only.
    """
    rec = F.col("rec")
    as_text = lambda key: F.try_variant_get(F.element_at(rec, F.lit(key)), "$", "string")
    by_director = records.key_presence_filter(rec, any_of=rules.DIRECTOR_KEYS, none_of=rules.EXCLUDED_KEYS)
    linked = records.key_presence_filter(rec, all_of=rules.REQUIRED_KEYS)
    pages = materialize(films.with_imdb_id(_records(spark, sf_dir).where(by_director)).select(
        "ord", "imdb_id", linked.alias("linked"), plain_title(as_text("title")).alias("name"), as_text("year").alias("year")))
    rows = films.catalog_not_adult(read_catalog(spark, sf_dir)).select(
        F.col("id").alias("catalog_id"), "imdb_id", plain_title(F.col("title")).alias("name"),
        F.substring("release_date", 1, 4).alias("year"))
    taken = rows.join(pages.where("linked").select("imdb_id"), "imdb_id", "left_semi").select("catalog_id")
    open_films = rows.join(taken, "catalog_id", "left_anti").drop("imdb_id")
    lost = pages.join(rows.select("imdb_id"), "imdb_id", "left_anti")
    found = materialize(lost.join(open_films, ["name", "year"]).select("ord", "catalog_id").distinct())
    alone = lambda side: F.count(F.lit(1)).over(Window.partitionBy(side)) == 1
    return found.select("ord", "catalog_id", (alone("ord") & alone("catalog_id")).alias("sure"))


# ---------------------------------------------------------------- expected-result SQL
# Plain SQL stating what some of the queries above return, over a view named
# wiki_films. Tests run it in DuckDB and compare.

FIRST_WIKI_RECORDS_SQL = "SELECT ord, body FROM wiki_films ORDER BY ord LIMIT 5"

LAST_WIKI_RECORDS_SQL = """
SELECT ord, body FROM (SELECT ord, body FROM wiki_films ORDER BY ord DESC LIMIT 5) ORDER BY ord
"""

WIKI_RECORDS_SLICE_SQL = "SELECT ord, body FROM wiki_films ORDER BY ord LIMIT 5 OFFSET 3600"

_FEATURE = """(list_contains(json_keys(body), 'Director') OR list_contains(json_keys(body), 'Directed by'))
  AND list_contains(json_keys(body), 'imdb_link') AND NOT list_contains(json_keys(body), 'No. of episodes')"""

FILTER_FEATURE_FILMS_SQL = f"SELECT ord, body FROM wiki_films WHERE {_FEATURE}"

_LINK = """CASE WHEN json_type(body, '$."imdb_link"') = 'VARCHAR'
  THEN json_extract_string(body, '$."imdb_link"') END"""

EXTRACT_IMDB_IDS_SQL = f"""
SELECT ord, {_LINK} AS imdb_link, nullif(regexp_extract({_LINK}, 'tt[0-9]{{7}}'), '') AS imdb_id
FROM wiki_films
"""

DEDUP_WIKI_BY_IMDB_SQL = f"""
SELECT ord, imdb_id, body FROM (
  SELECT ord, nullif(regexp_extract({_LINK}, 'tt[0-9]{{7}}'), '') AS imdb_id, body
  FROM wiki_films WHERE {_FEATURE})
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY ord) = 1
"""

WIKI_KEY_INVENTORY_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE type = 'VARCHAR') AS BIGINT) AS strings,
       CAST(count(*) FILTER (WHERE type = 'ARRAY') AS BIGINT) AS lists,
       CAST(count(*) FILTER (WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS BIGINT) AS numbers,
       CAST(count(*) FILTER (WHERE type = 'NULL') AS BIGINT) AS nulls
FROM wiki_films, json_each(body)
GROUP BY key
"""

WIKI_RECORDS_WITH_KEY_SQL = """
SELECT ord, CAST(value AS VARCHAR) AS value, body
FROM wiki_films, json_each(body)
WHERE key = 'Arabic' AND type <> 'NULL'
"""

_PLAIN_TITLE = r"""nullif(regexp_replace(lower(regexp_replace(trim({}), '\([^()]*\)$', '')), '[^\p{{L}}\p{{Nd}}]', '', 'g'), '')"""

MATCH_UNLINKED_PAGES_SQL = f"""
WITH listed AS (SELECT * FROM catalog_films WHERE adult = 'False'),
pages AS (
    SELECT ord, nullif(regexp_extract({_LINK}, 'tt[0-9]{{7}}'), '') AS imdb_id, {_PLAIN_TITLE.format("body->>'$.title'")} AS title, body->>'$.year' AS year,
           {_FEATURE} AS feature
    FROM wiki_films
    WHERE (list_contains(json_keys(body), 'Director') OR list_contains(json_keys(body), 'Directed by'))
      AND NOT list_contains(json_keys(body), 'No. of episodes')),
free AS (SELECT id, {_PLAIN_TITLE.format("title")} AS title, release_date FROM listed
         WHERE id NOT IN (SELECT id FROM listed WHERE imdb_id IN (SELECT imdb_id FROM pages WHERE feature))),
found AS (SELECT DISTINCT p.ord, f.id AS catalog_id FROM pages p JOIN free f
          ON p.title = f.title AND starts_with(f.release_date, p.year)
          WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.imdb_id = p.imdb_id))
SELECT ord, catalog_id, count(*) OVER (PARTITION BY ord) = 1 AND count(*) OVER (PARTITION BY catalog_id) = 1 AS sure
FROM found
"""
