"""Report jobs over the whole wiki and catalogue tables against plain-Python
restatements of what they count."""

import json
import math
import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelwright.plans import film_jobs, rules, wiki_reports
from tests.test_brute_force import FORM_A, FORM_B, WS, clean_pages, expected_clean, flatten, _typed_catalog


def _records(path):
    return [(r["ord"], json.loads(r["body"])) for r in pq.read_table(os.path.join(path, "wiki_films.parquet")).to_pylist()]


def _compact(v):
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_synonym_keys(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = set()
    for ord_, rec in _records(path):
        for field, keys in rules.SYNONYMS.items():
            for k in keys:
                if k in rec:
                    want.add((ord_, field, k, _compact(rec[k])))
                    break
    got = {tuple(r) for r in wiki_reports.merge_synonym_keys(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_fold_alt_titles(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = {}
    for ord_, rec in _records(path):
        alt = {k: (None if v is None else tuple(v) if isinstance(v, list) else (v,))
               for k, v in rec.items() if k in rules.ALT_TITLE_KEYS}
        others = tuple(sorted(k for k in rec if k not in rules.ALT_TITLE_KEYS))
        want[ord_] = (tuple(sorted(alt.items())) if alt else None, others)
    got = {r.ord: (tuple(sorted((k, tuple(v) if v is not None else None) for k, v in r.alt_titles.items()))
                   if r.alt_titles is not None else None, tuple(r.other_keys))
           for r in wiki_reports.fold_alt_titles(spark, path).collect()}
    assert got == want


def _texts(path):
    out = []
    for ord_, _, _, rec, _ in clean_pages(path):
        for f in rules.TEXT_FIELDS:
            if f in rec and rec[f] is not None:
                out.append((ord_, f, flatten(rec[f])))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_money_patterns(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    a, b = re.compile(FORM_A, re.I), re.compile(FORM_B, re.I)
    texts = [t for t in _texts(path) if t[1] in (rules.BOX_OFFICE, rules.BUDGET)]
    want_cov = {}
    for f in (rules.BOX_OFFICE, rules.BUDGET):
        cells = [t for _, g, t in texts if g == f]
        fa = [bool(a.search(t)) for t in cells]
        fb = [bool(b.search(t)) for t in cells]
        want_cov[f] = (len(cells), sum(fa), sum(fb), sum(x and y for x, y in zip(fa, fb)),
                       sum(not x and not y for x, y in zip(fa, fb)))
    got_cov = {r.field: (r.cells, r.form_a, r.form_b, r.both, r.neither)
               for r in wiki_reports.money_pattern_coverage(spark, path).collect()}
    assert got_cov == want_cov
    want_res = {(o, f, t) for o, f, t in texts if not a.search(t) and not b.search(t)}
    assert {tuple(r) for r in wiki_reports.money_pattern_residue(spark, path).collect()} == want_res


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_patterns(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    texts = [(o, t) for o, f, t in _texts(path) if f == rules.RUNNING_TIME]
    only = re.compile(r"^\d*" + WS + r"*minutes$", re.I)
    starts = re.compile(r"^\d*" + WS + r"*m", re.I)
    r = wiki_reports.duration_pattern_coverage(spark, path).first()
    assert (r.cells, r.minutes_only, r.starts_with_m) == (
        len(texts), sum(bool(only.search(t)) for _, t in texts), sum(bool(starts.search(t)) for _, t in texts))
    assert {tuple(x) for x in wiki_reports.duration_pattern_residue(spark, path).collect()} == \
        {(o, t) for o, t in texts if not starts.search(t)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_wiki_stage_widths(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    recs = [rec for _, rec in _records(path)]
    dl = [r for r in recs if ("Director" in r or "Directed by" in r) and "imdb_link" in r]
    feature = [r for r in dl if "No. of episodes" not in r]
    pages = clean_pages(path)
    dedup_keys = set()
    for _, _, _, rec, alt in pages:
        dedup_keys |= set(rec) | {"imdb_id"} | ({"alt_titles"} if alt else set())
    kept = sum(1 for r in wiki_reports.sparse_column_report(spark, path).collect() if r.kept)
    keys = lambda rs: len({k for r in rs for k in r})
    want = {"raw": (len(recs), keys(recs)), "with_director_and_link": (len(dl), keys(dl)),
            "feature_films": (len(feature), keys(feature)), "deduplicated": (len(pages), len(dedup_keys)),
            "pruned": (len(pages), kept)}
    got = {r.stage: (r.records, r.keys) for r in wiki_reports.wiki_stage_widths(spark, path).collect()}
    assert got == want


def _matches(path):
    wiki = {row[1]: row for row in expected_clean(path) if row[1] is not None}
    return [(wiki[c["imdb_id"]], c) for c in _typed_catalog(path) if c["imdb_id"] in wiki]


def test_source_gaps_and_bins(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    pairs = _matches(path)
    measures = {"runtime": (lambda w: w[-1], lambda c: c["runtime"], 10),
                "budget": (lambda w: w[-3], lambda c: c["budget"], 10_000_000),
                "revenue": (lambda w: w[-4], lambda c: c["revenue"], 10_000_000)}
    got = {r.measure: tuple(r)[1:] for r in film_jobs.source_gap_counts(spark, path).collect()}
    for name, (wf, cf, _) in measures.items():
        wm = [wf(w) is None for w, c in pairs]
        cm = [cf(c) is None or cf(c) == 0 for w, c in pairs]
        filled = sum(cf(c) == 0 and wf(w) is not None for w, c in pairs)
        assert got[name] == (len(pairs), sum(wm), sum(cm), sum(x and y for x, y in zip(wm, cm)), filled), name
    bins = {}
    for name, (wf, cf, width) in measures.items():
        for w, c in pairs:
            key = (name, math.floor((wf(w) or 0) / width), math.floor((cf(c) or 0) / width))
            bins[key] = bins.get(key, 0) + 1
    for w, c in pairs:
        wy = w[-2].year if w[-2] else 0
        cy = c["release_date"].year if c["release_date"] else 0
        bins[("release_year", wy, cy)] = bins.get(("release_year", wy, cy), 0) + 1
    got_bins = {(r.measure, r.wiki_bin, r.catalog_bin): r.rows
                for r in film_jobs.source_value_comparison(spark, path).collect()}
    assert got_bins == bins


def test_language_counts_ranked(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    counts = {}
    for w, _ in _matches(path):
        langs = w[6 + [c for _, c in rules.ARRAY_FIELDS].index("languages")]
        counts[langs] = counts.get(langs, 0) + 1
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, ", ".join(kv[0] or ())))
    got = [(tuple(r.languages) if r.languages is not None else None, r["count"], r["rank"])
           for r in film_jobs.wiki_language_counts(spark, path).orderBy("rank").collect()]
    assert [(k, n) for k, n, _ in got] == order
    assert [x[2] for x in got] == list(range(1, len(got) + 1))


def test_stage_row_counts(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    recs = [rec for _, rec in _records(path)]
    feature = [r for r in recs if ("Director" in r or "Directed by" in r) and "imdb_link" in r
               and "No. of episodes" not in r]
    catalog = pq.read_table(os.path.join(path, "catalog_films.parquet")).to_pylist()
    ratings = pq.read_table(os.path.join(path, "film_ratings.parquet")).to_pylist()
    kept = sum(1 for r in wiki_reports.sparse_column_report(spark, path).collect() if r.kept)
    values = {r["rating"] for r in ratings if r["rating"] is not None and r["movie_id"] is not None}
    joined = len(_matches(path))
    want = {"wiki_raw": len(recs), "wiki_feature_films": len(feature),
            "wiki_deduplicated": len(clean_pages(path)), "wiki_fields_kept": kept,
            "catalog_raw": len(catalog), "catalog_not_adult": sum(c["adult"] == "False" for c in catalog),
            "ratings_raw": len(ratings), "films_joined": joined, "films_with_ratings": joined,
            "rating_columns": len(values)}
    assert {r.stage: r.rows for r in film_jobs.stage_row_counts(spark, path).collect()} == want


def test_widen_wiki_records(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.01")
    recs = _records(path)
    keys = sorted({k for _, rec in recs for k in rec})
    df = wiki_reports.widen_wiki_records(spark, path)
    # Keys that differ only by case get a number, in sorted order.
    seen, names = Counter(), []
    for k in keys:
        seen[k.lower()] += 1
        names.append(k if seen[k.lower()] == 1 else f"{k} ({seen[k.lower()]})")
    assert df.columns == ["ord"] + names and max(seen.values()) > 1
    df.write.parquet(f"{scratch}/wide")
    got = {r[0]: tuple(r[1:]) for r in spark.read.parquet(f"{scratch}/wide").collect()}
    want = {o: tuple(_compact(rec[k]) if k in rec else None for k in keys) for o, rec in recs}
    assert got == want


def test_joined_pair_reports(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    pairs = _matches(path)
    title = lambda w: w[5]
    box, bud, rel, run = (lambda w: w[-4]), (lambda w: w[-3]), (lambda w: w[-2]), (lambda w: w[-1])
    want_titles = {(w[1], c["id"], title(w), c["title"]) for w, c in pairs
                   if title(w) is None or c["title"] is None or title(w) != c["title"]}
    got_titles = {tuple(r) for r in film_jobs.title_mismatches(spark, path).collect()}
    assert got_titles == want_titles
    want_box = sorted((w[1], c["id"], round(box(w), 2), round(c["revenue"] or 0.0, 2)) for w, c in pairs
                      if box(w) is not None and box(w) < 1e9)
    got_box = sorted((r.imdb_id, r.kaggle_id, round(r.box_office, 2), round(r.revenue, 2))
                     for r in film_jobs.box_office_below_billion(spark, path).collect())
    assert got_box == want_box
    import datetime as dt
    want_conf = {(w[1], c["id"]) for w, c in pairs if rel(w) and c["release_date"]
                 and rel(w) > dt.date(1996, 1, 1) and c["release_date"] < dt.date(1965, 1, 1)}
    assert {(r.imdb_id, r.kaggle_id) for r in film_jobs.date_conflict_matches(spark, path).collect()} == want_conf
    fb = lambda cat, wiki: wiki if cat == 0 else cat
    want_fb = sorted((w[1], c["id"], fb(c["runtime"], run(w)), fb(float(c["budget"]), bud(w)),
                      fb(c["revenue"], box(w))) for w, c in pairs)
    got_fb = sorted(tuple(r) for r in film_jobs.zero_fallback_values(spark, path).collect())
    assert [tuple(round(x, 2) if isinstance(x, float) else x for x in r) for r in got_fb] == \
        [tuple(round(x, 2) if isinstance(x, float) else x for x in r) for r in want_fb]


def test_reports_on_joined_films(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    catalog = [c for _, c in _matches(path)]
    untitled = sorted((c["imdb_id"], c["id"]) for c in catalog if not c["title"])
    assert sorted((r.imdb_id, r.kaggle_id) for r in film_jobs.films_missing_catalog_title(spark, path).collect()) == untitled
    pairs = film_jobs.wiki_catalog_matches(spark, path).collect()
    codes = Counter(r.original_language for r in pairs)
    order = sorted(codes.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert [tuple(r) for r in film_jobs.original_language_counts(spark, path).orderBy("rank").collect()] == [
        (code, n, k) for k, (code, n) in enumerate(order, 1)]
    same = {c for c in pairs[0].asDict() if len({repr(r[c]) for r in pairs}) == 1}
    assert {r[0] for r in film_jobs.constant_columns(spark, path).collect()} == same


def test_quantiles_are_close_in_rank(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    stars = sorted(r.rating for r in spark.read.parquet(f"{path}/film_ratings.parquet").where("rating is not null").collect())
    for name, value in film_jobs.approx_rating_quantiles(spark, path).first().asDict().items():
        if name.startswith("q"):
            wanted, slack = int(name[1:]) / 100 * len(stars), 0.001 * len(stars) + 1
            assert bisect_left(stars, value) - slack <= wanted <= bisect_right(stars, value) + slack


def test_whole_job_loads_the_film_table(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    loaded = film_jobs.film_catalog_etl(spark, path, f"{scratch}/films", f"{scratch}/ratings")
    want = film_jobs.films_with_rating_counts(spark, path)
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(f"{scratch}/ratings").count() == spark.read.parquet(f"{path}/film_ratings.parquet").count()
