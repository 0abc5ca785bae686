"""The page-cleaning jobs against a plain-Python restatement of their rules,
run over the whole wiki table of each test folder."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from reelwright.plans import film_jobs, rules, wiki_reports

WS = r"[\s\x1c-\x1f]"
FORM_A = r"\$" + WS + r"*\d+\.?\d*" + WS + r"*[mb]illi?on"
FORM_B = r"\$" + WS + r"*\d{1,3}(?:[,\.]\d{3})+(?!" + WS + r"[mb]illion)"
MONEY = re.compile("(?:" + FORM_A + "|" + FORM_B + ")", re.IGNORECASE)
MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
DATE = re.compile("|".join([MONTHS + WS + r"[123]\d," + WS + r"\d{4}", r"\d{4}.[01]\d.[123]\d",
                            MONTHS + WS + r"\d{4}", r"\d{4}"]))
DURATION = re.compile(r"(\d+)" + WS + r"*ho?u?r?s?" + WS + r"*(\d*)|(\d+)" + WS + r"*m")
MONTH_NUMBER = {m: i for i, m in enumerate(MONTHS[3:-1].split("|"), 1)}

# The film job's keys, stated here by themselves so that a wrong one in the library shows.
ALT_TITLE_KEYS = {
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune-Reischauer", "McCune–Reischauer", "Original title", "Polish", "Revised Romanization", "Romanized",
    "Russian", "Simplified", "Traditional", "Yiddish"}
SYNONYMS = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Country": ["Country of origin", "Country"], "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"], "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"]}


def money(text):
    if text is None:
        return None
    m = MONEY.search(text)
    if not m:
        return None
    s = m.group(0)
    if re.search("illi?on$", s, re.IGNORECASE):
        number = float(re.sub(r"[$a-zA-Z]|" + WS, "", s))
        return number * (1e9 if "b" in s.lower() else 1e6)
    digits = re.sub(r"[$,]|" + WS, "", s)
    return float(digits) if digits.count(".") <= 1 else None


def budget_text(text):
    text = re.sub(r"\$.*[-—–](?![a-z])", "$", text)
    return re.sub(r"\[\d+\]" + WS + "*", "", text)


def release_date(text):
    if text is None:
        return None
    m = DATE.search(text)
    if not m:
        return None
    s = m.group(0)
    try:
        if s[0].isalpha():
            year = int(s[-4:])
            day = re.search(WS + r"(\d\d),", s)
            return dt.date(year, MONTH_NUMBER[re.match("[A-Za-z]+", s).group(0)], int(day.group(1)) if day else 1)
        if len(s) == 4:
            return dt.date(int(s), 1, 1)
        return dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def running_time(text):
    if text is None:
        return None
    m = DURATION.search(text)
    if not m:
        return 0.0
    h, mins, n = (float(g) if g else 0.0 for g in m.groups())
    return n if n != 0 else h * 60 + mins


def flatten(v):
    if isinstance(v, list):
        return " ".join(x if isinstance(x, str) else json.dumps(x) for x in v)
    if isinstance(v, str):
        return v
    if v is None:
        return None
    return json.dumps(v)


def as_array(v):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(x if isinstance(x, str) else json.dumps(x, separators=(",", ":")) for x in v)
    if isinstance(v, str):
        return (v,)
    return (json.dumps(v),)


def clean_pages(folder):
    table = pq.read_table(os.path.join(folder, "wiki_films.parquet")).to_pylist()
    firsts = {}
    for row in sorted(table, key=lambda r: r["ord"]):
        rec = json.loads(row["body"])
        if not (("Director" in rec or "Directed by" in rec) and "imdb_link" in rec
                and "No. of episodes" not in rec):
            continue
        link = rec["imdb_link"] if isinstance(rec["imdb_link"], str) else None
        found = re.search(r"tt[0-9]{7}", link) if link else None
        imdb_id = found.group(0) if found else None
        if imdb_id in firsts:
            continue
        merged = {k: v for k, v in rec.items()
                  if k not in ALT_TITLE_KEYS and not any(k in keys or k == f for f, keys in SYNONYMS.items())}
        for field, keys in SYNONYMS.items():
            for k in keys:
                if k in rec:
                    merged[field] = rec[k]
                    break
        alt = {k: v for k, v in rec.items() if k in ALT_TITLE_KEYS}
        firsts[imdb_id] = (row["ord"], imdb_id, link, merged, alt)
    return list(firsts.values())


def expected_clean(folder):
    out = []
    for ord_, imdb_id, link, rec, _ in clean_pages(folder):
        year = rec.get("year")
        bu = rec.get("Budget")
        out.append((ord_, imdb_id, rec.get("url"), year if isinstance(year, int) else None, link,
                    rec.get("title"), *[as_array(rec.get(f)) for f, _ in rules.ARRAY_FIELDS],
                    money(flatten(rec.get("Box office"))),
                    money(budget_text(flatten(bu))) if flatten(bu) is not None else None,
                    release_date(flatten(rec.get("Release date"))),
                    running_time(flatten(rec.get("Running time")))))
    return out


def _key(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_wiki_films_matches_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = [tuple(tuple(x) if isinstance(x, list) else x for x in r)
           for r in film_jobs.clean_wiki_films(spark, path).collect()]
    want = expected_clean(path)
    assert len(got) == len(want)
    assert sorted(map(_key, got), key=repr) == sorted(map(_key, want), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sparse_report_matches_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    pages = clean_pages(path)
    nulls = {}
    for _, imdb_id, _, rec, alt in pages:
        for k, v in rec.items():
            nulls.setdefault(k, 0)
            nulls[k] += v is None
        nulls.setdefault("imdb_id", 0)
        nulls["imdb_id"] += imdb_id is None
        nulls.setdefault("alt_titles", 0)
        nulls["alt_titles"] += not alt
    n = len(pages)
    want = {f: (n, n - sum(1 for p in pages if _filled(p, f))) for f in nulls}
    got = {r.field: (r.rows, r.nulls, r.kept) for r in wiki_reports.sparse_column_report(spark, path).collect()}
    assert set(got) == set(want)
    for f, (rows, nl, kept) in got.items():
        assert (rows, nl) == want[f], f
        assert kept == (nl < 0.9 * rows)


def _filled(page, field):
    _, imdb_id, _, rec, alt = page
    if field == "imdb_id":
        return imdb_id is not None
    if field == "alt_titles":
        return bool(alt)
    return field in rec and rec[field] is not None


def _typed_catalog(folder):
    out = []
    for r in pq.read_table(os.path.join(folder, "catalog_films.parquet")).to_pylist():
        if r["adult"] != "False":
            continue
        num = lambda x: float(x) if x is not None and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", x.strip()) else None
        out.append({"id": int(r["id"]), "imdb_id": r["imdb_id"], "title": r["title"], "budget": int(r["budget"]),
                    "revenue": num(r["revenue"]), "runtime": num(r["runtime"]),
                    "release_date": dt.date.fromisoformat(r["release_date"]) if r["release_date"] else None})
    return out


def test_films_with_rating_counts_matches_plain_python(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    wiki = {row[1]: row for row in expected_clean(path) if row[1] is not None}
    ratings = pq.read_table(os.path.join(path, "film_ratings.parquet")).to_pylist()
    values = sorted({r["rating"] for r in ratings if r["rating"] is not None and r["movie_id"] is not None})
    counts = {}
    for r in ratings:
        if None not in (r["movie_id"], r["rating"], r["user_id"]):
            counts[(r["movie_id"], r["rating"])] = counts.get((r["movie_id"], r["rating"]), 0) + 1
    fallback = lambda cat, w: w if cat == 0 else cat
    want = []
    for c in _typed_catalog(path):
        w = wiki.get(c["imdb_id"])
        if w is None:
            continue
        want.append((c["imdb_id"], c["id"], fallback(c["runtime"], w[-1]),
                     fallback(float(c["budget"]), w[-3]), fallback(c["revenue"], w[-4]),
                     c["release_date"], *[counts.get((c["id"], v), 0) for v in values]))
    df = film_jobs.films_with_rating_counts(spark, path)
    rating_cols = [c for c in df.columns if c.startswith("rating_")]
    assert len(rating_cols) == len(values)
    got = [tuple(r) for r in df.select("imdb_id", "kaggle_id", "runtime", "budget", "revenue",
                                         "release_date", *rating_cols).collect()]
    assert sorted(map(_key, got), key=repr) == sorted(map(_key, want), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,field,parse", [
    (wiki_reports.parse_box_office, "Box office", money), (wiki_reports.clean_budget_text, "Budget", budget_text),
    (wiki_reports.parse_budget, "Budget", lambda t: money(budget_text(t))),
    (wiki_reports.parse_release_dates, "Release date", release_date),
    (wiki_reports.parse_running_times, "Running time", running_time)])
def test_texts_parsed_one_field_at_a_time(spark, data_root, folder, job, field, parse):
    path = os.path.join(data_root, folder)
    want = {ord_: parse(flatten(rec[field])) for ord_, _, _, rec, _ in clean_pages(path) if rec.get(field) is not None}
    got = {r[0]: r[1] for r in job(spark, path).collect()}
    assert {k: _key([v]) for k, v in got.items()} == {k: _key([v]) for k, v in want.items()} and want
