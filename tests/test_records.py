"""Record operators on small pages built here (all titles and names made up)."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reelwright.operators import clean, records
from reelwright.plans import films, rules, wiki_reports
from reelwright.sources.records import scan_records
from tests.helpers import write_wiki


def _recs(spark, scratch, pages):
    write_wiki(spark, scratch, pages)
    return scan_records(spark, spark.read.parquet(f"{scratch}/wiki_films.parquet"))


def test_presence_counts_null_values(spark, scratch):
    pages = [
        {"Director": None, "imdb_link": "x/tt0000001"},                         # kept: null counts
        {"Director": "a", "imdb_link": "x/tt0000002", "No. of episodes": None},  # dropped
        {"Directed By": "a", "imdb_link": "x/tt0000003"},                        # wrong case: dropped
        {"Directed by": "a", "imdb_link": None},                                 # kept
        {"Director": "a"},                                                       # no link: dropped
    ]
    kept = films.feature_films(_recs(spark, scratch, pages)).select("ord").collect()
    assert sorted(r.ord for r in kept) == [0, 3]


def test_fold_alt_titles(spark, scratch):
    pages = [{"French": "a", "Polish": ["b", "c"], "McCune–Reischauer": "d", "title": "t"},
             {"title": "u", "Arabic": None}, {"title": "v"}]
    recs = records.fold_keys(_recs(spark, scratch, pages), rules.ALT_TITLE_KEYS, "alt_titles")
    rows = {r.ord: r for r in recs.select("ord", "alt_titles", F.array_sort(F.map_keys("rec")).alias("k")).collect()}
    assert rows[0].alt_titles == {"French": ["a"], "Polish": ["b", "c"], "McCune–Reischauer": ["d"]}
    assert rows[0].k == ["title"]
    assert rows[1].alt_titles == {"Arabic": None}
    assert rows[2].alt_titles is None


def test_synonyms_overwrite_in_priority_order(spark, scratch):
    pages = [{"Screenplay by": "a", "Story by": "b"},
             {"Released": "a", "Release Date": "b", "Release date": "c"},
             {"Director": "a", "Directed by": None},
             {"Productioncompanies ": "p", "Production company(s)": "q"}]
    merged = records.merge_synonyms(_recs(spark, scratch, pages), rules.SYNONYMS)
    got = merged.select("ord", F.transform_values("rec", lambda k, v: F.to_json(v)).alias("m")).collect()
    m = {r.ord: r.m for r in got}
    assert m[0] == {"Writer(s)": '"b"'}
    assert m[1] == {"Release date": '"a"'}
    assert m[2] == {"Director": "null"}
    assert m[3] == {"Production company(s)": '"p"'}


def test_dedup_keeps_first_and_one_null_id(spark, scratch):
    df = spark.createDataFrame([(0, "x"), (1, "y"), (2, "x"), (3, None), (4, None)], "ord long, k string")
    out = clean.dedup_first(df, "k", "ord")
    assert sorted(r.ord for r in out.collect()) == [0, 1, 3]
    # Same answer whatever the partitioning and input order, and idempotent.
    shuffled = df.repartition(3, "ord").orderBy(F.desc("ord"))
    assert sorted(r.ord for r in clean.dedup_first(shuffled, "k", "ord").collect()) == [0, 1, 3]
    assert sorted(r.ord for r in clean.dedup_first(out, "k", "ord").collect()) == [0, 1, 3]


def test_sparse_threshold_drops_exactly_ninety_percent(spark):
    rows = [(i, "v" if i < 2 else None, "v" if i < 1 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    entries = F.array(F.struct(F.lit("a").alias("field"), F.col("a").isNotNull().alias("filled")),
                      F.struct(F.lit("b").alias("field"), F.col("b").isNotNull().alias("filled")))
    rep = {r.field: r for r in clean.sparse_report(df, entries).collect()}
    assert (rep["a"].rows, rep["a"].nulls, rep["a"].kept) == (10, 8, True)
    assert (rep["b"].rows, rep["b"].nulls, rep["b"].kept) == (10, 9, False)


def test_needed_field_pruned_fails_naming_it(spark):
    report = spark.createDataFrame([("Budget", 10, 9, False), ("url", 10, 0, True)],
                                   "field string, rows bigint, nulls bigint, kept boolean")
    with pytest.raises(ValueError, match="Budget"):
        clean.require_kept(report, ["url", "Budget"])


def test_non_object_body_fails_naming_its_position(spark, scratch):
    write_wiki(spark, scratch, ['{"a": 1}', "[1, 2]"])
    recs = scan_records(spark, spark.read.parquet(f"{scratch}/wiki_films.parquet"))
    with pytest.raises(Exception, match="ord 1"):
        recs.collect()


def test_repeated_key_keeps_last_value(spark, scratch):
    write_wiki(spark, scratch, ['{"a": "x", "a": "y"}'])
    recs = scan_records(spark, spark.read.parquet(f"{scratch}/wiki_films.parquet"))
    assert recs.select(F.to_json(F.col("rec")["a"])).first()[0] == '"y"'


def test_scan_keeps_compact_unescaped_json(spark, scratch):
    write_wiki(spark, scratch, ['{"T": "caf\\u00e9", "L": ["a", "b"], "n": null, "y": 1999}'])
    out = wiki_reports.scan_wiki_records(spark, scratch).first()
    assert out.fields == {"T": '"café"', "L": '["a","b"]', "n": "null", "y": "1999"}
    assert out.n_keys == 4


def test_key_inventory_kinds(spark, scratch):
    pages = [{"a": "s", "b": ["x"]}, {"a": None, "b": 3}, {"a": "t"}]
    inv = {r.key: r for r in wiki_reports.wiki_key_inventory(spark, _dir(spark, scratch, pages)).collect()}
    assert (inv["a"].records, inv["a"].strings, inv["a"].nulls) == (3, 2, 1)
    assert (inv["b"].records, inv["b"].lists, inv["b"].numbers) == (2, 1, 1)


def _dir(spark, scratch, pages):
    write_wiki(spark, scratch, pages)
    return scratch


def test_extract_ids_only_from_string_links(spark, scratch):
    pages = [{"imdb_link": "https://x/title/tt12345678/"}, {"imdb_link": ["tt1234567"]}, {"x": 1},
             {"imdb_link": "https://x/title/"}]
    got = {r.ord: (r.imdb_link, r.imdb_id) for r in wiki_reports.extract_imdb_ids(spark, _dir(spark, scratch, pages)).collect()}
    assert got == {0: ("https://x/title/tt12345678/", "tt1234567"), 1: (None, None), 2: (None, None),
                   3: ("https://x/title/", None)}


def test_flatten_and_irregular_cells(spark, scratch):
    pages = [{"Director": "d", "imdb_link": "tt0000001", "Budget": ["$3 million", "(US)"],
              "Box office": 5, "Running time": "90 min", "Release date": None}]
    d = _dir(spark, scratch, pages)
    flat = {r.field: r.text for r in wiki_reports.flatten_list_cells(spark, d).collect()}
    assert flat == {"Budget": "$3 million (US)", "Box office": "5", "Running time": "90 min"}
    odd = {r.field: (r.kind, r.value) for r in wiki_reports.irregular_cells(spark, d).collect()}
    assert odd == {"Budget": ("list", '["$3 million","(US)"]'), "Box office": ("number", "5")}


def test_read_json_array_files_in_file_order(spark, scratch):
    from reelwright.sources.records import read_json_array_records

    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"title": "A1"}, {"title": "A2", "x": None}, {"title": "é"}], f)
    with open(os.path.join(folder, "b.json"), "w") as f:
        json.dump([{"title": "B1"}], f)
    rows = read_json_array_records(spark, folder).orderBy("ord").collect()
    assert [json.loads(r.body)["title"] for r in rows] == ["A1", "A2", "é", "B1"]
    recs = scan_records(spark, read_json_array_records(spark, folder))
    assert recs.count() == 4


def test_sparse_report_over_record_maps(spark, scratch):
    pages = [{"a": 1, "b": None}, {"a": None}, {"a": 2, "c": "x"}]
    recs = _recs(spark, scratch, pages)
    entries = clean.null_entries(F.col("rec"), {"ord": F.col("ord")})
    rep = {r.field: (r.rows, r.nulls, r.kept) for r in clean.sparse_report(recs, entries, 0.5).collect()}
    assert rep == {"a": (3, 1, True), "b": (3, 3, False), "c": (3, 2, False), "ord": (3, 0, True)}


def test_truncated_json_array_file_fails(spark, scratch):
    from reelwright.sources.records import read_json_array_records

    folder = os.path.join(scratch, "cut")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"title": "A1"}, {"title": "A')   # made up, cut off mid-record
    with pytest.raises(Exception):
        read_json_array_records(spark, folder).collect()


def test_read_json_lines_in_file_order_across_splits(spark, scratch):
    from reelwright.sources.records import read_json_lines_records

    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    titles = {"a.jsonl": [f"A{i:03d}" for i in range(300)], "b.jsonl": [f"B{i:03d}" for i in range(50)]}
    for name, ts in titles.items():
        with open(os.path.join(folder, name), "w") as f:
            for t in ts:
                f.write(json.dumps({"title": t}) + "\n")
            f.write("\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")   # several splits per file
    try:
        df = read_json_lines_records(spark, folder)
        rows = df.orderBy("ord").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [json.loads(r.body)["title"] for r in rows] == titles["a.jsonl"] + titles["b.jsonl"]
    assert len({r.ord for r in rows}) == len(rows)


@pytest.mark.parametrize("block", [64, 1 << 27])
def test_one_json_array_is_read_in_blocks(spark, scratch, block):
    from reelwright.sources.records import read_json_array_records

    # Made-up pages with braces, quotes and backslashes inside strings.
    pages = [{"a": "}{" * k, "b": {"c": [{"d": '"}'}, "\\"]}, "é}": None} for k in range(20)] + [{}, {"x": "\\\\\"},{"}]
    path = os.path.join(scratch, "pages.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(" [\n" + " ,\n".join(json.dumps(p, ensure_ascii=False, indent=k % 2 or None) for k, p in enumerate(pages)) + "\n]\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = read_json_array_records(spark, path).orderBy("ord").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [json.loads(r.body) for r in rows] == pages
    assert [r.ord for r in rows] == list(range(len(pages)))


@pytest.mark.parametrize("form", ["array", "lines"])
def test_no_task_gets_all_text_of_a_file(spark, scratch, form):
    from reelwright.sources import records

    pages = [json.dumps({"a": k, "b": "x" * 50}) for k in range(200)]
    path = os.path.join(scratch, "pages.json")
    with open(path, "w") as f:
        f.write("\n".join(pages) if form == "lines" else "[" + ",\n".join(pages) + "]")
    read = records.read_json_lines_records if form == "lines" else records.read_json_array_records
    # Small blocks, and no join that Spark takes for small, stand for a large file.
    conf = {"spark.sql.files.maxPartitionBytes": "2048", "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        tasks = read(spark, path).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(t["count"] for t in tasks) == 200 and max(t["count"] for t in tasks) < 120


@pytest.mark.parametrize("text,good", [("[]", True), ('[{"a": 1}', False), ('[{"a": 1}, {"b', False), ('[{"a": 1} {"b": 2}]', False),
                                       ('[{"a": 1}, 5]', False), ('[{"a": "}]', False), ("", False)])
def test_only_whole_arrays_of_objects_are_read(spark, scratch, text, good):
    from reelwright.sources.records import read_json_array_records

    path = os.path.join(scratch, "pages.json")
    with open(path, "w") as f:
        f.write(text)
    if good:
        assert read_json_array_records(spark, path).count() == 0
    else:
        with pytest.raises(Exception, match="JSON"):
            read_json_array_records(spark, path).count()
