"""Data-quality reports on small frames built here."""

import pytest
from pyspark.sql import functions as F

from reelwright.operators import profile


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = profile.describe(df, "x").first()
    assert (r["count"], r.min, r.max) == (4, 1.0, 10.0)
    assert (r.q25, r.q50) == (1.75, 2.5)
    assert r.mean == 4.0 and r.std == pytest.approx(4.0824829, rel=1e-6)


def test_histogram_bins_include_max_and_empty_bins(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (5.0,), (5.0,), (None,)], "x double")
    rows = profile.histogram(df, "x", 10).collect()
    assert [r.bin for r in rows] == list(range(1, 11))
    assert sum(r["count"] for r in rows) == 4
    assert rows[-1]["count"] == 2 and rows[0]["count"] == 1 and rows[1]["count"] == 1
    assert rows[0].lower == 0.5 and rows[-1].upper == pytest.approx(5.0)


def test_histogram_single_value_widens_range(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.histogram(df, "x", 10).collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == pytest.approx(3.5)
    assert sum(r["count"] for r in rows) == 2


def test_constant_columns(spark):
    df = spark.createDataFrame([("a", None, "a", [1, 2]), ("a", None, None, [1, 2])],
                               "c1 string, c2 string, c3 string, c4 array<int>")
    assert sorted(r.column for r in profile.constant_columns(df).collect()) == ["c1", "c2", "c4"]
    assert profile.constant_columns(df.limit(0)).count() == 0


def test_ranked_counts_null_is_a_value(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), (None,), ("c",)], "v string")
    rows = [(r.v, r["count"], r["rank"]) for r in profile.ranked_counts(df, "v").orderBy("rank").collect()]
    assert rows == [("b", 2, 1), (None, 2, 2), ("a", 1, 3), ("c", 1, 4)]


def test_narrowest_types(spark):
    df = spark.createDataFrame([("1", "1.5", "True", "2000-01-01", "x", None),
                                ("-2", "1e3", "False", None, "1", None)],
                               "a string, b string, c string, d string, e string, f string")
    got = [(r.position, r.column, r.type, r.non_nulls) for r in profile.narrowest_types(df).collect()]
    assert got == [(1, "a", "BIGINT", 2), (2, "b", "DOUBLE", 2), (3, "c", "BOOLEAN", 2),
                   (4, "d", "DATE", 1), (5, "e", "STRING", 2), (6, "f", "STRING", 0)]


def test_null_profile(spark):
    df = spark.createDataFrame([(1, None), (None, "")], "a int, b string")
    got = {r.column: (r.nulls, r.non_nulls) for r in profile.null_profile(df, "t").collect()}
    assert got == {"a": (1, 1), "b": (1, 1)}


def test_approx_quantiles_within_rank_error(spark):
    values = [0.5 * (1 + (i * 7) % 10) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    probs = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
    got = profile.approx_quantiles(df, "r", probs).first()
    n = len(values)
    for name, p in probs.items():
        q = got[name]
        assert q in values
        assert sum(v <= q for v in values) >= (p - 0.01) * n
        assert sum(v >= q for v in values) >= (1 - p - 0.01) * n


def test_head_tail_slice(spark):
    df = spark.range(20).select(F.col("id").alias("ord"), (F.col("id") * 2).alias("x")).repartition(3)
    assert [r.ord for r in profile.head(df, "ord", 5).collect()] == [0, 1, 2, 3, 4]
    assert [r.ord for r in profile.tail(df, "ord", 5).collect()] == [15, 16, 17, 18, 19]
    assert [r.ord for r in profile.positional_slice(df, "ord", 3, 6).collect()] == [3, 4, 5]
    assert profile.positional_slice(df, "ord", 30, 35).count() == 0
