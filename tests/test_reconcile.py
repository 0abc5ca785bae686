"""Joins, the zero fallback and rating pivots on small frames built here."""

from pyspark.sql import functions as F

from reelwright.operators import reconcile
from reelwright.plans import film_jobs


def test_join_suffixes_and_null_keys(spark):
    left = spark.createDataFrame([("a", "L1", 1), (None, "L2", 2)], "imdb_id string, title string, x int")
    right = spark.createDataFrame([("a", "R1", 10), ("a", "R2", 20), (None, "R3", 30)],
                                  "imdb_id string, title string, y int")
    j = reconcile.join_with_suffixes(left, right, "imdb_id")
    assert j.columns == ["imdb_id", "title_wiki", "x", "title_kaggle", "y"]
    assert sorted(tuple(r) for r in j.collect()) == [("a", "L1", 1, "R1", 10), ("a", "L1", 1, "R2", 20)]
    with_nulls = reconcile.join_with_suffixes(left, right, "imdb_id", match_nulls=True)
    assert with_nulls.count() == 3


def test_zero_fallback_truth_table(spark):
    df = spark.createDataFrame([(5.0, 9.0), (0.0, 9.0), (None, 9.0), (0.0, None)], "p double, s double")
    got = [r[0] for r in df.select(reconcile.zero_fallback(F.col("p"), F.col("s"))).collect()]
    assert got == [5.0, 9.0, None, None]


def test_rating_column_names():
    assert [reconcile.rating_column_name(v) for v in (0.5, 4.0, 5.0)] == ["rating_0_5", "rating_4_0", "rating_5_0"]


def test_pivot_cells_sum_to_counted_rows(spark, sf_dir):
    ratings = spark.read.parquet(f"{sf_dir}/film_ratings.parquet")
    pivot = film_jobs.rating_pivot(spark, sf_dir)
    cols = [c for c in pivot.columns if c.startswith("rating_")]
    total = pivot.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in cols).alias("t")).agg(F.sum("t")).first()[0]
    want = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                         & F.col("rating").isNotNull()).count()
    assert total == want


def test_attaching_counts_keeps_every_film(spark, sf_dir):
    films = film_jobs.reconcile_film_sources(spark, sf_dir)
    with_counts = film_jobs.films_with_rating_counts(spark, sf_dir)
    assert with_counts.count() == films.count()
    cols = [c for c in with_counts.columns if c.startswith("rating_")]
    assert with_counts.where(" OR ".join(f"`{c}` IS NULL" for c in cols)).count() == 0


def test_dropping_conflicts_removes_exactly_the_listed_pairs(spark, sf_dir, scratch):
    films = film_jobs.reconcile_film_sources(spark, sf_dir).count()
    conflicts = film_jobs.date_conflict_matches(spark, sf_dir).count()
    assert film_jobs.drop_date_conflicts(spark, sf_dir).count() == films - conflicts
    analysis = film_jobs.analysis_film_table(spark, sf_dir, f"{scratch}/analysis")
    assert analysis.count() == films - conflicts
    assert "rating_0_5" not in analysis.columns
