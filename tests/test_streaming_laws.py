"""After every arrived rating is consumed, each streaming job equals its batch job."""

from reelwright.plans import film_jobs
from reelwright.sources.tables import read_ratings
from reelwright.streaming import jobs


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_stream_load_equals_source(spark, small_dir):
    assert _bag(jobs.stream_ratings_load(spark, small_dir)) == _bag(read_ratings(spark, small_dir))


def test_stream_counts_equal_batch_counts(spark, small_dir):
    assert _bag(jobs.stream_rating_counts(spark, small_dir)) == _bag(film_jobs.rating_counts(spark, small_dir))


def test_stream_refresh_equals_films_with_counts(spark, small_dir):
    streamed = jobs.stream_films_rating_refresh(spark, small_dir)
    batch = film_jobs.films_with_rating_counts(spark, small_dir)
    assert streamed.columns == batch.columns
    assert _bag(streamed) == _bag(batch)
