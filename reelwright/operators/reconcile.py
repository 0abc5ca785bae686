"""Joining competing sources, resolving their fields and attaching rating counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_with_suffixes(left: DataFrame, right: DataFrame, on: str,
                       suffixes: tuple[str, str] = ("_wiki", "_kaggle"),
                       how: str = "inner", match_nulls: bool = False) -> DataFrame:
    """Equi-join on one key; other columns both sides carry get suffixes.

    NULL keys match nothing unless ``match_nulls``. Spark picks the physical
    join: a broadcast hash join when a side's size statistics fall under
    ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks this at run time),
    a sort-merge join otherwise, with skewed partitions split by AQE.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    lcols = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rcols = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    rkey = "__rkey"
    l = left.select(*lcols)
    r = right.select(*[c if name != on else F.col(on).alias(rkey)
                       for c, name in zip(rcols, right.columns)])
    cond = l[on].eqNullSafe(r[rkey]) if match_nulls else l[on] == r[rkey]
    return l.join(r, cond, how).drop(rkey)


def zero_fallback(primary: Column, secondary: Column) -> Column:
    """The primary value unless it is exactly 0, then the secondary one.

    A NULL primary stays NULL; 0 with a NULL secondary gives NULL. This is not
    ``coalesce``: only the 0 sentinel triggers the fallback.
    """
    return F.when(primary == 0, secondary).otherwise(primary)


def rating_column_name(value: float, prefix: str = "rating_") -> str:
    """'rating_' + the value with one decimal, its point as an underscore."""
    text = f"{value:.1f}"
    if float(text) != value:
        text = repr(float(value))
    return prefix + text.replace(".", "_").replace("-", "m")


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-NULL values of a column whose values name output columns."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def rating_counts(ratings: DataFrame, item: str = "movie_id", value: str = "rating",
                  user: str = "user_id") -> DataFrame:
    """Rows per (item, value), both non-NULL, counting rows with a user id.

    One shuffle on the pair with map-side partial aggregation, so a hot item
    (one film drawing a tenth of all rows) is pre-counted per partition.
    """
    return (ratings.where(F.col(item).isNotNull() & F.col(value).isNotNull())
            .groupBy(item, value).agg(F.count(user).alias("count")))


def rating_pivot(ratings: DataFrame, values: Sequence[float], item: str = "movie_id",
                 value: str = "rating", user: str = "user_id", fill_zero: bool = False) -> DataFrame:
    """One row per item, one BIGINT column per value, in the given order.

    Computed as conditional counts in a single grouped aggregation (one
    shuffle, partial aggregation) rather than Spark's ``pivot``, which plans
    an extra aggregation pass. A cell is NULL where the pair never occurs,
    unless ``fill_zero``.
    """
    valid = ratings.where(F.col(item).isNotNull() & F.col(value).isNotNull())
    aggs = []
    for v in values:
        hit = F.col(value) == F.lit(v)
        counted = F.sum(F.when(hit, F.when(F.col(user).isNotNull(), 1).otherwise(0)))
        if fill_zero:
            counted = F.coalesce(counted, F.lit(0))
        aggs.append(counted.cast("bigint").alias(rating_column_name(v)))
    return valid.groupBy(item).agg(*aggs)


def pivot_counts(counts: DataFrame, values: Sequence[float], item: str = "movie_id",
                 value: str = "rating", count: str = "count", fill_zero: bool = False) -> DataFrame:
    """Pivot pre-aggregated (item, value, count) rows to one row per item.

    A cell is the pair's count, NULL where the pair does not occur unless
    ``fill_zero``. The input holds at most one row per pair, so this second
    aggregation is over a table the size of items x values.
    """
    aggs = []
    for v in values:
        cell = F.sum(F.when(F.col(value) == F.lit(v), F.col(count)))
        if fill_zero:
            cell = F.coalesce(cell, F.lit(0))
        aggs.append(cell.cast("bigint").alias(rating_column_name(v)))
    return counts.groupBy(item).agg(*aggs)


def attach_counts(films: DataFrame, counts: DataFrame, film_key: str, count_key: str,
                  count_columns: Sequence[str]) -> DataFrame:
    """Left join per-item counts onto films; films without counts get 0.

    The counts are aggregated before the join (one row per item), so the
    join's right side is bounded by the number of items, not ratings.
    """
    r = counts.withColumnRenamed(count_key, "__item")
    joined = films.join(r, films[film_key] == r["__item"], "left").drop("__item")
    return joined.select(*films.columns,
                         *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c)
                           for c in count_columns])
