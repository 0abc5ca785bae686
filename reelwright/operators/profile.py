"""Data-quality reports. Each returns a DataFrame computed on the executors;
wide profiles are single aggregations over all columns, unpivoted afterwards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions import casts
from reelwright.operators.ordered import with_rank


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """``(table, column, nulls, non_nulls)`` per column, from one aggregation
    of ``count(*)`` and ``count(column)`` with partial aggregation per task."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                                 (F.col("_rows") - F.col(f"n{i}")).alias("nulls"),
                                 F.col(f"n{i}").alias("non_nulls"))
                        for i, c in enumerate(cols)])
    return wide.select(F.inline(entries))


def ranked_counts(df: DataFrame, column: str, order_key: Column | None = None,
                  tie_break: bool = False) -> DataFrame:
    """Frequency of each value (NULL a value of its own), ranked by count
    descending, ties by ``order_key`` ascending with NULL last.

    Both the grouping and the ranking are spread over all tasks, so a column
    may have any number of distinct values.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    key = order_key if order_key is not None else F.col(column)
    order = [F.desc("count"), key.asc_nulls_last()]
    if tie_break:
        order.append(F.col(column).asc_nulls_last())
    return with_rank(counts, *order)


def flag_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, count)`` for each listed column's raw values, NULL included."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("e")).select("e.column", "e.value")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding one value throughout, NULL counting as a value.

    One pass: per column the row count, non-NULL count, minimum and maximum
    (arrays compare item by item). A column is constant when every row is
    NULL, or none is and minimum equals maximum.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        ref = F.col(f"`{c}`")
        aggs += [F.count(ref).alias(f"c{i}"), F.min(ref).alias(f"lo{i}"), F.max(ref).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    flags = [F.when((F.col("_rows") > 0) & ((F.col(f"c{i}") == 0) | (
        (F.col(f"c{i}") == F.col("_rows")) & F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")))), F.lit(c))
        for i, c in enumerate(cols)]
    return wide.select(F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("column"))


def describe(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample std, min, linear-interpolated quartiles and max of
    the non-NULL values. ``percentile`` keeps a value -> frequency map per
    partial aggregate, so its memory follows the distinct values."""
    x = F.col(column)
    q = F.percentile(x, [0.25, 0.5, 0.75])
    return df.where(x.isNotNull()).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).cast("double").alias("min"), q.alias("_q"), F.max(x).cast("double").alias("max"),
    ).select("count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"), "max")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins between the minimum and maximum; empty bins
    are listed; the maximum falls in the last bin. When min equals max the
    range is widened by 0.5 on both sides.

    The limits come from one aggregate; the bin counts from a grouped count
    joined to the bin list on the bin number.
    """
    x = F.col(column)
    vals = df.select(x.cast("double").alias("x")).where(F.col("x").isNotNull())
    limits = vals.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    row = limits.first()
    if row is None or row["lo"] is None:
        lo, hi = 0.0, 0.0
    else:
        lo, hi = float(row["lo"]), float(row["hi"])
    width = (hi - lo) / bins
    spark = df.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"))
    if width <= 0:
        return frame.withColumn("count", F.lit(0).cast("bigint"))
    raw = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                             F.lit(1)), F.lit(bins))
    lower_of = lambda b: F.lit(lo) + (b - 1) * F.lit(width)
    # Rounding can put a value next to a limit one bin off; compare with the
    # same limits the report shows.
    fixed = (F.when((raw > 1) & (F.col("x") < lower_of(raw)), raw - 1)
             .when((raw < bins) & (F.col("x") >= lower_of(raw + 1)), raw + 1)
             .otherwise(raw))
    counts = vals.select(fixed.alias("b")).groupBy("b").agg(F.count(F.lit(1)).alias("count"))
    return frame.join(counts, frame["bin"] == counts["b"], "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")).orderBy("bin")


def approx_quantiles(df: DataFrame, column: str, probabilities: Mapping[str, float],
                     relative_error: float = 0.001) -> DataFrame:
    """Quantiles by the Greenwald-Khanna sketch of ``percentile_approx``: each
    result is a value of the data whose rank is within ``relative_error * n``
    of the target. Sketches merge across partitions, so one pass suffices."""
    accuracy = int(round(1.0 / relative_error))
    names = list(probabilities)
    q = F.percentile_approx(F.col(column), [probabilities[n] for n in names], accuracy)
    return df.where(F.col(column).isNotNull()).agg(q.alias("_q")).select(
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def head(df: DataFrame, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` (a top-k, not a full sort)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def tail(df: DataFrame, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``order``, returned ascending."""
    return df.orderBy(F.col(order).desc()).limit(n).orderBy(F.col(order).asc())


def positional_slice(df: DataFrame, order: str, start: int, stop: int) -> DataFrame:
    """Rows at positions ``start`` to ``stop - 1`` when ranked by ``order`` from 0."""
    return df.orderBy(F.col(order).asc()).offset(start).limit(stop - start)


def narrowest_types(df: DataFrame) -> DataFrame:
    """For text columns: the narrowest of BIGINT, DOUBLE, BOOLEAN, DATE,
    STRING that every non-NULL value reads as, with the non-NULL count.
    One aggregation counts, per column, the values failing each reading."""
    aggs = []
    for i, c in enumerate(df.columns):
        x = F.col(f"`{c}`")
        aggs += [
            F.count(x).alias(f"nn{i}"),
            F.count_if(x.isNotNull() & ~casts.is_integer_text(x)).alias(f"bi{i}"),
            F.count_if(x.isNotNull() & ~casts.is_decimal_text(x)).alias(f"db{i}"),
            F.count_if(x.isNotNull() & ~casts.is_flag_text(x)).alias(f"bo{i}"),
            F.count_if(x.isNotNull() & ~casts.is_iso_date_text(x)).alias(f"dt{i}"),
        ]
    wide = df.agg(*aggs)
    entries = []
    for i, c in enumerate(df.columns):
        t = (F.when(F.col(f"nn{i}") == 0, F.lit("STRING"))
             .when(F.col(f"bi{i}") == 0, F.lit("BIGINT"))
             .when(F.col(f"db{i}") == 0, F.lit("DOUBLE"))
             .when(F.col(f"bo{i}") == 0, F.lit("BOOLEAN"))
             .when(F.col(f"dt{i}") == 0, F.lit("DATE"))
             .otherwise(F.lit("STRING")))
        entries.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                                t.alias("type"), F.col(f"nn{i}").alias("non_nulls")))
    return wide.select(F.inline(F.array(*entries)))
