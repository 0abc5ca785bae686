"""Rows in one global order, without sorting them all in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelwright.session import materialize

PART, PLACE = "_part", "_place"

# Rows that a task sorts or sums; larger tables get more tasks, not larger ones.
ROWS = 500_000


def tasks_for(df: DataFrame) -> int:
    return max(1, math.ceil(df.count() / ROWS))


def in_order(df: DataFrame, *order: Column | str, tasks: int | None = None) -> DataFrame:
    """``df`` sorted and stored, with the number of each row's stretch of the
    order (``_part``) and its place in that stretch, from 0 (``_place``).

    Spark sorts by ranges of about equal size, as many as ``tasks`` if given, so
    a stretch fits one task however the values are spread, as long as ``order``
    tells rows apart.
    """
    ranges = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order) if tasks else df.orderBy(*order)
    numbered = materialize(ranges.withColumn(PLACE, F.monotonically_increasing_id()))
    # A generated id holds the partition above its lowest 33 bits.
    return (numbered.withColumn(PART, F.shiftright(PLACE, 33))
            .withColumn(PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1))))


def with_rank(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, the position of each row in the order, from 1."""
    rows = in_order(df, *order)
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per stretch.
    starts = rows.groupBy(PART).agg(F.count(F.lit(1)).alias("_n")).select(
        PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (rows.join(starts, PART)
            .withColumn("rank", (F.col("_start") + F.col(PLACE) + 1).cast("int")).drop(PART, PLACE, "_start"))


def with_highest_before(df: DataFrame, value: str, into: str, *order: Column) -> DataFrame:
    """Add ``into``, the greatest ``value`` among all rows earlier in the order; NULL for the first."""
    tasks = tasks_for(df)
    rows = in_order(df, *order, tasks=tasks)
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    highest = rows.groupBy(PART).agg(F.max(value).alias("_max")).select(PART, F.max("_max").over(before).alias("_earlier"))
    within = Window.partitionBy(PART).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.repartition(tasks, PART).withColumn("_own", F.max(value).over(within)).join(highest, PART)
            .withColumn(into, F.greatest("_own", "_earlier")).drop(PART, PLACE, "_own", "_earlier"))


def with_sums_before(df: DataFrame, group: list[str], values: list[str], *order: Column) -> DataFrame:
    """Replace each of ``values`` by its sum over all earlier rows of the same group, 0 for the first.

    The columns of ``group`` are never NULL. A group of any size is summed by
    many tasks, one stretch of the order each.
    """
    tasks = tasks_for(df)
    rows = in_order(df, *group, *order, tasks=tasks)
    before = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy(PART, *group).agg(*[F.sum(v).alias(f"_{v}") for v in values]).select(
        PART, *group, *[F.sum(f"_{v}").over(before).alias(f"_{v}") for v in values])
    within = Window.partitionBy(PART, *group).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    sums = {v: F.coalesce(F.sum(v).over(within), F.lit(0)) + F.coalesce(f"_{v}", F.lit(0)) for v in values}
    return rows.repartition(tasks, PART, *group).join(stretches, [PART, *group]).withColumns(sums).drop(PART, PLACE, *[f"_{v}" for v in values])
