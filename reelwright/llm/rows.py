"""What several operators share: row identity for joining decisions back to documents, and a binding for expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.ordered import PART, PLACE, in_order
from reelwright.session import materialize


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_row_key(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` with an extra column that holds a number no two rows share.

    Ids that are whole numbers, never null and never repeated serve as they
    are. Otherwise the rows are numbered in the order of their ids, nulls
    last, and written once to shared storage, so that a task that runs again
    sees the same numbers.
    """
    name = unused_name(docs, "row_key")
    if dict(docs.dtypes)[id_col] in ("int", "bigint"):
        rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct(id_col)).first()
        if rows == ids:
            return docs.withColumn(name, F.col(id_col).cast("long")), name
    ordered = docs.orderBy(F.col(id_col).asc_nulls_last())
    return materialize(ordered.withColumn(name, F.monotonically_increasing_id())), name


def keep_rows(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is not in ``dropped``, without the key column.

    The dropped keys are stored first: Spark then knows their size, and moves
    the documents only if the keys are too many to send to every task.
    """
    return docs.join(materialize(dropped.select(key)), key, "left_anti").drop(key)


def with_position(rows: DataFrame, name: str, by: list[str], *order: Column) -> DataFrame:
    """Adds ``name``, the place of each row, from 1, among those with equal ``by``, none of them null.

    Rows are sorted by ranges, so one group that holds most of them fills many tasks.
    """
    ordered = in_order(rows, *map(F.col, by), *order)
    before = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each group and stretch of the order.
    parts = ordered.groupBy(PART, *by).agg(F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first"))
    parts = materialize(parts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1))
    return ordered.join(parts, [PART, *by]).withColumn(name, F.col(PLACE) + F.col("_start")) \
        .drop(PART, PLACE, "_n", "_first", "_start")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
