"""Deduplication, sparse-field pruning and row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.variants import is_present_value


def dedup_first(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_by``; NULL keys form one group.

    Implemented as a grouped ``min_by`` so the work is one shuffle with
    map-side partial aggregation: a hot key (for instance every record
    without an id) is reduced to one row per input partition before it is
    shuffled, instead of being sorted inside a single window task. The result
    does not depend on partitioning or input order as long as ``order_by`` is
    unique, and running it on its own output changes nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*[F.col(k) for k in keys])
            .agg(F.min_by(packed, F.col(order_by)).alias("_first"))
            .select(*[F.col(f"_first.{c}").alias(c) for c in cols]))


def null_entries(rec: Column, extra: dict[str, Column] | None = None) -> Column:
    """``ARRAY<STRUCT<field, filled>>`` for every key of a record map plus
    extra named columns; ``filled`` is false for JSON null."""
    entries = F.transform(F.map_entries(rec), lambda e: F.struct(
        e["key"].alias("field"), is_present_value(e["value"]).alias("filled")))
    if extra:
        more = F.array(*[F.struct(F.lit(name).alias("field"), c.isNotNull().alias("filled"))
                         for name, c in extra.items()])
        entries = F.concat(entries, more)
    return entries


def sparse_report(df: DataFrame, entries: Column, threshold: float = 0.9) -> DataFrame:
    """Per field: ``rows``, ``nulls`` (absent or null) and ``kept``
    (``nulls < threshold * rows``, so a field exactly at the threshold goes).

    ``entries`` is an array of (field, filled) per row. The field counts are a
    grouped aggregate with partial aggregation; the row total rides along as
    one extra entry per row, and the last step folds the schema-sized
    per-field result into a single group to attach that total.
    """
    marker = "\u0000rows"
    exploded = df.select(F.explode(F.concat(entries, F.array(F.struct(
        F.lit(marker).alias("field"), F.lit(True).alias("filled"))))).alias("e"))
    per_field = exploded.groupBy(F.col("e.field").alias("field")).agg(
        F.count(F.lit(1)).alias("present"), F.count_if(F.col("e.filled")).alias("filled"))
    folded = per_field.agg(
        F.max(F.when(F.col("field") == marker, F.col("present"))).alias("rows"),
        F.collect_list(F.when(F.col("field") != marker, F.struct("field", "filled"))).alias("fields"))
    return (folded.select("rows", F.inline("fields"))
            .select("field", F.col("rows").cast("bigint").alias("rows"),
                    (F.col("rows") - F.col("filled")).cast("bigint").alias("nulls"))
            .withColumn("kept", F.col("nulls") < F.lit(threshold) * F.col("rows")))


def require_kept(report: DataFrame, needed: Sequence[str]) -> list[str]:
    """Fail, naming the field, if a needed field is not kept; return kept fields."""
    rows = report.select("field", "kept").collect()
    kept = {r["field"] for r in rows if r["kept"]}
    missing = [f for f in needed if f not in kept]
    if missing:
        raise ValueError("needed field(s) pruned as sparse: " + ", ".join(missing))
    return sorted(kept)


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def keep_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where ``predicate`` is true; NULL counts as false."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, a NULL on either side counting as different."""
    return ~(a.eqNullSafe(b)) | a.isNull() | b.isNull()
