"""Operators on record maps (``rec: MAP<STRING, VARIANT>``).

All work on the map inside one projection: presence filters, folding keys into
a sub-map, merging synonym keys, widening to columns and inventories of keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.variants import as_array, is_present_value, json_text, kind


def has_key(rec: Column, key: str) -> Column:
    """Key presence: a key holding JSON null still counts as present."""
    return F.map_contains_key(rec, F.lit(key))


def key_presence_filter(rec: Column, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
                        none_of: Sequence[str] = ()) -> Column:
    """Predicate: at least one of ``any_of``, every ``all_of``, none of ``none_of``."""
    cond = F.lit(True)
    if any_of:
        any_cond = F.lit(False)
        for k in any_of:
            any_cond = any_cond | has_key(rec, k)
        cond = cond & any_cond
    for k in all_of:
        cond = cond & has_key(rec, k)
    for k in none_of:
        cond = cond & ~has_key(rec, k)
    return cond


def filter_by_keys(df: DataFrame, rec: str = "rec", any_of: Sequence[str] = (),
                   all_of: Sequence[str] = (), none_of: Sequence[str] = ()) -> DataFrame:
    return df.filter(key_presence_filter(F.col(rec), any_of, all_of, none_of))


def _key_list(keys: Sequence[str]) -> Column:
    return F.array(*[F.lit(k) for k in keys])


def fold_keys(df: DataFrame, keys: Sequence[str], into: str, rec: str = "rec") -> DataFrame:
    """Move the listed keys out of the record into one map column ``into``
    (values as string arrays); ``into`` is NULL when none of them is present."""
    listed = _key_list(keys)
    folded = F.map_filter(F.col(rec), lambda k, v: F.array_contains(listed, k))
    folded = F.transform_values(folded, lambda k, v: as_array(v))
    rest = F.map_filter(F.col(rec), lambda k, v: ~F.array_contains(listed, k))
    return df.withColumn(into, F.when(F.size(folded) > 0, folded)).withColumn(rec, rest)


def first_present(rec: Column, keys: Sequence[str]) -> tuple[Column, Column]:
    """(source key, value) of the first present key in ``keys``; NULLs if none."""
    key_expr = None
    value_expr = None
    for k in reversed(keys):
        key_expr = F.when(has_key(rec, k), F.lit(k)).otherwise(key_expr if key_expr is not None else F.lit(None))
        value_expr = F.when(has_key(rec, k), F.element_at(rec, F.lit(k))).otherwise(
            value_expr if value_expr is not None else F.lit(None).cast("variant"))
    return key_expr, value_expr


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def merge_synonyms(df: DataFrame, rules: Mapping[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """Merge synonym keys into canonical fields in place.

    ``rules`` maps a canonical field to its source keys, highest priority
    first (the field's own key usually last). The value of the first present
    key wins; nothing is concatenated; the other source keys are removed.
    The rewrite is one map expression over the record.
    """
    r = _sql_name(rec)
    consumed = sorted({k for keys in rules.values() for k in keys} | set(rules))
    listed = "array(" + ", ".join(sql_string(k) for k in consumed) + ")"
    entries = []
    for field, keys in rules.items():
        branches = " ".join(
            f"WHEN map_contains_key({r}, {sql_string(k)}) THEN "
            f"named_struct('key', {sql_string(field)}, 'value', element_at({r}, {sql_string(k)}))"
            for k in keys)
        entries.append(f"CASE {branches} END")
    expr = (f"map_concat(map_filter({r}, (k, v) -> NOT array_contains({listed}, k)), "
            f"map_from_entries(filter(array({', '.join(entries)}), e -> e IS NOT NULL)))")
    return df.withColumn(rec, F.expr(expr))


def synonym_sources(df: DataFrame, rules: Mapping[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """One row per record and canonical field that has a source key:
    ``(ord, field, source_key, value)`` with the value as compact JSON text."""
    r = F.col(rec)
    entries = []
    for field, keys in rules.items():
        src, value = first_present(r, keys)
        entries.append(F.struct(F.lit(field).alias("field"), src.alias("source_key"),
                                json_text(value).alias("value")))
    return (df.select("ord", F.inline(F.array(*entries)))
            .filter(F.col("source_key").isNotNull()))


def key_inventory(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Per distinct key: records holding it and how many hold each value kind.

    The explode is followed by a grouped count with map-side partial
    aggregation, so a key present in every record costs one row per partition
    before the shuffle.
    """
    entries = df.select(F.explode(F.col(rec)).alias("key", "value")).select(
        "key", kind(F.col("value")).alias("kind"))
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "string").alias("strings"),
        F.count_if(F.col("kind") == "list").alias("lists"),
        F.count_if(F.col("kind") == "number").alias("numbers"),
        F.count_if(F.col("kind") == "null").alias("nulls"),
    )


def distinct_keys(df: DataFrame, rec: str = "rec") -> list[str]:
    """The distinct keys of all records (a schema-sized result), sorted."""
    keys = df.select(F.explode(F.map_keys(F.col(rec))).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect())


def column_names(keys: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """A column name per key: the key itself, or with a number from 2 on where
    an earlier name differs from it only by case, as in ``title (2)``."""
    seen, names = {t.lower() for t in taken}, []
    for key in keys:
        name, n = key, 2
        while name.lower() in seen:
            name, n = f"{key} ({n})", n + 1
        seen.add(name.lower())
        names.append(name)
    return names


def widen(df: DataFrame, rec: str = "rec", keys: Sequence[str] | None = None,
          keep: Sequence[str] = ("ord",)) -> DataFrame:
    """One column per key seen, holding the value's JSON text; NULL where a
    record lacks the key. Columns are named by ``column_names``, in the sorted
    order of the keys. The key list is discovered with one distributed
    distinct unless given."""
    found = list(keys) if keys is not None else distinct_keys(df, rec)
    r = F.col(rec)
    return df.select(*keep, *[json_text(F.element_at(r, F.lit(k))).alias(name)
                              for k, name in zip(found, column_names(found, keep))])


def key_value_records(df: DataFrame, key: str, rec: str = "rec") -> DataFrame:
    """Records holding ``key`` with a value other than JSON null, with that
    value as compact JSON text in ``value``."""
    v = F.element_at(F.col(rec), F.lit(key))
    return df.filter(is_present_value(v)).withColumn("value", json_text(v))
