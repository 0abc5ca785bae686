"""Helpers for JSON values held as ``VARIANT`` inside a record map.

A scraped record keeps every value as a variant so that a string, a list, a
number and JSON ``null`` stay distinguishable. These helpers turn a variant
into the typed column a cleaned table needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The first three letters of a variant's schema name its kind. JSON null has
# schema VOID; numbers parse as BIGINT, DECIMAL or DOUBLE.
_KIND_BY_SCHEMA = {
    "STR": "string", "ARR": "list", "OBJ": "object", "BOO": "boolean", "VOI": "null",
    "BIG": "number", "DEC": "number", "DOU": "number", "FLO": "number", "INT": "number",
    "SMA": "number", "TIN": "number",
}


_KIND_MAP_SQL = "map(" + ", ".join(f"'{k}', '{v}'" for k, v in _KIND_BY_SCHEMA.items()) + ")"


def kind(value: Column) -> Column:
    """'string', 'list', 'number', 'object', 'boolean' or 'null' for a variant;
    SQL NULL when the value itself is absent. The value is referenced once."""
    return F.element_at(F.expr(_KIND_MAP_SQL), F.substring(F.schema_of_variant(value), 1, 3))


def is_present_value(value: Column) -> Column:
    """True when a key is present and does not hold JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_text(value: Column) -> Column:
    """Compact JSON text of a variant (strings keep their quotes)."""
    return F.when(value.isNotNull(), F.to_json(value))


def as_string(value: Column) -> Column:
    """A JSON string as text; other kinds as their JSON text; null -> NULL."""
    return F.when(is_present_value(value), F.try_variant_get(value, "$", "string"))


def as_bigint(value: Column) -> Column:
    """A JSON number (or numeric text) as BIGINT; anything else NULL."""
    return F.when(is_present_value(value), F.try_variant_get(value, "$", "bigint"))


def as_array(value: Column, value_kind: Column | None = None) -> Column:
    """Cell to ``ARRAY<STRING>``: a string becomes one item, a list keeps its
    items in order (non-string items as JSON text), null or absent gives NULL,
    any other value becomes one item holding its JSON text. Pass
    ``value_kind`` when the kind is already a column, to avoid recomputing it."""
    items = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda x: F.coalesce(F.try_variant_get(x, "$", "string"), F.to_json(x)),
    )
    k = kind(value) if value_kind is None else value_kind
    return (
        F.when(k == "string", F.array(F.try_variant_get(value, "$", "string")))
        .when(k == "list", items)
        .when(k.isin("number", "boolean", "object"), F.array(F.to_json(value)))
    )


def flatten_text(value: Column, value_kind: Column | None = None) -> Column:
    """String-or-list cell to one string: list items joined by one space,
    a string as is, a number or other scalar as its JSON text; null -> NULL."""
    k = kind(value) if value_kind is None else value_kind
    return (
        F.when(k == "string", F.try_variant_get(value, "$", "string"))
        .when(k == "list", F.array_join(as_array(value, k), " "))
        .when(k.isin("number", "boolean", "object"), F.to_json(value))
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _as_array_sql(value: str, value_kind: str) -> str:
    v, k = _q(value), _q(value_kind)
    return (f"CASE WHEN {k} = 'string' THEN array(try_variant_get({v}, '$', 'string')) "
            f"WHEN {k} = 'list' THEN transform(try_variant_get({v}, '$', 'array<variant>'), "
            f"x -> coalesce(try_variant_get(x, '$', 'string'), to_json(x))) "
            f"WHEN {k} IN ('number', 'boolean', 'object') THEN array(to_json({v})) END")


def as_array_of(value: str, value_kind: str) -> Column:
    """``as_array`` for a variant column and its kind column, given by name,
    as one SQL expression (cheaper to build inside wide projections)."""
    return F.expr(_as_array_sql(value, value_kind))


def flatten_text_of(value: str, value_kind: str) -> Column:
    """``flatten_text`` for a variant column and its kind column, given by name."""
    v, k = _q(value), _q(value_kind)
    return F.expr(f"CASE WHEN {k} = 'string' THEN try_variant_get({v}, '$', 'string') "
                  f"WHEN {k} = 'list' THEN array_join({_as_array_sql(value, value_kind)}, ' ') "
                  f"WHEN {k} IN ('number', 'boolean', 'object') THEN to_json({v}) END")
