"""Casts for text columns: strict ones that fail the job on bad text, lenient
ones that turn bad text into NULL or 0, flags and epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)

INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_integer_text(c: Column) -> Column:
    """Digits with an optional minus, within the range of a BIGINT."""
    return c.rlike(INTEGER_TEXT) & _try_cast(c, "bigint").isNotNull()


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def is_iso_date_text(c: Column) -> Column:
    return c.rlike(ISO_DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def is_flag_text(c: Column) -> Column:
    return c.isin("True", "False")


def _fail(name: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"column {name} holds text that is not valid: "),
                                  F.coalesce(c, F.lit("NULL"))))


def strict_bigint(c: Column, name: str, allow_null: bool = True) -> Column:
    """Integer text to BIGINT; any other text (or NULL when not allowed) fails."""
    ok = is_integer_text(c) if not allow_null else (c.isNull() | is_integer_text(c))
    return F.when(ok, c.cast("bigint")).otherwise(_fail(name, c).cast("bigint"))


def strict_double(c: Column, name: str) -> Column:
    """Decimal text (exponent allowed) to DOUBLE; NULL stays NULL; other text fails."""
    return F.when(c.isNull() | is_decimal_text(c), _try_cast(c, "double")) \
        .otherwise(_fail(name, c).cast("double"))


def strict_date(c: Column, name: str) -> Column:
    """YYYY-MM-DD text to DATE; NULL stays NULL; other text fails."""
    return F.when(c.isNull() | is_iso_date_text(c), F.try_to_date(c, "yyyy-MM-dd")) \
        .otherwise(_fail(name, c).cast("date"))


def lenient_double(c: Column) -> Column:
    """Text to DOUBLE; text that is not a number gives NULL."""
    return F.when(is_decimal_text(F.trim(c)), _try_cast(F.trim(c), "double"))


def lenient_bigint(c: Column) -> Column:
    """Number text to BIGINT through DOUBLE, so '85.0' gives 85."""
    return _try_cast(lenient_double(c), "bigint")


def text_flag(c: Column, true_text: str = "True") -> Column:
    """Exactly ``true_text`` is true; anything else, NULL included, is false."""
    return c.eqNullSafe(F.lit(true_text))


def epoch_to_timestamp_ntz(seconds: Column) -> Column:
    """Epoch seconds to the zone-less timestamp that many seconds after
    1970-01-01 00:00:00, independent of the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
