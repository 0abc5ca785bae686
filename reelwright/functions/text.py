"""Normalisers for free text: money, dates, durations and imdb ids.

Each is a Column -> Column expression built from Java regular expressions, so
a whole table column is cleaned in one projection. Java's ``\\s`` only covers
ASCII, so white space is spelled out as the Unicode White_Space property plus
the four ASCII separators (0x1C-0x1F) that Python also treats as space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)

# White space as Python's str.isspace() defines it.
WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"

# Money form A: '$', spaces, a decimal number, spaces, then million or billion
# with the second i optional. Form B: '$', spaces, one to three digits and one
# or more groups of ',' or '.' and three digits, not followed by one space and
# million or billion. Both are matched ignoring case.
MONEY_FORM_A = r"\$" + WS + r"*\d+\.?\d*" + WS + r"*[mb]illi?on"
MONEY_FORM_B = r"\$" + WS + r"*\d{1,3}(?:[,\.]\d{3})+(?!" + WS + r"[mb]illion)"
MONEY_FLAGS = "(?iu)"

# Budget rewrites: a money range collapses to its upper end (everything from
# after the first '$' through the last hyphen, en dash or em dash not followed
# by a lowercase letter, on one line), then citation marks like '[3]' go.
MONEY_RANGE = r"(?d)\$.*[-\x{2014}\x{2013}](?![a-z])"
CITATION = r"\[\d+\]" + WS + "*"

# Release-date forms, case-sensitive, tried in this order at each position.
MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]
_MONTH = "(?:" + "|".join(MONTHS) + ")"
DATE_FORM_1 = _MONTH + WS + r"[123]\d," + WS + r"\d{4}"   # July 14, 1996
DATE_FORM_2 = r"\d{4}.[01]\d.[123]\d"                      # 1996-07-14
DATE_FORM_3 = _MONTH + WS + r"\d{4}"                       # July 1996
DATE_FORM_4 = r"\d{4}"                                     # 1996

# Running time: hours with optional minutes, or minutes alone; case-sensitive.
DURATION = r"(\d+)" + WS + r"*ho?u?r?s?" + WS + r"*(\d*)|(\d+)" + WS + r"*m"

# The imdb join key: 'tt' and exactly seven ASCII digits.
IMDB_ID = r"tt[0-9]{7}"


def money_match(text: Column) -> Column:
    """Leftmost money form A or B in the text (A first at one position)."""
    return F.regexp_substr(text, F.lit(MONEY_FLAGS + "(?:" + MONEY_FORM_A + "|" + MONEY_FORM_B + ")"))


def parse_money(text: Column) -> Column:
    """Money text to dollars as DOUBLE; NULL when no known form matches."""
    return money_from_match(money_match(text))


def money_from_match(m: Column) -> Column:
    """Dollars from a money match (see ``money_match``).

    Form A keeps its number and scales it by 10^6 or 10^9. Form B drops the
    commas and reads the rest as a decimal, so '$1,234.56' gives 1234 (the
    match stops before '.56') and '$1.234' gives 1.234; two dots give NULL.
    """
    is_form_a = m.rlike("(?i)illi?on$")
    number_a = _try_cast(F.regexp_replace(m, r"[$a-zA-Z]|" + WS, ""), "double")
    scale = F.when(F.lower(m).contains("b"), F.lit(1e9)).otherwise(F.lit(1e6))
    number_b = _try_cast(F.regexp_replace(m, r"[$,]|" + WS, ""), "double")
    return F.when(m.isNull(), F.lit(None).cast("double")) \
        .when(is_form_a, number_a * scale) \
        .otherwise(number_b)


def has_money_form_a(text: Column) -> Column:
    return text.rlike(MONEY_FLAGS + MONEY_FORM_A)


def has_money_form_b(text: Column) -> Column:
    return text.rlike(MONEY_FLAGS + MONEY_FORM_B)


def collapse_money_range(text: Column) -> Column:
    """'$10–12 million' -> '$12 million'."""
    return F.regexp_replace(text, MONEY_RANGE, r"\$")


def strip_citations(text: Column) -> Column:
    """'$10[1] million' -> '$10million'."""
    return F.regexp_replace(text, CITATION, "")


def clean_budget_text(text: Column) -> Column:
    """The budget rewrite: collapse a range, then strip citation marks."""
    return strip_citations(collapse_money_range(text))


_MONTH_MAP_SQL = "map(" + ", ".join(f"'{m}', {i}" for i, m in enumerate(MONTHS, 1)) + ")"


def _month_number(name: Column) -> Column:
    return F.element_at(F.expr(_MONTH_MAP_SQL), name)


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_release_date(text: Column, two_digit_days_only: bool = True) -> Column:
    """Date text to DATE by the four forms; missing month or day is 1."""
    return date_from_match(date_match(text, two_digit_days_only))


def date_match(text: Column, two_digit_days_only: bool = True) -> Column:
    """The leftmost date in the text, the lowest-numbered form winning at one
    position.

    With ``two_digit_days_only`` (the film job's rule) a 'Month D, YYYY' day
    must be two digits starting with 1, 2 or 3, so 'July 4, 1996' falls back
    to its year. Impossible dates give NULL.
    """
    form_1 = DATE_FORM_1 if two_digit_days_only else _MONTH + WS + r"\d{1,2}," + WS + r"\d{4}"
    full = "(?d)(?:" + "|".join([form_1, DATE_FORM_2, DATE_FORM_3, DATE_FORM_4]) + ")"
    return F.regexp_substr(text, F.lit(full))


def date_from_match(m: Column) -> Column:
    """DATE from a date match: month names or digits read as year, month, day."""
    named = m.rlike("^[A-Z]")
    month_name = F.regexp_extract(m, "^([A-Za-z]+)", 1)
    year_named = F.regexp_extract(m, r"(\d{4})$", 1)
    day_named = F.regexp_extract(m, WS + r"(\d{1,2}),", 1)
    from_name = _ymd(year_named, _month_number(month_name),
                     F.when(day_named == "", F.lit("1")).otherwise(day_named))
    from_digits = F.when(
        F.length(m) == 4, _ymd(m, F.lit(1), F.lit(1))
    ).otherwise(_ymd(F.substring(m, 1, 4), F.substring(m, 6, 2), F.substring(m, 9, 2)))
    return F.when(m.isNull(), F.lit(None).cast("date")).when(named, from_name).otherwise(from_digits)


def parse_running_time(text: Column) -> Column:
    """Duration text to minutes (DOUBLE). Hours form gives H * 60 + M; a
    minutes form gives its number unless it is 0; no match gives 0; NULL
    text stays NULL."""
    return minutes_from_match(duration_match(text), text.isNotNull())


def duration_match(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(DURATION))


def minutes_from_match(m: Column, has_text: Column) -> Column:
    """Minutes from a duration match; ``has_text`` false gives NULL."""
    hours_form = m.contains("h")
    lead = _try_cast(F.regexp_extract(m, r"^(\d+)", 1), "double")
    tail = F.coalesce(_try_cast(F.regexp_extract(m, r"(\d+)$", 1), "double"), F.lit(0.0))
    minutes_only = F.coalesce(lead, F.lit(0.0))
    from_hours = F.coalesce(lead, F.lit(0.0)) * 60 + tail
    value = (
        F.when(m.isNull(), F.lit(0.0))
        .when(hours_form, from_hours)
        .when(minutes_only != 0, minutes_only)
        .otherwise(F.lit(0.0))
    )
    return F.when(has_text, value)


def extract_imdb_id(link: Column) -> Column:
    """The leftmost 'tt' + seven digits in a link; an eight-digit id is cut."""
    return F.regexp_substr(link, F.lit(IMDB_ID))


def minutes_only(text: Column) -> Column:
    """Text that is just optional digits, space and the word minutes."""
    return text.rlike("(?iu)^" + r"\d*" + WS + "*minutes$")


def starts_with_minutes(text: Column) -> Column:
    """Text that begins with optional digits, space and an m."""
    return text.rlike("(?iu)^" + r"\d*" + WS + "*m")
