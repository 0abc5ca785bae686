"""Value cases for the money, date, duration and id normalisers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelwright.functions import casts, text


def _apply(spark, fn, values, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


MONEY_CASES = [
    ("$12.5 million", 12500000.0),
    ("$ 2 Billion", 2000000000.0),
    ("$7 millon", 7000000.0),
    ("US$1,234,567", 1234567.0),
    ("$3 million (US) $9 million", 3000000.0),
    ("$10–12 million", None),
    ("$10[1] million", None),
    ("$5 million (1998-99)", 5000000.0),
    ("$20 million (pre-tax)", 20000000.0),
    ("$1,234.56", 1234.0),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("$1,234 million", None),
    ("$123.4M", None),
    ("$123400000", None),
    ("£3 million", None),
    ("Unknown", None),
    ("$ 4.5 million", 4500000.0),
    ("about $1,000,000 million", 1000.0),
    (None, None),
]


def test_parse_money_cases(spark):
    got = _apply(spark, text.parse_money, [c for c, _ in MONEY_CASES])
    for (case, want), value in zip(MONEY_CASES, got):
        if want is None:
            assert value is None, case
        else:
            assert value == pytest.approx(want), case


BUDGET_CASES = [
    ("$10–12 million", "$12 million", 12000000.0),
    ("$10[1] million", "$10million", 10000000.0),
    ("$5 million (1998-99)", "$99)", None),
    ("$20 million (pre-tax)", "$20 million (pre-tax)", 20000000.0),
    ("$3 million", "$3 million", 3000000.0),
]


def test_budget_cleanup_then_parse(spark):
    cleaned = _apply(spark, text.clean_budget_text, [c for c, _, _ in BUDGET_CASES])
    assert cleaned == [c for _, c, _ in BUDGET_CASES]
    parsed = _apply(spark, lambda c: text.parse_money(text.clean_budget_text(c)), [c for c, _, _ in BUDGET_CASES])
    for (case, _, want), value in zip(BUDGET_CASES, parsed):
        assert value == (pytest.approx(want) if want is not None else None), case


DATE_CASES = [
    ("July 14, 1996", dt.date(1996, 7, 14)),
    ("July 4, 1996", dt.date(1996, 1, 1)),
    ("1996-07-14", dt.date(1996, 7, 14)),
    ("1996/07/14", dt.date(1996, 7, 14)),
    ("1996-07-04", dt.date(1996, 1, 1)),
    ("July 1996", dt.date(1996, 7, 1)),
    ("14 July 1996", dt.date(1996, 7, 1)),
    ("1996", dt.date(1996, 1, 1)),
    ("july 14, 1996", dt.date(1996, 1, 1)),
    ("May 20, 1995 June 11, 1996", dt.date(1995, 5, 20)),
    ("February 31, 1996", None),
    ("TBA", None),
    (None, None),
]


def test_parse_release_date_cases(spark):
    got = _apply(spark, text.parse_release_date, [c for c, _ in DATE_CASES])
    assert got == [w for _, w in DATE_CASES]


def test_release_date_reads_one_digit_days_when_asked(spark):
    got = _apply(spark, lambda c: text.parse_release_date(c, two_digit_days_only=False),
                 ["July 4, 1996", "July 14, 1996"])
    assert got == [dt.date(1996, 7, 4), dt.date(1996, 7, 14)]


DURATION_CASES = [
    ("102 minutes", 102.0), ("102 min", 102.0), ("102m", 102.0),
    ("1 hour 30 minutes", 90.0), ("1h 30m", 90.0), ("1 hr 30", 90.0),
    ("2 hours", 120.0), ("95 minutes 110 minutes", 95.0), ("90-95 minutes", 95.0),
    ("1 hour, 30 minutes", 60.0), ("1.5 hours", 300.0), ("95 Minutes", 0.0),
    ("varies", 0.0), ("0 min", 0.0), (None, None),
]


def test_parse_running_time_cases(spark):
    got = _apply(spark, text.parse_running_time, [c for c, _ in DURATION_CASES])
    assert got == [w for _, w in DURATION_CASES]


def test_extract_imdb_id(spark):
    got = _apply(spark, text.extract_imdb_id, [
        "https://www.imdb.example/title/tt12345678/", "https://x/title/tt0064580/?ref=a",
        "https://x/title/", "TT1234567", None])
    assert got == ["tt1234567", "tt0064580", None, None, None]


def test_flags_and_epoch(spark):
    assert _apply(spark, casts.text_flag, ["True", "False", None, "true"]) == [True, False, False, False]
    got = _apply(spark, casts.epoch_to_timestamp_ntz, [86400, 0, None], "bigint")
    assert got == [dt.datetime(1970, 1, 2), dt.datetime(1970, 1, 1), None]


def test_epoch_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _apply(spark, casts.epoch_to_timestamp_ntz, [86400], "bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(1970, 1, 2)]


def test_strict_casts_fail_on_bad_text(spark):
    df = spark.createDataFrame([("12",), ("abc",)], "v string")
    with pytest.raises(Exception, match="budget"):
        df.select(casts.strict_bigint(F.col("v"), "budget")).collect()
    ok = spark.createDataFrame([("1e-05",), ("3.5",), (None,)], "v string")
    assert [r[0] for r in ok.select(casts.strict_double(F.col("v"), "popularity")).collect()] == [1e-05, 3.5, None]


def test_lenient_casts(spark):
    assert _apply(spark, casts.lenient_bigint, ["85.0", "85", "x", None]) == [85, 85, None, None]
    assert _apply(spark, casts.lenient_double, ["81.0", "", "0.0"]) == [81.0, None, 0.0]
