"""Date and integer parsing on the value tables, including junk that must not raise."""

from __future__ import annotations

import datetime as dt

import pytest
from reviewkit.functions.dates import extract_date_prefix, parse_iso_date, parse_mixed_date, parse_us_date
from reviewkit.functions.numbers import lenient_int

D = dt.date


MIXED = [
    ("2015-08-31", D(2015, 8, 31)),
    ("  2015-08-31 ", D(2015, 8, 31)),
    ("2015-08-31T10:00", D(2015, 8, 31)),
    ("2015-08-31T10:00:00Z", D(2015, 8, 31)),
    ("8/31/15", D(2015, 8, 31)),
    ("08/31/2015", D(2015, 8, 31)),
    (" 08/31/2015 10:30", D(2015, 8, 31)),
    ("12/31/99", D(1999, 12, 31)),
    ("1/1/49", D(2049, 1, 1)),
    ("1/1/50", D(1950, 1, 1)),
    ("2/29/16", D(2016, 2, 29)),
    ("2/29/15", None),
    ("2015-02-30", None),
    ("31/8/15", None),
    ("8-31-15", None),
    ("1-2-15", None),
    ("1/2/015", None),
    ("2015/08/31", None),
    ("2015-8-3", None),
    ("on 2015-08-31", None),
    ("\t2015-08-31", None),
    ("0000-00-00", None),
    ("", None),
    (None, None),
]

INTEGERS = [
    ("5", 5), (" 5 ", 5), ("5.0", 5), ("5.", 5), ("4.5", 4), ("-1", -1), ("+3", 3), ("007", 7),
    ("five", None), ("Y", None), ("true", None), ("1e1", None), ("4,5", None), (".5", None),
    ("★★★★★", None), ("", None), ("99999999999", None), (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_mixed_dates(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(v,) for v, _ in MIXED], "v string")
        got = {r["v"]: r["d"] for r in df.select("v", parse_mixed_date("v").alias("d")).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == dict(MIXED)


def test_iso_dates_are_strict(spark):
    values = ["2021-05-03", " 2021-05-03", "2021-05-03T10:00:00Z", "2021-5-3", "2023-02-30", "0000-00-00", "1/11/24", "2024-02-29"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", parse_iso_date("v").alias("d")).collect()}
    assert got == {v: None for v in values} | {"2021-05-03": D(2021, 5, 3), "2024-02-29": D(2024, 2, 29)}


def test_date_tokens(spark):
    cases = {" 8/31/2015 10:30": "8/31/2015", "2015-08-31T10:00": "2015-08-31", "on 2015-08-31": "", "2015/08/31": "", "12/31/9999": "12/31/9999", None: None}
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", extract_date_prefix("v").alias("t")).collect()}
    assert got == cases


def test_us_dates_need_slashes(spark):
    df = spark.createDataFrame([("8-31-15",), ("8/31/15",), ("2015-08-31",)], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", parse_us_date(extract_date_prefix("v")).alias("d")).collect()}
    assert got == {"8-31-15": None, "8/31/15": D(2015, 8, 31), "2015-08-31": None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_integers(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(v,) for v, _ in INTEGERS], "v string")
        got = {r["v"]: r["i"] for r in df.select("v", lenient_int("v").alias("i")).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == dict(INTEGERS)
