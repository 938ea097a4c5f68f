"""Date and integer parsing against a plain-Python statement of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import random
import re

from reviewkit.functions.dates import parse_iso_date, parse_mixed_date
from reviewkit.functions.numbers import lenient_int

TOKEN = re.compile(r"(\d{1,2}[/-]\d{1,2}[/-]\d{2,4}|\d{4}-\d{2}-\d{2})", re.ASCII)


def real_day(y: int, m: int, d: int):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def python_mixed(text):
    if text is None:
        return None
    match = TOKEN.match(text.strip(" "))
    if not match:
        return None
    token = match.group(1)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", token, re.ASCII):
        return real_day(int(token[:4]), int(token[5:7]), int(token[8:]))
    us = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})", token, re.ASCII)
    if not us:
        return None
    year = int(us.group(3))
    if len(us.group(3)) == 2:
        year += 2000 if year < 50 else 1900
    return real_day(year, int(us.group(1)), int(us.group(2)))


def python_iso(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text, re.ASCII):
        return None
    return real_day(int(text[:4]), int(text[5:7]), int(text[8:]))


def python_int(text):
    if text is None:
        return None
    match = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text, re.ASCII)
    if not match:
        return None
    value = int(match.group(1))
    return value if -(2**31) <= value < 2**31 else None


def generated_dates(rng: random.Random, count: int) -> list:
    def digits(lo, hi):
        return "".join(rng.choice("0123456789") for _ in range(rng.randint(lo, hi)))

    out = [None]
    for _ in range(count):
        sep1, sep2 = rng.choice("/-"), rng.choice("/-")
        shape = rng.random()
        if shape < 0.4:
            core = f"{rng.randint(1900, 2030):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
        elif shape < 0.8:
            core = f"{digits(1, 2)}{sep1}{digits(1, 2)}{sep2}{digits(2, 4)}"
        else:
            core = rng.choice(["soon", "N/A", "", "0000-00-00", "2015/08/31", "on 2015-08-31", "2015-8-3"])
        pad = rng.choice(["", " ", "  ", "\t"])
        tail = rng.choice(["", " 10:30", "T10:00:00Z", "x"])
        out.append(f"{pad}{core}{tail}{rng.choice(['', ' '])}")
    return out


def generated_numbers(rng: random.Random, count: int) -> list:
    out = [None]
    for _ in range(count):
        core = rng.choice(
            [str(rng.randint(-10, 10)), f"{rng.randint(0, 9)}.{rng.randint(0, 9)}", f"{rng.randint(0, 9)}.",
             ".5", "1e1", "4,5", "five", "", "99999999999", "2147483647", "-2147483648", "2147483648", "+7", "007"]
        )
        out.append(rng.choice(["", " ", "\t"]) + core + rng.choice(["", " ", "\n"]))
    return out


def test_dates_follow_the_rules(spark):
    values = generated_dates(random.Random(11), 3000)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_mixed_date("v").alias("mixed"), parse_iso_date("v").alias("iso")).collect()
    for r in rows:
        assert r["mixed"] == python_mixed(r["v"]), r["v"]
        assert r["iso"] == python_iso(r["v"]), r["v"]


def test_integers_follow_the_rules(spark):
    values = generated_numbers(random.Random(5), 2000)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", lenient_int("v").alias("i")).collect():
        assert r["i"] == python_int(r["v"]), repr(r["v"])
