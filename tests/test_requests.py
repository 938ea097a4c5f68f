"""Validation of logged API requests, on made-up requests with one defect each."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from reviewkit.operators.requests import answer_ranking_requests, validate_requests

T = dt.datetime(2025, 1, 1)
REQUEST_SCHEMA = (
    "request_id long, requested_at timestamp, route string, product_id string, customer_id string, "
    "star_rating string, start_date string, end_date string, n string"
)
ROWS = [
    (1, "reviews_by_product", "BX1", None, None, None, None, None, True),
    (2, "reviews_by_product", "", None, None, None, None, None, False),
    (3, "reviews_by_product", " bx1 ", None, None, None, None, None, True),
    (4, "reviews_by_product_rating", "BX1", None, "4", None, None, None, True),
    (5, "reviews_by_product_rating", "BX1", None, "4.0", None, None, None, False),
    (6, "reviews_by_product_rating", "BX1", None, "abc", None, None, None, False),
    (7, "reviews_by_product_rating", "BX1", None, "6", None, None, None, True),
    (8, "reviews_by_customer", None, "7", None, None, None, None, True),
    (9, "reviews_by_customer", None, None, None, None, None, None, False),
    (10, "top_products", None, None, None, "2024-01-01", "2024-01-31", None, True),
    (11, "top_products", None, None, None, "2024-01-01", "2024-01-31", "250", False),
    (12, "top_products", None, None, None, "2024-01-01", "2024-01-31", "0", False),
    (13, "haters", None, None, None, "2024-01-01", "2024-01-31", "-3", True),
    (14, "backers", None, None, None, "2024-01-01", "2024-01-31", "1000", True),
    (15, "most_productive", None, None, None, "2024-13-01", "2024-01-31", None, False),
    (16, "most_productive", None, None, None, "2023-02-29", "2024-01-31", None, False),
    (17, "haters", None, None, None, " 2024-01-05", "2024-01-31", None, False),
    (18, "haters", None, None, None, "2024-02-01", "2024-01-01", None, True),
    (19, "backers", None, None, None, "2024-01-01", None, None, False),
    (20, "backers", None, None, None, "2024-01-01", "2024-01-31", "ten", False),
    (21, "most_productive", None, None, None, "2024/01/05", "2024-01-31", "10", False),
    (22, "unknown_route", "BX1", None, None, None, None, None, False),
    (23, "top_products", None, None, None, "2024-01-01", "2024-01-31", "100", True),
]


def test_each_rule(spark):
    df = spark.createDataFrame(
        [(r[0], T, *r[1:8]) for r in ROWS],
        REQUEST_SCHEMA,
    )
    got = {r["request_id"]: r["valid"] for r in validate_requests(df).collect()}
    assert got == {r[0]: r[8] for r in ROWS}


def test_ranking_answers_without_negative_limits_use_the_cut(spark, odd_dir):
    from pyspark.sql import functions as F

    from reviewkit.operators import requests as ops
    from reviewkit.plans import review_reports as reports
    from reviewkit.sources.tables import read_api_requests

    requests = read_api_requests(spark, odd_dir)
    positive = requests.where(F.col("n").isNull() | ~F.col("n").startswith("-"))
    daily = ops.route_daily_counts(reports.clean_all_reviews(spark, odd_dir))
    cut = ops.answer_ranking_requests(positive, daily)
    full = reports.answer_ranking_requests(spark, odd_dir).join(positive.select("request_id"), "request_id", "left_semi")
    assert sorted(cut.collect()) == sorted(full.collect())
    assert "WindowGroupLimit" in cut._jdf.queryExecution().executedPlan().toString()


def test_ranking_answers_of_every_size_against_brute_force(spark):
    # Made-up counts and requests: whole months, parts of months, and sizes from both ends.
    pick = random.Random(3)
    day = lambda n: dt.date(2023, 12, 20) + dt.timedelta(days=n)
    counts = {("haters", day(pick.randrange(90)), f"c{pick.randrange(150)}"): pick.randint(1, 3) for _ in range(900)}
    counts |= {("haters", day(40), f"many{i}"): 1 for i in range(1200)}
    daily = spark.createDataFrame([(*key, n) for key, n in counts.items()], "route string, review_date date, id string, review_count long")
    periods = [(0, 89), (12, 42), (12, 12), (5, 11), (43, 71), (42, 72), (13, 41), (30, 20), (11, 89)]
    sizes = ["-3", "1001", "0000000000000000005", None, "0", "100", "101", "-99999999999999999999", "9" * 25]
    asked = [(start, end, size) for start, end in periods for size in sizes]
    log = spark.createDataFrame(
        [(i, T, "haters", None, None, None, str(day(start)), str(day(end)), size) for i, (start, end, size) in enumerate(asked)],
        REQUEST_SCHEMA,
    )
    expected = set()
    for i, (start, end, size) in enumerate(asked):
        totals, first = Counter(), {}
        for (_, at, ident), n in sorted(counts.items()):
            if day(start) <= at <= day(end):
                totals[ident] += n
                first.setdefault(ident, at)
        ranking = sorted(totals, key=lambda ident: (-totals[ident], first[ident], ident))
        for position, ident in enumerate(ranking[: int(size or 10)], 1):
            expected.add((i, position, ident, totals[ident], "hater"))
    found = [tuple(row) for row in answer_ranking_requests(log, daily).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_parts_of_a_ranking_send_no_more_rows_than_are_asked_for(spark, monkeypatch):
    from reviewkit.operators import requests as ops

    monkeypatch.setattr(ops, "COUNTS_PER_PART", 1000)
    day = dt.date(2024, 1, 1)
    daily = spark.range(3000).selectExpr("'haters' AS route", "DATE'2024-01-01' AS review_date", "CAST(id AS string) AS id", "1 + id % 7 AS review_count")
    asked = spark.createDataFrame(
        [("haters", day, day, 5), ("haters", day, day, 3), ("haters", day, dt.date(2024, 1, 2), -1)],
        "route string, start date, end date, size long",
    )
    sent = Counter(row["end"] for row in ops.period_totals(asked, daily).collect())
    # Four parts with five rows each; a negative size needs every row.
    assert sent == {day: 20, dt.date(2024, 1, 2): 3000}
