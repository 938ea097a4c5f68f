"""Rating histograms, helpful reviews, repeated ids and padded integers on hand-written rows."""

from __future__ import annotations

import datetime

from reviewkit.operators import ratings, requests, serving
from reviewkit.schema import REVIEW_COLUMNS


def test_rating_distribution_counts_each_star(spark):
    day = datetime.date(2024, 2, 3)
    rows = [("p", 5, day), ("p", 5, day), ("p", 1, day), ("p", None, day), ("p", 7, day), ("q", 0, day)]
    clean = spark.createDataFrame(rows, "product_id string, star_rating int, review_date date")
    assert [tuple(r) for r in ratings.rating_distribution(clean).collect()] == [("p", "2024-02", 1, 0, 0, 0, 2)]


def test_helpful_reviews_show_an_id_once(spark):
    rows = [("p", "b", 3), ("p", "a", 3), ("p", "c", None), ("p", "b", 9), ("p", "d", 1)]
    made = [(p, r, v, 5, "c", None, "text") for p, r, v in rows]
    schema = "product_id string, review_id string, helpful_votes int, star_rating int, customer_id string, review_headline string, review_body string"
    found = ratings.helpful_reviews(spark.createDataFrame(made, schema), 3).orderBy("position").collect()
    assert [(r.position, r.review_id, r.helpful_votes) for r in found] == [(1, "b", 9), (2, "a", 3), (3, "d", 1)]


def test_repeated_ids_tell_null_from_empty(spark):
    row = lambda ident, body: tuple(ident if c == "review_id" else body if c == "review_body" else "x" for c in REVIEW_COLUMNS)
    raw = spark.createDataFrame(
        [row("a", None), row("a", ""), row("a", ""), row("b", "t"), row(None, "t"), row(None, "t")],
        ", ".join(f"{c} string" for c in REVIEW_COLUMNS),
    )
    assert [tuple(r) for r in serving.repeated_review_ids(raw).collect()] == [("a", 3, 2)]


def test_leading_zeros_do_not_change_an_integer(spark):
    texts = ["0000000000000000005", "-0000000000000000000003", "000", "9" * 30, "-" + "9" * 30, "4.0", None]
    table = spark.createDataFrame([(t,) for t in texts], "n string")
    values = [r[0] for r in table.select(requests.integer_value("n")).collect()]
    assert values == [5, -3, 0, 10**18, -(10**18), None, None]


def test_customer_rating_profile_counts_only_ratings_of_the_period(spark):
    inside, outside = datetime.date(2024, 1, 5), datetime.date(2024, 2, 1)
    rows = [("7", 1, inside), ("7", 3, inside), ("7", 5, inside), ("7", 4, inside), ("7", 9, inside), ("7", 1, outside), ("8", None, inside)]
    clean = spark.createDataFrame(rows, "customer_id string, star_rating int, review_date date")
    found = ratings.customer_rating_profile(clean, "2024-01-01", "2024-01-31").collect()
    assert [tuple(r) for r in found] == [("7", 4, 0.25, 0.5)]
