"""Complaint words against a plain Python version."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import regex

from reviewkit.operators import cleaning
from reviewkit.operators.complaints import complaint_words
from reviewkit.schema import CLEAN_REVIEW_SCHEMA
from reviewkit.sources.tables import read_raw_reviews


def expected_words(rows, n):
    reviews = defaultdict(lambda: ([], []))
    for row in {tuple(row): row for row in rows}.values():
        if row.star_rating in (1, 2, 4, 5):
            texts = (row.review_headline or "", row.review_body or "")
            words = {word.lower() for text in texts for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)}
            reviews[row.product_id][row.star_rating > 3].append(words)
    found = set()
    for product, (low, high) in reviews.items():
        if not low or not high:
            continue
        lows, highs = (Counter(word for words in part for word in words) for part in (low, high))
        leads = {w: Fraction(lows[w], len(low)) - Fraction(highs[w], len(high)) for w in lows if lows[w] >= 2}
        best = sorted((-lead, w) for w, lead in leads.items() if lead > 0)[:n]
        found |= {(product, i, w, lows[w], highs[w]) for i, (_, w) in enumerate(best, 1)}
    return found


def test_complaint_words_of_a_review_table(spark, odd_dir):
    clean = cleaning.clean_all_rows(read_raw_reviews(spark, odd_dir)).persist()
    found = {tuple(row) for row in complaint_words(clean).collect()}
    assert found and found == expected_words(clean.collect(), 10)
    clean.unpersist()


def test_complaint_words_of_odd_texts(spark):
    def review(ident, stars, headline, body, product="p"):
        given = {"review_id": ident, "product_id": product, "star_rating": stars, "review_headline": headline, "review_body": body}
        return tuple(given.get(field.name) for field in CLEAN_REVIEW_SCHEMA)

    rows = [
        review("1", 1, "Broke", "BROKE twice, 2 días"), review("1", 1, "Broke", "BROKE twice, 2 días"),
        review("2", 2, None, "it broke; dias dias"), review("3", 2, "éclat", "días x" * 20_000),
        review("4", 5, "never", "broke"), review("5", 4, None, None), review("6", 3, "broke", "días"),
        review("7", 1, "bad", "bad", "only low"), review("8", 1, "bad", "bad", "only low"),
    ]
    table = spark.createDataFrame(rows, CLEAN_REVIEW_SCHEMA)
    found = [tuple(row) for row in complaint_words(table).orderBy("position").collect()]
    assert found == [("p", 1, "días", 2, 0), ("p", 2, "broke", 2, 1)]
    assert set(found) == expected_words(table.collect(), 10)
    assert complaint_words(table.limit(0)).count() == 0
