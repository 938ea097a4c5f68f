"""Rankings and lookups from stored tables, on hand-written reviews and one delivery."""

from __future__ import annotations

import pytest

from reviewkit.operators import cleaning
from reviewkit.plans import jobs, stored_answers
from reviewkit.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS
from reviewkit.sources.cleaned_csv import write_cleaned_csv
from reviewkit.sources.store import TableStore


def review(ident, product, customer, stars, day, headline="h"):
    values = dict(review_id=ident, product_id=product, customer_id=customer, star_rating=stars, helpful_votes="0",
                  total_votes="0", verified_purchase="1", review_headline=headline, review_body="text", review_date=day)
    return tuple(values[c] for c in REVIEW_COLUMNS)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    first = [
        review("R1", "A", "7", "5", "2024-01-10"), review("R2", "A", "8", "1", "2024-01-10"),
        review("R3", "B", "7", "2", "2024-01-09"), review("R4", "B", "7", "4", "2024-02-01"),
        review("R5", "A", "7", "5", "2023-12-31"),
    ]
    raw = spark.createDataFrame(first, RAW_REVIEW_SCHEMA)
    jobs.publish_serving_tables_job(spark, raw, root)
    store = TableStore(spark, root)
    # The delivery corrects R1 and counts one review of A on a day that had two.
    correction = spark.createDataFrame([review("R1", "A", "7", "5", "2024-01-10", "corrected")], RAW_REVIEW_SCHEMA)
    jobs.apply_review_batch(store, correction, 1)
    cleaned = str(tmp_path_factory.mktemp("cleaned"))
    write_cleaned_csv(cleaning.clean_verified_rows(raw), cleaned)
    jobs.publish_summaries_job(spark, cleaned, root)
    return store


def test_rankings_of_a_period(store):
    found = sorted(tuple(r) for r in stored_answers.rank_period(store, "2024-01-01", "2024-01-31", 2).collect())
    assert found == [
        ("backers", 1, "7", 1, "backer"),
        ("haters", 1, "7", 1, "hater"),
        ("haters", 2, "8", 1, "hater"),
        ("most_productive", 1, "7", 2, None),
        ("most_productive", 2, "8", 1, None),
        ("top_products", 1, "B", 1, None),
        ("top_products", 2, "A", 1, None),
    ]
    assert stored_answers.rank_period(store, "2024-02-01", "2024-01-01").count() == 0
    with pytest.raises(ValueError):
        stored_answers.rank_period(store, "2024-1-1", "2024-01-31")


def test_lookups_by_key(store):
    rows = stored_answers.look_up(store, "A", 5, "7").orderBy("lookup", "position").collect()
    reviews = [(r["lookup"], r["position"], r["review_id"], r["review_headline"]) for r in rows if r["review_id"]]
    assert reviews == [
        ("reviews_for_customer", 1, "R1", "corrected"), ("reviews_for_customer", 2, "R3", "h"),
        ("reviews_for_customer", 3, "R4", "h"), ("reviews_for_customer", 4, "R5", "h"),
        ("reviews_for_product", 1, "R2", "h"), ("reviews_for_product", 2, "R1", "corrected"),
        ("reviews_for_product", 3, "R5", "h"),
        ("reviews_for_product_rating", 1, "R1", "corrected"), ("reviews_for_product_rating", 2, "R5", "h"),
    ]
    summaries = [(r["lookup"], r["review_month"], r["review_count"]) for r in rows if not r["review_id"]]
    assert summaries == [
        ("lookup_customer_verified", None, 4), ("lookup_product_stats", None, 3),
        ("lookup_product_trend", "2023-12", 1), ("lookup_product_trend", "2024-01", 2),
    ]
    assert stored_answers.look_up(store, "none", 5, "none").count() == 0
