"""Rankings take the same answer through the per-task top-k and the distributed numbering."""

from __future__ import annotations

from reviewkit.operators import positions
from reviewkit.plans import review_reports as reports


def ranked(df, id_column):
    return [(r["position"], r[id_column], r["review_count"]) for r in df.orderBy("position").collect()]


def test_distributed_numbering_equals_top_k(spark, sf001, monkeypatch):
    small = ranked(reports.top_haters(spark, sf001, "2021-01-01", "2024-12-31", 40), "customer_id")
    monkeypatch.setattr(positions, "TOP_K_IN_MEMORY", 5)
    large = ranked(reports.top_haters(spark, sf001, "2021-01-01", "2024-12-31", 40), "customer_id")
    assert small == large and len(small) == 40


def test_negative_limit_drops_from_the_end(spark, sf001):
    everything = ranked(reports.top_backers(spark, sf001, "2021-01-01", "2024-12-31", 10**9), "customer_id")
    cut = ranked(reports.top_backers(spark, sf001, "2021-01-01", "2024-12-31", -7), "customer_id")
    assert cut == everything[:-7]


def test_approximate_lists_meet_their_bound(spark, sf001):
    exact = ranked(reports.top_products(spark, sf001, "2021-01-01", "2024-12-31", 10), "product_id")
    approx = ranked(reports.approx_top_products(spark, sf001, "2021-01-01", "2024-12-31", 10), "product_id")
    assert [x[2] for x in approx] == [x[2] for x in exact]
    cust = ranked(reports.approx_top_customers(spark, sf001, "hater", "2021-01-01", "2024-12-31", 5), "customer_id")
    exact_c = ranked(reports.top_haters(spark, sf001, "2021-01-01", "2024-12-31", 5), "customer_id")
    assert [x[2] for x in cust] == [x[2] for x in exact_c]
