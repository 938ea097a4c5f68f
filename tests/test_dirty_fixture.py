"""Both cleaning flows, summaries, serving tables and rankings on a small dirty CSV.

The rows are made up for the test: each one carries one defect (missing
field, junk rating, letter flag, US or padded date, impossible day, ...).
"""

from __future__ import annotations

import os

import pytest

from reviewkit.operators import cleaning, rankings, serving, summaries
from reviewkit.plans import jobs

DIRTY_CSV = """review_id,product_id,customer_id,star_rating,helpful_votes,total_votes,verified_purchase,review_headline,review_body,review_date
R01,0000000001,10,5,1,2,1,Great,"good, cheap",2015-08-30
R02,0000000001,9,1,0,0,1,Bad,,2015-08-30
R03,0000000001,9,2,0,1,0,Meh,unverified,2015-08-31
R04,B000000002,10,4,3,3,1,,no headline,2015-09-01
R05,B000000002,11,3,x,1,1,Mid,bad votes,2015-09-01
R05,B000000002,11,3,x,1,1,Mid,bad votes,2015-09-01
,B000000002,11,5,0,0,1,a,no review id,2015-09-01
R07,,11,5,0,0,1,a,no product,2015-09-01
R08,B000000002,11,,0,0,1,a,no rating,2015-09-01
R09,B000000002,11,5,0,0,1,a,no date,
R10,B000000002,,5,0,0,1,a,no customer,2015-09-01
R11,B000000003,12,4.5,0,0,1,a,decimal rating,2015-08-31
R12,B000000003,12,five,0,0,1,a,word rating,2015-08-31
R13,B000000003,12,5,0,0,Y,a,letter flag,2015-08-31
R14,B000000003,13,1,0,0,1,a,US date,8/31/15
R15,B000000004,13,2,0,0,0,a,last century,12/31/99
R16,B000000004,13,5,0,0,0,a,padded with time, 8/31/2015 10:30
R17,B000000004,14,1,0,0,1,a,junk date,soon
R18,B000000004,14,1,0,0,0,a,impossible date,2015-02-30
R19,B000000004,14,7,0,0,0,a,rating out of range,2015-09-01
"""

START, END = "2015-08-30", "2015-09-01"


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dirty")
    path = os.path.join(folder, "reviews.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(DIRTY_CSV)
    return jobs.read_raw_input(spark, path, os.path.join(folder, "store")).cache()


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_all_rows(raw).cache()


@pytest.fixture(scope="module")
def verified(raw):
    return cleaning.clean_verified_rows(raw).cache()


def ids(df):
    return sorted(r["review_id"] for r in df.collect())


def test_raw_rows(raw):
    assert raw.count() == 20


def test_flow_a_keeps_complete_verified_rows(verified):
    assert ids(verified) == ["R01", "R02", "R04", "R05", "R05", "R10", "R11", "R12", "R14", "R17"]
    by_id = {r["review_id"]: r for r in verified.collect()}
    assert by_id["R14"]["review_date"] is None and by_id["R17"]["review_date"] is None
    assert by_id["R12"]["star_rating"] is None
    assert by_id["R11"]["star_rating"] == 4


def test_flow_b_keeps_rows_with_a_readable_date(clean):
    assert ids(clean) == ["R01", "R02", "R03", "R04", "R05", "R05", "R11", "R12", "R13", "R14", "R15", "R16", "R19"]
    dates = {r["review_id"]: str(r["review_date"]) for r in clean.collect()}
    assert dates["R14"] == "2015-08-31" and dates["R15"] == "1999-12-31" and dates["R16"] == "2015-08-31"


def test_row_counts(raw):
    assert cleaning.row_counts(raw).first().asDict() == {"raw_rows": 20, "flow_a_rows": 10, "flow_b_rows": 13}


def test_quarantine_accounts_for_every_dropped_row(raw, clean):
    rejected = cleaning.quarantine_rejected(raw)
    assert rejected.count() + clean.count() == raw.count()
    reasons = {r["review_id"]: r["reason"] for r in rejected.collect() if r["review_id"]}
    assert reasons["R17"] == "bad_date" and reasons["R18"] == "bad_date" and reasons["R09"] == "missing_field"


def test_product_stats(verified):
    got = {r["product_id"]: (r["total_reviews"], r["avg_rating"]) for r in summaries.product_stats(verified).collect()}
    assert got == {"0000000001": (2, 3.0), "B000000002": (4, 3.75), "B000000003": (3, 2.5), "B000000004": (1, 1.0)}


def test_verified_reviews_per_customer(verified):
    got = {r["customer_id"]: r["verified_reviews"] for r in summaries.verified_reviews_per_customer(verified).collect()}
    assert got == {None: 1, "9": 1, "10": 2, "11": 2, "12": 2, "13": 1, "14": 1}


def test_monthly_trends(verified):
    got = {
        (r["product_id"], r["review_month"]): r["monthly_review_count"]
        for r in summaries.monthly_product_trends(verified).collect()
    }
    assert got == {
        ("0000000001", "2015-08"): 2,
        ("B000000002", "2015-09"): 4,
        ("B000000003", "2015-08"): 2,
        ("B000000003", None): 1,
        ("B000000004", None): 1,
    }


def test_daily_tables(clean):
    assert summaries.daily_product_counts(clean).count() == 7
    assert summaries.daily_verified_counts(clean).count() == 6
    assert summaries.daily_hater_counts(clean).count() == 4
    assert summaries.daily_backer_counts(clean).count() == 4


def test_review_tables_collapse_repeats_and_skip_unrated(clean):
    assert serving.reviews_by_product_table(clean).count() == 11
    assert serving.reviews_by_customer_table(clean).count() == 11


def ranking(df, id_column):
    return [(r[id_column], r["review_count"]) for r in df.orderBy("position").collect()]


def test_top_products(clean):
    got = ranking(rankings.top_products(summaries.daily_product_counts(clean), START, END, 10), "product_id")
    assert got == [("B000000003", 4), ("0000000001", 3), ("B000000002", 3), ("B000000004", 2)]


def test_top_customers_break_ties_by_first_day_then_id(clean):
    verified = rankings.top_verified_customers(summaries.daily_verified_counts(clean), START, END, 10)
    assert ranking(verified, "customer_id") == [("10", 2), ("12", 2), ("11", 2), ("9", 1), ("13", 1)]
    assert {r["activity_type"] for r in verified.collect()} == {None}
    haters = rankings.top_haters(summaries.daily_hater_counts(clean), START, END, 10)
    assert ranking(haters, "customer_id") == [("9", 2), ("13", 1)]
    backers = rankings.top_backers(summaries.daily_backer_counts(clean), START, END, 10)
    assert ranking(backers, "customer_id") == [("10", 2), ("12", 2), ("13", 1)]
    assert {r["activity_type"] for r in backers.collect()} == {"backer"}


def test_negative_and_zero_limits(clean):
    daily = summaries.daily_backer_counts(clean)
    assert ranking(rankings.top_backers(daily, START, END, -1), "customer_id") == [("10", 2), ("12", 2)]
    assert rankings.top_backers(daily, START, END, 0).count() == 0
    assert rankings.top_backers(daily, START, END, -5).count() == 0


def test_period_edges_and_errors(clean):
    daily = summaries.daily_product_counts(clean)
    assert {str(r["review_date"]) for r in rankings.filter_period(daily, "2015-08-31", "2015-08-31").collect()} == {"2015-08-31"}
    assert rankings.filter_period(daily, END, START).count() == 0
    for bad in ("2015-02-30", "2015/08/31", " 2015-08-31", "yesterday"):
        with pytest.raises(ValueError):
            rankings.filter_period(daily, bad, END)
    with pytest.raises(ValueError):
        rankings.top_products(daily, START, END, 0)


def test_text_order_of_ids(spark):
    import datetime as dt

    day = dt.date(2015, 8, 30)
    daily = spark.createDataFrame([(day, "9", 1), (day, "10", 1)], "review_date date, customer_id string, review_count long")
    assert [r["customer_id"] for r in rankings.top_haters(daily, START, END, 10).orderBy("position").collect()] == ["10", "9"]
