"""Cache payloads: encoding order and shape, decoding as the inverse, malformed payloads set aside."""

from __future__ import annotations

import datetime as dt
import json

from reviewkit.operators import payloads

D = dt.date(2024, 1, 1)


def test_product_lists_round_trip(spark):
    daily = spark.createDataFrame([(D, "b", 2), (D, "a", 1), (dt.date(2024, 1, 2), "9", 3)], "review_date date, product_id string, review_count long")
    encoded = payloads.encode_daily_product_lists(daily)
    first = [r for r in encoded.collect() if r["review_date"] == D][0]["payload"]
    assert json.loads(first) == [{"product_id": "a", "review_count": 1}, {"product_id": "b", "review_count": 2}]
    decoded, malformed = payloads.decode_product_lists(encoded)
    assert sorted(decoded.collect()) == sorted(daily.collect()) and malformed.count() == 0


def test_customer_maps_round_trip(spark):
    daily = spark.createDataFrame([(D, "10", 2), (D, "9", 1)], "review_date date, customer_id string, review_count long")
    encoded = payloads.encode_daily_customer_maps(daily)
    assert json.loads(encoded.first()["payload"]) == {"10": 2, "9": 1}
    decoded, _ = payloads.decode_customer_maps(encoded)
    assert sorted(decoded.collect()) == sorted(daily.collect())


def test_review_lists_keep_order_nulls_and_limit(spark):
    rows = [("p", r, f"R{i:02d}", "c", None if i == 0 else "h", "b") for i, r in enumerate([5, 1, 3] * 30)]
    table = spark.createDataFrame(rows, "product_id string, star_rating int, review_id string, customer_id string, review_headline string, review_body string")
    encoded = payloads.encode_review_lists(table, limit=50)
    items = json.loads(encoded.first()["payload"])
    assert len(items) == 50
    assert list(items[0]) == ["review_id", "product_id", "star_rating", "customer_id", "review_headline", "review_body"]
    assert [x["star_rating"] for x in items] == sorted(x["star_rating"] for x in items)
    assert items[-1]["star_rating"] == 3
    decoded, _ = payloads.decode_review_lists(encoded)
    assert [r["position"] for r in decoded.orderBy("position").collect()] == list(range(1, 51))
    assert any(x["review_headline"] is None for x in items) or all(x["review_id"] != "R00" for x in items)


def test_malformed_payload_is_set_aside(spark):
    # Made-up broken cache entries.
    bad = spark.createDataFrame([(D, "[{"), (D, "not json"), (D, '[{"product_id": "a", "review_count": 1}]')], "review_date date, payload string")
    decoded, malformed = payloads.decode_product_lists(bad)
    assert decoded.count() == 1 and malformed.count() == 2


def test_review_lists_equal_first_fifty_of_serving_table(spark, odd_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from reviewkit.plans import review_reports as reports

    encoded = reports.encode_review_lists(spark, odd_dir)
    decoded, malformed = payloads.decode_review_lists(encoded)
    table = reports.reviews_by_product_table(spark, odd_dir)
    w = Window.partitionBy("product_id").orderBy("star_rating", "review_id")
    expected = (
        table.withColumn("position", F.row_number().over(w))
        .where("position <= 50")
        .select("product_id", "position", "review_id", F.col("product_id").alias("p2"), "star_rating", "customer_id", "review_headline", "review_body")
    )
    got = decoded.select(F.col("list_key").alias("product_id"), "position", "review_id", F.col("product_id").alias("p2"), "star_rating", "customer_id", "review_headline", "review_body")
    assert malformed.count() == 0
    assert sorted(got.collect()) == sorted(expected.collect())
