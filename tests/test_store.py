"""Replace and upsert semantics of stored tables, reruns and interrupted writes."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reviewkit.operators import cleaning
from reviewkit.plans import jobs
from reviewkit.schema import REVIEW_COLUMNS
from reviewkit.sources.store import Layout, TableStore
from reviewkit.sources.tables import read_raw_reviews, read_review_updates

DAY = dt.date(2015, 8, 30)


def test_replace_documents_three_then_one_then_none(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "product_id string, total_reviews long, avg_rating double"
    three = spark.createDataFrame([("a", 1, 1.0), ("b", 2, None), ("c", 3, 3.5)], schema)
    assert jobs.replace_documents(store, "product_stats", three).count() == 3
    one = spark.createDataFrame([("d", 4, 4.0)], schema)
    assert [r["product_id"] for r in jobs.replace_documents(store, "product_stats", one).collect()] == ["d"]
    assert jobs.replace_documents(store, "product_stats", one.limit(0)).count() == 0


def test_documents_keep_null_fields(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([("b", 2, None)], "product_id string, total_reviews long, avg_rating double")
    store.replace("product_stats", rows, jobs.DOCUMENTS)
    assert '"avg_rating":null' in "".join(row.value for row in spark.read.text(store.table_path("product_stats")).collect())


def test_daily_upsert_replaces_counts_by_key(spark, scratch):
    store = TableStore(spark, scratch)
    table = jobs.PRODUCT_COUNTS
    schema = "review_date date, product_id string, review_count long"
    store.upsert(table.name, spark.createDataFrame([(DAY, "a", 2), (DAY, "b", 1)], schema), table.layout)
    store.upsert(table.name, spark.createDataFrame([(DAY, "a", 5), (DAY, "c", 1)], schema), table.layout)
    got = {r["product_id"]: r["review_count"] for r in jobs.read_serving_table(store, table).collect()}
    assert got == {"a": 5, "b": 1, "c": 1}


def test_changed_rating_leaves_two_product_rows_and_one_customer_row(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "review_id string, product_id string, customer_id string, star_rating string, helpful_votes string, total_votes string, verified_purchase string, review_headline string, review_body string, review_date string"
    first = spark.createDataFrame([("R01", "0000000001", "10", "5", "1", "2", "1", "Great", "good", "2015-08-30")], schema)
    changed = spark.createDataFrame([("R01", "0000000001", "10", "3", "1", "2", "1", "Fine", "ok", "2015-08-30")], schema)
    jobs.publish_serving_tables_job(spark, first, scratch)
    jobs.publish_serving_tables_job(spark, changed, scratch)
    by_product = jobs.read_serving_table(store, jobs.REVIEWS_BY_PRODUCT)
    by_customer = jobs.read_serving_table(store, jobs.REVIEWS_BY_CUSTOMER)
    assert sorted(r["star_rating"] for r in by_product.collect()) == [3, 5]
    assert [(r["star_rating"], r["review_headline"]) for r in by_customer.collect()] == [(3, "Fine")]
    counts = jobs.read_serving_table(store, jobs.PRODUCT_COUNTS).collect()
    assert [(r["product_id"], r["review_count"]) for r in counts] == [("0000000001", 1)]


def test_rerun_changes_nothing(spark, sf0001, scratch):
    from reviewkit.sources.tables import read_raw_reviews

    raw = read_raw_reviews(spark, sf0001)
    first = {r["table_name"]: r["stored_rows"] for r in jobs.publish_serving_tables_job(spark, raw, scratch).collect()}
    store = TableStore(spark, scratch)
    before = {t.name: sorted(jobs.read_serving_table(store, t).collect()) for t in jobs.SERVING_TABLES}
    second = {r["table_name"]: r["stored_rows"] for r in jobs.publish_serving_tables_job(spark, raw, scratch).collect()}
    after = {t.name: sorted(jobs.read_serving_table(store, t).collect()) for t in jobs.SERVING_TABLES}
    assert first == second and before == after


def test_half_written_load_is_made_good_by_the_next(spark, scratch):
    store, layout = TableStore(spark, scratch), Layout(key=("k",))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    # Files that Spark hasn't moved into place yet don't count; of those moved, the next load replaces all.
    rows.write.parquet(f"{store.table_path('t')}/loaded=1/_temporary/0")
    assert store.read("t", rows.schema, layout).count() == 0
    rows.where("k = 'a'").write.parquet(f"{store.table_path('t')}/loaded=2")
    store.upsert("t", rows, layout)
    assert sorted(tuple(row) for row in store.read("t", rows.schema, layout).collect()) == [("a", 1), ("b", 2)]


def test_day_read_prunes_to_one_month(spark, scratch):
    store = TableStore(spark, scratch)
    table = jobs.PRODUCT_COUNTS
    schema = "review_date date, product_id string, review_count long"
    rows = spark.createDataFrame([(DAY, "a", 2), (dt.date(2015, 9, 1), "b", 1)], schema)
    store.upsert(table.name, rows, table.layout)
    day = jobs.read_daily_counts_for_day(store, table, DAY)
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "(review_month#" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "review_date" in plan.split("PushedFilters: ")[1].split("]")[0]
    assert [(r["product_id"], r["review_count"]) for r in day.collect()] == [("a", 2)]
    assert jobs.read_daily_counts_for_day(store, table, dt.date(2020, 1, 1)).count() == 0


def test_upsert_leaves_stored_files_alone(spark, scratch):
    store = TableStore(spark, scratch)
    table = jobs.PRODUCT_COUNTS
    files = lambda: set(spark.read.parquet(store.table_path(table.name)).inputFiles())
    rows = spark.createDataFrame([(DAY, "a", 2), (dt.date(2015, 9, 1), "b", 1)], table.schema)
    store.upsert(table.name, rows, table.layout)
    before = files()
    store.upsert(table.name, spark.createDataFrame([(dt.date(2015, 9, 2), "c", 4), (DAY, "a", 0)], table.schema), table.layout)
    assert before < files()
    # A count of zero takes the row away.
    got = sorted((str(r["review_date"]), r["product_id"], r["review_count"]) for r in jobs.read_serving_table(store, table).collect())
    assert got == [("2015-09-01", "b", 1), ("2015-09-02", "c", 4)]
    store.replace(table.name, spark.createDataFrame([(dt.date(2015, 9, 3), "d", 1)], table.schema), table.layout)
    assert [r["product_id"] for r in jobs.read_serving_table(store, table).collect()] == ["d"]
    assert not before & files()


def test_parts_of_one_stream_add_up(spark, scratch):
    store, table = TableStore(spark, scratch), jobs.PRODUCT_COUNTS
    rows = lambda *counts: spark.createDataFrame([(DAY, *count) for count in counts], table.schema).coalesce(1)
    stored = lambda: {r["product_id"]: r["review_count"] for r in jobs.read_serving_table(store, table).collect()}
    store.upsert(table.name, rows(("a", 9), ("d", 7)), table.layout)
    later = int(time.time() * 1000) + 1000
    store.add_part(table.name, rows(("a", 1), ("b", 2)), table.layout, -5, later)
    for _ in range(2):
        # Coming again, it takes its own place.
        store.add_part(table.name, rows(("a", 3), ("c", 4)), table.layout, -5, later + 1)
        assert stored() == {"a": 4, "b": 2, "c": 4, "d": 7}
    store.add_part(table.name, rows(("a", 1)), table.layout, -6, later + 2)
    assert stored() == {"a": 1, "b": 2, "c": 4, "d": 7}


def test_latest_load_of_a_key_counts_with_its_nulls(spark, scratch):
    store, layout = TableStore(spark, scratch), Layout(key=("k",))
    schema = "k string, v long, w string"
    for rows in ([("a", 1, "x"), ("b", 9, "y"), (None, 1, "z")], [("b", 2, "y"), ("d", 2, None)], [("b", None, "new"), (None, 3, None)]):
        store.upsert("t", spark.createDataFrame(rows, schema), layout)
    table = spark.createDataFrame([], schema).schema
    assert store.read("none", table, layout).count() == 0
    found = {tuple(row) for row in store.read("t", table, layout).collect()}
    assert found == {("a", 1, "x"), ("b", None, "new"), ("d", 2, None), (None, 3, None)}
    assert store.read("t", table, layout).where(F.col("k") == "b").count() == 1


def test_period_read_opens_only_its_months(spark, scratch):
    store = TableStore(spark, scratch)
    table = jobs.PRODUCT_COUNTS
    days = [dt.date(2015, 7, 31), DAY, dt.date(2015, 9, 1), dt.date(2015, 10, 1)]
    rows = spark.createDataFrame([(d, "a", 1) for d in days], table.schema)
    store.upsert(table.name, rows, table.layout)
    period = store.read(table.name, table.schema, table.layout, DAY, dt.date(2015, 9, 30))
    assert sorted(r["review_date"] for r in period.collect()) == days[1:3]
    filters = period._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("]")[0]
    assert ">= 2015-08" in filters and "<= 2015-09" in filters


def test_every_file_format_keeps_every_value(spark, scratch):
    # Made-up ids with the characters that text formats treat specially.
    ids = ["007", "", " a ", 'quo"te', "semi;colon", "com,ma", "tab\t", "line\nbreak", "back\\slash", "Ünï", "null", "#x"]
    schema = "product_id string, total_reviews long, avg_rating double"
    rows = spark.createDataFrame([(name, i, None if i % 3 == 0 else i / 3) for i, name in enumerate(ids)], schema)
    store = TableStore(spark, scratch)
    formats = {"json": {}, "parquet": {"compression": "gzip"}, "orc": {}, "csv": {"sep": ";"}}
    found = jobs.publish_in_formats(store, "stats", rows, formats).collect()
    assert sorted(map(str, found)) == sorted(str(Row(format=name, **row.asDict())) for name in formats for row in rows.collect())
    assert jobs.publish_in_formats(store, "stats", rows.limit(0), formats).count() == 0
    with pytest.raises(ValueError):
        Layout(key=("k",), file_format="csv")


def test_repair_finds_counts_that_a_delivery_replaced(spark, scratch):
    schema = ", ".join(f"{name} string" for name in REVIEW_COLUMNS)
    values = {"product_id": "p", "star_rating": "5", "verified_purchase": "0", "review_date": "2015-08-30"}

    def reviews(*changes):
        made = [{"review_id": f"r{i}", "customer_id": f"c{i}", **values, **change} for i, change in enumerate(changes)]
        return spark.createDataFrame([tuple(row.get(name) for name in REVIEW_COLUMNS) for row in made], schema)

    first, late = reviews({}, {}, {"product_id": "q"}), reviews({}, {"review_date": "2015-09-01"})
    store = TableStore(spark, scratch)
    jobs.upsert_serving_tables(store, cleaning.clean_all_rows(first))
    jobs.upsert_serving_tables(store, cleaning.clean_all_rows(late))
    delivered = first.unionByName(late)
    found = {tuple(row) for row in jobs.repair_daily_counts_job(store, delivered).collect()}
    assert found == {
        ("product_review_counts_by_date", DAY, "p", 1, 3),
        ("backers_review_counts_by_date", DAY, "c0", 1, 2),
    }
    counts = {tuple(row) for row in jobs.read_serving_table(store, jobs.PRODUCT_COUNTS).collect()}
    assert counts == {(DAY, "p", 3), (DAY, "q", 1), (dt.date(2015, 9, 1), "p", 1)}
    assert jobs.repair_daily_counts_job(store, delivered).count() == 0


def test_refreshed_summaries_equal_a_full_recount(spark, odd_dir, scratch):
    store = TableStore(spark, scratch)
    raw = read_raw_reviews(spark, odd_dir)
    batch = read_review_updates(spark, odd_dir).select(*REVIEW_COLUMNS).limit(500).persist()
    first, late = cleaning.clean_verified_rows(raw), cleaning.clean_verified_rows(batch)
    deliveries = [(first, "export"), (late, "batch 1"), (late, "batch 1")]
    for rows, name in deliveries:
        jobs.refresh_summaries(store, rows, name)
    for name, expected in jobs.summary_tables(first.unionByName(late)).items():
        found = jobs.read_collection(store, name)
        assert found.columns == expected.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    batch.unpersist()
