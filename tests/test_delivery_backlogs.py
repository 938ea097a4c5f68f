"""Many delivery batches taken in together leave the same tables as one after another, at the cost of one load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reviewkit.operators import cleaning
from reviewkit.plans import jobs, stored_answers
from reviewkit.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS
from reviewkit.sources.store import TableStore
from reviewkit.streaming import serving_streams as streams

VALUES = {"star_rating": "5", "helpful_votes": "0", "total_votes": "0", "verified_purchase": "1", "review_headline": "h", "review_body": "b"}
NAMES = ("review_id", "product_id", "customer_id", "review_date", "star_rating")
BATCHES = 4


def reviews(spark, rows):
    made = [VALUES | dict(zip(NAMES, row)) for row in rows]
    return spark.createDataFrame([tuple(row[name] for name in REVIEW_COLUMNS) for row in made], RAW_REVIEW_SCHEMA)


@pytest.fixture()
def raw(spark):
    return reviews(spark, [(f"R{i}", "AB"[i % 2], f"c{i % 3}", "2024-01-10", "5") for i in range(9)])


@pytest.fixture()
def updates(spark):
    # Batch b corrects the reviews R0 to Rb and adds one; ids run from -1.
    parts = []
    for b in range(BATCHES):
        rows = [(f"R{i}", "AB"[i % 2], f"c{i % 3}", "2024-01-10", str(1 + (b + i) % 5)) for i in range(b + 1)]
        parts.append(reviews(spark, [*rows, (f"N{b}", "A", "c9", f"2024-02-{b + 1:02}", "1")]).withColumn("batch_id", F.lit(b - 1)))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def loads(store, table):
    return sum(name.startswith("loaded=") for name in os.listdir(store.table_path(table)))


def tables(store, chosen=jobs.SERVING_TABLES):
    return {table.name: sorted(map(str, jobs.read_serving_table(store, table).collect())) for table in chosen}


def one_by_one(spark, raw, updates, folder, chosen=jobs.SERVING_TABLES):
    jobs.publish_serving_tables_job(spark, raw, folder, chosen)
    for batch_id in range(-1, BATCHES - 1):
        assert jobs.apply_review_batch(TableStore(spark, folder), updates.where(F.col("batch_id") == batch_id), batch_id, chosen)
    return TableStore(spark, folder)


def test_backlog_of_batches_is_one_load(spark, raw, updates, scratch):
    expected = tables(one_by_one(spark, raw, updates, f"{scratch}/single"))
    store = TableStore(spark, f"{scratch}/all")
    jobs.publish_serving_tables_job(spark, raw, store.root)
    for _ in range(2):
        jobs.apply_review_batches_job(spark, updates, store.root)
        assert tables(store) == expected
        assert {loads(store, table.name) for table in jobs.SERVING_TABLES} == {2}


def test_rankings_after_a_backlog(spark, raw, updates, scratch):
    daily = jobs.SERVING_TABLES[2:]
    single = one_by_one(spark, raw, updates, f"{scratch}/single", daily)
    store = TableStore(spark, f"{scratch}/all")
    jobs.publish_serving_tables_job(spark, raw, store.root, daily)
    jobs.apply_review_batches_job(spark, updates, store.root, daily)
    ranked = [sorted(map(str, stored_answers.rank_period(s, "2024-01-01", "2024-02-05").collect())) for s in (single, store)]
    assert ranked[0] == ranked[1] and ranked[0]
    months = [name for name in os.listdir(store.table_path(jobs.PRODUCT_COUNTS.name)) if name.startswith("loaded=")]
    assert len(months) == 2


def test_repair_after_a_backlog(spark, raw, updates, scratch):
    daily = jobs.SERVING_TABLES[2:]
    store = TableStore(spark, scratch)
    jobs.publish_serving_tables_job(spark, raw, store.root, daily)
    jobs.apply_review_batches_job(spark, updates, store.root, daily)
    delivered = raw.unionByName(updates.drop("batch_id"))
    found = {tuple(row) for row in jobs.repair_daily_counts_job(store, delivered).where("table_name like 'product%'").collect()}
    # The last batch holds two rows of each product for this day.
    day, rows = dt.date(2024, 1, 10), sum(range(1, BATCHES + 1))
    true = {"A": 5 + sum(-(-n // 2) for n in range(1, BATCHES + 1)), "B": 4 + sum(n // 2 for n in range(1, BATCHES + 1))}
    assert sum(true.values()) == 9 + rows
    assert found == {("product_review_counts_by_date", day, name, 2, n) for name, n in true.items()}
    assert jobs.repair_daily_counts_job(store, delivered).count() == 0
    assert loads(store, jobs.PRODUCT_COUNTS.name) == 4


def test_summaries_take_in_a_backlog_as_one_load(spark, raw, updates, scratch):
    store = TableStore(spark, scratch)
    for _ in range(2):
        jobs.refresh_summaries_job(store, raw, updates)
        delivered = cleaning.clean_verified_rows(raw.unionByName(updates.drop("batch_id")))
        for name, expected in jobs.summary_tables(delivered).items():
            assert sorted(map(str, jobs.read_collection(store, name).collect())) == sorted(map(str, expected.collect()))
            assert loads(store, name) == 1
    # What was published before the deliveries is the first step.
    documents = spark.read.json(store.table_path("product_stats")).where("step = 1")
    assert {(row.product_id, row.total_reviews) for row in documents.collect()} == {("A", 5), ("B", 4)}


def test_recount_stores_each_batch_as_a_step(spark, raw, updates, scratch):
    found = {tuple(row) for row in jobs.incremental_daily_counts_job(spark, raw, updates, scratch).collect()}
    delivered = cleaning.clean_all_rows(raw.unionByName(updates.drop("batch_id")))
    assert found == {tuple(row) for row in delivered.groupBy("review_date", "product_id").count().collect()}
    store = TableStore(spark, scratch)
    assert loads(store, jobs.PRODUCT_COUNTS.name) == 1
    # After the second batch, A has the 5 reviews of the export and one from each batch.
    steps = spark.read.parquet(store.table_path(jobs.PRODUCT_COUNTS.name)).where("product_id = 'A' AND review_date = '2024-01-10'")
    assert {row.step: row.review_count for row in steps.where("step <= 2").collect()} == {0: 5, 1: 6, 2: 7}


def test_batches_that_arrive_together_are_one_load(spark, raw, updates, scratch):
    expected = tables(one_by_one(spark, raw, updates, f"{scratch}/single"))
    store = TableStore(spark, f"{scratch}/all")
    jobs.publish_serving_tables_job(spark, raw, store.root)
    for batch_id in range(-1, BATCHES - 1):
        updates.where(F.col("batch_id") == batch_id).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
    arriving = streams.update_batch_stream(spark, f"{scratch}/landed", updates.schema, files_per_batch=2)
    streams.stream_review_updates(arriving, store.root, f"{scratch}/progress", available_now=True).awaitTermination()
    assert tables(store) == expected
    assert loads(store, jobs.PRODUCT_COUNTS.name) == 3


def test_csv_files_that_land_together_are_one_load(spark, scratch):
    os.makedirs(f"{scratch}/landed")
    store = TableStore(spark, f"{scratch}/store")
    for i in range(6):
        with open(f"{scratch}/landed/reviews-{i}.csv", "w") as f:
            f.write(",".join(REVIEW_COLUMNS) + "\n")
            for n in range(i + 1):
                row = VALUES | {"review_id": f"R{i}-{n}", "product_id": "A", "customer_id": "c", "review_date": "2024-01-10"}
                f.write(",".join(row[name] for name in REVIEW_COLUMNS) + "\n")
        if i in (3, 5):
            streams.stream_csv_files(spark, f"{scratch}/landed", store.root, f"{scratch}/progress", available_now=True).awaitTermination()
    assert [row.review_count for row in jobs.read_serving_table(store, jobs.PRODUCT_COUNTS).collect()] == [21]
    # Each file is a step of its own: the first load has the sums after one file and after four.
    stored = spark.read.parquet(store.table_path(jobs.PRODUCT_COUNTS.name)).orderBy("loaded", "step")
    assert [row.review_count for row in stored.collect()] == [1, 3, 6, 10, 10, 15, 21]
    assert loads(store, jobs.PRODUCT_COUNTS.name) == 2


def test_daily_tables_are_counted_and_put_in_ranges_together(spark, raw, scratch, monkeypatch):
    in_ranges, upsert = [], TableStore.upsert

    def watched(*args, **named):
        in_ranges.append(named["in_ranges"])
        upsert(*args, **named)

    monkeypatch.setattr(TableStore, "upsert", watched)
    jobs.publish_serving_tables_job(spark, raw, scratch, jobs.SERVING_TABLES[2:])
    assert in_ranges == [True] * 4
    stored = tables(TableStore(spark, scratch), [jobs.PRODUCT_COUNTS, jobs.VERIFIED_COUNTS, jobs.HATER_COUNTS])
    assert [len(rows) for rows in stored.values()] == [2, 3, 0]


def test_repair_reads_each_delivered_row_once(spark, raw, scratch):
    jobs.publish_serving_tables_job(spark, raw.limit(5), scratch, jobs.SERVING_TABLES[2:])
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    delivered = spark.createDataFrame(raw.rdd.map(seen), RAW_REVIEW_SCHEMA)
    assert jobs.repair_daily_counts_job(TableStore(spark, scratch), delivered).count() > 0
    assert read.value == 9
