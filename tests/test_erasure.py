"""Erasing customers leaves every store as if they had never written a review."""

from __future__ import annotations

from reviewkit.operators import cleaning
from reviewkit.plans import jobs
from reviewkit.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS
from reviewkit.sources.cleaned_csv import read_cleaned_csv, write_cleaned_csv
from reviewkit.sources.store import TableStore


def load(spark, raw, updates, folder):
    write_cleaned_csv(cleaning.clean_verified_rows(raw), f"{folder}/cleaned")
    jobs.publish_summaries_job(spark, f"{folder}/cleaned", f"{folder}/store")
    jobs.publish_serving_tables_job(spark, raw, f"{folder}/store")
    jobs.apply_review_batches_job(spark, updates, f"{folder}/store")


def stored(spark, folder):
    store = TableStore(spark, f"{folder}/store")
    tables = {table.name: jobs.read_serving_table(store, table) for table in jobs.SERVING_TABLES}
    tables |= {name: jobs.read_collection(store, name) for name in jobs.SUMMARY_COLLECTIONS}
    tables["cleaned"] = read_cleaned_csv(spark, f"{folder}/cleaned")
    return {name: sorted(map(str, rows.collect())) for name, rows in tables.items()}


def test_erased_customers_leave_no_trace(spark, scratch):
    def reviews(*rows):
        values = {"star_rating": "5", "helpful_votes": "0", "total_votes": "0", "verified_purchase": "1", "review_headline": "h", "review_body": "b"}
        names = ("review_id", "product_id", "customer_id", "review_date", "star_rating")
        made = [values | dict(zip(names, row)) for row in rows]
        return spark.createDataFrame([tuple(row[name] for name in REVIEW_COLUMNS) for row in made], RAW_REVIEW_SCHEMA)

    # Two customers share the review R1 of one product; customer 7 alone reviewed C.
    raw = reviews(
        ("R1", "A", "7", "2024-01-10", "5"), ("R1", "A", "8", "2024-01-10", "5"), ("R2", "A", "07", "2024-01-10", "1"),
        ("R3", "C", "7", "2024-02-01", "2"), ("R4", "B", None, "2024-02-01", "4"), ("R5", "B", "7 ", "2024-02-01", "4"),
    )
    updates = reviews(("R3", "C", "7", "2024-02-01", "1"), ("R6", "B", "9", "2024-03-01", "4")).selectExpr("*", "1L AS batch_id")
    load(spark, raw, updates, f"{scratch}/all")
    others = "customer_id IS NULL OR customer_id <> '7'"
    load(spark, raw.where(others), updates.where(others), f"{scratch}/others")
    expected = stored(spark, f"{scratch}/others")
    assert stored(spark, f"{scratch}/all") != expected
    for ids in (["7"], ["7", "unknown"]):
        jobs.erase_customers_job(spark, raw, ids, f"{scratch}/all/store", f"{scratch}/all/cleaned", updates)
        assert stored(spark, f"{scratch}/all") == expected
    for table in jobs.SERVING_TABLES:
        # Every file below the table counts here, whichever load it came from.
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/all/store/{table.name}")
        assert files.count() and files.where("product_id = 'C'" if "customer_id" not in files.columns else "customer_id = '7'").count() == 0
