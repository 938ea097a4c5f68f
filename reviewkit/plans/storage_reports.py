"""Runnable queries that write storage and read it back.

Each takes a session and a data folder, runs a job into a fresh folder below
the session's shared work folder (``spark.checkpoint.dir``) and returns what
the storage holds afterwards, so a result always reflects the written data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewkit.operators import cleaning, summaries
from reviewkit.plans import jobs, stored_answers
from reviewkit.sources import cleaned_csv, reviewer_counts
from reviewkit.sources.store import TableStore
from reviewkit.sources.tables import new_work_folder, read_raw_reviews, read_review_updates, table_path

DEFAULT_DAY = "2024-12-24"
DEFAULT_FORMATS = {"json": {}, "parquet": {}, "orc": {}, "csv": {"header": "true", "sep": ";"}}
REVIEW_TABLES, DAILY_TABLES = jobs.SERVING_TABLES[:2], jobs.SERVING_TABLES[2:]


def clean_verified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run flow A's job (raw export as text -> cleaned CSV folder) and return what the folder holds."""
    folder = new_work_folder(spark, "cleaned")
    jobs.clean_verified_reviews_job(spark, table_path(data_dir, "raw_reviews"), folder)
    return cleaned_csv.read_cleaned_csv(spark, folder)


def write_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow A rows written as a CSV folder with a header, then read back typed."""
    folder = new_work_folder(spark, "cleaned")
    cleaned_csv.write_cleaned_csv(cleaning.clean_verified_rows(read_raw_reviews(spark, data_dir)), folder)
    return cleaned_csv.read_cleaned_csv(spark, folder)


def scan_cleaned_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder flow A's job writes, read back with the cleaned-review schema."""
    folder = new_work_folder(spark, "cleaned")
    jobs.clean_verified_reviews_job(spark, table_path(data_dir, "raw_reviews"), folder)
    return cleaned_csv.read_cleaned_csv(spark, folder)


def replace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product stats published as a replaced collection of JSON documents, read back."""
    store = TableStore(spark, new_work_folder(spark, "documents"))
    stats = summaries.product_stats(cleaning.clean_verified_rows(read_raw_reviews(spark, data_dir)))
    return jobs.replace_documents(store, "product_stats", stats)


def publish_in_formats(
    spark: SparkSession, data_dir: str, formats: Mapping[str, Mapping[str, str]] = DEFAULT_FORMATS
) -> DataFrame:
    """Product stats published in every file format its readers need, read back from each."""
    store = TableStore(spark, new_work_folder(spark, "documents"))
    stats = summaries.product_stats(cleaning.clean_verified_rows(read_raw_reviews(spark, data_dir)))
    return jobs.publish_in_formats(store, "product_stats", stats, formats)


def publish_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow A end to end: clean to CSV, then replace the three summary collections."""
    folder = new_work_folder(spark, "cleaned")
    jobs.clean_verified_reviews_job(spark, table_path(data_dir, "raw_reviews"), folder)
    return jobs.publish_summaries_job(spark, folder, new_work_folder(spark, "documents"))


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published product stats after every delivery batch has been added to the summaries."""
    store = TableStore(spark, new_work_folder(spark, "documents"))
    return jobs.refresh_summaries_job(store, read_raw_reviews(spark, data_dir), read_review_updates(spark, data_dir))


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow B load into empty storage; one row per table with its stored row count."""
    store_root = new_work_folder(spark, "serving")
    return jobs.publish_serving_tables_job(spark, read_raw_reviews(spark, data_dir), store_root)


def scan_daily_counts(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's rows of the stored daily product count table written by the flow B load."""
    store_root = new_work_folder(spark, "serving")
    jobs.publish_serving_tables_job(
        spark, read_raw_reviews(spark, data_dir), store_root, tables=[jobs.PRODUCT_COUNTS]
    )
    return jobs.read_daily_counts_for_day(TableStore(spark, store_root), jobs.PRODUCT_COUNTS, dt.date.fromisoformat(day))


def rank_from_store(
    spark: SparkSession, data_dir: str, start: str = "2024-12-15", end: str = "2025-01-31", n: int = 10
) -> DataFrame:
    """The four rankings of a period from the stored daily tables, deliveries included."""
    store_root = new_work_folder(spark, "serving")
    jobs.publish_serving_tables_job(spark, read_raw_reviews(spark, data_dir), store_root, DAILY_TABLES)
    jobs.apply_review_batches_job(spark, read_review_updates(spark, data_dir), store_root, DAILY_TABLES)
    return stored_answers.rank_period(TableStore(spark, store_root), start, end, n)


def look_up_from_store(
    spark: SparkSession,
    data_dir: str,
    product_id: str = "BXQ7LMZ4K2",
    star_rating: int = 5,
    customer_id: str = "7",
    limit: int = 50,
) -> DataFrame:
    """Review and summary lookups by key from the stored tables and published summaries."""
    store_root = new_work_folder(spark, "serving")
    raw = read_raw_reviews(spark, data_dir)
    jobs.publish_serving_tables_job(spark, raw, store_root, REVIEW_TABLES)
    jobs.apply_review_batches_job(spark, read_review_updates(spark, data_dir), store_root, REVIEW_TABLES)
    cleaned = new_work_folder(spark, "cleaned")
    cleaned_csv.write_cleaned_csv(cleaning.clean_verified_rows(raw), cleaned)
    jobs.publish_summaries_job(spark, cleaned, store_root)
    return stored_answers.look_up(TableStore(spark, store_root), product_id, star_rating, customer_id, limit)


def apply_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving tables from the export, then every delivery batch applied in order."""
    store_root = new_work_folder(spark, "serving")
    jobs.publish_serving_tables_job(spark, read_raw_reviews(spark, data_dir), store_root)
    return jobs.apply_review_batches_job(spark, read_review_updates(spark, data_dir), store_root)


def repair_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily counts that delivery batches left wrong, each with its true value, after correcting them."""
    store_root = new_work_folder(spark, "serving")
    raw, updates = read_raw_reviews(spark, data_dir), read_review_updates(spark, data_dir)
    jobs.publish_serving_tables_job(spark, raw, store_root, DAILY_TABLES)
    jobs.apply_review_batches_job(spark, updates, store_root, DAILY_TABLES)
    return jobs.repair_daily_counts_job(TableStore(spark, store_root), raw.unionByName(updates.select(*raw.columns)))


def incremental_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product counts recounted per touched day after each delivery batch."""
    return jobs.incremental_daily_counts_job(
        spark, read_raw_reviews(spark, data_dir), read_review_updates(spark, data_dir), new_work_folder(spark, "serving")
    )


def quarantine_rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows flow B rejects, with their reason, written as a table and read back."""
    return jobs.quarantine_job(spark, read_raw_reviews(spark, data_dir), new_work_folder(spark, "quarantine"))


def erase_customers(spark: SparkSession, data_dir: str, customer_ids: Sequence[str] = ("7", "52")) -> DataFrame:
    """The stored daily product counts after all that came from some customers was removed from every store."""
    raw, store_root = read_raw_reviews(spark, data_dir), new_work_folder(spark, "serving")
    cleaned = new_work_folder(spark, "cleaned")
    jobs.clean_verified_reviews_job(spark, table_path(data_dir, "raw_reviews"), cleaned)
    jobs.publish_summaries_job(spark, cleaned, store_root)
    jobs.publish_serving_tables_job(spark, raw, store_root)
    jobs.erase_customers_job(spark, raw, customer_ids, store_root, cleaned)
    return jobs.read_serving_table(TableStore(spark, store_root), jobs.PRODUCT_COUNTS)


def count_reviewers_from_store(spark: SparkSession, data_dir: str, start="2024-01-01", end="2025-03-31") -> DataFrame:
    """How many different customers reviewed each product in a period, from the stored state of all deliveries."""
    folder = new_work_folder(spark, "reviewer-counts")
    jobs.store_reviewer_counts_job(spark, read_raw_reviews(spark, data_dir), read_review_updates(spark, data_dir), folder)
    return reviewer_counts.count_reviewers(spark, folder, start, end)
