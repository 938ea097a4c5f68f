"""Streaming loads end equal to the batch results, however the input is cut and stopped."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from reviewkit.operators import cleaning, serving, summaries
from reviewkit.plans import jobs
from reviewkit.schema import REVIEW_COLUMNS
from reviewkit.sources.store import TableStore
from reviewkit.sources.tables import read_raw_reviews
from reviewkit.streaming import serving_streams as streams


def land_chunks(source: str, folder: str, chunks: int) -> None:
    table = pq.read_table(source).select(REVIEW_COLUMNS)
    size = -(-table.num_rows // chunks)
    os.makedirs(folder)
    for i in range(chunks):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"chunk-{i:04d}.parquet"))
        time.sleep(0.01)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def watched(sf0001, scratch):
    folder = os.path.join(scratch, "watched")
    land_chunks(os.path.join(sf0001, "raw_reviews.parquet"), folder, 5)
    return folder


def test_daily_product_stream_equals_batch(spark, sf0001, watched, scratch):
    store_root = os.path.join(scratch, "store")
    stream = streams.raw_review_stream(spark, watched, files_per_batch=1)
    run(streams.stream_daily_product_counts(stream, store_root, os.path.join(scratch, "ckpt"), available_now=True))
    got = jobs.read_serving_table(TableStore(spark, store_root), jobs.PRODUCT_COUNTS)
    expected = summaries.daily_product_counts(cleaning.clean_all_rows(read_raw_reviews(spark, sf0001)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_daily_streams_keep_no_totals_in_memory(spark, watched, scratch):
    for i, start in enumerate((streams.stream_daily_product_counts, streams.stream_daily_customer_counts)):
        stream = streams.raw_review_stream(spark, watched, files_per_batch=5)
        query = start(stream, os.path.join(scratch, "store"), os.path.join(scratch, f"ckpt{i}"), available_now=True)
        run(query)
        assert query.lastProgress["stateOperators"] == []


def test_customer_tables_are_put_into_key_ranges_together(spark, watched, scratch, monkeypatch):
    kind, shuffles = type(spark.range(1)), []
    in_ranges = kind.repartitionByRange
    monkeypatch.setattr(kind, "repartitionByRange", lambda self, *keys: shuffles.append(keys) or in_ranges(self, *keys))
    stream = streams.raw_review_stream(spark, watched, files_per_batch=5)
    run(streams.stream_daily_customer_counts(stream, os.path.join(scratch, "store"), os.path.join(scratch, "ckpt"), available_now=True))
    assert len(shuffles) == 1


def test_stream_survives_stops(spark, sf0001, watched, scratch):
    store_root = os.path.join(scratch, "store")
    checkpoint = os.path.join(scratch, "ckpt")
    for stop_after in (1, 3):
        query = streams.stream_daily_product_counts(
            streams.raw_review_stream(spark, watched, files_per_batch=1), store_root, checkpoint, available_now=True
        )
        while query.isActive and len(query.recentProgress) < stop_after:
            time.sleep(0.02)
        query.stop()
    run(
        streams.stream_daily_product_counts(
            streams.raw_review_stream(spark, watched, files_per_batch=1), store_root, checkpoint, available_now=True
        )
    )
    got = jobs.read_serving_table(TableStore(spark, store_root), jobs.PRODUCT_COUNTS)
    expected = summaries.daily_product_counts(cleaning.clean_all_rows(read_raw_reviews(spark, sf0001)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_customer_stream_and_review_stream(spark, sf0001, watched, scratch):
    store_root = os.path.join(scratch, "store")
    run(
        streams.stream_daily_customer_counts(
            streams.raw_review_stream(spark, watched, files_per_batch=2), store_root, os.path.join(scratch, "c1"), available_now=True
        )
    )
    run(
        streams.stream_review_tables(
            streams.raw_review_stream(spark, watched, files_per_batch=2), store_root, os.path.join(scratch, "c2"), available_now=True
        )
    )
    store = TableStore(spark, store_root)
    clean = cleaning.clean_all_rows(read_raw_reviews(spark, sf0001))
    for kind, table in streams.CUSTOMER_TABLES.items():
        assert sorted(jobs.read_serving_table(store, table).collect()) == sorted(summaries.daily_customer_counts(clean, kind).collect())
    def keys(df):
        return sorted((r["customer_id"], r["review_id"]) for r in df.collect())

    assert keys(jobs.read_serving_table(store, jobs.REVIEWS_BY_CUSTOMER)) == keys(serving.reviews_by_customer_table(clean))
