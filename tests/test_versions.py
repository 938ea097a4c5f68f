"""Delivery batches: latest versions, applied batches and recounted days against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewkit.operators import serving
from reviewkit.plans import jobs
from reviewkit.plans import review_reports as reports
from reviewkit.sources.store import TableStore
from reviewkit.sources.tables import read_raw_reviews, read_review_updates


def deliveries_by_key(spark, data_dir, key):
    rows = serving.cleaned_deliveries(read_raw_reviews(spark, data_dir), read_review_updates(spark, data_dir)).collect()
    latest = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        rank = -1 if r["batch_id"] is None else r["batch_id"]
        latest.setdefault(k, {}).setdefault(rank, set()).add(r)
    return {k: v[max(v)] for k, v in latest.items()}


def test_latest_review_versions(spark, odd_dir):
    expected = deliveries_by_key(spark, odd_dir, ["review_id"])
    got = reports.latest_review_versions(spark, odd_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        candidates = expected[(r["review_id"],)]
        assert any(r.asDict() == c.asDict() for c in candidates)


def test_apply_batches_keeps_latest_rated_version(spark, odd_dir, scratch):
    jobs.publish_serving_tables_job(spark, read_raw_reviews(spark, odd_dir), scratch)
    updates = read_review_updates(spark, odd_dir)
    final = jobs.apply_review_batches_job(spark, updates, scratch)
    rows = serving.cleaned_deliveries(read_raw_reviews(spark, odd_dir), updates).where(F.col("star_rating").isNotNull()).collect()
    latest = {}
    for r in rows:
        k = (r["customer_id"], r["review_id"])
        rank = -1 if r["batch_id"] is None else r["batch_id"]
        if k not in latest or rank > latest[k][0]:
            latest[k] = (rank, set())
        if rank == latest[k][0]:
            latest[k][1].add((r["product_id"], r["star_rating"], r["review_headline"], r["review_body"]))
    got = {(r["customer_id"], r["review_id"]): (r["product_id"], r["star_rating"], r["review_headline"], r["review_body"]) for r in final.collect()}
    assert set(got) == set(latest)
    assert all(got[k] in latest[k][1] for k in got)
    # A batch applied a second time changes nothing.
    store = TableStore(spark, scratch)
    before = sorted(jobs.read_serving_table(store, jobs.PRODUCT_COUNTS).collect())
    first_batch = updates.agg(F.min("batch_id")).first()[0]
    assert not jobs.apply_review_batch(store, updates.where(F.col("batch_id") == first_batch), first_batch)
    assert sorted(jobs.read_serving_table(store, jobs.PRODUCT_COUNTS).collect()) == before
