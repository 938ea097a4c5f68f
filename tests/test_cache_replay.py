"""The time-to-live cache replay against a sequential replay of the same reads."""

from __future__ import annotations

import datetime as dt
import random

from reviewkit.operators.cache_replay import replay_ttl_cache


def sequential_replay(rows, ttl=300):
    last_miss = {}
    hits = {}
    for rid, key, ts in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if key in last_miss and (ts - last_miss[key]).total_seconds() < ttl:
            hits[rid] = True
        else:
            hits[rid] = False
            last_miss[key] = ts
    return hits


def test_random_reads_match_sequential_replay(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for rid in range(600):
        key = rng.choice(["hot"] * 6 + ["a", "b", "c"])
        # Dense clusters, exact ties and gaps that cross hour buckets.
        offset = rng.choice([rng.randint(0, 900), rng.randint(0, 20) * 60, rng.randint(0, 30000)])
        rows.append((rid, key, base + dt.timedelta(seconds=offset)))
    rows.append((600, "hot", base + dt.timedelta(seconds=300)))
    rows.append((601, "solo", base))
    df = spark.createDataFrame(rows, "request_id long, cache_key string, requested_at timestamp")
    got = {r["request_id"]: r["hit"] for r in replay_ttl_cache(df, "cache_key", "requested_at", ["request_id"]).collect()}
    expected = sequential_replay(rows)
    assert got == expected
    assert 0 < sum(expected.values()) < len(expected)


def test_exactly_ttl_later_is_a_miss_and_ties_follow_id(spark):
    base = dt.datetime(2025, 1, 1, 23, 58)
    rows = [
        (1, "k", base),
        (2, "k", base),
        (3, "k", base + dt.timedelta(seconds=299)),
        (4, "k", base + dt.timedelta(seconds=300)),
        (5, "k", base + dt.timedelta(seconds=599)),
        (6, "k", base + dt.timedelta(seconds=600)),
    ]
    df = spark.createDataFrame(rows, "request_id long, cache_key string, requested_at timestamp")
    got = {r["request_id"]: r["hit"] for r in replay_ttl_cache(df, "cache_key", "requested_at", ["request_id"]).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False, 5: True, 6: False}


def test_day_cache_reads_share_keys_across_sizes(spark):
    from reviewkit.operators.requests import day_cache_reads

    base = dt.datetime(2025, 1, 1, 12, 0)
    # Made-up ranking requests: overlapping periods, different sizes, one reversed period.
    rows = [
        (1, base, "top_products", "2024-01-01", "2024-01-03", "10"),
        (2, base + dt.timedelta(seconds=10), "top_products", "2024-01-02", "2024-01-04", "20"),
        (3, base + dt.timedelta(seconds=400), "top_products", "2024-01-03", "2024-01-03", None),
        (4, base + dt.timedelta(seconds=20), "haters", "2024-01-01", "2024-01-01", "-2"),
        (5, base + dt.timedelta(seconds=30), "backers", "2024-01-05", "2024-01-01", None),
    ]
    df = spark.createDataFrame(
        [(r[0], r[1], r[2], None, None, None, r[3], r[4], r[5]) for r in rows],
        "request_id long, requested_at timestamp, route string, product_id string, customer_id string, "
        "star_rating string, start_date string, end_date string, n string",
    )
    reads = day_cache_reads(df)
    got = {
        (r["request_id"], str(r["review_date"])): (r["cache_key"], r["hit"])
        for r in replay_ttl_cache(reads, "cache_key", "requested_at", ["request_id", "review_date"]).collect()
    }
    key = "product_review_counts_by_date:"
    assert got == {
        (1, "2024-01-01"): (key + "2024-01-01", False),
        (1, "2024-01-02"): (key + "2024-01-02", False),
        (1, "2024-01-03"): (key + "2024-01-03", False),
        (2, "2024-01-02"): (key + "2024-01-02", True),
        (2, "2024-01-03"): (key + "2024-01-03", True),
        (2, "2024-01-04"): (key + "2024-01-04", False),
        (3, "2024-01-03"): (key + "2024-01-03", False),
        (4, "2024-01-01"): ("haters_counts:2024-01-01", False),
    }
