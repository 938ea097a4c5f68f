"""Estimated ratings, bursts, reliability, reviewer counts and the CSV load, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewkit.operators import bursts, cleaning, reliability, text_ratings
from reviewkit.plans import jobs
from reviewkit.schema import CLEAN_REVIEW_SCHEMA, REVIEW_COLUMNS
from reviewkit.sources import reviewer_counts
from reviewkit.sources.cleaned_csv import read_cleaned_csv
from reviewkit.sources.store import TableStore
from reviewkit.sources.tables import read_raw_reviews, read_review_updates


def clean_rows(spark, rows):
    """Cleaned reviews from (review_id, product_id, customer_id, star_rating, review_date)."""
    names = ["review_id", "product_id", "customer_id", "star_rating", "review_date"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_REVIEW_SCHEMA if f.name in names)
    order = [f.name for f in CLEAN_REVIEW_SCHEMA if f.name in names]
    return spark.createDataFrame([tuple(dict(zip(names, row))[name] for name in order) for row in rows], schema)


def test_estimated_ratings_are_close_and_never_use_their_own(spark, sf001):
    raw = read_raw_reviews(spark, sf001)
    both = text_ratings.estimate_ratings(raw).where("known_rating IS NOT NULL AND estimated_rating IS NOT NULL")
    known = [row.known_rating for row in both.select("known_rating").collect()]
    median = sorted(known)[len(known) // 2]
    error = both.select(F.avg(F.abs(F.col("known_rating") - F.col("estimated_rating")))).first()[0]
    assert error <= sum(abs(rating - median) for rating in known) / len(known) / 2

    chosen = F.pmod(F.xxhash64("review_id"), F.lit(50)) == 0
    one = raw.where("review_id IS NOT NULL").where(chosen).select("review_id").first()[0]
    # The ratings of one review are made up for the test; its estimate must stay.
    changed = raw.withColumn("star_rating", F.when(F.col("review_id") == one, F.lit("1")).otherwise(F.col("star_rating")))
    estimates = [[row.estimated_rating for row in text_ratings.estimate_ratings(table).where(F.col("review_id") == one).collect()] for table in (raw, changed)]
    assert estimates[0] and estimates[0] == estimates[1]


def test_estimated_ratings_of_odd_rows(spark):
    blank = {(None, None), ("", " \t"), (" ", None)}
    texts = [*blank, ("Good", None), (None, "bad " * 40_000)]
    rows = [(f"r{i}", "p", "five", *text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "review_id string, product_id string, star_rating string, review_headline string, review_body string")
    found = {row.review_id: row.estimated_rating for row in text_ratings.estimate_ratings(table).collect()}
    assert found == {f"r{i}": None if text in blank else 3 for i, text in enumerate(texts)}
    assert text_ratings.estimate_ratings(table.limit(0)).count() == 0


@pytest.mark.parametrize("threshold", [2, 5, 5.5])
def test_bursts(spark, threshold):
    pick = random.Random(6)
    start, days = dt.date(2024, 1, 1), 60
    rows = []
    for product in range(12):
        busy = pick.randrange(days)
        chosen = [pick.randrange(days) for _ in range(pick.choice([3, 20, 200]))]
        chosen += [min(days - 1, busy + pick.randint(0, 3)) for _ in range(pick.choice([0, 12, 60]))]
        rows += [(f"{product}-{i}", f"p{product}", "c", 5, start + dt.timedelta(day)) for i, day in enumerate(chosen)]
    rows += rows[:40] + [("early", "p1", "c", 5, dt.date(2023, 12, 31))]
    expected = []
    for product in {row[1] for row in rows}:
        counts = [len({r[0] for r in rows if r[1] == product and r[4] == start + dt.timedelta(day)}) for day in range(days)]
        excess, run = 0, []
        for day, count in enumerate([*counts, None]):
            excess = 0 if count is None else max(0, excess + days * count - 2 * sum(counts))
            if excess:
                run.append((excess, -day))
            elif run:
                most, last = max(run)
                if most >= threshold * days:
                    first = -run[0][1]
                    ends = (start + dt.timedelta(first), start + dt.timedelta(-last))
                    expected.append((product, *ends, sum(counts[first : 1 - last])))
                run = []
    found = bursts.review_bursts(clean_rows(spark, rows), start, start + dt.timedelta(days - 1), threshold)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_scores_and_reliability(spark):
    pick = random.Random(8)
    rows = [(f"r{i}", f"p{pick.randrange(9)}", f"c{min(pick.randrange(30), pick.randrange(30))}", pick.randint(1, 5), dt.date(2024, 1, 1)) for i in range(300)]
    rows += rows[:20] + [("x", "p0", "c0", None, dt.date(2024, 1, 1)), ("y", "p0", "c0", 7, dt.date(2024, 1, 1))]
    ratings = defaultdict(list)
    for _, product, customer, stars, _ in rows:
        if stars in range(1, 6):
            ratings[customer, product].append(stars)
    votes = {pair: sum(given) / len(given) for pair, given in ratings.items()}
    trust = {customer: 1.0 for customer, _ in votes}
    for _ in range(300):
        scores = {}
        for product in {product for _, product in votes}:
            own = [(trust[c], vote) for (c, p), vote in votes.items() if p == product]
            scores[product] = sum(w * vote for w, vote in own) / sum(w for w, _ in own)
        for customer in trust:
            apart = [(vote - scores[p]) ** 2 for (c, p), vote in votes.items() if c == customer]
            trust[customer] = 1 / (1 + math.sqrt(sum(apart) / len(apart)))
    found = {(row.kind, row.id): row.value for row in reliability.score_products_and_reviewers(clean_rows(spark, rows)).collect()}
    expected = {("product", p): score for p, score in scores.items()} | {("customer", c): value for c, value in trust.items()}
    assert found == pytest.approx(expected, abs=1e-8)
    assert reliability.score_products_and_reviewers(clean_rows(spark, rows).limit(0)).count() == 0


def test_scores_settle_in_few_rounds(spark, monkeypatch):
    pick = random.Random(3)
    rows = [(f"r{i}", f"p{pick.randrange(40)}", f"c{pick.randrange(150)}", pick.choice([1, 2, 5, 5]), dt.date(2024, 1, 1)) for i in range(450)]
    clean = clean_rows(spark, rows)
    steps, checkpoint = [], type(clean).checkpoint
    monkeypatch.setattr(type(clean), "checkpoint", lambda self, *args: steps.append(1) or checkpoint(self, *args))
    assert reliability.score_products_and_reviewers(clean).count() > 150
    assert len(steps) <= 30


def test_reviewers_are_counted_from_the_stored_state(spark, sf001, scratch):
    raw, updates = read_raw_reviews(spark, sf001), read_review_updates(spark, sf001)
    folder = f"{scratch}/reviewers"
    jobs.store_reviewer_counts_job(spark, raw, updates, folder)
    delivered = cleaning.clean_all_rows(raw.unionByName(updates.select(*REVIEW_COLUMNS)))
    period = delivered.where("review_date BETWEEN '2024-01-01' AND '2025-03-31'")
    exact = {row.product_id: row.n for row in period.groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).collect()}
    count = lambda: {row.product_id: row.reviewers for row in reviewer_counts.count_reviewers(spark, folder, "2024-01-01", "2025-03-31").collect()}
    found = count()
    assert found.keys() == exact.keys() and max(exact.values()) > 100
    assert all(abs(found[product] - n) <= 0.05 * n for product, n in exact.items())
    reviewer_counts.store_delivery(cleaning.clean_all_rows(raw), folder, "export")
    assert count() == found


def test_csv_folder_load_accounts_for_every_record(spark, scratch):
    names = ",".join(REVIEW_COLUMNS)
    position = {name: i for i, name in enumerate(REVIEW_COLUMNS)}

    def record(**values: str) -> str:
        given = {"review_id": "R1", "product_id": "P1", "customer_id": "7", "star_rating": "5", "helpful_votes": "0", "total_votes": "0"}
        given |= {"verified_purchase": "1", "review_headline": "Fine", "review_body": '"Good,\nreally"', "review_date": "2024-01-05"} | values
        return ",".join(given[name] for name in sorted(given, key=position.get))

    first = [names, record(), record(), record(review_id="R2", verified_purchase="0"), "", "too,short", record(review_id="R3", review_date="soon")]
    for name, lines in {"a": first, "b": [names], "c": [names, record(review_id="R4", product_id="")]}.items():
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write("\n".join(lines) + "\n")
    load = lambda: sorted(
        (row.file_path[-5], *row[1:]) for row in jobs.load_csv_folder_job(spark, f"{scratch}/*.csv", f"{scratch}/store", f"{scratch}/cleaned").collect()
    )
    # records, malformed, rejected, loaded and verified of each file; an empty field is NULL.
    expected = [("a", 5, 1, 1, 3, 3), ("b", 0, 0, 0, 0, 0), ("c", 1, 0, 1, 0, 0)]
    assert load() == expected
    store = TableStore(spark, f"{scratch}/store")
    tables = lambda: {table.name: sorted(map(str, jobs.read_serving_table(store, table).collect())) for table in jobs.SERVING_TABLES}
    stored = tables()
    assert len(stored["reviews_by_product"]) == 2
    assert read_cleaned_csv(spark, f"{scratch}/cleaned").count() == 3
    assert store.read(jobs.REJECTED_REVIEWS, jobs.QUARANTINE_SCHEMA).count() == 2
    assert load() == expected and tables() == stored
