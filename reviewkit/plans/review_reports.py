"""Runnable review queries: each takes a session and a data folder and returns a DataFrame.

A data folder holds one Parquet dataset per table (``raw_reviews.parquet``,
``review_updates.parquet``, ...). These functions read whole tables, build the
plan from the operators in ``reviewkit.operators`` and return it unexecuted;
the caller decides whether to collect, write or explain it.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.functions.dates import (
    extract_date_prefix,
    parse_iso_date,
    parse_mixed_date,
    parse_us_date,
    review_month,
)
from reviewkit.functions.numbers import lenient_int
from reviewkit.operators import bursts, cleaning, complaints, lookups, payloads, rankings, ratings, reliability, serving, summaries, text_ratings
from reviewkit.schema import INTEGER_COLUMNS
from reviewkit.operators import requests as requests_ops
from reviewkit.operators.cache_replay import replay_ttl_cache
from reviewkit.sources.tables import new_work_folder, read_api_requests, read_raw_reviews, read_review_updates

DEFAULT_PRODUCT = "BXQ7LMZ4K2"
DEFAULT_CUSTOMER = "7"
DEFAULT_START = rankings.DEFAULT_START
DEFAULT_END = rankings.DEFAULT_END


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_reviews(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_all_rows(_raw(spark, data_dir))


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow B rows with an integer rating: the rows the review tables are made of."""
    return _clean(spark, data_dir).where(F.col("star_rating").isNotNull())


def _verified(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_verified_rows(_raw(spark, data_dir))


def _distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select(F.col("review_date").alias("raw_date")).distinct()


# --- column functions over the distinct raw values -------------------------------------------


def parse_iso_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw review date with its strict ISO reading."""
    return _distinct_dates(spark, data_dir).withColumn("iso_date", parse_iso_date("raw_date"))


def extract_date_prefix_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw review date with its leading date-shaped token."""
    return _distinct_dates(spark, data_dir).withColumn("date_token", extract_date_prefix("raw_date"))


def parse_us_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw review date with the month/day/year reading of its token."""
    return _distinct_dates(spark, data_dir).withColumn(
        "us_date", parse_us_date(extract_date_prefix("raw_date"))
    )


def parse_mixed_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw review date with flow B's tolerant reading."""
    return _distinct_dates(spark, data_dir).withColumn("date_value", parse_mixed_date("raw_date"))


def review_month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct readable review day with its ``yyyy-MM`` month."""
    days = _raw(spark, data_dir).select(parse_mixed_date("review_date").alias("review_date")).distinct()
    return days.where(F.col("review_date").isNotNull()).withColumn("review_month", review_month("review_date"))


def cast_integer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct value of the four integer fields with its lenient integer."""
    raw = _raw(spark, data_dir)
    values = raw.select(F.explode(F.array(*[F.col(c) for c in INTEGER_COLUMNS])).alias("raw_value")).distinct()
    return values.withColumn("int_value", lenient_int("raw_value"))


# --- cleaning ---------------------------------------------------------------------------------


def drop_incomplete(spark: SparkSession, data_dir: str, flow: str = "b") -> DataFrame:
    """Raw rows with every field the flow requires present ('b' adds customer_id), unchanged."""
    return cleaning.drop_incomplete(_raw(spark, data_dir), flow)


def filter_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose verified flag reads as the integer 1, unchanged."""
    return cleaning.filter_verified(_raw(spark, data_dir))


def filter_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose date parses under flow B's rules, with review_date as that date."""
    return cleaning.filter_valid_date(_raw(spark, data_dir))


def clean_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow B rows: complete, readable date, verified or not, typed."""
    return _clean(spark, data_dir)


def filter_low_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow B rows rated 1 or 2 stars, verified or not."""
    return cleaning.filter_low_ratings(_clean(spark, data_dir))


def filter_high_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow B rows rated 4 or 5 stars, verified or not."""
    return cleaning.filter_high_ratings(_clean(spark, data_dir))


def project_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow B rows with an integer rating as six-field review records."""
    return cleaning.project_review(_clean(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: raw rows, flow A rows and flow B rows."""
    return cleaning.row_counts(_raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n flow A rows in a repeatable order, numbered."""
    return lookups.preview_rows(_verified(spark, data_dir), n)


# --- verified summaries (flow A) ----------------------------------------------------------------


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: flow A rows and their mean rating."""
    return summaries.product_stats(_verified(spark, data_dir))


def verified_reviews_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: flow A rows (NULL customers form one group)."""
    return summaries.verified_reviews_per_customer(_verified(spark, data_dir))


def monthly_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month: flow A rows; unreadable dates form a NULL month."""
    return summaries.monthly_product_trends(_verified(spark, data_dir))


def lookup_product_stats(spark: SparkSession, data_dir: str, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """One product's row of the product summary."""
    return lookups.lookup_by_key(product_stats(spark, data_dir), "product_id", product_id)


def lookup_customer_verified(spark: SparkSession, data_dir: str, customer_id: str = DEFAULT_CUSTOMER) -> DataFrame:
    """One customer's row of the verified-review summary."""
    return lookups.lookup_by_key(verified_reviews_per_customer(spark, data_dir), "customer_id", customer_id)


def lookup_product_trend(spark: SparkSession, data_dir: str, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """One product's rows of the monthly trends."""
    return lookups.lookup_by_key(monthly_product_trends(spark, data_dir), "product_id", product_id)


# --- serving tables and lookups (flow B) --------------------------------------------------------


def reviews_by_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table keyed (product_id, star_rating, review_id)."""
    return serving.reviews_by_product_table(_clean(spark, data_dir))


def reviews_by_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table keyed (customer_id, review_id)."""
    return serving.reviews_by_customer_table(_clean(spark, data_dir))


def reviews_for_product(spark: SparkSession, data_dir: str, product_id: str = DEFAULT_PRODUCT, limit: int = 50) -> DataFrame:
    """A product's first reviews, lowest rating first, then review id."""
    return lookups.reviews_for_product(_rated(spark, data_dir), product_id, limit)


def reviews_for_product_rating(
    spark: SparkSession, data_dir: str, product_id: str = DEFAULT_PRODUCT, star_rating: int = 5, limit: int = 50
) -> DataFrame:
    """A product's first reviews with one rating, in review id order."""
    return lookups.reviews_for_product_rating(_rated(spark, data_dir), product_id, star_rating, limit)


def reviews_for_customer(spark: SparkSession, data_dir: str, customer_id: str = DEFAULT_CUSTOMER, limit: int = 50) -> DataFrame:
    """A customer's first reviews in review id order."""
    return lookups.reviews_for_customer(_rated(spark, data_dir), customer_id, limit)


def daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow B reviews per day and product."""
    return summaries.daily_product_counts(_clean(spark, data_dir))


def daily_verified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified flow B reviews per day and customer."""
    return summaries.daily_verified_counts(_clean(spark, data_dir))


def daily_hater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-2 star flow B reviews per day and customer."""
    return summaries.daily_hater_counts(_clean(spark, data_dir))


def daily_backer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """4-5 star flow B reviews per day and customer."""
    return summaries.daily_backer_counts(_clean(spark, data_dir))


# --- periods and rankings ---------------------------------------------------------------------


def filter_period(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily product rows of an inclusive period."""
    return rankings.filter_period(daily_product_counts(spark, data_dir), start, end)


def period_totals(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per product: summed daily counts of a period and its first day with a row."""
    return rankings.period_totals(daily_product_counts(spark, data_dir), "product_id", start, end)


def top_products(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    """The n most reviewed products of a period, in serving order."""
    return rankings.top_products(daily_product_counts(spark, data_dir), start, end, n)


def top_verified_customers(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    """The n customers with the most verified reviews of a period."""
    return rankings.top_verified_customers(daily_verified_counts(spark, data_dir), start, end, n)


def top_haters(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, limit: int = 10) -> DataFrame:
    """Customers with the most 1-2 star reviews of a period, labelled 'hater'."""
    return rankings.top_haters(daily_hater_counts(spark, data_dir), start, end, limit)


def top_backers(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, limit: int = 10) -> DataFrame:
    """Customers with the most 4-5 star reviews of a period, labelled 'backer'."""
    return rankings.top_backers(daily_backer_counts(spark, data_dir), start, end, limit)


def label_activity(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Hater and backer period totals per customer, each labelled with its table."""
    clean = _clean(spark, data_dir)
    return rankings.label_activity(
        summaries.daily_hater_counts(clean), summaries.daily_backer_counts(clean), start, end
    )


def monthly_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every month's n most reviewed products, in serving order."""
    return rankings.monthly_top_products(daily_product_counts(spark, data_dir), n)


def customer_activity_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per customer: verified, hater and backer totals of a period side by side."""
    return rankings.customer_activity_summary(summaries.stacked_customer_counts(_clean(spark, data_dir)), start, end)


def approx_top_products(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    """The most reviewed products of a period, within a stated error bound."""
    from reviewkit.operators.approx import approx_top

    return approx_top(_clean(spark, data_dir), "product_id", None, start, end, n)


def approx_top_customers(
    spark: SparkSession, data_dir: str, kind: str = "hater", start=DEFAULT_START, end=DEFAULT_END, n: int = 10
) -> DataFrame:
    """The customers with the most reviews of one kind in a period, within a stated error bound."""
    from reviewkit.operators.approx import approx_top

    return approx_top(_clean(spark, data_dir), "customer_id", kind, start, end, n)


# --- versions across delivery batches ---------------------------------------------------------


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.cleaned_deliveries(_raw(spark, data_dir), read_review_updates(spark, data_dir))


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's version from the latest delivery holding it."""
    return serving.latest_review_versions(_deliveries(spark, data_dir))


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids on several raw rows, with their row and distinct-version counts."""
    return serving.repeated_review_ids(_raw(spark, data_dir))


def changed_rating_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids whose delivered versions carry two or more ratings."""
    return serving.changed_rating_reviews(_deliveries(spark, data_dir))




# --- cache payloads ---------------------------------------------------------------------------


def encode_review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the JSON list of its first 50 reviews in serving order."""
    return payloads.encode_review_lists(_rated(spark, data_dir))


def encode_daily_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the JSON list of product review counts."""
    return payloads.encode_daily_product_lists(daily_product_counts(spark, data_dir))


def encode_daily_customer_maps(spark: SparkSession, data_dir: str, kind: str = "verified") -> DataFrame:
    """Per day, the JSON object of customer review counts of one daily customer table."""
    return payloads.encode_daily_customer_maps(summaries.daily_customer_counts(_clean(spark, data_dir), kind))


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product payloads decoded back to (review_date, product_id, review_count).

    The payloads of review lists and of daily customer maps are decoded too, into tables in the
    shared work folder, beside one table of the malformed payloads of each shape.
    """
    folder = new_work_folder(spark, "decoded-payloads")
    reviews, bad_reviews = payloads.decode_review_lists(encode_review_lists(spark, data_dir))
    customers, bad_customers = payloads.decode_customer_maps(encode_daily_customer_maps(spark, data_dir))
    products, bad_products = payloads.decode_product_lists(encode_daily_product_lists(spark, data_dir))
    reviews.write.parquet(f"{folder}/reviews")
    customers.write.parquet(f"{folder}/daily-customers")
    bad_reviews.write.parquet(f"{folder}/malformed-reviews")
    bad_customers.write.parquet(f"{folder}/malformed-daily-customers")
    bad_products.write.parquet(f"{folder}/malformed-daily-products")
    return products


# --- the API request log ----------------------------------------------------------------------


def validate_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request with whether its parameters meet its route's rules.

    The invalid requests are also set aside as a table in the shared work folder.
    """
    logged = read_api_requests(spark, data_dir)
    requests_ops.invalid_requests(logged).write.parquet(new_work_folder(spark, "invalid-requests"))
    return requests_ops.validate_requests(logged)


def answer_review_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of every valid lookup request, from serving tables built from the export."""
    rated = _rated(spark, data_dir)
    return requests_ops.answer_lookup_requests(read_api_requests(spark, data_dir), rated, rated)


def answer_ranking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of every valid ranking request over its own period."""
    daily = requests_ops.route_daily_counts(_clean(spark, data_dir))
    return requests_ops.answer_ranking_requests(read_api_requests(spark, data_dir), daily)


def cache_lookup_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid lookup request marked as served from the 300-second cache or from the store."""
    reads = requests_ops.lookup_cache_reads(read_api_requests(spark, data_dir))
    replayed = replay_ttl_cache(reads, "cache_key", "requested_at", ["request_id"])
    return replayed.select("request_id", "cache_key", "hit")


def cache_day_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day read by a valid ranking request marked as a per-day cache hit or miss."""
    reads = requests_ops.day_cache_reads(read_api_requests(spark, data_dir))
    replayed = replay_ttl_cache(reads, "cache_key", "requested_at", ["request_id", "review_date"])
    return replayed.select("request_id", "review_date", "cache_key", "hit")


# --- ratings ----------------------------------------------------------------------------------


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month, how many reviews gave each number of stars."""
    return ratings.rating_distribution(_clean(spark, data_dir))


def customer_rating_profile(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per customer, the shares of low and high ratings over a period."""
    return ratings.customer_rating_profile(_clean(spark, data_dir), start, end)


def helpful_reviews(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Per product, its reviews with the most helpful votes."""
    return ratings.helpful_reviews(_rated(spark, data_dir), limit)


def estimate_ratings_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw review with the rating that its text suggests."""
    return text_ratings.estimate_ratings(_raw(spark, data_dir))


def review_bursts(
    spark: SparkSession, data_dir: str, start=bursts.DEFAULT_START, end=bursts.DEFAULT_END, threshold: int | float = 5
) -> DataFrame:
    """When each product suddenly drew far more reviews than usual."""
    return bursts.review_bursts(_clean(spark, data_dir), start, end, threshold)


def complaint_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per product, the words that unhappy reviewers use more than happy ones."""
    return complaints.complaint_words(_clean(spark, data_dir), n)


def score_products_and_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product scores and the reliability of reviewers, estimated together."""
    return reliability.score_products_and_reviewers(_clean(spark, data_dir))
