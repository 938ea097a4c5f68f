"""Column names, Spark schemas and table keys shared by every module."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The ten fields of a review record, in export order.
REVIEW_COLUMNS = [
    "review_id",
    "product_id",
    "customer_id",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

# Fields converted to integers by the cleaning flows.
INTEGER_COLUMNS = ["star_rating", "helpful_votes", "total_votes", "verified_purchase"]

# Fields that must be present: flow A (verified summaries) and flow B (serving tables).
REQUIRED_FLOW_A = ["review_id", "product_id", "star_rating", "review_date"]
REQUIRED_FLOW_B = ["review_id", "product_id", "customer_id", "star_rating", "review_date"]

RAW_REVIEW_SCHEMA = StructType([StructField(c, StringType()) for c in REVIEW_COLUMNS])

CLEAN_REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("product_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("star_rating", IntegerType()),
        StructField("helpful_votes", IntegerType()),
        StructField("total_votes", IntegerType()),
        StructField("verified_purchase", IntegerType()),
        StructField("review_headline", StringType()),
        StructField("review_body", StringType()),
        StructField("review_date", DateType()),
    ]
)

# The six fields a review lookup returns.
REVIEW_RECORD_COLUMNS = [
    "review_id",
    "product_id",
    "star_rating",
    "customer_id",
    "review_headline",
    "review_body",
]

REVIEW_RECORD_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("product_id", StringType()),
        StructField("star_rating", IntegerType()),
        StructField("customer_id", StringType()),
        StructField("review_headline", StringType()),
        StructField("review_body", StringType()),
    ]
)

DAILY_PRODUCT_SCHEMA = StructType(
    [
        StructField("review_date", DateType()),
        StructField("product_id", StringType()),
        StructField("review_count", LongType()),
    ]
)

DAILY_CUSTOMER_SCHEMA = StructType(
    [
        StructField("review_date", DateType()),
        StructField("customer_id", StringType()),
        StructField("review_count", LongType()),
    ]
)

# Keys of the serving tables.
REVIEWS_BY_PRODUCT_KEY = ["product_id", "star_rating", "review_id"]
REVIEWS_BY_CUSTOMER_KEY = ["customer_id", "review_id"]
REVIEWS_BY_PRODUCT_COLUMNS = REVIEWS_BY_PRODUCT_KEY + ["customer_id", "review_headline", "review_body"]
REVIEWS_BY_CUSTOMER_COLUMNS = REVIEWS_BY_CUSTOMER_KEY + [
    "product_id",
    "star_rating",
    "review_headline",
    "review_body",
]
