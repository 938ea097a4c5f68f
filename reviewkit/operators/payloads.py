"""JSON payloads of the review routes' cache, encoded and decoded for all keys at once.

Encoding builds one JSON text per key with ``to_json`` over a sorted array of
structs; decoding parses it back with ``from_json`` and flattens it. Both run
inside Spark tasks, so a whole key space is encoded or decoded in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType

from reviewkit.schema import REVIEW_RECORD_COLUMNS, REVIEW_RECORD_SCHEMA

JSON_OPTIONS = {"ignoreNullFields": "false"}

PRODUCT_COUNT_LIST = ArrayType(
    StructType([StructField("product_id", StringType()), StructField("review_count", LongType())])
)
CUSTOMER_COUNT_MAP = MapType(StringType(), LongType())
REVIEW_LIST = ArrayType(REVIEW_RECORD_SCHEMA)


def encode_review_lists(reviews: DataFrame, limit: int = 50) -> DataFrame:
    """Per product: the JSON array of its first ``limit`` reviews, lowest rating first.

    ``reviews`` is the stored reviews_by_product table or rated flow B rows
    (repeats allowed). The first ``limit`` (rating, review id) keys of each
    product are cut with ``dense_rank`` before anything else, a cut Spark
    applies inside each task before the shuffle too, so a product with a tenth
    of all reviews ships at most ``limit`` keys per task; only those rows are
    de-duplicated by key and listed.
    """
    order = [F.col("star_rating").asc(), F.col("review_id").asc()]
    first = reviews.withColumn("_rank", F.dense_rank().over(Window.partitionBy("product_id").orderBy(*order))).where(
        F.col("_rank") <= limit
    )
    key = ["product_id", "star_rating", "review_id"]
    others = ["customer_id", "review_headline", "review_body"]
    unique = first.groupBy(*key, "_rank").agg(F.max(F.struct(*others)).alias("_row"))
    listed = unique.groupBy("product_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("_rank"),
                    F.struct(
                        "review_id", "product_id", "star_rating", F.col("_row.customer_id").alias("customer_id"),
                        F.col("_row.review_headline").alias("review_headline"), F.col("_row.review_body").alias("review_body"),
                    ).alias("r"),
                )
            )
        ).alias("_l")
    )
    return listed.select("product_id", F.to_json(F.transform("_l", lambda x: x["r"]), JSON_OPTIONS).alias("payload"))


def encode_daily_product_lists(daily_products: DataFrame) -> DataFrame:
    """Per day: the JSON array of {product_id, review_count}, ordered by product_id as text."""
    listed = daily_products.groupBy("review_date").agg(
        F.array_sort(F.collect_list(F.struct("product_id", F.col("review_count").cast("bigint").alias("review_count")))).alias("_l")
    )
    return listed.select("review_date", F.to_json("_l", JSON_OPTIONS).alias("payload"))


def encode_daily_customer_maps(daily_customers: DataFrame) -> DataFrame:
    """Per day: the JSON object mapping each customer_id to its review_count."""
    listed = daily_customers.groupBy("review_date").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("customer_id", F.col("review_count").cast("bigint").alias("review_count"))))
        ).alias("_m")
    )
    return listed.select("review_date", F.to_json("_m", JSON_OPTIONS).alias("payload"))


def _parsed(payloads: DataFrame, schema) -> DataFrame:
    return payloads.withColumn("_parsed", F.from_json("payload", schema))


def decode_product_lists(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(review_date, product_id, review_count) rows, and the payload rows that did not parse."""
    parsed = _parsed(payloads, PRODUCT_COUNT_LIST)
    rows = parsed.where(F.col("_parsed").isNotNull()).select("review_date", F.inline("_parsed"))
    return rows, parsed.where(F.col("_parsed").isNull()).drop("_parsed")


def decode_customer_maps(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(review_date, customer_id, review_count) rows, and the payload rows that did not parse."""
    parsed = _parsed(payloads, CUSTOMER_COUNT_MAP)
    rows = parsed.where(F.col("_parsed").isNotNull()).select(
        "review_date", F.explode("_parsed").alias("customer_id", "review_count")
    )
    return rows, parsed.where(F.col("_parsed").isNull()).drop("_parsed")


def decode_review_lists(payloads: DataFrame, key: str = "product_id") -> tuple[DataFrame, DataFrame]:
    """(list_key, position, review record) rows, and the payload rows that did not parse.

    ``list_key`` is the payload row's ``key`` value (the product of a product's list).
    """
    parsed = _parsed(payloads, REVIEW_LIST)
    rows = parsed.where(F.col("_parsed").isNotNull()).select(
        F.col(key).alias("list_key"), F.posexplode("_parsed").alias("_p", "_r")
    )
    rows = rows.select(
        "list_key",
        (F.col("_p") + 1).cast("int").alias("position"),
        *[F.col(f"_r.{c}").alias(c) for c in REVIEW_RECORD_COLUMNS],
    )
    return rows, parsed.where(F.col("_parsed").isNull()).drop("_parsed")
