"""Review lookups and single-key reads of the published summaries.

A lookup is an exact-match filter on the table's leading key column (pushed
into the Parquet scan when the table is stored) followed by a bounded top-k
in the table's serving order. Ids compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.functions.params import any_limit
from reviewkit.operators.positions import first_rows
from reviewkit.schema import REVIEW_COLUMNS, REVIEW_RECORD_COLUMNS

DEFAULT_LOOKUP_LIMIT = 50


def first_reviews_per_key(rows: DataFrame, key: list[str], order: list[Column], limit: int, unique: list[str]) -> DataFrame:
    """The first ``limit`` distinct ``unique`` keys per ``key`` in ``order``, numbered as ``position``.

    ``rows`` may repeat a unique key (flow B rows) or not (a stored serving
    table). Rows are cut with ``dense_rank`` first, a cut Spark applies inside
    each task before the shuffle too, so only the first keys of a product
    holding a tenth of all reviews are de-duplicated and numbered; the other
    fields of a key come together from one of its rows.
    """
    first = rows.withColumn("_rank", F.dense_rank().over(Window.partitionBy(*key).orderBy(*order))).where(
        F.col("_rank") <= limit
    )
    others = [c for c in first.columns if c not in unique and c != "_rank"]
    one = first.groupBy(*unique).agg(F.max(F.struct(*others)).alias("_row")).select(
        *unique, *[F.col(f"_row.{c}").alias(c) for c in others]
    )
    return one.withColumn("position", F.row_number().over(Window.partitionBy(*key).orderBy(*order)).cast("int"))


def _records(rows: DataFrame, key: list[str], order: list[Column], limit: int, unique: list[str]) -> DataFrame:
    limit = any_limit(limit)
    if limit <= 0:
        return rows.limit(0).select(F.lit(None).cast("int").alias("position"), *REVIEW_RECORD_COLUMNS)
    return first_reviews_per_key(rows, key, order, limit, unique).select("position", *REVIEW_RECORD_COLUMNS)


def reviews_for_product(reviews_by_product: DataFrame, product_id: str, limit: int = DEFAULT_LOOKUP_LIMIT) -> DataFrame:
    """A product's first reviews, lowest rating first, then review id as text.

    ``reviews_by_product`` is the stored table or rated flow B rows.
    """
    rows = reviews_by_product.where(F.col("product_id") == F.lit(product_id))
    order = [F.col("star_rating").asc(), F.col("review_id").asc()]
    return _records(rows, ["product_id"], order, limit, ["product_id", "star_rating", "review_id"])


def reviews_for_product_rating(
    reviews_by_product: DataFrame, product_id: str, star_rating: int, limit: int = DEFAULT_LOOKUP_LIMIT
) -> DataFrame:
    """A product's first reviews with one rating, in review id order."""
    rows = reviews_by_product.where(
        (F.col("product_id") == F.lit(product_id)) & (F.col("star_rating") == F.lit(star_rating))
    )
    unique = ["product_id", "star_rating", "review_id"]
    return _records(rows, ["product_id", "star_rating"], [F.col("review_id").asc()], limit, unique)


def reviews_for_customer(reviews_by_customer: DataFrame, customer_id: str, limit: int = DEFAULT_LOOKUP_LIMIT) -> DataFrame:
    """A customer's first reviews in review id order."""
    rows = reviews_by_customer.where(F.col("customer_id") == F.lit(customer_id))
    return _records(rows, ["customer_id"], [F.col("review_id").asc()], limit, ["customer_id", "review_id"])


def lookup_by_key(table: DataFrame, column: str, value: str) -> DataFrame:
    """Rows of a published summary whose ``column`` equals ``value`` exactly."""
    return table.where(F.col(column) == F.lit(value))


def preview_rows(clean: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable preview: rows ordered by every column ascending, NULLs first."""
    order = [F.col(c).asc_nulls_first() for c in REVIEW_COLUMNS]
    return first_rows(clean, order, any_limit(n)).select("position", *REVIEW_COLUMNS)
