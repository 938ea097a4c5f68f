"""Key-addressed review tables and review versions across delivery batches.

Where several rows share a key, the surviving values are those of one whole
row: the greatest struct of the non-key fields, which is deterministic and
lets Spark merge partial results inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.operators.cleaning import clean_all_rows
from reviewkit.schema import (
    REVIEW_COLUMNS,
    REVIEWS_BY_CUSTOMER_COLUMNS,
    REVIEWS_BY_CUSTOMER_KEY,
    REVIEWS_BY_PRODUCT_COLUMNS,
    REVIEWS_BY_PRODUCT_KEY,
)


def one_row_per_key(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key; the other columns come together from a single input row."""
    others = [c for c in columns if c not in key]
    picked = df.groupBy(*key).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*columns)


def reviews_by_product_table(clean: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Serving table keyed (product_id, star_rating, review_id); rows without a rating are left out.

    ``extra`` names further key columns (a delivery step, say).
    """
    rated = clean.where(F.col("star_rating").isNotNull())
    return one_row_per_key(rated, [*REVIEWS_BY_PRODUCT_KEY, *extra], [*REVIEWS_BY_PRODUCT_COLUMNS, *extra])


def reviews_by_customer_table(clean: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Serving table keyed (customer_id, review_id); rows without a rating are left out."""
    rated = clean.where(F.col("star_rating").isNotNull())
    return one_row_per_key(rated, [*REVIEWS_BY_CUSTOMER_KEY, *extra], [*REVIEWS_BY_CUSTOMER_COLUMNS, *extra])


def cleaned_deliveries(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Flow B rows of the export and of every delivery batch, with ``batch_id``
    (NULL for the export, which counts as earlier than every batch)."""
    base = clean_all_rows(raw.select(*REVIEW_COLUMNS).withColumn("batch_id", F.lit(None).cast("bigint")), ["batch_id"])
    later = clean_all_rows(updates.withColumn("batch_id", F.col("batch_id").cast("bigint")), ["batch_id"])
    return base.unionByName(later)


def latest_review_versions(deliveries: DataFrame) -> DataFrame:
    """Per review_id, the version from the highest batch holding it (the export lowest)."""
    order_key = F.coalesce(F.col("batch_id"), F.lit(-(2**63)))
    others = [c for c in REVIEW_COLUMNS if c != "review_id"] + ["batch_id"]
    picked = deliveries.groupBy("review_id").agg(
        F.max(F.struct(order_key.alias("_batch_order"), *[F.col(c) for c in others])).alias("_row")
    )
    return picked.select("review_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def repeated_review_ids(raw: DataFrame) -> DataFrame:
    """Review ids on two or more raw rows, with their row count and distinct full rows.

    Rows are told apart by a digest of all ten columns (exact text, NULLs equal),
    so no review text crosses the shuffle.
    """
    digest = F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS)), 256)
    versions = (
        raw.where(F.col("review_id").isNotNull())
        .select("review_id", digest.alias("_version"))
        .groupBy("review_id", "_version")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        versions.groupBy("review_id")
        .agg(F.sum("_rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("row_count") >= 2)
    )


def changed_rating_reviews(deliveries: DataFrame) -> DataFrame:
    """Review ids whose cleaned rows carry two or more distinct ratings, with those ratings.

    Distinct (review_id, rating) pairs are formed first, so the per-id array
    holds at most one entry per rating value.
    """
    pairs = deliveries.where(F.col("star_rating").isNotNull()).select("review_id", "star_rating").distinct()
    return (
        pairs.groupBy("review_id")
        .agg(F.array_sort(F.collect_list("star_rating")).alias("ratings"))
        .withColumn("rating_count", F.size("ratings"))
        .where(F.col("rating_count") >= 2)
        .select("review_id", "rating_count", "ratings")
    )
