"""Aggregations of cleaned reviews: verified summaries and daily count tables.

Each is a single hash aggregate: Spark pre-aggregates inside every map task
(so a product with a tenth of all rows sends one partial row per task, not its
rows) and shuffles only those partial rows on the grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.dates import review_month

# Which cleaned rows each daily customer table counts.
CUSTOMER_COUNT_KINDS = ("verified", "hater", "backer")


def product_stats(clean_verified: DataFrame) -> DataFrame:
    """Per product: all rows (NULL ratings included) and the unrounded mean of known ratings."""
    return clean_verified.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("star_rating").alias("avg_rating"),
    )


def verified_reviews_per_customer(clean_verified: DataFrame) -> DataFrame:
    """Per customer (NULL customers form one group): number of flow A rows."""
    return clean_verified.groupBy("customer_id").agg(F.count(F.lit(1)).alias("verified_reviews"))


def monthly_product_trends(clean_verified: DataFrame) -> DataFrame:
    """Per product and ``yyyy-MM`` month (NULL month for unreadable dates): row count."""
    return clean_verified.groupBy("product_id", review_month("review_date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("monthly_review_count")
    )


def daily_counts(
    clean: DataFrame, id_column: str, condition: Column | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Rows per (review_date, id) among cleaned rows meeting ``condition``; no zero rows.

    ``extra`` names further columns to count apart by (a delivery step, say).
    """
    rows = clean if condition is None else clean.where(condition)
    return rows.groupBy("review_date", id_column, *extra).agg(F.count(F.lit(1)).alias("review_count"))


def customer_kind_condition(kind: str) -> Column:
    """Row rule of a daily customer table: verified purchase, 1-2 stars, or 4-5 stars."""
    if kind == "verified":
        return F.col("verified_purchase") == 1
    if kind == "hater":
        return F.col("star_rating").isin(1, 2)
    if kind == "backer":
        return F.col("star_rating").isin(4, 5)
    raise ValueError(f"kind must be one of {CUSTOMER_COUNT_KINDS}, got {kind!r}")


def daily_product_counts(clean: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Reviews per day and product, over all flow B rows."""
    return daily_counts(clean, "product_id", extra=extra)


def daily_customer_counts(clean: DataFrame, kind: str) -> DataFrame:
    """Reviews per day and customer for one kind: 'verified', 'hater' or 'backer'."""
    return daily_counts(clean, "customer_id", customer_kind_condition(kind))


def daily_verified_counts(clean: DataFrame) -> DataFrame:
    return daily_customer_counts(clean, "verified")


def daily_hater_counts(clean: DataFrame) -> DataFrame:
    return daily_customer_counts(clean, "hater")


def daily_backer_counts(clean: DataFrame) -> DataFrame:
    return daily_customer_counts(clean, "backer")


def customer_kinds(clean: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row (kind, review_date, customer_id) for every kind whose rule a cleaned row meets."""
    kinds = F.filter(
        F.array(
            *[F.when(customer_kind_condition(k), F.lit(k)) for k in CUSTOMER_COUNT_KINDS]
        ),
        lambda k: k.isNotNull(),
    )
    return clean.select(F.explode(kinds).alias("kind"), "review_date", "customer_id", *extra)


def stacked_customer_counts(clean: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The three daily customer tables in one aggregate, told apart by ``kind``.

    One scan and one shuffle instead of three: each row is tagged with every
    kind whose rule it meets, then grouped by (kind, review_date, customer_id).
    """
    counted = customer_kinds(clean, extra).groupBy("kind", "review_date", "customer_id", *extra)
    return counted.agg(F.count(F.lit(1)).alias("review_count"))


def stacked_daily_counts(clean: DataFrame, kinds: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Any of the four daily tables in one aggregate: kind, review_date, id and review_count.

    ``kinds`` names them: 'product', whose ids are products, or one of ``CUSTOMER_COUNT_KINDS``.
    """
    def counted(kind: str) -> Column:
        if kind == "product":
            return F.struct(F.lit(kind).alias("kind"), F.col("product_id").alias("id"))
        return F.struct(F.when(customer_kind_condition(kind), kind).alias("kind"), F.col("customer_id").alias("id"))

    rows = clean.select("review_date", *extra, F.inline(F.array(*map(counted, kinds)))).where(F.col("kind").isNotNull())
    return rows.groupBy("kind", "review_date", "id", *extra).agg(F.count(F.lit(1)).alias("review_count"))
