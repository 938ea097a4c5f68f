"""How products are rated, and which of their reviews readers found helpful."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.functions.dates import review_month
from reviewkit.operators.rankings import DEFAULT_END, DEFAULT_START, filter_period


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Per product and month, the number of reviews with each rating from 1 to 5; others count nowhere."""
    stars = [F.count_if(F.col("star_rating") == n).alias(f"stars_{n}") for n in range(1, 6)]
    rated = clean.where(F.col("star_rating").between(1, 5))
    return rated.groupBy("product_id", review_month("review_date").alias("review_month")).agg(*stars)


def customer_rating_profile(clean: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per customer, the number of reviews rated 1 to 5 in the period and the shares of low and high ratings."""
    rated = filter_period(clean.where(F.col("star_rating").between(1, 5)), start, end)
    return rated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg((F.col("star_rating") <= 2).cast("int")).alias("low_share"),
        F.avg((F.col("star_rating") >= 4).cast("int")).alias("high_share"),
    )


def helpful_reviews(rated: DataFrame, limit: int = 50) -> DataFrame:
    """Per product, the first ``limit`` reviews by helpful votes, then review id, with their position.

    A review id shows once per product, with the row that has the most votes.
    """
    votes = F.col("helpful_votes").desc_nulls_last()
    columns = ["review_id", "helpful_votes", "star_rating", "customer_id", "review_headline", "review_body"]
    once = Window.partitionBy("product_id", "review_id").orderBy(votes)
    ranked = Window.partitionBy("product_id").orderBy(votes, "review_id")
    best = rated.select("product_id", *columns).withColumn("_nth", F.row_number().over(once)).where("_nth = 1")
    return best.withColumn("position", F.row_number().over(ranked)).where(F.col("position") <= limit).select(
        "product_id", "position", *columns
    )
