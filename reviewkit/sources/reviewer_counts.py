"""Stored daily state from which the different reviewers of each product can be counted for any period.

For every day and product a sketch of the customer ids is stored. Sketches of several days merge
into one, and a customer in several of them counts once. Each delivery is one partition of the
folder and only ever written whole, so delivering it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators.rankings import filter_period

# A sketch keeps up to 2**15 values: counts are then off by about 0.6%, and small ones are exact.
SKETCH_BITS = 15

SCHEMA = "review_date date, product_id string, reviewers binary, delivery string"


def store_deliveries(clean: DataFrame, folder: str) -> None:
    """Add the cleaned reviews of each ``delivery`` to the state, or replace what it added before."""
    sketch = F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("reviewers")
    daily = clean.groupBy("review_date", "product_id", "delivery").agg(sketch)
    order = ("delivery", "review_date", "product_id")
    ordered = daily.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(folder)


def store_delivery(clean: DataFrame, folder: str, delivery: str) -> None:
    """Add the cleaned reviews of one delivery to the state, or replace what it added before."""
    store_deliveries(clean.withColumn("delivery", F.lit(delivery)), folder)


def count_reviewers(spark: SparkSession, folder: str, start, end) -> DataFrame:
    """product_id and the estimated number of different reviewers, for products with reviews in the period."""
    days = filter_period(spark.read.schema(SCHEMA).parquet(folder), start, end)
    merged = F.hll_union_agg("reviewers")
    return days.groupBy("product_id").agg(F.hll_sketch_estimate(merged).alias("reviewers"))
