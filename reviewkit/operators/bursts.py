"""Times when a product suddenly drew far more reviews than usual."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.functions.params import parse_period
from reviewkit.operators.rankings import filter_period

DEFAULT_START, DEFAULT_END = "2021-01-01", "2024-12-31"


def review_bursts(clean: DataFrame, start=DEFAULT_START, end=DEFAULT_END, threshold: int | float = 5) -> DataFrame:
    """product_id, first_day, last_day and review_count of every burst in a period.

    A product's excess starts at 0 and grows each day by the day's reviews less twice their daily
    mean, but never falls below 0. Days with an excess in a row are a burst if it reaches
    ``threshold``; the burst ends on the day of the highest excess. A review id counts once a day.

    The excess is the running sum of those steps less its lowest value so far. That sum only rises
    on days with reviews, so only these are kept: one row per product and day, however many reviews
    it has. All sums are multiplied by the number of days, which keeps them whole numbers.
    """
    first, last = parse_period(start, end)
    days = (last - first).days + 1
    reviews = filter_period(clean, start, end).select("product_id", "review_date", "review_id").distinct()
    daily = reviews.groupBy("product_id", "review_date").agg(F.count("*").alias("_count"))
    product = Window.partitionBy("product_id")
    in_order = product.orderBy("review_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    usual = 2 * F.sum("_count").over(product)
    day = F.datediff("review_date", F.lit(first))
    summed = daily.withColumn("_sum", days * F.sum("_count").over(so_far) - usual * (day + 1))
    # The sum falls until the day before one with reviews.
    summed = summed.withColumn("_before", F.col("_sum") - days * F.col("_count") + usual)
    lows = summed.withColumn("_low", F.least(F.lit(0), F.min(F.least("_sum", "_before")).over(so_far)))
    lows = lows.withColumn("_earlier_low", F.least(F.lit(0), F.coalesce(F.min(F.least("_sum", "_before")).over(earlier), F.lit(0))))
    excess = lows.withColumn("_excess", F.col("_sum") - F.col("_low"))
    opens = (F.col("_before") <= F.col("_earlier_low")).cast("int")
    runs = excess.withColumn("_run", F.sum(opens).over(so_far)).where("_excess > 0")
    run = Window.partitionBy("product_id", "_run")
    peak = F.max(F.struct("_excess", (-F.datediff("review_date", F.lit(first))).alias("_early"), "review_date")).over(run)
    bursts = runs.withColumn("_peak", peak).where(F.col("review_date") <= F.col("_peak.review_date"))
    return (
        bursts.groupBy("product_id", "_run", "_peak")
        .agg(F.min("review_date").alias("first_day"), F.sum("_count").alias("review_count"))
        .where(F.col("_peak._excess") >= F.lit(Decimal(str(threshold)) * days))
        .select("product_id", "first_day", F.col("_peak.review_date").alias("last_day"), "review_count")
    )
