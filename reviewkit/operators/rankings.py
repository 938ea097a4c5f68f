"""Period filters, period totals and top-N rankings over daily count tables.

The serving order of a ranking is: total descending, then the earliest day in
the period on which the id has a row, then the id ascending as text (code
point order, so '10' comes before '9'). Rankings read a daily count table,
stored or computed, never raw reviews, so a period of any length costs one
pruned scan, one partial aggregate, one shuffle and a top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.functions.dates import review_month
from reviewkit.functions.params import any_limit, parse_period, positive_size
from reviewkit.operators.summaries import customer_kind_condition
from reviewkit.operators.positions import first_rows, rows_by_limit

DEFAULT_START = "2023-11-01"
DEFAULT_END = "2024-01-31"
DEFAULT_SIZE = 10

# Activity labels the customer routes attach: most-productive rows carry none.
ACTIVITY_LABELS = {"verified": None, "hater": "hater", "backer": "backer"}


def period_condition(start: dt.date, end: dt.date) -> Column:
    """Inclusive day range on ``review_date``."""
    day = F.col("review_date")
    return (day >= F.lit(start)) & (day <= F.lit(end))


def filter_period(daily: DataFrame, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Daily rows with start <= review_date <= end; a malformed day raises ValueError."""
    s, e = parse_period(start, end)
    return daily.where(period_condition(s, e))


def period_totals(daily: DataFrame, id_column: str, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Per id with rows in the period: summed review_count and first day with a row."""
    return filter_period(daily, start, end).groupBy(id_column).agg(
        F.sum("review_count").cast("bigint").alias("total"),
        F.min("review_date").alias("first_day"),
    )


def ranking_order(id_column: str) -> list[Column]:
    return [F.col("total").desc(), F.col("first_day").asc(), F.col(id_column).asc()]


def top_products(daily_products: DataFrame, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END, n: int = DEFAULT_SIZE) -> DataFrame:
    """The n most reviewed products of a period, in serving order."""
    n = positive_size(n)
    totals = period_totals(daily_products, "product_id", start, end)
    ranked = first_rows(totals, ranking_order("product_id"), n)
    return ranked.select("position", "product_id", F.col("total").alias("review_count"))


def top_customers(daily_customers: DataFrame, kind: str, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END, limit: int = DEFAULT_SIZE) -> DataFrame:
    """Customer ranking of one daily table, labelled as the customer routes label it.

    'verified' takes n >= 1; 'hater' and 'backer' take any integer limit, where
    a negative limit keeps all but the last |limit| rows of the full ranking.
    """
    if kind not in ACTIVITY_LABELS:
        raise ValueError(f"kind must be one of {sorted(ACTIVITY_LABELS)}, got {kind!r}")
    limit = positive_size(limit) if kind == "verified" else any_limit(limit)
    totals = period_totals(daily_customers, "customer_id", start, end)
    ranked = rows_by_limit(totals, ranking_order("customer_id"), limit)
    return ranked.select(
        "position",
        "customer_id",
        F.col("total").alias("review_count"),
        F.lit(ACTIVITY_LABELS[kind]).cast("string").alias("activity_type"),
    )


def top_verified_customers(daily_verified: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = DEFAULT_SIZE) -> DataFrame:
    return top_customers(daily_verified, "verified", start, end, n)


def top_haters(daily_haters: DataFrame, start=DEFAULT_START, end=DEFAULT_END, limit: int = DEFAULT_SIZE) -> DataFrame:
    return top_customers(daily_haters, "hater", start, end, limit)


def top_backers(daily_backers: DataFrame, start=DEFAULT_START, end=DEFAULT_END, limit: int = DEFAULT_SIZE) -> DataFrame:
    return top_customers(daily_backers, "backer", start, end, limit)


def label_activity(daily_haters: DataFrame, daily_backers: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Period totals of the hater and backer tables, each row labelled with its table."""
    def labelled(daily: DataFrame, label: str) -> DataFrame:
        return period_totals(daily, "customer_id", start, end).select(
            "customer_id", F.lit(label).alias("activity_type"), F.col("total").alias("review_count")
        )

    return labelled(daily_haters, "hater").unionByName(labelled(daily_backers, "backer"))


def customer_activity_summary(stacked_counts: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per customer: verified, hater and backer totals of the period side by side, 0 when absent.

    Reads the three daily customer tables stacked with a ``kind`` column and
    pivots them in one aggregate, so the three tables cost one shuffle.
    """
    rows = filter_period(stacked_counts, start, end)
    return rows.groupBy("customer_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("review_count"))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for k, name in (
                ("verified", "verified_reviews"),
                ("hater", "hater_reviews"),
                ("backer", "backer_reviews"),
            )
        ]
    )


def monthly_top_products(daily_products: DataFrame, n: int = DEFAULT_SIZE) -> DataFrame:
    """For every month with rows, its n most reviewed products in serving order.

    A per-month top-n with ``row_number``: Spark adds a partial window group
    limit before the shuffle, so a month ships at most n rows per task.
    """
    n = positive_size(n)
    totals = daily_products.groupBy(review_month("review_date").alias("review_month"), "product_id").agg(
        F.sum("review_count").cast("bigint").alias("total"),
        F.min("review_date").alias("first_day"),
    )
    w = Window.partitionBy("review_month").orderBy(*ranking_order("product_id"))
    return (
        totals.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("review_month", "position", "product_id", F.col("total").alias("review_count"))
    )


def exact_kind_counts(clean: DataFrame, id_column: str, kind: str | None, start, end) -> DataFrame:
    """Period totals straight from cleaned rows (for the approximate rankings)."""
    s, e = parse_period(start, end)
    rows = clean.where(period_condition(s, e))
    if kind is not None:
        rows = rows.where(customer_kind_condition(kind))
    return rows.groupBy(id_column).agg(
        F.count(F.lit(1)).alias("total"), F.min("review_date").alias("first_day")
    )
