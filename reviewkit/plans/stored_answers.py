"""Rankings and lookups answered from the stored tables, without reading any raw reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.functions.params import parse_period, positive_size
from reviewkit.operators import lookups, rankings
from reviewkit.plans import jobs
from reviewkit.sources.store import TableStore

RANKED_TABLES = {
    "top_products": jobs.PRODUCT_COUNTS,
    "most_productive": jobs.VERIFIED_COUNTS,
    "haters": jobs.HATER_COUNTS,
    "backers": jobs.BACKER_COUNTS,
}
ACTIVITY_TYPES = {"haters": "hater", "backers": "backer"}
LOOKUP_COLUMNS = {
    "review_id": "string", "product_id": "string", "star_rating": "int", "customer_id": "string",
    "review_headline": "string", "review_body": "string", "review_month": "string",
    "review_count": "bigint", "avg_rating": "double",
}


def rank_period(store: TableStore, start: str, end: str, n: int = rankings.DEFAULT_SIZE) -> DataFrame:
    """The four rankings of a period, from the stored daily tables of its months only."""
    first, last = parse_period(start, end)
    n = positive_size(n)

    def ranking(name: str, table: jobs.ServingTable) -> DataFrame:
        id_column = table.key[1]
        daily = store.read(table.name, table.schema, table.layout, first, last)
        totals = rankings.period_totals(daily, id_column, first, last)
        return rankings.first_rows(totals, rankings.ranking_order(id_column), n).select(
            F.lit(name).alias("ranking"),
            "position",
            F.col(id_column).alias("id"),
            F.col("total").alias("review_count"),
            F.lit(ACTIVITY_TYPES.get(name)).cast("string").alias("activity_type"),
        )

    return reduce(DataFrame.unionByName, [ranking(name, table) for name, table in RANKED_TABLES.items()])


def look_up(
    store: TableStore, product_id: str, star_rating: int, customer_id: str, limit: int = lookups.DEFAULT_LOOKUP_LIMIT
) -> DataFrame:
    """One product's and one customer's reviews and summaries, each read by key, under the lookup's name."""
    by_product = jobs.read_serving_table(store, jobs.REVIEWS_BY_PRODUCT)
    by_customer = jobs.read_serving_table(store, jobs.REVIEWS_BY_CUSTOMER)
    stats, verified, trends = (jobs.read_collection(store, name) for name in jobs.SUMMARY_COLLECTIONS)
    by_month = Window.partitionBy("product_id").orderBy(F.col("review_month").asc_nulls_last())
    found = {
        "reviews_for_product": lookups.reviews_for_product(by_product, product_id, limit),
        "reviews_for_product_rating": lookups.reviews_for_product_rating(by_product, product_id, star_rating, limit),
        "reviews_for_customer": lookups.reviews_for_customer(by_customer, customer_id, limit),
        "lookup_product_stats": lookups.lookup_by_key(stats, "product_id", product_id)
        .select(F.lit(1).alias("position"), "product_id", F.col("total_reviews").alias("review_count"), "avg_rating"),
        "lookup_customer_verified": lookups.lookup_by_key(verified, "customer_id", customer_id)
        .select(F.lit(1).alias("position"), "customer_id", F.col("verified_reviews").alias("review_count")),
        "lookup_product_trend": lookups.lookup_by_key(trends, "product_id", product_id).select(
            F.row_number().over(by_month).alias("position"),
            "product_id", "review_month", F.col("monthly_review_count").alias("review_count"),
        ),
    }

    def aligned(name: str, rows: DataFrame) -> DataFrame:
        values = [
            (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in LOOKUP_COLUMNS.items()
        ]
        return rows.select(F.lit(name).alias("lookup"), "position", *values)

    return reduce(DataFrame.unionByName, [aligned(name, rows) for name, rows in found.items()])
