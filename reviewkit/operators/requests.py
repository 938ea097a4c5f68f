"""The review API's request log: validation and batch answers.

Every logged request is checked against its route's rules with column
expressions. Valid requests are then answered together: each distinct lookup
key or period is computed once (a quarter of the product requests may ask
for the same product), and the answers are joined back to the requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.operators.lookups import first_reviews_per_key
from reviewkit.operators.positions import number_rows
from reviewkit.operators.rankings import ranking_order
from reviewkit.schema import REVIEW_RECORD_COLUMNS
from reviewkit.sources.tables import shared_work_dir

LOOKUP_ROUTES = ("reviews_by_product", "reviews_by_product_rating", "reviews_by_customer")
RANKING_ROUTES = ("top_products", "most_productive", "haters", "backers")
BOUNDED_SIZE_ROUTES = ("top_products", "most_productive")
MAX_BOUNDED_SIZE = 100
DEFAULT_SIZE = 10
LOOKUP_LIMIT = 50
PERIOD_KEY = ["route", "start", "end"]
TOTALS_SCHEMA = "route string, start date, end date, id string, total bigint, first_day date"
# Daily counts that one task holds in memory, and rows that it sends on at a time.
COUNTS_PER_PART = 1_000_000
ROWS_PER_BATCH = 100_000

_INTEGER_TEXT = r"^-?[0-9]+\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Integers beyond 18 digits are clamped to this magnitude; any such limit keeps every row.
_HUGE = 10**18


def _non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.length(F.col(c)) > 0)


def _is_integer_text(c: str) -> Column:
    return F.coalesce(F.col(c).rlike(_INTEGER_TEXT), F.lit(False))


def integer_value(c: str) -> Column:
    """Integer text as a long; above 18 digits, leading zeros aside, it is clamped to +-10^18."""
    digits = F.regexp_replace(F.col(c), "^-?0*", "")
    sign = F.when(F.col(c).startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    return F.when(
        _is_integer_text(c),
        F.when(F.length(digits) > 18, sign * F.lit(_HUGE)).otherwise(
            sign * F.coalesce(digits.try_cast("bigint"), F.lit(0))
        ),
    )


def real_day(c: str) -> Column:
    """Date of an exact ``yyyy-MM-dd`` text naming a real day, else NULL."""
    return F.when(F.col(c).rlike(_ISO_DAY), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def is_valid_request() -> Column:
    route = F.col("route")
    size = integer_value("n")
    size_ok = F.col("n").isNull() | (
        _is_integer_text("n")
        & F.when(
            route.isin(*BOUNDED_SIZE_ROUTES), size.between(1, MAX_BOUNDED_SIZE)
        ).otherwise(F.lit(True))
    )
    period_ok = real_day("start_date").isNotNull() & real_day("end_date").isNotNull()
    return F.coalesce(
        F.when(route == "reviews_by_product", _non_empty("product_id"))
        .when(route == "reviews_by_product_rating", _non_empty("product_id") & _is_integer_text("star_rating"))
        .when(route == "reviews_by_customer", _non_empty("customer_id"))
        .when(route.isin(*RANKING_ROUTES), period_ok & size_ok),
        F.lit(False),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """(request_id, route, valid) for every logged request."""
    return requests.select("request_id", "route", is_valid_request().alias("valid"))


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(is_valid_request())


def invalid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(~is_valid_request())


# --- lookups -------------------------------------------------------------------------------------


def answer_lookup_requests(
    requests: DataFrame, reviews_by_product: DataFrame, reviews_by_customer: DataFrame, limit: int = LOOKUP_LIMIT
) -> DataFrame:
    """Rows each valid lookup request returns: (request_id, position, review record).

    The review inputs may be the stored serving tables or rated flow B rows
    (with repeats); either way only the first ``limit`` keys per requested
    product or customer are de-duplicated.
    """
    valid = valid_requests(requests).where(F.col("route").isin(*LOOKUP_ROUTES))
    by_product = valid.where(F.col("route") == "reviews_by_product").select("request_id", "product_id")
    by_rating = valid.where(F.col("route") == "reviews_by_product_rating").select(
        "request_id", "product_id", integer_value("star_rating").alias("rating")
    )
    by_customer = valid.where(F.col("route") == "reviews_by_customer").select("request_id", "customer_id")

    # Each distinct key's first rows, computed once however many requests ask for it.
    product_rows = first_reviews_per_key(
        reviews_by_product.join(by_product.select("product_id").distinct(), "product_id", "left_semi"),
        ["product_id"],
        [F.col("star_rating").asc(), F.col("review_id").asc()],
        limit,
        ["product_id", "star_rating", "review_id"],
    )
    rating_keys = by_rating.select("product_id", "rating").distinct()
    rating_rows = first_reviews_per_key(
        reviews_by_product.withColumn("rating", F.col("star_rating").cast("bigint")).join(
            rating_keys, ["product_id", "rating"], "left_semi"
        ),
        ["product_id", "rating"],
        [F.col("review_id").asc()],
        limit,
        ["product_id", "rating", "star_rating", "review_id"],
    )
    customer_rows = first_reviews_per_key(
        reviews_by_customer.join(by_customer.select("customer_id").distinct(), "customer_id", "left_semi"),
        ["customer_id"],
        [F.col("review_id").asc()],
        limit,
        ["customer_id", "review_id"],
    )
    out = ["request_id", F.col("position").cast("int").alias("position"), *REVIEW_RECORD_COLUMNS]
    return (
        by_product.join(product_rows, "product_id").select(*out)
        .unionByName(by_rating.join(rating_rows, ["product_id", "rating"]).select(*out))
        .unionByName(by_customer.join(customer_rows, "customer_id").select(*out))
    )


# --- rankings ------------------------------------------------------------------------------------


def ranking_requests(requests: DataFrame) -> DataFrame:
    """Valid ranking requests with their period and effective limit (10 when n is NULL)."""
    return valid_requests(requests).where(F.col("route").isin(*RANKING_ROUTES)).select(
        "request_id",
        "requested_at",
        "route",
        real_day("start_date").alias("start"),
        real_day("end_date").alias("end"),
        F.coalesce(integer_value("n"), F.lit(DEFAULT_SIZE)).alias("size"),
    )


def route_daily_counts(clean: DataFrame) -> DataFrame:
    """The four daily tables the ranking routes read, stacked: (route, review_date, id, review_count).

    One aggregate over the cleaned rows: each row is tagged with every route
    whose rule it meets (products always; customers when verified, 1-2 or
    4-5 stars), then grouped by (route, review_date, id).
    """
    tags = F.array(
        F.struct(F.lit("top_products").alias("route"), F.col("product_id").alias("id")),
        F.when(F.col("verified_purchase") == 1, F.struct(F.lit("most_productive").alias("route"), F.col("customer_id").alias("id"))),
        F.when(F.col("star_rating").isin(1, 2), F.struct(F.lit("haters").alias("route"), F.col("customer_id").alias("id"))),
        F.when(F.col("star_rating").isin(4, 5), F.struct(F.lit("backers").alias("route"), F.col("customer_id").alias("id"))),
    )
    tagged = clean.select("review_date", F.inline(F.filter(tags, lambda t: t.isNotNull())))
    return tagged.groupBy("route", "review_date", "id").agg(F.count(F.lit(1)).alias("review_count"))


def _rank_periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each period's totals, from the daily counts of one route and some ids; its first ``number`` ids at most.

    Daily counts have no ``end``; the other rows are the periods, from ``day`` to ``end``.
    """
    rows = pa.Table.from_batches(batches)
    is_count = pc.is_null(rows["end"])
    periods, daily = rows.filter(pc.invert(is_count)), rows.filter(is_count)
    ids = pc.unique(daily["id"])
    ids = ids.take(pc.sort_indices(ids, null_placement="at_start"))
    codes = pc.index_in(daily["id"], value_set=ids).to_numpy()
    days, counts = daily["day"].cast(pa.int32()).to_numpy(), daily["number"].to_numpy()
    # In this order, the first rows of a period's ids are in serving order among equal totals.
    order = np.lexsort((codes, days))
    codes, days, counts = codes[order], days[order], counts[order]
    starts, ends = (periods[c].cast(pa.int32()).to_numpy() for c in ("day", "end"))
    place = np.zeros(len(ids), np.int64)
    ready, size = [], 0

    def table_of(ready: list) -> pa.RecordBatch:
        start, end, code, total, first_day = (np.concatenate(column) for column in zip(*ready))
        date = lambda values: pa.array(values, pa.int32()).cast(pa.date32())
        route = pa.repeat(periods["route"][0], len(code))
        columns = [route, date(start), date(end), ids.take(pa.array(code)), pa.array(total), date(first_day)]
        return pa.RecordBatch.from_arrays(columns, ["route", "start", "end", "id", "total", "first_day"])

    bounds = zip(np.searchsorted(days, starts, "left"), np.searchsorted(days, ends, "right"))
    for start, end, most, (low, high) in zip(starts, ends, periods["number"].to_pylist(), bounds):
        code, row = codes[low:high], np.arange(high - low)
        place[code[::-1]] = row[::-1]
        first = np.flatnonzero(place[code] == row)
        place[code[first]] = np.arange(len(first))
        total = np.bincount(place[code], counts[low:high], len(first)).astype(np.int64)
        if most is not None and most < len(first):
            least = np.partition(total, -most)[-most] if most else np.inf
            above = np.flatnonzero(total > least)
            kept = np.concatenate([above, np.flatnonzero(total == least)[: most - len(above)]])
            first, total = first[kept], total[kept]
        if len(first):
            ready.append((np.full(len(first), start), np.full(len(first), end), code[first], total, days[low:high][first]))
            size += len(first)
        if size >= ROWS_PER_BATCH:
            yield table_of(ready)
            ready, size = [], 0
    if ready:
        yield table_of(ready)


def period_totals(asked: DataFrame, route_daily: DataFrame) -> DataFrame:
    """Per (route, start, end) and id: the summed counts and the first day with a row.

    ``asked`` holds requests with their ``size``. The ids of each route are dealt into parts, and every
    part adds up all periods for its own ids. So a part sends no more rows of a period than its largest
    request takes; a negative size needs all of them.
    """
    largest = route_daily.groupBy("route").count().agg(F.max("count")).first()[0] or 0
    parts = 1 + largest // COUNTS_PER_PART
    daily = route_daily.where(F.col("review_date").isNotNull()).select(
        "route", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), "id", F.col("review_date").alias("day"),
        F.lit(None).cast("date").alias("end"), F.col("review_count").cast("bigint").alias("number"),
    )
    most = F.when(F.min("size") >= 0, F.max("size"))
    periods = asked.groupBy(*PERIOD_KEY).agg(most.alias("number")).select(
        "route", F.explode(F.sequence(*(F.lit(part).cast("bigint") for part in (0, parts - 1)))).alias("part"),
        F.lit(None).cast("string").alias("id"), F.col("start").alias("day"), "end", "number",
    )
    return daily.unionByName(periods).groupBy("route", "part").applyInArrow(_rank_periods, TOTALS_SCHEMA)


def answer_ranking_requests(requests: DataFrame, route_daily: DataFrame) -> DataFrame:
    """Rows each valid ranking request returns: (request_id, position, id, review_count, activity_type).

    ``route_daily`` is ``route_daily_counts`` (or the four stored daily tables
    stacked the same way). Each distinct (route, period) is ranked once and the
    answers are joined back to the requests with their own limits. Requests for
    up to ``MAX_BOUNDED_SIZE`` rows share a literal ``row_number`` bound, which
    Spark also applies inside each task before the shuffle. The others (a larger
    size, or a negative one, which cuts from the end) need long rankings: only
    their periods are numbered in full, by a sort spread over all tasks.
    """
    shared_work_dir(requests.sparkSession)
    # Both kinds of ranking read these counts.
    counts = route_daily.checkpoint()
    asked = ranking_requests(requests).where(F.col("start") <= F.col("end"))
    is_short = F.col("size").between(0, MAX_BOUNDED_SIZE)

    short = asked.where(is_short)
    by_period = Window.partitionBy(*PERIOD_KEY).orderBy(*ranking_order("id"))
    first = (
        period_totals(short, counts)
        .withColumn("position", F.row_number().over(by_period))
        .where(F.col("position") <= MAX_BOUNDED_SIZE)
    )
    answers = short.join(first, PERIOD_KEY).where(F.col("position") <= F.col("size")).drop("first_day")

    long = asked.where(~is_short)
    if not long.isEmpty():
        totals = period_totals(long, counts)
        numbered = number_rows(totals, ranking_order("id"), PERIOD_KEY)
        last = F.when(F.col("size") < 0, F.col("row_total") + F.col("size")).otherwise(F.col("size"))
        answers = answers.unionByName(
            long.join(numbered, PERIOD_KEY).where(F.col("position") <= last).drop("first_day", "row_total")
        )
    label = F.when(F.col("route") == "haters", F.lit("hater")).when(F.col("route") == "backers", F.lit("backer"))
    return answers.select(
        "request_id", "position", "id", F.col("total").alias("review_count"), label.cast("string").alias("activity_type")
    )


# --- cache replays -------------------------------------------------------------------------------

# Cache key prefixes of the per-day ranking caches, by route.
DAY_KEY_PREFIXES = {
    "top_products": "product_review_counts_by_date:",
    "most_productive": "verified_counts:",
    "haters": "haters_counts:",
    "backers": "top_backers:",
}


def decimal_text(c: str) -> Column:
    """Integer text written in plain decimal (leading zeros dropped, '-0' as '0')."""
    return F.col(c).try_cast("decimal(38,0)").cast("string")


def lookup_cache_reads(requests: DataFrame) -> DataFrame:
    """Each valid lookup request with the cache key it reads."""
    valid = valid_requests(requests).where(F.col("route").isin(*LOOKUP_ROUTES))
    cache_key = (
        F.when(F.col("route") == "reviews_by_product", F.concat(F.lit("reviews_by_product:"), F.col("product_id")))
        .when(
            F.col("route") == "reviews_by_product_rating",
            F.concat(
                F.lit("get_reviews_by_product_and_rating:"), F.col("product_id"), F.lit(":"), decimal_text("star_rating")
            ),
        )
        .otherwise(F.concat(F.lit("get_reviews_by_customer:"), F.col("customer_id")))
    )
    return valid.select("request_id", "requested_at", cache_key.alias("cache_key"))


def day_cache_reads(requests: DataFrame) -> DataFrame:
    """Each valid ranking request with one row per day it reads and that day's cache key."""
    asked = ranking_requests(requests).where(F.col("start") <= F.col("end"))
    prefix = F.coalesce(*[F.when(F.col("route") == r, F.lit(p)) for r, p in DAY_KEY_PREFIXES.items()])
    days = asked.select(
        "request_id", "requested_at", prefix.alias("_prefix"), F.explode(F.sequence("start", "end")).alias("review_date")
    )
    return days.select(
        "request_id",
        "requested_at",
        "review_date",
        F.concat("_prefix", F.date_format("review_date", "yyyy-MM-dd")).alias("cache_key"),
    )
