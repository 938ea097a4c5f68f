"""Reference SQL (DuckDB dialect) stating what the review queries return.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark queries. They spell
out every rule in plain SQL: shape checks by regular expression, the century
pivot of two-digit years, and the serving orders of lookups and rankings.
"""

from __future__ import annotations

# Lenient integer of a text: optional sign and digits, optional fraction, white space around.
_INT = "TRY_CAST(CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$') THEN regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) END AS INTEGER)"

# Date token, ISO date of a token, month/day/year date of a token (two-digit years pivot at 50).
_TOKEN = "regexp_extract(trim({c}, ' '), '^([0-9]{{1,2}}[/-][0-9]{{1,2}}[/-][0-9]{{2,4}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)"
_ISO = "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_US = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})$') THEN "
    "CAST(try_strptime("
    "lpad(CAST(CASE WHEN length(split_part({c}, '/', 3)) = 2 THEN "
    "CASE WHEN CAST(split_part({c}, '/', 3) AS INTEGER) < 50 THEN 2000 ELSE 1900 END + CAST(split_part({c}, '/', 3) AS INTEGER) "
    "ELSE CAST(split_part({c}, '/', 3) AS INTEGER) END AS VARCHAR), 4, '0') || '-' || "
    "lpad(split_part({c}, '/', 1), 2, '0') || '-' || lpad(split_part({c}, '/', 2), 2, '0'), '%Y-%m-%d') AS DATE) END"
)


def int_sql(c: str) -> str:
    return _INT.format(c=c)


def token_sql(c: str) -> str:
    return _TOKEN.format(c=c)


def iso_sql(c: str) -> str:
    return _ISO.format(c=c)


def us_sql(c: str) -> str:
    return _US.format(c=c)


def mixed_sql(c: str) -> str:
    t = token_sql(c)
    return f"coalesce({iso_sql(t)}, {us_sql(t)})"


RAW_COLUMNS_SQL = (
    "review_id, product_id, customer_id, star_rating, helpful_votes, total_votes, "
    "verified_purchase, review_headline, review_body, review_date"
)


def clean_all_sql(table: str = "raw_reviews", extra: str = "") -> str:
    """Flow B rows of ``table``."""
    return f"""
SELECT review_id, product_id, customer_id,
       {int_sql('star_rating')} AS star_rating,
       {int_sql('helpful_votes')} AS helpful_votes,
       {int_sql('total_votes')} AS total_votes,
       {int_sql('verified_purchase')} AS verified_purchase,
       review_headline, review_body,
       {mixed_sql('review_date')} AS review_date{extra}
FROM {table}
WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
  AND star_rating IS NOT NULL AND review_date IS NOT NULL
  AND {mixed_sql('review_date')} IS NOT NULL"""


def clean_verified_sql(table: str = "raw_reviews") -> str:
    """Flow A rows of ``table``."""
    return f"""
SELECT review_id, product_id, customer_id,
       {int_sql('star_rating')} AS star_rating,
       {int_sql('helpful_votes')} AS helpful_votes,
       {int_sql('total_votes')} AS total_votes,
       {int_sql('verified_purchase')} AS verified_purchase,
       review_headline, review_body,
       {iso_sql('review_date')} AS review_date
FROM {table}
WHERE review_id IS NOT NULL AND product_id IS NOT NULL
  AND star_rating IS NOT NULL AND review_date IS NOT NULL
  AND coalesce({int_sql('verified_purchase')} = 1, false)"""


def _daily_sql(id_column: str, condition: str = "TRUE") -> str:
    return f"""
SELECT review_date, {id_column}, count(*)::BIGINT AS review_count
FROM ({clean_all_sql()}) c WHERE {condition}
GROUP BY review_date, {id_column}"""


DAILY_PRODUCT_COUNTS_SQL = _daily_sql("product_id")
DAILY_VERIFIED_COUNTS_SQL = _daily_sql("customer_id", "verified_purchase = 1")
DAILY_HATER_COUNTS_SQL = _daily_sql("customer_id", "star_rating IN (1, 2)")
DAILY_BACKER_COUNTS_SQL = _daily_sql("customer_id", "star_rating IN (4, 5)")
ERASE_CUSTOMERS_SQL = _daily_sql("product_id", "coalesce(customer_id NOT IN ('7', '52'), TRUE)")


def _dated_distinct(expr: str, name: str, typed: str) -> str:
    return f"SELECT raw_date, {expr} AS {name} FROM (SELECT DISTINCT review_date AS raw_date FROM raw_reviews) d"


PARSE_ISO_DATE_SQL = _dated_distinct(iso_sql("raw_date"), "iso_date", "DATE")
EXTRACT_DATE_PREFIX_SQL = _dated_distinct(token_sql("raw_date"), "date_token", "VARCHAR")
PARSE_US_DATE_SQL = _dated_distinct(us_sql(token_sql("raw_date")), "us_date", "DATE")
PARSE_MIXED_DATE_SQL = _dated_distinct(mixed_sql("raw_date"), "date_value", "DATE")

REVIEW_MONTH_SQL = f"""
SELECT review_date, strftime(review_date, '%Y-%m') AS review_month
FROM (SELECT DISTINCT {mixed_sql('review_date')} AS review_date FROM raw_reviews) d
WHERE review_date IS NOT NULL"""

CAST_INTEGER_FIELDS_SQL = f"""
SELECT raw_value, {int_sql('raw_value')} AS int_value FROM (
  SELECT star_rating AS raw_value FROM raw_reviews UNION
  SELECT helpful_votes FROM raw_reviews UNION
  SELECT total_votes FROM raw_reviews UNION
  SELECT verified_purchase FROM raw_reviews) v"""

DROP_INCOMPLETE_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM raw_reviews
WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
  AND star_rating IS NOT NULL AND review_date IS NOT NULL"""

FILTER_VERIFIED_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM raw_reviews WHERE coalesce({int_sql('verified_purchase')} = 1, false)"""

FILTER_VALID_DATE_SQL = f"""
SELECT review_id, product_id, customer_id, star_rating, helpful_votes, total_votes,
       verified_purchase, review_headline, review_body, {mixed_sql('review_date')} AS review_date
FROM raw_reviews WHERE {mixed_sql('review_date')} IS NOT NULL"""

CLEAN_ALL_REVIEWS_SQL = clean_all_sql()
CLEAN_VERIFIED_REVIEWS_SQL = clean_verified_sql()
FILTER_LOW_RATINGS_SQL = f"SELECT * FROM ({clean_all_sql()}) c WHERE star_rating IN (1, 2)"
FILTER_HIGH_RATINGS_SQL = f"SELECT * FROM ({clean_all_sql()}) c WHERE star_rating IN (4, 5)"
PROJECT_REVIEW_SQL = f"""
SELECT review_id, product_id, star_rating, customer_id, review_headline, review_body
FROM ({clean_all_sql()}) c WHERE star_rating IS NOT NULL"""

QUARANTINE_REJECTED_REVIEWS_SQL = f"""
SELECT {RAW_COLUMNS_SQL},
  CASE WHEN review_id IS NULL OR product_id IS NULL OR customer_id IS NULL
         OR star_rating IS NULL OR review_date IS NULL THEN 'missing_field'
       ELSE 'bad_date' END AS reason
FROM raw_reviews
WHERE review_id IS NULL OR product_id IS NULL OR customer_id IS NULL
   OR star_rating IS NULL OR review_date IS NULL OR {mixed_sql('review_date')} IS NULL"""

ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM raw_reviews)::BIGINT AS raw_rows,
       (SELECT count(*) FROM ({clean_verified_sql()}) a)::BIGINT AS flow_a_rows,
       (SELECT count(*) FROM ({clean_all_sql()}) b)::BIGINT AS flow_b_rows"""

PRODUCT_STATS_SQL = f"""
SELECT product_id, count(*)::BIGINT AS total_reviews, avg(star_rating)::DOUBLE AS avg_rating
FROM ({clean_verified_sql()}) a GROUP BY product_id"""

VERIFIED_REVIEWS_PER_CUSTOMER_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS verified_reviews
FROM ({clean_verified_sql()}) a GROUP BY customer_id"""

MONTHLY_PRODUCT_TRENDS_SQL = f"""
SELECT product_id, strftime(review_date, '%Y-%m') AS review_month, count(*)::BIGINT AS monthly_review_count
FROM ({clean_verified_sql()}) a GROUP BY product_id, strftime(review_date, '%Y-%m')"""


def lookup_sql(source: str, column: str, value: str) -> str:
    return f"SELECT * FROM ({source}) s WHERE {column} = '{value}'"


LOOKUP_PRODUCT_STATS_SQL = lookup_sql(PRODUCT_STATS_SQL, "product_id", "BXQ7LMZ4K2")
LOOKUP_CUSTOMER_VERIFIED_SQL = lookup_sql(VERIFIED_REVIEWS_PER_CUSTOMER_SQL, "customer_id", "7")
LOOKUP_PRODUCT_TREND_SQL = lookup_sql(MONTHLY_PRODUCT_TRENDS_SQL, "product_id", "BXQ7LMZ4K2")

# Serving tables: one row per key, the other fields from the greatest row, NULL ranking lowest
# (each field is preceded by a not-NULL flag so that the comparison matches Spark's).
REVIEWS_BY_PRODUCT_TABLE_SQL = f"""
SELECT product_id, star_rating, review_id,
       r.customer_id AS customer_id, r.review_headline AS review_headline, r.review_body AS review_body
FROM (SELECT product_id, star_rating, review_id,
             max({{'c0': customer_id IS NOT NULL, 'customer_id': customer_id,
                  'h0': review_headline IS NOT NULL, 'review_headline': review_headline,
                  'b0': review_body IS NOT NULL, 'review_body': review_body}}) AS r
      FROM ({clean_all_sql()}) c WHERE star_rating IS NOT NULL
      GROUP BY product_id, star_rating, review_id) t"""

REVIEWS_BY_CUSTOMER_TABLE_SQL = f"""
SELECT customer_id, review_id, r.product_id AS product_id, r.star_rating AS star_rating,
       r.review_headline AS review_headline, r.review_body AS review_body
FROM (SELECT customer_id, review_id,
             max({{'p0': product_id IS NOT NULL, 'product_id': product_id,
                  's0': star_rating IS NOT NULL, 'star_rating': star_rating,
                  'h0': review_headline IS NOT NULL, 'review_headline': review_headline,
                  'b0': review_body IS NOT NULL, 'review_body': review_body}}) AS r
      FROM ({clean_all_sql()}) c WHERE star_rating IS NOT NULL
      GROUP BY customer_id, review_id) t"""


def _lookup_records(source: str, where: str, order: str, limit: int = 50) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position,
         review_id, product_id, star_rating, customer_id, review_headline, review_body
  FROM ({source}) t WHERE {where}) x
WHERE position <= {limit}"""


REVIEWS_FOR_PRODUCT_SQL = _lookup_records(
    REVIEWS_BY_PRODUCT_TABLE_SQL, "product_id = 'BXQ7LMZ4K2'", "star_rating, review_id"
)
REVIEWS_FOR_PRODUCT_RATING_SQL = _lookup_records(
    REVIEWS_BY_PRODUCT_TABLE_SQL, "product_id = 'BXQ7LMZ4K2' AND star_rating = 5", "review_id"
)
REVIEWS_FOR_CUSTOMER_SQL = _lookup_records(REVIEWS_BY_CUSTOMER_TABLE_SQL, "customer_id = '7'", "review_id")

PREVIEW_ROWS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY review_id NULLS FIRST, product_id NULLS FIRST,
         customer_id NULLS FIRST, star_rating NULLS FIRST, helpful_votes NULLS FIRST,
         total_votes NULLS FIRST, verified_purchase NULLS FIRST, review_headline NULLS FIRST,
         review_body NULLS FIRST, review_date NULLS FIRST) AS INTEGER) AS position, *
  FROM ({clean_verified_sql()}) a) x
WHERE position <= 20"""

_PERIOD = "review_date BETWEEN DATE '2023-11-01' AND DATE '2024-01-31'"

FILTER_PERIOD_SQL = f"SELECT * FROM ({DAILY_PRODUCT_COUNTS_SQL}) d WHERE {_PERIOD}"

PERIOD_TOTALS_SQL = f"""
SELECT product_id, sum(review_count)::BIGINT AS total, min(review_date) AS first_day
FROM ({DAILY_PRODUCT_COUNTS_SQL}) d WHERE {_PERIOD} GROUP BY product_id"""


def _totals(daily: str, id_column: str) -> str:
    return f"""
SELECT {id_column}, sum(review_count)::BIGINT AS total, min(review_date) AS first_day
FROM ({daily}) d WHERE {_PERIOD} GROUP BY {id_column}"""


LABEL_ACTIVITY_SQL = f"""
SELECT customer_id, 'hater' AS activity_type, total AS review_count FROM ({_totals(DAILY_HATER_COUNTS_SQL, 'customer_id')}) h
UNION ALL
SELECT customer_id, 'backer', total FROM ({_totals(DAILY_BACKER_COUNTS_SQL, 'customer_id')}) b"""


def _ranking(daily: str, id_column: str, n: int, label: str | None, id_alias: str | None = None) -> str:
    label_sql = "CAST(NULL AS VARCHAR)" if label is None else f"'{label}'"
    extra = "" if id_alias == "no_label" else f", {label_sql} AS activity_type"
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, first_day, {id_column}) AS INTEGER) AS position,
         {id_column}, total AS review_count{extra}
  FROM ({_totals(daily, id_column)}) t) x
WHERE position <= {n}"""


TOP_PRODUCTS_SQL = _ranking(DAILY_PRODUCT_COUNTS_SQL, "product_id", 10, None, "no_label")
TOP_VERIFIED_CUSTOMERS_SQL = _ranking(DAILY_VERIFIED_COUNTS_SQL, "customer_id", 10, None)
TOP_HATERS_SQL = _ranking(DAILY_HATER_COUNTS_SQL, "customer_id", 10, "hater")
TOP_BACKERS_SQL = _ranking(DAILY_BACKER_COUNTS_SQL, "customer_id", 10, "backer")

MONTHLY_TOP_PRODUCTS_SQL = f"""
SELECT review_month, position, product_id, review_count FROM (
  SELECT review_month, product_id, total AS review_count,
         CAST(row_number() OVER (PARTITION BY review_month ORDER BY total DESC, first_day, product_id) AS INTEGER) AS position
  FROM (SELECT strftime(review_date, '%Y-%m') AS review_month, product_id,
               sum(review_count)::BIGINT AS total, min(review_date) AS first_day
        FROM ({DAILY_PRODUCT_COUNTS_SQL}) d GROUP BY 1, 2) m) x
WHERE position <= 10"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
SELECT customer_id,
       coalesce(sum(CASE WHEN kind = 'verified' THEN review_count END), 0)::BIGINT AS verified_reviews,
       coalesce(sum(CASE WHEN kind = 'hater' THEN review_count END), 0)::BIGINT AS hater_reviews,
       coalesce(sum(CASE WHEN kind = 'backer' THEN review_count END), 0)::BIGINT AS backer_reviews
FROM (SELECT 'verified' AS kind, * FROM ({DAILY_VERIFIED_COUNTS_SQL}) v
      UNION ALL SELECT 'hater', * FROM ({DAILY_HATER_COUNTS_SQL}) h
      UNION ALL SELECT 'backer', * FROM ({DAILY_BACKER_COUNTS_SQL}) b) s
WHERE {_PERIOD}
GROUP BY customer_id"""

REPEATED_REVIEW_IDS_SQL = f"""
SELECT review_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_versions
FROM (SELECT {RAW_COLUMNS_SQL}, count(*) AS n FROM raw_reviews WHERE review_id IS NOT NULL
      GROUP BY ALL) v
GROUP BY review_id HAVING sum(n) >= 2"""

_DELIVERIES = f"""
SELECT *, CAST(NULL AS BIGINT) AS batch_id FROM ({clean_all_sql()}) r
UNION ALL
SELECT * FROM ({clean_all_sql('review_updates', ', CAST(batch_id AS BIGINT) AS batch_id')}) u"""

CHANGED_RATING_REVIEWS_SQL = f"""
SELECT review_id, CAST(count(*) AS INTEGER) AS rating_count, list_sort(list(star_rating)) AS ratings
FROM (SELECT DISTINCT review_id, star_rating FROM ({_DELIVERIES}) d WHERE star_rating IS NOT NULL) p
GROUP BY review_id HAVING count(*) >= 2"""

INCREMENTAL_DAILY_COUNTS_SQL = f"""
SELECT review_date, product_id, count(*)::BIGINT AS review_count
FROM ({_DELIVERIES}) d GROUP BY review_date, product_id"""

PUBLISH_SUMMARIES_SQL = f"""
SELECT 'product_stats' AS collection, (SELECT count(*) FROM ({PRODUCT_STATS_SQL}) a)::BIGINT AS documents
UNION ALL SELECT 'verified_reviews', (SELECT count(*) FROM ({VERIFIED_REVIEWS_PER_CUSTOMER_SQL}) b)::BIGINT
UNION ALL SELECT 'monthly_trends', (SELECT count(*) FROM ({MONTHLY_PRODUCT_TRENDS_SQL}) c)::BIGINT"""

PUBLISH_IN_FORMATS_SQL = f"""
SELECT format, s.* FROM ({PRODUCT_STATS_SQL}) s, (VALUES ('json'), ('parquet'), ('orc'), ('csv')) f(format)"""

REFRESH_SUMMARIES_SQL = f"""
SELECT product_id, count(*)::BIGINT AS total_reviews, avg(star_rating)::DOUBLE AS avg_rating
FROM ({clean_verified_sql()} UNION ALL {clean_verified_sql('review_updates')}) d GROUP BY product_id"""

PUBLISH_SERVING_TABLES_SQL = f"""
SELECT 'reviews_by_product' AS table_name, (SELECT count(*) FROM ({REVIEWS_BY_PRODUCT_TABLE_SQL}) a)::BIGINT AS stored_rows
UNION ALL SELECT 'reviews_by_customer', (SELECT count(*) FROM ({REVIEWS_BY_CUSTOMER_TABLE_SQL}) b)::BIGINT
UNION ALL SELECT 'product_review_counts_by_date', (SELECT count(*) FROM ({DAILY_PRODUCT_COUNTS_SQL}) c)::BIGINT
UNION ALL SELECT 'verified_review_counts_by_date', (SELECT count(*) FROM ({DAILY_VERIFIED_COUNTS_SQL}) d)::BIGINT
UNION ALL SELECT 'haters_review_counts_by_date', (SELECT count(*) FROM ({DAILY_HATER_COUNTS_SQL}) e)::BIGINT
UNION ALL SELECT 'backers_review_counts_by_date', (SELECT count(*) FROM ({DAILY_BACKER_COUNTS_SQL}) f)::BIGINT"""

SCAN_DAILY_COUNTS_SQL = f"SELECT * FROM ({DAILY_PRODUCT_COUNTS_SQL}) d WHERE review_date = DATE '2024-12-24'"

_INT_TEXT = "coalesce(regexp_matches({c}, '^-?[0-9]+$'), false)"
_REAL_DAY = "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"

VALID_REQUEST_SQL = f"""coalesce(CASE
  WHEN route = 'reviews_by_product' THEN coalesce(length(product_id) > 0, false)
  WHEN route = 'reviews_by_product_rating' THEN coalesce(length(product_id) > 0, false) AND {_INT_TEXT.format(c='star_rating')}
  WHEN route = 'reviews_by_customer' THEN coalesce(length(customer_id) > 0, false)
  WHEN route IN ('top_products', 'most_productive', 'haters', 'backers') THEN
       {_REAL_DAY.format(c='start_date')} IS NOT NULL AND {_REAL_DAY.format(c='end_date')} IS NOT NULL
       AND (n IS NULL OR ({_INT_TEXT.format(c='n')}
            AND (route NOT IN ('top_products', 'most_productive') OR coalesce(TRY_CAST(n AS BIGINT) BETWEEN 1 AND 100, false))))
END, false)"""

VALIDATE_API_REQUESTS_SQL = f"SELECT request_id, route, {VALID_REQUEST_SQL} AS valid FROM api_requests"

ANSWER_REVIEW_LOOKUP_REQUESTS_SQL = f"""
WITH v AS (SELECT * FROM api_requests WHERE {VALID_REQUEST_SQL}),
p AS ({REVIEWS_BY_PRODUCT_TABLE_SQL}),
c AS ({REVIEWS_BY_CUSTOMER_TABLE_SQL}),
a AS (
  SELECT v.request_id, row_number() OVER (PARTITION BY v.request_id ORDER BY p.star_rating, p.review_id) AS position,
         p.review_id, p.product_id, p.star_rating, p.customer_id, p.review_headline, p.review_body
  FROM v JOIN p ON v.route = 'reviews_by_product' AND p.product_id = v.product_id
  UNION ALL
  SELECT v.request_id, row_number() OVER (PARTITION BY v.request_id ORDER BY p.review_id),
         p.review_id, p.product_id, p.star_rating, p.customer_id, p.review_headline, p.review_body
  FROM v JOIN p ON v.route = 'reviews_by_product_rating' AND p.product_id = v.product_id
                AND p.star_rating = TRY_CAST(v.star_rating AS BIGINT)
  UNION ALL
  SELECT v.request_id, row_number() OVER (PARTITION BY v.request_id ORDER BY c.review_id),
         c.review_id, c.product_id, c.star_rating, c.customer_id, c.review_headline, c.review_body
  FROM v JOIN c ON v.route = 'reviews_by_customer' AND c.customer_id = v.customer_id)
SELECT request_id, CAST(position AS INTEGER) AS position, review_id, product_id, star_rating,
       customer_id, review_headline, review_body
FROM a WHERE position <= 50"""

ANSWER_RANKING_REQUESTS_SQL = f"""
WITH v AS (
  SELECT request_id, route, {_REAL_DAY.format(c='start_date')} AS s, {_REAL_DAY.format(c='end_date')} AS e,
         coalesce(TRY_CAST(n AS BIGINT), 10) AS size
  FROM api_requests
  WHERE {VALID_REQUEST_SQL} AND route IN ('top_products', 'most_productive', 'haters', 'backers')),
d AS (
  SELECT 'top_products' AS route, review_date, product_id AS id, review_count FROM ({DAILY_PRODUCT_COUNTS_SQL}) x
  UNION ALL SELECT 'most_productive', review_date, customer_id, review_count FROM ({DAILY_VERIFIED_COUNTS_SQL}) y
  UNION ALL SELECT 'haters', review_date, customer_id, review_count FROM ({DAILY_HATER_COUNTS_SQL}) z
  UNION ALL SELECT 'backers', review_date, customer_id, review_count FROM ({DAILY_BACKER_COUNTS_SQL}) w),
t AS (
  SELECT v.request_id, v.route, v.size, d.id, sum(d.review_count)::BIGINT AS total, min(d.review_date) AS first_day
  FROM v JOIN d ON d.route = v.route AND d.review_date BETWEEN v.s AND v.e
  GROUP BY v.request_id, v.route, v.size, d.id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total DESC, first_day, id) AS position,
         count(*) OVER (PARTITION BY request_id) AS ranked_rows
  FROM t)
SELECT request_id, CAST(position AS INTEGER) AS position, id, total AS review_count,
       CASE route WHEN 'haters' THEN 'hater' WHEN 'backers' THEN 'backer' END AS activity_type
FROM r
WHERE CASE WHEN size >= 0 THEN position <= size ELSE position <= ranked_rows + size END"""

STACKED_CUSTOMER_COUNTS_SQL = f"""
SELECT 'verified' AS kind, * FROM ({DAILY_VERIFIED_COUNTS_SQL}) v
UNION ALL SELECT 'hater', * FROM ({DAILY_HATER_COUNTS_SQL}) h
UNION ALL SELECT 'backer', * FROM ({DAILY_BACKER_COUNTS_SQL}) b"""
