"""Queries over the given tables against reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, duck
from reviewkit.plans import reference_sql as sql
from reviewkit.plans import review_reports as reports
from reviewkit.plans import storage_reports as stored

READ_ONLY = [
    (reports.parse_iso_date_values, sql.PARSE_ISO_DATE_SQL),
    (reports.extract_date_prefix_values, sql.EXTRACT_DATE_PREFIX_SQL),
    (reports.parse_us_date_values, sql.PARSE_US_DATE_SQL),
    (reports.parse_mixed_date_values, sql.PARSE_MIXED_DATE_SQL),
    (reports.review_month_values, sql.REVIEW_MONTH_SQL),
    (reports.cast_integer_values, sql.CAST_INTEGER_FIELDS_SQL),
    (reports.drop_incomplete, sql.DROP_INCOMPLETE_SQL),
    (reports.filter_verified, sql.FILTER_VERIFIED_SQL),
    (reports.filter_valid_date, sql.FILTER_VALID_DATE_SQL),
    (reports.filter_low_ratings, sql.FILTER_LOW_RATINGS_SQL),
    (reports.filter_high_ratings, sql.FILTER_HIGH_RATINGS_SQL),
    (reports.project_review, sql.PROJECT_REVIEW_SQL),
    (reports.clean_all_reviews, sql.CLEAN_ALL_REVIEWS_SQL),
    (reports.row_counts, sql.ROW_COUNTS_SQL),
    (reports.preview_rows, sql.PREVIEW_ROWS_SQL),
    (reports.product_stats, sql.PRODUCT_STATS_SQL),
    (reports.verified_reviews_per_customer, sql.VERIFIED_REVIEWS_PER_CUSTOMER_SQL),
    (reports.monthly_product_trends, sql.MONTHLY_PRODUCT_TRENDS_SQL),
    (reports.lookup_product_stats, sql.LOOKUP_PRODUCT_STATS_SQL),
    (reports.lookup_customer_verified, sql.LOOKUP_CUSTOMER_VERIFIED_SQL),
    (reports.lookup_product_trend, sql.LOOKUP_PRODUCT_TREND_SQL),
    (reports.reviews_by_product_table, sql.REVIEWS_BY_PRODUCT_TABLE_SQL),
    (reports.reviews_by_customer_table, sql.REVIEWS_BY_CUSTOMER_TABLE_SQL),
    (reports.reviews_for_product, sql.REVIEWS_FOR_PRODUCT_SQL),
    (reports.reviews_for_product_rating, sql.REVIEWS_FOR_PRODUCT_RATING_SQL),
    (reports.reviews_for_customer, sql.REVIEWS_FOR_CUSTOMER_SQL),
    (reports.daily_product_counts, sql.DAILY_PRODUCT_COUNTS_SQL),
    (reports.daily_verified_counts, sql.DAILY_VERIFIED_COUNTS_SQL),
    (reports.daily_hater_counts, sql.DAILY_HATER_COUNTS_SQL),
    (reports.daily_backer_counts, sql.DAILY_BACKER_COUNTS_SQL),
    (reports.filter_period, sql.FILTER_PERIOD_SQL),
    (reports.period_totals, sql.PERIOD_TOTALS_SQL),
    (reports.label_activity, sql.LABEL_ACTIVITY_SQL),
    (reports.top_products, sql.TOP_PRODUCTS_SQL),
    (reports.top_verified_customers, sql.TOP_VERIFIED_CUSTOMERS_SQL),
    (reports.top_haters, sql.TOP_HATERS_SQL),
    (reports.top_backers, sql.TOP_BACKERS_SQL),
    (reports.monthly_top_products, sql.MONTHLY_TOP_PRODUCTS_SQL),
    (reports.customer_activity_summary, sql.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    (reports.repeated_review_ids, sql.REPEATED_REVIEW_IDS_SQL),
    (reports.changed_rating_reviews, sql.CHANGED_RATING_REVIEWS_SQL),
    (reports.decode_payloads, sql.DAILY_PRODUCT_COUNTS_SQL),
    (reports.validate_api_requests, sql.VALIDATE_API_REQUESTS_SQL),
    (reports.answer_review_lookup_requests, sql.ANSWER_REVIEW_LOOKUP_REQUESTS_SQL),
    (reports.answer_ranking_requests, sql.ANSWER_RANKING_REQUESTS_SQL),
]

WRITING = [
    (stored.clean_verified_reviews, sql.CLEAN_VERIFIED_REVIEWS_SQL),
    (stored.replace_documents, sql.PRODUCT_STATS_SQL),
    (stored.publish_in_formats, sql.PUBLISH_IN_FORMATS_SQL),
    (stored.refresh_summaries, sql.REFRESH_SUMMARIES_SQL),
    (stored.publish_summaries, sql.PUBLISH_SUMMARIES_SQL),
    (stored.publish_serving_tables, sql.PUBLISH_SERVING_TABLES_SQL),
    (stored.scan_daily_counts, sql.SCAN_DAILY_COUNTS_SQL),
    (stored.incremental_daily_counts, sql.INCREMENTAL_DAILY_COUNTS_SQL),
    (stored.erase_customers, sql.ERASE_CUSTOMERS_SQL),
    (stored.quarantine_rejected_reviews, sql.QUARANTINE_REJECTED_REVIEWS_SQL),
]


def _folder(name: str) -> str:
    from conftest import data_root

    return os.path.join(data_root(), name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", READ_ONLY, ids=[q.__name__ for q, _ in READ_ONLY])
def test_read_only_query_matches_reference(spark, dataset, query, reference):
    folder = _folder(dataset)
    assert_same_rows(query(spark, folder), duck(folder), reference)


@pytest.mark.parametrize("query,reference", WRITING, ids=[q.__name__ for q, _ in WRITING])
def test_writing_query_matches_reference(spark, query, reference):
    folder = _folder("odd")
    assert_same_rows(query(spark, folder), duck(folder), reference)
