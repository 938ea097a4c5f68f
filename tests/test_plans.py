"""Physical plans: no Python in the hot path, bounded top-k, pruned scans."""

from __future__ import annotations

from reviewkit.functions.dates import parse_mixed_date
from reviewkit.plans import review_reports as reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_review_queries(spark, sf0001):
    for query in (reports.clean_all_reviews, reports.top_products, reports.product_stats, reports.answer_ranking_requests, reports.encode_review_lists):
        text = plan_text(query(spark, sf0001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_top_products_is_a_bounded_top_k(spark, sf0001):
    text = plan_text(reports.top_products(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(reports.daily_product_counts(spark, sf0001))
    assert "ReadSchema: struct<review_id:string,product_id:string,customer_id:string,star_rating:string,review_date:string>" in text


def test_a_date_is_cut_from_its_text_once(spark):
    texts = spark.range(3).selectExpr("CAST(id AS string) AS text")
    assert plan_text(texts.where(parse_mixed_date("text").isNotNull())).count("regexp_extract") == 1
