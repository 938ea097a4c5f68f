"""The words that a product's unhappy reviewers use more than its happy ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of letters, combining marks and decimal digits of any script.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def complaint_words(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per product, the ``n`` words whose share of low reviews leads their share of high ones by most.

    Low reviews have one or two stars, high ones four or five. A word needs two low reviews; a review
    counts once per word, and repeated rows count once.
    """
    low, high = F.col("star_rating").isin(1, 2), F.col("star_rating").isin(4, 5)
    reviews = clean.where(low | high).distinct()
    totals = reviews.groupBy("product_id").agg(F.count_if(low).alias("_low"), F.count_if(high).alias("_high"))
    # A line break belongs to no word, so it keeps headline and body apart.
    found = F.regexp_extract_all(F.concat_ws("\n", "review_headline", "review_body"), F.lit(WORD), F.lit(1))
    words = reviews.select("product_id", "star_rating", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
    counts = words.groupBy("product_id", "word").agg(F.count_if(low).alias("low_reviews"), F.count_if(high).alias("high_reviews"))
    # Within a product, whole numbers order the words as their shares do.
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    lead = exact("low_reviews") * exact("_high") - exact("high_reviews") * exact("_low")
    leading = counts.where("low_reviews >= 2").join(totals.where("_high > 0"), "product_id").withColumn("_lead", lead).where("_lead > 0")
    order = Window.partitionBy("product_id").orderBy(F.desc("_lead"), "word")
    ranked = leading.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    return ranked.select("product_id", "position", "word", "low_reviews", "high_reviews")
