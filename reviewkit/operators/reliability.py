"""Product scores that trust reliable reviewers more, and the reliability of reviewers."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.sources.tables import shared_work_dir

# The rounds end once no score, and so no reliability, changes by more than this.
PRECISION = 1e-10

# How many earlier rounds tell where the scores are heading.
MEMORY = 3


def _numbered(votes: DataFrame, name: str, number: str) -> DataFrame:
    """Each id with its number of votes and a short number that stands for it in the rounds."""
    return votes.groupBy(name).agg(F.count("*").alias("votes")).withColumn(number, F.monotonically_increasing_id()).checkpoint()


def _heading(scores: DataFrame, rounds: int) -> tuple[float, list[float]]:
    """The largest change of a score, and the shares of earlier rounds that would have left the least change.

    Only sums over all products leave the tasks.
    """
    move = F.col("moves")[0]
    apart = [move - F.col("moves")[i] for i in range(1, rounds)]
    products = [F.sum(a * b) for a in apart for b in [*apart, move]]
    largest, *sums = scores.agg(F.max(F.abs(move)), *products).first()
    if not largest or not apart:
        return largest or 0.0, []
    sums = np.array(sums).reshape(len(apart), -1)
    scale = np.sqrt(np.maximum(np.diag(sums), np.finfo(float).tiny))
    shares = np.linalg.lstsq(sums[:, :-1] / np.outer(scale, scale), sums[:, -1] / scale, rcond=1e-12)[0] / scale
    return largest, [float(share) for share in shares]


def score_products_and_reviewers(clean: DataFrame, precision: float = PRECISION) -> DataFrame:
    """kind ('product' or 'customer'), id, votes and value: a product's score or a customer's reliability.

    A vote is a customer's mean rating of a product. A score is the mean of the votes on a product,
    each weighted by its customer's reliability; that is 1 / (1 + d), where d is the root mean square
    difference between the customer's votes and the scores. Each round computes one from the other,
    until they settle. The next round starts from where the last ones were heading (Anderson
    acceleration), which halves their number. Votes stay where they are, once by product and once by
    customer: only sums, begun inside the tasks, and scores are sent.
    """
    spark = clean.sparkSession
    shared_work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rated = clean.where(F.col("star_rating").between(1, 5))
    votes = rated.groupBy("customer_id", "product_id").agg(F.avg("star_rating").alias("vote")).checkpoint()
    customers, products = _numbered(votes, "customer_id", "c"), _numbered(votes, "product_id", "p")
    numbered = votes.join(customers.withColumnRenamed("votes", "given"), "customer_id").join(products.drop("votes"), "product_id")
    numbered = numbered.select("c", "p", "vote", "given").checkpoint()
    by_product = numbered.select("p", "c", "vote").repartition(parts, "p").persist(StorageLevel.MEMORY_AND_DISK)
    by_customer = numbered.repartition(parts, "c").persist(StorageLevel.MEMORY_AND_DISK)
    reliability = lambda total, given: 1 / (1 + F.sqrt(total / given))
    distances = lambda scores: by_product.join(scores.select("p", "score"), "p").groupBy("c").agg(F.sum((F.col("vote") - F.col("score")) ** 2).alias("total"))
    try:
        none = F.array().cast("array<double>")
        scores = by_product.groupBy("p").agg(F.avg("vote").alias("score")).select("p", "score", none.alias("found"), none.alias("moves")).checkpoint()
        rounds, last = 0, float("inf")
        while True:
            weight = reliability(F.col("total"), F.col("given"))
            weighed = by_customer.join(distances(scores), "c").select("p", "vote", weight.alias("weight"))
            renewed = weighed.groupBy("p").agg((F.sum(F.col("vote") * F.col("weight")) / F.sum("weight")).alias("new"))
            first = lambda value, earlier: F.slice(F.concat(F.array(value), earlier), 1, MEMORY + 1)
            moved = renewed.join(scores, "p").select(
                "p", first(F.col("new"), F.col("found")).alias("found"), first(F.col("new") - F.col("score"), F.col("moves")).alias("moves")
            ).checkpoint()
            rounds = min(rounds + 1, MEMORY + 1)
            change, shares = _heading(moved, rounds)
            new = F.col("found")[0]
            if change <= precision:
                scores = moved.select("p", new.alias("score")).checkpoint()
                break
            if change > last:
                # The guess led away: go on from the plain result.
                shares = []
            ahead = sum((F.lit(-share) * (new - F.col("found")[i]) for i, share in enumerate(shares, 1)), new)
            scores, last = moved.withColumn("score", F.when(ahead.between(1, 5), ahead).otherwise(new)), change
        value = reliability(F.col("total"), F.col("votes")).alias("value")
        trusted = customers.join(distances(scores), "c").select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id"), "votes", value)
        scored = products.join(scores, "p").select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), "votes", F.col("score").alias("value"))
        return scored.unionByName(trusted).checkpoint()
    finally:
        by_product.unpersist()
        by_customer.unpersist()
