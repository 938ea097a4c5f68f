"""Star ratings estimated from the text of reviews.

A word says something about the rating if it is more common in reviews with one number of stars
than in others. The model keeps one weight per word and rating (naive Bayes), for headlines and
bodies apart. Words are hashed into a fixed number of slots, so the model has the same size on any
input and every task can hold it.

Reviews are split into two halves by review id. Each half is estimated by a model of the other, so
neither a review's own rating nor that of another version of it has any part in its estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.numbers import lenient_int

SLOTS = 1 << 16
HALVES = 2
STARS = 5

# How many average reviews are added to a word's counts, so that rare words weigh little.
SMOOTHING = 20.0


def known_rating() -> Column:
    """The rating as an integer if it is one from 1 to 5, else NULL."""
    rating = lenient_int("star_rating")
    return F.when(rating.between(1, STARS), rating)


def _slots(column: str) -> Column:
    """The slots of the different words of a text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.transform(words, lambda word: F.pmod(F.xxhash64(F.lit(column), word), F.lit(SLOTS)).cast("int")))


def learn_weights(rated: DataFrame) -> np.ndarray:
    """For each half, the log weights of every slot for 1 to 5 stars, learned from the other half.

    ``rated`` has half, rating and slots. The last row of each half holds the ratings' shares.
    """
    with_total = F.concat("slots", F.array(F.lit(SLOTS)))
    counted = rated.select("half", "rating", F.explode(with_total).alias("slot")).groupBy("half", "rating", "slot").count()
    found = counted.toArrow()
    counts = np.zeros((HALVES, SLOTS + 1, STARS))
    half, rating, slot = (found[name].to_numpy() for name in ("half", "rating", "slot"))
    counts[half, slot, rating - 1] = found["count"].to_numpy()
    others = counts.sum(axis=0) - counts
    reviews = others[:, -1:, :]
    share = (others.sum(axis=2, keepdims=True) + 1) / (reviews.sum(axis=2, keepdims=True) + 1)
    weights = np.log((others + SMOOTHING * share) / ((reviews + SMOOTHING) * share))
    weights[:, -1] = np.log((reviews[:, 0] + 1) / (reviews[:, 0] + 1).sum(axis=1, keepdims=True))
    return weights


def estimate_ratings(raw: DataFrame) -> DataFrame:
    """review_id, product_id, known_rating and estimated_rating of every raw review.

    The estimate is the median of the ratings that the model finds likely. It is NULL for reviews
    without text, where headline and body are NULL or white space. Without any other ratings to learn
    from it is 3.
    """
    has_text = F.coalesce(F.col("review_headline").rlike(r"(?U)\S"), F.lit(False)) | F.coalesce(
        F.col("review_body").rlike(r"(?U)\S"), F.lit(False)
    )
    key = F.xxhash64(F.coalesce("review_id", "review_body", "review_headline"))
    read = raw.select(
        "review_id",
        "product_id",
        known_rating().alias("known_rating"),
        F.pmod(key, F.lit(HALVES)).cast("int").alias("half"),
        F.when(has_text, F.concat(_slots("review_headline"), _slots("review_body"))).alias("slots"),
    )
    rated = read.where("known_rating IS NOT NULL AND slots IS NOT NULL").withColumnRenamed("known_rating", "rating")
    model = raw.sparkSession.sparkContext.broadcast(learn_weights(rated))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slots")
            half = batch.column("half").to_numpy()
            sizes = np.diff(slots.offsets.to_numpy()) * np.array(slots.is_valid())
            weights = model.value[np.repeat(half, sizes), slots.flatten().to_numpy()]
            scores = model.value[half, SLOTS].copy()
            np.add.at(scores, np.repeat(np.arange(len(half)), sizes), weights)
            likely = np.exp(scores - scores.max(axis=1, keepdims=True))
            below = np.cumsum(likely, axis=1) / likely.sum(axis=1, keepdims=True)
            rating = pa.array(1 + (below < 0.5).sum(axis=1).astype(np.int32), mask=~np.array(slots.is_valid(), bool))
            columns = [*(batch.column(name) for name in names[:-1]), rating]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["review_id", "product_id", "known_rating", "estimated_rating"]
    return read.mapInArrow(estimate, "review_id string, product_id string, known_rating int, estimated_rating int")
