"""A text classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on texts labelled good, one on texts labelled bad. A text
is cut into slices; each is compressed with both, and the difference of the two total
sizes, divided by their sum, tells which class the text resembles. A logistic curve,
fitted on labelled texts that the dictionaries have not seen, turns the difference
into a score from 0 (bad) to 1 (good).

Training uses a bounded sample of labelled rows: at most ``SAMPLE_DOCS`` documents per
class, of which ``SAMPLE_SLICES`` slices per class pass through Spark's driver. The curve
is then shifted to the classes' shares among all labels, so that scores do not depend on
how much of each class was sampled. NULL counts as an empty text; an empty text scores as
one without any difference.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.llm.text import text_bytes

SAMPLE_DOCS = 3000
SAMPLE_SLICES = 2000
SAMPLE_CHARS = 2000
SLICE_BYTES = 1000
DICTIONARY_BYTES = 112_000
LEVEL = 3


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of a class's texts; too few of them to train on are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def size_difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Compressed size with the bad dictionary less that with the good one, over their sum."""
    if not text:
        return 0.0
    slices = [text[at : at + SLICE_BYTES] for at in range(0, len(text), SLICE_BYTES)]
    with_good = sum(len(good.compress(part)) for part in slices)
    with_bad = sum(len(bad.compress(part)) for part in slices)
    return (with_bad - with_good) / (with_bad + with_good)


def fit_logistic(differences: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull to zero that keeps them finite."""
    scale = max(float(np.std(differences)), 1e-6) if len(differences) else 1.0
    inputs = np.column_stack([differences / scale, np.ones(len(differences))])
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        pull = np.diag([0.01, 0.01])
        gradient = inputs.T @ (labels - chance) - pull @ weights
        weights = weights + np.linalg.solve((inputs.T * (chance * (1 - chance))) @ inputs + pull, gradient)
    return float(weights[0] / scale), float(weights[1])


def sampling_shift(labelled: dict[int, int]) -> float:
    """What the sample's log-odds of good lack, given the number of labelled documents per class."""
    if not (labelled.get(0) and labelled.get(1)):
        return 0.0
    rate = {value: min(labelled[value], SAMPLE_DOCS) / labelled[value] for value in (0, 1)}
    return math.log(rate[0] / rate[1])


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, text: Column) -> Column:
        """The size difference of each text, given as bytes."""
        good_dictionary, bad_dictionary = self.good, self.bad

        @F.pandas_udf("double")
        def compare(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            good, bad = _compressor(good_dictionary), _compressor(bad_dictionary)
            for texts in batches:
                yield pd.Series([size_difference(text, good, bad) for text in texts], dtype="float64")

        return compare(text)

    def score(self, text: Column) -> Column:
        """0 to 1; higher means that the text is likelier good."""
        return 1 / (1 + F.exp(-(F.lit(self.slope) * self.differences(text) + F.lit(self.intercept))))


def train(docs: DataFrame, labels: DataFrame, ident: str = "doc_id", text: str = "text", label: str = "quality") -> CompressionClassifier:
    """Learn from ``docs`` and the labels (1 good, 0 bad) of some of them.

    Two thirds of the sampled documents make the dictionaries, the rest the curve.
    Without labelled texts of a class its dictionary is empty.
    """
    chosen = F.xxhash64(F.lit("sample"), F.col(ident))
    classes = []
    for value in (0, 1):
        of_class = labels.where(F.col(label) == value).select(ident, F.lit(value).alias("_label"), chosen.alias("_order"))
        classes.append(of_class.dropDuplicates([ident]).orderBy("_order").limit(SAMPLE_DOCS))
    # At most SAMPLE_DOCS rows of three numbers per class, so small enough to broadcast.
    sample = F.broadcast(classes[0].unionByName(classes[1]))
    rows = docs.select(ident, text).join(sample, ident).withColumn("_for_curve", F.pmod("_order", F.lit(3)) == 0)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    starts = F.sequence(F.lit(1), F.greatest(F.length(whole), F.lit(1)), F.lit(SAMPLE_CHARS))
    slices = rows.where("NOT _for_curve").select(
        "_label", F.explode(F.transform(starts, lambda at: F.substring(whole, at, F.lit(SAMPLE_CHARS)))).alias("slice")
    )
    samples = []
    for value in (0, 1):
        of_class = slices.where((F.col("_label") == value) & (F.length("slice") > 0)).select("slice")
        taken = of_class.orderBy(F.xxhash64("slice"), "slice").limit(SAMPLE_SLICES).collect()
        samples.append([row.slice.encode() for row in taken])
    untrained = CompressionClassifier(good=train_dictionary(samples[1]), bad=train_dictionary(samples[0]))
    curve = rows.where("_for_curve").select("_label", untrained.differences(text_bytes(text)).alias("difference")).collect()
    slope, intercept = fit_logistic(
        np.array([row.difference for row in curve], float), np.array([row._label for row in curve], float)
    )
    labelled = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int")).agg(F.countDistinct(ident)).collect()
    return CompressionClassifier(untrained.good, untrained.bad, slope, intercept + sampling_shift(dict(map(tuple, labelled))))
