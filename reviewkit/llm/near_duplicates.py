"""Near-duplicate documents: a Jaccard join over word shingles with Bayesian pruning.

Two texts are linked if their sets of five-word shingles have a Jaccard similarity of
0.8 or more.

1. Each text gets MinHash values. Texts with the same shingle set collapse into one
   representative with a number of copies.
2. Representatives that share a band of values are candidates. They are gathered into
   clusters through one leader per band, never as pairs.
3. Within a cluster MinHash values are compared a few at a time. With m of n values
   equal, a pair is dropped once the posterior probability of reaching the threshold is
   below the tolerance. The exact similarity of the remaining pairs is then computed.
   Large clusters are cut into blocks, and each pair of blocks is one piece of work.
4. Connected links form the classes of near-duplicates.

At a similarity of 0.8 a link is missed by all bands with a probability under 0.00001,
less at higher ones. Texts of one to four words count as one shingle; texts without
words, NULL included, link to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from reviewkit.llm.components import label_components
from reviewkit.llm.text import hash_words, mix, text_bytes, window_hashes
from reviewkit.sources.tables import shared_work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 30
BAND_VALUES = 5

# Values compared per step, and the posterior probability below which a pair is dropped.
STEP_VALUES = 30
TOLERANCE = 1e-6

# Text in one block of a cluster; a task compares two blocks at a time.
BLOCK_BYTES = 2 << 20

_SALTS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of the different shingles of a text."""
    if 0 < len(words) < SHINGLE_WORDS:
        return window_hashes(words, len(words))
    return np.unique(window_hashes(words, SHINGLE_WORDS))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each salted hash function over a non-empty shingle set."""
    smallest = np.full(len(_SALTS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        values = (part[None, :] ^ _SALTS[:, None]) * (_SALTS[::-1, None] | np.uint64(1))
        values ^= values >> np.uint64(31)
        np.minimum(smallest, (values * np.uint64(0x9E3779B97F4A7C15)).min(axis=1), out=smallest)
    return smallest


def matches_needed(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that keep a pair.

    With a uniform prior, the posterior probability that the similarity exceeds the
    threshold after m equal values is that of at most m successes in compared + 1 trials.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


_STEPS = [(end, matches_needed(end)) for end in range(STEP_VALUES, BANDS * BAND_VALUES + 1, STEP_VALUES)]


def similar_to(at: int, others: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The rows among ``others`` that may still reach the threshold with row ``at``."""
    equal = np.zeros(len(others), np.int64)
    done = 0
    for end, needed in _STEPS:
        equal += (values[others, done:end] == values[at, done:end]).sum(axis=1)
        keep = equal >= needed
        others, equal, done = others[keep], equal[keep], end
        if not len(others):
            break
    return others


def link_texts(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Number of documents linked to each text, and the first text of its connected group.

    ``left`` marks the texts of one of two blocks; only pairs across blocks then count.
    """
    count = len(sets)
    values = np.array([min_hashes(shingles) for shingles in sets])
    sizes = np.array([len(shingles) for shingles in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    links, groups = np.zeros(count, np.int64), np.arange(count)
    marks = np.zeros(codes.max() + 1, bool)
    for at in range(count):
        others = np.arange(at + 1, count)
        if left is not None:
            others = others[left[others] != left[at]]
        others = similar_to(at, others, values)
        if not len(others):
            continue
        own = codes[starts[at] : starts[at + 1]]
        marks[own] = True
        shared = np.array([np.count_nonzero(marks[codes[starts[o] : starts[o + 1]]]) for o in others])
        marks[own] = False
        others = others[shared >= THRESHOLD * (sizes[at] + sizes[others] - shared) - 1e-9]
        links[at] += copies[others].sum()
        links[others] += copies[at]
        joined = np.unique(groups[np.append(others, at)])
        if len(joined) > 1:
            groups[np.isin(groups, joined)] = joined[0]
    return links, groups


def _fingerprints(docs: DataFrame, ident: str, text: str) -> DataFrame:
    """ident, _row, code (of the shingle set; NULL without words) and the hashes of the bands."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, bands = [], []
            for words in hash_words(batch.column("_bytes")):
                if not len(words):
                    codes.append(None)
                    bands.append(None)
                    continue
                shingles = shingle_set(words)
                codes.append(int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64)))
                rows = min_hashes(shingles).reshape(BANDS, BAND_VALUES)
                bands.append((window_rows(rows) + _SALTS[:BANDS]).view(np.int64))
            made = [pa.array(codes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(ident), batch.column("_row"), *made], [ident, "_row", "code", "bands"])

    rows = docs.select(ident, F.xxhash64(F.col(text), F.col(ident)).alias("_row"), text_bytes(text).alias("_bytes"))
    schema = rows.drop("_bytes").schema.add("code", "long").add("bands", ArrayType(LongType()))
    return rows.mapInArrow(describe, schema)


def window_rows(rows: np.ndarray) -> np.ndarray:
    """One hash per row of a table of values."""
    total = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        total = mix(total + column)
    return total


def _clusters(texts: DataFrame) -> DataFrame:
    """Candidate clusters: code and cluster of every text that shares a band with another."""
    banded = texts.select("code", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("code").alias("leader"), F.count(F.lit(1)).alias("n"))
    edges = banded.join(leaders.where("n > 1").drop("n").checkpoint(), "band").where("code <> leader")
    return label_components(edges.select(F.col("code").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("node", "code")


def _compare_blocks(docs: DataFrame, members: DataFrame, ident: str, text: str) -> DataFrame:
    """code, other (a text of the same class) and links, from every pair of blocks of each cluster."""
    rows = docs.select(F.xxhash64(F.col(text), F.col(ident)).alias("_row"), text_bytes(text).alias("_bytes"))
    full = rows.join(members, "_row")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("_size") / BLOCK_BYTES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    placed = full.join(sizes, "component").withColumn("block", block)
    pairs = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_other")).select(
        "component", "code", "copies", "_bytes", "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        codes = group["code"].to_numpy()
        first = np.unique(codes, return_index=True)[1]  # a repeated row comes once for each copy
        group, codes = group.take(pa.array(first)), codes[first]
        texts = group["_bytes"].combine_chunks()
        sets = [shingle_set(words) for words in hash_words(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)]
        across = group["low"][0] != group["high"][0]
        left = group["block"].to_numpy() == group["low"][0].as_py() if across else None
        links, groups = link_texts(sets, group["copies"].to_numpy(), left)
        linked = links > 0
        return pa.table({"code": codes[linked], "other": codes[groups[linked]], "links": links[linked]})

    return pairs.groupBy("component", "low", "high").applyInArrow(compare, "code long, other long, links long")


def join_similar(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ident, class_id, n_links and keep.

    class_id is the smallest identifier of the row's class, n_links the number of other
    rows linked to it, copies included. keep is true for one row of each class, and for
    texts without words; rows equal in identifier and text are all kept or all dropped.
    """
    shared_work_dir(docs.sparkSession)
    prints = _fingerprints(docs, ident, text).checkpoint()
    order = F.struct(F.col(ident).isNull().alias("unknown"), F.col(ident).alias("id"), "_row")
    sizes = docs.select(F.xxhash64(F.col(text), F.col(ident)).alias("_row"), F.octet_length(text_bytes(text)).alias("_size"))
    texts = (
        prints.where("code IS NOT NULL")
        .groupBy("code")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    members = texts.join(_clusters(texts), "code").select("code", "component", "copies", F.col("first._row").alias("_row"))
    members = members.join(sizes.dropDuplicates(["_row"]), "_row").checkpoint()
    compared = _compare_blocks(docs, members, ident, text).checkpoint()
    links = compared.groupBy("code").agg(F.sum("links").alias("links"))
    classes = label_components(compared.select(F.col("code").alias("a"), F.col("other").alias("b")))
    known = texts.select("code", "first", "copies").join(links, "code", "left").join(
        classes.withColumnRenamed("node", "code"), "code", "left"
    )
    known = known.withColumn("component", F.coalesce("component", "code"))
    heads = known.groupBy("component").agg(F.min("first").alias("head"))
    settled = known.join(heads, "component").select(
        "code", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links")
    )
    marked = prints.select(ident, "_row", "code").join(settled.checkpoint(), "code", "left")
    return marked.select(
        ident,
        F.when(F.col("code").isNull(), F.col(ident)).otherwise(F.col("head.id")).alias("class_id"),
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("head._row") == F.col("_row"), F.lit(True)).alias("keep"),
        "_row",
    )


def drop_near_copies(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, all columns unchanged.

    Rows equal in identifier and text count once, also those without words.
    """
    dropped = join_similar(docs, ident, text).where("NOT keep").select("_row").distinct()
    whole = docs.select(F.struct("*").alias("_doc"), F.xxhash64(F.col(text), F.col(ident)).alias("_row"))
    first = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    kept = whole.join(dropped, "_row", "left_anti").withColumn("_nth", first)
    return kept.where("_nth = 1").select("_doc.*")
