"""Passages that repeat anywhere in a corpus, found by seeds and extended both ways.

A window is ``size`` consecutive words. Every word inside a window that occurs twice or
more, in any documents, is removed, the first occurrence included.

1. Seeds. Winnowing picks hashes of short word runs so that equal windows always share
   a picked one at the same place. A seed that occurs once in the corpus proves that all
   windows built on it are unique. Such seeds are counted, and each reports its place.
2. Extension. Around every other seed the match is extended both ways at once: each
   window on it is hashed, and the hashes are counted. Again the unique ones report
   their place. Matching documents are never paired up, so a passage in a third of all
   documents costs one partial count per task.
3. What no unique report covers is a repeat; overlapping windows join into maximal ones.

Seeds and windows are compared by 64-bit hashes. Texts without ``size`` words, NULL
included, have no windows and stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.llm.text import hash_words, text_bytes, window_hashes
from reviewkit.sources.tables import shared_work_dir

WINDOW_WORDS = 35
SEED_WORDS = 12


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` neighbouring values."""
    done = 1
    while 2 * done <= size:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[: len(values) - (size - done)], values[size - done :]) if size > done else values


def pick_seeds(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of a text: their hashes and positions, and the hash of the seed of each window."""
    runs = window_hashes(words, SEED_WORDS)
    span = size - SEED_WORDS + 1
    if len(runs) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    smallest = _slide(runs, span, np.minimum)
    padded = np.concatenate([np.zeros(span - 1, np.uint64), smallest, np.zeros(span - 1, np.uint64)])
    places = np.flatnonzero(_slide(padded, span, np.maximum) == runs)
    return runs[places], places, smallest


def open_windows(words: np.ndarray, size: int, unique_seeds: np.ndarray) -> np.ndarray:
    """Starts of the windows whose seed isn't among the places of unique seeds."""
    smallest = pick_seeds(words, size)[2]
    unique = window_hashes(words, SEED_WORDS)[unique_seeds]
    changes = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1])) if len(smallest) else np.zeros(0, np.int64)
    settled = np.repeat(np.isin(smallest[changes], unique), np.diff(np.append(changes, len(smallest))))
    return np.flatnonzero(~settled)


def repeated_words(words: np.ndarray, size: int, unique_seeds: np.ndarray, unique_windows: np.ndarray) -> np.ndarray:
    """Which words lie in a window that repeats."""
    starts = np.setdiff1d(open_windows(words, size, unique_seeds), unique_windows)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0


def _places(values: pa.Array) -> Iterator[np.ndarray]:
    for value in values:
        yield value.values.to_numpy().astype(np.int64) if value.is_valid else np.zeros(0, np.int64)


def _lone(found: DataFrame, name: str) -> DataFrame:
    """Per row key, the places of the hashes that occur once in the corpus."""
    counted = found.groupBy("code").agg(F.count(F.lit(1)).alias("n"), F.first("_row").alias("_row"), F.first("place").alias("place"))
    return counted.where("n = 1").groupBy("_row").agg(F.collect_list("place").alias(name))


def _row_key(text: str, ident: str) -> Column:
    # Rows equal in both share a key; they repeat each other, so they never report unique places.
    return F.xxhash64(F.col(text), F.col(ident))


def find_repeats(docs: DataFrame, size: int = WINDOW_WORDS, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ident, n_words, n_removed and kept_text (the kept words, joined by one space)."""
    spark = docs.sparkSession
    shared_work_dir(spark)
    keyed = docs.select(F.col(ident), _row_key(text, ident).alias("_row"), text_bytes(text).alias("_bytes"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _found(batch, (pick_seeds(words, size)[:2] for words in hash_words(batch.column("_bytes"))))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:

            def windows() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for words, unique in zip(hash_words(batch.column("_bytes")), _places(batch.column("unique_seeds"))):
                    starts = open_windows(words, size, unique)
                    yield window_hashes(words, size)[starts], starts

            yield from _found(batch, windows())

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            places = zip(_places(batch.column("unique_seeds")), _places(batch.column("unique_windows")))
            for text_, words, unique in zip(batch.column("_bytes"), hash_words(batch.column("_bytes")), places):
                removed = repeated_words(words, size, *unique)
                parts = text_.as_py().split()
                if removed.any():
                    parts = [part for part, gone in zip(parts, removed.tolist()) if not gone]
                rows.append((len(removed), int(removed.sum()), b" ".join(parts).decode()))
            columns = list(zip(*rows)) or [(), (), ()]
            made = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(ident), *made], [ident, "n_words", "n_removed", "kept_text"])

    found = "code long, _row long, place int"
    unique_seeds = _lone(keyed.mapInArrow(seeds, found), "unique_seeds").checkpoint()
    # Both uses of this join read one shuffle of the texts.
    seeded = keyed.join(unique_seeds, "_row", "left")
    unique_windows = _lone(seeded.mapInArrow(extend, found), "unique_windows")
    schema = docs.select(ident).schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return seeded.join(unique_windows, "_row", "left").mapInArrow(remove, schema)


def _found(batch: pa.RecordBatch, rows: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows (code, _row, place) of a batch of documents, sent on a few hundred thousand at a time."""
    waiting, held = [], 0

    def send() -> pa.RecordBatch:
        codes, keys, places = (np.concatenate(column) for column in zip(*waiting))
        columns = [pa.array(codes.view(np.int64)), pa.array(keys), pa.array(places.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["code", "_row", "place"])

    for key, (codes, places) in zip(batch.column("_row").to_numpy(zero_copy_only=False), rows):
        if len(codes):
            waiting.append((codes, np.full(len(codes), key, np.int64), places))
            held += len(codes)
        if held > 200_000:
            yield send()
            waiting, held = [], 0
    if waiting:
        yield send()
