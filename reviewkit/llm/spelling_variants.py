"""Rare spellings of words, each with the common word that is one letter away.

Two words are near if one letter inserted, deleted or replaced turns one into the other. Every
word is a point that counts its letters; one such edit changes at most one count by +1 and one by
-1. So near words are found by range searches in k-d trees, one for each pair of equal or
neighbouring lengths, and then checked letter by letter.

The upper part of each length's tree is grown on a bounded sample and deals all words out to its
cells; a word also visits the other cells within reach. In each cell a task grows the rest of the
tree over the words that live there. What a word finds is added up over the cells it visits, so
pairs of words never leave a task.

A word is a run of A-Z, a-z and the letters from U+00C0 to U+00FF, in lower case for A-Z. NULL
texts have none. Repeated rows count each time, and an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.llm.storage import store

MIN_LETTERS = 7
MIN_COUNT = 2

# How many times as common as a spelling its form must be.
FORM_RATIO = 10

# Words on which the upper trees are grown; longer ones aren't sampled, and their lengths have one cell.
SAMPLE_WORDS = 1 << 16
SAMPLE_LETTERS = 64

# Words that live in one cell, and in one leaf of the tree inside it.
CELL_WORDS = 1 << 16
LEAF_WORDS = 16

# Letters compared at once.
BATCH_LETTERS = 1 << 24

# A search may still add or remove any letter, or none.
FREE, NONE = -1, -2


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n (occurrences) of all words with enough letters and occurrences."""
    found = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = docs.select(F.explode(found).alias("word")).select(F.translate("word", upper, upper.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_table(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def count_letters(letters: np.ndarray) -> np.ndarray:
    """Letter counts of every word; letters 32 code points apart share a count."""
    counts = np.zeros((len(letters), 32), np.int32)
    rows = np.arange(len(letters))
    for column in letters.T:
        counts[rows, column & 31] += 1
    return counts


class KdTree:
    """A k-d tree over letter counts. Leaf ``i`` holds ``order[begin[i]:end[i]]``."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.order = np.arange(len(points))
        nodes, waiting = [[-1, 0, 0, 0, 0, len(points)]], [0]
        while waiting:
            node = nodes[waiting.pop()]
            begin, end = node[4:]
            own = points[self.order[begin:end]]
            if end - begin <= leaf_size or not (spread := own.var(axis=0)).any():
                continue
            letter = int(spread.argmax())
            values = own[:, letter]
            cut = min(int(np.median(values)), int(values.max()) - 1)
            low = values <= cut
            middle = begin + int(low.sum())
            self.order[begin:end] = np.concatenate([self.order[begin:end][low], self.order[begin:end][~low]])
            node[:4] = letter, cut, len(nodes), len(nodes) + 1
            waiting += node[2:4]
            nodes += [[-1, 0, 0, 0, begin, middle], [-1, 0, 0, 0, middle, end]]
        self.letter, self.cut, self.low, self.high, self.begin, self.end = np.array(nodes).T

    def search(self, points: np.ndarray, added: np.ndarray, removed: np.ndarray) -> tuple[np.ndarray, ...]:
        """The leaves that points reach by at most one letter more and one fewer.

        ``added`` and ``removed`` are letters by which a point has changed already, FREE or NONE.
        Returns the point, leaf, and letters added and removed of each visit.
        """
        at, node, found = np.arange(len(points)), np.zeros(len(points), np.int64), []
        while len(at):
            letter = self.letter[node]
            leaf = letter < 0
            found.append((at[leaf], node[leaf], added[leaf], removed[leaf]))
            at, node, added, removed, letter = (column[~leaf] for column in (at, node, added, removed, letter))
            value = points[at, letter] + (added == letter) - (removed == letter)
            low = value <= self.cut[node]
            up = np.flatnonzero(low & (value == self.cut[node]) & (added == FREE))
            down = np.flatnonzero(~low & (value == self.cut[node] + 1) & (removed == FREE))
            state = [
                (at, np.where(low, self.low[node], self.high[node]), added, removed),
                (at[up], self.high[node[up]], letter[up], removed[up]),
                (at[down], self.low[node[down]], added[down], letter[down]),
            ]
            at, node, added, removed = (np.concatenate(column) for column in zip(*state))
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (at, node, added, removed)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two letter tables, whose lengths differ by one at most, are one edit apart."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    size = short.shape[1]
    ahead, behind = short != long[:, :-1], short != long[:, 1:]
    same_before = np.where(ahead.any(axis=1), ahead.argmax(axis=1), size)
    same_after = np.where(behind.any(axis=1), behind[:, ::-1].argmax(axis=1), size)
    return same_before + same_after >= size


def find_near(
    tree: KdTree, homes: np.ndarray, visitors: np.ndarray, added: np.ndarray, removed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs (visitor, home) of two letter tables, in batches; ``tree`` holds the homes."""
    at, leaf, *_ = tree.search(count_letters(visitors), added, removed)
    sizes = tree.end[leaf] - tree.begin[leaf]
    ends = np.cumsum(sizes)
    start = 0
    while start < len(at):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BATCH_LETTERS // homes.shape[1])))
        own = sizes[start:stop]
        within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        visitor, home = np.repeat(at[start:stop], own), tree.order[np.repeat(tree.begin[leaf[start:stop]], own) + within]
        near = one_edit_apart(visitors[visitor], homes[home])
        yield visitor[near], home[near]
        start = stop


def _grow_upper_trees(words: DataFrame) -> dict[int, KdTree]:
    """For every sampled length, the tree whose leaves are the cells."""
    short = words.where(F.length("word") <= SAMPLE_LETTERS)
    total = short.count()
    by_length = {}
    for row in short.orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).select("word").collect():
        by_length.setdefault(len(row.word), []).append(row.word)
    leaf_size = CELL_WORDS * min(1.0, SAMPLE_WORDS / max(total, 1))
    return {length: KdTree(count_letters(letter_table(own)), leaf_size) for length, own in by_length.items()}


def count_near_words(words: DataFrame) -> DataFrame:
    """word, n_near and closest (its most common near word, with its n as ``less``, negated) of words that have near ones."""
    trees = _grow_upper_trees(words)
    whole = KdTree(np.zeros((0, 32), np.int32), 1)

    visit = ["cell", "added", "removed"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(word) for word in batch.column("word").to_pylist()])
            for size in np.unique(sizes).tolist():
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                points = count_letters(letter_table(own.column("word").to_pylist()))
                for length in (size - 1, size, size + 1):
                    added, removed = (np.full(len(points), FREE if may else NONE) for may in (length >= size, length <= size))
                    at, *state = trees.get(length, whole).search(points, added, removed)
                    columns = [pa.array(np.full(len(at), length)), *map(pa.array, state)]
                    yield pa.RecordBatch.from_arrays([*columns, *own.take(pa.array(at)).columns], ["length", *visit, "word", "n"])

    def search(group: pa.Table) -> pa.Table:
        # The most common words come first, equally common ones by code point.
        group = group.sort_by([("n", "descending"), ("word", "ascending")])
        words, added, removed = group["word"].to_pylist(), group["added"].to_numpy(), group["removed"].to_numpy()
        sizes = np.array([len(word) for word in words])
        # A word lives in the cell that it reaches without an edit.
        homes = np.flatnonzero((added == FREE) & (removed == FREE))
        near, closest = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        if len(homes):
            letters = letter_table([words[at] for at in homes])
            tree = KdTree(count_letters(letters), LEAF_WORDS)
            for size in np.unique(sizes):
                visitors = np.flatnonzero(sizes == size)
                table = letter_table([words[at] for at in visitors])
                for visitor, home in find_near(tree, letters, table, added[visitors], removed[visitors]):
                    near += np.bincount(visitors[visitor], minlength=len(words))
                    np.minimum.at(closest, visitors[visitor], homes[home])
        found = np.flatnonzero(near)
        best = group.take(pa.array(closest[found]))
        columns = [group["word"].take(pa.array(found)), pa.array(near[found]), best["n"], best["word"]]
        return pa.table(columns, ["word", "n_near", "form_n", "form"])

    dealt = words.mapInArrow(deal, "length long, cell long, added long, removed long, word string, n long")
    found = dealt.groupBy("length", "cell").applyInArrow(search, "word string, n_near long, form_n long, form string")
    closest = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("closest")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), closest)


def _follow_forms(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """word and root: the last form reached from every word that has one.

    Each form is ``ratio`` times as common as its word, so the most common word bounds the steps.
    Every round doubles the steps taken.
    """
    steps = max(1, math.floor(math.log(max(most, 1), ratio)))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "word-roots")
    return roots


def group_variants(docs: DataFrame, text: str = "text", ratio: int = FORM_RATIO) -> DataFrame:
    """All words with their near words: word, n, form, form_n, root and n_near.

    ``form`` is the most common near word (of equally common ones the first by code point) if it is
    at least ``ratio`` times as common, else NULL. ``root`` is the last form on the way from there.
    """
    words = store(count_words(docs, text), "words")
    near = words.join(count_near_words(words), "word", "left")
    is_form = -F.col("closest.less") >= ratio * F.col("n")
    chosen = near.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("closest.form")).alias("form"),
        F.when(is_form, -F.col("closest.less")).alias("form_n"),
    )
    chosen = store(chosen, "word-forms")
    roots = _follow_forms(chosen.where("form IS NOT NULL"), words.agg(F.max("n")).first()[0] or 0, ratio)
    rooted = chosen.join(roots, "word", "left")
    return rooted.select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near")
