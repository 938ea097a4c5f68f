"""Phrases whose words occur together more often than apart, per language.

Texts are read in lower case (A-Z) as pieces between punctuation marks or line ends; a phrase is
a run of words inside a piece. Most phrases of a corpus occur once, so it is read twice:

1. Every task counts hashes of phrases, dealt out by hash into partitions. The summaries of a
   partition merge into one by Misra and Gries: above its capacity, all counters fall by the same
   amount and empty ones go. A capacity above the partition's mass divided by the threshold
   guarantees that every frequent phrase keeps a counter.
2. Phrases with a counter are counted again, now all their occurrences and by their words. Only
   inside one task's batch do 64-bit hashes still tell them apart.

The surviving hashes reach all tasks as a bit table of a fixed size. On a very large corpus it
lets more rare phrases through to the exact count, which drops them.

NULL texts have no words, a NULL language counts as ``und``, repeated rows count each time. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.llm.storage import store
from reviewkit.llm.text import hash_slices, mix, text_bytes, window_hashes

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000

# A phrase is dropped if a longer one makes up this percentage of its occurrences.
CONTAINED_PERCENT = 50

# Bytes of text summarised by one partition, as long as there are at most MAX_PARTITIONS, and its counters.
PARTITION_BYTES = 1 << 23
MAX_PARTITIONS = 1 << 16
CAPACITY = 1 << 20

# Bytes of text read at once, phrases counted at once, and bits of the table of frequent phrases.
BLOCK_BYTES = 1 << 18
BATCH_PHRASES = 1 << 19
TABLE_BITS = 1 << 27

_SPACE, _BREAK = 32, 10
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[ord("\t")] = _SPACE
_PLAIN[list(b".,;:!?\n\v\f\r")] = _BREAK


def _is_word(data: np.ndarray) -> np.ndarray:
    return (data != _SPACE) & (data != _BREAK)


class Words:
    """The words of adjoining texts, given as plain bytes with the first byte and the language of each text.

    Only words that start before ``own_bytes`` start phrases; the others belong to the next block.
    """

    def __init__(self, data: np.ndarray, text_starts: np.ndarray, languages: np.ndarray, own_bytes: int):
        is_word = _is_word(data)
        breaks = np.zeros(len(data) + 1, bool)
        breaks[text_starts] = True
        breaks = breaks[: len(data)]
        opens = is_word & (np.append(True, ~is_word[:-1])[: len(data)] | breaks)
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(is_word & np.append(~is_word[1:] | opens[1:], True)[: len(data)]) + 1
        self.data, self.own = data, int(np.searchsorted(self.starts, own_bytes))
        self.pieces = np.cumsum(breaks | (data == _BREAK))[self.starts]
        self.languages = languages[np.searchsorted(text_starts, self.starts, "right") - 1]
        self.codes = mix(hash_slices(data, self.starts, self.ends) + self.languages.view(np.uint64))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words and the hashes of all phrases of ``size`` words."""
        last = len(self.starts) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.pieces[size - 1 :] == self.pieces[:last])
        first = first[first < self.own]
        return first, mix(window_hashes(self.codes, size)[first] + np.uint64(size))

    def write(self, first: np.ndarray, size: int) -> pa.Array:
        """Phrases as text, with one space between words."""
        words = (first[:, None] + np.arange(size)).ravel()
        lengths = self.ends[words] - self.starts[words]
        steps = lengths + (np.arange(len(words)) % size != size - 1)
        ends = np.cumsum(steps)
        source = np.repeat(self.starts[words] - (ends - steps), steps) + np.arange(steps.sum())
        data = self.data[source]
        data[(ends - 1)[steps > lengths]] = _SPACE
        offsets = np.append(0, ends[size - 1 :: size]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _after_words(data: np.ndarray, start: int, words: int) -> int:
    """The end of the ``words``-th word that ends after ``start``, or of the data."""
    step = 1 << 12
    while start + step < len(data):
        is_word = _is_word(data[start : start + step])
        ends = np.flatnonzero(is_word[:-1] & ~is_word[1:])
        if len(ends) >= words:
            return start + int(ends[words - 1]) + 1
        step *= 2
    return len(data)


def read_words(batch: pa.RecordBatch, size: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of a batch's texts (_bytes, _language), in blocks of about ``size`` bytes.

    A longer text is cut between words; a block then also holds the words that its last phrases reach into.
    """
    texts, languages = batch.column("_bytes"), batch.column("_language").to_numpy()
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        block = _PLAIN[data[offsets[first] : offsets[last]]]
        at = 0
        while at < len(block):
            own = _after_words(block, at + size, 1) if len(block) - at > size else len(block)
            ahead = _after_words(block, own, MAX_WORDS - 1)
            starts = offsets[first:last] - offsets[first] if at == 0 else np.zeros(1, np.int64)
            yield Words(block[at:ahead], starts, languages[first:last], own - at)
            at = own
        first = last


class Summary:
    """A Misra-Gries summary that others merge into.

    No counter is too low by more than ``lost``, which stays below ``least``: so every code that
    occurs ``least`` times has a counter. A capacity above the mass divided by ``least`` is
    always enough, and one that turns out too small is doubled; a larger one lets fewer rare codes through.
    """

    def __init__(self, least: int, capacity: int = CAPACITY):
        self.least, self.capacity, self.lost = least, capacity, 0
        self.parts, self.held = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))], 0

    def merge(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((codes, counts))
        self.held += len(codes)
        if self.held > 2 * self.capacity:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        codes, counts = (np.concatenate(column) for column in zip(*self.parts))
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
        firsts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
        codes, counts = codes[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts
        while len(codes) > self.capacity:
            fall = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lost + fall >= self.least:
                self.capacity *= 2
                continue
            self.lost += fall
            codes, counts = codes[counts > fall], counts[counts > fall] - fall
        self.parts, self.held = [(codes, counts)], len(codes)
        return codes, counts

    def frequent(self) -> np.ndarray:
        """All codes that occur ``least`` times or more, and some that occur less."""
        codes, counts = self.settle()
        return codes[counts + self.lost >= self.least]


def _places(codes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """The partition of every hash, and the 32 bits that stand for it there."""
    return ((codes >> np.uint64(32)) % np.uint64(partitions)).astype(np.int64), codes.astype(np.uint32)


def _bits(codes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Two places for each code in a table of ``size`` bits."""
    for salt in (1, 2):
        yield (mix(codes.astype(np.uint64) + np.uint64(salt << 32)) % np.uint64(size)).astype(np.int64)


def find_frequent(texts: DataFrame, least: int, partitions: int) -> np.ndarray:
    """A bit table, one row per partition, that marks every phrase that occurs ``least`` times or more."""
    row_bytes = TABLE_BITS // partitions // 8

    def summarise(waiting: list[np.ndarray]) -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(waiting), return_counts=True)
        parts, codes = _places(codes, partitions)
        order = np.argsort(parts, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(parts, minlength=partitions)))
        offsets = pa.py_buffer((4 * ends).astype(np.int32))
        values = (pa.py_buffer(column[order].astype(np.uint32)) for column in (codes, counts))
        blobs = (pa.Array.from_buffers(pa.binary(), partitions, [None, offsets, value]) for value in values)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(partitions)), *blobs], ["part", "codes", "counts"])

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for words in read_words(batch):
                waiting += [words.phrases(size)[1] for size in range(1, MAX_WORDS + 1)]
                held += sum(map(len, waiting[-MAX_WORDS:]))
                if held > BATCH_PHRASES:
                    yield summarise(waiting)
                    waiting, held = [], 0
        if held:
            yield summarise(waiting)

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(least)
        for batch in batches:
            for codes, counts in zip(batch.column("codes"), batch.column("counts")):
                codes, counts = (np.frombuffer(value.as_buffer(), np.uint32) for value in (codes, counts))
                summary.merge(codes, counts.astype(np.int64))
        bits = np.zeros(8 * row_bytes, bool)
        for places in _bits(summary.frequent(), len(bits)):
            bits[places] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(bits).tobytes()])], ["part", "bits"])

    summaries = texts.mapInArrow(survey, "part long, codes binary, counts binary")
    table = np.zeros((partitions, row_bytes), np.uint8)
    for row in summaries.groupBy("part").applyInArrow(merge, "part long, bits binary").collect():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table


def count_phrases(docs: DataFrame, least: int = MIN_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, phrase, size and n of all phrases of up to MAX_WORDS words that occur ``least`` times or more.

    The empty phrase, of size 0, has the number of all words of its language.
    """
    name = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = docs.select(name.alias("lang"), F.xxhash64(name).alias("_language"), text_bytes(text).alias("_bytes"))
    total = texts.agg(F.sum(F.octet_length("_bytes"))).first()[0] or 0
    partitions = min(MAX_PARTITIONS, total // PARTITION_BYTES + 1)
    table = docs.sparkSession.sparkContext.broadcast(find_frequent(texts, least, partitions))

    def marked(codes: np.ndarray) -> np.ndarray:
        parts, short = _places(codes, partitions)
        found = np.ones(len(codes), bool)
        for places in _bits(short, 8 * table.value.shape[1]):
            found &= (table.value[parts, places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1
        return found

    def add_up(waiting: list[tuple], names: dict[int, str]) -> Iterator[pa.RecordBatch]:
        codes, languages, n = (np.concatenate(column) for column in list(zip(*waiting))[:3])
        phrases = pa.concat_arrays([phrases for *_, phrases in waiting])
        _, first, group = np.unique(codes, return_index=True, return_inverse=True)
        lang = pa.array([names[code] for code in languages[first].tolist()], pa.string())
        sums = pa.array(np.bincount(group, n).astype(np.int64))
        counted = pa.RecordBatch.from_arrays([lang, phrases.take(pa.array(first)), sums], ["lang", "phrase", "n"])
        yield from (counted.slice(start, 1 << 16) for start in range(0, len(first), 1 << 16))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, names = [], 0, {}
        for batch in batches:
            names |= dict(zip(batch.column("_language").to_pylist(), batch.column("lang").to_pylist()))
            for words in read_words(batch):
                languages, totals = np.unique(words.languages[: words.own], return_counts=True)
                waiting.append((mix(languages.view(np.uint64)), languages, totals, pa.array([""] * len(languages), pa.string())))
                for size in range(1, MAX_WORDS + 1):
                    first, codes = words.phrases(size)
                    found = marked(codes)
                    codes, at, n = np.unique(codes[found], return_index=True, return_counts=True)
                    first = first[found][at]
                    waiting.append((codes, words.languages[first], n, words.write(first, size)))
                    held += len(codes)
                if held > BATCH_PHRASES:
                    yield from add_up(waiting, names)
                    waiting, held = [], 0
        if waiting:
            yield from add_up(waiting, names)

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counted.withColumn("size", size).where((F.col("n") >= least) | (F.col("size") == 0))


def mine_collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language, by how closely their words belong together.

    Cut in two after its first k words, a phrase that occurs ``a`` times has parts that occur
    ``l`` and ``r`` times. Its score is a million times a * a / (l * r), rounded down, at the cut
    where that is lowest. Phrases that are mostly part of a longer one are left out. Returns lang,
    rank, phrase, a, l, r, n (all words of the language) and score.
    """
    counts = store(count_phrases(docs, least, text, lang), "phrases")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    part = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    halves = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    halves = halves.withColumn("_together", 1000000 * exact("a") * exact("a")).withColumn("_apart", exact("l") * exact("r"))
    lowest = F.min(F.struct(F.expr("_together div _apart").alias("score"), "k", "l", "r")).alias("cut")
    scored = halves.groupBy("lang", "phrase", "a").agg(lowest)
    # A phrase inside a much longer one is also inside that one's part with one word more.
    shorter = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    inside = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
