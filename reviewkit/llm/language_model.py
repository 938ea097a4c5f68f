"""A word-pair language model with deleted interpolation, learnt from and applied to a corpus.

The chance of a word mixes two estimates: how often it follows the word before it, and
how often it occurs at all. The weight of the first depends on how often the word before
occurs, by buckets. Expectation-maximisation learns the weights on deleted counts: every
training document is predicted from the counts of all others.

Tokens are the words in lower case (A-Z only), then one end token per text. With c the
count of a token, N of all tokens and V the number of different ones, a token has the
base chance (c + 0.5) / (N + 0.5 * (V + 1)), so unknown words have one too.

Counts never meet in one place. Documents are dealt into chunks. A chunk sends each of its
different words and pairs once to the task that owns it, and gets back the corpus totals.
Ratios of the two estimates are kept in steps of 1/64 octave, which moves the logarithm
of a token's chance by at most 0.0024.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from reviewkit.llm.storage import store
from reviewkit.llm.text import hash_words, mix, text_bytes

# Text per chunk, and so per task at a time.
CHUNK_BYTES = 12 << 20

# Tokens whose ratios are worked out at a time: their many intermediate numbers then take little memory.
SLICE = 1 << 17

# Context buckets are steps of eight in frequency; a code holds a bucket and a ratio.
BUCKETS = 10
RATIOS = 6400
STEPS_PER_OCTAVE = 64

_START, _END = (int(code) & ~1 for code in mix(np.array([1, 2], np.uint64)))


def pack(counts: np.ndarray) -> bytes:
    """64-bit numbers as planes of bytes: the high planes are mostly zero and compress away."""
    return np.ascontiguousarray(counts.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


@dataclass
class Chunk:
    """Tokens of some documents: each as an index into the sorted different words and pairs."""

    texts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    word_of: np.ndarray
    pair_of: np.ndarray
    opens: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Chunk:
        parts = []
        for words in hash_words(texts, lower_case=True):
            parts.append(words & ~np.uint64(1))
            parts.append(np.array([_END], np.uint64))
        lengths = np.array([len(part) for part in parts]).reshape(-1, 2).sum(axis=1)
        tokens = np.concatenate(parts)
        parts.clear()
        opens = np.cumsum(lengths) - lengths
        words, word_of = different(tokens)
        before = np.append(np.uint64(_START), tokens[:-1])
        before[opens] = _START
        before *= np.uint64(3)
        before += mix(tokens)
        del tokens
        pairs, pair_of = different(mix(before) | np.uint64(1))
        return cls(np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), words, pairs, word_of, pair_of, opens)

    def contexts(self, of_words: np.ndarray) -> np.ndarray:
        """For each token, the value of the word before it; a text starts after an end."""
        before = np.append(0, self.word_of[:-1])
        before[self.opens] = np.searchsorted(self.words, np.uint64(_END))
        return of_words[before]

    def own_counts(self, index: np.ndarray, size: int) -> np.ndarray:
        """For each token, how often its own text holds the same word or pair."""
        _, place = different(self.texts.astype(np.int64) * size + index)
        return np.bincount(place).astype(np.int32)[place]


def different(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted different values, and the place of each value among them."""
    found, place = np.unique(values, return_inverse=True)
    return found, place.astype(np.int32)


def ratio_codes(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Bucket of the context and ratio of the two estimates, without the corpus size, in one number."""
    codes = np.empty(len(pair), "<u2")
    for at in range(0, len(pair), SLICE):
        part = slice(at, at + SLICE)
        codes[part] = _ratio_codes(pair[part], context[part], word[part])
    return codes


def _ratio_codes(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    bucket = np.minimum(np.log2(np.maximum(context, 1)) // 3, BUCKETS - 1).astype(np.int64)
    with np.errstate(divide="ignore"):
        ratio = np.log2(np.maximum(pair, 0)) - np.log2(np.maximum(context, 1)) - np.log2(np.maximum(word, 0) + 0.5)
    steps = np.clip(np.nan_to_num((ratio + 100) * STEPS_PER_OCTAVE, neginf=0), 1, RATIOS - 1).astype(np.int64)
    return bucket * RATIOS + np.where(pair > 0, steps, 0)


def code_ratios(corpus_size: float) -> np.ndarray:
    """The ratio each code stands for: estimate from the word before over the base chance."""
    ratios = corpus_size * np.exp2((np.arange(RATIOS) + 0.5) / STEPS_PER_OCTAVE - 100)
    ratios[0] = 0
    return np.tile(ratios, BUCKETS)


def learn_weights(counts: np.ndarray, ratios: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weight of the pair estimate for each bucket, by expectation-maximisation."""
    counts, ratios = counts.reshape(BUCKETS, RATIOS), ratios.reshape(BUCKETS, RATIOS)
    weights = np.full((BUCKETS, 1), 0.5)
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(rounds):
        share = weights * ratios / (weights * ratios + 1 - weights)
        weights = np.clip((counts * share).sum(axis=1, keepdims=True) / totals, 1e-6, 1 - 1e-6)
    return np.where(counts.sum(axis=1) > 0, weights[:, 0], 0.0)


def _send(table: pa.Table, chunks: int) -> pa.Table:
    """The different words and pairs of a chunk, as steps between sorted codes, with their training counts, cut by owner."""
    chunk = Chunk.read(_column(table, "_bytes"))
    learn = table["_learn"].to_numpy().astype(np.float64)[chunk.texts]
    rows = []
    for kind, grams, index in (("word", chunk.words, chunk.word_of), ("pair", chunk.pairs, chunk.pair_of)):
        counts = np.bincount(index, learn, len(grams)).astype(np.int64)
        cuts = np.searchsorted(grams >> np.uint64(32), np.arange(chunks + 1) * (1 << 32) // chunks)
        for owner in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[owner], cuts[owner + 1])
            steps = np.diff(grams[part], prepend=np.uint64(0))
            rows.append((table["_chunk"][0].as_py(), int(owner), kind, pack(steps), pack(counts[part])))
    return pa.table(list(zip(*rows)), ["_chunk", "owner", "kind", "steps", "counts"])


def _total(table: pa.Table) -> pa.Table:
    """Corpus totals for every request an owner got, in the request's order."""
    requests = [np.cumsum(unpack(steps.as_py()).view(np.uint64), dtype=np.uint64) for steps in table["steps"]]
    counts = np.concatenate([unpack(packed.as_py()) for packed in table["counts"]])
    grams, place = np.unique(np.concatenate(requests), return_inverse=True)
    totals = np.zeros(len(grams), np.int64)
    np.add.at(totals, place, counts)
    cuts = np.cumsum([len(request) for request in requests])[:-1]
    answers = [pack(part) for part in np.split(totals[place], cuts)]
    words = totals if table["kind"][0].as_py() == "word" else totals[:0]
    once = lambda value: [int(value)] + [0] * (len(answers) - 1)
    return pa.table(
        [table["_chunk"], table["owner"], table["kind"], pa.array(answers), once(words.sum()), once((words > 0).sum())],
        ["_chunk", "owner", "kind", "totals", "tokens", "types"],
    )


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def _look_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Per document: token counts, logarithms of its word counts, ratio codes and, once a chunk, deleted codes."""
    answers = totals.sort_by([("kind", "descending"), ("owner", "ascending")])
    found = {"word": [], "pair": []}
    for kind, packed in zip(answers["kind"], answers["totals"]):
        found[kind.as_py()].append(unpack(packed.as_py()))
    size = len(texts)
    if not size:
        return texts.slice(0, 0)
    chunk = Chunk.read(_column(texts, "_bytes"))
    of_words, of_pairs = np.concatenate(found["word"]), np.concatenate(found["pair"])
    word, pair, context = of_words[chunk.word_of], of_pairs[chunk.pair_of], chunk.contexts(of_words)
    codes = ratio_codes(pair, context, word)
    learn = texts["_learn"].to_numpy()[chunk.texts]
    n_known = np.bincount(chunk.texts, word > 0, size).astype(np.int64)
    logs = np.bincount(chunk.texts, np.log10(word + 0.5), size)
    # From here on the counts are those of all other texts, changed in place to save memory.
    del of_words, of_pairs, found
    pair -= chunk.own_counts(chunk.pair_of, len(chunk.pairs))
    own = chunk.own_counts(chunk.word_of, len(chunk.words))
    word -= own
    own = np.append(np.int32(0), own[:-1])
    own[chunk.opens] = 1
    context -= own
    deleted = np.bincount(ratio_codes(pair, context, word)[learn], minlength=1)
    del pair, context, word, own, learn
    held = np.flatnonzero(deleted)
    first = lambda values: [values] + [None] * (size - 1)
    return pa.table(
        {
            "_id": texts["_id"],
            "_learn": texts["_learn"],
            "n_tokens": np.bincount(chunk.texts, minlength=size),
            "n_known": n_known,
            "logs": logs,
            "codes": pa.array([part.tobytes() for part in np.split(codes, chunk.opens[1:])]),
            "tokens": pa.array(first(sum(totals["tokens"].to_pylist())), pa.int64()),
            "types": pa.array(first(sum(totals["types"].to_pylist())), pa.int64()),
            "deleted_codes": pa.array(first(held.tolist()), pa.list_(pa.int32())),
            "deleted_counts": pa.array(first(deleted[held].tolist()), pa.list_(pa.int64())),
        }
    )


def score_texts(docs: DataFrame, learn: Column, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``learn`` is true and score every row of ``docs``.

    Returns ident, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    and score: log10 of the text's chance by word counts alone and by the whole model.
    NULL counts as an empty text, which is its end token. Without training rows every
    word has the same chance.
    """
    rows = docs.select(F.col(ident).alias("_id"), F.coalesce(learn, F.lit(False)).alias("_learn"), text_bytes(text).alias("_bytes"))
    held = rows.agg(F.sum(F.octet_length("_bytes") + 1)).first()[0] or 0
    chunks = int(held // CHUNK_BYTES) + 1
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64("_bytes", "_id"), F.lit(chunks)))
    requests = dealt.groupBy("_chunk").applyInArrow(
        lambda table: _send(table, chunks), "_chunk long, owner long, kind string, steps binary, counts binary"
    )
    totals = requests.groupBy("owner", "kind").applyInArrow(
        _total, "_chunk long, owner long, kind string, totals binary, tokens long, types long"
    )
    schema = rows.drop("_bytes").schema.add("n_tokens", "long").add("n_known", "long").add("logs", "double").add("codes", "binary")
    schema = schema.add("tokens", "long").add("types", "long")
    schema = schema.add("deleted_codes", ArrayType(IntegerType())).add("deleted_counts", ArrayType(LongType()))
    # Requests and look-ups read one shuffle of the texts.
    looked_up = store(dealt.groupBy("_chunk").cogroup(totals.groupBy("_chunk")).applyInArrow(_look_up, schema), "language-model")

    size = looked_up.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    tokens, types = size.tokens or 0, size.types or 0
    corpus_size = tokens + 0.5 * (types + 1)
    deleted = looked_up.select(F.explode(F.arrays_zip("deleted_codes", "deleted_counts")).alias("x"))
    counts = np.zeros(BUCKETS * RATIOS)
    for row in deleted.groupBy("x.deleted_codes").agg(F.sum("x.deleted_counts").alias("n")).collect():
        counts[row.deleted_codes] = row.n
    ratios = code_ratios(corpus_size)
    weights = np.repeat(learn_weights(counts, ratios), RATIOS)
    gains = np.log10(weights * ratios + 1 - weights)

    @F.pandas_udf("double")
    def gain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for codes in batches:
            yield pd.Series([gains[np.frombuffer(packed, "<u2")].sum() for packed in codes], dtype="float64")

    base = F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(corpus_size)))
    return looked_up.select(
        F.col("_id").alias(ident),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + gain("codes")).alias("score"),
    )
