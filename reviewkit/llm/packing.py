"""Packing documents into token sequences that all hold the corpus's mix of sources.

Every document becomes its byte-level BPE ids and an end mark. Each source is a queue of
documents in a fixed random order, and a deficit round-robin fills one sequence after another:
per sequence a source earns credit for its share of the tokens, and it is served once its credit
is worth a piece. What it gets too little or too much of carries over to the next sequence.

The queues are cut into slices, each with the same share of every source, and slices are packed
side by side. Documents stay whole there, so a source can have too many or too few tokens in one
slice; as cuts are made by its running count, it makes up for that in the next. Sequences run on
from slice to slice without a gap. Only document lengths are planned with; the ids are cut by the
finished plan.

All sequences are full. The tokens left at the end go into shorter ones, each as long as a power
of two, so nothing is padded. NULL texts count as empty and hold only the end mark; NULL is a
source of its own; repeated rows are packed each. An empty table gives no rows.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.llm.bpe import encode_text
from reviewkit.llm.storage import store
from reviewkit.llm.text import text_bytes

SEQUENCE_TOKENS = 1024

# Credit in tokens at which a source is served; shorter pieces would tear documents apart.
PIECE_TOKENS = 64

# Id after every document, and strings in texts that stand for one id.
END_MARK = 0
MARKS = {"<|endoftext|>": 50256}

# Tokens planned by one task, as long as there are at most MAX_SLICES slices.
SLICE_TOKENS = 1 << 22
MAX_SLICES = 4096

# Hash ranges per source over which running token counts are spread.
RANGES = 4096


def tokenize(rank_file: str, text: str) -> np.ndarray:
    """Ids of a text and the end mark; marks in the text become their own ids."""
    parts = [text]
    for mark, ident in MARKS.items():
        parts = [piece for part in parts for piece in _split(part, mark, ident)]
    ids = [np.array([part], "<u4") if isinstance(part, int) else encode_text(rank_file, part) for part in parts]
    return np.concatenate([*ids, np.array([END_MARK], "<u4")])


def _split(part: str | int, mark: str, ident: int) -> Iterator[str | int]:
    if isinstance(part, int) or mark not in part:
        yield part
        return
    for number, piece in enumerate(part.split(mark)):
        if number:
            yield ident
        yield piece


def sequence_starts(total: int, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the last sequences start: the first one that isn't full, and the shorter ones after it."""
    starts, rest = [total - total % size], total % size
    while rest:
        length = 1 << (rest.bit_length() - 1)
        starts.append(starts[-1] + length)
        rest -= length
    return np.array(starts, np.int64)


def place_tokens(positions: np.ndarray, total: int, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of tokens, given by their position in the whole packed corpus."""
    last = sequence_starts(total, size)
    tail = np.searchsorted(last, positions, "right") - 1
    full = tail < 0
    sequences = np.where(full, positions // size, last[0] // size + tail)
    return sequences, np.where(full, positions % size, positions - last[np.maximum(tail, 0)])


def take_turns(queues: np.ndarray, position: int, total: int, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, ...]:
    """Deficit round-robin over queues with so many tokens each, from a position in the packed corpus.

    Returns the queue, position and length of each run of tokens taken from a queue's head, in order.
    """
    left, remaining = queues.tolist(), int(queues.sum())
    credits, shares = np.zeros(len(queues)), queues / max(remaining, 1)
    last = sequence_starts(total, size).tolist()
    runs, first = ([], [], []), 0

    def take(queue: int, most: int) -> int:
        taken = min(most, left[queue])
        for column, value in zip(runs, (queue, position, taken)):
            column.append(value)
        left[queue] -= taken
        credits[queue] = credits[queue] - taken if left[queue] else -np.inf
        return taken

    while remaining:
        end = position + size - position % size if position < last[0] else next(start for start in last if start > position)
        end = min(end, position + remaining)
        remaining -= end - position
        credits += shares * (end - position)
        ready = np.flatnonzero(credits >= PIECE_TOKENS).tolist()
        turn = bisect.bisect_left(ready, first)
        for queue in ready[turn:] + ready[:turn]:
            if position == end:
                break
            position += take(queue, min(int(credits[queue]), end - position))
            first = queue + 1
        while position < end:
            # What no full turn has claimed goes to the queue that lacks most.
            position += take(int(credits.argmax()), end - position)
    return tuple(np.array(column, np.int64) for column in runs)


def cut_documents(lengths: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of one queue's documents, given the positions and lengths of its runs: document, position and length."""
    run_starts, doc_starts = np.cumsum(sizes) - sizes, np.cumsum(lengths) - lengths
    cuts = np.union1d(run_starts, doc_starts)
    run = np.searchsorted(run_starts, cuts, "right") - 1
    return np.searchsorted(doc_starts, cuts, "right") - 1, places[run] + cuts - run_starts[run], np.diff(np.append(cuts, lengths.sum()))


def _plan_slice(group: pa.Table, total: int) -> pa.Table:
    """_row, lengths and positions of the pieces of every document of a slice."""
    group = group.combine_chunks().sort_by("_order")
    sources = pc.dictionary_encode(group["_source"].combine_chunks(), null_encoding="encode")
    sources = sources.chunk(0) if isinstance(sources, pa.ChunkedArray) else sources
    codes = sources.indices.to_numpy()
    members = np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1])
    rows, lengths = group["_row"].to_numpy(), group["n_tokens"].to_numpy()
    queue, places, sizes = take_turns(np.array([lengths[docs].sum() for docs in members]), group["_position"][0].as_py(), total)
    pieces = []
    for code, own in enumerate(members):
        doc, *cut = cut_documents(lengths[own], places[queue == code], sizes[queue == code])
        pieces.append((own[doc], *cut))
    docs, positions, sizes = (np.concatenate(column) for column in zip(*pieces))
    order = np.argsort(docs, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(docs, minlength=len(rows)))).astype(np.int32)
    lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order])) for values in (sizes, positions))
    return pa.table([pa.array(rows), *lists], ["_row", "_lengths", "_positions"])


def _plan(lengths: DataFrame) -> tuple[DataFrame, int]:
    """The pieces of every document (_row, _lengths, _positions), and the number of tokens in all.

    A document belongs to the slice in which its source's running count has got to its first token.
    """
    total = lengths.agg(F.sum("n_tokens")).first()[0] or 0
    slices = min(MAX_SLICES, -(-total // SLICE_TOKENS)) or 1
    order = F.xxhash64("_row")
    queued = lengths.select("*", order.alias("_order"), F.shiftright(order, 64 - (RANGES.bit_length() - 1)).alias("_range"))
    ranges = queued.groupBy("_source", "_range").agg(F.sum("n_tokens").alias("_tokens"))
    source = Window.partitionBy("_source")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "_source",
        "_range",
        F.coalesce(F.sum("_tokens").over(before(source.orderBy("_range"))), F.lit(0)).alias("_start"),
        F.sum("_tokens").over(source).alias("_source_tokens"),
    )
    inside = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("_source", "_range").orderBy("_order"))), F.lit(0))
    same_range = F.col("q._source").eqNullSafe(F.col("s._source")) & (F.col("q._range") == F.col("s._range"))
    placed = queued.withColumn("_inside", inside).alias("q").join(starts.alias("s"), same_range)
    share_before = (F.col("_start") + F.col("_inside")) / F.col("_source_tokens")
    dealt = store(placed.select("_row", "q._source", "n_tokens", "_order", F.floor(share_before * slices).alias("_slice")), "packing-queues")
    sizes = dealt.groupBy("_slice").agg(F.sum("n_tokens").alias("_tokens"))
    positions = sizes.select("_slice", F.coalesce(F.sum("_tokens").over(before(Window.orderBy("_slice"))), F.lit(0)).alias("_position"))
    planned = dealt.join(positions, "_slice")

    def plan(group: pa.Table) -> pa.Table:
        return _plan_slice(group, total)

    return planned.groupBy("_slice").applyInArrow(plan, "_row long, _lengths array<long>, _positions array<long>"), total


def pack(docs: DataFrame, rank_file: str, ident: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """All tokens of ``docs`` in sequences, one row per piece of a document.

    Returns ident, start (the document's tokens before the piece), length, token_ids (packed,
    four bytes per id), doc_tokens, sequence_id and offset (the place in the sequence).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [tokenize(rank_file, value.as_py().decode()) for value in batch.column("_bytes")]
            # Two bytes hold an id of all but very large vocabularies.
            wide = any(len(own) and own.max() > 0xFFFF for own in ids)
            packed = pa.array([(own if wide else own.astype("<u2")).tobytes() for own in ids], pa.binary())
            made = [packed, pa.array([len(own) for own in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("_ident"), batch.column("_source"), *made], ["_ident", "_source", "_ids", "n_tokens"])

    rows = docs.select(F.col(ident).alias("_ident"), F.col(source).cast("string").alias("_source"), text_bytes(text).alias("_bytes"))
    schema = rows.drop("_bytes").schema.add("_ids", "binary").add("n_tokens", "long")
    encoded = store(rows.mapInArrow(encode, schema).withColumn("_row", F.monotonically_increasing_id()), "packed-tokens")
    plan, total = _plan(encoded.select("_row", "_source", "n_tokens"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, positions = (batch.column(name).flatten().to_numpy() for name in ("_lengths", "_positions"))
            pieces = np.diff(batch.column("_lengths").offsets.to_numpy())
            doc_tokens = batch.column("n_tokens").to_numpy()
            widths = [4 if len(ids.as_buffer()) == 4 * n else 2 for ids, n in zip(batch.column("_ids"), doc_tokens.tolist())]
            ids = [np.frombuffer(own.as_buffer(), f"<u{width}").astype("<u4") for own, width in zip(batch.column("_ids"), widths)]
            ends = np.append(0, np.cumsum(lengths))
            data = pa.py_buffer(np.concatenate(ids) if ids else b"")
            tokens = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * ends).astype(np.int32)), data])
            doc = np.repeat(np.arange(len(pieces)), pieces)
            starts = ends[:-1] - (np.cumsum(doc_tokens) - doc_tokens)[doc]
            sequences, offsets = place_tokens(positions, total)
            columns = [pa.array(starts), pa.array(lengths), tokens, pa.array(doc_tokens[doc]), pa.array(sequences), pa.array(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("_ident").take(pa.array(doc)), *columns], names)

    names = [ident, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    pieces = docs.select(ident).schema.add("start", "long").add("length", "long").add("token_ids", "binary")
    pieces = pieces.add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")
    return encoded.drop("_source").join(plan, "_row").mapInArrow(cut, pieces)
