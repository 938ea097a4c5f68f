"""Exact copies among whole texts, found by comparing full byte strings in radix tries.

Rows are dealt to owner tasks by the length and the digest of their text. An owner
inserts the full byte strings into a compressed radix trie (a Patricia trie: inner
nodes hold only the position at which keys part); each end node keeps the smallest
identifier and the number of copies. Each reading task first collapses its own
copies in a small trie, so a text that fills a third of the corpus reaches its owner
as a few rows. An owner whose trie outgrows its memory writes the largest subtree to
a temporary file and finishes it later.

Texts are equal when they are the same after each run of ASCII white space becomes
one space. NULL counts as empty; empty texts are copies of each other.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from reviewkit.llm.text import WHITE_SPACE

# Bytes of keys that a reading task and an owner hold at once.
READER_BYTES = 16 << 20
OWNER_BYTES = 96 << 20
ROWS_PER_BATCH = 2000


def _first_difference(a: bytes, b: bytes) -> int:
    """Position of the first byte in which two different strings differ; a missing byte differs too."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _smaller(a, b):
    return b if a is None else a if b is None else min(a, b)


def _edge(key: bytes, position: int) -> int:
    return key[position] if position < len(key) else -1


class _Leaf:
    __slots__ = ("key", "smallest", "copies")

    def __init__(self, key, smallest, copies):
        self.key, self.smallest, self.copies = key, smallest, copies


class _Fork:
    __slots__ = ("position", "children")

    def __init__(self, position, children):
        self.position, self.children = position, children


class _Spilled:
    """A subtree on disk; every key of it starts with the first ``shared`` bytes of ``key``."""

    __slots__ = ("key", "shared", "file")

    def __init__(self, key, shared):
        self.key, self.shared, self.file = key, shared, tempfile.TemporaryFile()


class PatriciaTrie:
    """Byte strings with their smallest identifier and number of copies."""

    def __init__(self, memory: int | None = None):
        self.memory, self.held, self.root = memory, 0, None

    def add(self, key: bytes, smallest, copies: int = 1) -> None:
        if self.root is None:
            self.root, self.held = _Leaf(key, smallest, copies), len(key)
            return
        near = self.root
        while isinstance(near, _Fork):
            near = near.children.get(_edge(key, near.position)) or next(iter(near.children.values()))
        if isinstance(near, _Leaf) and near.key == key:
            near.smallest, near.copies = _smaller(near.smallest, smallest), near.copies + copies
            return
        parts = len(key) if near.key == key else _first_difference(key, near.key)
        if isinstance(near, _Spilled) and parts >= near.shared:
            pickle.dump((key, smallest, copies), near.file)
            return
        above, node = None, self.root
        while isinstance(node, _Fork) and node.position < parts:
            above, node = node, node.children[_edge(key, node.position)]
        leaf = _Leaf(key, smallest, copies)
        if isinstance(node, _Fork) and node.position == parts:
            node.children[_edge(key, parts)] = leaf
        else:
            fork = _Fork(parts, {_edge(near.key, parts): node, _edge(key, parts): leaf})
            if above is None:
                self.root = fork
            else:
                above.children[_edge(key, above.position)] = fork
        self.held += len(key)
        if self.memory and self.held > self.memory:
            self._spill()

    @staticmethod
    def _leaves(node) -> Iterator[_Leaf]:
        waiting = [node]
        while waiting:
            node = waiting.pop()
            if isinstance(node, _Fork):
                waiting.extend(node.children.values())
            elif isinstance(node, _Leaf):
                yield node

    def _spill(self) -> None:
        """Write the largest subtree below the root to disk; it takes later keys there too."""
        children = self.root.children.items()
        sizes = {edge: sum(len(leaf.key) for leaf in self._leaves(child)) for edge, child in children if edge >= 0}
        edge = max(sizes, key=sizes.get)
        if not sizes[edge]:
            return
        subtree = self.root.children[edge]
        spilled = _Spilled(next(self._leaves(subtree)).key, self.root.position + 1)
        waiting = [subtree]
        while waiting:
            node = waiting.pop()
            if isinstance(node, _Fork):
                waiting.extend(node.children.values())
            elif isinstance(node, _Leaf):
                pickle.dump((node.key, node.smallest, node.copies), spilled.file)
            else:
                for entry in _entries(node.file):
                    pickle.dump(entry, spilled.file)
        self.root.children[edge] = spilled
        self.held -= sizes[edge]

    def drain(self) -> Iterator[tuple[bytes, object, int]]:
        """All entries (key, smallest, copies), spilled subtrees last; the trie is empty afterwards."""
        waiting, spilled = [self.root] if self.root else [], []
        self.root, self.held = None, 0
        while waiting:
            node = waiting.pop()
            if isinstance(node, _Fork):
                waiting.extend(node.children.values())
            elif isinstance(node, _Leaf):
                yield node.key, node.smallest, node.copies
            else:
                spilled.append(node.file)
        for file in spilled:
            for entry in _entries(file):
                self.add(*entry)
            yield from self.drain()


def _entries(file) -> Iterator[tuple]:
    with file:
        file.seek(0)
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def normalise(text: str) -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE, " ")


def _add_key(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with its normalised text in bytes, their number and their SHA-256 digest."""
    return (
        docs.withColumn("_bytes", normalise(text).cast("binary"))
        .withColumn("_length", F.octet_length("_bytes"))
        .withColumn("_digest", F.unhex(F.sha2("_bytes", 256)))
    )


def find_owners(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per different text: _length, _digest, keep_id (the smallest identifier) and group_size."""
    id_type = docs.schema[ident].dataType
    keyed = _add_key(docs.select(ident, text), text)
    rows = keyed.select("_length", "_digest", "_bytes", F.col(ident).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    schema = StructType(
        [
            StructField("_length", IntegerType()),
            StructField("_digest", BinaryType()),
            StructField("_bytes", BinaryType()),
            StructField("keep_id", id_type),
            StructField("group_size", LongType()),
        ]
    )

    def collapse(batches: Iterator[pa.RecordBatch], memory: int | None, whole: bool) -> Iterator[pa.RecordBatch]:
        trie, types = PatriciaTrie(memory), None

        def flush() -> Iterator[pa.RecordBatch]:
            made, size = [], 0
            for key, smallest, copies in trie.drain():
                made.append((len(key), sha256(key).digest(), b"" if whole else key, smallest, copies))
                size += 0 if whole else len(key)
                if len(made) >= ROWS_PER_BATCH or size > READER_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names=schema.names)
                    made, size = [], 0
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names=schema.names)

        for batch in batches:
            types = batch.schema.types
            columns = [batch.column(name) for name in ("_bytes", "keep_id", "group_size")]
            for key, smallest, copies in zip(*columns):
                trie.add(key.as_py(), smallest.as_py(), copies.as_py())
                if not whole and trie.held > READER_BYTES:
                    yield from flush()
        yield from flush()

    read = rows.mapInArrow(lambda batches: collapse(batches, None, False), schema)
    owned = read.repartition("_length", "_digest").mapInArrow(lambda batches: collapse(batches, OWNER_BYTES, True), schema)
    return owned.drop("_bytes")


def mark_copies(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ident, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest identifier is kept; NULL counts as
    largest. Of rows that share both text and identifier, one is kept.
    """
    keys = _add_key(docs.select(ident, text), text).select(ident, "_length", "_digest")
    joined = keys.join(find_owners(docs, ident, text), ["_length", "_digest"], "left")
    repeats = Window.partitionBy("_digest", ident).orderBy("_length")
    kept = F.col(ident).eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)
    return joined.select(ident, "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each different text, all columns unchanged: the row ``mark_copies`` keeps."""
    owners = find_owners(docs, ident, text).select(F.struct("_digest", F.col("keep_id").alias("id")).alias("_key"))
    whole = docs.select(F.struct("*").alias("_doc"), F.col(ident).alias("_id"), F.col(text).alias("_text"))
    keyed = _add_key(whole, "_text").select("_doc", F.struct("_digest", F.col("_id").alias("id")).alias("_key"))
    first = Window.partitionBy("_key").orderBy("_key")
    kept = keyed.join(owners, "_key", "left_semi").withColumn("_nth", F.row_number().over(first))
    return kept.where("_nth = 1").select("_doc.*")
