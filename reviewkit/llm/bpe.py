"""Byte-level BPE encoding of whole texts into token ids, and decoding back to bytes.

The tiktoken library encodes with a local rank file. Token ids are stored packed,
four little-endian bytes per id: the format training jobs map into memory.

NULL and empty texts have no tokens. Very long texts are encoded piece by piece,
cut only where the split pattern always ends a match, so the ids are those of the
whole text. Long runs of white space, which overflow the library's matcher, are one
such match and are encoded without it.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reviewkit.llm.text import text_bytes

# The published split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same without look-ahead, which is faster and cuts all texts alike that hold no wide space.
PLAIN_PATTERN = SPLIT_PATTERN.removesuffix(r"\s+(?!\S)|\s+") + r"\s"
_WIDE_SPACE = re.compile(r"\s\s(?:\s|\Z)")

# Texts above this many characters are encoded in pieces of about this length.
PIECE_CHARS = 1 << 16

# No match holds white space after another character, so one always ends between the two.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")

# What the split pattern takes for white space.
_SPACES = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@functools.lru_cache(maxsize=4)
def _load_ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@functools.lru_cache(maxsize=8)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python worker."""
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=_load_ranks(rank_file), special_tokens={})


def _cut_at_words(text: str, size: int) -> Iterator[str]:
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def text_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries; a stretch without one stays whole.

    A run of ``size`` or more white-space characters is a piece of its own, but for its
    last character if a word follows: that one belongs to the next match.
    """
    start = 0
    for run in re.finditer(f"[{_SPACES}]{{{size},}}", text) if len(text) > size else ():
        end = run.end() - (run.end() < len(text))
        yield from _cut_at_words(text[start : run.start()], size)
        yield text[run.start() : end]
        start = end
    yield from _cut_at_words(text[start:], size)


def encode_text(rank_file: str, text: str, size: int = PIECE_CHARS) -> np.ndarray:
    """Token ids of a text."""
    ids = []
    for piece in text_pieces(text, size):
        if not _WIDE_SPACE.search(piece):
            pattern = PLAIN_PATTERN
        elif len(piece) >= size - 1 and re.fullmatch(f"[{_SPACES}]+", piece):
            pattern = r"\s+"
        else:
            pattern = SPLIT_PATTERN
        ids += load_encoding(rank_file, pattern).encode_ordinary(piece)
    return np.array(ids, "<u4")


def decode_tokens(encoding: tiktoken.Encoding, tokens: bytes) -> bytes:
    """The bytes that packed token ids stand for."""
    return encoding.decode_bytes(np.frombuffer(tokens, "<u4").tolist())


def _add_column(docs: DataFrame, source: str, name: str, convert) -> DataFrame:
    """``docs`` with a binary column ``name`` made row by row from column ``source``."""
    schema = StructType([*(f for f in docs.schema if f.name != name), StructField(name, BinaryType())])
    kept = [f.name for f in schema][:-1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array((convert(value.as_py()) for value in batch.column(source)), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), made], [*kept, name])

    return docs.mapInArrow(add, schema)


def encode(docs: DataFrame, rank_file: str, text: str = "text", tokens: str = "token_ids") -> DataFrame:
    """``docs`` with ``token_ids`` (packed ids) and ``n_tokens``; columns of these names are replaced."""

    def convert(value: bytes) -> bytes:
        return encode_text(rank_file, value.decode()).tobytes()

    carried = docs.drop(tokens, "n_tokens", "_text_bytes").withColumn("_text_bytes", text_bytes(text))
    encoded = _add_column(carried, "_text_bytes", tokens, convert).drop("_text_bytes")
    return encoded.withColumn("n_tokens", (F.octet_length(tokens) / 4).cast(LongType()))


def decode(encoded: DataFrame, rank_file: str, tokens: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its packed ids stand for; NULL ids stay NULL."""

    def convert(value: bytes | None) -> bytes | None:
        return None if value is None else decode_tokens(load_encoding(rank_file), value)

    return _add_column(encoded, tokens, decoded, convert)
