"""Words of a text and 64-bit hashes of them, shared by the corpus jobs.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Hashing works on the UTF-8 bytes
of many documents at once, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Bytes hashed in one piece; bounds the working arrays to about 30 times this size.
PIECE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Odd, and 3 modulo 8, so that swapped bytes or words keep different hashes.
_BASE = 0x9E3779B97F4A7C13


def text_bytes(column: str) -> Column:
    """The whole text as UTF-8 bytes; NULL counts as an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, size: int) -> np.ndarray:
    """Powers 0..size-1 of the base (``up``) or of its inverse modulo 2**64 (``down``)."""
    if len(_powers[name]) < size:
        table = np.full(max(size, 2 * len(_powers[name])), _BASE if name == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        table[0] = 1
        _powers[name] = np.multiply.accumulate(table)
    return _powers[name][:size]


def hash_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``codes[start:end]``, from running sums, whatever the ranges' lengths."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table("up", len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", len(codes) + 1)[starts])


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]`` of some bytes."""
    return hash_ranges(_BYTE_CODES[data], starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by the position of the first."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(count)
    return hash_ranges(words, starts, starts + size)


def _piece_ends(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut long bytes at white space into pieces of about PIECE_BYTES."""
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[end : end + PIECE_BYTES]])
            if len(spaces):
                end += int(spaces[0])
                break
            end += PIECE_BYTES
        end = min(end, len(data))
        yield start, end
        start = end


def _hash_piece(data: np.ndarray, text_starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of adjoining texts, and the index of the first word of each text."""
    is_word = ~_IS_SPACE[data]
    opens = is_word.copy()
    opens[1:] &= ~is_word[:-1]
    inner = text_starts[(text_starts > 0) & (text_starts < len(data))]
    opens[inner] = is_word[inner]
    closes = np.append(~is_word[1:] | opens[1:], True) & is_word
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return hash_ranges(codes[data], starts, ends), np.searchsorted(starts, text_starts)


def hash_words(texts: pa.Array, lower_case: bool = False) -> Iterator[np.ndarray]:
    """For each text of a binary Arrow array, the hashes of its words in order.

    ``lower_case`` reads A-Z as a-z. NULL gives no words.
    """
    codes = _LOWER_CODES if lower_case else _BYTE_CODES
    if len(texts) == 0:
        return
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        block = data[offsets[first] : offsets[last]]
        if last == first + 1 and len(block) > PIECE_BYTES:
            whole = np.zeros(1, np.int64)
            yield np.concatenate([_hash_piece(block[a:b], whole, codes)[0] for a, b in _piece_ends(block)])
        else:
            hashes, cuts = _hash_piece(block, offsets[first:last] - offsets[first], codes)
            yield from np.split(hashes, cuts[1:])
        first = last
