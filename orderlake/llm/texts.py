"""Text columns as NumPy arrays: bytes, words and word hashes of whole Arrow batches.

Tasks that read every word of a corpus work on the UTF-8 bytes Spark hands
over, without making a Python string for each text or word. NULL texts count
as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; keeps the arrays of one task small.
SLICE_BYTES = 1 << 20
# Words hashed at a time.
_HASH_WORDS = 100_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Digits, ASCII letters and every byte of a non-ASCII character belong to words.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[ord("0") : ord("9") + 1] = True
WORD_BYTES[ord("A") : ord("Z") + 1] = True
WORD_BYTES[ord("a") : ord("z") + 1] = True
WORD_BYTES[128:] = True


def unused(columns: list[str], name: str) -> str:
    """``name``, with underscores before it until no column has that name."""
    while name.lower() in {column.lower() for column in columns}:
        name = "_" + name
    return name


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The named column with NULL replaced by the empty text."""
    column = batch.column(batch.schema.get_field_index(name))
    return column.fill_null(b"" if pa.types.is_binary(column.type) else "")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column without NULLs, and each row's start (plus the end of the last)."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        _, at = text_buffer(text_column(batch, text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


class Words:
    """Words of a slice of texts: byte spans, the row of each word, and 64-bit hashes of the lower-cased words.

    ``beginnings`` asks for hashes of each word's first so many bytes as well.
    ``word_bytes`` marks the byte values that words consist of.
    """

    def __init__(
        self, data: np.ndarray, rows: np.ndarray, beginnings: tuple[int, ...] = (), word_bytes: np.ndarray = WORD_BYTES
    ) -> None:
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[data]
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        # A word also ends where its text does, even if the next text begins with a word.
        edges = np.unique(rows[1:-1])
        joined = edges[(inside[edges] & inside[edges + 1])] if len(edges) else edges
        opens[joined] = closes[joined] = True
        self.starts, self.stops = np.flatnonzero(opens), np.flatnonzero(closes)
        self.bounds = np.searchsorted(self.starts, rows)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(rows) - 1), self.counts)
        self.hashes, *self.beginnings = _word_hashes(data, self.starts, self.stops, beginnings)


def read_words(column: pa.Array, beginnings: tuple[int, ...] = ()) -> Words:
    return Words(*text_buffer(column), beginnings)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs of word hashes."""
    return mixed(first * np.uint64(0xC2B2AE3D27D4EB4F) + second)


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < size:
        grown = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            grown.append(np.multiply.accumulate(factors))
        _powers = grown[0], grown[1]
    return _powers


def _word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, beginnings: tuple[int, ...]) -> list[np.ndarray]:
    """A polynomial hash of each lower-cased word and of its beginnings, from running sums over the bytes."""
    found = [np.empty(len(starts), np.uint64) for _ in range(1 + len(beginnings))]
    for first in range(0, len(starts), _HASH_WORDS):
        begin, end = starts[first : first + _HASH_WORDS], stops[first : first + _HASH_WORDS]
        part = data[begin[0] : end[-1]]
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * powers[: len(part)], out=sums[1:])
        begin, end = begin - begin[0], end - begin[0]
        for values, size in zip(found, (None, *beginnings)):
            stop = end if size is None else np.minimum(begin + size, end)
            values[first : first + _HASH_WORDS] = (sums[stop] - sums[begin]) * inverses[begin]
    return [mixed(values) for values in found]
