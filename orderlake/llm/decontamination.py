"""Find passages of benchmark items inside documents.

Every run of ``window`` consecutive words of an item (or the whole item, if
shorter) is a pattern. One automaton over all patterns scans each document's
normalised text once, and matches map back to the original characters.

Defined results: NULL texts have no words; items without words or without an
id are ignored; rows with the same item id are one item. A benchmark too large
for one automaton is dealt into several, each small enough for a task, and the
documents pass through them in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.graph import saved
from orderlake.llm.texts import LOWER, WORD_BYTES, text_column, unused

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# ASCII capitals become small letters, and all bytes outside words blanks.
_NORMAL = bytes(int(LOWER[b]) if WORD_BYTES[b] else 32 for b in range(256))
# Bytes of benchmark text per automaton. Patterns overlap, so an automaton
# takes a few hundred times as much memory.
AUTOMATON_BYTES = 500_000

FOUND = "struct<n_words:long,word_spans:array<struct<first:int,last:int>>,char_spans:array<struct<start:int,stop:int>>,item_ids:array<string>>"
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("word_spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("char_spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ("item_ids", pa.list_(pa.string())),
])


def normal_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


@lru_cache(2)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton:
    """An automaton of the items' word windows; each match gives its word count and the items that hold it."""
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normal_words(text)
        size = min(window, len(words))
        for first in range(len(words) - size + 1 if words else 0):
            pattern = b" %b " % b" ".join(words[first : first + size])
            patterns.setdefault(pattern.decode("latin-1"), (size, set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, found in patterns.items():
        automaton.add_word(pattern, found)
    automaton.make_automaton()
    return automaton


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching word ranges (last word included) joined."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = joined[-1][0], max(last, joined[-1][1])
        else:
            joined.append((first, last))
    return joined


def find_passages(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """The text's word count, the word ranges inside any pattern, and the ids of the items matched."""
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), [], set()
    normal = b" %b " % b" ".join(words)
    matches = list(automaton.iter(normal.decode("latin-1")))
    if not matches:
        return len(words), [], set()
    blanks = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in matches]) - 1
    spans = [(int(at) - size + 1, int(at)) for at, (_, (size, _)) in zip(last, matches)]
    return len(words), _merged(spans), set().union(*(ids for _, (_, ids) in matches))


def _char_spans(text: str, spans: list[tuple[int, int]]) -> list[dict]:
    """Word ranges as character ranges of the original text."""
    if not spans:
        return []
    at = [m.span() for m in WORD.finditer(text)]
    return [{"start": at[first][0], "stop": at[last][1]} for first, last in spans]


def _item_groups(items: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items in groups of at most about :data:`AUTOMATON_BYTES` of text, fetched one group at a time."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + 2 * total // AUTOMATON_BYTES if total > AUTOMATON_BYTES else 1
    for group in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == group).collect()
        yield tuple(sorted((r["item_id"], r["text"]) for r in rows))


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int, column: str = "passages") -> DataFrame:
    """The documents with what was found in them, as ``column``; a column of that name is replaced.

    It holds the word count, the word and character ranges that occur in
    items, and the ids of these items.
    """
    docs = docs.drop(column)
    for number, group in enumerate(_item_groups(items)):
        shared = docs.sparkSession.sparkContext.broadcast(group)
        docs = _scanned(saved(docs) if number else docs, column, shared, window)
    return docs


def _scanned(docs: DataFrame, column: str, shared, window: int) -> DataFrame:
    """One pass over the documents, adding to what an earlier pass found."""
    again = column in docs.columns
    names = [name for name in docs.columns if name != column]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value, window)
        for batch in batches:
            before = batch.column(len(names)).to_pylist() if again else None
            rows = []
            for i, value in enumerate(text_column(batch, "text")):
                text = value.as_py()
                n_words, spans, ids = find_passages(text, automaton)
                if before:
                    spans = _merged(spans + [(s["first"], s["last"]) for s in before[i]["word_spans"]])
                    ids |= set(before[i]["item_ids"])
                rows.append({
                    "n_words": n_words,
                    "word_spans": [{"first": a, "last": b} for a, b in spans],
                    "char_spans": _char_spans(text, spans),
                    "item_ids": sorted(ids),
                })
            found = pa.array(rows, FOUND_ARROW)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], found], [*names, column])

    docs = docs.select(*names, *([column] if again else []))
    return docs.mapInArrow(scan, docs.withColumn(column, F.lit(None).cast(FOUND)).schema)


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The documents that share no window of words with any item."""
    column = unused(docs.columns, "passages")
    found = benchmark_passages(docs, items, window, column)
    return found.where(F.size(f"{column}.word_spans") == 0).select(docs.columns)
