"""Exact byte-pair encoding and decoding, one pass over each piece of text.

Encoding replays no merges. A prefix of a piece has exactly one encoding, so
storing the last token of every prefix describes them all. An automaton over
the vocabulary reports the tokens that end at each position; the right one is
the token that may follow the stored last token of the prefix before it.
Following the stored tokens back from the end gives the ids.

Defined results: NULL and empty texts have no ids and decode to the empty
text. The tokenizer's added tokens are recognised inside a text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import slices

# The split of byte-level tokenizers: contractions, then runs of letters,
# digits, other signs and white space, each with at most one leading space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Encoded pieces and judged pairs of tokens a task keeps; it starts over when they are full.
KEPT_PIECES = 400_000
KEPT_PAIRS = 400_000
KEPT_PIECE_LENGTH = 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Encoded(dict):
    """Ids of pieces as little-endian 32-bit bytes, worked out when first asked for."""

    def __init__(self, encode, kept: int = KEPT_PIECES) -> None:
        super().__init__()
        self.encode, self.kept = encode, kept

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= KEPT_PIECE_LENGTH:
            if len(self) >= self.kept:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder of a byte-level tokenizer, given the text of its JSON file."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        vocabulary = parts["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        self.added = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        letters = byte_letters()
        self.letters = dict(enumerate(letters))
        values = {letter: value for value, letter in enumerate(letters)}

        self.merge_rank, self.made_at, self.halves = {}, {}, {}
        for rank, (left, right) in enumerate(merges):
            left_id, right_id, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merge_rank[left_id, right_id] = rank
            self.made_at.setdefault(whole, rank)
            self.halves.setdefault(whole, (left_id, right_id))
        self.matcher = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            if len(token) == 1 or number in self.halves:
                self.matcher.add_word(token, (number, len(token)))
        self.matcher.make_automaton()

        self.bytes_of = {n: bytes(values[c] for c in t) for t, n in vocabulary.items()}
        self.bytes_of |= {n: t.encode() for t, n in self.added.items()}
        self.split = regex.compile(PIECES).findall
        self.split_added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.encoded = Encoded(self._encode_piece)
        self.judged: dict[int, bool] = {}

    def forget(self) -> None:
        """Free what was kept to speed up later texts."""
        self.encoded.clear()
        self.judged.clear()

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether byte-pair encoding can leave these two tokens side by side.

        Undo both tokens' merges, the latest first. The pair is impossible if
        the tokens then touching would have merged with each other before
        either took part in the merge just undone.
        """
        left_until = right_until = inf
        while True:
            across = self.merge_rank.get((left, right), inf)
            # Of equal merges the leftmost comes first.
            if across < left_until and across <= right_until and across < inf:
                return False
            left_made, right_made = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if left_made > right_made:
                left, left_until = self.halves[left][1], left_made
            elif right_made >= 0:
                right, right_until = self.halves[right][0], right_made
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(self.letters)
        # The last token, with its length, of each prefix's encoding.
        last: list[tuple[int, int] | None] = [None] * len(symbols)
        judged = self.judged
        for end, found in self.matcher.iter(symbols):
            if last[end] is not None:
                continue
            before = end - found[1]
            if before < 0:
                last[end] = found
            elif last[before] is not None:
                left = last[before][0]
                pair = left << 32 | found[0]
                fits = judged.get(pair)
                if fits is None:
                    if len(judged) >= KEPT_PAIRS:
                        judged.clear()
                    fits = judged[pair] = self._may_follow(left, found[0])
                if fits:
                    last[end] = found
        ids, end = [], len(symbols) - 1
        while end >= 0:
            token, size = last[end]
            ids.append(token)
            end -= size
        return pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        found, at = [], 0
        for match in self.split_added.finditer(text) if self.added else ():
            found += map(self.encoded.__getitem__, self.split(text[at : match.start()]))
            found.append(np.array([self.added[match[0]]], "<u4").tobytes())
            at = match.end()
        found += map(self.encoded.__getitem__, self.split(text[at:] if at else text))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def _codec(definition: str) -> BytePairCodec:
    """One codec per worker process, with the pieces it has encoded so far."""
    return BytePairCodec(definition)


def tokenizer_definition(docs: DataFrame, path: str) -> str:
    """The tokenizer's JSON text, read where the job starts; executors need not see the file."""
    if "://" in path:
        return docs.sparkSession.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, token_ids) of every document.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers, which
    training loaders can map into memory as they are.
    """
    return _mapped(docs.select("doc_id", "text"), tokenizer, lambda codec, text: codec.encode(text), ("token_ids", "binary"))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, token_ids, text) of encoded documents (doc_id, token_ids)."""
    return _mapped(encoded.select("doc_id", "token_ids"), tokenizer, lambda codec, ids: codec.decode(ids), ("text", "string"))


def _mapped(rows: DataFrame, tokenizer: str, convert, result: tuple[str, str]) -> DataFrame:
    """Rows (doc_id, value) with ``convert(codec, value)``; a text is replaced, ids stay beside it."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_definition(rows, tokenizer))
    (name, kind), value_name = result, rows.columns[1]
    kept = [column for column in rows.columns if column != "text"]
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]
    empty = {"text": "", "token_ids": b""}[value_name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in slices(batches, value_name):
            values = [convert(codec, value.as_py()) for value in batch.column(1).fill_null(empty)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(values, arrow)], [*kept, name])
        # The worker process may go on to other work.
        codec.forget()

    return rows.mapInArrow(run, rows.select(*kept).withColumn(name, F.lit(None).cast(kind)).schema)
