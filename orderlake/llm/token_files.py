"""Token ids of documents as compact files, in the order of the documents' ids.

Each file row is a block of about a million ids. Within a block the ids are
ranked by how often they occur, so that frequent ones have small ranks, and the
ranks are stored in as few whole bytes as they need. The number of bytes of
four ranks at a time stands in a separate control byte. A reader turns control
bytes into lengths, and ranks into ids, by looking both up in tables.

The blocks are rows of a Parquet table. They can be written to any store that
Spark writes to, and files of failed attempts never count.

Defined results: NULL and empty texts consist of the end id alone. Rows with a
repeated id all stay, side by side; rows without one come first. A text longer
than a block is a block of its own. No documents give no blocks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from struct import pack
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import PIECES, Encoded, byte_letters, tokenizer_definition
from orderlake.llm.texts import slices, text_column

# Ids of a block, at least, before the next document begins a new one.
BLOCK_IDS = 1 << 20

# Bytes of each of the four ranks that a control byte describes, two bits each.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
# Encoded pieces of text a worker process keeps; it starts over when they are full.
KEPT_PIECES = 700_000


def _latin_pieces() -> re.Pattern:
    """The split of ``PIECES`` for texts of the first 256 characters only, in the faster of two regex libraries."""
    characters = [chr(code) for code in range(256)]
    letter, number = (re.escape("".join(c for c in characters if category(c)[0] == kind)) for kind in "LN")
    space = r"\t-\r \x85\xa0"
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


class LibraryEncoder:
    """The tokenizers library's ids of texts, asking the library once for each different piece of text.

    Texts that hold an added token go to the library whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.letters = dict(enumerate(byte_letters()))
        self.split, self.split_latin = regex.compile(PIECES).findall, _latin_pieces().findall
        self.encoded = Encoded(self._encode_piece, KEPT_PIECES)

    def _encode_piece(self, piece: str) -> bytes:
        found = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
        return pack(f"<{len(found)}I", *[token.id for token in found])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if any(content in text for content in self.added):
            ids = self.library.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        try:
            text.encode("latin-1")
            pieces = self.split_latin(text)
        except UnicodeEncodeError:
            pieces = self.split(text)
        return b"".join(map(self.encoded.__getitem__, pieces))


@lru_cache(1)
def _encoder(definition: str) -> LibraryEncoder:
    """One encoder per worker process, with the pieces it has encoded so far."""
    return LibraryEncoder(definition)


def pack_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranked ids, control bytes, rank bytes) of a block of ids."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    ranked = used[np.argsort(-counts[used], kind="stable")]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)
    ranks = rank_of[ids]
    more = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[: len(ids)] = more
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    written = np.arange(4, dtype=np.uint8) <= more[:, None]
    return ranked.astype("<u4").tobytes(), control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[written].tobytes()


def unpack_block(n_ids: int, ranked: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ids of a block, as unsigned 32-bit integers."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n_ids]
    # Ranks may read past the last one's bytes.
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = padded[starts].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= padded[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(ranked, "<u4")[ranks]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all documents (doc_id, text) to ``path``, in ascending order of doc_id.

    ``end_id`` follows each document. A row is a block: ``part`` and ``before``
    give its place, as the part's number and the ids before it in the part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(docs, tokenizer))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["part", "before", "n_ids", "doc_ids", "lengths", "ranked", "control", "data"]
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        before, held, rows, packed = 0, 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(packed), "<u4")
            doc_ids = pa.concat_arrays(rows)
            lengths = pa.array([[len(x) // 4 for x in packed]], pa.list_(pa.int64()))
            values = [pa.array([x], pa.int64()) for x in (part, before, len(ids))]
            values += [pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids), lengths]
            return pa.RecordBatch.from_arrays([*values, *(pa.array([x], pa.binary()) for x in pack_block(ids))], names)

        for batch in slices(batches, "text"):
            found = [encoder.encode(text.as_py()) + end for text in text_column(batch, "text")]
            rows.append(batch.column(0))
            packed += found
            held += sum(map(len, found)) // 4
            if held >= block_ids:
                yield block()
                before, held, rows, packed = before + held, 0, [], []
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(
        encode,
        f"part long, before long, n_ids long, doc_ids array<{kind}>, lengths array<long>, ranked binary, control binary, data binary",
    )
    blocks.write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document in the files.

    ``start`` counts the ids of all documents before it. ``token_ids`` is
    binary: little-endian unsigned 32-bit integers, the end id last. Only one
    number for each written part is gathered.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).orderBy("part").collect()
    starts = dict(zip((row["part"] for row in sizes), accumulate((row["n_ids"] for row in sizes), initial=0)))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part, before, n_ids, _, lengths, *stored = (column[at] for column in batch.columns)
                ids = unpack_block(n_ids.as_py(), *(x.as_py() for x in stored)).astype("<u4").tobytes()
                ends = np.cumsum(lengths.values.to_numpy())
                first = ends - lengths.values.to_numpy()
                texts = pa.array([ids[4 * a : 4 * b] for a, b in zip(first.tolist(), ends.tolist())], pa.binary())
                start = pa.array(first + starts[part.as_py()] + before.as_py())
                yield pa.RecordBatch.from_arrays([batch.column(3)[at].values, start, texts], ["doc_id", "start", "token_ids"])

    return blocks.mapInArrow(decode, f"doc_id {kind}, start long, token_ids binary")
