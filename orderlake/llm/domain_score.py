"""How much more a document reads like a target domain than like the whole corpus.

Two n-gram language models with one vocabulary, one from the target documents
and one from all documents, give every word a loss. A document's score is its
mean background loss minus its mean target loss, in bits a word: the higher,
the closer to the target.

The models know every word and word pair that occurs at least twice. Those that
make up at least ``rarest`` of all words, at most 1 / ``rarest`` of each, are
broadcast. All others stay in a table that grows with the corpus. It is dealt
into buckets of bounded size by a hash of each pair, and the words and pairs of
documents meet it there. As each of them is rare, no bucket is much larger than
others. Most pairs of a corpus occur once; they travel in compressed blocks and
drop out in their bucket, so that only counts of repeated pairs are stored and
only sums go back to the documents. Words that occur once share one entry; pairs
that occur once fall back to their second word. Both still count and are scored.

Defined results: texts without words score 0 with 0 losses. Without target
words both models are the same and every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import shared_work_dir, unique_name
from orderlake.llm.texts import pair_hashes, read_words, slices, text_column

# Distinct keys a task adds up before passing their counts on.
KEPT_KEYS = 1_000_000
# Words of the corpus for each bucket of pairs; a task holds one bucket at a time.
BUCKET_WORDS = 1_000_000
# Bits of a key that need not travel: within a bucket, the others tell its pairs apart.
SPARE_BITS = np.uint64(16)
# Documents that get their sums together, as a power of 2.
RANGE_BITS = 17
# Occurrences from which the models know a word or pair.
LEAST = 2
# Weight of the word pair against the single word.
PAIR_WEIGHT = 0.6
# Words of the whole corpus's distribution added to each model, and to each word's followers.
WORD_SMOOTHING = 1000.0
PAIR_SMOOTHING = 5.0
# Stands for any word, so that single words have keys like pairs.
ANY = np.uint64(0)


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """Rows (before, word, target, total) with the counts of equal pairs added up."""
    rows = np.concatenate(parts)
    key = pair_hashes(rows[:, 0].view(np.uint64), rows[:, 1].view(np.uint64))
    order = np.argsort(key)
    key, rows = key[order], rows[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return np.column_stack([rows[first, :2], np.add.reduceat(rows[:, 2:], first)]) if len(first) else rows


Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _sums(batches: Iterator[pa.RecordBatch], read: Reader) -> Iterator[np.ndarray]:
    """Rows (before, word, target, total) of the pairs ``read`` finds in texts; ``before`` is 0 for the count of a word.

    Pairs are added up within a task as far as :data:`KEPT_KEYS` allows.
    """
    parts, held = [], 0
    for batch in slices(batches, "text"):
        before, word, row = read(text_column(batch, "text"))
        target = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False).astype(np.int64)
        words = np.column_stack([before.view(np.int64), word.view(np.int64), target[row], np.ones(len(row), np.int64)])
        pairs = words[words[:, 0] != 0]
        if len(pairs):
            pairs = _summed([pairs])
            words = pairs.copy()
            words[:, 0] = ANY
        parts += [pairs, _summed([words])]
        held += len(parts[-2]) + len(parts[-1])
        if held > 2 * KEPT_KEYS:
            parts = [_summed(parts)]
            held = len(parts[0])
            if held > KEPT_KEYS:
                yield parts[0]
                parts, held = [], 0
    if held:
        yield _summed(parts)


def _block(rows: np.ndarray) -> bytes:
    """Rows of integers, compressed. Bytes of the same place lie together; most are equal."""
    return zstandard.compress(np.ascontiguousarray(rows).view(np.uint8).T.tobytes(), 1)


def _blocks(rows: np.ndarray, keys: np.ndarray, buckets: int) -> list[pa.Array]:
    """Bucket numbers of the keys, and the rows of each bucket as a compressed block."""
    # NumPy sorts small integer types in linear time.
    bucket = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    parts = np.split(rows[order], first[1:]) if len(rows) else []
    return [pa.array(numbers.astype(np.int64)), pa.array(map(_block, parts), pa.binary())]


def _block_rows(block: bytes, columns: int) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8 * columns, -1)
    return np.ascontiguousarray(places.T).view(np.int64)


def _word_totals(docs: DataFrame) -> DataFrame:
    """(word, total) over all documents."""

    def single_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = read_words(column)
        return np.zeros_like(found.hashes), found.hashes, found.rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sums(batches, single_words):
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 1]), pa.array(rows[:, 3])], ["word", "total"])

    rows = docs.select("text", F.lit(False).alias("target")).mapInArrow(count, "word long, total long")
    return rows.groupBy("word").agg(F.sum("total").alias("total"))


def _repeated_pairs(docs: DataFrame, read: Reader, buckets: int) -> DataFrame:
    """(before, word, target, total) of all pairs and words that occur at least :data:`LEAST` times in (text, target).

    Words have 0 as ``before``. Those that occur less often are added up as word 0.
    """
    names = ["before", "word", "target", "total"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sums(batches, read):
            keys = pair_hashes(rows[:, 0].view(np.uint64), rows[:, 1].view(np.uint64))
            yield pa.RecordBatch.from_arrays(_blocks(rows, keys, buckets), ["bucket", "block"])

    def repeated(bucket: pa.Table) -> pa.Table:
        rows = _summed([_block_rows(block.as_py(), len(names)) for block in bucket.column("block")])
        seldom = rows[:, 3] < LEAST
        others = rows[seldom & (rows[:, 0] == 0), 2:].sum(axis=0)
        kept = np.concatenate([rows[~seldom], [[0, 0, *others]]])
        return pa.table([pa.array(x) for x in kept.T], names)

    blocks = docs.select("text", "target").mapInArrow(count, "bucket long, block binary")
    return blocks.groupBy("bucket").applyInArrow(repeated, ", ".join(f"{name} long" for name in names))


def word_numbers(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of words in the sorted vocabulary from 1 on; 0 for all others."""
    if not len(words):
        return np.zeros(len(hashes), np.uint64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at + 1, 0).astype(np.uint64)


def read_pairs(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each word, the word, and its row.

    Common words are given by number, others by hash. Texts begin after a word
    of their own.
    """
    found = read_words(column)
    number = word_numbers(found.hashes, words)
    word = np.where(number > 0, number, found.hashes)
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[found.bounds[:-1][found.counts > 0]] = len(words) + 1
    return before, word, found.rows


@dataclass(frozen=True)
class Chances:
    """Smoothed probabilities in both models (target, background), from counts (target, total).

    ``sums`` are the counts of all words and ``entries`` is the size of the
    vocabulary. The models match in size: the background's counts are scaled to
    the target's words.
    """

    sums: np.ndarray
    entries: int

    @property
    def matched(self) -> np.ndarray:
        return np.array([1.0, self.sums[0] / self.sums[1]])

    def word(self, counts: np.ndarray) -> np.ndarray:
        prior = (counts[:, 1:] + 1) / (self.sums[1] + self.entries)
        return (counts * self.matched + WORD_SMOOTHING * prior) / (self.sums * self.matched + WORD_SMOOTHING)

    def rest(self, starts: np.ndarray) -> np.ndarray:
        """What a word leaves to unknown pairs; ``starts`` counts the known pairs it begins."""
        return PAIR_WEIGHT * PAIR_SMOOTHING / (starts * self.matched + PAIR_SMOOTHING) + 1 - PAIR_WEIGHT

    def pair_term(self, counts: np.ndarray, word: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits by which a known pair exceeds an unknown one of the same words."""
        chance = self.word(word)
        follows = (counts * self.matched + PAIR_SMOOTHING * chance) / (starts * self.matched + PAIR_SMOOTHING)
        return np.log2((PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * chance) / (chance * self.rest(starts)))


@dataclass(frozen=True)
class CommonTerms:
    """Log2 probabilities of both models (target, background) for common words and pairs.

    A word has its own bits plus what the word before it leaves to unknown
    pairs; a known pair adds its term. Entry 0 stands for words that occur once.
    """

    words: np.ndarray
    word_bits: np.ndarray
    rest_bits: np.ndarray
    pairs: np.ndarray
    pair_bits: np.ndarray

    def losses(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word count and summed bits of each text, and keys and rows of the rare terms still to be added."""
        before, word, rows = read_pairs(column, self.words)
        numbers = [np.where(x < len(self.word_bits), x, 0).astype(np.int64) for x in (before, word)]
        bits = self.rest_bits[numbers[0]] + self.word_bits[numbers[1]]
        keys = pair_hashes(before, word)
        known = np.zeros(len(keys), bool)
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = self.pairs[at] == keys
            bits[known] += self.pair_bits[at[known]]
        begins, ends = numbers[0] == 0, numbers[1] == 0
        rare = [keys[~known], pair_hashes(before[begins], ANY), pair_hashes(ANY, word[ends])]
        sums = [np.bincount(rows, bits[:, i], len(column)) for i in (0, 1)]
        counts = np.bincount(rows, minlength=len(column))
        return counts, np.column_stack(sums), np.concatenate(rare), np.concatenate([rows[~known], rows[begins], rows[ends]])


@dataclass(frozen=True)
class Models:
    """Both models: common terms to broadcast, and the table (bucket, key, target_term, background_term) of all others."""

    common: CommonTerms
    rare: DataFrame
    buckets: int

    @property
    def word_bits(self) -> np.ndarray:
        return self.common.word_bits


def _terms(rows: DataFrame, buckets: int, terms: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(bucket, key, target_term, background_term) from the keys and bits ``terms`` gives for each part of the rows."""

    def convert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key, bits = terms(frame)
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            yield pd.DataFrame({"bucket": bucket, "key": key.view(np.int64), "target_term": bits[:, 0], "background_term": bits[:, 1]})

    return rows.mapInPandas(convert, "bucket long, key long, target_term double, background_term double")


def _pair_keys(frame: pd.DataFrame) -> np.ndarray:
    return pair_hashes(*(frame[name].to_numpy(np.int64).view(np.uint64) for name in ("before", "word")))


def fit(docs: DataFrame, target: DataFrame, rarest: float = 1e-6) -> Models:
    """Count words, then word pairs, over all of ``docs``; ``target`` names the target documents by doc_id."""
    spark = docs.sparkSession

    folder = f"{shared_work_dir(spark)}/{unique_name('terms')}"
    _word_totals(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n_words = words.agg(F.sum("total")).first()[0] or 0
    common, buckets = max(LEAST, rarest * n_words), 1 + n_words // BUCKET_WORDS
    known = words.where(F.col("total") >= common).select("word").toPandas()["word"].to_numpy(np.int64)
    vocabulary = np.sort(known.view(np.uint64))
    shared = spark.sparkContext.broadcast(vocabulary)

    marked = docs.select("doc_id", "text").join(
        target.select("doc_id", F.lit(True).alias("target")).dropDuplicates(["doc_id"]).hint("shuffle_hash"), "doc_id", "left"
    )
    _repeated_pairs(marked, lambda column: read_pairs(column, shared.value), buckets).write.parquet(f"{folder}/pairs")
    counted = spark.read.parquet(f"{folder}/pairs")
    of_words = F.col("before") == 0
    sums = np.array([x or 0 for x in counted.where(of_words).agg(F.sum("target"), F.sum("total")).first()], np.float64)
    if not sums[0]:
        counted, sums = counted.withColumn("target", F.col("total")), sums[[1, 1]]

    def numbered(code: str) -> Column:
        return F.col(code).between(1, len(vocabulary) + 1)

    def by_number(rows: DataFrame, code: str) -> np.ndarray:
        found, counts = rows.where(numbered(code)).toPandas().to_numpy(np.int64), np.zeros((len(vocabulary) + 2, 2))
        counts[found[:, 0]] = found[:, 1:]
        return counts

    repeated = counted.where(~of_words)
    single = counted.where(of_words).groupBy("word").agg(F.sum("target").alias("word_target"), F.sum("total").alias("word_total"))
    starts = repeated.groupBy("before").agg(F.sum("target").alias("start_target"), F.sum("total").alias("start_total"))
    rare = single.where(~numbered("word") & (F.col("word") != 0))
    rare = rare.join(starts.withColumnRenamed("before", "word"), "word", "left").fillna(0)
    rare.write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")
    size, *rare_sums = (x or 0 for x in rare.agg(F.count("word"), F.sum("word_target"), F.sum("word_total")).first())
    word_counts, start_counts = by_number(single, "word"), by_number(starts, "before")
    word_counts[0] = sums - word_counts.sum(axis=0) - rare_sums
    chances = Chances(np.maximum(sums, 1), len(word_counts) + size)
    tables = spark.sparkContext.broadcast((word_counts, start_counts))

    def pair_terms(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Counts of common words come from the broadcast tables, those of rare words from the row."""
        sides = []
        for counts, code, kind in zip(tables.value, ("word", "before"), ("word", "start")):
            number = frame[code].to_numpy(np.int64)
            inside = (number > 0) & (number < len(counts))
            own = frame[[f"{kind}_target", f"{kind}_total"]].to_numpy(np.float64) if f"{kind}_total" in frame else np.zeros((len(frame), 2))
            sides.append(np.where(inside[:, None], counts[np.where(inside, number, 0)], own))
        return _pair_keys(frame), chances.pair_term(frame[["target", "total"]].to_numpy(np.float64), *sides)

    def word_terms(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        word = frame["word"].to_numpy(np.int64).view(np.uint64)
        own = chances.word(frame[["word_target", "word_total"]].to_numpy(np.float64)) / chances.word(tables.value[0][:1])
        rest = chances.rest(frame[["start_target", "start_total"]].to_numpy(np.float64))
        return np.concatenate([pair_hashes(ANY, word), pair_hashes(word, ANY)]), np.log2(np.concatenate([own, rest]))

    often = repeated.where(F.col("total") >= common).toPandas()
    seldom = repeated.where(F.col("total") < common)
    of_common = numbered("before") & numbered("word")
    of_rare = seldom.where(~of_common).join(rare.select("word", "word_target", "word_total"), "word", "left").join(
        rare.select(F.col("word").alias("before"), "start_target", "start_total"), "before", "left"
    )
    parts = (seldom.where(of_common), pair_terms), (of_rare, pair_terms), (rare, word_terms)
    reduce(DataFrame.union, (_terms(rows, buckets, terms) for rows, terms in parts)).write.parquet(f"{folder}/terms")
    keys, bits = pair_terms(often)
    order = np.argsort(keys)
    return Models(
        CommonTerms(vocabulary, np.log2(chances.word(word_counts)), np.log2(chances.rest(start_counts)), keys[order], bits[order]),
        spark.read.parquet(f"{folder}/terms"),
        buckets,
    )


def score(docs: DataFrame, models: Models) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, score) of every document.

    Keys of rare terms go to their buckets, and each bucket's sums go back to
    ranges of documents, both in compressed blocks.
    """
    shared, buckets = docs.sparkSession.sparkContext.broadcast(models.common), models.buckets
    names = ["row", "doc_id", "n_words", "target_bits", "background_bits"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_words long, target_bits double, background_bits double"

    def with_blocks(number: pa.Array, block: pa.Array, doc_id: pa.DataType) -> list[pa.Array]:
        """Columns of rows that hold blocks only."""
        return [*(pa.nulls(len(block), x) for x in (pa.int64(), doc_id, pa.int64(), pa.float64(), pa.float64())), number, block]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the common terms of each document, and blocks (key, row) of the rare terms they may have."""
        columns, parts, held, doc_id = [*names, "bucket", "block"], [], 0, None

        def held_blocks() -> pa.RecordBatch:
            keys, rows = (np.concatenate(x) for x in zip(*parts))
            blocks = _blocks(np.column_stack([(keys >> SPARE_BITS).view(np.int64), rows]), keys, buckets)
            return pa.RecordBatch.from_arrays(with_blocks(*blocks, doc_id), columns)

        for batch in slices(batches, "text"):
            counts, bits, keys, rows = shared.value.losses(text_column(batch, "text"))
            number, doc_id = batch.column(2), batch.column(0).type
            row = number.to_numpy()
            sums = [number, batch.column(0), *map(pa.array, (counts, bits[:, 0], bits[:, 1], row % buckets))]
            yield pa.RecordBatch.from_arrays([*sums, pa.nulls(len(row), pa.binary())], columns)
            parts.append((keys, row[rows]))
            held += len(rows)
            if held > KEPT_KEYS:
                yield held_blocks()
                parts, held = [], 0
        if held:
            yield held_blocks()

    def add_rare(bucket: pa.Table, terms: pa.Table) -> pa.Table:
        """The documents' rows as they are, and blocks (row, both sums) of the bucket's terms for each range of documents."""
        columns, is_sum = [*names, "range", "block"], bucket.column("block").is_null()
        sums = bucket.filter(is_sum).select([*names, "row", "block"]).rename_columns(columns)
        ranges = pa.array(sums.column("row").to_numpy() >> RANGE_BITS)
        sums = sums.set_column(len(names), "range", ranges)
        if not len(terms) or len(sums) == len(bucket):
            return sums
        keys = terms.column("key").to_numpy().view(np.uint64) >> SPARE_BITS
        order = np.argsort(keys)
        keys, bits = keys[order], [terms.column(name).to_numpy()[order] for name in ("target_term", "background_term")]
        rows, found = [], []
        for block in bucket.filter(pc.invert(is_sum)).column("block"):
            pairs = _block_rows(block.as_py(), 2)
            key = pairs[:, 0].view(np.uint64)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[at] == key
            rows.append(pairs[known, 1])
            found.append(at[known])
        row, place = np.unique(np.concatenate(rows), return_inverse=True)
        at = np.concatenate(found)
        added = np.column_stack([np.bincount(place, x[at], len(row)) for x in bits]).astype(np.float32)
        number, first = np.unique(row >> RANGE_BITS, return_index=True)
        parts = np.split(np.column_stack([row, added.view(np.int64)[:, 0]]), first[1:]) if len(row) else []
        block = pa.array(map(_block, parts), pa.binary())
        return pa.concat_tables([sums, pa.table(with_blocks(pa.array(number), block, sums.schema.field("doc_id").type), schema=sums.schema)])

    def finish(part: pa.Table) -> pa.Table:
        """All sums of a range's documents."""
        is_sum = part.column("block").is_null()
        docs = part.filter(is_sum).select(names).sort_by("row")
        row, bits = docs.column("row").to_numpy(), [docs.column(name).to_numpy().copy() for name in names[3:]]
        for block in part.filter(pc.invert(is_sum)).column("block"):
            added = _block_rows(block.as_py(), 2)
            at, terms = np.searchsorted(row, added[:, 0]), np.ascontiguousarray(added[:, 1:]).view(np.float32)
            # A block names each document once.
            for total, term in zip(bits, terms.T):
                total[at] += term
        return pa.table([*docs.select(names[:3]).columns, *map(pa.array, bits)], names)

    parts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        rate, f"{schema}, bucket long, block binary"
    )
    added = parts.groupBy("bucket").cogroup(models.rare.groupBy("bucket")).applyInArrow(add_rare, f"{schema}, range long, block binary")
    summed = added.groupBy("range").applyInArrow(finish, schema)

    def loss(model: str) -> Column:
        return (-F.col(f"{model}_bits") / F.greatest("n_words", F.lit(1))).alias(f"{model}_loss")

    return summed.select("doc_id", "n_words", loss("target"), loss("background")).withColumn(
        "score", F.col("background_loss") - F.col("target_loss")
    )
